"""Streaming results must match batch results regardless of batching, restarts and crashes."""

from datetime import datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, raise_error

from orderlake.plans import bronze, silver
from orderlake.sources import scratch
from orderlake.sources.store import Store
from orderlake.sources.tables import InputTables
from orderlake.sources.topic import FolderTopic
from orderlake.streaming import customers, monitors, routing, scoring
from orderlake.streaming.jobs import JOBS, run_streams
from orderlake.streaming.runner import append_stream, await_all
from tests.comparing import assert_same_rows
from tests.samples import make_messages_df, order

RESULT_READERS = {
    "bronze_message_ingest": partial(Store.read, name=bronze.RAW_MESSAGES),
    "silver_staging_stream": partial(Store.read, name=silver.STAGED_ORDERS),
    "stream_order_enrich": partial(Store.read, name=routing.ENRICHED_ORDERS),
    "stream_order_dedup": partial(Store.read, name=routing.DISTINCT_ORDERS),
    "stream_dead_letters": partial(Store.read, name=routing.DEAD_LETTERS),
    "stream_customer_upsert": lambda s: s.read(customers.LIVE_CUSTOMERS).drop(
        "last_order_id"
    ),
    "stream_restaurant_revenue": monitors.RESTAURANT_REVENUE.read,
    "stream_zone_demand": monitors.ZONE_DEMAND.read,
    "stream_cancellation_alerts": monitors.CANCELLATION_ALERTS.read,
    "stream_quality_monitor": monitors.QUALITY_COUNTS.read,
    "stream_status_changes": lambda s: monitors.filter_status_changes(
        monitors.ORDER_STATUSES.read(s)
    ),
    "stream_driver_shifts": monitors.DRIVER_SHIFTS.read,
}


def delete_last_commits(store: Store) -> None:
    """Delete each checkpoint's last commit to simulate a crash between batch write and commit."""
    for commits_dir in Path(store.root).glob("_progress/*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture(scope="module")
def interrupted(spark, awkward_tables, tmp_path_factory):
    """Return a store built by streaming out-of-order messages in three runs, with one crash."""
    session = spark.newSession()
    folder = tmp_path_factory.mktemp("streams")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    tables = InputTables(session, awkward_tables)
    store = Store(session, str(folder / "store"))
    store.replace_all({**tables.lookups(), bronze.BULK_ORDERS: tables.orders()})
    customers.merge_customers(tables.orders(), store)
    scoring.save_models(tables.orders(), store)

    topic = FolderTopic(str(folder / "topic"))
    for run_index in range(3):
        topic.replay(
            tables.messages().filter(pmod(F.hash("msg_offset"), lit(3)) == run_index)
        )
        run_streams(topic, Store(session, store.root), JOBS)
        if run_index == 1:
            delete_last_commits(store)
    run_streams(topic, store, JOBS)
    return store


def test_interrupted_scoring_matches_single_batch_and_needs_no_scratch_storage(
    interrupted, strained_spark, awkward_tables, tmp_path, monkeypatch
):
    store = Store(strained_spark, str(tmp_path))
    models = scoring.load_models(Store(strained_spark, interrupted.root))
    messages_df = InputTables(strained_spark, awkward_tables).stream("order_messages")
    monkeypatch.delattr(scratch, "scratch_folder")
    await_all(scoring.start_scoring(messages_df, *models, store))
    assert all(models) and store.read(scoring.SCORED_ORDERS).count() > 100
    assert_same_rows(
        interrupted.read(scoring.SCORED_ORDERS), store.read(scoring.SCORED_ORDERS)
    )


def test_every_message_is_routed_to_usable_orders_or_dead_letters(interrupted):
    usable_df, dead_letter_df, raw_df = (
        interrupted.read(name).select("topic", "msg_partition", "msg_offset")
        for name in (routing.USABLE_ORDERS, routing.DEAD_LETTERS, bronze.RAW_MESSAGES)
    )
    assert_same_rows(usable_df.union(dead_letter_df), raw_df)


def test_late_arriving_pickup_merges_two_shifts(spark, store, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))

    def process_pickups(*pickup_times: str):
        pickups = [
            order(pickup_timestamp=f"2025-02-03T{time}") for time in pickup_times
        ]
        topic.replay(make_messages_df(spark, pickups))
        await_all(monitors.start_driver_shifts(topic.stream(spark), store))
        return RESULT_READERS["stream_driver_shifts"](store).select(
            "first_pickup", "deliveries"
        )

    nine_am = datetime(2025, 2, 3, 9)
    noon = datetime(2025, 2, 3, 12)
    after_session_gap = datetime(2025, 2, 3, 13, 30, 0, 1)
    separate_shifts_df = process_pickups("09:00:00", "12:00:00", "13:30:00.000001")
    assert_same_rows(
        separate_shifts_df, [(nine_am, 1), (noon, 1), (after_session_gap, 1)]
    )
    assert_same_rows(
        process_pickups("10:30:00"), [(nine_am, 3), (after_session_gap, 1)]
    )


def test_running_stream_ingests_new_messages_within_batch_limit(spark, store, tmp_path):
    (tmp_path / "topic").mkdir()
    topic = FolderTopic(str(tmp_path / "topic"), batch_limit=1)
    query = bronze.ingest_messages(topic.stream(spark), store, every="100 milliseconds")
    try:
        assert store.read(bronze.RAW_MESSAGES).count() == 0
        topic.replay(make_messages_df(spark, ["é", "", None]))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        store.read(bronze.RAW_MESSAGES).select("order_raw"), zip(["é", "", None])
    )
    assert max(progress.numInputRows for progress in query.recentProgress) == 1


def test_failed_streaming_query_stops_other_queries(spark, store, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    topic.replay(make_messages_df(spark, ["{}"]))
    healthy_query = bronze.ingest_messages(topic.stream(spark), store, every="1 second")
    failing_df = topic.stream(spark).select(
        raise_error("lost").cast("int").alias("never")
    )
    with pytest.raises(Exception, match="lost"):
        await_all(healthy_query, append_stream(failing_df, store, "broken"))
    assert not healthy_query.isActive
