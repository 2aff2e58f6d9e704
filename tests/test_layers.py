"""Test the output, idempotency and failure recovery of the lakehouse layer jobs."""

import json
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from orderlake.plans import (
    bronze,
    corrections,
    gold,
    intake,
    maintenance,
    outbound,
    refresh,
    silver,
)
from orderlake.plans.lakehouse import Sources, run_lakehouse
from orderlake.quality.checks import AUDIT_LOG, IntegrityError, layer_counts
from orderlake.schemas import INPUT_SCHEMAS, LOOKUP_SCHEMAS, ORDER_SCHEMA, ORDER_COLUMNS
from orderlake.session import create_literal_df
from orderlake.sources.json_files import JsonSource
from orderlake.sources.manifest import read_manifest
from orderlake.sources.store import Store
from orderlake.sources.tables import InputTables
from orderlake.sources.topic import FolderTopic
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import (
    FILES_SCHEMA,
    LOOKUP_ROWS,
    serialize_lookup,
    make_messages_df,
    order,
    make_orders_df,
    make_table_df,
    write_delivery,
)

DAYS = [datetime(2025, 4, day) for day in range(1, 5)]


def test_bulk_load_overwrites_table_and_records_rejected_files(store, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    valid = json.dumps([order(), order()], indent=2)
    # The malformed files are synthetic test data.
    contents = {
        "_b": valid,
        "none": "[]",
        "cut": valid[:-9],
        "empty": "",
        "note": "copy failed",
    }
    for name, text in contents.items():
        (input_dir / f"{name}.json").write_text(text)
    for _ in range(2):
        assert bronze.load_bulk_orders(store, JsonSource(str(input_dir))).count() == 2
    assert dict(collect_rows(store.read(bronze.REJECTED_FILES))) == {
        "cut.json": "broken_array",
        "empty.json": "empty",
        "note.json": "not_an_array",
    }


def test_bulk_load_compacts_small_files(spark, store, tmp_path):
    (tmp_path / "inbox").mkdir()
    parallelism = spark.sparkContext.defaultParallelism
    for i in range(64 * parallelism):
        (tmp_path / "inbox" / f"{i}.json").write_text("[{}]")
    orders_df = bronze.load_bulk_orders(store, JsonSource(f"{tmp_path}/inbox"))
    assert orders_df.count() == 64 * parallelism
    assert len(orders_df.inputFiles()) <= parallelism


@pytest.mark.parametrize(
    ("text", "rows_left"), [(None, 3), ("", 3), ('[{"cuisine_id"', 3), ("[]", 0)]
)
def test_only_complete_lookup_file_overwrites_table(store, tmp_path, text, rows_left):
    first_path = tmp_path / "first.json"
    second_path = tmp_path / "second.json"
    first_path.write_text(serialize_lookup("map_cuisines"))
    if text is not None:
        second_path.write_text(text)
    for path in (first_path, second_path):
        bronze.load_lookups(store, {"map_cuisines": JsonSource(str(path))})
    assert store.read("map_cuisines").count() == rows_left


def test_manifest_sources_are_copied_and_loaded_without_custom_code(
    spark, store, tmp_path
):
    files = {
        "manifest.json": '[{"file": "vans"}, {"file": "holidays"}]',
        "vans/a.json": '[{"id": 1, "load": 2}]',
        "vans/b.json": '[{"id": 2, "load": 2.5, "ID": true}]',
        "holidays.json": "[]",
        "unlisted.json": '[{"id": 1}]',
    }
    raw_dir = tmp_path / "raw"
    for _ in range(2):
        report_df = bronze.load_manifest(
            create_literal_df(spark, files.items(), FILES_SCHEMA), store, str(raw_dir)
        )
        assert_same_rows(
            report_df, [("vans", 2, 0, 2, "loaded"), ("holidays", 1, 0, 0, "loaded")]
        )
    copies = {
        str(path.relative_to(raw_dir)): path.read_text()
        for path in raw_dir.rglob("*.json")
    }
    assert copies == {
        name: files[name] for name in ("vans/a.json", "vans/b.json", "holidays.json")
    }
    assert store.tables() == ["vans"]
    assert_same_rows(
        store.read("vans"),
        [("vans/a.json", None, 1, 2.0), ("vans/b.json", True, 2, 2.5)],
    )


def test_upsert_keeps_latest_message_regardless_of_batch_order(spark, store):
    bulk_orders = [
        order(order_id="a", rating=1.0),
        order(order_id="a"),
        order(order_id="b"),
        order(order_id=None),
    ]
    maintenance.init_current_facts(make_orders_df(spark, bulk_orders), store)
    older_df = make_messages_df(
        spark, [order(order_id="b", rating=5.0), order(order_id="c")]
    )
    newer_df = make_messages_df(
        spark, [order(order_id="b", rating=None), "{"], first_offset=10
    )
    for batch_df in (newer_df, older_df, older_df):
        maintenance.upsert_messages(batch_df, store)
    facts_df = store.read(maintenance.CURRENT_FACTS).select(
        "order_id", "rating", "origin"
    )
    assert_same_rows(
        facts_df, [("a", 4.0, "bulk"), ("b", None, "live"), ("c", 4.0, "live")]
    )


def test_backfill_appends_only_to_partitions_with_new_orders(spark, store):
    existing = [
        order(order_id="a"),
        order(order_id="b", order_timestamp="2025-02-04T09:00:00"),
    ]
    before_df = maintenance.write_facts_by_date(make_orders_df(spark, existing), store)
    late_orders = [
        order(order_id="b"),
        order(order_id="c", total_amount=1.0),
        order(order_id="c"),
    ]
    files_df = create_literal_df(
        spark,
        [("late.json", DAYS[0], json.dumps(late_orders))],
        INPUT_SCHEMAS["order_files"],
    )
    for _ in range(2):
        after_df = maintenance.backfill_late_files(files_df, store)
    assert set(before_df.inputFiles()) < set(after_df.inputFiles())
    (new_file,) = set(after_df.inputFiles()) - set(before_df.inputFiles())
    assert "order_date=2025-02-03" in new_file
    assert_same_rows(
        after_df.select("order_id", "total_amount"),
        [("a", 32.0), ("b", 32.0), ("c", 1.0)],
    )


EDGE_CASE_ORDERS = [
    order(
        customer_name='say "hi"\\',
        delivery_address="a\r\nb\t🍜",
        driver_name="",
        rating=1e-7,
    ),
    dict.fromkeys(ORDER_COLUMNS),
    order(),
    order(),
]


def test_published_orders_round_trip_and_include_all_fields(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    orders_df = make_orders_df(spark, EDGE_CASE_ORDERS)
    outbound.publish_orders(orders_df, topic)
    assert_same_rows(
        silver.parse_orders(topic.read(spark)).select(*ORDER_COLUMNS), orders_df
    )
    payloads = collect_rows(topic.read(spark).select("msg_value"))
    assert {tuple(json.loads(payload)) for (payload,) in payloads} == {ORDER_COLUMNS}


def test_failed_send_raises_publish_error(spark, tmp_path):
    (tmp_path / "file").write_text("in the way")
    with pytest.raises(outbound.PublishError):
        outbound.publish_orders(
            make_orders_df(spark, [order()]), FolderTopic(f"{tmp_path}/file/topic")
        )


def test_export_overwrites_previous_output_only_on_success(spark, tmp_path):
    orders_df = make_orders_df(spark, EDGE_CASE_ORDERS)
    for df in (orders_df.limit(1), orders_df):
        outbound.export_json(spark, {"bulk_orders": df}, str(tmp_path))
    with pytest.raises(Exception, match="lost"):
        failing_df = spark.range(1).select(
            raise_error("lost").cast("string").alias("order_id")
        )
        outbound.export_json(spark, {"bulk_orders": failing_df}, str(tmp_path))
    assert_same_rows(
        read_manifest(spark, str(tmp_path))["bulk_orders"].read(spark, ORDER_SCHEMA),
        orders_df,
    )
    assert (
        spark.read.text(f"{tmp_path}/bulk_orders", recursiveFileLookup=True).count()
        == 4
    )
    assert [path.name for path in tmp_path.iterdir() if path.is_dir()] == [
        "bulk_orders"
    ]


def test_incremental_refresh_recovers_from_crash_and_matches_full_rebuild(
    spark, store, awkward_tables, monkeypatch
):
    tables = InputTables(spark, awkward_tables)
    is_late = F.hash("order_timestamp") % 2 == 0
    refresh.write_changed_lookups(tables.lookups(), store)
    store.append(silver.STAGED_ORDERS, tables.orders().filter(~is_late))
    refresh.refresh_star_schema(store, DAYS[0])
    initial_files = set(store.read(gold.FACT_ORDERS).inputFiles())

    refresh.write_changed_lookups(tables.lookups(), store)
    store.append(silver.STAGED_ORDERS, tables.orders().filter(is_late))
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="division by zero"
    ):
        patch.setattr(gold, "refresh_locations", lambda *_: 1 / 0)
        refresh.refresh_star_schema(store, DAYS[0])
    refresh.refresh_star_schema(store, DAYS[0])

    assert initial_files < set(store.read(gold.FACT_ORDERS).inputFiles())
    wide_df = silver.enrich_orders(tables.orders(), tables.lookups())
    rebuilt = {
        silver.WIDE_ORDERS: wide_df,
        **gold.build_star_schema(wide_df, Store.scratch(spark), DAYS[0]),
    }
    for name, expected_df in rebuilt.items():
        assert_same_rows(store.read(name), expected_df)

    def list_table_files():
        stored_tables = store.read_all(
            [silver.WIDE_ORDERS, gold.FACT_ORDERS, *gold.DIMENSIONS]
        )
        return {name: set(df.inputFiles()) for name, df in stored_tables.items()}

    files_before = list_table_files()
    renamed_df = tables.read("map_restaurants").replace("Émber", "Ash")
    refresh.write_changed_lookups({"map_restaurants": renamed_df}, store)
    refresh.refresh_star_schema(store, DAYS[1])
    rewritten = [
        name
        for name, files in list_table_files().items()
        if files != files_before[name]
    ]
    assert rewritten == [silver.WIDE_ORDERS, "dim_restaurant"]
    for name in rewritten:
        assert_same_rows(store.read(name), rebuilt[name].replace("Émber", "Ash"))


@pytest.fixture
def delivery(tmp_path):
    return write_delivery(
        tmp_path / "delivery", [order(order_id="a"), order(order_id="b", zone_id=2)]
    )


@pytest.fixture
def sources(spark, delivery, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    topic.replay(make_messages_df(spark, [order(order_id="c"), "not json"]))
    return Sources.from_manifest(spark, str(delivery), topic)


def test_reruns_ingest_incrementally_and_preserve_location_history(
    spark, store, delivery, sources
):
    first_run = run_lakehouse(store, sources, DAYS[0])
    assert first_run.row_counts[gold.FACT_ORDERS] == 4
    assert first_run.failures == {
        "FAIL: null order_id in fact_orders": 1,
        "FAIL: orphan restaurant_id": 1,
    }

    sources.topic.replay(make_messages_df(spark, [order(order_id="c")], first_offset=2))
    backdated_file = delivery / "bulk_orders" / "backdated.json"
    backdated_file.write_text(json.dumps([order(order_id="d")]))
    os.utime(backdated_file, (0, 86_400))
    (delivery / "bulk_orders" / "cut.json").write_text("[{")
    (delivery / "bulk_orders" / "_b.json").write_text("[{}]")
    (delivery / "bulk_orders" / "zero.json").write_text("")
    updated_zones = [
        (1, "Dock", "Arn", "AA", "West"),
        *LOOKUP_ROWS["map_delivery_zones"][1:],
    ]
    (delivery / "map_delivery_zones.json").write_text(
        serialize_lookup("map_delivery_zones", updated_zones)
    )

    second_run = run_lakehouse(store, sources, DAYS[1])
    assert second_run.row_counts[gold.FACT_ORDERS] == 6
    assert second_run.failures["FAIL: duplicate order_id"] == 1
    rejected = [
        ("cut.json", "broken_array"),
        ("_b.json", "hidden_name"),
        ("zero.json", "empty"),
    ]
    assert_same_rows(store.read(bronze.REJECTED_FILES), rejected)
    validation_df = store.read(intake.FILE_VALIDATION_RESULTS).select(
        "file_path", "order_count"
    )
    assert_same_rows(
        validation_df, [("first.json", 2), ("backdated.json", 1), ("cut.json", None)]
    )
    findings_df = store.read(intake.INTAKE_FINDINGS).filter("rule = 'known_cuisine'")
    assert_same_rows(
        findings_df.select("run_time", "bad_rows"), [(DAYS[0], 2), (DAYS[1], 2)]
    )
    assert_same_rows(
        store.read(gold.DIM_LOCATION).select(
            "zone_id", "region", "effective_from", "effective_to"
        ),
        [
            (1, "North", DAYS[0], DAYS[1]),
            (1, "West", DAYS[1], None),
            (2, None, DAYS[0], None),
        ],
    )
    audit_df = store.read(AUDIT_LOG).filter(col("subject") == gold.FACT_ORDERS)
    assert_same_rows(audit_df.select("run_time", "count"), [(DAYS[0], 4), (DAYS[1], 6)])
    with pytest.raises(ValueError, match="after"):
        run_lakehouse(store, sources, DAYS[0])


def test_duplicate_lookup_id_fails_run_until_fixed(store, delivery, sources):
    cuisines_file = delivery / "map_cuisines.json"
    cuisines_file.write_text(
        serialize_lookup("map_cuisines", [(1, "Soups"), (1, "Stews")])
    )
    with pytest.raises(IntegrityError, match="map_cuisines lists id 1 2 times"):
        run_lakehouse(store, sources, DAYS[0])
    assert not any(map(store.exists, [silver.WIDE_ORDERS, *LOOKUP_SCHEMAS]))

    cuisines_file.write_text(serialize_lookup("map_cuisines"))
    assert run_lakehouse(store, sources, DAYS[0]).row_counts[silver.WIDE_ORDERS] == 4


def test_quality_gate_rejects_whole_files_and_corrections_persist_after_rerun(
    spark, store, delivery, sources
):
    refresh.write_changed_lookups(
        {name: make_table_df(spark, name) for name in LOOKUP_SCHEMAS}, store
    )
    (delivery / "map_order_statuses.json").write_text("[]")
    (delivery / "map_cuisines.json").write_text(
        serialize_lookup("map_cuisines", [(1, "Stews")])
    )
    for name, customer_id in (("sound", "c2"), ("mistaken", "c3")):
        fields = {"customer_id": customer_id, "order_timestamp": "2025-03-30T12:00:00"}
        batch = [
            order(order_id=f"{n}", order_status_id=2 - (n > 0), **fields)
            for n in range(10)
        ]
        (delivery / "bulk_orders" / f"{name}.json").write_text(json.dumps(batch))
    run_lakehouse(store, sources, DAYS[0], gated=True)
    assert dict(collect_rows(store.read(bronze.REJECTED_FILES))) == {
        "first.json": "cancellation_rate",
        "map_order_statuses.json": "no_entries",
        "map_restaurants.json": "null_fields",
    }

    withdrawn_df = create_literal_df(
        spark, [["mistaken.json"], ["later.json"]], "file_path string"
    )
    corrections.withdraw_files(store, withdrawn_df, DAYS[0])
    corrections.erase_inactive_customer_pii(store, datetime(2025, 3, 30, 12), DAYS[0])
    (delivery / "bulk_orders" / "later.json").write_text(json.dumps([order()]))
    run_lakehouse(store, Sources(sources.topic, sources.bulk, {}), DAYS[1])

    grouped = store.read(silver.WIDE_ORDERS).groupBy(
        "customer_id", "customer_name", "cuisine_type"
    )
    expected = [
        ("c1", None, "Stews", 1),
        ("c2", "Ona Vell", "Stews", 10),
        (None, None, None, 1),
    ]
    assert_same_rows(grouped.count(), expected)
    customers_df = store.read("dim_customer").select("customer_id", "customer_name")
    assert_same_rows(customers_df, [("c1", None), ("c2", "Ona Vell")])
    raw_rows = sorted(
        collect_rows(store.read(bronze.RAW_MESSAGES).select("msg_offset", "msg_value"))
    )
    redacted_order = order(order_id="c", **dict.fromkeys(corrections.PII_FIELDS))
    assert [payload and json.loads(payload) for _, payload in raw_rows] == [
        redacted_order,
        None,
    ]

    store.replace(
        gold.FACT_ORDERS, store.read(gold.FACT_ORDERS).filter("order_id IS NOT NULL")
    )
    assert [count for _, count in sorted(collect_rows(layer_counts(store)))] == [
        10,
        11,
        12,
        12,
    ]
