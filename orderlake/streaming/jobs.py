"""Run streaming jobs concurrently against one store.

Only raw ingestion reads from the broker. Every other job streams from the raw table with its own
checkpoint, so it can be added later, or fall behind, without losing messages.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderlake.plans import bronze, silver
from orderlake.quality.checks import require_unique_ids
from orderlake.schemas import LOOKUP_SCHEMAS, ORDER_SCHEMA
from orderlake.sources.filesystem import Location
from orderlake.sources.store import BATCH, Store
from orderlake.sources.tables import stream_parquet
from orderlake.sources.topic import Topic
from orderlake.streaming import customers, monitors, routing, scoring
from orderlake.streaming.runner import LiveAggregate, await_all

Job = Callable[[DataFrame, Store, str | None], StreamingQuery]


def _load_validated_lookups(store: Store, names: Iterable[str]) -> dict[str, DataFrame]:
    lookups = store.read_all(names)
    if lookups:
        require_unique_ids(lookups)
    return lookups


def _stream_bulk_orders(store: Store) -> DataFrame:
    """Stream the bulk order history. If it came from a full load, its files must not change."""
    store.declare(bronze.BULK_ORDERS, ORDER_SCHEMA)
    if BATCH in store.scan(bronze.BULK_ORDERS).columns:
        return store.stream(bronze.BULK_ORDERS)
    table_dir = Location(store.spark, store.path(bronze.BULK_ORDERS))
    manifest = Location(store.spark, store.progress_path("staged-bulk"))
    file_listing = str(table_dir.names())
    if not manifest.exists():
        manifest.write_text(file_listing)
    if manifest.read_text() != file_listing:
        raise ValueError(
            "bulk_orders has been replaced, so staging would take its rows twice"
        )
    return stream_parquet(store.spark, table_dir.path, ORDER_SCHEMA)


def _start_staging(
    messages: DataFrame, store: Store, every: str | None
) -> StreamingQuery:
    return silver.start_staging(messages, _stream_bulk_orders(store), store, every)


def _start_scoring(
    messages: DataFrame, store: Store, every: str | None
) -> StreamingQuery:
    return scoring.start_scoring(messages, *scoring.load_models(store), store, every)


def _start_enrichment(
    messages: DataFrame, store: Store, every: str | None
) -> StreamingQuery:
    return routing.start_enrichment(
        messages, _load_validated_lookups(store, LOOKUP_SCHEMAS), store, every
    )


def _make_monitor_job(
    table: LiveAggregate, aggregate_fn: Callable[..., DataFrame], *lookup_names: str
) -> Job:
    def start_monitor(
        messages: DataFrame, store: Store, every: str | None
    ) -> StreamingQuery:
        lookups = _load_validated_lookups(store, lookup_names).values()
        return table.start(aggregate_fn(messages, *lookups), store, every)

    return start_monitor


JOBS: dict[str, Job] = {
    "staging": _start_staging,
    "enrichment": _start_enrichment,
    "deduplication": routing.start_deduplication,
    "dead_letters": routing.start_dead_letters,
    "customers": customers.start_customer_updates,
    "restaurant_revenue": _make_monitor_job(
        monitors.RESTAURANT_REVENUE, monitors.restaurant_revenue, "map_restaurants"
    ),
    "zone_demand": _make_monitor_job(monitors.ZONE_DEMAND, monitors.zone_demand),
    "cancellation_alerts": _make_monitor_job(
        monitors.CANCELLATION_ALERTS, monitors.cancellation_alerts, "map_delivery_zones"
    ),
    "quality_counts": _make_monitor_job(
        monitors.QUALITY_COUNTS, monitors.quality_counts, "map_restaurants"
    ),
    "order_statuses": _make_monitor_job(
        monitors.ORDER_STATUSES, monitors.order_statuses
    ),
    "driver_shifts": monitors.start_driver_shifts,
    "scoring": _start_scoring,
}


def run_streams(
    topic: Topic, store: Store, job_names: Iterable[str], every: str | None = None
) -> None:
    """Ingest the topic and run the named ``JOBS`` until they all finish or one fails.

    Jobs use the lookup tables that are in the store when they start.
    """
    queries = [bronze.ingest_messages(topic.stream(store.spark), store, every)]
    try:
        if every is None:
            await_all(*queries)
        for name in job_names:
            queries.append(JOBS[name](store.stream(bronze.RAW_MESSAGES), store, every))
        await_all(*queries)
    finally:
        for query in queries:
            query.stop()
