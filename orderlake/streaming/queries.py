"""Run the streaming jobs to completion over a directory of input tables.

Each function streams the archived topic into a scratch store and returns the resulting table.
"""

from pyspark.sql import DataFrame, SparkSession

from orderlake.sources.store import Store
from orderlake.sources.tables import InputTables
from orderlake.streaming import customers, monitors, routing, scoring
from orderlake.streaming.runner import LiveAggregate


def _stream_messages(spark: SparkSession, folder: str) -> DataFrame:
    return InputTables(spark, folder).stream("order_messages")


def _run_aggregate_to_completion(
    table: LiveAggregate, aggregated: DataFrame
) -> DataFrame:
    store = Store.scratch(aggregated.sparkSession)
    table.start(aggregated, store).awaitTermination()
    return table.read(store)


def stream_order_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich incoming orders with the six lookup tables."""
    store = Store.scratch(spark)
    lookups = InputTables(spark, folder).lookups()
    routing.start_enrichment(
        _stream_messages(spark, folder), lookups, store
    ).awaitTermination()
    return store.read(routing.ENRICHED_ORDERS)


def stream_order_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Drop exact duplicate orders while keeping revisions."""
    store = Store.scratch(spark)
    routing.start_deduplication(
        _stream_messages(spark, folder), store
    ).awaitTermination()
    return store.read(routing.DISTINCT_ORDERS)


def stream_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Route messages by validity and return dead letters with their payload and failure reason."""
    store = Store.scratch(spark)
    routing.start_dead_letters(
        _stream_messages(spark, folder), store
    ).awaitTermination()
    return store.read(routing.DEAD_LETTERS)


def stream_customer_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the customer dimension from the bulk history, then upsert from the stream."""
    store = Store.scratch(spark)
    customers.merge_customers(InputTables(spark, folder).orders(), store)
    customers.start_customer_updates(
        _stream_messages(spark, folder), store
    ).awaitTermination()
    return store.read(customers.LIVE_CUSTOMERS).drop("last_order_id")


def stream_restaurant_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily order count, revenue and tips per restaurant."""
    restaurants = InputTables(spark, folder).read("map_restaurants")
    revenue = monitors.restaurant_revenue(_stream_messages(spark, folder), restaurants)
    return _run_aggregate_to_completion(monitors.RESTAURANT_REVENUE, revenue)


def stream_zone_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders and late arrivals per zone and 15-minute window."""
    return _run_aggregate_to_completion(
        monitors.ZONE_DEMAND, monitors.zone_demand(_stream_messages(spark, folder))
    )


def stream_cancellation_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Monitor cancellations per city over a one-hour sliding window."""
    zones = InputTables(spark, folder).read("map_delivery_zones")
    alerts = monitors.cancellation_alerts(_stream_messages(spark, folder), zones)
    return _run_aggregate_to_completion(monitors.CANCELLATION_ALERTS, alerts)


def stream_quality_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Count the messages that fail each row-level check per arrival hour."""
    restaurants = InputTables(spark, folder).read("map_restaurants")
    counts = monitors.quality_counts(_stream_messages(spark, folder), restaurants)
    return _run_aggregate_to_completion(monitors.QUALITY_COUNTS, counts)


def stream_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Track orders whose latest status differs from their initial status."""
    statuses = monitors.order_statuses(_stream_messages(spark, folder))
    return monitors.filter_status_changes(
        _run_aggregate_to_completion(monitors.ORDER_STATUSES, statuses)
    )


def stream_driver_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each driver's deliveries into shifts, with delivery count and tips per shift."""
    store = Store.scratch(spark)
    monitors.start_driver_shifts(
        _stream_messages(spark, folder), store
    ).awaitTermination()
    return monitors.DRIVER_SHIFTS.read(store)


def stream_order_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the bulk history, then score live orders for delivery time and cancellation risk."""
    history = InputTables(spark, folder).orders()
    store = Store.scratch(spark)
    delivery_model, cancellation_model = scoring.train_models(history)
    scoring.start_scoring(
        _stream_messages(spark, folder), delivery_model, cancellation_model, store
    ).awaitTermination()
    return store.read(scoring.SCORED_ORDERS)
