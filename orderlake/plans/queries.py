"""End-to-end jobs that build the lakehouse layers from a folder of input tables.

Each job takes a Spark session and the input folder. Jobs that write use a scratch store and
return the stored result.
"""

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    inline,
    isnull,
    json_object_keys,
    lit,
    struct,
    when,
)

from orderlake.analytics.reports import order_details
from orderlake.functions.columns import count_nulls, sum_or_zero
from orderlake.functions.exact import to_cents, to_dollars
from orderlake.functions.times import timestamp_literal, to_micros
from orderlake.operators.summaries import union_with_label
from orderlake.plans import (
    bronze,
    corrections,
    gold,
    maintenance,
    outbound,
    refresh,
    silver,
)
from orderlake.plans.archive import RUN_TIME
from orderlake.plans.lakehouse import Sources, run_lakehouse
from orderlake.quality.checks import LAYERS
from orderlake.schemas import (
    JSON_SOURCE_SCHEMAS,
    LOOKUP_SCHEMAS,
    MESSAGE_KEY,
    ORDER_COLUMNS,
    lookup_key,
)
from orderlake.session import create_literal_df, run_concurrently
from orderlake.sources.files import original_path, write_files
from orderlake.sources.json_files import JsonSource
from orderlake.sources.manifest import read_manifest
from orderlake.sources.scratch import materialize, scratch_folder
from orderlake.sources.store import Store
from orderlake.sources.tables import InputTables
from orderlake.sources.topic import FolderTopic, open_topic

# The first run of the restart job only sees data that arrived before this cutoff.
FIRST_RUN_CUTOFF = datetime(2025, 3, 24)

# Inclusive range of arrival dates whose files are rolled back.
WITHDRAWN_DAYS = (date(2025, 3, 22), date(2025, 3, 27))

# Customers who have ordered since this time are excluded from PII erasure.
ACTIVE_SINCE = datetime(2025, 3, 18)


def _split_messages_at_midpoint(tables: InputTables) -> list[DataFrame]:
    """Split the messages into two batches at the midpoint of their timestamp range."""
    arrival = to_micros("msg_timestamp")
    min_ts, max_ts = (
        tables.read("order_messages").agg(F.min(arrival), F.max(arrival)).first()
    )
    messages = tables.messages()
    is_early = arrival < ((min_ts or 0) + (max_ts or 0)) // 2
    return [messages.filter(is_early), messages.filter(~is_early)]


def _extract_files(files: DataFrame) -> str:
    """Extract archived files into a new scratch folder and return its path."""
    folder = scratch_folder(files.sparkSession, "delivery")
    write_files(files, folder)
    return folder


def _build_dimension(name: str, tables: InputTables) -> DataFrame:
    """Build and store one dimension from the bulk history."""
    dimension = gold.SCD1_DIMENSIONS[name].derive(tables.orders(), tables.read)
    return Store.scratch(tables.spark).replace(name, dimension)


def _zones_with_orders(tables: InputTables) -> DataFrame:
    return gold.ZONE_DIM.derive(tables.orders(), tables.read)


def payload_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Return each message's envelope with its payload decoded as text."""
    return bronze.with_payload_text(InputTables(spark, folder).read("order_messages"))


def bronze_message_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the topic into ``orders_raw``, restarting the stream halfway through."""
    store = Store.scratch(spark)
    topic = open_topic({"folder": scratch_folder(spark, "topic")})
    for batch in _split_messages_at_midpoint(InputTables(spark, folder)):
        topic.replay(batch)
        bronze.ingest_messages(topic.stream(spark), store).awaitTermination()
    return store.read(bronze.RAW_MESSAGES)


def bronze_bulk_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load a folder of JSON files into ``bulk_orders``, quarantining malformed files."""
    landing_dir = _extract_files(InputTables(spark, folder).order_files())
    return bronze.load_bulk_orders(Store.scratch(spark), JsonSource(landing_dir))


def bronze_lookup_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the six lookup files and count each table's rows, distinct ids and null values."""
    lookup_dir = _extract_files(InputTables(spark, folder).lookup_files())
    sources = {name: JsonSource(f"{lookup_dir}/{name}.json") for name in LOOKUP_SCHEMAS}
    null_metrics = create_literal_df(
        spark,
        [(None, None, None)],
        "row_count bigint, distinct_ids bigint, null_values bigint",
    )
    metrics = dict.fromkeys(LOOKUP_SCHEMAS, null_metrics)
    for name, lookup in bronze.load_lookups(Store.scratch(spark), sources).items():
        metrics[name] = lookup.agg(
            count("*").alias("row_count"),
            count_distinct(lookup_key(name)).alias("distinct_ids"),
            sum_or_zero(count_nulls(lookup.columns)).alias("null_values"),
        )
    return union_with_label(metrics, "table_name")


def manifest_load(spark: SparkSession, folder: str) -> DataFrame:
    """Copy and load the sources listed in the manifest, and report each one's load status."""
    tables = InputTables(spark, folder)
    store = Store.scratch(spark)
    bulk_path = concat(lit(f"{bronze.BULK_ORDERS}/"), "file_path").alias("file_path")
    bulk = tables.order_files().select(bulk_path, "file_text")
    other_files = tables.lookup_files().filter(
        col("file_path") != f"{bronze.BULK_ORDERS}.json"
    )
    return bronze.load_manifest(
        other_files.unionByName(bulk), store, scratch_folder(spark, "raw")
    )


def order_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parse stored messages into typed orders, keeping each message's topic position."""
    parsed = silver.parse_orders(
        InputTables(spark, folder).messages(), keep=MESSAGE_KEY
    )
    return parsed.drop("has_wrong_type")


def order_union(spark: SparkSession, folder: str) -> DataFrame:
    """Union live and bulk orders into one batch of staged orders."""
    tables = InputTables(spark, folder)
    return silver.stage_orders(tables.messages(), tables.orders())


def order_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich the bulk history with all six lookups without storing the result."""
    tables = InputTables(spark, folder)
    return silver.enrich_orders(tables.orders(), tables.lookups())


def silver_staging_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream raw messages and bulk orders into ``stg_orders``, with a restart halfway through."""
    tables = InputTables(spark, folder)
    store = Store.scratch(spark)
    for batch in _split_messages_at_midpoint(tables):
        store.append(bronze.RAW_MESSAGES, batch)
        messages = store.stream(bronze.RAW_MESSAGES)
        bulk = tables.stream(bronze.BULK_ORDERS)
        silver.start_staging(messages, bulk, store).awaitTermination()
    return store.read(silver.STAGED_ORDERS)


def silver_obt_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the wide table from all live and bulk orders, enriched with the six lookups."""
    tables = InputTables(spark, folder)
    staged = silver.stage_orders(tables.messages(), tables.spread(bronze.BULK_ORDERS))
    return silver.build_wide_table(staged, tables.lookups(), Store.scratch(spark))


def gold_star_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the full star schema and return the stored facts joined to their dimensions."""
    star = gold.build_star_schema(
        silver_obt_build(spark, folder), Store.scratch(spark), RUN_TIME
    )
    return order_details(star)


def gold_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally load bulk, then live orders into the star schema, and return order details."""
    tables = InputTables(spark, folder)
    store = Store.scratch(spark)
    refresh.write_changed_lookups(tables.lookups(), store)
    for orders in (
        tables.spread(bronze.BULK_ORDERS),
        silver.parse_orders(tables.messages()),
    ):
        store.append(silver.STAGED_ORDERS, orders.select(*ORDER_COLUMNS))
        refresh.refresh_star_schema(store, RUN_TIME)
    return order_details(store.read_all([gold.FACT_ORDERS, *gold.DIMENSIONS]))


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Build the twenty-column fact table from the bulk history."""
    facts = gold.fact_orders(InputTables(spark, folder).spread(bronze.BULK_ORDERS))
    return Store.scratch(spark).replace(gold.FACT_ORDERS, facts)


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customer dimension with each customer's latest name and contact details."""
    return _build_dimension("dim_customer", InputTables(spark, folder))


def dim_driver(spark: SparkSession, folder: str) -> DataFrame:
    """Build the driver dimension with each driver's latest name, rating and phone."""
    return _build_dimension("dim_driver", InputTables(spark, folder))


def dim_restaurant(spark: SparkSession, folder: str) -> DataFrame:
    """Build the dimension of restaurants with orders, taking cuisine from the latest order."""
    return _build_dimension("dim_restaurant", InputTables(spark, folder))


def dim_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Build the payment dimension from the payment methods used in orders."""
    return _build_dimension("dim_payment", InputTables(spark, folder))


def dim_order_status(spark: SparkSession, folder: str) -> DataFrame:
    """Build the status dimension from distinct order status and cancellation reason pairs."""
    return _build_dimension("dim_order_status", InputTables(spark, folder))


def dim_location_initial(spark: SparkSession, folder: str) -> DataFrame:
    """Run the initial SCD2 location load, creating one open version per zone with orders."""
    zones = _zones_with_orders(InputTables(spark, folder))
    return gold.refresh_locations(zones, Store.scratch(spark), RUN_TIME)


def dim_location_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the current zones into the existing SCD2 location history."""
    tables = InputTables(spark, folder)
    store = Store.scratch(spark)
    store.replace(gold.DIM_LOCATION, tables.read("stored_locations"))
    return gold.refresh_locations(_zones_with_orders(tables), store, RUN_TIME)


def dim_location_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Repair duplicate versions in the location history that make reports double-count orders."""
    store = Store.scratch(spark)
    store.replace(
        gold.DIM_LOCATION, InputTables(spark, folder).read("stored_locations")
    )
    return gold.repair_location_history(store)


def dim_location_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the SCD2 location history from all zone snapshots."""
    snapshots = InputTables(spark, folder).read("zone_snapshots")
    return gold.rebuild_location_history(snapshots, Store.scratch(spark))


def fact_orders_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert live messages into the bulk history in two batches, keeping one fact per order id."""
    tables = InputTables(spark, folder)
    store = Store.scratch(spark)
    maintenance.init_current_facts(tables.orders(), store)
    for batch in _split_messages_at_midpoint(tables):
        maintenance.upsert_messages(batch, store)
    return store.read(maintenance.CURRENT_FACTS).drop("arrival")


def late_orders_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill late files into the date-partitioned fact table and report growth per date."""
    tables = InputTables(spark, folder)
    store = Store.scratch(spark)
    before = maintenance.write_facts_by_date(tables.orders(), store)
    after = maintenance.backfill_late_files(tables.order_files(), store)
    return maintenance.growth_by_date(before, after)


def obt_lookup_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orders affected by incoming restaurant and zone lookups, with their new values."""
    tables = InputTables(spark, folder)
    old = tables.lookups("map_restaurants", "map_delivery_zones")
    new = {
        name: maintenance.resolve_lookup_snapshot(
            tables.lookup_files(), name, old[name]
        )
        for name in old
    }
    return maintenance.find_orders_affected_by_lookups(tables.orders(), old, new)


def message_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the bulk history to a topic, then read back and parse the messages."""
    topic = open_topic({"folder": scratch_folder(spark, "topic")})
    outbound.publish_orders(
        InputTables(spark, folder).spread(bronze.BULK_ORDERS), topic
    )
    field_count = array_size(json_object_keys(col("msg_value").cast("string")))
    messages = topic.read(spark).withColumn("field_count", field_count)
    return silver.parse_orders(messages, keep=["field_count"]).select(
        *ORDER_COLUMNS, "field_count"
    )


def json_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export orders and lookups as JSON, then read them back via the manifest and profile them."""
    tables = InputTables(spark, folder)
    export_dir = scratch_folder(spark, "delivery")
    outbound.export_json(
        spark, {name: tables.spread(name) for name in JSON_SOURCE_SCHEMAS}, export_dir
    )
    metrics = {}
    for name, source in read_manifest(spark, export_dir).items():
        df = source.read(spark, JSON_SOURCE_SCHEMAS[name])
        metrics[name] = (
            df.groupBy(*df.columns)
            .count()
            .agg(
                sum_or_zero("count").alias("row_count"),
                count("*").alias("distinct_rows"),
                sum_or_zero(count_nulls(df.columns) * col("count")).alias(
                    "null_values"
                ),
            )
        )
    return union_with_label(metrics, "source_name")


def lakehouse_full_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline on an empty store and return each table's row count and revenue."""
    tables = InputTables(spark, folder)
    store = Store.scratch(spark)
    landing_dir = scratch_folder(spark, "delivery")
    topic = FolderTopic(tables.path("order_messages"))
    source_tables = {name: tables.spread(name) for name in JSON_SOURCE_SCHEMAS}
    outbound.export_json(spark, source_tables, landing_dir, compressed=True)
    audit_result = run_lakehouse(
        store, Sources.from_manifest(spark, landing_dir, topic), RUN_TIME
    )

    amounts = {name: store.read(name).select("total_amount") for name in LAYERS}
    revenue = to_dollars(F.sum(to_cents("total_amount"))).alias("total_revenue")
    revenues = (
        union_with_label(amounts, "table_name").groupBy("table_name").agg(revenue)
    )
    counts = create_literal_df(
        spark, audit_result.row_counts.items(), "table_name string, row_count bigint"
    )
    return counts.join(revenues, "table_name", "left")


def lakehouse_restart_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the pipeline three times on one store: with early input, all input and no new input."""
    tables = InputTables(spark, folder)
    store_root = scratch_folder(spark, "store")
    lookup_dir = scratch_folder(spark, "lookups")
    inbox = scratch_folder(spark, "inbox")
    outbound.export_json(spark, tables.lookups(), lookup_dir)
    topic = FolderTopic(scratch_folder(spark, "topic"))
    sources = Sources(topic, JsonSource(inbox), read_manifest(spark, lookup_dir))

    def publish_inputs(early: bool) -> None:
        cutoff = timestamp_literal(FIRST_RUN_CUTOFF)
        messages = tables.messages().filter((col("msg_timestamp") < cutoff) == early)
        files = tables.order_files().filter((col("arrived_at") < cutoff) == early)
        run_concurrently(
            spark, [partial(topic.replay, messages), partial(write_files, files, inbox)]
        )

    bronze_tables = (bronze.RAW_MESSAGES, bronze.BULK_ORDERS)
    output_tables = (
        silver.STAGED_ORDERS,
        gold.FACT_ORDERS,
        "dim_customer",
        "dim_driver",
        gold.DIM_LOCATION,
    )
    run_metrics, previous_counts = [], dict.fromkeys(bronze_tables, 0)
    for run_number in (1, 2, 3):
        if run_number < 3:
            publish_inputs(early=run_number == 1)
        run_time = RUN_TIME + timedelta(days=run_number - 1)
        counts = run_lakehouse(Store(spark, store_root), sources, run_time).row_counts
        ingested_counts = [
            counts[name] - previous_counts[name] for name in bronze_tables
        ]
        run_metrics.append(
            (run_number, *ingested_counts, *(counts[name] for name in output_tables))
        )
        previous_counts = counts
    return create_literal_df(
        spark,
        run_metrics,
        "run_number int, new_messages bigint, new_file_orders bigint, staged_rows bigint,"
        " fact_rows bigint, customers bigint, drivers bigint, location_versions bigint",
    )


def _seeded_store(tables: InputTables) -> Store:
    """Create a scratch store seeded with the archived lookups and bulk history for a first run."""
    store = Store.scratch(tables.spark)
    null_path = lit(None).cast("string")
    history = tables.spread(bronze.BULK_ORDERS).withColumn("file_path", null_path)
    store.append(bronze.BULK_ORDERS, history, "history")
    refresh.write_changed_lookups(tables.lookups(), store)
    return store


def lakehouse_gated_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the new lookups and order files that pass validation, and return all orders."""
    tables = InputTables(spark, folder)
    empty_dir = scratch_folder(spark, "nothing")
    store = _seeded_store(tables)
    topic = FolderTopic(empty_dir)
    run_lakehouse(store, Sources(topic, JsonSource(empty_dir), {}), RUN_TIME)

    lookup_dir = _extract_files(tables.lookup_files())
    inbox = _extract_files(tables.order_files())
    lookups = {name: JsonSource(f"{lookup_dir}/{name}.json") for name in LOOKUP_SCHEMAS}
    sources = Sources(topic, JsonSource(inbox), lookups)
    run_lakehouse(store, sources, RUN_TIME + timedelta(days=1), gated=True)
    return store.read(silver.WIDE_ORDERS).select(
        original_path("file_path").alias("file_path"),
        *(
            "order_id",
            "total_amount",
            "restaurant_name",
            "cuisine_type",
            "payment_method",
        ),
        *("order_status", "zone_name", "region", "cancellation_reason"),
    )


def lakehouse_load_rollback(spark: SparkSession, folder: str) -> DataFrame:
    """Load all order files, roll back six days of them, and report the impact per customer."""
    tables = InputTables(spark, folder)
    topic = FolderTopic(scratch_folder(spark, "topic"))
    store = _seeded_store(tables)
    inbox = scratch_folder(spark, "inbox")
    landed = write_files(tables.order_files(), inbox)
    run_lakehouse(store, Sources(topic, JsonSource(inbox), {}), RUN_TIME)

    def snapshot_customers() -> DataFrame:
        fact_counts = store.read(gold.FACT_ORDERS).groupBy("customer_id").count()
        contacts = struct(*gold.CUSTOMER_DIM.attributes).alias("contacts")
        customers = store.read("dim_customer").select("customer_id", contacts)
        return materialize(fact_counts.join(customers, "customer_id", "left"))

    before = snapshot_customers()
    arrival_date = col("arrived_at").cast("date")
    rollback_files = tables.read("order_files").filter(
        arrival_date.between(*WITHDRAWN_DAYS)
    )
    paths = landed.join(rollback_files, "file_path").select(
        col("stored_path").alias("file_path")
    )
    corrections.withdraw_files(store, paths, RUN_TIME)
    after = snapshot_customers()
    return before.join(
        after, before.customer_id.eqNullSafe(after.customer_id), "left"
    ).select(
        before.customer_id,
        before["count"].alias("facts_before"),
        coalesce(after["count"], lit(0)).alias("facts_after"),
        after.contacts.isNotNull().alias("in_dimension"),
        before.contacts.customer_email.alias("email_before"),
        *(after.contacts[name].alias(name) for name in gold.CUSTOMER_DIM.attributes),
    )


def lakehouse_customer_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Erase inactive customers' PII and count the non-null PII values before and after."""
    tables = InputTables(spark, folder)
    bulk_source = JsonSource(scratch_folder(spark, "inbox"))
    store = _seeded_store(tables)
    topic = FolderTopic(tables.path("order_messages"))
    run_lakehouse(store, Sources(topic, bulk_source, {}), RUN_TIME)

    def count_pii_values(df: DataFrame) -> DataFrame:
        pii_cols = [name for name in corrections.PII_FIELDS if name in df.columns]
        return df.select(
            "customer_id", (len(pii_cols) - count_nulls(pii_cols)).alias("values")
        )

    typed_tables = (
        bronze.BULK_ORDERS,
        silver.STAGED_ORDERS,
        silver.WIDE_ORDERS,
        "dim_customer",
    )
    pii_tables = (*typed_tables, bronze.RAW_MESSAGES)

    # Keep one row per customer across all tables until the final step, as the id dominates row size.
    def aggregate_table(name: str) -> Column:
        pii_count = when(col("table_name") == name, col("values"))
        return struct(
            count(pii_count).alias("rows"), F.sum(pii_count).alias("values")
        ).alias(name)

    def snapshot_pii_counts() -> DataFrame:
        stored = store.read_all(typed_tables)
        stored[bronze.RAW_MESSAGES] = silver.parse_orders(
            store.read(bronze.RAW_MESSAGES)
        )
        counts = union_with_label(
            {name: count_pii_values(df) for name, df in stored.items()}, "table_name"
        )
        return materialize(
            counts.groupBy("customer_id").agg(*map(aggregate_table, pii_tables))
        )

    def compare_counts(name: str) -> Column:
        def sum_metric(state: str, metric: str) -> Column:
            return sum_or_zero(when(col("state") == state, col(name)[metric]))

        return struct(
            lit(name).alias("table_name"),
            sum_metric("before", "rows").alias("rows_before"),
            sum_metric("after", "rows").alias("row_count"),
            sum_metric("before", "values").alias("values_before"),
            sum_metric("after", "values").alias("values_after"),
        )

    before = snapshot_pii_counts()
    corrections.erase_inactive_customer_pii(store, ACTIVE_SINCE, RUN_TIME)
    snapshots = union_with_label(
        {"before": before, "after": snapshot_pii_counts()}, "state"
    )
    compared = snapshots.groupBy("customer_id").agg(
        array(*map(compare_counts, pii_tables)).alias("tables")
    )
    active = corrections.active_customers(
        store.read(silver.STAGED_ORDERS), ACTIVE_SINCE
    )
    return (
        compared.join(active, "customer_id", "left")
        .select("customer_id", isnull("is_active").alias("lapsed"), inline("tables"))
        .filter("rows_before + row_count > 0")
        .select(
            "table_name",
            "customer_id",
            "lapsed",
            "row_count",
            "values_before",
            "values_after",
        )
    )
