"""Entry points that run data quality checks and audits on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number

from orderlake.operators.summaries import row_counts
from orderlake.plans import gold, silver
from orderlake.plans.archive import RUN_TIME, build_scratch_store
from orderlake.quality import audits, checks, messages, quarantine, repairs, validation
from orderlake.schemas import LOOKUP_SCHEMAS
from orderlake.session import create_literal_df
from orderlake.sources.json_files import parse_array_records, infer_field_types
from orderlake.sources.store import Store
from orderlake.sources.tables import InputTables


def quality_check_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Build and audit the star schema, record the results, and return the failed checks."""
    store = build_scratch_store(InputTables(spark, folder))
    result = checks.audit(store.read_all(checks.AUDITED_TABLES))
    result.record(store, RUN_TIME)
    return create_literal_df(
        spark, result.failures.items(), "check_result string, bad_rows bigint"
    )


def star_check_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star schema and write out every order id and zone id that fails a check."""
    return checks.write_check_evidence(build_scratch_store(InputTables(spark, folder)))


def layer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in the stored bulk, staging, wide and fact tables to detect data loss."""
    return checks.layer_counts(build_scratch_store(InputTables(spark, folder)))


def dimension_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each of the six stored dimensions to detect empty tables."""
    return row_counts(
        build_scratch_store(InputTables(spark, folder)).read_all(gold.DIMENSIONS),
        "dim_table",
    )


def check_null_key(spark: SparkSession, folder: str) -> DataFrame:
    """Count the orders with a null id; an empty result means the check passed."""
    return checks.failed_row_checks(
        InputTables(spark, folder).orders(), "null_order_id"
    )


def check_negative_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Count the orders with a negative total; an empty result means the check passed."""
    return checks.failed_row_checks(
        InputTables(spark, folder).orders(), "negative_total"
    )


def check_delivery_range(spark: SparkSession, folder: str) -> DataFrame:
    """Count the deliveries outside 1 to 180 minutes; an empty result means the check passed."""
    return checks.failed_row_checks(
        InputTables(spark, folder).orders(), "delivery_range"
    )


def check_rating_range(spark: SparkSession, folder: str) -> DataFrame:
    """Count the ratings outside 1 to 5; an empty result means the check passed."""
    return checks.failed_row_checks(InputTables(spark, folder).orders(), "rating_range")


def check_orphan_key(spark: SparkSession, folder: str) -> DataFrame:
    """For each of the six foreign keys, count the orders with no matching lookup row."""
    tables = InputTables(spark, folder)
    return checks.count_orphan_keys(tables.orders(), tables.lookups())


def check_scd2_current(spark: SparkSession, folder: str) -> DataFrame:
    """Return the zones that do not have exactly one current version."""
    history = InputTables(spark, folder).read("stored_locations")
    return checks.find_current_version_violations(history, ["zone_id"])


def check_duplicate_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return up to five duplicate order ids with their row counts."""
    return checks.duplicate_order_examples(InputTables(spark, folder).orders())


def validate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Count the violations of each rule in the order data contract."""
    tables = InputTables(spark, folder)
    lookups = tables.lookups(*validation.VALIDATION_LOOKUPS)
    return validation.validate_orders(tables.orders(), lookups)


def validate_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the incoming lookup snapshot before it is used for enrichment."""
    files = InputTables(spark, folder).lookup_files()
    return validation.validate_lookups(
        {
            name: parse_array_records(
                files.filter(col("file_path") == f"{name}.json"), schema
            )
            for name, schema in LOOKUP_SCHEMAS.items()
        }
    )


def validate_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the ids, totals and cancellation rate of each incoming file."""
    return validation.validate_batches(InputTables(spark, folder).order_files())


def order_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write valid and invalid orders separately; return the invalid ones with their violations."""
    tables = InputTables(spark, folder)
    store = Store.scratch(spark)
    staged = silver.stage_orders_materialized(
        tables.messages(), tables.orders(), with_origin=True
    )
    return quarantine.quarantine_orders(staged, tables.read("map_restaurants"), store)


def order_pricing(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute every order's tax and total, and compare the total with the one charged."""
    return audits.reprice_orders(InputTables(spark, folder).orders())


def order_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute every order's pickup and delivery times, and compare with the reported times."""
    return audits.derive_timeline(InputTables(spark, folder).orders())


def live_bulk_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Report each order id's origin (live, bulk or both) and whether its records match."""
    tables = InputTables(spark, folder)
    staged = silver.stage_orders(tables.messages(), tables.orders(), with_origin=True)
    return audits.reconcile_origins(staged)


def location_history_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each zone's SCD2 history for gaps, overlaps and inconsistencies."""
    return audits.audit_history(
        InputTables(spark, folder).read("stored_locations"), ["zone_id"]
    )


def order_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the nulls, blanks, distinct values and numeric range of each order history column."""
    return audits.profile_columns(InputTables(spark, folder).orders())


def bulk_schema_infer(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the columns and types of the incoming bulk files, numbered in name order."""
    fields = infer_field_types(InputTables(spark, folder).order_files())
    return fields.withColumn(
        "field_position", row_number().over(Window.orderBy("field_name"))
    )


def message_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report the topic's fields and value types per day, flagging those the schema would drop."""
    return messages.detect_schema_drift(InputTables(spark, folder).messages())


def topic_offset_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Detect missing messages from gaps in each partition's offsets."""
    return messages.find_offset_gaps(InputTables(spark, folder).read("order_messages"))


def topic_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the lag from order delivery to broker arrival, per partition and day."""
    return messages.compute_arrival_lag(InputTables(spark, folder).messages())


def order_revision_fields(spark: SparkSession, folder: str) -> DataFrame:
    """For each field, count the re-sent orders in which its value changed."""
    tables = InputTables(spark, folder)
    staged = silver.stage_orders_materialized(
        tables.messages(), tables.orders(), with_origin=True
    )
    return audits.count_field_conflicts(staged)


def bulk_file_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Find incoming files that duplicate an earlier file under a different path."""
    return audits.find_duplicate_files(InputTables(spark, folder).order_files())


def double_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders placed again within ten minutes under a different id, for refund review."""
    tables = InputTables(spark, folder)
    fields = (*repairs.BASKET_KEY, "order_id", "order_timestamp")
    return repairs.find_duplicate_orders(
        silver.stage_orders(tables.messages(), tables.orders(), fields)
    )


def order_zone_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Impute null or unknown zones from the nearest delivery with a valid zone."""
    tables = InputTables(spark, folder)
    fields = ("order_id", "zone_id", *repairs.COORDINATES)
    staged = silver.stage_orders(tables.messages(), tables.orders(), fields)
    return repairs.impute_zones(staged, tables.read("map_delivery_zones"))
