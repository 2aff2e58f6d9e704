"""Consistency audits within and across stored orders and dimensions."""

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    greatest,
    lead,
    lit,
    sha2,
    struct,
    trim,
    try_add,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, StringType

from orderlake.functions.columns import fingerprint, is_true, present, sum_or_zero
from orderlake.functions.exact import to_cents, to_dollars
from orderlake.functions.json_text import array_length
from orderlake.functions.orders import TAX_RATE, tax_cents, total_cents
from orderlake.functions.times import (
    add_minutes,
    parse_timestamp,
    format_timestamp,
    with_parsed_timestamps,
)
from orderlake.operators.sizes import materialize_if_large
from orderlake.operators.skew import join_per_key
from orderlake.operators.summaries import count_matches
from orderlake.schemas import ORDER_COLUMNS, STRING, LONG, build_schema
from orderlake.session import create_literal_df


def reprice_orders(orders: DataFrame, tax_rate: Decimal = TAX_RATE) -> DataFrame:
    """Recompute each order's tax and total, and compare the result with the charged total."""
    total = total_cents(tax_rate)
    return orders.select(
        "order_id",
        to_dollars(tax_cents(tax_rate)).alias("tax_amount"),
        to_dollars(total).alias("total_amount"),
        orders["total_amount"].alias("stated_total"),
        (total == to_cents(orders["total_amount"])).alias("total_matches"),
    )


def derive_timeline(orders: DataFrame) -> DataFrame:
    """Derive pickup and delivery times from the durations and compare with the reported times."""
    total_minutes = try_add("prep_time_minutes", "delivery_time_minutes")
    derived = with_parsed_timestamps(orders, placed_at="order_timestamp").withColumns(
        {
            "pickup": add_minutes("placed_at", "prep_time_minutes"),
            "door": add_minutes("placed_at", total_minutes),
        }
    )
    pickup_matches = parse_timestamp(orders["pickup_timestamp"]) == col("pickup")
    delivery_matches = parse_timestamp(orders["delivery_timestamp"]) == col("door")
    return derived.select(
        "order_id",
        "order_timestamp",
        format_timestamp("pickup").alias("pickup_timestamp"),
        format_timestamp("door").alias("delivery_timestamp"),
        is_true(pickup_matches & delivery_matches).alias("times_match"),
    )


def reconcile_origins(staged: DataFrame) -> DataFrame:
    """Reconcile bulk and live records per order id, counting rows and distinct versions.

    ``staged`` must have an ``origin`` column. Only a fingerprint of each record is shuffled,
    not its 31 fields.
    """
    versions = (
        staged.filter(present("order_id"))
        .select("order_id", "origin", fingerprint(ORDER_COLUMNS).alias("version"))
        .groupBy("order_id", "version.high", "version.low")
        .agg(
            *(
                count_if(col("origin") == origin).alias(origin)
                for origin in ("bulk", "live")
            )
        )
    )
    orders = versions.groupBy("order_id").agg(
        F.sum("bulk").alias("bulk_rows"),
        F.sum("live").alias("live_rows"),
        F.count("*").alias("versions"),
    )
    return orders.withColumn(
        "verdict",
        when(col("live_rows") == 0, "bulk_only")
        .when(col("bulk_rows") == 0, "live_only")
        .when(col("versions") == 1, "same")
        .otherwise("different"),
    )


def count_field_conflicts(staged: DataFrame) -> DataFrame:
    """For each order field, count the order ids whose rows have conflicting values.

    Fingerprints identify the few orders with multiple versions; only those are compared by field.
    """
    revised = reconcile_origins(staged).filter("versions > 1").select("order_id")
    fields = [name for name in ORDER_COLUMNS if name != "order_id"]
    # Comparing hashes keeps the aggregate in whole-stage codegen and treats null as a value.
    conflict_flags = (
        (F.min(xxhash64(name)) != F.max(xxhash64(name))).alias(name) for name in fields
    )
    conflicts = (
        join_per_key(staged, revised, ["order_id"], "inner")
        .groupBy("order_id")
        .agg(*conflict_flags)
    )
    counts = count_matches(
        conflicts, {name: col(name) for name in fields}, "field_name"
    )
    return counts.withColumnRenamed("bad_rows", "revised_orders")


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return the non-empty bulk order files whose content is identical to an earlier file's.

    Ingestion tracks files by path, so it would load them again. Only digests are shuffled.
    """
    digests = materialize_if_large(
        files.select(
            sha2("file_text", 256).alias("digest"),
            "arrived_at",
            "file_path",
            explode(array(array_length("file_text").cast("long"))).alias("order_count"),
        ).filter("order_count > 0")
    )
    earliest_path = F.min(struct("arrived_at", "file_path"))["file_path"].alias(
        "original_path"
    )
    originals = digests.groupBy("digest").agg(
        earliest_path, F.count("*").alias("copies")
    )
    return (
        join_per_key(digests, originals.filter("copies > 1"), ["digest"], "inner")
        .filter("file_path != original_path")
        .select("file_path", "arrived_at", "original_path", "order_count")
    )


def audit_history(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count gaps, overlaps, empty intervals and inconsistent current flags per SCD2 key."""
    start = col("effective_from")
    end = col("effective_to")
    window = Window.partitionBy(*keys).orderBy(start, end.asc_nulls_last())
    versions = history.filter(present(*keys)).withColumn(
        "next_start", lead(start).over(window)
    )
    violation_counts = {
        "gaps": count_if(end < col("next_start")),
        "overlaps": count_if(
            present("next_start") & ~is_true(end <= col("next_start"))
        ),
        "empty_spans": count_if(end <= start),
        "wrong_flags": count_if(col("is_current") != end.isNull()),
    }
    is_valid = (greatest(*violation_counts.values()) == 0) & (
        count_if("is_current") == 1
    )
    return versions.groupBy(*keys).agg(
        F.count("*").alias("version_count"),
        *(count.alias(name) for name, count in violation_counts.items()),
        is_valid.alias("is_sound"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, blank count, exact distinct count and numeric range.

    Columns of the same type are profiled together, so each is read once and keeps its type.
    """
    columns_by_type = {}
    for field in df.schema:
        columns_by_type.setdefault(field.dataType, []).append(field.name)
    profiles = (
        _profile_same_type_columns(df, columns) for columns in columns_by_type.values()
    )
    return reduce(DataFrame.unionByName, profiles)


def _profile_same_type_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    data_type = df.schema[columns[0]].dataType
    value_counts = (
        df.unpivot([], columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    zero_counts = create_literal_df(
        df.sparkSession,
        [(name, None, 0) for name in columns],
        build_schema(column_name=STRING, value=data_type, count=LONG),
    )
    value, count = col("value"), col("count")
    is_blank = trim(value) == "" if isinstance(data_type, StringType) else lit(False)
    numeric_value = (value if isinstance(data_type, NumericType) else lit(None)).cast(
        "double"
    )
    return (
        value_counts.unionByName(zero_counts)
        .groupBy("column_name")
        .agg(
            sum_or_zero(when(value.isNull(), count)).alias("null_count"),
            sum_or_zero(when(is_blank, count)).alias("blank_count"),
            F.count(value).alias("distinct_count"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
        )
    )
