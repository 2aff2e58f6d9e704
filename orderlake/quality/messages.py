"""Topic-level audits for missing messages, arrival lag and schema drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    instr,
    lag,
    length,
    lit,
    ltrim,
    nullifzero,
    pmod,
    regexp_extract_all,
    reverse,
    shiftright,
    size,
    when,
)
from pyspark.sql.types import DataType

from orderlake.functions.columns import present
from orderlake.functions.json_text import field_kind, field_name, object_fields
from orderlake.functions.times import SECOND, micros_between, with_parsed_timestamps
from orderlake.operators.percentiles import exact_percentiles
from orderlake.plans.silver import parse_orders
from orderlake.schemas import DOUBLE, ORDER_SCHEMA, ORDER_COLUMNS, STRING, LONG

_PARTITION_KEY = ("topic", "msg_partition")

# Offsets are packed into bitmap words of 2**6 bits, then merged within buckets of 2**24 offsets.
_WORD_BITS = 6
_OFFSET_BUCKET_BITS = 24


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Count fields and value types per arrival date, and check them against the order schema."""
    fields = messages.select(
        col("msg_timestamp").cast("date").alias("arrival_date"),
        explode(object_fields(col("msg_value").cast("string"))).alias("field"),
    )
    field = col("field")
    counts = fields.groupBy(
        "arrival_date",
        field_name(field).alias("field_name"),
        field_kind(field).alias("value_kind"),
    ).agg(count("*").alias("message_count"))

    name = col("field_name")
    json_type = col("value_kind")

    def matches_type(data_type: DataType, *allowed_json_types: str) -> Column:
        declared_fields = [
            column.name for column in ORDER_SCHEMA if column.dataType == data_type
        ]
        return name.isin(declared_fields) & json_type.isin("null", *allowed_json_types)

    is_valid = (
        matches_type(STRING, "string")
        | matches_type(LONG, "integer")
        | matches_type(DOUBLE, "integer", "decimal")
    )
    status = (
        when(is_valid, "ok")
        .when(name.isin(*ORDER_COLUMNS), "wrong_type")
        .otherwise("unknown")
    )
    return counts.withColumn("verdict", status)


def compute_arrival_lag(messages: DataFrame) -> DataFrame:
    """Compute exact percentiles of delivery-to-broker lag in seconds, per partition and day.

    This is a lower bound on live table staleness. Future-dated orders have a negative lag.
    """
    orders = parse_orders(
        messages, ["delivery_timestamp"], keep=[*_PARTITION_KEY, "msg_timestamp"]
    )
    lags = with_parsed_timestamps(orders, delivered_at="delivery_timestamp").select(
        *_PARTITION_KEY,
        col("msg_timestamp").cast("date").alias("arrival_date"),
        micros_between("delivered_at", "msg_timestamp").alias("lag"),
    )
    keys = (*_PARTITION_KEY, "arrival_date")
    aliases = {50: "p50_seconds", 95: "p95_seconds", 100: "max_seconds"}
    return exact_percentiles(
        lags.filter(present("lag")), keys, "lag", list(aliases)
    ).select(
        *keys,
        col("size").alias("timed_messages"),
        *(
            (col(f"p{percentile}") / SECOND).alias(name)
            for percentile, name in aliases.items()
        ),
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Summarize the missing offset ranges in each topic partition.

    Sorting a partition's offsets would send them all to one task. Instead they are packed into
    64-bit bitmaps before the shuffle, and the resulting ranges are merged in two stages:
    within fixed-size buckets, then across buckets.
    """
    bucket = shiftright("first_offset", _OFFSET_BUCKET_BITS)
    bucket_ranges = _merge_offset_ranges(
        _bitmap_offset_ranges(messages).withColumn("stretch", bucket), "stretch"
    )
    missing_count = col("last_offset") - col("first_offset") - col("message_count") + 1
    return _merge_offset_ranges(bucket_ranges).select(
        *_PARTITION_KEY,
        "message_count",
        "first_offset",
        "last_offset",
        "gap_count",
        missing_count.alias("missing_offsets"),
        "longest_gap",
        "first_missing",
    )


def _bitmap_offset_ranges(messages: DataFrame) -> DataFrame:
    offset = col("msg_offset")
    bit_position = pmod(offset, lit(1 << _WORD_BITS)).cast("int")
    bitmaps = messages.groupBy(*_PARTITION_KEY, shiftright(offset, _WORD_BITS)).agg(
        count("*").alias("message_count"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        bit_or(call_function("shiftleft", lit(1).cast("long"), bit_position)).alias(
            "word"
        ),
    )
    # One bit per offset from first_offset to last_offset; 1 means the message was received.
    bit_string = ltrim(reverse(F.bin("word")), lit("0"))
    gaps = regexp_extract_all(bit_string, lit("0+"), 0)
    return bitmaps.withColumns(
        {
            "gap_count": size(gaps),
            "longest_gap": coalesce(length(array_max(gaps)), lit(0)),
            "first_missing": col("first_offset")
            + nullifzero(instr(bit_string, "0"))
            - 1,
        }
    )


def _merge_offset_ranges(ranges: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge offset ranges into one per group, also counting the gaps between them."""
    keys = (*_PARTITION_KEY, *extra_keys)
    expected = (
        lag("last_offset").over(Window.partitionBy(*keys).orderBy("first_offset")) + 1
    )
    gap = col("first_offset") - col("expected")
    first_missing = when(gap > 0, col("expected")).otherwise(col("first_missing"))
    return (
        ranges.withColumn("expected", expected)
        .groupBy(*keys)
        .agg(
            F.sum("message_count").alias("message_count"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            (F.sum("gap_count") + count_if(gap > 0)).alias("gap_count"),
            F.max(greatest("longest_gap", gap)).alias("longest_gap"),
            F.min(first_missing).alias("first_missing"),
        )
    )
