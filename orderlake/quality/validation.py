"""Data contracts for orders, lookups and incoming batches."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    col,
    count_distinct,
    count_if,
    explode,
    greatest,
    length,
    lit,
    replace,
    when,
)

from orderlake.functions import orders as order
from orderlake.functions.columns import is_true, present
from orderlake.functions.json_text import decode_array
from orderlake.operators.summaries import count_matches, union_with_label
from orderlake.quality.checks import has_parent, with_parent_flag
from orderlake.schemas import ORDER_SCHEMA, lookup_key, only

# The fields that must be non-null in every order.
REQUIRED_FIELDS = (
    "order_id",
    "customer_id",
    "driver_id",
    "restaurant_id",
    "cuisine_id",
    "zone_id",
    "payment_method_id",
    "order_status_id",
    "cancellation_reason_id",
    "customer_name",
    "customer_email",
    "order_timestamp",
    "pickup_timestamp",
    "delivery_timestamp",
    "food_cost",
    "delivery_fee",
    "total_amount",
)

# Maps each rule name to its column and the inclusive range agreed with producers.
VALID_RANGES = {
    "driver_rating_range": ("driver_rating", (3.5, 5)),
    "item_count_range": ("item_count", (1, 6)),
    "delivery_minutes_range": ("delivery_time_minutes", (8, 40)),
    "latitude_range": ("delivery_latitude", order.LATITUDE_RANGE),
    "longitude_range": ("delivery_longitude", order.LONGITUDE_RANGE),
}

# The lookups used to validate an order's foreign keys.
VALIDATION_LOOKUPS = ("map_restaurants", "map_delivery_zones", "map_payment_methods")

# The expected row count for a complete snapshot of each lookup.
EXPECTED_LOOKUP_SIZES = {
    "map_restaurants": 240,
    "map_cuisines": 6,
    "map_payment_methods": 4,
    "map_order_statuses": 3,
    "map_delivery_zones": 60,
    "map_cancellation_reasons": 4,
}

# A valid batch has a cancellation rate strictly between these percentages.
CANCELLED_PERCENT_RANGE = (5, 18)


def _order_rules() -> dict[str, Column]:
    order_id = col("order_id")
    reason = col("cancellation_reason_id")
    hyphen_count = length(order_id) - length(replace(order_id, lit("-")))
    return {
        "required_fields": present(*REQUIRED_FIELDS),
        "order_id_shape": (length(order_id) == 36) & (hyphen_count == 4),
        "known_restaurant": has_parent("restaurant_id"),
        "known_zone": has_parent("zone_id"),
        "known_payment": has_parent("payment_method_id"),
        "positive_total": col("total_amount") > 0,
        "positive_food": col("food_cost") > 0,
        "positive_fee": col("delivery_fee") > 0,
        **{
            rule: col(name).between(*bounds)
            for rule, (name, bounds) in VALID_RANGES.items()
        },
        "cancelled_has_reason": (
            ~is_true(order.is_cancelled()) | reason.isin(*order.CANCELLATION_REASONS)
        ),
        "delivered_has_no_reason": ~is_true(order.is_delivered())
        | (reason == order.NOT_CANCELLED),
    }


def validate_orders(orders: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Count the orders that violate each ``rule``. A null fails any rule that tests it."""
    for name in VALIDATION_LOOKUPS:
        orders = with_parent_flag(orders, lookups[name], lookup_key(name))
    violations = {
        rule: ~is_true(condition) for rule, condition in _order_rules().items()
    }
    return count_matches(orders, violations, "rule")


def validate_lookups(
    lookups: Mapping[str, DataFrame],
    expected_sizes: Mapping[str, int] = EXPECTED_LOOKUP_SIZES,
) -> DataFrame:
    """Count the missing, extra or invalid rows per ``rule`` in a snapshot of the six lookups."""
    ids = {
        name: df.select(col(lookup_key(name)).alias("id"))
        for name, df in lookups.items()
    }

    def row_count_diff(name: str) -> Column:
        return F.abs(count_if(col("lookup") == name) - expected_sizes[name])

    def count_duplicates(name: str) -> Column:
        lookup_id = when(col("lookup") == name, col("id"))
        return F.count(lookup_id) - count_distinct(lookup_id)

    id_results = union_with_label(ids, "lookup").agg(
        *(
            row_count_diff(name).alias(f"size_{name.removeprefix('map_')}")
            for name in expected_sizes
        ),
        count_duplicates("map_restaurants").alias("unique_restaurant_id"),
        count_duplicates("map_delivery_zones").alias("unique_zone_id"),
    )
    restaurants = lookups["map_restaurants"]
    restaurant_results = count_matches(
        with_parent_flag(restaurants, lookups["map_cuisines"], "cuisine_id"),
        {
            "restaurant_fields": ~present(*restaurants.columns),
            "known_cuisine": ~has_parent("cuisine_id"),
        },
        "rule",
    )
    return id_results.unpivot([], id_results.columns, "rule", "bad_rows").unionByName(
        restaurant_results
    )


def validate_batches(
    files: DataFrame, cancelled_percent_range: tuple[int, int] = CANCELLED_PERCENT_RANGE
) -> DataFrame:
    """Validate each incoming file, returning a ``passed`` flag and the underlying counts.

    Each file is already a single row, so no shuffle is needed. A file that is not a complete
    JSON array has null counts.
    """
    schema = only(ORDER_SCHEMA, ["order_id", "total_amount", "order_status_id"])
    batches = files.select(
        "file_path", explode(array(decode_array("file_text", schema))).alias("orders")
    )
    return with_batch_validation(batches, "orders", cancelled_percent_range).drop(
        "orders"
    )


def with_batch_validation(
    batches: DataFrame,
    column: str,
    cancelled_percent_range: tuple[int, int] = CANCELLED_PERCENT_RANGE,
) -> DataFrame:
    """Add the ``validate_batches`` counts and ``passed`` flag for a ``column`` of order arrays."""
    orders = col(column)
    size = array_size
    ids = array_compact(orders["order_id"])
    counts = {
        "order_count": size(orders),
        "null_ids": size(orders) - size(ids),
        "repeated_ids": size(ids) - size(array_distinct(ids)),
        "bad_totals": size(F.filter(orders, lambda x: ~is_true(x.total_amount > 0))),
        "cancelled": size(
            F.filter(orders, lambda x: x.order_status_id == order.CANCELLED)
        ),
    }
    batch_stats = batches.withColumns(
        {name: count.cast("long") for name, count in counts.items()}
    )
    low, high = (col("order_count") * percent for percent in cancelled_percent_range)
    cancelled = col("cancelled") * 100
    is_clean = greatest("null_ids", "repeated_ids", "bad_totals") == 0
    return batch_stats.withColumn(
        "passed", is_true(is_clean & (cancelled > low) & (cancelled < high))
    )
