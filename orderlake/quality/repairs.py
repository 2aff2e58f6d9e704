"""Repairs beyond key checks: detect duplicate purchases and impute missing zones."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, last, struct, when

from orderlake.functions.columns import is_true, present
from orderlake.functions.orders import placed_orders
from orderlake.functions.times import MINUTE, micros_between, period_start
from orderlake.models.places import COORDINATES, in_service_area
from orderlake.operators.nearest import find_nearest_labels
from orderlake.operators.skew import join_per_key
from orderlake.quality.checks import has_parent, with_parent_flag
from orderlake.sources.scratch import materialize

# Two orders are duplicates if they match on these columns and are placed within this window.
BASKET_KEY = ("customer_id", "restaurant_id", "delivery_address", "food_cost")
DUPLICATE_WINDOW = 10 * MINUTE


def find_duplicate_orders(
    orders: DataFrame, max_gap_micros: int = DUPLICATE_WINDOW
) -> DataFrame:
    """Sessionize orders by basket key and return each duplicate with its session's first order.

    A gap longer than ``max_gap_micros`` starts a new session. No such gap fits inside a time
    bucket of that length, so the window runs over buckets instead of individual orders.
    """
    bucketed_orders = materialize(
        placed_orders(orders.filter(present(*BASKET_KEY, "order_id")))
        .groupBy(*BASKET_KEY, "order_id")
        .agg(F.min("placed_at").alias("placed_at"))
        .withColumn("slot", period_start("placed_at", max_gap_micros))
    )
    buckets = bucketed_orders.groupBy(*BASKET_KEY, "slot").agg(
        F.min(struct("placed_at", "order_id")).alias("own_first"),
        F.max("placed_at").alias("last_at"),
        count("*").alias("orders"),
    )
    window = Window.partitionBy(*BASKET_KEY).orderBy("slot")
    gap = micros_between(lag("last_at").over(window), "own_first.placed_at")
    sessions = (
        buckets.withColumn(
            "opener", when(~is_true(gap <= max_gap_micros), col("own_first"))
        )
        .withColumn("first", last("opener", ignorenulls=True).over(window))
        .filter("orders > 1 OR opener IS NULL")
    )
    joined = join_per_key(
        bucketed_orders,
        sessions.select(*BASKET_KEY, "slot", "first"),
        [*BASKET_KEY, "slot"],
        "inner",
    )
    first_order_columns = (
        col("first")[name].alias(f"first_{name}") for name in ("order_id", "placed_at")
    )
    duplicates = joined.filter(col("order_id") != col("first.order_id"))
    return duplicates.select(*BASKET_KEY, "order_id", "placed_at", *first_order_columns)


def impute_zones(orders: DataFrame, zones: DataFrame) -> DataFrame:
    """Return orders with a null or unknown zone, imputing it from the nearest order with one."""
    latitude, longitude = map(col, COORDINATES)
    location = struct(latitude.alias("latitude"), longitude.alias("longitude"))
    columns = ("order_id", "zone_id", *COORDINATES)
    flagged = with_parent_flag(orders.select(*columns), zones, "zone_id")
    located = materialize(
        flagged.withColumn("place", when(in_service_area(), location))
    )
    unmatched = located.filter(~has_parent("zone_id"))
    matched = located.filter(has_parent("zone_id"))
    reference_points = matched.filter(present("place")).withColumn(
        "label", col("zone_id")
    )
    imputed = join_per_key(
        unmatched,
        find_nearest_labels(unmatched.filter(present("place")), reference_points),
        ["place"],
    )
    return imputed.select(*columns, "label", "km").toDF(
        *columns, "recovered_zone_id", "distance_km"
    )
