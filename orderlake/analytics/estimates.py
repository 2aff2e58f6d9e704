"""Approximate analytics using sketches, which trade a small, known error for bounded memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    xxhash64,
)

from orderlake.functions.columns import present
from orderlake.functions.orders import is_delivered, placed_orders
from orderlake.functions.times import week_start
from orderlake.operators.sizes import materialize_if_large
from orderlake.operators.sketches import BloomFilter, find_heavy_hitters
from orderlake.plans.silver import parse_orders
from orderlake.schemas import MESSAGE_KEY

# 2**14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_HLL_PRECISION = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000


def daily_customer_sketches(orders: DataFrame) -> DataFrame:
    """Compute the order count and a HyperLogLog ``sketch`` of customers per zone and day."""
    # Hash first so that empty IDs are counted; the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("customer_id"), _HLL_PRECISION)
    return (
        placed_orders(orders.filter(present("zone_id", "customer_id")))
        .groupBy("zone_id", col("placed_at").cast("date").alias("order_date"))
        .agg(count("*").alias("order_count"), sketch.alias("sketch"))
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate daily, weekly and overall distinct customers per zone."""
    period_starts = {
        "day": col("order_date"),
        "week": week_start("order_date"),
        "all": lit(None),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.cast("date").alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        sketches.select("*", inline(array(*periods)))
        .groupBy("zone_id", "grain", "period_start")
        .agg(
            F.sum("order_count").alias("order_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
        )
    )


def order_value_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate percentiles of delivered order totals per cuisine, without interpolation."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx("total_amount", probabilities, _QUANTILE_ACCURACY)
    return (
        orders.filter(is_delivered() & present("total_amount"))
        .groupBy("cuisine_id")
        .agg(count("*").alias("order_count"), quantiles.alias("values"))
        .select("*", posexplode("values").alias("at", "order_value"))
        .select(
            "cuisine_id",
            get(lit(list(percentiles)), "at").alias("percentile"),
            "order_count",
            "order_value",
        )
    )


def heavy_customers(orders: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Find accounts with at least ``1 / inverse_support`` of all orders, e.g. guests or offices."""
    heavy_hitters = find_heavy_hitters(orders, "customer_id", inverse_support)
    return heavy_hitters.withColumnsRenamed(
        {"count": "estimated_orders", "total": "total_orders"}
    )


def flag_seen_messages(messages: DataFrame, known_ids: BloomFilter) -> DataFrame:
    """Return messages that have an order ID, flagging Bloom filter matches as ``maybe_seen``."""
    orders = parse_orders(messages, ["order_id"], keep=MESSAGE_KEY).filter(
        present("order_id")
    )
    order_ids = materialize_if_large(orders.select(*MESSAGE_KEY, "order_id"))
    return known_ids.screen(order_ids, "order_id", "maybe_seen")
