"""Revenue from delivered orders by location, restaurant and time period."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    desc,
    explode,
    get,
    grouping_id,
    lag,
    lead,
    lit,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
)

from orderlake.functions.columns import is_true, present, sum_or_zero
from orderlake.functions.exact import to_cents, to_dollars
from orderlake.functions.orders import is_delivered, placed_orders
from orderlake.functions.times import parse_timestamp, week_start
from orderlake.operators.latest import max_row_per_key
from orderlake.operators.sizes import materialize_if_large
from orderlake.schemas import ARRIVAL_SORT_KEY

# Fields that determine an order's revenue contribution, in the sort order used to deduplicate
# bulk rows.
REVENUE_FIELDS = ("order_id", "order_status_id", "order_timestamp", "total_amount")


def _is_valid_at(time_col: str, start_col: str, end_col: str) -> Column:
    return (col(start_col) <= col(time_col)) & ~is_true(col(end_col) <= col(time_col))


def _region_validity_intervals(locations: DataFrame) -> DataFrame:
    """Split each zone's history into non-overlapping validity intervals with one region each.

    Overlapping versions are resolved by latest start time, then by greatest region. Resolving them
    before the join ensures that an order matches at most one interval and needs no deduplication.
    """
    versions = locations.filter(present("zone_id"))
    endpoints = array_compact(array("effective_from", "effective_to"))
    boundaries = versions.select(
        "zone_id", explode(endpoints).alias("since")
    ).distinct()
    interval_end = lead("since").over(Window.partitionBy("zone_id").orderBy("since"))
    return (
        boundaries.withColumn("until", interval_end)
        .join(versions, "zone_id")
        .filter(_is_valid_at("since", "effective_from", "effective_to"))
        .groupBy(col("zone_id").alias("span_zone_id"), "since", "until")
        .agg(F.max(struct("effective_from", "region"))["region"].alias("region"))
    )


def region_revenue_as_of(orders: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute weekly revenue by region, using each zone's region as of the order time."""
    join_condition = (col("zone_id") == col("span_zone_id")) & _is_valid_at(
        "placed_at", "since", "until"
    )
    return (
        placed_orders(orders.filter(is_delivered()))
        .join(
            materialize_if_large(_region_validity_intervals(locations)),
            join_condition,
            "left",
        )
        .groupBy(
            week_start("placed_at").alias("week_start"),
            present("since").alias("has_version"),
            "region",
        )
        .agg(
            count("*").alias("order_count"),
            to_dollars(F.sum(to_cents("total_amount"))).alias("revenue"),
        )
    )


def revenue_rollup(orders: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up order count, distinct customers and revenue by zone, city, region and grand total.

    Orders are pre-aggregated by zone and customer before the grouping sets expand the rows.
    """
    geo_cols = ("region", "city", "zone_id")
    levels = ["zone", "city", "region", "total"]
    zone_customer_totals = (
        orders.filter(is_delivered())
        .groupBy("zone_id", "customer_id")
        .agg(count("*").alias("orders"), F.sum(to_cents("total_amount")).alias("cents"))
        .join(zones.select(*geo_cols), "zone_id", "left")
    )
    grouping_sets = [[*geo_cols[:depth], "customer_id"] for depth in range(len(levels))]
    per_customer = zone_customer_totals.groupingSets(
        grouping_sets, *geo_cols, "customer_id"
    ).agg(
        bit_count(grouping_id()).alias("level"),
        F.sum("orders").alias("orders"),
        F.sum("cents").alias("cents"),
    )
    total_placeholder = orders.sparkSession.range(1).select(
        lit(levels.index("total")).alias("level")
    )
    return (
        per_customer.unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy(get(lit(levels), "level").alias("rollup_level"), *geo_cols)
        .agg(
            sum_or_zero("orders").alias("order_count"),
            count("customer_id").alias("customers"),
            to_dollars(F.sum("cents")).alias("revenue"),
        )
    )


def restaurant_daily_trend(orders: DataFrame) -> DataFrame:
    """Compute each restaurant's daily revenue, rolling 7-day revenue and week-over-week change.

    Missing dates between a restaurant's first and last order are zero-filled. Window functions
    run over daily aggregates rather than individual orders.
    """
    daily_totals = (
        placed_orders(orders.filter(is_delivered() & present("restaurant_id")))
        .groupBy("restaurant_id", col("placed_at").cast("date").alias("busy_day"))
        .agg(
            count("*").alias("orders"),
            sum_or_zero(to_cents("total_amount")).alias("cents"),
        )
    )
    restaurant_window = Window.partitionBy("restaurant_id")
    next_order_date = lead("busy_day").over(restaurant_window.orderBy("busy_day"))
    gap_days = coalesce(datediff(next_order_date, "busy_day") - 1, lit(0))
    has_orders = col("later") == 0
    filled_totals = (
        daily_totals.withColumn("idle_days", gap_days)
        .withColumn("later", explode(sequence(lit(0), "idle_days")))
        .select(
            "restaurant_id",
            date_add("busy_day", "later").alias("order_date"),
            when(has_orders, col("orders")).otherwise(0).alias("order_count"),
            when(has_orders, col("cents")).otherwise(0).alias("cents"),
        )
    )
    date_window = restaurant_window.orderBy("order_date")
    return filled_totals.select(
        "restaurant_id",
        "order_date",
        "order_count",
        to_dollars("cents").alias("revenue"),
        to_dollars(F.sum("cents").over(date_window.rowsBetween(-6, 0))).alias(
            "revenue_7d"
        ),
        to_dollars(col("cents") - lag("cents", 7).over(date_window)).alias(
            "change_on_week"
        ),
    )


def top_restaurants_per_city(
    orders: DataFrame, zones: DataFrame, restaurants: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` restaurants by revenue for each city and week."""
    partition_cols = ("week_start", "state", "city")
    weekly_revenue = (
        placed_orders(
            orders.filter(is_delivered() & present("restaurant_id", "total_amount"))
        )
        .withColumn("week_start", week_start("placed_at"))
        .join(zones.select("zone_id", "state", "city"), "zone_id")
        .groupBy(*partition_cols, "restaurant_id")
        .agg(
            count("*").alias("order_count"),
            F.sum(to_cents("total_amount")).alias("cents"),
        )
    )
    rank_window = Window.partitionBy(*partition_cols).orderBy(
        desc("cents"), "restaurant_id"
    )
    return (
        weekly_revenue.withColumn("city_rank", row_number().over(rank_window))
        .filter(col("city_rank") <= top_n)
        .join(
            restaurants.select("restaurant_id", "restaurant_name"),
            "restaurant_id",
            "left",
        )
        .select(
            *partition_cols,
            "city_rank",
            "restaurant_id",
            "restaurant_name",
            "order_count",
            to_dollars("cents").alias("revenue"),
        )
    )


def restatements(bulk_orders: DataFrame, live_orders: DataFrame) -> DataFrame:
    """Return each order date's initial totals and every end-of-day restatement of them.

    An order has at most one state per day. Each state adds its own contribution and reverses the
    previous one, so totals accumulate from deltas instead of being recomputed from all orders.
    """
    initial_states = max_row_per_key(bulk_orders.select(*REVENUE_FIELDS), ["order_id"])
    close_date = col("msg_timestamp").cast("date").alias("closed_on")
    updates = live_orders.select(*REVENUE_FIELDS, *ARRIVAL_SORT_KEY, close_date)
    daily_states = max_row_per_key(updates, ["order_id", "closed_on"], ARRIVAL_SORT_KEY)
    states = daily_states.unionByName(initial_states, allowMissingColumns=True).filter(
        present("order_id")
    )

    entry = struct(
        when(is_delivered(), parse_timestamp("order_timestamp").cast("date")).alias(
            "order_date"
        ),
        coalesce(to_cents("total_amount"), lit(0)).alias("cents"),
    )
    previous_entry = lag("entry").over(
        Window.partitionBy("order_id").orderBy("closed_on")
    )
    sign = 1 - 2 * col("is_reversal")
    deltas = (
        states.select("order_id", "closed_on", entry.alias("entry"))
        .withColumn("previous", previous_entry)
        .select(
            "closed_on",
            posexplode(array("entry", "previous")).alias("is_reversal", "one"),
        )
        .filter(present("one.order_date"))
        .groupBy(col("one.order_date").alias("order_date"), "closed_on")
        .agg(
            F.sum(sign).alias("order_change"),
            F.sum(sign * col("one.cents")).alias("cents"),
        )
        .filter("order_change != 0 OR cents != 0")
    )
    cumulative_window = Window.partitionBy("order_date").orderBy("closed_on")
    return deltas.select(
        "order_date",
        "closed_on",
        F.sum("order_change").over(cumulative_window).alias("order_count"),
        to_dollars(F.sum("cents").over(cumulative_window)).alias("revenue"),
        "order_change",
        to_dollars("cents").alias("revenue_change"),
    )
