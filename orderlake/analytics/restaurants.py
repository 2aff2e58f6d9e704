"""Restaurant performance metrics and customer overlap analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    row_number,
    struct,
    try_divide,
    when,
)

from orderlake.functions.columns import present, sum_or_zero
from orderlake.functions.orders import is_cancelled, is_delivered
from orderlake.operators.similarity import find_similar_sets


def prep_scorecard(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Report actual versus listed prep time and cancellation rate for each listed restaurant."""
    prep_minutes = col("prep_time_minutes")
    histogram = orders.groupBy(
        "restaurant_id",
        when(is_delivered() & (prep_minutes > 0), prep_minutes).alias("minutes"),
    ).agg(count("*").alias("orders"), count_if(is_cancelled()).alias("cancelled"))

    restaurant_cols = ("restaurant_id", "restaurant_name", "avg_prep_time_min")
    order_count = col("orders")
    timed_order_count = sum_or_zero(when(present("minutes"), order_count))
    total_minutes = F.sum(col("minutes").cast("double") * order_count)
    overrun_count = F.sum(
        (col("minutes") > col("avg_prep_time_min")).cast("int") * order_count
    )
    return (
        restaurants.select(*restaurant_cols)
        .join(histogram, "restaurant_id", "left")
        .groupBy(*restaurant_cols)
        .agg(
            sum_or_zero(order_count).alias("order_count"),
            try_divide(F.sum("cancelled"), F.sum(order_count)).alias("cancel_rate"),
            timed_order_count.alias("timed_orders"),
            try_divide(total_minutes, timed_order_count).alias("mean_prep_min"),
            try_divide(overrun_count, timed_order_count).alias("overrun_rate"),
        )
    )


def restaurant_affinity(orders: DataFrame, top: int = 5) -> DataFrame:
    """Find each restaurant's ``top`` most similar restaurants by customer overlap.

    Similarity is the Jaccard index of the customer sets. Pairs must share at least two customers.
    """
    delivered_orders = orders.filter(
        is_delivered() & present("restaurant_id", "customer_id")
    )
    directed_pairs = [
        struct(col(src).alias("restaurant_id"), col(dst).alias("other_restaurant_id"))
        for src, dst in (("set_a", "set_b"), ("set_b", "set_a"))
    ]
    neighbours = find_similar_sets(
        delivered_orders, "restaurant_id", "customer_id"
    ).select(
        inline(array(*directed_pairs)),
        col("shared").alias("shared_customers"),
        "similarity",
    )
    rank_window = Window.partitionBy("restaurant_id").orderBy(
        desc("similarity"), "other_restaurant_id"
    )
    return neighbours.select(
        "restaurant_id",
        row_number().over(rank_window).alias("affinity_rank"),
        "other_restaurant_id",
        "shared_customers",
        "similarity",
    ).filter(col("affinity_rank") <= top)
