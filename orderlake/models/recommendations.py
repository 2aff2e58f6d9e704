"""Recommendations of restaurants that a customer has not ordered from."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    flatten,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from orderlake.functions.columns import present
from orderlake.functions.orders import is_delivered
from orderlake.operators.skew import join_per_key
from orderlake.sources.scratch import materialize

# Popularity multiplier for restaurants that serve the customer's preferred cuisine.
PREFERRED_CUISINE_BOOST = 3.0


def _collect_ranked_restaurants(score: Column) -> Column:
    """Aggregate restaurant ids into an array sorted by descending score, then ascending id."""
    entry = struct((-score).alias("place"), "restaurant_id")
    return sort_array(collect_list(entry))["restaurant_id"]


def recommend_restaurants(
    orders: DataFrame, restaurants: DataFrame, top_k: int = 5
) -> DataFrame:
    """Recommend untried ``restaurants`` by ``pick_rank`` to each customer with a delivered order.

    A customer's preference is their most frequent (zone, cuisine) pair. Restaurants are ranked
    once per preference by customer count in that zone, with global popularity as the fallback.
    This avoids a customer-restaurant cross join, and no ranking is larger than the lookup table.
    """
    catalog = restaurants.select("restaurant_id", "cuisine_id")
    interactions = materialize(
        orders.filter(is_delivered() & present("customer_id"))
        .groupBy("customer_id", "zone_id", "restaurant_id")
        .agg(count("*").alias("orders"))
        .join(catalog, "restaurant_id")
    )
    preference = struct("zone_id", "cuisine_id").alias("taste")
    customer_profiles = (
        interactions.groupBy("customer_id", preference)
        .agg(
            F.sum("orders").alias("orders"), collect_set("restaurant_id").alias("tried")
        )
        .groupBy("customer_id")
        .agg(
            F.max(struct("orders", "taste"))["taste"].alias("taste"),
            array_distinct(flatten(collect_list("tried"))).alias("tried"),
        )
    )

    zone_counts = interactions.groupBy("zone_id", "restaurant_id", "cuisine_id").agg(
        count("*").alias("fans")
    )
    is_preferred_cuisine = col("cuisine_id") == col("taste.cuisine_id")
    score = col("fans") * when(is_preferred_cuisine, PREFERRED_CUISINE_BOOST).otherwise(
        1.0
    )
    rankings = (
        zone_counts.join(
            interactions.select(preference).distinct(),
            col("zone_id") == col("taste.zone_id"),
        )
        .groupBy("taste")
        .agg(_collect_ranked_restaurants(score).alias("ranking"))
    )
    popularity = zone_counts.groupBy("restaurant_id").agg(F.sum("fans").alias("fans"))
    global_ranking = catalog.join(popularity, "restaurant_id", "left").agg(
        _collect_ranked_restaurants(zeroifnull("fans"))
    )

    # Take one extra candidate per restaurant already tried, since at most that many are excluded.
    num_candidates = size("tried") + top_k
    zone_candidates = F.slice(coalesce("ranking", array()), 1, num_candidates)
    untried = array_except(
        concat(zone_candidates, F.slice("favourites", 1, num_candidates)), "tried"
    )
    return (
        join_per_key(customer_profiles, rankings, ["taste"])
        .withColumn("favourites", global_ranking.scalar())
        .select(
            "customer_id", posexplode(F.slice(untried, 1, top_k)).alias("at", "pick")
        )
        .select(
            "customer_id",
            (col("at") + 1).alias("pick_rank"),
            col("pick").alias("restaurant_id"),
        )
    )
