"""Regression models that explain customer ratings."""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, udf, when

from orderlake.functions.columns import present
from orderlake.functions.exact import Measure, Money
from orderlake.functions.orders import (
    DELIVERY_MINUTES_RANGE,
    RATING_RANGE,
    is_delivered,
)
from orderlake.operators.effects import fit_crossed_effects
from orderlake.schemas import DOUBLE, build_schema

MIN_ROWS_TO_FIT = 10

_RATING = Measure("rating", decimals=9)
_FEATURES = {
    "per_prep_minute": Measure("prep_time_minutes"),
    "per_delivery_minute": Measure("delivery_time_minutes"),
    "per_discount_dollar": Money("discount"),
}


def _filter_rated_orders(orders: DataFrame) -> DataFrame:
    return orders.filter(is_delivered() & col("rating").between(*RATING_RANGE))


def compute_adjusted_driver_ratings(
    orders: DataFrame, penalty: float = 5.0
) -> DataFrame:
    """Return each driver's mean rating and their rating adjusted for restaurant effects.

    ``penalty`` shrinks drivers and restaurants with few ratings towards the global mean.
    """
    rated = _filter_rated_orders(orders).filter(present("driver_id", "restaurant_id"))
    global_mean = rated.agg(avg("rating")).first()[0] or 0.0
    pair_stats = rated.groupBy(
        col("driver_id").alias("a"), col("restaurant_id").alias("b")
    ).agg(count("*").alias("n"), F.sum(col("rating") - global_mean).alias("total"))
    return fit_crossed_effects(pair_stats, penalty).select(
        col("a").alias("driver_id"),
        col("n").alias("rated_orders"),
        (global_mean + col("total") / col("n")).alias("mean_rating"),
        (global_mean + col("effect")).alias("adjusted_rating"),
    )


def fit_rating_factors(orders: DataFrame, cuisines: DataFrame) -> DataFrame:
    """Fit an OLS regression of rating on preparation time, delivery time and discount per cuisine.

    A single aggregation computes the sufficient statistics: fifteen sums of products per cuisine.
    The sums are exact, so singular systems are detected without rounding error.
    """
    valid_orders = _filter_rated_orders(orders).filter(
        col("prep_time_minutes").between(*DELIVERY_MINUTES_RANGE)
        & col("delivery_time_minutes").between(*DELIVERY_MINUTES_RANGE)
        & _FEATURES["per_discount_dollar"].units().isNotNull()
    )
    measures = [*_FEATURES.values(), _RATING]
    terms = [
        term.cast("decimal(19,0)") for term in (lit(1), *(m.units() for m in measures))
    ]
    product_sums = [
        F.sum(left * right) for left, right in combinations_with_replacement(terms, 2)
    ]
    cuisine_stats = (
        valid_orders.join(cuisines, "cuisine_id", "left_semi")
        .groupBy("cuisine_id")
        .agg(count("*").alias("rated_orders"), array(*product_sums).alias("products"))
    )
    fit = _solve_least_squares(
        col("products"), [1, *(10**measure.decimals for measure in measures)]
    )
    fitted = cuisine_stats.withColumn(
        "fit", when(col("rated_orders") >= MIN_ROWS_TO_FIT, fit)
    )
    return fitted.select("cuisine_id", "rated_orders", "fit.*")


def _solve_least_squares(product_sums: Column, scales: list[int]) -> Column:
    """Solve the normal equations with exact rational arithmetic. The last term is the target."""

    def solve(sums):
        from fractions import Fraction

        size = len(scales)
        matrix = [[0] * size for _ in range(size)]
        for (i, j), total in zip(
            combinations_with_replacement(range(size), 2), sums, strict=True
        ):
            matrix[i][j] = matrix[j][i] = Fraction(int(total), scales[i] * scales[j])
        rss_by_step = []
        for idx in range(size - 1):
            if matrix[idx][idx] == 0:
                return None
            pivot = [value / matrix[idx][idx] for value in matrix[idx]]
            matrix = [
                [x - row[idx] * p for x, p in zip(row, pivot, strict=True)]
                for row in matrix
            ]
            matrix[idx] = pivot
            rss_by_step.append(matrix[-1][-1])
        r_squared = (
            float(1 - rss_by_step[-1] / rss_by_step[0]) if rss_by_step[0] else None
        )
        return (*(float(row[-1]) for row in matrix[:-1]), r_squared)

    output_schema = build_schema(
        **dict.fromkeys(["intercept", *_FEATURES, "r_squared"], DOUBLE)
    )
    return udf(solve, output_schema, useArrow=True)(product_sums)
