"""Customer segmentation and discount uplift estimation."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    get,
    greatest,
    lit,
    ln,
    nullifzero,
    sign,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    var_samp,
    when,
    zeroifnull,
)

from orderlake.functions.columns import present
from orderlake.functions.orders import is_delivered
from orderlake.operators.clustering import assign_clusters, kmeans
from orderlake.sources.scratch import materialize

# Convergence tolerance between a segment's centroid and its members' mean, in standard deviations.
SEGMENT_TOLERANCE = 0.01

# Number of equal-width bands used to pool customers by discount usage rate.
FREQUENCY_BANDS = 4

# Weight of the prior, as a pseudo-count of orders, when estimating a customer's order variance.
VARIANCE_PRIOR_ORDERS = 4


def segment_customers(orders: DataFrame, n_segments: int = 5) -> DataFrame:
    """Cluster customers by order frequency, basket size, discount usage and tipping.

    Segments are numbered from the least to the most frequent buyers.
    """
    has_required_fields = present("customer_id", "food_cost", "discount", "tip_amount")
    customers = materialize(
        orders.filter(is_delivered() & has_required_fields)
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_count"),
            avg("food_cost").alias("avg_food_cost"),
            (count_if(col("discount") > 0) / count("*")).alias("discount_share"),
            (count_if(col("tip_amount") > 0) / count("*")).alias("tip_share"),
        )
    )
    features = {
        "frequency": ln("order_count"),
        "basket": col("avg_food_cost"),
        "thrift": col("discount_share"),
        "generosity": col("tip_share"),
    }
    moments = customers.agg(
        *(array(avg(x), stddev_pop(x)) for x in features.values())
    ).first()
    scaled = {
        name: (features[name] - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(features, moments, strict=True)
    }
    points = materialize(
        customers.withColumns({"group": lit(0).cast("long"), **scaled})
    )
    model = kmeans(points, list(features), n_segments, SEGMENT_TOLERANCE)
    assigned = assign_clusters(points, model, list(features), n_segments)
    return assigned.select(*customers.columns, col("cluster").alias("segment_id"))


def estimate_discount_uplift(orders: DataFrame) -> DataFrame:
    """Estimate each customer's additional food spend per discounted order, in dollars.

    ``observed_lift`` compares a customer's discounted orders with their own full-price orders, so
    it is not confounded by big spenders receiving more offers. ``uplift`` shrinks this noisy
    estimate towards the mean of customers with similar discount usage, according to its variance
    (empirical Bayes). ``net_gain`` subtracts the mean discount, and ``worth_an_offer`` flags a net
    gain above its standard error. Offers were not randomised: a discount that is only given on
    large baskets would inflate the estimate.
    """
    customers = materialize(_aggregate_discount_stats(orders))
    within_variance, true_variance, mean_discount = _estimate_variance_components(
        customers
    )
    lift = col("observed_lift")
    mean_size = customers.agg(avg("size")).first()[0] or 1.0
    # Amounts are not capped or transformed. Large or volatile baskets raise the variance instead.
    prior_sum_squares = (
        VARIANCE_PRIOR_ORDERS
        * within_variance
        * greatest(col("size") / mean_size, lit(1.0))
    )
    customer_variance = (col("squares") + prior_sum_squares) / (
        col("freedom") + VARIANCE_PRIOR_ORDERS
    )
    error_variance = customer_variance / col("precision")

    weight = 1 / (error_variance + true_variance)
    bands = customers.filter(present("observed_lift")).groupBy("band")
    priors = _estimate_band_priors(
        bands.agg(F.sum(weight * lift), F.sum(weight)).collect()
    )
    prior_mean, prior_variance = (get(lit(values), "band") for values in priors)

    reliability = coalesce(true_variance * weight, lit(0.0))
    uplift = prior_mean + coalesce(reliability * (lift - prior_mean), lit(0.0))
    shrinkage = greatest(1 - reliability, lit(0.0))
    standard_error = sqrt(
        shrinkage * true_variance + shrinkage * shrinkage * prior_variance
    )
    net_gain = uplift - coalesce("mean_discount", lit(mean_discount))
    return customers.select(
        "customer_id",
        "discounted_orders",
        "full_price_orders",
        "observed_lift",
        uplift.alias("uplift"),
        standard_error.alias("uplift_std_error"),
        net_gain.alias("net_gain"),
        (net_gain > standard_error).alias("worth_an_offer"),
    )


def _estimate_band_priors(
    band_stats: Sequence[tuple[int, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each band's mean lift and its variance, with shrinkage towards the overall mean."""
    totals, weights = np.zeros((2, FREQUENCY_BANDS))
    for band, total, weight in band_stats:
        totals[band], weights[band] = total, weight
    if not band_stats:
        return totals, weights
    overall_mean = totals.sum() / weights.sum()
    has_data = weights > 0
    between_variance = max(
        np.mean(
            (totals[has_data] / weights[has_data] - overall_mean) ** 2
            - 1 / weights[has_data]
        ),
        0,
    )
    shrinkage = 1 / (1 + between_variance * weights)
    return shrinkage * (overall_mean + between_variance * totals), shrinkage * (
        between_variance + shrinkage / weights.sum()
    )


def _aggregate_discount_stats(orders: DataFrame) -> DataFrame:
    discount = col("discount")
    valid_orders = orders.filter(
        is_delivered()
        & present("customer_id")
        & (col("food_cost") > 0)
        & (discount >= 0)
    )
    food_cost = col("food_cost")
    treated_cost = when(discount > 0, food_cost)
    control_cost = when(discount == 0, food_cost)
    n_treated = count(treated_cost)
    n_control = count(control_cost)

    def sum_of_squares(amounts: Column) -> Column:
        return zeroifnull(var_pop(amounts) * count(amounts))

    # Laplace smoothing keeps customers with only one or two orders near the middle bands.
    band = floor(FREQUENCY_BANDS * (n_treated + 1) / (count("*") + 2))
    return valid_orders.groupBy("customer_id").agg(
        n_treated.alias("discounted_orders"),
        n_control.alias("full_price_orders"),
        (avg(treated_cost) - avg(control_cost)).alias("observed_lift"),
        nullifzero(n_treated / count("*") * n_control).alias("precision"),
        (sum_of_squares(treated_cost) + sum_of_squares(control_cost)).alias("squares"),
        avg(food_cost * food_cost).alias("size"),
        (count("*") - sign(n_treated) - sign(n_control)).alias("freedom"),
        avg(when(discount > 0, discount)).alias("mean_discount"),
        band.cast("int").alias("band"),
    )


def _estimate_variance_components(customers: DataFrame) -> tuple[float, float, float]:
    """Return the within-customer order variance, the true lift variance and the mean discount.

    The true lift variance is the within-band variance of observed lifts minus their expected
    sampling variance. It is floored at the standard error of the observed variance, since smaller
    values could go undetected. Customers are weighted equally so the guest account can't dominate.
    """
    n_lifts = count("observed_lift")
    band_stats = customers.groupBy("band").agg(
        F.sum(try_divide("squares", "freedom")).alias("variances"),
        count_if(col("freedom") > 0).alias("repeaters"),
        (var_samp("observed_lift") * (n_lifts - 1)).alias("scatter"),
        (avg(1 / col("precision")) * (n_lifts - 1)).alias("noisiness"),
        greatest(n_lifts - 1, lit(0)).alias("comparisons"),
        F.sum("mean_discount").alias("discounts"),
        count("mean_discount").alias("discounted"),
    )
    ratios = [
        ("variances", "repeaters"),
        ("scatter", "comparisons"),
        ("noisiness", "comparisons"),
        ("discounts", "discounted"),
    ]
    within_variance, observed_variance, mean_inv_precision, mean_discount, dof = (
        band_stats.agg(
            *(
                zeroifnull(try_divide(F.sum(numer), F.sum(denom)))
                for numer, denom in ratios
            ),
            F.sum("comparisons"),
        ).first()
    )
    variance_std_error = observed_variance * (2 / (dof or 1)) ** 0.5
    one_cent_squared = 1e-4
    return (
        within_variance,
        max(
            observed_variance - within_variance * mean_inv_precision,
            variance_std_error,
            one_cent_squared,
        ),
        mean_discount,
    )
