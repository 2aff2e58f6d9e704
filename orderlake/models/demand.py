"""Forecast one week of hourly orders for every zone.

Per-zone hourly counts are too sparse to model directly, so the forecast is the product of three
more stable estimates: next week's total orders, the zone's share of that total, and the hour's
share of the week.
"""

from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    pmod,
    posexplode,
    try_divide,
)

from orderlake.functions.orders import placed_orders
from orderlake.functions.times import (
    HOUR,
    from_micros,
    period_number,
    timestamp_literal,
    to_micros,
)
from orderlake.sources.scratch import materialize

HOURS_PER_WEEK = 168

# Per-week exponential decay factor that downweights older data in the trend and the zone shares.
WEEKLY_DECAY = 0.9

# Approximate number of orders at which hour-of-week counts outweigh the daily seasonality prior.
SEASONALITY_PRIOR_ORDERS = 100_000


def forecast_demand(orders: DataFrame, zones: DataFrame, start: datetime) -> DataFrame:
    """Return forecast and actual orders per zone and hour for the week beginning at ``start``.

    The forecast uses only orders placed before ``start``.
    """
    start_micros = to_micros(timestamp_literal(start))
    hourly_counts = materialize(
        placed_orders(orders)
        .groupBy(
            "zone_id",
            period_number(to_micros("placed_at") - start_micros, HOUR).alias("hour"),
        )
        .agg(count("*").alias("orders"))
    )
    history = hourly_counts.filter("hour < 0").withColumn(
        "weeks_ago", -period_number("hour", HOURS_PER_WEEK)
    )

    # Both are safe to collect: at most one row per week since year 1, and one per hour of the week.
    weekly_totals = dict(history.groupBy("weeks_ago").sum("orders").collect())
    hourly_totals = dict(
        history.groupBy(pmod("hour", lit(HOURS_PER_WEEK))).sum("orders").collect()
    )
    seasonality = _estimate_weekly_seasonality(
        np.array([hourly_totals.get(hour, 0.0) for hour in range(HOURS_PER_WEEK)])
    )
    overall_forecast = _forecast_weekly_total(weekly_totals) * seasonality

    weighted_orders = F.sum(col("orders") * F.pow(lit(WEEKLY_DECAY), "weeks_ago"))
    zone_shares = history.groupBy("zone_id").agg(
        try_divide(weighted_orders, history.agg(weighted_orders).scalar()).alias(
            "share"
        )
    )
    return (
        zones.join(zone_shares, "zone_id", "left")
        .select(
            "zone_id",
            "share",
            posexplode(lit(overall_forecast)).alias("hour", "overall"),
        )
        .join(
            hourly_counts.filter(col("hour").between(0, HOURS_PER_WEEK)),
            ["zone_id", "hour"],
            "left",
        )
        .select(
            "zone_id",
            from_micros(start_micros + col("hour") * HOUR).alias("hour_start"),
            coalesce("orders", lit(0)).alias("actual_orders"),
            (coalesce("share", lit(0)) * col("overall")).alias("forecast_orders"),
        )
    )


def _forecast_weekly_total(totals: dict[int, int]) -> float:
    """Extrapolate weekly totals, keyed by age, using a log-linear trend robust to partial weeks.

    The slope is the weighted median of pairwise slopes at lags of 1, 2, 4, ... observations. Weeks
    are weighted by order count and recency, so an outlier date far in the past has little effect.
    """
    if len(totals) < 4:
        return float(totals[min(totals)]) if totals else 0.0
    ages, orders = np.array(sorted(totals.items()), float).T
    log_orders = np.log(orders)
    weights = orders * WEEKLY_DECAY ** (ages - ages[0])
    lags = [1 << power for power in range((len(ages) - 1).bit_length())]
    slopes = np.hstack(
        [(log_orders[:-n] - log_orders[n:]) / (ages[n:] - ages[:-n]) for n in lags]
    )
    slope_weights = np.hstack([n * np.minimum(weights[:-n], weights[n:]) for n in lags])
    growth = np.quantile(slopes, 0.5, weights=slope_weights, method="inverted_cdf")
    level = np.quantile(
        log_orders + growth * ages, 0.5, weights=weights, method="inverted_cdf"
    )
    return float(np.exp(level))


def _estimate_weekly_seasonality(hourly_totals: np.ndarray) -> np.ndarray:
    """Estimate hour-of-week shares, shrunk towards day-of-week share times hour-of-day share."""
    day_hour_totals = hourly_totals.reshape(7, 24)
    prior = np.outer(
        day_hour_totals.sum(axis=1) + 1, day_hour_totals.sum(axis=0) + 1
    ).ravel()
    smoothed = hourly_totals + SEASONALITY_PRIOR_ORDERS * prior / prior.sum()
    return smoothed / smoothed.sum()
