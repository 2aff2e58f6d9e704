"""Queries that fit and apply the models on a folder of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderlake.functions.orders import is_cancelled, placed_orders
from orderlake.functions.times import timestamp_literal
from orderlake.models import customers, demand, outcomes, ratings
from orderlake.models.recommendations import recommend_restaurants
from orderlake.sources.tables import InputTables

# Predictive models are trained on orders placed before this cutoff and score the rest.
TRAINING_CUTOFF = datetime(2025, 3, 3)

# The start of the week to forecast.
FORECAST_START = datetime(2025, 3, 10)


def _train_test_split(placed: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = col("placed_at") < timestamp_literal(TRAINING_CUTOFF)
    return placed.filter(is_before_cutoff), placed.filter(~is_before_cutoff)


def delivery_time_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on orders before the cutoff and predict delivery minutes for the rest."""
    orders = InputTables(spark, folder).orders()
    train, test = _train_test_split(outcomes.filter_timed_deliveries(orders))
    return outcomes.predict_delivery_time(
        outcomes.fit_delivery_time(train), test
    ).select(
        "order_id",
        col("delivery_time_minutes").alias("actual_minutes"),
        "predicted_minutes",
    )


def cancellation_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on orders before the cutoff and predict cancellation probability for the rest."""
    orders = InputTables(spark, folder).orders()
    train, test = _train_test_split(outcomes.filter_finalized_orders(orders))
    scored = outcomes.predict_cancellation_risk(
        outcomes.fit_cancellation_risk(train), test
    )
    return scored.select(
        "order_id", is_cancelled().alias("was_cancelled"), "cancel_probability"
    )


def zone_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast hourly order counts per zone for one week, alongside the actuals."""
    tables = InputTables(spark, folder)
    zones = tables.read("map_delivery_zones")
    return demand.forecast_demand(tables.orders(), zones, FORECAST_START)


def restaurant_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend five restaurants per customer that they had not ordered from before the cutoff."""
    tables = InputTables(spark, folder)
    train, _ = _train_test_split(placed_orders(tables.orders()))
    return recommend_restaurants(train, tables.read("map_restaurants"))


def driver_adjusted_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute driver ratings, controlling for the restaurants they deliver for."""
    return ratings.compute_adjusted_driver_ratings(InputTables(spark, folder).orders())


def rating_factors_model(spark: SparkSession, folder: str) -> DataFrame:
    """Regress rating on preparation time, delivery time and discount for each cuisine."""
    tables = InputTables(spark, folder)
    return ratings.fit_rating_factors(tables.orders(), tables.read("map_cuisines"))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into five segments by frequency, basket size, discount use and tipping."""
    return customers.segment_customers(InputTables(spark, folder).orders())


def discount_uplift_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each customer's spend uplift from a discount and whether an offer is profitable."""
    return customers.estimate_discount_uplift(InputTables(spark, folder).orders())
