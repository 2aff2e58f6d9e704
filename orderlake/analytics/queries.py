"""Entry points that run each report or analysis on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.analytics import (
    customers,
    deliveries,
    estimates,
    reports,
    restaurants,
    revenue,
)
from orderlake.operators.sketches import BloomFilter
from orderlake.plans import gold, silver
from orderlake.plans.archive import build_scratch_store
from orderlake.schemas import ARRIVAL_SORT_KEY
from orderlake.sources.store import Store
from orderlake.sources.tables import InputTables


def restaurant_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Rank restaurants by revenue."""
    tables = InputTables(spark, folder)
    restaurant_dim = gold.RESTAURANT_DIM.derive(tables.orders(), tables.read)
    return reports.restaurant_revenue(tables.orders(), restaurant_dim)


def zone_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Rank zones by average delivery time, slowest first."""
    tables = InputTables(spark, folder)
    return reports.zone_delivery(tables.orders(), tables.read("stored_locations"))


def payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize orders and revenue by payment method."""
    tables = InputTables(spark, folder)
    return reports.payment_mix(tables.orders(), tables.read("map_payment_methods"))


def cancellation_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders by status and cancellation reason."""
    tables = InputTables(spark, folder)
    orders = silver.enrich_orders(
        tables.orders(), tables.lookups("map_cancellation_reasons")
    )
    return reports.cancellation_mix(orders, tables.read("map_order_statuses"))


def top_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten top-rated couriers with at least three deliveries."""
    orders = InputTables(spark, folder).orders()
    return reports.top_drivers(orders, gold.DRIVER_DIM.build(orders))


def city_cuisine_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Rank cuisines by revenue within each city."""
    tables = InputTables(spark, folder)
    cuisine_dim = gold.Dimension(
        "restaurant_id", ("cuisine_id", "cuisine_type"), ("map_cuisines",)
    )
    cuisines = cuisine_dim.derive(tables.orders(), tables.read)
    return reports.city_cuisine_revenue(
        tables.orders(), cuisines, tables.read("stored_locations")
    )


def hourly_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize orders by hour of day."""
    return reports.hourly_orders(InputTables(spark, folder).orders())


def discount_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compare average order values and tips across discount categories."""
    return reports.discount_impact(InputTables(spark, folder).orders())


def gold_report_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Write all eight reports from one star schema of live and bulk orders; return coverage."""
    store = build_scratch_store(InputTables(spark, folder))
    return reports.write_reports(store.read_all(reports.INPUTS), store)


def region_revenue_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly revenue by region, using each zone's region as of the order time."""
    tables = InputTables(spark, folder)
    return revenue.region_revenue_as_of(
        tables.orders(), tables.read("stored_locations")
    )


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Track restatements of daily delivered revenue caused by late-arriving and revised orders."""
    tables = InputTables(spark, folder)
    live_orders = silver.parse_orders(
        tables.messages(), revenue.REVENUE_FIELDS, keep=ARRIVAL_SORT_KEY
    )
    return revenue.restatements(tables.orders(), live_orders)


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate orders, customers and revenue by zone, with city and region subtotals."""
    tables = InputTables(spark, folder)
    return revenue.revenue_rollup(tables.orders(), tables.read("map_delivery_zones"))


def restaurant_daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each restaurant's daily revenue, rolling 7-day total and week-over-week change."""
    return revenue.restaurant_daily_trend(InputTables(spark, folder).orders())


def top_restaurants_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three best-selling restaurants per city and week."""
    tables = InputTables(spark, folder)
    zones = tables.read("map_delivery_zones")
    restaurant_lookup = tables.read("map_restaurants")
    return revenue.top_restaurants_per_city(tables.orders(), zones, restaurant_lookup)


def restaurant_prep_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Report actual versus listed preparation time and cancellation rate per restaurant."""
    tables = InputTables(spark, folder)
    return restaurants.prep_scorecard(tables.orders(), tables.read("map_restaurants"))


def restaurant_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Find each restaurant's five most similar restaurants by customer overlap."""
    return restaurants.restaurant_affinity(InputTables(spark, folder).orders())


def customer_contact_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build an SCD Type 2 history of each customer's email and phone."""
    return customers.contact_history(InputTables(spark, folder).orders())


def customer_value_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each customer's recency, frequency and spend (RFM) from 1 to 5."""
    return customers.rfm_scores(InputTables(spark, folder).orders())


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly cohort retention by first-order week, including live orders."""
    tables = InputTables(spark, folder)
    fields = ("customer_id", "order_status_id", "order_timestamp")
    staged_orders = silver.stage_orders(tables.messages(), tables.orders(), fields)
    return customers.cohort_retention(staged_orders)


def discount_reorder_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 14-day reorder rate for each discount category."""
    return customers.discount_reorder_rate(InputTables(spark, folder).orders())


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster accounts linked by a shared email or phone."""
    return customers.identity_clusters(InputTables(spark, folder).orders())


def zone_delivery_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact median and tail percentiles of order-to-delivery time per zone."""
    return deliveries.wait_percentiles(InputTables(spark, folder).orders())


def zone_peak_load(spark: SparkSession, folder: str) -> DataFrame:
    """Compute peak concurrent open orders per zone and day."""
    return deliveries.peak_load(InputTables(spark, folder).orders())


def driver_overlapping_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of orders that a courier carried concurrently."""
    return deliveries.overlapping_deliveries(InputTables(spark, folder).orders())


def approx_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Store a sketch per zone and day, and estimate distinct customers by day, week and overall."""
    sketches = estimates.daily_customer_sketches(InputTables(spark, folder).orders())
    return estimates.active_customers(
        Store.scratch(spark).replace("customer_sketches", sketches)
    )


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate order value quartiles and tail percentiles per cuisine."""
    return estimates.order_value_quantiles(InputTables(spark, folder).orders())


def approx_heavy_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter accounts that place at least 0.1% of all orders."""
    return estimates.heavy_customers(InputTables(spark, folder).orders())


def approx_seen_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Store a Bloom filter of historical order IDs and check live orders against it."""
    tables = InputTables(spark, folder)
    bloom = BloomFilter.build(tables.orders(), "order_id")
    stored_words = Store.scratch(spark).replace("known_order_ids", bloom.words)
    return estimates.flag_seen_messages(
        tables.messages(), BloomFilter(stored_words, bloom.word_count)
    )
