"""The eight standard reports built on the star schema.

Each report pre-aggregates the facts to one row per foreign key before joining a dimension. The
raw fact table is never shuffled or joined, so a high-volume restaurant or courier causes no skew.
Sums and means are exact and rounded half away from zero. When running the full suite, six reports
share a single scan of the fact table through a ``Summary``.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    grouping,
    hour,
    lit,
    when,
)

from orderlake.functions.columns import present, sum_or_zero
from orderlake.functions.exact import Measure, Money, rounded_ratio
from orderlake.functions.orders import discount_category, is_delivered
from orderlake.functions.times import parse_timestamp
from orderlake.operators.skew import join_per_key
from orderlake.operators.summaries import union_with_label
from orderlake.sources.scratch import materialize
from orderlake.sources.store import Store

TOTAL = Money("total_amount")
FOOD = Money("food_cost")
TIP = Money("tip_amount")
PREP_MINUTES = Measure("prep_time_minutes")
DELIVERY_MINUTES = Measure("delivery_time_minutes")
RATING = Measure("rating", decimals=9)

# Grouping keys derived from fact table columns.
_DERIVED_KEYS = {
    "is_rated": lambda: present("rating"),
    "is_delivered": is_delivered,
    "order_hour": lambda: hour(parse_timestamp("order_timestamp")),
    "discount_category": discount_category,
}
_GROUPING_SETS = (
    ("restaurant_id", "zone_id", "is_delivered", "is_rated"),
    ("payment_method_id", "order_hour", "discount_category"),
)


@dataclass(frozen=True)
class Summary:
    """Subtotals by low-cardinality keys, which six reports accept in place of the fact table."""

    rows: DataFrame

    @classmethod
    def of(cls, facts: DataFrame) -> "Summary":
        """Compute all subtotals in one pass."""
        keys = [key for set_keys in _GROUPING_SETS for key in set_keys]
        set_id = coalesce(
            *(
                when(grouping(set_keys[0]) == 0, i)
                for i, set_keys in enumerate(_GROUPING_SETS)
            )
        )
        aggregates = _partial_aggregates(
            TOTAL, FOOD, TIP, PREP_MINUTES, DELIVERY_MINUTES, RATING
        )
        grouped = _with_derived_keys(facts, keys).groupingSets(_GROUPING_SETS, *keys)
        return cls(materialize(grouped.agg(set_id.alias("grouping_set"), *aggregates)))

    def by(self, keys: Sequence[str]) -> DataFrame:
        """Return subtotals from the grouping set containing ``keys``. Key values may repeat."""
        (set_id,) = (
            i for i, set_keys in enumerate(_GROUPING_SETS) if set(keys) <= set(set_keys)
        )
        unused_keys = (
            key for set_keys in _GROUPING_SETS for key in set_keys if key not in keys
        )
        return self.rows.filter(col("grouping_set") == set_id).drop(
            "grouping_set", *unused_keys
        )


def _with_derived_keys(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return facts.withColumns(
        {key: _DERIVED_KEYS[key]() for key in keys if key in _DERIVED_KEYS}
    )


def _partial_aggregates(*measures: Measure) -> list[Column]:
    return [
        count("*").alias("facts"),
        *(agg for measure in measures for agg in measure.parts()),
    ]


def _subtotals(
    facts: DataFrame | Summary,
    keys: Sequence[str],
    *measures: Measure,
    only: str | None = None,
) -> DataFrame:
    """Return counts and partial sums by ``keys``, optionally filtered on boolean key ``only``."""
    required_keys, predicate = ([*keys, only], col(only)) if only else (keys, lit(True))
    if isinstance(facts, Summary):
        return facts.by(required_keys).filter(predicate)
    return (
        _with_derived_keys(facts, required_keys)
        .filter(predicate)
        .groupBy(*keys)
        .agg(*_partial_aggregates(*measures))
    )


def _order_count() -> Column:
    return F.sum("facts")


def _percent_of_total() -> Column:
    """Return an aggregate expression for a group's percentage of all orders.

    The unpartitioned window only processes one row per lookup entry.
    """
    return rounded_ratio(
        _order_count() * 100, F.sum(_order_count()).over(Window.partitionBy()), 1
    )


def restaurant_revenue(facts: DataFrame | Summary, restaurants: DataFrame) -> DataFrame:
    """Aggregate orders of any status by restaurant name and cuisine, highest revenue first."""
    return (
        _subtotals(facts, ["restaurant_id"], TOTAL, TIP)
        .join(restaurants, "restaurant_id")
        .groupBy("restaurant_name", "cuisine_type")
        .agg(
            _order_count().alias("total_orders"),
            TOTAL.total().alias("total_revenue"),
            TOTAL.mean(2).alias("avg_order_value"),
            TIP.mean(2).alias("avg_tip"),
        )
        .orderBy(desc("total_revenue"), "restaurant_name", "cuisine_type")
    )


def zone_delivery(facts: DataFrame | Summary, locations: DataFrame) -> DataFrame:
    """Aggregate rated orders by the current version of their zone, slowest delivery first."""
    return (
        _subtotals(
            facts, ["zone_id"], DELIVERY_MINUTES, PREP_MINUTES, RATING, only="is_rated"
        )
        .join(locations.filter("is_current"), "zone_id")
        .groupBy("zone_name", "city", "region")
        .agg(
            _order_count().alias("total_orders"),
            DELIVERY_MINUTES.mean(1).alias("avg_delivery_min"),
            PREP_MINUTES.mean(1).alias("avg_prep_min"),
            RATING.mean(2).alias("avg_rating"),
        )
        .orderBy(desc("avg_delivery_min"), "zone_name", "city", "region")
    )


def payment_mix(facts: DataFrame | Summary, payments: DataFrame) -> DataFrame:
    """Compute order count, revenue and order share by payment method, highest revenue first.

    ``payments`` can be the dimension or the lookup table. Unmatched methods are grouped under null.
    """
    return (
        _subtotals(facts, ["payment_method_id"], TOTAL)
        .filter(present("payment_method_id"))
        .join(payments, "payment_method_id", "left")
        .groupBy("payment_method", "is_digital")
        .agg(
            _order_count().alias("order_count"),
            TOTAL.total().alias("total_revenue"),
            _percent_of_total().alias("pct_of_orders"),
        )
        .orderBy(desc("total_revenue"), "payment_method", "is_digital")
    )


def cancellation_mix(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Compute order count and share by status and cancellation reason, largest count first.

    ``orders`` must include ``cancellation_reason``. The status dimension has one row per reason,
    so joining reasons from it would fan out and count each cancelled order once per reason.
    """
    status_names = statuses.select("order_status_id", "order_status").distinct()
    keys = ["order_status_id", "cancellation_reason"]
    return (
        _subtotals(orders.filter(present("order_status_id")), keys)
        .join(status_names, "order_status_id", "left")
        .groupBy("order_status", "cancellation_reason")
        .agg(
            _order_count().alias("order_count"),
            _percent_of_total().alias("pct_of_total"),
        )
        .orderBy(desc("order_count"), "order_status", "cancellation_reason")
    )


def top_drivers(
    facts: DataFrame, drivers: DataFrame, min_deliveries: int = 3, top: int = 10
) -> DataFrame:
    """Return the top couriers by rating, then average tip.

    Couriers with the same name and rating are aggregated into one row.
    """
    sort_order = [desc("driver_rating"), desc("avg_tip_received")]
    return (
        _subtotals(facts, ["driver_id"], DELIVERY_MINUTES, TIP, only="is_delivered")
        .join(drivers, "driver_id")
        .groupBy("driver_name", "driver_rating")
        .agg(
            _order_count().alias("deliveries"),
            DELIVERY_MINUTES.mean(1).alias("avg_delivery_min"),
            TIP.mean(2).alias("avg_tip_received"),
        )
        .filter(col("deliveries") >= min_deliveries)
        .orderBy(*sort_order, asc_nulls_last("driver_name"))
        .limit(top)
    )


def city_cuisine_revenue(
    facts: DataFrame | Summary, restaurants: DataFrame, locations: DataFrame
) -> DataFrame:
    """Aggregate delivered orders by current city and cuisine, highest revenue first per city."""
    return (
        _subtotals(
            facts, ["restaurant_id", "zone_id"], TOTAL, RATING, only="is_delivered"
        )
        .join(locations.filter("is_current"), "zone_id")
        .join(restaurants, "restaurant_id")
        .groupBy("city", "cuisine_type")
        .agg(
            _order_count().alias("orders"),
            TOTAL.total().alias("revenue"),
            RATING.mean(2).alias("avg_rating"),
        )
        .orderBy("city", desc("revenue"), "cuisine_type")
    )


def hourly_orders(facts: DataFrame | Summary) -> DataFrame:
    """Aggregate orders by hour of day. Unparseable timestamps are grouped under a null hour."""
    return (
        _subtotals(facts, ["order_hour"], TOTAL, DELIVERY_MINUTES)
        .groupBy("order_hour")
        .agg(
            _order_count().alias("order_count"),
            TOTAL.mean(2).alias("avg_order_value"),
            DELIVERY_MINUTES.mean(1).alias("avg_delivery_min"),
        )
        .orderBy("order_hour")
    )


def discount_impact(facts: DataFrame | Summary) -> DataFrame:
    """Compute mean food cost, total and tip by discount category, highest mean total first."""
    return (
        _subtotals(facts, ["discount_category"], FOOD, TOTAL, TIP)
        .groupBy("discount_category")
        .agg(
            _order_count().alias("order_count"),
            FOOD.mean(2).alias("avg_food_cost"),
            TOTAL.mean(2).alias("avg_total"),
            TIP.mean(2).alias("avg_tip"),
        )
        .orderBy(desc("avg_total"), "discount_category")
    )


class Report(NamedTuple):
    """A report's build function, input tables in argument order, and order count column."""

    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    counting_column: str

    def answer(self, tables: Mapping[str, DataFrame | Summary]) -> DataFrame:
        """Build the report from the given star schema tables."""
        return self.build(*(tables[name] for name in self.inputs))


REPORTS = {
    report.build.__name__: report
    for report in (
        Report(restaurant_revenue, ("fact_orders", "dim_restaurant"), "total_orders"),
        Report(zone_delivery, ("fact_orders", "dim_location"), "total_orders"),
        Report(payment_mix, ("fact_orders", "dim_payment"), "order_count"),
        Report(cancellation_mix, ("silver_obt", "dim_order_status"), "order_count"),
        Report(top_drivers, ("fact_orders", "dim_driver"), "deliveries"),
        Report(
            city_cuisine_revenue,
            ("fact_orders", "dim_restaurant", "dim_location"),
            "orders",
        ),
        Report(hourly_orders, ("fact_orders",), "order_count"),
        Report(discount_impact, ("fact_orders",), "order_count"),
    )
}
INPUTS = sorted({name for report in REPORTS.values() for name in report.inputs})


def write_reports(tables: Mapping[str, DataFrame], store: Store) -> DataFrame:
    """Write all eight reports as ``report_NAME`` and return their row and covered order counts."""
    summarized_tables = {**tables, "fact_orders": Summary.of(tables["fact_orders"])}
    # The cardinality of driver_id grows with order volume, so it is excluded from the summary.
    report_dfs = {
        f"report_{name}": report.answer(
            tables if report.build is top_drivers else summarized_tables
        )
        for name, report in REPORTS.items()
    }
    stored_reports = store.replace_all(report_dfs)
    coverage = {
        name: stored_reports[f"report_{name}"].agg(
            count("*").alias("row_count"),
            sum_or_zero(report.counting_column).alias("orders_covered"),
        )
        for name, report in REPORTS.items()
    }
    return union_with_label(coverage, "report_name")


def order_details(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join all six dimensions, returning one row per fact with nulls for unmatched keys."""
    dimensions = [
        tables["dim_customer"].select("customer_id", "customer_email"),
        tables["dim_driver"].select("driver_id", "driver_name", "driver_rating"),
        tables["dim_restaurant"].select(
            "restaurant_id", "restaurant_name", "cuisine_type"
        ),
        tables["dim_payment"].select("payment_method_id", "payment_method"),
        tables["dim_order_status"].select("order_status_id", "order_status").distinct(),
        tables["dim_location"]
        .filter("is_current")
        .select("zone_id", "zone_name", "region"),
    ]
    details = tables["fact_orders"]
    attribute_cols = []
    for dimension in dimensions:
        join_key, *attributes = dimension.columns
        details = join_per_key(details, dimension, [join_key])
        attribute_cols += attributes
    return details.select("order_id", "customer_id", "total_amount", *attribute_cols)
