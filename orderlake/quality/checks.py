"""Integrity checks that run after every refresh."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from orderlake.functions.columns import is_true, present, sum_or_zero
from orderlake.functions.orders import DELIVERY_MINUTES_RANGE, RATING_RANGE
from orderlake.operators.sizes import materialize_if_large
from orderlake.operators.summaries import count_matches, row_counts, union_with_label
from orderlake.plans.bronze import BULK_ORDERS
from orderlake.plans.gold import DIM_LOCATION, DIMENSIONS, FACT_ORDERS
from orderlake.plans.silver import STAGED_ORDERS, WIDE_ORDERS
from orderlake.schemas import lookup_key
from orderlake.session import create_literal_df, run_concurrently
from orderlake.sources.store import Store

log = logging.getLogger(__name__)

# The order tables in each layer, mapped to their report labels.
LAYERS = {
    BULK_ORDERS: "Bronze bulk_orders",
    STAGED_ORDERS: "Silver stg_orders",
    WIDE_ORDERS: "Silver silver_obt",
    FACT_ORDERS: "Gold fact_orders",
}
AUDITED_TABLES = (*LAYERS, *DIMENSIONS)
AUDIT_LOG = "audit_log"
CHECK_EVIDENCE = "check_evidence"

# The failure message for each check.
CHECK_LABELS = {
    "null_order_id": "FAIL: null order_id in fact_orders",
    "orphan_restaurant": "FAIL: orphan restaurant_id",
    "negative_total": "FAIL: negative total_amount",
    "delivery_range": "FAIL: unreasonable delivery_time",
    "rating_range": "FAIL: invalid rating",
    "several_current": "FAIL: multiple current rows in dim_location",
    "duplicate_order_id": "FAIL: duplicate order_id",
}

# The order fields checked by ``row_violation_conditions``.
CHECKED_FIELDS = (
    "order_id",
    "restaurant_id",
    "total_amount",
    "delivery_time_minutes",
    "rating",
)


class IntegrityError(RuntimeError):
    """Raised when orders have been, or would be, lost or duplicated."""


def with_parent_flag(df: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Flag the rows whose ``key`` exists in ``parent``. Read the flag with ``has_parent(key)``."""
    parent_keys = materialize_if_large(parent.select(key).distinct())
    return df.join(parent_keys.withColumn(f"_listed_{key}", lit(True)), key, "left")


def has_parent(key: str) -> Column:
    """Return whether ``with_parent_flag`` found the key in the parent. Null keys never match."""
    return col(f"_listed_{key}").isNotNull()


def row_violation_conditions() -> dict[str, Column]:
    """Return the row-level violation conditions by check name. Null measures are not violations.

    ``orphan_restaurant`` requires ``with_parent_flag`` to be applied on ``restaurant_id`` first.
    """
    return {
        "null_order_id": col("order_id").isNull(),
        "orphan_restaurant": ~has_parent("restaurant_id"),
        "negative_total": is_true(col("total_amount") < 0),
        "delivery_range": is_true(
            ~col("delivery_time_minutes").between(*DELIVERY_MINUTES_RANGE)
        ),
        "rating_range": is_true(~col("rating").between(*RATING_RANGE)),
    }


def failed_row_checks(facts: DataFrame, *check_names: str) -> DataFrame:
    """Run the named row-level checks (all by default) and return one row per failed check."""
    conditions = row_violation_conditions()
    labelled = {
        CHECK_LABELS[name]: conditions[name] for name in check_names or conditions
    }
    return count_matches(facts, labelled, "check_result").filter("bad_rows > 0")


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count as ``duplicates``. Nulls count as one key."""
    return (
        df.groupBy(*keys).agg(F.count("*").alias("duplicates")).filter("duplicates > 1")
    )


def duplicate_order_examples(facts: DataFrame, limit: int = 5) -> DataFrame:
    """Return the lowest duplicate order ids as evidence that the fact key is not unique."""
    examples = find_duplicate_keys(facts, ["order_id"]).orderBy("order_id").limit(limit)
    return examples.select(
        lit(CHECK_LABELS["duplicate_order_id"]).alias("check_result"), "*"
    )


def find_current_version_violations(
    history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys of an SCD2 dimension that do not have exactly one current version."""
    current_counts = history.groupBy(*keys).agg(
        count_if("is_current").alias("current_count")
    )
    return current_counts.filter("current_count != 1")


def count_orphan_keys(orders: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """For each foreign key, count the orders where it is null or missing from its lookup.

    A single scan aggregates orders by key column and id before the join with the lookups.
    """
    parent_ids = {
        lookup_key(name): lookup.select(col(lookup_key(name)).alias("id"))
        for name, lookup in lookups.items()
    }
    key_counts = (
        orders.unpivot([], list(parent_ids), "key_column", "id")
        .groupBy("key_column", "id")
        .count()
    )
    orphans = key_counts.join(
        union_with_label(parent_ids, "key_column"), ["key_column", "id"], "left_anti"
    )
    zero_counts = create_literal_df(
        orders.sparkSession,
        [(key, None, 0) for key in parent_ids],
        "key_column string, id bigint, count bigint",
    )
    is_null = col("id").isNull()
    count = col("count")
    return (
        orphans.unionByName(zero_counts)
        .groupBy("key_column")
        .agg(
            sum_or_zero(when(is_null, count)).alias("null_rows"),
            sum_or_zero(when(~is_null, count)).alias("unlisted_rows"),
            F.count("id").alias("unlisted_ids"),
            sum_or_zero(count).alias("bad_rows"),
        )
    )


def require_unique_ids(lookups: Mapping[str, DataFrame]) -> None:
    """Raise ``IntegrityError`` if a lookup contains a duplicate non-null id."""
    ids = {
        name: df.select(col(lookup_key(name)).alias("id"))
        for name, df in lookups.items()
    }
    duplicate = find_duplicate_keys(
        union_with_label(ids, "lookup").filter(present("id")), ["lookup", "id"]
    ).first()
    if duplicate:
        raise IntegrityError(
            f"{duplicate.lookup} lists id {duplicate.id} {duplicate.duplicates} times"
        )


def failed_checks(
    facts: DataFrame, restaurants: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return each failed star schema check with its count of failing rows or ids."""
    duplicate_keys = {
        CHECK_LABELS["duplicate_order_id"]: find_duplicate_keys(facts, ["order_id"]),
        CHECK_LABELS["several_current"]: find_duplicate_keys(
            locations.filter("is_current"), ["zone_id"]
        ),
    }
    key_results = row_counts(duplicate_keys, "check_result").withColumnRenamed(
        "row_count", "bad_rows"
    )
    row_results = failed_row_checks(
        with_parent_flag(facts, restaurants, "restaurant_id")
    )
    return row_results.unionByName(key_results.filter("bad_rows > 0"))


def find_failing_keys(
    facts: DataFrame, restaurants: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return every order id and zone id that fails a check, with its ``bad_rows`` count.

    A single aggregation by order id covers all six fact table checks.
    """
    counts = {
        name: count_if(condition)
        for name, condition in row_violation_conditions().items()
    }
    counts["duplicate_order_id"] = when(F.count("*") > 1, F.count("*")).otherwise(0)
    order_results = (
        with_parent_flag(facts, restaurants, "restaurant_id")
        .groupBy("order_id")
        .agg(*(count.alias(CHECK_LABELS[name]) for name, count in counts.items()))
        .unpivot("order_id", None, "check_result", "bad_rows")
    )
    duplicate_zones = find_duplicate_keys(
        locations.filter("is_current"), ["zone_id"]
    ).toDF("zone_id", "bad_rows")
    zone_results = duplicate_zones.withColumn(
        "check_result", lit(CHECK_LABELS["several_current"])
    )
    failures = order_results.unionByName(zone_results, allowMissingColumns=True).filter(
        "bad_rows > 0"
    )
    return failures.select("check_result", "order_id", "zone_id", "bad_rows")


def write_check_evidence(store: Store) -> DataFrame:
    """Overwrite ``check_evidence`` with the failing keys, leaving the star schema unchanged."""
    star_tables = store.read_all([FACT_ORDERS, "dim_restaurant", DIM_LOCATION])
    return store.replace(CHECK_EVIDENCE, find_failing_keys(*star_tables.values()))


def layer_counts(store: Store) -> DataFrame:
    """Return the row count of each stored ``layer``."""
    return row_counts(
        {label: store.read(name) for name, label in LAYERS.items()}, "layer"
    )


@dataclass(frozen=True)
class Findings:
    """The violation count for each failed check and the row count of each audited table."""

    failures: dict[str, int]
    row_counts: dict[str, int]

    def record(self, store: Store, run_time: datetime) -> None:
        """Append the results to ``audit_log`` so that runs can be compared later."""
        entries = [
            (run_time, kind, subject, count)
            for kind, counts in (
                ("row_count", self.row_counts),
                ("failure", self.failures),
            )
            for subject, count in counts.items()
        ]
        schema = "run_time timestamp_ntz, kind string, subject string, count bigint"
        store.append(
            AUDIT_LOG, create_literal_df(store.spark, entries, schema).coalesce(1)
        )


def audit(tables: Mapping[str, DataFrame]) -> Findings:
    """Run all star schema checks, count the rows of every table, and log the results."""
    facts = tables[FACT_ORDERS]
    failures = failed_checks(facts, tables["dim_restaurant"], tables[DIM_LOCATION])
    results = run_concurrently(
        facts.sparkSession, [failures.collect, row_counts(tables).collect]
    )
    audit_result = Findings(*map(dict, results))
    for name, count in audit_result.row_counts.items():
        log.info("%s has %d rows", name, count)
    for label, count in audit_result.failures.items():
        log.warning("%s (%d)", label, count)
    return audit_result
