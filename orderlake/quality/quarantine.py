"""Route invalid orders to a quarantine table instead of dropping them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, when

from orderlake.operators.summaries import row_counts
from orderlake.quality.checks import (
    IntegrityError,
    with_parent_flag,
    row_violation_conditions,
)
from orderlake.sources.store import Store

ACCEPTED_ORDERS = "orders_accepted"
QUARANTINED_ORDERS = "orders_quarantined"


def with_violations(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Add a ``faults`` column of comma-separated failed check names, empty for valid orders."""
    violations = (
        when(condition, name) for name, condition in row_violation_conditions().items()
    )
    flagged = with_parent_flag(orders, restaurants, "restaurant_id")
    return flagged.select(*orders.columns, concat_ws(",", *violations).alias("faults"))


def quarantine_orders(
    staged: DataFrame, restaurants: DataFrame, store: Store
) -> DataFrame:
    """Write valid and invalid orders separately, reconcile counts, and return the invalid ones."""
    checked = with_violations(staged, restaurants)
    is_valid = col("faults") == ""
    stored = store.replace_all(
        {
            ACCEPTED_ORDERS: checked.filter(is_valid).drop("faults"),
            QUARANTINED_ORDERS: checked.filter(~is_valid),
        }
    )
    counts = dict(row_counts({"staged": staged, **stored}).collect())
    if counts[ACCEPTED_ORDERS] + counts[QUARANTINED_ORDERS] != counts["staged"]:
        raise IntegrityError(f"accepted and quarantined orders don't add up: {counts}")
    return stored[QUARANTINED_ORDERS]
