"""Exact percentiles without holding a group in memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from orderlake.operators.ordered import scan_in_order
from orderlake.operators.sizes import materialize_if_large
from orderlake.operators.skew import join_per_key


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Return each key's row count as ``size`` and a percentile column ``pN`` for each percent N.

    Uses the nearest-rank method: ``pN`` is the value at 1-based rank ``ceil(size * N / 100)`` in
    ascending order. ``value_col`` must be a non-null bigint. Duplicate values are aggregated into
    counts before sorting. A null key forms its own group.
    """
    counts = df.groupBy(*keys, value_col).count()
    counts = materialize_if_large(
        counts.select(struct(*keys).alias("group"), value_col, "count")
    )
    group_sizes = counts.groupBy("group").agg(F.sum("count").alias("size"))
    cumulative = scan_in_order(counts, ["group"], value_col, running=["count"])
    ranked = join_per_key(cumulative, group_sizes, ["group"])

    def percentile_expr(percent: int):
        reaches_rank = col("running_count") * 100 >= col("size") * percent
        return F.min(when(reaches_rank, col(value_col))).alias(f"p{percent}")

    percentiles = ranked.groupBy("group", "size").agg(*map(percentile_expr, percents))
    return percentiles.select(
        "group.*", "size", *(f"p{percent}" for percent in percents)
    )
