"""Deduplication by key."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, struct


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the maximum row per key by ``order_cols``, then the other columns, with nulls lowest.

    Ties are broken by value, so the result doesn't depend on row order. This uses an aggregate
    rather than a window, so each task shuffles only one row per key.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    if not order_cols and not other_cols:
        return df.distinct()
    max_row = F.max(struct(*order_cols, *other_cols)).alias("greatest")
    return (
        df.groupBy(*keys).agg(max_row).select(*keys, "greatest.*").select(*df.columns)
    )


def deduplicate_within_batches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key within each Arrow batch (a few thousand rows).

    On a stream, ``dropDuplicates`` shuffles all duplicates of a record to the same task. Call this
    first to reduce heavy duplication before the shuffle. Only the key columns leave the JVM.
    """
    keys = list(keys)

    def is_first_occurrence(batch_keys: pa.Array) -> pa.Array:
        indexed = pa.Table.from_struct_array(batch_keys).append_column(
            "row", [range(len(batch_keys))]
        )
        first_rows = indexed.group_by(keys, use_threads=False).aggregate(
            [("row", "min")]
        )
        return pa.array(
            np.bincount(first_rows["row_min"], minlength=len(batch_keys)) > 0
        )

    return df.filter(
        arrow_udf(is_first_occurrence, "boolean").asNondeterministic()(struct(*keys))
    )
