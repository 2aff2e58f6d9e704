"""SCD Type 2 tables: one row per version, valid from ``effective_from`` until ``effective_to``."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, lag, lead, lit, struct, when

from orderlake.functions.columns import is_true, present
from orderlake.functions.times import timestamp_literal
from orderlake.operators.latest import max_row_per_key


def open_versions(snapshot: DataFrame, as_of: datetime) -> DataFrame:
    """Return each row of ``snapshot`` as a current version effective from ``as_of``."""
    return snapshot.withColumns(
        {
            "effective_from": timestamp_literal(as_of),
            "effective_to": lit(None).cast("timestamp_ntz"),
            "is_current": lit(True),
        }
    )


def merge_snapshot(
    history: DataFrame,
    snapshot: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
    as_of: datetime,
) -> DataFrame:
    """Merge a snapshot with one row per non-null key and return the full history.

    A current version is closed if its ``tracked_cols`` differ from the snapshot, including
    changes to or from null. Snapshot keys left without a current version get a new one at the
    same timestamp, so there are no gaps. All other rows are unchanged, and the merge is
    idempotent.
    """
    keys = list(keys)
    state = struct(*tracked_cols)
    joined = history.join(snapshot.select(*keys, state.alias("_state")), keys, "left")
    should_close = is_true(col("is_current") & (col("_state") != state))
    updated_history = joined.withColumns(
        {
            "effective_to": when(should_close, timestamp_literal(as_of)).otherwise(
                col("effective_to")
            ),
            "is_current": col("is_current") & ~should_close,
        }
    )
    current = history.filter("is_current").select(*keys, state.alias("_state"))
    inserts = snapshot.withColumn("_state", state).join(
        current, [*keys, "_state"], "left_anti"
    )
    return updated_history.unionByName(open_versions(inserts, as_of)).select(
        *history.columns
    )


def merge_raw_snapshot(
    history: DataFrame,
    raw_snapshot: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
    as_of: datetime,
) -> DataFrame:
    """Drop null keys, deduplicate to the maximum row per key, then apply ``merge_snapshot``."""
    snapshot = max_row_per_key(raw_snapshot.filter(present(*keys)), keys)
    return merge_snapshot(history, snapshot, keys, tracked_cols, as_of)


def replay_snapshots(
    snapshots: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
    timestamp_col: str,
) -> DataFrame:
    """Build the history equivalent to merging all snapshots in ``timestamp_col`` order.

    This takes one pass instead of one rewrite per snapshot. Each snapshot is deduplicated to the
    maximum row per key, so a window partition has at most one row per snapshot.
    """
    deduplicated = max_row_per_key(
        snapshots.filter(present(*keys)), [*keys, timestamp_col]
    )
    window = Window.partitionBy(*keys).orderBy(timestamp_col)
    state = struct(*tracked_cols)
    is_new_version = ~state.eqNullSafe(lag(state).over(window))
    versions = deduplicated.withColumn("_opens", is_new_version).filter("_opens")
    return versions.select(
        *(name for name in snapshots.columns if name != timestamp_col),
        col(timestamp_col).alias("effective_from"),
        lead(timestamp_col).over(window).alias("effective_to"),
    ).withColumn("is_current", col("effective_to").isNull())


def repair_history(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fix gaps, overlaps, empty intervals and incorrect flags, leaving valid histories unchanged.

    Start times take precedence over end times and flags: each version ends when the next starts.
    The last version is current unless it was validly closed, which marks its key as retired.
    Ties on start time prefer the current version. Rows with null keys are dropped.
    """
    start = col("effective_from")
    end = col("effective_to")
    keyed_rows = history.filter(present(*keys))
    versions = max_row_per_key(
        keyed_rows, [*keys, "effective_from"], ["is_current", "effective_to"]
    )
    retired_at = when(~col("is_current") & (end > start), end)
    next_start = lead(start).over(Window.partitionBy(*keys).orderBy(start))
    repaired = versions.withColumn("effective_to", coalesce(next_start, retired_at))
    return repaired.withColumn("is_current", end.isNull())
