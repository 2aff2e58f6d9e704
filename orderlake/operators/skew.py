"""Hot key detection and skew-aware joins."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, desc, xxhash64

from orderlake.operators.sizes import fits_broadcast, materialize_if_large

# Skew handling is not worth the overhead for keys with fewer rows than this.
MIN_HOT_ROWS_SETTING = "spark.orderlake.minHotKeyRows"
DEFAULT_MIN_HOT_ROWS = 20_000

# Any key outside the top 1,000 accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000

_SAMPLED_ROWS_PER_HOT_KEY = 200


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns to a single 64-bit value, regardless of their types or nulls."""
    return xxhash64(*keys)


def _min_hot_rows(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS))
    )


def _min_sampled_rows(rows: DataFrame) -> int:
    return min(_SAMPLED_ROWS_PER_HOT_KEY, _min_hot_rows(rows))


def sample_for_skew(rows: DataFrame) -> DataFrame:
    """Sample enough rows to detect hot keys. The sample affects partitioning, never results."""
    return rows.sample(
        min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / _min_hot_rows(rows)), seed=0
    )


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """Map the ``key_hash`` of each key that would overload a task to its relative load.

    A load of 1 equals the number of rows per task in an evenly distributed shuffle.
    """
    counts, rows_per_task = _sampled_hot_keys(rows, keys)
    return {key: count / rows_per_task for key, count in counts.items()}


def hot_key_salt_counts(
    rows: DataFrame, keys: Sequence[str], salts_per_task: int
) -> dict[int, int]:
    """Map the ``key_hash`` of each hot key worth salting to its number of salts.

    A key gets ``salts_per_task`` salts per unit of load. With many tasks, even a small key has a
    high load, so the count is capped at one salt per ``MIN_HOT_ROWS_SETTING`` rows.
    """
    counts, rows_per_task = _sampled_hot_keys(rows, keys)
    min_rows = _min_sampled_rows(rows)
    salt_counts = {
        key: min(math.ceil(count / rows_per_task * salts_per_task), count // min_rows)
        for key, count in counts.items()
    }
    return {key: count for key, count in salt_counts.items() if count > 1}


def _sampled_hot_keys(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[dict[int, int], float]:
    """Return the row counts per hot key and per task within the ``sample_for_skew`` sample."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = sample_for_skew(rows).select(key_hash(keys).alias("hash"))
    sorted_counts = sample.rollup("hash").count().orderBy(desc("count"), "hash")
    counts = dict(sorted_counts.take(MAX_HOT_KEYS + 1))
    rows_per_task = counts.pop(None, 0) / num_partitions
    threshold = max(rows_per_task / 2, _min_sampled_rows(rows))
    return {
        key: count for key, count in counts.items() if count >= threshold
    }, rows_per_task


def join_per_key(
    rows: DataFrame, per_key: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Left or inner equi-join ``rows`` to a table with one row per join key, handling skew.

    ``per_key`` is broadcast if it fits the broadcast threshold. Otherwise, rows with hot keys are
    broadcast-joined to their matches (at most ``MAX_HOT_KEYS`` rows), and only the remaining rows
    are shuffled.
    """
    keys = list(keys)
    per_key = materialize_if_large(per_key)
    if fits_broadcast(per_key):
        return rows.join(broadcast(per_key), keys, how)
    hot_keys = find_hot_keys(rows, keys)
    if not hot_keys:
        return rows.join(per_key, keys, how)
    is_hot = key_hash(keys).isin(list(hot_keys))
    hot_joined = rows.filter(is_hot).join(broadcast(per_key.filter(is_hot)), keys, how)
    return rows.filter(~is_hot).join(per_key, keys, how).unionByName(hot_joined)
