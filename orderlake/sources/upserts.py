"""Inserting and updating rows by key. The work is done on writing, so a read is a plain scan."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, unix_date, zeroifnull

from orderlake.functions.columns import null_safe_join_condition
from orderlake.operators.latest import max_row_per_key
from orderlake.session import cached
from orderlake.sources.store import KEY_RANGE, Store


@dataclass(frozen=True)
class UpsertKey:
    """The ``columns`` that identify rows, which of them win, and how they are partitioned.

    With a ``rank`` the greatest row wins wherever it came from, so batches may come in any order,
    and twice. Without one, the rows of a batch take the place of all stored rows with their key.
    A table is partitioned by the day of the key column ``dated_by``, or else into hash ``buckets``;
    neither may change while the table exists.
    """

    columns: Sequence[str]
    rank: Sequence[str] | None = None
    dated_by: str | None = None
    buckets: int = 8

    def winners(self, rows: DataFrame) -> DataFrame:
        """The rows that count."""
        return (
            rows
            if self.rank is None
            else max_row_per_key(rows, self.columns, self.rank)
        )

    def partitioned(self, rows: DataFrame) -> DataFrame:
        """Add ``key_range``. It hashes as a shuffle does, so a task writes to few buckets."""
        if self.dated_by:
            day = zeroifnull(unix_date(col(self.dated_by).cast("date")))
            return rows.withColumn(KEY_RANGE, day).hint("rebalance", KEY_RANGE)
        return rows.withColumn(
            KEY_RANGE, pmod(F.hash(*self.columns), lit(self.buckets))
        )


def replace_keyed(
    store: Store, name: str, rows: DataFrame, key: UpsertKey
) -> DataFrame:
    """Create or replace a table that later batches can be upserted into, and return it."""
    return store.replace(name, key.partitioned(key.winners(rows)), [KEY_RANGE])


def upsert(store: Store, name: str, rows: DataFrame, key: UpsertKey) -> None:
    """Insert new keys and update known ones, rewriting only the partitions that they fall in."""
    if not store.exists(name):
        replace_keyed(store, name, rows, key)
        return
    batch = key.partitioned(key.winners(rows))
    with cached(batch):
        touched = [
            row[KEY_RANGE] for row in batch.select(KEY_RANGE).distinct().collect()
        ]
        if not touched:
            return
        stored = store.scan(name).filter(col(KEY_RANGE).isin(touched))
        if key.rank is None:
            keys = batch.select(
                [col(column).alias(f"new_{column}") for column in key.columns]
            )
            stored = stored.join(
                keys,
                null_safe_join_condition(stored, keys, key.columns, "new_"),
                "left_anti",
            )
        merged = key.winners(stored.drop(KEY_RANGE).unionByName(batch.drop(KEY_RANGE)))
        store.replace_partitions(name, key.partitioned(merged), KEY_RANGE)
