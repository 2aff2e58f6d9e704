"""Start streaming queries that write to a store and resume from their checkpoints.

Each job accepts ``every``: a trigger interval such as ``DEFAULT_TRIGGER_INTERVAL`` to run
indefinitely, or None to process the available data and then stop.
"""

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderlake.session import is_local, create_literal_df, preferring
from orderlake.sources.scratch import releasing_scratch
from orderlake.sources.store import Store
from orderlake.sources.upserts import UpsertKey, replace_keyed, upsert

DEFAULT_TRIGGER_INTERVAL = "30 seconds"

# Late orders are always accepted, so state is never evicted. Keep it on disk, not on the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SETTINGS_LOCK = threading.Lock()


def _get_state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return the state store and shuffle partition settings.

    The state partition count is fixed on first start, so clusters get headroom to scale out.
    """
    cores = spark.sparkContext.defaultParallelism
    num_partitions = cores if is_local(spark) else max(cores, 200)
    return {
        **_ROCKSDB_STATE_SETTINGS,
        "spark.sql.shuffle.partitions": str(num_partitions),
    }


def _start_query(
    writer: DataStreamWriter, store: Store, job_name: str, every: str | None
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    # A streaming query copies the session's settings at startup.
    with _SETTINGS_LOCK, preferring(
        store.spark, _get_state_store_settings(store.spark)
    ):
        return writer.trigger(**trigger).start(
            checkpointLocation=store.progress_path(job_name)
        )


def append_stream(
    df: DataFrame, store: Store, table: str, every: str | None = None
) -> StreamingQuery:
    """Append a stream to a table with exactly-once semantics."""
    store.declare(table, df.schema)

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        if not store.append(table, batch, str(batch_id)):
            # A replayed batch is already written, but must still run to update the state store.
            batch.write.save(format="noop", mode="append")

    return for_each_batch(df, store, table, append_batch, every)


def for_each_batch(
    df: DataFrame,
    store: Store,
    job_name: str,
    handler: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch's new or updated rows and its batch ID.

    The last batch is replayed after a crash, so ``handler`` must be idempotent. Scratch tables
    that it materializes are released after each batch, so scratch storage doesn't grow.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with releasing_scratch(store.spark):
            handler(batch, batch_id)

    return _start_query(
        df.writeStream.outputMode("update").foreachBatch(process_batch),
        store,
        job_name,
        every,
    )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def ensure_upsert_table(store: Store, name: str, df: DataFrame, key: UpsertKey) -> None:
    """Create an empty upsert table with ``df``'s schema if missing, so it is readable right away."""
    if not store.exists(name):
        replace_keyed(store, name, create_literal_df(store.spark, [], df.schema), key)


@dataclass(frozen=True)
class LiveAggregate:
    """A materialized streaming aggregate. Each micro-batch rewrites only affected partitions."""

    name: str
    key: UpsertKey

    def start(
        self, aggregated: DataFrame, store: Store, every: str | None = None
    ) -> StreamingQuery:
        """Start a query that keeps the table in sync with ``aggregated``."""

        def upsert_batch(batch: DataFrame, _: int) -> None:
            upsert(store, self.name, batch, self.key)

        ensure_upsert_table(store, self.name, aggregated, self.key)
        return for_each_batch(aggregated, store, self.name, upsert_batch, every)

    def read(self, store: Store) -> DataFrame:
        """Read the table as of the last completed micro-batch."""
        return store.read(self.name)
