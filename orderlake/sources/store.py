"""Named Parquet tables stored under one root directory and registered in the Spark catalog.

A table's directory contains only its current rows, so any Parquet reader can use it::

    ROOT/dim_location/part-*.parquet                  fully overwritten
    ROOT/stg_orders/load_batch=added-7/part-*.parquet appended, one partition per batch
    ROOT/dim_customer/key_range=3/part-*.parquet      upserted, one partition at a time
    ROOT/_progress/stg_orders/                        streaming checkpoint

Like Structured Streaming, this requires atomic renames and a single writer per table.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_replace
from pyspark.sql.types import StringType, StructField, StructType

from orderlake.session import run_concurrently
from orderlake.sources.filesystem import Location
from orderlake.sources.folders import (
    SUPERSEDED,
    claim,
    drafting,
    replace_folder,
    rename_folder,
    retire,
)
from orderlake.sources.scratch import is_scratch, scratch_folder
from orderlake.sources.tables import (
    build_empty_parquet,
    register_external_table,
    stream_parquet,
)

# Partition columns for appended and upserted tables, respectively. ``read`` drops them.
BATCH, KEY_RANGE = "load_batch", "key_range"

_ZSTD_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "7"}


def escape_name(name: str) -> str:
    """Escape ``name`` as a single non-hidden path component; names may come from input files."""
    return (
        re.sub(r"\A_|[^A-Za-z0-9_-]", lambda match: f"~{ord(match[0]):x}~", name) or "~"
    )


def _unescape_name(name: str) -> str:
    return re.sub(
        r"~([0-9a-f]+)~|~",
        lambda match: chr(int(match[1], 16)) if match[1] else "",
        name,
    )


class Store:
    """Manage a lakehouse's tables and the checkpoints of the streams that write to them.

    Tables are registered as external tables in ``database`` (the current database by default),
    unless they are in scratch storage.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.database = database
        self._root = Location(spark, self.root)
        # Cache schemas of tables written through this instance to avoid a schema inference job.
        self._schemas: dict[str, StructType] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty temporary store that is deleted on application exit."""
        return cls(spark, scratch_folder(spark, "store"))

    def path(self, name: str) -> str:
        """Return a table's directory path."""
        return f"{self.root}/{escape_name(name)}"

    def progress_path(self, job_name: str) -> str:
        """Return a job's checkpoint location."""
        return f"{self.root}/_progress/{escape_name(job_name)}"

    def exists(self, name: str) -> bool:
        """Return whether a table has been declared or written."""
        return self._folder(name).exists()

    def tables(self) -> list[str]:
        """List all table names."""
        return [
            _unescape_name(folder)
            for folder in self._root.names()
            if folder[0] not in "_."
        ]

    def superseded(self) -> list[str]:
        """List archived directories from earlier runs, for a retention job to delete."""
        return [
            f"{self.root}/{SUPERSEDED}/{name}"
            for name in (self._root / SUPERSEDED).names()
        ]

    def scan(self, name: str) -> DataFrame:
        """Read a table, including all its partition columns."""
        if not self.exists(name):
            raise LookupError(f"there is no table {name} in {self.root}")
        return self.spark.read.load(self.path(name), "parquet", self._schemas.get(name))

    def read(self, name: str, batch_id: str | None = None) -> DataFrame:
        """Read a table's current rows, optionally only those appended under ``batch_id``."""
        df = self.scan(name)
        df = df if batch_id is None else df.filter(F.col(BATCH) == f"added-{batch_id}")
        return df.drop(BATCH, KEY_RANGE)

    def read_all(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read multiple tables concurrently and return them by name."""
        names = list(names)
        return dict(
            zip(
                names,
                run_concurrently(self.spark, [partial(self.read, n) for n in names]),
            )
        )

    def stream(self, name: str) -> DataFrame:
        """Stream the batches appended to a table."""
        df = self.scan(name)
        if BATCH not in df.columns:
            raise ValueError(
                f"{name} is replaced as a whole, so a stream would take rows twice"
            )
        appended_glob = f"{self.path(name)}/{BATCH}=added-*"
        return stream_parquet(self.spark, appended_glob, df.drop(BATCH).schema)

    def register(self, *names: str) -> None:
        """Register or refresh the named tables in the catalog. Defaults to all tables."""
        for name in () if is_scratch(self.root) else names or self.tables():
            if re.fullmatch(r"\w+", name, re.ASCII):
                register_external_table(
                    self.scan(name), self._folder(name), self.database, name
                )

    def declare(self, name: str, schema: StructType) -> None:
        """Create an empty table for appending if it doesn't exist."""
        if not self.exists(name):
            with drafting(self._folder(name)) as staging_dir:
                (staging_dir / f"{BATCH}=added-/empty.parquet").write_bytes(
                    build_empty_parquet(schema)
                )
                staging_dir.rename(self._folder(name))
            self._schemas[name] = StructType(
                [*schema, StructField(BATCH, StringType())]
            )
            self.register(name)

    def replace(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Create or replace a table and return it. ``rows`` may come from the table itself."""
        pending_dir = self._write(name, rows, partition_by, "whole")
        if partition_by and not pending_dir.partitions():
            null_partition = "/".join(
                f"{col}=__HIVE_DEFAULT_PARTITION__" for col in partition_by
            )
            empty_parquet = build_empty_parquet(rows.drop(*partition_by).schema)
            (pending_dir / f"{null_partition}/empty.parquet").write_bytes(empty_parquet)
        replace_folder(pending_dir, self._root / escape_name(name), self._root)
        self._schemas[name] = rows.schema
        self.register(name)
        return self.read(name)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace multiple tables concurrently. Each table is committed independently."""
        writes = [partial(self.replace, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, writes), strict=True))

    def replace_partitions(
        self,
        name: str,
        rows: DataFrame,
        partition_col: str,
        emptied: Iterable[str] = (),
    ) -> None:
        """Overwrite the partitions present in ``rows`` and truncate any others in ``emptied``.

        The table is unchanged until all rows are staged. Partitions are then swapped in one by one.
        """
        pending_dir = self._write(name, rows, [partition_col], "parts")
        table_dir = self._root / escape_name(name)
        for value in emptied:
            (pending_dir / f"{partition_col}={value}").make_folder()
        for partition in pending_dir.partitions():
            replace_folder(pending_dir / partition, table_dir / partition, self._root)
        pending_dir.remove()
        self.register(name)

    def append(self, name: str, rows: DataFrame, batch_id: str | None = None) -> bool:
        """Append rows atomically. Skip the write and return False for a duplicate ``batch_id``."""
        self.declare(name, rows.schema)
        existing_df = self.scan(name)
        table_dir = self._folder(name)
        if dict(rows.dtypes) != dict(existing_df.drop(BATCH).dtypes):
            raise ValueError(
                f"{name} has the columns {existing_df.dtypes}, not {rows.dtypes}"
            )
        rows = rows.to(existing_df.drop(BATCH).schema)
        if BATCH in existing_df.columns:
            batch_id = escape_name(batch_id or uuid.uuid4().hex)
            added_dir, revised_dir = (
                table_dir / f"{BATCH}={state}-{batch_id}"
                for state in ("added", "revised")
            )
            if added_dir.exists() or revised_dir.exists():
                return False
            with drafting(table_dir) as staging_dir:
                self._writer(rows).parquet(staging_dir.path)
                staging_dir.rename(added_dir)
            claim(added_dir)
        elif batch_id is None:
            columns = {
                partition.partition("=")[0] for partition in table_dir.partitions()
            }
            self._writer(rows).parquet(
                table_dir.path, mode="append", partitionBy=list(columns)
            )
        else:
            raise ValueError(
                f"{name} was written as a whole and doesn't keep batches apart"
            )
        self.register(name)
        return True

    def append_all(self, tables: Mapping[str, DataFrame], batch_id: str) -> None:
        """Append to multiple tables concurrently. A retry completes only the missing appends."""
        writes = [
            partial(self.append, name, df, batch_id) for name, df in tables.items()
        ]
        run_concurrently(self.spark, writes)

    def revise(
        self,
        name: str,
        batches: Iterable[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the given ``load_batch`` partitions by applying ``transform``.

        Streams skip rewritten partitions, so every stream reading the table must have caught up.
        """
        table_dir = self._folder(name)
        batch_ids = sorted({batch.partition("-")[2] for batch in batches})
        for batch_id in batch_ids:
            if (added_dir := table_dir / f"{BATCH}=added-{batch_id}").exists():
                rename_folder(added_dir, table_dir / f"{BATCH}=revised-{batch_id}")
        if revised_batches := [f"revised-{batch_id}" for batch_id in batch_ids]:
            df = transform(self.scan(name).filter(F.col(BATCH).isin(revised_batches)))
            df = df.withColumn(BATCH, regexp_replace(BATCH, "^added", "revised"))
            self.replace_partitions(name, df, BATCH, emptied=revised_batches)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        """Use zstd unless the session sets a codec. Snappy compresses IDs and timestamps poorly."""
        codec = self.spark.conf.get("spark.sql.parquet.compression.codec", None)
        return rows.write if codec else rows.write.options(**_ZSTD_OPTIONS)

    def _write(
        self, name: str, rows: DataFrame, partition_cols: Sequence[str], scope: str
    ) -> Location:
        pending_dir = self._root / f"_{escape_name(name)}.{scope}"
        with drafting(self._folder(name)) as staging_dir:
            self._writer(rows).partitionBy(*partition_cols).parquet(staging_dir.path)
            for orphaned_dir in self._waiting(name):
                retire(orphaned_dir, self._root)
            staging_dir.rename(pending_dir)
        return pending_dir

    def _waiting(self, name: str) -> list[Location]:
        """Return the locations of finished full-table and partition writes pending commit."""
        return [
            self._root / f"_{escape_name(name)}.{scope}" for scope in ("whole", "parts")
        ]

    def _folder(self, name: str) -> Location:
        """Return a table's directory, recovering any swap that crashed between its two renames."""
        table_dir = self._root / escape_name(name)
        pending_table, pending_partitions = self._waiting(name)
        renames = [
            (pending_table, table_dir),
            *(
                (pending_partitions / p, table_dir / p)
                for p in pending_partitions.partitions()
            ),
        ]
        for source, target in renames:
            if not target.exists() and source.exists():
                source.rename(target)
        return table_dir
