"""Input tables: Parquet files or directories named ``NAME.parquet``."""

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from orderlake.schemas import INPUT_SCHEMAS, LOOKUP_SCHEMAS
from orderlake.sources.filesystem import Location

# By default, a file stream skips files more than a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"

# Limit the micro-batch size so that a failure during a backlog loses minutes of work, not days.
_BATCH_BYTES_PER_CORE = 1 << 30

_MIN_REPARTITION_BYTES = 512 << 10

_STORE_TABLE_MARKER = "Kept by an orderlake store"


def create_file_stream_reader(
    spark: SparkSession, max_files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a recursive stream reader that reads each file exactly once, regardless of age."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    if max_files_per_batch is not None:
        return reader.option("maxFilesPerTrigger", max_files_per_batch)
    cores = spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", cores * _BATCH_BYTES_PER_CORE)


def to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since file streams only accept directories or globs."""
    if not Location(spark, path).is_file():
        return path
    parent_dir, separator, file_name = path.rpartition("/")
    return f"{parent_dir}{separator}{{{file_name}}}"


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, **reader_options
) -> DataFrame:
    """Stream a Parquet file or directory, forwarding options to ``create_file_stream_reader``."""
    return (
        create_file_stream_reader(spark, **reader_options)
        .schema(schema)
        .parquet(to_stream_path(spark, path))
    )


def build_empty_parquet(schema: StructType) -> bytes:
    """Build a zero-row Parquet file so that readers can infer the schema of an empty table."""
    buffer = pa.BufferOutputStream()
    pq.write_table(to_arrow_schema(schema.toNullable()).empty_table(), buffer)
    return buffer.getvalue().to_pybytes()


def register_external_table(
    df: DataFrame, table_dir: Location, database: str | None, name: str
) -> None:
    """Register the Parquet directory that ``df`` was read from as an external catalog table.

    If a table with that name exists but was not registered by a store, leave it unchanged and
    raise ``ValueError``.
    """
    spark = df.sparkSession
    table = f"`{database}`.`{name}`" if database else f"`{name}`"
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    if spark.catalog.tableExists(table):
        existing = spark.catalog.getTable(table)
        if (existing.tableType, existing.description) != (
            "EXTERNAL",
            _STORE_TABLE_MARKER,
        ):
            raise ValueError(f"{table} is taken; give the store a database of its own")
        spark.sql(f"DROP TABLE {table}")
    partition_cols = ", ".join(
        {partition.partition("=")[0] for partition in table_dir.partitions()}
    )
    location = table_dir.qualified().replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {table} ({df.schema.toDDL()}) USING parquet LOCATION '{location}'"
        + f" COMMENT '{_STORE_TABLE_MARKER}'"
        + (f" PARTITIONED BY ({partition_cols})" if partition_cols else "")
    )
    if partition_cols:
        spark.catalog.recoverPartitions(table)


def repartition_if_unsplittable(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df`` if its source is a single large Parquet file with too few row groups."""
    source = Location(df.sparkSession, path)
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        source.is_file()
        and source.size() > _MIN_REPARTITION_BYTES
        and 4 * source.row_groups() <= cores
    ):
        return df.repartition(cores)
    return df


@dataclass(frozen=True)
class InputTables:
    """Reader for the input tables in a directory, using their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a full table."""
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(self.path(name))

    def spread(self, name: str) -> DataFrame:
        """Read a table, repartitioning if needed to parallelize per-row parsing or transforms."""
        return repartition_if_unsplittable(self.read(name), self.path(name))

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream, with the same repartitioning as ``spread``."""
        df = stream_parquet(self.spark, self.path(name), INPUT_SCHEMAS[name])
        return repartition_if_unsplittable(df, self.path(name))

    def orders(self) -> DataFrame:
        """Read the bulk order history."""
        return self.read("bulk_orders")

    def messages(self) -> DataFrame:
        """Read the archived topic messages, partitioned for parallel parsing."""
        return self.spread("order_messages")

    def order_files(self) -> DataFrame:
        """Read the archived bulk files, one row per file, partitioned for parallel parsing."""
        return self.spread("order_files")

    def lookup_files(self) -> DataFrame:
        """Read the archived lookup files as ``file_path`` and ``file_text``."""
        return self.read("lookup_files").withColumnRenamed("file_name", "file_path")

    def lookups(self, *names: str) -> dict[str, DataFrame]:
        """Read the named lookup tables, or all six by default."""
        return {name: self.read(name) for name in names or LOOKUP_SCHEMAS}
