"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
import weakref
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from orderlake.session import is_local
from orderlake.sources.filesystem import Location

_MATERIALIZED = weakref.WeakSet()
_SCRATCH_FOLDERS: set[str] = set()
_STEP_FOLDERS: ContextVar[list[str] | None] = ContextVar("step_folders", default=None)


def _get_shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    folder = Location(
        spark, f"{_get_shared_root(spark)}/orderlake-{label}-{uuid.uuid4().hex}"
    )
    folder.make_folder()
    folder.remove_at_exit()
    _SCRATCH_FOLDERS.add(folder.path)
    return folder.path


def is_scratch(path: str) -> bool:
    """Return whether a path is in one of this application's ``scratch_folder`` directories."""
    parts = path.split("/")
    prefixes = ("/".join(parts[:depth]) for depth in range(1, len(parts) + 1))
    return ".." not in parts and any(prefix in _SCRATCH_FOLDERS for prefix in prefixes)


@contextmanager
def releasing_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that this thread created with ``materialize`` inside the block.

    This limits a multi-step job to one step's scratch storage at a time. The block must write its
    result elsewhere, because DataFrames derived from those tables can't be read afterwards.
    """
    folders = []
    token = _STEP_FOLDERS.set(folders)
    try:
        yield
    finally:
        _STEP_FOLDERS.reset(token)
        for folder in folders:
            Location(spark, folder).remove()
            _SCRATCH_FOLDERS.discard(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage as Parquet and return a DataFrame that reads it back.

    Like a checkpoint, this truncates the lineage. It also allows column pruning and gives Spark
    accurate size statistics for join planning. An already materialized DataFrame is returned
    unchanged, so operators can call this on any input without writing it twice.
    """
    if rows in _MATERIALIZED:
        return rows
    spark = rows.sparkSession
    folder = scratch_folder(spark, "rows")
    if (step_folders := _STEP_FOLDERS.get()) is not None:
        step_folders.append(folder)
    path = f"{folder}/data"
    rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _MATERIALIZED.add(materialized_df)
    return materialized_df
