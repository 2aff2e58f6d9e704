"""Publish and export stored data in the formats that ingestion accepts."""

from collections.abc import Mapping
from contextlib import ExitStack
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from orderlake.functions.json_text import encode_object
from orderlake.schemas import ORDER_COLUMNS
from orderlake.session import run_concurrently
from orderlake.sources.filesystem import Location
from orderlake.sources.folders import drafting, replace_folder
from orderlake.sources.json_files import JsonSource
from orderlake.sources.manifest import write_manifest
from orderlake.sources.store import escape_name
from orderlake.sources.topic import Topic

# Gzip is not splittable (one task reads each file), so cap the number of records per file.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 50_000,
}


class PublishError(RuntimeError):
    """Raised when publishing orders fails. The broker may have received some of them."""


def publish_orders(orders: DataFrame, topic: Topic) -> None:
    """Publish each order as one JSON message with all its fields, including nulls."""
    payloads = orders.select(
        encode_object(ORDER_COLUMNS).cast("binary").alias("msg_value")
    )
    try:
        topic.send(payloads)
    except (PySparkException, Py4JJavaError) as error:
        raise PublishError(f"sending orders to {topic} failed") from error


def export_json(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    folder: str,
    compressed: bool = False,
) -> None:
    """Export each table as JSON Lines to a directory named after it, and write a manifest.

    Target directories are replaced only after all tables have been written, so a failed write
    leaves the previous export intact. With ``compressed``, the files are gzipped; ingestion
    supports both forms.
    """
    export_dir = Location(spark, folder)
    targets = {name: export_dir / escape_name(name) for name in tables}
    options = {"ignoreNullFields": False, **(_GZIP_OPTIONS if compressed else {})}
    with ExitStack() as stack:
        staging_dirs = {
            name: stack.enter_context(drafting(targets[name])) for name in tables
        }
        write_tasks = [
            partial(df.write.options(**options).json, staging_dirs[name].path)
            for name, df in tables.items()
        ]
        run_concurrently(spark, write_tasks)
        for name in tables:
            replace_folder(staging_dirs[name], targets[name], export_dir)
    sources = {
        name: JsonSource(target.path, "lines") for name, target in targets.items()
    }
    write_manifest(spark, folder, sources)
