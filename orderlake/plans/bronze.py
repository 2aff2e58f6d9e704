"""Bronze layer: raw messages, bulk files and lookups, stored as received."""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, inline, lit, when
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.json_text import array_length
from orderlake.operators.summaries import union_with_label
from orderlake.schemas import (
    JSON_SOURCE_SCHEMAS,
    LOOKUP_SCHEMAS,
    ORDER_SCHEMA,
    STRING,
    build_schema,
)
from orderlake.session import cached, create_literal_df, run_concurrently
from orderlake.sources import files as delivered
from orderlake.sources.filesystem import Location
from orderlake.sources.json_files import (
    JsonSource,
    parse_with_inferred_schema,
    parse_json_files,
)
from orderlake.sources.manifest import MANIFEST_FILE, parse_manifest
from orderlake.sources.store import Store
from orderlake.streaming.runner import append_stream, for_each_batch

log = logging.getLogger(__name__)

RAW_MESSAGES = "orders_raw"
BULK_ORDERS = "bulk_orders"
REJECTED_FILES = "rejected_files"
WITHDRAWN_FILES = "withdrawn_files"
REJECTION_SCHEMA = build_schema(file_path=STRING, problem=STRING)


def with_payload_text(messages: DataFrame) -> DataFrame:
    """Add the payload as the string column ``order_raw``, keeping the message envelope."""
    return messages.withColumn("order_raw", col("msg_value").cast("string"))


def ingest_messages(
    messages: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append each streamed message to ``orders_raw`` exactly once, unparsed to allow replay."""
    return append_stream(with_payload_text(messages), store, RAW_MESSAGES, every)


def _split_orders_and_rejections(
    parsed: DataFrame, *lineage_cols: str
) -> dict[str, DataFrame]:
    rejected = (
        parsed.filter(col("problem").isNotNull())
        .select(*REJECTION_SCHEMA.names)
        .distinct()
    )
    return {
        BULK_ORDERS: parsed.select(inline("records"), *lineage_cols),
        REJECTED_FILES: rejected,
    }


def load_bulk_orders(store: Store, source: JsonSource) -> DataFrame:
    """Overwrite ``bulk_orders`` and ``rejected_files`` from ``source`` and return the orders.

    Every file is read and parsed once, regardless of its name.
    """
    raw_files = delivered.read_files(
        store.spark, source.path, by_line=source.layout == "lines"
    )
    parsed = source.parse(raw_files, ORDER_SCHEMA)
    with delivered.tune_for_small_files(store.spark), cached(parsed):
        return store.replace_all(_split_orders_and_rejections(parsed))[BULK_ORDERS]


def ingest_bulk_files(
    source: JsonSource,
    store: Store,
    every: str | None = None,
    inspect: Callable[[DataFrame, str], DataFrame] | None = None,
) -> StreamingQuery:
    """Append orders from new files to ``bulk_orders``, ingesting each path only once.

    Orders keep their ``file_path``, and invalid files are recorded in ``rejected_files``. The
    ``inspect`` hook receives each batch's parsed files and name, and returns the rows to write.
    """
    store.declare(
        BULK_ORDERS,
        build_schema(**{f.name: f.dataType for f in ORDER_SCHEMA}, file_path=STRING),
    )
    store.declare(REJECTED_FILES, REJECTION_SCHEMA)

    def write_batch(parsed: DataFrame, batch_id: int) -> None:
        batch = f"files-{batch_id}"
        with cached(parsed):
            validated = inspect(parsed, batch) if inspect else parsed
            store.append_all(
                _split_orders_and_rejections(validated, "file_path"), batch
            )

    parsed = source.parse(source.text_stream(store.spark), ORDER_SCHEMA)
    if store.exists(WITHDRAWN_FILES):
        withdrawn = store.read(WITHDRAWN_FILES).withColumn("is_withdrawn", lit(True))
        flagged = parsed.join(withdrawn, "file_path", "left")
        parsed = flagged.filter("is_withdrawn IS NULL").drop("is_withdrawn")
    return for_each_batch(parsed, store, BULK_ORDERS, write_batch, every)


def report_overlooked_files(source: JsonSource, store: Store) -> None:
    """Record the empty and hidden files that the stream skips in ``rejected_files``.

    A hidden name marks a file that is still being written. It is loaded once it has been renamed.
    """
    skipped_files = delivered.list_skipped_files(
        store.spark, source.path, with_text=False
    )
    reason = when(col("is_empty"), "empty").otherwise("hidden_name").alias("problem")
    record_rejections(skipped_files.select("file_path", reason), store)


def record_rejections(rejections: DataFrame, store: Store) -> None:
    """Append rejections to ``rejected_files``, skipping those already recorded."""
    store.declare(REJECTED_FILES, REJECTION_SCHEMA)
    new_rejections = rejections.subtract(store.read(REJECTED_FILES))
    if not new_rejections.isEmpty():
        store.append(REJECTED_FILES, new_rejections)


def read_valid_lookups(
    spark: SparkSession, sources: Mapping[str, JsonSource]
) -> dict[str, DataFrame]:
    """Read each lookup, skipping missing or malformed sources with a warning."""
    existing = [
        name
        for name, source in sources.items()
        if Location(spark, source.path).exists()
    ]
    array_files = {
        name: sources[name].texts(spark)
        for name in existing
        if sources[name].layout == "array"
    }
    valid_names = set(existing) - array_files.keys()
    if array_files:
        is_valid = F.every(array_length("file_text").isNotNull()).alias("is_sound")
        validation_results = (
            union_with_label(array_files, "name").groupBy("name").agg(is_valid)
        )
        valid_names |= {
            row.name for row in validation_results.filter("is_sound").collect()
        }
    for name in sources.keys() - valid_names:
        log.warning(
            "%s was not loaded: %s is missing or broken", name, sources[name].path
        )
    return {
        name: sources[name].read(spark, LOOKUP_SCHEMAS[name])
        for name in existing
        if name in valid_names
    }


def load_lookups(
    store: Store, sources: Mapping[str, JsonSource]
) -> dict[str, DataFrame]:
    """Overwrite and return the tables from ``read_valid_lookups``, leaving the others unchanged."""
    return store.replace_all(read_valid_lookups(store.spark, sources))


def load_manifest(files: DataFrame, store: Store, raw_folder: str) -> DataFrame:
    """Copy and load the sources listed in a delivery's manifest, and return each load status.

    ``files`` holds the entire delivery. Files of listed sources are copied to ``raw_folder`` in
    one pass. Each source is then read from its copies, and its valid files overwrite the table of
    the same name. The schema is inferred if none is declared, so new sources need no code changes.
    """
    spark = store.spark
    path = col("file_path")
    manifest = files.filter(path == MANIFEST_FILE).select("file_text").first()
    source_names = list(parse_manifest(manifest.file_text if manifest else None))

    source_expr = lit(None).cast("string")
    for name in sorted(source_names):
        matches_source = (path == f"{name}.json") | path.startswith(f"{name}/")
        source_expr = when(matches_source, name).otherwise(source_expr)
    copied_files = delivered.write_files(
        files.filter(source_expr.isNotNull()), raw_folder
    )

    def load_source(name: str) -> tuple[int, int, int]:
        source_files = delivered.read_written_files(
            copied_files.filter(source_expr == name), raw_folder
        )
        schema = JSON_SOURCE_SCHEMAS.get(name)
        parsed = parse_json_files(source_files, schema or build_schema())
        with cached(parsed):
            agg_exprs = count("*"), count("problem"), F.sum(array_size("records"))
            files_found, files_rejected, row_count = parsed.agg(*agg_exprs).first()
            if row_count:
                records = (
                    parsed.select(inline("records"))
                    if schema
                    else parse_with_inferred_schema(source_files)
                )
                store.replace(name, records)
        return files_found, files_rejected, row_count or 0

    results = dict(
        zip(
            source_names,
            run_concurrently(
                spark, [partial(load_source, name) for name in source_names]
            ),
        )
    )
    return create_literal_df(
        spark,
        [
            (name, *counts, _load_status(*counts[:2]))
            for name, counts in results.items()
        ],
        "source_name string, files_found bigint, files_rejected bigint, row_count bigint,"
        " load_status string",
    )


def _load_status(files_found: int, files_rejected: int) -> str:
    if not files_found:
        return "missing"
    if files_rejected == files_found:
        return "failed"
    return "partial" if files_rejected else "loaded"
