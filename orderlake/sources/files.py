"""Read and write delivered files as rows of ``file_path`` and ``file_text``.

Spark's readers skip empty files and names that start with ``_`` or a dot. Tasks list, read
and write these files through ``pyarrow.fs`` so that none are silently dropped.
"""

import re
import uuid
from contextlib import AbstractContextManager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    regexp_replace,
    replace,
    split,
    substr,
    url_decode,
)
from pyspark.sql.streaming import DataStreamReader

from orderlake.session import preferring
from orderlake.sources.filesystem import Location
from orderlake.sources.scratch import materialize
from orderlake.sources.tables import create_file_stream_reader, to_stream_path

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Paths that Spark treats as hidden, and the subset that are Hadoop marker and checksum files.
_HIDDEN_PATH_PATTERN = re.compile(r"(?:\A|/)(?:\.|_[^/=]*(?:/|\Z))|\._COPYING_(?:/|\Z)")
_METADATA_FILE_PATTERN = re.compile(r"(?:\A|/)(?:_SUCCESS|\.[^/]*\.crc)\Z")

# Characters that must be escaped for Spark to list a file and interpret its path literally.
_UNSAFE_CHAR_PATTERN = re.compile(r"\A[._]|[\x00-\x1f%:*?\[\]{}\\]|(?<=\._COPYING)_\Z")
_MAX_NAME_LENGTH = 240
_NO_NAME, _NAME_GOES_ON = "%_", "%+/+"


def _relative_path(uri: Column | str, source: Location) -> Column:
    """Return a file's path relative to ``source``, or its name if ``source`` is the file itself."""
    root = source.absolute_path()
    base_dir = root.rpartition("/")[0] if source.is_file() else root
    encoded_path = regexp_replace(uri, r"\A[^/]*:(?://[^/]*)?", "")
    path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    return substr(path, lit(len(base_dir) + 2)).alias("file_path")


def tune_for_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune Spark for loading many small files.

    By default, Spark launches one listing task per new file in a stream and packs only a few
    dozen files into each read task, so the output table also ends up with many small files.
    """
    parallelism = spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(parallelism),
        "spark.sql.files.openCostInBytes": "64k",
    }
    return preferring(spark, settings)


def _load_texts(
    reader: DataFrameReader | DataStreamReader,
    source: Location,
    path: str,
    by_line: bool,
) -> DataFrame:
    if by_line:
        df, text = reader.text(path), col("value")
    else:
        # The binaryFile reader opens a file at a third of the cost of the whole-text reader.
        df = reader.load(path, format="binaryFile", schema=_BINARY_FILE_SCHEMA)
        text = col("content").cast("string")
    return df.select(
        _relative_path("_metadata.file_path", source), text.alias("file_text")
    )


def read_texts(spark: SparkSession, path: str, by_line: bool = False) -> DataFrame:
    """Recursively read the non-empty files at ``path`` as text, one row per file or line."""
    reader = spark.read.option("recursiveFileLookup", True)
    return _load_texts(reader, Location(spark, path), path, by_line)


def stream_texts(spark: SparkSession, path: str, by_line: bool = False) -> DataFrame:
    """Streaming version of ``read_texts``. Each path is processed once."""
    return _load_texts(
        create_file_stream_reader(spark),
        Location(spark, path),
        to_stream_path(spark, path),
        by_line,
    )


def list_skipped_files(
    spark: SparkSession, path: str, with_text: bool = True
) -> DataFrame:
    """List the files at or under ``path`` that Spark skips, with an ``is_empty`` flag.

    One task lists the top-level directory, then subdirectories are listed recursively in parallel.
    """
    root_uri = Location(spark, path).uri()

    def get_relative_path(entry: fs.FileInfo, base: str) -> str:
        return entry.path[len(base) + 1 :] or entry.base_name

    def is_skipped_data_file(entry: fs.FileInfo, base: str) -> bool:
        rel_path = get_relative_path(entry, base)
        is_skipped = entry.is_file and (
            entry.size == 0 or _HIDDEN_PATH_PATTERN.search(rel_path)
        )
        return bool(is_skipped) and not _METADATA_FILE_PATTERN.search(rel_path)

    def list_top_level(batches):
        filesystem, base = fs.FileSystem.from_uri(root_uri)
        for _ in batches:
            info = filesystem.get_file_info(base)
            entries = (
                [info]
                if info.is_file
                else filesystem.get_file_info(fs.FileSelector(base))
            )
            candidates = (
                e for e in entries if not e.is_file or is_skipped_data_file(e, base)
            )
            yield pa.record_batch(
                {"path": pa.array([e.path for e in candidates], pa.string())}
            )

    def list_recursively(batches):
        filesystem, base = fs.FileSystem.from_uri(root_uri)
        for info in (
            e for batch in batches for e in filesystem.get_file_info(batch[0].tolist())
        ):
            selector = fs.FileSelector(info.path, allow_not_found=True, recursive=True)
            for entry in [info] if info.is_file else filesystem.get_file_info(selector):
                if is_skipped_data_file(entry, base):
                    with filesystem.open_input_file(entry.path) as file:
                        content = file.read() if with_text else b""
                    record = {
                        "file_path": get_relative_path(entry, base),
                        "file_text": content,
                    }
                    yield pa.RecordBatch.from_pylist(
                        [{**record, "is_empty": entry.size == 0}]
                    )

    top_level_df = spark.range(1, numPartitions=1).mapInArrow(
        list_top_level, "path string"
    )
    schema = "file_path string, file_text binary, is_empty boolean"
    skipped_df = top_level_df.repartition(
        spark.sparkContext.defaultParallelism
    ).mapInArrow(list_recursively, schema)
    return skipped_df.withColumn("file_text", col("file_text").cast("string"))


def read_files(spark: SparkSession, path: str, by_line: bool = False) -> DataFrame:
    """Read all files at or under ``path``, whole or by line, including empty and hidden files."""
    skipped_df = list_skipped_files(spark, path).drop("is_empty")
    if by_line:
        skipped_df = skipped_df.withColumn(
            "file_text", explode(split("file_text", "[\r\n]+"))
        )
    return read_texts(spark, path, by_line).unionByName(skipped_df)


def write_files(files: DataFrame, folder: str) -> DataFrame:
    """Write each row as a file under ``folder`` and return its ``file_path`` and ``stored_path``.

    Paths are preserved, except that anything that would allow path traversal or that Spark would
    hide or misread is percent-encoded; ``original_path`` reverses this. Null text produces an empty
    file. Each file is renamed into place once fully written, and task retries are idempotent.
    """
    root_uri = Location(files.sparkSession, folder).uri()

    def encode_path(path: str) -> str:
        *dirs, filename = path.split("/")
        return "/".join(
            [*(encode_name(name, False) for name in dirs), encode_name(filename, True)]
        )

    def encode_name(name: str, is_file: bool) -> str:
        name = (
            _UNSAFE_CHAR_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", name)
            or _NO_NAME
        )
        # Only files end in .json, so a file name can never collide with a directory name.
        name += _NO_NAME if name.endswith(".json") != is_file else ""
        step = (
            len(name)
            if len(name.encode()) <= _MAX_NAME_LENGTH
            else _MAX_NAME_LENGTH // 4
        )
        return _NAME_GOES_ON.join(name[i : i + step] for i in range(0, len(name), step))

    def write_partition(batches):
        filesystem, base = fs.FileSystem.from_uri(root_uri)
        for batch in batches:
            paths = list(map(encode_path, batch[0].tolist()))
            for path, content in zip(paths, batch[1], strict=True):
                parent = f"{base}/{path}".rpartition("/")[0]
                staging_path = f"{parent}/.writing-{uuid.uuid4().hex}"
                filesystem.create_dir(parent)
                with filesystem.open_output_stream(
                    staging_path, compression=None
                ) as stream:
                    stream.write(content.as_buffer())
                filesystem.move(staging_path, f"{base}/{path}")
            yield pa.record_batch({"file_path": batch[0], "stored_path": paths})

    contents_df = files.select(
        "file_path", coalesce("file_text", lit("")).cast("binary")
    )
    Location(files.sparkSession, folder).make_folder()
    schema = "file_path string, stored_path string"
    return materialize(
        contents_df.toDF("file_path", "content").mapInArrow(write_partition, schema)
    )


def read_written_files(written_df: DataFrame, folder: str) -> DataFrame:
    """Read only the files listed in ``written_df``, a subset of the ``write_files`` output."""
    root_uri = Location(written_df.sparkSession, folder).uri()

    def read_partition(batches):
        filesystem, base = fs.FileSystem.from_uri(root_uri)
        for row in (row for batch in batches for row in batch.to_pylist()):
            with filesystem.open_input_file(f"{base}/{row['stored_path']}") as file:
                yield pa.record_batch(
                    {"file_path": [row["file_path"]], "file_text": [file.read()]}
                )

    files_df = written_df.mapInArrow(
        read_partition, "file_path string, file_text binary"
    )
    return files_df.withColumn("file_text", col("file_text").cast("string"))


def original_path(stored_path: Column | str) -> Column:
    """Decode a path encoded by ``write_files`` back to its original ``file_path``."""
    encoded_path = replace(replace(stored_path, lit(_NAME_GOES_ON)), lit(_NO_NAME))
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))
