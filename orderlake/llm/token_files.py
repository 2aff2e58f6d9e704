"""Read and write token ids as flat binary files that a trainer can memory-map.

A dataset is a folder with three little-endian files per shard and a manifest:

* ``NAME.tokens``: the concatenated token ids of the shard's documents, as unsigned 16-bit
  integers, or 32-bit if the vocabulary requires it;
* ``NAME.offsets``: unsigned 64-bit token offsets, one per document plus a final end offset;
* ``NAME.docs``: the signed 64-bit ``doc_id`` of each document;
* ``manifest``: a Parquet table with one row per shard. ``base`` is the total token count of all
  preceding shards, so a document's global start is ``base`` plus its offset.

Shards are range-partitioned by ``doc_id``, and each text is encoded once. Every task attempt writes
to unique file names, and the manifest, written last, lists only the attempts Spark committed. This
makes writes safe under executor loss and speculative execution. Files are opened with
``pyarrow.fs``.

A null or empty text is written as just the end id, and long texts are not truncated. Duplicate rows
are preserved, and ties on ``doc_id`` are broken by a hash of the text. A null ``doc_id`` sorts
first and is stored as the minimum bigint. Empty input produces an empty manifest.
"""

import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from orderlake.llm.columns import text_or_empty
from orderlake.llm.vocabulary import Vocabulary
from orderlake.llm.workers import (
    BLOCK_BYTES,
    iter_block_ranges,
    map_batches,
    get_offsets,
)
from orderlake.sources.filesystem import Location

_NULL_ID = np.iinfo(np.int64).min
_SHARD_FILE_TYPES = ("tokens", "offsets", "docs")
_SHARD_SCHEMA = "shard int, name string, dtype string, n_docs long, n_tokens long"
_TOKENS_PER_READ = 1 << 21


def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_path: str | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Tokenize ``text``, append ``end_id`` to each document and write the dataset.

    Returns the manifest. If ``shards`` is omitted, the shard count follows Spark's shuffle
    settings. An existing dataset is never overwritten.
    """
    spark = docs.sparkSession
    if Location(spark, f"{folder}/manifest").exists():
        raise FileExistsError(f"{folder} already holds a dataset")
    if not 0 <= end_id < 1 << 31:
        raise ValueError("the end id must be a non-negative 32-bit integer")
    vocabulary = Vocabulary.shared(spark, tokenizer_path)
    max_token_id = max(end_id, *vocabulary.value.tokenizer.get_vocab().values())
    dtype = "<u2" if max_token_id < 1 << 16 else "<u4"
    Location(spark, folder).make_folder()
    root_uri = Location(spark, folder).uri()

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        fs, base_path = pyarrow.fs.FileSystem.from_uri(root_uri)
        shard = TaskContext.get().partitionId()
        name = f"shard-{shard:06d}-{uuid.uuid4().hex[:12]}"
        n_docs = 0
        n_tokens = 0
        with ExitStack() as stack:
            tokens_file, offsets_file, doc_ids_file = (
                stack.enter_context(fs.open_output_stream(f"{base_path}/{name}.{ext}"))
                for ext in _SHARD_FILE_TYPES
            )
            offsets_file.write(np.zeros(1, "<u8"))
            for batch in chain([first_batch], batches):
                doc_ids_file.write(batch["doc_id"].to_numpy().astype("<i8"))
                for start, end in iter_block_ranges(
                    get_offsets(batch["text"]), BLOCK_BYTES
                ):
                    ids = vocabulary.value.encode(batch["text"][start:end])
                    ends = get_offsets(ids)[1:]
                    tokens_file.write(
                        np.insert(ids.flatten().to_numpy().astype(dtype), ends, end_id)
                    )
                    ends = n_tokens + ends + np.arange(1, len(ids) + 1)
                    offsets_file.write(ends.astype("<u8"))
                    n_docs, n_tokens = n_docs + len(ids), int(ends[-1])
        summary = {
            "name": [name],
            "dtype": [dtype],
            "n_docs": [n_docs],
            "n_tokens": [n_tokens],
        }
        yield pa.record_batch({"shard": pa.array([shard], pa.int32()), **summary})

    doc_id = coalesce(col("doc_id").cast("long"), lit(_NULL_ID))
    texts = docs.select(doc_id.alias("doc_id"), text_or_empty("text").alias("text"))
    sort_keys = [col("doc_id"), xxhash64("text")]
    partitioned = texts.repartitionByRange(*([shards] if shards else []), *sort_keys)
    shard_stats = map_batches(
        partitioned.sortWithinPartitions(*sort_keys), write_shard, _SHARD_SCHEMA
    )

    running_window = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    base_offset = F.sum("n_tokens").over(running_window) - col("n_tokens")
    shard_stats.withColumn("base", base_offset).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard with its number, ``name``, ``dtype``, counts and ``base``."""
    return spark.read.schema(f"{_SHARD_SCHEMA}, base long").parquet(
        f"{folder}/manifest"
    )


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, global ``start``, ``n_tokens`` and ``ids``.

    The end id is included. ``ids`` is an array, or packed little-endian unsigned 32-bit integers
    if ``as_bytes`` is set. Files on a mounted path are memory-mapped; other stores use range reads.
    """
    root_uri = Location(spark, folder).uri()

    def read_shard(shard: dict) -> Iterator[pa.RecordBatch]:
        fs, base_path = pyarrow.fs.FileSystem.from_uri(root_uri)
        is_local = isinstance(fs, pyarrow.fs.LocalFileSystem)
        open_file = pa.memory_map if is_local else fs.open_input_file
        itemsize = np.dtype(shard["dtype"]).itemsize
        with ExitStack() as stack:
            tokens, offsets, doc_ids = (
                stack.enter_context(open_file(f"{base_path}/{shard['name']}.{ext}"))
                for ext in _SHARD_FILE_TYPES
            )
            expected_sizes = [
                itemsize * shard["n_tokens"],
                8 * (shard["n_docs"] + 1),
                8 * shard["n_docs"],
            ]
            if [file.size() for file in (tokens, offsets, doc_ids)] != expected_sizes:
                raise OSError(f"the files of {shard['name']} don't match the manifest")
            offsets = np.frombuffer(offsets.read_buffer(), "<u8").astype(np.int64)
            doc_ids = np.frombuffer(doc_ids.read_buffer(), "<i8")
            for start, end in iter_block_ranges(offsets, _TOKENS_PER_READ):
                block_offsets = (offsets[start : end + 1] - offsets[start]).astype(
                    np.int32
                )
                tokens.seek(itemsize * offsets[start])
                ids = np.frombuffer(
                    tokens.read_buffer(itemsize * int(block_offsets[-1])),
                    shard["dtype"],
                )
                block_doc_ids = doc_ids[start:end]
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            block_doc_ids, mask=block_doc_ids == _NULL_ID
                        ),
                        "start": shard["base"] + offsets[start:end],
                        "n_tokens": np.diff(offsets[start : end + 1]),
                        "ids": _split_by_document(ids, block_offsets, as_bytes),
                    }
                )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from read_shard(shard)

    manifest = read_manifest(spark, folder)
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<int>'}"
    return map_batches(
        manifest.repartitionById(max(1, manifest.count()), "shard"),
        read_partition,
        schema,
    )


def _split_by_document(
    ids: np.ndarray, offsets: np.ndarray, as_bytes: bool
) -> pa.Array:
    if not as_bytes:
        return pa.ListArray.from_arrays(offsets, ids.astype(np.int32))
    buffers = [None, pa.py_buffer(4 * offsets), pa.py_buffer(ids.astype("<u4"))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
