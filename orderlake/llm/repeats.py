"""Exact substring deduplication across documents, using a leveled suffix-array index.

A byte is a duplicate if it lies in a substring of ``min_bytes`` UTF-8 bytes that also occurs in a
document with a smaller ``doc_id``. Substrings are matched on the original input and never cross
document boundaries.

Suffixes are partitioned so that equal substrings land in the same shard, and the number of shards
grows with the corpus. Each shard is processed in batches. Each batch is sorted into a suffix array
and merge-scanned against the shard's levels, and levels of equal size are merged. Heavily
duplicated substrings are filtered out before the shuffle and never enter a level. Hot seeds, which
many distinct substrings share, are spread over all shards to avoid skew. ``SuffixIndex`` persists
the levels for incremental deduplication.

Suffixes are shuffled in compressed chunks, and each block is split at most ``FAN_OUT`` ways. With
more shards than that, chunks are first shuffled to shard groups and repacked there. This keeps
chunks large at any scale: one shuffle handles 32 GiB of text, and two handle 128 TiB. Up to the
fan-out limit the number of chunks is blocks times shards, so they are encoded and decoded in bulk,
and only compression is done per chunk.

Null texts are treated as empty, and texts shorter than ``min_bytes`` have no duplicates.
Repetition within a single document is retained. Rows that share a ``doc_id`` are not deduplicated
against each other, and each is evaluated on its own text. A null ``doc_id`` sorts last. Long texts
are indexed in slices, without truncation. Empty input produces empty output.
"""

import json
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, replace
from functools import partial, reduce
from itertools import count, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_distinct,
    desc,
    inline,
    lit,
    octet_length,
    pmod,
    shiftleft,
    xxhash64,
)

from orderlake.llm.columns import unique_column_name, text_or_empty
from orderlake.llm.grams import run_starts
from orderlake.llm.suffix_arrays import (
    SPAN,
    IndexLayout,
    LeveledSuffixIndex,
    Suffixes,
    iter_anchored_suffixes,
    merge_spans,
    find_duplicate_spans,
    build_suffix_array,
)
from orderlake.llm.workers import apply_arrow_udf, map_batches, utf8_bytes
from orderlake.session import preferring
from orderlake.sources.filesystem import Location
from orderlake.sources.scratch import materialize

MIN_BYTES = 50

# Bytes of text indexed per shard. The shard's levels use about seven times as much memory.
SHARD_BYTES = 8 << 20
BATCH_SUFFIXES = 1 << 16
FAN_OUT = 1 << 12

# With more shards than this, a task indexes several shards sequentially.
MAX_TASKS = 1 << 16

# Any seed ranked below this limit accounts for less than 1/100,000 of all suffixes.
MAX_HOT_SEEDS = 100_000

_SUFFIXES_BEFORE_SHUFFLE = 1 << 18
_SAMPLES_PER_HOT_SEED = 100
_MIN_HOT_SUFFIXES = 200

_NEW, _KEPT_LEVEL, _MERGING_LEVEL = 2, 1, 0
_CHUNK_SCHEMA = (
    "shard int, role int, suffixes binary,"
    " spans array<struct<doc: long, variant: long, start: long, end: long>>"
)
_EMPTY_SPANS = pa.array([], SPAN)
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    as_bytes: bool = False,
    output: str = "repeats",
    shard_bytes: int = SHARD_BYTES,
    batch_suffixes: int = BATCH_SUFFIXES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Add or replace the ``output`` struct with the ``kept`` content and ``removed`` byte spans.

    By default ``kept`` is a string, with partial characters at span boundaries dropped. With
    ``as_bytes`` it is exactly the remaining bytes. The last three arguments only tune performance.
    """
    doc_stats = docs.groupBy("doc_id").agg(F.count("*"), F.sum(octet_length("text")))
    doc_stats = doc_stats.toDF("doc_id", "rows", "bytes")
    max_rows_per_id, corpus_bytes = doc_stats.agg(F.max("rows"), F.sum("bytes")).first()
    # The text hash is only needed to disambiguate duplicate ids; a constant is free to shuffle.
    variant = lit(0).cast("long") if max_rows_per_id == 1 else _text_hash()

    layout = plan_layout(
        docs, corpus_bytes or 0, corpus_bytes or 0, min_bytes, shard_bytes
    )
    chunks = _partition_suffixes(docs, variant, layout, fan_out)
    scanned = _scan_shards(chunks, layout, batch_suffixes, keep_levels=False)
    with preferring(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        spans = materialize(_explode_spans(scanned))
    return _remove_spans(docs, spans, variant, as_bytes, output)


def plan_layout(
    docs: DataFrame,
    docs_bytes: int,
    corpus_bytes: int,
    min_bytes: int,
    shard_bytes: int,
) -> IndexLayout:
    """Choose the shard count for a corpus like ``docs`` and find seeds that fill half a shard each.

    These hot seeds are detected by sampling. They affect partitioning only, never the result.
    """
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    layout = IndexLayout(
        min_bytes, max(n_partitions, math.ceil(corpus_bytes / shard_bytes))
    )
    # A text has about two anchors for every ``reach + 2`` bytes.
    half_shard_suffixes = corpus_bytes / (layout.reach + 2) / layout.shards
    if half_shard_suffixes < _MIN_HOT_SUFFIXES or not docs_bytes:
        return layout

    def extract_contexts(batches):
        for array in _batch_suffix_arrays(
            _extract_suffixes(batches, layout), BATCH_SUFFIXES
        ):
            find_duplicate_spans(array, [], layout)
            array = array[array.windows != 0]
            columns = {"ahead": array.ahead.tolist(), "behind": array.behind.tolist()}
            yield pa.record_batch({"seed": array.seed_hashes(layout), **columns})

    hot_threshold = half_shard_suffixes * docs_bytes / corpus_bytes
    fraction = min(1.0, _SAMPLES_PER_HOT_SEED / hot_threshold)
    sample = _select_keyed_text(docs.sample(fraction, seed=0), lit(0).cast("long"))
    seeds = (
        map_batches(sample, extract_contexts, "seed long, ahead binary, behind binary")
        .groupBy("seed")
        .agg(count_distinct(xxhash64("ahead", "behind")).alias("contexts"))
        .filter(col("contexts") > max(1, hot_threshold * fraction))
        .orderBy(desc("contexts"), "seed")
    )
    return replace(layout, hot_seeds=[row.seed for row in seeds.take(MAX_HOT_SEEDS)])


def group_sizes(shards: int, fan_out: int) -> list[int]:
    """Return the shard group size for each shuffle, minimizing shuffles and balancing fan-out."""
    if fan_out < 2:
        raise ValueError("a block must be split at least two ways")
    n_shuffles = next(n for n in count(1) if fan_out**n >= shards)
    n_splits = next(n_splits for n_splits in count(1) if n_splits**n_shuffles >= shards)
    return [n_splits**remaining for remaining in reversed(range(n_shuffles))]


class SuffixIndex:
    """Incremental suffix index, stored in a folder as one Parquet table per level. Single writer.

    The n-th increment is scanned against the stored levels and written as ``level-n``. Levels of
    equal size merge like carries in a binary counter: ``level-6`` holds increments 5 and 6, and
    ``level-8`` all eight. Larger levels are only read. An increment is committed once its level is
    fully written, so a failed one can be retried. Superseded levels are not deleted automatically.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, folder)
        self.layout = IndexLayout(
            **json.loads((self.folder / "layout.json").read_text())
        )

    @classmethod
    def create(
        cls,
        folder: str,
        sample_docs: DataFrame,
        final_bytes: int,
        min_bytes: int = MIN_BYTES,
    ) -> "SuffixIndex":
        """Create an empty index sized for ``final_bytes`` of text similar to ``sample_docs``."""
        layout_file = Location(sample_docs.sparkSession, folder) / "layout.json"
        if layout_file.exists():
            raise FileExistsError(f"{folder} already holds an index")
        sample_bytes = sample_docs.agg(F.sum(octet_length("text"))).first()[0] or 0
        layout = plan_layout(
            sample_docs, sample_bytes, final_bytes, min_bytes, SHARD_BYTES
        )
        layout_file.write_text(json.dumps(asdict(layout)))
        return cls(sample_docs.sparkSession, folder)

    def levels(self) -> list[int]:
        """Return the ids of the active levels, newest first."""
        names = (name.partition("-") for name in self.folder.names())
        last = max(
            (int(level_id) for prefix, _, level_id in names if prefix == "level"),
            default=0,
        )
        return [
            last >> bit << bit for bit in range(last.bit_length()) if last >> bit & 1
        ]

    def add(
        self, docs: DataFrame, as_bytes: bool = False, output: str = "repeats"
    ) -> DataFrame:
        """Index ``docs`` and deduplicate them against the corpus so far, like ``remove_repeats``.

        Earlier documents are not reprocessed, so increments should be added in ``doc_id`` order.
        """
        levels = self.levels()
        level_id = max(levels, default=0) + 1
        max_retained_id = level_id & (level_id - 1)
        stored_levels = (
            self._level(level).withColumn(
                "role", lit(_KEPT_LEVEL if level <= max_retained_id else _MERGING_LEVEL)
            )
            for level in levels
        )
        chunks = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            (
                df.filter(col("suffixes").isNotNull()).drop("spans")
                for df in stored_levels
            ),
            _partition_suffixes(docs, _text_hash(), self.layout, FAN_OUT),
        )
        target = self.folder / f"level-{level_id}"
        staging = target.draft()
        _scan_shards(
            chunks, self.layout, BATCH_SUFFIXES, keep_levels=True
        ).write.parquet(staging.path)
        staging.rename(target)
        return _remove_spans(
            docs, _explode_spans(self._level(level_id)), _text_hash(), as_bytes, output
        )

    def _level(self, level_id: int) -> DataFrame:
        return self.spark.read.schema(_CHUNK_SCHEMA).parquet(
            f"{self.folder.path}/level-{level_id}"
        )


def _doc_sort_key() -> Column:
    return coalesce(col("doc_id").cast("long"), lit(np.iinfo(np.int64).max))


def _text_hash() -> Column:
    return xxhash64("text")


def _select_keyed_text(docs: DataFrame, variant: Column) -> DataFrame:
    return docs.select(_doc_sort_key(), variant, text_or_empty("text")).toDF(
        "doc", "variant", "text"
    )


def _explode_spans(chunks: DataFrame) -> DataFrame:
    return chunks.select(inline("spans"))


def _extract_suffixes(
    batches: Iterable[pa.RecordBatch], layout: IndexLayout
) -> Iterator[Suffixes]:
    for batch in batches:
        keys = batch["doc"].to_numpy(), batch["variant"].to_numpy()
        yield from iter_anchored_suffixes(*utf8_bytes(batch["text"]), *keys, layout)


def _batch_suffix_arrays(parts: Iterable[Suffixes], size: int) -> Iterator[Suffixes]:
    """Buffer consecutive parts and flush them as a suffix array once they reach ``size``."""
    buffer, n_buffered = [], 0
    for part in filter(len, parts):
        buffer.append(part)
        n_buffered += len(part)
        if n_buffered >= size:
            array = build_suffix_array(buffer)
            buffer = []
            n_buffered = 0
            yield array
    if buffer:
        yield build_suffix_array(buffer)


def _build_chunks(
    shards, suffixes, spans: pa.StructArray, span_offsets
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "shard": pa.array(shards, pa.int32()),
            "role": pa.array([_NEW] * len(shards), pa.int32()),
            "suffixes": pa.array(suffixes, pa.binary()),
            "spans": pa.ListArray.from_arrays(
                pa.array(span_offsets, pa.int32()), spans
            ),
        }
    )


def _unpack_chunks(
    batches: Iterable[pa.RecordBatch],
    pending_spans: list[pa.StructArray],
    layout: IndexLayout,
    size: int,
) -> Iterator[Suffixes]:
    """Yield the chunks' suffixes, copying spans to ``pending_spans`` so the chunks can be freed."""
    for batch in batches:
        pending_spans.append(pa.concat_arrays([batch["spans"].flatten().cast(SPAN)]))
        yield from Suffixes.unpack_parts(
            (blob.as_py() for blob in batch["suffixes"]), layout, size
        )


def _split_by_shard_group(
    block: Suffixes, spans: pa.StructArray, group_size: int
) -> pa.RecordBatch:
    """Build one chunk per shard group. Spans need no further processing and are spread evenly."""
    group_ids = block.shard // group_size
    order = np.argsort(
        group_ids.astype(np.min_scalar_type(group_ids.max())), kind="stable"
    )
    order = order[block.windows[order] != 0]
    starts = run_starts(group_ids[order])
    packed = block.pack_parts(order, np.append(starts, len(order)))
    span_offsets = np.arange(len(starts) + 1) * len(spans) // len(starts)
    return _build_chunks(group_ids[order[starts]], packed, spans, span_offsets)


def _map_chunks_by_address(
    chunks: DataFrame, func: Callable[..., Iterator[pa.RecordBatch]]
) -> DataFrame:
    """Stream consecutive chunks with the same address through ``func(address, batches)``.

    An address is a shard or shard group id. Each record batch holds chunks of a single role.
    """

    def split_batches(batches):
        for batch in batches:
            starts = np.union1d(
                *(run_starts(batch[name].to_numpy()) for name in ("shard", "role"))
            )
            yield from (
                batch[start:end] for start, end in pairwise([*starts, len(batch)])
            )

    def process_partition(batches):
        for address, group in groupby(
            split_batches(batches), lambda b: b["shard"][0].as_py()
        ):
            yield from func(address, group)

    return map_batches(chunks, process_partition, _CHUNK_SCHEMA)


def _partition_suffixes(
    docs: DataFrame, variant: Column, layout: IndexLayout, fan_out: int
) -> DataFrame:
    """Partition suffixes into per-shard chunks, deduplicating each block before the shuffle.

    Documents are sorted within each partition first, so a retried task produces the same blocks
    and chunks.
    """
    sizes = group_sizes(layout.shards, fan_out)

    def emit_chunks(batches):
        for block in _batch_suffix_arrays(
            _extract_suffixes(batches, layout), _SUFFIXES_BEFORE_SHUFFLE
        ):
            yield _split_by_shard_group(
                block, find_duplicate_spans(block, [], layout), sizes[0]
            )

    sorted_docs = _select_keyed_text(docs, variant).sortWithinPartitions(
        "doc", "variant"
    )
    chunks = map_batches(sorted_docs, emit_chunks, _CHUNK_SCHEMA)
    for size, next_size in pairwise(sizes):
        chunks = _repartition_chunks(
            chunks, layout, math.ceil(layout.shards / size), next_size
        )
    return chunks


def _repartition_chunks(
    chunks: DataFrame, layout: IndexLayout, n_groups: int, group_size: int
) -> DataFrame:
    """Merge each shard group's chunks into blocks, then split them across smaller groups.

    Each group spans several tasks. Chunks are partitioned and sorted by content hash, so task
    retries are deterministic. Duplicates within a block are dropped before the next shuffle.
    """

    def repack(_: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_spans, size = [], _SUFFIXES_BEFORE_SHUFFLE
        for block in _batch_suffix_arrays(
            _unpack_chunks(batches, pending_spans, layout, size), size
        ):
            spans = pa.concat_arrays(
                [find_duplicate_spans(block, [], layout), *pending_spans]
            )
            pending_spans.clear()
            yield _split_by_shard_group(block, spans, group_size)

    tasks_per_group = max(1, min(layout.shards, MAX_TASKS) // n_groups)
    content_hash = xxhash64("suffixes", "spans")
    partition_id = col("shard") * tasks_per_group + pmod(
        content_hash, lit(tasks_per_group)
    ).cast("int")
    partitioned = chunks.repartitionById(
        n_groups * tasks_per_group, partition_id
    ).sortWithinPartitions("shard", content_hash)
    return _map_chunks_by_address(partitioned, repack)


def _scan_shards(
    chunks: DataFrame, layout: IndexLayout, batch_suffixes: int, keep_levels: bool
) -> DataFrame:
    """Scan each shard for duplicate spans, also emitting its new level if ``keep_levels``."""

    def scan_shard(
        shard: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        index = LeveledSuffixIndex(layout)
        levels_to_merge = []
        pending_spans = []

        def read_suffixes() -> Iterator[Suffixes]:
            for role, role_batches in groupby(
                batches, lambda batch: batch["role"][0].as_py()
            ):
                if role == _NEW:
                    yield from _unpack_chunks(
                        role_batches, pending_spans, layout, batch_suffixes
                    )
                else:
                    packed = (
                        blob.as_py()
                        for batch in role_batches
                        for blob in batch["suffixes"]
                    )
                    levels = [Suffixes.unpack(blob, layout) for blob in packed]
                    index.older.extend(levels)
                    levels_to_merge.extend(levels if role == _MERGING_LEVEL else [])

        for array in _batch_suffix_arrays(read_suffixes(), batch_suffixes):
            spans = pa.concat_arrays([index.add(array), *pending_spans])
            pending_spans.clear()
            yield _build_chunks([shard], [None], spans, [0, len(spans)])
        if keep_levels and (parts := [*levels_to_merge, *index.levels.values()]):
            yield _build_chunks(
                [shard], [build_suffix_array(parts).pack()], _EMPTY_SPANS, [0, 0]
            )

    partitioned = chunks.repartitionById(min(layout.shards, MAX_TASKS), "shard")
    return _map_chunks_by_address(
        partitioned.sortWithinPartitions("shard", "role"), scan_shard
    )


def _remove_spans(
    docs: DataFrame, spans: DataFrame, variant: Column, as_bytes: bool, output: str
) -> DataFrame:
    """Join each document to its spans and remove them. A document has fewer spans than bytes."""
    temp_cols = [
        unique_column_name(docs, f"{output}_{part}")
        for part in ("doc", "variant", "spans")
    ]
    packed_span = shiftleft("start", 32) + col("end")
    spans_by_doc = (
        spans.groupBy("doc", "variant").agg(collect_set(packed_span)).toDF(*temp_cols)
    )
    doc_key, variant_key, doc_spans = map(col, temp_cols)
    joined = docs.join(
        spans_by_doc, (_doc_sort_key() == doc_key) & (variant == variant_key), "left"
    )

    kept_type = "binary" if as_bytes else "string"
    schema = f"kept {kept_type}, removed array<struct<start: long, end: long>>"
    result = apply_arrow_udf(
        partial(_remove_block_spans, as_bytes=as_bytes),
        schema,
        text_or_empty("text"),
        doc_spans,
    )
    return joined.withColumn(output, result).drop(*temp_cols)


def _remove_block_spans(
    texts: pa.Array, spans: pa.ListArray, as_bytes: bool
) -> pa.StructArray:
    kept, removed = [], []
    for text, doc_spans in zip(
        texts.cast(pa.large_binary()).to_pylist(), spans, strict=True
    ):
        merged_spans = (
            _merge_spans(doc_spans.values.to_numpy()) if doc_spans.is_valid else []
        )
        offsets = [0, *(offset for span in merged_spans for offset in span), len(text)]
        segments = [
            text[start:end]
            for start, end in zip(offsets[::2], offsets[1::2], strict=True)
        ]
        if not as_bytes and merged_spans:
            segments = [
                segment.decode(errors="ignore").encode() for segment in segments
            ]
        kept.append(b"".join(segments))
        removed.append(merged_spans)
    span_type = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    kept = pa.array(kept, pa.binary()).view(pa.binary() if as_bytes else pa.string())
    return pa.StructArray.from_arrays(
        [kept, pa.array(removed, pa.list_(span_type))], ["kept", "removed"]
    )


def _merge_spans(spans: np.ndarray) -> list[tuple[int, int]]:
    spans = np.sort(spans)
    starts, ends = merge_spans(spans >> 32, spans & 0xFFFFFFFF)
    return list(zip(starts.tolist(), ends.tolist(), strict=True))
