"""Length-bucketed training batches, with bucket boundaries chosen to minimize padding.

Documents longer than the context length are split into sequences, so no tokens are dropped and the
size of the length histogram is bounded by the context length. Dynamic programming over the corpus
histogram finds the optimal boundaries. Within each bucket, sequences are ordered by a seeded hash
and batched up to a token budget; only the last batch of a bucket can be partial. ``pack`` plans
the batches from lengths alone, and ``padded_batches`` builds them from token IDs.

The plan is independent of input order and partitioning. Each bucket is ranked in hash-range slices
using prefix sums, so even a heavily skewed bucket is distributed across all tasks.

Null, zero and negative lengths produce no rows. Duplicate rows and null ``doc_id`` values are
preserved. Ties between optimal boundaries go to the shorter lengths. Other columns are ignored,
and empty input gives empty output.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    get,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from orderlake.llm.columns import count_below, long_array
from orderlake.operators.skew import join_per_key
from orderlake.sources.scratch import materialize

MAX_LENGTH = 4096
BUCKETS = 16
TOKEN_BUDGET = 1 << 17

_SLICES_PER_TASK = 8


def optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return up to ``buckets`` padded lengths that minimize total padding for a length histogram.

    The optimal last split point is monotonic in the bucket's end, so each additional bucket takes
    O(n log n) with divide-and-conquer optimization.
    """
    lengths = np.array(sorted(histogram), np.int64)
    if len(lengths) <= buckets:
        return lengths.tolist()
    cum_counts = np.cumsum([0, *map(histogram.get, lengths.tolist())])

    # costs[end] is the minimum padded size of the first ``end`` lengths with the buckets so far.
    costs = cum_counts * np.append(0, lengths)
    backpointers = []
    for buckets_used in range(1, buckets):
        next_costs = np.zeros_like(costs)
        splits = np.zeros_like(costs)
        stack = [(buckets_used + 1, len(lengths), buckets_used, len(lengths) - 1)]
        while stack:
            low, high, min_split, max_split = stack.pop()
            if low <= high:
                end = (low + high) // 2
                candidates = slice(min_split, min(max_split + 1, end))
                split_costs = (
                    costs[candidates]
                    + (cum_counts[end] - cum_counts[candidates]) * lengths[end - 1]
                )
                split = splits[end] = min_split + split_costs.argmin()
                next_costs[end] = split_costs[split - min_split]
                stack += [
                    (low, end - 1, min_split, split),
                    (end + 1, high, split, max_split),
                ]
        costs = next_costs
        backpointers.append(splits)

    ends = [len(lengths)]
    for splits in reversed(backpointers):
        ends.append(splits[ends[-1]])
    return [int(lengths[end - 1]) for end in reversed(ends)]


def pack(
    lengths_df: DataFrame,
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    token_budget: int = TOKEN_BUDGET,
    seed: int = 0,
) -> DataFrame:
    """Plan batches from ``doc_id`` and ``n_tokens``, returning one row per sequence.

    Each sequence covers ``n_tokens`` tokens of its document, starting at ``token_start``. It is
    assigned a ``bucket``, a ``batch_id`` and a ``slot`` within that batch, and needs ``padding``
    tokens to reach ``padded_length``.
    """
    _validate_sizes(max_length, buckets, token_budget)
    sequences_df = _split_sequences(
        materialize(lengths_df.select("doc_id", "n_tokens")), max_length
    )
    return _assign_batches(sequences_df, buckets, token_budget, seed)


def padded_batches(
    tokens_df: DataFrame,
    pad_id: int,
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    token_budget: int = TOKEN_BUDGET,
    seed: int = 0,
) -> DataFrame:
    """Build the batches that ``pack`` plans, from rows of ``doc_id`` and an array of ``ids``.

    Returns one row per batch, bounded in size by ``token_budget``. ``input_ids`` holds sequences
    padded with ``pad_id``; ``doc_ids``, ``token_starts`` and ``lengths`` are parallel arrays.
    Null and empty arrays produce no sequences. Ordering ties are broken by token IDs.
    """
    _validate_sizes(max_length, buckets, token_budget)
    docs_df = materialize(
        tokens_df.select("doc_id", array_size("ids").alias("n_tokens"), "ids")
    )
    token_ids = F.slice(
        "ids", col("token_start").cast("int") + 1, col("n_tokens").cast("int")
    )
    sequences_df = _split_sequences(docs_df, max_length, "ids").withColumn(
        "ids", token_ids
    )

    padded_ids = concat("ids", array_repeat(lit(pad_id), col("padding").cast("int")))
    batch_entry = struct(
        "slot", "doc_id", "token_start", "n_tokens", padded_ids.alias("ids")
    )
    group_keys = ["batch_id", "bucket", "padded_length"]
    return (
        _assign_batches(sequences_df, buckets, token_budget, seed)
        .repartition("batch_id")
        .groupBy(group_keys)
        .agg(sort_array(collect_list(batch_entry)).alias("members"))
        .select(
            *group_keys,
            col("members.doc_id").alias("doc_ids"),
            col("members.token_start").alias("token_starts"),
            col("members.n_tokens").alias("lengths"),
            col("members.ids").alias("input_ids"),
        )
    )


def _validate_sizes(max_length: int, buckets: int, token_budget: int) -> None:
    if not (1 <= max_length <= token_budget and buckets >= 1):
        raise ValueError(
            "there must be a bucket, and the budget must hold the longest sequence"
        )


def _assign_batches(
    sequences_df: DataFrame, buckets: int, token_budget: int, seed: int
) -> DataFrame:
    """Add each sequence's bucket, padding, batch and slot."""
    histogram = dict(sequences_df.groupBy("n_tokens").count().collect())
    boundaries = optimal_boundaries(histogram, buckets)

    bucket_sizes = np.zeros(len(boundaries), np.int64)
    for length, count in histogram.items():
        bucket_sizes[np.searchsorted(boundaries, length)] += count
    batch_sizes = token_budget // np.array(boundaries, np.int64)
    batch_counts = -(-bucket_sizes // batch_sizes)

    bucket = count_below(long_array(boundaries), col("n_tokens"))
    ranked_df = _rank_within_buckets(sequences_df.withColumn("bucket", bucket), seed)
    padded_length, batch_size, first_batch_id = (
        get(long_array(values), "bucket")
        for values in (boundaries, batch_sizes, batch_counts.cumsum() - batch_counts)
    )
    return ranked_df.select(
        *sequences_df.columns,
        "bucket",
        padded_length.alias("padded_length"),
        (padded_length - col("n_tokens")).alias("padding"),
        (first_batch_id + call_function("div", col("rank"), batch_size)).alias(
            "batch_id"
        ),
        (col("rank") % batch_size).alias("slot"),
    )


def _split_sequences(
    lengths_df: DataFrame, max_length: int, *passthrough_cols: str
) -> DataFrame:
    doc_length = col("n_tokens").cast("long")
    starts = when(doc_length > 0, sequence(lit(0), doc_length - 1, lit(max_length)))
    return lengths_df.select("*", explode(starts).alias("token_start")).select(
        "doc_id",
        "token_start",
        least(doc_length - col("token_start"), lit(max_length)).alias("n_tokens"),
        *passthrough_cols,
    )


def _rank_within_buckets(sequences_df: DataFrame, seed: int) -> DataFrame:
    """Add a zero-based ``rank`` per bucket, ordered by a seeded hash. Slices are hash ranges."""
    num_partitions = int(
        sequences_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sort_hash = xxhash64(lit(seed), "doc_id", "token_start", "n_tokens")
    slice_bits = (_SLICES_PER_TASK * num_partitions).bit_length()
    sliced_df = sequences_df.withColumn("slice", shiftright(sort_hash, 64 - slice_bits))

    cumulative_window = Window.partitionBy("bucket").orderBy("slice")
    slice_offset = (F.sum("count").over(cumulative_window) - col("count")).alias("base")
    offsets_df = (
        sliced_df.groupBy("bucket", "slice")
        .count()
        .select("bucket", "slice", slice_offset)
    )
    slice_window = Window.partitionBy("bucket", "slice").orderBy(
        sort_hash, *sequences_df.columns
    )
    joined_df = join_per_key(sliced_df, offsets_df, ["bucket", "slice"])
    return joined_df.withColumn(
        "rank", col("base") + row_number().over(slice_window) - 1
    )
