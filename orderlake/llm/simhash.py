"""Near-duplicate detection with SimHash and a meet-in-the-middle Hamming search.

Two fingerprints within Hamming distance r can reach a common value by flipping at most ceil(r / 2)
bits each. Each distinct fingerprint therefore emits every variant in that Hamming ball, and
fingerprints that share a variant are candidates. Fingerprints are deduplicated first, so a
variant's bucket is bounded by the ball size (65 for r = 2), which prevents skew. Within a bucket,
each member is linked only to the member nearest the variant. If any two members are within the
threshold, both are also within the threshold of that member, so connectivity is preserved.

Null texts and texts without words have fingerprint zero and are matched like any other. Texts are
hashed in full. A bit set by exactly half the shingles is 0. Duplicate rows are each labelled, and
deduplication retains one of them. A null ``doc_id`` labels a group, and is retained, only if the
group has no other id. Empty input produces empty output.
"""

import math
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    greatest,
    isnull,
    least,
    posexplode,
    struct,
    xxhash64,
)

from orderlake.llm.columns import long_array, unique_column_name, text_or_empty
from orderlake.llm.workers import apply_arrow_udf
from orderlake.operators.components import connected_components
from orderlake.operators.skew import join_per_key
from orderlake.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Above this distance, a Hamming ball contains hundreds of thousands of variants.
_MAX_SUPPORTED_DISTANCE = 6
_VOTES_PER_BATCH = (1 << 16) - 1


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash as a bigint: the bitwise majority of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A shingle is consecutive
    words joined by a space, or all words if there are too few. Repeated shingles count each time.
    """

    def hash_text(text: bytes) -> bytes:
        words = text.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        digests = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
        hashes = np.frombuffer(b"".join(digests), np.uint8).reshape(-1, 8)
        votes = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _VOTES_PER_BATCH):
            bits = np.unpackbits(hashes[start : start + _VOTES_PER_BATCH]).reshape(
                -1, 64
            )
            votes += bits.sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * votes > len(hashes)).tobytes()

    def hash_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(map(hash_text, texts.cast(pa.large_binary()).to_pylist()))
        return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))

    return apply_arrow_udf(hash_batch, "long", text_or_empty(text))


def near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return enough ``one``, ``other`` edges to connect fingerprints within ``max_distance``."""
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"the distance must be between 0 and {_MAX_SUPPORTED_DISTANCE} bits"
        )
    hamming_ball = [
        sum(1 << bit for bit in bits)
        for n_bits in range(math.ceil(max_distance / 2) + 1)
        for bits in combinations(range(64), n_bits)
    ]
    masks = long_array(np.array(hamming_ball, np.uint64).view(np.int64))

    # Masks are ordered by bit count, so a variant's lowest mask index gives its nearest member.
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    deduped = (
        fingerprints.select("fingerprint")
        .distinct()
        .repartition(n_partitions, "fingerprint")
    )
    variants = deduped.select(
        "fingerprint", posexplode(masks).alias("flip", "bits")
    ).select(col("fingerprint").bitwiseXOR(col("bits")).alias("variant"), "flip")
    candidates = variants.withColumn(
        "nearest", F.min("flip").over(Window.partitionBy("variant"))
    )
    left, right = (
        col("variant").bitwiseXOR(masks[col(name)]) for name in ("nearest", "flip")
    )
    pairs = candidates.filter(col("flip") != col("nearest")).select(
        least(left, right).alias("one"), greatest(left, right).alias("other")
    )
    distance = bit_count(col("one").bitwiseXOR(col("other")))
    return pairs.distinct().filter(distance <= max_distance)


def label_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's min id)."""
    members = _fingerprint_groups(docs, col("doc_id"), shingle_words, max_distance)
    component_ids = members.groupBy("group").agg(F.min("member").alias("component_id"))
    labelled = join_per_key(members, component_ids, ["group"])
    return labelled.select(col("member").alias("doc_id"), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate group, with all columns."""
    row_key = struct(
        isnull("doc_id").alias("is_last"), "doc_id", xxhash64("text").alias("text")
    )
    key_col = unique_column_name(docs, "identity")
    members = _fingerprint_groups(docs, row_key, shingle_words, max_distance)
    canonical_keys = (
        members.groupBy("group").agg(F.min("member").alias(key_col)).select(key_col)
    )
    deduped = docs.withColumn(key_col, row_key).dropDuplicates([key_col])
    return deduped.join(canonical_keys, key_col).drop(key_col)


def _fingerprint_groups(
    docs: DataFrame, member: Column, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``member``, ``fingerprint`` and ``group`` (its component's min fingerprint) per row."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    hashed = materialize(docs.select(member.alias("member"), fingerprint))
    roots = connected_components(
        near_duplicate_edges(hashed, max_distance), "one", "other"
    )
    joined = join_per_key(
        hashed, roots.withColumnRenamed("node", "fingerprint"), ["fingerprint"]
    )
    group = coalesce("parent", "fingerprint").alias("group")
    return materialize(joined.select("member", "fingerprint", group))
