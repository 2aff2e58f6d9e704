"""Probabilistic sketches of large id sets, built from standard aggregate functions."""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_or,
    bitwise_not,
    call_function,
    col,
    explode,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from orderlake.functions.columns import all_of, is_true, present
from orderlake.operators.skew import join_per_key

_SKETCH_DEPTH = 2
_SKETCH_WIDTH = 1 << 15

# Together these give a false positive rate of about 0.15% at 21 bits per id.
_IDS_PER_WORD = 3
_BITS_PER_ID = 6


def find_heavy_hitters(df: DataFrame, key: str, one_in: int) -> DataFrame:
    """Return keys with a frequency of at least ``1 / one_in``, with ``count`` and ``total``.

    Null keys are ignored. A fixed-size count-min sketch prunes nearly all keys, with no false
    negatives. The remaining candidates are counted exactly, so no pass stores or shuffles a
    counter for every key.
    """
    non_null_keys = df.filter(present(key)).select(key)
    counter_indexes = [
        pmod(xxhash64(lit(row), key), lit(_SKETCH_WIDTH)) + row * _SKETCH_WIDTH
        for row in range(_SKETCH_DEPTH)
    ]
    increments = non_null_keys.select(explode(array(*counter_indexes)).alias("counter"))
    sketch = increments.groupBy("counter").count().toArrow()
    counts = sketch["count"].to_numpy()
    total = int(counts.sum()) // _SKETCH_DEPTH
    min_count = -(-total // one_in)
    heavy_indexes = sketch["counter"].to_numpy()[counts >= min_count].tolist()

    candidates = non_null_keys.filter(
        all_of(index.isin(heavy_indexes) for index in counter_indexes)
    )
    heavy_hitters = candidates.groupBy(key).count().filter(col("count") >= min_count)
    return heavy_hitters.withColumn("total", lit(total).cast("long"))


def _word_index(key: str, word_count: int) -> Column:
    return pmod(xxhash64(key), lit(word_count))


def _bit_mask(key: str) -> Column:
    digest = xxhash64(lit("bits"), key)
    offsets = (
        shiftright(digest, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_ID)
    )
    one = lit(1).cast("long")
    return reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", one, offset) for offset in offsets),
    )


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as a table of 64-bit words, so it scales beyond a single machine.

    All bits for an id fall in the same word, so a membership test is a single equi-join.
    """

    words: DataFrame
    word_count: int

    @classmethod
    def build(cls, df: DataFrame, key: str) -> "BloomFilter":
        """Build a filter sized for the non-null ``key`` values. Save ``words`` to persist it."""
        ids = df.filter(present(key)).select(key)
        distinct_count = ids.agg(approx_count_distinct(key)).first()[0]
        word_count = math.ceil(distinct_count / _IDS_PER_WORD) + 1
        words = ids.groupBy(_word_index(key, word_count).alias("word")).agg(
            bit_or(_bit_mask(key)).alias("bits")
        )
        return cls(
            words.withColumn("word_count", lit(word_count).cast("long")), word_count
        )

    @classmethod
    def load(cls, words: DataFrame) -> "BloomFilter":
        """Restore a filter from its saved ``words`` table."""
        first_row = words.select("word_count").first()
        return cls(words, first_row.word_count if first_row else 1)

    def screen(self, df: DataFrame, key: str, flag_col: str) -> DataFrame:
        """Add ``flag_col``, true if ``key`` may be in the filter. False positives are rare."""
        words = self.words.select(
            col("word").alias("_word"), col("bits").alias("_bits")
        )
        indexed = df.withColumn("_word", _word_index(key, self.word_count))
        joined = join_per_key(indexed, words, ["_word"])
        missing_bits = _bit_mask(key).bitwiseAND(bitwise_not("_bits"))
        return joined.select(*df.columns, is_true(missing_bits == 0).alias(flag_col))
