"""Exact Jaccard similarity between sets that share members."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from orderlake.operators.skew import join_per_key
from orderlake.sources.scratch import materialize

SETS_PER_TILE = 128


def find_similar_sets(memberships: DataFrame, set_id: str, member: str) -> DataFrame:
    """Return pairs ``set_a < set_b`` with at least two ``shared`` members and their ``similarity``.

    Intersection sizes are computed as a sparse matrix product, with two safeguards against skew
    from high-frequency members:

    * Each set's most frequent member is excluded from candidate generation (prefix filtering).
      A pair that shares two members is still found through the other one, and the excluded member
      is counted by a lookup afterwards. A member of every set, such as a guest account, therefore
      never generates a candidate pair.
    * Each member's remaining sets are split into tiles, so the product is distributed across
      tasks, one tile pair at a time.
    """
    set_members = materialize(
        memberships.select(
            col(set_id).alias("set"), col(member).alias("member")
        ).distinct()
    )
    set_sizes = set_members.groupBy("set").agg(count("*").alias("size"))
    frequencies = (
        set_members.groupBy("member")
        .agg(count("*").alias("spread"))
        .filter("spread > 1")
    )
    shared_members = materialize(
        join_per_key(set_members, frequencies, ["member"], "inner")
    )

    most_frequent = shared_members.groupBy("set").agg(
        F.max(struct("spread", "member")).alias("widest")
    )
    set_stats = materialize(set_sizes.join(most_frequent, "set"))
    remaining = join_per_key(shared_members, set_stats, ["set"]).filter(
        "member != widest.member"
    )

    pairs = _count_shared_members(remaining)
    for side in "ab":
        side_stats = set_stats.select(
            [col(name).alias(f"{name}_{side}") for name in set_stats.columns]
        )
        pairs = pairs.join(side_stats, f"set_{side}")
    pairs = _add_excluded_member_counts(pairs, shared_members, set_stats).filter(
        "shared >= 2"
    )

    union_size = col("size_a") + col("size_b") - col("shared")
    return pairs.select(
        "set_a", "set_b", "shared", (col("shared") / union_size).alias("similarity")
    )


def _count_shared_members(memberships: DataFrame) -> DataFrame:
    """Count the members shared by each pair of sets, summing over products of bounded tiles."""
    tile_count = ceil(col("spread") / SETS_PER_TILE)
    replicated = memberships.select(
        "member",
        "set",
        pmod(xxhash64("set"), tile_count).alias("tile"),
        explode(sequence(lit(0), tile_count - 1)).alias("partner"),
    )
    tile, other_tile = col("tile"), col("partner")
    tile_pairs = replicated.groupBy(
        "member",
        least(tile, other_tile).alias("low"),
        greatest(tile, other_tile).alias("high"),
    ).agg(
        collect_list(when(tile <= other_tile, col("set"))).alias("low_sets"),
        collect_list(when(tile >= other_tile, col("set"))).alias("high_sets"),
    )
    set_pairs = (
        tile_pairs.withColumn("one", explode("low_sets"))
        .withColumn("other", explode("high_sets"))
        .filter((col("low") < col("high")) | (col("one") < col("other")))
    )
    return set_pairs.groupBy(
        least("one", "other").alias("set_a"), greatest("one", "other").alias("set_b")
    ).agg(count("*").alias("shared"))


def _add_excluded_member_counts(
    pairs: DataFrame, memberships: DataFrame, set_stats: DataFrame
) -> DataFrame:
    """Add the members excluded from candidate generation back into each pair's ``shared`` count.

    Of a pair's two excluded members, only the less frequent one can be in both sets.
    """
    excluded_members = set_stats.select(col("widest.member").alias("member"))
    excluded_memberships = memberships.join(
        excluded_members, "member", "left_semi"
    ).select("set", "member", lit(1).alias("also_shared"))
    a_is_less_frequent = col("widest_a") < col("widest_b")
    keyed_pairs = pairs.withColumns(
        {
            "member": least("widest_a", "widest_b")["member"],
            "set": when(a_is_less_frequent, col("set_b")).otherwise(col("set_a")),
        }
    )
    joined = keyed_pairs.join(excluded_memberships, ["set", "member"], "left")
    return joined.withColumn("shared", col("shared") + coalesce("also_shared", lit(0)))
