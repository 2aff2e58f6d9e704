"""Test generic operators against brute force, with and without their large-input code paths."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, md5, spark_partition_id, when

from orderlake.operators import similarity
from orderlake.operators.clustering import kmeans
from orderlake.operators.components import connected_components
from orderlake.operators.effects import fit_crossed_effects
from orderlake.operators.history import merge_snapshot, open_versions, replay_snapshots
from orderlake.operators.intervals import join_points_to_intervals
from orderlake.operators.latest import deduplicate_within_batches, max_row_per_key
from orderlake.operators.percentiles import exact_percentiles
from orderlake.operators.sketches import BloomFilter, find_heavy_hitters
from orderlake.operators.skew import find_hot_keys, join_per_key
from orderlake.session import create_literal_df
from tests.comparing import assert_same_rows, get_query_plan, collect_rows


@pytest.fixture
def chance():
    return random.Random(7)


@pytest.fixture(params=["spark", "strained_spark"])
def either_spark(request):
    return request.getfixturevalue(request.param)


def largest_task_share(df) -> float:
    counts = Counter(
        row[-1] for row in collect_rows(df.withColumn("task", spark_partition_id()))
    )
    return max(counts.values()) / counts.total()


@pytest.fixture
def uncoalesced(strained_spark):
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    strained_spark.conf.set(config_key, "false")
    yield strained_spark
    strained_spark.conf.unset(config_key)


def test_max_row_per_key_ranks_nulls_lowest(spark):
    rows = [
        (1, "z", None),
        (1, "a", 5),
        (1, "b", 5),
        (1, None, 5),
        (None, "n", 0),
        (2, None, None),
    ]
    result_df = max_row_per_key(
        create_literal_df(spark, rows, "k int, v string, t int"), ["k"], ["t"]
    )
    assert_same_rows(result_df, [(1, "b", 5), (None, "n", 0), (2, None, None)])


def test_deduplicates_within_batches_without_shuffle(spark):
    key = when(col("id") % 3 > 0, col("id"))
    deduped_df = deduplicate_within_batches(
        spark.range(900, numPartitions=2).select(key.alias("k")), ["k"]
    )
    assert_same_rows(deduped_df, zip([None, None, *(i for i in range(900) if i % 3)]))
    assert "Exchange" not in get_query_plan(deduped_df)


def test_find_hot_keys_includes_null_keys(strained_spark):
    keys = ["guest"] * 300 + [None] * 200 + [f"k{i}" for i in range(500)]
    key_loads = find_hot_keys(
        create_literal_df(strained_spark, zip(keys), "k string"), ["k"]
    )
    assert sorted(key_loads.values()) == pytest.approx([1.6, 2.4])


@pytest.mark.parametrize("how", ["left", "inner"])
def test_skew_join_distributes_hot_keys_and_matches_regular_join(uncoalesced, how):
    join_key = when(col("id") % 10 < 6, 0).when(col("id") % 10 > 7, col("id"))
    skewed_df = uncoalesced.range(2000, numPartitions=8).select(join_key.alias("k"))
    lookup_df = uncoalesced.range(1500).select(
        col("id").alias("k"), (-col("id")).alias("v")
    )
    joined_df = join_per_key(skewed_df, lookup_df, ["k"], how)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "k", how))
    assert largest_task_share(joined_df) < 0.15


def test_percentiles_are_exact_order_statistics(either_spark, chance):
    groups = {
        1: [chance.randrange(10**9) for _ in range(500)],
        None: [chance.randrange(4) for _ in range(100)],
        3: [-7],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    percentiles = [1, 50, 99, 100]
    result_df = exact_percentiles(
        create_literal_df(either_spark, rows, "k int, v bigint"),
        ["k"],
        "v",
        percentiles,
    )
    expected = [
        (
            key,
            len(values),
            *(
                sorted(values)[math.ceil(p * len(values) / 100) - 1]
                for p in percentiles
            ),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(result_df, expected)


def test_range_join_emits_each_match_once_for_any_interval_length(spark, chance):
    starts = [chance.randrange(-(10**8), 10**8) for _ in range(150)]
    intervals = [
        (i % 2, i, start, start + 10 ** chance.randrange(18) - 1)
        for i, start in enumerate(starts)
    ]
    points = [
        (key, point)
        for key, _, start, end in intervals
        for point in (start, end - 1, end)
    ]
    joined_df = join_points_to_intervals(
        create_literal_df(spark, points, "k int, at bigint"),
        create_literal_df(
            spark, intervals, "k int, span int, start bigint, end bigint"
        ),
        *(["k"], "at", "start", "end"),
    )
    expected = [
        (point, interval_id)
        for key, point in points
        for interval_key, interval_id, start, end in intervals
        if key == interval_key and start <= point < end
    ]
    assert_same_rows(joined_df.select("at", "span"), expected)


ZONES_SCHEMA = "zone int, name string, city string"
DAYS = [datetime(2025, 1, day) for day in range(1, 6)]


def test_scd2_merge_closes_old_version_and_opens_new_one_at_same_timestamp(spark):
    old_rows = [
        (1, "same", "x"),
        (2, "old", "x"),
        (3, None, "x"),
        (4, "named", "x"),
        (5, "gone", "x"),
    ]
    new_rows = [
        (1, "same", "moved"),
        (2, "new", "x"),
        (3, "named", "x"),
        (4, None, "x"),
        (6, "born", "x"),
    ]
    history_df = open_versions(
        create_literal_df(spark, old_rows, ZONES_SCHEMA), DAYS[0]
    )
    snapshot_df = create_literal_df(spark, new_rows, ZONES_SCHEMA)
    merged_df = merge_snapshot(history_df, snapshot_df, ["zone"], ["name"], DAYS[1])
    expected = [
        *((*row, DAYS[0], None, True) for row in (old_rows[0], old_rows[4])),
        *((*row, DAYS[0], DAYS[1], False) for row in old_rows[1:4]),
        *((*row, DAYS[1], None, True) for row in new_rows[1:]),
    ]
    assert_same_rows(merged_df, expected)
    assert_same_rows(
        merge_snapshot(merged_df, snapshot_df, ["zone"], ["name"], DAYS[2]), expected
    )


def test_replay_snapshots_matches_sequential_merges(spark, chance):
    rows_by_day = {
        day: [
            (zone, chance.choice(["a", "b", None]), chance.choice("xy"))
            for zone in chance.sample(range(30), 22)
        ]
        for day in DAYS
    }
    history_df = open_versions(create_literal_df(spark, [], ZONES_SCHEMA), DAYS[0])
    for day, rows in rows_by_day.items():
        merged_df = merge_snapshot(
            history_df,
            create_literal_df(spark, rows, ZONES_SCHEMA),
            ["zone"],
            ["name"],
            day,
        )
        history_df = create_literal_df(spark, collect_rows(merged_df), merged_df.schema)
    snapshot_rows = [(*row, day) for day, rows in rows_by_day.items() for row in rows]
    snapshots_df = create_literal_df(
        spark, snapshot_rows, f"{ZONES_SCHEMA}, day timestamp_ntz"
    )
    assert_same_rows(
        replay_snapshots(snapshots_df, ["zone"], ["name"], "day"), history_df
    )


@pytest.mark.parametrize("bytes_per_task", [1 << 20, 400])
def test_connected_components_handles_long_chains_and_large_stars(
    spark, chance, bytes_per_task
):
    nodes = [f"{chance.choice('aZé～🍜')}{i}" for i in range(330)]
    chance.shuffle(nodes)
    chain = nodes[:200]
    star = nodes[200:328]
    pair = nodes[328:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        tuple(pair),
        ("x", None),
    ]
    components_df = connected_components(
        create_literal_df(spark, edges, "a string, b string"), "a", "b", bytes_per_task
    )
    expected = [
        (node, min(group))
        for group in (chain, star, pair)
        for node in group
        if node != min(group)
    ]
    assert_same_rows(components_df, expected)


def test_set_similarity_is_exact_with_high_frequency_members(
    either_spark, chance, monkeypatch
):
    monkeypatch.setattr(similarity, "SETS_PER_TILE", 4)
    set_counts = {
        "guest": 30,
        "office": 22,
        "club": 22,
        **{f"m{i}": i % 5 + 1 for i in range(40)},
    }
    memberships = [
        (s, member)
        for member, count in set_counts.items()
        for s in chance.sample(range(32), count)
    ]
    sets = defaultdict(set)
    for set_id, member in memberships:
        sets[set_id].add(member)
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if len(sets[a] & sets[b]) >= 2
    ]
    memberships_df = create_literal_df(
        either_spark, memberships * 2, "s bigint, m string"
    )
    assert_same_rows(similarity.find_similar_sets(memberships_df, "s", "m"), expected)


def test_kmeans_converges_to_cluster_means_without_empty_clusters(spark, chance):
    blobs = [
        (x + chance.gauss(0, 0.1), y + chance.gauss(0, 0.1))
        for x, y in [(0, 0), (5, 0), (2, 4)] * 70
    ]
    groups = {
        1: blobs,
        2: [(0.1, 0.7)] * 30,
        3: [(1.0, 1.0), (2.0, 1.0)] * 4,
        4: [(0.0, 0.0)] * 50 + [(1e-7, 0.0), (9.0, 9.0)],
    }
    rows = [(group, *point) for group, points in groups.items() for point in points]
    model_df = kmeans(
        create_literal_df(spark, rows, "group bigint, x double, y double"),
        ["x", "y"],
        3,
        1e-3,
    )
    clusters = {
        group: (np.array(centroids), sizes)
        for group, centroids, sizes in collect_rows(model_df)
    }
    assert {group: sizes for group, (_, sizes) in clusters.items()} == {
        1: [70, 70, 70],
        2: [30],
        3: [4, 4],
        4: [50, 1, 1],
    }
    for group, (centroids, _) in clusters.items():
        points = np.array(groups[group])
        labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        means = [points[labels == i].mean(axis=0) for i in range(len(centroids))]
        assert np.allclose(centroids, means, atol=1e-3)


@pytest.mark.parametrize(("max_direct_levels", "shape"), [(100, (40, 9)), (1, (6, 3))])
def test_crossed_effects_match_dense_ridge_solution(
    spark, chance, max_direct_levels, shape
):
    cells = [
        (f"a{a}", b, chance.choice([1, 2, 500]), chance.uniform(-9, 9))
        for a in range(shape[0])
        for b in chance.sample(range(shape[1]), 2)
    ]
    normal_matrix = 5.0 * np.eye(sum(shape))
    totals = np.zeros(sum(shape))
    for a, b, n, total in cells:
        level_indices = [int(a[1:]), shape[0] + b]
        normal_matrix[np.ix_(level_indices, level_indices)] += n
        totals[level_indices] += total
    expected = {
        f"a{a}": effect
        for a, effect in enumerate(np.linalg.solve(normal_matrix, totals)[: shape[0]])
    }
    cells_df = create_literal_df(
        spark, cells, "a string, b bigint, n bigint, total double"
    )
    effects_df = fit_crossed_effects(cells_df, 5.0, max_direct_levels).select(
        "a", "effect"
    )
    assert dict(collect_rows(effects_df)) == pytest.approx(expected, abs=1e-8)


def test_heavy_hitters_include_key_exactly_at_threshold(spark):
    keys = (
        ["big"] * 500
        + ["edge"] * 20
        + ["under"] * 19
        + [None] * 99
        + [str(i) for i in range(1461)]
    )
    result_df = find_heavy_hitters(
        create_literal_df(spark, zip(keys), "k string"), "k", one_in=100
    )
    assert_same_rows(result_df, [("big", 500, 2000), ("edge", 20, 2000)])


def test_stored_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, store
):
    ids_df = spark.range(60_000).select("id", md5(col("id").cast("string")).alias("k"))
    known_df = store.replace("ids", ids_df.filter("id < 30000").select("k"))
    words_df = store.replace("words", BloomFilter.build(known_df, "k").words)
    positive_counts = Counter(
        row_id < 30_000
        for row_id, _, maybe_seen in collect_rows(
            BloomFilter.load(words_df).screen(ids_df, "k", "seen")
        )
        if maybe_seen
    )
    assert positive_counts[True] == 30_000
    assert positive_counts[False] < 150
    assert words_df.count() < 12_000
