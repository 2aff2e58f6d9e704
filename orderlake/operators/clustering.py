"""Grouped k-means, fitted for all groups of a DataFrame at once.

Centroids are initialized from a grid summary of each group, which is small enough to cluster with
several restarts. Lloyd iterations over all points then refine them, usually converging in one or
two iterations. No task ever holds all of a group's points in memory.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_max,
    array_min,
    array_position,
    avg,
    col,
    collect_list,
    count,
    get,
    lit,
    size,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    when,
    width_bucket,
    zip_with,
)

from orderlake.functions.columns import sum_of
from orderlake.operators.skew import join_per_key
from orderlake.sources.scratch import materialize

GRID_CELLS = 160_000
GRID_SIDE = 128
RESTARTS = 8
MAX_ITERATIONS = 200


def kmeans(
    points: DataFrame, features: Sequence[str], k: int, tolerance: float
) -> DataFrame:
    """Return the sorted ``centres`` and cluster ``sizes`` for each ``group`` (a bigint column).

    Each centroid is within ``tolerance`` of the mean of its assigned points. A group has fewer
    than ``k`` centroids only if it has fewer than ``k`` distinct points.
    """
    points = materialize(points)
    model = materialize(
        _initialize_centroids(_aggregate_grid_cells(points, features), features, k)
    )
    for _ in range(MAX_ITERATIONS):
        model = materialize(_run_lloyd_iteration(points, model, features, k, tolerance))
        if model.filter("NOT is_settled").isEmpty():
            return model.drop("is_settled")
    raise RuntimeError(f"k-means did not settle in {MAX_ITERATIONS} passes")


def assign_clusters(
    points: DataFrame, model: DataFrame, features: Sequence[str], k: int
) -> DataFrame:
    """Add ``cluster``, the 1-based index of the nearest centroid. Ties go to the lower index."""

    def squared_distance(centroid: Column) -> Column:
        offsets = (col(name) - centroid[axis] for axis, name in enumerate(features))
        return sum_of(offset * offset for offset in offsets)

    distances = array(*(squared_distance(get("centres", idx)) for idx in range(k)))
    joined = join_per_key(points, model.select("group", "centres"), ["group"], "inner")
    nearest = (
        array_position("distances", array_min("distances")).cast("int").alias("cluster")
    )
    return joined.withColumn("distances", distances).select(*points.columns, nearest)


def _aggregate_grid_cells(points: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the point count and mean per cell of a grid spanning +/- 3 standard deviations."""
    num_bins = min(GRID_SIDE, round(GRID_CELLS ** (1 / len(features))))
    group_stats = points.groupBy("group").agg(
        array(*map(avg, features)).alias("middle"),
        array(*map(stddev_pop, features)).alias("spread"),
    )
    z_scores = [
        try_divide(col(name) - col("middle")[axis], col("spread")[axis])
        for axis, name in enumerate(features)
    ]
    bins = [
        width_bucket(z_score, lit(-3.0), lit(3.0), num_bins - 2) for z_score in z_scores
    ]
    return (
        join_per_key(points, group_stats, ["group"], "inner")
        .groupBy("group", *bins)
        .agg(count("*").alias("weight"), *(avg(name).alias(name) for name in features))
        .select("group", "weight", *features)
    )


def _initialize_centroids(
    cells: DataFrame, features: Sequence[str], k: int
) -> DataFrame:
    """Return the centroids from the best of several weighted k-means++ runs on each group's cells."""
    features, restarts = list(features), RESTARTS

    def cluster_group(table):
        import numpy as np
        import pyarrow as pa

        table = table.sort_by([(name, "ascending") for name in features])
        cells = np.stack([table[name].to_numpy() for name in features])
        weights = table["weight"].to_numpy().astype(float)
        rng = np.random.default_rng(0)

        def squared_distances(centroids):
            return np.stack(
                [
                    ((cells - centroid[:, None]) ** 2).sum(axis=0)
                    for centroid in centroids
                ]
            )

        def sample_centroids():
            centroids, scores = [], weights
            while len(centroids) < k and scores.sum() > 0:
                centroids.append(
                    cells[:, rng.choice(len(weights), p=scores / scores.sum())]
                )
                scores = weights * squared_distances(centroids).min(axis=0)
            return centroids

        def refine(centroids, rel_tol):
            cost = np.inf
            while True:
                distances = squared_distances(centroids)
                previous_cost = cost
                cost = weights @ distances.min(axis=0)
                if cost >= previous_cost * (1 - rel_tol):
                    return cost, np.asarray(centroids)
                labels = distances.argmin(axis=0)
                member_weights = (labels == np.unique(labels)[:, None]) * weights
                centroids = (
                    member_weights @ cells.T / member_weights.sum(axis=1, keepdims=True)
                )

        runs = [refine(sample_centroids(), rel_tol=1e-3) for _ in range(restarts)]
        _, best = refine(min(runs, key=lambda run: run[0])[1], rel_tol=1e-7)
        return pa.table(
            {"group": table["group"][:1], "centres": [sorted(best.tolist())]}
        )

    output_schema = "group bigint, centres array<array<double>>"
    return cells.groupBy("group").applyInArrow(cluster_group, output_schema)


def _run_lloyd_iteration(
    points: DataFrame,
    model: DataFrame,
    features: Sequence[str],
    k: int,
    tolerance: float,
) -> DataFrame:
    """Update centroids to their cluster means, leaving converged groups unchanged.

    A group with too few centroids also gains one at the far boundary of its widest cluster.
    """
    means = [avg(name) for name in features]

    def split_candidate(axis: int) -> Column:
        low = F.min(features[axis])
        high = F.max(features[axis])
        mean = means[axis]
        farthest = when(high - mean > mean - low, high).otherwise(low)
        position = array(*means[:axis], farthest, *means[axis + 1 :])
        return struct((high - low).alias("extent"), position.alias("position"))

    cluster_stats = (
        assign_clusters(points, model, features, k)
        .groupBy("group", "cluster")
        .agg(
            count("*").alias("size"),
            array(*means).alias("mean"),
            array_max(array(*map(split_candidate, range(len(features))))).alias("edge"),
        )
    )
    group_stats = cluster_stats.groupBy("group").agg(
        sort_array(collect_list(struct("cluster", "size", "mean"))).alias("found"),
        F.max("edge").alias("edge"),
    )

    def has_moved(centroid: Column, mean: Column) -> Column:
        squared_shift = sum_of(
            (centroid[axis] - mean[axis]) ** 2 for axis in range(len(features))
        )
        return mean.isNull() | (squared_shift > tolerance**2)

    needs_split = (size("found") < k) & (col("edge.extent") > 0)
    is_converged = ~needs_split & ~array_contains(
        zip_with("centres", "found.mean", has_moved), True
    )
    extended = array_append("found.mean", col("edge.position"))
    new_centroids = sort_array(when(needs_split, extended).otherwise(col("found.mean")))
    return group_stats.join(model.select("group", "centres"), "group").select(
        "group",
        when(is_converged, col("centres")).otherwise(new_centroids).alias("centres"),
        col("found.size").alias("sizes"),
        is_converged.alias("is_settled"),
    )
