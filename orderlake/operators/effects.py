"""Ridge regression on two crossed factors: ``value = effect(a) + effect(b) + noise``."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    inline,
    lit,
    struct,
)

from orderlake.operators.skew import join_per_key
from orderlake.schemas import DOUBLE, LONG, build_schema
from orderlake.session import create_literal_df
from orderlake.sources.scratch import materialize

# Maximum number of levels of b for the direct solver, which caps its matrix at 8 MB.
MAX_DIRECT_LEVELS = 1024

MAX_ITERATIONS = 500
RESIDUAL_TOLERANCE = 1e-10


def fit_crossed_effects(
    pair_stats: DataFrame, penalty: float, max_direct_levels: int = MAX_DIRECT_LEVELS
) -> DataFrame:
    """Return the row count ``n``, ``total`` and fitted ``effect`` for each level of ``a``.

    ``pair_stats`` has one row per (``a``, ``b``) pair, with the count ``n`` and sum ``total`` of
    its values. The effects minimise the squared error plus an L2 term weighted by ``penalty``.
    ``a`` may have any cardinality, since its effects are derived from those of ``b``.
    """
    pair_stats = materialize(pair_stats)
    b_stats = (
        pair_stats.groupBy("b")
        .agg(F.sum("n"), F.sum("total"))
        .take(max_direct_levels + 1)
    )
    if len(b_stats) <= max_direct_levels:
        b_effects = _solve_directly(pair_stats, sorted(b_stats), penalty)
    else:
        b_effects = _solve_iteratively(pair_stats, penalty)
    residual_sum = F.sum(col("total") - col("n") * col("effect"))
    return (
        join_per_key(pair_stats, b_effects, ["b"])
        .groupBy("a")
        .agg(F.sum("n"), F.sum("total"), residual_sum / (F.sum("n") + penalty))
        .toDF("a", "n", "total", "effect")
    )


def _solve_directly(pair_stats: DataFrame, b_stats: list, penalty: float) -> DataFrame:
    """Eliminate ``a`` from the normal equations on the executors, then solve for ``b`` locally."""
    spark = pair_stats.sparkSession
    b_type = pair_stats.schema["b"].dataType
    size = len(b_stats)
    levels = [level for level, _, _ in b_stats]
    level_indices = create_literal_df(
        spark, enumerate(levels), build_schema(place=LONG, b=b_type)
    )

    def eliminate(batches):
        import pyarrow as pa

        block = np.zeros((size, size + 1))
        for batch in batches:
            cell_lists, rows = batch["cells"], np.zeros((len(batch), size + 1))
            level_idx, n = (
                column.to_numpy() for column in cell_lists.flatten().flatten()
            )
            rows[cell_lists.value_parent_indices().to_numpy(), level_idx] = n
            scaled = rows[:, :size] / (rows.sum(axis=1, keepdims=True) + penalty)
            rows[:, size] = batch["total"].to_numpy()
            block += scaled.T @ rows
        i, j = np.nonzero(block)
        yield pa.record_batch({"i": i, "j": j, "value": block[i, j]})

    elimination_terms = (
        pair_stats.join(broadcast(level_indices), "b")
        .groupBy("a")
        .agg(
            collect_list(struct("place", "n")).alias("cells"),
            F.sum("total").alias("total"),
        )
        .mapInArrow(eliminate, "i bigint, j bigint, value double")
        .groupBy("i", "j")
        .sum("value")
        .toArrow()
    )
    i, j, values = (column.to_numpy() for column in elimination_terms.columns)
    augmented_matrix = np.column_stack(
        [
            np.diag([float(n + penalty) for _, n, _ in b_stats]),
            [total for _, _, total in b_stats],
        ]
    )
    augmented_matrix[i, j] -= values
    effects = np.linalg.solve(
        augmented_matrix[:, :size], augmented_matrix[:, size]
    ).tolist()
    return create_literal_df(
        spark, zip(levels, effects, strict=True), build_schema(b=b_type, effect=DOUBLE)
    )


def _solve_iteratively(pair_stats: DataFrame, penalty: float) -> DataFrame:
    """Solve by diagonally preconditioned conjugate gradient, storing the vectors in DataFrames."""
    null_cols = {
        name: lit(None).cast(pair_stats.schema[name].dataType).alias(name)
        for name in "ab"
    }
    a = struct("a", null_cols["b"])
    b = struct(null_cols["a"], "b")
    symmetric_pairs = [
        struct(x.alias("level"), y.alias("other")) for x, y in ((a, b), (b, a))
    ]
    edges = materialize(
        pair_stats.select(inline(array(*symmetric_pairs)), "n", "total")
    )

    effect, residual, direction, diagonal, matvec = map(
        col, ("effect", "residual", "direction", "diagonal", "image")
    )
    state = materialize(
        edges.groupBy("level")
        .agg((F.sum("n") + penalty).alias("diagonal"), F.sum("total").alias("residual"))
        .withColumns({"effect": lit(0.0), "direction": lit(0.0)})
    )
    errors = []
    for _ in range(MAX_ITERATIONS):
        errors.append(state.agg(F.sum(residual**2 / diagonal)).first()[0])
        if errors[-1] <= errors[0] * RESIDUAL_TOLERANCE**2:
            return state.select("level.b", "effect").filter("b IS NOT NULL")
        beta = errors[-1] / errors[-2] if len(errors) > 1 else 0.0
        state = state.withColumn("direction", residual / diagonal + beta * direction)
        off_diagonal = (
            join_per_key(
                edges, state.select(col("level").alias("other"), direction), ["other"]
            )
            .groupBy("level")
            .agg(F.sum(col("n") * direction).alias("pull"))
        )
        state = materialize(
            state.join(off_diagonal, "level").withColumn(
                "image", diagonal * direction + col("pull")
            )
        )
        step_size = errors[-1] / state.agg(F.sum(direction * matvec)).first()[0]
        state = state.withColumns(
            {
                "effect": effect + step_size * direction,
                "residual": residual - step_size * matvec,
            }
        ).drop("pull", "image")
    raise RuntimeError(f"the effects did not converge in {MAX_ITERATIONS} iterations")
