"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge count
never grows, and the number of iterations is polylogarithmic in the component size. Converged
components are removed after each iteration, and each task contracts a bounded number of edges
locally. The working set therefore shrinks quickly, and the last few iterations collapse into one.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from orderlake.operators.sizes import estimate_size_bytes
from orderlake.operators.skew import join_per_key
from orderlake.sources.scratch import materialize

EDGE_BYTES_PER_TASK = 16 << 20
_MAX_EDGES_IN_MEMORY = 1_000_000


def connected_components(
    edges: DataFrame,
    src_col: str,
    dst_col: str,
    bytes_per_task: int = EDGE_BYTES_PER_TASK,
) -> DataFrame:
    """Return each connected ``node`` with the minimum node of its component as ``parent``.

    The minimum nodes themselves have no row in the result.
    """
    oriented_edges = edges.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("parent"),
    )
    edges = pending = materialize(oriented_edges.distinct())
    converged = []
    while True:
        num_partitions = max(1, math.ceil(estimate_size_bytes(edges) / bytes_per_task))
        edges = materialize(
            _contract_partitions(pending.repartition(num_partitions, "node", "parent"))
        )
        unconverged_nodes = materialize(_find_unconverged_nodes(edges))
        if unconverged_nodes.isEmpty():
            return reduce(DataFrame.union, converged, edges)
        star_edges, edges = _split_converged_edges(edges, unconverged_nodes)
        converged.append(star_edges)
        pending = _small_star(materialize(_large_star(edges)))


def _min_parent_per_node(edges: DataFrame, name: str) -> DataFrame:
    return edges.groupBy(col("node").alias(name)).agg(
        F.min(edges["parent"]).alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its parent to that parent's minimum neighbour."""
    joined = join_per_key(edges, _min_parent_per_node(edges, "parent"), ["parent"])
    return joined.select("node", coalesce("smallest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's minimum parent."""
    joined = join_per_key(edges, _min_parent_per_node(edges, "node"), ["node"])
    child = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    return joined.select(
        child.alias("node"), col("smallest").alias("parent")
    ).distinct()


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return child nodes that appear in more than one edge. A converged star has none."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), count("*").alias("uses")
    )
    return degrees.filter("is_child = 1 AND uses > 1").select("node")


def _split_converged_edges(
    edges: DataFrame, unconverged_nodes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the edges into those of converged components and the rest."""
    parents = join_per_key(edges, unconverged_nodes, ["node"], "inner").select("parent")
    active_nodes = (
        parents.union(unconverged_nodes).distinct().withColumn("is_busy", lit(True))
    )
    flagged = join_per_key(edges, materialize(active_nodes), ["parent"])
    converged, remaining = (
        flagged.filter(f"is_busy IS {state}") for state in ("NULL", "NOT NULL")
    )
    return converged.select(*edges.columns), materialize(
        remaining.select(*edges.columns)
    )


def _contract_partitions(edges: DataFrame) -> DataFrame:
    """Replace each partition's edges with star graphs that preserve connectivity."""
    max_edges = _MAX_EDGES_IN_MEMORY

    def contract(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        def build_stars(buffer):
            table = pa.Table.from_batches(buffer)
            ids = pc.unique(
                pa.chunked_array(table["node"].chunks + table["parent"].chunks)
            ).sort()
            src, dst = (pc.index_in(column, ids).to_numpy() for column in table.columns)
            root = np.arange(len(ids))
            while (root[src] != root[dst]).any():
                np.minimum.at(
                    root,
                    np.maximum(root[src], root[dst]),
                    np.minimum(root[src], root[dst]),
                )
                while (root[root] != root).any():
                    root = root[root]
            children = np.flatnonzero(root != np.arange(len(ids)))
            return pa.record_batch(
                {"node": ids.take(children), "parent": ids.take(root[children])}
            )

        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= max_edges:
                yield build_stars(buffer)
                buffer = []
        if buffer:
            yield build_stars(buffer)

    return edges.mapInArrow(contract, edges.schema)
