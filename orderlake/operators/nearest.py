"""Exact geospatial nearest-neighbour search with no distance limit, by branch and bound on a grid.

The grid is refined by a factor of 16 per iteration. Each query prunes cells that cannot improve on
its best distance so far, and finishes when every remaining cell contains a single point. Cells are
summarised by aggregation, so dense areas take more iterations but never produce a large group.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    col,
    cos,
    explode,
    floor,
    hypot,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
)

from orderlake.sources.scratch import materialize

EARTH_RADIUS_KM = 6371
_SPLIT_FACTOR = 16


def great_circle_km(src: Column, dst: Column) -> Column:
    """Return the haversine distance in km between two ``latitude``/``longitude`` structs."""
    hav_lat, hav_lon = (
        sin(radians(src[x] - dst[x]) / 2) ** 2 for x in ("latitude", "longitude")
    )
    cos_product = cos(radians(src.latitude)) * cos(radians(dst.latitude))
    return (
        2
        * EARTH_RADIUS_KM
        * asin(least(sqrt(hav_lat + cos_product * hav_lon), lit(1.0)))
    )


def find_nearest_labels(queries: DataFrame, reference_points: DataFrame) -> DataFrame:
    """Return the nearest reference point's ``label`` and ``km`` for each distinct query ``place``.

    ``place`` is a struct of ``latitude`` and ``longitude`` in both DataFrames. Ties are broken by
    the smallest label. The result is empty if there are no reference points.
    """

    def cell_id(level: int) -> Column:
        scale = float(_SPLIT_FACTOR**level) / 64
        return array(
            *(floor(col("place")[x] * scale) for x in ("latitude", "longitude"))
        )

    points = materialize(
        reference_points.groupBy("place").agg(F.min("label").alias("label"))
    )
    # Safe to collect: at most 24 cells of 64 degrees cover the globe.
    root_cells = [row[0] for row in points.select(cell_id(0)).distinct().collect()]
    root_cell = explode(lit(root_cells).cast("array<array<long>>")).alias("parent")
    pending = queries.select("place").distinct().select("place", root_cell)
    resolved = []
    for level in count(1):
        extents = (
            F.max(f"place.{x}") - F.min(f"place.{x}") for x in ("latitude", "longitude")
        )
        cells = (
            points.withColumns({"parent": cell_id(level - 1), "cell": cell_id(level)})
            .join(pending.select("parent").distinct(), "parent")
            .groupBy("parent", "cell")
            .agg(
                F.min(struct("place", "label")).alias("sample"),
                (EARTH_RADIUS_KM * radians(hypot(*extents))).alias("width"),
            )
        )
        distance_km = great_circle_km(col("place"), col("sample.place"))
        joined = pending.join(cells, "parent").withColumn("km", distance_km)
        min_km = F.min("km").over(Window.partitionBy("place"))
        candidates = materialize(
            joined.withColumn("best", min_km).filter("km - width <= best * (1 + 1e-9)")
        )
        resolved.append(
            candidates.filter("width = 0").select("place", "km", "sample.label")
        )
        pending = candidates.filter("width > 0").select(
            "place", col("cell").alias("parent")
        )
        if pending.isEmpty():
            nearest = F.min(struct("km", "label")).alias("nearest")
            matches = reduce(DataFrame.union, resolved).groupBy("place").agg(nearest)
            return matches.select("place", "nearest.*")
