"""Point-in-interval range join that avoids a per-key Cartesian product."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, explode, sequence, when

from orderlake.functions.times import period_number
from orderlake.operators.sizes import fits_broadcast

# Cell widths in microseconds, growing by a factor of 8 from about 1 ms to over 10,000 years.
_CELL_WIDTHS = [1 << bits for bits in range(10, 62, 3)]


def join_points_to_intervals(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Join each point to every interval with the same key where ``start_col <= time_col < end_col``.

    All three columns are in microseconds. Each interval is binned into the finest time grid whose
    cell width is at least its duration, so it overlaps at most two cells. Each point probes its
    own cell in every grid in use. Joining on key and cell spreads a hot key across tasks and keeps
    the work roughly proportional to the output size. Grids with few intervals are broadcast to
    avoid another shuffle of the points.
    """
    duration = col(end_col) - col(start_col)
    min_width = coalesce(*(when(duration <= width, width) for width in _CELL_WIDTHS))
    with_width = intervals.filter(duration > 0).withColumn("_width", min_width)
    counts = dict(with_width.groupBy("_width").count().collect()) or {
        _CELL_WIDTHS[0]: 1
    }

    def join_on_grid(width: int) -> DataFrame:
        cells = sequence(
            period_number(start_col, width), period_number(col(end_col) - 1, width)
        )
        binned = with_width.filter(col("_width") == width).withColumn(
            "_cell", explode(cells)
        )
        if fits_broadcast(intervals, scale=2 * counts[width] / sum(counts.values())):
            binned = broadcast(binned)
        return points.withColumn("_cell", period_number(time_col, width)).join(
            binned, [*keys, "_cell"]
        )

    candidates = reduce(DataFrame.unionByName, map(join_on_grid, counts))
    is_in_interval = (col(time_col) >= col(start_col)) & (col(time_col) < col(end_col))
    return candidates.filter(is_in_interval).drop("_width", "_cell")
