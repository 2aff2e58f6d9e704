"""DataFrame size estimates for broadcast and materialization decisions."""

from pyspark.sql import DataFrame

from orderlake.sources.scratch import materialize


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on input file sizes, without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame, scale: float = 1) -> bool:
    """Whether ``rows``, times ``scale``, are within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df) * scale
        <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for cheap reuse, unless it fits within the broadcast threshold."""
    return df if fits_broadcast(df) else materialize(df)
