"""Wait time and workload metrics for courier capacity planning."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, least, posexplode, struct, when

from orderlake.functions.columns import present
from orderlake.functions.orders import is_delivered
from orderlake.functions.times import (
    MINUTE,
    SECOND,
    from_micros,
    period_number,
    to_micros,
    with_parsed_timestamps,
)
from orderlake.operators.intervals import join_points_to_intervals
from orderlake.operators.percentiles import exact_percentiles
from orderlake.sources.scratch import materialize

# Must divide a day evenly so that no bucket spans two dates.
_LOAD_BUCKET_MICROS = 5 * MINUTE


def _delivery_intervals(orders: DataFrame, start_col: str) -> DataFrame:
    """Return delivered orders with ``start`` and ``end`` (delivery time) in microseconds.

    Only intervals with a positive duration are kept.
    """
    parsed = with_parsed_timestamps(
        orders.filter(is_delivered()), start=start_col, end="delivery_timestamp"
    )
    intervals = parsed.withColumns(
        {"start": to_micros("start"), "end": to_micros("end")}
    )
    return intervals.filter(col("end") > col("start"))


def wait_percentiles(orders: DataFrame) -> DataFrame:
    """Compute the exact p50, p90, p99 and maximum order-to-delivery minutes per zone."""
    wait_times = _delivery_intervals(orders, "order_timestamp").select(
        "zone_id", (col("end") - col("start")).alias("wait")
    )
    aliases = {50: "p50_min", 90: "p90_min", 99: "p99_min", 100: "max_min"}
    return exact_percentiles(wait_times, ["zone_id"], "wait", list(aliases)).select(
        "zone_id",
        col("size").alias("deliveries"),
        *(
            (col(f"p{percentile}") / MINUTE).alias(name)
            for percentile, name in aliases.items()
        ),
    )


def peak_load(orders: DataFrame) -> DataFrame:
    """Compute peak concurrent open orders and the time of the peak, per zone and day.

    Concurrency is a running sum of placements (+1) and deliveries (-1), measured at each
    placement. The sum is computed within short time buckets, and each bucket's peak is offset by
    the orders still open from earlier buckets, so no task processes all of a zone's orders.
    """
    intervals = _delivery_intervals(
        orders.filter(present("zone_id")), "order_timestamp"
    )
    events = (
        intervals.select("zone_id", "order_id", "start", "end")
        .distinct()
        .select("zone_id", posexplode(array("end", "start")).alias("placed", "at"))
    )
    deltas = events.groupBy("zone_id", "at").agg(
        F.sum("placed").alias("placed"), F.sum(2 * col("placed") - 1).alias("change")
    )
    bucket_window = Window.partitionBy("zone_id", "slice").orderBy("at")
    # Negate the timestamp so that max() breaks ties by the earliest time.
    peak_sort_key = struct("open", (-col("at")).alias("earliness"))
    buckets = (
        deltas.withColumn("slice", period_number("at", _LOAD_BUCKET_MICROS))
        .withColumn("open", F.sum("change").over(bucket_window))
        .groupBy("zone_id", "slice")
        .agg(
            F.sum("placed").alias("placed"),
            F.sum("change").alias("change"),
            F.max(when(col("placed") > 0, peak_sort_key)).alias("peak"),
        )
    )
    zone_window = Window.partitionBy("zone_id").orderBy("slice")
    open_at_bucket_start = F.sum("change").over(zone_window) - col("change")
    bucket_peaks = buckets.withColumns(
        {"open": open_at_bucket_start + col("peak.open"), "at": -col("peak.earliness")}
    ).filter("placed > 0")
    peak = F.max(peak_sort_key)
    return bucket_peaks.groupBy(
        "zone_id", from_micros("at").cast("date").alias("order_date")
    ).agg(
        F.sum("placed").alias("orders_placed"),
        peak["open"].alias("peak_open"),
        from_micros(-peak["earliness"]).alias("peak_at"),
    )


def overlapping_deliveries(orders: DataFrame) -> DataFrame:
    """Find pairs of orders that a courier carried concurrently, with the overlap duration.

    Two trips overlap if and only if the later pickup falls within the other trip.
    """
    trips = materialize(
        _delivery_intervals(
            orders.filter(present("order_id", "driver_id")), "pickup_timestamp"
        )
        .groupBy("driver_id", "order_id")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    pickups = trips.toDF("driver_id", "later_order_id", "later_start", "later_end")
    pairs = join_points_to_intervals(
        pickups, trips, ["driver_id"], "later_start", "start", "end"
    )
    return pairs.filter("later_start > start OR later_order_id > order_id").select(
        "driver_id",
        least("order_id", "later_order_id").alias("order_a"),
        greatest("order_id", "later_order_id").alias("order_b"),
        from_micros("later_start").alias("overlap_start"),
        ((least("end", "later_end") - col("later_start")) / SECOND).alias(
            "overlap_seconds"
        ),
    )
