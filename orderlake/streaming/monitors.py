"""Streaming aggregations over order messages.

Each aggregation also works on batch input; the corresponding ``LiveAggregate`` persists its
result. None sets a watermark, because an order must be counted in its own window however late it
arrives. State is one small row per key, and tasks partially aggregate before the shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, struct, window
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.columns import is_true, present, sum_or_zero
from orderlake.functions.exact import to_cents, to_dollars
from orderlake.functions.orders import is_cancelled, is_delivered, placed_orders
from orderlake.functions.times import (
    HOUR,
    MINUTE,
    micros_between,
    period_start,
    with_parsed_timestamps,
)
from orderlake.plans.silver import parse_orders
from orderlake.quality.checks import (
    CHECKED_FIELDS,
    with_parent_flag,
    row_violation_conditions,
)
from orderlake.schemas import ARRIVAL_SORT_KEY
from orderlake.session import cached
from orderlake.sources.store import Store
from orderlake.sources.upserts import UpsertKey, upsert
from orderlake.streaming.runner import (
    LiveAggregate,
    ensure_upsert_table,
    for_each_batch,
)


def _day_partitioned_key(*columns: str) -> UpsertKey:
    """Build an upsert key partitioned by day on its last column, a date or timestamp.

    Most batches then rewrite only the latest one or two partitions.
    """
    return UpsertKey(columns, dated_by=columns[-1])


RESTAURANT_REVENUE = LiveAggregate(
    "live_restaurant_revenue", _day_partitioned_key("restaurant_id", "order_date")
)
ZONE_DEMAND = LiveAggregate(
    "live_zone_demand", _day_partitioned_key("zone_id", "window_start")
)
CANCELLATION_ALERTS = LiveAggregate(
    "live_cancellation_alerts", _day_partitioned_key("state", "city", "window_start")
)
QUALITY_COUNTS = LiveAggregate(
    "live_quality_counts", _day_partitioned_key("arrival_hour")
)
ORDER_STATUSES = LiveAggregate("live_order_statuses", UpsertKey(["order_id"]))
PICKUP_SLOTS = LiveAggregate(
    "live_pickup_slots", _day_partitioned_key("driver_id", "slot_start")
)
DRIVER_SHIFTS = LiveAggregate("live_driver_shifts", UpsertKey(["driver_id"]))

# An order is late if the delay between placement and arrival at the broker exceeds this.
LATENESS_THRESHOLD = 3 * HOUR

# Session gap: a longer gap between consecutive pickups ends a shift.
SHIFT_BREAK = 90 * MINUTE


def restaurant_revenue(messages: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Aggregate order count, revenue and tips by restaurant and order date."""
    fields = ("restaurant_id", "order_timestamp", "total_amount", "tip_amount")
    metrics = {
        "total_orders": count("*"),
        "total_revenue": to_dollars(F.sum(to_cents("total_amount"))),
        "total_tips": to_dollars(F.sum(to_cents("tip_amount"))),
    }
    return (
        placed_orders(parse_orders(messages, fields).filter(present("restaurant_id")))
        .groupBy("restaurant_id", col("placed_at").cast("date").alias("order_date"))
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .join(restaurants, "restaurant_id", "left")
        .select("restaurant_id", "order_date", "restaurant_name", *metrics)
    )


def zone_demand(messages: DataFrame) -> DataFrame:
    """Count orders, items and late arrivals per zone and 15-minute event-time window."""
    fields = ("zone_id", "order_timestamp", "item_count")
    orders = parse_orders(messages, fields, keep=["msg_timestamp"]).filter(
        present("zone_id")
    )
    is_late = micros_between("placed_at", "msg_timestamp") > LATENESS_THRESHOLD
    return (
        placed_orders(orders)
        .groupBy(
            "zone_id", period_start("placed_at", 15 * MINUTE).alias("window_start")
        )
        .agg(
            count("*").alias("order_count"),
            F.sum("item_count").alias("item_total"),
            count_if(is_late).alias("late_orders"),
        )
    )


def cancellation_alerts(
    messages: DataFrame, zones: DataFrame, min_cancelled: int = 3, min_percent: int = 18
) -> DataFrame:
    """Count cancellations per city in one-hour windows that slide every 15 minutes.

    A window is flagged when it reaches both ``min_cancelled`` and ``min_percent``.
    """
    fields = ("zone_id", "order_timestamp", "order_status_id")
    window_counts = (
        placed_orders(parse_orders(messages, fields))
        .join(zones, "zone_id")
        .groupBy("state", "city", window("placed_at", "60 minutes", "15 minutes"))
        .agg(
            count("*").alias("order_count"), count_if(is_cancelled()).alias("cancelled")
        )
    )
    order_count = col("order_count")
    cancelled = col("cancelled")
    is_alert = (cancelled >= min_cancelled) & (
        cancelled * 100 >= order_count * min_percent
    )
    window_start = col("window.start").alias("window_start")
    return window_counts.select(
        "state",
        "city",
        window_start,
        order_count,
        cancelled,
        is_alert.alias("is_alert"),
    )


def quality_counts(messages: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Count malformed messages and violations of each row-level check per arrival hour."""
    orders = parse_orders(messages, CHECKED_FIELDS, keep=["msg_timestamp"])
    return (
        with_parent_flag(orders, restaurants, "restaurant_id")
        .groupBy(period_start("msg_timestamp", HOUR).alias("arrival_hour"))
        .agg(
            count("*").alias("message_count"),
            count_if("is_malformed").alias("malformed"),
            *(
                count_if(condition).alias(name)
                for name, condition in row_violation_conditions().items()
            ),
        )
    )


def order_statuses(messages: DataFrame) -> DataFrame:
    """Return each order's first and last status, by message position in the topic."""
    fields = ("order_id", "order_status_id")
    status_event = struct(*ARRIVAL_SORT_KEY, "order_status_id")
    first_event = F.min(status_event)
    last_event = F.max(status_event)
    return (
        parse_orders(messages, fields, keep=ARRIVAL_SORT_KEY)
        .filter(present(*fields))
        .groupBy("order_id")
        .agg(
            first_event["order_status_id"].alias("first_status_id"),
            last_event["order_status_id"].alias("last_status_id"),
            first_event["msg_timestamp"].alias("first_seen_at"),
            last_event["msg_timestamp"].alias("last_seen_at"),
            count("*").alias("message_count"),
        )
    )


def filter_status_changes(statuses: DataFrame) -> DataFrame:
    """Filter ``order_statuses`` output to orders whose last status differs from their first."""
    return statuses.filter(col("first_status_id") != col("last_status_id"))


def aggregate_pickup_slots(messages: DataFrame) -> DataFrame:
    """Aggregate each driver's deliveries into slots of length ``SHIFT_BREAK`` for sessionization.

    No gap within a slot is long enough to end a shift, so a slot is a plain aggregate that
    any late order can update. Each driver has at most 16 slots per day.
    """
    fields = ("driver_id", "order_status_id", "pickup_timestamp", "tip_amount")
    delivered = parse_orders(messages, fields).filter(
        is_delivered() & present("driver_id")
    )
    return (
        with_parsed_timestamps(delivered, picked_up_at="pickup_timestamp")
        .filter(present("picked_up_at"))
        .groupBy(
            "driver_id", period_start("picked_up_at", SHIFT_BREAK).alias("slot_start")
        )
        .agg(
            F.min("picked_up_at").alias("first_pickup"),
            F.max("picked_up_at").alias("last_pickup"),
            count("*").alias("deliveries"),
            sum_or_zero(to_cents("tip_amount")).alias("tip_cents"),
        )
    )


def sessionize_driver_shifts(slots: DataFrame) -> DataFrame:
    """Merge ``aggregate_pickup_slots`` output into shifts, split at gaps over ``SHIFT_BREAK``."""
    driver_window = Window.partitionBy("driver_id").orderBy("slot_start")
    gap = micros_between(lag("last_pickup").over(driver_window), "first_pickup")
    return (
        slots.withColumn("starts_shift", ~is_true(gap <= SHIFT_BREAK))
        .withColumn("shift", count_if("starts_shift").over(driver_window))
        .groupBy("driver_id", "shift")
        .agg(
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            F.sum("deliveries").alias("deliveries"),
            to_dollars(F.sum("tip_cents")).alias("total_tips"),
        )
        .drop("shift")
    )


def start_driver_shifts(
    messages: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains ``live_driver_shifts``.

    Each micro-batch upserts its pickup slots, then recomputes shifts for the affected drivers.
    """
    slots = PICKUP_SLOTS
    shifts = DRIVER_SHIFTS
    slot_totals = aggregate_pickup_slots(messages)
    ensure_upsert_table(store, slots.name, slot_totals, slots.key)
    ensure_upsert_table(
        store, shifts.name, sessionize_driver_shifts(slots.read(store)), shifts.key
    )

    def upsert_batch(batch: DataFrame, _: int) -> None:
        with cached(batch):
            upsert(store, slots.name, batch, slots.key)
            affected_driver_slots = slots.read(store).join(
                batch.select("driver_id"), "driver_id", "left_semi"
            )
            upsert(
                store,
                shifts.name,
                sessionize_driver_shifts(affected_driver_slots),
                shifts.key,
            )

    return for_each_batch(slot_totals, store, shifts.name, upsert_batch, every)
