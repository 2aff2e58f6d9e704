"""Gold layer: a star schema of one fact table and six dimensions, derived from the wide table."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderlake.functions.columns import present
from orderlake.functions.times import with_parsed_timestamps
from orderlake.operators.history import (
    repair_history,
    merge_raw_snapshot,
    merge_snapshot,
    open_versions,
    replay_snapshots,
)
from orderlake.operators.sizes import materialize_if_large
from orderlake.plans.silver import enrich_orders
from orderlake.schemas import FACT_COLUMNS, ORDER_COLUMNS, lookup_key
from orderlake.session import run_concurrently
from orderlake.sources.store import Store
from orderlake.sources.upserts import UpsertKey, replace_keyed, upsert

FACT_ORDERS = "fact_orders"
DIM_LOCATION = "dim_location"

# Columns that rank orders by recency. Stored dimensions keep both for the next upsert.
ORDER_RECENCY = ("last_order_at", "last_order_id")

# Changes to these columns open a new SCD Type 2 zone version; city or state changes alone don't.
TRACKED_ZONE_COLUMNS = ("zone_name", "region")

LookupReader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class Dimension:
    """A dimension with ``attributes`` per non-null ``id``, sourced from orders and ``lookups``.

    With ``from_latest_order``, conflicts are resolved by taking all attributes from the latest
    order (SCD Type 1). Otherwise the dimension contains every distinct combination.
    """

    id: str
    attributes: tuple[str, ...]
    lookups: tuple[str, ...] = ()
    from_latest_order: bool = True

    @property
    def key(self) -> UpsertKey:
        """The upsert key used to deduplicate ``sightings`` into dimension rows."""
        bucket_options = {"buckets": 1} if self.lookups else {}
        if self.from_latest_order:
            return UpsertKey([self.id], rank=ORDER_RECENCY, **bucket_options)
        return UpsertKey([self.id, *self.attributes], rank=(), **bucket_options)

    def sightings(self, wide: DataFrame) -> DataFrame:
        """Return one candidate dimension row for each order where ``id`` is not null."""
        if self.from_latest_order:
            wide = with_parsed_timestamps(wide, last_order_at="order_timestamp")
            wide = wide.withColumn("last_order_id", col("order_id"))
        return wide.filter(present(self.id)).select(
            self.id, *self.attributes, *self.key.rank
        )

    def build(self, wide: DataFrame) -> DataFrame:
        """Build the dimension from enriched orders."""
        return self.key.winners(self.sightings(wide)).drop(*ORDER_RECENCY)

    def derive(self, orders: DataFrame, read_lookup: LookupReader) -> DataFrame:
        """Build the dimension from unenriched orders, joining lookups after deduplication."""
        join_keys = (lookup_key(name) for name in self.lookups)
        order_cols = (
            name for name in (*self.attributes, *join_keys) if name in ORDER_COLUMNS
        )
        base_attributes = tuple(
            name for name in dict.fromkeys(order_cols) if name != self.id
        )
        base_dim = replace(self, attributes=base_attributes).build(orders)
        enriched = enrich_orders(
            base_dim, {name: read_lookup(name) for name in self.lookups}
        )
        dim_df = enriched.select(self.id, *self.attributes)
        return (
            dim_df
            if set(base_attributes) <= set(self.attributes)
            else dim_df.distinct()
        )


CUSTOMER_DIM = Dimension(
    "customer_id", ("customer_name", "customer_email", "customer_phone")
)
DRIVER_DIM = Dimension("driver_id", ("driver_name", "driver_rating", "driver_phone"))
RESTAURANT_DIM = Dimension(
    "restaurant_id",
    ("restaurant_name", "cuisine_id", "cuisine_type", "avg_prep_time_min"),
    lookups=("map_restaurants", "map_cuisines"),
)
PAYMENT_DIM = Dimension(
    "payment_method_id",
    ("payment_method", "is_digital"),
    lookups=("map_payment_methods",),
    from_latest_order=False,
)
STATUS_DIM = Dimension(
    "order_status_id",
    ("order_status", "is_completed", "cancellation_reason"),
    lookups=("map_order_statuses", "map_cancellation_reasons"),
    from_latest_order=False,
)
# The current zone snapshot, which feeds the SCD Type 2 location dimension.
ZONE_DIM = Dimension(
    "zone_id",
    ("zone_name", "city", "state", "region"),
    lookups=("map_delivery_zones",),
    from_latest_order=False,
)

SCD1_DIMENSIONS = {
    "dim_customer": CUSTOMER_DIM,
    "dim_driver": DRIVER_DIM,
    "dim_restaurant": RESTAURANT_DIM,
    "dim_payment": PAYMENT_DIM,
    "dim_order_status": STATUS_DIM,
}
DIMENSIONS = (*SCD1_DIMENSIONS, DIM_LOCATION)


def fact_orders(wide: DataFrame, with_reason: bool = False) -> DataFrame:
    """Return one fact per order row. ``with_reason`` adds ``cancellation_reason`` for reporting."""
    return wide.select(*FACT_COLUMNS, *(["cancellation_reason"] if with_reason else []))


def dim_location(zones: DataFrame, store: Store, run_time: datetime) -> DataFrame:
    """Return the stored location history merged with ``zones``, or a new one if none exists."""
    if not store.exists(DIM_LOCATION):
        return open_versions(zones, run_time)
    history = store.read(DIM_LOCATION)
    return merge_snapshot(
        history,
        materialize_if_large(zones),
        [ZONE_DIM.id],
        TRACKED_ZONE_COLUMNS,
        run_time,
    )


def refresh_locations(zones: DataFrame, store: Store, run_time: datetime) -> DataFrame:
    """Update ``dim_location``. Readers see the old history until the write completes."""
    return store.replace(DIM_LOCATION, dim_location(zones, store, run_time))


def rebuild_location_history(snapshots: DataFrame, store: Store) -> DataFrame:
    """Rebuild ``dim_location`` from all zone snapshots; ``merge_zone_snapshot`` adds later ones."""
    history = replay_snapshots(
        snapshots, [ZONE_DIM.id], TRACKED_ZONE_COLUMNS, "snapshot_at"
    )
    return store.replace(DIM_LOCATION, history)


def merge_zone_snapshot(
    snapshot: DataFrame, store: Store, snapshot_at: datetime
) -> DataFrame:
    """Idempotently merge a raw zone snapshot into ``dim_location``."""
    zones = snapshot.select(ZONE_DIM.id, *ZONE_DIM.attributes)
    history = store.read(DIM_LOCATION)
    merged = merge_raw_snapshot(
        history, zones, [ZONE_DIM.id], TRACKED_ZONE_COLUMNS, snapshot_at
    )
    return store.replace(DIM_LOCATION, merged)


def repair_location_history(store: Store) -> DataFrame:
    """Repair ``dim_location`` so that each zone's versions form a single timeline."""
    return store.replace(
        DIM_LOCATION, repair_history(store.read(DIM_LOCATION), [ZONE_DIM.id])
    )


def rebuild_dimensions(
    wide: DataFrame, store: Store, names: Iterable[str] = SCD1_DIMENSIONS
) -> None:
    """Rebuild the named SCD Type 1 dimensions (all by default). Each reads only its own columns."""
    dimensions = {name: SCD1_DIMENSIONS[name] for name in names}.items()
    writes = [
        partial(replace_keyed, store, name, dim.sightings(wide), dim.key)
        for name, dim in dimensions
    ]
    run_concurrently(store.spark, writes)


def write_star_schema(
    wide: DataFrame, locations: DataFrame, store: Store
) -> dict[str, DataFrame]:
    """Overwrite and return the star schema, using ``wide`` and the given location history."""
    tables = {FACT_ORDERS: fact_orders(wide), DIM_LOCATION: locations}
    writes = [
        partial(store.replace_all, tables),
        partial(rebuild_dimensions, wide, store),
    ]
    run_concurrently(store.spark, writes)
    return store.read_all([FACT_ORDERS, *DIMENSIONS])


def build_star_schema(
    wide: DataFrame, store: Store, run_time: datetime
) -> dict[str, DataFrame]:
    """Rebuild and return the star schema, merging the current zones into its location history."""
    return write_star_schema(
        wide, dim_location(ZONE_DIM.build(wide), store, run_time), store
    )


def update_star_schema(
    new_orders: DataFrame, store: Store, run_time: datetime, batch: str
) -> None:
    """Incrementally load new wide table rows into the star schema, once per ``batch``."""
    writes = [
        partial(store.append, FACT_ORDERS, fact_orders(new_orders), batch),
        *(
            partial(upsert, store, name, dim.sightings(new_orders), dim.key)
            for name, dim in SCD1_DIMENSIONS.items()
        ),
        partial(refresh_locations, ZONE_DIM.build(new_orders), store, run_time),
    ]
    run_concurrently(store.spark, writes)
