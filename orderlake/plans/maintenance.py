"""Incremental order maintenance: upserts, late-arriving file backfills and lookup changes."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    col,
    count_if,
    lit,
    struct,
)

from orderlake.functions.columns import is_true, present
from orderlake.functions.exact import to_cents, to_dollars
from orderlake.functions.json_text import array_length
from orderlake.functions.times import parse_timestamp
from orderlake.operators.latest import max_row_per_key
from orderlake.operators.sizes import fits_broadcast
from orderlake.operators.summaries import union_with_label
from orderlake.plans.silver import lookup_attributes, parse_orders
from orderlake.schemas import (
    ARRIVAL_SORT_KEY,
    FACT_COLUMNS,
    LOOKUP_SCHEMAS,
    MESSAGE_SCHEMA,
    ORDER_SCHEMA,
    lookup_key,
    only,
)
from orderlake.sources.json_files import parse_array_records
from orderlake.sources.scratch import materialize
from orderlake.sources.store import Store
from orderlake.sources.upserts import UpsertKey, upsert

CURRENT_FACTS = "fact_orders_current"
FACTS_BY_DATE = "fact_orders_by_date"

# Facts are ranked by topic position. Bulk rows have none, so any message takes precedence.
_UPSERT_KEY = UpsertKey(["order_id"], rank=["arrival"])


def init_current_facts(bulk: DataFrame, store: Store) -> None:
    """Seed ``fact_orders_current`` from the bulk history, keeping the max row per order id."""
    arrival = lit(None).cast(only(MESSAGE_SCHEMA, ARRIVAL_SORT_KEY))
    _upsert_facts(bulk, "bulk", arrival, store)


def upsert_messages(messages: DataFrame, store: Store) -> None:
    """Upsert the orders from a batch of messages into ``fact_orders_current``."""
    orders = parse_orders(messages, FACT_COLUMNS, keep=ARRIVAL_SORT_KEY)
    _upsert_facts(orders, "live", struct(*ARRIVAL_SORT_KEY), store)


def _upsert_facts(
    orders: DataFrame, origin: str, arrival: Column, store: Store
) -> None:
    facts = orders.filter(present("order_id")).select(
        *FACT_COLUMNS, lit(origin).alias("origin"), arrival.alias("arrival")
    )
    upsert(store, CURRENT_FACTS, facts, _UPSERT_KEY)


def _prepare_facts_by_date(orders: DataFrame) -> DataFrame:
    order_date = parse_timestamp("order_timestamp").cast("date")
    facts = orders.select(*FACT_COLUMNS, order_date.alias("order_date"))
    # Rebalance by date to avoid small files while still splitting skewed partitions.
    return facts.hint("rebalance", "order_date")


def write_facts_by_date(orders: DataFrame, store: Store) -> DataFrame:
    """Overwrite ``fact_orders_by_date``. Unparseable timestamps go to the null date partition."""
    return store.replace(
        FACTS_BY_DATE, _prepare_facts_by_date(orders), partition_by=["order_date"]
    )


def backfill_late_files(files: DataFrame, store: Store) -> DataFrame:
    """Append missing orders from late files to ``fact_orders_by_date`` and return the table.

    Candidates are deduplicated by order id, keeping the first by ``arrived_at``, path and
    position. The write is append-only and touches only date partitions that gain orders. Only
    the id column is read from existing rows.
    """
    sort_columns = ("arrived_at", "file_path", "position")
    candidates = parse_array_records(
        files, only(ORDER_SCHEMA, FACT_COLUMNS), keep=sort_columns
    )
    deduped = materialize(
        candidates.filter(present("order_id"))
        .groupBy("order_id")
        .agg(F.min(struct(*sort_columns, *FACT_COLUMNS[1:])).alias("first"))
        .select("order_id", "first.*")
    )
    stored_ids = store.read(FACTS_BY_DATE).select("order_id")
    late_ids = deduped.select("order_id")
    if fits_broadcast(late_ids):
        # For a small batch, prefilter with a broadcast semi join to avoid shuffling all stored ids.
        stored_ids = stored_ids.join(broadcast(late_ids), "order_id", "left_semi")
    new_orders = deduped.join(stored_ids.distinct(), "order_id", "left_anti")
    store.append(FACTS_BY_DATE, _prepare_facts_by_date(new_orders))
    return store.read(FACTS_BY_DATE)


def growth_by_date(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the previous row count, rows added and current revenue for each order date."""
    snapshots = {
        "before": before.select("order_date", lit(None).cast("long").alias("amount")),
        "after": after.select("order_date", to_cents("total_amount").alias("amount")),
    }
    count_before, count_after = (count_if(col("state") == state) for state in snapshots)
    return (
        union_with_label(snapshots, "state")
        .groupBy("order_date")
        .agg(
            count_before.alias("rows_before"),
            (count_after - count_before).alias("rows_added"),
            to_dollars(F.sum("amount")).alias("total_revenue"),
        )
    )


def resolve_lookup_snapshot(
    files: DataFrame, name: str, current: DataFrame
) -> DataFrame:
    """Return the lookup file's last record per key, or ``current`` if there is no valid file."""
    lookup_file = files.filter(col("file_path") == f"{name}.json")
    if lookup_file.filter(array_length("file_text").isNotNull()).isEmpty():
        return current
    key = lookup_key(name)
    records = parse_array_records(
        lookup_file, LOOKUP_SCHEMAS[name], keep=["position"]
    ).filter(present(key))
    return max_row_per_key(records, [key], ["position"]).drop("position")


def find_orders_affected_by_lookups(
    orders: DataFrame,
    old_lookups: Mapping[str, DataFrame],
    new_lookups: Mapping[str, DataFrame],
) -> DataFrame:
    """Return the orders whose enrichment differs between the old and new lookup snapshots.

    Each row has the order id, join keys, new attributes and a change flag per lookup, such as
    ``zone_changed``. Snapshots are compared once per lookup key rather than once per order.
    """
    join_keys = [lookup_key(name) for name in new_lookups]
    flags = [f"{key.removesuffix('_id')}_changed" for key in join_keys]
    enriched = orders.select("order_id", *join_keys)
    attributes = []
    for name, key, flag in zip(new_lookups, join_keys, flags, strict=True):
        columns = lookup_attributes(name)
        old_lookup = old_lookups[name].select(key, struct(*columns).alias("before"))
        old_values = struct(
            *(col("before")[column].alias(column) for column in columns)
        )
        joined = new_lookups[name].join(old_lookup, key, "full")
        changes = joined.select(
            key, *columns, (struct(*columns) != old_values).alias(flag)
        )
        enriched = enriched.join(materialize(changes), key, "left")
        attributes += columns
    flagged = enriched.select(
        "order_id",
        *join_keys,
        *attributes,
        *(is_true(col(flag)).alias(flag) for flag in flags),
    )
    return flagged.filter(array_contains(array(*flags), True))
