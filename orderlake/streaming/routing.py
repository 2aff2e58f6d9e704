"""Streaming jobs for order enrichment, deduplication and dead-letter routing."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, when
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.columns import fingerprint, present
from orderlake.functions.times import parse_timestamp
from orderlake.operators.latest import deduplicate_within_batches
from orderlake.plans.silver import enrich_orders, parse_orders
from orderlake.schemas import MESSAGE_KEY, ORDER_COLUMNS, lookup_key
from orderlake.session import cached
from orderlake.sources.store import Store
from orderlake.streaming.runner import append_stream, for_each_batch

ENRICHED_ORDERS = "live_orders_enriched"
DISTINCT_ORDERS = "live_orders_distinct"
USABLE_ORDERS = "live_orders_usable"
DEAD_LETTERS = "dead_letters"


def start_enrichment(
    messages: DataFrame,
    lookups: Mapping[str, DataFrame],
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Append every message to ``live_orders_enriched`` with its lookup IDs resolved to names."""
    join_keys = [lookup_key(name) for name in lookups]
    fields = ["order_id", "order_timestamp", "total_amount", *join_keys]
    orders = parse_orders(messages, fields, keep=MESSAGE_KEY).select(
        *MESSAGE_KEY, *fields
    )
    return append_stream(
        enrich_orders(orders, lookups).drop(*join_keys), store, ENRICHED_ORDERS, every
    )


def start_deduplication(
    messages: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append the first occurrence of each order record to ``live_orders_distinct``.

    Revisions, which differ in at least one field, are kept. Exact duplicates are dropped however
    late they arrive. State holds an ID and a fingerprint per record rather than all 31 fields.
    """
    orders = parse_orders(messages).filter(present("order_id"))
    fingerprinted = orders.select(
        *ORDER_COLUMNS, fingerprint(ORDER_COLUMNS).alias("version")
    )
    dedup_keys = ["order_id", "high", "low"]
    batch_deduplicated = deduplicate_within_batches(
        fingerprinted.select(*ORDER_COLUMNS, "version.*"), dedup_keys
    )
    deduplicated = batch_deduplicated.dropDuplicates(dedup_keys).select(*ORDER_COLUMNS)
    return append_stream(deduplicated, store, DISTINCT_ORDERS, every)


def validate_messages(messages: DataFrame) -> DataFrame:
    """Parse orders, adding the first failure ``reason`` and raw payload for invalid messages."""
    reason = (
        when(coalesce(length("msg_value"), lit(0)) == 0, "empty")
        .when(col("is_malformed"), "malformed")
        .when(col("has_wrong_type"), "wrong_type")
        .when(col("order_id").isNull(), "no_order_id")
        .when(parse_timestamp("order_timestamp").isNull(), "bad_time")
    )
    validated = parse_orders(messages, keep=[*MESSAGE_KEY, "msg_value"]).withColumn(
        "reason", reason
    )
    payload = when(present("reason"), col("msg_value").cast("string"))
    return validated.select(
        *MESSAGE_KEY, *ORDER_COLUMNS, "reason", payload.alias("order_raw")
    )


def _route_messages(validated: DataFrame) -> dict[str, DataFrame]:
    return {
        USABLE_ORDERS: validated.filter(~present("reason")).select(
            *MESSAGE_KEY, *ORDER_COLUMNS
        ),
        DEAD_LETTERS: validated.filter(present("reason")).select(
            *MESSAGE_KEY, "reason", "order_raw"
        ),
    }


def start_dead_letters(
    messages: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append each message to either ``live_orders_usable`` or ``dead_letters``, exactly once."""
    validated = validate_messages(messages)
    for name, df in _route_messages(validated).items():
        store.declare(name, df.schema)

    def route_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            store.append_all(_route_messages(batch), str(batch_id))

    return for_each_batch(validated, store, DEAD_LETTERS, route_batch, every)
