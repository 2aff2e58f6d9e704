"""Silver layer: union live and bulk orders into one typed table, then enrich it with lookups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.json_text import decode_object
from orderlake.operators.summaries import union_with_label
from orderlake.schemas import (
    LOOKUP_SCHEMAS,
    ORDER_SCHEMA,
    ORDER_COLUMNS,
    lookup_key,
    only,
)
from orderlake.sources.scratch import materialize
from orderlake.sources.store import Store
from orderlake.streaming.runner import append_stream

STAGED_ORDERS = "stg_orders"
WIDE_ORDERS = "silver_obt"


def parse_orders(
    messages: DataFrame, fields: Sequence[str] = ORDER_COLUMNS, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each message into one row with the ``keep`` columns, then the order's ``fields``.

    Two flags are appended. ``is_malformed`` marks a payload that is not a single JSON object; all
    its fields are null. ``has_wrong_type`` marks a payload where a type mismatch nulled a field.
    Supports batch and streaming input. Selecting fewer fields makes parsing faster.
    """
    decoded = decode_object(col("msg_value").cast("string"), only(ORDER_SCHEMA, fields))
    # The generator blocks predicate pushdown, so downstream filters do not re-parse the payload.
    parsed = messages.select(*keep, inline(array(decoded)))
    is_malformed = col("record").isNull()
    return parsed.select(
        *keep,
        "record.*",
        is_malformed.alias("is_malformed"),
        (~is_malformed & col("is_damaged")).alias("has_wrong_type"),
    )


def stage_orders(
    messages: DataFrame,
    bulk: DataFrame,
    fields: Sequence[str] = ORDER_COLUMNS,
    with_origin: bool = False,
) -> DataFrame:
    """Union parsed messages and bulk orders (batch or streaming) without filtering or deduplicating.

    ``with_origin`` adds the column ``origin``, which is ``live`` or ``bulk``.
    """
    return _union_live_and_bulk(
        parse_orders(messages, fields), bulk, fields, with_origin
    )


def stage_orders_materialized(
    messages: DataFrame, bulk: DataFrame, with_origin: bool = False
) -> DataFrame:
    """Like ``stage_orders``, but materialize parsed messages for reuse. Bulk rows are not copied."""
    return _union_live_and_bulk(
        materialize(parse_orders(messages)), bulk, ORDER_COLUMNS, with_origin
    )


def _union_live_and_bulk(
    live: DataFrame, bulk: DataFrame, fields: Sequence[str], with_origin: bool
) -> DataFrame:
    staged = union_with_label(
        {"live": live.select(*fields), "bulk": bulk.select(*fields)}, "origin"
    )
    return staged.select(*fields, *(["origin"] if with_origin else []))


def start_staging(
    messages: DataFrame,
    bulk: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append a stream of raw messages and a stream of bulk orders to ``stg_orders``.

    Bulk orders retain their ``file_path``, if present, so that a file can be rolled back later.
    """
    live = parse_orders(messages).select(*ORDER_COLUMNS)
    staged = live.unionByName(bulk, allowMissingColumns=True)
    return append_stream(staged, store, STAGED_ORDERS, trigger_interval)


def lookup_attributes(name: str) -> list[str]:
    """Return the columns that a lookup adds to an order. An order keeps its own ``cuisine_id``."""
    return [
        column for column in LOOKUP_SCHEMAS[name].names if column not in ORDER_COLUMNS
    ]


def enrich_orders(orders: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Left join orders to each lookup; a null or unmatched join key yields null attributes.

    Lookup keys must be unique. There is no join hint: Spark broadcasts each lookup whose stored
    size is within the broadcast threshold, which avoids shuffling the orders.
    """
    enriched, added_columns = orders, []
    for name, lookup in lookups.items():
        join_key = lookup_key(name)
        attributes = lookup_attributes(name)
        enriched = enriched.join(lookup.select(join_key, *attributes), join_key, "left")
        added_columns += attributes
    return enriched.select(*orders.columns, *added_columns)


def build_wide_table(
    staged: DataFrame, lookups: Mapping[str, DataFrame], store: Store
) -> DataFrame:
    """Overwrite ``silver_obt`` with all staged orders, enriched with lookup attributes."""
    return store.replace(WIDE_ORDERS, enrich_orders(staged, lookups))
