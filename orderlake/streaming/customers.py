"""Incremental updates to the customer dimension from the order stream, avoiding full rebuilds."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderlake.plans.gold import CUSTOMER_DIM
from orderlake.plans.silver import parse_orders
from orderlake.sources.store import Store
from orderlake.sources.upserts import upsert
from orderlake.streaming.runner import ensure_upsert_table, for_each_batch

# Each row records its source order, so a late-arriving order cannot overwrite newer data.
LIVE_CUSTOMERS = "live_customers"


def merge_customers(orders: DataFrame, store: Store) -> None:
    """Upsert the customers from a batch of orders, such as the bulk history."""
    upsert(store, LIVE_CUSTOMERS, CUSTOMER_DIM.sightings(orders), CUSTOMER_DIM.key)


def start_customer_updates(
    messages: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts the customers in each micro-batch into ``live_customers``."""
    fields = (CUSTOMER_DIM.id, *CUSTOMER_DIM.attributes, "order_timestamp", "order_id")
    orders = parse_orders(messages, fields)
    ensure_upsert_table(
        store, LIVE_CUSTOMERS, CUSTOMER_DIM.sightings(orders), CUSTOMER_DIM.key
    )
    return for_each_batch(
        orders,
        store,
        LIVE_CUSTOMERS,
        lambda batch, _: merge_customers(batch, store),
        every,
    )
