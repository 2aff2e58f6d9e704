"""Data corrections: roll back incorrectly loaded files and erase PII.

Both jobs first bring every layer up to date and then rewrite only the affected batches. Streams
don't reprocess rewritten batches, so later runs are unaffected. Both jobs are idempotent and can
be rerun to recover from a crash.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, to_json, when

from orderlake.functions.columns import count_nulls, present
from orderlake.functions.json_text import decode_object, with_null_fields
from orderlake.functions.orders import placed_orders
from orderlake.functions.times import timestamp_literal
from orderlake.operators.skew import join_per_key
from orderlake.plans import bronze, gold, silver
from orderlake.plans.lakehouse import stage_landed_orders
from orderlake.plans.refresh import refresh_star_schema
from orderlake.schemas import ORDER_SCHEMA
from orderlake.session import preferring, run_concurrently
from orderlake.sources.marks import (
    POSITION_COLUMNS,
    group_marked_batches,
    build_block_bitmaps,
    with_marked_flag,
    with_row_positions,
)
from orderlake.sources.scratch import materialize
from orderlake.sources.store import BATCH, KEY_RANGE, Store

PII_FIELDS = (
    "customer_name",
    "customer_email",
    "customer_phone",
    "delivery_address",
    "delivery_latitude",
    "delivery_longitude",
)

# By default, a task sorts its rows by partition before writing, which spills on wide rows.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


def withdraw_files(store: Store, files: DataFrame, run_time: datetime) -> None:
    """Delete the orders from each ``file_path`` in all layers, and prevent their reingestion.

    Dimensions are rebuilt without those orders; the location history is preserved.
    """
    store.declare(bronze.WITHDRAWN_FILES, files.select("file_path").schema)
    new_paths = files.select("file_path").subtract(store.read(bronze.WITHDRAWN_FILES))
    store.append(bronze.WITHDRAWN_FILES, new_paths)
    withdrawn = store.read(bronze.WITHDRAWN_FILES).withColumn("is_withdrawn", lit(True))
    _catch_up(store, run_time)

    def flag_withdrawn(rows: DataFrame) -> DataFrame:
        return join_per_key(rows, withdrawn, ["file_path"])

    def drop_withdrawn(rows: DataFrame) -> DataFrame:
        return flag_withdrawn(rows).filter("is_withdrawn IS NULL").select(*rows.columns)

    # Facts have no file lineage, so fix the star schema while the wide table still has the rows.
    wide = store.scan(silver.WIDE_ORDERS)
    if affected_batches := _collect_batch_ids(
        flag_withdrawn(wide).filter("is_withdrawn")
    ):
        retained_orders = drop_withdrawn(wide.filter(col(BATCH).isin(affected_batches)))
        store.revise(
            gold.FACT_ORDERS,
            affected_batches,
            lambda facts: retained_orders.select(*facts.columns),
        )
        gold.rebuild_dimensions(drop_withdrawn(wide), store)

    def withdraw_from_table(name: str) -> None:
        store.revise(
            name,
            _collect_batch_ids(flag_withdrawn(store.scan(name)).filter("is_withdrawn")),
            drop_withdrawn,
        )

    table_names = (silver.WIDE_ORDERS, silver.STAGED_ORDERS, bronze.BULK_ORDERS)
    with preferring(store.spark, _CONCURRENT_WRITER_CONF):
        run_concurrently(
            store.spark, [partial(withdraw_from_table, name) for name in table_names]
        )


def active_customers(orders: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each ``customer_id`` with an order at or after ``cutoff``, flagged ``is_active``."""
    recent_orders = placed_orders(orders).filter(
        col("placed_at") >= timestamp_literal(cutoff)
    )
    customer_ids = (
        recent_orders.select("customer_id").filter(present("customer_id")).distinct()
    )
    return customer_ids.withColumn("is_active", lit(True))


def erase_inactive_customer_pii(
    store: Store, cutoff: datetime, run_time: datetime
) -> list[str]:
    """Null out ``PII_FIELDS`` in every table that has them, except for ``active_customers``.

    Raw payloads are redacted too; malformed ones can't be attributed to a customer and are set to
    null. Superseded files written by this application are deleted, but those from earlier runs
    remain on disk: erasure is complete only once the returned folders have been deleted.

    Only customer ids and row positions are joined to the active customers, so full rows are not
    shuffled.
    """
    _catch_up(store, run_time)
    active = materialize(active_customers(store.read(silver.STAGED_ORDERS), cutoff))

    def redact_table(name: str) -> None:
        table = store.scan(name)
        columns = table.columns
        with_positions = with_row_positions(table)
        batch_cols = [BATCH] if BATCH in columns else []
        key_cols = ["customer_id", *batch_cols, *POSITION_COLUMNS]
        if "order_raw" in columns:
            candidates = materialize(
                _find_payloads_to_redact(with_positions).select(key_cols)
            )
            redact = _redact_payloads
        elif "customer_id" in columns and (pii_cols := _pii_columns(table)):
            pii_rows = with_positions.filter(count_nulls(pii_cols) < len(pii_cols))
            candidates = pii_rows.select(key_cols)
            redact = _redact_columns
        else:
            return
        inactive = join_per_key(candidates, active, ["customer_id"]).filter(
            "is_active IS NULL"
        )
        _rewrite_table(
            store, name, materialize(build_block_bitmaps(inactive, *batch_cols)), redact
        )

    with preferring(store.spark, _CONCURRENT_WRITER_CONF):
        run_concurrently(
            store.spark, [partial(redact_table, name) for name in store.tables()]
        )
    return store.superseded()


def _rewrite_table(
    store: Store,
    name: str,
    bitmaps: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Rewrite a table with ``transform``, or only the affected batches if it is batched.

    Rows marked in ``bitmaps`` are passed to ``transform`` with ``is_changed`` set to true.
    """

    def apply_transform(row_bitmaps: DataFrame, rows: DataFrame) -> DataFrame:
        return transform(with_marked_flag(rows, row_bitmaps, "is_changed")).select(
            *rows.columns
        )

    table = store.scan(name)
    if BATCH in table.columns:
        for batches in group_marked_batches(bitmaps):
            store.revise(
                name,
                batches,
                partial(apply_transform, bitmaps.filter(col(BATCH).isin(batches))),
            )
    elif not bitmaps.isEmpty():
        partition_by = [KEY_RANGE] if KEY_RANGE in table.columns else []
        store.replace(name, apply_transform(bitmaps, table), partition_by)


def _pii_columns(rows: DataFrame) -> list[str]:
    return [name for name in PII_FIELDS if name in rows.columns]


def _redact_columns(rows: DataFrame) -> DataFrame:
    is_unchanged = ~col("is_changed")
    return rows.withColumns(
        {name: when(is_unchanged, col(name)) for name in _pii_columns(rows)}
    )


def _find_payloads_to_redact(rows: DataFrame) -> DataFrame:
    """Return the messages whose payload would change if redacted, with their ``customer_id``."""
    payload = col("order_raw")
    record = col("record")
    pii_cols = [f"record.{name}" for name in PII_FIELDS]
    needs_redaction = (
        record.isNull()
        | (count_nulls(pii_cols) < len(pii_cols))
        | (_redacted_payload_expr() != payload)
    )
    parsed = _with_parsed_record(rows.filter(payload.isNotNull()), payload)
    return parsed.filter(needs_redaction).withColumn("customer_id", record.customer_id)


def _redact_payloads(rows: DataFrame) -> DataFrame:
    payload = col("order_raw")
    is_changed = col("is_changed")
    parsed = _with_parsed_record(rows, when(is_changed, payload))
    redacted = parsed.withColumn(
        "order_raw", when(is_changed, _redacted_payload_expr()).otherwise(payload)
    )
    if "msg_value" not in rows.columns:
        return redacted
    msg_value = when(is_changed, payload.cast("binary")).otherwise(col("msg_value"))
    return redacted.withColumn("msg_value", msg_value)


def _with_parsed_record(rows: DataFrame, text: Column) -> DataFrame:
    return rows.select("*", inline(array(decode_object(text, ORDER_SCHEMA))))


def _redacted_payload_expr() -> Column:
    # A payload with duplicate JSON keys falls back to the non-PII fields of the order schema.
    fallback_json = to_json(col("record").dropFields(*PII_FIELDS))
    redacted_json = coalesce(with_null_fields("order_raw", PII_FIELDS), fallback_json)
    return when(present("record"), redacted_json)


def _catch_up(store: Store, run_time: datetime) -> None:
    stage_landed_orders(store)
    refresh_star_schema(store, run_time)


def _collect_batch_ids(rows: DataFrame) -> list[str]:
    return [row[BATCH] for row in rows.select(BATCH).distinct().collect()]
