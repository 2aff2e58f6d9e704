"""Tests for PII erasure when the set of active customers is too large to broadcast."""

import json
from datetime import datetime
from unittest.mock import Mock

import pytest

from orderlake.plans import bronze, corrections, silver
from orderlake.session import create_literal_df
from orderlake.sources import marks
from orderlake.sources.store import BATCH, Store
from tests.comparing import assert_same_rows, get_query_plan, collect_rows

CUTOFF = datetime(2025, 3, 18)
FIELDS = ("order_id", "customer_id", "order_timestamp", "customer_name")


def test_erasure_does_not_shuffle_or_sort_full_rows(
    strained_spark, tmp_path, monkeypatch
):
    # Synthetic customers. Only c0 through c49 have ordered since the cutoff.
    orders = [
        (
            f"o{i}",
            f"c{i % 150}",
            f"2025-03-{20 if i < 50 else 10}T12:00:00",
            f"Name {i}",
        )
        for i in range(3000)
    ]
    store = Store(strained_spark, f"{tmp_path}/store")
    schema = " string, ".join(FIELDS) + " string"
    for batch in (orders[:2500], orders[2500:]):
        payloads = [[json.dumps(dict(zip(FIELDS, row)))] for row in batch]
        raw_df = create_literal_df(strained_spark, payloads, "order_raw string")
        store.append(bronze.RAW_MESSAGES, raw_df)
        store.append(
            silver.STAGED_ORDERS,
            create_literal_df(strained_spark, batch, schema).coalesce(1),
        )

    plans = []
    replace_partitions = store.replace_partitions

    def capture_plan_and_replace(name, rows, *args, **kwargs):
        plans.append(get_query_plan(rows))
        replace_partitions(name, rows, *args, **kwargs)

    monkeypatch.setattr(store, "replace_partitions", capture_plan_and_replace)
    monkeypatch.setattr(corrections, "_catch_up", Mock())
    for _ in range(2):
        corrections.erase_inactive_customer_pii(store, CUTOFF, CUTOFF)

    expected = [
        (*row[:3], row[3] if i % 150 < 50 else None) for i, row in enumerate(orders)
    ]
    assert_same_rows(store.read(silver.STAGED_ORDERS), expected)
    decoded = (
        json.loads(text) for (text,) in collect_rows(store.read(bronze.RAW_MESSAGES))
    )
    assert_same_rows(
        ([record[name] for name in FIELDS] for record in decoded), expected
    )
    assert len(plans) == 2
    assert not any(") Exchange" in plan or ") Sort" in plan for plan in plans)


@pytest.mark.parametrize("most_blocks, steps", [(6, 2), (2, 3)])
def test_bitmaps_flag_marked_rows_in_bounded_batch_groups(
    store, monkeypatch, most_blocks, steps
):
    monkeypatch.setattr(marks, "MAX_BROADCAST_BLOCKS", most_blocks)
    for start_id in (0, 3000, 6000):
        store.append(
            "numbers", store.spark.range(start_id, start_id + 3000, numPartitions=1)
        )
    stored_df = store.scan("numbers")
    bitmaps_df = marks.build_block_bitmaps(
        marks.with_row_positions(stored_df).filter("id % 7 = 0"), BATCH
    )

    batch_groups = list(marks.group_marked_batches(bitmaps_df))
    assert (len(batch_groups), sum(map(len, batch_groups))) == (steps, 3)
    flagged_df = marks.with_marked_flag(stored_df, bitmaps_df, "is_marked").drop(BATCH)
    assert_same_rows(flagged_df, [(i, i % 7 == 0) for i in range(9000)])
