"""Tests for RFM scoring when there are too many monetary values to sort in a single task."""

import pytest
from pyspark.sql.functions import col, lit

from orderlake.analytics.customers import rfm_scores
from tests.comparing import assert_same_rows, get_query_plan


@pytest.mark.parametrize(("customers", "is_sliced"), [(30_000, False), (70_000, True)])
def test_amount_bucketing_depends_on_cardinality_not_shuffle_partitions(
    spark, monkeypatch, customers, is_sliced
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "200")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    orders_df = session.range(customers).select(
        col("id").cast("string").alias("customer_id"),
        lit(1).alias("order_status_id"),
        lit("2025-02-03T12:00:00").alias("order_timestamp"),
        (col("id") / 4).alias("total_amount"),
    )
    plans = []
    original_collect = type(orders_df).collect

    def record_plan_and_collect(df):
        plans.append(get_query_plan(df))
        return original_collect(df)

    monkeypatch.setattr(type(orders_df), "collect", record_plan_and_collect)
    expected = [
        (str(i), 0, 1, i / 4, 1, 1, 1 + 5 * i // customers) for i in range(customers)
    ]
    assert_same_rows(rfm_scores(orders_df), expected)
    assert max(map(len, plans)) < 20_000
    assert any("_cuts" in plan for plan in plans) == is_sliced
