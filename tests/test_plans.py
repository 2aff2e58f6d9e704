"""Test the physical plan properties that jobs rely on to scale to large tables."""

import re

import pytest

from orderlake.analytics import reports
from orderlake.catalog import QUERIES
from orderlake.plans import maintenance, silver
from orderlake.plans.archive import build_scratch_store
from orderlake.sources.store import Store
from orderlake.sources.tables import InputTables
from tests.comparing import assert_same_rows, get_query_plan


def test_enrichment_broadcasts_six_lookups_and_never_shuffles_orders(
    spark, sample_tables
):
    plan = get_query_plan(QUERIES["order_enrich"](spark, sample_tables))
    assert plan.count(") BroadcastHashJoin") == 6
    assert ") Exchange" not in plan


def test_lookups_above_size_threshold_are_not_broadcast(strained_spark, sample_tables):
    assert "Broadcast" not in get_query_plan(
        QUERIES["order_enrich"](strained_spark, sample_tables)
    )


def test_report_uses_column_pruning_and_predicate_pushdown(spark, sample_tables):
    plan = get_query_plan(QUERIES["restaurant_daily_trend"](spark, sample_tables))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    expected_columns = [
        "restaurant_id",
        "order_status_id",
        "order_timestamp",
        "total_amount",
    ]
    assert re.findall(r"(\w+):", read_schema) == expected_columns
    assert "EqualTo(order_status_id,1)" in plan
    assert plan.count("RLIKE") == 1


def test_filters_do_not_reparse_payloads(spark, sample_tables):
    orders_df = silver.parse_orders(InputTables(spark, sample_tables).messages())
    filtered_df = orders_df.filter("zone_id = 1 AND rating > 3 AND NOT is_malformed")
    # The initial parse, plus one reparse each for corrupt payloads and numbers in strings.
    assert (
        get_query_plan(filtered_df).count("from_json")
        == get_query_plan(orders_df).count("from_json")
        == 3
    )


@pytest.mark.parametrize(
    "name", ["validate_orders", "check_orphan_key", "revenue_rollup"]
)
def test_validation_and_rollup_queries_scan_orders_once(spark, sample_tables, name):
    assert (
        get_query_plan(QUERIES[name](spark, sample_tables)).count("bulk_orders.parquet")
        == 1
    )


@pytest.mark.parametrize("name", ["top_drivers", "check_duplicate_key"])
def test_top_n_queries_avoid_global_sort(spark, sample_tables, name):
    assert "TakeOrderedAndProject" in get_query_plan(
        QUERIES[name](spark, sample_tables)
    )


def test_date_filter_prunes_partitions(spark, sample_tables, store):
    facts_df = maintenance.write_facts_by_date(
        InputTables(spark, sample_tables).orders(), store
    )
    plan = get_query_plan(facts_df.filter("order_date = DATE '2025-02-03'"))
    assert re.search(r"PartitionFilters: .*order_date#\d+ = 2025-02-03", plan)


def test_report_suite_scans_archived_orders_twice(spark, sample_tables, monkeypatch):
    scan_counts, original_replace = [], Store.replace

    def replace_and_count_scans(store, name, df, *partition_by):
        scan_counts.append(get_query_plan(df).count("bulk_orders.parquet"))
        return original_replace(store, name, df, *partition_by)

    monkeypatch.setattr(Store, "replace", replace_and_count_scans)
    assert "bulk_orders" not in get_query_plan(
        QUERIES["gold_report_suite"](spark, sample_tables)
    )
    assert sum(scan_counts) == 2


@pytest.mark.parametrize("folder", ["sample_tables", "awkward_tables"])
def test_reports_from_single_pass_summary_match_reports_from_fact_table(
    spark, request, folder
):
    star_tables = build_scratch_store(
        InputTables(spark, request.getfixturevalue(folder))
    ).read_all(reports.INPUTS)
    summary_tables = {
        **star_tables,
        "fact_orders": reports.Summary.of(star_tables["fact_orders"]),
    }
    for name in reports.REPORTS.keys() - {"top_drivers", "cancellation_mix"}:
        report_df = reports.REPORTS[name].answer(summary_tables)
        assert not any("fact_orders" in path for path in report_df.inputFiles())
        assert_same_rows(report_df, reports.REPORTS[name].answer(star_tables))
