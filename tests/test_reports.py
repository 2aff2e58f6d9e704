"""Tests for reports and data quality checks, with manually calculated expected results."""

import json

import pytest

from orderlake.analytics import reports
from orderlake.catalog import QUERIES
from orderlake.plans import gold, silver
from orderlake.quality import audits, checks, quarantine, validation
from orderlake.schemas import LOOKUP_SCHEMAS
from orderlake.session import create_literal_df
from orderlake.sources.tables import InputTables
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import FILES_SCHEMA, order, make_orders_df, make_table_df


@pytest.fixture
def lookups(spark):
    return {name: make_table_df(spark, name) for name in LOOKUP_SCHEMAS}


def test_cancellation_mix_counts_each_order_once_by_reason(spark, lookups):
    cancelled = [
        order(order_status_id=2, cancellation_reason_id=reason) for reason in (1, 2, 3)
    ]
    enriched_df = silver.enrich_orders(
        make_orders_df(spark, [order()] * 27 + cancelled), lookups
    )
    fact_df = gold.fact_orders(enriched_df, with_reason=True)
    assert collect_rows(
        reports.cancellation_mix(fact_df, gold.STATUS_DIM.build(enriched_df))
    ) == [
        ("Done", None, 27, 90.0),
        ("Off", "Closed", 2, 6.7),
        ("Off", "Regret", 1, 3.3),
    ]


def test_discount_category_boundaries(spark):
    orders = [
        order(discount=amount)
        for amount in (-1.0, 0.0, 4.99, 5.0, 9.99, 10.0, None, None)
    ]
    report_df = reports.discount_impact(make_orders_df(spark, orders))
    assert dict(collect_rows(report_df.select("discount_category", "order_count"))) == {
        "No discount": 1,
        "Small (under $5)": 2,
        "Medium ($5-$10)": 2,
        "Large ($10+)": 3,
    }


def test_averages_are_exact_and_do_not_overflow(spark):
    orders = [
        order(total_amount=total, delivery_time_minutes=2**62)
        for total in (1.0, 1.01, None)
    ]
    assert collect_rows(reports.hourly_orders(make_orders_df(spark, orders))) == [
        (12, 3, 1.01, 2.0**62)
    ]


def test_top_drivers_groups_by_name_and_requires_three_deliveries(spark):
    delivery_counts = {
        ("1", "Bo"): 2,
        ("2", "Bo"): 1,
        ("3", "Al"): 3,
        ("4", "Cy"): 2,
        ("5", None): 4,
    }
    orders_df = make_orders_df(
        spark,
        [
            order(driver_id=driver_id, driver_name=name)
            for (driver_id, name), n in delivery_counts.items()
            for _ in range(n)
        ],
    )
    top_drivers_df = reports.top_drivers(
        orders_df, gold.DRIVER_DIM.build(orders_df), top=2
    )
    assert collect_rows(top_drivers_df.select("driver_name", "deliveries")) == [
        ("Al", 3),
        ("Bo", 3),
    ]


def test_dimension_takes_all_attributes_from_latest_order(spark):
    orders = [
        order(
            order_id="z",
            order_timestamp="9999-99-99T00:00:00",
            customer_name="unreadable",
        ),
        order(
            order_id="z", order_timestamp="2025-02-03T12:00:00", customer_name="earlier"
        ),
        order(
            order_id="a",
            order_timestamp="2025-02-03T12:00:00.50",
            customer_name="smaller id",
        ),
        order(
            order_id="b", order_timestamp="2025-02-03T12:00:00.5", customer_email=None
        ),
        order(customer_id=None),
    ]
    customer_dim_df = gold.CUSTOMER_DIM.build(make_orders_df(spark, orders))
    assert collect_rows(customer_dim_df) == [("c1", "Ona Vell", None, "+999 100")]


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("restaurant_revenue", "total_revenue"),
        ("zone_delivery", "avg_delivery_min"),
        ("payment_mix", "total_revenue"),
        ("cancellation_mix", "order_count"),
        ("discount_impact", "avg_total"),
    ],
)
def test_reports_are_sorted_descending(spark, sample_tables, name, column):
    values = [row[column] for row in QUERIES[name](spark, sample_tables).collect()]
    assert values == sorted(values, reverse=True)


def test_valid_orders_pass_all_checks_and_validation_rules(spark, lookups):
    orders_df = make_orders_df(spark, [order()])
    locations_df = create_literal_df(
        spark, [(1, True), (1, False)], "zone_id bigint, is_current boolean"
    )
    assert checks.failed_checks(
        orders_df, lookups["map_restaurants"], locations_df
    ).isEmpty()
    assert checks.find_current_version_violations(locations_df, ["zone_id"]).isEmpty()
    assert checks.duplicate_order_examples(orders_df).isEmpty()
    assert [
        violations
        for _, violations in collect_rows(
            validation.validate_orders(orders_df, lookups)
        )
    ] == [0] * 15


def test_repaired_history_passes_audit_and_preserves_valid_zones(spark, sample_tables):
    corrupt_df = InputTables(spark, sample_tables).read("stored_locations")
    repaired_df = QUERIES["dim_location_repair"](spark, sample_tables)
    has_defects = "gaps + overlaps + empty_spans + wrong_flags > 0"
    before_df, after_df = (
        audits.audit_history(df, ["zone_id"]) for df in (corrupt_df, repaired_df)
    )
    assert not before_df.filter(has_defects).isEmpty()
    assert after_df.filter(has_defects).isEmpty()
    valid_zones_df = before_df.filter("is_sound").select("zone_id")
    assert_same_rows(
        repaired_df.join(valid_zones_df, "zone_id"),
        corrupt_df.join(valid_zones_df, "zone_id"),
    )


def test_batch_cancellation_rate_bounds_are_exclusive(spark):
    def make_batch_json(num_cancelled: int) -> str:
        statuses = [2] * num_cancelled + [1] * (100 - num_cancelled)
        return json.dumps(
            [
                order(order_id=str(i), order_status_id=status)
                for i, status in enumerate(statuses)
            ]
        )

    files_df = create_literal_df(
        spark,
        [(str(percent), make_batch_json(percent)) for percent in (5, 6, 17, 18)],
        FILES_SCHEMA,
    )
    results_df = validation.validate_batches(files_df).select("file_path", "passed")
    assert dict(collect_rows(results_df)) == {
        "5": False,
        "6": True,
        "17": True,
        "18": False,
    }


def test_quarantine_lists_all_violations_and_allows_null_measures(
    spark, lookups, store
):
    orders = [
        order(
            order_id="edge", total_amount=0.0, delivery_time_minutes=180, rating=None
        ),
        order(
            order_id=None,
            restaurant_id=99,
            total_amount=-1.0,
            delivery_time_minutes=0,
            rating=6.0,
        ),
    ]
    quarantined_df = quarantine.quarantine_orders(
        make_orders_df(spark, orders), lookups["map_restaurants"], store
    )
    all_violations = (
        "null_order_id,orphan_restaurant,negative_total,delivery_range,rating_range"
    )
    assert_same_rows(quarantined_df.select("faults"), [[all_violations]])
    assert_same_rows(
        store.read(quarantine.ACCEPTED_ORDERS).select("order_id"), [["edge"]]
    )
