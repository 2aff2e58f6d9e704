"""Edge case tests for business rules, with manually calculated expected results."""

import json
import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from orderlake.catalog import QUERIES
from orderlake.functions.times import timestamp_literal
from orderlake.plans import bronze, gold
from orderlake.session import create_literal_df
from orderlake.sources.files import read_written_files, write_files
from orderlake.sources.json_files import JsonSource
from orderlake.sources.tables import InputTables
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import (
    FILES_SCHEMA,
    LOOKUP_ROWS,
    serialize_lookup,
    make_message,
    order,
    write_tables,
)

MONDAY = date(2025, 2, 3)


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a named query on the given tables and the sample lookups."""
    return lambda name, **tables: QUERIES[name](
        spark, write_tables(tmp_path, **LOOKUP_ROWS, **tables)
    )


def on(day: int, time_of_day: str = "12:00:00", **overrides) -> dict:
    return order(order_timestamp=f"2025-02-{day:02}T{time_of_day}", **overrides)


def test_peak_load_uses_half_open_intervals_across_midnight(answer):
    overnight = on(
        3, "23:50:00", order_id="a", delivery_timestamp="2025-02-04T00:20:00"
    )
    second = on(4, "00:10:00", order_id="b", delivery_timestamp="2025-02-04T00:30:00")
    third = on(4, "00:20:00", order_id="c", delivery_timestamp="2025-02-04T00:40:00")
    zero_duration = on(
        4, "00:25:00", order_id="d", delivery_timestamp="2025-02-04T00:25:00"
    )
    assert_same_rows(
        answer(
            "zone_peak_load",
            bulk_orders=[overnight, overnight, second, third, zero_duration],
        ),
        [
            (1, MONDAY, 1, 1, datetime(2025, 2, 3, 23, 50)),
            (1, date(2025, 2, 4), 2, 2, datetime(2025, 2, 4, 0, 10)),
        ],
    )


def test_as_of_join_is_start_inclusive_and_prefers_latest_overlapping_version(answer):
    valid_from = datetime(2025, 2, 3, 12)
    valid_to = datetime(2025, 2, 3, 22)
    versions = [
        (1, "Dock", "Arn", "AA", "West", datetime(2025, 2, 3), None, True),
        (1, "Dock", "Arn", "AA", "East", valid_from, valid_to, False),
    ]
    orders = [on(2), on(3, "11:59:59"), on(3), on(3, "22:00:00", total_amount=None)]
    assert_same_rows(
        answer("region_revenue_as_of", bulk_orders=orders, stored_locations=versions),
        [
            (date(2025, 1, 27), False, None, 1, 32.0),
            (MONDAY, True, "West", 2, 32.0),
            (MONDAY, True, "East", 1, 32.0),
        ],
    )


def test_rollup_counts_distinct_customers_and_distinguishes_nulls_from_subtotals(
    answer,
):
    orders = [order(), order(zone_id=77, total_amount=0.1), order(order_status_id=2)]
    assert_same_rows(
        answer("revenue_rollup", bulk_orders=orders),
        [
            ("zone", "North", "Arn", 1, 1, 1, 32.0),
            ("zone", None, None, 77, 1, 1, 0.1),
            ("city", "North", "Arn", None, 1, 1, 32.0),
            ("city", None, None, None, 1, 1, 0.1),
            ("region", "North", None, None, 1, 1, 32.0),
            ("region", None, None, None, 1, 1, 0.1),
            ("total", None, None, None, 2, 1, 32.1),
        ],
    )


def test_daily_trend_fills_missing_dates_and_uses_seven_day_lookback(answer):
    trend_df = answer(
        "restaurant_daily_trend", bulk_orders=[on(3), on(10, total_amount=0.1)]
    )
    filled_rows = [(1, date(2025, 2, day), 0, 0.0, 32.0, None) for day in range(4, 10)]
    boundary_rows = [
        (1, MONDAY, 1, 32.0, 32.0, None),
        (1, date(2025, 2, 10), 1, 0.1, 0.1, -31.9),
    ]
    assert_same_rows(trend_df, filled_rows + boundary_rows)


def test_rfm_scores_count_only_strictly_lower_ranked_customers(answer):
    orders = [
        on(3, customer_id="a"),
        on(3, customer_id="b"),
        *[on(5, customer_id="c")] * 2,
    ]
    orders.append(on(4, customer_id="d", total_amount=None))
    assert_same_rows(
        answer("customer_value_scores", bulk_orders=orders),
        [
            ("a", 2, 1, 32.0, 1, 1, 2),
            ("b", 2, 1, 32.0, 1, 1, 2),
            ("c", 0, 2, 64.0, 4, 4, 4),
            ("d", 1, 1, 0.0, 3, 1, 1),
        ],
    )


def test_offset_audit_counts_consecutive_missing_offsets_as_one_gap(answer):
    messages = [make_message(offset, None) for offset in (5, 6, 8, 12)] + [
        make_message(2**40, "", None, 1)
    ]
    assert_same_rows(
        answer("topic_offset_audit", order_messages=messages),
        [
            ("orders", 0, 4, 5, 12, 2, 4, 3, 7),
            ("orders", 1, 1, 2**40, 2**40, 0, 0, 0, None),
        ],
    )


def test_lookup_refresh_uses_last_entry_per_id_and_nulls_attributes_of_removed_ids(
    answer,
):
    entries = [(1, "Old", 1, 9), (1, "Brine", 7, 20), (2, "Brine", 1, 5)]
    snapshot_json = serialize_lookup("map_restaurants", entries)
    files = [("map_restaurants.json", snapshot_json), ("map_delivery_zones.json", "[{")]
    orders = [order(order_id=f"o{n}", restaurant_id=n) for n in (1, 2, 3, 77)]
    zone = ("Dock", "Arn", "AA", "North", True, False)
    assert_same_rows(
        answer("obt_lookup_refresh", bulk_orders=orders, lookup_files=files),
        [("o2", 2, 1, "Brine", 5, *zone), ("o3", 3, 1, None, None, *zone)],
    )


def test_lookup_validation_counts_violations_per_rule(answer):
    restaurants = [
        (1, "A", 1, 5),
        (1, "B", 9, 5),
        (None, "C", None, 5),
        (None, "D", 1, 5),
    ]
    files = [("map_restaurants.json", serialize_lookup("map_restaurants", restaurants))]
    files.append(
        (
            "map_cuisines.json",
            serialize_lookup("map_cuisines", [(n, "x") for n in range(7)]),
        )
    )
    assert dict(collect_rows(answer("validate_lookups", lookup_files=files))) == {
        "size_restaurants": 236,
        "size_cuisines": 1,
        "size_payment_methods": 4,
        "size_order_statuses": 3,
        "size_delivery_zones": 60,
        "size_cancellation_reasons": 4,
        "restaurant_fields": 2,
        "unique_restaurant_id": 1,
        "unique_zone_id": 0,
        "known_cuisine": 2,
    }


def test_arrival_lag_uses_discrete_percentiles(answer):
    delivered_at = datetime(2025, 2, 3, 12, 35)
    arrivals = [delivered_at + timedelta(seconds=lag) for lag in (-1, 2.5, 30, 400)]
    messages = [make_message(n, order(), ts) for n, ts in enumerate(arrivals)] + [
        make_message(9, "{", delivered_at)
    ]
    lags_df = answer("topic_arrival_lag", order_messages=messages)
    assert_same_rows(lags_df, [("orders", 0, MONDAY, 4, 2.5, 400.0, 400.0)])


def test_field_revisions_count_once_per_order_including_changes_to_null(answer):
    bulk_orders = [
        order(order_id="a"),
        order(order_id="a", rating=1.0),
        order(order_id="b"),
    ]
    stream_orders = [
        order(order_id="a", rating=2.0),
        order(order_id="b", rating=None, tip_amount=9.0),
    ]
    stream_orders += [order(order_id=None), order(order_id=None, discount=1.0)]
    messages = [
        make_message(offset, payload) for offset, payload in enumerate(stream_orders)
    ]
    fields_df = answer(
        "order_revision_fields", bulk_orders=bulk_orders, order_messages=messages
    )
    assert_same_rows(
        fields_df.filter("revised_orders > 0"), [("rating", 2), ("tip_amount", 1)]
    )


def test_duplicate_files_must_contain_orders_and_reference_earliest_copy(answer):
    early = datetime(2025, 3, 20)
    late = datetime(2025, 3, 21)
    files = [("z", early, "[{}]"), ("a", late, "[{}]"), ("b", late, "[ {}]")]
    files += [(f"{text}{n}", late, text) for text in ("[]", "[{") for n in range(2)]
    assert_same_rows(
        answer("bulk_file_repeats", order_files=files), [("a", late, "z", 1)]
    )


def test_double_order_audit_groups_orders_at_most_ten_minutes_apart(answer):
    order_times = {
        "a": (3, "23:55:00"),
        "b": (4, "00:05:00"),
        "c": (4, "00:15:00.000001"),
    }
    orders = [
        on(*order_time, order_id=order_id)
        for order_id, order_time in order_times.items()
    ]
    duplicates_df = answer(
        "double_order_audit", bulk_orders=[*orders, on(4, "00:10:00", order_id="a")]
    )
    assert_same_rows(duplicates_df.select("order_id", "first_order_id"), [("b", "a")])


def test_restatements_use_latest_message_per_daily_close_and_keep_zero_totals(answer):
    bulk_orders = [
        on(3, order_id="a", total_amount=10.0),
        on(3, order_id="b", total_amount=20.0),
    ]
    revisions = [
        (20, on(3, order_id="a", total_amount=99.0)),
        (20, on(3, order_id="a", total_amount=10.5)),
        (21, on(3, order_id="a", total_amount=10.5)),
        (22, on(4, order_id="a", total_amount=10.5)),
        (23, on(3, order_id="b", order_status_id=2)),
    ]
    messages = [
        make_message(n, payload, datetime(2025, 3, day))
        for n, (day, payload) in enumerate(revisions)
    ]
    assert_same_rows(
        answer(
            "revenue_restatements", bulk_orders=bulk_orders, order_messages=messages
        ),
        [
            (MONDAY, None, 2, 30.0, 2, 30.0),
            (MONDAY, date(2025, 3, 20), 2, 30.5, 0, 0.5),
            (MONDAY, date(2025, 3, 22), 1, 20.0, -1, -10.5),
            (MONDAY, date(2025, 3, 23), 0, 0.0, -1, -20.0),
            (date(2025, 2, 4), date(2025, 3, 22), 1, 10.5, 1, 10.5),
        ],
    )


def test_zone_recovery_uses_nearest_point_at_any_distance_and_lowest_zone_id_on_ties(
    answer,
):
    locations = [("k", 3, 40.0), ("l", 2, 40.0), ("m", 4, 41.0)]
    locations += [("tied", None, 40.0), ("far", 99, 48.0), ("outside", None, 48.1)]
    orders = [
        order(order_id=order_id, zone_id=zone, delivery_latitude=lat)
        for order_id, zone, lat in locations
    ]
    actual = {
        row[0]: row[4:]
        for row in collect_rows(answer("order_zone_recovery", bulk_orders=orders))
    }
    seven_degrees_km = pytest.approx(6371 * math.radians(7))
    assert actual == {
        "tied": (2, 0.0),
        "far": (4, seven_degrees_km),
        "outside": (None, None),
    }


def test_check_evidence_lists_each_violation_and_allows_boundary_values(answer):
    orders = [
        order(order_id="edge", total_amount=0.0, delivery_time_minutes=180, rating=1.0),
        order(order_id="twice", total_amount=-0.01, rating=None),
        order(order_id="twice", delivery_time_minutes=181, rating=5.1),
    ]
    assert_same_rows(
        answer(
            "star_check_evidence",
            bulk_orders=orders,
            order_messages=[make_message(0, "{")],
        ),
        [
            ("FAIL: null order_id in fact_orders", None, None, 1),
            ("FAIL: orphan restaurant_id", None, None, 1),
            ("FAIL: duplicate order_id", "twice", None, 2),
            ("FAIL: negative total_amount", "twice", None, 1),
            ("FAIL: unreasonable delivery_time", "twice", None, 1),
            ("FAIL: invalid rating", "twice", None, 1),
        ],
    )


def test_aggregation_and_pricing_handle_extreme_amounts(answer):
    orders = [order(total_amount=1e17), order(total_amount=10.0, food_cost=5e16)]
    assert_same_rows(
        answer("hourly_orders", bulk_orders=orders), [(12, 2, 5e16 + 5, 15.0)]
    )
    prices_df = answer("order_pricing", bulk_orders=orders).select(
        "tax_amount", "total_amount"
    )
    assert_same_rows(prices_df, [(2.0, 32.0), (4e15, 5.4e16 + 5)])


def test_observed_lift_is_not_clipped_for_top_spender(answer):
    orders = [
        order(customer_id=f"c{n % 99}", discount=n % 2, food_cost=20 + n % 7)
        for n in range(600)
    ]
    orders += [
        order(customer_id="big", food_cost=200 + 100 * n, discount=n) for n in (0, 1)
    ]
    uplift_df = answer("discount_uplift_model", bulk_orders=orders).filter(
        "customer_id = 'big'"
    )
    assert_same_rows(uplift_df.select("observed_lift"), [[100.0]])


def test_string_fields_preserve_numeric_literals_in_messages_and_files(answer):
    values = [
        "1.50",
        "1e3",
        "12345678901234567890.5",
        "-0",
        "1e999",
        '[1.50,{"a":"2.50"}]',
    ]
    json_suffix = json.dumps(
        {"delivery_address": 'a "7.0" \\', "rating": 4.5, "item_count": 2}
    )[1:]
    payloads = [
        f'{{"order_id": {value}, {json_suffix}' for value in [*values, '"2.50"']
    ]
    messages = [
        make_message(offset, payload) for offset, payload in enumerate(payloads)
    ]
    files = [("a.json", datetime(2025, 3, 20), f"[{', '.join(payloads)}]")]
    expected = [(value, 'a "7.0" \\', 4.5, 2) for value in [*values, "2.50"]]
    for name in ("order_parse", "bronze_bulk_load"):
        orders_df = answer(name, order_messages=messages, order_files=files)
        fields_df = orders_df.select(
            "order_id", "delivery_address", "rating", "item_count"
        )
        assert_same_rows(fields_df, expected)


def test_malformed_json_line_is_reported_and_yields_null_row(store, tmp_path):
    (tmp_path / "a.json").write_text('{"order_id": "a"}\n{\n{\n')
    orders_df = bronze.load_bulk_orders(
        store, JsonSource(f"{tmp_path}/a.json", "lines")
    )
    assert_same_rows(orders_df.select("order_id"), zip(["a", None, None]))
    assert_same_rows(store.read(bronze.REJECTED_FILES), [("a.json", "broken_line")])


def test_read_written_files_reads_only_selected_files(spark, tmp_path):
    files = [("map_cuisines.json", "[]"), ("bulk_orders/a.json", "[{}]")]
    written_df = write_files(
        create_literal_df(spark, files, FILES_SCHEMA), str(tmp_path)
    )
    (tmp_path / "bulk_orders" / "a.json").unlink()
    selected_df = written_df.filter("file_path = 'map_cuisines.json'")
    assert_same_rows(read_written_files(selected_df, str(tmp_path)), files[:1])


def test_raw_snapshot_merge_matches_full_rebuild_and_is_idempotent(
    spark, store, sample_tables
):
    snapshots_df = InputTables(spark, sample_tables).read("zone_snapshots")
    ((latest_snapshot_at,),) = collect_rows(snapshots_df.agg(F.max("snapshot_at")))
    is_latest = col("snapshot_at") == timestamp_literal(latest_snapshot_at)
    expected = collect_rows(gold.rebuild_location_history(snapshots_df, store))
    gold.rebuild_location_history(snapshots_df.filter(~is_latest), store)
    for _ in range(2):
        merged_df = gold.merge_zone_snapshot(
            snapshots_df.filter(is_latest), store, latest_snapshot_at
        )
        assert_same_rows(merged_df, expected)
