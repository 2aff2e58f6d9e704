"""Small test tables. All names, contact details and malformed payloads are synthetic."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from orderlake.schemas import INPUT_SCHEMAS, MESSAGE_SCHEMA, ORDER_SCHEMA, ORDER_COLUMNS
from orderlake.session import create_literal_df

VALID_ORDER = {
    "order_id": "00000000-0000-0000-0000-000000000001",
    "customer_id": "c1",
    "driver_id": "d1",
    "restaurant_id": 1,
    "cuisine_id": 1,
    "zone_id": 1,
    "payment_method_id": 1,
    "order_status_id": 1,
    "cancellation_reason_id": 4,
    "customer_name": "Ona Vell",
    "customer_email": "ona@mail.example",
    "customer_phone": "+999 100",
    "delivery_address": "1 Quay Row",
    "driver_name": "Pim Tarr",
    "driver_rating": 4.5,
    "driver_phone": "+999 200",
    "delivery_latitude": 40.0,
    "delivery_longitude": -90.0,
    "order_timestamp": "2025-02-03T12:00:00",
    "pickup_timestamp": "2025-02-03T12:20:00",
    "delivery_timestamp": "2025-02-03T12:35:00",
    "item_count": 2,
    "food_cost": 25.0,
    "delivery_fee": 3.0,
    "tax_amount": 2.0,
    "discount": 0.0,
    "tip_amount": 2.0,
    "total_amount": 32.0,
    "prep_time_minutes": 20,
    "delivery_time_minutes": 15,
    "rating": 4.0,
}

LOOKUP_ROWS = {
    "map_restaurants": [
        (1, "Brine", 1, 20),
        (2, "Brine", 1, None),
        (3, "brine ", 2, 5),
        (4, None, None, 30),
        (5, "Émber", 9, 25),
        (6, "Idle", 2, 10),
    ],
    "map_cuisines": [(1, "Soups"), (2, "Grill"), (3, None)],
    "map_payment_methods": [
        (1, "Card", True),
        (2, "Card", True),
        (3, None, None),
        (4, "Cash", False),
    ],
    "map_order_statuses": [(1, "Done", True), (2, "Off", False), (3, None, False)],
    "map_delivery_zones": [
        (1, "Dock", "Arn", "AA", "North"),
        (2, "Dock", "Arn", "BB", None),
        (3, "Hill", None, None, "North"),
        (4, None, "Arn", "AA", "South"),
        (5, "Idle", "Bel", "BB", "South"),
    ],
    "map_cancellation_reasons": [
        (1, "Regret"),
        (2, "Closed"),
        (3, "Closed"),
        (4, None),
    ],
}

FILES_SCHEMA = "file_path string, file_text string"


def order(**overrides) -> dict:
    """Return a copy of VALID_ORDER with the given field overrides."""
    return {**VALID_ORDER, **overrides}


def make_orders_df(spark: SparkSession, orders) -> DataFrame:
    return create_literal_df(
        spark,
        ([record[name] for name in ORDER_COLUMNS] for record in orders),
        ORDER_SCHEMA,
    )


def make_table_df(spark: SparkSession, name: str, rows=None) -> DataFrame:
    return create_literal_df(
        spark, LOOKUP_ROWS[name] if rows is None else rows, INPUT_SCHEMAS[name]
    )


def serialize_lookup(name: str, rows=None) -> str:
    """Serialize a lookup table to the JSON format used in delivery files."""
    columns = INPUT_SCHEMAS[name].names
    return json.dumps(
        [dict(zip(columns, row)) for row in rows or LOOKUP_ROWS[name]], indent=2
    )


def make_message(
    offset: int, payload, timestamp=None, partition=0, topic="orders"
) -> tuple:
    """Build a message row from a dict, string or None payload."""
    text = json.dumps(payload) if isinstance(payload, dict) else payload
    timestamp = timestamp or datetime(2025, 3, 20) + timedelta(seconds=offset % 100_000)
    return (
        offset,
        partition,
        topic,
        None,
        None if text is None else text.encode(),
        timestamp,
        1,
    )


def make_messages_df(spark: SparkSession, payloads, first_offset: int = 0) -> DataFrame:
    rows = (
        make_message(offset, payload)
        for offset, payload in enumerate(payloads, first_offset)
    )
    return create_literal_df(spark, rows, MESSAGE_SCHEMA)


def write_tables(folder: Path, **tables) -> str:
    """Write every input table as Parquet. Tables that are not provided are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        rows = [
            row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
            for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


_TEXTS = [
    "Ada",
    "ada",
    " Ada ",
    "",
    "  ",
    "Zoë",
    "～",
    "\U0001f35c",
    'a"b\\',
    "two\nlines",
]
_AMOUNTS = [0.0, -0.0, -1.0, 0.01, 1.01, 4.99, 5.0, 9.99, 10.0, 18.75, 1234567.89]
_INVALID_TIMESTAMPS = [
    "",
    "2025-02-30T10:00:00",
    "2025-02-03 10:00:00",
    "2025-02-03T24:00:00",
    "2025-02-03T10:00:60",
    "2025-02-03T10:00:00Z",
    "2025-02-03T10:00:00\n",
    "2025-02-03T10:00:00.1234567",
    "0000-01-01T00:00:00",
]
# The last value is the start of the daylight saving time (DST) gap in North America.
_START_TIMES = [datetime(2025, 2, day, 23, 30) for day in (2, 9, 16, 17)] + [
    datetime(2025, 3, 9, 2)
]


def _make_edge_case_order(rng: random.Random) -> dict:
    choice = rng.choice
    order_time = choice(_START_TIMES) + timedelta(
        minutes=15 * rng.randrange(8), microseconds=choice([0, 0, 50])
    )
    prep_minutes = choice([-5, 0, 15, 30, 90])
    delivery_minutes = choice([0, 1, 15, 40, 180, 181, 30_000])
    timestamps = [
        order_time,
        order_time + timedelta(minutes=prep_minutes),
        order_time + timedelta(minutes=prep_minutes + delivery_minutes),
    ]
    timestamp_strings = [
        choice(_INVALID_TIMESTAMPS) if rng.random() < 0.08 else ts.isoformat()
        for ts in timestamps
    ]
    fields = {
        **{
            field.name: choice(_TEXTS)
            for field in ORDER_SCHEMA
            if field.dataType.typeName() == "string"
        },
        **{
            field.name: choice(_AMOUNTS)
            for field in ORDER_SCHEMA
            if field.dataType.typeName() == "double"
        },
        **dict(
            zip(
                ["order_timestamp", "pickup_timestamp", "delivery_timestamp"],
                timestamp_strings,
            )
        ),
        "order_id": choice(
            [f"{rng.randrange(300):08}-0000-0000-0000-000000000000"] * 60 + _TEXTS
        ),
        "customer_id": choice(["guest"] * 12 + _TEXTS + [f"c{rng.randrange(40)}"] * 12),
        "driver_id": choice(["fleet"] * 5 + _TEXTS + [f"d{rng.randrange(12)}"] * 8),
        "restaurant_id": choice([1, 1, 1, 2, 3, 4, 5, 0, 77, 5_000_000_000]),
        "cuisine_id": choice([1, 2, 3, 77]),
        "zone_id": choice([1, 1, 1, 2, 3, 4, -1]),
        "payment_method_id": choice([1, 2, 3, 4, 9]),
        "order_status_id": choice([1, 1, 1, 1, 1, 2, 2, 3, 7]),
        "cancellation_reason_id": choice([1, 2, 3, 4, 4, 8]),
        "driver_rating": choice([3.5, 5.0, 5.01]),
        "delivery_latitude": choice([25.0, 40.0, 40.1, 48.0, 0.0]),
        "delivery_longitude": choice([-122.0, -90.0, -73.0, 40.0]),
        "item_count": choice([0, 1, 6, 7]),
        "prep_time_minutes": choice([prep_minutes] * 30 + [10**10, -(10**10)]),
        "delivery_time_minutes": delivery_minutes,
        "rating": choice([0.0, 1.0, 4.125, 4.5, 5.0, 6.0]),
    }
    return {
        name: None if rng.random() < 0.06 else fields[name] for name in ORDER_COLUMNS
    }


def _make_edge_case_payload(
    rng: random.Random, existing_orders: list[dict]
) -> str | None:
    fields = dict(
        rng.choice(existing_orders)
        if rng.random() < 0.4
        else _make_edge_case_order(rng)
    )
    if rng.random() < 0.25:
        name = rng.choice([*ORDER_COLUMNS, "Order_ID", "extra", 'odd "name" '])
        fields[name] = rng.choice(
            ["7", "NaN", "", 2.5, 3.0, 7, True, [1], {"order_id": "inner"}]
        )
    entries = rng.sample(list(fields.items()), len(fields) - rng.choice([0, 0, 0, 2]))
    text = json.dumps(
        dict(entries), indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    malformed_payloads = [
        None,
        "",
        " ",
        "{}",
        "null",
        "12",
        text[:-1],
        text[:40],
        f"[{text}]",
        text * 2,
        text + "}",
    ]
    return rng.choice(malformed_payloads) if rng.random() < 0.15 else text


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    """Write input tables with ties, nulls, duplicates, hot keys, boundary values and malformed JSON."""
    rng = random.Random(seed)
    choice = rng.choice
    bulk_orders = [_make_edge_case_order(rng) for _ in range(500)]
    bulk_orders += bulk_orders[:30] + [dict.fromkeys(ORDER_COLUMNS)] * 2

    message_positions = {
        (
            choice(["orders", "Orders"]),
            choice([0, 0, 1]),
            base_offset + rng.randrange(140),
        )
        for base_offset in (0, 2**24 - 70, 2**40)
        for _ in range(200)
    }
    arrival_times = [
        datetime(2025, 3, 24),
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 3, 9, 5, 15),
    ]
    messages = [
        make_message(
            offset,
            _make_edge_case_payload(rng, bulk_orders[:60]),
            choice(arrival_times),
            partition,
            topic,
        )
        for topic, partition, offset in sorted(message_positions)
    ]

    def make_batch(size: int) -> list[dict]:
        overrides = [
            {"order_id": f"late-{rng.randrange(30)}"},
            {},
            {"rating": "good", "till": 1},
        ]
        return [
            {**_make_edge_case_order(rng), **choice(overrides)} for _ in range(size)
        ]

    valid_orders = [
        order(order_id=f"ok-{i}", order_status_id=2 if i < 2 else 1) for i in range(40)
    ]
    extra_fields = {
        "Till": 1.5,
        "till": 2**63,
        "tags": [],
        "box": {},
        "flag": True,
        "void": None,
    }
    order_texts = {
        "a/plain.json": json.dumps(make_batch(30), indent=2),
        "a/compact.json": json.dumps(make_batch(20)),
        "a/healthy.json": json.dumps(valid_orders[:20]),
        "b/healthy-again.json": json.dumps(valid_orders[:20]),
        "a/five-percent.json": json.dumps(valid_orders),
        "_hidden name.json.gz": json.dumps(make_batch(5)),
        "../outside%20+.json": json.dumps(
            [*make_batch(2), None, 7, [order()], '{"order_id":"x"}', extra_fields]
        ),
        "a": "[]",
        "b/cut.json": json.dumps(make_batch(3))[:-1],
        "b/twice.json": json.dumps(make_batch(1)) * 2,
        "b/object.json": json.dumps(order()),
        "b/empty.json": "",
        "b/null.json": None,
    }
    manifest_sources = [
        *LOOKUP_ROWS,
        "bulk_orders",
        "map_cuisines",
        "odd source",
        "blanks",
        "absent",
        None,
    ]
    restaurant_rows = [
        (1, "Old", 1, 1),
        (1, "Brine", 1, 20),
        (2, "Brine", 8, "7"),
        (77, "New"),
        (None, "X"),
    ]
    lookup_texts = {
        "manifest.json": json.dumps(
            [{"file": name} for name in manifest_sources] + [3, {}]
        ),
        "map_restaurants.json": serialize_lookup("map_restaurants", restaurant_rows),
        "map_cuisines.json": serialize_lookup("map_cuisines"),
        "map_payment_methods.json": serialize_lookup(
            "map_payment_methods", [(1.0, 5, "true")]
        ),
        "map_order_statuses.json": "[]",
        "map_delivery_zones.json": serialize_lookup("map_delivery_zones")[:-3],
        "odd source.json": '[{"a.b": 1, "A.b": "x", "file_path": 2, "commit": {"c": 1}}, 4]',
        "blanks.json": "[{}, null]",
        "unlisted.json": None,
    }

    def make_zone() -> tuple:
        ids = [1, 1, 2, 3, 4, 9, None]
        names = ["Dock", "dock", None]
        regions = ["North", "South", None]
        return (
            choice(ids),
            choice(names),
            choice(["Arn", "Bel", None]),
            "AA",
            choice(regions),
        )

    return write_tables(
        folder,
        **LOOKUP_ROWS,
        bulk_orders=bulk_orders,
        order_messages=messages,
        order_files=[
            (path, choice(arrival_times), text) for path, text in order_texts.items()
        ],
        lookup_files=list(lookup_texts.items()),
        stored_locations=[
            (
                *make_zone(),
                choice(_START_TIMES),
                choice([*_START_TIMES, None, None]),
                choice([True, False]),
            )
            for _ in range(24)
        ],
        zone_snapshots=[(*make_zone(), choice(_START_TIMES)) for _ in range(60)],
    )


def write_delivery(folder: Path, orders: list[dict]) -> Path:
    """Write a delivery folder with a manifest, the six lookup tables and one bulk order file."""
    (folder / "bulk_orders").mkdir(parents=True)
    (folder / "bulk_orders" / "first.json").write_text(json.dumps(orders, indent=2))
    for name in LOOKUP_ROWS:
        (folder / f"{name}.json").write_text(serialize_lookup(name))
    manifest_entries = [{"file": name} for name in (*LOOKUP_ROWS, "bulk_orders")]
    (folder / "manifest.json").write_text(json.dumps(manifest_entries))
    return folder
