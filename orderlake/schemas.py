"""Schema definitions for orders, messages, lookups and the other input tables."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def only(schema: StructType, names: Iterable[str]) -> StructType:
    """Project ``schema`` to the named fields."""
    return StructType([schema[name] for name in names])


# Order fields, listed as producers write them. Timestamps are serialized as strings.
ORDER_SCHEMA = build_schema(
    order_id=STRING,
    customer_id=STRING,
    driver_id=STRING,
    restaurant_id=LONG,
    cuisine_id=LONG,
    zone_id=LONG,
    payment_method_id=LONG,
    order_status_id=LONG,
    cancellation_reason_id=LONG,
    customer_name=STRING,
    customer_email=STRING,
    customer_phone=STRING,
    delivery_address=STRING,
    driver_name=STRING,
    driver_rating=DOUBLE,
    driver_phone=STRING,
    delivery_latitude=DOUBLE,
    delivery_longitude=DOUBLE,
    order_timestamp=STRING,
    pickup_timestamp=STRING,
    delivery_timestamp=STRING,
    item_count=LONG,
    food_cost=DOUBLE,
    delivery_fee=DOUBLE,
    tax_amount=DOUBLE,
    discount=DOUBLE,
    tip_amount=DOUBLE,
    total_amount=DOUBLE,
    prep_time_minutes=LONG,
    delivery_time_minutes=LONG,
    rating=DOUBLE,
)
ORDER_COLUMNS = tuple(ORDER_SCHEMA.names)

# Fact table columns: the order id, six foreign keys, three timestamps and ten measures.
FACT_COLUMNS = (
    "order_id",
    "customer_id",
    "driver_id",
    "restaurant_id",
    "payment_method_id",
    "order_status_id",
    "zone_id",
    "order_timestamp",
    "pickup_timestamp",
    "delivery_timestamp",
    "item_count",
    "food_cost",
    "delivery_fee",
    "tax_amount",
    "discount",
    "tip_amount",
    "total_amount",
    "prep_time_minutes",
    "delivery_time_minutes",
    "rating",
)

MESSAGE_SCHEMA = build_schema(
    msg_offset=LONG,
    msg_partition=IntegerType(),
    topic=STRING,
    msg_key=BinaryType(),
    msg_value=BinaryType(),
    msg_timestamp=TIMESTAMP_NTZ,
    timestamp_type=IntegerType(),
)
MESSAGE_KEY = ("topic", "msg_partition", "msg_offset")
ARRIVAL_SORT_KEY = ("msg_timestamp", *MESSAGE_KEY)

# The six lookups. Each starts with its primary key; orders have a foreign key of the same name.
LOOKUP_SCHEMAS = {
    "map_restaurants": build_schema(
        restaurant_id=LONG,
        restaurant_name=STRING,
        cuisine_id=LONG,
        avg_prep_time_min=LONG,
    ),
    "map_cuisines": build_schema(cuisine_id=LONG, cuisine_type=STRING),
    "map_payment_methods": build_schema(
        payment_method_id=LONG, payment_method=STRING, is_digital=BOOLEAN
    ),
    "map_order_statuses": build_schema(
        order_status_id=LONG, order_status=STRING, is_completed=BOOLEAN
    ),
    "map_delivery_zones": build_schema(
        zone_id=LONG, zone_name=STRING, city=STRING, state=STRING, region=STRING
    ),
    "map_cancellation_reasons": build_schema(
        cancellation_reason_id=LONG, cancellation_reason=STRING
    ),
}

# JSON sources whose schemas are known in advance.
JSON_SOURCE_SCHEMAS = {**LOOKUP_SCHEMAS, "bulk_orders": ORDER_SCHEMA}

_ZONE_SCHEMA = LOOKUP_SCHEMAS["map_delivery_zones"]
_SCD2_SCHEMA = build_schema(
    effective_from=TIMESTAMP_NTZ, effective_to=TIMESTAMP_NTZ, is_current=BOOLEAN
)

INPUT_SCHEMAS = {
    **JSON_SOURCE_SCHEMAS,
    "order_messages": MESSAGE_SCHEMA,
    "order_files": build_schema(
        file_path=STRING, arrived_at=TIMESTAMP_NTZ, file_text=STRING
    ),
    "lookup_files": build_schema(file_name=STRING, file_text=STRING),
    "stored_locations": StructType([*_ZONE_SCHEMA, *_SCD2_SCHEMA]),
    "zone_snapshots": StructType(
        [*_ZONE_SCHEMA, StructField("snapshot_at", TIMESTAMP_NTZ)]
    ),
}


def lookup_key(name: str) -> str:
    """Return the name of a lookup table's primary key column."""
    return LOOKUP_SCHEMAS[name].names[0]
