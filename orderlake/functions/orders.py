"""Business rules for order codes and amounts."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from orderlake.functions.exact import UNITS_TYPE, to_cents
from orderlake.functions.times import with_parsed_timestamps

# Values of order_status_id.
DELIVERED = 1
CANCELLED = 2

# Values of cancellation_reason_id.
CANCELLATION_REASONS = (1, 2, 3)
NOT_CANCELLED = 4

# Sales tax rate, applied to the food cost only.
TAX_RATE = Decimal("0.08")

# Valid value ranges, with inclusive bounds.
DELIVERY_MINUTES_RANGE = (1, 180)
RATING_RANGE = (1, 5)
LATITUDE_RANGE = (25, 48)
LONGITUDE_RANGE = (-122, -73)

# Discount category labels used in reports, in ascending order.
DISCOUNT_CATEGORIES = (
    "No discount",
    "Small (under $5)",
    "Medium ($5-$10)",
    "Large ($10+)",
)


def is_delivered() -> Column:
    """Return whether the order was delivered."""
    return col("order_status_id") == DELIVERED


def is_cancelled() -> Column:
    """Return whether the order was cancelled."""
    return col("order_status_id") == CANCELLED


def discount_category() -> Column:
    """Return the order's discount category. Negative discounts map to small and nulls to large."""
    no_discount, small, medium, large = DISCOUNT_CATEGORIES
    discount = col("discount")
    return (
        when(discount == 0, no_discount)
        .when(discount < 5, small)
        .when(discount < 10, medium)
        .otherwise(large)
    )


def tax_cents(tax_rate: Decimal = TAX_RATE) -> Column:
    """Compute the tax on ``food_cost`` in cents, rounding half away from zero."""
    return F.round(to_cents("food_cost") * lit(tax_rate)).cast(UNITS_TYPE)


def total_cents(tax_rate: Decimal = TAX_RATE) -> Column:
    """Compute the expected order total in cents from its charges, discount and tip."""
    charges = to_cents("food_cost") + to_cents("delivery_fee") + tax_cents(tax_rate)
    return charges - to_cents("discount") + to_cents("tip_amount")


def placed_orders(orders: DataFrame) -> DataFrame:
    """Parse ``order_timestamp`` into ``placed_at`` and drop orders without a valid timestamp."""
    return with_parsed_timestamps(orders, placed_at="order_timestamp").filter(
        col("placed_at").isNotNull()
    )
