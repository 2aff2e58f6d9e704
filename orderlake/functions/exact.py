"""Exact sums, means and percentages.

Floating-point sums depend on row order, so report results would vary with partitioning. These
helpers sum values as fixed-point integers and convert to double only in the last step.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    rint,
    try_divide,
    try_mod,
    when,
)

from orderlake.functions.columns import as_column

WIDE_INTEGER_TYPE = "decimal(38,0)"
UNITS_TYPE = "decimal(28,0)"

# Below this threshold, multiplying a double by 100 is accurate to within 0.01 cents.
_FAST_PATH_MAX_DOLLARS = 1e11


def to_cents(amount: Column | str) -> Column:
    """Convert dollars to whole cents as a decimal. Overflowing 28 digits fails the job.

    Casting a double to a decimal goes through a string, so only large amounts take that slow path.
    """
    amount = as_column(amount)
    fast_path = rint(amount * 100).cast("long").cast(UNITS_TYPE)
    return when(F.abs(amount) < _FAST_PATH_MAX_DOLLARS, fast_path).otherwise(
        _to_fixed_point(amount, 2)
    )


def _to_fixed_point(value: Column, scale: int) -> Column:
    units = (value.try_cast(f"decimal(28,{scale})") * 10**scale).cast(UNITS_TYPE)
    error_message = concat(
        value.cast("string"), lit(" is too large to be summed exactly")
    )
    return when(value.isNotNull(), coalesce(units, raise_error(error_message)))


def to_dollars(amount_cents: Column | str) -> Column:
    """Convert whole cents to dollars."""
    return as_column(amount_cents).cast("double") / 100


def quotient(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, truncating toward zero, without converting to double."""
    return call_function("div", dividend, lit(divisor))


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Divide two integers, rounding half away from zero to ``places`` decimals.

    ``denominator`` must not be negative. Returns null if it is zero.
    """
    scaled = numerator.cast(WIDE_INTEGER_TYPE) * 10**places
    divisor = denominator.cast(WIDE_INTEGER_TYPE)
    shifted = 2 * scaled + when(scaled < 0, -divisor).otherwise(divisor)
    units = try_divide(shifted - try_mod(shifted, 2 * divisor), 2 * divisor)
    return units.cast("double") / 10**places


@dataclass(frozen=True)
class Measure:
    """A numeric column with a fixed scale of ``decimals``, aggregated exactly in two stages.

    Use ``parts`` to pre-aggregate the fact table, then ``total`` and ``mean`` in the final
    aggregation, typically after a join with a dimension table.
    """

    column: str
    decimals: int = 0

    def units(self) -> Column:
        """Return the value as a fixed-point integer in its smallest unit."""
        value = col(self.column)
        return (
            _to_fixed_point(value, self.decimals)
            if self.decimals
            else value.cast(UNITS_TYPE)
        )

    def parts(self) -> list[Column]:
        """Return the partial aggregates: the sum and count of the non-null values."""
        units = self.units()
        return [
            F.sum(units).alias(f"{self.column}_sum"),
            F.count(units).alias(f"{self.column}_n"),
        ]

    def total(self) -> Column:
        """Aggregate ``parts`` into the total, or null if there are no values."""
        return F.sum(f"{self.column}_sum").cast("double") / 10**self.decimals

    def mean(self, places: int) -> Column:
        """Aggregate ``parts`` into the rounded mean, or null if there are no values."""
        count = F.sum(f"{self.column}_n").cast(WIDE_INTEGER_TYPE)
        return rounded_ratio(
            F.sum(f"{self.column}_sum"), count * 10**self.decimals, places
        )


@dataclass(frozen=True)
class Money(Measure):
    """A measure in dollars."""

    decimals: int = 2

    def units(self) -> Column:
        return to_cents(self.column)
