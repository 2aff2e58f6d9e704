"""Helpers for timezone-naive timestamps, independent of the session time zone and DST."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    date_sub,
    expr,
    inline,
    lit,
    pmod,
    replace,
    rpad,
    struct,
    try_add,
    try_multiply,
    weekday,
    when,
)

from orderlake.functions.columns import as_column
from orderlake.functions.exact import quotient

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?\z"
_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def parse_timestamp(text: Column | str) -> Column:
    """Parse a ``YYYY-MM-DDTHH:MM:SS[.ffffff]`` timestamp, or return null for any other text."""
    text = as_column(text)
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def with_parsed_timestamps(df: DataFrame, **source_cols: str) -> DataFrame:
    """Add parsed timestamps, e.g. ``with_parsed_timestamps(orders, placed_at="order_timestamp")``.

    The columns are produced by a single-row generator. Otherwise Catalyst would inline the parse
    expression into every downstream filter on them, parsing each string several times.
    """
    parsed = struct(
        *(parse_timestamp(col).alias(name) for name, col in source_cols.items())
    )
    return df.select("*", inline(array(parsed)))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return quotient(as_column(end) - as_column(start), expr(_MICROSECOND))


def to_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(timestamp_literal(_EPOCH), timestamp)


def from_micros(micros: Column | str) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return timestamp_literal(_EPOCH) + expr(_MICROSECOND) * as_column(micros)


def period_number(micros: Column | str, period_micros: Column | int) -> Column:
    """Return the index, counted from the Unix epoch, of the period containing ``micros``."""
    micros = as_column(micros)
    return quotient(micros - pmod(micros, lit(period_micros)), period_micros)


def period_start(timestamp: Column | str, period_micros: int) -> Column:
    """Floor ``timestamp`` to a multiple of ``period_micros`` since the Unix epoch."""
    return from_micros(
        period_number(to_micros(timestamp), period_micros) * period_micros
    )


def add_minutes(timestamp: Column | str, minutes: Column | str) -> Column:
    """Add ``minutes`` to ``timestamp``, returning null if the result is outside years 1 to 9999."""
    micros = try_add(to_micros(timestamp), try_multiply(minutes, lit(MINUTE)))
    min_micros, max_micros = (
        to_micros(timestamp_literal(bound)) for bound in (datetime.min, datetime.max)
    )
    return from_micros(when(micros.between(min_micros, max_micros), micros))


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before a date or timestamp."""
    day = as_column(timestamp).cast("date")
    return date_sub(day, weekday(day))


def format_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as producers do: six fractional digits, omitted for whole seconds."""
    text = replace(as_column(timestamp).cast("string"), lit(" "), lit("T"))
    padded = rpad(text, len("YYYY-MM-DDTHH:MM:SS.ffffff"), "0")
    return when(text.contains("."), padded).otherwise(text)
