"""Expressions that several corpus operators share."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    expr,
    get,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    transform,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str) -> Column:
    """The text, with null read as empty."""
    return coalesce(text, lit(""))


def find_matches(text: Column, pattern: str) -> Column:
    """All non-overlapping matches of a regular expression, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    An expression that is merely mentioned inside a lambda is computed again for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def indexes(count: Column) -> Column:
    """The array 0, 1, ... ``count`` - 1, which is empty unless ``count`` is positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def count_below(ascending: Column, value: Column) -> Column:
    """How many elements of a sorted array are less than ``value``, by binary search."""

    def step(count: Column, bit: Column) -> Column:
        further = count + call_function("shiftleft", lit(1), bit)
        return when(get(ascending, further - 1) < value, further).otherwise(count)

    highest_bit = log2(size(ascending) + 1).cast("int")
    return aggregate(sequence(highest_bit, lit(0), lit(-1)), lit(0), step)


def long_array(numbers: Sequence[int]) -> Column:
    """A constant array of bigints, built in one call however long it is."""
    return expr(f"array({', '.join(f'{number:d}L' for number in numbers)})").cast(
        "array<long>"
    )


def unique_column_name(rows: DataFrame, wanted: str) -> str:
    """A name for a working column that clashes with no column of ``rows``."""
    taken = {name.lower() for name in rows.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
