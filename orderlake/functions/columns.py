"""Helpers for building expressions over several columns."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, xxhash64


def as_column(column: Column | str) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def sum_of(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more expressions."""
    return reduce(operator.add, terms)


def present(*col_names: str) -> Column:
    """Return whether all of the given columns are non-null."""
    return all_of(col(name).isNotNull() for name in col_names)


def is_true(condition: Column) -> Column:
    """Return ``condition`` with null treated as false."""
    return condition.eqNullSafe(True)


def count_nulls(col_names: Iterable[str]) -> Column:
    """Count the nulls in each row across the given columns."""
    return sum_of(col(name).isNull().cast("long") for name in col_names)


def sum_or_zero(column: Column | str) -> Column:
    """Return the aggregate sum of a column, or 0 if it has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def null_safe_join_condition(
    left: DataFrame, right: DataFrame, join_keys: Iterable[str], prefix: str
) -> Column:
    """Build a null-safe equi-join condition. Key columns in ``right`` start with ``prefix``."""
    return all_of(left[key].eqNullSafe(right[prefix + key]) for key in join_keys)


def fingerprint(col_names: Iterable[str]) -> Column:
    """Compute a 128-bit hash of the given columns, to compare records without shuffling full rows.

    Spark's hash functions skip nulls, so the positions of the nulls are hashed as well.
    """
    col_names = list(col_names)
    inputs = [*col_names, *(isnull(name) for name in col_names)]
    return struct(
        xxhash64(lit(1), *inputs).alias("high"), xxhash64(lit(2), *inputs).alias("low")
    )
