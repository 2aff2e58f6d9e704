"""Table-level summary metrics, with one row per table or per rule."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_if, inline, lit, struct


def union_with_label(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union tables with the same columns, prepending each table's name as ``label_col``."""
    labelled = (
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def row_counts(
    tables: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Return the ``row_count`` of each table, including empty tables."""
    count = F.count("*").alias("row_count")
    return union_with_label(
        {name: df.agg(count) for name, df in tables.items()}, label_col
    )


def count_matches(
    df: DataFrame, conditions: Mapping[str, Column], label_col: str
) -> DataFrame:
    """Count the rows matching each named condition as ``bad_rows``, in a single scan."""
    counts = [
        struct(lit(name).alias(label_col), count_if(condition).alias("bad_rows"))
        for name, condition in conditions.items()
    ]
    return df.agg(array(*counts).alias("counts")).select(inline("counts"))
