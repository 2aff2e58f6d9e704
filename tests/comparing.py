"""Helpers for comparing Spark results with DuckDB results or each other, ignoring row order."""

import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

from orderlake.crosscheck import sql_for
from orderlake.schemas import INPUT_SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BLOB": "binary",
    "TIMESTAMP": "timestamp_ntz",
}


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as plain tuples without converting timestamps to the local time zone."""
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def get_query_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def database(folder: str):
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{folder}/{name}.parquet')"
        )
    return connection


def _approximate_sort_key(row: tuple) -> str:
    return repr(
        [f"{value + 0:.6g}" if isinstance(value, float) else value for value in row]
    )


def _is_close(one, other) -> bool:
    both_floats = isinstance(one, float) and isinstance(other, float)
    return math.isclose(one, other, rel_tol=1e-12) if both_floats else one == other


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual, expected = (
        Counter(collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows))
        for rows in (actual, expected)
    )
    extra = sorted((actual - expected).elements(), key=_approximate_sort_key)
    missing = sorted((expected - actual).elements(), key=_approximate_sort_key)
    message = (
        f"{len(extra)} unexpected: {extra[:3]}; {len(missing)} missing: {missing[:3]}"
    )
    assert len(extra) == len(missing), message
    for actual_row, expected_row in zip(extra, missing, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), message


def assert_matches_sql(result: DataFrame, name: str, folder: str) -> None:
    """Assert that column names, types and rows match the query's reference SQL in DuckDB."""
    with database(folder) as connection:
        duckdb_schema = connection.sql(f"DESCRIBE {sql_for(name)}").fetchall()
        expected = connection.sql(sql_for(name)).fetchall()
    expected_dtypes = [
        (column, _SPARK_TYPES.get(dtype, dtype.lower()))
        for column, dtype, *_ in duckdb_schema
    ]
    assert result.dtypes == expected_dtypes, f"{result.dtypes} != {expected_dtypes}"
    assert_same_rows(result, expected)
