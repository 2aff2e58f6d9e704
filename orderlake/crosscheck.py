"""Reference SQL for cross-checking the results of the named queries with DuckDB.

A query's reference SQL is ``sql/NAME.sql`` in its package. Statements may use these macros:

* ``@NAME``: the named statement as a subquery; shared statements are in ``sources/sql``;
* ``@NAME(ARGUMENT, ...)``: a template from ``EXPRESSIONS``;
* ``@order_fields``: the typed order fields extracted from the JSON column ``doc``.
"""

import re
from pathlib import Path

from orderlake.schemas import ORDER_SCHEMA


def _rounded_ratio_sql(numerator: str, denominator: str, places: str) -> str:
    """Build SQL for a ratio of integers, rounded half away from zero to ``places`` decimals."""
    dividend = (
        f"(2 * abs({numerator}) * CAST(10 ** {places} AS INTEGER) + {denominator})"
    )
    return f"CAST(sign({numerator}) * ({dividend} // nullif(2 * {denominator}, 0)) AS DOUBLE) / 10 ** {places}"


EXPRESSIONS = {
    "time": (
        "CASE WHEN regexp_full_match({0}, "
        r"'\d\d\d\d-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?')"
        " AND {0} NOT LIKE '0000%' THEN TRY_CAST({0} AS TIMESTAMP) END"
    ),
    "total": "CAST(sum(CAST({0} AS DECIMAL(28, 2))) AS DOUBLE)",
    "mean": _rounded_ratio_sql(
        "sum(CAST(CAST({0} AS DECIMAL(28, 9)) * 1000000000 AS HUGEINT))",
        "CAST(count({0}) AS HUGEINT) * 1000000000",
        places="{1}",
    ),
    "percent": _rounded_ratio_sql(
        "100 * count(*)", "sum(count(*)) OVER ()", places="1"
    ),
    "json": "CASE WHEN json_type(TRY_CAST({0} AS JSON)) = '{1}' THEN TRY_CAST({0} AS JSON) END",
    "string": "json_extract_string(doc, '$.{0}')",
    "bigint": (
        "CASE WHEN json_type(doc, '$.{0}') IN ('BIGINT', 'UBIGINT')"
        " THEN TRY_CAST(@string({0}) AS BIGINT) END"
    ),
    "double": (
        "CASE WHEN json_type(doc, '$.{0}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
        " THEN TRY_CAST(@string({0}) AS DOUBLE) END"
    ),
    "boolean": "CASE WHEN json_type(doc, '$.{0}') = 'BOOLEAN' THEN @string({0}) = 'true' END",
}

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_MACRO_PATTERN = re.compile(r"@(\w+)(?:\(([^()]*)\))?")


def has_sql(name: str) -> bool:
    """Return whether a query has reference SQL. Models and sketches can't be expressed in SQL."""
    return name in _SQL_FILES


def sql_for(name: str) -> str:
    """Return the named SQL with macros expanded. It expects views named after the input tables."""
    return _expand_macros(_SQL_FILES[name].read_text().strip())


def _expand_macros(sql: str) -> str:
    return _MACRO_PATTERN.sub(_resolve_macro, sql)


def _resolve_macro(mention: re.Match) -> str:
    name, arguments = mention.groups()
    if arguments is not None:
        return _expand_macros(
            EXPRESSIONS[name].format(*map(str.strip, arguments.split(",")))
        )
    if name == "order_fields":
        fields = (
            f"@{f.dataType.simpleString()}({f.name}) AS {f.name}" for f in ORDER_SCHEMA
        )
        return _expand_macros(", ".join(fields))
    return f"(\n{sql_for(name)}\n)"
