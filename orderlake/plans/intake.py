"""Validate incoming data against the data contracts before it is written to any layer."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    inline,
    lit,
    nullif,
    when,
)

from orderlake.functions.columns import present
from orderlake.functions.times import timestamp_literal
from orderlake.operators.summaries import union_with_label
from orderlake.plans import bronze
from orderlake.quality import checks, validation
from orderlake.schemas import (
    LOOKUP_SCHEMAS,
    STRING,
    TIMESTAMP_NTZ,
    LONG,
    lookup_key,
    build_schema,
)
from orderlake.session import create_literal_df
from orderlake.sources.filesystem import Location
from orderlake.sources.json_files import JsonSource
from orderlake.sources.store import Store

# Tables for violation counts per run and rule, and for validation results per order file.
INTAKE_FINDINGS = "intake_findings"
FILE_VALIDATION_RESULTS = "intake_file_verdicts"

_FINDING_SCHEMA = build_schema(
    run_time=TIMESTAMP_NTZ, delivery=STRING, rule=STRING, bad_rows=LONG
)


def create_intake_tables(store: Store) -> None:
    """Create the tables that both lookup and order validation append to."""
    store.declare(INTAKE_FINDINGS, _FINDING_SCHEMA)
    store.declare(bronze.REJECTED_FILES, bronze.REJECTION_SCHEMA)


def screen_lookups(
    store: Store, sources: Mapping[str, JsonSource], run_time: datetime, gated: bool
) -> dict[str, DataFrame]:
    """Return the incoming lookups that may replace the stored ones; record the rest as rejected.

    Malformed files are always rejected, and empty ones are rejected if a stored version exists.
    With ``gated``, lookups are also rejected if they are empty or have null or duplicate ids, as
    is a restaurant lookup with null fields or a cuisine missing from the effective cuisine lookup.
    Without ``gated``, a duplicate id raises ``IntegrityError``.
    """
    spark = store.spark
    incoming = bronze.read_valid_lookups(spark, sources)
    empty_lookups = {
        name: create_literal_df(spark, [], LOOKUP_SCHEMAS[name])
        for name in LOOKUP_SCHEMAS.keys() - incoming
    }
    _record_findings(
        validation.validate_lookups({**empty_lookups, **incoming}),
        store,
        run_time,
        "lookups",
    )

    rejected = {
        name: "not_a_complete_array"
        for name in sources.keys() - incoming.keys()
        if Location(spark, sources[name].path).exists()
    }
    id_errors = _find_id_errors(incoming)
    for name, error in id_errors.items():
        if gated or (error == "no_entries" and store.exists(name)):
            rejected[name] = error

    def get_effective_lookup(name: str) -> DataFrame:
        return (
            incoming[name]
            if name in incoming.keys() - rejected.keys()
            else store.read(name)
        )

    if gated and "map_restaurants" in incoming.keys() - rejected.keys():
        restaurants = incoming["map_restaurants"]
        if restaurants.filter(~present(*restaurants.columns)).take(1):
            rejected["map_restaurants"] = "null_fields"
        elif restaurants.join(
            get_effective_lookup("map_cuisines"), "cuisine_id", "left_anti"
        ).take(1):
            rejected["map_restaurants"] = "unknown_cuisine"

    if rejected:
        rejected_files = [
            (sources[name].path.rpartition("/")[2], reason)
            for name, reason in rejected.items()
        ]
        bronze.record_rejections(
            create_literal_df(spark, rejected_files, bronze.REJECTION_SCHEMA), store
        )
    if id_errors or rejected or len(incoming) < len(LOOKUP_SCHEMAS):
        checks.require_unique_ids(
            {name: get_effective_lookup(name) for name in LOOKUP_SCHEMAS}
        )
    return {name: df for name, df in incoming.items() if name not in rejected}


def inspect_order_files(
    store: Store,
    source: JsonSource,
    run_time: datetime,
    gated: bool,
    parsed: DataFrame,
    batch: str,
) -> DataFrame:
    """Record a validation result for each parsed file. With ``gated``, reject files that fail.

    Validation applies to whole files, so it excludes JSON Lines files, which are split across tasks.
    """
    if source.layout != "array":
        if gated:
            raise ValueError(
                "only files that are one JSON array can be admitted or refused whole"
            )
        return parsed
    validated = validation.with_batch_validation(parsed, "records")
    file_results = validated.drop("records").withColumn(
        "run_time", timestamp_literal(run_time)
    )
    store.append(FILE_VALIDATION_RESULTS, file_results, batch)
    if not gated:
        return parsed

    lookups = store.read_all(validation.VALIDATION_LOOKUPS)
    violations = validation.validate_orders(parsed.select(inline("records")), lookups)
    _record_findings(violations, store, run_time, "orders", batch)
    conditions = {
        name: col(name) > 0 for name in ("null_ids", "repeated_ids", "bad_totals")
    }
    violation_names = _concat_violation_names(
        {"no_orders": col("order_count") == 0, **conditions}
    )
    reason = when(
        ~col("passed"), coalesce("problem", violation_names, lit("cancellation_rate"))
    )
    records = when(col("passed"), col("records"))
    return validated.select(
        "file_path", reason.alias("problem"), records.alias("records")
    )


def _concat_violation_names(conditions: Mapping[str, Column]) -> Column:
    names = concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
    return nullif(names, lit(""))


def _find_id_errors(lookups: Mapping[str, DataFrame]) -> dict[str, str]:
    if not lookups:
        return {}
    ids = {
        name: df.select(col(lookup_key(name)).alias("id"))
        for name, df in lookups.items()
    }
    conditions = {
        "null_ids": count("id") < count("*"),
        "repeated_ids": count_distinct("id") < count("id"),
    }
    errors = dict(
        union_with_label(ids, "name")
        .groupBy("name")
        .agg(_concat_violation_names(conditions))
        .collect()
    )
    return {
        name: error for name in lookups if (error := errors.get(name, "no_entries"))
    }


def _record_findings(
    violations: DataFrame,
    store: Store,
    run_time: datetime,
    delivery: str,
    batch: str | None = None,
) -> None:
    audit_cols = {"run_time": timestamp_literal(run_time), "delivery": lit(delivery)}
    store.append(INTAKE_FINDINGS, violations.withColumns(audit_cols), batch)
