"""Incremental refresh of the wide table and star schema."""

import json
from collections.abc import Collection, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from orderlake.functions.json_text import encode_object
from orderlake.functions.times import timestamp_literal
from orderlake.operators.summaries import union_with_label
from orderlake.plans import gold, silver
from orderlake.schemas import LOOKUP_SCHEMAS
from orderlake.sources.filesystem import Location
from orderlake.sources.store import BATCH, Store
from orderlake.streaming.runner import await_all, for_each_batch

# Maximum wide table batches rewritten per step, which bounds the work repeated after a failure.
_MAX_BATCHES_PER_STEP = 64


def write_changed_lookups(lookups: Mapping[str, DataFrame], store: Store) -> None:
    """Write the incoming lookups that are new or differ from the stored version."""

    def encode_with_sign(df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            encode_object(df.columns).alias("entry"), lit(sign).alias("sign")
        )

    signed_rows = {
        name: encode_with_sign(df, 1).union(encode_with_sign(store.read(name), -1))
        for name, df in lookups.items()
        if store.exists(name)
    }
    changed = lookups.keys() - signed_rows.keys()
    if signed_rows:
        net_counts = (
            union_with_label(signed_rows, "name")
            .groupBy("name", "entry")
            .agg(F.sum("sign").alias("sign"))
        )
        modified_names = net_counts.filter("sign != 0").select("name").distinct()
        changed |= {row.name for row in modified_names.collect()}
    store.replace_all({name: lookups[name] for name in changed})


def refresh_star_schema(store: Store, run_time: datetime) -> None:
    """Refresh ``silver_obt`` and the star schema to match a full rebuild from ``stg_orders``.

    The staging table is streamed in bounded micro-batches, which are appended to the large tables
    and merged into the dimensions. Lookup changes are applied to dependent tables first; the fact
    table and the customer and driver dimensions have no lookup attributes and are not rewritten.
    """
    _require_monotonic_run_time(store, run_time)
    lookups = store.read_all(LOOKUP_SCHEMAS)

    # Every write generates new file names, so the file listing identifies a lookup's version.
    versions = {
        name: Location(store.spark, store.path(name)).names() for name in LOOKUP_SCHEMAS
    }
    state_file = Location(store.spark, store.progress_path("star-lookups"))
    applied_versions = (
        json.loads(state_file.read_text() or "{}") if state_file.exists() else {}
    )
    changed = [
        name for name in LOOKUP_SCHEMAS if versions[name] != applied_versions.get(name)
    ]
    if changed and store.exists(silver.WIDE_ORDERS):
        _apply_lookup_changes(store, lookups, changed, run_time)
    if changed:
        state_file.write_text(json.dumps(versions))

    def process_batch(staged: DataFrame, batch_id: int | str) -> None:
        batch = f"staged-{batch_id}"
        store.append(silver.WIDE_ORDERS, silver.enrich_orders(staged, lookups), batch)
        gold.update_star_schema(
            store.read(silver.WIDE_ORDERS, batch), store, run_time, batch
        )

    await_all(
        for_each_batch(store.stream(silver.STAGED_ORDERS), store, "star", process_batch)
    )
    if not store.exists(silver.WIDE_ORDERS):
        # Nothing has been staged yet, so no batch ran. Create the empty tables that readers expect.
        process_batch(store.read(silver.STAGED_ORDERS).limit(0), "nothing")


def _apply_lookup_changes(
    store: Store,
    lookups: Mapping[str, DataFrame],
    changed: Collection[str],
    run_time: datetime,
) -> None:
    """Rewrite the wide table batches and dimensions affected by the changed lookups."""
    columns = [column for name in changed for column in silver.lookup_attributes(name)]

    def reenrich(df: DataFrame) -> DataFrame:
        enriched = silver.enrich_orders(
            df.drop(*columns), {name: lookups[name] for name in changed}
        )
        return enriched.select(*df.columns)

    compared = reenrich(
        store.scan(silver.WIDE_ORDERS).withColumn("before", struct(*columns))
    )
    stale = compared.filter(col("before") != struct(*columns)).select(BATCH).distinct()
    batches = sorted(row[BATCH] for row in stale.collect())
    for start in range(0, len(batches), _MAX_BATCHES_PER_STEP):
        store.revise(
            silver.WIDE_ORDERS, batches[start : start + _MAX_BATCHES_PER_STEP], reenrich
        )

    wide_orders = store.read(silver.WIDE_ORDERS)
    affected_dims = [
        name
        for name, dim in gold.SCD1_DIMENSIONS.items()
        if set(dim.lookups) & set(changed)
    ]
    gold.rebuild_dimensions(wide_orders, store, affected_dims)
    if set(gold.ZONE_DIM.lookups) & set(changed):
        gold.refresh_locations(gold.ZONE_DIM.build(wide_orders), store, run_time)


def _require_monotonic_run_time(store: Store, run_time: datetime) -> None:
    """Reject a run time that could close SCD2 location versions before their ``effective_from``."""
    is_later = col("effective_from") > timestamp_literal(run_time)
    if store.exists(gold.DIM_LOCATION) and store.read(gold.DIM_LOCATION).filter(
        is_later
    ).take(1):
        raise ValueError(f"the store holds location versions from after {run_time}")
