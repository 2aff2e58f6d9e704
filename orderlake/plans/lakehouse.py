"""End-to-end pipeline entry point that runs the bronze, silver and gold layers in order."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession

from orderlake.plans import bronze, gold, intake, silver
from orderlake.plans.refresh import write_changed_lookups, refresh_star_schema
from orderlake.quality import checks
from orderlake.schemas import LOOKUP_SCHEMAS
from orderlake.session import run_concurrently
from orderlake.sources.files import tune_for_small_files
from orderlake.sources.json_files import JsonSource
from orderlake.sources.manifest import read_manifest
from orderlake.sources.store import Store
from orderlake.sources.topic import Topic
from orderlake.streaming.runner import await_all


@dataclass(frozen=True)
class Sources:
    """Input sources for a pipeline run: live messages, bulk files and lookups."""

    topic: Topic
    bulk: JsonSource
    lookups: Mapping[str, JsonSource]

    @classmethod
    def from_manifest(cls, spark: SparkSession, folder: str, topic: Topic) -> "Sources":
        """Create sources from ``topic`` and the files listed in the manifest in ``folder``."""
        manifest = read_manifest(spark, folder)
        if bronze.BULK_ORDERS not in manifest:
            raise ValueError(
                f"the manifest in {folder} does not list {bronze.BULK_ORDERS}"
            )
        lookups = {name: manifest[name] for name in LOOKUP_SCHEMAS if name in manifest}
        return cls(topic, manifest[bronze.BULK_ORDERS], lookups)


def run_lakehouse(
    store: Store, sources: Sources, run_time: datetime, gated: bool = False
) -> checks.Findings:
    """Ingest new data, refresh the wide table and star schema, and run data quality checks.

    All pipeline state is persisted in ``store``, so a failed run is safe to retry. Failed quality
    checks are reported, not raised. Duplicate lookup keys, which would fan out orders in joins,
    and row count mismatches between layers raise ``IntegrityError``.

    Incoming files are validated against the data contracts, and the results are stored. With
    ``gated``, a file that violates a contract is rejected entirely; otherwise only empty lookups
    are rejected.
    """

    def ingest_orders() -> None:
        validate = partial(
            intake.inspect_order_files, store, sources.bulk, run_time, gated
        )
        await_all(
            bronze.ingest_messages(sources.topic.stream(store.spark), store),
            bronze.ingest_bulk_files(sources.bulk, store, inspect=validate),
        )
        report_skipped = partial(bronze.report_overlooked_files, sources.bulk, store)
        run_concurrently(
            store.spark, [partial(stage_landed_orders, store), report_skipped]
        )

    def ingest_lookups() -> None:
        write_changed_lookups(
            intake.screen_lookups(store, sources.lookups, run_time, gated), store
        )

    intake.create_intake_tables(store)
    with tune_for_small_files(store.spark):
        if gated:
            ingest_lookups()
            ingest_orders()
        else:
            run_concurrently(store.spark, [ingest_orders, ingest_lookups])
        refresh_star_schema(store, run_time)

    audit_result = checks.audit(
        store.read_all([bronze.RAW_MESSAGES, *checks.AUDITED_TABLES])
    )
    audit_result.record(store, run_time)
    _require_matching_row_counts(audit_result.row_counts)
    return audit_result


def stage_landed_orders(store: Store) -> None:
    """Incrementally load ``stg_orders`` from the raw message and bulk order tables."""
    messages = store.stream(bronze.RAW_MESSAGES)
    bulk = store.stream(bronze.BULK_ORDERS)
    await_all(silver.start_staging(messages, bulk, store))


def _require_matching_row_counts(counts: Mapping[str, int]) -> None:
    ingested = counts[bronze.RAW_MESSAGES] + counts[bronze.BULK_ORDERS]
    for name in (silver.STAGED_ORDERS, silver.WIDE_ORDERS, gold.FACT_ORDERS):
        if counts[name] != ingested:
            raise checks.IntegrityError(
                f"{ingested} orders came in, but {name} has {counts[name]}"
            )
