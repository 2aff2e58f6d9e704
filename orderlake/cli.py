"""Run the jobs of the order lakehouse."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from orderlake.analytics.reports import INPUTS, REPORTS, write_reports
from orderlake.catalog import QUERIES
from orderlake.plans import bronze, corrections, outbound
from orderlake.plans.lakehouse import Sources, run_lakehouse
from orderlake.plans.refresh import refresh_star_schema
from orderlake.quality import checks
from orderlake.schemas import JSON_SOURCE_SCHEMAS, LOOKUP_SCHEMAS
from orderlake.session import create_literal_df, start_session
from orderlake.sources.files import tune_for_small_files, read_files
from orderlake.sources.store import Store
from orderlake.sources.topic import configured_topic
from orderlake.streaming.jobs import JOBS, run_streams
from orderlake.streaming.runner import DEFAULT_TRIGGER_INTERVAL
from orderlake.streaming.scoring import save_models

Options = argparse.Namespace


def _create_session(options: Options) -> SparkSession:
    return start_session(options.master, dict(options.conf))


def _open_store(options: Options) -> Store:
    return Store(_create_session(options), options.store, options.database)


def _write_or_show(result: DataFrame, options: Options) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=40)


def _print_findings(findings: checks.Findings) -> None:
    for name, count in {**findings.row_counts, **findings.failures}.items():
        print(f"{name:45}{count:>15,}")


def _list(options: Options) -> None:
    """List the named queries."""
    for name, query in QUERIES.items():
        print(f"{name:31}{inspect.getdoc(query).splitlines()[0]}")


def _query(options: Options) -> None:
    """Run a named query over a folder of input tables."""
    logging.getLogger("orderlake").setLevel(logging.INFO)
    _write_or_show(
        QUERIES[options.name](_create_session(options), options.tables), options
    )


def _run(options: Options) -> None:
    """Take in new messages and files, refresh all layers and check them."""
    store = _open_store(options)
    sources = Sources.from_manifest(
        store.spark, options.delivery, configured_topic(store.spark)
    )
    _print_findings(run_lakehouse(store, sources, options.run_time, options.gated))


def _load(options: Options) -> None:
    """Copy a delivery of JSON arrays to the raw folder, and replace a table per listed source."""
    store = _open_store(options)
    files = read_files(store.spark, options.delivery)
    with tune_for_small_files(store.spark):
        _write_or_show(bronze.load_manifest(files, store, options.raw), options)


def _stream(options: Options) -> None:
    """Land the topic and keep the tables of the named jobs current."""
    store = _open_store(options)
    every = None if options.once else options.every
    run_streams(configured_topic(store.spark), store, options.job, every)


def _refresh(options: Options) -> None:
    """Bring the wide table and the star up to what has been staged, even while streams run."""
    store = _open_store(options)
    checks.require_unique_ids(store.read_all(LOOKUP_SCHEMAS))
    refresh_star_schema(store, options.run_time)


def _report(options: Options) -> None:
    """Answer one report from the stored star, or store all eight."""
    store = _open_store(options)
    star = store.read_all(INPUTS)
    chosen = REPORTS.get(options.name)
    _write_or_show(
        chosen.answer(star) if chosen else write_reports(star, store), options
    )


def _check(options: Options) -> int:
    """Check the stored star, name the orders and zones at fault, and exit with 1 if any are."""
    store = _open_store(options)
    findings = checks.audit(store.read_all(checks.AUDITED_TABLES))
    _print_findings(findings)
    evidence = checks.write_check_evidence(store).orderBy("order_id", "zone_id")
    for label in findings.failures:
        evidence.filter(evidence.check_result == label).show(
            options.examples, truncate=False
        )
    return 1 if findings.failures else 0


def _sql(options: Options) -> None:
    """Run Spark SQL over the stored tables by their names."""
    store = _open_store(options)
    store.register()
    _write_or_show(store.spark.sql(options.statement), options)


def _export(options: Options) -> None:
    """Write the stored bulk orders and lookups as a delivery that another store can run on."""
    store = _open_store(options)
    outbound.export_json(
        store.spark, store.read_all(JSON_SOURCE_SCHEMAS), options.delivery
    )


def _publish(options: Options) -> None:
    """Send the orders of a stored table to the topic, one message each."""
    store = _open_store(options)
    outbound.publish_orders(store.read(options.table), configured_topic(store.spark))


def _withdraw(options: Options) -> None:
    """Take the orders of wrongly loaded bulk files out of every layer."""
    store = _open_store(options)
    files = create_literal_df(store.spark, zip(options.files), "file_path string")
    corrections.withdraw_files(store, files, options.run_time)


def _erase(options: Options) -> None:
    """Erase the details of customers without a recent order; list old folders left to destroy."""
    left = corrections.erase_inactive_customer_pii(
        _open_store(options), options.cutoff, options.run_time
    )
    print(*left, sep="\n")


def _train(options: Options) -> None:
    """Train and store the models of the scoring job from the stored bulk orders."""
    store = _open_store(options)
    save_models(store.read(bronze.BULK_ORDERS), store)


def _superseded(options: Options) -> None:
    """List the replaced folders of earlier runs, which a retention job may remove."""
    print(*_open_store(options).superseded(), sep="\n")


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _utc_time(text: str) -> datetime:
    moment = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderlake", description=__doc__)
    parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit says so"
    )
    parser.add_argument(
        "--conf", action="append", default=[], type=_setting, metavar="KEY=VALUE"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        handler: Callable, store: bool = True, result: bool = False
    ) -> argparse.ArgumentParser:
        name = handler.__name__.lstrip("_")
        purpose = handler.__doc__
        command = commands.add_parser(name, help=purpose, description=purpose)
        command.set_defaults(handler=handler)
        if store:
            command.add_argument(
                "--store", required=True, help="the folder of the stored tables"
            )
            command.add_argument("--database", help="where the catalog lists them")
        if result:
            command.add_argument(
                "--rows", type=int, default=20, help="how many rows to print"
            )
            command.add_argument(
                "--output", help="write the whole result to this new folder"
            )
        return command

    add(_list, store=False)
    query = add(_query, store=False, result=True)
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument("--tables", required=True, help="the folder of the input tables")
    run = add(_run)
    run.add_argument("--delivery", required=True, help="the folder with manifest.json")
    run.add_argument(
        "--gated", action="store_true", help="refuse files that break a contract"
    )
    withdraw, erase = add(_withdraw), add(_erase)
    withdraw.add_argument("files", nargs="+", help="paths within the bulk source")
    erase.add_argument(
        "--cutoff", type=_utc_time, required=True, help="spare who ordered since"
    )
    for command in (run, add(_refresh), withdraw, erase):
        command.add_argument(
            "--run-time", type=_utc_time, default="now", help="dates new versions"
        )
    load = add(_load, result=True)
    load.add_argument("--delivery", required=True, help="the folder with manifest.json")
    load.add_argument("--raw", required=True, help="where to keep copies of the files")
    stream = add(_stream)
    stream.add_argument("--job", action="append", default=[], choices=JOBS)
    stream.add_argument(
        "--every", default=DEFAULT_TRIGGER_INTERVAL, help="the trigger interval"
    )
    stream.add_argument("--once", action="store_true", help="stop after catching up")
    add(_report, result=True).add_argument("name", nargs="?", choices=REPORTS)
    add(_check).add_argument(
        "--examples", type=int, default=5, help="offenders shown per check"
    )
    add(_sql, result=True).add_argument("statement")
    add(_export).add_argument(
        "--delivery", required=True, help="the folder to write to"
    )
    add(_publish).add_argument("--table", default=bronze.BULK_ORDERS)
    add(_train)
    add(_superseded)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    return options.handler(options) or 0
