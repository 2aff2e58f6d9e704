"""End-to-end CLI tests covering ingestion, reports and export to a second store."""

from orderlake.catalog import QUERIES
from orderlake.cli import main
from orderlake.sources.store import Store
from tests.comparing import assert_same_rows
from tests.samples import order, write_delivery


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(QUERIES)


def test_query_writes_full_result_to_parquet(spark, sample_tables, tmp_path):
    main(
        [
            "query",
            "hourly_orders",
            "--tables",
            sample_tables,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    expected = QUERIES["hourly_orders"](spark, sample_tables)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), expected)


def test_store_output_can_be_ingested_by_another_store(spark, tmp_path, capsys):
    delivery = write_delivery(
        tmp_path / "delivery", [order(order_id="a"), order(order_id="b")]
    )

    def run_cli(command: str, store: str, *args) -> int:
        topic_conf = f"spark.orderlake.topic.folder={tmp_path}/topic"
        return main(
            [
                "--conf",
                topic_conf,
                command,
                "--store",
                f"{tmp_path}/{store}",
                *map(str, args),
            ]
        )

    try:
        run_cli("load", "first", "--delivery", delivery, "--raw", tmp_path / "raw")
        run_cli("export", "first", "--delivery", tmp_path / "export")
        run_cli("publish", "first")
        run_cli(
            "run",
            "second",
            "--delivery",
            tmp_path / "export",
            "--run-time",
            "2025-04-01T02:00+02:00",
        )
        run_cli(
            "stream", "first", "--once", "--job", "staging", "--job", "deduplication"
        )
        run_cli("refresh", "first")
        capsys.readouterr()

        assert run_cli("check", "second") == 1
        assert "|FAIL:duplicateorder_id|a|NULL|2|" in capsys.readouterr().out.replace(
            " ", ""
        )
        run_cli("report", "second", "restaurant_revenue")
        assert "|Brine|Soups|4|128.0|" in capsys.readouterr().out.replace(" ", "")
        run_cli("sql", "second", "SELECT effective_from FROM dim_location")
        assert "2025-04-01 00:00:00" in capsys.readouterr().out
        run_cli("superseded", "second")
        assert capsys.readouterr().out.strip() == ""
        source_store, target_store = (
            Store(spark, f"{tmp_path}/{name}") for name in ("first", "second")
        )
        assert source_store.read("live_orders_distinct").count() == 2
        assert_same_rows(
            source_store.read("fact_orders"), target_store.read("fact_orders")
        )
    finally:
        spark.conf.unset("spark.orderlake.topic.folder")
