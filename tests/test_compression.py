"""Tests for compression of JSON exports and stored tables."""

from pyspark.sql.functions import input_file_name

from orderlake.plans import bronze, outbound
from orderlake.sources.manifest import read_manifest
from orderlake.sources.store import Store
from tests.comparing import assert_same_rows
from tests.samples import order, make_orders_df


def test_compressed_export_is_smaller_and_round_trips(spark, store, tmp_path):
    orders_df = make_orders_df(spark, [order(order_id=f"o{i}") for i in range(400)])
    sizes = []
    for folder, compressed in ((tmp_path / "plain", False), (tmp_path / "small", True)):
        outbound.export_json(
            spark, {bronze.BULK_ORDERS: orders_df}, str(folder), compressed
        )
        sizes.append(sum(file.stat().st_size for file in folder.rglob("part-*")))
    assert sizes[1] < sizes[0] / 4

    source = read_manifest(spark, f"{tmp_path}/small")[bronze.BULK_ORDERS]
    bronze.ingest_bulk_files(source, store).awaitTermination()
    assert_same_rows(store.read(bronze.BULK_ORDERS).drop("file_path"), orders_df)


def test_large_compressed_export_is_split_for_parallel_reads(spark, tmp_path):
    numbers_df = spark.range(120_000, numPartitions=1)
    outbound.export_json(spark, {"numbers": numbers_df}, str(tmp_path), compressed=True)
    line_counts_df = (
        spark.read.text(f"{tmp_path}/numbers").groupBy(input_file_name()).count()
    )
    assert_same_rows(line_counts_df.select("count"), [[50_000], [50_000], [20_000]])


def test_tables_use_zstd_unless_session_overrides_codec(spark, tmp_path):
    snappy_session = spark.newSession()
    snappy_session.conf.set("spark.sql.parquet.compression.codec", "snappy")
    for session, codec in ((spark, "zstd"), (snappy_session, "snappy")):
        store = Store(session, str(tmp_path / codec))
        store.replace("whole", session.range(9))
        store.append("growing", session.range(9))
        assert {file.suffixes[-2] for file in (tmp_path / codec).rglob("part-*")} == {
            f".{codec}"
        }
