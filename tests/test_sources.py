"""Tests for the table store, scratch storage, topics, source files and manifests."""

import json
import tempfile
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from orderlake.schemas import MESSAGE_SCHEMA, LONG, build_schema
from orderlake.session import create_literal_df, preferring, run_concurrently
from orderlake.sources import folders
from orderlake.sources.files import original_path, read_files, write_files
from orderlake.sources.filesystem import Location
from orderlake.sources.json_files import JsonSource
from orderlake.sources.manifest import parse_manifest, read_manifest
from orderlake.sources.scratch import materialize, scratch_folder
from orderlake.sources.store import Store
from orderlake.sources.topic import (
    BrokerTopic,
    FolderTopic,
    configured_topic,
    from_kafka_records,
    open_topic,
)
from orderlake.sources.upserts import UpsertKey, upsert
from tests.comparing import assert_same_rows, get_query_plan, collect_rows
from tests.samples import FILES_SCHEMA


def inject_failure(df):
    return df.withColumn(
        "id", when(col("id") < 2, col("id")).otherwise(raise_error("lost"))
    )


def test_replace_accepts_dataframe_derived_from_same_table(spark, store):
    original_df = store.replace("t", spark.range(3))
    store.replace("t", original_df.select((col("id") + 10).alias("next")))
    assert_same_rows(Store(spark, store.root).read("t"), [[10], [11], [12]])
    assert_same_rows(spark.table("t"), [[10], [11], [12]])
    assert_same_rows(spark.read.parquet(store.path("t")), [[10], [11], [12]])


def test_replace_archives_table_from_previous_run(spark, store):
    spark.range(3).write.parquet(store.path("t"))
    for num_rows in (1, 2):
        store.replace("t", spark.range(num_rows))
    (archived_path,) = store.superseded()
    assert spark.read.parquet(archived_path).count() == 3


def test_replace_rejects_name_conflict_with_table_outside_store(spark, store, tmp_path):
    spark.range(3).write.saveAsTable("theirs", path=str(tmp_path / "theirs"))
    with pytest.raises(ValueError, match="is taken"):
        store.replace("theirs", spark.range(1))
    assert spark.table("theirs").count() == 3


def test_table_is_recovered_after_crash_between_renames(spark, store, monkeypatch):
    store.replace("t", spark.range(1))
    original_retire = folders.retire
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(folders, "retire", lambda *args: (original_retire(*args), 1 / 0))
        store.replace("t", spark.range(2))
    assert not Location(spark, store.path("t")).exists()
    assert Store(spark, store.root).read("t").count() == 2


@pytest.mark.parametrize("write", [Store.replace, Store.append])
def test_failed_write_leaves_table_unchanged(spark, store, write):
    store.replace("t", spark.range(1))
    with pytest.raises(Exception, match="lost"):
        write(store, "t", inject_failure(spark.range(8)))
    assert_same_rows(store.read("t"), [[0]])


def test_failed_initial_write_does_not_create_table(spark, store):
    with pytest.raises(Exception, match="lost"):
        store.replace("t", inject_failure(spark.range(8)))
    assert store.tables() == []
    with pytest.raises(LookupError, match="no table t"):
        store.read("t")


def test_append_is_idempotent_per_tag_and_enforces_schema(spark, store):
    for tag in ("first", "first", "second"):
        store.append("t", spark.range(1), tag)
    assert store.read("t").count() == 2
    with pytest.raises(ValueError, match="columns"):
        store.append("t", spark.range(1).toDF("other"))


def test_append_preserves_existing_files_and_partitioning(spark, store):
    days_df = create_literal_df(
        spark, [(date(2025, 1, 1), 1), (None, 2), (date.min, 3)], "day date, n int"
    )
    existing_files = store.replace("t", days_df, partition_by=["day"]).inputFiles()
    store.append("t", days_df.filter("n = 1"))
    store.append("t", days_df.filter("n = 0"))
    (new_file,) = set(store.read("t").inputFiles()) - set(existing_files)
    assert "day=2025-01-01" in new_file
    assert_same_rows(
        spark.table("t").select("day", "n"),
        [*collect_rows(days_df), (date(2025, 1, 1), 1)],
    )


def test_replaced_table_cannot_be_streamed(spark, store):
    store.replace("t", spark.range(1))
    store.replace("t", spark.range(1))
    with pytest.raises(ValueError, match="twice"):
        store.stream("t")


def test_upsert_keeps_latest_row_per_key_and_rewrites_only_affected_partitions(
    spark, store
):
    def upsert_and_list_files(*rows):
        upsert(
            store,
            "t",
            create_literal_df(spark, rows, "k int, at int"),
            UpsertKey(["k"], ["at"]),
        )
        return set(store.read("t").inputFiles())

    unchanged_rows = [(key, 0) for key in range(10, 60)]
    upsert_and_list_files((1, 5), (None, 1), *unchanged_rows)
    before = upsert_and_list_files((1, 3), (2, 1), (2, 2), (None, 4))
    after = upsert_and_list_files((3, 0))
    assert (
        len({Path(path).parent for path in before ^ after}) == 1 < len(before & after)
    )
    expected = [(1, 5), (2, 2), (3, 0), (None, 4), *unchanged_rows]
    assert_same_rows(spark.sql("SELECT k, at FROM t"), expected)
    assert "Exchange" not in get_query_plan(Store(spark, store.root).read("t"))


def test_repeated_upserts_keep_file_count_bounded_and_reads_shuffle_free(spark, store):
    key = UpsertKey(["k"], ["at"])
    for i in range(100):
        upsert(
            store, "t", create_literal_df(spark, [(i % 40, i)], "k int, at int"), key
        )
    result_df = Store(spark, store.root).read("t")
    assert_same_rows(result_df, [(i % 40, i) for i in range(60, 100)])
    assert "Exchange" not in get_query_plan(result_df)
    assert len(result_df.inputFiles()) <= key.buckets and store.superseded() == []


def test_revise_does_not_archive_batch_from_current_run(spark, store):
    store.append("t", spark.range(4), "first")
    store.revise("t", ["added-first"], lambda df: df.filter("id < 2"))
    assert_same_rows(store.read("t"), [(0,), (1,)])
    assert store.superseded() == []


def test_replace_archives_table_after_external_write_to_partition(spark, store):
    df = spark.range(2).selectExpr("id", "id AS part")
    store.replace("t", df, ["part"])
    spark.range(7, 8).write.parquet(f"{store.path('t')}/part=1", mode="append")
    store.replace("t", df, ["part"])
    (archived_path,) = store.superseded()
    assert_same_rows(spark.read.parquet(archived_path), [(0, 0), (1, 1), (7, 1)])


def test_table_names_cannot_escape_store_root(spark, store, tmp_path):
    store.replace("../_up *", spark.range(2))
    assert [path.name for path in tmp_path.iterdir()] == ["store"]
    assert store.tables() == ["../_up *"]
    assert store.read("../_up *").count() == 2


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    df = materialize(spark.range(3))
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", tempfile.gettempdir())
    assert all(checkpoint_dir in path for path in df.inputFiles())
    assert materialize(df) is df


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "rows")


def test_preferred_config_respects_user_settings_and_is_reverted_on_exit(spark):
    with preferring(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.sql.cbo.enabled": "true"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("spark.sql.cbo.enabled") == "true"
    assert spark.conf.get("spark.sql.cbo.enabled") == "false"


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]


def test_broker_options_are_read_from_session_config(spark):
    session = spark.newSession()
    # The address and credentials are dummy test values.
    settings = {
        "servers": "broker.example:9093",
        "name": "orders",
        "username": "app",
        "password": 'p"w',
    }
    for key, value in settings.items():
        session.conf.set(f"spark.orderlake.topic.{key}", value)
    topic = configured_topic(session)
    options = topic.source_options()
    assert options["kafka.sasl.jaas.config"].endswith(
        'required username="app" password="p\\"w";'
    )
    assert options["kafka.security.protocol"] == "SASL_SSL"
    assert options["startingOffsets"] == "earliest"
    assert options["maxOffsetsPerTrigger"] == "10000"
    assert options["failOnDataLoss"] == "true"
    assert settings["password"] not in repr(topic)


def test_topic_config_requires_exactly_one_topic_type():
    assert open_topic({"folder": "f", "batch_limit": "2"}) == FolderTopic(
        "f", batch_limit=2
    )
    assert (
        "kafka.sasl.mechanism"
        not in BrokerTopic("broker.example", "t").connection_options()
    )
    with pytest.raises(ValueError, match="exactly one"):
        open_topic({})


def test_kafka_records_map_to_message_schema_with_utc_timestamps(strained_spark):
    records_df = strained_spark.sql(
        "SELECT binary(null) key, binary('{}') value, 't' topic, 3 partition, 9L offset,"
        " timestamp'2025-03-09 02:30:00Z' timestamp, 1 timestampType"
    )
    messages_df = from_kafka_records(records_df)
    assert messages_df.schema.toNullable() == MESSAGE_SCHEMA
    assert collect_rows(messages_df) == [
        (9, 3, "t", None, b"{}", datetime(2025, 3, 9, 2, 30), 1)
    ]


def test_folder_topic_offsets_are_contiguous_across_sends(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    for num_partitions in (2, 3):
        topic.send(
            spark.range(6, numPartitions=num_partitions).select(
                lit(b"{}").alias("msg_value")
            )
        )
    expected = [
        (partition, offset)
        for partition, size in enumerate([5, 5, 2])
        for offset in range(size)
    ]
    assert_same_rows(topic.read(spark).select("msg_partition", "msg_offset"), expected)


def test_read_files_preserves_paths_and_includes_empty_files(spark, tmp_path):
    folder = tmp_path / "in box"
    files = {"a.json": "[\r\n]", "deep/b c+d%20é.json": "x", "deep/empty+.json": ""}
    files |= {"_b.json": "[]", "deep/.c.json": "é"}
    (folder / "deep").mkdir(parents=True)
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    assert_same_rows(read_files(spark, str(folder)), files.items())


def test_write_files_prevents_path_traversal_and_keeps_files_visible(spark, tmp_path):
    safe_path = "bulk_orders/date=2025-03-20/é a+.v2.json"
    files = {
        safe_path: "é",
        "../out.json": "1",
        "_hidden%41.json": "2",
        "/x//" + "é" * 300: "3",
    }
    folder = tmp_path / "in box"
    for _ in range(2):
        write_files(
            create_literal_df(spark, [*files.items(), ("x.gz", None)], FILES_SCHEMA),
            str(folder),
        )
    assert list(tmp_path.iterdir()) == [folder]
    assert (folder / safe_path).read_text() == "é"
    result_df = read_files(spark, str(folder)).select(
        original_path("file_path"), "file_text"
    )
    assert_same_rows(result_df, [*files.items(), ("x.gz", "")])


@pytest.mark.parametrize(
    ("layout", "text"),
    [
        ("array", '[{"n": 1},\n 7, {"n": 2, "s": []}]'),
        ("lines", '{"n": 1}\n\n7\n{"n": 2, "s": []}'),
    ],
)
def test_json_layouts_parse_identically_with_explicit_or_inferred_schema(
    spark, tmp_path, layout, text
):
    (tmp_path / "a.json").write_text(text)
    source = JsonSource(str(tmp_path), layout)
    assert_same_rows(source.read(spark, build_schema(n=LONG)), [[1], [None], [2]])
    assert_same_rows(source.read(spark), [(1, None), (None, None), (2, "[]")])


def test_manifest_resolves_files_and_folders_and_rejects_path_traversal(
    spark, tmp_path
):
    (tmp_path / "one.json").write_text("[]")
    manifest = tmp_path / "manifest.json"
    manifest.write_text(
        json.dumps([{"file": "one"}, {"file": "many"}, {"file": "one"}, {}, 3])
    )
    sources = read_manifest(spark, str(tmp_path))
    assert {name: Path(source.path).name for name, source in sources.items()} == {
        "one": "one.json",
        "many": "many",
    }
    manifest.write_text(json.dumps([{"file": "../elsewhere"}]))
    with pytest.raises(ValueError, match="outside"):
        read_manifest(spark, str(tmp_path))


@pytest.mark.parametrize(
    "text", [None, "", '[{"file": "a"}', '{"file": "a"}', '[{"file": "a"}, NaN]']
)
def test_malformed_manifest_yields_no_entries(text):
    assert parse_manifest(text) == {}
