"""Tests for the corpus pipeline. The secret in this file is fake."""

import pytest
from pyspark.sql.functions import raise_error

import corpus_pipeline
from orderlake.session import create_literal_df, run_concurrently
from orderlake.sources.filesystem import Location
from orderlake.sources.scratch import materialize
from tests.comparing import assert_same_rows, get_query_plan, collect_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    generate_text,
    with_placeholder_columns,
)

STAGES = dict(corpus_pipeline.STAGES)


def test_applies_all_stages_and_reuses_output_on_rerun(spark, tmp_path):
    passage = generate_text("passage", 60)
    long_text = generate_text("long", 4_000)
    texts = [
        f"{generate_text(0, 30)}. {passage}",
        "too short",
        long_text,
        f"{long_text} more",
        f"{generate_text(4, 30)}!{passage}?{generate_text(44, 30)}",
        f'{generate_text(5, 30)} token = "0123456789abcdef0123"',
        passage[: len(passage) // 2],
    ]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    plan_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    def read_stage(name):
        return spark.read.parquet(str(tmp_path / "out" / name))

    ids_per_stage = [
        {doc_id for (doc_id,) in collect_rows(read_stage(name).select("doc_id"))}
        for name in STAGES
    ]
    assert ids_per_stage == [
        {0, 2, 3, 4, 5, 6},
        {0, 2, 4, 5, 6},
        {0, 2, 4, 5},
        {0, 2, 4, 5},
        {0, 2, 4, 5},
    ]
    expected_texts = [
        texts[0],
        long_text,
        f"{generate_text(4, 30)}!?{generate_text(44, 30)}",
    ]
    expected_texts.append(f'{generate_text(5, 30)} token = "[REDACTED]"')
    assert_same_rows(
        read_stage("secret_scans"),
        make_documents_df(spark, expected_texts, [0, 2, 4, 5]),
    )
    assert plan_df.filter("doc_id = 2").count() > 1

    files = sorted((tmp_path / "out").rglob("*"))
    assert_same_rows(
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")), plan_df
    )
    assert sorted((tmp_path / "out").rglob("*")) == files


def test_failed_stage_is_cleaned_up_and_retried_on_rerun(spark, tmp_path, monkeypatch):
    scratch_files = []
    failures = [raise_error("the stage fails once")]

    def passthrough(spark, docs_df, data_dir):
        materialized_df = materialize(docs_df)
        scratch_files.append(materialized_df.inputFiles())
        return materialized_df

    def fail_once(spark, docs_df, data_dir):
        materialized_df = passthrough(spark, docs_df, data_dir)
        return (
            materialized_df.withColumn("text", failures.pop().cast("string"))
            if failures
            else materialized_df
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", passthrough), ("second", fail_once)]
    )
    docs_df = make_documents_df(spark, [generate_text(1, 20)])
    output_dir = tmp_path / "out"
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    with pytest.raises(Exception, match="the stage fails once"):
        corpus_pipeline.run(spark, str(tmp_path), str(output_dir))
    assert (output_dir / "first").exists() and not (output_dir / "second").exists()

    assert_same_rows(
        corpus_pipeline.run(spark, str(tmp_path), str(output_dir)), docs_df
    )
    assert len(scratch_files) == 3 and all(scratch_files)
    assert not any(
        Location(spark, file).exists()
        for stage_files in scratch_files
        for file in stage_files
    )


@pytest.fixture(scope="module")
def odd_results(spark):
    text = generate_text(1, 30)
    rows = [(None,) * 5, (1, "", "en", "a", 0), *[(2, text, None, None, None)] * 2]
    extra_columns = (
        "quality",
        "repeats",
        "identity",
        "new_text",
        "n_tokens",
        "fingerprint",
        "a.b",
    )
    docs_df = with_placeholder_columns(
        create_literal_df(spark, rows, DOCUMENTS_SCHEMA), *extra_columns
    )

    def make_task(stage):
        return lambda: (
            stage(spark, docs_df, ""),
            collect_rows(stage(spark, docs_df.limit(0), "")),
        )

    return docs_df, dict(
        zip(STAGES, run_concurrently(spark, map(make_task, STAGES.values())))
    )


@pytest.mark.parametrize(
    "name, rows",
    [
        ("quality_rules", [2, 3]),
        ("simhash_near_dedup", [1, 2]),
        ("suffix_array_dedup", [0, 1, 2, 3]),
        ("secret_scans", [0, 1, 2, 3]),
    ],
)
def test_stage_preserves_edge_case_rows_and_extra_columns(odd_results, name, rows):
    docs_df, results = odd_results
    result_df, empty_input_result = results[name]
    assert result_df.dtypes == docs_df.dtypes and empty_input_result == []
    assert_same_rows(result_df, [collect_rows(docs_df)[index] for index in rows])


def test_packing_assigns_one_slot_per_edge_case_row(odd_results):
    result_df, empty_input_result = odd_results[1]["packing"]
    assert_same_rows(result_df.select("doc_id"), [[None], [1], [2], [2]])
    assert empty_input_result == []


@pytest.mark.parametrize("name", ["suffix_array_dedup", "secret_scans"])
def test_stage_evaluates_python_udf_once(odd_results, name):
    unexecuted_df = odd_results[1][name][0].select("*")
    assert get_query_plan(unexecuted_df).count(") ArrowEvalPython") == 1
