import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count_if, expr

from orderlake.crosscheck import sql_for
from orderlake.llm import queries
from orderlake.llm.quality import (
    BetaPrior,
    extract_host,
    evaluate_documents,
    text_metrics,
)
from tests.comparing import assert_same_rows, get_query_plan, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    evaluate_on_texts,
    make_documents_df,
    generate_text,
    with_placeholder_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return [
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "a\n", "é\t", "#| ", "\n", " \r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 80))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 5,
        "a " * 6,
        "word " * 100_000,
        generate_text(1, 60_000) * 2,
    ]
    actual = evaluate_on_texts(spark, text_metrics("text"), texts)
    assert [list(row.values())[:5] for row in actual] == [
        brute_force_metrics(t or "") for t in texts
    ]


def test_each_rule_triggers_just_past_its_threshold(spark):
    five_gram = generate_text("five", 5)
    cases = {
        generate_text(1, 10): [],
        generate_text(1, 9): ["too_short"],
        None: ["too_short"],
        f"{five_gram} {generate_text(2, 40)} {five_gram}": [],
        f"{five_gram} {generate_text(2, 39)} {five_gram}": ["repetitive"],
        generate_text(3, 20) + "#####": [],
        generate_text(3, 20) + "######": ["symbol_heavy"],
        generate_text(4, 20) + "\nmenu" * 3: [],
        generate_text(4, 20) + "\nmenu" * 4: ["duplicate_lines"],
        generate_text(5, 20).upper(): ["shouting"],
        generate_text(6, 5) + " echo" * 5: [],
        " ".join(f"{word} {word}" for word in generate_text(6, 5).split()): [
            "stuttering"
        ],
    }
    evaluated_df = evaluate_documents(make_documents_df(spark, cases)).select(
        "text", "quality"
    )
    quality_by_text = {text: quality for text, quality in collect_rows(evaluated_df)}
    assert {
        text: quality["failed_rules"] for text, quality in quality_by_text.items()
    } == cases
    assert all(
        quality["kept"] == (not cases[text])
        for text, quality in quality_by_text.items()
    )


def test_host_filter_rejects_clean_documents_only_with_sufficient_evidence(
    strained_spark,
):
    host_counts = {f"good{n}.example": (2, 38) for n in range(12)}
    host_counts |= {
        "https://WWW.Spam.example/a": (54, 6),
        "unlucky.example": (2, 1),
        None: (30, 1),
    }
    host_counts |= {"huge.example": (20, 380)}
    sources = [host for host, counts in host_counts.items() for _ in range(sum(counts))]
    texts = [
        t
        for failing, passing in host_counts.values()
        for t in ["junk"] * failing + [generate_text(1, 20)] * passing
    ]
    evaluated_df = evaluate_documents(
        make_documents_df(strained_spark, texts, sources=sources)
    ).select("quality.*")
    host_stats_df = evaluated_df.groupBy("host").agg(
        count_if("kept"), F.max("host_failure_rate")
    )
    kept_counts, failure_rates = (
        {row[0]: row[n] for row in collect_rows(host_stats_df)} for n in (1, 2)
    )

    assert (
        kept_counts["spam.example"],
        kept_counts["unlucky.example"],
        kept_counts[None],
    ) == (0, 1, 1)
    assert (kept_counts["good0.example"], kept_counts["huge.example"]) == (38, 380)
    assert (
        failure_rates["unlucky.example"]
        < 0.5
        < 0.85
        < failure_rates["spam.example"]
        < 0.9
    )
    assert failure_rates[None] is None


def test_beta_prior_recovers_true_parameters():
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 20_000)
    rates = rng.binomial(sizes, rng.beta(3, 12, len(sizes))) / sizes
    prior = BetaPrior.from_moments(rates.mean(), rates.var(ddof=1), (1 / sizes).mean())
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 15), rel=0.1)


def test_extracts_host_from_urls_and_source_names(spark):
    cases = {
        "HTTP://me@www.A.example:80/x?y": "a.example",
        "src1": "src1",
        " ": None,
        None: None,
    }
    assert evaluate_on_texts(spark, extract_host("text"), cases) == list(cases.values())


def test_preserves_extra_columns_regardless_of_name(spark):
    extra_columns = (
        "host",
        "kept",
        "n_words",
        "quality_host",
        "QUALITY_OWN",
        "rate",
        "a.b",
    )
    docs_df = with_placeholder_columns(
        make_documents_df(spark, [generate_text(1, 20), None]), *extra_columns
    )
    assert_same_rows(evaluate_documents(docs_df).drop("quality"), docs_df)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(evaluate_documents(make_documents_df(spark, []))) == []


def test_metrics_plan_has_no_python_udf_or_shuffle(spark, sample_tables):
    docs_df = spark.read.parquet(f"{sample_tables}/documents.parquet")
    assert not re.search(
        "Python|Arrow|Exchange", get_query_plan(docs_df.select(text_metrics("text")))
    )


def test_query_matches_reference_sql_and_labels(spark, sample_tables):
    verdicts_df = queries.quality_verdicts(spark, sample_tables)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_tables}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql_for("text_metrics"))
        assert_same_rows(verdicts_df.select(expected.columns), expected.fetchall())

    labelled_df = verdicts_df.join(
        spark.read.parquet(f"{sample_tables}/labels.parquet"), "doc_id"
    )
    retention_df = (
        labelled_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(avg(expr("int(kept)")))
    )
    retention_rates = dict(collect_rows(retention_df))
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.1
