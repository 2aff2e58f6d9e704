import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from orderlake.llm import queries
from orderlake.llm.packing import optimal_boundaries, pack, padded_batches
from orderlake.session import create_literal_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import with_placeholder_columns

LENGTHS_SCHEMA = "doc_id long, n_tokens long"
TOKENS_SCHEMA = "doc_id long, ids array<int>"


def padding(histogram, boundaries):
    return sum(
        n * (min(b for b in boundaries if b >= length) - length)
        for length, n in histogram.items()
    )


@given(
    st.dictionaries(
        st.integers(1, 60), st.integers(1, 10**12), min_size=1, max_size=11
    ),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, num_buckets):
    *shorter, longest = sorted(histogram)
    candidates = combinations(shorter, min(num_buckets - 1, len(shorter)))
    boundaries = optimal_boundaries(histogram, num_buckets)
    assert boundaries == sorted(set(boundaries)) and len(boundaries) <= num_buckets
    assert padding(histogram, boundaries) == min(
        padding(histogram, [*c, longest]) for c in candidates
    )


def test_tie_break_prefers_lower_boundary():
    assert optimal_boundaries({1: 1, 2: 1, 3: 1}, 2) == [1, 3]


def test_pack_assigns_each_token_once_and_fills_batches(spark, strained_spark):
    rng = random.Random(0)
    rows = [(n, rng.randint(1, 150)) for n in range(400)] + [
        (n, 17) for n in range(400, 900)
    ]
    rows += [(1, 64), (1, 64), (None, 5), (None, 5)]
    rows += [(901, None), (902, 0), (903, -4), (904, 10_000)]
    lengths_df = with_placeholder_columns(
        create_literal_df(spark, rows, LENGTHS_SCHEMA), "bucket", "rank", "count"
    )
    plan = pack(lengths_df, max_length=64, buckets=4, token_budget=256).collect()

    expected_chunks = [
        (i, s, min(64, n - s)) for i, n in rows for s in range(0, n or 0, 64)
    ]
    assert Counter(row[:3] for row in plan) == Counter(expected_chunks)
    histogram = Counter(size for *_, size in expected_chunks)
    assert sum(row.padding for row in plan) == padding(
        histogram, optimal_boundaries(histogram, 4)
    )

    batches = defaultdict(list)
    for row in plan:
        batches[row.batch_id].append(row)
    assert sorted(batches) == list(range(len(batches)))
    partial_batch_counts = Counter()
    for batch_rows in batches.values():
        (length,) = {row.padded_length for row in batch_rows}
        assert sorted(row.slot for row in batch_rows) == list(range(len(batch_rows)))
        assert length * len(batch_rows) <= 256
        partial_batch_counts[length] += length * (len(batch_rows) + 1) <= 256
    assert len(partial_batch_counts) == 4 and max(partial_batch_counts.values()) <= 1

    other_session = strained_spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    other_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_same_rows(
        pack(create_literal_df(other_session, rows[::-1], LENGTHS_SCHEMA), 64, 4, 256),
        plan,
    )


def test_padded_batches_match_plan_and_contain_each_token_once(strained_spark):
    rng = random.Random(1)
    rows = [(n, rng.choices(range(1, 999), k=rng.randint(1, 150))) for n in range(200)]
    rows += [(7, [1, 2]), (7, [1, 2]), (7, [3, 4]), (None, [5]), (300, None), (301, [])]
    rows += [(302, list(range(1, 20_000)))]
    tokens_df = with_placeholder_columns(
        create_literal_df(strained_spark, rows, TOKENS_SCHEMA), "slot", "n_tokens"
    )
    batches = padded_batches(
        tokens_df, 0, max_length=64, buckets=4, token_budget=256
    ).collect()

    assignments, actual_chunks = [], Counter()
    for batch in batches:
        sequences = zip(
            batch.doc_ids, batch.token_starts, batch.lengths, batch.input_ids
        )
        for slot, (doc_id, start, length, ids) in enumerate(sequences):
            assert ids[length:] == [0] * (batch.padded_length - length)
            assignments.append((doc_id, start, length, batch.batch_id, slot))
            actual_chunks[doc_id, start, *ids[:length]] += 1
    doc_lengths = [(doc_id, len(ids or ())) for doc_id, ids in rows]
    expected_chunks = (
        (i, s, *ids[s : s + 64])
        for i, ids in rows
        for s in range(0, len(ids or ()), 64)
    )
    assert actual_chunks == Counter(expected_chunks)
    plan_df = pack(
        create_literal_df(strained_spark, doc_lengths, LENGTHS_SCHEMA), 64, 4, 256
    )
    assert_same_rows(
        plan_df.select("doc_id", "token_start", "n_tokens", "batch_id", "slot"),
        assignments,
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(
            padded_batches(create_literal_df(spark, [], TOKENS_SCHEMA), pad_id=0)
        )
        == []
    )
    assert collect_rows(pack(create_literal_df(spark, [], LENGTHS_SCHEMA))) == []


def test_rejects_token_budget_below_max_length(spark):
    with pytest.raises(ValueError):
        pack(
            create_literal_df(spark, [], LENGTHS_SCHEMA), max_length=64, token_budget=63
        )


def test_packs_sample_with_low_padding_ratio(spark, sample_tables):
    plan_df = queries.packed_batches(spark, sample_tables)
    ratio_expr = F.sum("padding") / F.sum("padded_length")
    ((num_documents, padding_ratio),) = collect_rows(
        plan_df.agg(count_distinct("doc_id"), ratio_expr)
    )
    assert num_documents == queries.read_documents(spark, sample_tables).count()
    assert 0 < padding_ratio < 0.12
