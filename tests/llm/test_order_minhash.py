import random
import re
from collections import Counter
from itertools import combinations

import pytest

from orderlake.llm import queries
from orderlake.llm.order_minhash import (
    signature_to_hex,
    signature_similarity,
    order_minhash,
)
from orderlake.session import create_literal_df
from tests.comparing import get_query_plan, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    evaluate_on_texts,
    generate_text,
    load_sample_texts,
)


def estimate_similarities(spark, pairs, **minhash_kwargs):
    pairs_df = create_literal_df(spark, pairs, "one string, other string")
    similarity = signature_similarity(
        order_minhash("one", **minhash_kwargs), order_minhash("other", **minhash_kwargs)
    )
    return [value for (value,) in collect_rows(pairs_df.select(similarity))]


def collision_probability(text_a, text_b):
    """Return the fraction of occurrence-indexed k-mer pairs found in both texts in the same order."""

    def get_kmer_positions(text):
        words = text.split()
        occurrences = Counter()
        positions = {}
        for position, kmer in enumerate(zip(words, words[1:])):
            positions[kmer, occurrences[kmer]] = position
            occurrences[kmer] += 1
        return positions

    a = get_kmer_positions(text_a)
    b = get_kmer_positions(text_b)
    num_concordant = sum(
        (a[x] < a[y]) == (b[x] < b[y]) for x, y in combinations(a.keys() & b.keys(), 2)
    )
    return num_concordant / len(list(combinations(a.keys() | b.keys(), 2)))


def test_similarity_approximates_collision_probability(spark):
    pairs_by_kind = {
        "same": [],
        "ending": [],
        "swapped": [],
        "repeated": [],
        "unrelated": [],
    }
    for seed in range(12):
        a, b, c, d = (generate_text(f"{seed}{part}", 70) for part in "abcd")
        variants = [
            f"{a} {b} {c}",
            f"{a} {b} {d}",
            f"{c} {b} {a}",
            f"{a} {b} {c} " * 2,
            d,
        ]
        for pairs, variant in zip(pairs_by_kind.values(), variants):
            pairs.append((f"{a} {b} {c}", variant))
    estimates = iter(
        estimate_similarities(
            spark,
            [pair for pairs in pairs_by_kind.values() for pair in pairs],
            slots=256,
        )
    )
    for kind, pairs in pairs_by_kind.items():
        mean_error = sum(
            next(estimates) - collision_probability(*pair) for pair in pairs
        ) / len(pairs)
        assert abs(mean_error) < 0.04, kind


def test_similarity_decreases_with_edit_rate(spark):
    rng = random.Random(0)
    words = generate_text(1, 2_000).split()
    edited_texts = [
        " ".join(
            f"new{position}" if rng.random() < rate else w
            for position, w in enumerate(words)
        )
        for rate in (0, 0.02, 0.1, 0.3, 1)
    ]
    estimates = estimate_similarities(
        spark, [(" ".join(words), edited) for edited in edited_texts]
    )
    assert estimates == sorted(set(estimates), reverse=True) and (
        estimates[0],
        estimates[-1],
    ) == (1, 0)


def test_order_sensitivity_requires_multiple_kmers_per_slot(spark):
    a = generate_text(1, 300)
    b = generate_text(2, 300)
    assert estimate_similarities(spark, [(f"{a} {b}", f"{b} {a}")], picks=1)[0] > 0.95
    assert estimate_similarities(spark, [(f"{a} {b}", f"{b} {a}")], picks=3)[0] < 0.45


def test_text_without_spaces_is_compared_by_character(spark):
    text = "".join(map(chr, random.Random(0).choices(range(0x4E00, 0x5000), k=600)))
    assert 0.8 < estimate_similarities(spark, [(text, text[:100] + text[105:])])[0]


def test_edge_case_texts_have_full_length_signatures(spark):
    long_text = generate_text(1, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 50_000,
        "a " * 100,
        long_text,
        long_text,
        f"{long_text} {generate_text(2, 50_000)}",
    ]
    signatures = evaluate_on_texts(
        spark, signature_to_hex(order_minhash("text")), texts
    )
    assert all(re.fullmatch("[0-9a-f]{512}", signature) for signature in signatures)
    assert (
        signatures[0] == signatures[1] == signatures[2]
        and signatures[-3] == signatures[-2]
    )
    assert len(set(signatures)) == len(texts) - 3
    assert evaluate_on_texts(spark, order_minhash("text"), []) == []
    with pytest.raises(ValueError):
        order_minhash("text", slots=0)


def test_signature_plan_has_no_python_udf_or_shuffle(spark, sample_tables):
    docs_df = spark.read.parquet(f"{sample_tables}/documents.parquet")
    assert not re.search(
        "Python|Arrow|Exchange", get_query_plan(docs_df.select(order_minhash("text")))
    )


def test_query_assigns_same_fingerprint_to_duplicates(spark, sample_tables):
    texts = load_sample_texts(sample_tables)
    fingerprints = dict(collect_rows(queries.order_fingerprints(spark, sample_tables)))
    assert len({(text, fingerprints[doc_id]) for doc_id, text in texts.items()}) == len(
        {*texts.values()}
    )
