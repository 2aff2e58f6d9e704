import random
import re
from itertools import combinations

import pytest
import xxhash

from orderlake.llm import queries
from orderlake.llm.simhash import (
    drop_near_duplicates,
    label_near_duplicates,
    near_duplicate_edges,
    simhash,
)
from orderlake.session import create_literal_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    evaluate_on_texts,
    make_documents_df,
    generate_text,
    load_sample_texts,
    with_placeholder_columns,
)

ALL_BITS = (1 << 64) - 1


def brute_force(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingle_starts = range(max(len(words) - 2, min(len(words), 1)))
    hashes = (
        xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42)
        for i in shingle_starts
    )
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in bit_columns), 2
    )


def hamming_distance(left, right):
    return ((left ^ right) & ALL_BITS).bit_count()


def find_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        return node if parent[node] == node else find_root(parent[node])

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def test_fingerprints_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "A b",
        "a b c",
        "a b c d",
        "É é",
        "a b " * 9,
        generate_text(1, 70_000),
    ]
    fingerprints = evaluate_on_texts(spark, simhash("text"), texts)
    assert [value & ALL_BITS for value in fingerprints] == list(map(brute_force, texts))


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_edges_are_within_radius_and_connect_all_near_duplicates(spark, radius):
    rng, fingerprints = random.Random(radius), []
    for fingerprint in (0, ALL_BITS, rng.getrandbits(64)):
        for _ in range(60):
            for bit in rng.sample([*range(14), 63], rng.randint(0, 5)):
                fingerprint ^= 1 << bit
            fingerprints.append(fingerprint - (fingerprint >> 63 << 64))
    edges = collect_rows(
        near_duplicate_edges(
            create_literal_df(spark, zip(fingerprints), "fingerprint long"), radius
        )
    )
    near_pairs = [
        pair
        for pair in combinations(set(fingerprints), 2)
        if hamming_distance(*pair) <= radius
    ]
    assert len(set(edges)) == len(edges) and all(
        hamming_distance(*pair) <= radius for pair in edges
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, near_pairs
    )


def test_edge_cases_are_labelled_and_deduplicated(strained_spark):
    long_text = generate_text(1, 5_000)
    hot_text = generate_text(2, 30)
    unique_text = generate_text(3, 30)
    duplicate_text = generate_text(4, 30)
    rows = [
        (9, long_text, 8),
        (8, f"{long_text} more", 8),
        (None, long_text.replace("k", "K"), 8),
    ]
    rows += [
        (3, None, 2),
        (2, " ", 2),
        (4, "", 2),
        (None, unique_text, None),
        *[(5, duplicate_text, 5)] * 2,
    ]
    rows += [(n, hot_text, 100) for n in range(100, 400)]
    ids, texts, component_ids = zip(*rows)
    docs = make_documents_df(strained_spark, texts, ids)
    docs = with_placeholder_columns(
        docs, "fingerprint", "group", "member", "identity", "a.b"
    )

    labels_df = label_near_duplicates(docs).select("doc_id", "component_id")
    assert_same_rows(labels_df, zip(ids, component_ids))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [
        (8, f"{long_text} more"),
        (2, " "),
        (None, unique_text),
        (5, duplicate_text),
        (100, hot_text),
    ]
    assert_same_rows(deduped_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(label_near_duplicates(make_documents_df(spark, []))) == []


def test_query_matches_brute_force_on_sample_data(spark, sample_tables):
    fingerprints = {
        doc_id: brute_force(text)
        for doc_id, text in load_sample_texts(sample_tables).items()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    component_ids = find_connected_components(fingerprints, edges)
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_same_rows(queries.near_duplicate_groups(spark, sample_tables), expected)
