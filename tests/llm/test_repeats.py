import hashlib
import math
import re
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.llm import queries, repeats, suffix_arrays
from orderlake.llm.repeats import (
    FAN_OUT,
    SuffixIndex,
    group_sizes,
    plan_layout,
    remove_repeats,
)
from orderlake.llm.suffix_arrays import (
    IndexLayout,
    LeveledSuffixIndex,
    Suffixes,
    iter_anchored_suffixes,
    build_suffix_array,
)
from orderlake.llm.workers import utf8_bytes
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    load_sample_texts,
    with_placeholder_columns,
)


def brute_force_repeat_masks(ids, texts, window=50) -> list[bytearray]:
    """Return a byte mask per text, marking windows that also occur in a lower-ID document."""
    ranks = [math.inf if doc_id is None else doc_id for doc_id in ids]
    contents = [
        text if isinstance(text, bytes) else (text or "").encode() for text in texts
    ]
    min_ranks = {}
    for rank, content in sorted(zip(ranks, contents), reverse=True):
        min_ranks.update(
            (content[i : i + window], rank) for i in range(len(content) - window + 1)
        )
    masks = [bytearray(len(content)) for content in contents]
    for rank, content, mask in zip(ranks, contents, masks):
        for i in range(len(content) - window + 1):
            if min_ranks[content[i : i + window]] < rank:
                mask[i : i + window] = b"\1" * window
    return masks


def expected_rows(ids, texts, window=50):
    for doc_id, text, mask in zip(
        ids, texts, brute_force_repeat_masks(ids, texts, window)
    ):
        kept_bytes = bytes(
            byte
            for byte, is_repeat in zip((text or "").encode(), mask)
            if not is_repeat
        )
        yield doc_id, kept_bytes, str(
            [match.span() for match in re.finditer(b"\1+", mask)]
        )


def actual_rows(deduped_df):
    for doc_id, result in collect_rows(deduped_df.select("doc_id", "repeats")):
        yield doc_id, result["kept"], str(
            [tuple(span.values()) for span in result["removed"]]
        )


def get_suffixes(doc_id, content, layout):
    keys = np.array([doc_id]), np.array([0])
    return list(iter_anchored_suffixes(*utf8_bytes(pa.array([content])), *keys, layout))


@settings(max_examples=150, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"abcabcab" * 3]), max_size=40)
    ),
    window=st.sampled_from([2, 3, 8, 17, 50, 90]),
    all_hot=st.booleans(),
    rng=st.randoms(),
)
def test_leveled_index_matches_brute_force_in_any_insertion_order(
    texts, window, all_hot, rng
):
    texts = [b"".join(fragments) for fragments in texts]
    layout = IndexLayout(window, shards=2)
    if all_hot:
        parts = (part for text in texts for part in get_suffixes(0, text, layout))
        layout = IndexLayout(
            window, 2, [seed for part in parts for seed in part.seed_hashes(layout)]
        )
    shard_indexes = [LeveledSuffixIndex(layout), LeveledSuffixIndex(layout)]
    masks = [bytearray(len(text)) for text in texts]
    for doc_id in rng.sample(range(len(texts)), len(texts)):
        for part in get_suffixes(doc_id, texts[doc_id], layout):
            for shard in set(part.shard):
                batch = Suffixes.unpack(part[part.shard == shard].pack(), layout)
                for span in (
                    shard_indexes[shard].add(build_suffix_array([batch])).to_pylist()
                ):
                    start, end = span["start"], span["end"]
                    masks[span["doc"]][start:end] = b"\1" * (end - start)
    assert masks == brute_force_repeat_masks(range(len(texts)), texts, window)


def test_levels_merge_like_a_binary_counter_and_stay_sorted():
    index = LeveledSuffixIndex(IndexLayout(50))
    for doc_id in range(11):
        index.add(
            build_suffix_array(
                get_suffixes(doc_id, generate_text(doc_id, 60), index.layout)
            )
        )
    assert sorted(index.levels) == [1, 2, 8]
    for level in index.levels.values():
        assert list(level.ahead) == sorted(level.ahead)


def test_merging_levels_deduplicates_suffixes():
    index = LeveledSuffixIndex(IndexLayout(50))
    for doc_id in range(16):
        index.add(
            build_suffix_array(
                get_suffixes(doc_id, generate_text(0, 200), index.layout)
            )
        )
    assert set(index.levels[16].doc) == {0}


@pytest.mark.parametrize("shards", [8, 1000])
def test_pack_and_unpack_passes_are_bounded_regardless_of_shard_count(
    monkeypatch, shards
):
    layout = IndexLayout(50, shards)
    block = build_suffix_array(get_suffixes(1, generate_text("block", 50_000), layout))
    covered_spy = Mock(wraps=suffix_arrays._covered)
    monkeypatch.setattr(suffix_arrays, "_covered", covered_spy)

    packed_shards = repeats._split_by_shard_group(block, repeats._EMPTY_SPANS, 1)
    assert packed_shards["shard"].to_pylist() == list(range(shards))
    assert covered_spy.call_count <= 8
    parts = list(Suffixes.unpack_parts(packed_shards["suffixes"].to_pylist(), layout))
    assert covered_spy.call_count <= 16
    expected = block[np.argsort(block.shard, kind="stable")]
    for name, column in vars(expected).items():
        assert np.array_equal(
            np.concatenate([getattr(part, name) for part in parts]), column
        )


@given(
    st.lists(st.text("\0aé", max_size=12).map(str.encode)),
    st.sampled_from([1, 7, 8, 24]),
)
def test_suffix_sort_compares_all_bytes_and_is_stable(strings, width):
    strings = np.array(strings, f"S{width}")
    assert np.array_equal(
        suffix_arrays._stable_argsort(strings), np.argsort(strings, kind="stable")
    )


def test_edge_cases_match_brute_force(strained_spark):
    passage = generate_text("shared", 40)
    unique_text = generate_text("own", 30)
    window_text = generate_text("edge", 20).encode()
    window_text = window_text.decode("ascii", "ignore")[:50]
    rows = [
        (5, f"A{passage}B"),
        (3, f"C{passage}D"),
        (9, f"{unique_text} {unique_text}"),
        (10, f"<{window_text}>"),
        (11, f"({window_text})"),
        (12, f"[{window_text[:49]}]"),
        (13, window_text[:25]),
        (14, window_text[25:]),
        (20, generate_text("twice", 30)),
        (20, generate_text("twice", 30)),
        (21, f"{passage} {generate_text('left', 9)}"),
        (21, f"{generate_text('right', 70)} {passage}"),
        (None, f"{passage} {generate_text('null', 30)}"),
        (None, generate_text("null", 30)),
        (-7, "a" * 300),
        (30, "b" + "a" * 70_000 + "b"),
        (31, generate_text("long", 30_000)),
        (32, generate_text("long", 20_000) + passage + generate_text("tail", 10)),
        *((40 + i, text and text * 3) for i, text in enumerate(EDGE_CASE_TEXTS * 2)),
    ]
    ids, texts = zip(*rows)
    docs = make_documents_df(strained_spark, texts, ids).repartition(5)
    deduped_df = remove_repeats(docs, as_bytes=True, batch_suffixes=1)
    assert_same_rows(actual_rows(deduped_df), expected_rows(ids, texts))


def test_hot_seed_is_spread_across_shards_without_changing_results(spark):
    boilerplate = generate_text("boilerplate", 6)
    texts = [
        f"{generate_text(n, 5)} {boilerplate} {generate_text(-n, 5)}"
        for n in range(1, 1500)
    ]
    docs = make_documents_df(spark, texts)
    size = sum(map(len, texts))

    def get_max_shard_fraction(layout):
        shards = [
            part.shard for text in texts for part in get_suffixes(0, text, layout)
        ]
        return np.bincount(np.concatenate(shards)).max() / sum(map(len, shards))

    layout = plan_layout(docs, size, size, 50, shard_bytes=12_000)
    assert layout.hot_seeds
    assert get_max_shard_fraction(layout) < 0.5 * get_max_shard_fraction(
        IndexLayout(50, layout.shards)
    )
    deduped_df = remove_repeats(
        docs, as_bytes=True, shard_bytes=12_000, batch_suffixes=100
    )
    assert_same_rows(actual_rows(deduped_df), expected_rows(range(len(texts)), texts))


@given(st.integers(1, 1 << 30), st.integers(2, FAN_OUT))
def test_group_sizes_respect_fan_out_limit(shards, fan_out):
    sizes = group_sizes(shards, fan_out)
    assert sizes[-1] == 1
    assert all(
        parent_size <= fan_out * child_size
        for parent_size, child_size in zip([shards, *sizes], sizes)
    )
    assert len(sizes) == 1 or fan_out ** (len(sizes) - 1) < shards


@pytest.mark.parametrize("fan_out, most_tasks", [(5, 100), (3, 4)])
def test_multi_stage_shuffle_matches_brute_force(
    spark, monkeypatch, fan_out, most_tasks
):
    monkeypatch.setattr(repeats, "MAX_TASKS", most_tasks)
    texts = [
        f"{generate_text(n, 20)} {generate_text(f'shared{n % 90}', 12)} {generate_text(-n, 5)}"
        for n in range(300)
    ]
    texts += [texts[7]] * 150 + EDGE_CASE_TEXTS
    docs = make_documents_df(spark, texts).repartition(7)
    deduped_df = remove_repeats(docs, as_bytes=True, shard_bytes=6_000, fan_out=fan_out)
    assert_same_rows(actual_rows(deduped_df), expected_rows(range(len(texts)), texts))


def test_text_output_drops_characters_split_by_a_removed_span(spark):
    passage = generate_text("shared", 20)
    docs = make_documents_df(spark, [f"é{passage}é", f"start ©{passage}è end"])
    deduped_df = remove_repeats(docs).filter("doc_id = 1").select("repeats.kept")
    assert_same_rows(deduped_df, [["start  end"]])


def test_extra_columns_pass_through_without_name_collisions(spark):
    names = (
        "doc",
        "variant",
        "spans",
        "repeats_doc",
        "REPEATS_SPANS",
        "a.b",
        "shard",
        "start",
    )
    docs = with_placeholder_columns(
        make_documents_df(spark, [generate_text(1, 20)] * 2), *names
    )
    assert_same_rows(remove_repeats(docs).drop("repeats"), docs)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(remove_repeats(make_documents_df(spark, []))) == []


def test_incremental_index_updates_match_full_corpus_result(spark, tmp_path):
    texts = [
        f"{generate_text(n, 12)} {generate_text(f'shared{n % 7}', 15)}"
        for n in range(20)
    ]
    docs = make_documents_df(spark, texts)
    folder = str(tmp_path / "index")
    SuffixIndex.create(folder, docs, final_bytes=1 << 20)
    actual, levels = [], []
    for start_id in range(0, 20, 4):
        index = SuffixIndex(spark, folder)
        actual += actual_rows(
            index.add(docs.filter(docs.doc_id.between(start_id, start_id + 3)), True)
        )
        levels.append(index.levels())
    assert levels == [[1], [2], [3, 2], [4], [5, 4]]
    assert_same_rows(actual, expected_rows(range(20), texts))
    with pytest.raises(FileExistsError):
        SuffixIndex.create(folder, docs, final_bytes=1)


def test_query_matches_brute_force_on_sample_data(spark, sample_tables):
    texts = load_sample_texts(sample_tables)
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            spans.count("("),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, kept_bytes, spans in expected_rows(texts, texts.values())
        for size in [len(texts[doc_id].encode())]
    ]
    assert_same_rows(queries.repeated_passages(spark, sample_tables), expected)
