import hashlib
import json
import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from orderlake.llm import queries, vocabulary
from orderlake.llm.bpe import BytePairCodec, BytePairTokenizer, merge_symbols
from orderlake.llm.token_files import read_token_files, write_token_files
from orderlake.llm.vocabulary import (
    TOKEN_IDS,
    Vocabulary,
    default_tokenizer_path,
    token_count,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    evaluate_on_texts,
    make_documents_df,
    generate_text,
    load_sample_texts,
    with_placeholder_columns,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>.",
    "ab" * 20_000,
]
TEXT_FRAGMENTS = [
    *filter(None, EDGE_CASE_TEXTS),
    " ",
    "  ",
    "\n",
    ",",
    ".",
    "'s",
    "é",
    "A",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    definition = Path(os.environ["TOKENIZER_DIR"], request.param).read_text()
    return (
        Tokenizer.from_str(definition),
        Vocabulary(definition),
        BytePairTokenizer(definition),
    )


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_tokenizer_path())


def encode_texts(tokenizer, texts):
    texts = [text or "" for text in texts]
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    assert merge_symbols([1, 2, 3], {(1, 2): (5, 12), (2, 3): (4, 23)}) == [1, 23]
    assert merge_symbols([1, 1, 1], {(1, 1): (0, 11)}) == [11, 1]
    assert merge_symbols([1] * 5, {(1, 1): (0, 2), (2, 2): (1, 4), (4, 1): (2, 5)}) == [
        5
    ]
    assert merge_symbols([], {}) == []


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4)).map("".join),
        min_size=1,
    )
)
def test_encoding_and_decoding_match_reference_tokenizer(encoders, texts):
    reference, memoized, bpe_tokenizer = encoders
    expected = encode_texts(reference, texts)
    assert memoized.encode(pa.array(texts)).to_pylist() == expected
    assert bpe_tokenizer.encode(pa.array(texts)).to_pylist() == expected
    decoded = bpe_tokenizer.decode(pa.array(expected, TOKEN_IDS)).to_pylist()
    assert decoded == reference.decode_batch(expected, skip_special_tokens=False)


@settings(max_examples=100, deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 300) | st.integers(49_000, 51_000)), min_size=2)
)
def test_decoding_arbitrary_ids_matches_reference_tokenizer(encoders, sequences):
    reference, _, bpe_tokenizer = encoders
    decoded = bpe_tokenizer.decode(pa.array(sequences, TOKEN_IDS)[1:]).to_pylist()
    assert decoded == reference.decode_batch(sequences[1:], skip_special_tokens=False)


def test_full_cache_evicts_entries_without_changing_results(library, monkeypatch):
    monkeypatch.setattr(vocabulary, "MEMO_BYTES", 2_000)
    memoized = Vocabulary(library.to_str())
    for seed in range(5):
        texts = [generate_text(seed, 200), generate_text(0, 50)]
        assert memoized.encode(pa.array(texts)).to_pylist() == encode_texts(
            library, texts
        )
    assert len(memoized.memo.chunks) < 300


def test_texts_are_not_split_when_tokens_can_span_words():
    definition = json.loads(
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    )
    definition["pre_tokenizer"] |= {"use_regex": False, "add_prefix_space": True}
    definition = json.dumps(definition)
    texts = ["a, b.\nc d", ""]
    expected = encode_texts(Tokenizer.from_str(definition), texts)
    assert Vocabulary(definition).encode(pa.array(texts)).to_pylist() == expected
    assert BytePairTokenizer(definition).encode(pa.array(texts)).to_pylist() == expected


def test_rejects_unsupported_tokenizer_settings(library):
    definition = json.loads(library.to_str())
    definition["model"]["byte_fallback"] = True
    with pytest.raises(ValueError, match="byte_fallback"):
        BytePairTokenizer(json.dumps(definition))


def test_column_functions_handle_edge_case_texts(spark, library):
    codec = BytePairCodec(spark)
    expected = encode_texts(library, TEXTS * 2)
    assert evaluate_on_texts(spark, codec.encode("text"), TEXTS * 2) == expected
    assert evaluate_on_texts(spark, token_count("text"), TEXTS * 2) == list(
        map(len, expected)
    )
    assert evaluate_on_texts(spark, codec.round_trip("text"), []) == []


def test_byte_level_bpe_round_trip_is_lossless(spark):
    codec = BytePairCodec(spark, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    assert evaluate_on_texts(spark, codec.decode(codec.encode("text")), TEXTS) == [
        t or "" for t in TEXTS
    ]


def test_token_files_can_be_memory_mapped_without_spark(spark, library, tmp_path):
    texts = [*TEXTS, *(generate_text(n, 30) for n in range(30))]
    ids = [1000 - 37 * i for i in range(len(texts))]
    folder = tmp_path / "a dataset é"
    docs = with_placeholder_columns(
        make_documents_df(spark, texts, ids), "shard", "start", "ids", "name"
    )
    shards = (
        write_token_files(docs, str(folder), end_id=7, shards=4)
        .orderBy("shard")
        .collect()
    )

    expected = [
        [*doc_tokens, 7] for doc_tokens in reversed(encode_texts(library, texts))
    ]
    tokens, offsets, doc_ids = [], [], []
    for shard in shards:
        assert shard.base == len(tokens)
        tokens += np.memmap(folder / f"{shard.name}.tokens", "<u2", "r").tolist()
        offsets += (
            shard.base + np.fromfile(folder / f"{shard.name}.offsets", "<u8")[:-1]
        ).tolist()
        doc_ids += np.fromfile(folder / f"{shard.name}.docs", "<i8").tolist()
    assert len(shards) == 4 and doc_ids == sorted(ids)
    assert tokens == [token for doc_tokens in expected for token in doc_tokens]
    assert [*offsets, len(tokens)] == list(accumulate(map(len, expected), initial=0))
    stored_rows = sorted(collect_rows(read_token_files(spark, str(folder))))
    assert stored_rows == list(zip(doc_ids, offsets, map(len, expected), expected))

    with pytest.raises(FileExistsError):
        write_token_files(docs, str(folder), end_id=7)
    os.truncate(folder / f"{shards[0].name}.tokens", 2)
    with pytest.raises(PythonException, match="don't match the manifest"):
        read_token_files(spark, str(folder)).collect()


def test_token_files_preserve_large_token_ids_null_doc_ids_and_duplicates(
    spark, library, tmp_path
):
    docs = make_documents_df(spark, ["a", "a", None], ids=[4, 4, None])
    manifest = write_token_files(docs, str(tmp_path), end_id=70_000)
    ((token_id,),) = encode_texts(library, ["a"])
    assert {shard.dtype for shard in manifest.collect()} == {"<u4"}
    stored_rows = sorted(
        collect_rows(read_token_files(spark, str(tmp_path))), key=lambda row: row[1]
    )
    assert stored_rows == [
        (None, 0, 1, [70_000]),
        (4, 1, 2, [token_id, 70_000]),
        (4, 3, 2, [token_id, 70_000]),
    ]


def test_empty_input_writes_empty_dataset(spark, tmp_path):
    assert (
        collect_rows(
            write_token_files(make_documents_df(spark, []), str(tmp_path), end_id=2)
        )
        == []
    )
    assert collect_rows(read_token_files(spark, str(tmp_path))) == []


def test_queries_match_reference_tokenizer_on_sample_data(
    spark, library, sample_tables
):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    texts = load_sample_texts(sample_tables)
    expected_round_trips = []
    expected_offsets = []
    offset = 0
    for doc_id, ids in zip(texts, encode_texts(library, texts.values())):
        decoded = library.decode(ids, skip_special_tokens=False)
        expected_round_trips.append(
            (doc_id, len(ids), hash_text(" ".join(map(str, ids))), hash_text(decoded))
        )
        expected_offsets.append(
            (doc_id, offset, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
        )
        offset += len(ids) + 1
    assert_same_rows(
        queries.byte_pair_round_trip(spark, sample_tables), expected_round_trips
    )
    assert_same_rows(queries.token_file_offsets(spark, sample_tables), expected_offsets)
