"""Broadcast tokenizers to executors and cache encodings so each distinct word is encoded once.

Most words in a corpus are repeats. Each block of texts is split at boundaries no token can span,
Arrow deduplicates the chunks, and only those missing from the worker's cache are encoded. The
result is identical to encoding each text whole.
"""

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from orderlake.llm.columns import text_or_empty
from orderlake.llm.workers import apply_arrow_udf, utf8_bytes
from orderlake.sources.filesystem import Location

DEFAULT_TOKENIZER = "word_bpe_49k.json"
MAX_TOKENIZER_BYTES = 64 << 20
MEMO_BYTES = 48 << 20

TOKEN_IDS = pa.list_(pa.int32())

_CHUNKS_PER_BATCH = 4096

# Steps for which ``_split_into_chunks`` leaves the tokens unchanged: the published word-splitting
# patterns, and normalizers that operate per character or on runs of whitespace.
_CHUNK_SAFE_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


def _build_byte_mask(pattern: bytes) -> np.ndarray:
    return np.array([bool(re.match(pattern, bytes([byte]))) for byte in range(256)])


_SPACE = _build_byte_mask(rb"[ \t\n\r]")
_STOP = _build_byte_mask(rb"[,.;:!?]")
_LETTER = _build_byte_mask(rb"[A-Za-z]")
_VISIBLE = _build_byte_mask(rb"[!-~]")
_VISIBLE_TWO_BYTE_LEAD_MASK = _build_byte_mask(rb"[\xc3-\xdf]")


def default_tokenizer_path() -> str:
    """Return the path of the default tokenizer under ``TOKENIZER_DIR``."""
    return f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}"


class Vocabulary:
    """A lazily initialized ``tokenizer.json`` wrapper backed by the tokenizers library."""

    def __init__(self, definition: str):
        self.definition = definition

    @classmethod
    def shared(cls, spark: SparkSession, path: str | None = None) -> Broadcast:
        """Broadcast a tokenizer from a local path or Spark-readable URI after checking its size."""
        path = path or default_tokenizer_path()
        source = Location(
            spark, path if ":/" in path else f"file://{Path(path).resolve()}"
        )
        if source.size() > MAX_TOKENIZER_BYTES:
            raise ValueError(f"{path} is too large for a tokenizer")
        return spark.sparkContext.broadcast(cls(source.read_text()))

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The underlying tokenizer, with truncation and padding disabled."""
        # Spark already allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode_each(self, texts: list[str]) -> list[list[int]]:
        """Return the token ids of each text, without adding special tokens."""
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Apply ``encode_each`` to an Arrow array, using the cache if chunking is supported."""
        if self.memo is None:
            return pa.array(self.encode_each(texts.to_pylist()), TOKEN_IDS)
        return self.memo.encode(texts, self.encode_each)

    @cached_property
    def memo(self) -> "_Memo | None":
        """The per-process encoding cache, released together with the broadcast."""
        return _Memo() if _supports_chunking(json.loads(self.definition)) else None


def token_count(text: Column | str, tokenizer_path: str | None = None) -> Column:
    """Return the token count of the full text, or 0 for null."""
    vocabulary = Vocabulary.shared(SparkSession.active(), tokenizer_path)

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pc.list_value_length(vocabulary.value.encode(texts)).cast(pa.int64())

    return apply_arrow_udf(count_tokens, "long", text_or_empty(text))


class _Memo:
    """A cache of token ids by chunk. When full, it evicts the newer half, which is rarer."""

    def __init__(self):
        self.chunks = pa.array([], pa.large_string())
        self.ids = pa.array([], TOKEN_IDS)

    def encode(self, texts: pa.Array, encode_fn: Callable) -> pa.ListArray:
        """Return the token ids of each text, calling ``encode_fn`` only on uncached chunks."""
        chunks, chunk_offsets = _split_into_chunks(texts)
        n_cached = len(self.chunks)
        dict_array = pa.concat_arrays([self.chunks, chunks]).dictionary_encode()
        new_ids = (
            encode_fn(
                dict_array.dictionary[start : start + _CHUNKS_PER_BATCH].to_pylist()
            )
            for start in range(n_cached, len(dict_array.dictionary), _CHUNKS_PER_BATCH)
        )
        ids = pa.concat_arrays(
            [self.ids, *(pa.array(batch, TOKEN_IDS) for batch in new_ids)]
        )
        n_retained = len(ids) // (
            2 if ids.nbytes + dict_array.dictionary.nbytes > MEMO_BYTES else 1
        )
        self.chunks, self.ids = dict_array.dictionary[:n_retained], ids[:n_retained]

        ids_by_chunk = ids.take(dict_array.indices[n_cached:])
        return pa.ListArray.from_arrays(
            ids_by_chunk.offsets.take(chunk_offsets), ids_by_chunk.values
        )


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks and return them with the index of each text's first chunk.

    Splits occur before whitespace that follows a visible character, and before punctuation that
    follows an ASCII letter. A text with no split points remains a single chunk.
    """
    data, offsets = utf8_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces, punctuation = (
        np.flatnonzero(mask[data[2:]]) + 2 for mask in (_SPACE, _STOP)
    )
    is_boundary[spaces] = (
        _VISIBLE[data[spaces - 1]] | _VISIBLE_TWO_BYTE_LEAD_MASK[data[spaces - 2]]
    )
    is_boundary[punctuation] = _LETTER[data[punctuation - 1]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return chunks, np.searchsorted(boundaries, offsets)


def is_plain_added_token(token: dict) -> bool:
    """Return whether an added token matches exactly its literal text, regardless of context."""
    return not any(
        token.get(flag) for flag in ("single_word", "lstrip", "rstrip", "normalized")
    )


def _flatten_steps(component: dict | None) -> Iterator[dict]:
    if component and component["type"] == "Sequence":
        for step in (
            component.get("normalizers") or component.get("pretokenizers") or []
        ):
            yield from _flatten_steps(step)
    elif component:
        yield {key: value for key, value in component.items() if key != "trim_offsets"}


def _supports_chunking(definition: dict) -> bool:
    steps = [
        *_flatten_steps(definition["normalizer"]),
        *_flatten_steps(definition["pre_tokenizer"]),
    ]
    return (
        all(step in _CHUNK_SAFE_STEPS or step in _WORD_SPLITTERS for step in steps)
        and any(step in _WORD_SPLITTERS for step in steps)
        and not definition["model"].get("dropout")
        and all(map(is_plain_added_token, definition["added_tokens"]))
        and not any(
            re.search(r"[\s,.;:!?]", t["content"]) for t in definition["added_tokens"]
        )
    )
