"""Byte-pair encoding (BPE) and decoding using the merge rules in a ``tokenizer.json``.

This module implements merging and decoding. Word splitting is delegated to the file's normalizer
and pre-tokenizer, so rare characters are classified with the same Unicode tables that were used
to build the vocabulary.

Null texts and null ID arrays are treated as empty. Rows are encoded independently, without
truncation or a shuffle: duplicate rows get identical results and empty input yields empty output.
Encoding a word of n symbols takes O(n log n). Pairs of equal rank are merged leftmost first.
"""

import heapq
import json
import re
from collections.abc import Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, coalesce

from orderlake.llm.columns import text_or_empty
from orderlake.llm.vocabulary import Vocabulary, is_plain_added_token
from orderlake.llm.workers import apply_arrow_udf, get_offsets

_TOMBSTONE = -1

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to U+0100 onward.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(0x100) if byte not in _PRINTABLE_BYTES]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + i): byte for i, byte in enumerate(_NON_PRINTABLE_BYTES)
}


def merge_symbols(
    symbols: list[int], merges: Mapping[tuple[int, int], tuple[int, int]]
) -> list[int]:
    """Merge adjacent symbols, lowest rank first. ``merges`` maps a pair to (rank, merged ID).

    Symbols are stored in a doubly linked list and candidate merges in a min-heap. The heap uses
    lazy deletion: entries whose symbols have changed are skipped when popped.
    """
    ids = [_TOMBSTONE, *symbols, _TOMBSTONE]
    prev_links = list(range(-1, len(ids) - 1))
    next_links = list(range(1, len(ids) + 1))
    pairs = enumerate(zip(ids, ids[1:]))
    heap = [
        (merge[0], left, merge) for left, pair in pairs if (merge := merges.get(pair))
    ]
    heapq.heapify(heap)
    while heap:
        _, left, merge = heapq.heappop(heap)
        right = next_links[left]
        if merges.get((ids[left], ids[right])) != merge:
            continue
        merged_id = ids[left] = merge[1]
        ids[right] = _TOMBSTONE
        prev_idx = prev_links[left]
        next_idx = next_links[right]
        next_links[left], prev_links[next_idx] = next_idx, left
        if merge := merges.get((ids[prev_idx], merged_id)):
            heapq.heappush(heap, (merge[0], prev_idx, merge))
        if merge := merges.get((merged_id, ids[next_idx])):
            heapq.heappush(heap, (merge[0], left, merge))
    return [symbol for symbol in ids if symbol != _TOMBSTONE]


class BytePairTokenizer(Vocabulary):
    """BPE tokenizer built on ``merge_symbols``. Raises ``ValueError`` for unsupported settings."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        config = json.loads(tokenizer_json)
        model = config["model"]
        added_tokens = config["added_tokens"]
        self.decoder = config["decoder"] and config["decoder"]["type"]
        options = "dropout unk_token continuing_subword_prefix byte_fallback ignore_merges".split()
        unsupported = [name for name in options if model.get(name)]
        unsupported += ["model type"] * (model.get("type", "BPE") != "BPE")
        unsupported += ["decoder"] * (self.decoder not in (None, "ByteLevel"))
        unsupported += ["added tokens"] * (
            not all(map(is_plain_added_token, added_tokens))
        )
        if unsupported:
            raise ValueError(
                f"unsupported tokenizer settings: {', '.join(unsupported)}"
            )

        self.word_end = model.get("end_of_word_suffix") or ""
        self.added = {token["content"]: token["id"] for token in added_tokens}
        self.ids = model["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.merges = {
            (self.ids[left], self.ids[right]): (rank, self.ids[left + right])
            for rank, (left, right) in enumerate(pairs)
        }

    def encode_each(self, texts: list[str]) -> list[list[int]]:
        """Return the token IDs for each text. Added tokens, such as EOS, map directly to IDs."""
        normalizer = self.tokenizer.normalizer
        splitter = self.tokenizer.pre_tokenizer
        longest_first = sorted(self.added, key=len, reverse=True)
        added_token_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        def encode_text(text: str) -> list[int]:
            ids = []
            for part in added_token_pattern.split(text):
                if part in self.added:
                    ids.append(self.added[part])
                    continue
                part = normalizer.normalize_str(part) if normalizer else part
                for word, _ in (
                    splitter.pre_tokenize_str(part) if splitter else [(part, None)]
                ):
                    ids += (
                        merge_symbols(self._symbols(word), self.merges) if word else []
                    )
            return ids

        return list(map(encode_text, texts))

    def _symbols(self, word: str) -> list[int]:
        chars = (*word[:-1], word[-1] + self.word_end)
        return [symbol for symbol in map(self.ids.get, chars) if symbol is not None]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to a string, skipping unknown and null IDs.

        With a byte-level decoder, token bytes are concatenated and decoded as UTF-8. If no
        decoder is configured, the raw token strings are joined with spaces.
        """
        flat = ids.flatten().fill_null(_TOMBSTONE).to_numpy()
        tokens = self._strings.take(
            pa.array(flat, mask=(flat < 0) | (flat >= len(self._strings)))
        )
        offsets = get_offsets(ids) - get_offsets(ids)[0]
        if tokens.null_count:
            null_indices = np.flatnonzero(
                tokens.is_null().to_numpy(zero_copy_only=False)
            )
            tokens = tokens.drop_null()
            offsets = offsets - np.searchsorted(null_indices, offsets)
        token_lists = pa.ListArray.from_arrays(offsets, tokens)
        joined = pc.binary_join(token_lists, b"" if self.decoder else b" ")
        if not self.decoder:
            return joined.view(pa.string())
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    @cached_property
    def _strings(self) -> pa.Array:
        id_to_token = {
            idx: token for token, idx in (*self.ids.items(), *self.added.items())
        }
        lookup = [None] * (max(id_to_token) + 1)
        for idx, token in id_to_token.items():
            is_byte_level = self.decoder and all(
                char in _CHAR_TO_BYTE for char in token
            )
            lookup[idx] = (
                bytes(map(_CHAR_TO_BYTE.get, token))
                if is_byte_level
                else token.encode()
            )
        return pa.array(lookup, pa.binary())


class BytePairCodec:
    """BPE column functions backed by a single tokenizer file, which is broadcast once."""

    def __init__(self, spark: SparkSession, tokenizer: str | None = None):
        self._pairs = BytePairTokenizer.shared(spark, tokenizer)

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of token IDs, without truncation."""
        bpe = self._pairs
        return apply_arrow_udf(
            lambda texts: bpe.value.encode(texts), "array<int>", text_or_empty(text)
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token IDs to text."""
        bpe = self._pairs
        ids = coalesce(ids, array()).cast("array<int>")
        return apply_arrow_udf(
            lambda id_lists: bpe.value.decode(id_lists), "string", ids
        )

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of ``ids`` and ``decoded`` text, to check for lossy tokenization."""
        bpe = self._pairs

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = bpe.value.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, bpe.value.decode(ids)], ["ids", "decoded"]
            )

        return apply_arrow_udf(
            encode_and_decode, "ids array<int>, decoded string", text_or_empty(text)
        )
