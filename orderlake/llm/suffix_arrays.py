"""Sparse suffix arrays and the leveled index that each task maintains for its shard.

A *window* is a substring of the minimum duplicate length. Its *anchor* is the position of its
minimizer, the *seed* (short substring) with the smallest hash, so equal windows have equal seeds
at the same offset. Only suffixes that start at anchors are indexed, about one in eighteen, yet no
duplicate windows are missed (Grabowski and Raniszewski, "Sampled suffix array with minimizers",
2017). Hashes only select anchors and shards. Window equality is decided by comparing bytes.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from orderlake.llm.grams import ngram_hashes, ranges, run_starts, window_minima
from orderlake.llm.workers import iter_block_ranges

SPAN = pa.struct([(name, pa.int64()) for name in ("doc", "variant", "start", "end")])

# An anchor's windows are stored as a bitmask that must be exactly representable as a double.
_MAX_WINDOWS_PER_ANCHOR = 52
_SLICE_BYTES = 1 << 16

# Packed suffixes dominate shuffle size. Higher levels are much slower for little extra saving.
_COMPRESSION_LEVEL = 5
_PACK_BATCH_SIZE = 1 << 13
_NUMBER_BYTES = 7 * 8


@dataclass(frozen=True)
class IndexLayout:
    """Anchoring and sharding parameters, shared by all levels of an index.

    Windows are sharded by seed hash. To avoid skew, a window whose seed is in ``hot_seeds``
    (seeds shared by very many distinct windows) is sharded by its full content hash instead.
    """

    window: int
    shards: int = 1
    hot_seeds: Sequence[int] = ()

    def __post_init__(self):
        if self.window < 2:
            raise ValueError("a repeat must be at least two bytes long")

    @property
    def seed(self) -> int:
        """Seed length in bytes."""
        return max(min(16, self.window // 2), self.window + 1 - _MAX_WINDOWS_PER_ANCHOR)

    @property
    def reach(self) -> int:
        """Maximum distance in bytes from the start of a window to its anchor."""
        return self.window - self.seed


@dataclass(frozen=True)
class Suffixes:
    """A columnar batch of anchored suffixes, forming a suffix array when sorted by ``ahead``.

    A shard has no access to the documents, so each suffix stores the bytes its windows cover:
    ``ahead`` reads forward from the anchor and ``behind`` backward, both zero-padded. Bit j of
    ``windows`` represents the window that starts j bytes before the anchor, and is cleared once
    that window is identified as a duplicate.
    """

    ahead: np.ndarray
    behind: np.ndarray
    windows: np.ndarray
    doc: np.ndarray
    variant: np.ndarray
    position: np.ndarray
    shard: np.ndarray

    def __len__(self) -> int:
        return len(self.doc)

    def __getitem__(self, index: np.ndarray | slice) -> "Suffixes":
        return Suffixes(*(column[index] for column in vars(self).values()))

    def seed_hashes(self, layout: IndexLayout) -> np.ndarray:
        """Return each suffix's seed hash, in the format used by ``IndexLayout.hot_seeds``."""
        seeds = _as_matrix(self.ahead)[:, : layout.seed].ravel()
        return ngram_hashes(seeds, layout.seed)[:: layout.seed].view(np.int64)

    def pack(self) -> bytes:
        """Serialize and compress: covered bytes in text order, numeric columns by byte plane."""
        return self.pack_parts(np.arange(len(self)), np.array([0, len(self)]))[0]

    def pack_parts(self, rows: np.ndarray, boundaries: np.ndarray) -> list[bytes]:
        """Split ``rows`` at ``boundaries`` and ``pack`` each part, with low per-part overhead."""
        compress = zstandard.ZstdCompressor(_COMPRESSION_LEVEL).compress
        packed = []
        for first, last in iter_block_ranges(boundaries, _PACK_BATCH_SIZE):
            bounds = boundaries[first : last + 1]
            packed += map(
                compress,
                self[rows[bounds[0] : bounds[-1]]]._contents(bounds - bounds[0]),
            )
        return packed

    def _contents(self, boundaries: np.ndarray) -> Iterator[bytes]:
        nearest, farthest = _set_bit_bounds(self.windows)
        cleared = self.windows ^ _window_range_mask(nearest, farthest)
        int_cols = [
            nearest,
            farthest,
            cleared,
            self.doc,
            self.variant,
            self.position,
            self.shard,
        ]
        planes = np.stack(int_cols, axis=1).view(np.uint8).T.copy()
        context = np.hstack([_as_matrix(self.behind)[:, ::-1], _as_matrix(self.ahead)])
        text = context[
            _covered(nearest, farthest, self.ahead.itemsize, self.behind.itemsize)
        ].data
        offsets = np.append(0, np.cumsum(farthest - nearest + self.ahead.itemsize))
        for start, end in pairwise(boundaries.tolist()):
            part_text = text[offsets[start] : offsets[end]]
            yield b"".join(
                [(end - start).to_bytes(8), planes[:, start:end].copy().data, part_text]
            )

    @classmethod
    def unpack(cls, packed: bytes, layout: IndexLayout) -> "Suffixes":
        """Deserialize the output of ``pack``."""
        return next(cls.unpack_parts([packed], layout))

    @classmethod
    def unpack_parts(
        cls,
        parts: Iterable[bytes],
        layout: IndexLayout,
        batch_size: int = _PACK_BATCH_SIZE,
    ) -> Iterator["Suffixes"]:
        """Deserialize parts in order, coalescing small ones up to about ``batch_size`` rows."""
        decompress = zstandard.ZstdDecompressor().decompress
        planes, texts, buffered_rows = [], [], 0
        for payload in map(decompress, parts):
            count = int.from_bytes(payload[:8])
            planes.append(np.ndarray((_NUMBER_BYTES, count), np.uint8, payload, 8))
            texts.append(np.frombuffer(payload, np.uint8)[8 + count * _NUMBER_BYTES :])
            buffered_rows += count
            if buffered_rows >= min(batch_size, _PACK_BATCH_SIZE):
                yield cls._from_contents(planes, texts, layout)
                planes, texts, buffered_rows = [], [], 0
        if planes:
            yield cls._from_contents(planes, texts, layout)

    @classmethod
    def _from_contents(
        cls,
        planes: Sequence[np.ndarray],
        texts: Sequence[np.ndarray],
        layout: IndexLayout,
    ) -> "Suffixes":
        int_cols = np.hstack(planes).T.copy().view(np.int64).T
        text = np.concatenate(texts)
        nearest, farthest, cleared, *location_cols = int_cols
        context = np.zeros((len(cleared), layout.reach + layout.window), np.uint8)
        context[_covered(nearest, farthest, layout.window, layout.reach)] = text
        ahead = context[:, layout.reach :]
        behind = context[:, layout.reach - 1 :: -1]
        windows = _window_range_mask(nearest, farthest) ^ cleared
        return cls(_as_strings(ahead), _as_strings(behind), windows, *location_cols)


def iter_anchored_suffixes(
    data: np.ndarray,
    offsets: np.ndarray,
    doc_ids: np.ndarray,
    variants: np.ndarray,
    layout: IndexLayout,
) -> Iterator[Suffixes]:
    """Yield unsorted, bounded-size batches of suffixes that cover every window of the documents.

    ``data`` holds the concatenated documents and ``offsets`` their boundaries. No window crosses
    a document boundary.
    """
    window, reach = layout.window, layout.reach
    hot_seeds = np.sort(np.array(layout.hot_seeds, np.int64))
    for base in range(0, len(data) - window + 1, _SLICE_BYTES):
        text = data[base : base + _SLICE_BYTES + window - 1]
        seeds = ngram_hashes(text, layout.seed)
        anchors = window_minima(seeds, reach + 1)

        # A run is a sequence of consecutive windows that share an anchor and start in one document.
        boundaries = (
            offsets[slice(*np.searchsorted(offsets, [base, base + len(anchors)]))]
            - base
        )
        is_run_start = np.concatenate([[True], anchors[1:] != anchors[:-1]])
        is_run_start[boundaries] = True
        start = np.flatnonzero(is_run_start)
        shard_keys = seeds[anchors[start]]
        if (
            len(hot_seeds)
            and (is_hot := _isin_sorted(shard_keys.view(np.int64), hot_seeds)).any()
        ):
            in_hot_run = np.repeat(is_hot, np.diff(start, append=len(anchors)))
            start = np.flatnonzero(is_run_start | in_hot_run)
            shard_keys = np.where(
                in_hot_run[start],
                ngram_hashes(text, window)[start],
                seeds[anchors[start]],
            )
        row = np.searchsorted(offsets, base + start, "right") - 1
        end = np.minimum(
            np.append(start[1:], len(anchors)), offsets[row + 1] - base - window + 1
        )
        start, end, row, shard_keys = (
            column[start < end] for column in (start, end, row, shard_keys)
        )

        anchor = anchors[start]
        nearest = anchor - end + 1
        farthest = anchor - start
        yield Suffixes(
            ahead=_substrings(text, anchor, window - nearest, window),
            behind=_substrings(text[::-1], len(text) - anchor, farthest, reach),
            windows=_window_range_mask(nearest, farthest),
            doc=doc_ids[row],
            variant=variants[row],
            position=base + anchor - offsets[row],
            shard=(shard_keys % np.uint64(layout.shards)).view(np.int64),
        )


def build_suffix_array(parts: Sequence[Suffixes]) -> Suffixes:
    """Merge parts into one sorted suffix array, dropping suffixes with no remaining windows."""
    columns = [[*vars(part).values()] for part in parts]
    ahead = np.concatenate([part.ahead for part in parts])
    order = _stable_argsort(ahead)
    order = order[np.concatenate([part.windows for part in parts])[order] != 0]
    _, *other_cols = zip(*columns, strict=True)
    return Suffixes(
        ahead[order], *(np.concatenate(column)[order] for column in other_cols)
    )


def find_duplicate_spans(
    batch: Suffixes, levels: Sequence[Suffixes], layout: IndexLayout
) -> pa.StructArray:
    """Find duplicate windows within a sorted batch, or between the batch and ``levels``.

    Among equal windows, those with the lowest document id are kept, whether in the batch or in a
    level. The others have their bits cleared in place, so the result is independent of batch order
    and each duplicate is reported once. Returns a ``SPAN`` for each contiguous byte range covered
    by the cleared windows.
    """
    seeds = batch.ahead.astype(f"S{layout.seed}")
    starts = run_starts(seeds)
    ends = np.append(starts[1:], len(batch))
    lower_bounds = seeds[starts].astype(batch.ahead.dtype)
    upper_bounds = lower_bounds.copy()
    _as_matrix(upper_bounds)[:, layout.seed :] = 0xFF

    # Both sides are sorted, so the searches make a single pass over each level.
    matches, has_match = [], ends - starts > 1
    for level in filter(len, levels):
        begin = np.searchsorted(level.ahead, lower_bounds)
        found = (
            level.ahead.take(begin, mode="clip").astype(seeds.dtype) == seeds[starts]
        )
        end = np.searchsorted(level.ahead, upper_bounds[found], "right")
        matches.append((level, ranges(begin[found], end)))
        has_match |= found
    matches.append((batch, ranges(starts[has_match], ends[has_match])))

    parts = [vars(source[rows]).values() for source, rows in matches]
    candidates = Suffixes(*map(np.concatenate, zip(*parts, strict=True)))
    duplicate_masks = _duplicate_window_masks(candidates, layout)
    boundaries = np.cumsum([len(rows) for _, rows in matches])[:-1]
    for (source, rows), masks in zip(
        matches, np.split(duplicate_masks, boundaries), strict=True
    ):
        source.windows[rows] &= ~masks
    return _windows_to_spans(
        candidates[duplicate_masks != 0], duplicate_masks[duplicate_masks != 0], layout
    )


@dataclass
class LeveledSuffixIndex:
    """Suffix arrays of 1, 2, 4, ... batches each, at most one per size (Bentley and Saxe, 1980).

    A batch is scanned against a logarithmic number of levels, and a suffix is merged a
    logarithmic number of times. Levels in ``older`` are scanned but never merged.
    """

    layout: IndexLayout
    older: list[Suffixes] = field(default_factory=list)
    levels: dict[int, Suffixes] = field(default_factory=dict)

    def add(self, batch: Suffixes) -> pa.StructArray:
        """Insert a batch's suffix array and return the newly detected duplicate spans."""
        spans = find_duplicate_spans(
            batch, [*self.older, *self.levels.values()], self.layout
        )
        size = 1
        while size in self.levels:
            batch = build_suffix_array([self.levels.pop(size), batch])
            size *= 2
        self.levels[size] = batch
        return spans


def _duplicate_window_masks(candidates: Suffixes, layout: IndexLayout) -> np.ndarray:
    """Return a bitmask per suffix of the windows shared with a candidate of lower document id.

    Two windows are equal if their suffixes match far enough both forward and backward. Suffixes
    that share a prefix are adjacent in sorted order, so a running count of positions where the
    longest common prefix (LCP) is too short assigns group ids without enumerating pairs.
    """
    duplicate_masks = np.zeros(len(candidates), np.int64)
    if not len(candidates):
        return duplicate_masks
    fwd_order, bwd_order = _stable_argsort(candidates.ahead), _stable_argsort(
        candidates.behind
    )

    # Prune chance seed matches with too little shared context; larger corpora have more of them.
    longest = _longest_match_lengths(
        candidates.ahead, fwd_order
    ) + _longest_match_lengths(candidates.behind, bwd_order)
    fwd_order, bwd_order = (
        rows[longest[rows] >= layout.window] for rows in (fwd_order, bwd_order)
    )
    fwd_lcp = _common_prefix_lengths(candidates.ahead[fwd_order])
    bwd_lcp = _common_prefix_lengths(candidates.behind[bwd_order])
    bwd_rank = np.zeros(len(candidates), np.int64)
    bwd_rank[bwd_order] = np.arange(len(bwd_order))
    candidates = candidates[fwd_order]
    bwd_rank = bwd_rank[fwd_order]
    for offset in range(layout.reach + 1):
        rows = np.flatnonzero((candidates.windows & (1 << offset)) != 0)
        if len(rows) < 2:
            continue
        fwd_groups = np.cumsum(fwd_lcp < layout.window - offset)[rows]
        bwd_groups = np.cumsum(bwd_lcp < offset)[bwd_rank[rows]]
        group_keys = fwd_groups * (len(candidates) + 1) + bwd_groups
        order = np.argsort(group_keys, kind="stable")
        rows, starts = rows[order], run_starts(group_keys[order])
        doc_ids = candidates.doc[rows]
        min_doc_ids = np.repeat(
            np.minimum.reduceat(doc_ids, starts), np.diff(starts, append=len(rows))
        )
        duplicate_masks[fwd_order[rows[doc_ids > min_doc_ids]]] |= 1 << offset
    return duplicate_masks


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans. The input must be sorted by start."""
    ends = np.maximum.accumulate(ends)
    is_new_span = np.append(True, starts[1:] > ends[:-1])[: len(starts)]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def _windows_to_spans(
    suffixes: Suffixes, windows: np.ndarray, layout: IndexLayout
) -> pa.StructArray:
    """Convert window bitmasks to merged byte spans. A suffix's windows all overlap in its seed."""
    nearest, farthest = _set_bit_bounds(windows)
    starts = suffixes.position - farthest
    ends = suffixes.position - nearest + layout.window
    order = np.lexsort((starts, suffixes.variant, suffixes.doc))
    doc_ids = suffixes.doc[order]
    variants = suffixes.variant[order]

    # Shift each text into its own offset range so that spans never merge across texts.
    text_starts = np.union1d(run_starts(doc_ids), run_starts(variants))
    base_offsets = np.repeat(text_starts, np.diff(text_starts, append=len(order))) << 32
    starts, ends = merge_spans(base_offsets + starts[order], base_offsets + ends[order])
    columns = [
        doc_ids[starts >> 32],
        variants[starts >> 32],
        starts & 0xFFFFFFFF,
        ends & 0xFFFFFFFF,
    ]
    return pa.StructArray.from_arrays(columns, fields=list(SPAN))


def _set_bit_bounds(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of the lowest and highest set bits in each mask."""
    return np.frexp(windows & -windows)[1] - np.int64(1), np.frexp(windows)[
        1
    ] - np.int64(1)


def _window_range_mask(nearest: np.ndarray, farthest: np.ndarray) -> np.ndarray:
    return (2 << farthest) - (1 << nearest)


def _covered(
    nearest: np.ndarray, farthest: np.ndarray, window: int, reach: int
) -> np.ndarray:
    """Return a boolean mask of the bytes around each anchor that its windows cover."""
    prefix_masks = np.tri(reach + window + 1, reach + window, -1, bool)
    return prefix_masks[reach + window - nearest] & ~prefix_masks[reach - farthest]


def _as_strings(matrix: np.ndarray) -> np.ndarray:
    return matrix.flatten().view(f"S{matrix.shape[1]}")


def _as_matrix(column: np.ndarray) -> np.ndarray:
    return column.view(np.uint8).reshape(len(column), column.itemsize)


def _stable_argsort(strings: np.ndarray) -> np.ndarray:
    """Return a stable sort order, presorting prefixes as integers to reduce string comparisons."""
    index_mask = np.uint64((1 << len(strings).bit_length()) - 1)
    prefixes = strings.astype("S8").view(">u8") & ~index_mask
    prefix_order = (
        np.sort(prefixes | np.arange(len(strings), dtype=np.uint64)) & index_mask
    ).view(np.int64)
    return prefix_order[np.argsort(strings.take(prefix_order), kind="stable")]


def _longest_match_lengths(strings: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return each string's longest common prefix length with any other, given their sort order."""
    lcp = _common_prefix_lengths(strings.take(order))
    longest = np.empty_like(lcp)
    longest[order] = np.maximum(lcp, np.roll(lcp, -1))
    return longest


def _common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    """Return the length of the prefix that each string shares with its predecessor."""
    matrix = _as_matrix(strings)
    mismatches = np.ones((len(strings), strings.itemsize + 1), bool)
    np.not_equal(matrix[1:], matrix[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1).astype(np.int32)


def _substrings(
    text: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    matrix = sliding_window_view(
        np.concatenate([text, np.zeros(width, np.uint8)]), width
    )[starts]
    matrix *= np.tri(width + 1, width, -1, np.uint8)[lengths]
    return _as_strings(matrix)


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )
