"""License text and notice detection using an inverted index and local sequence alignment.

Texts are normalized to lowercase alphanumeric characters. Winnowing (Schleimer et al., 2003)
selects fingerprints such that any 15-character substring shared with a template yields a shared
fingerprint. An inverted index maps fingerprints to positions in long templates, and each hit votes
for an offset between text and template. Offsets with enough votes are verified by banded word
alignment. If a paragraph was inserted into or deleted from a long template, the alignments on both
sides are chained. The index is small and local to each task, so no shuffle is needed.

A reworded notice may share no fingerprint with its template, so templates under 72 words are
indexed by word instead. They are aligned at every offset whose band contains all required words
and enough of the others, which gives the same matches as aligning at all offsets.

Null and empty texts have no matches. Each text is scanned independently and in full, so duplicate
rows get identical results and empty input gives empty output. Overlapping matches are resolved by
highest score, then highest coverage, earliest start and template order. A match inside a paragraph
inserted into another match does not count as overlapping it.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from orderlake.llm.columns import text_or_empty
from orderlake.llm.grams import ngram_hashes, ranges, run_starts, window_minima
from orderlake.llm.license_texts import TEMPLATES
from orderlake.llm.workers import apply_arrow_udf

GRAM, WINDOW = 10, 6
MIN_COVERAGE = 0.7
MAX_TEMPLATE_CHARS = 16 << 20

# An offset needs votes from this fraction of the fingerprints expected at minimum coverage, either
# across the template or within one passage, so that individual paragraphs can be chained.
_MIN_VOTE_RATIO = 0.25
_MAX_BAND = 24
_PASSAGE_WORDS = 3 * _MAX_BAND
_MATCH, _MISS = 2, -1
# Jumping to another band costs as much as the widest gap within a band.
_JUMP_PENALTY = _MISS * _MAX_BAND
_SLICE_SIZE = 1 << 16
_WORDS_PER_BATCH = 1 << 20
_FILTER_SHIFT = np.uint64(64 - 20)

_MATCH_TYPE = pa.struct(
    [
        ("license", pa.string()),
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("coverage", pa.float64()),
    ]
)


def find_licenses(
    text: Column | str,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> Column:
    """Return an array of ``(license, start, end, coverage)`` structs per text, sorted by start.

    Offsets are in code points and ``end`` is exclusive. Coverage is the fraction of template words
    matched. For long templates, a match can span insertions up to the length of the template.
    ``templates`` contains (name, text) pairs in the format used by ``license_texts``.
    """
    templates = tuple(map(tuple, templates))
    if sum(len(template_text) for _, template_text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError("the templates are too large to be sent to every task")
    _build_index(templates)

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            _build_index(templates).scan(texts.to_pylist(), min_coverage),
            pa.list_(_MATCH_TYPE),
        )

    return_type = (
        "array<struct<license: string, start: int, end: int, coverage: double>>"
    )
    return apply_arrow_udf(scan_batch, return_type, text_or_empty(text))


def align(
    template: Sequence, words: Sequence, band: int
) -> tuple[int, list[tuple[int, int]]]:
    """Compute the best banded local alignment (Smith and Waterman, 1981).

    ``template[i]`` can only match within ``words[i : i + 2 * band + 1]``. Returns the score and the
    (template index, word index) pairs of the matching words.
    """
    width = 2 * band + 1
    for shift in range(width):
        if words[shift : shift + len(template)] == template:
            return _MATCH * len(template), [
                (i, i + shift) for i in range(len(template))
            ]
    # Each cell holds its score and a linked list of matched pairs for the traceback.
    best = empty_cell = (0, None)
    prev_row = [empty_cell] * (width + 1)
    for i, template_word in enumerate(template):
        row, left = [empty_cell] * (width + 1), empty_cell
        for shift, word in enumerate(words[i : i + width]):
            if (
                word != template_word
                and prev_row[shift] is prev_row[shift + 1] is left is empty_cell
            ):
                continue
            score, path = max(
                prev_row[shift], prev_row[shift + 1], left, key=lambda cell: cell[0]
            )
            if word == template_word and prev_row[shift][0] + _MATCH >= score + _MISS:
                left = (
                    prev_row[shift][0] + _MATCH,
                    ((i, i + shift), prev_row[shift][1]),
                )
                best = left if left[0] > best[0] else best
            else:
                left = (score + _MISS, path) if score + _MISS > 0 else empty_cell
            row[shift] = left
        prev_row = row
    pairs, (score, path) = [], best
    while path:
        pair, path = path
        pairs.append(pair)
    return score, pairs[::-1]


class _TokenizedText:
    """Text normalized to one byte per alphanumeric character, with word boundary offsets."""

    def __init__(self, text: str):
        code_points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
        normalized = _build_normalization_table()[code_points]
        in_word = normalized != 0
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.letters = normalized[in_word]
        self.first_letters = np.append(0, np.cumsum(self.ends - self.starts))

    def __len__(self) -> int:
        return len(self.starts)

    def between(self, start: int, end: int) -> list[bytes]:
        """Return the words in the index range ``[start, end)``."""
        boundaries = self.first_letters[start : end + 1].tolist()
        return [self.letters[a:b].tobytes() for a, b in zip(boundaries, boundaries[1:])]

    def word_at(self, char_offsets: np.ndarray) -> np.ndarray:
        """Map normalized character offsets to word indices."""
        return np.searchsorted(self.first_letters, char_offsets, "right") - 1

    def keys(self) -> np.ndarray:
        """Pack each word's first eight bytes into an integer, so equal words have equal keys."""
        padded = np.concatenate([self.letters, np.zeros(8, np.uint8)])
        windows = np.ndarray(len(self.letters) + 1, "<u8", padded, strides=(1,))
        excess_bytes = np.maximum(0, 8 - (self.ends - self.starts))
        return windows[self.first_letters[:-1]] << (8 * excess_bytes).astype(np.uint64)

    def positions(self, query_keys: np.ndarray) -> dict[int, np.ndarray]:
        """Map each query key to the word indices where it occurs. The keys must be sorted."""
        keys = self.keys()
        indices = np.flatnonzero(
            np.append(query_keys, np.uint64(0))[query_keys.searchsorted(keys)] == keys
        )
        keys = keys[indices]
        return {int(key): indices[keys == key] for key in query_keys}

    def winnowed(
        self, boundaries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield fingerprints and their character offsets, skipping windows that span a boundary."""
        span = GRAM + WINDOW - 1
        for base in range(0, len(self.letters) - span + 1, _SLICE_SIZE):
            hashes = ngram_hashes(
                self.letters[base : base + _SLICE_SIZE + span - 1], GRAM
            )
            selected = window_minima(hashes, WINDOW)
            local_bounds = (
                boundaries[
                    slice(
                        *np.searchsorted(boundaries, [base, base + _SLICE_SIZE + span])
                    )
                ]
                - base
            )
            crossing = (local_bounds[:, None] - np.arange(1, span)).ravel()
            selected = np.delete(
                selected, crossing[(crossing >= 0) & (crossing < len(selected))]
            )
            selected = selected[run_starts(selected)]
            yield hashes[selected], base + selected


class _Template(NamedTuple):
    license: str
    words: list[bytes]
    required: set[int]
    fingerprints: int
    keys: list[int]

    @property
    def band(self) -> int:
        """Maximum number of words an alignment may deviate from its offset."""
        return min(max(1, len(self.words) // 3), _MAX_BAND)

    @property
    def is_long(self) -> bool:
        """Whether a match may need more than one band."""
        return self.band == _MAX_BAND


class _Alignment(NamedTuple):
    """An alignment score and the (template index, text index) pairs of the matching words."""

    score: int
    pairs: list[tuple[int, int]]
    chained: tuple["_Alignment", ...] = ()

    @property
    def pieces(self) -> tuple["_Alignment", ...]:
        """The single-band segments that make up this alignment."""
        return self.chained or (self,)

    def overlaps(self, other: "_Alignment") -> bool:
        """Return whether the text spans of the two alignments overlap."""
        return (
            self.pairs[0][1] <= other.pairs[-1][1]
            and other.pairs[0][1] <= self.pairs[-1][1]
        )

    def followed_by(self, other: "_Alignment") -> "_Alignment | None":
        """Chain with ``other`` if most of it follows in both template and text, or return None."""
        template_pos, text_pos = self.pairs[-1]
        new_pairs = [
            pair
            for pair in other.pairs
            if pair[0] > template_pos and pair[1] > text_pos
        ]
        overlap = len(other.pairs) - len(new_pairs)
        if overlap >= len(new_pairs):
            return None
        score = self.score + _JUMP_PENALTY + other.score - _MATCH * overlap
        return _Alignment(score, self.pairs + new_pairs, (*self.pieces, other))


class _Match(NamedTuple):
    score: int
    coverage: float
    first: int
    last: int
    template: int
    alignment: _Alignment

    def own_words(self) -> Iterator[int]:
        """Yield the span's word indices. Skip long insertions, which may hold another license."""
        for (_, pos), (_, next_pos) in pairwise(self.alignment.pairs):
            yield from range(pos, next_pos) if next_pos - pos <= _MAX_BAND else (pos,)
        yield self.last


class _TemplateIndex:
    """Inverted index of (template, word position) postings, sorted by fingerprint.

    A bitmap of the fingerprints' high bits prefilters lookups.
    """

    def __init__(self, templates: Sequence[tuple[str, str]]):
        self.templates, short_keys = [], set()
        postings = [
            (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
        ]
        for template_id, (name, template_text) in enumerate(templates):
            words = _TokenizedText(template_text)
            if len(words.letters) < GRAM + WINDOW - 1:
                raise ValueError(
                    f"a template of {name} is too short to have a fingerprint"
                )
            hashes, char_offsets = map(
                np.concatenate, zip(*words.winnowed(np.zeros(0, np.int64)))
            )
            bracket_depth = np.cumsum(
                [(char == "[") - (char == "]") for char in template_text]
            )
            required = set(np.flatnonzero(bracket_depth[words.starts]).tolist())
            template_words = words.between(0, len(words))
            template = _Template(
                name, template_words, required, len(hashes), words.keys().tolist()
            )
            self.templates.append(template)
            if template.is_long:
                postings.append(
                    (
                        hashes,
                        np.full(len(hashes), template_id),
                        words.word_at(char_offsets),
                    )
                )
            else:
                short_keys.update(template.keys)
        self.short_keys = np.array(sorted(short_keys), np.uint64)
        hashes, template_ids, positions = map(np.concatenate, zip(*postings))
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.owners = template_ids[order]
        self.places = positions[order]
        self.maybe = np.zeros(1 << 64 - int(_FILTER_SHIFT), bool)
        self.maybe[self.hashes >> _FILTER_SHIFT] = True

    def scan(self, texts: list[str], min_coverage: float) -> list[list[tuple]]:
        """Return the matches per text. Lookups run on the whole batch; few texts need alignment."""
        words = _TokenizedText("\n".join(texts))
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        row_bounds = np.searchsorted(words.starts, text_starts)
        hit_positions, starts, ends = self._hits(words, words.first_letters[row_bounds])
        short_candidates = self._short_candidates(words, row_bounds, min_coverage)

        results = [[] for _ in texts]
        hit_bounds = np.searchsorted(hit_positions, row_bounds)
        for row in {*np.flatnonzero(np.diff(hit_bounds)).tolist(), *short_candidates}:
            row_hits = slice(*hit_bounds[row : row + 2])
            word_range = range(*row_bounds[row : row + 2])
            candidates = self._candidates(
                hit_positions[row_hits], starts[row_hits], ends[row_hits], min_coverage
            )
            candidates = self._coverable(
                words, word_range, list(candidates), min_coverage
            )
            aligned = self._matches(
                words, word_range, [*candidates, *short_candidates[row]]
            )
            matches = [match for match in aligned if match.coverage >= min_coverage]
            for match in _remove_overlaps(
                list(self._kept_apart(matches, min_coverage))
            ):
                span = np.array([words.starts[match.first], words.ends[match.last]])
                name = self.templates[match.template].license
                results[row].append(
                    (name, *(span - text_starts[row]).tolist(), match.coverage)
                )
        return results

    def _short_candidates(
        self, words: _TokenizedText, row_bounds: np.ndarray, min_coverage: float
    ) -> dict[int, list[tuple[int, int]]]:
        """Return (template ID, offset) candidates for short templates, keyed by row."""
        positions = words.positions(self.short_keys)
        candidates = defaultdict(list)
        for template_id, template in enumerate(self.templates):
            if not template.is_long:
                word_positions = [positions[key] for key in template.keys]
                for row, offset in _candidate_offsets(
                    template, word_positions, row_bounds, min_coverage
                ):
                    candidates[row].append((template_id, offset))
        return candidates

    def _hits(
        self, words: _TokenizedText, boundaries: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the word position and postings range of each fingerprint found in the index."""
        hits = [np.zeros((3, 0), np.int64)]
        for hashes, char_offsets in words.winnowed(boundaries):
            in_bitmap = self.maybe[(hashes >> _FILTER_SHIFT).view(np.int64)]
            starts, ends = (
                self.hashes.searchsorted(hashes[in_bitmap], s)
                for s in ("left", "right")
            )
            hits.append(
                np.stack([char_offsets[in_bitmap], starts, ends])[:, starts < ends]
            )
        char_offsets, starts, ends = np.unique(np.hstack(hits), axis=1)
        return words.word_at(char_offsets), starts, ends

    def _candidates(
        self,
        hit_positions: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        min_coverage: float,
    ) -> Iterator[tuple[int, int]]:
        """Yield (template ID, offset) for long templates with enough votes from one text's hits."""
        postings = ranges(starts, ends)
        offsets = np.repeat(hit_positions, ends - starts) - self.places[postings]
        template_ids = self.owners[postings]
        positions = self.places[postings]
        for template_id in np.unique(template_ids).tolist():
            mask = template_ids == template_id
            template = self.templates[template_id]
            for offset in _voted_offsets(
                template, offsets[mask], positions[mask], min_coverage
            ):
                yield template_id, offset

    def _coverable(
        self,
        words: _TokenizedText,
        word_range: range,
        candidates: list[tuple[int, int]],
        min_coverage: float,
    ) -> list[tuple[int, int]]:
        """Keep candidates whose longest common subsequence with the text meets ``min_coverage``."""
        if not candidates:
            return []
        text_words = words.between(word_range.start, word_range.stop)
        eligible_ids = set()
        for template_id in dict(candidates):
            template_words = self.templates[template_id].words
            if (
                _lcs_length(template_words, text_words) / len(template_words)
                >= min_coverage
            ):
                eligible_ids.add(template_id)
        return [
            (template_id, offset)
            for template_id, offset in candidates
            if template_id in eligible_ids
        ]

    def _matches(
        self,
        words: _TokenizedText,
        word_range: range,
        candidates: Iterable[tuple[int, int]],
    ) -> Iterator[_Match]:
        """Align the candidates and yield single and chained matches with all required words."""
        offsets_by_template = defaultdict(list)
        for template_id, offset in candidates:
            offsets_by_template[template_id].append(offset)
        for template_id, offsets in offsets_by_template.items():
            template = self.templates[template_id]
            if template.is_long:
                segments = list(_align_batch(template, words, word_range, offsets))
                alignments = (
                    *segments,
                    *_chain_alignments(segments, len(template.words)),
                )
            else:
                alignments = filter(
                    None,
                    (_align_at(template, words, word_range, pos) for pos in offsets),
                )
            yield from filter(
                None,
                (self._as_match(template_id, alignment) for alignment in alignments),
            )

    def _as_match(self, template_id: int, alignment: _Alignment) -> _Match | None:
        template = self.templates[template_id]
        pairs = alignment.pairs
        if not template.required <= {template_pos for template_pos, _ in pairs}:
            return None
        coverage = len(pairs) / len(template.words)
        return _Match(
            alignment.score, coverage, pairs[0][1], pairs[-1][1], template_id, alignment
        )

    def _kept_apart(
        self, matches: list[_Match], min_coverage: float
    ) -> Iterator[_Match]:
        """Trim chain segments that an overlapping match fits at least as well, if coverage allows.

        Licenses share passages, so one missing its appendix would otherwise extend into the next.
        """
        starts = np.array([m.first for m in matches])
        ends = np.array([m.last for m in matches])
        for match in matches:
            if match.alignment.chained:
                for other_idx in np.flatnonzero(
                    (starts <= match.last) & (ends >= match.first)
                ):
                    trimmed = self._apart_from(match, matches[other_idx].alignment)
                    match = (
                        trimmed
                        if trimmed and trimmed.coverage >= min_coverage
                        else match
                    )
            yield match

    def _apart_from(self, match: _Match, other: _Alignment) -> _Match | None:
        disjoint, segments = [], match.alignment.pieces
        for segment in segments:
            if not segment.overlaps(other):
                disjoint.append(segment)
            elif not any(
                s.overlaps(segment) and s.score >= segment.score for s in other.pieces
            ):
                return None
        if not 0 < len(disjoint) < len(segments):
            return None
        alignments = (
            *disjoint,
            *_chain_alignments(disjoint, len(self.templates[match.template].words)),
        )
        return self._as_match(match.template, max(alignments, key=lambda a: a.score))


def _voted_offsets(
    template: _Template, offsets: np.ndarray, positions: np.ndarray, min_coverage: float
) -> Iterator[int]:
    """Yield offsets whose band has enough votes, given each vote's offset and template position."""
    min_total_votes = _MIN_VOTE_RATIO * min_coverage * template.fingerprints
    min_passage_votes = max(
        1, math.ceil(min_total_votes * _PASSAGE_WORDS / len(template.words))
    )
    if len(offsets) < min_passage_votes:
        return
    ranked = np.array([offset for offset, _ in Counter(offsets.tolist()).most_common()])
    order = np.argsort(offsets)
    band = template.band
    covered_offsets = set()
    starts, ends = offsets[order].searchsorted([ranked - band, ranked + band + 1])
    has_enough_votes = ends - starts >= min_passage_votes
    for offset, start, end in np.stack([ranked, starts, ends], axis=1)[
        has_enough_votes
    ].tolist():
        if offset not in covered_offsets:
            votes = np.sort(positions[order[start:end]])
            spans = (
                votes[min_passage_votes - 1 :]
                - votes[: len(votes) - min_passage_votes + 1]
            )
            if len(votes) >= min_total_votes or spans.min() < _PASSAGE_WORDS:
                covered_offsets.update(range(offset - band, offset + band + 1))
                yield offset


def _lcs_length(template: Sequence, words: Iterable) -> int:
    """Compute the longest common subsequence length using bit vectors (Crochemore et al., 2001)."""
    masks = defaultdict(int)
    for pos, word in enumerate(template):
        masks[word] |= 1 << pos
    unmatched = full_mask = (1 << len(template)) - 1
    for word in words:
        if matched := unmatched & masks.get(word, 0):
            unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(template) - unmatched.bit_count()


def _candidate_offsets(
    template: _Template,
    positions: list[np.ndarray],
    row_bounds: np.ndarray,
    min_coverage: float,
) -> list[tuple[int, int]]:
    """Return (row, offset) pairs whose band contains the words needed for a match.

    ``positions[i]`` holds the text positions of template word ``i``.
    """
    size, band = len(template.words), template.band
    word_order = sorted(
        range(size), key=lambda p: (p not in template.required, len(positions[p]))
    )
    # A match contains every required word and, if it may omit k words, at least one of any k + 1.
    anchors = word_order[
        : 1 if template.required else max(1, size + 1 - int(min_coverage * size))
    ]
    anchor_positions = np.concatenate([positions[i] for i in anchors])
    band_centers = np.concatenate([positions[i] - i for i in anchors])
    rows = np.repeat(
        row_bounds.searchsorted(anchor_positions, "right") - 1, 2 * band + 1
    )
    offsets = (band_centers[:, None] + np.arange(-band, band + 1)).ravel()
    max_matches = np.full(len(rows), size)
    for i in word_order:
        if not len(rows):
            break
        start = np.maximum(offsets + i - band, row_bounds[rows])
        end = np.minimum(offsets + i + band + 1, row_bounds[rows + 1])
        present = positions[i].searchsorted(start) < positions[i].searchsorted(end)
        max_matches -= ~present
        viable = (max_matches / size >= min_coverage) & (
            present | (i not in template.required)
        )
        rows = rows[viable]
        offsets = offsets[viable]
        max_matches = max_matches[viable]
    return sorted(set(zip(rows.tolist(), offsets.tolist())))


def _align_at(
    template: _Template, words: _TokenizedText, word_range: range, offset: int
) -> _Alignment | None:
    origin = offset - template.band
    start = max(origin, word_range.start)
    window = words.between(
        start, min(offset + len(template.words) + template.band, word_range.stop)
    )
    required = {template.words[pos] for pos in template.required}
    if not required <= set(window):
        return None
    score, pairs = align(
        template.words, [None] * (start - origin) + window, template.band
    )
    return _Alignment(score, [(i, origin + j) for i, j in pairs]) if pairs else None


def _align_batch(
    template: _Template, words: _TokenizedText, word_range: range, offsets: list[int]
) -> Iterator[_Alignment]:
    """Yield the best alignment per offset, using vectorized scoring followed by a traceback."""
    band = template.band
    window_size = len(template.words) + 2 * template.band
    vocab = {word: pos for pos, word in enumerate(template.words)}
    encoded_template = [vocab[word] for word in template.words]
    encoded_text = [
        vocab.get(word, -1) for word in words.between(word_range.start, word_range.stop)
    ]
    padded = np.pad(np.array(encoded_text, np.int32), window_size, constant_values=-1)
    batch_size = max(1, _WORDS_PER_BATCH // window_size)
    for batch_start in range(0, len(offsets), batch_size):
        origins = np.array(offsets[batch_start : batch_start + batch_size]) - band
        windows = padded[
            origins - word_range.start + window_size + np.arange(window_size)[:, None]
        ]
        scores = _row_scores(encoded_template, windows, band)
        for origin, window, row_scores in zip(origins.tolist(), windows.T, scores.T):
            best_score = int(row_scores.max())
            end = int(row_scores.argmax()) + 1
            lookback, score = best_score, 0
            while score < best_score:
                start, lookback = max(0, end - lookback), 2 * lookback
                subwindow = window[start : end + 2 * band].tolist()
                score, pairs = align(encoded_template[start:end], subwindow, band)
            if score:
                yield _Alignment(
                    score, [(start + i, origin + start + j) for i, j in pairs]
                )


def _row_scores(template: list[int], windows: np.ndarray, band: int) -> np.ndarray:
    """Compute the best ``align`` score at each template word for each column of ``windows``."""
    width = 2 * band + 1
    num_windows = windows.shape[1]
    gap_penalties = _MISS * np.arange(width, dtype=np.int32)[:, None]
    prev_row = np.zeros((width + 1, num_windows), np.int32)
    scores = np.zeros((len(template), num_windows), np.int32)
    for i, word_id in enumerate(template):
        diagonal = prev_row[:-1] + (windows[i : i + width] == word_id) * np.int32(
            _MATCH - _MISS
        )
        row = np.maximum(np.maximum(diagonal, prev_row[1:]) + _MISS, 0)
        prev_row[:-1] = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        scores[i] = row.max(axis=0)
    return scores


def _chain_alignments(segments: list[_Alignment], max_gap: int) -> Iterator[_Alignment]:
    """Yield the best chain ending at each segment that extends an earlier alignment."""
    active_chains = []
    for segment in sorted(segments, key=lambda segment: segment.pairs[0][1]):
        min_end = segment.pairs[0][1] - max_gap
        active_chains = [prev for prev in active_chains if prev.pairs[-1][1] >= min_end]
        extended = filter(None, (prev.followed_by(segment) for prev in active_chains))
        best = max([segment, *extended], key=lambda chain: chain.score)
        active_chains.append(best)
        if best is not segment:
            yield best


def _remove_overlaps(matches: list[_Match]) -> list[_Match]:
    selected, used_positions = [], set()
    for match in sorted(
        matches, key=lambda m: (-m.score, -m.coverage, m.first, m.template)
    ):
        if used_positions.isdisjoint(positions := list(match.own_words())):
            selected.append(match)
            used_positions.update(positions)
    return sorted(selected, key=lambda match: match.first)


@cache
def _build_index(templates: tuple[tuple[str, str], ...]) -> _TemplateIndex:
    return _TemplateIndex(templates)


@cache
def _build_normalization_table() -> np.ndarray:
    """Map code points to bytes: 0 for separators, lowercase ASCII, 128+ for other alphanumerics."""
    table = np.zeros(0x110000, np.uint8)
    for code_point in np.flatnonzero(
        np.strings.isalnum(np.arange(len(table), dtype="<u4").view("<U1"))
    ):
        lower = ord(chr(code_point).lower()[0])
        table[code_point] = lower if lower < 128 else 128 + lower % 128
    return table
