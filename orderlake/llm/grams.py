"""Byte n-gram hashing and content-defined fingerprint selection (winnowing)."""

import numpy as np

# Odd multipliers with well-mixed bits, from SplitMix64.
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_FINISH = np.uint64(0x94D049BB133111EB)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def ngram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of every complete n-gram ``data[i : i + length]``."""
    num_ngrams = max(0, len(data) - length + 1)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(0, length, 8):
        word = words[offset : offset + num_ngrams]
        excess_bytes = offset + 8 - length
        hashes ^= word << np.uint64(8 * excess_bytes) if excess_bytes > 0 else word
        hashes *= _MIX
        hashes ^= hashes >> np.uint64(32)
    hashes *= _FINISH
    return hashes


def window_minima(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``window_size`` hashes.

    Identical windows select the same element, regardless of their position in the array.
    """
    minima = (hashes & ~_LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        minima = np.minimum(minima[:-step], minima[step:])
        current_size += step
    return (minima & _LOW_32_BITS_MASK).view(np.int64)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges ``[start, end)`` into a single array."""
    lengths = ends - starts
    return np.repeat(ends - lengths.cumsum(), lengths) + np.arange(lengths.sum())
