"""Vectorized 64-bit hash functions and a key lookup index backed by sorted hashes."""

import numpy as np

from playledger.llm.arrays import lengths_to_offsets, read_uint64_windows, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
SECOND_MULTIPLIER = 0x94D049BB133111EB


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Hash integers with SplitMix64. Distinct inputs never collide."""
    hashes = values.astype(np.uint64)
    hashes += GOLDEN
    hashes ^= hashes >> 30
    hashes *= FIRST_MULTIPLIER
    hashes ^= hashes >> 27
    hashes *= SECOND_MULTIPLIER
    hashes ^= hashes >> 31
    return hashes


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash the bytes in each of the given spans of ``data``. Spans must be non-empty."""
    windows = read_uint64_windows(data)

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.astype(np.uint64)
        return hash_integers(
            (windows[offsets] >> (64 - 8 * np.minimum(remaining, 8)))
            + remaining * GOLDEN
        )

    lengths = stops - starts
    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_spans] - 1) >> 3
    offsets = concat_ranges(starts[long_spans] + 8, extra_chunk_counts, step=8)
    chunk_hashes = hash_chunks(
        offsets, np.repeat(stops[long_spans], extra_chunk_counts) - offsets
    )
    hashes[long_spans] += np.add.reduceat(
        chunk_hashes, lengths_to_offsets(extra_chunk_counts)[:-1]
    )
    return hashes


def rolling_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each window of ``width`` symbols by recursive doubling."""
    if len(symbols) < width:
        return np.zeros(0, np.uint64)
    if width == 1:
        return symbols.astype(np.uint64) * FIRST_MULTIPLIER
    suffix_width = 1 if width % 2 else width // 2
    prefix_hashes = rolling_hashes(symbols, width - suffix_width)
    suffix_hashes = rolling_hashes(symbols, 1) if width % 2 else prefix_hashes
    hashes = prefix_hashes[:-suffix_width] * pow(GOLDEN, suffix_width, 1 << 64)
    hashes += suffix_hashes[width - suffix_width :]
    return hashes


class HashIndex:
    """A lookup index over distinct 64-bit keys, stored as a sorted array of their hashes.

    Hashes are uniformly distributed, so their leading bits select the bucket where probing starts.
    """

    def __init__(self, keys: np.ndarray) -> None:
        hashes = hash_integers(keys)
        order = np.argsort(hashes)
        self._hashes = np.append(hashes[order], ~np.uint64(0))
        self._numbers = np.append(order, -1).astype(np.int32)
        bucket_bits = len(keys).bit_length() + 1
        self._shift = 64 - bucket_bits
        bucket_bounds = np.arange(1 << bucket_bits, dtype=np.uint64) << self._shift
        self._begin = np.searchsorted(self._hashes, bucket_bounds).astype(np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's position in the original key array, or -1 if it is not found."""
        query_hashes = hash_integers(keys)
        slots = self._begin[(query_hashes >> self._shift).view(np.int64)].astype(
            np.int64
        )
        active = np.flatnonzero(self._hashes[slots] < query_hashes)
        while active.size:
            slots[active] += 1
            active = active[self._hashes[slots[active]] < query_hashes[active]]
        return np.where(
            self._hashes[slots] == query_hashes, self._numbers[slots], np.int64(-1)
        )
