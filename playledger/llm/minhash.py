"""Shingling, MinHash signatures and pairwise comparison of a bounded number of shingle sets."""

from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from math import ceil, exp, lgamma, log, log1p

import numpy as np
import pyarrow as pa

from playledger.llm.arrays import Ragged, concat_ranges
from playledger.llm.hashing import hash_integers, rolling_hashes
from playledger.llm.texts import Words, lower_ascii

# Probability of missing a pair exactly at the threshold, applied separately to LSH banding and to
# signature verification. It drops steeply for more similar pairs.
FALSE_NEGATIVE_RATE = 1e-6

# Use the longest band on which a pair at the threshold still collides with this probability.
BAND_HIT_RATE, LONGEST_BAND = 0.3, 16


def shingle_sets(texts: pa.Array, size: int) -> Ragged:
    """Return the sorted 64-bit hashes of each text's distinct shingles of ``size`` words."""
    words = Words.between_spaces(lower_ascii(Ragged.of_bytes(texts))).hashes()
    # Zero-pad each text so that one with fewer than `size` words still yields a single shingle.
    offsets = words.bounds[:-1] + (size - 1) * np.arange(len(words))
    padded = np.zeros(len(words.values) + (size - 1) * len(words), np.uint64)
    padded[concat_ranges(offsets, words.lengths)] = words.values
    counts = np.maximum(words.lengths - size + 1, words.lengths > 0)
    hashes = hash_integers(rolling_hashes(padded, size)[concat_ranges(offsets, counts)])
    shingles = Ragged.with_lengths(hashes.view(np.int64), counts)
    for i in range(len(shingles)):
        shingles[i].sort()
    is_first_occurrence = shingles.values != np.roll(shingles.values, 1)
    is_first_occurrence[shingles.bounds[:-1][counts > 0]] = True
    return shingles.where(is_first_occurrence)


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for finding pairs of sets with a Jaccard similarity of at least ``percent``."""

    percent: int

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("The similarity must be above 0 and at most 100 percent")

    @cached_property
    def rows(self) -> int:
        """The number of MinHash values per band."""
        return min(LONGEST_BAND, max(1, int(log(BAND_HIT_RATE, self._similarity))))

    @cached_property
    def bands(self) -> int:
        """The number of bands per signature."""
        return ceil(log(FALSE_NEGATIVE_RATE) / log1p(-(self._similarity**self.rows)))

    @cached_property
    def fewest_agreements(self) -> int:
        """The minimum number of matching signature values for two sets to be compared exactly."""
        n_hashes = self.rows * self.bands
        match_prob = self._similarity
        log_probs = (
            lgamma(n_hashes + 1)
            - lgamma(count + 1)
            - lgamma(n_hashes - count + 1)
            + count * log(match_prob)
            + (n_hashes - count) * log1p(-match_prob)
            for count in range(n_hashes + 1)
        )
        return sum(
            tail <= FALSE_NEGATIVE_RATE for tail in accumulate(map(exp, log_probs))
        )

    @property
    def _similarity(self) -> float:
        return min(self.percent, 99) / 100

    def signatures(self, sets: Ragged) -> np.ndarray:
        """Compute one MinHash signature row per set. All sets must be non-empty.

        The hash functions are multiply-add-shift, a strongly universal family for 32-bit keys.
        """
        n_hashes = self.rows * self.bands
        keys = sets.values.view(np.uint64) >> 32
        hashed = np.empty_like(keys)
        min_hashes = np.empty((n_hashes, len(sets)), np.uint64)
        for row, (a, b) in enumerate(
            hash_integers(np.arange(2 * n_hashes)).reshape(n_hashes, 2)
        ):
            np.multiply(keys, a, out=hashed)
            hashed += b
            np.minimum.reduceat(hashed, sets.bounds[:-1], out=min_hashes[row])
        return np.ascontiguousarray(min_hashes.T >> 32, np.uint32)

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute each signature's LSH bucket keys by hashing each band's index and values."""
        keys = hash_integers(np.arange(self.bands))
        for row in range(self.rows):
            keys = hash_integers(keys + signatures[:, row :: self.rows])
        return keys.view(np.int64)

    def merge_similar(
        self, sets: Ragged, signatures: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Relabel sets connected by similarity or shared ``labels`` with their smallest label.

        Exact comparison only runs for pairs with different labels and enough signature matches.
        """
        labels, sizes = labels.copy(), sets.lengths
        shingle_ids = (
            pa.array(sets.values)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
        encoded = Ragged(shingle_ids, sets.bounds)
        in_current = np.zeros(len(shingle_ids), bool)
        for i in range(1, len(sets)):
            candidates = np.flatnonzero(labels[:i] != labels[i])
            match_counts = np.count_nonzero(
                signatures[candidates] == signatures[i], axis=1
            )
            candidates = candidates[match_counts >= self.fewest_agreements]
            if not candidates.size:
                continue
            candidate_sets = encoded.slices(
                sets.bounds[candidates], sets.bounds[candidates + 1]
            )
            in_current[encoded[i]] = True
            overlap = candidate_sets.sums(in_current[candidate_sets.values])
            in_current[encoded[i]] = False
            is_similar = 100 * overlap >= self.percent * (
                sizes[i] + sizes[candidates] - overlap
            )
            labels_to_merge = labels[np.append(candidates[is_similar], i)]
            labels[np.isin(labels, labels_to_merge, kind="sort")] = (
                labels_to_merge.min()
            )
        return labels
