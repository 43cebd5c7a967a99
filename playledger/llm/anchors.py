"""Anchor (minimizer) computation for every sliding window in a block of sequences.

See Roberts et al., "Reducing storage requirements for biological sequence comparison" (2004).
"""

from typing import NamedTuple

import numpy as np

from playledger.llm.arrays import Ragged, concat_ranges
from playledger.llm.hashing import rolling_hashes

SYMBOLS_PER_CHUNK = 1 << 15


class AnchorRuns(NamedTuple):
    """Runs of windows sharing an anchor hash. Only ``periodic`` runs can contain duplicates."""

    owners: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    buckets: np.ndarray
    periodic: np.ndarray


def find_anchor_runs(sequences: Ragged, width: int, anchor_width: int) -> AnchorRuns:
    """Group each sequence's windows into runs by anchor, as positions in ``sequences.values``."""
    changes, buckets, repeats = ([np.zeros(0, np.int64)] for _ in range(3))
    for offset in range(0, len(sequences.values) - width + 1, SYMBOLS_PER_CHUNK):
        hashes = rolling_hashes(
            sequences.values[offset : offset + SYMBOLS_PER_CHUNK + width], anchor_width
        )
        minimizers = _sliding_minimum(hashes, width - anchor_width + 1)
        chunk_changes = np.flatnonzero(
            np.append(offset == 0, minimizers[1:] != minimizers[:-1])
        )
        changes.append(offset + chunk_changes)
        buckets.append(minimizers[chunk_changes].view(np.int64))
        # A run can only contain duplicate windows if the anchor re-enters the window between them.
        repeats.append(
            offset
            + 1
            + np.flatnonzero(hashes[width - anchor_width + 1 :] == minimizers[:-1])
        )
    changes, buckets, repeats = map(np.concatenate, (changes, buckets, repeats))

    eligible_rows = np.flatnonzero(sequences.lengths >= width)
    row_starts = sequences.bounds[eligible_rows]
    row_stops = sequences.bounds[eligible_rows + 1] - width + 1
    first_runs = np.searchsorted(changes, row_starts, "right") - 1
    counts = np.searchsorted(changes, row_stops) - first_runs
    runs = concat_ranges(first_runs, counts)
    starts = np.maximum(changes[runs], np.repeat(row_starts, counts))
    stops = np.minimum(
        np.append(changes, len(sequences.values))[runs + 1],
        np.repeat(row_stops, counts),
    )
    periodic = np.searchsorted(repeats, stops) > np.searchsorted(
        repeats, starts, "right"
    )
    return AnchorRuns(
        np.repeat(eligible_rows, counts), starts, stops, buckets[runs], periodic
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
