"""Array helpers for the code that runs inside tasks, on one block of rows at a time."""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class Ragged:
    """Sequences of any lengths, end to end: number i is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def with_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        """Cut ``values`` into sequences of these ``lengths``."""
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_bytes(cls, strings: pa.Array, dtype: type = np.uint8) -> Self:
        """The bytes of a string or binary column, read as ``dtype``. A null is empty."""
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = strings.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, lists: pa.Array, null: int = 0) -> Self:
        """The numbers of an array column. A null row is empty; a null element becomes ``null``."""
        return cls.with_lengths(
            lists.flatten().fill_null(null).to_numpy(), list_lengths(lists)
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, number: int) -> np.ndarray:
        return self.values[self.bounds[number] : self.bounds[number + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The length of each sequence."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """For each value, the number of its sequence."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def owner_of(self, positions: np.ndarray) -> np.ndarray:
        """For some positions in ``values``, the number of their sequence."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def sums(self, values: np.ndarray, dtype: type = np.int64) -> np.ndarray:
        """Per sequence, the sum of other ``values`` that are laid out like its own."""
        totals = np.zeros(len(self), dtype)
        filled = self.lengths > 0
        totals[filled] = np.add.reduceat(values, self.bounds[:-1][filled], dtype=dtype)
        return totals

    def count(self, marks: np.ndarray) -> np.ndarray:
        """Per sequence, how many of its values are marked."""
        spans = pairwise(self.bounds.tolist())
        return np.array(
            [np.count_nonzero(marks[start:stop]) for start, stop in spans], np.int64
        )

    def where(self, keep: np.ndarray) -> "Ragged":
        """The same sequences with only the values to ``keep``."""
        return Ragged.with_lengths(self.values[keep], self.count(keep))

    def slices(self, starts: np.ndarray, stops: np.ndarray) -> "Ragged":
        """Copies of the given ranges of ``values``, which may overlap."""
        views = pa.LargeListViewArray.from_arrays(
            starts, stops - starts, pa.array(self.values)
        )
        return Ragged.with_lengths(views.flatten().to_numpy(), stops - starts)

    def to_binary(self) -> pa.Array:
        """A binary column with the bytes of each sequence."""
        buffers = [
            self.bounds * self.values.itemsize,
            np.ascontiguousarray(self.values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *map(pa.py_buffer, buffers)]
        )

    def to_lists(self) -> pa.Array:
        """An array column with the values of each sequence."""
        return pa.LargeListArray.from_arrays(self.bounds, pa.array(self.values))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where sequences of these ``lengths`` begin when laid end to end, and where the last ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def list_lengths(lists: pa.Array) -> np.ndarray:
    """The length of each row of an array column, 0 for a null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def build_list_array(owners: np.ndarray, rows: int, values: pa.Array) -> pa.Array:
    """An array column of so many ``rows``, from ``values`` that are sorted by their ``owners``."""
    return pa.LargeListArray.from_arrays(
        np.searchsorted(owners, np.arange(rows + 1)), values
    )


def build_struct_array(**fields: np.ndarray) -> pa.Array:
    """A struct column with these fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """So many numbers from each of the ``starts`` on, all in one array."""
    bounds = lengths_to_offsets(counts) * step
    return np.repeat(starts - bounds[:-1], counts) + np.arange(0, bounds[-1], step)


def find_run_boundaries(
    continues: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """The first and last item of each run, if item i + 1 ``continues[i]`` that of item i."""
    firsts = np.flatnonzero(np.concatenate(([True], ~continues))[:size])
    return firsts, np.append(firsts, size)[1:] - 1


def merge_spans(
    owners: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort spans of a ``Ragged``'s values, and join those of one owner that overlap or touch."""
    order = np.argsort(starts, kind="stable")
    owners = owners[order]
    starts = starts[order]
    reach = np.maximum.accumulate(stops[order])
    firsts, lasts = find_run_boundaries(
        (starts[1:] <= reach[:-1]) & (owners[1:] == owners[:-1]), len(starts)
    )
    return owners[firsts], starts[firsts], reach[lasts]


def outside_spans_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in none of the given sorted, separate spans."""
    edges = np.concatenate(([0], np.column_stack((starts, stops)).ravel(), [size]))
    return np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))


def read_uint64_windows(data: np.ndarray, step: int = 1) -> np.ndarray:
    """From every ``step``-th byte on, eight bytes as a big-endian number; zeros follow the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data) // step, ">u8", padded, strides=step)
