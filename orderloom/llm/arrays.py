"""Vectorised helpers for ragged arrays, stored as a flat array of values plus row offsets."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Return a bijective 64-bit hash of each integer, using the SplitMix64 finaliser."""
    hashes = values.astype(np.uint64)
    hashes ^= hashes >> 30
    hashes *= 0xBF58476D1CE4E5B9
    hashes ^= hashes >> 27
    hashes *= 0x94D049BB133111EB
    hashes ^= hashes >> 31
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of rows that are equal in all ``columns``."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def find_sorted_indices(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_keys``, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == values, indices, -1)


class Ragged(NamedTuple):
    """A ragged array in which row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_rows(cls, rows: list[np.ndarray]) -> "Ragged":
        """Build a ragged array from a non-empty list of rows."""
        return cls(np.concatenate(rows), lengths_to_offsets([len(row) for row in rows]))

    @classmethod
    def of_lists(cls, list_array: pa.Array) -> "Ragged":
        """Return a view of a numeric Arrow list array."""
        offsets = list_array.offsets.to_numpy()
        return cls(list_array.flatten().to_numpy(), offsets - offsets[0])

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> "Ragged":
        """Return a view of the bytes of an Arrow string array."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return self.bounds[1:] - self.bounds[:-1]

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def rows(self) -> list[np.ndarray]:
        """Return a view of each row."""
        offsets = self.bounds.tolist()
        return [self.values[start:end] for start, end in zip(offsets, offsets[1:])]

    def distinct(self) -> "Ragged":
        """Return a copy with each row sorted and deduplicated."""
        sorted_array = Ragged(self.values.copy(), self.bounds)
        for row in sorted_array.rows():
            row.sort()
        is_run_start = changes(sorted_array.values)
        is_run_start[self.bounds[:-1][self.lengths > 0]] = True
        unique_indices = np.flatnonzero(is_run_start)
        return Ragged(
            sorted_array.values[unique_indices],
            np.searchsorted(unique_indices, self.bounds),
        )

    def to_lists(self) -> pa.Array:
        """Return the rows as an Arrow list array."""
        return pa.ListArray.from_arrays(
            pa.array(self.bounds, pa.int32()), pa.array(self.values)
        )

    def to_binary(self) -> pa.Array:
        """Return the bytes of each row as an Arrow binary value."""
        offsets = pa.array(self.bounds * self.values.itemsize, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(),
            len(self.bounds) - 1,
            [None, offsets, pa.py_buffer(self.values)],
        )


def matrix_to_ragged(matrix: np.ndarray) -> Ragged:
    """Convert a matrix to a ragged array with equal-length rows."""
    return Ragged(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
