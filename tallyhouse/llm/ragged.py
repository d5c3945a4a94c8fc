"""Ragged arrays: variable-length rows in one flat NumPy array, for vectorised text processing."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Ragged(NamedTuple):
    """Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``, and the rows cover all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, array: pa.Array) -> "Ragged":
        """Create a view of string bytes or list elements. The array must not contain nulls."""
        if not len(array):
            array = pa.array([], array.type)
        if pa.types.is_nested(array.type):
            offsets = array.offsets.to_numpy()
            values = array.flatten().to_numpy()
        else:
            offset_dtype = (
                np.int64
                if array.type in (pa.large_string(), pa.large_binary())
                else np.int32
            )
            _, offset_buffer, data_buffer = array.buffers()
            offsets = np.frombuffer(
                offset_buffer, offset_dtype, array.offset + len(array) + 1
            )[array.offset :]
            values = np.frombuffer(data_buffer or b"", np.uint8)[
                offsets[0] : offsets[-1]
            ]
        return cls(values, offsets.astype(np.int64) - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, rows: np.ndarray) -> "Ragged":
        """Select rows by index or boolean mask."""
        lengths = self.lengths[rows]
        return Ragged(
            self.values[concat_ranges(self.offsets[:-1][rows], lengths)],
            lengths_to_offsets(lengths),
        )

    def ending_with(self, value: int) -> "Ragged":
        """Append one value to every row."""
        values = np.insert(self.values, self.offsets[1:], value)
        return Ragged(values, self.offsets + np.arange(len(self.offsets)))

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Return the raw bytes of each row."""
        buffers = [
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, [None, *buffers]
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each row; empty rows sum to zero."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros((len(non_empty), *values.shape[1:]), dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def lag_values(
    values: np.ndarray, offsets: np.ndarray, fill_value: int = 0
) -> np.ndarray:
    """Lag values by one within each row, using ``fill_value`` at the start of a row."""
    shifted = np.roll(values, 1)
    shifted[offsets[offsets < len(values)]] = fill_value
    return shifted


def group_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive runs of equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their inverse indices. Keys must be non-negative."""
    bits = len(keys).bit_length()
    if keys.max(initial=0) >> 63 - bits:
        return np.unique(keys, return_inverse=True)
    # Sorting keys with their indices packed into the low bits is several times faster than ``argsort``.
    packed = np.sort(keys << bits | np.arange(len(keys)))
    offsets = group_offsets(packed >> bits)
    inverse = np.empty(len(keys), np.int64)
    inverse[packed & (1 << bits) - 1] = offsets_to_row_indices(offsets)
    return packed[offsets[:-1]] >> bits, inverse


def sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    """Return the sorted distinct keys and the per-key sums of each column."""
    order = np.argsort(keys)
    starts = group_offsets(keys[order])[:-1]
    return [
        keys[order[starts]],
        *(np.add.reduceat(column[order], starts) for column in columns),
    ]


def batch_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most ``max_size``; an oversized row gets its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def find_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in a sorted array by binary search, or -1 if not found."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)
