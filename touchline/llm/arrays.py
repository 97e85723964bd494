"""Ragged array utilities: many short lists stored as one flat array plus the start offset of each list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    is_nonempty = offsets[:-1] < offsets[1:]
    totals = np.zeros(len(is_nonempty), dtype)
    totals[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=dtype
    )
    return totals


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. On hashes, sorting is several times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def interval_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` that marks positions covered by any of the half-open intervals."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Convert a ragged array to an Arrow list column."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and values of an Arrow list column, treating null lists as empty."""
    return (
        lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy()),
        column.flatten().to_numpy(),
    )


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose total weight, excluding their last element, is less than ``limit``."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(weights)[:-1] // limit)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(weights)])
