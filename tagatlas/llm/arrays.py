"""Vectorised helpers for ragged arrays within a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges ``[start, start + size)`` into each element's range index and value."""
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - sizes_to_offsets(sizes)[:-1])[range_ids],
    )


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any key."""
    is_start = np.ones(len(keys[0]), dtype=bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def assign_run_ids(*keys: np.ndarray) -> np.ndarray:
    """Assign a zero-based id to each run of consecutive rows with equal keys."""
    return np.cumsum(is_run_start(*keys)) - 1


def split_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices costing at most ``budget``; an oversized row gets its own slice."""
    cumulative, start = sizes_to_offsets(costs), 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(np.searchsorted(cumulative, cumulative[start] + budget, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def merge_intervals(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping half-open intervals within each group; the result is sorted."""
    order = np.lexsort((starts, group_ids))
    group_ids = group_ids[order]
    starts = starts[order]
    ends = ends[order]
    group_offsets = group_ids.astype(np.int64) * (int(ends.max(initial=0)) + 1)
    max_ends = np.maximum.accumulate(ends + group_offsets)
    is_start = np.ones(len(group_ids), dtype=bool)
    is_start[1:] = (starts + group_offsets)[1:] > max_ends[:-1]
    return (
        group_ids[is_start],
        starts[is_start],
        (max_ends - group_offsets)[np.roll(is_start, -1)],
    )


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and zero-based row offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array over ``data``, split at the given byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def build_list_array(
    row_indices: np.ndarray, values: np.ndarray | pa.Array, num_rows: int
) -> pa.Array:
    """Build a list array with ``num_rows`` rows from values sorted by row index."""
    offsets = sizes_to_offsets(np.bincount(row_indices, minlength=num_rows)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, values)
