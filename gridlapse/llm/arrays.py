"""Ragged numpy and Arrow arrays, for work on a batch of texts inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# An odd multiplier with well-mixed bits: 2^64 over the golden ratio.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of the consecutive segments of these lengths starts, and where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the segment it lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integer ranges of these starts and lengths, one after the other."""
    offsets = lengths_to_offsets(lengths)
    values = np.repeat(starts - offsets[:-1], lengths)
    values += np.arange(offsets[-1])
    return values


def mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Marks each element that differs from the one before it in any of the `keys`."""
    marks = np.ones(len(keys[0]), bool)
    marks[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return marks


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each segment, in double precision; 0 for an empty one."""
    sums = np.zeros(len(offsets) - 1)
    filled = np.diff(offsets) > 0
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=np.float64)
    return sums


def iter_chunks(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Consecutive runs of segments that hold at most `size` elements, or one larger segment."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1, start + 1
        )
        yield slice(start, stop)
        start = stop


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array, not copied, and the offsets of its values in them."""
    if len(strings) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    wide = strings.type in (pa.large_string(), pa.large_binary())
    _, bounds, data = strings.buffers()
    end = strings.offset + len(strings) + 1
    bounds = np.frombuffer(bounds, np.int64 if wide else np.int32, end)
    offsets = bounds[strings.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.binary()
) -> pa.Array:
    """The array whose values are the segments of `data`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def make_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """The list array whose values are the segments of `values`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_list_offsets(lists: pa.ListArray) -> np.ndarray:
    """The offsets of the lists in `lists.flatten()`."""
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """The struct array with these fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
