"""Helpers for processing Arrow batches inside tasks with bounded memory."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Small enough that the arrays derived from one slice of text fit in the CPU cache.
SLICE_BYTES = 1 << 20


def as_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and offsets of a string or binary array, treating nulls as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a data buffer and offsets, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Extract the given byte ranges, which may overlap, as a binary array."""
    raw_bytes = data.tobytes()
    return pa.array(
        [raw_bytes[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()
    )


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return the eight-byte window at each position as a uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for every start and size pair."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(sizes)), sizes)


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return np.flatnonzero(is_boundary)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into slices, each exceeding ``limit`` by less than the size of its last row."""
    offsets = find_run_offsets(sizes_to_offsets(sizes)[:-1] // limit)
    return (slice(start, end) for start, end in pairwise(offsets.tolist()))


def slice_by_text_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into slices of about ``limit`` bytes of text."""
    return slice_by_size(np.diff(as_bytes(texts)[1]), limit)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input that is sorted by integer keys so that no group spans multiple batches.

    Yields each batch with its group offsets. Unlike ``applyInArrow``, this handles many small
    groups in one call. The caller must ensure that group sizes are bounded.
    """

    def with_group_offsets(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
        return batch, find_run_offsets(*(batch[key].to_numpy() for key in keys))

    pending = None
    for batch in filter(len, batches):
        batch, offsets = with_group_offsets(
            batch if pending is None else pa.concat_batches([pending, batch])
        )
        last_group_start = int(offsets[-2])
        if last_group_start:
            yield batch[:last_group_start], offsets[:-1]
        pending = batch[last_group_start:]
    if pending is not None:
        yield with_group_offsets(pending)
