"""NumPy helpers for vectorized processing of text batches.

Texts are concatenated into one array, where text ``i`` is ``array[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Intermediate arrays use tens of bytes per byte of text. At this size they roughly fit in the CPU cache.
SLICE_BYTES = 1 << 17

# Constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def get_offsets(array: pa.Array) -> np.ndarray:
    """Return the start offset of each element of a string, binary or list array, followed by the final end offset."""
    is_large_type = array.type in (
        pa.large_string(),
        pa.large_binary(),
    ) or pa.types.is_large_list(array.type)
    offsets = np.frombuffer(
        array.buffers()[1],
        np.int64 if is_large_type else np.int32,
        array.offset + len(array) + 1,
    )
    return offsets[array.offset :].astype(np.int64)


def iter_slices(array: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of a string, binary or list array that each cover about ``size`` bytes or list values."""
    if len(array):
        split_points = np.flatnonzero(
            mark_run_starts(get_offsets(array)[:-1] // size)
        ).tolist()
        yield from (
            slice(start, end) for start, end in pairwise([*split_points, len(array)])
        )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each contains about ``size`` bytes of ``column``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch[column], size)
    )


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Realign batch boundaries so that no group spans batches. The input must be sorted by the integer ``key``."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def rebatch_groups_by_size(
    batches: Iterable[pa.RecordBatch], key: str, column: str
) -> Iterator[pa.RecordBatch]:
    """Apply :func:`align_batches_to_groups`, then split the batches at group boundaries.

    Each output batch contains one large group or about ``SLICE_BYTES`` of ``column``.
    """
    for batch in align_batches_to_groups(batches, key):
        group_starts = np.flatnonzero(mark_run_starts(batch[key].to_numpy()))
        split_points = group_starts[
            mark_run_starts(get_offsets(batch[column])[group_starts] // SLICE_BYTES)
        ].tolist()
        yield from (
            batch[start:end] for start, end in pairwise([*split_points, len(batch)])
        )


def iter_equal_runs(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each maximal run of equal values."""
    return (
        slice(start, end)
        for start, end in pairwise(
            [*np.flatnonzero(mark_run_starts(values)).tolist(), len(values)]
        )
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    offsets_buffer = pa.array(offsets, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the text that contains each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and for each value that differs from the previous one."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def compute_coverage(
    size: int, starts: np.ndarray, ends: np.ndarray, weights: np.ndarray | int = 1
) -> np.ndarray:
    """Return the total weight of the intervals covering each of ``size`` positions."""
    deltas = np.zeros(size + 1, np.int64)
    np.add.at(deltas, starts, weights)
    np.subtract.at(deltas, ends, weights)
    return np.cumsum(deltas[:-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values with the bijective SplitMix64 mixing function."""
    hashes = values.astype(np.uint64) + GOLDEN_RATIO_64
    for shift, multiplier in ((30, _MIX_1), (27, _MIX_2)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= multiplier
    return hashes ^ (hashes >> np.uint64(31))


def _doubling_shifts(window_size: int) -> Iterator[int]:
    """Yield the shifts that grow a window from 1 to ``window_size`` by combining it with shifted copies of itself."""
    current_size = 1
    while current_size < window_size:
        shift = min(current_size, window_size - current_size)
        yield shift
        current_size += shift


def rolling_hash(values: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` values. The input values must already be hashes."""
    for shift in _doubling_shifts(window_size):
        combined = values[:-shift] * _MIX_1
        combined ^= combined >> np.uint64(29)
        combined += values[shift:]
        combined *= _MIX_2
        values = combined
    return values


def rolling_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    for shift in _doubling_shifts(window_size):
        values = np.minimum(values[:-shift], values[shift:])
    return values
