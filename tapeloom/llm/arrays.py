"""NumPy utilities for vectorized processing within a Spark task.

Ragged lists are stored as one flat array plus ``offsets``: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective uint64 hash in which each output bit depends on all input bits."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of the lengths, with a leading zero."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask that is true for the first row and each row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal rows."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def group_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a stable permutation that groups equal integer keys, and the group offsets. Small keys sort ascending.

    Sorting keys with their index packed into the low bits is several times faster than ``np.argsort``.
    """
    n_bits = len(keys).bit_length()
    packed = keys.astype(np.uint64)
    packed <<= n_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = (packed & (2**n_bits - 1)).view(np.int64)
    offsets = run_offsets(keys[order])
    packed >>= n_bits
    if np.count_nonzero(run_start_mask(packed)) == len(offsets) - 1:
        return order, offsets
    # Fall back to argsort: some keys differ only in the high bits that packing shifted out.
    order = np.argsort(keys, kind="stable")
    return order, run_offsets(keys[order])


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For random integers, sorting is faster than ``np.unique``'s hash table."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def from_list_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and offsets of an Arrow list array. Null lists are treated as empty."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return list_array.flatten(), lengths_to_offsets(
        list_array.value_lengths().fill_null(0).to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_records(
    dtype: np.dtype,
    columns: Mapping[str, np.ndarray] | np.ndarray,
    **overrides: np.ndarray,
) -> np.ndarray:
    """Build a structured array, taking each field by name from ``overrides`` if present, otherwise from ``columns``."""
    fields = {
        name: overrides[name] if name in overrides else columns[name]
        for name in dtype.names
    }
    records = np.empty(len(fields[dtype.names[0]]), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def serialize_record_lists(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize lists of records to a binary column, which Spark can transfer without per-record overhead."""
    buffers = (offsets * records.itemsize).astype(np.int32), records.view(np.uint8)
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def deserialize_record_lists(
    serialized: pa.Array, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the records and offsets of a column produced by ``serialize_record_lists``."""
    serialized = serialized.cast(pa.binary())
    _, offsets_buffer, data_buffer = serialized.buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int32, len(serialized) + 1, 4 * serialized.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data_buffer, np.uint8)[byte_offsets[0] : byte_offsets[-1]].view(
            dtype
        ),
        (byte_offsets - byte_offsets[0]) // dtype.itemsize,
    )


class SortedKeyIndex:
    """Lookup index over sorted, uniformly distributed 64-bit keys, bucketed by their leading bits."""

    def __init__(self, sorted_keys: np.ndarray):
        n_bits = len(sorted_keys).bit_length() + 2
        self._shift = 64 - n_bits
        self._keys = np.append(sorted_keys, np.uint64(2**64 - 1))
        slot_counts = np.bincount(
            (sorted_keys >> self._shift).view(np.int64), minlength=2**n_bits
        )
        self._slot_starts = lengths_to_offsets(slot_counts).astype(np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the position of each key, or -1 if it is not found."""
        positions = self._slot_starts.take((keys >> self._shift).view(np.int64)).astype(
            np.int64
        )
        pending = np.flatnonzero(self._keys.take(positions) < keys)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._keys[positions[pending]] < keys[pending]]
        return np.where(
            (self._keys.take(positions) == keys) & (positions < len(self._keys) - 1),
            positions,
            -1,
        )
