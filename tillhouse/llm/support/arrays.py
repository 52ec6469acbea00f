"""Small NumPy helpers for ragged arrays and 64-bit fingerprints."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)

_COLLISION_MARKER = -1


def hash64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers bijectively, so that each output bit depends on every input bit."""
    bits = values.view(np.uint64) + GOLDEN_RATIO
    shifted = bits >> np.uint64(30)
    bits ^= shifted
    bits *= _MIX_FIRST
    bits ^= np.right_shift(bits, np.uint64(27), out=shifted)
    bits *= _MIX_SECOND
    bits ^= np.right_shift(bits, np.uint64(31), out=shifted)
    return bits.view(np.int64)


def hash_pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of fingerprints into a single fingerprint."""
    combined = first.view(np.uint64) * GOLDEN_RATIO
    combined += second.view(np.uint64)
    return hash64(combined)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. Empty segments sum to zero."""
    return np.diff(lengths_to_offsets(values)[offsets])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first row of each run of equal rows."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def argsort_by_leading_bits(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of ``keys``, ignoring the low bits needed to store an index.

    Sorting values is much faster than an argsort, so each index is packed into its key's low bits.
    """
    index_mask = (1 << len(keys).bit_length()) - 1
    order = (keys & ~index_mask) | np.arange(len(keys))
    order.sort()
    order &= index_mask
    return order


def sort_fingerprints(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a stable argsort of ``keys`` and the sorted keys.

    Fingerprints rarely collide on their leading bits. A second sort fixes the order when they do.
    """
    order = argsort_by_leading_bits(keys)
    keys = keys[order]
    if (keys[1:] < keys[:-1]).any():
        corrected_order = np.argsort(keys, kind="stable")
        return order[corrected_order], keys[corrected_order]
    return order, keys


def distinct_fingerprints(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the inverse indices that map each input key to them."""
    order, sorted_keys = sort_fingerprints(keys)
    is_first = is_run_start(sorted_keys)
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.cumsum(is_first) - 1
    return sorted_keys[is_first], inverse


def sum_by_fingerprint(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct key's first-occurrence index and summed values, in key order."""
    order, sorted_keys = sort_fingerprints(keys)
    is_first = is_run_start(sorted_keys)
    first_idx = order.compress(is_first)
    duplicate_idx = np.flatnonzero(~is_first)
    sums = values.take(first_idx, axis=-1)
    # Most keys occur once, so only the duplicates need to be accumulated.
    group_idx = duplicate_idx - np.arange(1, len(duplicate_idx) + 1)
    value_idx = order[duplicate_idx]
    for total, field in zip(np.atleast_2d(sums), np.atleast_2d(values), strict=True):
        np.add.at(total, group_idx, field[value_idx])
    return first_idx, sums


class FingerprintIndex:
    """A lookup index over sorted, distinct fingerprints.

    Fingerprints are uniformly distributed, so a key's leading bits almost always determine its
    position. Lookups fall back to binary search only for slots with collisions.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self._keys = keys
        key_range = int(keys[-1]) - int(keys[0])
        self._shift = np.uint64(
            max(key_range.bit_length() - len(keys).bit_length() - 2, 1)
        )
        slots = self._slots(keys)
        self._places = np.zeros(slots[-1] + 1, np.int32)
        self._places[slots] = np.arange(len(keys), dtype=np.int32)
        self._places[slots.compress(~is_run_start(slots))] = _COLLISION_MARKER

    def find(self, query_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of matching ``query_keys`` and their positions in the indexed keys."""
        positions = self._places.take(self._slots(query_keys), mode="clip").astype(
            np.int64
        )
        collision_idx = np.flatnonzero(positions == _COLLISION_MARKER)
        positions[collision_idx] = np.searchsorted(
            self._keys[:-1], query_keys[collision_idx]
        )
        match_idx = np.flatnonzero(self._keys.take(positions) == query_keys)
        return match_idx, positions[match_idx]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots = (keys - self._keys[0]).view(np.uint64)
        slots >>= self._shift
        return slots.view(np.int64)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and flattened values of an Arrow array of integer lists."""
    offsets = list_array.offsets.to_numpy().astype(np.int64)
    return offsets - offsets[0], list_array.flatten().to_numpy()
