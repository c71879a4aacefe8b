"""NumPy helpers for ragged arrays, stored as a flat values array plus offsets.

List `i` is `values[offsets[i]:offsets[i + 1]]`.
"""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list of each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_per_list(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the integer sum of each list, modulo 2^64. An empty list sums to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def sum_by_group(group_ids: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum the values in each of `size` groups, preserving their dtype."""
    sums = np.zeros(size, values.dtype)
    np.add.at(sums, group_ids, values)
    return sums


def to_list_array(
    values: np.ndarray | pa.Array, parent_indices: np.ndarray, size: int
) -> pa.ListArray:
    """Build an Arrow array of `size` lists from values sorted by ascending parent index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(size + 1)), values
    )


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def sort_with_indices(
    keys: np.ndarray, stable: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted integer keys and their original indices.

    If the keys have enough spare bits, each is packed with its index and sorted directly, which is
    several times faster than argsort.
    """
    index_bits = len(keys).bit_length()
    if 0 <= int(np.bitwise_or.reduce(keys, initial=0)) < 1 << (63 - index_bits):
        packed = np.left_shift(keys, index_bits, dtype=np.int64)
        packed |= np.arange(len(keys))
        packed.sort()
        return packed >> index_bits, packed & ((1 << index_bits) - 1)
    order = np.argsort(keys, stable=stable)
    return keys[order], order


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct key, in key order, and the dense rank of every key."""
    sorted_keys, order = sort_with_indices(keys, stable=False)
    is_first = is_run_start(sorted_keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(is_first) - 1
    return order[is_first], ranks


def find(sorted_keys: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
    """Return the index of each query key in `sorted_keys`, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(query_keys), -1)
    indices = np.searchsorted(sorted_keys, query_keys).clip(max=len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == query_keys, indices, -1)


def take_or_default(
    values: np.ndarray, indices: np.ndarray, default: float
) -> np.ndarray:
    """Return `values[indices]`, with `default` where an index is -1."""
    return np.append(values, np.array(default, values.dtype))[indices]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finaliser, which is bijective."""
    bits = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> shift
        bits *= multiplier
    bits ^= bits >> 31
    return bits.view(np.int64)


def scale(hashes: np.ndarray, num_buckets: np.ndarray | int) -> np.ndarray:
    """Map each 64-bit hash to one of `num_buckets` equal-width buckets, preserving order."""
    return ((hashes >> 32) + (1 << 31)) * num_buckets >> 32
