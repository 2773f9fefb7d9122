"""Hashing, grouping and ragged indexing of NumPy arrays."""

import numpy as np

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers to uniformly distributed 64-bit hashes with the bijective SplitMix64 mixer."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_GAMMA
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def extend_hash(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the updated hash of each sequence after appending one value."""
    return mix64(hashes + values.astype(np.uint64, copy=False))


def hash_rows(first_column: np.ndarray, *other_columns: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash for each row of the given integer columns."""
    hashes = mix64(first_column)
    for column in other_columns:
        hashes = extend_hash(hashes, column)
    return hashes


def hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Assign each 64-bit hash to one of `num_buckets` equal-width ranges."""
    shift = np.uint64(32)
    return ((hashes >> shift) * np.uint64(num_buckets) >> shift).view(np.int64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def counts_to_segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return each element's segment id, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(counts)), counts)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by `len(values)`."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def lookup_sorted(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in `sorted_keys`, or `len(sorted_keys)` if not found."""
    indices = np.searchsorted(sorted_keys, values)
    if len(sorted_keys):
        indices[sorted_keys.take(indices, mode="clip") != values] = len(sorted_keys)
    return indices


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest unsigned dtype that fits them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))), copy=False)


def sliding_window_integers(data: np.ndarray, width: int) -> np.ndarray:
    """Read a `width`-byte little-endian integer at every byte offset, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    return np.ndarray(len(data) + 1, f"<u{width}", padded, strides=(1,))
