"""Variable-length integer encoding (1-4 bytes), with lengths stored in a separate control stream.

Uses the layout from Lemire, Kurz and Rupp, "Stream VByte" (2018). Each control byte holds the
lengths of four integers, two bits each, starting at the least significant bits. Decoding is
branchless: a lookup table gives the lengths, a prefix sum the offsets, and a bitmask each value.
"""

import numpy as np

from meterlake.llm.common.arrays import sliding_window_integers, counts_to_offsets

# Lookup tables indexed by control byte and integer slot (0-3): byte length, bitmask and used bytes.
_BYTE_LENGTHS = ((np.arange(256)[:, None] >> np.arange(0, 8, 2)) & 3).astype(
    np.uint8
) + np.uint8(1)
_MASKS = ((1 << 8 * _BYTE_LENGTHS.astype(np.int64)) - 1).astype(np.uint32)
_USED_BYTE_MASKS = np.arange(4) < _BYTE_LENGTHS[:, :, None]


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned 32-bit integers as control bytes and data bytes."""
    values = np.ascontiguousarray(values, "<u4")
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    for limit in (1 << 8, 1 << 16, 1 << 24):
        codes[: len(values)] += values >= limit
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    used_byte_mask = _USED_BYTE_MASKS.take(control, axis=0).ravel()[: 4 * len(values)]
    return control, values.view(np.uint8).compress(used_byte_mask)


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode `count` integers from the control and data bytes produced by `encode`."""
    offsets = counts_to_offsets(_BYTE_LENGTHS.take(control, axis=0).ravel()[:count])
    if len(offsets) != count + 1 or offsets[-1] != len(data):
        raise ValueError("the control bytes do not match the data bytes")
    masks = _MASKS.take(control, axis=0).ravel()[:count]
    return sliding_window_integers(data, 4).take(offsets[:-1]) & masks
