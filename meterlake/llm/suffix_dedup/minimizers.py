"""Minimizer selection: identical windows get the same anchor regardless of their position.

A window's minimizer is its leftmost k-gram with the lowest hash (Schleimer, Wilkerson and Aiken,
"Winnowing", 2003). Adjacent windows usually share a minimizer.
"""

from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np

from meterlake.llm.common.arrays import (
    GOLDEN_GAMMA,
    mix64,
    counts_to_offsets,
    concat_ranges,
    run_offsets,
)

# A document segment: (doc_id, start byte position, content).
TextSegment = tuple[int, int, bytes]

_BATCH_BYTES = 1 << 16
_POSITION_MASK = np.uint64((1 << 24) - 1)


class Minimizers(NamedTuple):
    """A batch of minimizers, each with its index in `data`, document id and document position.

    The windows that share a minimizer cover the byte range `[index - before, index + after)`.
    """

    data: np.ndarray
    indices: np.ndarray
    doc_ids: np.ndarray
    positions: np.ndarray
    before: np.ndarray
    after: np.ndarray
    hashes: np.ndarray


def find_minimizers(
    segments: Iterable[TextSegment], length: int, window: int
) -> Iterator[Minimizers]:
    """Yield batches of `length`-byte minimizers for all windows in `segments`."""
    for batch in _batch_segments(segments, window):
        doc_ids, positions, contents = zip(*batch)
        data = np.frombuffer(b"".join(contents), np.uint8)
        offsets = counts_to_offsets(np.fromiter(map(len, contents), np.int64))
        hashes = _rolling_hashes(data, length)
        sort_keys = hashes & ~_POSITION_MASK
        sort_keys |= np.arange(len(sort_keys), dtype=np.uint64)
        min_indices = (
            _sliding_minima(sort_keys, window - length + 1) & _POSITION_MASK
        ).view(np.int64)
        boundaries = offsets[1:-1]
        min_indices[
            concat_ranges(boundaries - window + 1, np.full(len(boundaries), window - 1))
        ] = -1

        runs = run_offsets(min_indices)
        is_valid = min_indices[runs[:-1]] >= 0
        first_windows = runs[:-1][is_valid]
        last_windows = runs[1:][is_valid] - 1
        indices = min_indices[first_windows]
        segment_indices = np.searchsorted(boundaries, indices, "right")
        yield Minimizers(
            data,
            indices,
            doc_ids=np.array(doc_ids)[segment_indices],
            positions=(np.array(positions) - offsets[:-1])[segment_indices] + indices,
            before=indices - first_windows,
            after=last_windows + window - indices,
            hashes=mix64(hashes[indices]),
        )


def _batch_segments(
    segments: Iterable[TextSegment], window: int
) -> Iterator[list[TextSegment]]:
    """Batch short segments and split long ones, overlapping the chunks so no window is lost."""
    batch, batch_bytes = [], 0
    for doc_id, position, content in segments:
        for start in range(0, len(content) - window + 1, _BATCH_BYTES):
            chunk = content[start : start + _BATCH_BYTES + window - 1]
            batch.append((doc_id, position + start, chunk))
            batch_bytes += len(chunk)
            if batch_bytes >= _BATCH_BYTES:
                yield batch
                batch, batch_bytes = [], 0
    if batch:
        yield batch


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Compute the polynomial hash of every `length`-byte substring using prefix hashes."""
    powers, inverse_powers = _base_powers(1 << len(data).bit_length())
    prefix_hashes = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[: len(data)], out=prefix_hashes[1:])
    hashes = prefix_hashes[length:] - prefix_hashes[:-length]
    hashes *= inverse_powers[: len(hashes)]
    return hashes


@cache
def _base_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash base raised to the powers 1, 2, ... and 0, -1, ..., modulo 2**64."""
    inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))
    return (
        np.cumprod(np.full(count, GOLDEN_GAMMA)),
        np.cumprod(np.full(count, inverse)) * GOLDEN_GAMMA,
    )


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
