"""Find text windows that also occur in an earlier document, using sparse suffix arrays.

A passage is an anchor plus the bytes of all windows that have it as their minimizer. Two windows
are equal if and only if their anchors are at the same offset and the text matches from the anchor
to both ends of the window. Only two suffixes per passage therefore need sorting, one in each
direction, and their longest common prefix (LCP) lengths determine the matches for all its windows.
"""

from typing import NamedTuple, Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from meterlake.llm.common.arrays import (
    mix64,
    downcast_unsigned,
    counts_to_offsets,
    run_offsets,
)
from meterlake.llm.common.records import Records
from meterlake.llm.suffix_dedup.minimizers import Minimizers
from meterlake.llm.suffix_dedup.suffix_sort import suffix_array


class Passages(NamedTuple):
    """Anchors with their extents. Each starts `window` bytes from the end of its `contexts` row."""

    doc_ids: np.ndarray
    positions: np.ndarray
    before: np.ndarray
    after: np.ndarray
    contexts: np.ndarray

    @classmethod
    def around(cls, anchors: Minimizers, length: int, window: int) -> Self:
        """Build passages around `length`-byte minimizers, zeroing bytes outside their extents."""
        max_offset = window - length
        padded = np.pad(anchors.data, (max_offset, window))
        contexts = sliding_window_view(padded, max_offset + window)[anchors.indices]
        relative_positions = np.arange(-max_offset, window, dtype=np.int32)
        before = anchors.before.astype(np.int32)
        after = anchors.after.astype(np.int32)
        contexts *= (relative_positions >= -before[:, None]) & (
            relative_positions < after[:, None]
        )
        return cls(
            anchors.doc_ids,
            anchors.positions,
            downcast_unsigned(before),
            downcast_unsigned(after),
            contexts,
        )

    def select(self, rows: np.ndarray) -> "Passages":
        """Select passages by row index or boolean mask."""
        return Passages(*(column[rows] for column in self))

    def hashes(self, length: int, window: int) -> np.ndarray:
        """Hash the `length` bytes starting at each anchor."""
        return mix64(self.contexts[:, -window:][:, :length] @ mix64(np.arange(length)))


def find_repeated_spans(passages: Passages, keys: np.ndarray, window: int) -> Records:
    """Return the `doc_id`, start and end of duplicate spans. Equal windows must have equal `keys`.

    Every window in a passage contains the anchor, so its duplicate windows form one contiguous span.
    """
    is_duplicate = _find_repeated_windows(passages, keys, window)
    rows = np.flatnonzero(is_duplicate.any(axis=0))
    is_duplicate = is_duplicate[:, rows]
    positions = passages.positions[rows]
    min_offsets = is_duplicate.argmax(axis=0)
    max_offsets = len(is_duplicate) - 1 - is_duplicate[::-1].argmax(axis=0)
    return (
        passages.doc_ids[rows],
        positions - max_offsets,
        positions - min_offsets + window,
    )


def find_first_occurrences(
    passages: Passages, keys: np.ndarray, window: int
) -> Passages:
    """Return one passage per window that occurs in no earlier document within `passages`."""
    is_first = _windows(passages, window) & ~_find_repeated_windows(
        passages, keys, window
    )
    offsets, rows = np.nonzero(is_first)
    anchor_index = passages.contexts.shape[1] - window
    contexts = sliding_window_view(passages.contexts, window, axis=1)[
        rows, anchor_index - offsets
    ]
    before = np.zeros(len(rows), np.uint8)
    after = downcast_unsigned(np.full(len(rows), window))
    starts = passages.positions[rows] - offsets
    return Passages(passages.doc_ids[rows], starts, before, after, contexts)


def group_shared_keys(
    keys: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices grouped by key, plus group offsets, for keys in multiple documents."""
    order = np.argsort(keys)
    group_offsets = run_offsets(keys.take(order))
    doc_ids = doc_ids.take(order)
    starts = group_offsets[:-1]
    sizes = np.diff(group_offsets)
    doc_id_changes = counts_to_offsets(doc_ids[1:] != doc_ids[:-1])
    is_shared = doc_id_changes[group_offsets[1:] - 1] > doc_id_changes[starts]
    return order[np.repeat(is_shared, sizes)], counts_to_offsets(sizes[is_shared])


def _windows(passages: Passages, window: int) -> np.ndarray:
    """Return an [offset, row] mask, true where a window starts `offset` bytes before the anchor."""
    offsets = np.arange(passages.contexts.shape[1] - window + 1, dtype=np.int32)[
        :, None
    ]
    return (passages.before >= offsets) & (passages.after >= window - offsets)


def _find_repeated_windows(
    passages: Passages, keys: np.ndarray, window: int
) -> np.ndarray:
    """Return the `_windows` mask restricted to windows also in an earlier document's passage."""
    max_offset = passages.contexts.shape[1] - window
    is_duplicate = np.zeros((max_offset + 1, len(keys)), bool)
    rows, group_offsets = group_shared_keys(keys, passages.doc_ids)
    forward_order, forward_lcp = suffix_array(
        passages.contexts[rows, max_offset:], group_offsets
    )
    rows = rows[forward_order]
    candidates = passages.select(rows)
    # Backward suffixes start at the anchor's first byte, which equal windows also share.
    backward_order, backward_lcp = suffix_array(
        candidates.contexts[:, max_offset::-1], group_offsets
    )
    backward_rank = np.argsort(backward_order)
    for offset, has_window in enumerate(_windows(candidates, window)):
        window_rows = np.flatnonzero(has_window)
        forward_class = np.cumsum(forward_lcp < window - offset)[window_rows]
        backward_class = np.cumsum(backward_lcp <= offset)[backward_rank[window_rows]]
        class_ids = forward_class * (len(rows) + 1) + backward_class
        class_order = np.argsort(class_ids, kind="stable")
        window_rows = window_rows[class_order]
        runs = run_offsets(class_ids[class_order])
        doc_ids = candidates.doc_ids[window_rows]
        min_doc_ids = np.repeat(np.minimum.reduceat(doc_ids, runs[:-1]), np.diff(runs))
        is_duplicate[offset, rows[window_rows]] = doc_ids > min_doc_ids
    return is_duplicate
