"""Suffix sorting using mergesort with prefix-hash comparisons.

Two suffixes are compared at their first differing byte, found in logarithmic time by binary search
over polynomial prefix hashes. All merges at the same level run together as vectorised operations.
A hash collision can only put a suffix out of order, so the result is verified against the raw bytes
and the sort is retried with a different hash base if verification fails.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np

from meterlake.llm.common.arrays import mix64, concat_ranges


def suffix_array(
    suffixes: np.ndarray, group_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the rows of a byte matrix within each group delimited by `group_offsets`.

    Returns the sorted row indices and their longest common prefix (LCP) lengths with the prior row.
    """
    group_positions = concat_ranges(0, np.diff(group_offsets))
    bases = _bases()
    while True:
        order = _mergesort(_HashedSuffixes(suffixes, next(bases)), group_positions)
        if (lcp := _verified_lcp_array(suffixes[order], group_positions)) is not None:
            return order, lcp


class _HashedSuffixes:
    """A byte matrix with precomputed prefix hashes for each row."""

    def __init__(self, suffixes: np.ndarray, base: np.uint64):
        self._width = suffixes.shape[1]
        self._bytes = suffixes.ravel()
        terms = suffixes * np.cumprod(np.full(self._width, base, np.uint64))
        self._hashes = np.cumsum(terms, axis=1, out=terms).ravel()
        self._whole = self._hashes[self._width - 1 :: self._width].copy()

    def is_less(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether the left row sorts before the right for each pair of row indices."""
        result = self._whole.take(left) != self._whole.take(right)
        unequal_pairs = np.flatnonzero(result)
        left = left[unequal_pairs] * self._width
        right = right[unequal_pairs] * self._width
        lcp = np.zeros(len(unequal_pairs), np.int64)
        for step in _descending_powers_of_two(self._width):
            probe = np.minimum(lcp + (step - 1), self._width - 1)
            lcp += step * (
                self._hashes.take(left + probe) == self._hashes.take(right + probe)
            )
        result[unequal_pairs] = self._bytes.take(left + lcp) < self._bytes.take(
            right + lcp
        )
        return result


def _mergesort(suffixes: _HashedSuffixes, group_positions: np.ndarray) -> np.ndarray:
    """Run a bottom-up mergesort. `group_positions` holds each row's 0-based index in its group."""
    order = np.arange(len(group_positions))
    for run_length in reversed(
        _descending_powers_of_two(int(group_positions.max(initial=0)) + 1)
    ):
        # Move each row in a right run ahead of any greater rows in the matching left run.
        right = np.flatnonzero(group_positions & run_length)
        left_starts = right - (group_positions[right] & (2 * run_length - 1))
        needs_move = suffixes.is_less(order[right], order[left_starts + run_length - 1])
        right = right[needs_move]
        left_starts = left_starts[needs_move]
        rows_to_move = order[right]
        insert_offsets = np.zeros(len(right), np.int64)
        for step in _descending_powers_of_two(run_length):
            probe_rows = order[left_starts + insert_offsets + step - 1]
            insert_offsets += step * ~suffixes.is_less(rows_to_move, probe_rows)
        # Keep target positions unique even if a hash collision made the comparisons inconsistent.
        targets = (
            right
            - run_length
            + np.maximum.accumulate(left_starts + insert_offsets)
            - left_starts
        )
        is_free = np.ones(len(order), bool)
        is_free[targets] = False
        order[is_free] = np.delete(order, right)
        order[targets] = rows_to_move
    return order


def _verified_lcp_array(
    sorted_suffixes: np.ndarray, group_positions: np.ndarray
) -> np.ndarray | None:
    """Return each row's LCP length with the previous row in its group, or None if not sorted."""
    rows = np.flatnonzero(group_positions)
    first_mismatch = (sorted_suffixes[rows] != sorted_suffixes[rows - 1]).argmax(axis=1)
    previous = sorted_suffixes[rows - 1, first_mismatch]
    current = sorted_suffixes[rows, first_mismatch]
    if (previous > current).any():
        return None
    lcp = np.zeros(len(group_positions), np.int64)
    lcp[rows] = np.where(previous == current, sorted_suffixes.shape[1], first_mismatch)
    return lcp


def _descending_powers_of_two(limit: int) -> list[int]:
    """Return the powers of two below `limit` in descending order."""
    return [1 << bit for bit in reversed(range((limit - 1).bit_length()))]


def _bases() -> Iterator[np.uint64]:
    return (mix64(np.array([attempt]))[0] | np.uint64(1) for attempt in count())
