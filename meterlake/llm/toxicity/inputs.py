"""Tokenize texts into network inputs: overlapping word windows and per-word character n-grams."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from meterlake.llm.common.arrays import (
    extend_hash,
    sliding_window_integers,
    mix64,
    downcast_unsigned,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from meterlake.llm.common.texts import Texts

WINDOW_WORDS = 64
WINDOW_STRIDE = 48
PADDING = -1

_GRAM_BYTES = 5
# Five bytes cover few characters in accented text, so longer prefix n-grams are added as well.
_STEM_BYTES = (6, 8)
_MAX_PHRASE_WORDS = 5
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts encoded as `tokens`, which index into the batch vocabulary.

    The tokens of text `i` start at `offsets[i]`. Vocabulary word `j` has the hash `words[j]`, and
    its character n-grams start at `gram_offsets[j]` in `grams`.
    """

    tokens: np.ndarray
    offsets: np.ndarray
    words: np.ndarray
    grams: np.ndarray
    gram_offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> Self:
        """Tokenize `texts` into runs of letters and digits, lowercasing A-Z."""
        texts = texts.lower()
        spans = texts.runs(_IS_WORD_BYTE[texts.data])
        words, tokens = np.unique(spans.hashes(), return_inverse=True)
        span_indices = np.empty(len(words), np.int64)
        span_indices[tokens] = np.arange(len(tokens))
        starts = spans.starts[span_indices]
        lengths = spans.lengths[span_indices]

        # Zero bytes mark word boundaries and pad short words to a full n-gram.
        byte_offsets = counts_to_offsets(np.maximum(lengths + 2, max(_STEM_BYTES)))
        padded = np.zeros(byte_offsets[-1], np.uint8)
        padded[concat_ranges(byte_offsets[:-1] + 1, lengths)] = texts.data.take(
            concat_ranges(starts, lengths)
        )
        gram_counts = len(_STEM_BYTES) + np.maximum(lengths + 2 - _GRAM_BYTES, 0) + 1
        gram_offsets = counts_to_offsets(gram_counts)
        packed = sliding_window_integers(padded, 8)
        grams = packed[
            concat_ranges(byte_offsets[:-1] - len(_STEM_BYTES), gram_counts).clip(0)
        ]
        grams &= _low_bytes_mask(_GRAM_BYTES)
        for i, width in enumerate(_STEM_BYTES):
            grams[gram_offsets[:-1] + i] = packed[byte_offsets[:-1]] & _low_bytes_mask(
                width
            )
        return cls(tokens, spans.offsets, words, grams, gram_offsets)

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return token windows as columns, and their text ids. A text's last window is end-aligned."""
        lengths = np.diff(self.offsets)
        last_starts = np.maximum(lengths - WINDOW_WORDS, 0)
        window_counts = -(-last_starts // WINDOW_STRIDE) + (lengths > 0)
        text_ids = counts_to_segment_ids(window_counts)
        starts = np.minimum(
            concat_ranges(0, window_counts) * WINDOW_STRIDE, last_starts[text_ids]
        )
        steps = np.arange(WINDOW_WORDS)[:, None]
        tokens = self.tokens.take(self.offsets[text_ids] + starts + steps, mode="clip")
        tokens[steps >= lengths[text_ids]] = PADDING
        return tokens, text_ids

    def originals(self, labels: np.ndarray) -> np.ndarray:
        """Flag texts that share at most half their shingles with earlier texts of the same label."""
        text_ids = downcast_unsigned(counts_to_segment_ids(np.diff(self.offsets)))
        starts = np.flatnonzero(
            text_ids[_MAX_PHRASE_WORDS - 1 :] == text_ids[: 1 - _MAX_PHRASE_WORDS]
        )
        text_ids = text_ids[starts]
        shingles = mix64(labels[text_ids])
        for shift in range(_MAX_PHRASE_WORDS):
            shingles = extend_hash(
                shingles, self.tokens[shift:][starts].view(np.uint64)
            )
        text_ids = text_ids[np.argsort(shingles, kind="stable")]
        shingles.sort()
        runs = downcast_unsigned(run_offsets(shingles))
        is_new = text_ids == np.repeat(text_ids[runs[:-1]], np.diff(runs))
        return np.bincount(text_ids, is_new - 0.5, minlength=len(labels)) >= 0


def _low_bytes_mask(num_bytes: int) -> np.uint64:
    """Return a bitmask for the lowest `num_bytes` bytes of a little-endian integer."""
    return np.uint64((1 << 8 * num_bytes) - 1)
