"""Store batches of texts in one byte array for vectorized word splitting and hashing in NumPy."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.common.arrays import (
    GOLDEN_GAMMA,
    sliding_window_integers,
    mix64,
    counts_to_offsets,
    concat_ranges,
)

# Word delimiters, for use inside a regex character class.
WHITESPACE = r"\x20\x09-\x0D"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SLICE_BYTES = 1 << 19


def utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def select_id_and_bytes(documents: DataFrame) -> DataFrame:
    """Select `doc_id` as BIGINT and `text` as BINARY."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return documents.select(doc_id, utf8("text").alias("text"))


def total_bytes(df: DataFrame) -> int:
    """Return the total size of `text` in bytes, plus one per row so that empty texts count."""
    return df.agg(F.sum(F.octet_length("text").cast("long") + 1)).first()[0] or 0


@dataclass(frozen=True)
class Spans:
    """Byte ranges of `data`; spans `offsets[i]:offsets[i + 1]` belong to text `i`."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each span's bytes."""
        chunks = sliding_window_integers(self.data, 8)
        heads = chunks[self.starts] & _LOW_BYTE_MASKS.take(self.lengths, mode="clip")
        hashes = mix64(heads + self.lengths.astype(np.uint64) * GOLDEN_GAMMA)
        long_spans = np.flatnonzero(self.lengths > 8)
        if len(long_spans):
            counts = (self.lengths[long_spans] - 1) >> 3
            span_ids = np.repeat(long_spans, counts)
            byte_offsets = concat_ranges(1, counts) << 3
            tails = chunks[self.starts[span_ids] + byte_offsets]
            tails &= _LOW_BYTE_MASKS.take(
                self.lengths[span_ids] - byte_offsets, mode="clip"
            )
            tails -= byte_offsets.astype(np.uint64) * GOLDEN_GAMMA
            hashes[long_spans] += np.add.reduceat(
                mix64(tails), counts_to_offsets(counts)[:-1]
            )
        return hashes


@dataclass(frozen=True)
class Texts:
    """Concatenated byte strings; text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        """Create a view of a string or binary Arrow array, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.Array:
        """Return the texts as a binary Arrow array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lower(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        is_upper = (self.data - np.uint8(ord("A"))) < 26
        return Texts(self.data + is_upper * np.uint8(32), self.offsets)

    def words(self) -> Spans:
        """Return the spans of whitespace-delimited words."""
        return self.runs(
            (self.data != ord(" ")) & ((self.data - np.uint8(ord("\t"))) >= 5)
        )

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes within each text where `mask` is true."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return Spans(
            self.data, starts, ends - starts, np.searchsorted(starts, self.offsets)
        )

    def slices(
        self, max_bytes: int = _SLICE_BYTES, max_texts: int = 1 << 14
    ) -> Iterator[tuple[slice, "Texts"]]:
        """Yield consecutive slices of whole texts, small enough to process in the CPU cache."""
        start = 0
        while start < len(self):
            max_end = (
                np.searchsorted(self.offsets, self.offsets[start] + max_bytes, "right")
                - 1
            )
            end = int(min(max(max_end, start + 1), start + max_texts))
            offsets = self.offsets[start : end + 1]
            data = self.data[offsets[0] : offsets[-1]]
            yield slice(start, end), Texts(data, offsets - offsets[0])
            start = end


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", **limits: int
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Split batches into small slices and yield each with the texts in its `column`."""
    for batch in batches:
        for row_slice, texts in Texts.of(batch[column]).slices(**limits):
            yield batch[row_slice], texts
