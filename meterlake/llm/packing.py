"""Pack documents into training sequences using best-fit decreasing bin packing.

A document is split only if it is longer than a sequence, as in Ding et al., "Fewer Truncations
Improve Language Modeling" (2024).
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.common.arrays import (
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
)
from meterlake.llm.common.tasks import map_batches
from meterlake.llm.common.texts import Texts, select_id_and_bytes, text_slices
from meterlake.llm.common.tokenizer import Encoder, broadcast_tokenizer, encoder_for

_PIECES_SCHEMA = """doc_id long, start long, length long, doc_tokens long,
    sequence_id long, offset long, ids binary"""


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 1024,
    pool_tokens: int = 4_000_000,
) -> DataFrame:
    """Tokenise all documents, append `end_id` to each and pack them into sequences.

    Returns one row per chunk: `doc_id`, its `start` within the document's `doc_tokens` tokens, its
    `length`, its `sequence_id` and `offset` in that sequence, and the token `ids` as little-endian
    32-bit integers. A sequence holds at most `capacity` contiguous tokens. Sequence ids are unique
    but not consecutive.

    Each partition is packed locally in pools of about `pool_tokens` tokens, which avoids a shuffle
    and preserves any upstream mix. Padding is negligible when a pool has thousands of sequences.

    Every row is packed, including duplicates and rows with a null id. A null or empty text produces
    a chunk containing only `end_id`. Chunks of equal length are placed in input order. Empty input
    produces empty output.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    tokenizer_definition = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def pack_partition(batches):
        encoder = encoder_for(tokenizer_definition.value)
        num_sequences = 0
        for batch, token_ids, token_counts in _tokenise_into_pools(
            batches, encoder, end_id, pool_tokens
        ):
            chunk_counts = -(-token_counts // capacity)
            doc_indices = counts_to_segment_ids(chunk_counts)
            starts = concat_ranges(0, chunk_counts) * capacity
            lengths = np.minimum(token_counts[doc_indices] - starts, capacity)
            bin_ids, offsets = best_fit_decreasing(lengths, capacity)
            sequence_ids = (
                (batch["partition"][0].as_py() << 32) + num_sequences + bin_ids
            )
            num_sequences += int(bin_ids.max()) + 1
            chunk_bytes = Texts(
                token_ids.view(np.uint8), 4 * counts_to_offsets(lengths)
            ).to_arrow()
            doc_ids = batch["doc_id"].take(doc_indices)
            yield doc_ids, starts, lengths, token_counts[
                doc_indices
            ], sequence_ids, offsets, chunk_bytes

    texts = select_id_and_bytes(documents).withColumn(
        "partition", F.spark_partition_id()
    )
    return map_batches(texts, pack_partition, _PIECES_SCHEMA)


def assemble_sequences(
    chunks: DataFrame, pad_id: int, capacity: int = 1024
) -> DataFrame:
    """Return one row per `sequence_id`, with `n_tokens` and its `ids` padded with `pad_id`."""
    ordered_chunks = F.array_sort(F.collect_list(F.struct("offset", "ids")))["ids"]
    concatenated = F.aggregate(
        ordered_chunks, F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    )
    padded = F.rpad(concatenated, 4 * capacity, F.lit(pad_id.to_bytes(4, "little")))
    return chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), padded.alias("ids")
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Place chunks, longest first, in the tightest bin that fits; return bin ids and offsets."""
    open_bins = _FreeSpaceTree(capacity)
    bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
    order = np.argsort(-lengths, kind="stable")
    num_bins = 0
    for chunk_index, length in zip(order.tolist(), lengths[order].tolist()):
        if best_fit := open_bins.take_tightest(length):
            bin_id, free_space = best_fit
        else:
            bin_id = num_bins
            free_space = capacity
            num_bins = num_bins + 1
        bin_ids[chunk_index], offsets[chunk_index] = bin_id, capacity - free_space
        if free_space > length:
            open_bins.add(bin_id, free_space - length)
    return bin_ids, offsets


class _FreeSpaceTree:
    """A segment tree of bins indexed by free space. Each node stores its subtree's maximum."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._windows = [[] for _ in range(self._leaves)]

    def add(self, bin_id: int, free_space: int) -> None:
        self._windows[free_space].append(bin_id)
        self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the fullest bin that fits `length`, if any, and return its id and free space."""
        if self._most[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._most[2 * node] >= length else 2 * node + 1
        free_space = node - self._leaves
        bin_id = self._windows[free_space].pop()
        self._refresh(free_space)
        return bin_id, free_space

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most[node] = free_space if self._windows[free_space] else 0
        while node := node // 2:
            self._most[node] = max(self._most[2 * node], self._most[2 * node + 1])


def _tokenise_into_pools(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int, pool_tokens: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield (rows, flattened token ids, tokens per row) in pools of about `pool_tokens` tokens."""
    parts, num_tokens = [], 0
    for batch, texts in text_slices(batches):
        token_ids, token_counts = encoder.encode(texts, end_id)
        # `take` copies the rows, so the original batch and its text buffers can be freed.
        parts.append(
            (
                batch.drop_columns("text").take(np.arange(len(batch))),
                token_ids,
                token_counts,
            )
        )
        num_tokens += len(token_ids)
        if num_tokens >= pool_tokens:
            yield _concat_parts(parts)
            parts, num_tokens = [], 0
    if parts:
        yield _concat_parts(parts)


def _concat_parts(parts: list[tuple]) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    batches, token_ids, token_counts = zip(*parts)
    return (
        pa.concat_batches(batches),
        np.concatenate(token_ids, dtype="<u4"),
        np.concatenate(token_counts),
    )
