"""Count the words and n-grams of a corpus into `HashArrays`, without pruning.

Each order takes one shuffle, keyed by the hash of the full n-gram and pre-aggregated map-side, so
neither frequent n-grams nor frequent contexts cause skew. The task that reduces a bucket writes it
as a shard and emits the input records for the next lower order.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from meterlake.llm.common.arrays import (
    hash_to_bucket,
    hash_rows,
    downcast_unsigned,
    counts_to_offsets,
    concat_ranges,
    run_offsets,
)
from meterlake.llm.common.records import Records, RecordSet
from meterlake.llm.common.storage import materialize
from meterlake.llm.common.texts import Texts, text_slices
from meterlake.llm.language_model.hash_arrays import HashArrays

# Value columns of the vocabulary table.
WORD_ID, WORD_COUNT = WORD_VALUES = range(2)
# Value columns of an n-gram table. Below the highest order, COUNT is the continuation count (the
# number of distinct preceding words). The others describe the n-gram as a context: the total count
# of its extensions, and how many of them have a count of 1, 2, and 3 or more.
COUNT, TOTAL, ONCE, TWICE, OFTEN = NGRAM_VALUES = range(5)

# Unknown words get id 0, the default for a missing hash. Each text is padded with start ids.
_START_ID, _FIRST_WORD_ID = 1, 2
_END_HASH = np.uint64(0)

# Each lookup accesses every file, so these slices are larger than usual.
SLICE_BYTES = 2 << 20


def hash_tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's words and end token, and the token count per text."""
    words = texts.lower().words()
    return (
        np.insert(words.hashes(), words.offsets[1:], _END_HASH),
        np.diff(words.offsets) + 1,
    )


def pad_with_start_ids(
    ids: np.ndarray, token_counts: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Left-pad each text with `order - 1` start ids; return the result and the token positions."""
    offsets = counts_to_offsets(token_counts + order - 1)
    positions = concat_ranges(offsets[:-1] + order - 1, token_counts)
    padded = np.full(offsets[-1], _START_ID, ids.dtype)
    padded[positions] = ids
    return padded, positions


def count_words(texts: DataFrame, vocabulary: HashArrays) -> None:
    """Store each word's id and count. Frequent words get low ids, which compress well."""

    def emit_word_counts(batches):
        for _, chunk in text_slices(batches, max_bytes=SLICE_BYTES):
            hashes, counts = np.unique(hash_tokens(chunk)[0], return_counts=True)
            yield hashes, downcast_unsigned(counts)

    def combine_counts(records: Records) -> Records:
        return _sum_by_key(records[0], records, 1)[1]

    def write_vocabulary_shard(records: Records) -> Records:
        hashes, counts = combine_counts(records)
        ranks = np.argsort(np.argsort(-counts.astype(np.int64), kind="stable"))
        ids = (
            _FIRST_WORD_ID
            + ranks * vocabulary.shards
            + hash_to_bucket(hashes, vocabulary.shards)
        )
        vocabulary.write_shard(hashes, ids, counts)
        return (hashes,)

    word_counts = RecordSet.of(texts, emit_word_counts)
    _force_evaluation(
        word_counts.in_buckets(
            vocabulary.shards, lambda records: records[0], combine_counts
        ).map(write_vocabulary_shard)
    )


def count_ngrams(
    texts: DataFrame, vocabulary: HashArrays, tables: Sequence[HashArrays]
) -> None:
    """Count the n-grams of order 1, 2, ... and store them in `tables`."""
    max_order = len(tables)

    def emit_ngrams(batches):
        for _, chunk in text_slices(batches, max_bytes=SLICE_BYTES):
            hashes, token_counts = hash_tokens(chunk)
            word_ids = downcast_unsigned(vocabulary.lookup(hashes)[:, WORD_ID])
            ids, positions = pad_with_start_ids(word_ids, token_counts, max_order)
            ones = np.ones(len(positions), np.uint8)
            zeros = np.zeros(len(positions), np.uint8)
            word_columns = (
                ids.take(positions - lag) for lag in reversed(range(max_order))
            )
            yield *word_columns, ones, zeros, zeros, zeros, zeros

    ngrams = RecordSet.of(texts, emit_ngrams)
    for order, table in reversed(list(enumerate(tables, start=1))):
        ngrams = ngrams.in_buckets(
            table.shards, partial(_hashes, order), partial(_combine_ngrams, order)
        )
        ngrams = ngrams.map(partial(_store_and_reduce_order, order, table))
    _force_evaluation(ngrams)


def _hashes(order: int, ngrams: Records) -> np.ndarray:
    return hash_rows(*ngrams[:order])


def _combine_ngrams(order: int, ngrams: Records) -> Records:
    return _sum_by_key(_hashes(order, ngrams), ngrams, order)[1]


def _store_and_reduce_order(order: int, table: HashArrays, ngrams: Records) -> Records:
    """Write a shard, then emit suffix continuation counts and context stats for the lower order."""
    keys, ngrams = _sum_by_key(_hashes(order, ngrams), ngrams, order)
    table.write_shard(keys, *ngrams[order:])
    is_observed = ngrams[order + COUNT] > 0
    *word_columns, counts = (
        column[is_observed] for column in ngrams[: order + COUNT + 1]
    )
    ones = np.ones(len(counts), np.uint8)
    zeros = np.zeros(len(counts), np.uint8)
    suffixes = *word_columns[1:], ones, zeros, zeros, zeros, zeros
    contexts = *word_columns[:-1], zeros, counts, counts == 1, counts == 2, counts >= 3
    return tuple(np.concatenate(pair) for pair in zip(suffixes, contexts))


def _sum_by_key(
    keys: np.ndarray, records: Records, num_key_columns: int
) -> tuple[np.ndarray, Records]:
    """Return the sorted distinct keys, with the leading key columns and the sums of the others."""
    sort_indices = np.argsort(keys)
    keys = keys.take(sort_indices)
    runs = run_offsets(keys)
    first_indices = sort_indices.take(runs[:-1])

    def sum_groups(column: np.ndarray) -> np.ndarray:
        if not column.any():
            return column[: len(first_indices)]
        return downcast_unsigned(
            np.diff(counts_to_offsets(column.take(sort_indices)).take(runs))
        )

    key_columns = (column.take(first_indices) for column in records[:num_key_columns])
    return keys.take(runs[:-1]), (
        *key_columns,
        *map(sum_groups, records[num_key_columns:]),
    )


def _force_evaluation(records: RecordSet) -> None:
    """Evaluate the records to trigger their file writes, then release their shuffle data."""
    materialize(
        records.map(lambda bucket: ([len(bucket[0])],)).to_frame("records long"),
        "bucket_sizes",
    )
