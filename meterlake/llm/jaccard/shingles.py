"""Build each document's set of word n-grams, sorted in a corpus-wide order with the rarest first."""

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.common.arrays import (
    GOLDEN_GAMMA,
    mix64,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from meterlake.llm.common.hot_keys import HotKeys, find_hot_keys
from meterlake.llm.common.records import Records, RecordSet
from meterlake.llm.common.tasks import Columns, map_batches
from meterlake.llm.common.texts import select_id_and_bytes, text_slices, total_bytes

_SETS_SCHEMA = "doc_id long, size long, digest binary, tokens array<long>"

# A shingle is identified by a 56-bit hash. The high byte holds the primary sort key.
_HASH_BITS = np.uint64(56)
_SPARE_BITS = np.uint64(8)
_NO_SIZE = -1
_BYTES_PER_WORD = 5
_HOT_KEYS_PER_BUCKET = 16


def build_shingle_sets(
    documents: DataFrame, ngram_size: int, percent: int, bucket_records: int
) -> DataFrame:
    """Return each `doc_id` with its set `size` and the shingles shared with others as `tokens`.

    A token is a shingle hash prefixed with its document frequency class, so ascending tokens give
    the global order. A shingle unique to one document cannot overlap and counts only in `size`. If
    less than `percent` of a set is shared, it cannot match any other, so its tokens and `digest`
    are null. Digests are equal if and only if the sets are equal.
    """
    texts = select_id_and_bytes(documents)
    with_id = texts.where(F.isnotnull("doc_id"))
    without_id = texts.where(F.isnull("doc_id"))
    num_buckets = total_bytes(with_id) // _BYTES_PER_WORD // bucket_records + 1
    hot_key_threshold = -(-bucket_records // _HOT_KEYS_PER_BUCKET)
    hot_keys = find_hot_keys(
        with_id,
        lambda batches: (keys for _, keys, _ in _hash_shingles(batches, ngram_size)),
        hot_key_threshold,
    )

    def emit_shingles(batches):
        for batch, keys, sizes in _hash_shingles(batches, ngram_size):
            doc_ids = batch["doc_id"].to_numpy().copy()
            yield keys, np.repeat(doc_ids, sizes), np.full(
                len(keys), _NO_SIZE, np.int32
            )
            # Emit each set's size as an extra record in the same shuffle as its shingles.
            yield mix64(doc_ids) | np.uint64(1), doc_ids, sizes.astype(np.int32)

    def count_shingles(batches):
        return (
            (batch["doc_id"], sizes)
            for batch, _, sizes in _hash_shingles(batches, ngram_size)
        )

    sets = (
        RecordSet.of(with_id, emit_shingles)
        .in_buckets(num_buckets, lambda records: hot_keys.value.spread(*records[:2]))
        .map(lambda records: _find_shared_tokens(records, hot_keys.value))
        .in_buckets(num_buckets, lambda records: mix64(records[0]))
        .map(lambda records: _assemble_sets(records, percent))
        .to_frame(_SETS_SCHEMA)
    )
    null_id_sizes = map_batches(without_id, count_shingles, "doc_id long, size long")
    return sets.unionByName(null_id_sizes, allowMissingColumns=True)


def _hash_shingles(
    batches: Iterable[pa.RecordBatch], ngram_size: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield batch slices with each row's distinct shingle hashes and shingle count."""
    for batch, texts in text_slices(batches, max_texts=1 << int(_SPARE_BITS)):
        words = texts.lower().words()
        word_counts = np.diff(words.offsets)
        # Zero-pad each text so that one with fewer than `ngram_size` words still yields a shingle.
        offsets = counts_to_offsets(word_counts + ngram_size)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], word_counts)] = words.hashes()
        window_hashes = np.zeros(len(padded) - ngram_size + 1, np.uint64)
        for shift in range(ngram_size):
            window_hashes *= GOLDEN_GAMMA
            window_hashes += padded[shift : shift + len(window_hashes)]
        shingle_counts = np.maximum(
            word_counts - ngram_size + 1, np.minimum(word_counts, 1)
        )
        tagged_hashes = (
            mix64(window_hashes.take(concat_ranges(offsets[:-1], shingle_counts)))
            >> _SPARE_BITS
        )
        tagged_hashes |= (
            counts_to_segment_ids(shingle_counts).view(np.uint64) << _HASH_BITS
        )
        tagged_hashes.sort()
        distinct = tagged_hashes.take(run_offsets(tagged_hashes)[:-1])
        sizes = np.bincount(
            (distinct >> _HASH_BITS).view(np.int64), minlength=len(texts)
        )
        yield batch, distinct << _SPARE_BITS, sizes


def _find_shared_tokens(records: Records, hot_keys: HotKeys) -> Records:
    """Compute document frequencies in a bucket and keep the shared shingles and size records."""
    keys, doc_ids, sizes = records
    sort_indices = np.argsort(keys)
    keys = keys.take(sort_indices)
    runs = run_offsets(keys)
    counts = np.diff(runs)
    estimates = hot_keys.counts_of(keys.take(runs[:-1]))
    # A hot shingle is salted across buckets, so use its global estimate to keep ordering consistent.
    frequencies = np.where(estimates > 0, estimates, counts)
    selected_runs = np.flatnonzero(
        (frequencies > 1) | (sizes[sort_indices[runs[:-1]]] != _NO_SIZE)
    )
    frequency_classes = np.minimum(4 * np.log2(frequencies[selected_runs]), 127).astype(
        np.uint64
    )
    tokens = (
        frequency_classes << _HASH_BITS | keys[runs[selected_runs]] >> _SPARE_BITS
    ).view(np.int64)
    row_indices = sort_indices[
        concat_ranges(runs[selected_runs], counts[selected_runs])
    ]
    return (
        doc_ids[row_indices],
        np.repeat(tokens, counts[selected_runs]),
        sizes[row_indices],
    )


def _assemble_sets(records: Records, percent: int) -> Columns:
    """Build one row per document, deduplicating shingles emitted by rows with the same id."""
    doc_ids, tokens, row_sizes = records
    unique_ids, doc_indices = np.unique(doc_ids, return_inverse=True)
    is_token = row_sizes == _NO_SIZE
    unshared_counts = np.bincount(
        doc_indices, np.where(is_token, -1, row_sizes)
    ).astype(np.int64)
    sort_indices = np.lexsort((tokens[is_token], doc_indices[is_token]))
    tokens = tokens[is_token][sort_indices]
    doc_indices = doc_indices[is_token][sort_indices]
    is_first = np.ones(len(tokens), bool)
    is_first[1:] = (tokens[1:] != tokens[:-1]) | (doc_indices[1:] != doc_indices[:-1])
    shared_counts = np.bincount(doc_indices[is_first], minlength=len(unique_ids))
    sizes = shared_counts + unshared_counts
    is_candidate = (shared_counts > 0) & (100 * shared_counts >= percent * sizes)

    tokens = tokens[is_first & is_candidate[doc_indices]]
    offsets = counts_to_offsets(shared_counts * is_candidate)
    digests = [None] * len(unique_ids)
    for row in np.flatnonzero(is_candidate):
        if unshared_counts[row]:
            digests[row] = unique_ids[row].tobytes()
        else:
            digests[row] = hashlib.sha256(
                tokens[offsets[row] : offsets[row + 1]]
            ).digest()[:16]
    token_lists = pa.ListArray.from_arrays(
        offsets.astype(np.int32), tokens, mask=pa.array(~is_candidate)
    )
    return unique_ids, sizes, digests, token_lists
