"""Exact substring deduplication: remove passages that also occur in an earlier document.

Follows Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022), without
building a suffix array of the whole corpus on any one machine:

1. Identical windows have identical minimizers. Shuffling their fingerprints (about 7 bytes per 10
   bytes of text) finds candidate regions, with false positives but no false negatives.
2. Candidate regions are split into passages and bucketed by anchor. In each bucket, `suffix_sort`
   sorts the suffixes and `passages` finds the byte-exact duplicate windows.
3. Hot anchors are spread across several buckets to limit skew. The first occurrences from each
   bucket are then sorted in a second pass, bucketed by the full window.
"""

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.common.arrays import mix64, run_offsets
from meterlake.llm.common.hot_keys import find_hot_keys
from meterlake.llm.common.records import BUCKET_RECORDS, Records, RecordSet
from meterlake.llm.common.storage import materialize
from meterlake.llm.common.tasks import Columns, map_batches
from meterlake.llm.common.texts import select_id_and_bytes, text_slices, total_bytes
from meterlake.llm.suffix_dedup.minimizers import TextSegment, find_minimizers
from meterlake.llm.suffix_dedup.passages import (
    Passages,
    find_first_occurrences,
    find_repeated_spans,
    group_shared_keys,
)
from meterlake.operators.keyed import lookup

_RESULT = (
    "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
)

# Memory needed to sort one passage, as a multiple of the memory per fingerprint.
_PASSAGE_WEIGHT = 16
_HOT_KEYS_PER_BUCKET = 4
_SNIPPET_BYTES = 512


def remove_repeated_passages(
    documents: DataFrame, window: int = 50, bucket_records: int = BUCKET_RECORDS
) -> DataFrame:
    """Remove every `window`-byte substring that also occurs in a document with a smaller id.

    Returns one row per input row with its `doc_id`, UTF-8 size `n_bytes`, maximal `removed` spans
    and `kept` bytes, which may start or end mid-character. Matches are computed on the original
    input and never cross document boundaries.

    Nothing is removed from null, empty or short texts. Rows with the same id are not deduplicated
    against each other, and null ids are excluded from matching. Empty input gives empty output.
    """
    if window < 1:
        raise ValueError("the window must be at least one byte")
    texts = select_id_and_bytes(documents)
    regions = materialize(
        _find_candidate_regions(texts, window, bucket_records), "suspect_regions"
    )
    spans = _find_duplicate_spans(
        texts, regions, window, -(-bucket_records // _PASSAGE_WEIGHT)
    )
    return map_batches(lookup(texts, spans, ["doc_id"]), _remove_spans, _RESULT)


def _find_candidate_regions(
    texts: DataFrame, window: int, bucket_records: int
) -> DataFrame:
    """Return per-document spans covering all windows whose minimizer occurs in another document."""
    length = -(-2 * window // 3)
    num_buckets = _estimate_bucket_count(
        total_bytes(texts), length, window, bucket_records
    )
    # 32 bits distinguish nearly all fingerprints in a bucket. Zero the rest to shrink the shuffle.
    unused_bits = np.uint64(max(32 - num_buckets.bit_length(), 0))

    def iter_fingerprints(batches):
        for minimizers in find_minimizers(_iter_full_texts(batches), length, window):
            keys = minimizers.hashes >> unused_bits << unused_bits
            yield keys, minimizers.doc_ids, minimizers.positions.astype(np.uint32)

    hot_key_threshold = -(-bucket_records // _HOT_KEYS_PER_BUCKET)
    hot_keys = find_hot_keys(
        _split_into_snippets(texts),
        lambda batches: (r[0] for r in iter_fingerprints(batches)),
        hot_key_threshold,
    )

    def find_candidate_spans(records: Records) -> Records:
        keys, doc_ids, positions = records
        is_candidate = hot_keys.value.counts_of(keys) > 0
        is_candidate[group_shared_keys(keys, doc_ids)[0]] = True
        starts = positions[is_candidate].astype(np.int64)
        return (
            doc_ids[is_candidate],
            np.maximum(starts - (window - length), 0),
            starts + window,
        )

    bucketed = RecordSet.of(texts, iter_fingerprints).in_buckets(
        num_buckets, lambda r: hot_keys.value.spread(*r)
    )
    return _group_spans_by_document(bucketed.map(find_candidate_spans), num_buckets)


def _find_duplicate_spans(
    texts: DataFrame, regions: DataFrame, window: int, passages_per_bucket: int
) -> DataFrame:
    """Return the per-document spans covered by duplicate windows within `regions`."""
    length = -(-window // 3)
    region_bytes = regions.select(F.inline("spans")).agg(
        F.sum(F.col("end") - F.col("start"))
    )
    num_buckets = _estimate_bucket_count(
        region_bytes.first()[0] or 0, length, window, passages_per_bucket
    )

    def iter_passages(segments: Iterable[TextSegment]) -> Iterator[Passages]:
        minimizer_batches = find_minimizers(segments, length, window)
        return (
            Passages.around(anchors, length, window) for anchors in minimizer_batches
        )

    def hash_anchors(records: Records) -> np.ndarray:
        return Passages(*records).hashes(length, window)

    def hash_windows(records: Records) -> np.ndarray:
        return Passages(*records).hashes(window, window)

    def iter_anchor_keys(batches):
        return map(hash_anchors, iter_passages(_iter_full_texts(batches)))

    hot_keys = find_hot_keys(
        _split_into_snippets(texts),
        iter_anchor_keys,
        -(-passages_per_bucket // _HOT_KEYS_PER_BUCKET),
    )

    def find_hot_first_occurrences(records: Records) -> Passages:
        keys = hash_anchors(records)
        is_hot = hot_keys.value.counts_of(keys) > 0
        return find_first_occurrences(
            Passages(*records).select(is_hot), keys[is_hot], window
        )

    candidates = lookup(texts, regions, ["doc_id"], "inner")
    by_anchor = RecordSet.of(
        candidates, lambda batches: iter_passages(_iter_regions(batches))
    ).in_buckets(
        num_buckets,
        lambda records: hot_keys.value.spread(hash_anchors(records), *records[:2]),
    )
    spans = by_anchor.map(
        lambda r: find_repeated_spans(Passages(*r), hash_anchors(r), window)
    )
    if len(hot_keys.value.keys):
        max_windows = int(hot_keys.value.counts.sum()) * (window - length + 1)
        spans = spans.union(
            by_anchor.map(find_hot_first_occurrences)
            .in_buckets(
                max_windows // passages_per_bucket + 1, hash_windows, mostly_empty=True
            )
            .map(lambda r: find_repeated_spans(Passages(*r), hash_windows(r), window))
        )
    return _group_spans_by_document(spans, 2 * num_buckets // _PASSAGE_WEIGHT + 1)


def _split_into_snippets(texts: DataFrame) -> DataFrame:
    """Split texts into snippets for sampling, as one long, repetitive text can cause a hot key."""
    last_position = F.greatest(F.octet_length("text"), F.lit(1))
    starts = F.explode(F.sequence(F.lit(1), last_position, F.lit(_SNIPPET_BYTES)))
    snippet = F.substring("text", F.col("first"), _SNIPPET_BYTES)
    return texts.withColumn("first", starts).select("doc_id", snippet.alias("text"))


def _estimate_bucket_count(
    text_bytes: int, length: int, window: int, bucket_records: int
) -> int:
    """Estimate the bucket count from a minimizer density of 2 / (w + 1) at w k-grams per window."""
    return 2 * text_bytes // (window - length + 2) // bucket_records + 1


def _group_spans_by_document(spans: RecordSet, num_buckets: int) -> DataFrame:
    """Return one row per `doc_id` with its `spans` merged and sorted."""

    def collect_spans(records: Records) -> Columns:
        doc_ids, starts, ends = _merge_spans(records)
        offsets = run_offsets(doc_ids)
        span_structs = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        return doc_ids[offsets[:-1]], pa.ListArray.from_arrays(
            offsets.astype(np.int32), span_structs
        )

    by_document = spans.in_buckets(
        num_buckets, lambda records: mix64(records[0]), _merge_spans
    )
    return by_document.map(collect_spans).to_frame(
        "doc_id long, spans array<struct<start:long,end:long>>"
    )


def _merge_spans(spans: Records) -> Records:
    """Merge overlapping or adjacent spans. Sorting starts and ends separately preserves coverage."""
    doc_ids, starts, ends = spans
    ends = ends[np.lexsort((ends, doc_ids))]
    order = np.lexsort((starts, doc_ids))
    doc_ids, starts = doc_ids[order], starts[order]
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (doc_ids[1:] != doc_ids[:-1]) | (starts[1:] > ends[:-1])
    return doc_ids[is_boundary[:-1]], starts[is_boundary[:-1]], ends[is_boundary[1:]]


def _position_offset(text: bytes) -> int:
    """Return a hash-based position offset that separates different texts with the same id."""
    return zlib.crc32(text) >> 1 << 32


def _iter_full_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[TextSegment]:
    for rows, _ in text_slices(batches):
        for row in rows.to_pylist():
            if row["doc_id"] is not None:
                yield row["doc_id"], 0, row["text"]


def _iter_regions(batches: Iterable[pa.RecordBatch]) -> Iterator[TextSegment]:
    for rows, _ in text_slices(batches):
        for row in rows.to_pylist():
            text = row["text"]
            offset = _position_offset(row["text"])
            for span in row["spans"]:
                yield row["doc_id"], offset + span["start"], text[
                    span["start"] : span["end"]
                ]


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    for rows, texts in text_slices(batches):
        removed_spans, deduplicated_texts = [], []
        for row in rows.to_pylist():
            text, offset = row["text"], _position_offset(row["text"])
            relative_spans = (
                (s["start"] - offset, s["end"] - offset) for s in row["spans"] or ()
            )
            row_spans = [
                (start, end) for start, end in relative_spans if 0 <= start < len(text)
            ]
            bounds = [0, *(bound for span in row_spans for bound in span), len(text)]
            removed_spans.append(row_spans)
            deduplicated_texts.append(
                b"".join(
                    text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
                )
            )
        yield rows["doc_id"], np.diff(texts.offsets), removed_spans, deduplicated_texts
