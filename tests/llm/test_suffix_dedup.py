import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlake.llm import suffix_dedup
from meterlake.llm.queries import repeated_passages
from meterlake.llm.suffix_dedup import remove_repeated_passages, suffix_sort
from meterlake.llm.suffix_dedup.minimizers import find_minimizers
from meterlake.llm.suffix_dedup.passages import Passages, find_repeated_spans
from meterlake.sources.files import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows, records, collect_tuples


def _compute_removal_masks(rows, window):
    """Yield (doc_id, text, mask) per row by checking every window. Removed bytes are marked 1."""
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, text in sorted(row for row in encoded_rows if row[0] is not None):
        for start in range(len(text) - window + 1):
            first_doc_ids.setdefault(text[start : start + window], doc_id)
    for doc_id, text in encoded_rows:
        mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if (
                doc_id is not None
                and first_doc_ids[text[start : start + window]] < doc_id
            ):
                mask[start : start + window] = b"\1" * window
        yield doc_id, text, mask


def _assert_matches_brute_force(result_df, rows, window):
    expected = Counter()
    for doc_id, text, mask in _compute_removal_masks(rows, window):
        spans = tuple(match.span() for match in re.finditer(b"\1+", mask))
        expected[
            doc_id,
            len(text),
            spans,
            bytes(b for b, removed in zip(text, mask) if not removed),
        ] += 1
    assert expected == Counter(
        (
            r["doc_id"],
            r["n_bytes"],
            tuple((s["start"], s["end"]) for s in r["removed"]),
            r["kept"],
        )
        for r in records(result_df)
    )


@pytest.mark.parametrize(
    "first_base", [1, 1_000_003], ids=["colliding hashes", "sound hashes"]
)
def test_suffix_array_is_sorted_regardless_of_hash_collisions(monkeypatch, first_base):
    bases = iter(np.array([first_base, 0x9E3779B97F4A7C15], np.uint64))
    monkeypatch.setattr(suffix_sort, "_bases", lambda: bases)
    suffixes = np.random.default_rng(0).integers(0, 2, (300, 9), np.uint8)
    order, lcp = suffix_sort.suffix_array(suffixes, np.array([0, 1, 38, 300]))
    rows = suffixes.tolist()
    actual = suffixes[order].tolist()
    assert actual == rows[:1] + sorted(rows[1:38]) + sorted(rows[38:])
    for i in range(39, 300):
        assert lcp[i] == max(k for k in range(10) if actual[i][:k] == actual[i - 1][:k])
    assert len(list(bases)) == (first_base != 1)


@settings(deadline=None, max_examples=200)
@given(
    texts=st.lists(st.text("ab\0", min_size=9, max_size=40), min_size=1, max_size=6),
    window=st.integers(1, 9),
)
def test_find_repeated_spans_matches_brute_force(texts, window):
    rows = [(n // 2, text) for n, text in enumerate(texts)]
    anchor_length = -(-window // 3)
    segments = [
        (doc_id, 100 * n, text.encode()) for n, (doc_id, text) in enumerate(rows)
    ]
    [anchors] = find_minimizers(segments, anchor_length, window)
    passages = Passages.around(anchors, anchor_length, window)
    mask = bytearray(100 * len(rows))
    # Force hash collisions by mapping all anchors to three keys.
    keys = passages.hashes(anchor_length, window) % 3
    for _, start, end in zip(*find_repeated_spans(passages, keys, window)):
        mask[start:end] = b"\1" * (end - start)
    assert mask == b"".join(
        row_mask.ljust(100, b"\0")
        for *_, row_mask in _compute_removal_masks(rows, window)
    )


def test_handles_edge_case_rows_and_window_boundaries(spark):
    passage = "".join(map(chr, range(48, 108)))
    long_text = EDGE_CASE_TEXTS[-1]
    rows = [
        *make_edge_case_rows(),
        (10, passage),
        (11, f"é{passage[:49]}é"),
        (12, f"é{passage[5:55]}é{passage[:50]}{passage[10:]}"),
        (13, passage[:30]),
        (14, passage[30:]),
        (15, "z" * 300),
        (-9, long_text[50_000:140_000]),
        (99, generate_text(2, 25)),
        (None, passage),
        (2**62, generate_text(3, 20) + generate_text("twice", 30)),
    ]
    _assert_matches_brute_force(
        remove_repeated_passages(create_corpus_df(spark, rows)), rows, 50
    )


def test_splitting_hot_anchors_preserves_all_matches(spark):
    rng = random.Random(5)
    shared_text = generate_text("common", 12)
    rows = [
        (
            n,
            generate_text(rng.randrange(150), 3)
            + shared_text[rng.randrange(30) :][: rng.randrange(12, 60)],
        )
        for n in rng.sample(range(600), 600)
    ]
    result_df = remove_repeated_passages(
        create_corpus_df(spark, rows), window=20, bucket_records=600
    )
    _assert_matches_brute_force(result_df, rows, 20)


def test_detects_long_single_character_runs_as_hot_keys(spark, monkeypatch):
    original_find_hot_keys = suffix_dedup.find_hot_keys
    captured = []

    def spy_find_hot_keys(*args):
        captured.append(original_find_hot_keys(*args))
        return captured[-1]

    monkeypatch.setattr(suffix_dedup, "find_hot_keys", spy_find_hot_keys)
    rows = [(1, "a" * 100_000), (2, "b" + "a" * 100_000)]
    result_df = remove_repeated_passages(
        create_corpus_df(spark, rows), bucket_records=1 << 16
    )
    _assert_matches_brute_force(result_df, rows, 50)
    assert captured[-1].value.counts.max() > 50_000


def test_repeated_passages_match_brute_force(spark, small_dataset):
    documents_df = read_table(spark, small_dataset, "documents").select(
        "doc_id", "text"
    )
    expected = []
    for doc_id, text, mask in _compute_removal_masks(collect_tuples(documents_df), 50):
        deduped_hash = hashlib.sha256(
            bytes(byte for byte, removed in zip(text, mask) if not removed)
        )
        spans = re.findall(b"\1+", mask)
        expected.append(
            (doc_id, len(text), sum(mask), len(spans), deduped_hash.hexdigest())
        )
    assert_rows(repeated_passages(spark, small_dataset), *expected)


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeated_passages(create_corpus_df(spark, [])).count() == 0
