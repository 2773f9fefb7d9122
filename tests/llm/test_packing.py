from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterlake.llm.common.tokenizer import tokenizer_file
from meterlake.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
)
from meterlake.llm.queries import packed_pieces
from tests.llm.support import create_corpus_df, make_edge_case_rows, generate_text
from tests.support import get_final_plan, records

TOKENIZER = tokenizer_file("byte_bpe_50k.json")


@settings(deadline=None)
@given(st.lists(st.integers(1, 16), min_size=1, max_size=60))
def test_best_fit_decreasing_matches_linear_scan(lengths):
    free_space = []
    for length in sorted(lengths, reverse=True):
        if all(space < length for space in free_space):
            free_space.append(16)
        free_space[
            free_space.index(min(space for space in free_space if space >= length))
        ] -= length
    bin_ids, _ = best_fit_decreasing(np.array(lengths), 16)
    assert sorted(16 - np.bincount(bin_ids, lengths)) == sorted(free_space)


def test_packs_each_token_once_into_contiguous_sequences(spark):
    rows = make_edge_case_rows() + [(200 + n, generate_text(n, n)) for n in range(40)]
    chunks_df = pack_documents(
        create_corpus_df(spark, rows), TOKENIZER, 0, capacity=100, pool_tokens=500
    )
    chunks = records(chunks_df)

    expected = Counter()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for doc_id, text in rows:
        ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4"
        )
        starts = range(0, len(ids), 100)
        expected.update(
            (doc_id, s, len(ids), ids[s : s + 100].tobytes()) for s in starts
        )
    assert (
        Counter((c["doc_id"], c["start"], c["doc_tokens"], c["ids"]) for c in chunks)
        == expected
    )

    sequences = defaultdict(bytes)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert 4 * chunk["offset"] == len(sequences[chunk["sequence_id"]])
        assert 4 * chunk["length"] == len(chunk["ids"])
        sequences[chunk["sequence_id"]] += chunk["ids"]
    assert max(map(len, sequences.values())) == 400
    padded = {key: (ids + b"\x09\0\0\0" * 100)[:400] for key, ids in sequences.items()}
    assembled = records(assemble_sequences(chunks_df, pad_id=9, capacity=100))
    assert {row["sequence_id"]: row["ids"] for row in assembled} == padded


def test_empty_corpus_returns_no_chunks(spark):
    assert pack_documents(create_corpus_df(spark, []), TOKENIZER, 0).count() == 0


def test_packs_corpus_with_high_utilization_and_no_shuffle(spark, realistic_dataset):
    chunks_df = packed_pieces(spark, realistic_dataset)
    chunks = records(chunks_df)
    total_capacity = 1024 * len({chunk["sequence_id"] for chunk in chunks})
    assert sum(chunk["length"] for chunk in chunks) > 0.98 * total_capacity
    assert "Exchange" not in get_final_plan(chunks_df)
