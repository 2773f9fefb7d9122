import random
from collections import defaultdict
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlake.llm.jaccard import find_near_duplicates
from meterlake.llm.jaccard.trie import SetTrie
from meterlake.llm.queries import near_duplicate_groups
from meterlake.llm.sql import NEAR_DUPLICATE_GROUPS_SQL
from meterlake.sources.files import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    create_corpus_df,
    generate_words,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_rows


def _cluster_brute_force(rows, length=5, percent=75):
    shingle_sets, null_id_rows = defaultdict(set), []
    for doc_id, text in rows:
        words = split_words(text)
        starts = range(max(len(words) - length + 1, min(len(words), 1)))
        shingles = {tuple(words[start : start + length]) for start in starts}
        if doc_id is None:
            null_id_rows.append((None, len(shingles), None))
        else:
            shingle_sets[doc_id] |= shingles
    labels = {doc_id: doc_id for doc_id in shingle_sets}
    for left, right in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            min_label, max_label = sorted((labels[left], labels[right]))
            labels |= {
                doc_id: min_label
                for doc_id, label in labels.items()
                if label == max_label
            }
    return null_id_rows + [
        (doc_id, len(shingle_sets[doc_id]), label) for doc_id, label in labels.items()
    ]


_SETS = st.frozensets(st.integers(1, 10), min_size=1)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(_SETS, min_size=1, max_size=12), _SETS, st.sampled_from([30, 50, 75, 100])
)
def test_trie_search_matches_brute_force_jaccard(sets, query_set, percent):
    matches = []

    def record_match(set_index):
        matches.append(set_index)
        return 1 << set_index

    trie = SetTrie([np.array(sorted(s)) for s in sets], list(map(len, sets)), percent)
    trie.search(
        np.array(sorted(query_set)), len(query_set), 2 ** len(sets) - 1, record_match
    )
    is_similar = [
        100 * len(s & query_set) >= percent * len(s | query_set) for s in sets
    ]
    assert sorted(matches) == np.flatnonzero(is_similar).tolist()


def test_handles_edge_cases_threshold_boundary_and_transitive_matches(spark):
    chain_words = generate_words("chain", 200)
    rows = [
        *make_edge_case_rows(),
        (20, "a b c d e f g"),
        (21, "A  b\nc d e f g h"),
        (22, "a b c d e f é"),
        (23, "X"),
        (24, "two words"),
        (25, "words two"),
        (26, ""),
        (27, EDGE_CASE_TEXTS[-1][20_000:]),
        (28, generate_text(3, 20)),
        *((500 - n, " ".join(chain_words[8 * n : 8 * n + 80])) for n in range(15)),
    ]
    assert_rows(
        find_near_duplicates(create_corpus_df(spark, rows)), *_cluster_brute_force(rows)
    )


def test_finds_all_matches_across_small_tries_and_buckets(spark):
    rng = random.Random(3)
    shared_words = generate_words("crowd", 24)
    vocabulary = generate_words(0, 18)
    texts = [" ".join(rng.sample(vocabulary, rng.randint(4, 9))) for _ in range(200)]
    texts += [
        " ".join([*rng.sample(shared_words, rng.randint(17, 24)), f"own{n}"])
        for n in range(100)
    ]
    rows = list(zip(rng.sample(range(300), 300), texts))
    groups_df = find_near_duplicates(
        create_corpus_df(spark, rows), words=1, trie_sets=8, bucket_records=400
    )
    assert_rows(groups_df, *_cluster_brute_force(rows, length=1))


def test_near_duplicate_groups_match_reference_sql(spark, realistic_dataset):
    groups_df = near_duplicate_groups(spark, realistic_dataset)
    documents_df = read_table(spark, realistic_dataset, "documents")
    assert_matches_sql(groups_df, documents_df, NEAR_DUPLICATE_GROUPS_SQL)
