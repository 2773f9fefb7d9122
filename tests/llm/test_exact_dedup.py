from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlake.llm.exact_dedup import (
    MisraGries,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from meterlake.llm.queries import exact_copies
from meterlake.llm.sql import EXACT_COPIES_SQL
from meterlake.sources.files import read_table
from tests.llm.support import assert_matches_sql, create_corpus_df, make_edge_case_rows
from tests.support import assert_rows, get_shuffle_row_counts, collect_tuples


def _rows():
    frequent_rows = [(1000 + n, "a b" + " " * (n % 3)) for n in range(30)]
    tie_break_rows = [(1002, "a b  "), (1002, "ab"), (None, "a  b ")]
    return [
        *make_edge_case_rows(),
        *frequent_rows,
        *tie_break_rows,
        (7, "é\nx"),
        (6, "é x"),
        (5, "éx"),
        (8, "É x"),
    ]


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 12), min_size=1, max_size=30), max_size=6))
def test_misra_gries_undercount_is_bounded(batches):
    sketch = MisraGries(3)
    exact_counts = Counter(sum(batches, []))
    for batch in batches:
        sketch.add(np.array(batch))
    estimates = dict(zip(sketch.keys.tolist(), sketch.counts.tolist()))
    assert len(estimates) <= 3
    assert all(
        0 <= n - estimates.get(key, 0) <= exact_counts.total() / 4
        for key, n in exact_counts.items()
    )


@pytest.mark.parametrize("one_in", [1, 4, 1000], ids=["none frequent", "one", "all"])
def test_duplicate_groups_are_independent_of_heavy_hitter_threshold(spark, one_in):
    documents_df = create_corpus_df(spark, _rows())
    groups_df = find_exact_duplicates(documents_df, one_in)
    assert_matches_sql(groups_df, documents_df, EXACT_COPIES_SQL)
    deduped_df = drop_exact_duplicates(documents_df, one_in)
    assert deduped_df.dtypes == documents_df.dtypes
    assert_rows(
        deduped_df.select("doc_id"),
        *collect_tuples(groups_df.where("kept").select("doc_id")),
    )
    assert_rows(deduped_df.where("doc_id = 1002").select("text"), ("a b  ",))


def test_heavy_hitter_duplicates_are_not_shuffled(spark):
    documents_df = create_corpus_df(
        spark, [(n, "same" if n % 3 == 0 else f"text {n}") for n in range(300)]
    )
    assert (
        sum(get_shuffle_row_counts(find_exact_duplicates(documents_df, one_in=10)))
        == 200
    )


def test_empty_corpus_returns_no_rows(spark):
    assert find_exact_duplicates(create_corpus_df(spark, [])).count() == 0
    assert drop_exact_duplicates(create_corpus_df(spark, [])).count() == 0


def test_exact_copies_match_reference_sql(spark, realistic_dataset):
    documents_df = read_table(spark, realistic_dataset, "documents")
    assert_matches_sql(
        exact_copies(spark, realistic_dataset), documents_df, EXACT_COPIES_SQL
    )
