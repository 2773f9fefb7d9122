from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlake.sources.ranges import (
    HistogramBucket,
    PartitionSpec,
    build_partition_predicates,
)
from tests.support import connect

VALUES = st.none() | st.integers(-9, 9) | st.integers(-(2**63), 2**63 - 1)
ROWS = st.lists(st.tuples(VALUES, VALUES), max_size=40)


def build_histogram(rows):
    for key, count in Counter(key for key, _ in rows).items():
        tiebreakers = [
            value for row_key, value in rows if row_key == key and value is not None
        ]
        yield HistogramBucket(
            key, count, min(tiebreakers, default=None), max(tiebreakers, default=None)
        )


def evaluate_conditions(predicates, rows):
    """Return one tuple of booleans per row, indicating which predicates it satisfies."""
    columns = [pa.array([row[i] for row in rows], pa.int64()) for i in (0, 1)]
    with connect() as conn:
        conn.register("given", pa.table(columns, ["v", "t"]))
        select_list = ", ".join(f"({predicate}) IS TRUE" for predicate in predicates)
        return conn.sql(f"SELECT {select_list} FROM given").fetchall()


@settings(max_examples=60, deadline=None)
@given(seen=ROWS, unseen=ROWS, num_partitions=st.integers(1, 12))
def test_each_row_matches_exactly_one_predicate(seen, unseen, num_partitions):
    predicates = build_partition_predicates(
        PartitionSpec("v", num_partitions, "t"), list(build_histogram(seen))
    )
    assert all(sum(row) == 1 for row in evaluate_conditions(predicates, seen + unseen))


def test_skewed_and_null_keys_are_spread_across_partitions():
    rows = [([500, None, i, i][i % 4], i) for i in range(2400)]
    predicates = build_partition_predicates(
        PartitionSpec("v", 12, "t"), list(build_histogram(rows))
    )
    partition_sizes = [
        sum(column) for column in zip(*evaluate_conditions(predicates, rows))
    ]
    assert max(partition_sizes) <= 1.5 * len(rows) / 12
    assert len(predicates) <= 16
