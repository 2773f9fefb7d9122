import random

import pytest

from meterlake.operators.hierarchy import (
    DEAD_END,
    FOUND,
    CYCLE,
    find_nearest_marked_ancestor,
)
from tests.support import assert_rows, create_df

COLUMNS = "id BIGINT, parent BIGINT, marked BOOLEAN"


def traverse_ancestors(nodes, start):
    nodes_by_id = {node: (parent, marked) for node, parent, marked in nodes}
    node, visited = start, set()
    while node in nodes_by_id and node not in visited:
        if nodes_by_id[node][1]:
            return start, FOUND, node, len(visited)
        visited.add(node)
        node = nodes_by_id[node][0]
    return start, CYCLE if node in visited else DEAD_END, None, None


def assert_matches_traversal(spark, nodes):
    result_df = find_nearest_marked_ancestor(create_df(spark, COLUMNS, *nodes))
    assert_rows(result_df, *(traverse_ancestors(nodes, node[0]) for node in nodes))


@pytest.mark.parametrize("seed", range(2))
def test_random_graph_matches_reference_traversal(spark, seed):
    rng = random.Random(seed)
    marks = [True, None] + [False] * 30
    parents = [None, *range(305)]
    assert_matches_traversal(
        spark, [(i, rng.choice(parents), rng.choice(marks)) for i in range(300)]
    )


def test_long_chain_is_not_reported_as_cycle(spark):
    chain = [(i, i - 1, i == 0) for i in range(1100)]
    cycle_with_tail = [(2000 + i, 2000 + (i + 1) % 64, False) for i in range(80)]
    assert_matches_traversal(spark, [*chain, *cycle_with_tail, (3000, 3000, False)])
