import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlake.llm import neighbours
from meterlake.llm.neighbours import build_index
from meterlake.llm.neighbours.centroids import CentroidGraph
from meterlake.llm.queries import nearest_vectors
from meterlake.sources.files import read_table
from tests.llm.support import create_corpus_df
from tests.support import collect_tuples

COLUMNS = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def _normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _recall(results, vectors, query_ids):
    """Check scores and ranks, then return recall@5. Vector IDs must equal their row indices."""
    cosines = _normalize_vectors(vectors) @ _normalize_vectors(vectors).T
    np.fill_diagonal(cosines, -2)
    results = sorted(collect_tuples(results))
    assert [row[:2] for row in results] == [
        (q, rank) for q in query_ids for rank in range(1, 6)
    ]
    assert results == sorted(results, key=lambda row: (row[0], -row[3], row[2]))
    assert [row[3] for row in results] == pytest.approx(
        [cosines[r[0], r[2]] for r in results], 1e-12
    )
    return np.mean([row[2] in np.argsort(-cosines[row[0]])[:5] for row in results])


def test_centroid_graph_finds_nearest_centroids_and_balances_clusters():
    rng = np.random.default_rng(0)
    centers = rng.normal(size=(40, 16))[rng.integers(0, 40, 8000)]
    vectors = _normalize_vectors(centers + rng.normal(0, 0.2, centers.shape))
    graph = CentroidGraph.fit(vectors, 400, seed=0)
    exact_nearest = (vectors @ graph.centroids.T).argmax(axis=1)
    assert np.mean(graph.nearest(vectors, 24)[0][:, 0] == exact_nearest) > 0.97
    assert np.bincount(exact_nearest).max() < 3 * 20


def test_tuned_index_probes_few_lists_and_maintains_recall_on_held_out_queries(spark):
    vectors = np.random.default_rng(1).normal(size=(4000, 12))
    vectors_df = create_corpus_df(spark, enumerate(vectors.tolist()), COLUMNS)
    index = build_index(vectors_df, sample_values=12 * 2000)
    search_params = index.tune(vectors_df.where("vec_id % 10 = 1"), 5)
    assert (
        search_params.recall >= 0.96
        and search_params.lists < len(index.graph.value.centroids) / 4
    )
    results_df = index.search(vectors_df.where("vec_id % 10 = 0"), 5, search_params)
    assert _recall(results_df, vectors, range(0, 4000, 10)) >= 0.9
    replica_counts = [
        count for (count,) in collect_tuples(index.postings.select(F.size("lists")))
    ]
    assert (
        len(replica_counts) == 4000
        and min(replica_counts) == 1 < max(replica_counts) <= 8
    )


def test_nearest_vectors_has_high_recall(spark, realistic_dataset):
    rows = sorted(collect_tuples(read_table(spark, realistic_dataset, "embeddings")))
    vectors = np.array([row[1] for row in rows])
    results_df = nearest_vectors(spark, realistic_dataset)
    assert _recall(results_df, vectors, range(0, len(rows), 50)) >= 0.9


def test_breaks_ties_by_smallest_id_when_duplicate_vectors_span_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "_TILE_MEMBERS", 16)
    monkeypatch.setattr(neighbours, "_TILE_QUERIES", 2)
    vectors = np.random.default_rng(2).normal(size=(600, 8))
    vectors[::3] = vectors[0]
    vectors_df = create_corpus_df(spark, enumerate(vectors.tolist()), COLUMNS)
    results = sorted(
        collect_tuples(
            build_index(vectors_df).search(
                vectors_df.where("vec_id IN (0, 6, 300, 597)"), 3
            )
        )
    )
    assert [row[2] for row in results] == [3, 6, 9, 0, 3, 9, 0, 3, 6, 0, 3, 6]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    valid_rows = [(10, [1e200, 0.0]), (11, [3.0, 4.0]), (11, [3.0, 4.0]), (12, [-2.0])]
    vectors_df = create_corpus_df(
        spark, [*enumerate(invalid_vectors), *valid_rows, (None, [1.0, 0.0])], COLUMNS
    )
    results = sorted(
        collect_tuples(
            build_index(vectors_df).search(vectors_df.where("vec_id <= 10"), 5)
        )
    )
    assert results == [(10, 1, 11, pytest.approx(0.6)), (10, 2, 12, -1.0)]


def test_empty_index_returns_no_results(spark):
    index = build_index(create_corpus_df(spark, [], COLUMNS))
    assert index.search(create_corpus_df(spark, [], COLUMNS), 5).count() == 0
    assert (
        index.search(create_corpus_df(spark, [(1, [1.0, 2.0])], COLUMNS), 5).count()
        == 0
    )
