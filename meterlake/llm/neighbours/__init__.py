"""Approximate nearest neighbour search by cosine similarity over balanced posting lists.

The design follows Chen et al., "SPANN" (2021). Only the centroids and their graph are held in
memory. Each vector is assigned to its nearest posting list, and replicated to a few more if it is
near a cluster boundary. A query probes the lists whose centroids are almost as close as the nearest
one. The number of probes needed depends on the data, so `VectorIndex.tune` calibrates it against an
exact search.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.common.arrays import counts_to_offsets
from meterlake.llm.common.storage import materialize
from meterlake.llm.common.tasks import map_batches, map_groups
from meterlake.llm.common.tiles import with_tiles
from meterlake.llm.neighbours.centroids import CentroidGraph
from meterlake.llm.neighbours.vectors import (
    MATCHES_SCHEMA,
    Vectors,
    ranked,
    clean_vectors,
)

_BOUNDARY_RATIO = 1.3
_FEWEST_LISTS = 8
# Approximate number of posting list members and queries that a task compares at a time.
_TILE_MEMBERS = 2048
_TILE_QUERIES = 512


@dataclass(frozen=True)
class ProbeSettings:
    """Limits on the posting lists that a query probes.

    A query probes up to `lists` lists within `ratio` times the distance to its nearest centroid.
    `recall` is the fraction of true neighbours found with these settings during tuning.
    """

    lists: int
    ratio: float = float("inf")
    recall: float | None = None


@dataclass(frozen=True)
class VectorIndex:
    """A broadcast `CentroidGraph` and a postings table of `vec_id`, `embedding` and `lists`."""

    graph: Broadcast
    postings: DataFrame

    def search(
        self, queries: DataFrame, count: int, settings: ProbeSettings | None = None
    ) -> DataFrame:
        """Find up to `count` approximate nearest neighbours per query, excluding its own `vec_id`.

        Returns `query_id`, a one-based `rank`, `vec_id` and `score`, the double-precision cosine
        similarity of the original vectors. Ties go to the smaller id. Queries are validated and
        deduplicated as in `build_index`. If `settings` is omitted, `tune` is run first.
        """
        settings, graph = settings or self.tune(queries, count), self.graph

        def select_lists(unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            list_ids, ratios = _find_candidate_lists(
                graph.value, unit_vectors, settings.lists, count
            )
            return list_ids[ratios <= settings.ratio], (ratios <= settings.ratio).sum(
                axis=1
            )

        dimensions = graph.value.centroids.shape[1]

        def search_tile(tile: pa.Table):
            candidates = Vectors.of(tile.filter(tile["is_resident"]), dimensions)
            query_vectors = Vectors.of(
                tile.filter(pc.invert(tile["is_resident"])), dimensions
            )
            return (
                query_vectors.best_among(candidates, count)
                if len(candidates.ids)
                else ([], [], [])
            )

        probes = materialize(
            _assign_lists(clean_vectors(queries), dimensions, select_lists),
            "vector_queries",
        )
        postings_and_probes = self.postings.withColumn(
            "is_resident", F.lit(True)
        ).unionByName(probes.withColumn("is_resident", F.lit(False)))
        entries = postings_and_probes.withColumn("list", F.explode("lists")).drop(
            "lists"
        )
        row_weight = F.when(F.col("is_resident"), 1 / _TILE_MEMBERS).otherwise(
            1 / _TILE_QUERIES
        )
        tiles = with_tiles(entries, "list", "vec_id", row_weight, few_keys=True)
        return ranked(map_groups(tiles, "tile", search_tile, MATCHES_SCHEMA), count)

    def tune(
        self,
        queries: DataFrame,
        count: int,
        target_recall: float = 0.96,
        sample_size: int = 256,
    ) -> ProbeSettings:
        """Find the smallest probe settings that reach `target_recall` on a sample of queries.

        Uses up to `sample_size` queries. The ground truth comes from one exact scan of all vectors.
        """
        graph = self.graph.value
        sample = (
            clean_vectors(queries)
            .orderBy(F.xxhash64("vec_id"))
            .limit(sample_size)
            .toArrow()
        )
        query_vectors = Vectors.of(sample.sort_by("vec_id"), graph.centroids.shape[1])
        ground_truth = self._true_nearest(query_vectors, count)
        settings = ProbeSettings(max(_FEWEST_LISTS, count + 1))
        while ground_truth:
            list_ids, ratios = _find_candidate_lists(
                graph, query_vectors.unit(), settings.lists, count
            )
            hit_ratios = (
                ratios[row][np.isin(list_ids[row], neighbour_lists)]
                for row, neighbour_lists in ground_truth
            )
            required_ratios = np.array(
                [hits.min(initial=np.inf) for hits in hit_ratios]
            )
            ratio = float(np.quantile(required_ratios, target_recall, method="higher"))
            if np.isfinite(ratio):
                return ProbeSettings(
                    settings.lists, ratio, float(np.mean(required_ratios <= ratio))
                )
            settings = ProbeSettings(settings.lists * 3 // 2)
        return settings

    def _true_nearest(
        self, query_vectors: Vectors, count: int
    ) -> list[tuple[int, list[int]]]:
        """Return (query row index, posting list ids) per exact neighbour of a small query set."""
        broadcast_queries = self.postings.sparkSession.sparkContext.broadcast(
            query_vectors
        )

        def scan_partition(batches):
            for batch in _slice_batches(batches):
                yield broadcast_queries.value.best_among(
                    Vectors.of(batch, broadcast_queries.value.values.shape[1]), count
                )

        exact_matches = ranked(
            map_batches(self.postings.drop("lists"), scan_partition, MATCHES_SCHEMA),
            count,
        )
        neighbour_lists = self.postings.join(
            F.broadcast(exact_matches), "vec_id"
        ).select("query_id", "lists")
        return [
            (np.searchsorted(query_vectors.ids, query_id), list_ids)
            for query_id, list_ids in neighbour_lists.collect()
        ]


def build_index(
    vectors: DataFrame,
    list_size: int = 48,
    replicas: int = 8,
    sample_values: int = 1 << 23,
    seed: int = 0,
) -> VectorIndex:
    """Build an index from the `vec_id` and `embedding` columns of `vectors`.

    Centroids are fitted on a sample of at most `sample_values` scalar values. There is one centroid
    per `list_size` rows, capped at one per four sampled rows to bound the broadcast size. Each
    vector is assigned to at most `replicas` posting lists. List length is unbounded: searches of
    long lists are split across tasks.

    Rows are dropped if their id is null, or their vector is null, zero or has a null or non-finite
    component. Duplicate ids keep the lexicographically smallest vector. Short vectors are
    zero-padded. An empty index returns no matches.
    """
    valid_vectors = materialize(clean_vectors(vectors), "vectors")
    max_length = F.coalesce(F.max(F.size("embedding")), F.lit(1))
    num_vectors, dimensions = valid_vectors.agg(F.count("*"), max_length).first()
    max_samples = max(sample_values // dimensions, 1)
    sample = _collect_unit_vectors(
        valid_vectors.sample(min(1.0, max_samples / max(num_vectors, 1)), seed).limit(
            max_samples
        ),
        dimensions,
    )
    num_lists = max(min(num_vectors // list_size, len(sample) // 4), 1)
    graph = valid_vectors.sparkSession.sparkContext.broadcast(
        CentroidGraph.fit(sample, num_lists, seed)
    )
    postings = _assign_lists(
        valid_vectors,
        dimensions,
        lambda unit_vectors: graph.value.assign(
            unit_vectors, replicas, _BOUNDARY_RATIO
        ),
    )
    return VectorIndex(graph, materialize(postings, "vector_postings"))


def _collect_unit_vectors(few: DataFrame, dimensions: int) -> np.ndarray:
    """Collect a small DataFrame as a matrix of unit vectors, or one arbitrary vector if empty."""
    batches = _slice_batches(few.toArrow().to_batches())
    blocks = [
        Vectors.of(batch, dimensions).unit().astype(np.float32) for batch in batches
    ]
    return np.concatenate(blocks or [np.eye(1, dimensions)])


def _find_candidate_lists(
    graph: CentroidGraph, unit_vectors: np.ndarray, max_lists: int, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids of the nearest posting lists and their distances relative to the closest.

    The first `count + 1` ratios are set to 1, so enough lists survive pruning for `count` results.
    """
    list_ids, distances = graph.nearest(unit_vectors, max_lists)
    ratios = distances / distances[:, :1]
    ratios[:, : count + 1] = 1
    return list_ids, ratios


def _assign_lists(rows: DataFrame, dimensions: int, select_lists) -> DataFrame:
    """Add a `lists` column of posting list ids.

    `select_lists` maps unit vectors to flattened list ids and the number of lists per vector.
    """

    def add_lists(batches):
        for batch in _slice_batches(batches):
            list_ids, counts = select_lists(Vectors.of(batch, dimensions).unit())
            list_array = pa.ListArray.from_arrays(
                counts_to_offsets(counts).astype(np.int32), list_ids
            )
            yield batch["vec_id"], batch["embedding"], list_array

    embedding_type = rows.schema["embedding"].dataType.simpleString()
    return map_batches(
        rows, add_lists, f"vec_id long, embedding {embedding_type}, lists array<long>"
    )


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _TILE_MEMBERS):
            yield batch.slice(start, _TILE_MEMBERS)
