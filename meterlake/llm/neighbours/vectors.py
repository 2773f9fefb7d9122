"""Convert vector tables to matrices and run exact nearest neighbour search on bounded batches."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.common.arrays import concat_ranges
from meterlake.llm.common.tasks import Columns

MATCHES_SCHEMA = "query_id long, vec_id long, score double"

# Well above the rounding error that summation order can introduce in a cosine similarity.
_TOLERANCE = 1e-9
_PAIRS_PER_BATCH = 4096


@dataclass(frozen=True)
class Vectors:
    """Float64 vectors, each scaled by a power of two, which preserves cosine similarity exactly."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, batch: pa.Table | pa.RecordBatch, dimensions: int) -> Self:
        """Build from `vec_id` and `embedding` columns, zero-padding or truncating to `dimensions`.

        Norms are computed before truncation.
        """
        lengths = np.asarray(pc.list_value_length(batch["embedding"]))
        values = np.zeros((len(lengths), lengths.max(initial=dimensions)))
        values[np.arange(values.shape[1]) < lengths[:, None]] = pc.list_flatten(
            batch["embedding"]
        )
        values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        norms = np.sqrt((values * values).sum(axis=1))
        return cls(np.asarray(batch["vec_id"]), values[:, :dimensions], norms)

    def unit(self) -> np.ndarray:
        """Return the L2-normalised vectors."""
        return self.values / self.norms[:, None]

    def best_among(self, candidates: "Vectors", count: int) -> Columns:
        """Return the `count` nearest candidates for each vector as `MATCHES_SCHEMA` columns.

        Self-matches are excluded. The matrix product is only a prefilter: each remaining pair is
        rescored separately, so its score is identical in every task and equal vectors tie.
        """
        similarities = self.unit() @ candidates.unit().T
        is_different_id = self.ids[:, None] != candidates.ids
        kth = max(len(candidates.ids) - count, 0)
        thresholds = np.partition(
            np.where(is_different_id, similarities, -np.inf), kth, axis=1
        )[:, [kth]]
        rows, columns = np.nonzero(
            is_different_id & (similarities >= thresholds - _TOLERANCE)
        )
        scores = np.empty(len(rows))
        for start in range(0, len(rows), _PAIRS_PER_BATCH):
            pairs = slice(start, start + _PAIRS_PER_BATCH)
            scores[pairs] = (
                self.values[rows[pairs]] * candidates.values[columns[pairs]]
            ).sum(axis=1)
        scores /= self.norms[rows] * candidates.norms[columns]
        order = np.lexsort((candidates.ids[columns], -scores, rows))
        top_indices = order[concat_ranges(0, np.bincount(rows)) < count]
        return (
            self.ids[rows[top_indices]],
            candidates.ids[columns[top_indices]],
            scores[top_indices],
        )


def clean_vectors(vectors: DataFrame) -> DataFrame:
    """Keep the smallest finite, non-zero `embedding` for each non-null `vec_id`."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = is_finite & F.exists("embedding", lambda value: value != 0)
    valid_vectors = vectors.where(F.isnotnull("vec_id") & is_valid)
    vec_id = F.col("vec_id").cast("long").alias("vec_id")
    return valid_vectors.groupBy(vec_id).agg(F.min("embedding").alias("embedding"))


def ranked(matches: DataFrame, count: int) -> DataFrame:
    """Return the top `count` distinct matches for each query, with their `rank`."""
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    top_matches = matches.withColumn("rank", F.dense_rank().over(window)).where(
        F.col("rank") <= count
    )
    return top_matches.select("query_id", "rank", "vec_id", "score").distinct()
