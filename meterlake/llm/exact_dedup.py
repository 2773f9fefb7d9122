"""Skew-aware exact deduplication that handles hot keys separately.

Grouping by digest would send all duplicates of a text to one task. Instead, a Misra-Gries sketch
finds candidate hot digests, and an exact count verifies them and picks a survivor for each. These
few survivors are broadcast, so their duplicates are resolved without a shuffle. Only the remaining
digests, whose groups are known to be small, are shuffled.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.common.storage import materialize
from meterlake.llm.common.tasks import map_batches
from meterlake.llm.common.texts import WHITESPACE

# A digest is hot if it occurs in at least one in this many rows. This bounds the broadcast size.
HOT_KEY_ONE_IN = 10_000


def find_exact_duplicates(
    documents: DataFrame, one_in: int = HOT_KEY_ONE_IN
) -> DataFrame:
    """Group documents whose texts are identical after removing all whitespace.

    Returns one row per input row: `doc_id`, the `keep_id` of its group's survivor, `group_size`,
    a `kept` flag, and the `text_sha256` of the text without whitespace. The survivor has the most
    code points in its original text, with ties broken by smallest id (nulls last).

    Null, empty and blank texts form one group. Exactly one row is kept per group, even if rows are
    fully identical. Empty input produces empty output.
    """
    digests = _build_digest_table(documents)
    joined = digests.join(
        F.broadcast(_aggregate_hot_digests(digests, one_in)), "digest", "left"
    )
    window = Window.partitionBy("digest")
    hot_rows = joined.where(F.isnotnull("winner"))
    cold_rows = joined.where(F.isnull("winner")).withColumns(
        {
            "winner": F.min(_survivor_sort_key()).over(window),
            "group_size": F.count("*").over(window),
        }
    )
    return hot_rows.unionByName(cold_rows).select(
        "doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("serial") == F.col("winner.serial")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    documents: DataFrame, one_in: int = HOT_KEY_ONE_IN
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, with all their columns."""
    hot_digests = _aggregate_hot_digests(_build_digest_table(documents), one_in)
    keyed = documents.select(*_dedup_columns(), F.struct("*").alias("document"))
    is_survivor = F.col("doc_id").eqNullSafe(F.col("winner.doc_id")) & (
        F.col("shortness") == F.col("winner.shortness")
    )
    window = Window.partitionBy("digest").orderBy(
        "shortness", F.asc_nulls_last("doc_id")
    )
    return (
        keyed.join(F.broadcast(hot_digests), "digest", "left")
        .where(F.isnull("winner") | is_survivor)
        .withColumn("place", F.row_number().over(window))
        .where(F.col("place") == 1)
        .select("document.*")
    )


class MisraGries:
    """Heavy-hitters sketch of up to `size` counters that undercount by at most total / (size + 1)."""

    def __init__(self, size: int):
        self._size = size
        self.keys = self.counts = np.zeros(0, np.int64)

    def add(self, keys: np.ndarray) -> None:
        """Count a batch of keys, then decrement all counters until at most `size` remain."""
        weights = np.concatenate([self.counts, np.ones(len(keys), np.int64)])
        keys, inverse = np.unique(
            np.concatenate([self.keys, keys]), return_inverse=True
        )
        counts = np.bincount(inverse, weights).astype(np.int64)
        if len(counts) > self._size:
            counts -= np.partition(counts, -self._size - 1)[-self._size - 1]
        self.keys, self.counts = keys[counts > 0], counts[counts > 0]


def _dedup_columns() -> list[Column]:
    text = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(F.regexp_replace(text, f"[{WHITESPACE}]+", ""), 256))
    return [
        F.col("doc_id"),
        (-F.length(text)).alias("shortness"),
        digest.alias("digest"),
    ]


def _build_digest_table(documents: DataFrame) -> DataFrame:
    """Materialize one narrow row per document, with a `serial` to distinguish identical rows."""
    row_id = F.monotonically_increasing_id().alias("serial")
    return materialize(documents.select(*_dedup_columns(), row_id), "digests")


def _survivor_sort_key() -> Column:
    """Return a sort key whose minimum identifies the survivor of a group."""
    return F.struct(
        "shortness", F.isnull("doc_id").alias("unnamed"), "doc_id", "serial"
    )


def _aggregate_hot_digests(digests: DataFrame, one_in: int) -> DataFrame:
    """Return `digest`, `winner` and `group_size` for each hot digest (at most `one_in` rows)."""
    num_counters = 2 * one_in

    def sketch_partition(batches):
        sketch = MisraGries(num_counters)
        for batch in batches:
            sketch.add(batch["key"].to_numpy())
        yield sketch.keys, sketch.counts

    keyed = digests.withColumn("key", F.xxhash64("digest"))
    # A hot key's merged count exceeds 1 / num_counters of all rows, so the limit cannot drop it.
    candidates = (
        map_batches(keyed.select("key"), sketch_partition, "key long, count long")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
        .orderBy(F.desc("count"), "key")
        .limit(num_counters)
    )
    hot_digests = (
        keyed.join(F.broadcast(candidates), "key", "left_semi")
        .groupBy("digest")
        .agg(
            F.min(_survivor_sort_key()).alias("winner"),
            F.count("*").alias("group_size"),
        )
        .where(F.col("group_size") >= max(2, -(-digests.count() // one_in)))
    )
    return materialize(hot_digests, "frequent_digests")
