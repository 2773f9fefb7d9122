"""Mitigate data skew by detecting hot keys and salting them across multiple buckets."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.common.arrays import extend_hash, hash_rows, lookup_sorted
from meterlake.llm.common.tasks import map_batches

# Expected sample count for a key at the limit, so keys far above it are reliably detected.
_SAMPLES_PER_HOT_KEY = 32
# Caps the broadcast at 16 MB. Any key past the cap has less than a millionth of all records.
_MAX_HOT_KEYS = 1 << 20


@dataclass(frozen=True)
class HotKeys:
    """Sorted 64-bit `keys` with about `limit` records or more, and their estimated `counts`."""

    keys: np.ndarray
    counts: np.ndarray
    limit: int

    def counts_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the estimated record count for each key, or 0 if the key is not hot."""
        return np.append(self.counts, 0).take(lookup_sorted(self.keys, keys))

    def spread(self, keys: np.ndarray, *salts: np.ndarray) -> np.ndarray:
        """Return `keys` with each hot key split by `salts` into enough subkeys to fit `limit`."""
        counts = self.counts_of(keys)
        hot, salted = np.flatnonzero(counts), keys.copy()
        num_splits = (counts[hot] // self.limit + 1).astype(np.uint64)
        salted[hot] = extend_hash(
            keys[hot], hash_rows(*(salt[hot] for salt in salts)) % num_splits
        )
        return salted


def find_hot_keys(
    rows: DataFrame,
    keys_of: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    limit: int,
) -> Broadcast:
    """Estimate and broadcast `HotKeys` from a sample of `rows`, extracting keys with `keys_of`.

    Like range partition boundaries, hot keys affect how work is distributed, never the result.
    """

    def count_keys(batches):
        for keys in keys_of(batches):
            yield np.unique(keys.view(np.int64), return_counts=True)

    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / limit)
    top_keys = (
        map_batches(rows.sample(fraction, seed=0), count_keys, "key long, count long")
        .groupBy("key")
        .agg(F.ceil(F.sum("count") / fraction).alias("count"))
        .where(F.col("count") >= limit)
        .orderBy(F.desc("count"), "key")
        .limit(_MAX_HOT_KEYS)
        .toArrow()
    )
    keys = top_keys["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    hot_keys = HotKeys(keys[order], top_keys["count"].to_numpy()[order], limit)
    return rows.sparkSession.sparkContext.broadcast(hot_keys)
