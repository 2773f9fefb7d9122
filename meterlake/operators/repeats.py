"""Lookups that run once per distinct key, so a hot key costs no more to join than any other.

Adaptive query execution (AQE) measures skew in compressed bytes, so it misses millions of identical
rows. These operators collapse duplicates into one row with a count before any shuffle, and spread
them across tasks again at the end.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.operators.keyed import lookup
from meterlake.operators.skew import get_max_group_rows
from meterlake.session import checkpointed

COUNT_COLUMN = "copies"


def counted(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Group by `columns` and count rows into `COUNT_COLUMN`, summing existing counts if present."""
    weight = F.col(COUNT_COLUMN) if COUNT_COLUMN in df.columns else F.lit(1)
    return df.groupBy(*columns).agg(F.sum(weight).alias(COUNT_COLUMN))


def replicate_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `columns` and repeat each row `COUNT_COLUMN` times.

    Large counts are split into chunks so that several tasks can expand them.
    """
    chunk_size = get_max_group_rows(df.sparkSession)
    count = F.col(COUNT_COLUMN)
    start = F.col("_first")
    chunk_starts = F.explode(F.sequence(F.lit(1), count, F.lit(chunk_size))).alias(
        "_first"
    )
    chunks = df.select(*columns, COUNT_COLUMN, chunk_starts).hint(
        "rebalance", *columns, "_first"
    )
    row_numbers = F.explode(F.sequence(start, F.least(start + (chunk_size - 1), count)))
    return chunks.select(*columns, row_numbers.alias("_number")).drop("_number")


def apply_per_distinct_key(
    df: DataFrame, keys: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` to the `counted` distinct keys and inner-join the result back to `df`.

    Null is treated as a regular key value. Hot keys are salted into even buckets, and only their
    `transform` results are replicated.
    """
    df = checkpointed(df.withColumn("_serial", F.monotonically_increasing_id()))
    key_counts = counted(df, keys)
    num_salts = F.ceil(
        F.col(COUNT_COLUMN) / get_max_group_rows(df.sparkSession, df.count())
    )
    # A hot key exceeds the average partition size, so there are fewer hot keys than partitions.
    hot_keys = F.broadcast(
        key_counts.where(num_salts > 1).select(*keys, num_salts.alias("_parts"))
    )
    salt = F.zeroifnull(F.pmod(F.xxhash64("_serial"), F.col("_parts")))
    salted = (
        lookup(df, hot_keys, keys).withColumn("_part", salt).drop("_serial", "_parts")
    )
    results = transform(key_counts).withColumn(
        "_part", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return lookup(salted, results.drop(COUNT_COLUMN), [*keys, "_part"], "inner").drop(
        "_part"
    )
