"""Deterministic sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.operators.keyed import lookup


def stratified_sample(
    df: DataFrame, strata: Sequence[str], id_column: str, size: int, seed: int
) -> DataFrame:
    """Sample `size` rows uniformly from each stratum, keeping all rows of smaller strata.

    Adds a 1-based `draw` and `stratum_size`. Rows are ranked by a hash of the seed and their unique
    ID, so the sample is independent of row order and partitioning, and stable across task retries.
    For sizes up to `spark.sql.optimizer.windowGroupLimitThreshold`, each task emits only the `size`
    rows with the lowest hashes per stratum, which avoids shuffling entire strata.
    """
    window = Window.partitionBy(*strata).orderBy(
        F.xxhash64(F.lit(seed), id_column), id_column
    )
    sampled = df.withColumn("draw", F.row_number().over(window)).where(
        F.col("draw") <= size
    )
    # Count the ID column so both branches read the same columns and can reuse upstream shuffles.
    stratum_sizes = df.groupBy(*strata).agg(F.count(id_column).alias("stratum_size"))
    return lookup(sampled, stratum_sizes, strata)
