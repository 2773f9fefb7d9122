"""Multiset (bag) operations on DataFrames that may contain duplicate rows."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def multiset_difference(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each distinct row whose occurrence count changed, using null-safe equality.

    Adds `old_rows`, `new_rows` and `change_kind`: 'added', 'removed' or 'recounted'. Both sides go
    through a single aggregation, so duplicates are partially aggregated before the only shuffle.
    """
    combined = old_df.withColumn("_is_new", F.lit(False)).unionByName(
        new_df.withColumn("_is_new", F.lit(True))
    )
    counts = combined.groupBy(old_df.columns).agg(
        F.count_if(~F.col("_is_new")).alias("old_rows"),
        F.count_if("_is_new").alias("new_rows"),
    )
    old_rows = F.col("old_rows")
    new_rows = F.col("new_rows")
    change_kind = (
        F.when(old_rows == 0, "added")
        .when(new_rows == 0, "removed")
        .otherwise("recounted")
    )
    return counts.where(old_rows != new_rows).withColumn("change_kind", change_kind)
