"""Skew detection: check for hot keys before choosing a plan that assumes there are none."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Session config for the maximum rows of one group per task. Defaults to the average shuffle
# partition size or `_MIN_SKEW_ROWS`, whichever is larger.
GROUP_LIMIT_SETTING = "spark.meterlake.maxGroupRows"

_MIN_SKEW_ROWS = 10_000
_MAX_PARTITIONS = 10_000
_BUCKETS_PER_PARTITION = 6


def may_have_large_group(df: DataFrame, keys: Sequence[str]) -> bool:
    """Check for possible skew, returning False only if every group fits in a single task.

    Counts rows in a few hash buckets per shuffle partition; each bucket's count is an upper bound
    on the size of its groups. This reads only the key columns and shuffles very little data.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    bucket = F.shiftright(
        F.xxhash64(*keys), 64 - (num_partitions * _BUCKETS_PER_PARTITION).bit_length()
    )
    max_count, total = (
        df.groupBy(bucket).count().agg(F.max("count"), F.sum("count")).first()
    )
    return total is not None and max_count > get_max_group_rows(df.sparkSession, total)


def get_max_group_rows(spark: SparkSession, total_rows: int = 0) -> int:
    """Return the maximum rows of one group per task, given `total_rows` across all groups."""
    default_limit = max(total_rows // get_shuffle_partitions(spark), _MIN_SKEW_ROWS)
    return int(spark.conf.get(GROUP_LIMIT_SETTING, None) or default_limit)


def repartition_unless_skewed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys` so that downstream steps whose keys include them share one shuffle.

    Skewed input is returned unchanged, so the next aggregation can pre-aggregate its hot keys.
    """
    return df if may_have_large_group(df, keys) else df.repartition(*keys)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the capped shuffle partition count, or the cap on platforms that set it to 'auto'."""
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    return (
        min(int(partitions), _MAX_PARTITIONS)
        if partitions.isdigit()
        else _MAX_PARTITIONS
    )
