"""Tile the cross join between two sides of a group to bound task size, even with skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.operators.keyed import lookup


def with_tiles(
    df: DataFrame, key: str, row_id: str, row_weight: Column, few_keys: bool = False
) -> DataFrame:
    """Replicate rows so that each left/right pair within a `key` shares exactly one `tile`.

    The `is_resident` column is true for the left side and false for the right. `row_weight` is the
    fraction of a tile's per-side capacity that a row uses. Groups missing either side are dropped.
    `df` is scanned twice, and is shuffled unless `few_keys` is set to use a broadcast join.
    """
    is_left = F.col("is_resident")

    def choose_by_side(left_value: Column, right_value: Column) -> Column:
        return F.when(is_left, left_value).otherwise(right_value)

    sides = {"_down": is_left, "_across": ~is_left}
    dims = (
        F.ceil(F.sum(F.when(side, row_weight))).alias(name)
        for name, side in sides.items()
    )
    grid_sizes = df.groupBy(key).agg(*dims).dropna(subset=list(sides))
    height = F.col("_down")
    width = F.col("_across")
    replica = F.col("_other")
    salt = F.pmod(F.xxhash64(row_id), choose_by_side(height, width))
    return (
        lookup(df, F.broadcast(grid_sizes) if few_keys else grid_sizes, [key], "inner")
        .withColumn(
            "_other", F.explode(F.sequence(F.lit(0), choose_by_side(width, height) - 1))
        )
        .withColumn(
            "tile",
            F.xxhash64(
                key, choose_by_side(salt, replica), choose_by_side(replica, salt)
            ),
        )
        .drop("_down", "_across", "_other")
    )
