"""Heavy hitter detection: find a column's frequent values without shuffling the rest."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_heavy_hitters(df: DataFrame, column: str, one_in: int) -> DataFrame:
    """Return each `value` that makes up at least `1 / one_in` of the column's non-null values.

    The result also includes its count, `value_rows`, and `total_rows`. The first pass finds at
    most `2 * one_in` candidates, guaranteed to include every heavy hitter (Misra and Gries, 1982).
    The second pass counts the candidates exactly, treating all other values as a single group.
    """
    values = df.select(F.col(column).alias("value")).dropna()
    frequent_items = values.freqItems(["value"], support=1 / (2 * one_in))
    candidates = frequent_items.select(F.explode("value_freqItems").alias("candidate"))
    counts = (
        values.join(
            F.broadcast(candidates), F.col("value") == F.col("candidate"), "left"
        )
        .groupBy(F.col("candidate").alias("value"))
        .agg(F.count("*").alias("value_rows"))
    )
    with_total = counts.agg(
        F.collect_list(F.struct("*")).alias("counts"),
        F.sum("value_rows").alias("total_rows"),
    ).select(F.inline("counts"), "total_rows")
    is_heavy_hitter = F.col("value_rows") * one_in >= F.col("total_rows")
    return with_total.where(F.isnotnull("value") & is_heavy_hitter)
