"""An as-of join that avoids a per-key cross product."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.operators.narrowing import filter_by_keys
from meterlake.operators.ordered import (
    max_preceding,
    max_over_group,
    with_running_aggregates,
)
from meterlake.session import checkpointed


def with_as_of_max(
    df: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value: Column,
    inclusive: bool = False,
) -> DataFrame:
    """Add to each row of `df` the maximum `value` among the candidates with matching `keys`.

    `highest_so_far` covers candidates with a lower `order_col`, or also an equal one if `inclusive`;
    a null in `order_col` is not comparable with any value. `highest_ever` covers all matching
    candidates. Null keys never match. To get the latest candidate, make `value` a struct whose first
    field is the timestamp.

    Both sides are unioned, sorted and scanned once, so the cost grows with the sum of their sizes
    rather than the product, regardless of key skew.
    """
    left = checkpointed(df).withColumn("_asks", F.lit(True))
    matching_candidates = filter_by_keys(
        candidates.dropna(subset=list(keys)), left, keys
    )
    right = matching_candidates.select(*keys, order_col, value.alias("_offer"))
    tiebreaker = F.asc_nulls_first("_asks") if inclusive else F.asc_nulls_last("_asks")
    with_maxima = with_running_aggregates(
        left.unionByName(right, allowMissingColumns=True),
        keys,
        [order_col, tiebreaker],
        many_ties=True,
        highest_so_far=max_preceding(F.when(F.isnotnull(order_col), F.col("_offer"))),
        highest_ever=max_over_group(F.col("_offer")),
    )
    return with_maxima.where("_asks").select(
        *df.columns, "highest_so_far", "highest_ever"
    )
