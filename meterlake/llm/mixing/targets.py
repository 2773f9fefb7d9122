"""Compute the target word count for each source in a mix."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.common.storage import materialize
from meterlake.operators.ordered import (
    sum_preceding,
    with_row_number,
    with_running_aggregates,
)


def compute_source_targets(
    sizes: DataFrame, weight: Column, scale: float, max_epochs: float
) -> DataFrame:
    """Compute `source_rank`, `source_size` and `target` per `source` from the `words` column.

    A budget of `scale` times the total word count is allocated by weight. Each target is capped at
    `max_epochs` times its source's size, and the excess is redistributed by weight until no target
    exceeds its cap. Sources with a null or non-positive weight get a target of zero.
    """
    totals = sizes.groupBy("source").agg(F.sum("words").alias("source_size"))
    sources = materialize(
        with_row_number(totals, [], [F.isnull("source"), "source"], "source_rank")
        .withColumn("source_rank", F.col("source_rank") - 1)
        .withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
        .withColumn("limit", F.col("source_size") * float(max_epochs)),
        "mix_sources",
    )
    target = F.least("limit", F.col("weight") * _solve_words_per_weight(sources, scale))
    return sources.select(
        "source", "source_rank", "source_size", target.alias("target")
    )


def _solve_words_per_weight(sources: DataFrame, scale: float) -> float:
    """Return the words per unit of weight after redistribution (the water-filling level).

    Sources reach their caps in order of `limit / weight`. Assuming that any prefix of this order is
    capped gives a lower bound on the true level, so the solution is the maximum over all prefixes.
    """
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    if not total_weight:
        return 0.0
    prefix_sums = with_running_aggregates(
        sources.where(F.col("weight") > 0),
        [],
        [F.col("limit") / F.col("weight"), "source_rank"],
        full_words=sum_preceding(F.col("limit")),
        full_weights=sum_preceding(F.col("weight")),
    )
    remaining_words = scale * total_words - F.zeroifnull("full_words")
    words_per_weight = F.try_divide(
        remaining_words, total_weight - F.zeroifnull("full_weights")
    )
    return prefix_sums.agg(F.max(words_per_weight)).first()[0]
