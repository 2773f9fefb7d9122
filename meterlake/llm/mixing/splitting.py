"""Split exact quotas across shards using a binary tree of multivariate hypergeometric draws.

The root covers all shards and quotas. Each node samples a proportional share of its blocks, without
replacement, for the left half of its shards and assigns the rest to the right half. The leaves have
the same distribution as a global shuffle of the blocks, and the quotas add up exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Probability mass beyond this many standard deviations is negligible in double precision.
_DEVIATIONS = 10
_LEVELS_PER_STAGE = 6


def split_quotas(quotas: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Split the `quota` of each `urn` across evenly sized shards. The urn count must be small.

    Returns `shard`, `urn`, the shard's `quota`, and `first`, the number of that urn's blocks
    assigned to lower-numbered shards. Rows with a zero quota are omitted.
    """
    shares = F.collect_list(
        F.struct("urn", F.lit(0).cast("long").alias("first"), "quota")
    )
    nodes = quotas.agg(F.array_sort(shares).alias("shares")).select(
        F.lit(0).alias("shard"), F.lit(num_shards).alias("width"), "shares"
    )
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes = _split_nodes(nodes, seed)
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(min(2**level, 4096), "shard")
    return nodes.select("shard", F.inline("shares")).where(F.col("quota") > 0)


def hypergeometric(
    successes: Column, total: Column, draws: Column, random_key: Column
) -> Column:
    """Sample the number of successes in `draws` draws without replacement.

    The population has `successes` successes among `total` items. A single pass over the possible
    counts updates the log probability incrementally and selects one with the Gumbel-max trick,
    using noise hashed from `random_key`.
    """
    failures = total - successes
    success_rate = successes / F.greatest(total, F.lit(1))
    mean = draws * success_rate
    margin = _DEVIATIONS * (F.sqrt(mean * (1 - success_rate)) + 2)
    min_count = F.greatest(F.lit(0), draws - failures, F.floor(mean - margin))
    max_count = F.least(successes, draws, F.ceil(mean + margin))

    def make_state(
        log_weight: Column, best_score: Column, best_count: Column
    ) -> Column:
        return F.struct(
            log_weight.alias("log_weight"),
            best_score.alias("best"),
            best_count.alias("choice"),
        )

    def update_state(acc: Column, count: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(random_key, count), 12) + 0.5
        ) / 2.0**52
        score = acc.log_weight - F.log(-F.log(uniform))
        pmf_ratio = (
            (successes - count)
            / (count + 1)
            * (draws - count)
            / (failures - draws + count + 1)
        )
        best_count = F.when(score > acc.best, count).otherwise(acc.choice)
        return make_state(
            acc.log_weight + F.log(pmf_ratio), F.greatest(score, acc.best), best_count
        )

    initial_state = make_state(F.lit(0.0), F.lit(float("-inf")), min_count)
    return F.aggregate(
        F.sequence(min_count, max_count),
        initial_state,
        update_state,
        lambda acc: acc.choice,
    )


def _split_nodes(nodes: DataFrame, seed: int) -> DataFrame:
    """Split each node (`width` shards starting at `shard`) in two. Leaves are unchanged."""
    shard, width = F.col("shard"), F.col("width")
    left_width = F.shiftright(width, 1)

    def make_share(parent: Column, offset: Column, quota: Column) -> Column:
        return F.struct(
            parent.urn.alias("urn"), offset.alias("first"), quota.alias("quota")
        )

    def make_node(first_shard: Column, num_shards: Column, shares: Column) -> Column:
        fields = (
            first_shard.alias("shard"),
            num_shards.alias("width"),
            shares.alias("shares"),
        )
        return F.struct(*fields)

    left_shares = F.zip_with(
        "shares",
        "drawn",
        lambda parent, drawn: make_share(parent, parent["first"], drawn),
    )
    right_shares = F.zip_with(
        "shares",
        "drawn",
        lambda parent, drawn: make_share(
            parent, parent["first"] + drawn, parent.quota - drawn
        ),
    )
    total = F.aggregate(
        "shares.quota", F.lit(0).cast("long"), lambda acc, quota: acc + quota
    )
    random_key = F.xxhash64(F.lit(seed), shard, width)
    drawn = _multivariate_hypergeometric(
        F.col("shares.quota"), total, F.floor(total * left_width / width), random_key
    )
    children = F.array(
        make_node(shard, left_width, left_shares),
        make_node(shard + left_width, width - left_width, right_shares),
    )
    return nodes.withColumn("drawn", drawn).select(F.inline(children)).where(width > 0)


def _multivariate_hypergeometric(
    quotas: Column, total: Column, draws: Column, random_key: Column
) -> Column:
    """Sample the number of draws from each quota in turn, conditional on the earlier counts."""

    def make_state(
        counts: Column, remaining_items: Column, remaining_draws: Column
    ) -> Column:
        return F.struct(
            counts.alias("counts"),
            remaining_items.alias("items"),
            remaining_draws.alias("wanted"),
        )

    def update_state(acc: Column, quota: Column) -> Column:
        remaining_draws = acc.wanted - F.zeroifnull(
            F.try_element_at(acc.counts, F.lit(-1))
        )
        step_key = F.xxhash64(random_key, F.size(acc.counts))
        count = hypergeometric(quota, acc["items"], remaining_draws, step_key)
        return make_state(
            F.array_append(acc.counts, count), acc["items"] - quota, remaining_draws
        )

    initial_state = make_state(F.array().cast("array<long>"), total, draws)
    return F.aggregate(quotas, initial_state, update_state, lambda acc: acc.counts)
