"""Mix sources by target weight and partition the result into shuffled shards, in pure Spark SQL.

1. `targets` converts weights into a target word count for each source.
2. Each source's documents are permuted and repeated until its target is met. The resulting stream
   is split into blocks, and the block count is the source's quota.
3. `splitting` divides the quotas among the shards. Each shard draws its share from a permutation
   of the blocks, and shuffles its own documents.

All randomness comes from hashing the seed and the data, so reruns and retries are deterministic.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.common.storage import materialize
from meterlake.llm.common.texts import WHITESPACE
from meterlake.llm.mixing.splitting import split_quotas
from meterlake.llm.mixing.targets import compute_source_targets
from meterlake.operators.keyed import lookup
from meterlake.operators.ordered import (
    sum_preceding,
    with_row_number,
    with_running_aggregates,
)

# Each node of the splitting tree stores one quota per urn (bucket of sources). Above this limit,
# sources share urns. An urn's blocks are drawn in random order, so shares remain hypergeometric.
_URNS = 256
_MIN_SHARDS = 16
_DOCUMENT_KEY = ["doc_id", "fingerprint"]


@dataclass(frozen=True)
class Mix:
    """A sampling plan: the selected documents, their repeat counts and their shard assignments.

    `ledger` has one row per distinct input row, and `draws` has one per sampled occurrence.
    """

    documents: DataFrame
    ledger: DataFrame
    draws: DataFrame
    shards: int

    def report(self) -> DataFrame:
        """Return sampling statistics for each input row.

        Columns are `doc_id`, `size`, `source_size`, the source's `target`, `taken` (the number of
        words sampled) and `source`.
        """
        draw_counts = self.draws.groupBy(*_DOCUMENT_KEY).agg(
            F.count("*").alias("times")
        )
        sampled_words = (F.zeroifnull("times") * F.col("size")).alias("taken")
        return (
            lookup(self.ledger, draw_counts, _DOCUMENT_KEY)
            .withColumn("repeat", F.explode(F.sequence(F.lit(1), "rows")))
            .select("doc_id", "size", "source_size", "target", sampled_words, "source")
        )

    def rows(self) -> DataFrame:
        """Return each input row once per draw. Partition `n` holds shard `n` in shuffled order."""
        keyed_documents = self.documents.select(
            "doc_id", _fingerprint(), F.struct("*").alias("document")
        )
        return (
            lookup(keyed_documents, self.draws, _DOCUMENT_KEY, "inner")
            .repartitionById(self.shards, "shard")
            .sortWithinPartitions("turn")
            .select("document.*")
        )


def mix_sources(
    documents: DataFrame,
    weight: Column,
    scale: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
    block_words: int = 8192,
    shard_words: int = 8_000_000,
) -> Mix:
    """Plan a mix with `scale` times the word count of `documents`, weighted by `source`.

    `weight` is an expression over `source` and `source_rank`, the zero-based rank of the source in
    code point order with nulls last. Each source is capped at `max_epochs` times its word count;
    see `compute_source_targets`. Documents are never split, so a source can miss its target by up
    to half a document, though usually by only a few words.

    Null sources and null ids are treated as regular values. Null and empty texts have size 0. Rows
    with the same id, source and text are all counted and are sampled together. Empty input produces
    an empty mix.
    """
    sizes = _sizes(documents)
    targets = compute_source_targets(sizes, weight, scale, max_epochs)
    ledger = _with_shuffled_offsets(lookup(sizes, targets, ["source"], "inner"), seed)
    draws = materialize(_explode_epochs(ledger, block_words), "mix_streams")
    target_words = targets.agg(F.sum("target")).first()[0] or 0
    num_shards = max(_MIN_SHARDS, math.ceil(target_words / shard_words))
    sharded_draws = lookup(
        draws,
        _assign_blocks_to_shards(draws, num_shards, seed),
        ["source_rank", "block"],
        "inner",
    )
    sort_key = F.xxhash64(F.lit(seed), "epoch", *_DOCUMENT_KEY).alias("turn")
    return Mix(
        documents,
        ledger,
        sharded_draws.select(*_DOCUMENT_KEY, "epoch", "shard", sort_key),
        num_shards,
    )


def _fingerprint() -> Column:
    return F.xxhash64("source", F.isnull("source"), "text").alias("fingerprint")


def _sizes(documents: DataFrame) -> DataFrame:
    """Deduplicate rows, adding word count (`size`), occurrences (`rows`) and total `words`."""
    word_count = F.zeroifnull(F.regexp_count("text", F.lit(f"[^{WHITESPACE}]+"))).cast(
        "long"
    )
    sizes = documents.select(
        "doc_id", _fingerprint(), "source", word_count.alias("size")
    )
    deduplicated = sizes.groupBy(*sizes.columns).agg(F.count("*").alias("rows"))
    return materialize(
        deduplicated.withColumn("words", F.col("size") * F.col("rows")), "mix_sizes"
    )


def _with_shuffled_offsets(sizes: DataFrame, seed: int) -> DataFrame:
    """Add `before`, each document's word offset in a random permutation of its source."""
    with_sort_key = sizes.withColumn("ticket", F.xxhash64(F.lit(seed), *_DOCUMENT_KEY))
    order_by = ["ticket", *_DOCUMENT_KEY]
    with_offsets = with_running_aggregates(
        with_sort_key, ["source_rank"], order_by, before=sum_preceding(F.col("words"))
    )
    return materialize(
        with_offsets.withColumn("before", F.zeroifnull("before")).drop("ticket"),
        "mix_ledger",
    )


def _explode_epochs(ledger: DataFrame, block_words: int) -> DataFrame:
    """Return one row per sampled document and `epoch`, with its `block` within the source."""
    offset = F.col("before")
    words = F.col("words")
    source_size = F.col("source_size")
    full_epochs = F.zeroifnull(F.floor(F.try_divide("target", source_size)))
    remainder = F.col("target") - full_epochs * source_size
    fits = (offset < remainder) & (offset + words <= remainder)

    # The final partial epoch stops at the first document that does not fit. The remaining document
    # closest in size to the gap fills it, but only if that brings the total closer to the target.
    cutoffs = ledger.where((offset < remainder) & ~fits).select(
        "source_rank", offset.alias("cut")
    )
    gap = remainder - F.col("cut")
    fillers = (
        lookup(ledger.where(~fits & (words > 0)), cutoffs, ["source_rank"], "inner")
        .where(words < 2 * gap)
        .groupBy("source_rank", "cut")
        .agg(F.min_by(offset, F.struct(F.abs(words - gap), offset)).alias("filler"))
    )
    is_filler = offset.eqNullSafe(F.col("filler")) & (words > 0)
    num_draws = full_epochs + (fits | is_filler).cast("long")
    start = F.when(is_filler & (F.col("epoch") == full_epochs), F.col("cut")).otherwise(
        offset
    )
    block = F.floor((F.col("epoch") * source_size + start) / block_words)
    return (
        lookup(ledger, fillers, ["source_rank"])
        .where(num_draws > 0)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), num_draws - 1)))
        .select(*_DOCUMENT_KEY, "source_rank", "epoch", block.alias("block"))
    )


def _assign_blocks_to_shards(draws: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Assign a `shard` to each (`source_rank`, `block`) pair."""
    block_key = ["source_rank", "block"]
    sampling_columns = {
        "urn": F.col("source_rank") % _URNS,
        "ticket": F.xxhash64(F.lit(seed), *block_key),
    }
    blocks = materialize(
        draws.select(*block_key).distinct().withColumns(sampling_columns), "mix_blocks"
    )
    shard_quotas = split_quotas(
        blocks.groupBy("urn").agg(F.count("*").alias("quota")), num_shards, seed
    )
    row_numbers = F.sequence(F.col("first") + 1, F.col("first") + F.col("quota"))
    assignments = shard_quotas.select(
        "shard", "urn", F.explode(row_numbers).alias("number")
    )
    permuted_blocks = with_row_number(blocks, ["urn"], ["ticket", *block_key], "number")
    return permuted_blocks.join(assignments, ["urn", "number"]).select(
        *block_key, "shard"
    )
