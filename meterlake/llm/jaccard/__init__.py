"""Near-duplicate detection using an exact, trie-based Jaccard similarity join of word n-gram sets.

Two similar sets share one of their rarest shingles (Xiao et al., "Efficient Similarity Joins for
Near Duplicate Detection", 2008). This prefix filter selects the candidates to compare, and `trie`
finds the matches. No step enumerates all pairs in a group:

1. Deduplicate identical sets, keeping one representative.
2. Assign each set a leader, the lowest id it shares a rare shingle with, and search within each
   leader group. This connects nearly every component, regardless of size.
3. Probe each set against the tries of all sets that share a rare shingle with it and have not yet
   been connected to or compared with it. This finds all remaining links.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.common.components import connected_components
from meterlake.llm.common.records import BUCKET_RECORDS
from meterlake.llm.common.storage import materialize
from meterlake.llm.common.tasks import map_groups
from meterlake.llm.common.tiles import with_tiles
from meterlake.llm.jaccard.shingles import build_shingle_sets
from meterlake.llm.jaccard.trie import link_tile
from meterlake.operators.keyed import lookup

# A set with up to this many shingles counts as one towards trie capacity; larger sets count more.
_TYPICAL_SHINGLE_COUNT = 2048
_SETS_PER_PROBE = 8


def find_near_duplicates(
    documents: DataFrame,
    words: int = 5,
    percent: int = 75,
    trie_sets: int = 256,
    bucket_records: int = BUCKET_RECORDS,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least `percent`.

    Returns `doc_id`, `n_shingles` and `component_id`, the smallest id in the connected component.
    A shingle is `words` consecutive words with A-Z lowercased; a shorter text is one shingle.
    Shingles are compared by 56-bit hash. `trie_sets` and `bucket_records` only affect task size.

    A text that is null or has no words is never linked. Rows with the same id are treated as one
    document with the union of their sets. A row with a null id is never linked and has a null
    component. Empty input produces empty output.
    """
    if words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "a shingle needs a word, and the percentage must be from 1 to 100"
        )
    sets = materialize(
        build_shingle_sets(documents, words, percent, bucket_records), "shingle_sets"
    )
    representatives = (
        sets.where(F.isnotnull("digest"))
        .groupBy("digest", "size")
        .agg(F.min("doc_id").alias("doc_id"), F.first("tokens").alias("tokens"))
        .withColumn(
            "load",
            F.greatest(F.col("size") / _TYPICAL_SHINGLE_COUNT, F.lit(1)) / trie_sets,
        )
    )
    distinct_sets = materialize(representatives, "distinct_sets")
    linked = _link_across_tries(
        _link_within_leader_groups(_with_leaders(distinct_sets, percent), percent),
        percent,
    )
    component = F.coalesce("component", "doc_id")
    components_by_digest = lookup(
        distinct_sets, linked.select("doc_id", "component"), ["doc_id"]
    ).select("digest", component.alias("component"))
    # Most documents have a null digest and can skip the join.
    with_components = lookup(
        sets.where(F.isnotnull("digest")), components_by_digest, ["digest"]
    )
    return with_components.unionByName(
        sets.where(F.isnull("digest")), allowMissingColumns=True
    ).select(
        "doc_id", F.col("size").alias("n_shingles"), component.alias("component_id")
    )


def drop_near_duplicates(documents: DataFrame, **options: int) -> DataFrame:
    """Keep the rows with the smallest id in each `find_near_duplicates` group, with all columns."""
    duplicates = find_near_duplicates(documents, **options).where(
        F.col("doc_id") != F.col("component_id")
    )
    deduplicated = documents.join(duplicates.select("doc_id"), "doc_id", "left_anti")
    return deduplicated.to(documents.schema)


def _explode_prefix_tokens(sets: DataFrame, percent: int, *columns: str) -> DataFrame:
    """Return one row per prefix `token`, which could be the first one shared with a similar set.

    `rest` counts the tokens from that position on. The smaller set of a pair needs more remaining
    tokens than the larger one; `as_smaller` flags the rows that meet this stricter bound.
    """
    size = F.col("size")
    token_count = F.size("tokens")
    remaining = F.col("rest")
    prefix = F.slice(
        "tokens", 1, (token_count - F.ceil(size * percent / 100) + 1).cast("int")
    )
    exploded = F.posexplode(prefix).alias("place", "token")
    return (
        sets.select("doc_id", "size", *columns, token_count.alias("rest"), exploded)
        .withColumn("rest", (remaining - F.col("place")).cast("long"))
        .withColumn("as_smaller", _can_meet_threshold(remaining, size, percent))
    )


def _can_meet_threshold(
    max_overlap: Column, smaller_size: Column, percent: int
) -> Column:
    """Check whether `max_overlap` shared tokens make a row's set similar to one that is no larger."""
    size = F.col("size")
    return (smaller_size <= size) & (
        (100 + percent) * max_overlap >= percent * (size + smaller_size)
    )


def _with_leaders(sets: DataFrame, percent: int) -> DataFrame:
    """Keep the sets that may be similar to another and add their `leader` column."""
    prefixes = _explode_prefix_tokens(sets, percent)
    as_smaller = F.col("as_smaller")
    token_leaders = (
        prefixes.groupBy("token")
        .agg(
            F.min(F.when(as_smaller, F.col("doc_id"))).alias("leader"),
            F.min(F.when(as_smaller, F.col("size"))).alias("least_size"),
            F.count("*").alias("sets"),
        )
        .where((F.col("sets") > 1) & F.isnotnull("leader"))
    )
    doc_leaders = (
        lookup(prefixes, token_leaders, ["token"], "inner")
        .where(_can_meet_threshold(F.col("rest"), F.col("least_size"), percent))
        .groupBy("doc_id")
        .agg(F.min("leader").alias("leader"))
    )
    return materialize(sets.drop("digest").join(doc_leaders, "doc_id"), "followers")


def _link_within_leader_groups(sets: DataFrame, percent: int) -> DataFrame:
    """Add each set's trie id (`home`) and its `component`, based on links within its leader group.

    A large group is partitioned into several tries arranged as a binary tree. A sample of each
    trie's sets also probes its parent, which is enough to connect a large near-duplicate cluster.
    """
    partition_counts = sets.groupBy("leader").agg(F.ceil(F.sum("load")).alias("parts"))
    partition = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    partitioned = lookup(sets, partition_counts, ["leader"], "inner").withColumns(
        {"home": F.xxhash64("leader", partition), "component": F.col("doc_id")}
    )
    is_sampled = F.pmod(F.hash("doc_id"), F.lit(_SETS_PER_PROBE)) == 0
    probe_tile = F.xxhash64(
        "leader", F.when(is_sampled, F.shiftright(partition, 1)).otherwise(partition)
    )
    tiles = F.array_distinct(F.array("home", probe_tile))
    tiled_sets = partitioned.withColumn("tile", F.explode(tiles)).withColumns(
        {"is_resident": F.col("tile") == F.col("home"), "is_probe": F.lit(True)}
    )
    return materialize(
        _merge_components(partitioned.drop("parts"), tiled_sets, percent),
        "linked_followers",
    )


def _link_across_tries(sets: DataFrame, percent: int) -> DataFrame:
    """Merge the components connected by links between different tries.

    A component that fills much of a trie gets its own block, which its members need not probe.
    The remaining sets are blocked by leader, so that one probe covers many small components.
    """
    large_components = (
        sets.groupBy("component")
        .agg(F.sum("load").alias("tries"))
        .where("tries > 0.25")
    )
    is_small = F.isnull("tries")
    block_key = F.xxhash64(
        is_small, F.when(is_small, F.col("leader")).otherwise(F.col("component"))
    )
    blocks = (
        lookup(sets, large_components, ["component"])
        .withColumn("block", block_key)
        .drop("tries")
    )
    candidates = materialize(_find_candidate_blocks(blocks, percent), "visits")
    if candidates.count() == 0:
        return sets
    indexed_sets = blocks.withColumn("is_resident", F.lit(True))
    probe_sets = sets.join(candidates, "doc_id").withColumn("is_resident", F.lit(False))
    combined = indexed_sets.unionByName(probe_sets).withColumn(
        "is_probe", ~F.col("is_resident")
    )
    return _merge_components(
        sets, with_tiles(combined, "block", "doc_id", F.col("load")), percent
    )


def _find_candidate_blocks(blocks: DataFrame, percent: int) -> DataFrame:
    """Pair each `doc_id` with every `block` that may hold a smaller similar set not yet compared."""
    prefixes = _explode_prefix_tokens(blocks, percent, "component", "home", "block")

    def single_value_or_null(name: str) -> Column:
        return F.when(F.min(name) == F.max(name), F.min(name)).alias(f"only_{name}")

    block_stats = (
        prefixes.where("as_smaller")
        .groupBy("token", "block")
        .agg(
            F.min("size").alias("least_size"),
            F.max("rest").alias("most_rest"),
            single_value_or_null("component"),
            single_value_or_null("home"),
        )
    )
    return (
        lookup(prefixes.drop("block"), block_stats, ["token"], "inner")
        .where(~F.col("component").eqNullSafe(F.col("only_component")))
        .where(~F.col("home").eqNullSafe(F.col("only_home")))
        .where(
            _can_meet_threshold(
                F.least("rest", "most_rest"), F.col("least_size"), percent
            )
        )
        .select("doc_id", "block")
        .distinct()
    )


def _merge_components(
    sets: DataFrame, tiled_sets: DataFrame, percent: int
) -> DataFrame:
    """Search each `tile` for similar sets and return `sets` with the linked components merged."""
    tiles = tiled_sets.select(
        "tile", "component", "size", "tokens", "is_resident", "is_probe"
    )
    edges = map_groups(
        tiles, "tile", partial(link_tile, percent=percent), "node long, parent long"
    )
    roots = connected_components(edges).withColumnRenamed("node", "component")
    relabelled = lookup(sets, roots, ["component"])
    return relabelled.withColumn("component", F.coalesce("parent", "component")).drop(
        "parent"
    )
