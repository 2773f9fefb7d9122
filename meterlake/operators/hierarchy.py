"""Traversal of parent-child hierarchies of any depth, with cycle detection."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from meterlake.session import checkpointed

# Possible outcomes of an ancestor search.
FOUND = "found"
DEAD_END = "dead_end"
CYCLE = "ring"


def find_nearest_marked_ancestor(nodes: DataFrame) -> DataFrame:
    """Find each node's nearest marked ancestor. A marked node resolves to itself.

    `nodes` needs a unique `id`, a `parent` and a `marked` flag. Returns `id` and an `outcome`:
    `FOUND` (with `ancestor` and `distance` in edges), `DEAD_END` (null or unknown parent) or
    `CYCLE`.

    Uses pointer jumping: each iteration extends a path by the full path of the node it has reached,
    so a chain of n edges takes about log2(n) iterations with one row of state per node. While any
    path can still terminate, each iteration resolves at least one. Paths still pending after an
    iteration without progress therefore lead into a cycle.
    """
    marked, parent = F.col("marked"), F.col("parent")
    paths = nodes.select(
        "id",
        F.when(marked, F.col("id")).otherwise(parent).alias("ancestor"),
        F.when(marked, 0).otherwise(1).cast("bigint").alias("distance"),
        F.when(marked, FOUND).when(parent.isNull(), DEAD_END).alias("outcome"),
    )
    prev_pending, (paths, pending) = None, _checkpoint_and_count_pending(paths)
    while pending not in (0, prev_pending):
        prev_pending, (paths, pending) = pending, _checkpoint_and_count_pending(
            _extend_paths(paths)
        )
    is_found = F.col("outcome") == FOUND
    return paths.select(
        "id",
        F.coalesce("outcome", F.lit(CYCLE)).alias("outcome"),
        *(
            F.when(is_found, F.col(name)).alias(name)
            for name in ("ancestor", "distance")
        ),
    )


def _checkpoint_and_count_pending(paths: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint to truncate the lineage, counting unresolved paths in the same job."""
    progress = Observation()
    result = checkpointed(
        paths.observe(progress, F.count_if(F.isnull("outcome")).alias("going"))
    )
    return result, progress.get["going"]


def _extend_paths(paths: DataFrame) -> DataFrame:
    ancestor_paths = paths.select(
        F.col("id").alias("ancestor"),
        F.struct("ancestor", "distance", "outcome").alias("onward"),
    )
    outcome = F.when(F.isnull("onward"), DEAD_END).otherwise(F.col("onward.outcome"))
    extended = (
        paths.where(F.isnull("outcome"))
        .join(ancestor_paths, "ancestor", "left")
        .select(
            "id",
            "onward.ancestor",
            (F.col("distance") + F.col("onward.distance")).alias("distance"),
            outcome.alias("outcome"),
        )
    )
    # Without the rebalance, the union would add the join's partitions to the state each iteration.
    return (
        paths.where(F.isnotnull("outcome"))
        .unionByName(extended)
        .hint("rebalance", "id")
    )
