"""Connected components via hooking and pointer jumping, using only joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.common.storage import materialize
from meterlake.operators.keyed import lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node in a (`node`, `parent`) edge list to the smallest id in its component.

    That root id is returned as `parent`; roots have no row of their own. In each iteration, a node
    hooks to its smallest neighbour, pointer-jumps to that neighbour's parent, and transfers its
    other edges to that neighbour. This halves path lengths and keeps components of any size
    distributed across tasks. Each iteration is materialized to truncate the lineage.
    """
    node, parent = F.col("node"), F.col("parent")
    edges = edges.withColumn("moved", F.lit(True))
    while True:
        endpoints = F.greatest(node, parent).alias("node"), F.least(node, parent).alias(
            "parent"
        )
        deduped = (
            edges.where(node != parent)
            .groupBy(*endpoints)
            .agg(F.max("moved").alias("moved"))
        )
        edges = materialize(deduped, "links")
        if edges.where("moved").count() == 0:
            return edges.drop("moved")
        hooks = edges.groupBy("node").agg(F.min("parent").alias("hook"))
        grandparents = hooks.select(node.alias("parent"), F.col("hook").alias("above"))
        is_hook = parent == F.col("hook")
        edges = lookup(lookup(edges, hooks, ["node"]), grandparents, ["parent"]).select(
            F.when(is_hook, node).otherwise(F.col("hook")).alias("node"),
            F.coalesce("above", parent).alias("parent"),
            (~is_hook | F.isnotnull("above")).alias("moved"),
        )
