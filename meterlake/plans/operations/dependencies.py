"""Dependency levels and downstream failure impact for loads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.operators.hierarchy import DEAD_END, FOUND, find_nearest_marked_ancestor
from meterlake.plans.operations.attempts import failed, start_order_struct


def compute_dependency_levels(control: DataFrame) -> DataFrame:
    """Return each load's root and its depth in the dependency graph (`wave`).

    `chain_state` is 'ok', or the reason there is no root: 'missing_parent' or 'ring' (a cycle).
    """
    ancestors = find_nearest_marked_ancestor(
        _as_nodes(control, marked=F.isnull("query_padre_id"))
    )
    return ancestors.replace(
        {FOUND: "ok", DEAD_END: "missing_parent"}, subset="outcome"
    ).select(
        F.col("id").alias("id_carga"),
        F.col("outcome").alias("chain_state"),
        F.col("ancestor").alias("root_id"),
        F.col("distance").cast("int").alias("wave"),
    )


def find_blocked_loads(control: DataFrame, log: DataFrame) -> DataFrame:
    """Return each blocked load with its nearest upstream load whose latest attempt failed."""
    latest_status = log.groupBy("id_carga").agg(
        F.max(start_order_struct("estado"))["estado"].alias("estado")
    )
    ancestors = find_nearest_marked_ancestor(
        _as_nodes(control.join(latest_status, "id_carga", "left"), marked=failed())
    )
    return (
        control.join(
            ancestors.where(F.col("outcome") == FOUND),
            F.col("query_padre_id") == F.col("id"),
        )
        # In a dependency cycle, a failed load can be its own nearest failed ancestor.
        .where(F.col("ancestor") != F.col("id_carga")).select(
            "id_carga",
            "job_name",
            F.col("ancestor").alias("blocked_by"),
            (F.col("distance") + 1).cast("int").alias("distance"),
        )
    )


def _as_nodes(loads: DataFrame, marked: Column) -> DataFrame:
    return loads.select("id_carga", "query_padre_id", marked).toDF(
        "id", "parent", "marked"
    )
