"""Run planning and validation for the load control table."""

import string
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.codes import FULL_OVERWRITE
from meterlake.operators.keyed import lookup
from meterlake.operators.ordered import with_row_number


def get_enabled_loads(control: DataFrame) -> DataFrame:
    """Return the enabled rows of the control table."""
    return control.where("activa")


def with_run_position(loads: DataFrame) -> DataFrame:
    """Add `run_position`, the row number within each job by run order (nulls last), then id."""
    order_by = [F.asc_nulls_last("orden_ejecucion"), "id_carga"]
    numbered = with_row_number(loads, ["job_name"], order_by, "run_position")
    return numbered.withColumn("run_position", F.col("run_position").cast("int"))


def build_run_plans(control: DataFrame) -> DataFrame:
    """Return each job's enabled loads, numbered in run order."""
    loads = get_enabled_loads(control).where(F.isnotnull("job_name"))
    detail_columns = [_target_name().alias("target_name"), "tipo_carga", "query_key"]
    run_plans = with_run_position(
        loads.select("id_carga", "job_name", "orden_ejecucion", *detail_columns)
    )
    return run_plans.select(
        "id_carga", "job_name", "run_position", "target_name", "tipo_carga", "query_key"
    )


def list_loads(control: DataFrame, job_name: str | None = None) -> DataFrame:
    """List loads numbered by run order (nulls first), optionally filtered to one job."""
    if job_name is not None:
        control = control.where(F.col("job_name") == job_name)
    output_columns = [
        "id_carga",
        "tabla_destino",
        "tipo_carga",
        "query_key",
        "activa",
        "orden_ejecucion",
    ]
    order_by = [F.asc_nulls_first("orden_ejecucion"), "id_carga"]
    numbered = with_row_number(
        control.select(output_columns), [], order_by, "list_position"
    )
    return numbered.select("list_position", *output_columns).orderBy("list_position")


def validate_control(
    control: DataFrame, supported_types: Collection[str] = (FULL_OVERWRITE,)
) -> DataFrame:
    """Return one row per enabled load and failed validation check.

    The checks flag loads that cannot run or would overwrite another load's target.
    """
    # Catalogs are case-insensitive for ASCII letters only; `lower` would also fold accented ones.
    normalized_target = F.translate(
        _target_key(), string.ascii_uppercase, string.ascii_lowercase
    )
    loads = get_enabled_loads(control).withColumn("target", normalized_target)
    shared_targets = (
        loads.groupBy("target").agg(F.count("*").alias("writers")).where("writers > 1")
    )
    parents = control.select(
        F.col("id_carga").alias("query_padre_id"),
        F.col("activa").alias("parent_enabled"),
    )
    checks = {
        "no_job": F.isnull("job_name"),
        "unsupported_type": ~F.col("tipo_carga").isin(*supported_types),
        "shared_target": F.isnotnull("writers"),
        "missing_parent": F.isnotnull("query_padre_id") & F.isnull("parent_enabled"),
        "disabled_parent": ~F.col("parent_enabled"),
    }
    violations = F.array(
        *(F.when(condition, name) for name, condition in checks.items())
    )
    return (
        lookup(loads, shared_targets, ["target"])
        .join(parents, "query_padre_id", "left")
        .select(
            "id_carga",
            F.explode(violations).alias("problem"),
            "job_name",
            "tabla_destino",
        )
        .where(F.isnotnull("problem"))
    )


def _target_name() -> Column:
    return F.concat_ws(".", "catalog_destino", "schema_destino", "tabla_destino")


def _target_key() -> Column:
    """Encode the target catalog, schema and table as JSON, so dots in names are unambiguous."""
    return F.to_json(F.array("catalog_destino", "schema_destino", "tabla_destino"))
