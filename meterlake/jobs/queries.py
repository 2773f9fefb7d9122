"""Dry runs of each job against a folder of exported tables, using a new scratch warehouse.

Each dry run writes real tables, snapshots and log rows and reads the results back, showing what
the job would do without touching production tables. A fixed clock makes the runs reproducible.
"""

from contextlib import suppress
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterlake.clock import EXTRACT_TIME, fixed_clock, utc
from meterlake.codes import QUARANTINE
from meterlake.jobs.backfill import backfill_peer_baseline
from meterlake.jobs.daily import (
    BASELINE_JOB,
    INDIVIDUAL_LOAD,
    PEER_LOAD,
    refresh_job,
    run_job,
)
from meterlake.jobs.definition import Job, LoadDefinition
from meterlake.jobs.load_types import QUARANTINE_SUFFIX, LoadContext
from meterlake.jobs.mirror import MIRROR_JOB
from meterlake.jobs.refresh import Refresher
from meterlake.jobs.registry import TableQuery
from meterlake.jobs.run import LoadsFailedError, Run
from meterlake.jobs.setup import adopt, set_up
from meterlake.jobs.validation import validate
from meterlake.operators.bags import union_all
from meterlake.plans.baselines.cohort import READING_KEY, reviews_open_at
from meterlake.plans.quality.profile import count_null_cells
from meterlake.sources import Source
from meterlake.sources.files import ParquetSource
from meterlake.warehouse.catalog import CONTROL_TABLE, LOG_TABLE, Warehouse

TYPED_READINGS = LoadDefinition(
    table="typed_readings",
    columns="""
        product_id BIGINT NOT NULL, order_id BIGINT NOT NULL, order_activity_id BIGINT,
        registered_at DATE, reading_text DECIMAL(15,3)""",
    query_key="all_activities",
    query=TableQuery("activities"),
    load_type=QUARANTINE,
)


def fixed_clock_run(run_id: str = "run_1", now: datetime = EXTRACT_TIME) -> Run:
    """Return a run with its clock fixed at `now`."""
    return Run(run_id, user="trial", clock=fixed_clock(now))


def create_scratch_warehouse(source: ParquetSource, *tables: str) -> Warehouse:
    """Create a scratch warehouse and copy the given metadata tables from the source."""
    warehouse = Warehouse.scratch(source.spark)
    adopt(warehouse, source, tables)
    return warehouse


def daily_job(
    spark: SparkSession, folder: str, run: Run = fixed_clock_run()
) -> DataFrame:
    """Run the daily job on an empty warehouse and return both targets joined to their log rows."""
    return daily_baselines(spark, ParquetSource(spark, folder), run).drop(
        "filas_leidas"
    )


def daily_baselines(
    spark: SparkSession, source: Source, run: Run = fixed_clock_run()
) -> DataFrame:
    """Like `daily_job`, but accept any source (e.g. a database) and include the rows-read count."""
    warehouse = Warehouse.scratch(spark)
    with suppress(LoadsFailedError):
        run_job(BASELINE_JOB, source, warehouse, run)
    columns = [
        "tabla_destino",
        "baseline",
        "sesunuse",
        "period_id",
        "consumption_type",
        "run_id",
    ]
    targets_df = union_all(
        warehouse.table(load.table)
        .read()
        .drop("_ingestion_timestamp")
        .select(F.lit(load.table), "*")
        .toDF(*columns)
        for load in BASELINE_JOB.loads
    )
    outcome_cols = ["estado", "filas_leidas", "filas_escritas"]
    log_df = warehouse.log.attempts().select("tabla_destino", "run_id", *outcome_cols)
    return targets_df.join(log_df, ["tabla_destino", "run_id"]).select(
        *columns, *outcome_cols
    )


def peer_average_load(
    spark: SparkSession, folder: str, run: Run = fixed_clock_run()
) -> DataFrame:
    """Run one logged full refresh of the peer baseline and return the target table."""
    return (
        _run_single_load(ParquetSource(spark, folder), PEER_LOAD, run)
        .table(PEER_LOAD.table)
        .read()
    )


def individual_average_load(
    spark: SparkSession, folder: str, run: Run = fixed_clock_run()
) -> DataFrame:
    """Run one logged full refresh of the individual baseline and return the target table."""
    warehouse = _run_single_load(ParquetSource(spark, folder), INDIVIDUAL_LOAD, run)
    return warehouse.table(INDIVIDUAL_LOAD.table).read()


def control_driven_refresh(
    spark: SparkSession, folder: str, run: Run = fixed_clock_run()
) -> DataFrame:
    """Run the daily job's loads from the exported control table and return their outcomes."""
    source = ParquetSource(spark, folder)
    warehouse = create_scratch_warehouse(source, CONTROL_TABLE)
    refresher = replace(
        Refresher.of(BASELINE_JOB, warehouse, source),
        prepare=_create_placeholder_target,
    )
    return refresher.refresh(BASELINE_JOB.name, run).to_frame(spark)


def warehouse_bootstrap(
    spark: SparkSession, folder: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the exported control table after running setup twice; the second run is a no-op."""
    warehouse = create_scratch_warehouse(
        ParquetSource(spark, folder), CONTROL_TABLE, LOG_TABLE
    )
    set_up(warehouse, BASELINE_JOB, now)
    set_up(warehouse, BASELINE_JOB, now)
    return warehouse.control.table.read()


def post_load_validation(
    spark: SparkSession, folder: str, run: Run = fixed_clock_run()
) -> DataFrame:
    """Load both baselines and return the validation results for them and the exported log."""
    source = ParquetSource(spark, folder)
    warehouse = Warehouse.scratch(spark)
    with suppress(LoadsFailedError):
        run_job(BASELINE_JOB, source, warehouse, run)
    return validate(
        warehouse, BASELINE_JOB, run.clock(), source.table(LOG_TABLE)
    ).checks


def source_mirror_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the mirror job twice and return per-table statistics after the second overwrite.

    The result has the logged status and row counts, the column count and the null count.
    """
    source = ParquetSource(spark, folder)
    warehouse = Warehouse.scratch(spark)
    loads = MIRROR_JOB.loads
    last_run = fixed_clock_run("run_2")
    run_job(
        MIRROR_JOB, source, warehouse, fixed_clock_run("run_1"), parallel=len(loads)
    )
    refresh_job(MIRROR_JOB, source, warehouse, last_run, parallel=len(loads))
    null_counts_df = count_null_cells(
        {load.table: warehouse.table(load.table).read() for load in loads},
        whole_files=True,
    )
    return (
        warehouse.log.attempts()
        .where(F.col("run_id") == last_run.id)
        .select("tabla_destino", "estado", "filas_leidas", "filas_escritas")
        .join(
            null_counts_df.withColumnRenamed("table_name", "tabla_destino"),
            "tabla_destino",
        )
    )


def conform_with_quarantine(
    spark: SparkSession, folder: str, run: Run = fixed_clock_run()
) -> DataFrame:
    """Cast activity readings to decimal; return loaded rows plus quarantined rows with reasons."""
    warehouse = _run_single_load(ParquetSource(spark, folder), TYPED_READINGS, run)
    loaded_df = warehouse.table(TYPED_READINGS.table).read()
    quarantined_df = (
        warehouse.table(TYPED_READINGS.table + QUARANTINE_SUFFIX).read().drop("raw")
    )
    return loaded_df.unionByName(quarantined_df, allowMissingColumns=True)


def close_stale_attempts(
    spark: SparkSession, folder: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the exported log after marking attempts left open by killed runs as failed."""
    log = create_scratch_warehouse(ParquetSource(spark, folder), LOG_TABLE).log
    log.close_stale(now)
    timing_cols = ["fecha_inicio", "fecha_fin", "duracion_segundos"]
    outcome_cols = ["estado", "filas_escritas", "mensaje_error"]
    return log.attempts().select("id_log", "id_carga", *timing_cols, *outcome_cols)


def baseline_backfill(
    spark: SparkSession, folder: str, rerun_month: tuple[int, int] = (2025, 3)
) -> DataFrame:
    """Backfill the peer baseline for all past reviews, rerun one month, and return the result."""
    source = ParquetSource(spark, folder)
    warehouse = Warehouse.scratch(spark)
    backfill_peer_baseline(source, warehouse, "run_1")
    table = backfill_peer_baseline(source, warehouse, "run_2", rerun_month)
    return table.read().select("prom", *READING_KEY, "anno", "mes", "_run_id")


def snapshot_diff(
    spark: SparkSession,
    folder: str,
    old_as_of: datetime = utc(2025, 5, 1),
    new_as_of: datetime = utc(2025, 6, 1),
) -> DataFrame:
    """Return the readings that entered or left review between two point-in-time snapshots."""
    source = ParquetSource(spark, folder)
    warehouse = Warehouse.scratch(spark)
    target = warehouse.table("open_reviews")
    for run_id, as_of in {"old": old_as_of, "new": new_as_of}.items():
        warehouse.snapshots.write(reviews_open_at(source, as_of), target, run_id)
    return warehouse.snapshots.diff(target, "old", "new")


def _create_placeholder_target(context: LoadContext) -> None:
    """Create the target with its query's schema; an exported control table omits the targets."""
    for load in BASELINE_JOB.loads:
        if load.query_key == context.load.query_key:
            spec, target = load.target_spec, context.target
            if (
                target.ensure(spec).layout.schema.names
                != StructType.fromDDL(spec.columns).names
            ):
                target.recreate(spec)


def _run_single_load(
    source: ParquetSource, load: LoadDefinition, run: Run
) -> Warehouse:
    warehouse = Warehouse.scratch(source.spark)
    run_job(Job(load.table, [load]), source, warehouse, run)
    return warehouse
