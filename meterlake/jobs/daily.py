"""The scheduled job that refreshes both consumption baselines."""

import json
import logging

from meterlake.jobs.definition import Job, LoadDefinition
from meterlake.jobs.refresh import Refresher
from meterlake.jobs.registry import TwoStepQuery
from meterlake.jobs.run import Run, RunReport
from meterlake.jobs.setup import set_up
from meterlake.plans.baselines.at_source import individual_statement, peer_statement
from meterlake.plans.baselines.cohort import counted_cohort
from meterlake.plans.baselines.individual import individual_baseline
from meterlake.plans.baselines.peer import peer_baseline
from meterlake.sources import Source
from meterlake.warehouse.catalog import Warehouse

logger = logging.getLogger(__name__)

PEER_LOAD = LoadDefinition(
    table="promedio_subcategoria",
    columns="""
        PROM DECIMAL(20,6), SESUNUSE BIGINT NOT NULL,
        ORCRPECO BIGINT NOT NULL, ORCRTICO INT NOT NULL""",
    query_key="q1_promedio_subcategoria",
    query=TwoStepQuery(counted_cohort, peer_baseline, peer_statement),
    order=10,
    description="Each reading under quality review with the mean consumption of its peers.",
    key_column="SESUNUSE",
)

INDIVIDUAL_LOAD = LoadDefinition(
    table="promedio_individual_6m",
    columns="HCPPCOPR DECIMAL(15,3), SESUNUSE BIGINT NOT NULL, HCPPPECO BIGINT, HCPPTICO INT",
    query_key="q2_promedio_individual_6m",
    query=TwoStepQuery(counted_cohort, individual_baseline, individual_statement),
    order=20,
    description="Each reading under quality review with its own average of the period before.",
    key_column="SESUNUSE",
)

BASELINE_JOB = Job(
    "baseline_daily", (PEER_LOAD, INDIVIDUAL_LOAD), comment="daily baseline"
)


def run_job(
    job: Job, source: Source, warehouse: Warehouse, run: Run, parallel: int = 1
) -> RunReport:
    """Run `set_up`, then `refresh_job`. This is the scheduler entry point."""
    set_up(warehouse, job, run.clock())
    return refresh_job(job, source, warehouse, run, parallel)


def refresh_job(
    job: Job, source: Source, warehouse: Warehouse, run: Run, parallel: int = 1
) -> RunReport:
    """Run all of a job's enabled loads and log a summary, then raise if any failed."""
    report = Refresher.of(job, warehouse, source, parallel).refresh(job.name, run)
    logger.info("summary of job %s: %s", job.name, json.dumps(report.summary()))
    report.raise_if_failed()
    return report
