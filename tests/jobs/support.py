"""Helpers for building small test jobs whose queries return literal rows."""

from meterlake.clock import EXTRACT_TIME
from meterlake.jobs.definition import Job, LoadDefinition
from meterlake.jobs.queries import fixed_clock_run
from meterlake.jobs.refresh import Refresher
from meterlake.jobs.setup import set_up
from meterlake.sources.warehouse import WarehouseSource
from tests.support import collect_tuples


def values(*numbers):
    """Build a query that returns one row per number in column `v`."""
    literals = ", ".join(
        "NULL" if number is None else str(number) for number in numbers
    )
    return f"SELECT explode(CAST(array({literals}) AS ARRAY<INT>)) AS v"


def load(table, query, columns="v INT NOT NULL", **options):
    return LoadDefinition(table, columns, f"query_{table}", query, **options)


def refresh(warehouse, run_id, *loads, job_name="job", parallel=1):
    job = Job(job_name, loads)
    set_up(warehouse, job, EXTRACT_TIME)
    refresher = Refresher.of(job, warehouse, WarehouseSource(warehouse), parallel)
    return refresher.refresh(job.name, fixed_clock_run(run_id))


def content(warehouse, table):
    return warehouse.table(table).read().select("v", "_run_id")


def saved(warehouse, table, run_id):
    return warehouse.snapshots.read(warehouse.table(table), run_id)


def get_logged_attempts(warehouse, *columns):
    return collect_tuples(warehouse.log.attempts().orderBy("id_log").select(*columns))


def get_load_errors(report):
    return [(outcome.load.table, outcome.error) for outcome in report.outcomes]


def die(*arguments):
    """Simulate the process being killed at the stubbed step."""
    raise KeyboardInterrupt
