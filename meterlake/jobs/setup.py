"""Warehouse setup for a job: initialization before each run, and manual migrations."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime
from itertools import groupby

from meterlake.jobs.definition import Job, LoadDefinition
from meterlake.sources import Source
from meterlake.warehouse.catalog import CONTROL_TABLE, LOG_TABLE, Warehouse
from meterlake.warehouse.control import Load

logger = logging.getLogger(__name__)


class NotReadyError(RuntimeError):
    """Raised when the warehouse does not meet a step's preconditions."""


def set_up(warehouse: Warehouse, job: Job, now: datetime) -> list[Load]:
    """Create any missing tables and control rows, and return the job's control rows.

    This is idempotent and safe to call before every run. Existing tables and rows are unchanged,
    so a disabled load stays disabled; the only exception is that rows without an id are assigned
    one. A child load must be declared after its parent.
    """
    tables = warehouse.ensure_bookkeeping()
    tables += [
        warehouse.table(load.table).ensure(load.target_spec) for load in job.loads
    ]
    for batch in _iter_control_row_batches(warehouse, job):
        warehouse.control.seed(batch, now)

    if missing_tables := [table.name for table in tables if not table.exists()]:
        raise NotReadyError(f"these tables do not exist: {missing_tables}")
    loads = warehouse.control.loads(job.name)
    if any(load.id is None for load in loads):
        warehouse.control.number_rows()
        loads = warehouse.control.loads(job.name)
    if not loads:
        raise NotReadyError(
            f"job {job.name!r} has no control row; other jobs own its table names"
        )
    for load in loads:
        logger.info("job %s has %s", job.name, load)
    return loads


def reseed(
    warehouse: Warehouse,
    job: Job,
    now: datetime,
    owners: Mapping[str, Sequence[str]] | None = None,
) -> None:
    """Migrate a legacy control table to the multi-job schema and reset a job's loads as declared.

    Adds the `job_name` column if missing and backfills it from `owners`, which maps job names to
    target tables. Unlike `set_up`, this reverts edits to the job's loads and re-enables them.
    """
    control = warehouse.control
    control.table.add_column("job_name", "STRING")
    for job_name, tables in (owners or {}).items():
        control.assign_job(job_name, tables)
    for batch in _iter_control_row_batches(warehouse, job):
        control.reset(batch, now)


def adopt(
    warehouse: Warehouse,
    source: Source,
    tables: Sequence[str] = (CONTROL_TABLE, LOG_TABLE),
) -> None:
    """Initialize a warehouse from an existing control table and log, preserving their ids."""
    warehouse.ensure_bookkeeping()
    if non_empty_tables := [
        name for name in tables if not warehouse.table(name).read().isEmpty()
    ]:
        raise NotReadyError(f"these tables already have rows: {non_empty_tables}")
    for name in tables:
        write_rows = (
            warehouse.log.record if name == LOG_TABLE else warehouse.table(name).append
        )
        write_rows(source.table(name))


def _iter_control_row_batches(warehouse: Warehouse, job: Job) -> Iterator[list[Load]]:
    """Yield batches of control rows to write in order, since a child references its parent's id."""
    for _, siblings in groupby(job.loads, key=lambda load: load.parent):
        yield [_build_control_row(warehouse, job, load) for load in siblings]


def _build_control_row(warehouse: Warehouse, job: Job, load: LoadDefinition) -> Load:
    return Load(
        catalog=warehouse.catalog,
        schema=warehouse.schema,
        table=load.table,
        query_key=load.query_key,
        job_name=job.name,
        load_type=load.load_type,
        order=load.order,
        parent_id=(
            warehouse.control.find(job.name, load.parent).id if load.parent else None
        ),
        join_column=load.join_column,
        filter_column=load.filter_column,
        comment=job.comment,
    )
