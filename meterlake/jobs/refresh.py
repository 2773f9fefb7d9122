"""Run the loads configured for a job in the control table."""

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from meterlake.codes import CHILD, FULL_OVERWRITE
from meterlake.errors import format_traceback, root_cause
from meterlake.jobs.definition import Job
from meterlake.jobs.load_types import LOAD_TYPES, LoadContext, LoadResult
from meterlake.jobs.registry import QueryRegistry
from meterlake.jobs.run import REPORTED_ERROR_LENGTH, LoadOutcome, Run, RunReport
from meterlake.sources import Source
from meterlake.threads import run_concurrently
from meterlake.warehouse.catalog import Warehouse
from meterlake.warehouse.control import Load
from meterlake.warehouse.snapshots import Snapshot

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Refresher:
    """Loads a warehouse's target tables from a source.

    Loads whose type is not in `load_types` fail. Up to `parallel` loads with the same run order
    run concurrently, so many small tables can utilize the cluster as well as one large table.
    `prepare` is called at the start of each load attempt, so its errors fail only that load.
    """

    warehouse: Warehouse
    source: Source
    registry: QueryRegistry
    load_types: set[str] = field(default_factory=lambda: {FULL_OVERWRITE})
    parallel: int = 1
    prepare: Callable[[LoadContext], None] | None = None

    @classmethod
    def of(
        cls, job: Job, warehouse: Warehouse, source: Source, parallel: int = 1
    ) -> "Refresher":
        """Create a refresher with the queries and load types of `job`."""
        return cls(warehouse, source, job.registry(), job.load_types, parallel)

    def refresh(self, job_name: str, run: Run) -> RunReport:
        """Run and log every enabled load of a job. A failure does not stop subsequent loads."""
        pending = self.warehouse.control.due_loads(job_name)
        execute_load = partial(self._fill, self.registry.evaluator(self.source))
        outcomes: list[LoadOutcome] = []
        while pending:
            batch, outcomes_by_id = self._next(pending), {
                o.load.id: o for o in outcomes
            }
            contexts = (
                LoadContext(self.warehouse, load, run, outcomes_by_id) for load in batch
            )
            tasks = [partial(attempt, context, execute_load) for context in contexts]
            outcomes += run_concurrently(self.warehouse.spark, tasks, self.parallel)
            for load in batch:
                pending.remove(load)
        return RunReport(run.id, outcomes)

    def _next(self, pending: Sequence[Load]) -> Iterable[Load]:
        """Return the next batch of loads: parents before children, at most one per table name."""
        pending_ids = (
            {load.id for load in pending} if CHILD in self.load_types else set()
        )
        ready = [
            load
            for load in pending
            if load.load_type != CHILD or load.parent_id not in pending_ids
        ]
        # In a dependency cycle no load is ready. Start one anyway: it fails, then so do the rest.
        first_load = (ready or pending)[0]
        batch = {first_load.table.lower(): first_load}
        for load in ready if self.parallel > 1 else []:
            if load.order == first_load.order:
                batch.setdefault(load.table.lower(), load)
        return batch.values()

    def _fill(
        self, evaluate: Callable[..., DataFrame], context: LoadContext
    ) -> LoadResult:
        load = context.load
        if load.load_type not in self.load_types:
            raise ValueError(
                f"load type {load.load_type!r} is not in {sorted(self.load_types)}"
            )
        if self.prepare:
            self.prepare(context)
        return LOAD_TYPES[load.load_type](context, partial(evaluate, load.query_key))


def attempt(
    context: LoadContext, fill: Callable[[LoadContext], LoadResult]
) -> LoadOutcome:
    """Run `fill` and log the attempt's start and end. Errors are returned instead of raised."""
    load = context.load
    run = context.run
    log = context.warehouse.log
    try:
        if load.id is None:
            raise ValueError(
                "the control row has no id_carga; setting up its job gives it one"
            )
        log_entry = log.open(load, run.id, run.user, run.clock())
        try:
            result = fill(context)
        except Exception as error:
            log.fail(log_entry, run.clock(), format_traceback(error))
            raise
        snapshot = result.snapshot
        log.succeed(
            log_entry,
            run.clock(),
            snapshot.row_count,
            result.rows_written,
            snapshot.path,
        )
    except Exception as error:
        message = root_cause(error)[:REPORTED_ERROR_LENGTH]
        logger.error("run %s failed to load %s: %s", run.id, load.table, message)
        return LoadOutcome(load, error=message)
    logger.info(
        "run %s loaded %d rows into %s", run.id, result.rows_written, load.table
    )
    return LoadOutcome(load, result.rows_written, snapshot.path)


def replay(warehouse: Warehouse, load: Load, from_run_id: str, run: Run) -> RunReport:
    """Roll a full-refresh target back to an earlier run's snapshot without reading the source.

    If that run was retried, use the snapshot from its latest successful attempt.
    """

    def restore_snapshot(context: LoadContext) -> LoadResult:
        if load.load_type not in (FULL_OVERWRITE, CHILD):
            raise ValueError(
                f"a snapshot of type {load.load_type!r} is not its target's content"
            )
        snapshot_paths = warehouse.snapshots.attempts(context.target, from_run_id)
        loaded_paths = warehouse.log.loaded_snapshots(load, from_run_id)
        path = max(snapshot_paths, key=lambda path: (path in loaded_paths, path))
        snapshot_df = warehouse.spark.read.parquet(path)
        return context.replace_from(Snapshot(path, snapshot_df, snapshot_df.count()))

    return RunReport(
        run.id, [attempt(LoadContext(warehouse, load, run), restore_snapshot)]
    )
