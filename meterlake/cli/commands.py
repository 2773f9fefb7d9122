"""CLI command handlers. Each handler's docstring is used as its help text."""

import inspect
import json
from collections.abc import Callable
from dataclasses import asdict
from types import ModuleType

from pyspark.sql import DataFrame

from meterlake.cli.options import Context, UsageError
from meterlake.jobs import daily, refresh, registers, setup, validation
from meterlake.jobs.backfill import backfill_peer_baseline
from meterlake.jobs.load_types import LOAD_TYPES
from meterlake.jobs.run import LoadsFailedError, RunReport
from meterlake.models import queries as model_queries
from meterlake.plans.baselines import queries as baseline_queries
from meterlake.plans.operations import queries as operations_queries
from meterlake.plans.operations.control import list_loads
from meterlake.plans.quality import queries as quality_queries
from meterlake.sources import queries as source_queries
from meterlake.streaming.inbox import Inbox
from meterlake.streaming.sinks import await_all

_REPORT_MODULES = (
    baseline_queries,
    quality_queries,
    operations_queries,
    source_queries,
    model_queries,
)


def _get_public_functions(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


REPORTS = {
    name: function
    for module in _REPORT_MODULES
    for name, function in _get_public_functions(module).items()
}


def run(context: Context) -> None:
    """Create missing tables and control rows, then run a job's enabled loads."""
    _run_loads(context, daily.run_job)


def refresh_only(context: Context) -> None:
    """Run a job's enabled loads without creating tables or control rows."""
    _run_loads(context, daily.refresh_job)


def set_up(context: Context) -> None:
    """Create a job's missing tables and control rows."""
    for load in setup.set_up(context.warehouse, context.job, context.now):
        print(json.dumps(asdict(load)))


def adopt(context: Context) -> None:
    """Initialize an empty warehouse from the source's load_control and load_log."""
    setup.adopt(context.warehouse, context.source)


def edit(context: Context) -> None:
    """Enable, disable or reorder one of a job's loads."""
    options = context.options
    control = context.warehouse.control
    requested = {"enabled": options.enabled, "order": options.order}
    changes = {name: value for name, value in requested.items() if value is not None}
    if not changes:
        raise UsageError("this command needs --enabled, --no-enabled or --order")
    control.edit(control.find(context.job.name, options.table), context.now, **changes)


def reseed(context: Context) -> None:
    """Reset a job's control rows to their declared values, discarding edits."""
    tables_by_job = {job: tables.split(",") for job, tables in context.options.owner}
    setup.reseed(context.warehouse, context.job, context.now, tables_by_job)
    list_loads(context.warehouse.control.table.read()).show(
        context.options.rows, truncate=False
    )


def validate(context: Context) -> None:
    """Validate a job's target tables and the last hour of the load log."""
    result = validation.validate(context.warehouse, context.job, context.now)
    for title, rows in {
        **result.previews,
        "latest attempts": result.recent_attempts,
    }.items():
        print(
            title, *(json.dumps(row.asDict(), default=str) for row in rows), sep="\n  "
        )
    result.checks.show(len(context.job.loads) * 3 + 1, truncate=False)
    result.raise_if_failed()


def replay(context: Context) -> None:
    """Roll a target back to the snapshot of an earlier run."""
    load = context.warehouse.control.find(context.job.name, context.options.table)
    refresh.replay(
        context.warehouse, load, context.options.from_run, context.run
    ).raise_if_failed()


def diff(context: Context) -> None:
    """Compare a target's snapshots from two runs."""
    options = context.options
    target = context.warehouse.table(context.options.table)
    _write_or_show(
        context,
        context.warehouse.snapshots.diff(target, options.old_run, options.new_run),
    )


def backfill(context: Context) -> None:
    """Backfill the monthly peer baseline for all past reviews, or for a single month."""
    backfill_peer_baseline(
        context.source, context.warehouse, context.run.id, context.options.month
    )


def merge(context: Context) -> None:
    """Merge an extract's reviews and averages into the persistent register tables."""
    source = context.source
    warehouse = context.warehouse
    run_id = context.run.id
    registers.register_readings(warehouse, source.table("reviews"), run_id)
    registers.merge_averages(warehouse, source.table("consumption_history"), run_id)


def close_stale(context: Context) -> None:
    """Mark attempts that have been open for more than a day as failed."""
    print(f"closed {context.warehouse.log.close_stale(context.now)} attempts")


def compact_log(context: Context) -> None:
    """Compact the load log's small files for each completed day."""
    print(f"the folded days hold {context.warehouse.log.compact(context.now)} rows")


def superseded(context: Context) -> None:
    """List the directories of superseded table versions, which can be deleted between runs."""
    for folder in context.warehouse.table(context.options.table).superseded_folders():
        print(folder)


def check_source(context: Context) -> None:
    """Check that the cluster can connect and authenticate to the source database."""
    context.database.check_connection(context.options.probe)
    print("the source answers")


def report(context: Context) -> None:
    """Run a report on a source, on the warehouse's control table and log, or on both."""
    report_fn = REPORTS[context.options.name]
    params = {"now": context.now, "load_types": list(LOAD_TYPES)}
    kwargs = {
        name: params[name]
        for name in inspect.signature(report_fn).parameters
        if name in params
    }
    _write_or_show(context, report_fn(context.spark, context.all_tables, **kwargs))


def stream(context: Context) -> None:
    """Update a table by streaming new files from <inbox>/<source table>."""
    options = context.options
    inbox = Inbox(options.inbox, context.all_tables, context.warehouse)
    await_all(inbox.start(options.name, options.every))


def _run_loads(context: Context, entry_point: Callable[..., RunReport]) -> None:
    job_args = context.job, context.source, context.warehouse
    try:
        run_report = entry_point(*job_args, context.run, context.options.parallel)
    except LoadsFailedError as error:
        run_report = error.report
    print(json.dumps(run_report.summary(), indent=2))
    run_report.raise_if_failed()


def _write_or_show(context: Context, df: DataFrame) -> None:
    if context.options.output:
        df.write.parquet(context.options.output)
    else:
        df.show(context.options.rows, truncate=False)
