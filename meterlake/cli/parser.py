"""Argument parser for the CLI subcommands and their options."""

import shlex
from argparse import ArgumentParser, BooleanOptionalAction, RawDescriptionHelpFormatter
from collections.abc import Callable
from datetime import datetime
from functools import partial

from meterlake.cli import commands
from meterlake.cli.options import add_job_options as job
from meterlake.cli.options import add_key_value_option, add_session_options
from meterlake.cli.options import add_run_options as run
from meterlake.cli.options import add_source_options as source
from meterlake.cli.options import add_warehouse_options as warehouse
from meterlake.streaming.inbox import STREAMS


def build_parser() -> ArgumentParser:
    """Build the CLI parser. The parsed namespace exposes the selected handler as `command`."""
    parser = ArgumentParser(
        prog="meterlake",
        fromfile_prefix_chars="@",
        epilog="@FILE reads further options from a file, such as those of one environment.",
    )
    parser.convert_arg_line_to_args = partial(shlex.split, comments=True)
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    _add_job_commands(partial(_add_command, subcommands))
    _add_data_commands(partial(_add_command, subcommands))
    return parser


def _add_command(
    subcommands, name: str, command: Callable, *groups: Callable
) -> ArgumentParser:
    subparser = subcommands.add_parser(
        name,
        help=command.__doc__,
        description=command.__doc__,
        formatter_class=RawDescriptionHelpFormatter,
    )
    subparser.set_defaults(command=command)
    for add_options in (add_session_options, *groups):
        add_options(subparser)
    return subparser


def _add_job_commands(add: Callable[..., ArgumentParser]) -> None:
    add("run", commands.run, job, source, warehouse, run, _add_parallel_option)
    add(
        "refresh",
        commands.refresh_only,
        job,
        source,
        warehouse,
        run,
        _add_parallel_option,
    )
    add("setup", commands.set_up, job, warehouse)
    add("adopt", commands.adopt, source, warehouse)
    add("validate", commands.validate, job, warehouse)

    edit = add("edit", commands.edit, job, warehouse)
    edit.add_argument("table")
    edit.add_argument("--enabled", action=BooleanOptionalAction)
    edit.add_argument("--order", type=int)

    reseed = add("reseed", commands.reseed, job, warehouse, _rows)
    add_key_value_option(
        reseed, "--owner", "JOB=TABLE,...", "hand the loads of these tables to a job"
    )

    replay = add("replay", commands.replay, job, warehouse, run)
    replay.add_argument("table")
    replay.add_argument("from_run", help="the run whose snapshot to restore")


def _add_data_commands(add: Callable[..., ArgumentParser]) -> None:
    diff = add("diff", commands.diff, warehouse, _rows, _add_output_options)
    for name in ("table", "old_run", "new_run"):
        diff.add_argument(name)

    backfill = add("backfill", commands.backfill, source, warehouse, run)
    backfill.add_argument("--month", type=_parse_month, metavar="YYYY-MM")

    add("merge", commands.merge, source, warehouse, run)
    add("close-stale", commands.close_stale, warehouse)
    add("compact-log", commands.compact_log, warehouse)
    add("superseded", commands.superseded, warehouse).add_argument("table")
    add("check-source", commands.check_source, source).add_argument(
        "probe", help="any SELECT"
    )

    report = add(
        "report", commands.report, source, warehouse, _rows, _add_output_options
    )
    report.add_argument("name", choices=commands.REPORTS, metavar="NAME")
    help_lines = (
        f"  {name:30}{function.__doc__}" for name, function in commands.REPORTS.items()
    )
    report.epilog = "\n".join(["reports:", *help_lines])

    stream = add("stream", commands.stream, source, warehouse)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--inbox", metavar="FOLDER", help="default: watch the warehouse's own log"
    )
    stream.add_argument(
        "--every", help="such as '1 minute'; default: stop when up to date"
    )


def _add_parallel_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--parallel", type=int, default=1, help="loads of one run order at once"
    )


def _rows(parser: ArgumentParser) -> None:
    parser.add_argument("--rows", type=int, default=50, help="how many rows to print")


def _add_output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", metavar="FOLDER", help="write all rows to this new folder"
    )


def _parse_month(text: str) -> tuple[int, int]:
    parsed = datetime.strptime(text, "%Y-%m")
    return parsed.year, parsed.month
