"""Shared CLI options and the command context built from them."""

import os
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import cached_property
from pkgutil import resolve_name

from pyspark.sql import SparkSession

from meterlake.clock import fixed_clock, utc_now
from meterlake.jobs.daily import BASELINE_JOB
from meterlake.jobs.definition import Job
from meterlake.jobs.mirror import MIRROR_JOB
from meterlake.jobs.run import Run
from meterlake.session import build_session
from meterlake.sources import Source
from meterlake.sources.files import ParquetSource
from meterlake.sources.jdbc import DEFAULT_CONNECTIONS, JdbcSource, billing_splits
from meterlake.sources.ranges import PartitionSpec
from meterlake.sources.schemas import NATIVE_TABLE_NAMES
from meterlake.sources.warehouse import WarehouseSource
from meterlake.warehouse.catalog import DEFAULT_NAMESPACE, Warehouse

BUILT_IN_JOBS = {job.name: job for job in (BASELINE_JOB, MIRROR_JOB)}

# Spark's default in-memory catalog loses table metadata when the process exits.
_LASTING_CATALOG = {"spark.sql.catalogImplementation": "hive"}


class UsageError(ValueError):
    """Raised when command-line options are missing, invalid or incompatible."""


def add_session_options(parser: ArgumentParser) -> None:
    """Add options for Spark configuration and the clock override."""
    add_key_value_option(parser, "--conf", "KEY=VALUE", "a Spark setting")
    parser.add_argument(
        "--now", type=instant, help="an ISO time to use instead of the real clock"
    )


def add_warehouse_options(parser: ArgumentParser) -> None:
    """Add options for table and snapshot storage."""
    group = parser.add_argument_group("warehouse")
    group.add_argument(
        "--warehouse", metavar="FOLDER", help="shared folder for the tables' files"
    )
    group.add_argument(
        "--namespace", default=DEFAULT_NAMESPACE, metavar="CATALOG.SCHEMA"
    )
    group.add_argument(
        "--snapshot-root", metavar="FOLDER", help="default: <warehouse>/snapshots"
    )
    group.add_argument(
        "--table-format", default="parquet", help="the format of new tables"
    )


def add_source_options(parser: ArgumentParser) -> None:
    """Add options for the billing data source."""
    group = parser.add_argument_group("source")
    sources = group.add_mutually_exclusive_group()
    sources.add_argument(
        "--source-folder", metavar="FOLDER", help="holds one <table>.parquet each"
    )
    sources.add_argument("--jdbc-url", metavar="URL")
    sources.add_argument(
        "--source-mirror", action="store_true", help="the warehouse's raw_ tables"
    )
    group.add_argument(
        "--password-env", metavar="NAME", help="variable that holds the password"
    )
    add_key_value_option(
        group, "--jdbc-option", "KEY=VALUE", "a JDBC option, such as user"
    )
    add_key_value_option(
        group,
        "--table-name",
        "TABLE=NAME",
        "a table's name, if not the billing system's",
    )
    group.add_argument(
        "--connections", type=int, default=DEFAULT_CONNECTIONS, help="per table"
    )
    add_key_value_option(
        group, "--split", "TABLE=COLUMN:PARTS[:TIEBREAK]", "split one table differently"
    )
    group.add_argument(
        "--source-time-zone", default="UTC", help="of times stored without one"
    )
    group.add_argument(
        "--join-in-spark", action="store_true", help="extract whole tables instead"
    )


def add_job_options(parser: ArgumentParser) -> None:
    """Add options for selecting the job."""
    group = parser.add_argument_group("job")
    job_help = f"{', '.join(BUILT_IN_JOBS)}, or a job of your own as module:attribute"
    group.add_argument("--job", type=_get_job, default=BASELINE_JOB, help=job_help)
    group.add_argument(
        "--job-name", help="its name in the control table, if that is another"
    )


def add_run_options(parser: ArgumentParser) -> None:
    """Add options for the run metadata recorded in the load log."""
    group = parser.add_argument_group("run")
    group.add_argument(
        "--run-id", help="use an earlier id to restart; default: manual_<random>"
    )
    group.add_argument("--user", help="default: the login name")


def add_key_value_option(parser, flag: str, metavar: str, help_text: str) -> None:
    """Add a repeatable NAME=VALUE option."""
    parser.add_argument(
        flag,
        action="append",
        default=[],
        type=_parse_key_value,
        metavar=metavar,
        help=help_text,
    )


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


@dataclass(frozen=True)
class Context:
    """Command dependencies, built lazily from the parsed `options`."""

    options: Namespace

    @cached_property
    def spark(self) -> SparkSession:
        """The Spark session, with a persistent Hive catalog if a warehouse is configured."""
        catalog_conf = (
            _LASTING_CATALOG if getattr(self.options, "warehouse", None) else {}
        )
        return build_session("meterlake", catalog_conf | dict(self.options.conf))

    @cached_property
    def warehouse(self) -> Warehouse:
        """The configured warehouse."""
        options = self.options
        if options.warehouse is None:
            raise UsageError("this command needs --warehouse")
        return Warehouse(
            self.spark,
            options.warehouse,
            options.namespace,
            options.snapshot_root,
            options.table_format,
        )

    @cached_property
    def source(self) -> Source:
        """The billing data source: Parquet files, a JDBC database or the warehouse mirror."""
        if self.options.source_folder:
            return ParquetSource(self.spark, self.options.source_folder)
        if self.options.jdbc_url:
            return self.database
        if self.options.source_mirror:
            return WarehouseSource(self.warehouse)
        raise UsageError(
            "this command needs --source-folder, --jdbc-url or --source-mirror"
        )

    @cached_property
    def all_tables(self) -> Source:
        """The billing tables, plus the control table and load log if a warehouse is configured."""
        options = self.options
        if options.warehouse is None:
            return self.source
        external_location = options.source_folder or options.jdbc_url
        return WarehouseSource(
            self.warehouse, self.source if external_location else None
        )

    @cached_property
    def database(self) -> JdbcSource:
        """The JDBC source database."""
        options = self.options
        if options.jdbc_url is None:
            raise UsageError("this command needs --jdbc-url")
        jdbc_options = dict(options.jdbc_option)
        if options.password_env is not None:
            if options.password_env not in os.environ:
                raise UsageError(f"the variable {options.password_env} is not set")
            jdbc_options["password"] = os.environ[options.password_env]
        splits = billing_splits(options.connections)
        splits |= {table: _parse_split(text) for table, text in options.split}
        table_names = NATIVE_TABLE_NAMES | dict(options.table_name)
        time_zone = options.source_time_zone
        pushdown = not options.join_in_spark
        return JdbcSource(
            self.spark,
            options.jdbc_url,
            jdbc_options,
            table_names,
            splits,
            time_zone,
            pushdown,
        )

    @property
    def job(self) -> Job:
        """The selected job, with any `--job-name` override applied."""
        job = self.options.job
        return replace(job, name=self.options.job_name or job.name)

    @cached_property
    def run(self) -> Run:
        """The current run, with any ID, user or clock overrides applied."""
        options = self.options
        clock = options.now and fixed_clock(options.now)
        overrides = {"id": options.run_id, "user": options.user, "clock": clock}
        return Run(**{name: value for name, value in overrides.items() if value})

    @property
    def now(self) -> datetime:
        """The `--now` override if set, otherwise the current UTC time."""
        return self.options.now or utc_now()


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _get_job(name: str) -> Job:
    try:
        job = BUILT_IN_JOBS.get(name) or resolve_name(name)
    except (ImportError, AttributeError) as error:
        raise ArgumentTypeError(str(error)) from error
    if not isinstance(job, Job):
        raise ArgumentTypeError(f"{name} is not a Job")
    return job


def _parse_split(text: str) -> PartitionSpec:
    try:
        column, num_partitions, *tiebreak = text.split(":", 2)
        return PartitionSpec(column, int(num_partitions), *tiebreak)
    except ValueError as error:
        raise UsageError(f"expected COLUMN:PARTS[:TIEBREAK], not {text!r}") from error
