"""Catalog tables with atomic writes.

Overwriting a plain Parquet table deletes the existing data before the new data is written, so a
failed job leaves it empty. This module writes to a new directory and updates the catalog location
only after the job succeeds. Transactional table formats use their own commit protocol instead.
"""

import logging
from collections.abc import Iterable, Mapping
from functools import cached_property, reduce
from operator import and_
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.names import quoted, sql_string_literal
from meterlake.operators.conform import conform
from meterlake.warehouse.folders import ManagedFolder, glob_paths
from meterlake.warehouse.layout import PLAIN_FORMATS, Layout, TableSpec, describe
from meterlake.warehouse.partitions import Partitions

logger = logging.getLogger(__name__)

_VERSION = "version"

# Parquet omits a column's statistics, including null count, if its min/max take 4 KB or more.
_WRITE_OPTIONS = {"parquet.statistics.truncate.length": "1024"}


class UnknownFilesError(RuntimeError):
    """A table's directory contains data, but the table is not registered in the catalog."""


class RowCounter:
    """Counts `rows` during the write to avoid a second scan."""

    def __init__(self, rows: DataFrame):
        self._observation = Observation()
        self.rows = rows.observe(self._observation, F.count(F.lit(1)).alias("rows"))

    @property
    def total(self) -> int:
        """The row count. Access only after the write has completed."""
        return self._observation.get["rows"]


class Table:
    """A Spark catalog table whose versions are stored under `folder` (`<root>/<key>`).

    Every write conforms its input to the table schema by column name and returns the row count.
    Concurrent appends are safe on tables created by `ensure`; other writes assume a single
    writer for the table, or for the partitions being overwritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        parts: tuple[str, ...],
        root: str,
        key: str,
        new_format: str,
    ):
        self.spark = spark
        self.name = quoted(*parts)
        self.key = key
        self.folder = f"{root}/{key}"
        self.partitions = Partitions(spark, self.name)
        self._namespace = quoted(*parts[:-1])
        self._new_format = new_format
        self._own_versions: list[ManagedFolder] = []

    def exists(self) -> bool:
        """Return whether the table is registered in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def was_created(self) -> bool:
        """Like `exists`, but raise `UnknownFilesError` if an unregistered table has files.

        This prevents a process connected to the wrong catalog from creating a duplicate table.
        """
        if self.exists():
            return True
        if glob_paths(self.spark, self.folder, f"{_VERSION}_*/*") and not self.exists():
            raise UnknownFilesError(
                f"{self.folder} holds a table that this catalog does not know; use the catalog "
                "that it was created in, or move the folder away to start afresh"
            )
        return False

    def ensure(self, spec: TableSpec) -> "Table":
        """Create the table unless it `was_created`, and set its comment. Existing rows are kept."""
        if not self.was_created():
            self._create(spec)
        elif spec.comment is not None:
            self._try_to_comment(spec.comment)
        return self

    def recreate(self, spec: TableSpec) -> None:
        """Drop the table and recreate it empty from `spec`. Earlier versions are retained."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        vars(self).pop("layout", None)
        self._create(spec)

    def read(self) -> DataFrame:
        """Refresh and read the table so that writes from other sessions are visible."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    @cached_property
    def layout(self) -> Layout:
        """The table's schema, format and column constraints, as stored in the catalog."""
        return Layout.of(self.spark, self.name)

    def add_column(self, name: str, data_type: str) -> None:
        """Add a nullable column if missing. No files are rewritten; existing rows read as null."""
        if name.lower() not in map(str.lower, self.layout.schema.names):
            self._alter(f"ADD COLUMN {quoted(name)} {data_type}")
            del self.layout

    def append(self, rows: DataFrame, skip_rebalance: bool = False) -> int:
        """Append `rows`. They become visible only if the whole job succeeds.

        Rows are first shuffled by the partition columns unless `skip_rebalance` is set.
        """
        counter = self._fit(
            rows, fixed=self.layout.partition_by if skip_rebalance else ()
        )
        # Concurrent jobs writing directly to one directory would delete each other's temp files.
        if self.layout.reads_subfolders:
            staging = ManagedFolder(self.spark, self.location(), "append", hidden=True)
            self._write(counter.rows, staging).reveal()
        elif self.layout.is_plain and self.layout.partition_by:
            self._append_to_partitions(counter.rows)
        else:
            counter.rows.write.insertInto(self.name)
        return counter.total

    def replace(
        self, rows: DataFrame, partition: Mapping[str, Any] | None = None
    ) -> int:
        """Overwrite the whole table, or only the rows matching the `partition` spec.

        `rows` is filtered to that partition and may be derived from the table itself. A failure
        leaves the existing data intact. Readers see either old or new rows, never a mix, except
        briefly while the partitions of a plain table are swapped; see `Partitions.switch`.
        """
        partition = partition or {}
        if self.layout.is_plain and not set(partition) <= set(self.layout.partition_by):
            raise ValueError(f"{self.name} is not partitioned by {list(partition)}")
        predicates = (
            F.col(name).eqNullSafe(value) for name, value in partition.items()
        )
        partition_filter = reduce(and_, predicates, F.lit(True))
        counter = self._fit(rows.where(partition_filter), fixed=partition)
        if not self.layout.is_plain:
            counter.rows.writeTo(self.name).overwrite(partition_filter)
        elif not self.layout.partition_by:
            self._publish(self._write(counter.rows, self._new_version()))
        else:
            existing = self.partitions.names(partition)
            self._publish_partitions(counter.rows, existing, replaced=existing)
        return counter.total

    def replace_partitions(self, rows: DataFrame) -> int:
        """Dynamically overwrite the partitions present in `rows`, leaving all others untouched."""
        counter = self._fit(rows)
        if self.layout.is_plain:
            self._publish_partitions(
                counter.rows, self.partitions.names(), replaced=set()
            )
        else:
            counter.rows.writeTo(self.name).overwritePartitions()
        return counter.total

    def location(self) -> str:
        """Return the table's current location from the catalog."""
        return dict(describe(self.spark, self.name))["Location"]

    def superseded_folders(self) -> list[str]:
        """List directories the catalog no longer references, for manual cleanup between runs."""
        if self.layout.partition_by:
            active_paths = tuple(map(self.partitions.location, self.partitions.names()))
        else:
            active_paths = (self.location(),)
        pattern = "/".join([f"{_VERSION}_*", *self._partition_levels()])
        referenced = {
            "/".join(path.split("/")[-pattern.count("/") - 1 :])
            for path in active_paths
        }
        folders = glob_paths(self.spark, self.folder, pattern)
        return sorted(
            f"{self.folder}/{folder}" for folder in folders if folder not in referenced
        )

    def _create(self, spec: TableSpec) -> None:
        namespace = self._namespace
        definition = spec.definition(self._new_format)
        if self._new_format in PLAIN_FORMATS:
            namespace += (
                f" LOCATION {sql_string_literal(self.folder.rpartition('/')[0])}"
            )
            definition += f" LOCATION {sql_string_literal(self._new_version().path)}"
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {namespace}")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} {definition}")

    def _try_to_comment(self, comment: str) -> None:
        try:
            if dict(describe(self.spark, self.name)).get("Comment") != comment:
                self.spark.sql(
                    f"COMMENT ON TABLE {self.name} IS {sql_string_literal(comment)}"
                )
        except Exception as error:
            # A job may have write access to a shared table without owning it.
            logger.warning("could not set the comment of %s: %s", self.name, error)

    def _fit(self, rows: DataFrame, fixed: Iterable[str] = ()) -> RowCounter:
        df = conform(rows, self.layout.schema)
        rebalance_cols = [
            name for name in self.layout.partition_by if name not in fixed
        ]
        # Rebalancing writes one file per small partition and splits large partitions across tasks.
        return RowCounter(
            df.hint("rebalance", *rebalance_cols) if rebalance_cols else df
        )

    def _new_version(self) -> ManagedFolder:
        return ManagedFolder(self.spark, self.folder, _VERSION)

    def _write(self, rows: DataFrame, folder: ManagedFolder) -> ManagedFolder:
        with folder.removed_on_error():
            writer = rows.write.format(self.layout.table_format).mode("append")
            writer.options(**_WRITE_OPTIONS).partitionBy(self.layout.partition_by).save(
                folder.path
            )
        return folder

    def _publish(self, version: ManagedFolder) -> None:
        self._alter(f"SET LOCATION {sql_string_literal(version.path)}")
        self._own_versions.append(version)
        # A long-lived writer retains its previous version for in-flight readers.
        if len(self._own_versions) > 2:
            self._own_versions.pop(0).remove()

    def _publish_partitions(
        self, rows: DataFrame, existing: set[str], replaced: set[str]
    ) -> None:
        """Write and swap in the partitions of `rows`; drop any in `replaced` that get no rows."""
        version_path = self._write(rows, self._new_version()).path
        written = glob_paths(
            self.spark, version_path, "/".join(self._partition_levels())
        )
        locations = {name: f"{version_path}/{name}" for name in written}
        self.partitions.switch(locations, existing, dropped=replaced - locations.keys())

    def _append_to_partitions(self, rows: DataFrame) -> None:
        """Move staged files into partitions. Concurrent writers agree on new partition paths."""
        staging = self._write(
            rows, ManagedFolder(self.spark, self.folder, "append", hidden=True)
        )
        try:
            pattern = "/".join([*self._partition_levels(), "part-*"])
            paths = glob_paths(self.spark, staging.path, pattern)
            files = [path.rpartition("/") for path in paths]
            existing = self.partitions.names()
            written = {name for name, _, _ in files}
            location = self.location() if written - existing else None
            new_dirs = {name: f"{location}/{name}" for name in written - existing}
            dirs = new_dirs | {
                name: self.partitions.location(name) for name in written & existing
            }
            self.partitions.add(new_dirs)
            staging.hand_over(
                {f"{name}/{file}": f"{dirs[name]}/{file}" for name, _, file in files}
            )
        finally:
            staging.remove()

    def _partition_levels(self) -> list[str]:
        return ["*=*"] * len(self.layout.partition_by)

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {clause}")
