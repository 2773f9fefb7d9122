"""Warehouse storage locations and resolution of control table targets to catalog tables."""

from functools import cached_property

from pyspark.sql import SparkSession

from meterlake.functions.names import metastore_name, path_segment
from meterlake.session import get_shared_folder, unique_name
from meterlake.warehouse.control import CONTROL_SPEC, ControlTable, Load
from meterlake.warehouse.folders import to_absolute_path
from meterlake.warehouse.log import LOG_SPEC, LoadLog
from meterlake.warehouse.snapshots import SnapshotStore
from meterlake.warehouse.table import Table

DEFAULT_NAMESPACE = "lake_main.consumos"
CONTROL_TABLE = "load_control"
LOG_TABLE = "load_log"
ATTEMPTS_VIEW = "load_attempts"

_SESSION_CATALOG = "spark_catalog"
# Path segment for an empty name. It cannot collide with any other encoded name.
_UNNAMED_PLACEHOLDER = "~"


class Warehouse:
    """Tables stored under `root`, and the snapshots of the runs that loaded them.

    `namespace` is the `catalog.schema` of the control table, the log and newly declared targets.
    Catalogs configured in the session are used directly. Any other catalog name becomes part of a
    database name in the session catalog: `lake.sales.t` maps to `lake__sales.t`.

    If `sandbox` is set, every table resolves to a database with that prefix, so a copy of a
    production control table can be run without affecting production tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespace: str = DEFAULT_NAMESPACE,
        snapshot_root: str | None = None,
        table_format: str = "parquet",
        sandbox: str | None = None,
    ):
        if namespace.count(".") != 1:
            raise ValueError(
                f"the namespace must read 'catalog.schema', not {namespace!r}"
            )
        self.spark = spark
        self.root = to_absolute_path(spark, root).rstrip("/")
        self.catalog, self.schema = namespace.split(".")
        snapshot_root = to_absolute_path(
            spark, snapshot_root or f"{self.root}/snapshots"
        )
        self.snapshots = SnapshotStore(spark, snapshot_root)
        self.table_format = table_format
        self.sandbox = sandbox
        self._tables: dict[tuple[str, ...], Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty sandbox warehouse in the cluster's shared directory."""
        name = unique_name("scratch")
        return cls(spark, f"{get_shared_folder(spark)}/{name}", sandbox=name)

    @cached_property
    def control(self) -> ControlTable:
        """The control table shared by all jobs in this warehouse."""
        return ControlTable(self.table(CONTROL_TABLE))

    @cached_property
    def log(self) -> LoadLog:
        """The load log shared by all jobs in this warehouse."""
        return LoadLog(self.table(LOG_TABLE))

    def ensure_bookkeeping(self) -> list[Table]:
        """Create the control table, the load log and the attempts view if they do not exist."""
        tables = [
            self.control.table.ensure(CONTROL_SPEC),
            self.log.table.ensure(LOG_SPEC),
        ]
        self.log.ensure_view(self.table(ATTEMPTS_VIEW).name)
        return tables

    def table(self, name: str) -> Table:
        """Return a table in the warehouse's namespace. The table does not have to exist yet."""
        return self._resolve(self.catalog, self.schema, name)

    def target(self, load: Load, suffix: str = "") -> Table:
        """Return the target table of `load`, or its auxiliary table with the given `suffix`."""
        return self._resolve(load.catalog, load.schema, load.table + suffix)

    def _resolve(self, *names: str) -> Table:
        identifier = self._identifier(*names)
        key = "/".join(
            path_segment(name.lower()) if name else _UNNAMED_PLACEHOLDER
            for name in names
        )
        table = Table(
            self.spark, identifier, f"{self.root}/tables", key, self.table_format
        )
        return self._tables.setdefault(identifier, table)

    def _identifier(self, catalog: str, schema: str, table: str) -> tuple[str, ...]:
        is_configured = (
            self.spark.conf.get(f"spark.sql.catalog.{catalog}", None) is not None
        )
        if self.sandbox is None and (is_configured or catalog == _SESSION_CATALOG):
            return catalog, schema, table
        prefix = [self.sandbox] if self.sandbox else []
        return (
            _SESSION_CATALOG,
            metastore_name(*prefix, catalog, schema),
            metastore_name(table),
        )
