"""Source backed by a live warehouse, so analyses need neither an export nor database access."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from meterlake.operators.conform import without_audit_columns
from meterlake.sources import Source
from meterlake.sources.conditions import Condition, all_of
from meterlake.sources.files import KNOWN_TABLES, run_source_query
from meterlake.sources.schemas import BILLING_TABLES
from meterlake.warehouse.catalog import LOG_TABLE, Warehouse

# Table name prefix for the mirror job's copies of the source tables.
MIRROR_PREFIX = "raw_"


@dataclass(frozen=True)
class WarehouseSource:
    """A source of warehouse tables. Billing tables come from `billing` if set, else from mirrors."""

    warehouse: Warehouse
    billing: Source | None = None

    def table(self, name: str, *where: Condition) -> DataFrame:
        """Read a table filtered by `where`. The load log returns each attempt's current state."""
        if name not in BILLING_TABLES:
            is_log = name == LOG_TABLE
            df = (
                self.warehouse.log.attempts()
                if is_log
                else self.warehouse.table(name).read()
            )
        elif self.billing is None:
            df = without_audit_columns(
                self.warehouse.table(MIRROR_PREFIX + name).read()
            )
        else:
            return self.billing.table(name, *where)
        return df.where(all_of(where))

    def query(self, sql: str, *where: Condition) -> DataFrame:
        """Run Spark SQL. Use unqualified names for billing and metadata tables; qualify the rest."""
        return run_source_query(self.warehouse.spark, self, KNOWN_TABLES, sql).where(
            all_of(where)
        )
