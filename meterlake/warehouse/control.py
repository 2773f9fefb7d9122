"""The control table: load definitions, their owning jobs and their execution order."""

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.codes import FULL_OVERWRITE
from meterlake.functions.names import quoted
from meterlake.session import literal_frame
from meterlake.warehouse import mutations
from meterlake.warehouse.layout import TableSpec
from meterlake.warehouse.locks import exclusively
from meterlake.warehouse.schemas import CONTROL_COLUMNS
from meterlake.warehouse.table import Table

CONTROL_SPEC = TableSpec(
    CONTROL_COLUMNS,
    comment="One row per load. Edit it to enable, disable or reorder loads.",
    identity="id_carga",
    stamped=("fecha_creacion", "fecha_modificacion"),
)

# Maps `Load` fields to control table columns.
_FIELD_TO_COLUMN = {
    "catalog": "catalog_destino",
    "schema": "schema_destino",
    "table": "tabla_destino",
    "query_key": "query_key",
    "job_name": "job_name",
    "load_type": "tipo_carga",
    "order": "orden_ejecucion",
    "enabled": "activa",
    "parent_id": "query_padre_id",
    "join_column": "columna_join",
    "filter_column": "campo_filtro_incremental",
    "comment": "comentarios",
    "id": "id_carga",
}

# Seed rows are matched to existing rows on the unqualified target table name.
_SEED_KEY = ["tabla_destino"]

# Columns overwritten on reset. The ID, namespace, links and creation time are preserved.
_RESET_COLUMNS = [
    "tipo_carga",
    "query_key",
    "job_name",
    "activa",
    "orden_ejecucion",
    "fecha_modificacion",
    "comentarios",
]


@dataclass(frozen=True)
class Load:
    """A control table row that loads `catalog.schema.table` from the query `query_key`."""

    catalog: str
    schema: str
    table: str
    query_key: str
    job_name: str | None = None
    load_type: str = FULL_OVERWRITE
    order: int | None = None
    enabled: bool = True
    parent_id: int | None = None
    join_column: str | None = None
    filter_column: str | None = None
    comment: str | None = None
    id: int | None = None


@dataclass(frozen=True)
class ControlTable:
    """Reads and updates the control table.

    Writers hold an exclusive lock to prevent lost updates; see `exclusively`. Reads and no-op
    setup runs never block.
    """

    table: Table

    def loads(self, job_name: str) -> list[Load]:
        """Return a job's loads, including disabled ones, by execution order with nulls first."""
        select_exprs = (
            f"{column} AS {quoted(name)}" for name, column in _FIELD_TO_COLUMN.items()
        )
        rows = (
            self.table.read()
            .where(F.col("job_name") == job_name)
            .selectExpr(*select_exprs)
            .collect()
        )
        loads = (Load(**row.asDict()) for row in rows)
        return sorted(
            loads, key=lambda load: (load.order is not None, load.order, load.id or 0)
        )

    def due_loads(self, job_name: str) -> list[Load]:
        """Return a job's enabled loads by execution order with nulls last."""
        enabled_loads = (load for load in self.loads(job_name) if load.enabled)
        return sorted(enabled_loads, key=lambda load: load.order is None)

    def find(self, job_name: str, table: str) -> Load:
        """Return the job's single load that targets `table`, whether or not it is enabled."""
        matches = [load for load in self.loads(job_name) if load.table == table]
        if len(matches) != 1:
            raise LookupError(
                f"job {job_name!r} has {len(matches)} loads of table {table!r}"
            )
        return matches[0]

    def seed(self, loads: Sequence[Load], now: datetime) -> None:
        """Insert only the loads whose target table is not registered, preserving manual edits."""
        if not self._new_ids(loads):
            return
        with self._turn():
            new_ids = self._new_ids(loads)
            if missing_loads := [load for load in loads if load.table in new_ids]:
                self.table.append(self._rows(missing_loads, new_ids, now))

    def reset(self, loads: Sequence[Load], now: datetime) -> None:
        """Upsert `loads`. Unlike `seed`, this overwrites edits to matching rows and enables them."""
        with self._turn():
            seed_df = self._rows(loads, self._new_ids(loads), now)
            mutations.upsert(self.table, seed_df, _SEED_KEY, _RESET_COLUMNS)

    def update(self, condition: Column, assignments: Mapping[str, Column]) -> None:
        """Apply `assignments` to the rows that match `condition`."""
        with self._turn():
            mutations.update_where(self.table, condition, assignments)

    def edit(self, load: Load, now: datetime, **changes: Any) -> None:
        """Update fields of a stored load, such as `enabled=False`. Setup preserves the change."""
        assignments = {
            _FIELD_TO_COLUMN[name]: F.lit(value) for name, value in changes.items()
        }
        matches_load = F.col("id_carga").eqNullSafe(load.id) & (
            F.col("tabla_destino") == load.table
        )
        self.update(matches_load, assignments | {"fecha_modificacion": F.lit(now)})

    def assign_job(self, job_name: str, tables: Sequence[str]) -> None:
        """Assign the loads that target `tables` to a job without changing their modification time."""
        self.update(
            F.col("tabla_destino").isin(list(tables)), {"job_name": F.lit(job_name)}
        )

    def number_rows(self) -> None:
        """Backfill IDs for rows that were inserted manually without one."""
        with self._turn():
            mutations.number_rows(self.table)

    def _turn(self) -> AbstractContextManager:
        return exclusively(self.table.spark, f"{self.table.folder}/writers")

    def _new_ids(self, loads: Sequence[Load]) -> dict[str, int]:
        """Map each unregistered target table in `loads` to the next sequential ID."""
        tables = [load.table for load in loads]
        table_col = F.col("tabla_destino")
        if len(set(tables)) < len(tables):
            raise ValueError(f"two loads name the same table in {tables}")
        agg_exprs = F.max("id_carga"), F.collect_set(
            F.when(table_col.isin(tables), table_col)
        )
        max_id, existing_tables = self.table.read().agg(*agg_exprs).first()
        new_tables = (table for table in tables if table not in existing_tables)
        return {
            table: load_id
            for load_id, table in enumerate(new_tables, start=(max_id or 0) + 1)
        }

    def _rows(
        self, loads: Sequence[Load], ids: Mapping[str, int], now: datetime
    ) -> DataFrame:
        rows = (
            {column: getattr(load, name) for name, column in _FIELD_TO_COLUMN.items()}
            | {
                "id_carga": ids.get(load.table),
                "fecha_creacion": now,
                "fecha_modificacion": now,
            }
            for load in loads
        )
        return literal_frame(self.table.spark, rows, CONTROL_COLUMNS)
