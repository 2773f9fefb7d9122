"""Declarative job definitions: queries, target tables and initial control rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from meterlake.codes import FULL_OVERWRITE, INCREMENTAL
from meterlake.jobs.registry import Query, QueryRegistry
from meterlake.operators.conform import AUDIT_COLUMNS
from meterlake.warehouse.layout import TableSpec

# Incremental targets are partitioned by increment number so each increment can be overwritten.
INCREMENT_COLUMN = "increment"


@dataclass(frozen=True)
class LoadDefinition:
    """A target `table`, its DDL schema (`columns`) and the query that populates it.

    Incremental loads require a `filter_column` that increases over time. Child loads require a
    `parent` table and a `join_column`, given as 'column' or 'child_column=parent_column'.
    Validation checks that `key_column` has no nulls.
    """

    table: str
    columns: str
    query_key: str
    query: Query
    order: int | None = None
    description: str | None = None
    key_column: str | None = None
    load_type: str = FULL_OVERWRITE
    filter_column: str | None = None
    parent: str | None = None
    join_column: str | None = None

    @property
    def target_spec(self) -> TableSpec:
        """The target table spec: declared columns, audit columns and any partition column."""
        columns = f"{self.columns}, {AUDIT_COLUMNS}"
        if self.load_type != INCREMENTAL:
            return TableSpec(columns, self.description)
        columns_with_increment = f"{columns}, {INCREMENT_COLUMN} INT"
        return TableSpec(
            columns_with_increment, self.description, partition_by=(INCREMENT_COLUMN,)
        )


@dataclass(frozen=True)
class Job:
    """Loads that are scheduled together. Once seeded, the control table determines which run."""

    name: str
    loads: Sequence[LoadDefinition]
    comment: str | None = None

    def registry(self) -> QueryRegistry:
        """Build a new registry containing the job's queries."""
        registry = QueryRegistry()
        for load in self.loads:
            registry.register(load.query_key, load.query)
        return registry

    @property
    def load_types(self) -> set[str]:
        """The load types allowed in the job's control rows: full refresh plus any declared types.

        This prevents a control row edit from making the job append to an overwrite-only table.
        """
        return {FULL_OVERWRITE} | {load.load_type for load in self.loads}
