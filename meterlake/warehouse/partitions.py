"""Catalog partition management for file-based tables."""

from collections.abc import Iterable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession

from meterlake.functions.names import quoted, sql_string_literal
from meterlake.warehouse.layout import describe

# Partitions are listed in memory and swapped one by one. A table with more is over-partitioned.
MAX_PARTITIONS = 100_000

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Partitions:
    """Manages the partitions of `table`, identified by Hive-style names like 'anno=2025/mes=3'."""

    spark: SparkSession
    table: str

    def names(self, partition_spec: Mapping[str, Any] | None = None) -> set[str]:
        """Return all partition names, or only those that match `partition_spec`."""
        clause = (
            _build_partition_clause(partition_spec.items()) if partition_spec else ""
        )
        rows = self.spark.sql(f"SHOW PARTITIONS {self.table} {clause}").take(
            MAX_PARTITIONS + 1
        )
        if len(rows) > MAX_PARTITIONS:
            raise ValueError(f"{self.table} has more than {MAX_PARTITIONS} partitions")
        return {name for (name,) in rows}

    def location(self, name: str) -> str:
        """Return the storage location of a partition."""
        description = describe(self.spark, f"{self.table} {_clause(name)}")
        # The partition's metadata is listed before the table's, so take the first match.
        return next(value for label, value in description if label == "Location")

    def switch(
        self, locations: Mapping[str, str], existing: set[str], dropped: set[str]
    ) -> None:
        """Point partitions to new `locations`, adding those not in `existing`, and drop `dropped`.

        The catalog cannot do this atomically, so completed steps are rolled back on any error. A mix
        of old and new partitions remains only if the process is killed or the rollback also fails.
        Each partition is still complete in that case, and rewriting them repairs the table.
        """
        with ExitStack() as rollback:
            for name in sorted(locations.keys() & existing):
                rollback.callback(self._point, name, self.location(name))
                self._point(name, locations[name])
            added = {
                name: path for name, path in locations.items() if name not in existing
            }
            rollback.callback(self.drop, set(added))
            self.add(added)
            rollback.callback(self.add, {name: self.location(name) for name in dropped})
            self.drop(dropped)
            rollback.pop_all()

    def add(self, locations: Mapping[str, str]) -> None:
        """Add partitions at the given locations. Any added concurrently are left unchanged."""
        if locations:
            clauses = (
                f"{_clause(name)} LOCATION {sql_string_literal(path)}"
                for name, path in locations.items()
            )
            self._alter("ADD IF NOT EXISTS " + " ".join(clauses))

    def drop(self, names: set[str]) -> None:
        """Drop the given partitions from the table."""
        if names:
            self._alter("DROP IF EXISTS " + ", ".join(map(_clause, names)))

    def _point(self, name: str, path: str) -> None:
        self._alter(f"{_clause(name)} SET LOCATION {sql_string_literal(path)}")

    def _alter(self, action: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.table} {action}")


def _build_partition_clause(values: Iterable[tuple[str, Any]]) -> str:
    literals = (
        (name, sql_string_literal(_NULL_PARTITION_VALUE if value is None else value))
        for name, value in values
    )
    return f"PARTITION ({', '.join(f'{quoted(name)} = {literal}' for name, literal in literals)})"


def _clause(name: str) -> str:
    return _build_partition_clause(
        map(unquote, segment.split("=")) for segment in name.split("/")
    )
