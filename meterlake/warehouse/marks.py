"""High-water mark tracking for incremental loads."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.sources.conditions import Condition
from meterlake.warehouse.layout import TableSpec
from meterlake.warehouse.table import Table


@dataclass(frozen=True)
class Mark:
    """A high-water mark: the `highest` value of the filter `column` in all loaded `increments`.

    It is stored as the only row of `table`, using the column's data type to preserve precision.
    """

    table: Table
    column: str
    increments: int = 0
    highest: Any = None

    @classmethod
    def stored_in(cls, table: Table, column: str) -> "Mark":
        """Read the high-water mark from `table`, which exists only after the first increment."""
        records = table.read().toArrow().to_pylist() if table.was_created() else []
        return cls(table, column, **records[0]) if records else cls(table, column)

    def next_increment(self, extract: Callable[..., DataFrame]) -> DataFrame:
        """Extract the rows above the high-water mark, pushing the filter down to the source.

        The first increment also includes rows where the filter column is null.
        """
        if self.highest is not None:
            return extract(Condition(self.column, ">", self.highest))
        df = extract()
        is_not_null = df[self.column].isNotNull()
        return df.where(is_not_null) if self.increments else df

    def advance(self, increment_df: DataFrame) -> None:
        """Persist the new high-water mark after `increment_df` has been loaded."""
        # Cast from a string so that naive timestamps are not converted through the local time zone.
        mark_str = None if self.highest is None else str(self.highest)
        current_mark = F.lit(mark_str).cast(
            increment_df.select(self.column).schema[0].dataType
        )
        new_mark_df = increment_df.agg(
            F.lit(self.increments + 1).alias("increments"),
            F.greatest(F.max(self.column), current_mark).alias("highest"),
        )
        self.table.ensure(TableSpec.like(new_mark_df)).replace(new_mark_df)
