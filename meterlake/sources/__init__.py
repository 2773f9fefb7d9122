"""Data sources for loads: a directory of exported tables or a relational database."""

from typing import Protocol

from pyspark.sql import DataFrame

from meterlake.sources.conditions import Condition


class Source(Protocol):
    """Interface for reading tables and running SQL, with `where` pushed down to the source."""

    def table(self, name: str, *where: Condition) -> DataFrame:
        """Read a table by name."""

    def query(self, sql: str, *where: Condition) -> DataFrame:
        """Run a single SELECT statement written in the source's SQL dialect."""
