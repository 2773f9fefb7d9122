"""The job that copies source tables into the warehouse without transformation."""

from collections.abc import Mapping

from meterlake.jobs.definition import Job, LoadDefinition
from meterlake.jobs.registry import TableQuery
from meterlake.sources.schemas import BILLING_TABLES
from meterlake.sources.warehouse import MIRROR_PREFIX


def mirror_job(name: str, table_schemas: Mapping[str, str]) -> Job:
    """Build a job that refreshes `raw_<table>` for each table name and DDL in `table_schemas`.

    All loads have the same run order, so they can run in parallel.
    """
    loads = [
        LoadDefinition(
            table=MIRROR_PREFIX + table,
            columns=columns,
            query_key=f"all_{table}",
            query=TableQuery(table),
            order=10,
            description=f"Copy of the source table {table}.",
        )
        for table, columns in table_schemas.items()
    ]
    return Job(name, loads, comment="source mirror")


MIRROR_JOB = mirror_job("source_mirror", BILLING_TABLES)
