"""INSERT, MERGE and UPDATE operations that plain Parquet tables do not provide.

Each operation ends in a single write, so a failure leaves the table unchanged.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.clock import utc_now
from meterlake.operators import merge
from meterlake.operators.keyed import Order, first_per_key, last_per_key
from meterlake.operators.narrowing import filter_by_values
from meterlake.session import checkpointed
from meterlake.warehouse.table import Table

# Batches with at most this many keys are broadcast.
SMALL_BATCH_ROWS = 200_000


def insert(table: Table, df: DataFrame, now: datetime | None = None) -> int:
    """Append `df`, filling missing columns with defaults, and return the row count.

    Audit timestamp columns default to `now` and others to null. Generated IDs start above the
    current maximum and may have gaps, which avoids a shuffle.
    """
    return table.append(_with_ids(table, _with_defaults(table, df, now)))


def insert_missing(
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    *,
    first_by: Order = (),
    now: datetime | None = None,
) -> int:
    """Insert the rows whose key is not in the table, without rewriting existing files.

    For duplicate keys, the lowest row by `first_by` is kept; without it, duplicates fail the merge.
    """
    deduped_df = (
        first_per_key(df, keys, first_by)
        if first_by
        else merge.require_unique(df, keys)
    )
    return insert(table, merge.find_new_rows(table.read(), deduped_df, keys), now)


def upsert(
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    update: Sequence[str],
    *,
    last_by: Order = (),
    now: datetime | None = None,
    small_batch: int = SMALL_BATCH_ROWS,
) -> None:
    """Upsert `df` on `keys`: set the `update` columns of matched rows and insert unmatched rows.

    For duplicate keys, the highest row by `last_by` is kept; without it, duplicates fail the merge.
    If the table is partitioned by key columns, only the affected partitions are rewritten;
    otherwise the whole table is.
    """
    deduped_df = (
        last_per_key(df, keys, last_by) if last_by else merge.require_unique(df, keys)
    )
    source_df = checkpointed(_with_defaults(table, deduped_df, now))
    target_df, overwrite = table.read(), table.replace
    partition_by = table.layout.partition_by
    if partition_by and set(partition_by) <= set(keys):
        target_df = filter_by_values(target_df, source_df, partition_by)
        overwrite = table.replace_partitions
    merge_fn = (
        merge.merged_with_few if source_df.count() <= small_batch else merge.merged_rows
    )
    overwrite(_with_ids(table, merge_fn(target_df, source_df, keys, update)))


def update_where(
    table: Table, condition: Column, assignments: Mapping[str, Column]
) -> None:
    """Apply `assignments` to the rows that match `condition`.

    Only partitions with matching rows are rewritten, unless a partition column is updated.
    """
    target_df, overwrite = table.read(), table.replace
    partition_by = table.layout.partition_by
    if partition_by and not set(partition_by) & set(assignments):
        target_df = filter_by_values(
            target_df, target_df.where(condition), partition_by
        )
        overwrite = table.replace_partitions
    overwrite(merge.update_where(target_df, condition, assignments))


def number_rows(table: Table) -> None:
    """Backfill null IDs, such as those left by a plain SQL INSERT."""
    table.replace(_with_ids(table, table.read()))


def _with_defaults(table: Table, df: DataFrame, now: datetime | None) -> DataFrame:
    layout, timestamp = table.layout, now or utc_now()
    input_columns = {name.lower() for name in df.columns}
    defaults = {
        field.name: F.lit(timestamp if field.name in layout.stamped else None).cast(
            field.dataType
        )
        for field in layout.schema
        if field.name.lower() not in input_columns
    }
    return df.withColumns(defaults).select(layout.schema.names)


def _with_ids(table: Table, df: DataFrame) -> DataFrame:
    """Fill nulls in the identity column with generated IDs.

    Each write task uses its own ID range, so task retries cannot produce duplicate IDs.
    """
    id_column = table.layout.identity
    if id_column is None:
        return df
    max_id = max(table.read().agg(F.max(id_column)).first()[0] or 0, 0)
    return df.withColumn(
        id_column, F.coalesce(id_column, F.monotonically_increasing_id() + max_id + 1)
    )
