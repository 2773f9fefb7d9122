"""MERGE and UPDATE semantics implemented as joins and projections. Null keys never match."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def require_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a lazy check that fails the job on duplicate keys, which would make a merge ambiguous.

    The check needs no extra shuffle if `df` was just aggregated by `keys`.
    """
    value_columns = [name for name in df.columns if name not in keys]
    grouped = df.groupBy(*keys).agg(
        F.count("*").alias("_copies"),
        *(F.first(name).alias(name) for name in value_columns),
    )
    message = F.concat(
        F.lit("the rows to merge repeat the key "), F.struct(*keys).cast("string")
    )
    validated = grouped.where(F.assert_true(F.col("_copies") == 1, message).isNull())
    return validated.select(df.columns)


def find_new_rows(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return incoming rows whose key is not in `stored`, reading only its key columns."""
    return incoming.join(stored, list(keys), "left_anti")


def merged_rows(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str], update: Sequence[str]
) -> DataFrame:
    """Return the result of upserting `incoming` into `stored`.

    `incoming` must have unique keys and every column of `stored`. Matched rows take the incoming
    values of the `update` columns, including nulls, and keep the rest. Each side is shuffled once.
    """
    old = stored.withColumn("_stored", F.lit(True)).alias("old")
    new = incoming.withColumn("_incoming", F.lit(True)).alias("new")

    def merge_column(name: str) -> Column:
        use_new = F.col("_incoming") if name in update else F.isnull("_stored")
        return (
            F.when(use_new, F.col(f"new.{name}"))
            .otherwise(F.col(f"old.{name}"))
            .alias(name)
        )

    join_condition = [F.col(f"old.{key}") == F.col(f"new.{key}") for key in keys]
    return old.join(new, join_condition, "full").select(
        *map(merge_column, stored.columns)
    )


def merged_with_few(
    stored: DataFrame, few: DataFrame, keys: Sequence[str], update: Sequence[str]
) -> DataFrame:
    """Like `merged_rows`, for a batch the caller has verified is small enough to broadcast.

    Stored rows are never shuffled. They are scanned once, plus a key-only scan to find inserts.
    """
    changes = F.broadcast(
        few.select(*keys, F.struct(F.lit(True), *update).alias("_new"))
    )
    assignments = {name: F.col("_new")[name] for name in update}
    joined = stored.join(changes, list(keys), "left")
    updated = update_where(joined, F.isnotnull("_new"), assignments)
    existing_keys = (
        stored.select(*keys).join(changes, list(keys), "left_semi").distinct()
    )
    return updated.select(stored.columns).unionByName(
        find_new_rows(existing_keys, few, keys)
    )


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Apply `assignments` where `condition` is true, leaving other rows unchanged."""
    unknown = sorted(set(assignments) - set(df.columns))
    if unknown:
        raise ValueError(f"cannot update the unknown columns {unknown}")
    return df.withColumns(
        {
            name: F.when(condition, new).otherwise(F.col(name))
            for name, new in assignments.items()
        }
    )
