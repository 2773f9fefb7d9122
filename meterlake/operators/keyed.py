"""Deduplication by key and skew-tolerant lookup joins."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sort columns, most significant first.
Order = Sequence[Column | str]


def sort_key(*order: Column | str) -> Column:
    """Build a struct that sorts by the `order` columns in turn, with nulls first."""
    columns = (F.col(item) if isinstance(item, str) else item for item in order)
    return F.struct(*(column.alias(f"by_{i}") for i, column in enumerate(columns)))


def nulls_highest(*names: str) -> list[Column]:
    """Return `sort_key` expressions that order by the named columns with nulls last."""
    return [expr for name in names for expr in (F.isnull(name), F.col(name))]


def last_per_key(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Deduplicate by `keys`, keeping the row that sorts last by `order`.

    Uses an aggregation rather than a window, so hot keys are pre-aggregated before the shuffle.
    """
    return _pick_per_key(rows, keys, order, F.max, F.max_by)


def first_per_key(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Deduplicate by `keys`, keeping the row that sorts first by `order`. See `last_per_key`."""
    return _pick_per_key(rows, keys, order, F.min, F.min_by)


def _pick_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    agg_fn: Callable,
    agg_by_fn: Callable,
) -> DataFrame:
    value_columns = [name for name in rows.columns if name not in keys]
    if all(isinstance(item, str) for item in order) and sorted(order) == sorted(
        value_columns
    ):
        # The value columns are also the sort key, so avoid shuffling them twice.
        selected_row = agg_fn(F.struct(*order))
    else:
        selected_row = agg_by_fn(F.struct(*value_columns), sort_key(*order))
    deduplicated = rows.groupBy(*keys).agg(selected_row.alias("_picked"))
    return deduplicated.select(*keys, "_picked.*").select(*rows.columns)


def lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to `lookup_df`, an aggregation or join result with one row per key.

    A plain join would run in the stage that computes `lookup_df`, where adaptive query execution
    (AQE) cannot split a hot key in `rows`. Null-safe keys hash differently, so both sides get a
    splittable shuffle, or no shuffle if one is small enough to broadcast. As a result, null keys
    match each other; to prevent that, drop them from either side first.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
