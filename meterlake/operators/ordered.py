"""Running aggregates and row numbers over ordered groups of any size.

A window function processes each group in a single task, so these operators use a plain window only
after checking that every group is small. Otherwise they range-partition the rows into equal slices,
apply the window within each slice, and carry each group's aggregates across slice boundaries. Both
strategies produce the same result.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.operators.keyed import Order, lookup
from meterlake.operators.skew import may_have_large_group
from meterlake.session import checkpointed

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` whose partial results can be combined.

    The window frame runs from the group's first row to `frame_end`, relative to the current row.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    frame_end: int = -1

    def over(self, value: Column, keys: Sequence[str], order: Order) -> Column:
        """Apply the aggregate to `value` as a window function."""
        window = Window.partitionBy(*keys).orderBy(*order)
        frame = window.rowsBetween(Window.unboundedPreceding, self.frame_end)
        return self.aggregate(value).over(frame)


def sum_preceding(value: Column) -> RunningAggregate:
    """Build a running sum of `value` over preceding rows; null if none has a value."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def max_preceding(value: Column) -> RunningAggregate:
    """Build a running maximum of `value` over preceding rows; null if none has a value.

    For a struct that starts with the sort columns, this yields the previous row.
    """
    return RunningAggregate(value, F.max, F.greatest)


def max_over_group(value: Column) -> RunningAggregate:
    """Build a maximum of `value` over the whole group, which avoids joining an aggregate back."""
    return RunningAggregate(value, F.max, F.greatest, Window.unboundedFollowing)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    many_ties: bool = False,
    **columns: RunningAggregate
) -> DataFrame:
    """Add `columns` as running aggregates, partitioned by `keys` and sorted by `order`.

    Null is treated as a regular key value, and empty `keys` put all rows in one group. Rows that
    tie on `order` are ordered arbitrarily and stay in one slice unless `many_ties` is set. The skew
    check scans `rows` an extra time, so checkpoint the input first if it is expensive to compute.
    """
    if keys and not may_have_large_group(rows, keys):
        return _with_window_aggregates(rows, keys, order, columns)
    if many_ties:
        numbered = checkpointed(
            rows.withColumn("_serial", F.monotonically_increasing_id())
        )
        return _with_sliced_aggregates(
            numbered, keys, [*order, "_serial"], columns
        ).drop("_serial")
    return _with_sliced_aggregates(rows, keys, order, columns)


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Order, name: str
) -> DataFrame:
    """Add a BIGINT column `name` that numbers each group's rows consecutively from 1."""
    with_counts = with_running_aggregates(
        rows, keys, order, **{name: sum_preceding(F.lit(1))}
    )
    return with_counts.withColumn(name, F.zeroifnull(name) + 1)


def with_rank(rows: DataFrame, column: str, name: str) -> DataFrame:
    """Add a rank column `name`: 1 plus the number of rows with a lower `column`, nulls first."""
    counts = rows.groupBy(column).agg(F.count("*").alias("_rows"))
    ranks = with_running_aggregates(
        counts, [], [column], _lower=sum_preceding(F.col("_rows"))
    )
    return lookup(
        rows, ranks.select(column, (F.zeroifnull("_lower") + 1).alias(name)), [column]
    )


def _with_window_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    columns: Mapping[str, RunningAggregate],
) -> DataFrame:
    return rows.withColumns(
        {name: agg.over(agg.value, keys, order) for name, agg in columns.items()}
    )


def _with_sliced_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    columns: Mapping[str, RunningAggregate],
) -> DataFrame:
    # Range boundaries are sampled. Checkpointing keeps them consistent for both consumers below,
    # and for any task retried after an executor is lost.
    helper_columns = {_SLICE_COLUMN: F.spark_partition_id(), "_all": F.lit(True)}
    sliced = checkpointed(
        rows.repartitionByRange(*keys, *order).withColumns(helper_columns)
    )
    group_keys = list(keys) or ["_all"]
    partials = _with_window_aggregates(
        sliced, [*group_keys, _SLICE_COLUMN], order, columns
    )
    # Only groups that span a slice boundary have carry rows: at most two per shuffle partition.
    carry = F.broadcast(_compute_carry_aggregates(sliced, group_keys, columns))
    combined = {
        name: agg.combine(F.col("_carried")[name], F.col(name))
        for name, agg in columns.items()
    }
    joined = lookup(partials, carry, [*group_keys, _SLICE_COLUMN])
    return joined.withColumns(combined).drop(*helper_columns, "_carried")


def _compute_carry_aggregates(
    sliced: DataFrame, keys: Sequence[str], columns: Mapping[str, RunningAggregate]
) -> DataFrame:
    """For each slice of a multi-slice group, aggregate over the slices in its window frame."""
    slice_totals = sliced.groupBy(*keys, _SLICE_COLUMN).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in columns.items())
    )
    carry_columns = (
        agg.over(F.col(name), keys, [_SLICE_COLUMN]).alias(name)
        for name, agg in columns.items()
    )
    slice_count = F.count("*").over(Window.partitionBy(*keys))
    return (
        slice_totals.withColumns(
            {"_carried": F.struct(*carry_columns), "_slices": slice_count}
        )
        .where(F.col("_slices") > 1)
        .select(*keys, _SLICE_COLUMN, "_carried")
    )
