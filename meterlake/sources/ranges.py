"""SQL predicates that range-partition a database query into roughly equal partitions."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple


@dataclass(frozen=True)
class PartitionSpec:
    """Range partitioning on the numeric `column`, for a read over about `parts` connections.

    Ranges on `column` cannot split a single hot key, such as a bulk account's ID or null. Oversized
    partitions are subpartitioned on the numeric column `tiebreak`, ideally a unique ID.
    """

    column: str
    parts: int
    tiebreak: str | None = None

    def __post_init__(self) -> None:
        if self.parts < 1:
            raise ValueError("a split needs at least one part")

    @property
    def second_column(self) -> str:
        """The column used to subpartition an oversized partition."""
        return self.tiebreak or self.column


class HistogramBucket(NamedTuple):
    """A histogram bucket of the partition column. `start` is its lower bound, or None for nulls."""

    start: int | None
    rows: int
    second_low: int | None
    second_high: int | None


def build_partition_predicates(
    spec: PartitionSpec, histogram: Sequence[HistogramBucket]
) -> list[str]:
    """Build partition predicates such that every possible row matches exactly one.

    The histogram is used only for balancing. The outer ranges are unbounded and nulls get their own
    partition, so rows missing from the histogram are still read.
    """
    target_rows = max(sum(bucket.rows for bucket in histogram) / spec.parts, 1)
    groups = _group_buckets(
        sorted(bucket for bucket in histogram if bucket.start is not None), target_rows
    )
    predicates = _range_predicates(
        spec.column, [math.floor(group[0].start) for group in groups[1:]]
    )
    null_partition = (
        f"{spec.column} IS NULL",
        [bucket for bucket in histogram if bucket.start is None],
    )
    return [
        " AND ".join([predicate, *subpredicates])
        for predicate, buckets in [*zip(predicates, groups), null_partition]
        for subpredicates in _subpartition_predicates(
            spec.second_column, buckets, target_rows
        )
    ]


def _group_buckets(
    buckets: Sequence[HistogramBucket], target_rows: float
) -> list[list[HistogramBucket]]:
    """Combine adjacent buckets into groups of about `target_rows` rows."""
    groups: list[list[HistogramBucket]] = [[]]
    for bucket in buckets:
        if (
            groups[-1]
            and sum(member.rows for member in groups[-1]) + bucket.rows / 2
            > target_rows
        ):
            groups.append([])
        groups[-1].append(bucket)
    return groups


def _subpartition_predicates(
    column: str, buckets: Sequence[HistogramBucket], target_rows: float
) -> list[list[str]]:
    """Return the extra predicates for each subpartition, or `[[]]` if the range is not split."""
    num_splits = round(sum(bucket.rows for bucket in buckets) / target_rows)
    bounded_buckets = [bucket for bucket in buckets if bucket.second_low is not None]
    if num_splits < 2 or not bounded_buckets:
        return [[]]
    low = math.floor(min(bucket.second_low for bucket in bounded_buckets))
    width = math.floor(max(bucket.second_high for bucket in bounded_buckets)) + 1 - low
    first, *rest = _range_predicates(
        column, sorted({low + width * i // num_splits for i in range(1, num_splits)})
    )
    return [[f"({first} OR {column} IS NULL)"], *([predicate] for predicate in rest)]


def _range_predicates(column: str, bounds: Sequence[int]) -> list[str]:
    """Build range predicates below, between and above `bounds`. Lower bounds are inclusive."""
    if not bounds:
        return [f"{column} IS NOT NULL"]
    inner = (
        f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
    )
    return [f"{column} < {bounds[0]}", *inner, f"{column} >= {bounds[-1]}"]
