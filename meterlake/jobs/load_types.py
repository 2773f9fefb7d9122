"""Load strategies for populating target tables.

Each strategy writes the query result to a snapshot and loads the target from it, so the source is
read only once and the input of a failed load remains available for debugging.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.codes import CHILD, FULL_OVERWRITE, INCREMENTAL, QUARANTINE
from meterlake.jobs.definition import INCREMENT_COLUMN
from meterlake.jobs.run import LoadOutcome, Run
from meterlake.operators.conform import conform_or_reject, with_audit_columns
from meterlake.operators.keyed import lookup
from meterlake.warehouse.catalog import Warehouse
from meterlake.warehouse.control import Load
from meterlake.warehouse.layout import TableSpec
from meterlake.warehouse.marks import Mark
from meterlake.warehouse.snapshots import Snapshot
from meterlake.warehouse.table import Table

# Suffixes appended to a target's name for its high-water mark and quarantine tables.
MARK_SUFFIX = "_mark"
QUARANTINE_SUFFIX = "_quarantine"

# Returns the load's query result, filtered by any predicates passed in. Extraction is deferred so
# that a load that cannot run never queries the source.
Extract = Callable[..., DataFrame]


class ParentNotLoadedError(RuntimeError):
    """Raised when a child load's parent has not succeeded in the current run."""


@dataclass(frozen=True)
class LoadResult:
    """The result of a successful load, recorded in the load log."""

    snapshot: Snapshot
    rows_written: int


@dataclass(frozen=True)
class LoadContext:
    """Context for one load in a run. `finished` maps earlier load IDs to their outcomes."""

    warehouse: Warehouse
    load: Load
    run: Run
    finished: Mapping[int, LoadOutcome] = field(default_factory=dict)

    @property
    def target(self) -> Table:
        """The load's target table."""
        return self.warehouse.target(self.load)

    def snapshot(self, df: DataFrame, increment: int = 0) -> Snapshot:
        """Write `df` as this run's snapshot of the target, or of one of its increments."""
        return self.warehouse.snapshots.write(df, self.target, self.run.id, increment)

    def stamped(self, df: DataFrame) -> DataFrame:
        """Add this run's audit columns to `df`."""
        return with_audit_columns(df, self.run.id, self.run.clock())

    def replace_from(self, snapshot: Snapshot) -> LoadResult:
        """Overwrite the target with the snapshot's rows."""
        return LoadResult(snapshot, self.target.replace(self.stamped(snapshot.rows)))


def full_refresh(context: LoadContext, extract: Extract) -> LoadResult:
    """Overwrite the target with the extract. An empty extract succeeds and empties the target."""
    return context.replace_from(context.snapshot(extract()))


def child_refresh(context: LoadContext, extract: Extract) -> LoadResult:
    """Overwrite the target with the extracted rows whose join key is in the newly loaded parent."""
    load = context.load
    parent = context.finished.get(load.parent_id)
    if parent is None or not parent.succeeded:
        raise ParentNotLoadedError(
            f"parent load {load.parent_id} has not succeeded in this run"
        )
    if not load.join_column:
        raise ValueError("a child load needs columna_join")
    child_key, _, parent_key = map(str.strip, load.join_column.partition("="))
    parent_df = context.warehouse.target(parent.load).read()
    keys_df = (
        parent_df.select(F.col(parent_key or child_key).alias(child_key))
        .dropna()
        .distinct()
    )
    return full_refresh(
        context, lambda: lookup(extract(), keys_df, [child_key], "left_semi")
    )


def refresh_with_quarantine(context: LoadContext, extract: Extract) -> LoadResult:
    """Overwrite the target with schema-conforming rows and its quarantine with rejected rows.

    The quarantine table has the target's columns plus the rejection `reason` and `raw` values. It
    is written first, so any row excluded from the target is already available in quarantine.
    """
    snapshot = context.snapshot(extract())
    validated_df = conform_or_reject(
        context.stamped(snapshot.rows), context.target.layout.schema
    )
    spec = TableSpec.like(validated_df, "Rows that the last load set aside.")
    quarantine = context.warehouse.target(context.load, QUARANTINE_SUFFIX).ensure(spec)
    quarantine.replace(validated_df.where(F.isnotnull("reason")))
    return LoadResult(
        snapshot, context.target.replace(validated_df.where(F.isnull("reason")))
    )


def append_increment(context: LoadContext, extract: Extract) -> LoadResult:
    """Append rows whose filter column exceeds the high-water mark (the maximum loaded so far).

    Rows with a null filter column are loaded only in the first increment. Each increment is a
    partition whose number follows that of the last stored mark. If a run fails after writing its
    rows but before storing the mark, the next run reuses the number and overwrites the partition,
    so retries do not create duplicates.
    """
    filter_column = context.load.filter_column
    if not filter_column:
        raise ValueError("an incremental load needs campo_filtro_incremental")
    if context.target.layout.partition_by != [INCREMENT_COLUMN]:
        raise ValueError(
            f"{context.target.name} is not partitioned by {INCREMENT_COLUMN}"
        )
    watermark = Mark.stored_in(
        context.warehouse.target(context.load, MARK_SUFFIX), filter_column
    )
    increment = watermark.increments + 1
    snapshot = context.snapshot(watermark.next_increment(extract), increment)
    increment_df = context.stamped(snapshot.rows).withColumn(
        INCREMENT_COLUMN, F.lit(increment)
    )
    rows_written = context.target.replace(increment_df, {INCREMENT_COLUMN: increment})
    watermark.advance(snapshot.rows)
    return LoadResult(snapshot, rows_written)


LOAD_TYPES: Mapping[str, Callable[[LoadContext, Extract], LoadResult]] = {
    FULL_OVERWRITE: full_refresh,
    CHILD: child_refresh,
    QUARANTINE: refresh_with_quarantine,
    INCREMENTAL: append_increment,
}
