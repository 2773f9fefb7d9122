"""Idempotent streaming sinks for warehouse tables.

Each stream's checkpoint is stored in its table's directory, so a restart resumes from there.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from meterlake.operators.conform import conform
from meterlake.operators.keyed import last_per_key
from meterlake.warehouse.layout import TableSpec
from meterlake.warehouse.table import Table

# Processing-time trigger interval, such as '1 minute'. None processes available data, then stops.
TriggerInterval = str | None

BatchWriter = Callable[[DataFrame, int], None]

BATCH_COLUMN = "batch_id"
COMPACTION_INTERVAL = 50


def start_append_stream(
    stream: DataFrame, table: Table, every: TriggerInterval
) -> StreamingQuery:
    """Append `stream` to `table` with exactly-once semantics, creating the table if needed."""
    table.ensure(TableSpec.like(stream))
    writer = _build_stream_writer(conform(stream, table.layout.schema), table, every)
    return writer.toTable(table.name, table.layout.table_format)


def start_foreach_batch(
    stream: DataFrame, table: Table, write_batch: BatchWriter, every: TriggerInterval
) -> StreamingQuery:
    """Start an update-mode query that writes each micro-batch to `table` with `write_batch`."""
    return (
        _build_stream_writer(stream, table, every)
        .outputMode("update")
        .foreachBatch(write_batch)
        .start()
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all `queries` to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


@dataclass(frozen=True)
class BatchSink:
    """A sink partitioned by batch ID, for transforms that are replanned for each micro-batch.

    Every `compact_every` batches are compacted into one partition, whose value is the negated ID
    of the batch that follows them.
    """

    table: Table
    columns: str
    compact_every: int = COMPACTION_INTERVAL

    def ensure(self) -> "BatchSink":
        """Create the table if it does not exist."""
        columns = f"{self.columns}, {BATCH_COLUMN} BIGINT"
        self.table.ensure(TableSpec(columns, partition_by=(BATCH_COLUMN,)))
        return self

    def start(
        self,
        stream: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        every: TriggerInterval,
    ) -> StreamingQuery:
        """Start a query that applies `transform` to each micro-batch and appends the result."""
        table = self.ensure().table
        return start_foreach_batch(
            stream,
            table,
            lambda df, batch_id: self.write(transform(df), batch_id),
            every,
        )

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. A replayed batch overwrites its own partition."""
        self.table.replace(_with_batch_id(batch_df, batch_id), {BATCH_COLUMN: batch_id})
        if batch_id and batch_id % self.compact_every == 0:
            self._fold_before(batch_id)

    def read(self) -> DataFrame:
        """Read all batches, returning each row exactly once even during compaction."""
        last_compacted_id = min([0, *self._partitions()])
        batch_col = F.col(BATCH_COLUMN)
        is_current = batch_col.between(last_compacted_id, -1) | (
            batch_col >= -last_compacted_id
        )
        return self.table.read().where(is_current).drop(BATCH_COLUMN)

    def _fold_before(self, batch_id: int) -> None:
        """Compact earlier batches, then drop them. After a crash in between, a replay only drops."""
        partitions = self._partitions()
        if -batch_id not in partitions:
            uncompacted_df = self.table.read().where(
                F.col(BATCH_COLUMN).between(0, batch_id - 1)
            )
            compacted_df = _with_batch_id(uncompacted_df.hint("rebalance"), -batch_id)
            self.table.replace(compacted_df, {BATCH_COLUMN: -batch_id})
        self.table.partitions.drop(
            {name for n, name in partitions.items() if 0 <= n < batch_id}
        )

    def _partitions(self) -> dict[int, str]:
        return {
            int(name.partition("=")[2]): name for name in self.table.partitions.names()
        }


@dataclass(frozen=True)
class KeyedSink:
    """A merge-on-read sink for streaming upserts, with one current row per key.

    Merging on write would rewrite the whole table every batch. Instead, each batch appends only
    changed keys, reads deduplicate to the latest row, and periodic compaction drops superseded rows.
    """

    table: Table
    columns: str
    keys: Sequence[str]
    compact_every: int = COMPACTION_INTERVAL

    def ensure(self) -> "KeyedSink":
        """Create the table if it does not exist."""
        self.table.ensure(TableSpec(f"{self.columns}, {BATCH_COLUMN} BIGINT"))
        return self

    def start(self, stream: DataFrame, every: TriggerInterval) -> StreamingQuery:
        """Start a query that keeps the table in sync with a streaming aggregation."""
        return start_foreach_batch(stream, self.table, self.ensure().upsert, every)

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append `batch_df` as the latest version of its keys, and compact the table when due."""
        self.table.append(_with_batch_id(batch_df, batch_id))
        if self.compacts_after(batch_id):
            self.table.replace(self._latest())

    def compacts_after(self, batch_id: int) -> bool:
        """Return whether this batch triggers compaction."""
        return (batch_id + 1) % self.compact_every == 0

    def read(self) -> DataFrame:
        """Return the latest row for each key. Filters on key columns are pushed down to the scan."""
        return self._latest().drop(BATCH_COLUMN)

    def _latest(self) -> DataFrame:
        return last_per_key(self.table.read(), self.keys, [BATCH_COLUMN])


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))


def _build_stream_writer(
    stream: DataFrame, table: Table, every: TriggerInterval
) -> DataStreamWriter:
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    checkpoint_path = f"{table.folder}/progress"
    return stream.writeStream.option("checkpointLocation", checkpoint_path).trigger(
        **trigger
    )
