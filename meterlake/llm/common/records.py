"""Shuffle large numbers of tiny records, such as one per word, as compressed blocks.

As Spark rows, they would cost several times as much space and time as the corpus itself. Instead,
each task buffers them as NumPy columns and emits one row per destination per million records.
"""

import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial, reduce
from itertools import groupby, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.common.arrays import hash_to_bucket, downcast_unsigned, run_offsets
from meterlake.llm.common.tasks import Columns, map_batches
from meterlake.operators.skew import get_shuffle_partitions

# Equal-length columns, each holding integers or fixed-width byte rows.
Records = tuple[np.ndarray, ...]
Producer = Callable[[Iterator[pa.RecordBatch]], Iterator[Records]]
Step = Callable[[Records], Records]

# Target number of narrow records per bucket. A task holds one bucket in memory at a time.
BUCKET_RECORDS = 1 << 20

_BLOCKS = "slot long, size long, layout string, payload binary"
_BUFFER_BYTES = 20 << 20
_FAN_OUT = 1024
_MOST_BUCKETS_PER_TASK = 16


@dataclass(frozen=True)
class RecordSet:
    """Lazily evaluated records. Each source pairs a DataFrame with a producer over its batches."""

    sources: tuple[tuple[DataFrame, Producer], ...]

    @classmethod
    def of(cls, rows: DataFrame, produce: Producer) -> Self:
        """Create a record set that applies `produce` to each partition of `rows`."""
        return cls(((rows, produce),))

    def union(self, other: "RecordSet") -> "RecordSet":
        """Return the union of both record sets, keeping duplicates."""
        return RecordSet(self.sources + other.sources)

    def map(self, step: Step) -> "RecordSet":
        """Apply `step` to each chunk of records within the same task."""
        return RecordSet(
            tuple(
                (df, partial(_map_records, step, produce))
                for df, produce in self.sources
            )
        )

    def to_frame(self, schema: str) -> DataFrame:
        """Convert the records to a DataFrame with the given schema."""
        dfs = (map_batches(df, produce, schema) for df, produce in self.sources)
        return reduce(DataFrame.unionByName, dfs)

    def in_buckets(
        self,
        buckets: int,
        route: Callable[[Records], np.ndarray],
        combine: Step | None = None,
        mostly_empty: bool = False,
    ) -> "RecordSet":
        """Repartition the records into `buckets` equal ranges of the 64-bit hashes from `route`.

        `combine` is an optional map-side combiner for records with the same hash. With thousands
        of buckets, blocks would be too small to compress, so the shuffle runs in several stages
        that each narrow the range. A record's bucket never depends on row order.

        Set `mostly_empty` when the buckets are sized for a worst case, to run them in fewer tasks.
        """
        min_tasks = 1 if mostly_empty else get_shuffle_partitions(SparkSession.active())
        num_tasks = min(buckets, max(min_tasks, -(-buckets // _MOST_BUCKETS_PER_TASK)))
        partition_id = (F.col("slot") * num_tasks / buckets).cast("int")
        spans = [1]
        while spans[-1] * _FAN_OUT < buckets:
            spans.append(spans[-1] * _FAN_OUT)
        records = self
        for span in reversed(spans):
            serialize = partial(_serialize_blocks, buckets, span, route, combine)
            sources = tuple(
                (df, partial(serialize, produce)) for df, produce in records.sources
            )
            blocks = (
                RecordSet(sources)
                .to_frame(_BLOCKS)
                .repartitionById(num_tasks, partition_id)
            )
            deserialize = _read_buckets if span == 1 else _read_blocks
            records = RecordSet.of(blocks.sortWithinPartitions("slot"), deserialize)
        return records


def _map_records(step: Step, produce: Producer, batches) -> Iterator[Records]:
    return map(step, produce(batches))


def _serialize_blocks(
    buckets, span, route, combine, produce, batches
) -> Iterator[Columns]:
    """Emit one block per range of `span` buckets, salting its slot with the source partition id."""
    compressor = zstandard.ZstdCompressor(level=1)
    partition_id = TaskContext.get().partitionId()
    for records in _buffer_records(produce(batches)):
        if combine:
            records = combine(records)
        targets, offsets, records = _partition_into_blocks(
            hash_to_bucket(route(records), buckets) // span, records
        )
        planes = [plane for column in records for plane in _split_byte_planes(column)]
        layout = json.dumps(
            [(column.dtype.str, column.shape[1:]) for column in records]
        )
        payloads = [
            _compress_planes(compressor, [plane[start:end] for plane in planes])
            for start, end in pairwise(offsets.tolist())
        ]
        del records, planes
        yield targets * span + partition_id % span, np.diff(offsets), [layout] * len(
            targets
        ), payloads


def _partition_into_blocks(
    targets: np.ndarray, records: Records
) -> tuple[np.ndarray, np.ndarray, Records]:
    """Sort records by target and return the distinct targets, block offsets and sorted records."""
    if _should_delta_encode(records[0]):
        order = np.argsort(targets << 32 | records[0])
    else:
        order = np.argsort(downcast_unsigned(targets), kind="stable")
    targets = targets.take(order)
    offsets = run_offsets(targets)
    first_column, *other_columns = (column.take(order, axis=0) for column in records)
    if _should_delta_encode(first_column):
        previous = np.roll(first_column, 1)
        previous[offsets[:-1]] = 0
        first_column -= previous
    return targets[offsets[:-1]], offsets, (first_column, *other_columns)


def _should_delta_encode(first_column: np.ndarray) -> bool:
    """Check for small ids, which can be sorted and delta-encoded because blocks are unordered."""
    return first_column.dtype.kind == "u" and first_column.itemsize <= 4


def _buffer_records(chunks: Iterable[Records]) -> Iterator[Records]:
    buffer, buffered_bytes = [], 0
    for records in chunks:
        buffer.append(records)
        buffered_bytes += sum(column.nbytes for column in records)
        if buffered_bytes >= _BUFFER_BYTES:
            buffered_bytes = 0
            yield _drain_and_concat(buffer)
    if buffered_bytes:
        yield _drain_and_concat(buffer)


def _drain_and_concat(chunks: list[Records]) -> Records:
    """Concatenate `chunks`, then clear the list to avoid keeping two copies in memory."""
    records = tuple(np.concatenate(parts) for parts in zip(*chunks))
    chunks.clear()
    return records


def _split_byte_planes(column: np.ndarray) -> list[np.ndarray]:
    """Split integers into one plane per byte position, since each compresses differently."""
    if column.ndim > 1:
        return [column]
    width = column.itemsize
    raw_bytes = column.view(np.uint8)
    return [raw_bytes[byte_index::width].copy() for byte_index in range(width)]


def _compress_planes(
    compressor: zstandard.ZstdCompressor, planes: list[np.ndarray]
) -> bytes:
    stream = compressor.compressobj(size=sum(plane.nbytes for plane in planes))
    parts = []
    for plane in planes:
        parts += stream.compress(plane), stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
    return b"".join([*parts, stream.flush()])


def _read_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
    for _, blocks in groupby(_deserialize_blocks(batches), key=lambda block: block[0]):
        yield _drain_and_concat([records for _, records in blocks])


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
    return (records for _, records in _deserialize_blocks(batches))


def _deserialize_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Records]]:
    decompressor = zstandard.ZstdDecompressor()
    parse_layout = lru_cache(json.loads)
    for batch in batches:
        metadata = (batch[name].to_pylist() for name in ("slot", "size", "layout"))
        for slot, size, layout, payload in zip(*metadata, batch["payload"]):
            raw_bytes = np.frombuffer(
                decompressor.decompress(payload.as_buffer()), np.uint8
            )
            first_column, *other_columns = _decode_columns(
                raw_bytes.reshape(-1, size), parse_layout(layout)
            )
            if _should_delta_encode(first_column):
                first_column = first_column.cumsum(dtype=first_column.dtype)
            yield slot, (first_column, *other_columns)


def _decode_columns(planes: np.ndarray, layout: list) -> Iterator[np.ndarray]:
    for dtype, row_shape in layout:
        if row_shape:
            width = row_shape[0]
            column = planes[:width].reshape(-1, width)
        else:
            column = np.empty(planes.shape[1], dtype)
            width = column.itemsize
            raw_bytes = column.view(np.uint8)
            for byte_index in range(width):
                raw_bytes[byte_index::width] = planes[byte_index]
        planes = planes[width:]
        yield column
