"""Read and write a tokenised corpus as compact binary files.

Token ids are replaced by their corpus frequency rank, so the 256 most frequent take one byte each.
The output folder contains the binary files in `tokens/` (see `frames`), a `ranks` Parquet table
mapping `rank` to `token_id`, and an `index` Parquet table with each `file` and its `start` token
offset. The index is written last, and any files it does not list are ignored.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterlake.llm.common.arrays import counts_to_offsets, run_offsets
from meterlake.llm.common.storage import (
    prepare_output_folder,
    new_file,
    open_file,
    materialize,
)
from meterlake.llm.common.tasks import map_batches
from meterlake.llm.common.texts import Texts, select_id_and_bytes, text_slices
from meterlake.llm.common.tokenizer import broadcast_tokenizer, encoder_for
from meterlake.llm.token_files.frames import Frame, read_frames, write_frame
from meterlake.operators.ordered import sum_preceding, with_running_aggregates
from meterlake.warehouse.folders import to_qualified_uri


def write_token_files(
    documents: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenise all documents, append `end_id` to each and write them in ascending `doc_id` order.

    `folder` must be new or empty, and accessible from every executor. No rows are dropped: null or
    empty texts are written as just `end_id`, duplicate ids are adjacent in a deterministic order,
    and null ids sort last. Empty input produces a folder that reads back as an empty DataFrame.
    """
    spark = documents.sparkSession
    folder = prepare_output_folder(spark, folder)
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer_path)
    max_token_id = max(
        end_id, *Tokenizer.from_str(tokenizer_bc.value).get_vocab().values()
    )
    id_dtype = np.min_scalar_type(max_token_id)

    def tokenise(batches):
        for rows, texts in text_slices(batches):
            ids, counts = encoder_for(tokenizer_bc.value).encode(texts, end_id)
            data = ids.astype(id_dtype).view(np.uint8)
            offsets = id_dtype.itemsize * counts_to_offsets(counts)
            yield rows["serial"], rows["doc_id"], Texts(data, offsets).to_arrow()

    schema = "serial long, doc_id long, ids binary"
    tokenised = materialize(
        map_batches(_sort_and_number(documents), tokenise, schema), "token_ids"
    )
    rank_to_id = _ids_by_frequency(tokenised, max_token_id)
    ranks = pa.table({"rank": np.arange(len(rank_to_id)), "token_id": rank_to_id})
    spark.createDataFrame(ranks).coalesce(1).write.parquet(f"{folder}/ranks")
    files = materialize(
        _write_files(tokenised, rank_to_id, max_token_id, folder), "token_files"
    )
    index = with_running_aggregates(
        files, [], ["file"], start=sum_preceding(F.col("tokens"))
    )
    index.withColumn("start", F.zeroifnull("start")).write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document with its `doc_id`, `start` token offset, `n_tokens` and `ids`.

    Ranks are mapped back to the original token ids, stored as little-endian 32-bit integers.
    """
    folder = to_qualified_uri(spark, folder)
    ranks = spark.read.parquet(f"{folder}/ranks").toArrow().sort_by("rank")
    rank_to_id_bc = spark.sparkContext.broadcast(
        ranks["token_id"].to_numpy().astype("<u4")
    )

    def decode_files(batches):
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            start = entry["start"]
            with open_file(f"{folder}/{entry['file']}") as stream:
                for frame in read_frames(stream):
                    offsets = counts_to_offsets(frame.counts)
                    ids = Texts(
                        rank_to_id_bc.value.take(frame.ranks).view(np.uint8),
                        4 * offsets,
                    )
                    yield frame.doc_ids, start + offsets[
                        :-1
                    ], frame.counts, ids.to_arrow()
                    start += offsets[-1]
            if start != entry["start"] + entry["tokens"]:
                raise ValueError(
                    f"{entry['file']} does not hold the tokens that the index states"
                )

    index = spark.read.parquet(f"{folder}/index")
    partitioned_index = index.repartitionByRange(max(index.count(), 1), "file")
    return map_batches(
        partitioned_index,
        decode_files,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _sort_and_number(documents: DataFrame) -> DataFrame:
    """Sort texts by ascending id and add a `serial` that is consecutive within each partition."""
    sort_keys = F.asc_nulls_last("doc_id"), F.col("tiebreak")
    texts = select_id_and_bytes(documents).withColumn("tiebreak", F.xxhash64("text"))
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return sorted_texts.select(
        F.monotonically_increasing_id().alias("serial"), "doc_id", "text"
    )


def _ids_by_frequency(tokenised: DataFrame, max_token_id: int) -> np.ndarray:
    """Collect distinct token ids by descending frequency. The vocabulary bounds the result size."""

    def count_tokens(batches):
        counts = np.zeros(max_token_id + 1, np.int64)
        for _, packed_ids in text_slices(batches, "ids"):
            ids = packed_ids.data.view(np.min_scalar_type(max_token_id))
            counts += np.bincount(ids, minlength=len(counts))
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts = map_batches(
        tokenised.select("ids"), count_tokens, "token_id long, count long"
    )
    counts = (
        partial_counts.groupBy("token_id").agg(F.sum("count").alias("count")).toArrow()
    )
    ranked = counts.sort_by([("count", "descending"), ("token_id", "ascending")])
    return ranked["token_id"].to_numpy()


def _write_files(
    tokenised: DataFrame, rank_to_id: np.ndarray, max_token_id: int, folder: str
) -> DataFrame:
    """Write one `file` per run of consecutive documents in a task. Names sort in document order."""
    id_dtype = np.min_scalar_type(max_token_id)
    id_to_rank = np.zeros(max_token_id + 1, np.uint32)
    id_to_rank[rank_to_id] = np.arange(len(rank_to_id))
    id_to_rank_bc = tokenised.sparkSession.sparkContext.broadcast(id_to_rank)

    def write_partition(batches):
        for first_serial, run_slices in groupby(
            _iter_consecutive_runs(batches), key=lambda item: item[0]
        ):
            file = f"tokens/{first_serial:016x}.bin"
            num_documents = 0
            num_tokens = 0
            with new_file(f"{folder}/{file}") as stream:
                for rows, packed_ids in text_slices(
                    (batch for _, batch in run_slices), "ids"
                ):
                    ids = packed_ids.data.view(id_dtype)
                    counts = np.diff(packed_ids.offsets) // id_dtype.itemsize
                    write_frame(
                        stream,
                        Frame(rows["doc_id"], counts, id_to_rank_bc.value.take(ids)),
                    )
                    num_documents, num_tokens = num_documents + len(
                        rows
                    ), num_tokens + len(ids)
            yield [file], [num_documents], [num_tokens]

    return map_batches(
        tokenised, write_partition, "file string, documents long, tokens long"
    )


def _iter_consecutive_runs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches at gaps in `serial` and yield each slice keyed by its run's first serial."""
    first_serial = expected_serial = None
    for batch in batches:
        serials = batch["serial"].to_numpy()
        for start, end in pairwise(run_offsets(serials - np.arange(len(serials)))):
            if serials[start] != expected_serial:
                first_serial = int(serials[start])
            expected_serial = serials[end - 1] + 1
            yield first_serial, batch[start:end]
