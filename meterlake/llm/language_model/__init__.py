"""Score texts with an interpolated modified Kneser-Ney n-gram model trained on a corpus.

Estimation follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language
Modeling" (1998). Spark computes the counts and writes them to a shared folder as sorted hash
arrays, which workers memory-map, so scoring needs no shuffle or broadcast. Scoring is fast as long
as the accessed pages fit in worker memory; a trigram model is about as large as its training text.
"""

import json
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.common.arrays import extend_hash, mix64, counts_to_offsets
from meterlake.llm.common.records import BUCKET_RECORDS
from meterlake.llm.common.storage import (
    prepare_output_folder,
    resolve_filesystem,
    new_file,
    open_file,
)
from meterlake.llm.common.tasks import map_batches, map_column
from meterlake.llm.common.texts import Texts, total_bytes, utf8
from meterlake.llm.language_model import counting
from meterlake.llm.language_model.counting import (
    COUNT,
    OFTEN,
    ONCE,
    TOTAL,
    WORD_COUNT,
    WORD_ID,
)
from meterlake.llm.language_model.hash_arrays import HashArrays
from meterlake.session import unique_name

_SCORE_COLUMN_TYPES = {
    "n_tokens": "long",
    "n_known": "long",
    "base_score": "double",
    "score": "double",
    "perplexity": "double",
}
_METADATA_FILE = "model.json"
_BYTES_PER_WORD = 5
_FALLBACK_DISCOUNTS = [0.0, 0.5, 1.0, 1.5]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, defined by the location of its count tables and its global parameters.

    Counts are stored in a uniquely named `subfolder` because workers cache memory maps by path.
    `discounts` holds, for each order, the discounts for counts of 0, 1, 2, and 3 or more.
    `empty_context` holds the table values for the zero-length n-gram.
    """

    folder: str
    subfolder: str
    shard_bits: int
    train_tokens: int
    distinct_tokens: int
    discounts: list[list[float]]
    empty_context: list[int]

    @classmethod
    def load(cls, folder: str) -> Self:
        """Load the model that `train_language_model` saved to `folder`."""
        with open_file(f"{folder}/{_METADATA_FILE}") as stream:
            return cls(**json.loads(stream.read()) | {"folder": folder})

    def scores(self, text: Column | str) -> Column:
        """Return a struct column with the likelihood scores of each text.

        The fields are `n_tokens`, `n_known` (tokens seen in training), `score` (log10 probability),
        per-token `perplexity`, and `base_score` (a unigram baseline with add-0.5 smoothing).
        A null or empty text is scored as a single end token.
        """
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in _SCORE_COLUMN_TYPES.items()
        )
        return map_column(utf8(text), self._score_all, schema)

    def _score_all(self, texts: pa.Array) -> pa.Array:
        chunk_scores = [
            self._score(chunk)
            for _, chunk in Texts.of(texts).slices(counting.SLICE_BYTES)
        ]
        return pa.StructArray.from_arrays(
            list(map(np.concatenate, zip(*chunk_scores))), list(_SCORE_COLUMN_TYPES)
        )

    def _score(self, texts: Texts) -> tuple[np.ndarray, ...]:
        folder = f"{self.folder}/{self.subfolder}"
        order = len(self.discounts)
        vocabulary, *tables = _tables(folder, self.shard_bits, order)
        hashes, token_counts = counting.hash_tokens(texts)
        vocab_entries = vocabulary.lookup(hashes)
        frequencies = vocab_entries[:, WORD_COUNT]
        unigram_probs = (frequencies + 0.5) / (
            self.train_tokens + 0.5 * (self.distinct_tokens + 1)
        )
        ngram_probs = self._probabilities(
            tables, vocab_entries[:, WORD_ID], token_counts
        )
        n_known, base_score, score = (
            np.add.reduceat(values, counts_to_offsets(token_counts)[:-1])
            for values in (
                np.sign(frequencies),
                np.log10(unigram_probs),
                np.log10(ngram_probs),
            )
        )
        return token_counts, n_known, base_score, score, 10 ** (-score / token_counts)

    def _probabilities(
        self, tables: list[HashArrays], ids: np.ndarray, token_counts: np.ndarray
    ) -> np.ndarray:
        """Interpolate each order in turn, from a uniform prior over the vocabulary plus unknown."""
        ids, positions = counting.pad_with_start_ids(ids, token_counts, len(tables))
        probs = np.full(len(ids), 1 / (self.distinct_tokens + 1))
        keys = mix64(ids)
        ngram_stats = np.array([self.empty_context])
        for table, discounts in zip(tables, np.array(self.discounts)):
            # A token's context is the lower-order n-gram that ends just before it.
            context_totals = np.roll(ngram_stats[:, TOTAL], 1)
            backoff_mass = np.roll(ngram_stats[:, ONCE : OFTEN + 1] @ discounts[1:], 1)
            ngram_stats = table.lookup(keys)
            discounted_counts = ngram_stats[:, COUNT] - discounts.take(
                ngram_stats[:, COUNT], mode="clip"
            )
            np.divide(
                discounted_counts + backoff_mass * probs,
                context_totals,
                out=probs,
                where=context_totals > 0,
            )
            keys = extend_hash(np.roll(keys, 1), ids)
        return probs.take(positions)


def train_language_model(
    documents: DataFrame,
    folder: str,
    order: int = 3,
    bucket_records: int = BUCKET_RECORDS,
) -> LanguageModel:
    """Train a model on all n-grams up to `order` and save it to a new or empty `folder`.

    Tokens are whitespace-separated words with A-Z lowercased, plus one end token per text. A null
    or empty text contributes only an end token, and duplicate rows are counted each time. Empty
    input produces a model with an empty vocabulary that assigns probability 1 to every text.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = documents.sparkSession
    texts = documents.select(utf8("text").alias("text"))
    folder = prepare_output_folder(spark, folder)
    subfolder = unique_name("counts")
    shard_bits = (total_bytes(texts) // _BYTES_PER_WORD // bucket_records).bit_length()
    vocabulary, *tables = all_tables = _tables(
        f"{folder}/{subfolder}", shard_bits, order
    )
    for table in all_tables:
        filesystem, path = resolve_filesystem(table.folder)
        filesystem.create_dir(path)
    counting.count_words(texts, vocabulary)
    counting.count_ngrams(texts, vocabulary, tables)

    histograms, totals = _count_histograms(spark, all_tables)
    _, n1, n2, *n3_plus = histograms[1]
    model = LanguageModel(
        folder,
        subfolder,
        shard_bits,
        train_tokens=totals[0],
        distinct_tokens=sum(histograms[0]),
        discounts=[_estimate_discounts(histogram) for histogram in histograms[1:]],
        empty_context=[0, totals[1], n1, n2, sum(n3_plus)],
    )
    with new_file(f"{folder}/{_METADATA_FILE}") as stream:
        stream.write(json.dumps(asdict(model)).encode())
    return model


def _tables(folder: str, shard_bits: int, order: int) -> list[HashArrays]:
    """Return the vocabulary and one table per order. Word tables are smaller, so use fewer shards."""
    word_shard_bits = max(shard_bits - 2, 0)
    vocabulary = HashArrays(
        f"{folder}/words", word_shard_bits, len(counting.WORD_VALUES), tail_bytes=8
    )
    width = len(counting.NGRAM_VALUES)
    return [vocabulary] + [
        HashArrays(
            f"{folder}/{n}-grams",
            shard_bits if n > 1 else word_shard_bits,
            width,
            tail_bytes=4,
        )
        for n in range(1, order + 1)
    ]


def _count_histograms(
    spark: SparkSession, tables: list[HashArrays]
) -> tuple[list[list[int]], list[int]]:
    """Return each table's count-of-counts histogram (0, 1, 2, 3, 4, 5+) and its total count."""

    def emit_shard_histograms(batches):
        for shard_id in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            for level, table in enumerate(tables):
                if shard_id < table.shards and (shard := table.shard(shard_id)):
                    counts = shard.values[:, COUNT if level else WORD_COUNT]
                    yield np.full(len(counts), level), counts.copy(), np.bincount(
                        shard.codes
                    )

    shard_ids = spark.range(max(table.shards for table in tables))
    histogram_bins = (
        map_batches(
            shard_ids, emit_shard_histograms, "level long, count long, entries long"
        )
        .groupBy("level", F.least("count", F.lit(5)))
        .agg(F.sum("entries"), F.sum(F.col("entries") * F.col("count")))
    )
    histograms = [[0] * 6 for _ in tables]
    totals = [0] * len(tables)
    for level, count, entries, total in histogram_bins.collect():
        histograms[level][count] = entries
        totals[level] += total
    return histograms, totals


def _estimate_discounts(histogram: list[int]) -> list[float]:
    """Estimate Chen-Goodman discounts, falling back to defaults for a small or atypical corpus."""
    if not all(histogram[1:5]):
        return _FALLBACK_DISCOUNTS
    scale = histogram[1] / (histogram[1] + 2 * histogram[2])
    estimates = [
        n - (n + 1) * scale * histogram[n + 1] / histogram[n] for n in (1, 2, 3)
    ]
    return [0.0, *estimates] if min(estimates) > 0 else _FALLBACK_DISCOUNTS
