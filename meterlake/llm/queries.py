"""Queries that run each corpus operator with its production settings on a directory of tables.

The directory contains `documents` (doc_id, text, source), `labels` (doc_id, toxic), `embeddings`
(vec_id, embedding) and `pages` (page_id, url, html). For operators with large outputs, the query
returns a checksum instead, which can be used to compare runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.common.storage import create_scratch_folder
from meterlake.llm.common.tokenizer import tokenizer_file
from meterlake.llm.exact_dedup import find_exact_duplicates
from meterlake.llm.html import extract_main_text
from meterlake.llm.jaccard import find_near_duplicates
from meterlake.llm.language_model import train_language_model
from meterlake.llm.mixing import Mix, mix_sources
from meterlake.llm.neighbours import build_index
from meterlake.llm.packing import pack_documents
from meterlake.llm.suffix_dedup import remove_repeated_passages
from meterlake.llm.token_files import read_token_files, write_token_files
from meterlake.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    toxicity_score,
)
from meterlake.sources.files import SourceLike, read_table


def packed_pieces(spark: SparkSession, sf_dir: SourceLike) -> DataFrame:
    """Return the position of each document chunk after packing into 1,024-token sequences."""
    return training_pieces(read_table(spark, sf_dir, "documents")).drop("ids")


def exact_copies(spark: SparkSession, sf_dir: SourceLike) -> DataFrame:
    """Map each document to the one retained by exact deduplication, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, sf_dir, "documents"))


def nearest_vectors(spark: SparkSession, sf_dir: SourceLike) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each `vec_id` divisible by 50."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return build_index(vectors).search(
        vectors.where(F.col("vec_id") % 50 == 0), count=5
    )


def toxicity_scores(spark: SparkSession, sf_dir: SourceLike) -> DataFrame:
    """Score each document for toxicity. Labels of `held_out` rows are excluded from training."""
    documents = read_table(spark, sf_dir, "documents")
    model = toxicity_model(documents, read_table(spark, sf_dir, "labels"))
    score = toxicity_score(model, "text").alias("score")
    scores = documents.select("doc_id", _in_fold(0).alias("held_out"), score)
    return scores.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def source_mix(spark: SparkSession, sf_dir: SourceLike) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return training_mix(read_table(spark, sf_dir, "documents")).report()


def page_texts(spark: SparkSession, sf_dir: SourceLike) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    pages = read_table(spark, sf_dir, "pages")
    texts = pages.select("page_id", "url", extract_main_text("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def repeated_passages(spark: SparkSession, sf_dir: SourceLike) -> DataFrame:
    """Return per-document stats after removing 50-byte substrings seen in earlier documents."""
    deduplicated = remove_repeated_passages(
        read_table(spark, sf_dir, "documents"), window=50
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_file_contents(spark: SparkSession, sf_dir: SourceLike) -> DataFrame:
    """Write the corpus to token files, read it back and checksum each document's token ids."""
    folder = create_scratch_folder(spark, "token_files").path
    documents = read_table(spark, sf_dir, "documents")
    write_token_files(documents, folder, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return (
        read_token_files(spark, folder)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def language_model_scores(spark: SparkSession, sf_dir: SourceLike) -> DataFrame:
    """Score each document with a trigram model trained on all but the `held_out` documents."""
    documents = read_table(spark, sf_dir, "documents")
    is_held_out = _in_fold(1)
    folder = create_scratch_folder(spark, "language_model").path
    model = train_language_model(documents.where(~is_held_out), folder, order=3)
    scored = documents.select("doc_id", model.scores("text").alias("scores"))
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "scores.n_tokens",
        "scores.n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "scores.base_score",
        "scores.score",
        "scores.perplexity",
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: SourceLike) -> DataFrame:
    """Cluster documents by linking pairs with at least 75% Jaccard similarity on word 5-grams."""
    return find_near_duplicates(
        read_table(spark, sf_dir, "documents"), words=5, percent=75
    )


def toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model on four of five label folds, holding one out for evaluation."""
    return fit_toxicity(documents, labels.where(~_in_fold(0)))


def training_pieces(documents: DataFrame) -> DataFrame:
    """Pack documents into byte-level BPE sequences; return chunks with token ids and checksums."""
    chunks = pack_documents(
        documents, tokenizer_file("byte_bpe_50k.json"), end_id=0, capacity=1024
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def training_mix(documents: DataFrame) -> Mix:
    """Build a mix 1.5 times the corpus size, cycling source weights 5, 2, 1 in name order."""
    weight = F.array(F.lit(5), F.lit(2), F.lit(1))[F.col("source_rank") % 3]
    return mix_sources(documents, weight, scale=1.5, max_epochs=2)


def _in_fold(fold: int) -> Column:
    """Check whether `doc_id` hashes to the given fold out of five. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(fold)
