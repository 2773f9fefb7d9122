"""Toxicity scoring with a small recurrent neural network trained on labelled documents.

Spark collects a bounded sample for `training`. The model (a few megabytes) is then broadcast, and
every window of every document is scored on the executors without a shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.common.tasks import map_column
from meterlake.llm.common.texts import Texts, select_id_and_bytes, utf8
from meterlake.llm.toxicity.training import ToxicityModel, train
from meterlake.operators.keyed import first_per_key
from meterlake.session import literal_frame

THRESHOLD = 0.5

_SLICE_BYTES = 1 << 20


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_documents: int = 6000,
    sample_bytes: int = 12 << 20,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on the documents whose `doc_id` has a `toxic` value in `labels`.

    The sample is capped at `sample_documents` full texts and `sample_bytes` bytes, with a third of
    the document quota reserved for toxic texts. Null ids and labels are ignored, and conflicting
    labels resolve to toxic. Repeated ids, exact duplicates and near duplicates count once. If
    either class has no examples, the model scores every text as 0.
    """
    sample_key = F.xxhash64("doc_id", F.lit(seed)).alias("ticket")
    resolved_labels = (
        labels.select("doc_id", F.col("toxic").cast("boolean").alias("toxic"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    toxic = (
        resolved_labels.where("toxic").orderBy(sample_key).limit(sample_documents // 3)
    )
    non_toxic = (
        resolved_labels.where("NOT toxic")
        .orderBy(sample_key)
        .limit(2 * sample_documents // 3)
    )
    candidates = select_id_and_bytes(documents).join(
        F.broadcast(toxic.unionByName(non_toxic)), "doc_id"
    )
    sample = _limit_to_byte_budget(
        candidates.select("*", sample_key, F.xxhash64("text").alias("digest")),
        sample_bytes,
    )
    return train(
        Texts.of(sample["text"].combine_chunks()), sample["toxic"].to_numpy(), seed
    )


def toxicity_score(model: ToxicityModel, text: Column | str) -> Column:
    """Return the maximum toxicity probability (0 to 1) across each text's overlapping windows.

    Null texts and texts with no words score 0. Scores are independent of other rows and columns.
    """
    model_bc = SparkSession.active().sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> pa.Array:
        scores = [
            model_bc.value.score(chunk)
            for _, chunk in Texts.of(texts).slices(_SLICE_BYTES)
        ]
        return pa.array(np.concatenate(scores))

    return map_column(utf8(text), score_batch, "double")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all columns."""
    return documents.where(toxicity_score(model, "text") < threshold)


def _limit_to_byte_budget(candidates: DataFrame, byte_budget: int) -> pa.Table:
    """Collect distinct texts from a bounded sample in `ticket` order, skipping any over budget."""
    sizes = candidates.select(
        "doc_id", "ticket", "digest", F.octet_length("text").alias("bytes")
    )
    selected = {}
    for row in first_per_key(sizes, ["doc_id"], ["digest"]).orderBy("ticket").collect():
        if row.bytes <= byte_budget and row.digest not in selected:
            selected[row.digest] = row.asDict()
            byte_budget -= row.bytes
    keys = literal_frame(
        candidates.sparkSession, selected.values(), "doc_id BIGINT, digest BIGINT"
    )
    texts = candidates.join(F.broadcast(keys), ["doc_id", "digest"]).dropDuplicates(
        ["doc_id"]
    )
    return texts.toArrow().sort_by("ticket")
