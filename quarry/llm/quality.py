"""Text quality from measures of a whole text, scored by an additive model."""

from __future__ import annotations

from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.additive_model import AdditiveModel
from quarry.llm.tables import fold, hash_sample, map_arrow, read_corpus, stored, text_key

#: Shares of these bytes in a text are features.
CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"-()", b"!?", b"|<>{}[]=/\\_~", b"#$%&*+@^", b"\n"]


def measures(text: str) -> list[float]:
    """Length, word length, repetition and shares of character classes; zeros for an empty text."""
    words = text.split()
    if not words:
        return [0.0] * (6 + len(CLASSES))
    data = text.encode()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    lines = text.split("\n")
    return [
        np.log(len(words)), len(text) / len(words),
        len(set(words)) / len(words) ** 0.8,  # distinct words grow more slowly than a text
        sum(map(eq, words, words[1:])) / len(words),
        len(set(lines)) / len(lines), len(words) / len(lines),
        *(counts[list(c)].sum() / len(data) for c in CLASSES),
    ]


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> DataFrame:
    """``doc_id``, ``text_key`` and ``score`` (0 to 1, higher: better text) for every row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; null is ignored, and of
    an id's labels the lowest counts). The model learns from about ``sample``
    labelled documents at most, chosen by a hash of their ids before anything
    is gathered. Null texts count as empty; without any labels every score is
    0.5. ``text_key`` tells rows apart that repeat an id with another text.
    """
    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [measures(text or "") for text in batch.column("text").to_pylist()]
        return pa.record_batch([batch.column("doc_id"), batch.column("text_key"), pa.array(found, pa.list_(pa.float64()))],
                               ["doc_id", "text_key", "measures"])

    measured = stored(map_arrow(docs.select(F.col("doc_id").cast("long"), text_key(), "text"), measure,
                                "doc_id long, text_key long, measures array<double>"), "measures")
    labelled = labels.where("quality IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.min("quality").alias("quality"))
    chosen = hash_sample(labelled.withColumn("total", F.lit(labelled.count())), ["doc_id"], sample)
    rows = measured.join(F.broadcast(chosen), "doc_id").select("doc_id", "text_key", "measures", "quality").collect()
    rows.sort(key=lambda row: (row.doc_id, row.text_key or 0))  # sums of floats depend on the order
    size = 6 + len(CLASSES)
    model = AdditiveModel(np.array([r.measures for r in rows]).reshape(-1, size), np.array([r.quality for r in rows], float))

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = batch.column("measures").flatten().to_numpy().reshape(-1, size)
        return pa.record_batch([batch.column("doc_id"), batch.column("text_key"), pa.array(model.score(values))],
                               ["doc_id", "text_key", "score"])

    return map_arrow(measured, score, "doc_id long, text_key long, score double", rows=10_000)


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out of training."""
    labels = read_corpus(spark, base, "labels").where(fold("doc_id", 4) != 2)
    return score_quality(read_corpus(spark, base, "documents"), labels).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
