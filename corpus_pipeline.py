"""A corpus made ready for training, stage by stage.

Each stage takes the documents that the one before it kept. All but the last
return them with the columns of ``documents``; the last returns their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bpe import encode_documents
from quarry.llm.decontamination import benchmark_leaks
from quarry.llm.near_duplicates import near_duplicates
from quarry.llm.quality import score_quality
from quarry.llm.tables import read_corpus, stored
from quarry.llm.toxicity import score_toxicity


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for the rows whose ``doc_id`` and text are those of ``rejected`` (``doc_id``, ``text_key``)."""
    gone = rejected.select(F.col("doc_id").alias("gone_id"), F.col("text_key").alias("gone_key")).distinct()
    return docs.join(gone, docs["doc_id"].eqNullSafe(gone["gone_id"]) & (F.xxhash64(docs["text"]) == gone["gone_key"]), "left_anti")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier than not of good quality."""
    return without(docs, score_quality(docs, read_corpus(spark, sf_dir, "labels")).where("score < 0.5"))


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic."""
    return without(docs, score_toxicity(docs, read_corpus(spark, sf_dir, "labels")).where("score >= 0.5"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, and all different ones without words."""
    return without(docs, near_duplicates(docs).where("NOT chosen")).dropDuplicates(["doc_id", "text"])


def not_in_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item; rows that repeat an id with another text are judged by themselves."""
    told_apart = docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text")
    leaks = benchmark_leaks(told_apart, read_corpus(spark, sf_dir, "benchmark")).select(F.col("doc_id").alias("leak")).distinct()
    return docs.join(leaks, F.xxhash64(docs["doc_id"], docs["text"]) == leaks["leak"], "left_anti")


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text decoded from them."""
    return encode_documents(docs)


STAGES = [
    ("quality", good_quality),
    ("toxicity", not_toxic),
    ("near duplicates", one_of_each_group),
    ("decontamination", not_in_benchmark),
    ("encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written before the next begins."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
