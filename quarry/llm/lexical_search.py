"""Documents ranked by the terms that they share with each question, exactly and in whole numbers.

Rare terms weigh more, repeated ones ever less, and long documents count a term
for less than short ones. Two passes over the documents do the work: one counts
their terms, and one searches ball trees over blocks of them. Documents are
never moved between tasks; only each task's best ones are.

Questions are asked in blocks of a bounded number of terms, so what tasks are
sent does not grow with the number of questions.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import ceil, floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.ball_tree import BallTree, SparseRows
from quarry.llm.tables import map_arrow, read_corpus, stored

#: A-Z as a-z, and all bytes below 128 other than letters and digits as spaces.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
COUNTED = "doc_id long, n long, places array<int>, counts array<int>"


def terms_of(text: str) -> list[bytes]:
    return text.encode().translate(TERM_BYTES).split()


def item_terms(items: DataFrame) -> DataFrame:
    """Each term of each item once, as ``item_id`` and ``term`` (bytes)."""

    def split(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [(i, term) for i, text in zip(batch.column("item_id").to_pylist(), batch.column("text").to_pylist())
                for term in set(terms_of(text))]
        return pa.record_batch([pa.array([i for i, _ in rows], pa.int64()), pa.array([t for _, t in rows], pa.binary())], ["item_id", "term"])

    whole = items.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    return map_arrow(whole, split, "item_id long, term binary").distinct()


def counted_terms(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """Number of all terms of each document, and how often it has each of ``terms``, by their places there."""
    place = {term: i for i, term in enumerate(terms)}

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, found = [], []
        for text in batch.column("text").to_pylist():
            words = terms_of(text)
            sizes.append(len(words))
            known = Counter(map(place.get, words))
            known.pop(None, None)
            found.append(known)
        offsets = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
        return pa.record_batch({
            "doc_id": batch.column("doc_id"), "n": pa.array(sizes, pa.int64()),
            "places": pa.ListArray.from_arrays(offsets, pa.array([p for f in found for p in f], pa.int32())),
            "counts": pa.ListArray.from_arrays(offsets, pa.array([n for f in found for n in f.values()], pa.int32()))})

    return map_arrow(docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), "text"), count, COUNTED)


def search(counted: DataFrame, items: dict[int, np.ndarray], weights: np.ndarray, documents: int, terms: int, k: int,
           block: int = 8192) -> DataFrame:
    """Each task's ``k`` best documents of every item, by trees over ``block`` documents at a time."""
    scale = np.sqrt(np.maximum(weights, 1.0))

    def rows_of(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, SparseRows]:
        table = pa.Table.from_batches(batches)
        places, counts = (table[c].combine_chunks() for c in ("places", "counts"))
        sizes = np.diff(places.offsets.to_numpy())
        n, tf = np.repeat(table["n"].to_numpy(), sizes), counts.flatten().to_numpy().astype(np.int64)
        length = 50 + 50 * n * documents // terms
        return table["doc_id"].to_numpy(), SparseRows(sizes, places.flatten().to_numpy(), 1_000_000_000 * tf // (1000 * tf + 20 * length))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {item: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for item in items}

        def look(waiting: list[pa.RecordBatch]) -> None:
            tree = BallTree(*rows_of(waiting), len(weights), scale)
            for item, places in items.items():
                best[item] = tree.search(places, weights[places], best[item], k)

        waiting, rows = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, block):
                waiting.append(batch.slice(start, block))
                rows += waiting[-1].num_rows
                if rows >= block:
                    look(waiting)
                    waiting, rows = [], 0
        if waiting:
            look(waiting)
        yield pa.record_batch([pa.array(np.repeat([*best], [len(ids) for ids, _ in best.values()]), pa.int64()),
                               np.concatenate([ids for ids, _ in best.values()]),
                               np.concatenate([scores for _, scores in best.values()])], ["item_id", "doc_id", "score"])

    return counted.where("size(places) > 0").select("doc_id", "n", "places", "counts").mapInArrow(
        find, "item_id long, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 50, block_terms: int = 50_000) -> DataFrame:
    """The ``k`` best documents of each item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    A document's score is above 0, or it is not listed; equal scores are in
    order of ``doc_id``. Null texts have no terms. Rows of ``items`` with the
    same ``item_id`` are one item with the terms of all of them. Rows without
    an id are ignored on both sides, and repeated documents all count.
    """
    asked = stored(item_terms(items), "item-terms")
    blocks = ceil(asked.count() / block_terms)
    found = None
    for number in range(blocks):
        rows = asked.where(F.pmod(F.hash("item_id"), F.lit(blocks)) == number).collect()
        if not rows:
            continue
        terms = sorted({bytes(row.term) for row in rows})
        place = {term: i for i, term in enumerate(terms)}
        places: dict[int, list[int]] = {}
        for row in rows:
            places.setdefault(row.item_id, []).append(place[bytes(row.term)])
        counted = stored(counted_terms(docs, terms), "counted-terms")
        total = counted.agg(F.count_if(F.col("n") > 0).alias("documents"), F.sum("n").alias("terms")).first()
        holders = np.zeros(len(terms), np.int64)
        for row in counted.select(F.explode("places").alias("place")).groupBy("place").count().collect():
            holders[row.place] = row["count"]
        weights = np.array([floor(1000 * log((2 * total.documents + 2) / (2 * int(n) + 1))) for n in holders], np.int64)
        part = search(counted, {item: np.sort(np.array(p)) for item, p in sorted(places.items())}, weights,
                      total.documents, total.terms or 1, k)
        found = part if found is None else found.unionAll(part)
    if found is None:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def documents_for_items(spark: SparkSession, base: str) -> DataFrame:
    """The 50 best documents of every benchmark item."""
    return ranked_documents(read_corpus(spark, base, "documents"), read_corpus(spark, base, "benchmark"))
