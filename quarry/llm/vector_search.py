"""Exact highest inner products between query vectors and all vectors, without scoring every pair.

Vectors are cut into blocks, and each block keeps one list for every
component, sorted by value. For a query, the lists are read from the end that
helps its score, all to the same depth. What has been read gives each vector
an upper bound (a component not yet read adds at most what its list shows at
that depth), and the final scores of the leaders give a lower bound for the
result. Reading ends when no vector outside the remaining candidates can reach
that bound; the candidates' final scores then decide.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tables import read_corpus, spread

FOUND = "query_id long, vec_id long, score long"


class SortedLists:
    """The component lists of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.places = np.argsort(self.vectors, axis=0).T.copy()
        self.values = np.take_along_axis(self.vectors.T, self.places, axis=1).astype(np.float64)

    def upper_bounds(self, query: np.ndarray, depth: int) -> tuple[np.ndarray, float]:
        """For every vector and for one that no list has shown yet."""
        size = len(self.ids)
        bounds, unseen = np.zeros(size), 0.0
        for rows, read, last in ((query > 0, slice(size - depth, size), size - depth), (query < 0, slice(depth), depth - 1)):
            if rows.any():
                weights = query[rows, None]
                frontier = self.values[rows, last, None] * weights
                gain = self.values[rows, read] * weights
                gain -= frontier
                bounds += np.bincount(self.places[rows, read].ravel(), gain.ravel(), size)
                unseen += frontier.sum()
        return bounds + unseen, unseen

    def top(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors, ties to the smaller id; the query's own id is left out."""
        size = len(self.ids)
        others = self.ids != query_id
        depth = ceil(size / 2)  # at less, bounds over many components rule out hardly any vector
        while True:
            bounds, unseen = self.upper_bounds(query.astype(np.float64), depth)
            bounds[~others] = -np.inf
            leaders = np.argpartition(bounds, max(0, size - k))[-k:]
            leaders = leaders[others[leaders]]
            least = (self.vectors[leaders] @ query).min() if len(leaders) == k else -np.inf
            rest = np.flatnonzero((bounds >= least) & others)
            if depth == size or unseen < least and len(rest) <= size // 3:
                break
            depth = min(size, depth * 2)
        scores = self.vectors[rest] @ query
        best = np.argsort(-scores, kind="stable")[:k]  # rest is in order of ids
        return self.ids[rest[best]], scores[best]


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5,
                       block_rows: int = 8192, block_queries: int = 1024) -> DataFrame:
    """The ``k`` highest scores of each query: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and ``vector`` (array of long). Rows that hold
    nulls are ignored, and only vectors of equal length are compared. Rows
    with a query's own id are not its candidates; a query id that repeats
    counts once, with its smallest vector; other repeated rows all count.
    """
    def whole(df: DataFrame) -> DataFrame:
        return df.select("vec_id", "vector").where(
            "vec_id IS NOT NULL AND size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)")

    vectors, queries = whole(vectors), whole(queries).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    parts = max(1, ceil(vectors.count() / block_rows))
    query_parts = max(1, ceil(queries.count() / block_queries))
    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    keys = ["length", "part", "query_part"]
    left = vectors.withColumns({"length": F.size("vector"), "part": spread(parts)}).withColumn(
        "query_part", every(query_parts))
    right = queries.withColumns({"length": F.size("vector"), "query_part": F.pmod(F.hash("vec_id"), F.lit(query_parts))}
                                ).withColumn("part", every(parts))

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        def arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            ids = table["vec_id"].to_numpy()
            return ids, table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)

        schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
        if not block.num_rows or not asked.num_rows:
            return schema.empty_table()
        lists = SortedLists(*arrays(block))
        found = [(i, *lists.top(i, query, k)) for i, query in zip(*arrays(asked))]
        return pa.table([np.repeat([i for i, _, _ in found], [len(ids) for _, ids, _ in found]).astype(np.int64),
                         np.concatenate([ids for _, ids, _ in found]),
                         np.concatenate([scores for _, _, scores in found])], schema=schema)

    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding, in steps of 1/256 for each component.

    Embeddings that are null or hold null or non-finite components take no part.
    """
    finite = "NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))"
    vectors = read_corpus(spark, base, "embeddings").where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"))
