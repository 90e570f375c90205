"""Groups of near-duplicate documents by min-max hashing.

1. Every document becomes its set of word shingles. Each random permutation
   gives two signature values, the set's smallest and its largest hash, and
   bands of the signature are hashed into bucket keys.
2. Equal sets are joined first, so that exact copies cost nothing further.
3. Sets that share a bucket are candidates. They are not paired up: each
   bucket links its sets to one of them, and the components of these links are
   clusters, outside of which no set has a near-duplicate.
4. Within a cluster the full sets are compared and the links confirmed. A large
   cluster is cut into blocks, and every pair of blocks is compared in a task
   of its own, which returns only the links that join something new.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.shingles import mix, set_key, shingle_set
from quarry.llm.tables import map_arrow, read_corpus, stored, text_key

#: 42 bands of 6 values: sets with 80 % in common miss each other in 3 of a million cases.
BANDS, BAND_PERMUTATIONS = 42, 3
RANDOM = np.random.default_rng(7)
PERMUTATIONS = RANDOM.integers(0, 1 << 31, (BANDS * BAND_PERMUTATIONS, 1), np.uint32) * np.uint32(2) + np.uint32(1)
BAND_WEIGHTS = RANDOM.integers(0, 1 << 63, (BANDS, 2 * BAND_PERMUTATIONS), np.uint64) * np.uint64(2) + np.uint64(1)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """Bucket keys of a non-empty set, one for each band of its min-max signature."""
    low = np.full(len(PERMUTATIONS), 0xFFFFFFFF, np.uint32)
    high = np.zeros(len(PERMUTATIONS), np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), 2048):
        hashes = short[start:start + 2048] * PERMUTATIONS
        np.minimum(low, hashes.min(axis=1), out=low)
        np.maximum(high, hashes.max(axis=1), out=high)
    values = np.stack((low, high), axis=1).reshape(BANDS, -1).astype(np.uint64)
    return mix((values * BAND_WEIGHTS).sum(axis=1, dtype=np.uint64)).view(np.int64)


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles``, ``set_key`` and ``bands``; the last two are null for texts without words."""

    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [shingle_set(text, words) for text in batch.column("text").to_pylist()]
        return pa.record_batch({
            "doc_id": batch.column("doc_id"),
            "text_key": batch.column("text_key"),
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "set_key": pa.array([set_key(s) if len(s) else None for s in sets], pa.int64()),
            "bands": pa.array([band_keys(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
        })

    return map_arrow(docs.select(F.col("doc_id").cast("long"), text_key(), "text"), sign,
                     "doc_id long, text_key long, n_shingles long, set_key long, bands array<long>")


def confirmed_links(keys: list[int], sets: list[np.ndarray], sides: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join all sets connected by similar pairs; with two ``sides``, by pairs across them."""
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    marked = np.zeros(ids.max() + 1, np.uint8)
    group = np.arange(len(sets))
    one_side = sides[0] == sides[-1] and (sides == sides[0]).all()
    links = []
    for i in range(len(sets)) if one_side else np.flatnonzero(sides == sides.min()):
        others = (group != group[i]) & (np.minimum(sizes, sizes[i]) * 100 >= np.maximum(sizes, sizes[i]) * percent)
        if not one_side:
            others &= sides != sides[i]
        if not others.any():
            continue
        own = ids[starts[i]:starts[i] + sizes[i]]
        marked[own] = 1
        if others.sum() * 8 < len(sets):
            rest = np.flatnonzero(others)
            common = np.array([np.count_nonzero(marked[ids[starts[j]:starts[j] + sizes[j]]]) for j in rest])
        else:
            rest = np.arange(len(sets))
            common = np.add.reduceat(marked[ids], starts, dtype=np.int64)
        marked[own] = 0
        for j in rest[100 * common >= percent * (sizes[rest] + sizes[i] - common)]:
            if others[j] and group[j] != group[i]:
                links.append((keys[i], keys[j]))
                group[group == group[j]] = group[i]
    return links


def cluster_links(members: DataFrame, words: int, percent: int) -> DataFrame:
    """Confirmed links (``a``, ``b``) between the sets of each (``cluster``, ``first``, ``second``) of ``members``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for start in range(0, batch.num_rows, 64)
                for row in zip(*(column.to_pylist() for column in batch.slice(start, 64).columns)))
        links = []
        for _, block in groupby(rows, key=lambda row: row[:3]):
            found = {}
            for *_, side, key, text in block:
                shingles = shingle_set(text, words)
                if key not in found and len(shingles) and set_key(shingles) == key:
                    found[key] = side, shingles
            if len(found) > 1:
                links += confirmed_links([*found], [s for _, s in found.values()],
                                         np.array([side for side, _ in found.values()]), percent)
            if len(links) > 10_000:
                yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*links)], ["a", "b"])
                links = []
        if links:
            yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*links)], ["a", "b"])

    block = ["cluster", "first", "second"]
    return (members.repartition(*block).sortWithinPartitions(*block)
            .select(*block, "side", "set_key", "text").mapInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, block_shingles: int = 500_000) -> DataFrame:
    """Near-duplicate groups of all rows: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``, ``text_key``, ``chosen``.

    Two documents are linked if their shingle sets have at least ``percent``
    percent of their union in common. ``component_id`` is the smallest
    ``doc_id`` of a document's group and ``kept`` marks the rows that have it.
    ``chosen`` marks one text of each group, also where an id repeats with
    other texts; ``text_key`` tells those rows apart. Null texts and texts
    without words are linked with nothing, kept and chosen. Rows without an id
    are linked like others; a group of them alone has no ``component_id``.
    """
    signed = stored(signatures(docs, words), "signatures")
    # of the documents with a set, the one with the smallest id stands for it; those without an id come last
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    sets = signed.where("set_key IS NOT NULL").groupBy("set_key").agg(
        F.min(order).alias("least"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")).select(
        "set_key", "least.doc_id", "least.text_key", "n_shingles", "bands")
    buckets = sets.select("set_key", F.explode("bands").alias("band"))
    hubs = buckets.groupBy("band").agg(F.min("set_key").alias("hub"), F.count("*").alias("n")).where("n > 1")
    clusters = connected_components(buckets.join(hubs.select("band", "hub"), "band").select(
        F.col("set_key").alias("a"), F.col("hub").alias("b")))

    clusters = clusters.select(F.col("node").alias("set_key"), F.col("component").alias("cluster")).join(
        sets.select("set_key", "doc_id", "text_key", "n_shingles"), "set_key")
    blocks = clusters.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("blocks"))
    side = F.pmod(F.hash("set_key"), F.col("blocks"))
    members = (clusters.join(blocks, "cluster").withColumn("side", side)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("cluster", F.least("side", "other").alias("first"), F.greatest("side", "other").alias("second"),
                       "side", "set_key", F.col("doc_id").alias("id"), F.col("text_key").alias("key")))
    texts = docs.select(F.col("doc_id").cast("long"), text_key(), "text")
    found = members.join(texts, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key")))
    groups = connected_components(cluster_links(found, words, percent))

    grouped = signed.select("doc_id", "text_key", "n_shingles", "set_key").join(
        groups.toDF("set_key", "component"), "set_key", "left").withColumn("group_key", F.coalesce("component", "set_key"))
    first = grouped.where("group_key IS NOT NULL").groupBy("group_key").agg(F.min(order).alias("least"))
    alone = F.col("least").isNull()
    kept = alone | F.col("doc_id").eqNullSafe(F.col("least.doc_id"))
    return grouped.join(first, "group_key", "left").select(
        "doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("least.doc_id")).alias("component_id"), kept.alias("kept"),
        "text_key", (alone | kept & (F.col("text_key") == F.col("least.text_key"))).alias("chosen"))


def duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of all documents, over runs of four words."""
    return near_duplicates(read_corpus(spark, base, "documents"), words=4).drop("text_key", "chosen")
