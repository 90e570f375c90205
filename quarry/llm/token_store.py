"""Token ids of a corpus in compressed files that answer lookups.

Each file holds the ids of a run of documents, cut into segments of whole
documents. A segment is a wavelet matrix: one plane of bits for every binary
digit of the ids, each plane stably parted by the digit above it, with counts
of set bits at regular steps. Its ids can be read back in order, one at a
time, counted, or located, without any other copy of them.

Spark writes and reads the files (Parquet, one row for each segment), so they
can lie in any store it reaches, and a lost task writes its file again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.bpe import loaded, read_description
from quarry.llm.tables import map_arrow, read_corpus
from quarry.session import work_dir

SEGMENT = ("file int, first long, n_ids long, doc_ids array<long>, ends array<long>, "
           "zeros array<long>, planes array<binary>, counts array<binary>")
STEP = 64  # bytes of a plane between two counts


class WaveletMatrix:
    """A sequence of non-negative integers as planes of bits, the highest digit first."""

    def __init__(self, size: int, zeros: list[int], planes: list[bytes], counts: list[bytes]):
        self.size, self.zeros = size, zeros
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.counts = [np.frombuffer(c, np.uint32) for c in counts]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        digits = max(1, int(ids.max(initial=0)).bit_length())
        ids = ids.astype(np.uint16 if digits <= 16 else np.uint32)
        zeros, planes, counts = [], [], []
        for digit in reversed(range(digits)):
            is_set = (ids & (1 << digit)) != 0
            plane = np.packbits(is_set)
            steps = np.add.reduceat(np.bitwise_count(plane), np.arange(0, len(plane), STEP), dtype=np.uint32) \
                if len(plane) else np.zeros(0, np.uint32)
            low = ids[~is_set]
            zeros.append(len(low))
            planes.append(plane.tobytes())
            counts.append(np.concatenate(([0], np.cumsum(steps))).astype(np.uint32).tobytes())
            ids = np.concatenate((low, ids[is_set]))
        return cls(len(ids), zeros, planes, counts)

    def ids(self) -> np.ndarray:
        """The whole sequence."""
        out = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for digit, (zeros, plane) in enumerate(zip(reversed(self.zeros), reversed(self.planes))):
            is_set = np.unpackbits(plane, count=self.size).view(np.bool_)
            above = np.empty_like(out)
            above[~is_set] = out[:zeros]
            above[is_set] = out[zeros:] | (1 << digit)
            out = above
        return out

    def ones(self, level: int, end: int) -> int:
        """Set bits before ``end`` in one plane."""
        byte, bits = divmod(end, 8)
        step = byte // STEP
        plane = self.planes[level]
        count = int(self.counts[level][step]) + int(np.bitwise_count(plane[step * STEP:byte]).sum())
        return count + (int(plane[byte]) >> (8 - bits)).bit_count() if bits else count

    def __getitem__(self, place: int) -> int:
        value = 0
        for level, zeros in enumerate(self.zeros):
            ones = self.ones(level, place)
            is_set = self.ones(level, place + 1) - ones
            value = value << 1 | is_set
            place = zeros + ones if is_set else place - ones
        return value

    def span(self, value: int, start: int, end: int) -> tuple[int, int]:
        """Where the last plane's order holds the occurrences of ``value`` in a range of places."""
        if value >> len(self.planes):
            return 0, 0
        for level, zeros in enumerate(self.zeros):
            before = self.ones(level, start), self.ones(level, end)
            if value >> (len(self.planes) - 1 - level) & 1:
                start, end = zeros + before[0], zeros + before[1]
            else:
                start, end = start - before[0], end - before[1]
        return start, end

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        start, end = self.span(value, start, self.size if end is None else end)
        return end - start

    def select(self, value: int, nth: int) -> int:
        """Place of the ``nth`` occurrence, counted from 0."""
        start, end = self.span(value, 0, self.size)
        if not 0 <= nth < end - start:
            raise IndexError(f"{value} occurs {end - start} times")
        place = start + nth
        for level in reversed(range(len(self.planes))):
            # the place whose bit is the wanted one, by bisection over the counts
            zeros = self.zeros[level]
            is_set = place >= zeros
            wanted, low, high = place - zeros * is_set, 0, self.size
            while high - low > 1:
                middle = (low + high) // 2
                ones = self.ones(level, middle)
                low, high = (middle, high) if (ones if is_set else middle - ones) <= wanted else (low, middle)
            place = low
        return place

    def places(self, value: int) -> np.ndarray:
        """Places of all occurrences in ascending order; like ``select``, for all of them at once."""
        start, end = self.span(value, 0, self.size)
        places = np.arange(start, end)
        for level in reversed(range(len(self.planes) if end > start else 0)):
            is_set = value >> (len(self.planes) - 1 - level) & 1
            bits = np.unpackbits(self.planes[level], count=self.size)
            places = np.flatnonzero(bits == is_set)[places - self.zeros[level] * is_set]
        return places


def write_tokens(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 1,
                 segment_ids: int = 1 << 18) -> None:
    """Encode every text of ``docs`` in ascending ``doc_id`` order and store the ids under ``path``.

    ``end_id`` follows the ids of each document, also of null and empty texts.
    Rows with the same id stay side by side in any order; a null id comes first.
    """
    description = read_description(tokenizer)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, file, first = loaded(description, by_library=True), TaskContext.get().partitionId(), 0
        end = np.array([end_id], np.int32)
        doc_ids, parts, size = [], [], 0

        def segment() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.concatenate(parts))
            ends = np.cumsum([len(x) for x in parts])[1::2]
            row = {"file": file, "first": first, "n_ids": size, "doc_ids": doc_ids, "ends": ends,
                   "zeros": matrix.zeros, "planes": [p.tobytes() for p in matrix.planes],
                   "counts": [c.tobytes() for c in matrix.counts]}
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([
                ("file", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                ("ends", pa.list_(pa.int64())), ("zeros", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary())),
                ("counts", pa.list_(pa.binary()))]))

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = bpe.encode(text.as_py() or "")
                doc_ids.append(doc_id.as_py())
                parts += ids, end
                size += len(ids) + 1
                if size >= segment_ids:
                    yield segment()
                    first += size
                    doc_ids, parts, size = [], [], 0
        if parts:
            yield segment()

    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(segments, SEGMENT).write.parquet(path))


def stored_segments(spark: SparkSession, path: str, *columns: str) -> DataFrame:
    """The segments below ``path``: ``first`` (ids before them in the whole store) and some of their columns."""
    stored = spark.read.schema(SEGMENT).parquet(path)
    # one row for each file
    starts = stored.groupBy("file").agg(F.sum("n_ids").alias("size")).select(
        "file", (F.sum("size").over(Window.orderBy("file")) - F.col("size")).alias("before"))
    return stored.join(F.broadcast(starts), "file").select((F.col("before") + F.col("first")).alias("first"), *columns)


def stored_matrix(segment: dict) -> WaveletMatrix:
    return WaveletMatrix(segment["n_ids"], segment["zeros"], segment["planes"], segment["counts"])


def tokens_at(spark: SparkSession, path: str, places: Sequence[int]) -> DataFrame:
    """``place`` and ``token`` for places in the whole store, counted from 0; those outside it have no row.

    Only segments that hold such a place are searched."""
    wanted = np.unique(np.array(places, np.int64))
    inside = stored_segments(spark, path, "n_ids", "zeros", "planes", "counts").where(F.exists(
        F.lit(wanted), lambda place: (place >= F.col("first")) & (place < F.col("first") + F.col("n_ids"))))

    def look_up(batch: pa.RecordBatch) -> pa.RecordBatch:
        segment = batch.to_pylist()[0]
        matrix, first = stored_matrix(segment), segment["first"]
        here = wanted[np.searchsorted(wanted, first):np.searchsorted(wanted, first + matrix.size)]
        return pa.record_batch({"place": here, "token": pa.array([matrix[int(p - first)] for p in here], pa.int64())})

    return map_arrow(inside, look_up, "place long, token long", rows=1)


def count_tokens(spark: SparkSession, path: str, tokens: Sequence[int]) -> DataFrame:
    """``token`` and ``occurrences`` in the whole store, 0 included, unless the store is empty.

    Counted from the bits alone, without reading any sequence back."""
    wanted = sorted(set(tokens))

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        matrix = stored_matrix(batch.to_pylist()[0])
        return pa.record_batch({"token": pa.array(wanted, pa.int64()),
                                "occurrences": pa.array([matrix.count(t) for t in wanted], pa.int64())})

    counts = map_arrow(stored_segments(spark, path, "n_ids", "zeros", "planes", "counts"), count,
                       "token long, occurrences long", rows=1)
    return counts.groupBy("token").agg(F.sum("occurrences").alias("occurrences"))


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Every occurrence of ``token``: ``doc_id``, ``position`` in the document and ``place`` in the whole store."""
    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        segment = batch.to_pylist()[0]
        places, ends = stored_matrix(segment).places(token), np.array(segment["ends"])
        document = np.searchsorted(ends, places, "right")
        return pa.record_batch({
            "doc_id": pa.array(segment["doc_ids"], pa.int64()).take(pa.array(document)),
            "position": places - np.concatenate(([0], ends))[document], "place": places + segment["first"]})

    return map_arrow(stored_segments(spark, path, "n_ids", "doc_ids", "ends", "zeros", "planes", "counts"), find,
                     "doc_id long, position long, place long", rows=1)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: ``doc_id``, ``start`` (ids before it in the whole store), ``n_tokens``, ``ids_crc32``.

    The checksum is that of the ids as little-endian unsigned 32-bit integers.
    """
    placed = stored_segments(spark, path, "n_ids", "doc_ids", "ends", "zeros", "planes")

    def documents(batch: pa.RecordBatch) -> pa.RecordBatch:
        row = batch.to_pylist()[0]
        ids = WaveletMatrix(row["n_ids"], row["zeros"], row["planes"], []).ids().astype("<u4")
        ends = np.array(row["ends"])
        starts = np.concatenate(([0], ends[:-1]))
        return pa.record_batch({
            "doc_id": pa.array(row["doc_ids"], pa.int64()), "start": row["first"] + starts, "n_tokens": ends - starts,
            "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)], pa.int64()),
        })

    return map_arrow(placed, documents, "doc_id long, start long, n_tokens long, ids_crc32 long", rows=1)


def stored_token_places(spark: SparkSession, base: str) -> DataFrame:
    """Write the ids of all documents, and return each one's place, length and checksum as read from the files."""
    path = work_dir(spark, "tokens")
    write_tokens(read_corpus(spark, base, "documents"), path)
    return read_tokens(spark, path)
