"""Reading corpus tables and the small steps that several operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import work_dir


def read_corpus(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def fold(doc_id: str, folds: int) -> F.Column:
    """Fold of a document: CRC-32 of its id written as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def text_key() -> F.Column:
    """What tells rows with the same ``doc_id`` apart: a hash of their text."""
    return F.xxhash64("text").alias("text_key")


def hash_sample(df: DataFrame, keys: list[str], size: F.Column | int) -> DataFrame:
    """Rows of ``df`` chosen by a hash of ``keys``, about ``size`` of those that have a ``total`` of rows.

    Each row is judged by itself, so nothing is sorted or gathered.
    """
    share = F.pmod(F.xxhash64(*keys), F.lit(1 << 32)) / float(1 << 32)
    return df.where(share * F.col("total") < size).drop("total")


def map_arrow(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str,
              rows: int = 256) -> DataFrame:
    """Apply ``function`` to ``df`` in Arrow batches of at most ``rows`` rows, which bounds a task's memory."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                yield function(batch.slice(start, rows))

    return df.mapInArrow(run, schema)


class Remembered(dict):
    """A function's results by argument, for at most twice ``most`` arguments.

    When ``most`` results are held they become the older half, and what is not
    asked for again is forgotten with it. Arguments longer than ``longest`` are
    computed each time, so memory stays bounded.
    """

    def __init__(self, function: Callable, most: int = 150_000, longest: int = 64):
        super().__init__()
        self.function, self.most, self.longest, self.older = function, most, longest, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.function(key)
        if len(key) <= self.longest:
            if len(self) >= self.most:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


def spread(parts: int) -> F.Column:
    """A number below ``parts`` for each row, by its place in the input: as even for repeated rows as for others."""
    return (F.monotonically_increasing_id() % parts).cast("int")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back: later steps start from there, also after a lost executor."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
