"""Versioned tables written from ``foreachBatch``.

Batch ``n`` writes version ``n`` into its own folder ``version=n``. A
version is complete once its ``_SUCCESS`` marker exists; readers only take
complete versions. Writing version ``n`` again (a replayed batch) replaces
it with the same content, so replays change nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quarry.sources.files import list_folders, path_exists


def _versions(spark: SparkSession, base: str) -> list[int]:
    names = list_folders(spark, base)
    return sorted((int(n.split("=", 1)[1]) for n in names if n.startswith("version=")), reverse=True)


def complete_versions(spark: SparkSession, base: str) -> list[int]:
    """All complete versions, oldest first."""
    return sorted(v for v in _versions(spark, base) if path_exists(spark, f"{base}/version={v}/_SUCCESS"))


def latest_version(spark: SparkSession, base: str, before: int | None = None) -> int | None:
    """Newest complete version, optionally strictly below ``before``.

    One folder listing, then completeness is checked from the newest
    version down, so the cost does not grow with the number of versions.
    """
    for v in _versions(spark, base):
        if before is not None and v >= before:
            continue
        if path_exists(spark, f"{base}/version={v}/_SUCCESS"):
            return v
    return None


def read_version(spark: SparkSession, base: str, version: int, schema: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.schema(schema).format(fmt).load(f"{base}/version={version}")


def write_version(df: DataFrame, base: str, version: int, fmt: str = "parquet") -> None:
    df.write.mode("overwrite").format(fmt).save(f"{base}/version={version}")


def merge_version(new: DataFrame, base: str, version: int, schema: str,
                  merge: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Store ``new`` merged with the newest version below ``version``; returns what was stored."""
    spark = new.sparkSession
    previous = latest_version(spark, base, before=version)
    if previous is not None:
        new = merge(read_version(spark, base, previous, schema), new)
    write_version(new, base, version)
    return read_version(spark, base, version, schema)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder (only for folders the caller wrote itself)."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def remove_version(spark: SparkSession, base: str, version: int) -> None:
    """Delete one version folder (only for versions the caller wrote itself)."""
    remove_folder(spark, f"{base}/version={version}")


class RunVersions:
    """Versions written during one run of a stream, so that the run can drop
    its own older versions once newer ones are complete. Versions from
    earlier runs are never touched; the newest ``keep`` always stay."""

    def __init__(self, keep: int = 3):
        self.keep = max(1, keep)
        self.written: list[int] = []

    def wrote(self, spark: SparkSession, bases: list[str], version: int) -> None:
        if version not in self.written:
            self.written.append(version)
        while len(self.written) > self.keep:
            old = self.written.pop(0)
            for base in bases:
                remove_version(spark, base, old)
