"""Upkeep of the telemetry archive: expired hours go, small files are merged,
and only the newest summary stays.

The stream adds a few small files to an hour with every batch. Upkeep writes
the hours that have not expired into a new version, in few files each, and
notes up to which batch it holds everything. Readers take the newest complete
version and the batches after it. So an interrupted upkeep changes nothing,
and a batch that is replayed later brings nothing back.

A version holds the whole time that is kept, so upkeep is meant to run once or
a few times a day, not after every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import HOUR_FOLDER
from quarry.plans.sensors import retention_plan
from quarry.sources.files import list_folders, path_exists, write_partitioned
from quarry.streaming.sensors import ARCHIVE_SCHEMA
from quarry.streaming.versions import (
    complete_versions, latest_version, read_version, remove_folder, remove_version, write_version,
)

KEPT_SCHEMA = "`partition` int, `offset` bigint, sensorId string, value binary, hour string"
SUMMARIES = ("state", "summary", "summary_json")


def kept_up_to(spark: SparkSession, out: str) -> tuple[int, int]:
    """The newest version of kept hours and the last batch in it; -1 before the first upkeep."""
    version = latest_version(spark, f"{out}/kept")
    if version is None:
        return -1, -1
    return version, read_version(spark, f"{out}/kept_up_to", version, "batch_id bigint").first().batch_id


def read_kept(spark: SparkSession, out: str) -> DataFrame:
    """Every archived reading that upkeep has not deleted, once; ``hour`` is its folder name."""
    version, last = kept_up_to(spark, out)
    kept = read_version(spark, f"{out}/kept", version, KEPT_SCHEMA) if version >= 0 else spark.createDataFrame([], KEPT_SCHEMA)
    if not path_exists(spark, f"{out}/archive"):
        return kept
    newer = spark.read.schema(ARCHIVE_SCHEMA).parquet(f"{out}/archive").where(F.col("batch_id") > last)
    return kept.unionByName(newer.drop("batch_id"))


class ArchiveUpkeep:
    """Upkeep of what the telemetry stream stores below ``out``, by the process that runs the stream.

    Create it before the stream starts, and call ``run`` while the stream
    stands still. Files are deleted only if they were written since then. What
    earlier processes left is no longer read, but stays on disk.
    """

    def __init__(self, spark: SparkSession, out: str):
        self.spark, self.out = spark, out
        self.earlier_batch = max(complete_versions(spark, f"{out}/summary"), default=-1)
        self.earlier_kept = kept_up_to(spark, out)[0]

    def run(self, as_of: str, keep_days: int) -> None:
        """Delete the hours that ended ``keep_days`` or more before ``as_of``, merge the files of the others,
        and delete all summaries but the newest."""
        spark, out = self.spark, self.out
        newest = latest_version(spark, f"{out}/summary")
        if newest is None:
            return
        version = kept_up_to(spark, out)[0] + 1
        rows = read_kept(spark, out).withColumn("start", F.to_timestamp("hour", HOUR_FOLDER))
        rows = retention_plan(rows, "start", as_of, keep_days).where(~F.col("expired")).drop("start", "expired")
        write_version(spark.range(1).select(F.lit(newest).cast("bigint").alias("batch_id")), f"{out}/kept_up_to", version)
        write_partitioned(rows, f"{out}/kept/version={version}", ["hour"])
        self.delete_own(version, newest)

    def delete_own(self, version: int, newest: int) -> None:
        """Delete what this process wrote and the kept hours or the newest summary replace."""
        spark, out = self.spark, self.out
        for hour in list_folders(spark, f"{out}/archive"):
            for batch in list_folders(spark, f"{out}/archive/{hour}"):
                if self.earlier_batch < int(batch.removeprefix("batch_id=")) <= newest:
                    remove_folder(spark, f"{out}/archive/{hour}/{batch}")
        for name in SUMMARIES:
            for old in complete_versions(spark, f"{out}/{name}"):
                if self.earlier_batch < old < newest:
                    remove_version(spark, f"{out}/{name}", old)
        for old in range(self.earlier_kept + 1, version):
            remove_version(spark, f"{out}/kept", old)


def kept_hours(spark: SparkSession, out: str) -> DataFrame:
    """The hours in the newest kept version: start, readings, distinct sensors and files."""
    version = kept_up_to(spark, out)[0]
    if version < 0:
        return spark.createDataFrame([], "hour timestamp, reading_count bigint, sensor_count bigint, file_count bigint")
    # one row for each sensor and file first, so that the distinct counts see few rows
    parts = read_version(spark, f"{out}/kept", version, KEPT_SCHEMA).groupBy(
        "hour", "sensorId", F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("n"))
    return parts.groupBy(F.to_timestamp("hour", HOUR_FOLDER).alias("hour")).agg(
        F.sum("n").alias("reading_count"), F.count_distinct("sensorId").alias("sensor_count"),
        F.count_distinct("file").alias("file_count"))
