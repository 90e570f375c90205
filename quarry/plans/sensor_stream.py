"""Streaming telemetry jobs over a replayed topic dump.

Each job replays ``sensor_messages`` as a file stream through the telemetry
stream (see ``quarry.streaming.sensors``) with a checkpoint, runs it until
idle, and returns what it stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import use_utc, work_dir
from quarry.sources.messages import replay_topics
from quarry.streaming import percentiles
from quarry.streaming import sensors as stream
from quarry.streaming import upkeep


def run(spark: SparkSession, base: str, outputs=stream.ALL_OUTPUTS) -> str:
    use_utc(spark)
    out = work_dir(spark, "sensor_stream")
    stream.run_sensor_stream(replay_topics(spark, base, "sensor_messages"), out, f"{out}/_checkpoint",
                             outputs=outputs)
    return out


def sensor_stream_job(spark: SparkSession, base: str) -> DataFrame:
    """The whole telemetry stream; returns the final published summary."""
    return stream.read_summary(spark, run(spark, base))


def sensor_running_summary(spark: SparkSession, base: str) -> DataFrame:
    """The per-sensor running summary after the whole stream."""
    return stream.read_summary(spark, run(spark, base, ("summary",)))


def sensor_hourly_archive(spark: SparkSession, base: str) -> DataFrame:
    """The event-hour archive of valid readings as proto3 bytes, read back."""
    return stream.read_archive(spark, run(spark, base, ("archive",)))


def sensor_archive_latest_hour(spark: SparkSession, base: str) -> DataFrame:
    """The dashboard's snapshot served from the archive: the rows of the
    newest event-hour folder only, found from the folder names and read
    with a pruned scan (no other hour is opened)."""
    out = run(spark, base, ("archive",))
    newest = stream.newest_archived_hour(spark, out)
    return newest.select(F.translate("hour", "-", "/").alias("hour"), "partition", "offset", "sensorId", "value")


def sensor_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Median, 95th and 99th percentile of each sensor's measures after the whole stream."""
    use_utc(spark)
    out = work_dir(spark, "sensor_percentiles")
    percentiles.run_percentile_stream(replay_topics(spark, base, "sensor_messages"), out, f"{out}/_checkpoint")
    return percentiles.read_percentiles(spark, out)


def sensor_archive_upkeep(spark: SparkSession, base: str, as_of: str = "2024-03-11 06:00:00", keep_days: int = 7) -> DataFrame:
    """Archive the stream, then delete expired hours and old summaries and merge small files; returns the hours that remain."""
    use_utc(spark)
    out = work_dir(spark, "sensor_upkeep")
    keeper = upkeep.ArchiveUpkeep(spark, out)
    stream.run_sensor_stream(replay_topics(spark, base, "sensor_messages"), out, f"{out}/_checkpoint",
                             outputs=("archive", "summary"))
    keeper.run(as_of, keep_days)
    return upkeep.kept_hours(spark, out)
