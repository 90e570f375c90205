"""The telemetry stream: decode and validate, dead-letter, archive by event
hour, and merge every micro-batch into a versioned running summary.

Per micro-batch (``foreachBatch``, at-least-once), every write is keyed by
the batch id, so a replayed batch rewrites exactly what it wrote before:

- ``dead_letter/batch_id=n``: invalid messages with their reason;
- ``archive/hour=yyyy-MM-dd-HH/batch_id=n``: valid readings re-encoded as
  proto3 bytes, in their *event* hour (late readings go to their own hour);
- ``state/version=n``: summary state = state ``n-1`` merged with the batch;
- ``summary/version=n`` and ``summary_json/version=n``: the published summary.

Stored copies of a message are removed upstream by their identity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import protobuf
from quarry.functions.dates import hour_folder
from quarry.plans import sensors as S
from quarry.sources.files import scan_latest_partition
from quarry.sources.messages import distinct_message_stream
from quarry.streaming.runner import run_until_idle
from quarry.streaming.versions import RunVersions, latest_version, merge_version, read_version, write_version

STATE_SCHEMA = (
    "sensorId string, sumTemperature double, sumHumidity double, minTemperature float, maxTemperature float, "
    "minHumidity float, maxHumidity float, weight bigint"
)
ARCHIVE_SCHEMA = "`partition` int, `offset` bigint, sensorId string, value binary, hour string, batch_id bigint"


ALL_OUTPUTS = ("dead_letter", "archive", "summary")


def process_batch(batch: DataFrame, batch_id: int, out: str, outputs=ALL_OUTPUTS,
                  versions: RunVersions | None = None) -> None:
    """Handle one micro-batch; safe to run again for the same ``batch_id``.

    ``outputs`` picks which of the dead letters, the archive and the
    summary this stream maintains; ``versions`` lets a run drop its own
    older summary versions once a newer one is complete.
    """
    spark = batch.sparkSession
    decoded = S.decode_readings(batch).persist()
    try:
        if decoded.count() == 0:  # fills the cache; a batch that only moves the watermark changes nothing
            return
        if "dead_letter" in outputs:
            bad = decoded.where(F.col("reason").isNotNull())
            bad.select("topic", "partition", "offset", "value", "reason").write.mode("overwrite") \
                .parquet(f"{out}/dead_letter/batch_id={batch_id}")

        valid = S.valid_readings(decoded)
        if "archive" in outputs:
            encoded = protobuf.encode(
                valid.select("partition", "offset", "sensorId", "event_time", "event_ms", "temperature", "humidity"),
                S.READING_FIELDS, "payload",
            )
            archive = encoded.select(
                "partition", "offset", "sensorId", F.col("payload").alias("value"),
                hour_folder(F.col("event_time")).alias("hour"), F.lit(batch_id).cast("bigint").alias("batch_id"),
            )
            archive.hint("rebalance", "hour").write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
                .partitionBy("hour", "batch_id").parquet(f"{out}/archive")

        if "summary" in outputs:
            stored = merge_version(S.summary_state(valid), f"{out}/state", batch_id, STATE_SCHEMA, S.merge_states)
            published = S.publish(stored)
            write_version(published, f"{out}/summary", batch_id)
            write_version(published, f"{out}/summary_json", batch_id, fmt="json")
            if versions is not None:
                versions.wrote(spark, [f"{out}/state", f"{out}/summary", f"{out}/summary_json"], batch_id)
    finally:
        decoded.unpersist()


def run_sensor_stream(messages: DataFrame, out: str, checkpoint: str,
                      trigger: dict | None = None, outputs=ALL_OUTPUTS,
                      keep_versions: int | None = None) -> None:
    """Run the telemetry stream over ``messages`` until it is idle.

    Every summary version stays, unless ``keep_versions`` asks for only the
    newest ones of this run."""
    versions = RunVersions(keep_versions) if keep_versions else None
    stream = distinct_message_stream(messages, [S.TOPIC])
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: process_batch(df, batch_id, out, outputs, versions)))
    run_until_idle(writer, trigger)


def read_summary(spark: SparkSession, out: str) -> DataFrame:
    """The newest complete published summary (empty before the first batch)."""
    v = latest_version(spark, f"{out}/summary")
    if v is None:
        return spark.createDataFrame([], S.SUMMARY_SCHEMA)
    return read_version(spark, f"{out}/summary", v, S.SUMMARY_SCHEMA)


def read_archive(spark: SparkSession, out: str) -> DataFrame:
    """The archive with ``hour`` rendered as ``yyyy/MM/dd/HH``."""
    a = spark.read.schema(ARCHIVE_SCHEMA).parquet(f"{out}/archive")
    return a.select(F.translate("hour", "-", "/").alias("hour"), "partition", "offset", "sensorId", "value")


def newest_archived_hour(spark: SparkSession, out: str) -> DataFrame:
    """The dashboard's view: archive rows of the newest event hour only,
    chosen from folder names and read with a pruned scan."""
    return scan_latest_partition(
        spark, f"{out}/archive", "hour", ARCHIVE_SCHEMA,
        order_key=lambda v: [int(part) for part in v.rsplit("-", 3)],  # years may have more than four digits
    )
