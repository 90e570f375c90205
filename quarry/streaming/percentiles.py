"""Percentiles of each sensor's readings, kept up to date as the telemetry
stream runs.

What is stored for a sensor is a count and one quantile sketch for each
measure. Sketches merge, so each micro-batch adds its own to those of the
version before; their size hardly grows with the readings. Batch ``n`` writes
version ``n``, so a replayed batch replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans import sensors as S
from quarry.sources.messages import distinct_message_stream
from quarry.streaming.runner import run_until_idle
from quarry.streaming.versions import latest_version, merge_version, read_version

STATE_SCHEMA = "sensorId string, reading_count bigint, temperature binary, humidity binary"
PERCENTILES = (50, 95, 99)
ACCURACY = 1000  # sketch size: ranks are then right to about 0.3% of the readings; fewer readings are kept as they are


def sketch_state(valid: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Count and quantile sketches of each sensor's valid readings."""
    return valid.groupBy("sensorId").agg(
        F.count(F.lit(1)).alias("reading_count"),
        *(F.kll_sketch_agg_float(m, accuracy).alias(m) for m in S.MEASURES))


def merge_sketches(old: DataFrame, new: DataFrame) -> DataFrame:
    return old.unionByName(new).groupBy("sensorId").agg(
        F.sum("reading_count").alias("reading_count"), *(F.kll_merge_agg_float(m).alias(m) for m in S.MEASURES))


def percentiles(state: DataFrame) -> DataFrame:
    """One row for each sensor: ``reading_count`` and ``<measure>_p<percentile>``."""
    return state.select("sensorId", "reading_count", *(
        F.kll_sketch_get_quantile_float(m, F.lit(p / 100)).cast("double").alias(f"{m}_p{p}")
        for m in S.MEASURES for p in PERCENTILES))


def process_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Merge one micro-batch into the stored sketches; safe to run again for the same ``batch_id``."""
    valid = S.valid_readings(S.decode_readings(batch))
    merge_version(sketch_state(valid), f"{out}/percentiles", batch_id, STATE_SCHEMA, merge_sketches)


def run_percentile_stream(messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Keep the percentiles below ``out`` up to date with ``messages`` until the stream is idle."""
    writer = distinct_message_stream(messages, [S.TOPIC]).writeStream.option("checkpointLocation", checkpoint)
    run_until_idle(writer.foreachBatch(lambda batch, batch_id: process_batch(batch, batch_id, out)), trigger)


def read_percentiles(spark: SparkSession, out: str) -> DataFrame:
    """The newest stored percentiles (empty before the first batch)."""
    newest = latest_version(spark, f"{out}/percentiles")
    if newest is None:
        return percentiles(spark.createDataFrame([], STATE_SCHEMA))
    return percentiles(read_version(spark, f"{out}/percentiles", newest, STATE_SCHEMA))
