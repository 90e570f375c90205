"""Sensor telemetry: decode proto3 readings, validate, summarize, archive.

A reading is the proto3 message (1 sensorId, 2 timestamp as epoch
milliseconds text, 3 temperature float, 4 humidity float). It is valid when
it decodes, names a sensor, carries an all-digit timestamp and both
measures lie in their closed ranges (NaN fails). The message key is ignored.

Summaries are kept as sums, counts and extremes so that partial summaries
merge exactly; means are derived when a summary is published.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import protobuf
from quarry.functions.dates import hour_label, hour_start, millis_to_timestamp, previous_hour_label
from quarry.operators.aggregates import ratio
from quarry.operators.cleaning import filter_text, in_ranges
from quarry.operators.windows import silent_periods
from quarry.session import use_utc, work_dir
from quarry.sources.messages import read_topics
from quarry.tables import read_table

TOPIC = "sensor-readings"
# proto3 reading: field name (ours), field number, wire kind
READING_FIELDS = [("sensorId", 1, "string"), ("event_ms", 2, "string"),
                  ("temperature", 3, "float"), ("humidity", 4, "float")]
RANGES = {"temperature": (-50.0, 150.0), "humidity": (0.0, 100.0)}
MEASURES = ["temperature", "humidity"]
SUMMARY_SCHEMA = (
    "sensorId string, avgTemperature double, avgHumidity double, minTemperature float, "
    "maxTemperature float, minHumidity float, maxHumidity float, weight bigint"
)
SUMMARY_COLUMNS = [c.split()[0] for c in SUMMARY_SCHEMA.split(", ")]
CHECKED_SCHEMA = ("`partition` int, `offset` bigint, sensorId string, event_time timestamp, temperature float, "
                  "humidity float, outcome string")
READING_COLUMNS = ["partition", "offset", "sensorId", "event_time", "temperature", "humidity"]


# ---------------------------------------------------------------- decoding

def decode_readings(messages: DataFrame) -> DataFrame:
    """Decode message values into reading columns plus ``reason``.

    ``reason`` is null for a valid reading, else the first failed check:
    undecodable, missing_sensor, bad_timestamp, temperature_range,
    humidity_range. Only the needed message columns enter Python.
    """
    m = messages.select("topic", "partition", "offset", F.col("timestamp").alias("broker_time"), "value")
    d = protobuf.decode(m, READING_FIELDS, "value", "decoded")
    digits = F.col("event_ms").rlike(r"^[0-9]+\z")
    reason = (
        F.when(~F.col("decoded"), "undecodable")
        .when(F.col("sensorId") == "", "missing_sensor")
        .when(~digits, "bad_timestamp")
        .when(~in_ranges({"temperature": RANGES["temperature"]}), "temperature_range")
        .when(~in_ranges({"humidity": RANGES["humidity"]}), "humidity_range")
    )
    event_time = F.when(digits, millis_to_timestamp(F.col("event_ms").try_cast("bigint")))
    return d.withColumn("event_time", event_time).withColumn("reason", reason)


def counted_readings(decoded: DataFrame) -> DataFrame:
    """Readings that decode with a sensor and a numeric timestamp, with an
    ``anomaly`` flag for measures outside their ranges (NaN included)."""
    c = decoded.where(F.col("decoded") & (F.col("sensorId") != "") & F.col("event_ms").rlike(r"^[0-9]+\z"))
    return c.withColumn("anomaly", ~in_ranges(RANGES))


def valid_readings(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNull())


def readings(spark: SparkSession, base: str, arrived: Column | None = None) -> DataFrame:
    """Decoded sensor messages of a stored topic dump, with reasons.

    ``arrived`` picks messages by their broker ``timestamp`` before they are decoded."""
    use_utc(spark)
    messages = read_topics(spark, base, "sensor_messages", [TOPIC], ["timestamp", "value"])
    return decode_readings(messages if arrived is None else messages.where(arrived))


# ---------------------------------------------------------------- summaries

def summary_state(valid: DataFrame, keys: Sequence[str] = ("sensorId",)) -> DataFrame:
    """Mergeable per-key state: sums, extremes and the reading count."""
    return valid.groupBy(*keys).agg(
        F.sum(F.col("temperature").cast("double")).alias("sumTemperature"),
        F.sum(F.col("humidity").cast("double")).alias("sumHumidity"),
        F.min("temperature").alias("minTemperature"), F.max("temperature").alias("maxTemperature"),
        F.min("humidity").alias("minHumidity"), F.max("humidity").alias("maxHumidity"),
        F.count(F.lit(1)).alias("weight"),
    )


def merge_states(old: DataFrame, new: DataFrame, keys: Sequence[str] = ("sensorId",)) -> DataFrame:
    """Combine two states: sums and counts add, extremes take the least and
    greatest; a key on one side only keeps its row. Associative and
    commutative, so any split of the input merges to the same state."""
    both = old.unionByName(new)
    return both.groupBy(*keys).agg(
        F.sum("sumTemperature").alias("sumTemperature"), F.sum("sumHumidity").alias("sumHumidity"),
        F.min("minTemperature").alias("minTemperature"), F.max("maxTemperature").alias("maxTemperature"),
        F.min("minHumidity").alias("minHumidity"), F.max("maxHumidity").alias("maxHumidity"),
        F.sum("weight").cast("bigint").alias("weight"),
    )


def publish(state: DataFrame, keys: Sequence[str] = ("sensorId",)) -> DataFrame:
    """Public summary: means as doubles, float extremes, weight."""
    return state.select(
        *keys,
        ratio(F.col("sumTemperature"), F.col("weight")).alias("avgTemperature"),
        ratio(F.col("sumHumidity"), F.col("weight")).alias("avgHumidity"),
        "minTemperature", "maxTemperature", "minHumidity", "maxHumidity", "weight",
    )


def _weighted_mean(a1: Column, w1: Column, a2: Column, w2: Column) -> Column:
    """Weighted mean that skips a null side."""
    both = (a1 * w1 + a2 * w2) / (w1 + w2)
    return F.when(a1.isNull() | w1.isNull(), a2).when(a2.isNull() | w2.isNull(), a1).otherwise(both)


def merge_published(old: DataFrame, new: DataFrame, key: str = "sensorId") -> DataFrame:
    """Merge two published summaries row-wise: weighted means, least, greatest
    and summed weights, skipping null or missing sides (a full outer join on
    the key, one row per key on each side)."""
    o, n = old.alias("o"), new.alias("n")
    j = o.join(n, F.col(f"o.{key}") == F.col(f"n.{key}"), "full")
    w1, w2 = F.col("o.weight"), F.col("n.weight")

    def pick(fn, c):
        return fn(F.col(f"o.{c}"), F.col(f"n.{c}"))  # least/greatest skip nulls

    return j.select(
        F.coalesce(F.col(f"o.{key}"), F.col(f"n.{key}")).alias(key),
        _weighted_mean(F.col("o.avgTemperature"), w1, F.col("n.avgTemperature"), w2).alias("avgTemperature"),
        _weighted_mean(F.col("o.avgHumidity"), w1, F.col("n.avgHumidity"), w2).alias("avgHumidity"),
        pick(F.least, "minTemperature").alias("minTemperature"),
        pick(F.greatest, "maxTemperature").alias("maxTemperature"),
        pick(F.least, "minHumidity").alias("minHumidity"),
        pick(F.greatest, "maxHumidity").alias("maxHumidity"),
        (F.coalesce(w1, F.lit(0)) + F.coalesce(w2, F.lit(0))).cast("bigint").alias("weight"),
    )


def summarize(valid: DataFrame, keys: Sequence[str] = ("sensorId",)) -> DataFrame:
    return publish(summary_state(valid, keys), keys)


# ---------------------------------------------------------------- batch jobs

def sensor_decode_validate(spark: SparkSession, base: str) -> DataFrame:
    """Valid readings; invalid messages go, with their reason, to a
    dead-letter folder. Messages are decoded once: one write holds both
    outcomes, each in its own folder."""
    out = work_dir(spark, "sensor_checked")
    d = readings(spark, base).withColumn(
        "outcome", F.when(F.col("reason").isNull(), "valid").otherwise("dead_letter"))
    payload = F.when(F.col("outcome") == "dead_letter", F.col("value"))  # kept with dead letters only
    d.select("topic", "partition", "offset", payload.alias("value"), *READING_COLUMNS[2:], "reason", "outcome") \
        .write.mode("overwrite").partitionBy("outcome").parquet(out)
    back = spark.read.schema(CHECKED_SCHEMA).parquet(out)
    return back.where(F.col("outcome") == "valid").select(*READING_COLUMNS)


def sensor_invalid_messages(spark: SparkSession, base: str) -> DataFrame:
    """Messages that fail decoding or validation, with the first reason."""
    d = readings(spark, base)
    return d.where(F.col("reason").isNotNull()).select("partition", "offset", "sensorId", "reason")


def sensor_hourly_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor and UTC event hour: means, extremes and count."""
    v = valid_readings(readings(spark, base)).withColumn("hour", hour_start(F.col("event_time")))
    return summarize(v, ["sensorId", "hour"])


def latest_hour(valid: DataFrame) -> DataFrame:
    """Valid readings of the newest event hour only (compared as times)."""
    newest = valid.select(F.max(hour_start(F.col("event_time")))).scalar()
    return valid.where((F.col("event_time") >= newest) & (F.col("event_time") < newest + F.expr("INTERVAL 1 HOUR")))


def sensor_latest_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """The valid readings of the newest event hour.

    Finding the newest hour and selecting its rows are two passes; the
    decoded readings are checkpointed once (to the shared checkpoint folder)
    so the second pass scans stored columns instead of decoding again.
    """
    valid = valid_readings(readings(spark, base)).select(*READING_COLUMNS).checkpoint(eager=True)
    return latest_hour(valid)


def sensor_dashboard_lookup(spark: SparkSession, base: str, sensor: str = "sensor-7") -> DataFrame:
    """The summary of one sensor, served as JSON objects (read back)."""
    v = valid_readings(readings(spark, base)).where(F.col("sensorId") == sensor)
    out = work_dir(spark, "sensor_lookup")
    summarize(v).write.mode("overwrite").json(out)
    return spark.read.schema(SUMMARY_SCHEMA).json(out)


def sensor_anomaly_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor: decoded readings and those failing the range check."""
    c = counted_readings(readings(spark, base))
    return c.groupBy("sensorId").agg(
        F.count(F.lit(1)).alias("reading_count"), F.count_if("anomaly").alias("anomaly_count"))


def sensor_hourly_anomaly_rate(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC event hour: readings, anomalies, their share, distinct sensors.

    Counted per (hour, sensor) first, so the distinct count is a plain count
    of pre-aggregated rows instead of a second distinct aggregation.
    """
    c = counted_readings(readings(spark, base)).withColumn("hour", hour_start(F.col("event_time")))
    per = c.groupBy("hour", "sensorId").agg(F.count(F.lit(1)).alias("n"), F.count_if("anomaly").alias("a"))
    return per.groupBy("hour").agg(
        F.sum("n").alias("readings"), F.sum("a").alias("anomalies"), F.count(F.lit(1)).alias("sensors"),
    ).select("hour", "readings", "anomalies", ratio(F.col("anomalies"), F.col("readings")).alias("anomaly_rate"),
             "sensors")


def sensor_outages(spark: SparkSession, base: str, limit_minutes: int = 60, as_of: str = "2024-03-11 00:00:00") -> DataFrame:
    """Periods of more than ``limit_minutes`` in which a sensor sent nothing, those still going on at ``as_of`` included.

    Readings out of range count: their sensor is alive. Stored copies of a
    message have its event time, so they need not be removed.
    """
    use_utc(spark)
    messages = read_table(spark, base, "sensor_messages").where(F.col("topic") == TOPIC)
    alive = counted_readings(protobuf.decode(messages.select("value"), READING_FIELDS, "value", "decoded"))
    until = int(datetime.fromisoformat(f"{as_of}+00:00").timestamp() * 1000)
    found = silent_periods(alive.select("sensorId", F.col("event_ms").try_cast("bigint").alias("ms")), "sensorId", "ms",
                           limit_minutes * 60_000, until)
    return found.select(
        "sensorId", F.timestamp_millis("last").alias("last_seen"), F.timestamp_millis("next").alias("resumed_at"),
        (F.coalesce("next", F.lit(until)) - F.col("last")).alias("silent_ms"))


def sensor_dead_letter_summary(spark: SparkSession, base: str) -> DataFrame:
    """Invalid messages per UTC broker day and reason, with the sensors they
    name (undecodable payloads name none): where bad producers show up."""
    d = readings(spark, base).where(F.col("reason").isNotNull())
    d = d.withColumn("day", F.to_date("broker_time"))
    return d.groupBy("day", "reason").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct(F.when(F.col("sensorId") != "", F.col("sensorId"))).alias("sensors"))


def retention_plan(hours: DataFrame, hour_col: str, as_of: str, keep_days: int) -> DataFrame:
    """Mark hours whose end lies at or before ``as_of - keep_days`` as expired.

    Only marks; deleting is a separate, explicit step.
    """
    cutoff = F.to_timestamp(F.lit(as_of)) - F.expr(f"INTERVAL {int(keep_days)} DAYS")
    return hours.withColumn("expired", (F.col(hour_col) + F.expr("INTERVAL 1 HOUR")) <= cutoff)


def sensor_retention_plan(spark: SparkSession, base: str, as_of: str = "2024-03-11 06:00:00", keep_days: int = 7) -> DataFrame:
    """Event hours with valid readings, their counts and whether they expired."""
    v = valid_readings(readings(spark, base)).withColumn("hour", hour_start(F.col("event_time")))
    hours = v.groupBy("hour").agg(F.count(F.lit(1)).alias("reading_count"))
    return retention_plan(hours, "hour", as_of, keep_days)


def paginate(df: DataFrame, order_by: Sequence[Column], page: int, size: int) -> DataFrame:
    """Rows ``(page-1)*size+1 .. page*size`` of a total order, with
    ``page_count = ceil(rows / size)``. The page is a bounded top-n; the
    count is one aggregate attached as a scalar subquery, so ``df`` is
    evaluated twice: page over a stored (small) table, not a raw scan."""
    total = df.select(F.count(F.lit(1))).scalar()
    rows = df.orderBy(*order_by).offset((page - 1) * size).limit(size)
    return rows.withColumn("page_count", F.ceil(total / F.lit(size)).cast("int"))


def sensor_table_page(spark: SparkSession, base: str, prefix: str = "SENSOR-1", page: int = 2, size: int = 10) -> DataFrame:
    """One page of the sensor summary filtered by an id prefix (any case).

    As on the dashboard, the summary is published first (one row per
    sensor) and the page and its page count are read from it, so the
    messages are decoded once.
    """
    out = work_dir(spark, "sensor_summary")
    summarize(valid_readings(readings(spark, base))).write.mode("overwrite").parquet(out)
    s = filter_text(spark.read.schema(SUMMARY_SCHEMA).parquet(out), "sensorId", prefix, mode="prefix", ignore_case=True)
    s = s.select("sensorId", "avgTemperature", "avgHumidity", "weight")
    return paginate(s, [F.col("sensorId").asc()], page, size)


def sensor_reading_labels(spark: SparkSession, base: str) -> DataFrame:
    """Each valid reading's event time as text and its archive hour labels."""
    v = valid_readings(readings(spark, base))
    return v.select(
        "partition", "offset",
        F.concat(F.date_format("event_time", "yyyy-MM-dd HH:mm:ss"), F.lit(" UTC")).alias("time_text"),
        hour_label(F.col("event_time")).alias("hour_label"),
        previous_hour_label(F.col("event_time")).alias("previous_hour_label"),
    )


def summary_messages(summary: DataFrame, topic: str = "sensor-summary") -> DataFrame:
    """One keyed JSON message per summary row."""
    body = F.to_json(F.struct(*[F.col(c) for c in SUMMARY_COLUMNS]))
    return summary.select(
        F.encode(F.col("sensorId"), "UTF-8").alias("key"), F.encode(body, "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
    )


def sensor_summary_publish(spark: SparkSession, base: str) -> DataFrame:
    """The per-sensor summary as keyed JSON messages."""
    return summary_messages(summarize(valid_readings(readings(spark, base))))
