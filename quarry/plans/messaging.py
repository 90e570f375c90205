"""Service messages: routing by type, topic fan-in, reminder decoding,
dead letters, notification schedules, notice texts and message keys.

Stream jobs replay the topic dump through Structured Streaming with a
checkpoint and a file sink (one folder per destination topic stands in for
the broker) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import payloads as J
from quarry.functions.dates import millis_text, millis_to_timestamp
from quarry.functions.text import message_key
from quarry.session import use_utc, work_dir
from quarry.sources.messages import distinct_message_stream, payload_text, read_topics, replay_topics
from quarry.streaming.runner import run_until_idle

ROUTES = {"NetworkMessage": "network-message", "CloudMessage": "cloud-message", "AppMessage": "app-message"}
DEAD_LETTER = "dead-letter"
REMINDER_TOPICS = ["equipment-reminder", "meeting-reminder"]
REMINDER_FIELDS = {
    "equipment": {"equipmentId": "int", "equipmentName": "string", "userId": "int", "allocatedDate": "int",
                  "returnDate": "int", "email": "string", "condition": "string"},
    "meeting": {"meetingId": "int", "name": "string", "userId": "int", "startTime": "int", "endTime": "int",
                "isReminderSent": "bool", "email": "string"},
}
ROUTED_SCHEMA = "`partition` int, `offset` bigint, key binary, value binary, destination string, error string"
FAN_IN_SCHEMA = ("source_topic string, source_partition int, source_offset bigint, key binary, value binary, "
                 "topic string")
REMINDER_SCHEMA = ("`partition` int, `offset` bigint, topic string, kind string, item_id bigint, name string, "
                   "user_id bigint, start_ms bigint, end_ms bigint, email string, broker_time timestamp")
DEAD_SCHEMA = "topic string, `partition` int, `offset` bigint, value binary, error string"


# ---------------------------------------------------------------- routing

def route(messages: DataFrame) -> DataFrame:
    """Destination topic from the message type; dead letters get an error."""
    v = J.parse(messages, payload_text())
    mtype = F.when(J.has_field(v, "messageType", "string"), F.try_variant_get(v, "$.messageType", "string"))
    dest = F.lit(DEAD_LETTER)
    for t, topic in reversed(list(ROUTES.items())):
        dest = F.when(mtype == t, F.lit(topic)).otherwise(dest)
    error = F.when(~J.is_object(v), "malformed").when(dest == DEAD_LETTER, "unknown_type")
    return messages.select("partition", "offset", "key", "value", dest.alias("destination"), error.alias("error"))


def _stream_to_folder(df: DataFrame, out: str, partition_by: list[str] | None = None,
                      trigger: dict | None = None, fmt: str = "parquet") -> None:
    w = df.writeStream.format(fmt).option("checkpointLocation", f"{out}/_checkpoint").option("path", f"{out}/data")
    if partition_by:
        w = w.partitionBy(*partition_by)
    run_until_idle(w, trigger)


def message_routing(spark: SparkSession, base: str) -> DataFrame:
    """Route the inbound topic; one output folder per destination topic."""
    use_utc(spark)
    out = work_dir(spark, "message_routing")
    s = distinct_message_stream(replay_topics(spark, base, "topic_messages"), ["inbound-messages"])
    _stream_to_folder(route(s), out, ["destination"])
    return spark.read.schema(ROUTED_SCHEMA).parquet(f"{out}/data")


def fan_in(messages: DataFrame, topic: str) -> DataFrame:
    """Messages of several topics as one topic, keeping every message, key and duplicate payload."""
    return messages.select(
        F.col("topic").alias("source_topic"), F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"), "key", "value", F.lit(topic).alias("topic"))


def message_fan_in(spark: SparkSession, base: str) -> DataFrame:
    """The network, cloud and app topics merged into 'all-messages'."""
    use_utc(spark)
    out = work_dir(spark, "message_fan_in")
    s = distinct_message_stream(replay_topics(spark, base, "topic_messages"), list(ROUTES.values()))
    _stream_to_folder(fan_in(s, "all-messages"), out)
    return spark.read.schema(FAN_IN_SCHEMA).parquet(f"{out}/data")


# ---------------------------------------------------------------- reminders

def decode_reminders(messages: DataFrame) -> DataFrame:
    """Typed reminder columns plus ``error`` (null when valid): malformed,
    unknown_type or incomplete, checked in that order."""
    v = J.parse(messages, payload_text())
    mtype = F.when(J.has_field(v, "messageType", "string"), F.try_variant_get(v, "$.messageType", "string"))
    eq, mt = REMINDER_FIELDS["equipment"], REMINDER_FIELDS["meeting"]
    is_eq, is_mt = mtype == "equipment", mtype == "meeting"
    error = (F.when(~J.is_object(v), "malformed")
             .when(~F.coalesce(is_eq | is_mt, F.lit(False)), "unknown_type")
             .when(is_eq & ~J.complete(v, eq), "incomplete")
             .when(is_mt & ~J.complete(v, mt), "incomplete"))

    def pick(eq_field, mt_field, kind):
        return F.when(is_eq, J.field(v, eq_field, kind)).otherwise(J.field(v, mt_field, kind))

    return messages.select(
        "partition", "offset", "topic", "value", F.col("timestamp").alias("broker_time"),
        mtype.alias("kind"), pick("equipmentId", "meetingId", "int").alias("item_id"),
        pick("equipmentName", "name", "string").alias("name"), J.field(v, "userId", "int").alias("user_id"),
        pick("allocatedDate", "startTime", "int").alias("start_ms"),
        pick("returnDate", "endTime", "int").alias("end_ms"), J.field(v, "email", "string").alias("email"),
        error.alias("error"))


def notifications(reminders: DataFrame) -> DataFrame:
    """Each valid reminder's notifications as separate rows with due times:
    equipment_return at the return date; meeting_scheduled on arrival and
    meeting_start one minute before the start."""
    eq = F.array(F.struct(F.lit("equipment_return").alias("notification"),
                          millis_to_timestamp(F.col("end_ms")).alias("due_at")))
    mt = F.array(
        F.struct(F.lit("meeting_scheduled").alias("notification"), F.col("broker_time").alias("due_at")),
        F.struct(F.lit("meeting_start").alias("notification"),
                 millis_to_timestamp(F.col("start_ms") - 60_000).alias("due_at")))
    n = reminders.select("topic", "partition", "offset", "user_id", "email",
                         F.explode(F.when(F.col("kind") == "equipment", eq).otherwise(mt)).alias("n"))
    return n.select("topic", "partition", "offset", "n.notification", "n.due_at", "user_id", "email")


def run_reminder_stream(spark: SparkSession, base: str, out: str, trigger: dict | None = None) -> None:
    """Consume both reminder topics from the start with a checkpoint; per
    batch, write valid reminders, dead letters and notifications into
    batch-id folders (a replayed batch overwrites its own folders)."""
    use_utc(spark)
    s = distinct_message_stream(replay_topics(spark, base, "topic_messages"), REMINDER_TOPICS)

    def batch(df: DataFrame, batch_id: int) -> None:
        d = decode_reminders(df).persist()
        try:
            if d.count() == 0:  # fills the cache; an empty batch writes nothing
                return
            d.where(F.col("error").isNotNull()).select("topic", "partition", "offset", "value", "error") \
                .write.mode("overwrite").parquet(f"{out}/dead_letter/batch_id={batch_id}")
            ok = d.where(F.col("error").isNull()).drop("value", "error")
            ok.write.mode("overwrite").parquet(f"{out}/reminders/batch_id={batch_id}")
            notifications(ok).write.mode("overwrite").parquet(f"{out}/notifications/batch_id={batch_id}")
        finally:
            d.unpersist()

    w = s.writeStream.option("checkpointLocation", f"{out}/_checkpoint").foreachBatch(batch)
    run_until_idle(w, trigger)


def _reminder_outputs(spark, base):
    out = work_dir(spark, "reminders")
    run_reminder_stream(spark, base, out)
    return out


def _read_or_empty(spark, path, schema):
    from quarry.sources.files import path_exists

    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def reminder_decode(spark: SparkSession, base: str) -> DataFrame:
    """Valid equipment and meeting reminders as one typed table."""
    out = _reminder_outputs(spark, base)
    r = _read_or_empty(spark, f"{out}/reminders", REMINDER_SCHEMA)
    return r.select("partition", "offset", "topic", "kind", "item_id", "name", "user_id", "start_ms", "end_ms", "email")


def reminder_dead_letters(spark: SparkSession, base: str) -> DataFrame:
    """Reminder messages that cannot be decoded, with the reason."""
    out = _reminder_outputs(spark, base)
    return _read_or_empty(spark, f"{out}/dead_letter", DEAD_SCHEMA).select("topic", "partition", "offset", "value", "error")


def reminder_schedule(spark: SparkSession, base: str, as_of: str = "2024-03-11 00:00:00") -> DataFrame:
    """Notifications due at or before ``as_of``."""
    out = _reminder_outputs(spark, base)
    n = _read_or_empty(spark, f"{out}/notifications",
                       "topic string, `partition` int, `offset` bigint, notification string, due_at timestamp, "
                       "user_id bigint, email string")
    return n.where(F.col("due_at") <= F.to_timestamp(F.lit(as_of))).select(
        "topic", "partition", "offset", "notification", "due_at", "user_id", "email")


def _batch_reminders(spark, base, topics=REMINDER_TOPICS):
    use_utc(spark)
    d = decode_reminders(read_topics(spark, base, "topic_messages", topics, ["timestamp", "value"]))
    return d.where(F.col("error").isNull())


def meeting_notice_text(spark: SparkSession, base: str) -> DataFrame:
    """The scheduled-meeting notice of each valid meeting reminder."""
    r = _batch_reminders(spark, base, ["meeting-reminder"]).where(F.col("kind") == "meeting")
    notice = F.concat(
        F.lit("Reminder for meeting "), F.col("name"), F.lit(" scheduled at "), millis_text(F.col("start_ms")),
        F.lit(" | Meeting ID: "), F.col("item_id").cast("string"), F.lit(" | Meeting Name: "), F.col("name"),
        F.lit(" | Email: "), F.col("email"))
    return r.select("partition", "offset", notice.alias("notice"))


def reminder_message_keys(spark: SparkSession, base: str) -> DataFrame:
    """Message key of each valid reminder: kind prefix plus the name with
    spaces made underscores."""
    r = _batch_reminders(spark, base)
    key = F.when(F.col("kind") == "equipment", message_key("equipment_reminder_", F.col("name"))) \
        .otherwise(message_key("meeting_reminder_", F.col("name")))
    return r.select("topic", "partition", "offset", key.alias("message_key"))


# ---------------------------------------------------------------- the same results in SQL (DuckDB dialect), checked by the tests

_MSGS = """msgs AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", key, value FROM topic_messages
         WHERE topic IN ({topics})),
m AS (SELECT *, decode(value) AS v,
         CASE WHEN json_valid(decode(value)) THEN json_type(decode(value)) = 'OBJECT' ELSE false END AS is_obj FROM msgs)"""

MESSAGE_ROUTING_SQL = "WITH " + _MSGS.format(topics="'inbound-messages'") + """,
m2 AS (SELECT * REPLACE (CASE WHEN is_obj THEN v ELSE '{}' END AS v) FROM m)
SELECT "partition", "offset", key, value,
  CASE WHEN NOT is_obj THEN 'dead-letter'
       WHEN json_extract_string(v, '$.messageType') = 'NetworkMessage' AND json_type(v, '$.messageType') = 'VARCHAR' THEN 'network-message'
       WHEN json_extract_string(v, '$.messageType') = 'CloudMessage' AND json_type(v, '$.messageType') = 'VARCHAR' THEN 'cloud-message'
       WHEN json_extract_string(v, '$.messageType') = 'AppMessage' AND json_type(v, '$.messageType') = 'VARCHAR' THEN 'app-message'
       ELSE 'dead-letter' END AS destination,
  CASE WHEN NOT is_obj THEN 'malformed'
       WHEN json_type(v, '$.messageType') = 'VARCHAR'
        AND json_extract_string(v, '$.messageType') IN ('NetworkMessage', 'CloudMessage', 'AppMessage') THEN NULL
       ELSE 'unknown_type' END AS error
FROM m2
"""

MESSAGE_FAN_IN_SQL = """
SELECT DISTINCT topic AS source_topic, "partition" AS source_partition, "offset" AS source_offset, key, value,
       'all-messages' AS topic
FROM topic_messages WHERE topic IN ('network-message', 'cloud-message', 'app-message')
"""

_REMINDERS = "WITH " + _MSGS.format(topics="'equipment-reminder', 'meeting-reminder'") + """,
m2 AS (SELECT * REPLACE (CASE WHEN is_obj THEN v ELSE '{}' END AS v) FROM m),
t AS (SELECT *, CASE WHEN is_obj AND json_type(v, '$.messageType') = 'VARCHAR' THEN json_extract_string(v, '$.messageType') END AS kind
      FROM m2),
c AS (SELECT *, CASE
        WHEN NOT is_obj THEN 'malformed'
        WHEN kind IS NULL OR kind NOT IN ('equipment', 'meeting') THEN 'unknown_type'
        WHEN kind = 'equipment' AND NOT (
          COALESCE(json_type(v, '$.equipmentId') IN ('BIGINT', 'UBIGINT'), false) AND COALESCE(json_type(v, '$.equipmentName') = 'VARCHAR', false)
          AND COALESCE(json_type(v, '$.userId') IN ('BIGINT', 'UBIGINT'), false) AND COALESCE(json_type(v, '$.allocatedDate') IN ('BIGINT', 'UBIGINT'), false)
          AND COALESCE(json_type(v, '$.returnDate') IN ('BIGINT', 'UBIGINT'), false) AND COALESCE(json_type(v, '$.email') = 'VARCHAR', false)
          AND COALESCE(json_type(v, '$.condition') = 'VARCHAR', false)) THEN 'incomplete'
        WHEN kind = 'meeting' AND NOT (
          COALESCE(json_type(v, '$.meetingId') IN ('BIGINT', 'UBIGINT'), false) AND COALESCE(json_type(v, '$.name') = 'VARCHAR', false)
          AND COALESCE(json_type(v, '$.userId') IN ('BIGINT', 'UBIGINT'), false) AND COALESCE(json_type(v, '$.startTime') IN ('BIGINT', 'UBIGINT'), false)
          AND COALESCE(json_type(v, '$.endTime') IN ('BIGINT', 'UBIGINT'), false) AND COALESCE(json_type(v, '$.isReminderSent') = 'BOOLEAN', false)
          AND COALESCE(json_type(v, '$.email') = 'VARCHAR', false)) THEN 'incomplete'
        END AS error FROM t),
ok AS (SELECT "partition", "offset", topic, kind, "timestamp" AS broker_time,
         CAST(json_extract(v, CASE WHEN kind = 'equipment' THEN '$.equipmentId' ELSE '$.meetingId' END) AS BIGINT) AS item_id,
         json_extract_string(v, CASE WHEN kind = 'equipment' THEN '$.equipmentName' ELSE '$.name' END) AS name,
         CAST(json_extract(v, '$.userId') AS BIGINT) AS user_id,
         CAST(json_extract(v, CASE WHEN kind = 'equipment' THEN '$.allocatedDate' ELSE '$.startTime' END) AS BIGINT) AS start_ms,
         CAST(json_extract(v, CASE WHEN kind = 'equipment' THEN '$.returnDate' ELSE '$.endTime' END) AS BIGINT) AS end_ms,
         json_extract_string(v, '$.email') AS email
       FROM c WHERE error IS NULL)"""

REMINDER_DECODE_SQL = _REMINDERS + """
SELECT "partition", "offset", topic, kind, item_id, name, user_id, start_ms, end_ms, email FROM ok
"""

REMINDER_DEAD_LETTERS_SQL = _REMINDERS + """
SELECT topic, "partition", "offset", value, error FROM c WHERE error IS NOT NULL
"""

REMINDER_SCHEDULE_SQL = _REMINDERS + """,
n AS (
  SELECT topic, "partition", "offset", 'equipment_return' AS notification, make_timestamp(end_ms * 1000) AS due_at, user_id, email
  FROM ok WHERE kind = 'equipment'
  UNION ALL
  SELECT topic, "partition", "offset", 'meeting_scheduled', CAST(broker_time AS TIMESTAMP), user_id, email FROM ok WHERE kind = 'meeting'
  UNION ALL
  SELECT topic, "partition", "offset", 'meeting_start', make_timestamp((start_ms - 60000) * 1000), user_id, email
  FROM ok WHERE kind = 'meeting')
SELECT * FROM n WHERE due_at <= TIMESTAMP '2024-03-11 00:00:00'
"""

MEETING_NOTICE_TEXT_SQL = _REMINDERS + """
SELECT "partition", "offset",
  'Reminder for meeting ' || name || ' scheduled at ' || strftime(make_timestamp(start_ms * 1000), '%Y-%m-%d %H:%M:%S')
  || ' UTC | Meeting ID: ' || CAST(item_id AS VARCHAR) || ' | Meeting Name: ' || name || ' | Email: ' || email AS notice
FROM ok WHERE kind = 'meeting' AND topic = 'meeting-reminder'
"""

REMINDER_MESSAGE_KEYS_SQL = _REMINDERS + """
SELECT topic, "partition", "offset",
  CASE WHEN kind = 'equipment' THEN 'equipment_reminder_' ELSE 'meeting_reminder_' END || replace(name, ' ', '_') AS message_key
FROM ok
"""
