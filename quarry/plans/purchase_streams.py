"""Purchase streams: ten-second transaction totals and order enrichment.

Both replay the topic dump as a stream with a checkpoint and return what
their sinks stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import millis_to_timestamp
from quarry.session import use_state_on_disk, use_utc, work_dir
from quarry.sources.messages import distinct_message_stream, payload_text, replay_by_time, replay_topics
from quarry.streaming.runner import run_until_idle
from quarry.tables import read_table

TRANSACTION = "transactionId string, userId string, amount bigint, eventTime bigint"
ORDER = "orderId string, userId string, orderAmount double"
WINDOW_UPDATES_SCHEMA = "window_start timestamp, window_end timestamp, total_amount bigint, batch_id bigint"
ENRICHED_ORDER_SCHEMA = ("`partition` int, `offset` bigint, orderId string, userId string, orderAmount double, "
                         "userName string, userEmail string")


def window_totals(transactions: DataFrame, size: str = "10 seconds", delay: str = "10 seconds") -> DataFrame:
    """Total amount per tumbling event-time window, late rows dropped.

    Windows are half-open and epoch-aligned. The watermark trails the newest
    event time by ``delay``; it bounds both the deduplication of stored
    copies (a copy has the same event time) and the window state, and rows
    behind it are dropped as late.
    """
    t = transactions.where(F.col("event_time").isNotNull()) \
        .withWatermark("event_time", delay) \
        .dropDuplicates(["topic", "partition", "offset", "event_time"])
    agg = t.groupBy(F.window("event_time", size)).agg(F.sum("amount").alias("total_amount"))
    return agg.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "total_amount")


def decoded_transactions(messages: DataFrame) -> DataFrame:
    p = F.from_json(payload_text(), TRANSACTION)
    return messages.select("topic", "partition", "offset", p.alias("p")).select(
        "topic", "partition", "offset", "p.amount", millis_to_timestamp(F.col("p.eventTime")).alias("event_time"))


def run_window_updates(spark: SparkSession, base: str, out: str, trigger: dict | None = None, batch_messages: int = 50_000_000) -> None:
    """Emit the changed windows of each batch (update mode) into batch-id folders.

    Batches follow each other in broker time, so that only messages behind the
    watermark are late, whatever order the stored files are in.
    """
    use_utc(spark)
    use_state_on_disk(spark)

    def batch(df: DataFrame, batch_id: int) -> None:
        df.where(F.col("total_amount").isNotNull()).withColumn("batch_id", F.lit(batch_id).cast("bigint")) \
            .write.mode("overwrite").parquet(f"{out}/updates/batch_id={batch_id}")

    def start(messages: DataFrame) -> None:
        totals = window_totals(decoded_transactions(messages))
        run_until_idle(totals.writeStream.outputMode("update").option("checkpointLocation", f"{out}/_checkpoint").foreachBatch(batch), trigger)

    stored = read_table(spark, base, "topic_messages").where(F.col("topic") == "transactions")
    replay_by_time(stored.select("topic", "partition", "offset", "timestamp", "value"), f"{out}/messages", start, batch_messages)


def _read_updates(spark, out):
    from quarry.sources.files import path_exists

    if not path_exists(spark, f"{out}/updates"):
        return spark.createDataFrame([], WINDOW_UPDATES_SCHEMA)
    return spark.read.schema(WINDOW_UPDATES_SCHEMA).parquet(f"{out}/updates")


def transaction_window_updates(spark: SparkSession, base: str) -> DataFrame:
    """Every per-batch update of the window totals, with its batch id."""
    out = work_dir(spark, "transaction_windows")
    run_window_updates(spark, base, out)
    return _read_updates(spark, out)


def transaction_window_totals(spark: SparkSession, base: str) -> DataFrame:
    """Final total per ten-second window: each window's latest update."""
    out = work_dir(spark, "transaction_windows")
    run_window_updates(spark, base, out)
    u = _read_updates(spark, out)
    latest = u.groupBy("window_start").agg(F.max_by(F.struct("window_end", "total_amount"), "batch_id").alias("w"))
    return latest.select("window_start", "w.window_end", "w.total_amount")


def enrich_orders(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Orders with the name and e-mail of the user whose decimal id equals
    ``userId`` exactly; unknown users give nulls."""
    u = users.select(F.col("id").cast("string").alias("__uid"), F.col("name").alias("userName"),
                     F.col("email").alias("userEmail"))
    return orders.join(u, F.col("userId") == F.col("__uid"), "left").drop("__uid")


def run_order_enrichment(spark: SparkSession, base: str, out: str, trigger: dict | None = None) -> None:
    """Stream orders, enrich them and append JSON files with a checkpoint
    (a live deployment runs it on ``{"processingTime": "30 seconds"}``)."""
    use_utc(spark)
    msgs = distinct_message_stream(replay_topics(spark, base, "topic_messages"), ["orders"])
    p = F.from_json(payload_text(), ORDER)
    orders = msgs.select("partition", "offset", p.alias("p")).select("partition", "offset", "p.*")
    enriched = enrich_orders(orders, read_table(spark, base, "users"))
    w = enriched.writeStream.format("json").outputMode("append") \
        .option("checkpointLocation", f"{out}/_checkpoint").option("path", f"{out}/data")
    run_until_idle(w, trigger)


def order_stream_enrichment(spark: SparkSession, base: str) -> DataFrame:
    """Enriched orders as appended by the stream, read back."""
    out = work_dir(spark, "order_enrichment")
    run_order_enrichment(spark, base, out)
    return spark.read.schema(ENRICHED_ORDER_SCHEMA).json(f"{out}/data")


# ---------------------------------------------------------------- the same results in SQL (DuckDB dialect), checked by the tests

ORDER_STREAM_ENRICHMENT_SQL = """
WITH msgs AS (SELECT DISTINCT topic, "partition", "offset", value FROM topic_messages WHERE topic = 'orders'),
o AS (SELECT "partition", "offset", decode(value) AS v,
        CASE WHEN json_valid(decode(value)) THEN json_type(decode(value)) = 'OBJECT' ELSE false END AS ok FROM msgs),
p AS (SELECT "partition", "offset",
        CASE WHEN ok THEN json_extract_string(v, '$.orderId') END AS orderId,
        CASE WHEN ok THEN json_extract_string(v, '$.userId') END AS userId,
        CASE WHEN ok THEN TRY_CAST(json_extract(v, '$.orderAmount') AS DOUBLE) END AS orderAmount FROM o)
SELECT p."partition", p."offset", p.orderId, p.userId, p.orderAmount, u.name AS userName, u.email AS userEmail
FROM p LEFT JOIN users u ON CAST(u.id AS VARCHAR) = p.userId
"""
