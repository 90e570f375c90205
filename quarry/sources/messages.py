"""Message topics as tables and streams.

A topic dump or a live subscription has the columns a message broker
delivers: ``key``, ``value`` (bytes), ``topic``, ``partition``, ``offset``,
``timestamp`` (broker append time) and ``timestampType``. A message is
identified by (topic, partition, offset); a record stored twice under the
same identity is one message.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from quarry.streaming.seen import unseen_messages
from quarry.tables import read_table, stream_table

IDENTITY = ["topic", "partition", "offset"]


def distinct_messages(df: DataFrame, topics: Sequence[str] | None = None) -> DataFrame:
    """Messages of the given topics, each identity once.

    A stored copy repeats its original in every column, so whole-row
    ``distinct`` over the selected columns removes exactly the copies. It is
    a hash aggregate: copies stored close together are dropped before the
    shuffle, and the shuffle on near-unique keys spreads evenly. The topic
    filter reaches the Parquet scan.
    """
    if topics is not None:
        df = df.where(F.col("topic").isin(list(topics)))
    return df.distinct()


def distinct_message_stream(df: DataFrame, topics: Sequence[str] | None = None) -> DataFrame:
    """Streaming form of :func:`distinct_messages`.

    Messages may arrive in any order and any number of batches. Which ones have
    been seen is kept as ranges of offsets (see ``quarry.streaming.seen``).
    """
    if topics is not None:
        df = df.where(F.col("topic").isin(list(topics)))
    return unseen_messages(df)


def read_topics(spark: SparkSession, base: str, table: str, topics: Sequence[str] | None = None,
                columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct messages of ``topics`` from a stored topic dump.

    ``columns`` (besides the identity) narrows what the scan reads and the
    deduplication shuffles.
    """
    df = read_table(spark, base, table)
    if columns is not None:
        keep = list(dict.fromkeys(IDENTITY + list(columns)))
        df = df.select(*keep)
    return distinct_messages(df, topics)


def replay_topics(spark: SparkSession, base: str, table: str, max_files_per_trigger: int | None = None,
                  batch_bytes: int | None = 64 << 30) -> DataFrame:
    """A stored topic dump replayed as a stream, in batches as :func:`stream_table` makes them."""
    return stream_table(spark, base, table, max_files_per_trigger, batch_bytes)


def replay_by_time(messages: DataFrame, path: str, start: Callable[[DataFrame], None], batch_messages: int = 50_000_000) -> None:
    """Replay stored ``messages`` in the order of their broker time, in batches of about ``batch_messages``.

    Stored files are in no order of time, and a stream that drops late rows
    needs one. Messages are laid out in slices of time below ``path``, and each
    slice becomes one batch: it is added to the stream's folder, and ``start``
    is called to process what is new, always with the same checkpoint. Messages
    of the same time stay together.
    """
    spark, at = messages.sparkSession, F.unix_micros("timestamp")
    slices = max(1, ceil(messages.count() / batch_messages))
    bounds = messages.select(F.percentile_approx(at, [i / slices for i in range(1, slices)], 10_000)).first()[0] if slices > 1 else []
    number = sum((F.when(at > bound, 1).otherwise(0) for bound in bounds or []), F.lit(0))
    messages.withColumn("slice", number).write.partitionBy("slice").parquet(f"{path}/slices")
    laid_out = spark.read.schema(StructType([*messages.schema.fields, StructField("slice", IntegerType())])).parquet(f"{path}/slices")
    for i in range(slices):
        laid_out.where(F.col("slice") == i).drop("slice").write.mode("append").parquet(f"{path}/replayed")
        start(spark.readStream.schema(messages.schema).parquet(f"{path}/replayed"))


def subscribe(spark: SparkSession, servers: str, topics: Sequence[str], starting: str = "earliest") -> DataFrame:
    """A live broker subscription with the same columns (needs the Kafka connector)."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting)
        .load()
    )


def payload_text(col: str = "value") -> Column:
    """The message value decoded as UTF-8 text."""
    return F.col(col).cast("string")


def as_messages(df: DataFrame, key: Column, value: Column, topic: str | Column) -> DataFrame:
    """Rows as keyed messages: binary ``key`` and ``value`` plus ``topic``."""
    t = F.lit(topic) if isinstance(topic, str) else topic
    return df.select(
        F.encode(key.cast("string"), "UTF-8").alias("key"),
        F.encode(value.cast("string"), "UTF-8").alias("value"),
        t.alias("topic"),
    )


def publish(messages: DataFrame, servers: str, checkpoint: str, topic: str | None = None):
    """A stream writer that sends ``key``/``value`` messages to a broker (needs
    the Kafka connector). Without ``topic`` each row's ``topic`` column picks
    its destination, as routed messages do. The caller starts the writer."""
    w = (messages.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("checkpointLocation", checkpoint))
    return w.option("topic", topic) if topic else w
