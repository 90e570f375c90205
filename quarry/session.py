"""Session helpers: time zone, settings and shared work folders."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Whether Spark merges shuffle partitions of few bytes into fewer tasks, however much work each row is.
MERGE_PARTITIONS = "spark.sql.adaptive.coalescePartitions.enabled"


def use_utc(spark: SparkSession) -> None:
    """All times in this library are UTC; pin the session time zone."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Meanwhile, the session setting ``key`` is ``value``."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def use_state_on_disk(spark: SparkSession) -> None:
    """Keep what streams remember in RocksDB instead of in the executors' memory."""
    provider = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", provider)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system (HDFS, object store).
    Only a local-mode session without the setting gets a fresh temporary
    folder of its own, which is then also registered as checkpoint folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        base = tempfile.mkdtemp(prefix="quarry-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one job run.

    Outputs written here outlive the lazy DataFrames that read them back.
    """
    return f"{shared_dir(spark)}/quarry-work/{name}-{uuid.uuid4().hex[:12]}"
