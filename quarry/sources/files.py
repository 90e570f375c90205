"""File sinks and sources beyond a single ``spark.read``/``write`` call."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.operators.cleaning import checked_fields
from quarry.session import MERGE_PARTITIONS, setting

# Avro is built into Spark but, without the external package registered,
# only reachable by the class name of its file format.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


#: Folders with one parent are dealt to at most this many groups of tasks (a hot folder may still be split further).
GROUPS_PER_PARENT = 32

#: On a local disk each checksum file costs a process that sets its permissions. Parquet pages hold checksums of their own.
NO_CHECKSUM_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], mode: str = "overwrite", fmt: str = "parquet") -> None:
    """One folder per value of ``by``.

    Rows are first rebalanced on the partition columns, so each folder is
    written by few tasks (few files), while AQE splits a hot folder's rows
    over several tasks instead of sending them all to one.

    Many small folders cost time for each folder, not for each byte. So the
    folders are spread over all shuffle partitions, however little they hold,
    and each is made once and moved into place. Few tasks share a parent
    folder, as each of them has to make its own.
    """
    by = list(by)
    keys = by
    if len(by) > 1:
        keys = [*by[:-1], "__group"]
        df = df.withColumn("__group", F.pmod(F.hash(by[-1]), F.lit(GROUPS_PER_PARENT)))
    options = {"mapreduce.fileoutputcommitter.algorithm.version": "1"}
    if fmt == "parquet":
        options |= NO_CHECKSUM_FILES
    with setting(df.sparkSession, MERGE_PARTITIONS, "false"):
        df.hint("rebalance", *keys).drop("__group").write.mode(mode).options(**options).partitionBy(*by).format(fmt).save(path)


def read_partitioned(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What ``write_partitioned`` stored as Parquet; a few tasks for each core list the folders, not one for each folder."""
    tasks = 4 * spark.sparkContext.defaultParallelism
    with setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", str(tasks)):
        return spark.read.schema(schema).parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """CSV with a header line; nulls as empty fields, dates as yyyy-MM-dd."""
    df.write.mode(mode).option("header", "true").csv(path)


def read_csv(spark: SparkSession, path: str, schema: str | None = None, infer: bool = True) -> DataFrame:
    """CSV with a header; declared schema, inferred types, or all strings."""
    reader = spark.read.option("header", "true")
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def copy_as_csv(spark: SparkSession, df: DataFrame, path: str, schema: str) -> DataFrame:
    """Write ``df`` as CSV with a header, read it back, and check the row count."""
    write_csv(df, path)
    back = read_csv(spark, path, schema=schema)
    expected, got = df.count(), back.count()
    if expected != got:
        raise RuntimeError(f"CSV copy at {path} holds {got} rows, expected {expected}")
    return back


def write_avro(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).format(AVRO_FORMAT).save(path)


def read_avro(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    reader = spark.read.format(AVRO_FORMAT)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def load_delimited(lines: DataFrame, path: str, schema: str, line: str = "line", sep: str = ",") -> DataFrame:
    """Load text lines into a typed table below ``path`` and return it.

    Lines that don't fit ``schema`` go to ``path``/outcome=quarantine as they
    are; one pass writes both (see ``quarry.operators.cleaning.checked_fields``).
    """
    fits, fields = checked_fields(line, schema, sep)
    names = StructType.fromDDL(schema).fieldNames()
    checked = lines.select(F.when(~fits, F.col(line)).alias("rejected"), *fields, F.when(fits, "loaded").otherwise("quarantine").alias("outcome"))
    checked.write.partitionBy("outcome").parquet(path)
    return lines.sparkSession.read.schema(f"{schema}, rejected string, outcome string").parquet(path).where(
        "outcome = 'loaded'").select(*names)


def write_text_lines(df: DataFrame, path: str, line: str = "line", mode: str = "overwrite") -> None:
    """One text line per row, in the DataFrame's order."""
    df.select(F.col(line).alias("value")).write.mode(mode).text(path)


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of the top ``column=value`` folder level, from one directory
    listing (no file is opened and no deeper level is listed)."""
    from urllib.parse import unquote  # folder names escape special characters as %XX

    key = f"{column}="
    return sorted(unquote(name[len(key):]) for name in list_folders(spark, path) if name.startswith(key))


def scan_latest_partition(
    spark: SparkSession, path: str, column: str, schema: str, order_key=None
) -> DataFrame:
    """Rows of the newest ``column`` folder only; no rows when nothing is there.
    The folder of rows without a value is never the newest.

    The newest value comes from the folder listing, then a partition filter
    prunes the scan to that one folder. ``order_key`` maps a folder value to
    a sortable key when text order is not time order.
    """
    values = [v for v in partition_values(spark, path, column) if v != "__HIVE_DEFAULT_PARTITION__"]
    if not values:
        return spark.createDataFrame([], schema)
    newest = max(values, key=order_key) if order_key else max(values)
    df = spark.read.schema(schema).parquet(path)
    return df.where(F.col(column) == F.lit(newest).cast(df.schema[column].dataType))


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append rows to a database table; Spark creates the table if missing."""
    df.write.mode("append").jdbc(url, table, properties=properties or {})


def jdbc_read(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 4,
    properties: dict | None = None,
) -> DataFrame:
    """Read a database table, split into range reads on a numeric column.

    Filters applied to the result are pushed into the database queries.
    """
    props = properties or {}
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=lower, upperBound=upper,
        numPartitions=partitions, properties=props,
    )


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())
