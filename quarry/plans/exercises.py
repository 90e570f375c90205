"""Word, character and token counts over documents, and key exercises over
orders: parity filters, grouped lists, expanded counts, buckets and
partition layouts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import code_points, line_tokens, lines
from quarry.operators.aggregates import agg_expand_count, agg_first_n, agg_group_collect
from quarry.operators.cleaning import filter_modulo
from quarry.operators.layout import partition_profile, write_copies
from quarry.session import work_dir
from quarry.tables import read_table


def document_lines(spark: SparkSession, base: str):
    docs = read_table(spark, base, "documents").select("text").where(F.col("text").isNotNull())
    return docs.select(F.explode(lines(F.col("text"))).alias("line"))


def word_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of every space-separated token, case-sensitive.

    Tokens are counted per task before the shuffle, so frequent tokens are
    pre-summed and the shuffle carries one row per distinct token and task.
    """
    tokens = document_lines(spark, base).select(F.explode(line_tokens(F.col("line"))).alias("token"))
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("count"))


def char_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of every character (code point), spaces included."""
    chars = document_lines(spark, base).select(F.explode(code_points(F.col("line"))).alias("character"))
    return chars.groupBy("character").agg(F.count(F.lit(1)).alias("count"))


def token_total(spark: SparkSession, base: str) -> DataFrame:
    """Total tokens, and lines holding at least one token."""
    sizes = document_lines(spark, base).select(F.size(line_tokens(F.col("line"))).alias("n"))
    return sizes.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_tokens"),
                     F.count_if(F.col("n") > 0).alias("lines"))


def _even_orders(spark, base):
    return filter_modulo(read_table(spark, base, "orders"), "o_orderkey", 2, 0)


def even_order_keys(spark: SparkSession, base: str) -> DataFrame:
    """Orders whose key is even (negative keys included)."""
    return _even_orders(spark, base).select("o_orderkey", "o_custkey")


def grouped_values_plus_one(spark: SparkSession, base: str) -> DataFrame:
    """Even order keys grouped by last digit; each group's keys plus one, sorted.

    The whole sorted list is the requested output, so each digit's list is
    built in one task (five groups at most).
    """
    e = _even_orders(spark, base).withColumn("digit", F.pmod("o_orderkey", F.lit(10)).cast("int"))
    return agg_group_collect(e, ["digit"], F.col("o_orderkey") + 1, "values")


def expanded_key_counts(spark: SparkSession, base: str) -> DataFrame:
    """Each even key k emits k and k+1; count every emitted value."""
    e = _even_orders(spark, base)
    return agg_expand_count(e, [F.col("o_orderkey"), F.col("o_orderkey") + 1], "value")


def bucket_profile(spark: SparkSession, base: str, buckets: int = 4, n: int = 5) -> DataFrame:
    """Row count and the ``n`` smallest keys of each key-derived bucket."""
    o = read_table(spark, base, "orders").withColumn("bucket", F.pmod("o_orderkey", F.lit(buckets)).cast("int"))
    counts = o.groupBy("bucket").agg(F.count(F.lit(1)).alias("row_count"))
    first = agg_first_n(o, ["bucket"], "o_orderkey", n, "first_keys")
    return counts.join(first, "bucket").select("bucket", "row_count", "first_keys")


def partition_first_rows(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """The partition count of the orders scan and the first rows of each partition."""
    return partition_profile(read_table(spark, base, "orders"), n)


def repartition_layouts(spark: SparkSession, base: str, counts=(2, 4, 8)) -> DataFrame:
    """Write orders with 2, 4 and 8 partitions; each copy's rows and key sum."""
    out = work_dir(spark, "order_layouts")
    write_copies(read_table(spark, base, "orders"), out, list(counts))
    back = spark.read.parquet(out)
    return back.groupBy(F.col("partitions").cast("int").alias("partitions")).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("o_orderkey").cast("bigint").alias("key_sum"))


# ---------------------------------------------------------------- the same results in SQL (DuckDB dialect), checked by the tests

_LINES_SQL = """lns AS (
  SELECT rtrim(unnest(string_split(text, chr(10))), ' ') AS line FROM documents WHERE text IS NOT NULL)"""

WORD_FREQUENCY_SQL = f"""
WITH {_LINES_SQL}
SELECT token, COUNT(*) AS count
FROM (SELECT unnest(string_split(line, ' ')) AS token FROM lns WHERE line <> '')
GROUP BY token
"""

TOKEN_TOTAL_SQL = f"""
WITH {_LINES_SQL}
SELECT CAST(COALESCE(SUM(len(string_split(line, ' '))), 0) AS BIGINT) AS total_tokens, COUNT(*) AS lines
FROM lns WHERE line <> ''
"""

EVEN_ORDER_KEYS_SQL = "SELECT o_orderkey, o_custkey FROM orders WHERE ((o_orderkey % 2) + 2) % 2 = 0"

GROUPED_VALUES_PLUS_ONE_SQL = """
SELECT CAST(((o_orderkey % 10) + 10) % 10 AS INTEGER) AS digit, list_sort(list(o_orderkey + 1)) AS "values"
FROM orders WHERE ((o_orderkey % 2) + 2) % 2 = 0 GROUP BY 1
"""

EXPANDED_KEY_COUNTS_SQL = """
SELECT value, COUNT(*) AS count FROM (
  SELECT o_orderkey AS value FROM orders WHERE ((o_orderkey % 2) + 2) % 2 = 0
  UNION ALL
  SELECT o_orderkey + 1 FROM orders WHERE ((o_orderkey % 2) + 2) % 2 = 0)
GROUP BY value
"""

BUCKET_PROFILE_SQL = """
SELECT CAST(((o_orderkey % 4) + 4) % 4 AS INTEGER) AS bucket, COUNT(*) AS row_count,
       list_slice(list_sort(list(o_orderkey)), 1, 5) AS first_keys
FROM orders GROUP BY 1
"""

REPARTITION_LAYOUTS_SQL = """
SELECT CAST(p AS INTEGER) AS partitions, (SELECT COUNT(*) FROM orders) AS row_count,
       (SELECT CAST(SUM(o_orderkey) AS BIGINT) FROM orders) AS key_sum
FROM (VALUES (2), (4), (8)) v(p)
"""
