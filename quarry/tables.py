"""Declared schemas of the input tables and a reader for a folder of them.

A base folder holds one Parquet file or folder per table, named
``<table>.parquet``. Reading with a declared schema skips inference and fixes
the types every job relies on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MESSAGE_SCHEMA = (
    "key binary, value binary, topic string, `partition` int, `offset` bigint, "
    "`timestamp` timestamp, timestampType int"
)

SCHEMAS: dict[str, str] = {
    "sensor_messages": MESSAGE_SCHEMA,
    "topic_messages": MESSAGE_SCHEMA,
    "weekly_sales": "Store bigint, Dept int, Date date, Weekly_Sales double, IsHoliday boolean",
    "store_features": (
        "Store bigint, Date date, Temperature double, Fuel_Price double, MarkDown1 double, "
        "MarkDown2 double, MarkDown3 double, MarkDown4 double, MarkDown5 double, CPI double, "
        "Unemployment double, IsHoliday boolean"
    ),
    "stores": "Store bigint, Type string, Size int",
    "movies": "movieId bigint, title string, genres string",
    "movie_metadata": "movieId bigint, title string, genres string, release_date string",
    "ratings": "userId bigint, movieId bigint, rating double, timestamp string",
    "transactions": (
        "transaction_id bigint, product_id bigint, customer_id bigint, "
        "transaction_date string, list_price double"
    ),
    "users": (
        "id bigint, email string, name string, role string, department_id bigint, "
        "organization_id bigint, is_active boolean, city string, salary int"
    ),
    "org_units": (
        "unit_id bigint, parent_id bigint, organization_id bigint, name string, kind string, "
        "head_id bigint, is_active boolean, meeting_enabled boolean, equipment_enabled boolean"
    ),
    "resources": (
        "resource_id bigint, kind string, organization_id bigint, department_id bigint, "
        "name string, description string, quantity int, available int, status string, "
        "is_active boolean"
    ),
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"
    ),
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of ``base`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None,
                 batch_bytes: int | None = 64 << 30) -> DataFrame:
    """Read one table of ``base`` as a file stream.

    A batch takes files up to ``batch_bytes`` (None: all there are), or as many
    files as ``max_files_per_trigger`` says.

    The table may be a single file or a folder of files; each new file is
    picked up once, in arrival order. A single file is addressed through a
    one-character glob because file streams take folders or globs.
    """
    path = table_path(base, name)
    stream_path = path[:-1] + "[t]"  # matches the file itself, or the folder's files
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    elif batch_bytes:
        reader = reader.option("maxBytesPerTrigger", str(batch_bytes))
    return reader.parquet(stream_path)
