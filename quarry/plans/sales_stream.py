"""Streaming sales refresh.

Weekly sales arrive as a stream (any batch split). Missing amounts count as
0 and missing holiday flags as false; rows with Store, Dept and Date and a
non-negative amount are valid. Each micro-batch (idempotent per batch id):

- appends its valid rows to ``history/batch_id=n`` and their enrichment
  (features and store attributes) to ``enriched/batch_id=n``;
- merges its per-(store, department, holiday) sums and counts into the
  versioned state ``state/version=n`` (from version n-1), so no batch
  re-reads the history;
- publishes the store, department and holiday reports of that state as
  ``reports/<name>/version=n`` and the department rows it changed as
  ``updates/batch_id=n``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.aggregates import MONEY
from quarry.operators.cleaning import fill_nulls
from quarry.operators.layout import cached
from quarry.plans.sales import (
    ENRICHED_SCHEMA, TOTALS_KEYS, department_totals, enrich_sales, holiday_report, sales_totals, store_report, valid_features, valid_stores,
)
from quarry.session import use_utc, work_dir
from quarry.sources.files import path_exists
from quarry.streaming.runner import run_until_idle
from quarry.streaming.versions import RunVersions, latest_version, read_version, write_version
from quarry.tables import read_table, stream_table

STATE_SCHEMA = "Store bigint, Dept int, IsHoliday boolean, total decimal(18,2), n bigint"
DEPARTMENT_SCHEMA = ("Store bigint, Dept int, Total_Department_Sales decimal(18,2), Row_Count bigint, "
                     "Average_Department_Sales double")
UPDATES_SCHEMA = DEPARTMENT_SCHEMA + ", batch_id bigint"


def prepare(sales: DataFrame) -> DataFrame:
    """Fill missing amounts and flags, then keep valid rows."""
    f = fill_nulls(sales, {"Weekly_Sales": 0.0, "IsHoliday": False})
    return f.where(F.col("Store").isNotNull() & F.col("Dept").isNotNull() & F.col("Date").isNotNull()
                   & (F.col("Weekly_Sales") >= 0))


def merge_state(old: DataFrame, new: DataFrame) -> DataFrame:
    return old.unionByName(new).groupBy(*TOTALS_KEYS).agg(
        F.sum("total").cast(MONEY).alias("total"), F.sum("n").cast("bigint").alias("n"))


def process_batch(batch: DataFrame, batch_id: int, out: str, features: DataFrame, stores: DataFrame,
                  versions: RunVersions | None = None) -> None:
    spark = batch.sparkSession
    valid = prepare(batch).persist()
    try:
        if valid.count() == 0:  # fills the cache; nothing valid leaves every output as it is
            return
        valid.write.mode("overwrite").parquet(f"{out}/history/batch_id={batch_id}")
        enrich_sales(valid, features, stores).write.mode("overwrite").parquet(f"{out}/enriched/batch_id={batch_id}")
        delta = sales_totals(valid)
        prev = latest_version(spark, f"{out}/state", before=batch_id)
        state = merge_state(read_version(spark, f"{out}/state", prev, STATE_SCHEMA), delta) if prev is not None else delta
        write_version(state, f"{out}/state", batch_id)
        stored = read_version(spark, f"{out}/state", batch_id, STATE_SCHEMA)
        dept = department_totals(stored)
        write_version(dept, f"{out}/reports/department", batch_id)
        write_version(store_report(stored), f"{out}/reports/store", batch_id)
        write_version(holiday_report(stored), f"{out}/reports/holiday", batch_id, fmt="json")
        if versions is not None:
            versions.wrote(spark, [f"{out}/state", f"{out}/reports/department", f"{out}/reports/store",
                                   f"{out}/reports/holiday"], batch_id)
        touched = valid.select("Store", "Dept").distinct()
        dept.join(touched, ["Store", "Dept"], "left_semi").withColumn("batch_id", F.lit(batch_id).cast("bigint")) \
            .write.mode("overwrite").parquet(f"{out}/updates/batch_id={batch_id}")
    finally:
        valid.unpersist()


def run_sales_stream(spark: SparkSession, base: str, out: str, trigger: dict | None = None,
                     max_files_per_trigger: int | None = None, keep_versions: int | None = None) -> None:
    """Run the refresh over ``weekly_sales`` replayed as a stream (a live
    deployment uses ``{"processingTime": "10 seconds"}``).

    Every report version stays, unless ``keep_versions`` asks for only the
    newest ones of this run."""
    use_utc(spark)
    # static dimensions: validated once, cached for every batch
    with cached(valid_features(read_table(spark, base, "store_features"))) as features, \
            cached(valid_stores(read_table(spark, base, "stores"))) as stores:
        versions = RunVersions(keep_versions) if keep_versions else None
        stream = stream_table(spark, base, "weekly_sales", max_files_per_trigger)
        w = stream.writeStream.option("checkpointLocation", f"{out}/_checkpoint").foreachBatch(
            lambda df, batch_id: process_batch(df, batch_id, out, features, stores, versions))
        run_until_idle(w, trigger)


def read_department_report(spark: SparkSession, out: str) -> DataFrame:
    v = latest_version(spark, f"{out}/reports/department")
    if v is None:
        return spark.createDataFrame([], DEPARTMENT_SCHEMA)
    return read_version(spark, f"{out}/reports/department", v, DEPARTMENT_SCHEMA)


def sales_stream_refresh(spark: SparkSession, base: str) -> DataFrame:
    """The department report after the whole sales stream."""
    out = work_dir(spark, "sales_stream")
    run_sales_stream(spark, base, out)
    return read_department_report(spark, out)


def sales_stream_batch_updates(spark: SparkSession, base: str) -> DataFrame:
    """The department rows each micro-batch changed, with the batch id."""
    out = work_dir(spark, "sales_stream")
    run_sales_stream(spark, base, out)
    if not path_exists(spark, f"{out}/updates"):
        return spark.createDataFrame([], UPDATES_SCHEMA)
    return spark.read.schema(UPDATES_SCHEMA).parquet(f"{out}/updates")


def read_enriched(spark: SparkSession, out: str) -> DataFrame:
    """The enriched rows of all batches so far."""
    if not path_exists(spark, f"{out}/enriched"):
        return spark.createDataFrame([], ENRICHED_SCHEMA)
    return spark.read.schema(ENRICHED_SCHEMA).parquet(f"{out}/enriched").drop("batch_id")


def sales_enriched_history(spark: SparkSession, base: str) -> DataFrame:
    """Every enriched sale that the stream appended, batch by batch."""
    out = work_dir(spark, "sales_stream")
    run_sales_stream(spark, base, out)
    return read_enriched(spark, out)


SALES_ENRICHED_HISTORY_SQL = """
WITH v AS (SELECT Store, Dept, Date, COALESCE(Weekly_Sales, 0) AS Weekly_Sales, COALESCE(IsHoliday, false) AS IsHoliday FROM weekly_sales
           WHERE Store IS NOT NULL AND Dept IS NOT NULL AND Date IS NOT NULL AND COALESCE(Weekly_Sales, 0) >= 0),
f AS (SELECT DISTINCT * FROM store_features WHERE Store IS NOT NULL AND Date IS NOT NULL),
s AS (SELECT * FROM stores WHERE Store IS NOT NULL AND Type IS NOT NULL AND Size IS NOT NULL)
SELECT v.*, f.Temperature, f.Fuel_Price, f.MarkDown1, f.MarkDown2, f.MarkDown3, f.MarkDown4, f.MarkDown5, f.CPI, f.Unemployment,
       s.Type, s.Size
FROM v LEFT JOIN f ON v.Store = f.Store AND v.Date = f.Date AND v.IsHoliday = f.IsHoliday LEFT JOIN s ON v.Store = s.Store
"""

SALES_STREAM_REFRESH_SQL = """
WITH v AS (SELECT Store, Dept, CAST(COALESCE(Weekly_Sales, 0) AS DECIMAL(18,2)) AS ws FROM weekly_sales
           WHERE Store IS NOT NULL AND Dept IS NOT NULL AND Date IS NOT NULL AND COALESCE(Weekly_Sales, 0) >= 0)
SELECT Store, Dept, CAST(SUM(ws) AS DECIMAL(18,2)) AS Total_Department_Sales, COUNT(*) AS Row_Count,
       CAST(CAST(SUM(ws) AS DECIMAL(18,2)) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS Average_Department_Sales
FROM v GROUP BY Store, Dept
"""
