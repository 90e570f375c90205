"""Retail sales: validation, enrichment, store / department / holiday
reports, the weekly trend, previews and copies.

A sale is valid when Store, Dept, Date and Weekly_Sales are present and the
sales figure is not negative (returns are left out). Money is summed as an
exact decimal in cents, so totals do not depend on the order of addition.
"""

from __future__ import annotations

from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.aggregates import MONEY, agg_holiday_comparison, agg_measure_totals, ratio
from quarry.operators.forecast import seasonal_forecast
from quarry.operators.layout import cached
from quarry.operators.regression import grouped_effects
from quarry.operators.windows import lag_trend
from quarry.session import work_dir
from quarry.sources.files import copy_as_csv, read_partitioned, write_partitioned
from quarry.tables import SCHEMAS, read_table

SALES_COLUMNS = ["Store", "Dept", "Date", "Weekly_Sales", "IsHoliday"]
TOTALS_KEYS = ["Store", "Dept", "IsHoliday"]
FEATURE_COLUMNS = [
    "Temperature", "Fuel_Price", "MarkDown1", "MarkDown2", "MarkDown3", "MarkDown4", "MarkDown5",
    "CPI", "Unemployment",
]
ENRICHED_SCHEMA = (
    "Store bigint, Dept int, Date date, Weekly_Sales double, IsHoliday boolean, Temperature double, "
    "Fuel_Price double, MarkDown1 double, MarkDown2 double, MarkDown3 double, MarkDown4 double, "
    "MarkDown5 double, CPI double, Unemployment double, Type string, Size int"
)
HOLIDAY_SCHEMA = "Store bigint, Dept int, Holiday_Sales decimal(18,2), Non_Holiday_Sales decimal(18,2)"


# ---------------------------------------------------------------- operators

def valid_sales(sales: DataFrame) -> DataFrame:
    """Sales rows with all keys and a non-negative amount; repeats are kept."""
    return sales.where(
        F.col("Store").isNotNull() & F.col("Dept").isNotNull() & F.col("Date").isNotNull()
        & F.col("Weekly_Sales").isNotNull() & (F.col("Weekly_Sales") >= 0)
    )


def valid_features(features: DataFrame) -> DataFrame:
    """Features rows with Store and Date; exact repeats count once."""
    return features.where(F.col("Store").isNotNull() & F.col("Date").isNotNull()).distinct()


def valid_stores(stores: DataFrame) -> DataFrame:
    return stores.where(F.col("Store").isNotNull() & F.col("Type").isNotNull() & F.col("Size").isNotNull())


def enrich_sales(sales: DataFrame, features: DataFrame, stores: DataFrame) -> DataFrame:
    """Left-match each sale to its features on (Store, Date, IsHoliday), then
    to its store. A null holiday flag never matches (equi-join semantics)."""
    f = features.select("Store", "Date", "IsHoliday", *FEATURE_COLUMNS)
    out = sales.join(f, ["Store", "Date", "IsHoliday"], "left").join(stores.select("Store", "Type", "Size"), "Store", "left")
    return out.select(*SALES_COLUMNS, *FEATURE_COLUMNS, "Type", "Size")


def sales_totals(valid: DataFrame, *keys: str) -> DataFrame:
    """Exact ``total`` and row count ``n`` per key. Without ``keys`` they are
    kept per store, department and holiday flag: few rows, from which every
    report below follows, and which add up over batches."""
    return agg_measure_totals(valid, keys or TOTALS_KEYS, "Weekly_Sales", "total", "n")


def store_report(totals: DataFrame) -> DataFrame:
    """Total (in millions) and per-row mean sales per store, largest first."""
    t = totals.groupBy("Store").agg(F.sum("total").cast(MONEY).alias("total"), F.sum("n").alias("n"))
    return t.orderBy(F.col("total").desc(), F.col("Store").asc()).select(
        "Store",
        (F.col("total").cast("double") / F.lit(1_000_000.0)).alias("Total_Weekly_Sales_Millions"),
        ratio(F.col("total"), F.col("n")).alias("Average_Weekly_Sales"),
    )


def department_totals(totals: DataFrame) -> DataFrame:
    """Exact total, row count and per-row mean sales per store and department."""
    t = totals.groupBy("Store", "Dept").agg(
        F.sum("total").cast(MONEY).alias("Total_Department_Sales"), F.sum("n").alias("Row_Count"))
    return t.withColumn("Average_Department_Sales", ratio(F.col("Total_Department_Sales"), F.col("Row_Count")))


def department_report(totals: DataFrame) -> DataFrame:
    """Total and mean sales per store and department, each store's largest first."""
    return department_totals(totals).drop("Row_Count").orderBy(
        F.col("Store").asc(), F.col("Total_Department_Sales").desc(), F.col("Dept").asc())


def weekly_trend(valid: DataFrame) -> DataFrame:
    """Previous sale of the same store and department, and the change since."""
    order = [F.col("Date").asc(), F.col("Weekly_Sales").asc(), F.col("IsHoliday").asc_nulls_first()]
    return lag_trend(valid.select(*SALES_COLUMNS), ["Store", "Dept"], order, "Weekly_Sales",
                     "Previous_Weekly_Sales", "Weekly_Trend")


def holiday_report(totals: DataFrame) -> DataFrame:
    """Holiday and other sales side by side per store and department."""
    return agg_holiday_comparison(totals, ["Store", "Dept"], "IsHoliday", "total").orderBy("Store", "Dept")


def format_store_report(report: DataFrame) -> DataFrame:
    """Display text: two decimals, half-even, thousands separators."""
    return report.select(
        "Store",
        F.format_number("Total_Weekly_Sales_Millions", 2).alias("Total_Weekly_Sales_Millions"),
        F.format_number("Average_Weekly_Sales", 2).alias("Average_Weekly_Sales"),
    )


# ---------------------------------------------------------------- jobs

def _valid(spark: SparkSession, base: str) -> DataFrame:
    return valid_sales(read_table(spark, base, "weekly_sales"))


def store_sales_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Total and mean weekly sales per store over valid sales, largest first."""
    return store_report(sales_totals(_valid(spark, base), "Store"))


def department_sales_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Total and mean weekly sales per store and department."""
    return department_report(sales_totals(_valid(spark, base), "Store", "Dept"))


def weekly_sales_trend(spark: SparkSession, base: str) -> DataFrame:
    """Each valid sale with the previous one of its series and the change."""
    return weekly_trend(_valid(spark, base))


def weekly_sales_forecast(spark: SparkSession, base: str, start: str = "2023-10-01") -> DataFrame:
    """Sales of every store, department and week from ``start`` on, beside what earlier weeks let expect.

    Repeated rows count once. Series without a sale before ``start`` are left out.
    """
    out = work_dir(spark, "weekly_sums")
    sales = _valid(spark, base).where(~F.isnan("Weekly_Sales")).distinct()
    agg_measure_totals(sales, ["Store", "Dept", "Date"], "Weekly_Sales", "Actual_Sales", "n").drop("n").write.parquet(out)
    weeks = spark.read.schema("Store bigint, Dept int, Date date, Actual_Sales decimal(18,2)").parquet(out)
    return seasonal_forecast(weeks.where(F.col("Date") < start), weeks.where(F.col("Date") >= start), ["Store", "Dept"], "Date",
                             "Actual_Sales").withColumnRenamed("forecast", "Forecast_Sales")


def sales_with_drivers(enriched: DataFrame) -> DataFrame:
    """Enriched sales with finite numbers in all they need, beside what may drive them.

    A markdown that is missing or not a finite number counts as 0.
    """
    def finite(name: str) -> Column:
        return F.abs(F.col(name)) < float("inf")  # NaN is the largest value

    markdowns = [F.when(finite(f"MarkDown{i}"), F.col(f"MarkDown{i}")).otherwise(0.0) for i in range(1, 6)]
    needed = ["Weekly_Sales", "Temperature", "Fuel_Price", "CPI", "Unemployment"]
    return enriched.where(reduce(and_, map(finite, needed))).select(
        "Store", "Dept", "Weekly_Sales", F.col("IsHoliday").cast("double").alias("holiday"),
        reduce(add, markdowns).alias("markdown"), *(F.col(c).alias(c.lower()) for c in needed[1:]))


def sales_drivers(spark: SparkSession, base: str) -> DataFrame:
    """How much holidays, markdowns, weather, prices and unemployment move the weekly sales of each store.

    Departments sell at levels of their own; the effects are what is added to them."""
    features = valid_features(read_table(spark, base, "store_features"))
    enriched = enrich_sales(_valid(spark, base), features, valid_stores(read_table(spark, base, "stores")))
    drivers = ["holiday", "markdown", "temperature", "fuel_price", "cpi", "unemployment"]
    return grouped_effects(sales_with_drivers(enriched), "Store", "Dept", drivers, "Weekly_Sales").withColumnRenamed("n", "sale_count")


def holiday_sales_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Holiday vs. other sales per store and department, stored as JSON lines
    (a side without sales is omitted from its object) and read back."""
    out = work_dir(spark, "holiday_report")
    holiday_report(sales_totals(_valid(spark, base))).write.mode("overwrite").json(out)
    return spark.read.schema(HOLIDAY_SCHEMA).json(out).orderBy("Store", "Dept")


def sales_report_strings(spark: SparkSession, base: str) -> DataFrame:
    """The store report as display text."""
    return format_store_report(store_sales_metrics(spark, base))


def sales_enrich_write(spark: SparkSession, base: str) -> DataFrame:
    """Valid sales with their features and store attributes, stored in one
    folder per store and date, read back."""
    sales = _valid(spark, base)
    stores = valid_stores(read_table(spark, base, "stores"))
    out = work_dir(spark, "sales_enriched")
    features = valid_features(read_table(spark, base, "store_features"))
    write_partitioned(enrich_sales(sales, features, stores), out, ["Store", "Date"])
    return read_partitioned(spark, out, ENRICHED_SCHEMA).select(*[f.split()[0] for f in ENRICHED_SCHEMA.split(", ")])


def store_type_sales_summary(spark: SparkSession, base: str) -> DataFrame:
    """Total and mean valid sales per store type (unknown stores: null type).

    Sales are reduced to one row per store before the join, so the join and
    the final grouping only see as many rows as there are stores.
    """
    per_store = sales_totals(_valid(spark, base), "Store")
    stores = read_table(spark, base, "stores").select("Store", "Type")
    j = per_store.join(stores, ["Store"], "left")
    return j.groupBy("Type").agg(
        F.count(F.lit(1)).alias("store_count"),
        F.sum("n").alias("row_count"),
        F.sum("total").cast(MONEY).alias("total_sales"),
    ).withColumn("mean_sales", ratio(F.col("total_sales"), F.col("row_count")))


def sales_feature_match_rate(spark: SparkSession, base: str) -> DataFrame:
    """Per store: valid sales, those that find a features row, and the share."""
    sales = _valid(spark, base).groupBy("Store", "Date", "IsHoliday").agg(F.count(F.lit(1)).alias("n"))
    keys = (
        read_table(spark, base, "store_features")
        .where(F.col("Store").isNotNull() & F.col("Date").isNotNull() & F.col("IsHoliday").isNotNull())
        .select("Store", "Date", "IsHoliday").distinct().withColumn("__hit", F.lit(True))
    )
    j = sales.join(keys, ["Store", "Date", "IsHoliday"], "left")
    return j.groupBy("Store").agg(
        F.sum("n").alias("valid_rows"),
        F.coalesce(F.sum(F.when(F.col("__hit"), F.col("n"))), F.lit(0)).cast("bigint").alias("matched_rows"),
    ).withColumn("match_rate", ratio(F.col("matched_rows"), F.col("valid_rows")))


def store_department_grid(spark: SparkSession, base: str) -> DataFrame:
    """Every (store, department number) pair, flagged when it has sales.

    The department list is a short code list; it is computed once as a
    scalar array and exploded per store, so no join pairs rows up.
    """
    sales = read_table(spark, base, "weekly_sales")
    depts = sales.where(F.col("Dept").isNotNull()).select(F.sort_array(F.collect_set("Dept"))).scalar()
    stores = read_table(spark, base, "stores").select("Store").distinct()
    grid = stores.select("Store", F.explode(depts).alias("Dept"))
    seen = sales.select("Store", "Dept").where(F.col("Store").isNotNull() & F.col("Dept").isNotNull()).distinct()
    seen = seen.withColumn("__hit", F.lit(True))
    return grid.join(seen, ["Store", "Dept"], "left").select(
        "Store", "Dept", F.coalesce(F.col("__hit"), F.lit(False)).alias("has_sales")
    )


def _total_order(desc: bool = False):
    cols = [F.col(c) for c in SALES_COLUMNS]
    return [c.desc_nulls_last() for c in cols] if desc else [c.asc_nulls_first() for c in cols]


def sales_head_rows(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The first ``n`` valid sales in a total order (a bounded top-n)."""
    return _valid(spark, base).select(*SALES_COLUMNS).orderBy(*_total_order()).limit(n)


def sales_tail_rows(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """The last ``n`` raw rows in a total order: a top-n of the reversed order,
    then put back in ascending order. Nothing is collected."""
    raw = read_table(spark, base, "weekly_sales").select(*SALES_COLUMNS)
    return raw.orderBy(*_total_order(desc=True)).limit(n).orderBy(*_total_order())


def sales_raw_copy(spark: SparkSession, base: str) -> DataFrame:
    """Copy the raw sales table to CSV with a header and read the copy back."""
    raw = read_table(spark, base, "weekly_sales")
    return copy_as_csv(spark, raw, work_dir(spark, "sales_csv_copy"), SCHEMAS["weekly_sales"])


def run_sales_batch_job(spark: SparkSession, base: str, out: str) -> dict[str, str]:
    """The whole batch job: load with declared schemas, validate, enrich and
    store, then write the store, department, trend and holiday reports.

    The sales table is scanned three times with pruned columns (enrichment,
    trend, totals) instead of being cached whole; the three reports
    come from one small cached aggregate. Every output folder is overwritten.
    """
    sales = _valid(spark, base)
    stores = valid_stores(read_table(spark, base, "stores"))
    paths = {name: f"{out}/{name}" for name in ("enriched", "store_report", "department_report", "trend", "holiday_report")}
    features = valid_features(read_table(spark, base, "store_features"))
    write_partitioned(enrich_sales(sales, features, stores), paths["enriched"], ["Store", "Date"])
    weekly_trend(sales).write.mode("overwrite").parquet(paths["trend"])
    with cached(sales_totals(sales)) as totals:
        store_report(totals).write.mode("overwrite").parquet(paths["store_report"])
        department_report(totals).write.mode("overwrite").parquet(paths["department_report"])
        holiday_report(totals).write.mode("overwrite").json(paths["holiday_report"])
    return paths


def sales_batch_job(spark: SparkSession, base: str) -> DataFrame:
    """Run the batch job and return its stored store report."""
    paths = run_sales_batch_job(spark, base, work_dir(spark, "sales_batch"))
    return spark.read.parquet(paths["store_report"]).orderBy(
        F.col("Total_Weekly_Sales_Millions").desc(), F.col("Store").asc())


# ---------------------------------------------------------------- the same results in SQL (DuckDB dialect), checked by the tests

_VALID_SQL = """valid AS (
  SELECT * FROM weekly_sales
  WHERE Store IS NOT NULL AND Dept IS NOT NULL AND Date IS NOT NULL
    AND Weekly_Sales IS NOT NULL AND Weekly_Sales >= 0)"""

STORE_SALES_METRICS_SQL = f"""
WITH {_VALID_SQL},
t AS (SELECT Store, CAST(SUM(CAST(Weekly_Sales AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total, COUNT(*) AS n
      FROM valid GROUP BY Store)
SELECT Store, CAST(total AS DOUBLE) / 1000000.0 AS Total_Weekly_Sales_Millions,
       CAST(total AS DOUBLE) / CAST(n AS DOUBLE) AS Average_Weekly_Sales
FROM t ORDER BY total DESC, Store ASC
"""

DEPARTMENT_SALES_METRICS_SQL = f"""
WITH {_VALID_SQL},
t AS (SELECT Store, Dept, CAST(SUM(CAST(Weekly_Sales AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total, COUNT(*) AS n
      FROM valid GROUP BY Store, Dept)
SELECT Store, Dept, total AS Total_Department_Sales, CAST(total AS DOUBLE) / CAST(n AS DOUBLE) AS Average_Department_Sales
FROM t ORDER BY Store, total DESC, Dept
"""

WEEKLY_SALES_TREND_SQL = f"""
WITH {_VALID_SQL}
SELECT Store, Dept, Date, Weekly_Sales, IsHoliday,
       LAG(Weekly_Sales) OVER w AS Previous_Weekly_Sales,
       Weekly_Sales - LAG(Weekly_Sales) OVER w AS Weekly_Trend
FROM valid
WINDOW w AS (PARTITION BY Store, Dept ORDER BY Date ASC, Weekly_Sales ASC, IsHoliday ASC NULLS FIRST)
"""

HOLIDAY_SALES_COMPARISON_SQL = f"""
WITH {_VALID_SQL}
SELECT Store, Dept,
  CAST(SUM(CASE WHEN IsHoliday THEN CAST(Weekly_Sales AS DECIMAL(18,2)) END) AS DECIMAL(18,2)) AS Holiday_Sales,
  CAST(SUM(CASE WHEN NOT IsHoliday THEN CAST(Weekly_Sales AS DECIMAL(18,2)) END) AS DECIMAL(18,2)) AS Non_Holiday_Sales
FROM valid WHERE IsHoliday IS NOT NULL
GROUP BY Store, Dept ORDER BY Store, Dept
"""

SALES_REPORT_STRINGS_SQL = f"""
WITH {_VALID_SQL},
t AS (SELECT Store, CAST(SUM(CAST(Weekly_Sales AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total, COUNT(*) AS n
      FROM valid GROUP BY Store)
SELECT Store, format('{{:,.2f}}', CAST(total AS DOUBLE) / 1000000.0) AS Total_Weekly_Sales_Millions,
       format('{{:,.2f}}', CAST(total AS DOUBLE) / CAST(n AS DOUBLE)) AS Average_Weekly_Sales
FROM t ORDER BY total DESC, Store ASC
"""

SALES_ENRICH_WRITE_SQL = f"""
WITH {_VALID_SQL},
f AS (SELECT DISTINCT * FROM store_features WHERE Store IS NOT NULL AND Date IS NOT NULL),
s AS (SELECT * FROM stores WHERE Store IS NOT NULL AND Type IS NOT NULL AND Size IS NOT NULL)
SELECT v.Store, v.Dept, v.Date, v.Weekly_Sales, v.IsHoliday, f.Temperature, f.Fuel_Price, f.MarkDown1,
       f.MarkDown2, f.MarkDown3, f.MarkDown4, f.MarkDown5, f.CPI, f.Unemployment, s.Type, s.Size
FROM valid v
LEFT JOIN f ON v.Store = f.Store AND v.Date = f.Date AND v.IsHoliday = f.IsHoliday
LEFT JOIN s ON v.Store = s.Store
"""

STORE_TYPE_SALES_SUMMARY_SQL = f"""
WITH {_VALID_SQL}
SELECT s.Type, COUNT(DISTINCT v.Store) AS store_count, COUNT(*) AS row_count,
       CAST(SUM(CAST(v.Weekly_Sales AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_sales,
       CAST(CAST(SUM(CAST(v.Weekly_Sales AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS mean_sales
FROM valid v LEFT JOIN stores s ON v.Store = s.Store
GROUP BY s.Type
"""

SALES_FEATURE_MATCH_RATE_SQL = f"""
WITH {_VALID_SQL},
k AS (SELECT DISTINCT Store, Date, IsHoliday FROM store_features
      WHERE Store IS NOT NULL AND Date IS NOT NULL AND IsHoliday IS NOT NULL),
m AS (SELECT v.Store, (k.Store IS NOT NULL) AS hit FROM valid v
      LEFT JOIN k ON v.Store = k.Store AND v.Date = k.Date AND v.IsHoliday = k.IsHoliday)
SELECT Store, COUNT(*) AS valid_rows, CAST(SUM(CASE WHEN hit THEN 1 ELSE 0 END) AS BIGINT) AS matched_rows,
       CAST(SUM(CASE WHEN hit THEN 1 ELSE 0 END) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS match_rate
FROM m GROUP BY Store
"""

STORE_DEPARTMENT_GRID_SQL = """
WITH st AS (SELECT DISTINCT Store FROM stores),
d AS (SELECT DISTINCT Dept FROM weekly_sales WHERE Dept IS NOT NULL),
seen AS (SELECT DISTINCT Store, Dept FROM weekly_sales)
SELECT st.Store, d.Dept, EXISTS (SELECT 1 FROM seen WHERE seen.Store = st.Store AND seen.Dept = d.Dept) AS has_sales
FROM st CROSS JOIN d
"""

SALES_HEAD_ROWS_SQL = f"""
WITH {_VALID_SQL}
SELECT Store, Dept, Date, Weekly_Sales, IsHoliday FROM valid
ORDER BY Store ASC NULLS FIRST, Dept ASC NULLS FIRST, Date ASC NULLS FIRST, Weekly_Sales ASC NULLS FIRST,
         IsHoliday ASC NULLS FIRST
LIMIT 10
"""

SALES_TAIL_ROWS_SQL = """
SELECT * FROM (
  SELECT Store, Dept, Date, Weekly_Sales, IsHoliday FROM weekly_sales
  ORDER BY Store DESC NULLS LAST, Dept DESC NULLS LAST, Date DESC NULLS LAST, Weekly_Sales DESC NULLS LAST,
           IsHoliday DESC NULLS LAST
  LIMIT 5)
ORDER BY Store ASC NULLS FIRST, Dept ASC NULLS FIRST, Date ASC NULLS FIRST, Weekly_Sales ASC NULLS FIRST,
         IsHoliday ASC NULLS FIRST
"""

SALES_RAW_COPY_SQL = "SELECT Store, Dept, Date, Weekly_Sales, IsHoliday FROM weekly_sales"

# the sales and drivers from which the effects are estimated
SALES_WITH_DRIVERS_SQL = f"""
WITH {_VALID_SQL},
f AS (SELECT DISTINCT * FROM store_features WHERE Store IS NOT NULL AND Date IS NOT NULL)
SELECT v.Store, v.Dept, CAST(v.IsHoliday AS DOUBLE) AS holiday,
       {" + ".join(f"CASE WHEN isfinite(MarkDown{i}) THEN MarkDown{i} ELSE 0 END" for i in range(1, 6))} AS markdown,
       Temperature, Fuel_Price, CPI, Unemployment, Weekly_Sales
FROM valid v JOIN f ON v.Store = f.Store AND v.Date = f.Date AND v.IsHoliday = f.IsHoliday
WHERE isfinite(Weekly_Sales) AND isfinite(Temperature) AND isfinite(Fuel_Price) AND isfinite(CPI) AND isfinite(Unemployment)
"""
