"""Purchases, customers and orders: joined views, per-customer activity,
price totals, order exports and ordered text output.

A transaction's customer is the user whose id equals ``customer_id``.
Transaction counts are computed per customer before any join with users,
so a very active customer is one row by the time it meets the user table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.aggregates import MONEY, exact_sum, money, ratio
from quarry.operators.layout import cached
from quarry.operators.ordering import number_rows, top_k
from quarry.session import work_dir
from quarry.sources.files import write_text_lines
from quarry.tables import SCHEMAS, read_table

TXN_COLUMNS = ["transaction_id", "product_id", "customer_id", "transaction_date", "list_price"]


def _txn(spark, base):
    return read_table(spark, base, "transactions")


def _user_ids(spark, base):
    return read_table(spark, base, "users").select(F.col("id").alias("customer_id"))


def customer_counts(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Transactions per known customer: aggregate first, then keep the
    customers that exist (a semi join on one row per customer)."""
    counts = transactions.where(F.col("customer_id").isNotNull()) \
        .groupBy("customer_id").agg(F.count(F.lit(1)).alias("transaction_count"))
    return counts.join(users, "customer_id", "left_semi")


def transactions_with_customers(spark: SparkSession, base: str) -> DataFrame:
    """Each transaction of a known customer with the customer's name.

    Spark broadcasts the user table if its measured size is small; otherwise a
    shuffle join runs, where AQE splits the partitions of hot customers.
    """
    users = read_table(spark, base, "users").select(F.col("id").alias("customer_id"), "name")
    return _txn(spark, base).join(users, "customer_id").select(*TXN_COLUMNS, "name")


def customer_transaction_counts(spark: SparkSession, base: str) -> DataFrame:
    """Number of transactions per known customer."""
    return customer_counts(_txn(spark, base), _user_ids(spark, base))


def most_active_customer(spark: SparkSession, base: str) -> DataFrame:
    """The known customer with the most transactions (ties: smallest id)."""
    c = customer_counts(_txn(spark, base), _user_ids(spark, base))
    return top_k(c, [F.col("transaction_count").desc(), F.col("customer_id").asc()], 1)


def least_active_customer(spark: SparkSession, base: str) -> DataFrame:
    """The known customer with the fewest transactions (ties: smallest id)."""
    c = customer_counts(_txn(spark, base), _user_ids(spark, base))
    return top_k(c, [F.col("transaction_count").asc(), F.col("customer_id").asc()], 1)


def frequent_customers(spark: SparkSession, base: str, more_than: int = 10) -> DataFrame:
    """Known customers with strictly more than ``more_than`` transactions."""
    c = customer_counts(_txn(spark, base), _user_ids(spark, base))
    return c.where(F.col("transaction_count") > more_than)


def customer_activity_job(spark: SparkSession, base: str, more_than: int = 10) -> DataFrame:
    """Counts with most / least / frequent flags, from one joined view.

    The view is transactions joined to their customers, reduced to one row
    per customer before the join (so it stays as small as the customer
    list). It is cached while the most-active, least-active and frequent
    reports read it, and released once the combined report is stored.
    """
    users = read_table(spark, base, "users").select(F.col("id").alias("customer_id"), "name")
    counts = _txn(spark, base).where(F.col("customer_id").isNotNull()) \
        .groupBy("customer_id").agg(F.count(F.lit(1)).alias("transaction_count"))
    view = counts.join(users, "customer_id")
    out = work_dir(spark, "customer_activity")
    with cached(view):
        most = top_k(view, [F.col("transaction_count").desc(), F.col("customer_id").asc()], 1) \
            .select("customer_id", F.lit(True).alias("is_most"))
        least = top_k(view, [F.col("transaction_count").asc(), F.col("customer_id").asc()], 1) \
            .select("customer_id", F.lit(True).alias("is_least"))
        report = view.join(F.broadcast(most), "customer_id", "left").join(F.broadcast(least), "customer_id", "left")
        report = report.select(
            "customer_id", "name", "transaction_count",
            F.coalesce("is_most", F.lit(False)).alias("is_most"),
            F.coalesce("is_least", F.lit(False)).alias("is_least"),
            (F.col("transaction_count") > more_than).alias("is_frequent"),
        )
        report.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def transaction_price_summary(spark: SparkSession, base: str) -> DataFrame:
    """Row count, priced rows, exact total and true mean of list prices."""
    t = _txn(spark, base)
    return t.agg(
        F.count(F.lit(1)).alias("row_count"), F.count("list_price").alias("price_count"),
        exact_sum("list_price").alias("total_price"),
    ).withColumn("mean_price", ratio(F.col("total_price"), F.col("price_count")))


def product_price_totals(spark: SparkSession, base: str) -> DataFrame:
    """Rows and exact list-price total per product."""
    return _txn(spark, base).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("row_count"), exact_sum("list_price").alias("total_price"))


def department_purchase_totals(spark: SparkSession, base: str) -> DataFrame:
    """Purchases, distinct customers and spend per user department.

    Reduced to one row per customer first; the join with users and the final
    grouping then work on customers, not transactions.
    """
    per = _txn(spark, base).where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(money("list_price")).alias("s"))
    users = read_table(spark, base, "users").select(F.col("id").alias("customer_id"), "department_id")
    j = per.join(users, "customer_id")
    return j.groupBy("department_id").agg(
        F.sum("n").alias("transaction_count"), F.count(F.lit(1)).alias("customers"),
        F.sum("s").cast(MONEY).alias("total_price"))


def union_distinct_ids(spark: SparkSession, base: str) -> DataFrame:
    """Distinct ids seen as a user or as a transaction customer, with flags."""
    users = read_table(spark, base, "users").select(
        F.col("id"), F.lit(True).alias("in_users"), F.lit(False).alias("in_transactions"))
    custs = _txn(spark, base).select(
        F.col("customer_id").alias("id"), F.lit(False).alias("in_users"), F.lit(True).alias("in_transactions"))
    both = users.unionByName(custs).where(F.col("id").isNotNull())
    return both.groupBy("id").agg(F.bool_or("in_users").alias("in_users"),
                                  F.bool_or("in_transactions").alias("in_transactions"))


def transaction_date_parse(spark: SparkSession, base: str) -> DataFrame:
    """Year, month and day of each whole-text ``dddd-dd-dd`` date, flagged."""
    pat = r"^(\d{4})-(\d{2})-(\d{2})\z"
    d = F.col("transaction_date")
    matched = F.coalesce(d.rlike(pat), F.lit(False))

    def part(i):
        return F.when(matched, F.regexp_extract(d, pat, i).cast("int"))

    return _txn(spark, base).select(
        "transaction_id", "transaction_date", matched.alias("matched"),
        part(1).alias("year"), part(2).alias("month"), part(3).alias("day"))


def price_line(product: str, price: str) -> F.Column:
    """``(product,price)`` with the price rounded half-up to two decimals."""
    p = F.round(F.col(price), 2).try_cast("decimal(38,2)").cast("string")
    return F.concat(F.lit("("), F.col(product).cast("string"), F.lit(","), p, F.lit(")"))


def sorted_pairs_text(spark: SparkSession, base: str) -> DataFrame:
    """(product, price) pairs sorted by product then price, one text line
    each, written as a text folder in that order; returned with positions.

    Numbered rows are in order already, so they are written as they are."""
    pairs = _txn(spark, base).where(F.col("list_price").isNotNull()).select("product_id", "list_price")
    order = [F.col("product_id").asc(), F.col("list_price").asc()]
    numbered = number_rows(pairs, order, "position").select("position", price_line("product_id", "list_price").alias("line"))
    write_text_lines(numbered, f"{work_dir(spark, 'sorted_pairs')}/lines")
    return numbered


def sorted_pairs_text_readback(spark: SparkSession, base: str) -> DataFrame:
    """The sorted pair lines written as a text folder and read back as text,
    numbered in file order (equal to the sorted order they were written in)."""
    pairs = _txn(spark, base).where(F.col("list_price").isNotNull()).select("product_id", "list_price")
    order = [F.col("product_id").asc(), F.col("list_price").asc()]
    out = f"{work_dir(spark, 'sorted_pairs')}/lines"
    write_text_lines(pairs.select(price_line("product_id", "list_price").alias("line"), *pairs.columns)
                     .orderBy(*order).select("line"), out)
    return read_text_lines(spark, out)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text folder written in order, numbered from 1 in file order
    (part files sort by name, lines keep their order within a file)."""
    lines = spark.read.text(path).select(F.input_file_name().alias("__f"), F.col("value").alias("line"),
                                          F.monotonically_increasing_id().alias("__i"))
    return number_rows(lines, [F.col("__f"), F.col("__i")], "position").select("position", "line")


def completed_orders_export(spark: SparkSession, base: str, status: str = "F") -> DataFrame:
    """Orders with status ``F`` (completed), stored as Parquet and read back.
    The status filter is pushed into the Parquet scan."""
    out = work_dir(spark, "completed_orders")
    read_table(spark, base, "orders").where(F.col("o_orderstatus") == status).write.mode("overwrite").parquet(out)
    return spark.read.schema(SCHEMAS["orders"]).parquet(out)


def bought_together(purchases: DataFrame, min_common: int = 5) -> DataFrame:
    """Pairs of products that at least ``min_common`` customers have both bought, with their lift over chance.

    Only products with that many buyers can be in such a pair, so all others
    leave before products are paired within each customer. Spark splits the
    rows of very active customers over several tasks.
    """
    bought = purchases.where(F.col("customer_id").isNotNull()).select("customer_id", "product_id").distinct()
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("buyers")).where(F.col("buyers") >= min_common)
    known = bought.join(buyers, "product_id")

    def side(name: str) -> DataFrame:
        return known.select("customer_id", F.col("product_id").alias(f"product_{name}"), F.col("buyers").alias(f"buyers_{name}"))

    pairs = side("a").join(side("b"), "customer_id").where("product_a < product_b").groupBy(
        "product_a", "product_b", "buyers_a", "buyers_b").agg(F.count("*").alias("common_buyers")).where(F.col("common_buyers") >= min_common)
    customers = bought.select(F.count_distinct("customer_id")).scalar()
    chance = F.col("buyers_a").cast("double") * F.col("buyers_b")
    return pairs.withColumn("lift", F.col("common_buyers").cast("double") * customers / chance)


def products_bought_together(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of products with at least five common buyers, for offers and shelf planning."""
    return bought_together(read_table(spark, base, "transactions"))


# ---------------------------------------------------------------- the same results in SQL (DuckDB dialect), checked by the tests

_COUNTS_SQL = """counts AS (
  SELECT t.customer_id, COUNT(*) AS transaction_count
  FROM transactions t JOIN users u ON t.customer_id = u.id GROUP BY t.customer_id)"""

TRANSACTIONS_WITH_CUSTOMERS_SQL = """
SELECT t.transaction_id, t.product_id, t.customer_id, t.transaction_date, t.list_price, u.name
FROM transactions t JOIN users u ON t.customer_id = u.id
"""

CUSTOMER_TRANSACTION_COUNTS_SQL = f"WITH {_COUNTS_SQL} SELECT customer_id, transaction_count FROM counts"

MOST_ACTIVE_CUSTOMER_SQL = f"""WITH {_COUNTS_SQL}
SELECT customer_id, transaction_count FROM counts ORDER BY transaction_count DESC, customer_id ASC LIMIT 1"""

LEAST_ACTIVE_CUSTOMER_SQL = f"""WITH {_COUNTS_SQL}
SELECT customer_id, transaction_count FROM counts ORDER BY transaction_count ASC, customer_id ASC LIMIT 1"""

FREQUENT_CUSTOMERS_SQL = f"""WITH {_COUNTS_SQL}
SELECT customer_id, transaction_count FROM counts WHERE transaction_count > 10"""

CUSTOMER_ACTIVITY_JOB_SQL = f"""
WITH {_COUNTS_SQL},
most AS (SELECT customer_id FROM counts ORDER BY transaction_count DESC, customer_id ASC LIMIT 1),
least AS (SELECT customer_id FROM counts ORDER BY transaction_count ASC, customer_id ASC LIMIT 1)
SELECT c.customer_id, u.name, c.transaction_count,
       c.customer_id IN (SELECT customer_id FROM most) AS is_most,
       c.customer_id IN (SELECT customer_id FROM least) AS is_least,
       c.transaction_count > 10 AS is_frequent
FROM counts c JOIN users u ON c.customer_id = u.id
"""

TRANSACTION_PRICE_SUMMARY_SQL = """
SELECT COUNT(*) AS row_count, COUNT(list_price) AS price_count,
       CAST(SUM(CAST(list_price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_price,
       CAST(CAST(SUM(CAST(list_price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS DOUBLE) / NULLIF(COUNT(list_price), 0) AS mean_price
FROM transactions
"""

PRODUCT_PRICE_TOTALS_SQL = """
SELECT product_id, COUNT(*) AS row_count, CAST(SUM(CAST(list_price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_price
FROM transactions GROUP BY product_id
"""

DEPARTMENT_PURCHASE_TOTALS_SQL = """
SELECT u.department_id, COUNT(*) AS transaction_count, COUNT(DISTINCT t.customer_id) AS customers,
       CAST(SUM(CAST(t.list_price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_price
FROM transactions t JOIN users u ON t.customer_id = u.id GROUP BY u.department_id
"""

UNION_DISTINCT_IDS_SQL = """
WITH ids AS (SELECT id FROM users UNION SELECT customer_id FROM transactions WHERE customer_id IS NOT NULL)
SELECT id, id IN (SELECT id FROM users) AS in_users,
       id IN (SELECT customer_id FROM transactions WHERE customer_id IS NOT NULL) AS in_transactions
FROM ids WHERE id IS NOT NULL
"""

TRANSACTION_DATE_PARSE_SQL = """
SELECT transaction_id, transaction_date,
  COALESCE(regexp_full_match(transaction_date, '(\\d{4})-(\\d{2})-(\\d{2})'), false) AS matched,
  CASE WHEN regexp_full_match(transaction_date, '(\\d{4})-(\\d{2})-(\\d{2})') THEN CAST(substr(transaction_date, 1, 4) AS INTEGER) END AS year,
  CASE WHEN regexp_full_match(transaction_date, '(\\d{4})-(\\d{2})-(\\d{2})') THEN CAST(substr(transaction_date, 6, 2) AS INTEGER) END AS month,
  CASE WHEN regexp_full_match(transaction_date, '(\\d{4})-(\\d{2})-(\\d{2})') THEN CAST(substr(transaction_date, 9, 2) AS INTEGER) END AS day
FROM transactions
"""

SORTED_PAIRS_TEXT_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY product_id, list_price) AS position,
       '(' || CAST(product_id AS VARCHAR) || ',' || CAST(CAST(list_price AS DECIMAL(38,2)) AS VARCHAR) || ')' AS line
FROM transactions WHERE list_price IS NOT NULL
"""

COMPLETED_ORDERS_EXPORT_SQL = """
SELECT o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate, o_orderpriority
FROM orders WHERE o_orderstatus = 'F'
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT customer_id AS c, product_id AS p FROM transactions WHERE customer_id IS NOT NULL),
n AS (SELECT p, COUNT(*) AS buyers FROM b GROUP BY p)
SELECT x.p AS product_a, y.p AS product_b, any_value(nx.buyers) AS buyers_a, any_value(ny.buyers) AS buyers_b, COUNT(*) AS common_buyers,
       CAST(COUNT(*) AS DOUBLE) * (SELECT COUNT(DISTINCT c) FROM b) / (CAST(any_value(nx.buyers) AS DOUBLE) * any_value(ny.buyers)) AS lift
FROM b x JOIN b y ON x.c = y.c AND x.p < y.p JOIN n nx ON nx.p = x.p JOIN n ny ON ny.p = y.p
GROUP BY x.p, y.p HAVING COUNT(*) >= 5
"""
