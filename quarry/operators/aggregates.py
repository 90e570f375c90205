"""Grouped aggregates, exact money sums, deduplication and nesting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def money(col: str | Column) -> Column:
    """A monetary double taken to cents as an exact decimal (half-up on its
    shortest decimal form). NaN and infinities are not amounts: null. An
    amount too large for the type fails the job instead of missing in a sum."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.abs(c.cast("double")) < float("inf"), c.cast(MONEY))  # NaN sorts above infinity


def exact_sum(col: str | Column) -> Column:
    """Sum of money in cents; reproducible in any order, null when all null."""
    return F.sum(money(col)).cast(MONEY)


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, null on a zero or null denominator."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def agg_measure_totals(
    df: DataFrame, keys: Sequence[str], measure: str, total: str = "total", count: str = "row_count"
) -> DataFrame:
    """Exact total and row count of a money measure per key.

    Partial aggregation runs before the shuffle, so a hot key costs one
    partial row per task, not one row per record.
    """
    return df.groupBy(*keys).agg(exact_sum(measure).alias(total), F.count(F.lit(1)).alias(count))


def agg_holiday_comparison(
    df: DataFrame, keys: Sequence[str], flag: str, measure: str,
    true_name: str = "Holiday_Sales", false_name: str = "Non_Holiday_Sales",
) -> DataFrame:
    """Flagged and unflagged totals side by side, in one pass.

    Rows with a null flag are dropped first; a side without rows stays null.
    """
    amount = money(measure)
    return (
        df.where(F.col(flag).isNotNull())
        .groupBy(*keys)
        .agg(
            F.sum(F.when(F.col(flag), amount)).cast(MONEY).alias(true_name),
            F.sum(F.when(~F.col(flag), amount)).cast(MONEY).alias(false_name),
        )
    )


def agg_duplicate_keys(df: DataFrame, keys: Sequence[str], count: str = "count") -> DataFrame:
    """Keys that occur in more than one row, with their row counts."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count)).where(F.col(count) > 1)


def agg_dedup_audit(df: DataFrame) -> DataFrame:
    """One row: rows before and after whole-row deduplication, and the difference.

    One shuffle: rows are grouped by all columns (nulls group together),
    then the group sizes are summed.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return groups.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.count(F.lit(1)).alias("rows_after"),
    ).withColumn("rows_removed", F.col("rows_before") - F.col("rows_after"))


def agg_expand_count(df: DataFrame, exprs: Sequence[Column], name: str = "value") -> DataFrame:
    """Emit several values per row and count how often each value occurs."""
    return (
        df.select(F.explode(F.array(*exprs)).alias(name))
        .groupBy(name)
        .agg(F.count(F.lit(1)).alias("count"))
    )


def agg_group_collect(df: DataFrame, keys: Sequence[str], value: Column, name: str = "values") -> DataFrame:
    """All values of each key as one sorted array (repeats kept).

    The array is the result, so a group's values meet in one task; use it
    where groups are bounded or the array is the wanted output.
    """
    return df.groupBy(*keys).agg(F.sort_array(F.collect_list(value)).alias(name))


def agg_first_n(df: DataFrame, keys: Sequence[str], order: str, n: int, name: str) -> DataFrame:
    """The ``n`` smallest values of ``order`` per key, ascending, repeats kept.

    Written as ``row_number() <= n`` so Spark limits each group before and
    after the shuffle (WindowGroupLimit); at most ``n`` rows per group and
    task cross the network.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).asc())
    top = df.select(*keys, order).withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= n)
    return top.groupBy(*keys).agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct(F.col("__rn"), F.col(order)))), lambda s: s[order]
        ).alias(name)
    )


def nest_children(
    parent: DataFrame,
    child: DataFrame,
    parent_key: str,
    child_fk: str,
    name: str,
    fields: Mapping[str, str | Column],
    sort_field: str,
) -> DataFrame:
    """Attach each parent's children as an array of structs sorted by ``sort_field``.

    Children are grouped once per parent key (one shuffle), then left-joined,
    so a parent without children gets an empty array.
    """
    cols = [(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in fields.items()]
    ordered = [sort_field] + [k for k in fields if k != sort_field]
    nested = child.select(F.col(child_fk).alias("__fk"), F.struct(*cols).alias("__c")).groupBy("__fk").agg(
        F.sort_array(F.collect_list(F.struct(*[F.col("__c")[k].alias(k) for k in ordered]))).alias("__arr")
    )
    empty = F.array().cast(nested.schema["__arr"].dataType)
    out = parent.join(nested, F.col(parent_key) == F.col("__fk"), "left")
    keep = [F.col(f"__arr")]
    reshaped = F.transform(F.coalesce(*keep, empty), lambda s: F.struct(*[s[k].alias(k) for k in fields]))
    return out.withColumn(name, reshaped).drop("__fk", "__arr")
