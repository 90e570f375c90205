"""Row filters, predicates and null handling."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def in_ranges(ranges: Mapping[str, tuple[float, float]]) -> Column:
    """True when every named measure lies in its closed range.

    Nulls and NaN fail: Spark orders NaN above every number, so an explicit
    NaN test is needed next to ``between``.
    """
    cond = F.lit(True)
    for name, (lo, hi) in ranges.items():
        c = F.col(name)
        cond = cond & c.isNotNull() & ~F.isnan(c) & c.between(lo, hi)
    return cond


def drop_nulls(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any required column."""
    return df.na.drop(how="any", subset=list(required))


def fill_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls column by column with a default of the column's type."""
    return df.na.fill(dict(defaults))


def filter_modulo(df: DataFrame, col: str, divisor: int = 2, remainder: int = 0) -> DataFrame:
    """Keep rows whose value leaves ``remainder`` modulo ``divisor``.

    The remainder is taken in the non-negative sense, so -4 is even.
    """
    return df.filter(F.pmod(F.col(col), F.lit(divisor)) == remainder)


def filter_compare(df: DataFrame, col: str, gt=None, ge=None, lt=None, le=None) -> DataFrame:
    """Thresholds and open or closed ranges on one column; nulls never pass."""
    c = F.col(col)
    cond = c.isNotNull()
    if gt is not None:
        cond = cond & (c > gt)
    if ge is not None:
        cond = cond & (c >= ge)
    if lt is not None:
        cond = cond & (c < lt)
    if le is not None:
        cond = cond & (c <= le)
    return df.filter(cond)


def filter_in(df: DataFrame, col: str, values: Iterable[object]) -> DataFrame:
    """Membership in a fixed set, compared exactly; nulls never match."""
    return df.filter(F.col(col).isin(list(values)))


def filter_text(df: DataFrame, col: str, text: str, mode: str = "prefix", ignore_case: bool = False) -> DataFrame:
    """Prefix or substring match, optionally ignoring case."""
    c = F.col(col)
    t = F.lit(text)
    if ignore_case:
        c, t = F.lower(c), F.lower(t)
    if mode == "prefix":
        return df.filter(c.startswith(t))
    if mode == "contains":
        return df.filter(c.contains(t))
    raise ValueError(f"unknown mode {mode!r}")


def delimited_field(col: str | Column, index: int, sep: str = ",") -> Column:
    """The ``index``-th (0-based) field of a delimited text, or null if absent."""
    c = F.col(col) if isinstance(col, str) else col
    parts = F.split(c, _regex_literal(sep), -1)
    return F.when(F.size(parts) > index, parts.getItem(index))


def filter_delimited(
    df: DataFrame, col: str, index: int, predicate: Callable[[Column], Column], sep: str = ","
) -> DataFrame:
    """Keep raw lines whose ``index``-th field satisfies ``predicate``.

    Lines with too few fields never pass.
    """
    field = delimited_field(col, index, sep)
    return df.filter(F.coalesce(predicate(field), F.lit(False)))


def _regex_literal(text: str) -> str:
    special = set(".^$*+?()[]{}|\\")
    return "".join("\\" + ch if ch in special else ch for ch in text)


def parse_delimited(df: DataFrame, col: str, schema: str, sep: str = ",") -> DataFrame:
    """Raw delimited lines to typed columns, split at every ``sep``: quotes mean nothing.

    Fields beyond the schema are ignored; missing, empty or unparsable ones are null.
    """
    fields = StructType.fromDDL(schema).fields
    return df.select("*", *(F.nullif(delimited_field(col, i, sep), F.lit("")).try_cast(f.dataType).alias(f.name)
                            for i, f in enumerate(fields)))


def checked_fields(line: str, schema: str, sep: str = ",") -> tuple[Column, list[Column]]:
    """Whether a delimited line fits ``schema``, and its fields as the schema's columns.

    The line is split at every ``sep``, whatever quotes or line breaks it
    holds, and empty fields at its end don't count. It fits if it has enough
    fields and its numbers are whole ones of their type: digits with an
    optional sign. Text stays as it is, and further fields are ignored.
    """
    parts = F.split(F.rtrim(F.col(line), F.lit(sep)), _regex_literal(sep), -1)
    columns = StructType.fromDDL(schema).fields
    fits, fields = F.size(parts) >= len(columns), []
    for i, column in enumerate(columns):
        field = F.get(parts, F.lit(i))
        if not isinstance(column.dataType, StringType):
            number = F.when(field.rlike(r"\A[+-]?[0-9]+\z"), field.try_cast(column.dataType))
            fits, field = fits & number.isNotNull(), number
        fields.append(field.alias(column.name))
    return F.coalesce(fits, F.lit(False)), fields
