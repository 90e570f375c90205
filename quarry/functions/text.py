"""Text helpers: tags, tokens, characters, keys and templates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def trim_space(c: Column) -> Column:
    """Strip leading and trailing white space (not only U+0020)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def split_tags(df: DataFrame, col: str, sep: str, name: str) -> DataFrame:
    """One row per separated tag, trimmed; empty tags and null lists give no rows."""
    pattern = "".join("\\" + ch if ch in ".^$*+?()[]{}|\\" else ch for ch in sep)
    tags = df.withColumn(name, F.explode(F.split(F.col(col), pattern, -1)))
    return tags.withColumn(name, trim_space(F.col(name))).where(F.col(name) != "")


def remap_values(c: Column, mapping: Mapping[str, str]) -> Column:
    """Replace listed labels exactly; every other value passes unchanged."""
    out = c
    for old, new in mapping.items():
        out = F.when(c == old, F.lit(new)).otherwise(out)
    return out


def lines(text: Column) -> Column:
    """Lines of a text: split at '\\n', separators dropped."""
    return F.split(text, "\n", -1)


def line_tokens(line: Column) -> Column:
    """Tokens of one line: trailing U+0020 removed, then split at every single
    space, so leading and doubled spaces give empty tokens. A line that is
    empty after trimming has no tokens (an empty array)."""
    trimmed = F.rtrim(line)
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, " ", -1))


def code_points(text: Column) -> Column:
    """The characters of a text as Unicode code points.

    Texts within the basic plane take a plain character split; only texts
    holding a character beyond it take the slower regex, whose '.' (in
    DOTALL mode, so line breaks count too) matches a whole surrogate pair.
    """
    beyond_basic_plane = text.rlike("[\\x{10000}-\\x{10FFFF}]")
    return (F.when(text == "", F.array().cast("array<string>"))
            .when(beyond_basic_plane, F.regexp_extract_all(text, F.lit("(?s)."), 0))
            .otherwise(F.split(text, "", -1)))


def message_key(prefix: str, name: Column) -> Column:
    """A prefix plus the name with every space (U+0020) made an underscore."""
    return F.concat(F.lit(prefix), F.translate(name, " ", "_"))
