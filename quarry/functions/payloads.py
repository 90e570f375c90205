"""JSON payload helpers built on Spark's VARIANT type.

``try_parse_json`` turns a text into a variant (null when it is not JSON);
``schema_of_variant`` then tells the JSON type of any field, so checks such
as "present, not null, of the right JSON type" stay JVM-side and need no
Python.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_KIND_TYPES = {"int": INTEGER_TYPES, "string": ["STRING"], "bool": ["BOOLEAN"]}
_KIND_CASTS = {"int": "bigint", "string": "string", "bool": "boolean"}


def parse(messages: DataFrame, text: Column) -> Column:
    """``text`` of ``messages`` as a variant. Objects may repeat a key; its last value counts."""
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json(text)


def is_object(v: Column) -> Column:
    """True when the variant is a JSON object (false for other JSON or null)."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def json_type(v: Column, field: str) -> Column:
    """JSON type name of ``field`` (null when absent, 'VOID' for JSON null)."""
    return F.schema_of_variant(F.try_variant_get(v, f"$.{field}", "variant"))


def has_field(v: Column, field: str, kind: str) -> Column:
    """``field`` is present, not null and of JSON type ``kind`` (int, string, bool)."""
    return F.coalesce(json_type(v, field).isin(_KIND_TYPES[kind]), F.lit(False))


def field(v: Column, name: str, kind: str) -> Column:
    """Value of ``name`` as the Spark type of ``kind``; null unless it has that JSON type."""
    return F.when(has_field(v, name, kind), F.try_variant_get(v, f"$.{name}", _KIND_CASTS[kind]))


def complete(v: Column, required: Mapping[str, str]) -> Column:
    """Every required field present, non-null and of its JSON type."""
    cond = F.lit(True)
    for name, kind in required.items():
        cond = cond & has_field(v, name, kind)
    return cond
