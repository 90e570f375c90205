"""Web archive records of pages that had not changed, completed from earlier captures.

A crawler that gets "304 Not Modified" stores a revisit record without a body.
It belongs to the latest earlier full response for the same canonical URL, if
their validators agree; headers that such an answer may update replace the
stored ones.

The search for that response is an as-of join in two steps, within a slice of
time and over the last responses of earlier slices, so that a URL captured
very often is spread over many tasks. Only ids, times and validators take part
in it; headers and bodies are joined to its result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that describe the stored body, which a revisit can't change.
BODY_HEADERS = ["content-length", "content-encoding", "content-type", "content-range", "transfer-encoding"]


def canonical_url(url: Column) -> Column:
    """Scheme and host in lower case, without default port and fragment, with a path."""
    parts = r"(?s)^([^:/?#]+)://([^/?#]*)([^?#]*)(\?[^#]*)?"
    scheme, path = F.lower(F.regexp_extract(url, parts, 1)), F.regexp_extract(url, parts, 3)
    host = F.regexp_replace(F.lower(F.regexp_extract(url, parts, 2)), r"(?<!:):$", "")
    for usual, port in (("http", 80), ("https", 443)):
        host = F.when(scheme == usual, F.regexp_replace(host, rf"(?<!:):{port}$", "")).otherwise(host)
    whole = F.concat(scheme, F.lit("://"), host, F.when(path == "", "/").otherwise(path), F.regexp_extract(url, parts, 4))
    return F.when(scheme == "", url).otherwise(whole)


def resolve_revisits(records: DataFrame, slice_seconds: int = 86_400) -> DataFrame:
    """Each revisit of ``records`` with what it stands for.

    ``records`` has ``record_id`` (unique), ``url``, ``captured_at``, ``kind``
    (``response`` or ``revisit``), ``headers`` (map, names in lower case) and
    ``body``. The result has ``record_id``, ``response_id``, ``outcome``,
    ``headers`` and ``body``. The outcome is ``missing`` without an earlier
    response, ``changed`` if the entity tags differ (or, without two tags, the
    times of modification), else ``resolved``; only then are there headers and
    a body. Revisits with a null URL or time are ``missing``.
    """
    tag = F.regexp_replace(F.col("headers")["etag"], "^W/", "")
    light = records.select(
        "record_id", "kind", canonical_url(F.col("url")).alias("page"), F.unix_micros("captured_at").alias("at"),
        tag.alias("tag"), F.col("headers")["last-modified"].alias("modified"),
    ).withColumn("slice", F.floor(F.col("at") / (slice_seconds * 1_000_000)))
    placed = light.where("page IS NOT NULL AND at IS NOT NULL").withColumn(
        "full", F.when(F.col("kind") == "response", F.struct("at", "record_id", "tag", "modified")))
    before = Window.partitionBy("page", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    within = placed.withColumn("near", F.max("full").over(before)).where("kind = 'revisit'")
    slices = placed.groupBy("page", "slice").agg(F.max("full").alias("full")).select("page", "slice", F.max("full").over(
        Window.partitionBy("page").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)).alias("far"))
    found = within.join(slices, ["page", "slice"]).select("record_id", F.coalesce("near", "far").alias("full"))

    revisits = light.where("kind = 'revisit'").join(found, "record_id", "left")
    same = F.coalesce(F.col("tag") == F.col("full.tag"), F.col("modified") == F.col("full.modified"), F.lit(True))
    outcome = F.when(F.col("full").isNull(), "missing").when(same, "resolved").otherwise("changed")
    judged = revisits.select("record_id", F.col("full.record_id").alias("response_id"), outcome.alias("outcome"))
    judged = judged.withColumn("source", F.when(F.col("outcome") == "resolved", F.col("response_id")))

    updates = records.where("kind = 'revisit'").select("record_id", F.map_filter(
        F.coalesce("headers", F.create_map().cast("map<string,string>")), lambda name, _: ~name.isin(BODY_HEADERS)).alias("updates"))
    stored = records.where("kind = 'response'").select(
        F.col("record_id").alias("source"), F.coalesce("headers", F.create_map().cast("map<string,string>")).alias("old"), "body")
    merged = F.map_concat(F.map_filter("old", lambda name, _: ~F.map_contains_key("updates", name)), "updates")
    return judged.join(updates, "record_id").join(stored, "source", "left").select(
        "record_id", "response_id", "outcome", F.when(F.col("source").isNotNull(), merged).alias("headers"), "body")
