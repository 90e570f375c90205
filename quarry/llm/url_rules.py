"""Allow and block rules for URLs, matched in one sorted sweep.

A host is written backwards, each label with a dot behind it, so the hosts
under a rule's host fill one interval of the sorted keys. Rules and URLs are
sorted together by that key. Where an interval opens or closes, the rules of
all hosts then open (that host and its parents) become the active ones. A URL
has the active rules of the last such boundary before it, and the longest of
them whose path starts the URL's path decides.

URLs are dealt evenly to the sweeps, whatever their hosts, and each sweep
reads all rules; so a host with most of the URLs makes no sweep longer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tables import read_corpus, spread

#: (verdict, host, path): each host covers its subdomains, each path what starts with it.
WEB_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://`` or for null."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def host_key(labels: Column) -> Column:
    """Labels of a host from the last to the first, each with a dot behind it: ``org.example.www.``."""
    return F.concat(F.array_join(labels, "."), F.lit("."))


def boundaries(rules: DataFrame) -> DataFrame:
    """Where the active rules change along the sorted host keys: ``at`` and ``active`` from there on."""
    host = F.translate("host", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    hosts = rules.dropna(subset=["verdict", "host", "path"]).groupBy(host.alias("host")).agg(
        F.collect_set(F.struct(
            F.length(F.concat("host", "path")).alias("size"), F.concat(host, "path").alias("rule"), "verdict", "path",
        )).alias("rules"))
    hosts = hosts.withColumn("labels", F.reverse(F.split("host", r"\."))).withColumn("key", host_key(F.col("labels")))
    parents = hosts.select("key", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("labels")), lambda n: host_key(F.slice("labels", 1, n)))).alias("parent"))
    stacks = (parents.join(hosts.select(F.col("key").alias("parent"), "rules"), "parent")
              .groupBy("key").agg(
                  F.flatten(F.collect_list("rules")).alias("open"),
                  F.flatten(F.collect_list(F.when(F.col("parent") != F.col("key"), F.col("rules")))).alias("left")))
    # '/' is the character after '.', so this is the first key beyond all that start with the host's
    beyond = F.concat(F.expr("left(key, length(key) - 1)"), F.lit("/"))
    return stacks.select(F.col("key").alias("at"), F.col("open").alias("active")).unionAll(
        stacks.select(beyond, F.col("left")))


def judge_urls(pages: DataFrame, rules: DataFrame, sweeps: int | None = None, otherwise: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, the deciding ``rule`` (host and path) and the ``verdict`` for every row.

    The longest fitting rule decides; of equally long ones the last by name.
    If none fits, ``rule`` is null and the verdict is ``otherwise``. Null URLs
    and those without ``://`` have an empty host, which no rule fits. Rules
    with a null part are ignored; repeated pages give repeated rows.
    """
    sweeps = sweeps or int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"), spread(sweeps).alias("sweep"))
    urls = urls.withColumns({"at": host_key(F.reverse(F.split("host", r"\."))), "is_url": F.lit(True)})
    changes = boundaries(rules).withColumns({
        "sweep": F.explode(F.sequence(F.lit(0), F.lit(sweeps - 1))), "is_url": F.lit(False)})
    order = Window.partitionBy("sweep").orderBy("at", "is_url").rowsBetween(Window.unboundedPreceding, 0)
    swept = urls.unionByName(changes, allowMissingColumns=True).withColumn(
        "active", F.last("active", ignorenulls=True).over(order)).where("is_url")
    best = F.array_max(F.filter("active", lambda rule: F.startswith(F.col("path"), rule["path"])))
    return swept.withColumn("best", best).select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))


def judged_pages(spark: SparkSession, base: str) -> DataFrame:
    """The verdict of the web rules on every page."""
    rules = spark.createDataFrame(WEB_RULES, "verdict string, host string, path string")
    return judge_urls(read_corpus(spark, base, "pages"), rules)


JUDGED_PAGES_SQL = r"""
WITH urls AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '^.*?://([^/?#]*)([^?#]*)', 1, 's'), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '^.*?://([^/?#]*)([^?#]*)', 2, 's'), '') AS path
    FROM pages
), found AS (
    SELECT *, host = 'org' OR host LIKE '%.org' AS org, host = 'com' OR host LIKE '%.com' AS com,
           host = 'example.org' OR host LIKE '%.example.org' AS example
    FROM urls
), ruled AS (
    SELECT *, CASE WHEN example AND path LIKE '/en/1%' THEN 'example.org/en/1'
                   WHEN example AND path LIKE '/es/%' THEN 'example.org/es/'
                   WHEN org AND path LIKE '/%' THEN 'org/'
                   WHEN com AND path LIKE '/fr/%' THEN 'com/fr/'
                   WHEN com AND path LIKE '/de/%' THEN 'com/de/' END AS rule
    FROM found
)
SELECT page_id, host, path, rule,
       CASE WHEN rule LIKE 'example%' OR rule = 'com/de/' THEN 'block' ELSE 'allow' END AS verdict
FROM ruled
"""
