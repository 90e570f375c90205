"""The sorted sweep against testing every rule for every URL, and against SQL."""

import os

from quarry.llm.url_rules import JUDGED_PAGES_SQL, judge_urls, judged_pages
from tests.helpers import assert_same_rows, duckdb_rows, spark_rows

RULES = [("allow", "org", "/"), ("block", "example.org", "/a"), ("allow", "x.example.org", "/a/b"), ("block", "a.b", ""),
         ("block", "example.org", "/a"), ("block", None, "/"), ("allow", "Com", "/"), ("block", "com", "/shop/")]
URLS = [None, "", "no scheme", "http://", "http://org", "http://ORG/", "https://m.example.org/a/b?x#y", "s://x.example.org/a/b",
        "s://y.x.example.org/a/bc", "s://notexample.org/a", "s://example.org./a", "s://b/", "s://a.b", "s://c.a.b#f", "s://com/shop",
        "s://www.com/shop/1", "s://org.example/a", "s://x/://org/", "s://example-x.org/a\n", "s://é.com/shop/"] * 2


def slow_verdict(url):
    rest = (url or "").partition("://")[2]
    cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host, rest = rest[:cut].lower(), rest[cut:]
    path = rest.split("?")[0].split("#")[0]
    fits = [(len(h + p), (h + p).lower(), v) for v, h, p in RULES if h is not None
            and ("." + host).endswith("." + h.lower()) and path.startswith(p)]
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


def test_equals_testing_every_rule(spark):
    pages = spark.createDataFrame([(i, u, "z") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    found = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, rules, sweeps=3).collect()}
    assert found == {i: slow_verdict(u) for i, u in enumerate(URLS)}
    assert {r.verdict for r in judge_urls(pages, rules.limit(0), otherwise="block").collect()} == {"block"}
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_pages_equal_sql(spark):
    for name in ("sf0.001", "odd"):
        base = os.path.join(os.environ["TEST_DATA_DIR"], name)
        found = judged_pages(spark, base)
        columns, expected = duckdb_rows(base, JUDGED_PAGES_SQL)
        assert found.columns == columns
        assert_same_rows(spark_rows(found), expected)
