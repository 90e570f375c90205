"""Revisits against a search through all records."""

import datetime as dt
import random

from quarry.llm.revisits import canonical_url, resolve_revisits


def test_equals_searching_all_records(spark):
    rng = random.Random(3)
    urls = ["http://A.org", "http://a.org/", "http://a.org:80/#x", "https://a.org/?q=1", "b", None]
    page = {"http://A.org": "a", "http://a.org/": "a", "http://a.org:80/#x": "a"}
    rows = []
    for i in range(300):
        kind = rng.choice(["response", "revisit"])
        headers = {"etag": rng.choice(["1", 'W/1', "2"]), "date": str(i), "content-length": str(i)} if rng.random() < 0.8 else None
        at = None if i % 50 == 0 else dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randrange(200))
        rows.append((i, rng.choice(urls), at, kind, headers, f"body {i}" if kind == "response" else None, 0))
    records = spark.createDataFrame(
        rows, "record_id long, url string, captured_at timestamp, kind string, headers map<string,string>, body string, source int")
    found = {r.record_id: r for r in resolve_revisits(records).collect()}
    assert len(found) == sum(r[3] == "revisit" for r in rows)
    tag = lambda h: h and h["etag"].removeprefix("W/")
    for i, url, at, kind, headers, *_ in rows:
        if kind == "revisit":
            earlier = [r for r in rows if r[3] == "response" and url and at and r[2] and r[1]
                       and page.get(r[1], r[1]) == page.get(url, url) and r[2] < at]
            last = max(earlier, key=lambda r: (r[2], r[0]), default=None)
            changed = last and headers and last[4] and tag(headers) != tag(last[4])
            outcome = "missing" if not last else "changed" if changed else "resolved"
            assert (found[i].outcome, found[i].response_id) == (outcome, last and last[0])
            if outcome == "resolved":
                new = {k: v for k, v in (headers or {}).items() if k != "content-length"}
                assert found[i].headers == (last[4] or {}) | new and found[i].body == last[5]
            else:
                assert found[i].headers is None and found[i].body is None
    assert resolve_revisits(records.limit(0)).count() == 0


def test_usual_ports_belong_to_their_scheme(spark):
    urls = ["http://a.org:80/x", "http://a.org:443/x", "https://a.org:443/x", "https://a.org:80/x", "http://[::80]/x", "HTTP://A.org:"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    assert [r[0] for r in df.select(canonical_url(df.url)).collect()] == [
        "http://a.org/x", "http://a.org:443/x", "https://a.org/x", "https://a.org:80/x", "http://[::80]/x", "http://a.org/"]
