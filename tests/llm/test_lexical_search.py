"""Ranked documents against scoring every document for every item."""

import os
import random
import re
from collections import Counter
from math import floor, log

from quarry.llm.lexical_search import ranked_documents
from quarry.llm.tables import read_corpus

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items, k):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs if doc_id is not None]
    documents, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    holders = Counter(term for _, c in counts for term in c)
    asked = {}
    for item_id, text in items:
        if item_id is not None and terms(text):
            asked.setdefault(item_id, set()).update(terms(text))
    found = []
    for item_id, wanted in asked.items():
        scores = []
        for doc_id, c in counts:
            m = 100 - 50 + (50 * sum(c.values()) * documents) // total
            score = sum(floor(1000 * log((2 * documents + 2) / (2 * holders[t] + 1))) * ((1000000000 * c[t]) // (1000 * c[t] + 20 * m))
                        for t in wanted if c[t])
            if score > 0:
                scores.append((-score, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def test_made_up_texts(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(60)] + ["É", "é", "漢字", "x_y", "A-b"]
    chances = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(rng.choices(words, chances, k=rng.choice([1, 5, 30, 200])))) for i in range(900)]
    docs += [(1000 + i, docs[7][1]) for i in range(300)]  # a large group of copies
    docs += [(2000, None), (2001, ""), (2002, "..."), (2003, "w1 " * 50_000), (None, "w1 w2"), docs[3]]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 12)))) for i in range(30)]
    items += [(3, "w5 w6"), (50, None), (51, ""), (52, "unheard"), (None, "w1"), (53, docs[7][1])]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, n int").repartition(4)
    asked = spark.createDataFrame([(*i, 1.0) for i in items], "item_id long, text string, score double")
    for k, block_terms in ((20, 50_000), (5, 60)):
        assert sorted(map(tuple, ranked_documents(table, asked, k, block_terms).collect())) == plain_ranking(docs, items, k)
    assert ranked_documents(table.limit(0), asked).count() == ranked_documents(table, asked.limit(0)).count() == 0


def test_documents(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, items = (read_corpus(spark, base, name) for name in ("documents", "benchmark"))
    rows = [[tuple(r) for r in df.collect()] for df in (docs.select("doc_id", "text"), items.select("item_id", "text"))]
    assert sorted(map(tuple, ranked_documents(docs, items).collect())) == plain_ranking(*rows, 50)
