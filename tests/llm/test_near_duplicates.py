"""Near-duplicate groups against comparing every pair of shingle sets."""

import os
import random
import re

from quarry.llm.near_duplicates import near_duplicates
from quarry.llm.tables import read_corpus


def slow_groups(rows, words):
    def shingles(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        size = min(words, len(found))
        return frozenset(tuple(found[i:i + size]) for i in range(len(found) - size + 1)) if found else frozenset()

    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    different = {}
    for i, s in enumerate(sets):
        if s:
            group[i] = group[different.setdefault(s, i)]
    firsts = list(different.items())
    for n, (s, i) in enumerate(firsts):
        for t, j in firsts[:n]:
            if group[i] != group[j] and min(len(s), len(t)) * 10 >= max(len(s), len(t)) * 8:
                common = len(s & t)
                if 100 * common >= 80 * (len(s) + len(t) - common):
                    group = [group[i] if g == group[j] else g for g in group]
    least = {}
    for g, (doc_id, _) in zip(group, rows):
        least[g] = min(doc_id, least.get(g, doc_id))
    return sorted((d, len(s), least[g], least[g] == d) for (d, _), s, g in zip(rows, sets, group))


def found_groups(df):
    return sorted(tuple(r)[:4] for r in df.collect())


def test_made_up_copies(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for group in range(12):
        text = rng.choices(words, k=rng.choice([6, 30, 90]))
        for _ in range(rng.choice([1, 3, 40])):
            copy = [w if rng.random() > 0.03 * rng.random() * 3 else rng.choice(words) for w in text]
            rows.append((len(rows), " ".join(copy)))
    rows += [(1000, None), (1001, ""), (1002, " \t\n"), (1003, "One"), (1004, "one "), (1005, "a b"), (1006, "A b"),
             (1007, "É x"), (1008, "é x"), (1009, "b a"), (1010, "r " * 30_000), (1011, "R " * 20_000), rows[0], (5, rows[40][1])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, set_key int").repartition(3)
    expected = slow_groups(rows, 4)
    assert found_groups(near_duplicates(docs, words=4)) == expected
    # clusters cut into many blocks give the same groups
    assert found_groups(near_duplicates(docs, words=4, block_shingles=200)) == expected
    assert near_duplicates(docs.limit(0)).count() == 0


def test_documents(spark):
    docs = read_corpus(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), "documents")
    rows = [tuple(r) for r in docs.where("doc_id IS NOT NULL").select("doc_id", "text").collect()]
    assert found_groups(near_duplicates(docs.where("doc_id IS NOT NULL"), words=4)) == slow_groups(rows, 4)


def test_rows_without_an_id_are_linked(spark):
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(None, text), (4, text + " end"), (None, "a b c"), (None, None), (6, "b"), (2, "b"), (6, text + " and")],
                                 "doc_id long, text string")
    rows = near_duplicates(docs, words=4).collect()
    assert sorted(repr((r.doc_id, r.component_id, r.kept, r.chosen)) for r in rows) == sorted(map(repr, [
        (None, 4, False, False), (4, 4, True, True), (None, None, True, True), (None, None, True, True), (6, 2, False, False), (2, 2, True, True),
        (6, 4, False, False)]))
