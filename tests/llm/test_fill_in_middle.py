"""Rearranged documents against a plain version, and their way back."""

import hashlib
import re

from quarry.llm.fill_in_middle import fill_in_middle


def plain_version(doc_id, text, percent, suffix_first):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return doc_id, len(lines), "plain", None, None, text, text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < suffix_first:
        return doc_id, len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}", text
    return doc_id, len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}", text


def test_equals_a_plain_version(spark):
    texts = [None, "", "\n", "\n\n", "one", "one\n", "a\nb", "a\r\nb\n\nc", "<P> stays\nwhole", "ends in <\n<\nP>\nS>", "é😀\n漢字\n\n",
             "x\n" * 20_000, "y" * 200_000 + "\nz", " \n\t", "same\nrow"]
    rows = [(i * 7 + j, t, "x") for j in range(6) for i, t in enumerate(texts)]
    rows += [rows[-1], (None, "no\nid\nhere", "x"), (-5, "a\nb\nc", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string").repartition(3)
    for percent, suffix_first in ((100, 50), (60, 0)):
        found = fill_in_middle(docs, percent, suffix_first).collect()
        assert sorted(map(repr, map(tuple, found))) == sorted(repr(plain_version(d, t, percent, suffix_first)) for d, t, _ in rows)
    assert fill_in_middle(docs.limit(0)).count() == 0
