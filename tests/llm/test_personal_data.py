"""Personal data: patterns against their plain form, decoding against all labellings, and what the model adds."""

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest

from quarry.llm.personal_data import EXAMPLES, exact_spans, find_personal_data, marked_words, personal_data
from quarry.llm.sequence_labels import ChainField, passes_luhn
from quarry.llm.tables import read_corpus


def plain_spans(text):
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(part) <= 255 for part in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                    if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


def test_patterns_equal_their_plain_form():
    rng = random.Random(3)
    pieces = ["a", "b.c", "@", ".", "-", "+", " ", "12", "255", "256", "4111111111111111", "4111 1111 1111 1111", "é", "\n", "(0)", "x@y.z", "0001"]
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 14)))
        assert exact_spans(text) == plain_spans(text), text
    assert exact_spans("a" * 300_000 + "1" * 300_000) == []


def test_check_digits():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


@pytest.fixture(scope="module")
def model():
    pairs = [marked_words(sentence) for sentence in EXAMPLES]
    return ChainField([words for words, _ in pairs], [labels for _, labels in pairs], 5)


def test_decoding_equals_trying_all_labellings(model):
    rng = np.random.default_rng(4)
    lengths = [1, 2, 5, 4, 3, 5]
    scores = rng.normal(0, 2, (sum(lengths), 5))
    first = np.cumsum(lengths) - lengths
    labels = model.decode(scores, first, np.array(lengths))
    for start, length in zip(first, lengths):
        def total(path):
            moves = sum(model.moves[a, b] for a, b in zip((0, *path), (*path, 0)))
            return moves + sum(scores[start + i, label] for i, label in enumerate(path))

        assert tuple(labels[start:start + length]) == max(itertools.product(range(5), repeat=length), key=total)


def test_runs_lose_nothing(model):
    rng = np.random.default_rng(5)
    for _ in range(50):
        scores = rng.normal(0, 3, (60, 5)) + [rng.integers(0, 8), 0, 0, 0, 0]
        whole = model.decode(scores, np.array([0]), np.array([60]))
        assert (model.decode(scores, *model.open_runs(scores)) == whole).all()


def test_what_the_model_adds(spark):
    # made up for the test
    texts = ["ring me on (222) 555-1234 or 333-555-9999 tonight", "write to zed (at) host (dot) com now", "+1 (826) 555-4081 190.137.2.99 here",
             "the dog sat on 12 mats for 3 hours", None, "", " \n", "x" * 100_000, "a@b.cd " * 5000, "12 " * 20_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(0, texts[0], 1), (None, "a@b.cd", 1)],
                                 "doc_id long, text string, exact int")
    labelled = spark.createDataFrame([(s,) for s in [*EXAMPLES, None, ""]], "sentence string")
    rows = find_personal_data(docs, labelled).collect()
    assert len(rows) == len(texts) + 2
    found = {r.doc_id: ([(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.added], len(r.exact)) for r in rows if r.doc_id is not None}
    assert found[0] == ([("phone", "(222) 555-1234"), ("phone", "333-555-9999")], 0)
    assert [kind for kind, _ in found[1][0]] == ["email"]
    assert ("phone", "+1 (826) 555-4081") in found[2][0]
    assert [found[i] for i in range(3, 8)] == [([], 0)] * 5
    assert found[8] == ([], 5000) and found[9][1] == 0
    assert all(not r.added for r in find_personal_data(docs, labelled.limit(0)).collect())
    assert find_personal_data(docs.limit(0), labelled).count() == 0


def test_documents(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    texts = dict(read_corpus(spark, base, "documents").select("doc_id", "text").collect())
    for row in personal_data(spark, base).collect():
        spans = plain_spans(texts[row.doc_id] or "")
        exact = [":".join(map(str, span)) for span in spans]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(k == kind for k, _, _ in spans) for kind in ("email", "ip", "card", "phone")]
        assert row.base_sha256 == hashlib.sha256(",".join(exact).encode()).hexdigest()
        found = row.spans.split(",") if row.spans else []
        assert set(exact) <= set(found)
        order = [(["email", "ip", "card", "phone"].index(kind), int(start)) for kind, start, _ in (s.split(":") for s in found)]
        assert order == sorted(order)
