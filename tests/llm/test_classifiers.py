"""Quality, toxicity and language: accuracy on held-out documents, and odd rows."""

import os

import numpy as np
import pytest

from quarry.llm.additive_model import AdditiveModel
from quarry.llm.language import classify_languages, document_languages
from quarry.llm.quality import quality_scores, score_quality
from quarry.llm.tables import read_corpus
from quarry.llm.toxicity import LETTERS, Restorer, letter_triples, score_toxicity, toxicity_scores

ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "x"), (5, "word " * 50_000), (5, "word " * 50_000), (6, "123 !!"), (7, "퟿ 😀"), (None, "a b")]


@pytest.fixture(scope="module")
def base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture()
def odd(spark):
    return spark.createDataFrame([(*r, 0.5) for r in ODD], "doc_id long, text string, score double")


def test_quality_of_held_out_documents(spark, base):
    rows = quality_scores(spark, base).where("held_out").join(
        read_corpus(spark, base, "labels").where("quality IS NOT NULL"), "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.97


def test_toxicity_of_held_out_documents(spark, base):
    rows = toxicity_scores(spark, base).where("held_out").join(
        read_corpus(spark, base, "labels").where("toxic IS NOT NULL"), "doc_id").collect()
    assert np.mean([r.predicted for r in rows if r.toxic]) > 0.9
    assert np.mean([r.predicted for r in rows if not r.toxic]) < 0.03


def test_language_of_held_out_documents(spark, base):
    rows = document_languages(spark, base).where("held_out").join(
        read_corpus(spark, base, "documents").where("lang IS NOT NULL").select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.95


def test_disguised_words(spark):
    # made up for the test
    plain = [f"{w} idiot and a {w} loser" for w in ("you", "total", "such", "stupid", "the", "old", "that", "poor", "one", "real")]
    clean = [f"the {w} sat on the mat and talked about {w} things" for w in ("cat", "dog", "loom", "iris", "idle", "hall")] * 9
    disguised = ["you 1d10t", "i d i o t", "an id!ot said", "iiidiooot", "what l0ser is this", "i.d.i.o.t", "IDIOT!!"]
    innocent = ["idle 100 m", "a b c d e", "x=1d10", "***", "10 iris"]
    texts = plain + clean + disguised + innocent
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < len(plain))) for i in range(len(plain + clean))], "doc_id long, toxic int")
    scores = dict(score_toxicity(docs, labels).select("doc_id", "score").collect())
    found = {text: scores[i] >= 0.5 for i, text in enumerate(texts)}
    assert [t for t in disguised if not found[t]] == []
    assert [t for t in innocent + clean if found[t]] == []
    assert Restorer(letter_triples(docs)).restore("1d10t") == "idiot"


def test_disguises_at_word_ends_in_gaps_and_between_signs(spark):
    # made up for the test
    plain = [f"{w} idiot, {w} moron and {w} stupid" for w in ("you", "total", "such", "the", "old", "that", "poor", "one", "real", "an")]
    clean = [f"the {w} sat on the mat and you are a good man who talked about {w} things" for w in ("cat", "dog", "loom", "iris", "idle", "hall")] * 9
    disguised = [
        "$tupid", "iddiot", "mmoron",
        "you are a s t u p i d man", "y o u i d i o t", "i d ! o t",
        "hey,idiot", "<td>good</td><td>idiot</td>", "i" * 60 + "diot", "cat,dog,loom,iris,idle,hall,things,talked,moron",
    ]
    texts = plain + clean + disguised
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < len(plain))) for i in range(len(plain + clean))], "doc_id long, toxic int")
    scores = dict(score_toxicity(docs, labels).select("doc_id", "score").collect())
    assert [t for i, t in enumerate(texts) if t in disguised and scores[i] < 0.5] == []
    assert [t for i, t in enumerate(texts) if t in clean and scores[i] >= 0.5] == []


def test_letter_triples_equal_a_plain_count(spark):
    texts = ["Aba ßä", None, "", "ab一c"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    triples, joined = letter_triples(docs), "  ".join(t or "" for t in texts).lower()
    for place in range(len(joined) - 2):
        a, b, c = (max(0, LETTERS.find(x)) for x in joined[place:place + 3])
        assert triples[a, b, c] >= 1
    assert triples.sum() == len(joined) - 2


def test_odd_rows_and_empty_tables(spark, odd):
    labels = spark.createDataFrame([(4, 1, None), (5, 0, 1), (99, 1, 1)], "doc_id long, quality int, toxic int")
    for found in (score_quality(odd, labels), score_quality(odd, labels.limit(0)), score_toxicity(odd, labels),
                  score_toxicity(odd, labels.limit(0)), classify_languages(odd, {}), classify_languages(odd, {"a": b"word", "b": b"x"})):
        rows = found.collect()
        assert sorted(str(r.doc_id) for r in rows) == sorted(str(r[0]) for r in ODD)
        assert all(0 <= r.score <= 1 for r in rows)
    assert {r.lang_pred for r in classify_languages(odd, {"a": b"word", "b": b"x"}).where("doc_id IN (1, 2, 3, 6)").collect()} == {"und"}
    assert score_quality(odd.limit(0), labels).count() == score_toxicity(odd.limit(0), labels).count() == 0


def test_additive_model_learns_an_interaction():
    rng = np.random.default_rng(1)
    features = rng.random((4000, 3))
    labels = ((features[:, 0] > 0.5) ^ (features[:, 2] > 0.3)).astype(float)
    model = AdditiveModel(features[:3000], labels[:3000])
    assert ((model.score(features[3000:]) > 0.5) == labels[3000:]).mean() > 0.95
