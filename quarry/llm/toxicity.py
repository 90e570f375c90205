"""Toxic documents, also where their words are disguised.

Disguised words are read as a message through a noisy channel: a digit or sign
may stand for a letter or for nothing, a letter may be repeated, and letters
may be spaced out. Each such word becomes a lattice of what its characters can
mean, and the Viterbi algorithm picks the reading that is likeliest under a
model of letter triples counted over the whole corpus. The restored words are
then scored.

A word tells by its first letters. What those say is learned from labelled
documents: how many clean and toxic ones have them, the latter no more than the
different words they follow there, so that a toxic text copied many times
counts little more than once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import Remembered, fold, map_arrow, read_corpus, stored, text_key

#: What a character other than a letter may stand for, besides nothing.
DISGUISES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
             "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "(": "c", "£": "l"}
LEAST = 0.6  # chance from which a word counts
USUAL = 0.1  # chance that a document is toxic before anything is known of its words
SUBSTITUTED, DROPPED, REPEATED = -1.0, -1.5, -0.5  # log chances of the channel
SPACED = re.compile(r"(?<![^\W_])(?:(?:[^\W_]|[@$!|+€(£])[ .\-_*]{1,2}){3,}(?:[^\W_]|[@$!|+€(£])(?![^\W_])")
#: Signs between words: all that can't stand for a letter, and bars.
BETWEEN = re.compile(rf"(?:[^\w{re.escape(''.join(DISGUISES))}]|[_|])+")
STEMS = (3, 4, 5, 6, 7, 9)
EDGES = "".join(chr(c) for c in range(33, 128) if not chr(c).isalnum()) + "«»¡¿“”‘’„…–—"
#: Signs around a word that can't stand for a letter.
PLAIN_EDGES = "".join(c for c in EDGES if c not in DISGUISES)
#: Letters of the model: none (any other character), a-z and the small letters of Latin-1.
LETTERS = " abcdefghijklmnopqrstuvwxyz" + "".join(chr(c) for c in range(0xDF, 0x100) if chr(c).isalpha())
CODES = {c: i for i, c in enumerate(LETTERS)}
SIZE = len(LETTERS)


def letter_triples(docs: DataFrame) -> np.ndarray:
    """How often each triple of letters occurs in all texts of ``docs``."""
    table = np.zeros(0x250, np.int64)
    for letter, code in CODES.items():
        table[ord(letter)] = code

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SIZE ** 3, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                text = "  ".join(t or "" for t in batch.column(0)[start:start + 64].to_pylist()).lower()
                points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
                codes = table[np.where(points < len(table), points, 0)]
                if len(codes) > 2:
                    total += np.bincount((codes[:-2] * SIZE + codes[1:-1]) * SIZE + codes[2:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["triple", "n"])

    counts = np.zeros(SIZE ** 3)
    for triple, n in docs.select("text").mapInArrow(count, "triple long, n long").groupBy("triple").agg(F.sum("n")).collect():
        counts[triple] = n
    return counts.reshape(SIZE, SIZE, SIZE)


class Restorer:
    """Reads disguised words."""

    def __init__(self, triples: np.ndarray):
        single = triples.sum(axis=(0, 1)) + 1
        pairs = triples.sum(axis=0) + 5 * single / single.sum()
        third = pairs / pairs.sum(axis=1, keepdims=True)
        self.chances = np.log((triples + 5 * third) / (triples.sum(axis=2, keepdims=True) + 5)).tolist()

    def restore(self, word: str) -> str:
        """The likeliest reading of a lower-case word; letters beyond the model's are dropped.

        A space may be the end of a word or nothing.
        """
        paths = {(0, 0): (0.0, "")}  # by the last two letters
        for i, char in enumerate(word):
            readings = [(char, 0.0)] if char in CODES else [(c, SUBSTITUTED) for c in DISGUISES.get(char, "")] + [("", DROPPED)]
            if char == " ":
                readings.append(("", 0.0))
            if i and char == word[i - 1 - (i > 1 and word[i - 1] == " ")]:
                readings.append(("", REPEATED))
            following: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (chance, text) in paths.items():
                for letter, cost in readings:
                    c = CODES.get(letter, 0)
                    state = (b, c) if letter else (a, b)
                    found = chance + cost + (self.chances[a][b][c] if letter else 0.0)
                    if state not in following or found > following[state][0]:
                        following[state] = found, text + letter
            paths = following
        return max((chance + self.chances[a][b][0], text) for (a, b), (chance, text) in paths.items())[1]

    def spaced(self, letters: str) -> tuple[str, ...]:
        """The words of letters with spaces between them.

        They are read in pieces that share ten letters, so each word's beginning is whole in one of them; a
        later piece begins within a word that the one before it has.
        """
        found: list[str] = []
        for start in range(0, max(1, len(letters) - 20), 60):
            piece = letters[start:start + 80]
            if any(map(str.isalpha, piece)):
                found += self.restore(piece).split()[start > 0:]
        return tuple(dict.fromkeys(found))

    def readings(self, chunk: str) -> tuple[str, ...]:
        """What a stretch of text without white space may say, in lower case.

        Signs at its ends may belong to the word or not, and doubled letters may be meant or not.
        """
        chunk = chunk.lower()
        if " " in chunk:
            return self.spaced(chunk)
        chunk = re.sub(r"(.)\1{2,}", r"\1\1", chunk)
        parts = [part for part in BETWEEN.split(chunk) if sum(map(str.isalpha, part)) > 1]
        if len(parts) > 1 or parts and len(chunk) > 40 and parts != [chunk]:
            whole = self.word(chunk) if len(chunk) <= 40 else ()
            return tuple(dict.fromkeys([*whole, *(word for part in parts for word in self.readings(part))]))
        return self.word(chunk) if len(chunk) <= 40 else self.spaced(" ".join(chunk))

    def word(self, chunk: str) -> tuple[str, ...]:
        """Readings of a stretch as one word."""
        word = chunk.strip(EDGES)
        if not any(map(str.isalpha, chunk)):
            return ()
        found = [word] if word.isalpha() else []
        for form in dict.fromkeys((word, chunk.strip(PLAIN_EDGES))):
            if not form.isalpha() or re.search(r"(.)\1", form):
                found.append(self.restore(form))
        return tuple(dict.fromkeys(found))


def words_of(text: str) -> list[str]:
    """Stretches without white space, and those of spaced letters with one space in each gap."""
    return text.split() + [" ".join(re.sub(r"[ .\-_*]", "", found)) for found in SPACED.findall(text)]


def stems(word: str) -> set[str]:
    """The beginnings that stand for a word."""
    return {word[:n] for n in STEMS} if len(word) >= STEMS[0] else set()


def toxic_stems(labelled: DataFrame, restorer: Restorer) -> dict[str, float]:
    """Chance that a document is toxic for each beginning of a word that makes it likely, and for longer ones of those.

    ``labelled`` has ``text`` and ``toxic``.
    """
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Remembered(restorer.readings)
        clean, toxic, contexts = Counter(), Counter(), set()
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                read = [words for w in words_of(text or "") if (words := known[w])]
                (toxic if label else clean).update({stem for words in set(read) for word in words for stem in stems(word)})
                if label:
                    contexts.update((stem, before[0]) for before, words in zip([("",), *read], read)
                                    for word in words for stem in stems(word))
        rows = [(stem, None, toxic[stem], clean[stem]) for stem in toxic | clean]
        rows += [(stem, before, 0, 0) for stem, before in contexts]
        for start in range(0, len(rows), 50_000):
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows[start:start + 50_000]), (
                pa.string(), pa.string(), pa.int64(), pa.int64()))], ["stem", "before", "toxic", "clean"])

    evidence = stored(labelled.mapInArrow(gather, "stem string, before string, toxic long, clean long").groupBy("stem").agg(
        F.least(F.count_distinct("before"), F.sum("toxic")).alias("toxic"), F.sum("clean").alias("clean")), "stems")
    # a longer beginning starts from what the other words with its shorter one say
    def chance(toxic: F.Column, clean: F.Column, usual: F.Column) -> F.Column:
        return (F.greatest(toxic, F.lit(0)) + 5 * usual) / (F.greatest(toxic, F.lit(0)) + F.greatest(clean, F.lit(0)) + 5)

    known = evidence.select(F.lit("").alias("start"), F.lit(0).alias("t"), F.lit(0).alias("c"), F.lit(USUAL).alias("u")).limit(1)
    found = {}
    for n, shorter in zip(STEMS, (0, *STEMS)):
        usual = chance(F.col("t") - F.col("toxic"), F.col("c") - F.col("clean"), F.col("u"))
        level = stored(
            evidence.where(F.length("stem") == n).withColumn("start", F.left("stem", F.lit(shorter)))
            .join(known, "start").withColumn("usual", usual)
            .withColumn("chance", chance(F.col("toxic"), F.col("clean"), F.col("usual")))
            .withColumn("above", chance(F.col("t"), F.col("c"), F.col("u"))), "stem_chances")
        found |= dict(level.where("chance >= 0.5 OR above >= 0.5").select("stem", "chance").collect())
        known = level.select(F.col("stem").alias("start"), F.col("toxic").alias("t"), F.col("clean").alias("c"),
                             F.col("usual").alias("u"))
    return found


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> DataFrame:
    """``doc_id``, ``text_key`` and ``score`` (0 to 1, higher: toxic likelier) for every row of ``docs``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null is ignored, and of
    an id's labels the highest counts). At most ``sample`` labelled documents
    are learned from, the first by a hash of their ids. Null and empty texts
    have score 0, and without labels all have. ``text_key`` tells rows apart
    that repeat an id with another text.
    """
    restorer = Restorer(letter_triples(docs))
    chosen = labels.where("toxic IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    chances = toxic_stems(texts.join(F.broadcast(chosen), "doc_id").select("text", "toxic"), restorer)
    held: dict[str, Remembered] = {}

    def telling(chunk: str) -> tuple:
        """The longest known beginning of each word with its chance, if that is high."""
        longest = {next((word[:n] for n in reversed(STEMS) if word[:n] in chances), None) for word in restorer.readings(chunk)}
        return tuple((chances[stem], stem) for stem in longest if stem and chances[stem] >= LEAST)

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        known = held.get("words") or held.setdefault("words", Remembered(telling))
        scores = []
        for text in batch.column("text").to_pylist():
            found = {f for w in set(words_of(text or "")) for f in known[w]}
            scores.append(1 - float(np.prod([1 - f[0] for f in found])))
        return pa.record_batch([batch.column("doc_id"), batch.column("text_key"), pa.array(scores, pa.float64())],
                               ["doc_id", "text_key", "score"])

    return map_arrow(texts.select("doc_id", text_key(), "text"), score, "doc_id long, text_key long, score double")


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out of training."""
    labels = read_corpus(spark, base, "labels").where(fold("doc_id", 5) != 0)
    return score_toxicity(read_corpus(spark, base, "documents"), labels).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
