"""Personal data in texts: e-mail and IP addresses, payment cards, phone numbers.

Exact patterns find what is written in the usual way. A conditional random
field over word shapes adds what is written otherwise, such as phone numbers
without a country code or addresses spelt with words. It is trained from a
small table of sentences in which such data is marked.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.sequence_labels import ChainField, form, passes_luhn
from quarry.llm.tables import Remembered, map_arrow, read_corpus

KINDS = ["email", "ip", "card", "phone"]
LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]*\Z")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
MARKED = re.compile(r"\[(email|ip|card|phone) ([^\]]+)\]")
#: Signs around a finding that are not part of it.
AROUND = ".,;:!?\"'<>[]{}|=*&%$#/\\"

#: Sentences made up for training; data in brackets is marked with its kind.
EXAMPLES = """
Please write to [email ann.lee at mail dot example dot com] about it.
You reach me at [email bo (at) example (dot) org] all day
mail [email cy.fox [at) example [dot) net] or come by
Contact: [email d.ray AT example DOT com] , thanks.
the old address was [email eva@example] and it bounced
send it to [email finn @ example.com] today
write [email gus@mail.example.com] for more
My number is [phone (017) 555-7713] in the evening.
call [phone 555-0142] or ask at the desk
Phone: [phone 017 555 0199] , room 12
ring [phone (974) 555 3436] before ten
Tel. [phone 030/5550123] or by post
reach her on [phone 487-555-7209] after work
their line [phone 0044 17 555 0133] was busy
call [phone +1 (132) 555-1352] now
The server [ip 10 . 20 . 30 . 40] did not answer.
log in from [ip 192.168.17.5] only
traffic from [ip 97.51.17.173:8080] was blocked
paid with [card 4111.1111.1111.1111] on Monday
card number [card 4111/1111/1111/1111] , thank you
She paid by [card 4111111111111111] at noon.
He walked to the old mill at the end of the road.
the weather was fine and we sat in the garden for hours
Look at the dot on the map, it is our house.
We met at noon at the station.
They counted 47369625730995 grains of sand.
order 4845168114407329 was sent on 2021-03-04 at 10:30
id 500648960 and id 383181 are the same thing
It cost 1,250.50 in 1999 and 2,300 in 2005.
version 2.10.3 came out after version 2.9
The hall holds 350 people and has 12 doors.
see pages 10-20 and 35-40 of the book
token = "90803aa7713bc" was in the file
In 1984 he sold 48 clips to 3 friends.
a | b | 17 | 42 | 96 | c
Chapter 3. The house by the sea
la maison est au bout de la rue et il est tard
das Haus steht am Ende der Straße und es ist spät
la casa está al final de la calle y es tarde
key 0123456789abcdef was found
0810992847249404 and 4952935900253052 are no cards
10 20 30 40 50 60 70 80 90
see www.example.com or the files in /usr/share/doc
@@@ ### $$$ %%% &&& ***
in. in. in. in. in. in. in.
At at at at at at at by by by by by
To. By To. By To. By To. By
dot dot dot dot and that at that at
scores were 3-4 and 5-7 at the end of the day
""".strip().splitlines()

FOUND = "array<struct<kind: string, start: int, end: int>>"


def exact_spans(text: str) -> list[tuple[str, int, int]]:
    """What the patterns find: the leftmost matches of each kind that don't overlap, if they pass the kind's check."""
    found = []
    end, at = 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at + 1)
        if domain:
            start = at
            while start > end and LOCAL_PART.match(text[start - 1]) and text[start - 1] != "\n":
                start -= 1
            if start < at:
                end = domain.end()
                found.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def marked_words(sentence: str) -> tuple[list[str], list[int]]:
    """Words of a sentence and the label of each: 0, or the place of its kind in ``KINDS`` from 1."""
    words, labels, end = [], [], 0
    for m in MARKED.finditer(sentence):
        for part, label in ((sentence[end:m.start()], 0), (m[2], KINDS.index(m[1]) + 1)):
            words += part.split()
            labels += [label] * len(part.split())
        end = m.end()
    rest = sentence[end:].split()
    return words + rest, labels + [0] * len(rest)


class Finder:
    """Finds personal data in batches of texts by a trained model."""

    def __init__(self, model: ChainField):
        self.model, self.numbers = model, {}
        # number 0 stands between texts; it says nothing of its neighbours and is never part of a finding
        self.scores = [np.zeros((3, model.size))]
        self.scores[0][0, 0] = 1e3
        forms = Remembered(self.number)
        self.known = Remembered(lambda word: forms[form(word)])

    def number(self, word: str) -> int:
        """Words with equal scores have one number; there are few, since the model knows few shapes."""
        scores = self.model.word_scores(word)
        number = self.numbers.setdefault(scores.tobytes(), len(self.scores))
        if number == len(self.scores):
            self.scores.append(scores)
        return number

    def labelled_runs(self, texts: list[str]) -> list[list[tuple[int, int, int]]]:
        """For each text the runs of words with one label: first word, word after the last, label."""
        words, starts = [0], []
        for text in texts:
            starts.append(len(words))
            words += map(self.known.__getitem__, text.split())
            words.append(0)
        words, table = np.array(words), np.array(self.scores)
        scores = table[words, 0]
        scores[1:] += table[words[:-1], 1]
        scores[:-1] += table[words[1:], 2]
        labels = self.model.decode(scores, *self.model.open_runs(scores))
        changes = np.flatnonzero(np.diff(labels, prepend=0, append=0))
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for start, end in zip(changes, changes[1:]):
            if labels[start]:
                text = int(np.searchsorted(starts, start, side="right")) - 1
                found[text].append((start - starts[text], end - starts[text], int(labels[start])))
        return found


def added_spans(text: str, runs: list[tuple[int, int, int]], exact: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Places of labelled words in the text, without signs around them and without what overlaps an exact finding."""
    if not runs:
        return []
    places = [m.span() for m in re.finditer(r"\S+", text)]
    found = []
    for first, after, label in runs:
        start, end = places[first][0], places[after - 1][1]
        while start < end and text[start] in AROUND:
            start += 1
        while start < end and text[end - 1] in AROUND:
            end -= 1
        if start < end and all(end <= s or e <= start for _, s, e in exact):
            found.append((KINDS[label - 1], start, end))
    return found


def find_personal_data(docs: DataFrame, labelled: DataFrame, most: int = 1000) -> DataFrame:
    """``doc_id``, ``exact`` and ``added`` findings for every row of ``docs``, by kind and place.

    A finding has its ``kind``, ``start`` and ``end`` in code points. Exact
    ones come from patterns, added ones from the model; the latter overlap none
    of the former. ``labelled`` has one column ``sentence`` with data marked as
    ``[kind data]``; at most ``most`` different ones are learned from, the
    first by a hash. Null and empty texts have no findings, repeated rows have
    equal ones, and without sentences the model adds none.
    """
    sentences = labelled.where("sentence IS NOT NULL").select("sentence").distinct().orderBy(
        F.xxhash64("sentence"), "sentence").limit(most).collect()
    pairs = [pair for pair in map(marked_words, (row.sentence for row in sentences)) if pair[0]]
    model = ChainField([words for words, _ in pairs], [labels for _, labels in pairs], len(KINDS) + 1)
    held: dict[str, Finder] = {}

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        finder = held.get("finder") or held.setdefault("finder", Finder(model))
        texts = [text or "" for text in batch.column("text").to_pylist()]
        exact = [exact_spans(text) for text in texts]
        added = [sorted(added_spans(*row), key=lambda s: (KINDS.index(s[0]), s[1])) for row in zip(texts, finder.labelled_runs(texts), exact)]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

        def column(rows: list) -> pa.Array:
            return pa.array([[{"kind": k, "start": s, "end": e} for k, s, e in spans] for spans in rows], kind)

        return pa.record_batch([batch.column("doc_id"), column(exact), column(added)], ["doc_id", "exact", "added"])

    return map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), find, f"doc_id long, exact {FOUND}, added {FOUND}")


def joined_spans(spans: F.Column) -> F.Column:
    """Findings as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data of every document: exact findings by kind with their digest, and all findings."""
    labelled = spark.range(0, 1, 1, 1).select(F.explode(F.array(*map(F.lit, EXAMPLES))).alias("sentence"))
    found = find_personal_data(read_corpus(spark, base, "documents"), labelled)
    everything = F.array_sort(F.transform(F.concat("exact", "added"), lambda s: F.struct(
        F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("order"), s["start"].alias("start"), s["end"].alias("end"),
        s["kind"].alias("kind"))))
    kinds = F.col("exact")["kind"]
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined_spans(F.col("exact")), 256).alias("base_sha256"),
                        joined_spans(everything).alias("spans"))
