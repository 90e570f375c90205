"""Encoding, decoding and the token store, against the tokenizers library and plain lists."""

import hashlib
import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quarry.llm.bpe import Bpe, encode_documents, read_description
from quarry.llm.token_store import WaveletMatrix, count_tokens, find_token, read_tokens, tokens_at, write_tokens

# made up for the test: white space of all kinds, marks, capitals with special rules, special tokens
ODD = ["", None, " ", "ΣΑΣ σας İstanbul", "a<|endoftext|>b <|startoftext|>", "\x1cab\x1d c\x85d e", "don't I'LL 's",
       "é ́x", "日本語 123 ½ ²³", "😀👍🏽 x‍y ﻿z", "a" * 50_000, "<|endoftext", "ß ẞ ﬁ", "x <| y", "one two one two"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.fixture(scope="module", params=[False, True])
def bpe(request):
    return Bpe(read_description(None), request.param)


def test_encodes_and_decodes_as_the_library(bpe, library):
    @settings(max_examples=300, deadline=None)
    @given(st.text())
    def check(text):
        ids = bpe.encode(text)
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert bpe.decode(ids) == library.decode(ids.tolist(), skip_special_tokens=False)

    check()
    for text in ODD:
        assert bpe.encode(text or "").tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_documents_with_odd_rows(spark, library, scratch):
    rows = [(i, text, 7) for i, text in enumerate(ODD)] + [(3, ODD[3], 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    expected = [library.encode(t or "", add_special_tokens=False).ids for _, t, _ in rows]
    found = encode_documents(docs).collect()
    assert sorted((r.doc_id, r.ids) for r in found) == sorted((r[0], e) for r, e in zip(rows, expected))
    assert {hashlib.sha256(r.decoded.encode()).hexdigest() for r in found} == {
        hashlib.sha256(library.decode(e, skip_special_tokens=False).encode()).hexdigest() for e in expected}

    write_tokens(docs.repartition(5), f"{scratch}/ids", segment_ids=20)
    start = 0
    stored = read_tokens(spark, f"{scratch}/ids").orderBy("start").collect()
    assert len(stored) == len(rows)
    for row, (doc_id, ids) in zip(stored, sorted((r[0], e) for r, e in zip(rows, expected))):
        ids = np.array([*ids, 1], "<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids))
        start += len(ids)

    # lookups in the files, against the plain list
    plain = [(doc_id, i, t) for doc_id, ids in sorted((r[0], e) for r, e in zip(rows, expected)) for i, t in enumerate([*ids, 1])]
    path, values = f"{scratch}/ids", [t for *_, t in plain]
    common = max(set(values), key=values.count)
    places = [0, 7, len(plain) - 1, len(plain), -1, 7]
    assert sorted(map(tuple, tokens_at(spark, path, places).collect())) == [(p, values[p]) for p in sorted({*places[:3]})]
    assert dict(count_tokens(spark, path, [1, common, 49_000, 10**9]).collect()) == {
        t: values.count(t) for t in (1, common, 49_000, 10**9)}
    for token in (1, common, 10**9):
        assert sorted(map(tuple, find_token(spark, path, token).collect()), key=lambda r: r[2]) == [
            (doc_id, i, place) for place, (doc_id, i, t) in enumerate(plain) if t == token]


def test_empty_table(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert encode_documents(docs).count() == 0
    write_tokens(docs, f"{scratch}/ids")
    assert read_tokens(spark, f"{scratch}/ids").count() == 0
    assert find_token(spark, f"{scratch}/ids", 1).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 70_000) | st.integers(0, 3), max_size=1500))
def test_wavelet_matrix_equals_the_list(values):
    matrix = WaveletMatrix.build(np.array(values, np.int64))
    assert matrix.ids().tolist() == values
    for place in {0, len(values) // 2, len(values) - 1} & set(range(len(values))):
        value = values[place]
        assert matrix[place] == value
        assert matrix.count(value, 0, place) == values[:place].count(value)
        assert matrix.select(value, values[:place].count(value)) == place
        assert matrix.places(value).tolist() == [i for i, v in enumerate(values) if v == value]
    assert matrix.count(99_999_999) == 0 and matrix.places(99_999_999).tolist() == []
