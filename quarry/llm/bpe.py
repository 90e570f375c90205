"""Byte-pair encoding of whole documents, and decoding.

A word starts as a doubly linked list of symbols. A priority queue holds the
rank of every adjacent pair that the vocabulary merges; the lowest rank (the
leftmost, if equal) merges first, and entries whose symbols have changed since
they were queued are skipped. Encoding a word of n bytes so takes O(n log n).

The vocabulary file is a JSON tokenizer description with byte-level symbols
and an end-of-word suffix. It is read once, where the job starts, and sent to
the tasks.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.tables import Remembered, map_arrow, read_corpus

# in lower-case texts of characters below 256, where these classes are complete
LETTER, NUMBER, SPACE = "a-zªµºß-öø-ÿ", "0-9²³¹¼-¾", r"\t-\r \x85\xa0"
WORD = re.compile(f"[{LETTER}]+|'s|'t|'re|'ve|'m|'ll|'d|[{NUMBER}]|[^{LETTER}{NUMBER}{SPACE}]+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself, or the next free one from 256 on."""
    kept = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    spare = iter(range(256, 512))
    return [chr(b if b in kept else next(spare)) for b in range(256)]


class Bpe:
    """Encoder and decoder for one vocabulary.

    The tokenizers library normalises and splits texts with characters beyond
    Latin-1 as the vocabulary file says; merging is done here.
    """

    def __init__(self, description: str, by_library: bool = False):
        """``by_library``: the tokenizers library merges each word, too."""
        spec = json.loads(description)
        vocab, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        pairs = spec["model"]["merges"]
        # a pair of ids is one key: the left id above the 20 low bits
        self.ranks = {vocab[a] << 20 | vocab[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [vocab[a + b] for a, b in pairs]
        self.inner = [vocab[c] for c in byte_symbols()]
        self.last = [vocab[c + end] for c in byte_symbols()]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        strings = {i: s for s, i in [*vocab.items(), *self.special.items()]}
        self.strings = np.array([strings.get(i, "") for i in range(max(strings) + 1)], dtype=object)
        rules = Tokenizer.from_str(description)
        self.normalize, self.split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        self.tokenize = rules.model.tokenize
        self.symbols = dict(enumerate(byte_symbols()))
        self.merged_words = Remembered(self.library_word if by_library else self.merge_word, most=600_000)

    def words(self, text: str) -> list[str]:
        """The stretches of normalised text that are encoded by themselves."""
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            text = self.normalize(text)
            return [text[start:end] for _, (start, end) in self.split(text)]
        return WORD.findall(text.lower())

    def merge_word(self, word: str) -> bytes:
        """Ids of one word, as packed 32-bit integers."""
        data, ranks = word.encode(), self.ranks
        n = len(data)
        low = max(14, n.bit_length())
        mask = (1 << low) - 1
        ids = [*map(self.inner.__getitem__, data)]
        ids[-1] = self.last[data[-1]]
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        # an entry is the rank above the low bits, which hold the place of the left symbol
        queue = [ranks[pair] << low | i for i in range(n - 1) if (pair := ids[i] << 20 | ids[i + 1]) in ranks]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            i, rank = entry & mask, entry >> low
            j = after[i]
            # stale: the left symbol was merged away, or it or its neighbour has changed
            if ids[i] < 0 or j >= n or ranks.get(ids[i] << 20 | ids[j]) != rank:
                continue
            new = ids[i] = self.merged[rank]
            ids[j] = -1
            k, h = after[j], before[i]
            after[i] = k
            if k < n:
                before[k] = i
                if (pair := new << 20 | ids[k]) in ranks:
                    heappush(queue, ranks[pair] << low | i)
            if h >= 0 and (pair := ids[h] << 20 | new) in ranks:
                heappush(queue, ranks[pair] << low | h)
        return array("i", [i for i in ids if i >= 0]).tobytes()

    def library_word(self, word: str) -> bytes:
        """As ``merge_word``, by the tokenizers library."""
        tokens = self.tokenize(word.encode().decode("latin-1").translate(self.symbols))
        return array("i", [token.id for token in tokens]).tobytes()

    def encode(self, text: str) -> np.ndarray:
        out = []
        for part in self.special_pattern.split(text) if "<|" in text else [text]:
            if part in self.special:
                out.append(array("i", [self.special[part]]).tobytes())
            else:
                out += map(self.merged_words.__getitem__, self.words(part))
        return np.frombuffer(b"".join(out), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """Vocabulary strings in order, with a space between them: the vocabulary file names no other decoder."""
        return " ".join(self.strings[ids])


@lru_cache(maxsize=1)
def loaded(description: str, by_library: bool = False) -> Bpe:
    """One encoder a worker process, with what it remembers."""
    return Bpe(description, by_library)


def read_description(path: str | None, name: str = "word_bpe_49k.json") -> str:
    """The vocabulary file at ``path``, or ``name`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` (array of int) and ``decoded`` text for each row of ``docs``.

    Null and empty texts give no ids and an empty text; repeated rows give
    repeated results; other columns of ``docs`` are ignored.
    """
    description = read_description(tokenizer)

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        bpe = loaded(description)
        ids = [bpe.encode(text or "") for text in batch.column("text").to_pylist()]
        offsets = np.zeros(len(ids) + 1, dtype=np.int32)
        np.cumsum([len(x) for x in ids], out=offsets[1:])
        return pa.record_batch({
            "doc_id": batch.column("doc_id"),
            "ids": pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids), pa.int32())),
            "decoded": pa.array(map(bpe.decode, ids), pa.string()),
        })

    return map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), encode,
                     "doc_id long, ids array<int>, decoded string")


def token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them."""
    return encode_documents(read_corpus(spark, base, "documents")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
