"""Language of a text by compression.

A sample of each language is a dictionary for the zstandard compressor. A text
is compressed with every dictionary, and the language whose dictionary makes
it smallest is the text's. Texts are cut into pieces and their sizes added up,
so that a long text is still measured by the dictionaries and not by itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import fold, hash_sample, map_arrow, read_corpus

UNDETERMINED = "und"
PIECE = 1000
#: Languages differ in syllables more than in long phrases, so matches of three bytes count.
SHORT_MATCHES = zstandard.ZstdCompressionParameters(
    compression_level=5, min_match=3, strategy=zstandard.STRATEGY_BTOPT, window_log=18, hash_log=17, chain_log=17,
    search_log=4, write_content_size=0, write_dict_id=0)


class Compressors:
    """A compressor for each language."""

    def __init__(self, samples: dict[str, bytes], piece: int = PIECE):
        self.langs, self.piece = sorted(samples), piece
        self.compress = []
        for lang in self.langs:
            words = zstandard.ZstdCompressionDict(samples[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(compression_params=SHORT_MATCHES)
            self.compress.append(zstandard.ZstdCompressor(dict_data=words, compression_params=SHORT_MATCHES).compress)

    def sizes(self, data: bytes) -> np.ndarray:
        """Of lower-case text as bytes."""
        pieces = [data[i:i + self.piece] for i in range(0, len(data), self.piece)]
        return np.array([sum(len(compress(p)) for p in pieces) for compress in self.compress])


def language_samples(docs: DataFrame, texts: int = 400, size: int = 100_000) -> dict[str, bytes]:
    """Lower-case text of each ``lang``, ``size`` bytes at most.

    It comes from about ``texts`` documents of each language, chosen by a hash
    of their ids, and from each of them one piece, at any place of the whole
    text. Only these pieces are gathered. Documents quote other languages, or
    are labelled wrongly: each half of the pieces is judged by dictionaries
    made from the other half, and only pieces that are found to be in their own
    language remain.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    totals = known.groupBy("lang").agg(F.count("*").alias("total"))
    # there are as many totals as dictionaries, which every task holds anyway
    chosen = hash_sample(known.select("doc_id", "lang", "text").join(F.broadcast(totals), "lang"), ["doc_id", "lang"], texts)
    place = F.pmod(F.xxhash64("lang", "doc_id"), F.greatest(F.length("text") - PIECE + 1, F.lit(1))) + 1
    rows = chosen.select("lang", "doc_id", F.substr("text", place.cast("int"), F.lit(PIECE)).alias("piece")).collect()
    halves: tuple[dict[str, list[bytes]], ...] = ({}, {})
    for n, (lang, _, piece) in enumerate(sorted(rows, key=lambda row: (row.lang, row.doc_id or 0, row.piece))):
        halves[n % 2].setdefault(lang, []).append(piece.lower().encode())

    def joined(pieces: dict[str, list[bytes]]) -> dict[str, bytes]:
        return {lang: b"\n".join(found)[:size] for lang, found in pieces.items()}

    kept: dict[str, list[bytes]] = {}
    for own, other in (halves, halves[::-1]):
        judge = Compressors(joined(other))
        for lang, pieces in own.items():
            kept.setdefault(lang, []).extend(
                p for p in pieces if lang not in other or judge.langs[int(judge.sizes(p).argmin())] == lang)
    everything = {lang: [*halves[0].get(lang, []), *halves[1].get(lang, [])] for lang in kept}
    return joined({lang: pieces or everything[lang] for lang, pieces in kept.items()})


def classify_languages(docs: DataFrame, samples: dict[str, bytes], least_margin: float = 0.02) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``accepted`` for every row of ``docs``.

    ``score`` is 0.5 if the two smallest sizes are equal and nears 1 as they
    part; a result is accepted if the smallest is smaller by ``least_margin``
    of the next at least. Null texts, texts without a letter, and all texts if
    there are no samples are ``und``, with score 0 and not accepted.
    """
    held: dict[str, Compressors] = {}

    def classify(batch: pa.RecordBatch) -> pa.RecordBatch:
        by = held.get("by") or held.setdefault("by", Compressors(samples))
        found = []
        for text in batch.column("text").to_pylist():
            if not samples or not text or not any(map(str.isalpha, text)):
                found.append((UNDETERMINED, 0.0, False))
                continue
            sizes = by.sizes(text.lower().encode())
            order = np.argsort(sizes, kind="stable")
            margin = 1 - sizes[order[0]] / sizes[order[1]] if len(order) > 1 else 1.0
            found.append((by.langs[order[0]], float(1 / (1 + np.exp(-20 * margin))), bool(margin >= least_margin)))
        langs, scores, accepted = zip(*found)
        return pa.record_batch([batch.column("doc_id"), pa.array(langs), pa.array(scores), pa.array(accepted)],
                               ["doc_id", "lang_pred", "score", "accepted"])

    return map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), classify,
                     "doc_id long, lang_pred string, score double, accepted boolean")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document; a third of them is held out of the samples."""
    docs = read_corpus(spark, base, "documents")
    samples = language_samples(docs.where(fold("doc_id", 3) != 1))
    return classify_languages(docs, samples).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score", "accepted")
