"""Documents rearranged for fill-in-the-middle training.

A text is cut into lines, and two cuts between lines part it into a prefix, a
middle and a suffix. The output has the middle last, so that a model learns to
fill a gap from what surrounds it. Both orders are made: prefix first (``psm``)
and suffix first (``spm``).

The cuts follow from the document's id, so every run gives the same output. All
texts of an Arrow batch are worked on at once: their lines are one flat list in
which each line knows its text and its place there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import map_arrow, read_corpus

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ANY_MARK = "<[PSM]>"
OUTPUT = ("doc_id long, n long, form string, prefix_chars long, middle_chars long, output string, restored string")


def joined(lines: pa.Array, parents: np.ndarray, chosen: np.ndarray, size: int) -> pa.Array:
    """One text for each of ``size`` parents from its ``chosen`` lines."""
    counts = np.bincount(parents[chosen], minlength=size)
    offsets = pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int64())
    return pc.binary_join(pa.LargeListArray.from_arrays(offsets, lines.filter(pa.array(chosen))), pa.scalar("", pa.large_string()))


def together(*parts: pa.Array | str) -> pa.Array:
    """Texts put together row by row."""
    return pc.binary_join_element_wise(*(pa.scalar(p, pa.large_string()) if isinstance(p, str) else p for p in parts),
                                       pa.scalar("", pa.large_string()))


def restored(output: pa.Array, form: pa.Array) -> pa.Array:
    """The texts that ``output`` was made from."""
    pieces = pc.split_pattern_regex(output, ANY_MARK)
    plain = pc.equal(form, "plain")
    # a plain text may hold marks of its own, so it is not taken apart
    pieces = pc.if_else(plain, pa.scalar(["", "", "", ""], pieces.type), pieces)
    second, third, middle = (pc.list_element(pieces, i) for i in (1, 2, 3))
    suffix_first = pc.equal(form, "spm")
    text = together(pc.if_else(suffix_first, third, second), middle, pc.if_else(suffix_first, second, third))
    return pc.if_else(plain, output, text)


def rearrange(batch: pa.RecordBatch) -> pa.RecordBatch:
    """One batch of ``doc_id``, ``text``, ``first_cut``, ``second_cut``, ``whole`` and ``suffix_first``."""
    texts = pc.fill_null(batch.column("text").cast(pa.large_string()), "")
    size = len(texts)
    pieces = pc.split_pattern(texts, "\n")
    parents = pc.list_parent_indices(pieces).to_numpy()
    lengths = pc.list_value_length(pieces).to_numpy()
    places = np.arange(len(parents)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    last = places == lengths[parents] - 1
    flat = pc.list_flatten(pieces)
    # what follows the last line end is a line only if there is something
    kept = ~(last & (pc.binary_length(flat).to_numpy() == 0))
    lines = together(flat, pc.if_else(pa.array(last), pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string())))
    lines, parents, places = lines.filter(pa.array(kept)), parents[kept], places[kept]
    n = np.bincount(parents, minlength=size)

    cuts = np.sort(np.stack([batch.column(c).to_numpy() % (n + 1) for c in ("first_cut", "second_cut")]), axis=0)
    role = (places >= cuts[0][parents]).astype(int) + (places >= cuts[1][parents])
    prefix, middle, suffix = (joined(lines, parents, role == r, size) for r in range(3))
    plain = pc.or_(pc.or_(batch.column("whole"), pc.equal(texts, "")), pc.match_substring_regex(texts, ANY_MARK))
    form = pc.if_else(plain, "plain", pc.if_else(batch.column("suffix_first"), "spm", "psm"))
    moved = pc.if_else(batch.column("suffix_first"), together(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle),
                       together(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))
    output = pc.if_else(plain, texts, moved)

    def chars(part: pa.Array) -> pa.Array:
        return pc.if_else(plain, pa.scalar(None, pa.int64()), pc.utf8_length(part).cast(pa.int64()))

    return pa.record_batch({
        "doc_id": batch.column("doc_id"), "n": pa.array(n, pa.int64()), "form": form, "prefix_chars": chars(prefix),
        "middle_chars": chars(middle), "output": output.cast(pa.string()), "restored": restored(output, form).cast(pa.string())})


def fill_in_middle(docs: DataFrame, percent: int = 100, suffix_first_percent: int = 50, seed: int = 7) -> DataFrame:
    """``doc_id``, ``n`` (lines), ``form``, ``prefix_chars``, ``middle_chars``, ``output`` and ``restored`` for every row.

    ``percent`` of the documents are rearranged, ``suffix_first_percent`` of
    those with the suffix first. ``restored`` is the text rebuilt from the
    output. A null text counts as empty. Empty texts and those that hold one of
    the marks stay as they are (``plain``, without part lengths). Repeated rows
    give repeated results, and rows without an id share one choice of cuts.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)

    def number(i: int) -> Column:
        return F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long")

    chosen = docs.select(
        F.col("doc_id").cast("long"), "text", number(0).alias("first_cut"), number(1).alias("second_cut"),
        (number(2) % 100 >= percent).alias("whole"), (number(3) % 100 < suffix_first_percent).alias("suffix_first"))
    return map_arrow(chosen, rearrange, OUTPUT)


def rearranged_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document rearranged, with digests of the output and of the text rebuilt from it."""
    return fill_in_middle(read_corpus(spark, base, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"))
