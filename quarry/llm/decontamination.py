"""Documents that contain benchmark questions, also with other numbers, names or units.

Texts are brought to templates: numbers, units after numbers, and names become
typed placeholders, so a question that only got new values keeps its template.
Runs of template words are hashed, and runs of documents and of benchmark items
are joined by hash. Runs with the same distance between their places in both
texts belong together; their values are then compared. A value that returns in
the item must return in the document as well, or the text only has a similar
form.

Runs of the words as they stand, in any case, are looked up as well. They find
verbatim copies of items that are shorter than a run or have few words but names
and numbers, and copies in other case. An item of one to three words is common
in any text, so it counts only where it fills a whole sentence or line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import read_corpus, stored

UNITS = ("mm cm km m in ft yd mi mg kg g lb oz ml l s sec min h hour hours minute minutes second seconds day days week weeks "
         "month months year years meter meters metre metres mile miles foot feet inch inches gram grams pound pounds liter "
         "liters litre litres dollar dollars euro euros cent cents percent %").split()
#: A capitalised word keeps its inner apostrophes and hyphens.
NAME = r"\p{Lu}[\p{L}\p{M}\p{N}]*+(?:['-][\p{L}\p{M}]+)*+"
WORD = NAME + r"|[\p{L}\p{M}][\p{L}\p{M}\p{N}]*+|\d+(?:[.,]\d+)*+|\p{N}+|%"
#: Words, numbers, and signs that stand between numbers, brackets or single letters.
LITERAL = (r"[\p{L}\p{M}][\p{L}\p{M}\p{N}]*|\d+(?:[.,]\d+)*|\p{N}+|%|"
           r"[-+*/×÷^=<>](?= ?(?:[\d(]|\p{L}\b))(?<=(?:[\d)]|\b\p{L}) ?.)")


#: Items with fewer words must fill a sentence or line.
FEW = 4


def template_words(text: Column) -> Column:
    """Words of a text, in their case."""
    return F.regexp_extract_all(F.translate(text, "’", "'"), F.lit(WORD), F.lit(0))


def placeholder(words: str, word: Column, i: Column) -> Column:
    """Kind of a number (1), unit (2) or name (3), null for other words.

    Every capitalised word counts as a name, so one that begins a sentence can be replaced as well.
    """
    number, first = (word >= "0") & (word < ":"), F.left(word, F.lit(1))
    before = F.get(words, i - 1)
    return (F.when(number, 1).when(word.isin(UNITS) & (before >= "0") & (before < ":"), 2)
            .when((word < "[") | (word >= "{") & (first != F.lower(first)), 3))


def template(words: str) -> Column:
    """Hashes of template words; names, numbers and units have only their kind."""
    return F.transform(words, lambda w, i: F.coalesce(placeholder(words, w, i).cast("long"), F.xxhash64(F.lower(w))))


def literal_words(text: Column) -> Column:
    """Lower-case words, numbers and signs of sums as they stand in a text."""
    return F.regexp_extract_all(F.translate(F.lower(text), "–−", "--"), F.lit(LITERAL), F.lit(0))


def hashed(words: str) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word, F.lit("literal")))


def with_runs(df: DataFrame, hashes: str, length: int, name: str) -> DataFrame:
    """``df`` with hashes of all runs of ``length`` words, by their places, made from those of shorter runs."""
    df, covered = df.withColumn(name, F.col(hashes)), 1
    while covered < length:
        step = min(covered, length - covered)
        later = F.slice(name, step + 1, F.greatest(F.size(name) - step, F.lit(0)))
        df = df.withColumn(name, F.zip_with(name, later, lambda a, b: F.xxhash64(a, b)))
        covered += step
    return df.withColumn(name, F.slice(name, 1, F.greatest(F.size(name) - length + 1, F.lit(0))))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, size: int = 8, least: float = 0.5) -> DataFrame:
    """Items found in documents: ``doc_id``, ``item_id``, ``found`` (share of the item's runs) and ``new_values``.

    An item is found if ``least`` of its runs of ``size`` words are in the
    document, either as they stand or as template words with values that fit.
    Template runs in which placeholders outnumber words are not looked up. An
    item shorter than a run is one run, found only as it stands. Rows with the
    same ``item_id`` but other texts are looked up one by one, and the fullest
    find counts; an item without an id is found as well. Items without words
    and null texts are found nowhere; rows with the same ``doc_id`` count as
    one document, and rows without one are ignored.
    """
    texts = benchmark.where("text IS NOT NULL").select("item_id", F.xxhash64("item_id", "text").alias("key"), "text").distinct()
    found = text_leaks(docs, texts.select(F.col("key").alias("item_id"), "text"), size, least)
    return fullest(found.withColumnRenamed("item_id", "key").join(texts.select("key", "item_id"), "key"))


def fullest(found: DataFrame) -> DataFrame:
    """One row for each document and item: the fuller find counts, and of equal ones that without new values."""
    best = F.max(F.struct("found", (~F.col("new_values")).alias("same")))
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select(
        "doc_id", "item_id", "best.found", (~F.col("best.same")).alias("new_values"))


def filled_sentences(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Items of few words that are all of a sentence or line of a document."""
    few = F.size("literal_words").between(1, FEW - 1)
    sentences = texts.select("doc_id", F.explode(F.split("text", r"[.!?\n]+")).alias("text")).select(
        "doc_id", literal_words(F.col("text")).alias("literal_words")).where(few)
    return sentences.join(items.where(few).select("item_id", "literal_words"), "literal_words").select(
        "doc_id", "item_id", F.lit(1.0).alias("found"), F.lit(False).alias("new_values"))


def text_leaks(docs: DataFrame, benchmark: DataFrame, size: int, least: float) -> DataFrame:
    """As ``benchmark_leaks``, for items that have one text each."""
    items = benchmark.where("text IS NOT NULL").select(
        "item_id", template_words(F.col("text")).alias("words"), literal_words(F.col("text")).alias("literal_words"),
        F.regexp_extract_all(F.translate("text", "’", "'"), F.lit(rf"(?<=[\p{{Ll}},;] ){NAME}"), F.lit(0)).alias("names")).distinct()
    items = items.withColumn("kinds", F.transform("words", lambda w, i: placeholder("words", w, i)))
    telling = F.size(F.filter(F.slice("kinds", F.col("place") + 1, size), lambda kind: kind.isNull())) * 2 >= size
    runs = (with_runs(items.withColumn("hashes", template("words")), "hashes", size, "runs")
            .select("item_id", "kinds", F.posexplode("runs").alias("place", "run")).where(telling)
            .select("item_id", F.lit(False).alias("literal"), "place", "run"))
    length = F.least(F.size("literal_words"), F.lit(size))
    found_lengths = [row.length for row in items.select(length.alias("length")).distinct().collect() if row.length]
    lengths = sorted(n for n in found_lengths if n >= FEW)
    for n in lengths:
        runs = runs.unionByName(
            with_runs(items.where(length == n).withColumn("hashes", hashed("literal_words")), "hashes", n, "runs")
            .select("item_id", F.lit(True).alias("literal"), F.posexplode("runs").alias("place", "run")))
    # a written table has a known size, by which Spark chooses the join
    runs = stored(runs.withColumnRenamed("place", "item_place"), "benchmark-runs")
    totals = runs.groupBy("item_id", "literal").agg(F.count("*").alias("runs"))

    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
    found = texts.select("doc_id", template_words(F.col("text")).alias("words"), literal_words(F.col("text")).alias("literal_words"))
    found = with_runs(found.select("doc_id", template("words").alias("words"), hashed("literal_words").alias("literal_words")),
                      "words", size, "runs")
    for n in lengths:
        found = with_runs(found, "literal_words", n, f"runs_{n}")
    # template runs come first, so their places stay; those of literal runs are not needed. The outer form keeps Spark
    # from computing all runs a second time to filter out texts without any.
    hits = (found.select("doc_id", F.posexplode_outer(F.concat("runs", *(f"runs_{n}" for n in lengths))).alias("place", "run"))
            .join(runs, "run")
            .groupBy("doc_id", "item_id", "literal", F.when(~F.col("literal"), F.col("place") - F.col("item_place")).alias("shift"))
            .agg(F.collect_set("item_place").alias("places")))
    hits = stored(hits, "benchmark-hits")
    enough = hits.groupBy("doc_id", "item_id", "literal").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("n")).join(totals, ["item_id", "literal"]).where(
        F.col("n") >= F.col("runs") * least)
    verbatim = enough.where("literal").select("doc_id", "item_id", (F.col("n") / F.col("runs")).alias("found"), F.lit(False).alias("new_values"))
    enough = enough.where("NOT literal").select("doc_id", "item_id", "runs")

    # the values of both texts, side by side, for what is left
    values = texts.join(enough.select("doc_id").distinct(), "doc_id", "left_semi").select(
        "doc_id", template_words(F.col("text")).alias("doc_words"))
    covered = F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + size - 1))))
    pairs = F.transform(F.filter(covered, lambda i: F.get("kinds", i).isNotNull()), lambda i: F.struct(
        F.lower(F.get("words", i)).alias("item"), F.lower(F.get("doc_words", i + F.col("shift"))).alias("doc"),
        ((F.get("kinds", i) < 3) | F.array_contains("names", F.get("words", i))).alias("returns")))
    aligned = hits.where("NOT literal").join(enough, ["doc_id", "item_id"]).join(values, "doc_id").join(
        items.select("item_id", "words", "kinds", "names"), "item_id").withColumn("pairs", F.array_distinct(pairs))
    # a word that only begins sentences may be no name, so it need not return
    returning = F.filter("pairs", lambda pair: pair["returns"])
    fits = F.size(returning) == F.size(F.array_distinct(F.transform(returning, lambda pair: pair["item"])))
    similar = aligned.where(fits).groupBy("doc_id", "item_id").agg(
        (F.size(F.array_distinct(F.flatten(F.collect_list("places")))) / F.first("runs")).alias("found"),
        F.min(F.exists("pairs", lambda pair: pair["item"] != pair["doc"])).alias("new_values"),
    ).where(F.col("found") >= least)
    found = similar.unionByName(verbatim)
    if len(lengths) < len(found_lengths):
        found = found.unionByName(filled_sentences(texts, items))
    return fullest(found)


def leaked_items(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return benchmark_leaks(read_corpus(spark, base, "documents"), read_corpus(spark, base, "benchmark"))
