"""The corpus pipeline on the odd documents."""

import os

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_keep_columns_and_end_in_tokens(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, base), "stage")
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > sizes[0] / 3
    assert corpus_pipeline.run(spark, base).count() == sizes[-1]


def test_repeated_ids_keep_one_document_of_each_text(spark):
    # made up for the test
    a, b = (" ".join(f"{c}{i}" for i in range(30)) for c in "ab")
    docs = spark.createDataFrame([(5, a, "x"), (7, a + " end", "x"), (1, b, "x"), (5, b, "x"), (5, b, "x"), (None, a, "x"), (9, None, "x")],
                                 "doc_id long, text string, text_key string")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text) for r in kept if r.text) == [(1, b), (5, a)] and len(kept) == 3


def test_stages_judge_each_text_and_take_empty_tables(spark, scratch):
    # made up for the test
    item = "On most days the baker and his uncle bring 12 loaves to the old shop and take 12 coins home with them."
    docs = spark.createDataFrame([(1, item, "x"), (1, "another text of the same id", "x"), (None, item, "x"), (2, None, "x")],
                                 "doc_id long, text string, leak string")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    left = corpus_pipeline.not_in_benchmark(spark, docs, scratch).collect()
    assert sorted(str(r.text) for r in left) == ["None", "another text of the same id"]
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), scratch).count() == 0, name
        assert stage(spark, docs, scratch).columns == (docs.columns if name != "encoding" else ["doc_id", "ids", "decoded"])
