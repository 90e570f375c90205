"""The list search against scoring every pair."""

import numpy as np
import pytest

from quarry.llm.vector_search import nearest_embeddings, top_inner_products


@pytest.fixture()
def separate_tasks(spark):
    """Small shuffles are not merged into one task, so keys must be dealt alike on both sides."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("spreading", [1, 40, 400])
def test_equals_scoring_every_pair(spark, spreading, separate_tasks):
    rng = np.random.default_rng(spreading)
    vectors = rng.integers(-spreading, spreading + 1, (500, 12))
    vectors[100:250] = vectors[7]  # one very common vector
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [1, None], "x"), (902, [], "x"), (904, [3, 4], "x"), (None, rows[0][1], "x"), (905, [1, 1], "x")]
    df = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>, score string")
    found = top_inner_products(df, df.where("vec_id % 4 = 0"), k=5, block_rows=90, block_queries=40)
    expected = {(904, 1, 905, 7)}
    for i in range(0, 500, 4):
        best = sorted((-int(vectors[i] @ v), j) for j, v in enumerate(vectors) if j != i)[:5]
        expected |= {(i, rank, j, -s) for rank, (s, j) in enumerate(best, 1)}
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert top_inner_products(df.limit(0), df).count() == 0


def test_steps_of_components(spark, scratch):
    rows = [(0, [0.5, -0.001]), (1, [1.0, 0.0]), (2, [float("nan"), 1.0]), (3, [0.0, float("inf")]), (4, None), (50, [0.25, 1.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    found = {tuple(r) for r in nearest_embeddings(spark, scratch).collect()}
    assert found == {(0, 1, 1, 128 * 256), (0, 2, 50, 128 * 64 - 256), (50, 1, 1, 64 * 256), (50, 2, 0, 64 * 128 - 256)}
