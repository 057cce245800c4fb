import numpy as np
import pytest
from pyspark.sql import functions as F

from wattscore.llm import nearest
from wattscore.llm.nearest import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, vector int, rank int"


@pytest.mark.parametrize("shard_rows", [nearest.SHARD_ROWS, 700])
def test_recall_scores_and_order(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(nearest, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(nearest, "BLOCK_ROWS", shard_rows // 30)
    pick = np.random.default_rng(3)
    vectors = (pick.normal(size=(3000, 24)) * pick.uniform(0.5, 2, (3000, 1))).astype(np.float32)
    docs = spark.createDataFrame([(k, v.tolist(), 1, 1) for k, v in enumerate(vectors)], SCHEMA)
    found = nearest_vectors(docs, F.col("vec_id") % 50 == 0, k=10).toPandas()
    scores = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(scores, -np.inf)
    hits = 0
    for query, rows in found.groupby("query_id"):
        rows = rows.sort_values("rank")
        assert rows["rank"].tolist() == list(range(1, 11)) and (np.diff(rows["score"]) <= 0).all()
        assert np.allclose(rows["score"], scores[query, rows["vec_id"]], atol=1e-12)
        hits += len(set(rows["vec_id"]) & set(np.argsort(-scores[query])[:10]))
    assert found["query_id"].nunique() == 60 and hits / 600 >= 0.9


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [2.0, 0.0]), (2, [2.0, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [None, 1.0]), (6, [float("nan"), 1.0]),
            (7, [float("inf"), 1.0]), (None, [3.0, 3.0]), (8, [1.0]), (9, [-1.0, 0.0]), (0, [1.0, 0.0]), (10, [])]
    found = nearest_vectors(spark.createDataFrame([(*r, 1, 1) for r in rows], SCHEMA), F.col("vec_id") == 0)
    assert sorted((r["rank"], r.vec_id, r.score) for r in found.collect()) == [(1, 1, 2.0), (2, 2, 2.0), (3, 2, 2.0), (4, 9, -1.0)]


def test_empty_table(spark):
    assert nearest_vectors(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).collect() == []
