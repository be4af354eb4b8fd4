"""Top-k search against all scores of small tables."""

import math

import numpy as np

from tally.llm.vector_search import nearest_embeddings, search, segment_statistics


def brute(rows, queries, k):
    usable = {i: [math.floor(1024 * x) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for q in queries:
        if q in usable:
            scores = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)
            found |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])}
    return found


def test_whole_table(spark, medium):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{medium}/embeddings.parquet").collect()]
    assert {tuple(r) for r in nearest_embeddings(spark, medium).collect()} == brute(rows, [i for i, _ in rows if i % 100 == 0], 10)


def test_odd_vectors(spark):
    rows = [(0, [0.5, -0.25]), (1, [1.0, 1.0]), (2, [1.0, 1.0]), (3, None), (4, [float("nan"), 1.0]), (5, [None, 1.0]), (6, [1.0]), (7, [float("inf"), 0.0]), (8, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 as id")
    queries = table.where("vec_id in (0, 1, 3, 6)")
    assert {tuple(r) for r in search(table, queries.unionByName(queries), k=3).collect()} == brute(rows, [0, 1, 3, 6], 3)
    assert search(table.limit(0), table.limit(0)).count() == 0


def test_bounds_hold():
    x = np.random.default_rng(2).normal(size=(50, 30))
    for segments in (1, 4, 7, 30, 64):
        own = segment_statistics(x, segments)
        assert (own @ own.T >= x @ x.T - 1e-9).all()


def test_queries_and_rows_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr("tally.llm.vector_search.BLOCK", 7)
    rows = [(i, v) for i, v in enumerate(np.random.default_rng(4).integers(-40, 40, (150, 6)).astype(float).tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5)
    found = search(table, table.where("vec_id % 3 = 0"), k=4, scale=1)
    assert {tuple(r) for r in found.collect()} == brute([(i, [x / 1024 for x in v]) for i, v in rows], range(0, 150, 3), 4)
