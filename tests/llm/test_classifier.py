"""The quality classifier on held-out labels, and its densities against the textbook formula."""

import numpy as np

from tally.llm.classifier import SIZE, Model, document_scores, fit, probability, score, with_statistics


def test_held_out_accuracy(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    rows = document_scores(spark, f"{data_dir}/sf0.1").join(labels, "doc_id").where("held_out").collect()
    assert len(rows) > 500
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.97


def test_scores_follow_normal_densities():
    rng = np.random.default_rng(3)
    means, roots = rng.normal(size=(2, SIZE)), rng.normal(size=(2, SIZE, SIZE)) + 3 * np.eye(SIZE)
    covariances = [r @ r.T for r in roots]
    factors = [np.linalg.cholesky(c) for c in covariances]
    model = Model(means, np.array([np.linalg.inv(f) for f in factors]), np.array([np.log(0.5) - np.log(np.diag(f)).sum() for f in factors]))
    x = rng.normal(size=(20, SIZE))
    log = [-np.linalg.slogdet(c)[1] / 2 - np.einsum("ni,ij,nj->n", x - m, np.linalg.inv(c), x - m) / 2 for m, c in zip(means, covariances)]
    assert np.allclose(probability(x, model), 1 / (1 + np.exp(log[0] - log[1])))


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b c", 1.0), (2, None, 2.0), (2, "", None)], "doc_id long, text string, score double")
    described = with_statistics(docs)
    model = fit(described.selectExpr("statistics", "1 as quality"), "statistics", "quality")
    assert [0 <= r.score <= 1 for r in score(described, model).collect()] == [True] * 3
    empty = with_statistics(docs.limit(0))
    assert score(empty, fit(empty.selectExpr("statistics", "1 as quality"), "statistics", "quality")).count() == 0
