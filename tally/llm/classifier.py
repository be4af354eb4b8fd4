"""Quality classifier: regularised quadratic discriminant analysis of document statistics.

Every text becomes a few statistics, transformed so that good texts lie close
together. Each class is a normal distribution whose covariance is shrunk
towards the pooled one and towards a sphere. A score is the probability of
label 1: the logistic function of the difference of log densities, which are
Mahalanobis distances under Cholesky factors computed once, after training.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.texts import byte_set, flat, mixed, span_hashes, window_hashes, with_text_columns, words
from tally.sources.sinks import materialize
from tally.sources.tables import read_table

_KINDS = (
    byte_set(b"#*$%&~^=_@"),
    byte_set(b"|<>\\{}[]"),
    byte_set(b"!?"),
    byte_set(b".,;:"),
    byte_set(bytes(range(65, 91))),
    byte_set(b"0123456789"),
    byte_set(b"\n"),
)
SIZE = len(_KINDS) + 4


def statistics(texts: pa.Array) -> np.ndarray:
    """One row per text: its length, word length and variety, repeated passages and marks, as logarithms or shares."""
    data, offsets = flat(texts)
    found = words(data, offsets)
    size = len(texts)
    n = np.bincount(found.text, minlength=size)
    marks = [np.concatenate([[0], np.cumsum(kind[data])]) for kind in _KINDS]
    rates = [np.log((total[offsets[1:]] - total[offsets[:-1]] + 1) / (n + 10)) for total in marks]
    spans = span_hashes(data, found.start, found.end)
    repeated = []
    for width in (1, 6):
        first, window = window_hashes(spans, found.text, width)
        text = found.text[first]
        kinds = text[np.unique(mixed(window + text.astype(np.uint64)), return_index=True)[1]]
        repeated.append((np.bincount(kinds, minlength=size) + 5) / (np.bincount(text, minlength=size) + 5))
    length = (np.diff(offsets) + 50) / (n + 10)
    return np.column_stack([np.log1p(n) / 4, np.log(length), *repeated, *rates])


class Model(NamedTuple):
    """Per class (0, 1): mean, inverse Cholesky factor of the covariance, and log prior less half its log determinant."""

    means: np.ndarray
    whiten: np.ndarray
    offsets: np.ndarray


def fit(labelled: DataFrame, features: str, label: str, pooled: float = 0.2, sphere: float = 0.01) -> Model:
    """A model from all rows of ``labelled``; Spark adds up their moments, and only those reach this process."""
    x = [F.col(features)[i] for i in range(SIZE)]
    pairs = [(i, j) for i in range(SIZE) for j in range(i + 1)]
    sums = [F.count("*").alias("n"), *(F.sum(x[i]).alias(f"s{i}") for i in range(SIZE))]
    sums += [F.sum(x[i] * x[j]).alias(f"p{i}_{j}") for i, j in pairs]
    found = {row[label]: row for row in labelled.where(F.col(label).isin(0, 1)).groupBy(label).agg(*sums).collect()}
    n, means, scatter = np.zeros(2), np.zeros((2, SIZE)), np.zeros((2, SIZE, SIZE))
    for k, row in found.items():
        n[k], means[k] = row["n"], [row[f"s{i}"] / row["n"] for i in range(SIZE)]
        for i, j in pairs:
            scatter[k, i, j] = scatter[k, j, i] = row[f"p{i}_{j}"] - row["n"] * means[k, i] * means[k, j]
    common = scatter.sum(0) / max(n.sum(), 1)
    whiten, offsets = np.zeros_like(scatter), np.zeros(2)
    for k in range(2):
        own = (1 - pooled) * scatter[k] / max(n[k], 1) + pooled * common
        own = (1 - sphere) * own + sphere * (np.trace(own) / SIZE + 1e-6) * np.eye(SIZE)
        factor = np.linalg.cholesky(own)
        whiten[k], offsets[k] = np.linalg.inv(factor), np.log((n[k] + 1) / (n.sum() + 2)) - np.log(np.diag(factor)).sum()
    return Model(means, whiten, offsets)


def probability(x: np.ndarray, model: Model) -> np.ndarray:
    """The probability of label 1 for every row of ``x``."""
    density = [
        offset - ((x - mean) @ whiten.T).__pow__(2).sum(1) / 2
        for mean, whiten, offset in zip(model.means, model.whiten, model.offsets, strict=True)
    ]
    return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the array ``statistics`` of every text; a null text counts as empty."""

    def make(texts: pa.Array) -> dict[str, pa.Array]:
        values = statistics(texts)
        return {"statistics": pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * SIZE, values.ravel())}

    return with_text_columns(docs, text, make, "statistics array<double>")


def score(described: DataFrame, model: Model) -> DataFrame:
    """Rows of ``with_statistics`` with ``score`` in place of the statistics."""
    names = [name for name in described.columns if name not in ("statistics", "score")]

    def run(batches):
        for batch in batches:
            x = batch.column("statistics").flatten().to_numpy().reshape(-1, SIZE)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in names), pa.array(probability(x, model))], [*names, "score"]
            )

    source = described.select(*names, "statistics")
    return source.mapInArrow(run, source.drop("statistics").withColumn("score", F.lit(0.0)).schema)


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learnt from the labels of four fifths of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    described = materialize(with_statistics(docs).select("doc_id", "statistics"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, root, "labels").select("doc_id", "quality")
    model = fit(described.where(~held_out).join(labels, "doc_id"), "statistics", "quality")
    return score(described, model).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )
