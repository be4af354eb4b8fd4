"""Exact top-k search by inner product, with segment statistics as bounds.

A vector is cut into segments; each segment's mean and deviation bound its
distance to another vector's segment from below, and so the inner product from
above: for segments of m components it is at most
m * (mean * mean + deviation * deviation), summed over the segments. Few wide
segments are compared first, then more narrow ones, and only pairs that may
still be among the best get their exact score.

Queries and rows are packed into blocks of bounded size, and Spark brings every
block of queries to every block of rows. A task keeps the best rows that it has
seen for every query. No query passes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.sources.sinks import materialize
from tally.sources.tables import read_table

#: Vectors of a block; a task holds one block of rows and the queries of its blocks.
BLOCK = 4096
#: Numbers of segments, coarse to fine.
LEVELS = (4, 16)
ROWS = 512


def whole(vectors: pa.Array, scale: int) -> np.ndarray:
    """floor(scale * x) of all components as a matrix; shorter vectors end in zeros."""
    values, lengths = vectors.flatten().to_numpy().astype(np.float64), np.array([len(v) for v in vectors], np.int64)
    matrix = np.zeros((len(lengths), lengths.max(initial=0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.floor(scale * values)
    return matrix


def segment_statistics(matrix: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of every segment, times the root of its length, so that a dot product is the bound."""
    begins = np.unique(np.linspace(0, matrix.shape[1], segments, endpoint=False).astype(np.int64))
    sizes = np.diff([*begins, matrix.shape[1]])
    means = np.add.reduceat(matrix, begins, axis=1) / sizes
    squares = np.add.reduceat(matrix**2, begins, axis=1) / sizes
    return np.concatenate([means, np.sqrt(np.maximum(squares - means**2, 0))], axis=1) * np.sqrt(np.tile(sizes, 2))


def _products(left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Inner products of the rows ``i`` of ``left`` with the rows ``j`` of ``right``."""
    result = np.zeros(len(i))
    for begin in range(0, len(i), 65536):
        own = slice(begin, begin + 65536)
        np.einsum("ij,ij->i", left[i[own]], right[j[own]], out=result[own])
    return result


class _Best:
    """The k best rows so far of every query of a block."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int) -> None:
        self.ids, self.queries, self.k = ids, queries, k
        self.levels = [segment_statistics(queries, n) for n in LEVELS]
        self.worst = np.full(len(ids), -np.inf)
        self.found = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, rows: np.ndarray) -> None:
        width = self.queries.shape[1]
        rows = np.pad(rows, ((0, 0), (0, max(0, width - rows.shape[1]))))[:, :width]
        near = [segment_statistics(rows, segments) for segments in LEVELS]
        least = self.worst - 1e-3 - 1e-9 * abs(self.worst)  # sums of floats may fall short by so much
        query, row = np.nonzero((self.ids[:, None] != ids) & (self.levels[0] @ near[0].T >= least[:, None]))
        for own, other in zip(self.levels[1:], near[1:], strict=True):
            alive = _products(own, other, query, row) >= least[query]
            query, row = query[alive], row[alive]
        score = _products(self.queries, rows, query, row)
        query, score, id_ = (np.concatenate(pair) for pair in zip(self.found, (query, score, ids[row]), strict=True))
        order = np.lexsort((id_, -score, query))
        query, score, id_ = query[order], score[order], id_[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        self.worst[query[place == self.k - 1]] = score[place == self.k - 1]
        self.found = tuple(column[place < self.k] for column in (query, score, id_))


def _blocks(vectors: DataFrame, scale: int, name: str) -> DataFrame:
    """The ids and components of up to ``BLOCK`` vectors in each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, BLOCK):
                part = batch.slice(begin, BLOCK)
                held = part.column("id").to_numpy().tobytes(), whole(part.column("vector"), scale).tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in held], [f"{name}_ids", name])

    return vectors.mapInArrow(run, f"{name}_ids binary, {name} binary")


def _vectors(ids: pa.Scalar, components: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    own = np.frombuffer(ids.as_buffer(), np.int64)
    return own, np.frombuffer(components.as_buffer(), np.float64).reshape(len(own), -1)


def _compare(k: int):
    """The best rows for every query, among all pairs of blocks that a task gets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[bytes, _Best] = {}
        for batch in batches:
            for query_ids, queries, row_ids, rows in zip(*batch.columns, strict=True):
                key = query_ids.as_py()[:8]  # ids are distinct, so the first one names its block
                if key not in best:
                    best[key] = _Best(*_vectors(query_ids, queries), k)
                ids, matrix = _vectors(row_ids, rows)
                for begin in range(0, len(ids) if best[key].queries.size else 0, ROWS):
                    best[key].add(ids[begin : begin + ROWS], matrix[begin : begin + ROWS])
        for own in best.values():
            query, score, id_ = own.found
            columns = [pa.array(own.ids[query]), pa.array(id_), pa.array(score.astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    return run


def search(rows: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the k best rows for every query, ties to the smaller id.

    Components count as floor(scale * x), scores are exact below 2**53. A row
    with the query's own id is no answer. Vectors that are null or hold a null
    or a component that is not finite take no part; missing components of a
    shorter vector count as zero. A query id that occurs more than once is
    answered once.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = lambda df: df.select(F.col(id_column).cast("long").alias("id"), F.col(vector).alias("vector")).where(
        F.col("id").isNotNull() & F.col("vector").isNotNull() & finite
    )
    asked = materialize(_blocks(usable(queries).dropDuplicates(["id"]), scale, "queries"))
    pairs = _blocks(usable(rows), scale, "rows").crossJoin(asked).select("queries_ids", "queries", "rows_ids", "rows")
    found = pairs.mapInArrow(_compare(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = read_table(spark, root, "embeddings")
    return search(vectors, vectors.where("vec_id % 100 = 0"))
