"""Language identification by partial matching.

For every language a byte context tree of up to three bytes is counted from
labelled texts. A byte is predicted by the longest context that was seen
``min_seen`` times; a byte new to that context costs an escape, shared among
the bytes that the next shorter context predicts. The statistics are then
frozen, so a text's exact code length under every language is a sum of table
entries, and the shortest code names the language.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.texts import apart, flat, slices, together, with_text_columns
from tally.sources.tables import read_table

UNDETERMINED = "und"
SCHEMA = "lang_pred string, score double"
ORDER = 3


class Model(NamedTuple):
    """Languages in name order, the symbol of every byte, and code lengths in bits by row, symbol and language.

    ``rows`` names the row of every context of three symbols. One that no
    language has seen often enough shares the row of its last two.
    """

    languages: list[str]
    symbols: np.ndarray
    rows: np.ndarray
    bits: np.ndarray


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each byte follows each context of three, per language; a text begins after three spaces."""
    for part in slices(batches, "text"):
        languages = part.column("lang")
        for language in languages.unique():
            own = part.filter(pa.compute.equal(languages, language)).column("text").to_pylist()
            data = np.frombuffer(b"".join(b"   " + text.encode() for text in own), np.uint8).astype(np.uint32)
            code = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
            grams, counts = np.unique(code, return_counts=True)
            yield pa.record_batch(
                {"lang": pa.repeat(language, len(grams)), "gram": grams.astype(np.int64), "n": counts.astype(np.int64)}
            )


def _chances(own: np.ndarray, shorter: np.ndarray, min_seen: int) -> np.ndarray:
    """Chance of every symbol (last axis) after a context, from its counts there and its chances after a shorter context."""
    size = own.shape[-1]
    total, kinds = own.sum(-1, keepdims=True), (own > 0).sum(-1, keepdims=True)
    escapes = np.where(kinds < size, kinds, 0)
    escape = escapes / np.maximum(total + escapes, 1)
    free = np.where(own > 0, 0, shorter).sum(-1, keepdims=True)
    longer = np.where(own > 0, (1 - escape) * own / np.maximum(total, 1), escape * shorter / np.maximum(free, 1e-300))
    return np.where(total >= min_seen, longer, shorter)


def _tables(cells: list[np.ndarray], counts: list[np.ndarray], size: int, min_seen: int) -> tuple[np.ndarray, np.ndarray]:
    """``rows`` and ``bits`` of a model, from each language's distinct grams (as numbers to the base ``size``) and their counts."""
    often = [np.flatnonzero(np.bincount(cell // size, n, size**ORDER) >= min_seen) for cell, n in zip(cells, counts, strict=True)]
    seen = np.unique(np.concatenate([np.zeros(0, np.int64), *often]))
    pairs = size ** (ORDER - 1)
    rows = np.arange(size**ORDER, dtype=np.int32) % pairs
    rows[seen] = pairs + np.arange(len(seen))
    bits = np.zeros((pairs + len(seen), size, len(cells)), np.float32)
    for i, (cell, n) in enumerate(zip(cells, counts, strict=True)):
        last = np.bincount(cell % size**ORDER, n, size**ORDER).reshape((size,) * ORDER)
        chance = np.full(size, 1 / size)
        for order in range(ORDER):
            chance = _chances(last.sum(axis=tuple(range(ORDER - 1 - order))), chance, min_seen)
        chance = chance.reshape(pairs, size)
        bits[:pairs, :, i] = -np.log2(chance)
        own = np.zeros((len(seen), size))
        at = rows[cell // size] - pairs
        np.add.at(own, (at[at >= 0], cell[at >= 0] % size), n[at >= 0])
        bits[pairs:, :, i] = -np.log2(_chances(own, chance[seen % pairs], min_seen))
    return rows, bits


def train(
    docs: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 400, symbols: int = 64, min_seen: int = 4
) -> Model:
    """A model from a sample of about ``per_language`` whole texts of each language.

    ``symbols`` bounds the tables: ASCII characters that are not letters share
    one symbol, and so do the rarest other bytes. Repeated rows count as often
    as they occur; without labelled texts the model knows no language.
    """
    labelled = docs.select(F.col(text).cast("string").alias("text"), F.col(lang).alias("lang")).dropna()
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    sample = labelled.sampleBy("lang", {name: min(1.0, per_language / n) for name, n in sizes.items()}, seed=1)
    grams = sample.mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    found = grams.toPandas()
    languages = sorted(found["lang"].unique())

    code, n = found["gram"].to_numpy(np.int64), found["n"].to_numpy(np.int64)
    letter = np.arange(256)
    letter[65:91] += 32
    letter[: ord("a")] = np.where(letter[: ord("a")] >= ord("a"), letter[: ord("a")], 0)
    letter[ord("z") + 1 : 128] = 0
    seen = np.bincount(letter[code & 255], n, 256) if len(code) else np.zeros(256)
    seen[0] = -1  # has its own symbol
    ranked = np.argsort(-seen, kind="stable")[: min(symbols - 2, 255)]
    number = np.full(256, symbols - 1, np.int64)
    number[0] = 0
    number[ranked] = np.arange(1, len(ranked) + 1)
    table = number[letter]

    cell = np.zeros(len(code), np.int64)
    for shift in (24, 16, 8, 0):
        cell = cell * symbols + table[code >> shift & 255]
    own = [(found["lang"] == language).to_numpy() for language in languages]
    rows, bits = _tables([cell[at] for at in own], [n[at] for at in own], symbols, min_seen)
    return Model(languages, table.astype(np.int32), rows, bits)


def predict(texts: pa.Array, model: Model) -> dict[str, pa.Array]:
    """The columns of ``SCHEMA`` for an array of texts."""
    data, offsets = flat(texts)
    filled = np.flatnonzero(np.diff(offsets))
    bits = np.zeros((len(texts), max(len(model.languages), 1)))
    lettered = np.zeros(len(texts), bool)
    if len(filled) and model.languages:
        symbol, size = model.symbols[data], model.bits.shape[1]
        begins, lengths = offsets[filled], np.diff(offsets)[filled]
        context = np.zeros_like(symbol)
        for back in range(1, ORDER + 1):
            earlier = np.zeros_like(symbol)
            earlier[back:] = symbol[:-back]
            for i in range(back):  # what lies before a text counts as space
                earlier[begins[lengths > i] + i] = 0
            context += earlier * size ** (back - 1)
        own = model.bits[model.rows[context], symbol]
        bits[filled] = np.add.reduceat(own, begins, axis=0, dtype=np.float64)
        lettered[filled] = np.logical_or.reduceat(symbol > 0, begins)
        plain = np.logical_or.reduceat((symbol > 0) & (data < 128), begins)
        for i in filled[lettered[filled] & ~plain].tolist():
            lettered[i] = any(map(str.isalpha, texts[i].as_py()))
    best = bits.argmin(1)
    share = 1 / np.exp2(bits.min(1, keepdims=True) - bits).sum(1)
    names = np.array([*model.languages, UNDETERMINED], object)
    return {
        "lang_pred": pa.array(names[np.where(lettered, best, len(names) - 1)], pa.string()),
        "score": pa.array(np.where(lettered, share, 0.0)),
    }


@lru_cache(1)
def _unpacked(model: bytes) -> Model:
    return pickle.loads(zlib.decompress(model))


def identify(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, its probability if all languages are equally likely.

    A text that is null or has no letter is ``und`` with score 0; of equally
    short codes the first language by name wins.
    """
    # Most symbols are never seen after a context and have equal code lengths, so the tables shrink a lot on their way.
    shared = docs.sparkSession.sparkContext.broadcast(zlib.compress(pickle.dumps(model), 1))
    return with_text_columns(docs, text, lambda texts: predict(texts, _unpacked(shared.value)), SCHEMA)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learnt from three quarters of them."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train(docs.where(~held_out))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def keep_identified(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """The documents whose language can be told with probability ``min_score`` or more."""
    found = identify(apart(docs, "text"), train(docs))
    return together(found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)), docs)
