"""Which tokens of two tokenizers stand for the same parts of a text.

Every document is encoded by a byte-level vocabulary (A) and by a vocabulary
of pieces (B). Where a token of A and one of B end at the same byte, both
token lists can be cut; what lies between two cuts is a group, and all its
tokens of A are linked with all its tokens of B.

Arrow tables hold the tokens of many documents at once: lists are flattened
with the number of their document, cumulative sums of token lengths give the
ends (each document's begin where the one before ended, so an end also names
its document), and a hash join on these ends finds the cuts. Spark adds up in
how many documents each pair of ids is linked.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tally.llm.bpe import Encoder, _bytes_of_characters, read_definition, tokenizer_file
from tally.llm.texts import slices
from tally.operators.joins import bounded_broadcast
from tally.sources.sinks import materialize
from tally.sources.tables import read_table

SCHEMA = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "a array<int>, b array<int>, times array<long>"
)
#: Links per token of a batch beyond which equal ids of a group are counted before they are linked.
DENSE = 8


class Tokens(NamedTuple):
    """The tokens of all documents one after another, and where each document's begin and end."""

    ids: np.ndarray
    offsets: np.ndarray


class _Tokenizers:
    """Both tokenizers, with the bytes of every token."""

    def __init__(self, definition: str, pieces: bytes) -> None:
        self.a = Encoder(definition)
        self.a.library.encode_special_tokens = True  # their strings in a text are plain text
        self.b = SentencePieceProcessor(model_proto=pieces)
        byte = _bytes_of_characters()
        vocabulary = json.loads(definition)["model"]["vocab"]
        own = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            own[i] = bytes(byte[c] for c in token)
        other = [
            bytes([int(piece[1:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        ]
        self.bytes = [pa.array(table, pa.large_binary()) for table in (own, other)]
        self.lengths = [pc.binary_length(table).to_numpy() for table in self.bytes]
        self.names = pa.array(list(map(str, range(max(len(own), len(other))))))

    def encode(self, texts: pa.Array) -> list[Tokens]:
        """The tokens of both for texts that begin with a space; none where the tokens' bytes are not those of the text."""
        raw = self.a.encode(texts)
        a = Tokens(np.frombuffer(b"".join(raw), np.int32), np.cumsum([0, *(len(ids) // 4 for ids in raw)]))
        pieces = self.b.encode([text[1:] for text in texts.to_pylist()], num_threads=1)
        b = Tokens(np.fromiter((i for ids in pieces for i in ids), np.int32), np.cumsum([0, *map(len, pieces)]))
        good = np.ones(len(texts), bool)
        wanted = texts.cast(pa.large_binary())
        for side, table in zip((a, b), self.bytes, strict=True):
            _, ends, data = table.take(pa.array(side.ids)).buffers()
            ends = np.frombuffer(ends, np.int64)[side.offsets] if len(side.ids) else side.offsets
            spelt = [None, pa.py_buffer(ends), data or pa.py_buffer(b"")]
            spelt = pa.Array.from_buffers(pa.large_binary(), len(texts), spelt)
            good &= pc.equal(spelt, wanted).to_numpy(zero_copy_only=False)
        return [_kept(side, good) for side in (a, b)]


def _kept(side: Tokens, good: np.ndarray) -> Tokens:
    sizes = np.diff(side.offsets)
    return Tokens(side.ids[np.repeat(good, sizes)], np.concatenate([[0], np.cumsum(sizes * good)]))


@lru_cache(1)
def _tokenizers(definition: str, pieces: bytes) -> _Tokenizers:
    return _Tokenizers(definition, pieces)


def groups(a: Tokens, b: Tokens, lengths: list[np.ndarray]) -> list[np.ndarray]:
    """The number of each token's group, for the tokens of both sides; groups are numbered in order."""
    tables = []
    for side, length in zip((a, b), lengths, strict=True):
        end = pc.cumulative_sum(pa.array(length[side.ids], pa.int64()))
        tables.append(pa.table({"end": end, f"at_{len(tables)}": np.arange(len(end))}))
    cuts = tables[0].join(tables[1], "end", join_type="inner", use_threads=False)
    found = []
    for i, side in enumerate((a, b)):
        last = np.zeros(len(side.ids), np.int64)
        last[cuts[f"at_{i}"].to_numpy()] = 1
        found.append(np.cumsum(last) - last)
    return found


def _joined(values: pa.Array, sizes: np.ndarray, separator: str) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return pc.binary_join(pa.LargeListArray.from_arrays(offsets, values), separator)


def _counted(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids of every group and how often each occurs there."""
    both, times = np.unique(group << 32 | ids, return_counts=True)
    return both >> 32, both & 0xFFFFFFFF, times


def align(a: Tokens, b: Tokens, lengths: list[np.ndarray], names: pa.Array) -> dict[str, pa.Array]:
    """The columns of ``SCHEMA`` after ``doc_id``, from the tokens of both sides."""
    group = groups(a, b, lengths)
    total = int(group[0][-1]) + 1 if len(a.ids) else 0
    sizes = [np.bincount(own, minlength=total) for own in group]
    text = [_joined(names.take(pa.array(side.ids)), n, ",") for side, n in zip((a, b), sizes, strict=True)]
    first = np.searchsorted(group[0], np.arange(total))
    owner = np.searchsorted(a.offsets, first, "right") - 1
    n_groups = np.bincount(owner, minlength=len(a.offsets) - 1)
    links = np.bincount(owner, sizes[0] * sizes[1], len(n_groups)).astype(np.int64)
    written = _joined(pc.binary_join_element_wise(*text, "|"), n_groups, ";").to_pylist()

    left, right = [(own, side.ids.astype(np.int64), np.ones(len(own), np.int64)) for own, side in zip(group, (a, b), strict=True)]
    if links.sum() > DENSE * (len(a.ids) + len(b.ids)):
        left, right = _counted(left[0], left[1]), _counted(right[0], right[1])
    begin, n = np.searchsorted(right[0], np.arange(total)), np.bincount(right[0], minlength=total)
    repeat = n[left[0]]
    x = np.repeat(np.arange(len(repeat)), repeat)
    y = np.arange(len(x)) - np.repeat(np.cumsum(repeat) - repeat, repeat) + begin[left[0][x]]
    pairs = pa.table({"doc": owner[left[0][x]], "pair": left[1][x] << 32 | right[1][y], "times": left[2][x] * right[2][y]})
    pairs = pairs.group_by(["doc", "pair"], use_threads=False).aggregate([("times", "sum")]).sort_by("doc")
    pair = pairs["pair"].to_numpy()
    each = np.searchsorted(pairs["doc"].to_numpy(), np.arange(len(n_groups) + 1)).astype(np.int32)
    lists = [(pair >> 32).astype(np.int32), (pair & 0xFFFFFFFF).astype(np.int32), pairs["times_sum"].to_numpy()]
    return {
        "n_a": pa.array(np.diff(a.offsets)),
        "n_b": pa.array(np.diff(b.offsets)),
        "n_groups": pa.array(n_groups),
        "n_links": pa.array(links),
        "groups_sha256": pa.array([hashlib.sha256(own.encode()).hexdigest() if own else "" for own in written], pa.string()),
    } | {name: pa.ListArray.from_arrays(each, own) for name, own in zip(("a", "b", "times"), lists, strict=True)}


def linked_tokens(docs: DataFrame, path_a: str, path_b: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row of ``docs`` how its tokens align, and each pair of linked ids with the number of its links.

    ``path_a`` names a byte-level tokenizer's JSON definition, ``path_b`` a
    model of pieces. Both read the text with a space before it. A text that is
    null or empty, or that the tokens of either side do not spell exactly, has
    no tokens: zeros, empty lists and an empty digest. ``groups_sha256`` digests
    ``a1,a2|b1;a3|b2,b3``: the ids of every group in order.
    """
    with open(path_b, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast((read_definition(path_a), file.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            both = _tokenizers(*shared.value)
            texts = pc.fill_null(part.column("text"), "")
            spaced = pc.binary_join_element_wise(pc.if_else(pc.equal(texts, ""), "", " "), texts, "")
            found = align(*both.encode(spaced), both.lengths, both.names)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *found.values()], ["doc_id", *found])

    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return source.mapInArrow(run, SCHEMA)


def document_alignment(spark: SparkSession, root: str, path_a: str | None = None, path_b: str | None = None) -> DataFrame:
    """How the tokens of each document align, and how usual its links are in all documents.

    A pair of ids counts once for each document that links it. ``count_sum``
    adds up the counts of a document's links; ``n_best`` is the number of those
    whose pair has the highest count of all pairs with the same id of A.
    """
    docs = read_table(spark, root, "documents")
    found = linked_tokens(docs, path_a or tokenizer_file("byte_bpe_50k.json"), path_b or tokenizer_file("piece_bpe_32k.model"))
    found = materialize(found.withColumn("row", F.monotonically_increasing_id()))
    pairs = found.select("row", F.explode(F.arrays_zip("a", "b", "times")).alias("link")).select("row", "link.*")
    counts = pairs.groupBy("a", "b").agg(F.count("*").alias("n"))
    counts = counts.select("*", (F.col("n") == F.max("n").over(Window.partitionBy("a"))).alias("best"))
    scored = pairs.join(bounded_broadcast(materialize(counts)), ["a", "b"]).groupBy("row")
    scored = scored.agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum")
    )
    own = found.drop("a", "b", "times").join(scored, "row", "left")
    filled = [F.coalesce(name, F.lit(0)).alias(name) for name in ("n_best", "count_sum")]
    return own.select("doc_id", "n_a", "n_b", "n_groups", "n_links", *filled, "groups_sha256")
