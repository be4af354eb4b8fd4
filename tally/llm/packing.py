"""Harmonic packing of documents into token sequences of a fixed capacity.

Class k holds pieces that fit k times into a sequence but not k + 1 times, so
a sequence of class k is full after k pieces and nothing has to be searched.
Every task fills the sequences of its classes on its own; no rows move.

What a piece wastes is its distance to its class's largest length, a k-th of
the capacity. A document's tail that would waste more than ``slack`` tokens is
therefore cut at the largest length of the next class, until its rest is close
enough. At the end of a task the sequences still open are packed together.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.bpe import encoder, read_definition, tokenizer_file
from tally.llm.texts import slices
from tally.sources.tables import read_table

CAPACITY = 1024
SLACK = 16
SCHEMA = "doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"

Piece = tuple[int, int, int, bytes, int]


def cut(length: int, capacity: int, slack: int) -> list[int]:
    """Lengths of the pieces of a document, in order; they add up to ``length``."""
    pieces = [capacity] * (length // capacity)
    rest = length % capacity
    while rest:
        fits = capacity // rest
        if capacity // fits - rest <= slack:
            pieces.append(rest)
            break
        pieces.append(capacity // (fits + 1))
        rest -= pieces[-1]
    return pieces


class _Packer:
    """Sequences of one task: those being filled, by class, and the pieces that have got their place."""

    def __init__(self, capacity: int, first: int) -> None:
        self.capacity, self.next = capacity, first
        self.open: dict[int, list[Piece]] = defaultdict(list)
        self.placed: list[tuple] = []

    def add(self, piece: Piece) -> None:
        fits = self.capacity // piece[2]
        self.open[fits].append(piece)
        if len(self.open[fits]) == fits:
            self.close(self.open.pop(fits))

    def close(self, pieces: list[Piece]) -> None:
        offset = 0
        for piece in pieces:
            self.placed.append((*piece, self.next, offset))
            offset += piece[2]
        self.next += 1

    def finish(self) -> None:
        """Packs what is left, long pieces first, each into the first sequence with room."""
        left = sorted((piece for pieces in self.open.values() for piece in pieces), key=lambda piece: -piece[2])
        self.open.clear()
        sequences: list[list] = []
        for piece in left:
            place = next((s for s in sequences if s[0] >= piece[2]), None)
            if place is None:
                sequences.append(place := [self.capacity, []])
            place[0] -= piece[2]
            place[1].append(piece)
        for _, pieces in sequences:
            self.close(pieces)

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.placed, strict=True)) or [()] * 7
        self.placed = []
        types = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
        names = ["doc_id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def pack(
    docs: DataFrame,
    path: str,
    doc_id: str = "doc_id",
    text: str = "text",
    capacity: int = CAPACITY,
    slack: int = SLACK,
    end_id: int = 0,
) -> DataFrame:
    """Pieces of all documents with their place in a sequence, in the columns of ``SCHEMA``.

    ``tokens`` are little-endian unsigned 32-bit ids by the tokenizer at
    ``path``; every document ends with ``end_id``, so a null or empty text is
    one piece of one token. Each row of ``docs`` is a document of its own,
    also under a repeated or null id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_definition(path))
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(capacity, TaskContext.get().partitionId() << 33)
        for part in slices(batches, "text"):
            for owner, ids in zip(part.column("doc_id").to_pylist(), encoder(shared.value).encode(part.column("text")), strict=True):
                ids += end
                start, total = 0, len(ids) // 4
                for length in cut(total, capacity, slack):
                    packer.add((owner, start, length, ids[4 * start : 4 * (start + length)], total))
                    start += length
            yield packer.take()
        packer.finish()
        yield packer.take()

    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return source.mapInArrow(run, SCHEMA)


def packed_documents(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    pieces = pack(read_table(spark, root, "documents"), path or tokenizer_file("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
