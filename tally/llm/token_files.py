"""Token files: frequency-ranked ids in whole bytes, with the byte counts kept apart.

A file is a row of blocks, each of them readable on its own. A block numbers
its ids by frequency, so common ones fit into one byte, and stores

- a head: magic, documents, tokens, kinds of ids, bytes of ids (``HEAD``),
- the ids by rank, the document ids and the documents' token counts,
- control bytes: four 2-bit byte counts each,
- the ranks, each in as many bytes as needed, lowest first, and a zero byte.

Reading looks the byte counts up in a table of all 256 control bytes, so numpy
decodes a block without a loop.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.llm.bpe import encoder, read_definition, tokenizer_file
from tally.llm.files import read_files, write_blocks
from tally.llm.texts import slices
from tally.operators.joins import bounded_broadcast
from tally.sources.sinks import materialize, output_root
from tally.sources.tables import read_table

MAGIC = 0x31425654
HEAD = np.dtype([("magic", "<u4"), ("documents", "<u4"), ("tokens", "<u8"), ("kinds", "<u4"), ("size", "<u8")])
#: A block is closed once it has this many tokens; a longer document gets a block of its own.
BLOCK_TOKENS = 1 << 21
#: Most blocks of a file.
FILE_BLOCKS = 64
#: Stands for a document without id.
NO_ID = np.iinfo(np.int64).min

_WIDTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + np.uint8(1)
_MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


def write_block(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """One block of documents with their token ids one after another."""
    counts = np.bincount(ids, minlength=1)
    kinds = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rank = np.zeros(len(counts), "<u4")
    rank[kinds] = np.arange(len(kinds))
    ranks = rank[ids]
    width = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    control = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    control[: len(ids)] = width - 1
    control = (control.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    used = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) < width[:, None]]
    head = np.array((MAGIC, len(doc_ids), len(ids), len(kinds), len(used)), HEAD)
    parts = head, kinds.astype("<u4"), doc_ids.astype("<i8"), lengths.astype("<u8"), control, used
    return b"".join([*(part.tobytes() for part in parts), b"\0"])


def read_blocks(content: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document ids, token counts and token ids of every block of a file."""
    at = 0

    def take(kind: object, count: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(content, kind, count, at)
        at += found.nbytes
        return found

    while at < len(content):
        head = take(HEAD, 1)[0]
        if head["magic"] != MAGIC:
            raise ValueError(f"no token block at byte {at - HEAD.itemsize}")
        n = int(head["tokens"])
        kinds, doc_ids, lengths = take("<u4", head["kinds"]), take("<i8", head["documents"]), take("<u8", head["documents"])
        width = _WIDTHS[take(np.uint8, -(-n // 4))].reshape(-1)[:n]
        data = np.concatenate([take(np.uint8, int(head["size"])), np.zeros(4, np.uint8)])
        begin = np.cumsum(width, dtype=np.int64) - width
        every = np.lib.stride_tricks.as_strided(data.view(np.uint8)[:4].view("<u4"), (len(data) - 3,), (1,))
        yield doc_ids, lengths, kinds[every[begin] & _MASKS[width]] if n else np.zeros(0, "<u4")
        at += 1


def write_tokens(docs: DataFrame, path: str, out: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Writes the ids of all documents, each followed by ``end_id``, as token files under ``out``, in order of ``doc_id``.

    ``path`` names the tokenizer. Rows without id come first; a null text is
    empty; rows repeated under one id are written as often as they occur.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_definition(path))
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owners, found, size = [], [], 0

        def block() -> pa.RecordBatch:
            lengths = np.array([len(ids) // 4 for ids in found])
            written = write_block(np.array(owners, np.int64), lengths, np.frombuffer(b"".join(found), "<u4"))
            return pa.RecordBatch.from_arrays([pa.array([written], pa.binary())], ["block"])

        for part in slices(batches, "text"):
            owners += part.column("doc_id").fill_null(NO_ID).to_pylist()
            found += [ids + end for ids in encoder(shared.value).encode(part.column("text"))]
            size += sum(map(len, found[-part.num_rows :])) // 4
            if size >= BLOCK_TOKENS:
                yield block()
                owners, found, size = [], [], 0
        if owners:
            yield block()

    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    ordered = source.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.length("text"))
    write_blocks(ordered.mapInArrow(run, "block binary"), "block", out, FILE_BLOCKS)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the token files under ``path``: ``part`` and ``start`` (its file and place there), ``doc_id``, ``tokens``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, content in zip(batch.column("part"), batch.column("content"), strict=True):
                start = 0
                for doc_ids, lengths, ids in read_blocks(content.as_buffer()):
                    ends = np.cumsum(lengths, dtype=np.int64)
                    for a in range(0, len(doc_ids), 1000):
                        own = slice(a, a + 1000)
                        offsets = np.concatenate([ends[own][:1] - lengths[own][:1].astype(np.int64), ends[own]])
                        data = ids[offsets[0] : offsets[-1]].tobytes()
                        tokens = pa.Array.from_buffers(
                            pa.binary(), len(offsets) - 1, [None, pa.py_buffer(((offsets - offsets[0]) * 4).astype(np.int32)), pa.py_buffer(data)]
                        )
                        owner = pa.array(doc_ids[own], mask=doc_ids[own] == NO_ID)
                        number = pa.array(np.full(len(owner), part.as_py(), np.int64))
                        yield pa.RecordBatch.from_arrays(
                            [number, pa.array(start + offsets[:-1]), owner, tokens], ["part", "start", "doc_id", "tokens"]
                        )
                    start += len(ids)

    return read_files(spark, path).mapInArrow(run, "part long, start long, doc_id long, tokens binary")


def document_tokens(
    spark: SparkSession, root: str, path: str | None = None, end_id: int = 2, out: str | None = None
) -> DataFrame:
    """Place, length and checksum of every document's tokens, read back from the files written for all of them."""
    folder = f"{output_root(spark, out)}/tokens"
    write_tokens(read_table(spark, root, "documents"), path or tokenizer_file("word_bpe_49k.json"), folder, end_id)
    length = (F.octet_length("tokens") / 4).cast("long").alias("n_tokens")
    found = materialize(read_tokens(spark, folder).select("part", "doc_id", "start", length, F.crc32("tokens").alias("ids_crc32")))
    files = found.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    placed = found.join(bounded_broadcast(files), "part")
    return placed.select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
