"""Subword encoding with chunks that documents share, and decoding.

The tokenizer comes as its JSON definition; ids are those of the tokenizers
library. Merges run in tiktoken on the same vocabulary, several times as fast.

Texts that copy passages from each other repeat most of their encoding work.
A rolling hash over the bytes therefore cuts every text where its content says
so: equal passages give equal chunks, whatever stands around them, and a
worker encodes each chunk once. Where two chunks meet, the text around the
join is encoded again, up to the nearest white space on both sides, from where
the ids of chunk and whole text agree.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tally.llm.texts import flat, with_text_columns
from tally.sources.tables import read_table

#: The split patterns of the two kinds of vocabulary.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WORD_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: A chunk ends where the hash of the last sixteen bytes has this many low zero bits: 512 bytes on average.
CHUNK_BITS = 9
#: Most words and chunks that a worker remembers; it forgets all of them when it has more.
REMEMBERED_WORDS, REMEMBERED_CHUNKS = 400_000, 40_000

#: From this character on, the library's tables of letters and lower case differ from Python's; before it, only for Σ,
#: which Python lowers by its place in the word.
_OWN_TABLES = "\u0530"
# Marks the end of a word inside tiktoken; texts are in lower case there, so no text holds it.
_END = "A"


def _bytes_of_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it prints, else one from 256 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in prints]
    return {chr(byte): byte for byte in prints} | {chr(256 + i): byte for i, byte in enumerate(others)}


class _Memory(dict):
    """What ``make`` returned for a key; forgets everything beyond ``most`` keys."""

    def __init__(self, make, most: int) -> None:
        self.make, self.most = make, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.make(key)
        return value


class Encoder:
    """Ids of whole texts as little-endian unsigned 32-bit integers."""

    def __init__(self, definition: str) -> None:
        model = json.loads(definition)
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.special = [token["content"].encode() for token in model["added_tokens"]]
        end = model["model"].get("end_of_word_suffix") or ""
        self.words = bool(end)
        byte = _bytes_of_characters()
        ranks = {}
        for token, rank in model["model"]["vocab"].items():
            if token.encode() not in self.special:
                last = self.words and token.endswith(end)
                raw = bytes(byte[c] for c in (token.removesuffix(end) if last else token))
                ranks[raw + _END.encode() * last] = rank
        pattern = f"[^{_END}]*{_END}" if self.words else BYTE_LEVEL
        self.merge = tiktoken.Encoding("merges", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.split = regex.compile(WORD_LEVEL).findall
        self.word = _Memory(self._word, REMEMBERED_WORDS)
        self.chunk = _Memory(self._chunk, REMEMBERED_CHUNKS)

    def _word(self, word: str) -> bytes:
        if not word.isascii():
            if max(word) >= _OWN_TABLES or "Σ" in word:
                return array("I", self.library.encode(word, add_special_tokens=False).ids).tobytes()
            word = unicodedata.normalize("NFC", word)
        word = word.lower()
        parts = [word] if word.isalpha() else self.split(word)
        return array("I", self.merge(_END.join([*parts, ""]))).tobytes()

    def _chunk(self, raw: bytes) -> tuple[str, bytes | None, str]:
        """Of a chunk, the start and the end of words that may go on outside it, and the ids between them."""
        text = raw.decode()
        found = text.split()
        if len(found) == 1 and len(found[0]) == len(text):
            return text, None, ""
        head = found.pop(0) if found and not text[0].isspace() else ""
        tail = found.pop() if found and not text[-1].isspace() else ""
        return head, b"".join(map(self.word.__getitem__, found)), tail

    def _joined(self, chunks: list[bytes]) -> bytes:
        ids, unfinished = [], ""
        for head, inner, tail in map(self.chunk.__getitem__, chunks):
            unfinished += head
            if inner is not None:
                if unfinished:
                    ids.append(self.word[unfinished])
                ids.append(inner)
                unfinished = tail
        if unfinished:
            ids.append(self.word[unfinished])
        return b"".join(ids)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of every text, without special tokens around it; a null text counts as empty."""
        data, offsets = flat(texts)
        raw = data.tobytes()
        # The library's white space lacks these four control characters, which Python's has.
        controls = np.concatenate([[0], np.cumsum((data >= 0x1C) & (data <= 0x1F))])
        cuts = _chunk_ends(data) if self.words else np.zeros(0, np.int64)
        first = np.searchsorted(cuts, offsets, "right").tolist()
        result = []
        for i, (begin, end) in enumerate(pairwise(offsets.tolist())):
            text = raw[begin:end]
            if controls[end] > controls[begin] or any(token in text for token in self.special):
                ids = array("I", self.library.encode(text.decode(), add_special_tokens=False).ids).tobytes()
            elif self.words:
                at = [begin, *(cut for cut in cuts[first[i] : first[i + 1]].tolist() if cut < end), end]
                ids = self._joined([raw[a:b] for a, b in pairwise(at) if b > a])
            else:
                ids = array("I", self.merge(text.decode())).tobytes()
            result.append(ids)
        return result


def _chunk_ends(data: np.ndarray) -> np.ndarray:
    """Where chunks end: after bytes whose last sixteen hash to a multiple of two to ``CHUNK_BITS``, between characters."""
    rolling, base, width = data.astype(np.uint32) * np.uint32(0x9E3779B1), 0x01000193, 1
    while width < 16:
        shifted = rolling.copy()
        shifted[width:] += rolling[:-width] * np.uint32(pow(base, width, 1 << 32))
        rolling, width = shifted, 2 * width
    ends = np.flatnonzero((rolling >> np.uint32(32 - CHUNK_BITS)) == 0) + 1
    ends = ends[ends < len(data)]
    return ends[(data[ends] & 0xC0) != 0x80]


@lru_cache(4)
def decoder(definition: str) -> Callable[[list[int]], str]:
    """The text of a list of ids, special tokens included, as the library gives it.

    A tokenizer without a decoder puts spaces between its tokens.
    """
    model = json.loads(definition)
    if model["decoder"] is not None:
        return partial(Tokenizer.from_str(definition).decode, skip_special_tokens=False)
    token = {i: text for text, i in model["model"]["vocab"].items()} | {t["id"]: t["content"] for t in model["added_tokens"]}
    return lambda ids: " ".join([token[i] for i in ids if i in token])


@lru_cache(4)
def encoder(definition: str) -> Encoder:
    """The encoder of a tokenizer's JSON definition, built once per worker."""
    return Encoder(definition)


def read_definition(path: str) -> str:
    """A tokenizer file as text, read where the job starts, so workers need no copy of it."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``ids``, the token ids of every whole text as an array; none for a null or empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(read_definition(path))

    def make(texts: pa.Array) -> dict[str, pa.Array]:
        found = encoder(shared.value).encode(texts)
        ends = np.cumsum([0, *(len(ids) // 4 for ids in found)], dtype=np.int32)
        return {"ids": pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(found), np.int32))}

    return with_text_columns(docs, text, make, "ids array<int>")


def decode(encoded: DataFrame, path: str, ids: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``, the text of every array of ids; a null array gives an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_definition(path))
    names = [name for name in encoded.columns if name.lower() != "decoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_of = decoder(shared.value)
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                part = batch.slice(begin, 256)
                texts = [text_of(own.values.to_numpy().tolist() if own.is_valid else []) for own in part.column(ids)]
                yield pa.RecordBatch.from_arrays([*part.select(names).columns, pa.array(texts, pa.string())], [*names, "decoded"])

    source = encoded.select(*names)
    return source.mapInArrow(run, source.withColumn("decoded", F.lit("")).schema)


def document_round_trip(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Digests of the ids and of the decoded text of every document."""
    path = path or tokenizer_file("word_bpe_49k.json")
    encoded = encode(read_table(spark, root, "documents").select("doc_id", "text"), path).select("doc_id", "ids")
    return decode(encoded, path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
