"""Whole texts of Arrow batches as flat byte arrays, with words and hashes.

Operators on texts run in Arrow batches. ``with_text_columns`` calls a
function on slices of bounded size and adds what it returns to the rows; the
other functions find and hash the words of all texts of a slice at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

SLICE_BYTES = 2 << 20
#: Space, tab, line feed, vertical tab, form feed and carriage return separate words.
SPACES = b" \t\n\v\f\r"

_MULTIPLIER = 0x9E3779B97F4A7C15


def byte_set(members: bytes) -> np.ndarray:
    """Table of 256 booleans, true at the given bytes."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


_IS_SPACE = byte_set(SPACES)


def slices(batches: Iterable[pa.RecordBatch], column: int | str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in parts whose texts hold about ``size`` bytes; no text is cut."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // size
        cuts = np.flatnonzero(np.diff(part)) + 1
        for begin, end in pairwise([0, *cuts.tolist(), batch.num_rows]):
            if end > begin:
                yield batch.slice(begin, end - begin)


def with_text_columns(
    df: DataFrame,
    text: str,
    make: Callable[..., dict[str, pa.Array]],
    schema: str,
    beside: str | None = None,
) -> DataFrame:
    """``df`` with the columns of ``schema``, which ``make`` computes from slices of the text column.

    ``make`` gets an Arrow string array (nulls included) and returns one array
    per new column. A column of ``df`` that has the name of a new one is
    replaced, whatever its case. ``beside`` names a column that ``make`` gets as
    its second argument and that is not part of the result.
    """
    added = StructType.fromDDL(schema)
    taken = {name.lower() for name in added.names}
    kept = [field for field in df.schema.fields if field.name.lower() not in taken and field.name != beside]
    names = [field.name for field in kept]
    source = df.select(*(df[name] for name in names))
    at = names.index(text) if text in names and df.schema[text].dataType == StringType() else len(names)
    if at == len(names):
        source = df.select(*(df[name] for name in names), df[text].cast("string").alias("__text"))
    if beside:
        source = df.select(*(df[name] for name in names), df[text].cast("string").alias("__text"), df[beside])
        at = len(names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, at):
            new = make(part.column(at), part.column(at + 1)) if beside else make(part.column(at))
            yield pa.RecordBatch.from_arrays(
                [part.column(i) for i in range(len(names))] + [new[name] for name in added.names], names + added.names
            )

    return source.mapInArrow(run, StructType([*kept, *added.fields]))


def apart(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every column but the text renamed, so that no column an operator adds can replace it."""
    return docs.withColumnsRenamed({name: f"__own_{name}" for name in docs.columns if name != text})


def together(changed: DataFrame, docs: DataFrame, text: str = "text") -> DataFrame:
    """The columns of ``docs`` again, after ``apart``; ``n_chars``, if there, counts the text as it now is."""
    columns = [F.col(text if name == text else f"__own_{name}").alias(name) for name in docs.columns]
    result = changed.select(*columns)
    if "n_chars" in docs.columns:
        result = result.withColumn("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType))
    return result


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after another, and where each text begins and ends in them (null: empty)."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


class Words(NamedTuple):
    """Of each word: its first byte, the byte after its last, and the number of its text."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray


def words(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = _IS_SPACE) -> Words:
    """Maximal runs of bytes that are not ``gaps``; a word never crosses from one text to the next."""
    inside = ~gaps[data]
    begins = np.unique(offsets[:-1][offsets[:-1] < len(data)])
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    first[begins] = inside[begins]
    last[:-1] &= ~inside[1:]
    ends = begins[begins > 0] - 1
    last[ends] = inside[ends]
    start = np.flatnonzero(first)
    return Words(start, np.flatnonzero(last) + 1, np.searchsorted(offsets, start, "right") - 1)


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values spread evenly, equal for equal values only."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_MULTIPLIER, -1, 1 << 64)
    return tuple(
        np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size, base, np.uint64), dtype=np.uint64)])
        for base in (_MULTIPLIER, inverse)
    )


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from ``start`` up to ``end``, for all spans at once."""
    power, inverse = _powers(max(1 << 22, 1 << len(data).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=total[1:])
    return mixed((total[end] - total[start]) * inverse[start])


def window_hashes(hashes: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Of every ``size`` words in a row in one text: the first word's number, and a hash of the words in order."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = total * np.uint64(_MULTIPLIER) + hashes[i : i + count]
    first = np.flatnonzero(text[:count] == text[size - 1 :])
    return first, mixed(total[first])
