"""Line-first cleaning: lines are judged one by one, then documents by what they lose.

A line fails if it is

- *marks*: it has more marks ``# * $ % & ! ~ ^ =`` than words,
- *navigation*: it has three separators ``|`` or ``>`` or more, at least one for five words,
- *boilerplate*: phrases of page furniture (``BOILERPLATE``), in any case, make up a fifth of its words or more.

Failed lines are removed. A document is rejected if it is too short, repeats
itself, or loses more than ``max_loss`` of its words with the failed lines.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tally.llm.texts import apart, byte_set, flat, mixed, span_hashes, together, window_hashes, with_text_columns, words
from tally.sources.tables import read_table

#: Phrases of page furniture, in lower case.
BOILERPLATE = (
    "accept all cookies",
    "we use cookies",
    "enable javascript",
    "javascript is disabled",
    "all rights reserved",
    "terms of use",
    "privacy policy",
    "skip to content",
    "sign up for our newsletter",
    "click here to subscribe",
)

SCHEMA = (
    "text string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_failed_lines long, n_lost_words long, base_failed boolean, kept boolean"
)

_SYMBOLS = byte_set(b"#*$%&|<>")
_MARKS = byte_set(b"#*$%&!~^=")
_SEPARATORS = byte_set(b"|>")


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of every line; a line break ends a line and belongs to none."""
    breaks = np.flatnonzero(data == 10)
    text = np.searchsorted(offsets, breaks, "right") - 1
    own = np.arange(len(offsets) - 1)
    start, of = np.concatenate([offsets[:-1], breaks + 1]), np.concatenate([own, text])
    order = np.lexsort((start, of))
    end, end_of = np.concatenate([breaks, offsets[1:]]), np.concatenate([text, own])
    return start[order], end[np.lexsort((end, end_of))], of[order]


def _within(marks: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """How many true values lie in each span."""
    total = np.concatenate([[0], np.cumsum(marks)])
    return total[end] - total[start]


def assess(
    texts: pa.Array, min_words: int = 20, max_repeat: float = 0.3, max_loss: float = 0.5, phrases: tuple = BOILERPLATE
) -> dict[str, pa.Array]:
    """The columns of ``SCHEMA`` for an array of texts."""
    data, offsets = flat(texts)
    size = len(texts)
    found = words(data, offsets)
    start, end, of = _lines(data, offsets)
    count = lambda text, weights=None: np.bincount(text, weights, size).astype(np.int64)

    in_line = np.searchsorted(found.start, end) - np.searchsorted(found.start, start)
    with_word = np.flatnonzero(in_line)
    line = mixed(span_hashes(data, start[with_word], end[with_word]) + of[with_word].astype(np.uint64))
    again = np.ones(len(line), bool)
    again[np.unique(line, return_index=True)[1]] = False

    first, window = window_hashes(span_hashes(data, found.start, found.end), found.text, 8)
    window = mixed(window + found.text[first].astype(np.uint64))
    order = np.argsort(window)
    equal = window[order][1:] == window[order][:-1]
    repeated = first[order[np.concatenate([equal, [False]]) | np.concatenate([[False], equal])]] if len(first) else first
    cover = np.zeros(len(found.start) + 1, np.int64)
    np.add.at(cover, repeated, 1)
    np.add.at(cover, repeated + 8, -1)
    repeats = count(found.text[np.cumsum(cover[:-1]) > 0])

    separators = _within(_SEPARATORS[data], start, end)
    failed = _within(_MARKS[data], start, end) > in_line
    failed |= (separators >= 3) & (5 * separators >= in_line)
    lower, furniture = bytes(data).lower(), np.zeros(len(start), np.int64)
    for match in re.finditer(b"|".join(re.escape(p.encode()) for p in phrases), lower) if phrases else ():
        hit = np.searchsorted(start, match.start(), "right") - 1
        furniture[hit] += len(match[0].split()) * (match.end() <= end[hit])
    failed |= (furniture > 0) & (5 * furniture >= in_line)
    failed &= in_line > 0

    n_words, lost = count(found.text), count(of[failed], in_line[failed])
    base_failed = (n_words < min_words) | (repeats > max_repeat * n_words)
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    cleaned = texts.to_pylist()
    for text in np.unique(of[failed]).tolist():
        a, b = np.searchsorted(of, [text, text + 1])
        keep = np.flatnonzero(~failed[a:b]) + a
        cleaned[text] = b"\n".join(data[start[i] : end[i]].tobytes() for i in keep).decode()
    columns = {
        "n_words": n_words,
        "word_chars": count(found.text, characters[found.end] - characters[found.start]),
        "n_symbols": _within(_SYMBOLS[data], offsets[:-1], offsets[1:]),
        "n_dup_lines": count(of[with_word][again]),
        "n_repeat_words": repeats,
        "n_failed_lines": count(of[failed]),
        "n_lost_words": lost,
        "base_failed": base_failed,
        "kept": ~base_failed & (lost <= max_loss * n_words),
    }
    return {"text": pa.array(cleaned, pa.string())} | {name: pa.array(values) for name, values in columns.items()}


def clean_lines(docs: DataFrame, text: str = "text", **rules: object) -> DataFrame:
    """``docs`` with cleaned texts, what was counted in the original ones, and whether each document is kept.

    ``rules`` are the thresholds of ``assess``. Every row stays, also repeated
    ones; a null text counts as empty, so it is not kept, and stays null.
    """
    return with_text_columns(docs, text, lambda texts: assess(texts, **rules), SCHEMA)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    columns = "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    return clean_lines(read_table(spark, root, "documents").select("doc_id", "text")).select(*columns)


def keep_clean(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with their failed lines removed, in the columns of ``docs``."""
    return together(clean_lines(apart(docs, "text")).where("kept"), docs)
