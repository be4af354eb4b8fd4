"""Packed sequences hold every token once, without gaps and with little padding."""

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tally.llm.packing import cut, pack


def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def check(pieces, texts, capacity):
    library = Tokenizer.from_file(path())
    own, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        own[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    assert set(own) == set(texts)
    for i, text in texts.items():
        parts = sorted(own[i], key=lambda p: p.start)
        assert [p.start for p in parts] == [0, *np.cumsum([p.length for p in parts])[:-1]]
        ids = np.frombuffer(b"".join(p.tokens for p in parts), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert {p.doc_tokens for p in parts} == {len(ids)}
    for parts in sequences.values():
        parts = sorted(parts, key=lambda p: p.offset)
        ends = np.cumsum([p.length for p in parts])
        assert [p.offset for p in parts] == [0, *ends[:-1]] and ends[-1] <= capacity
    return sum(p.length for p in pieces) / (capacity * len(sequences))


def test_documents_fill_their_sequences(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    pieces = pack(docs, path()).collect()
    assert check(pieces, {r.doc_id: r.text for r in docs.collect()}, 1024) > 0.97


def test_odd_rows(spark):
    texts = {1: None, 2: "", 3: "word " * 5000, None: "no id", 4: "a"}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string").selectExpr("*", "1 as offset")
    check(pack(docs, path(), capacity=100).collect(), texts, 100)
    assert pack(docs.limit(0), path()).count() == 0


def test_cut_wastes_at_most_the_slack():
    for length in range(1, 3000):
        pieces = cut(length, 1024, 16)
        assert sum(pieces) == length
        assert all(1024 // (1024 // p) - p <= 16 for p in pieces)
