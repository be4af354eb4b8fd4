"""Token alignment against a plain version that walks both token lists of each document."""

import hashlib
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tally.llm.alignment import Tokens, align, document_alignment, linked_tokens
from tally.llm.bpe import _bytes_of_characters, tokenizer_file


@pytest.fixture(scope="module")
def tokenizers():
    a = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))


def brute_groups(text, tokenizers):
    a, b = tokenizers
    byte = _bytes_of_characters()
    left = [(i, bytes(byte[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    right = [
        (i, bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
        for i in b.encode(text)
    ]
    if not text or {b"".join(own for _, own in side) for side in (left, right)} != {(" " + text).encode()}:
        return []
    found, at, end_a, end_b = [([], [])], [0, 0], 0, 0
    while at[0] < len(left) or at[1] < len(right):
        if end_a <= end_b:
            found[-1][0].append(left[at[0]][0])
            end_a += len(left[at[0]][1])
            at[0] += 1
        else:
            found[-1][1].append(right[at[1]][0])
            end_b += len(right[at[1]][1])
            at[1] += 1
        if end_a == end_b:
            found.append(([], []))
    return found[:-1]


def brute(rows, tokenizers):
    groups = [brute_groups(text or "", tokenizers) for _, text in rows]
    links = [Counter((a, b) for x, y in own for a in x for b in y) for own in groups]
    counts = Counter(pair for own in links for pair in own)
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(best.get(a, 0), n)
    for (doc_id, _), own, linked in zip(rows, groups, links, strict=True):
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in own)
        yield (
            doc_id,
            sum(len(x) for x, _ in own),
            sum(len(y) for _, y in own),
            len(own),
            linked.total(),
            sum(n for pair, n in linked.items() if counts[pair] == best[pair[0]]),
            sum(n * counts[pair] for pair, n in linked.items()),
            hashlib.sha256(written.encode()).hexdigest() if own else "",
        )


def order(rows):
    return sorted(rows, key=lambda row: tuple((own is not None, own) for own in row))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_documents(spark, data_dir, tables, tokenizers):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_dir}/{tables}/documents.parquet").select("doc_id", "text").collect()]
    assert order(tuple(r) for r in document_alignment(spark, f"{data_dir}/{tables}").collect()) == order(brute(rows, tokenizers))


def test_odd_texts(spark, scratch_dir, tokenizers):
    texts = [None, "", " ", "a", "<|endoftext|> <s> <0x0A>", "a▁b", "tab\tand\n\nlines  ", "漢字 ☃ é é", "\x00\x1f", "x" * 5000, "a", "ﬁ ½"]
    docs = spark.createDataFrame([(i % 9, text, "own") for i, text in enumerate(texts)], "doc_id long, text string, times string")
    os.makedirs(scratch_dir, exist_ok=True)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    rows = [(i % 9, text) for i, text in enumerate(texts)]
    assert order(tuple(r) for r in document_alignment(spark, scratch_dir).collect()) == order(brute(rows, tokenizers))
    assert linked_tokens(docs.limit(0), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")).count() == 0


def test_groups_with_many_tokens_on_both_sides():
    """One text of 900 bytes whose tokens end together only at its end."""
    a, b = Tokens(np.array([0, *[1] * 298, 2], np.int32), np.array([0, 0, 300])), Tokens(np.array([0, *[1] * 448, 2], np.int32), np.array([0, 0, 450]))
    found = align(a, b, [np.array([4, 3, 2]), np.array([3, 2, 1])], pa.array(["0", "1", "2"]))
    together = sum(1 for x in np.cumsum([4, *[3] * 298, 2]) if x in np.cumsum([3, *[2] * 448, 1]))
    assert found["n_groups"].to_pylist() == [0, together]
    links = {(x, y): n for x, y, n in zip(*(found[name][1].as_py() for name in ("a", "b", "times")), strict=True)}
    assert sum(links.values()) == found["n_links"][1].as_py()
