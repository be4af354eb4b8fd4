"""Fingerprints, edited copies and the search for close fingerprints against plain Python."""

import hashlib
import re

import numpy as np
from xxhash import xxh64_intdigest

from tally.llm.fingerprints import document_fingerprints, edited_copies, fingerprints, within


def simhash(text):
    words = re.split(r"[\x20\x09-\x0D]+", (text or "").lower())
    votes = np.zeros(64)
    for i, word in enumerate(words):
        pair = words[i : i + 2]
        term = 42
        for own in pair:
            term = xxh64_intdigest(own.encode(), term)
        votes += (1 + sum(map(len, pair))) * np.array([1 if term >> bit & 1 else -1 for bit in range(64)])
    found = sum(1 << bit for bit in range(64) if votes[bit] > 0)
    return found - (1 << 64) if found >> 63 else found


def likeness(a, b):
    return 1 - ((a ^ b) & (1 << 64) - 1).bit_count() / 64


def test_documents(spark, odd):
    rows = spark.read.parquet(f"{odd}/documents.parquet").selectExpr("doc_id", "coalesce(text, '') as text").distinct().collect()
    ids = {r.doc_id for r in rows}
    docs = sorted((r.doc_id, r.text) for r in rows if r.doc_id is not None)
    docs = [row for i, row in enumerate(docs) if sum(row[0] == other[0] for other in docs[max(0, i - 9) : i + 9]) == 1]
    found = {}
    for r in document_fingerprints(spark, odd).collect():
        found.setdefault(r.doc_id, r)
    assert ids == set(found)
    prints = {doc_id: simhash(text) for doc_id, text in docs}
    for (doc_id, text), (after, following) in zip(docs, docs[1:] + docs[:1], strict=True):
        row, tail = found[doc_id], len(text) // 4
        assert (row.n_chars, row.fingerprint) == (len(text), prints[doc_id])
        between = [i for i in ids if i is not None and doc_id < i < after]
        if between or after <= doc_id:
            continue
        edited = text[: len(text) - tail] + following[:tail]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert row.near_edited == likeness(prints[doc_id], simhash(edited))
        assert row.near_next == likeness(prints[doc_id], prints[after])


def test_copies_are_nearer_than_other_documents(spark, medium):
    found = document_fingerprints(spark, medium)
    assert found.where("near_edited > near_next").count() > 0.97 * found.count()


def test_odd_rows(spark):
    rows = [(3, None), (1, "abcdefgh"), (2, "12"), (None, "some text"), (2, "12"), (5, "x y z w")]
    docs = spark.createDataFrame(rows, "id long, text string")
    found = {(r.id, r.text): (r.edited, r.after) for r in edited_copies(docs).selectExpr("id", "text", "edited", "after").collect()}
    assert found[1, "abcdefgh"] == ("abcdef12", 2)
    assert found[5, "x y z w"] == ("x y z a", 1)
    assert found[None, "some text"] == ("some te", None)
    prints = fingerprints(docs).collect()
    assert sorted((r.id or 0, r.fingerprint) for r in prints) == sorted((i or 0, simhash(text)) for i, text in rows)
    assert fingerprints(docs.limit(0)).count() == edited_copies(docs.limit(0)).count() == 0


def test_all_fingerprints_within_the_radius(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(-(2**63), 2**63, 60)
    known = [*base.tolist(), *base[:5].tolist(), None]
    for own in base.tolist():
        for changes in (1, 2, 3, 4, 5):
            flipped = own & (1 << 64) - 1
            for bit in rng.choice(64, changes, replace=False).tolist():
                flipped ^= 1 << bit
            known.append(flipped - (1 << 64) if flipped >> 63 else flipped)
    df = spark.createDataFrame([(own,) for own in known], "fingerprint long")
    queries = [*base[::2].tolist(), None]
    asked = spark.createDataFrame([(own,) for own in queries], "fingerprint long")
    for radius, blocks in ((3, 6), (2, 3), (0, 1)):
        brute = {
            (q, own, round(64 * (1 - likeness(q, own))), known.count(own))
            for q in queries[:-1]
            for own in known
            if own is not None and likeness(q, own) >= 1 - radius / 64
        }
        rows = [tuple(r) for r in within(asked, df, radius, blocks).collect()]
        assert len(rows) == len(set(rows)) and set(rows) == brute
