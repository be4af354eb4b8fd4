"""Phrases and their scores against counting every phrase one by one."""

import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tally.llm.phrases import Index, _marked, _packed, _summed, collocations, count_phrases

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def brute(rows, least, top=2000, longest=4):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, own in counts.items():
        phrases = {phrase: a for phrase, a in own.items() if len(phrase) > 1 and a >= least}
        covered = Counter()
        for phrase, a in phrases.items():
            for size in range(2, len(phrase)):
                for i in range(len(phrase) - size + 1):
                    covered[phrase[i : i + size]] = max(covered[phrase[i : i + size]], a)
        found = []
        for phrase, a in phrases.items():
            if 100 * covered[phrase] < 80 * a:
                cuts = [(own[phrase[:k]], own[phrase[k:]]) for k in range(1, len(phrase))]
                score, _, (left, right) = min((2000000 * a // (x + y), k, (x, y)) for k, (x, y) in enumerate(cuts))
                found.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, total[lang], -score


@pytest.mark.parametrize(("tables", "least"), [("sf0.01", 30), ("odd", 3)])
def test_documents(spark, data_dir, tables, least):
    docs = spark.read.parquet(f"{data_dir}/{tables}/documents.parquet").select("text", "lang")
    rows = [tuple(r) for r in docs.collect()]
    assert sorted(map(tuple, collocations(docs, least=least).collect())) == sorted(brute(rows, least))


def test_odd_texts_over_several_shards(spark):
    texts = ["a b c d e a b c d", "A b c. D e", None, "", " \t", "a b", "x x x x x x", "é b\tc  d", "a,b;c", "a b c d e a b c d", "é b c d\na b"]
    rows = [(text, lang) for text in texts for lang in ("en", None, "und")]
    docs = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "1 as n", "'own' as word").repartition(5)
    for longest, least, top in ((4, 1, 2000), (4, 2, 3), (2, 2, 2000), (3, 3, 2000)):
        found = collocations(docs, least=least, longest=longest, top=top)
        assert sorted(map(tuple, found.collect())) == sorted(brute(rows, least, top, longest))
    assert collocations(docs.limit(0)).count() == 0


def test_intervals_hold_the_places_of_equal_phrases():
    ids = np.append(np.random.default_rng(2).integers(0, 4, 500), 0)
    index, interval = Index(ids, 3), np.zeros(501, np.int64)
    for length in (1, 2, 3):
        interval = index.extended(interval)
        around = [(tuple(ids[i : i + length].tolist()), own) for i, own in zip(index.order, interval, strict=True)]
        runs = [(words, own) for words, own in around if len(words) == length and 0 not in words]
        assert len({words for words, _ in runs}) == len({own for _, own in runs}) == len(set(runs)) == 3**length


def test_counting_takes_few_bytes_for_each_word():
    values = np.random.default_rng(3)
    hashes, on = values.integers(0, 50_000, 300_000).astype(np.uint64), values.random(300_000) < 0.8
    tracemalloc.start()
    found = sum(int(n.sum()) for _, n in count_phrases(hashes, on, range(2, 5)))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == sum(int(np.all([on[i : len(on) - size + 1 + i] for i in range(size - 1)], axis=0).sum()) for size in (2, 3, 4))
    assert peak < 80 * len(hashes)


def test_shards_send_few_bytes_for_each_phrase_and_their_counts_add_up():
    values = np.random.default_rng(4)
    known, want, texts, sent = values.integers(0, 1 << 64, 200_000, np.uint64), Counter(), defaultdict(set), []
    for _ in range(3):
        keys = values.choice(known, 150_000, replace=False)
        n, marks = values.integers(1, 20, len(keys)), values.integers(0, 256, len(keys)).astype(np.uint8)
        sent.append(_packed(keys, n, marks, 64))
        want.update(dict(zip(keys.tolist(), n.tolist(), strict=True)))
        for key, mark in zip(keys.tolist(), marks.tolist(), strict=True):
            texts[key].add(mark)
    rows, found = pa.Table.from_batches(sent), {}
    for own in rows["range"].unique().to_pylist():
        for row in _summed(30)(rows.filter(pc.equal(rows["range"], own))).to_pylist():
            found[row["key"] % (1 << 64)] = row["n"], row["marked"] % (1 << 64)
    assert {key: n for key, (n, _) in found.items()} == {key: n for key, n in want.items() if n >= 30}
    smallest = np.array([min(texts[key]) for key in found], np.uint8)
    assert _marked(np.array(list(found), np.uint64), smallest).tolist() == [marked for _, marked in found.values()]
    size = sum(len(pa.compress(b"".join(rows[name].to_pylist()), "lz4", asbytes=True)) for name in ("keys", "n", "marks"))
    assert size < 10 * 450_000
