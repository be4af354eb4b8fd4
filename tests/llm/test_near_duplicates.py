"""Near-duplicate components against brute force over all pairs of small tables."""

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tally.llm import near_duplicates as near
from tally.llm.components import components
from tally.llm.near_duplicates import document_duplicates, keep_one_of_each, near_duplicates, rarest

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def shingles(text, width):
    found = WORD.findall((text or "").translate(LOWER))
    return {tuple(found[i : i + width]) for i in range(max(1, len(found) - width + 1))} if found else set()


def brute(rows, width, percent):
    sets = {i: shingles(text, width) for i, text in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sorted(sets), 2):
        small, large = sorted((len(sets[a]), len(sets[b])))
        if small and 100 * small >= percent * large:
            common = len(sets[a] & sets[b])
            if 100 * common >= percent * (small + large - common):
                a, b = sorted((find(a), find(b)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in sets}


def test_matches_brute_force(spark, medium):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{medium}/documents.parquet").collect()]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in document_duplicates(spark, medium).collect()}
    assert found == brute(rows, 3, 85)


def test_families_of_edited_copies(spark):
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(4000)]
    rows = []
    for family in range(12):
        base = rng.choice(words, 120).tolist()
        for _ in range(family * 6 + 1):
            copy = list(base)
            for at in rng.integers(0, 120, rng.integers(0, 6)):
                copy[at] = str(rng.choice(words))
            rows.append((len(rows), " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == brute(rows, 5, 80)


def linked_copies(spark, pages, common, shared):
    """Made-up pages of one template: the share of planted copies, each with 4 of 400 words changed, that are linked.

    ``common`` words stand in all pages, ``shared`` in every 20.
    """
    rng = np.random.default_rng(11)
    rows = []
    for page in range(pages):
        own = [f"own{page}_{i}" for i in range(400 - common - shared)]
        text = [f"all{i}" for i in range(common)] + [f"some{page // 20}_{i}" for i in range(shared)] + own
        rows.append((2 * page, " ".join(text)))
        if page % 3 == 0:
            for at in rng.choice(400, 4, replace=False):
                text[at] = f"new{page}_{at}"
            rows.append((2 * page + 1, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = {r.doc_id: r.component_id for r in near_duplicates(docs, width=2, threshold=0.9).collect()}
    return np.mean([found[i] == found[i - 1] for i in found if i % 2])


def test_copies_among_pages_with_shared_sections(spark):
    assert linked_copies(spark, 1200, 280, 80) == 1


def test_copies_among_pages_that_differ_little(spark):
    assert linked_copies(spark, 1200, 360, 0) == 1


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "one two"), (4, "One TWO"), (5, "two one"), (7, "a b c d e f"), (7, "a b c d e f"), (None, "a b c d e f"), (6, "A b c d e f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates(docs).collect())
    assert found == [(0, None, True), (1, 1, True), (2, 2, True), (3, 3, True), (4, 3, False), (5, 5, True), (6, 6, True), (7, 6, False), (7, 6, False)]
    assert sorted(r.doc_id or 0 for r in keep_one_of_each(docs).collect()) == [0, 1, 2, 3, 5, 6]
    assert near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", [2, 3, 40])
def test_components_of_a_shuffled_path(spark, size):
    order = np.random.default_rng(size).permutation(size).tolist()
    links = spark.createDataFrame([*zip(order, order[1:])], "a long, b long")
    assert {r.node: r.component for r in components(links, "a", "b").collect()} == dict.fromkeys(range(1, size), 0)


def test_components_of_links_in_many_parts(spark, monkeypatch):
    monkeypatch.setattr("tally.llm.components.PART", 150)
    ends = np.random.default_rng(5).integers(0, 900, (700, 2)).tolist() + [[7, 7], [1000, 1001], [1001, 1000], [1000, 1001]]
    low = {node: node for pair in ends for node in pair}
    while any(low[a] != low[b] for a, b in ends):
        for a, b in ends:
            low[a] = low[b] = min(low[a], low[b])
    found = components(spark.createDataFrame(ends, "a long, b long"), "a", "b").collect()
    assert sorted((r.node, r.component) for r in found) == sorted((a, b) for a, b in low.items() if a != b)


def test_components_without_links(spark):
    assert components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_rarest_shingles_of_every_set_come_first_in_one_order():
    sets = [[1, 2, 3, 4, 5, 6, 7, 8, 9, 10], [], [3], [2, 3, 11, 12]]
    begin = np.cumsum([0, *map(len, sets)])
    filters = [np.packbits(np.isin(np.arange(64), own), bitorder="little") for own in ([1, 2, 3, 4], [2, 3])]
    value, own, left = rarest(np.array(sum(sets, []), np.uint64), begin, filters, 50)
    found = list(zip(own.tolist(), value.tolist(), left.tolist(), strict=True))
    assert found == [(0, 5, 10), (0, 6, 9), (0, 7, 8), (0, 8, 7), (0, 9, 6), (0, 10, 5), (2, 3, 1), (3, 11, 4), (3, 12, 3), (3, 2, 2)]


def test_shingle_counts_leave_a_task_packed_and_add_up():
    # Made-up texts: all share one passage, and each has words of its own.
    texts = [f"one passage that all of them share {i} {i + 1} {i + 2} {i + 3} {i + 4}" for i in range(3000)]
    batches = [pa.RecordBatch.from_arrays([pa.array(range(len(part))), pa.array(part)], ["id", "text"]) for part in (texts[:1000], texts[1000:])]
    rows = pa.Table.from_batches([row for batch in batches for row in near._holders(3)(iter([batch]))])
    assert len(rows) <= 2 * near.RANGES
    found = [near._summed(2)(rows.filter(pc.equal(rows["range"], own))) for own in rows["range"].unique().to_pylist()]
    found = {row["key"] % (1 << 64): row["n"] for row in pa.concat_tables(found).to_pylist()}
    shingles, n = np.unique(near.shingle_sets(pa.array(texts), 3)[0], return_counts=True)
    assert found == {key: count for key, count in zip(shingles.tolist(), n.tolist(), strict=True) if count >= 2}
    assert max(found.values()) == len(texts)
