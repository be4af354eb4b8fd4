"""Near-duplicate documents by bottom-k sketches from one hash function.

1. Every document becomes its set of word shingles, hashed to 64 bits. Equal
   sets form one class, so exact copies cost one row from here on.
2. A class keeps its ``SKETCH`` smallest hashes. The ``LISTED`` smallest are
   retained values: an inverted list per value names the classes that hold it.
3. Classes are compared inside the lists. The smallest hashes of both sketches
   together are a sample of the union, so the shared ones among them estimate
   the similarity; only likely pairs leave the lists.
4. Likely pairs are confirmed on full sets: first the best few of every class,
   then every pair whose ends are not connected yet.
5. Classes made mostly of common values may have no short list together. They
   meet in lists of the rarest shingles of their full sets instead, unless they
   are connected already.

Lists are read in a random order of their own. A list of up to ``WINDOW``
classes is compared pair by pair; of several such lists with the same classes
only the one of the smallest value is read, as all would tell the same pairs. In a longer one (a phrase that many
documents share, or a large family of copies) each class first meets the
``WINDOW`` classes before it, which connects large families at little cost, and
a long list is dealt over several tasks. The classes of a common phrase that are
alike also meet in the lists of their other values; step 5 finds the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.llm.components import components
from tally.llm.phrases import _packed, _summed
from tally.llm.private_data import _bits
from tally.llm.texts import flat, mixed, slices, span_hashes, window_hashes, words
from tally.operators.joins import bounded_broadcast
from tally.sources.sinks import materialize
from tally.sources.tables import read_table

SKETCH = 64
LISTED = 16
WINDOW = 64
LIST_PART = 1024
#: Standard errors of the estimate that a pair may lie below the threshold and still be confirmed.
MARGIN = 4.5
#: Pairs of each class that are confirmed before the others.
BEST = 2
#: Shingles that leave a task at once.
ROWS = 1 << 18
#: Bits of each filter for common shingles.
FILTER_BITS = 1 << 25
#: Ranges of hashes; how many texts hold the shingles of one is summed in one group.
RANGES = 1 << 8

_NONE = np.uint32(0xFFFFFFFF)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts one after another, and where each text's begin.

    Letters A-Z count as a-z. A text with fewer than ``width`` words is one
    shingle; one without words has none.
    """
    data, offsets = flat(texts)
    data = np.where((data >= 65) & (data <= 90), data | 32, data).astype(np.uint8)
    found = words(data, offsets)
    hashes = span_hashes(data, found.start, found.end)
    first, shingle = window_hashes(hashes, found.text, width)
    text = found.text[first]
    n = np.bincount(found.text, minlength=len(texts))
    for size in range(1, width):
        only = np.flatnonzero(n == size)
        at = np.searchsorted(found.text, only)
        whole = sum((hashes[at + i] * np.uint64(2 * i + 1) for i in range(size)), np.zeros(len(at), np.uint64))
        text, shingle = np.concatenate([text, only]), np.concatenate([shingle, mixed(whole + np.uint64(size))])
    order = np.lexsort((shingle, text))
    text, shingle = text[order], shingle[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])
    return shingle[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def _describe(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            shingles, begin = shingle_sets(part.column("text"), width)
            size = np.diff(begin)
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles)])
            other = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(shingles + np.uint64(1)))])
            values, sketches = [], []
            for a, b in zip(begin[:-1].tolist(), begin[1:].tolist(), strict=True):
                values.append(shingles[a : min(b, a + LISTED)].view(np.int64))
                sketches.append((shingles[a : min(b, a + SKETCH)] >> np.uint64(32)).astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    pa.array(size.astype(np.int64)),
                    pa.array((total[begin[1:]] - total[begin[:-1]]).view(np.int64)),
                    pa.array((other[begin[1:]] - other[begin[:-1]]).view(np.int64)),
                    pa.array(values, pa.list_(pa.int64())),
                    pa.array(sketches, pa.binary()),
                ],
                ["id", "n_shingles", "hash_a", "hash_b", "listed", "sketch"],
            )

    return run


def estimate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Share of common hashes among the ``SKETCH`` smallest of both sketches together, row by row."""
    merged = np.sort(np.concatenate([left, right], axis=1), axis=1)
    again = np.zeros(merged.shape, bool)
    again[:, 1:] = merged[:, 1:] == merged[:, :-1]
    valid = merged != _NONE
    rank = np.cumsum(~again & valid, axis=1)
    inside = rank <= SKETCH
    return (again & valid & inside).sum(1) / np.maximum((~again & valid & inside).sum(1), 1)


def _compare(threshold: float):
    """Likely pairs among rows in order of (value, part); a batch also sees the last rows of the one before."""
    least = threshold - MARGIN * (threshold * (1 - threshold) / SKETCH) ** 0.5

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            value, part, node, n = (batch.column(c).to_numpy() for c in ("value", "part", "id", "n_shingles"))
            short = batch.column("short").to_numpy(zero_copy_only=False)
            raw = batch.column("sketch").to_pylist()
            sketch = np.full((len(raw), SKETCH), _NONE, np.uint32)
            for i, own in enumerate(raw):
                sketch[i, : len(own) // 4] = np.frombuffer(own, "<u4")
            rows = [value, part, node, n, short, sketch]
            old = 0 if last is None else len(last[0])
            if old:
                rows = [np.concatenate(pair) for pair in zip(last, rows, strict=True)]
            value, part, node, n, short, sketch = rows
            for lag in range(1, min(WINDOW, len(value) - 1) + 1):
                at = np.arange(max(old, lag), len(value))
                at = at[(value[at] == value[at - lag]) & (part[at] == part[at - lag])]
                if not len(at):
                    break
                small, large = np.minimum(n[at], n[at - lag]), np.maximum(n[at], n[at - lag])
                at = at[small >= threshold * large - 1e-9]
                share = estimate(sketch[at], sketch[at - lag])
                # A short list tells all its pairs. In a long one a pair may be too far apart to meet, so only there it is
                # told once, in the first list that holds both, and again where they are neighbours.
                common = np.sort(np.concatenate([sketch[at], sketch[at - lag]], axis=1), axis=1)
                twice = common[:, 1:] == common[:, :-1]
                lowest = common[np.arange(len(at)), twice.argmax(1)] if len(at) else common[:, 0]
                first = lowest == (value[at].view(np.uint64) >> np.uint64(32)).astype(np.uint32)
                told = (share >= least) & (short[at] | first | (lag == 1))
                a, b = node[at[told]], node[at[told] - lag]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.array(share[told])], ["a", "b", "share"]
                )
            last = [column[-WINDOW:] for column in rows]

    return run


def _confirm(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column("left"), batch.column("right"), strict=True):
                x, y = (np.frombuffer(side.as_buffer(), np.uint64) for side in (x, y))
                common = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * common >= round(100 * threshold) * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    joined = pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", "left", "right")
    return materialize(joined.mapInArrow(run, "a long, b long"))


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            shingles, begin = shingle_sets(part.column("text"), width)
            own = [shingles[a:b].tobytes() for a, b in zip(begin[:-1].tolist(), begin[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(own, pa.binary())], ["id", "shingles"])

    return run


def _holders(width: int):
    """How many texts of a slice hold each shingle, packed into a row for each range of hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            values, n = np.unique(shingle_sets(part.column("text"), width)[0], return_counts=True)
            yield _packed(values, n, np.zeros(len(n), np.uint8), 64, RANGES)

    return run


def rarest(shingles: np.ndarray, begin: np.ndarray, filters: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the sets that start at ``begin``: the rarest shingles, where each one's set is, and how many are left from it on.

    ``filters`` are bit filters of ever more common shingles, so every set is
    read in one order. Shingles are listed while at least ``percent`` of the set are left.
    """
    size = np.diff(begin)
    own = np.repeat(np.arange(len(size)), size)
    level = np.zeros(len(own), np.uint8)
    for bits in filters:
        position = shingles.view(np.int64) % (8 * len(bits))
        level += bits[position >> 3] >> (position & 7).astype(np.uint8) & 1
    left = begin[own + 1] - np.arange(len(own))
    kept = 100 * left >= percent * size[own]
    order = np.lexsort((shingles, level, own))[kept]
    return shingles[order], own[kept], left[kept]


def _rare_shingles(texts: DataFrame, filters: list[np.ndarray], width: int, percent: int) -> DataFrame:
    """``id``, ``n`` (shingles of the text), ``value`` and ``left`` for the rarest shingles of every text."""
    shared = texts.sparkSession.sparkContext.broadcast(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            shingles, begin = shingle_sets(part.column("text"), width)
            value, own, left = rarest(shingles, begin, shared.value, percent)
            for first in range(0, len(own), ROWS):
                at = own[first : first + ROWS]
                counts = [np.diff(begin)[at], value[first : first + ROWS].view(np.int64), left[first : first + ROWS]]
                columns = [part.column("id").take(pa.array(at)), *(pa.array(column) for column in counts)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n", "value", "left"])

    return texts.mapInArrow(run, "id long, n long, value long, left long")


def _links_of_common_values(
    source: DataFrame, classes: DataFrame, lists: DataFrame, found: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Links between the components ``found`` whose classes share values of long lists only.

    Such a class has at least a quarter of its retained values in long lists:
    similar texts share more, and the shared ones are all there (at similarity
    0.8 one pair in four million shares fewer).

    With the shingles of all these texts in one order, rare ones first, take
    the first one that two texts share: from there on both still hold all that
    they have in common. If that is too little for the threshold, they are not
    similar, so only the rarest shingles of a text need lists, and texts that
    share a template part at once. How common a shingle is travels to the tasks
    as bit filters of fixed size, so only the rarest shingles leave them. A
    filter may take a few rare ones for common, but does so in every text.
    """
    long = bounded_broadcast(lists.where(F.col("length") > WINDOW).select("value"))
    held = classes.select("id", F.size("listed").alias("n"), F.explode("listed").alias("value")).join(long, "value")
    held = held.groupBy("id").agg(F.first("n").alias("n"), F.count("*").alias("common")).where("4 * common >= n")
    held = held.join(found.withColumnRenamed("node", "id"), "id", "left")
    held = bounded_broadcast(materialize(held.select("id", F.coalesce("component", "id").alias("component"))))

    texts = source.join(held.select("id"), "id")
    holders = texts.mapInArrow(_holders(width), "range int, keys binary, n binary, marks binary").groupBy("range")
    common = holders.applyInArrow(_summed(WINDOW + 1), "key long, n long, marked long")
    common = materialize(common.select(F.col("key").alias("value"), "n"))
    most = common.agg(F.max("n")).first()[0] or 0
    filters, least = [], WINDOW
    while least < most:
        filters.append(_bits(common.where(F.col("n") > least), "value", FILTER_BITS))
        least *= 8
    percent = round(100 * threshold)
    rare = materialize(_rare_shingles(texts.dropDuplicates(["id"]), filters, width, percent).join(held, "id"))

    several = rare.groupBy("value").agg(F.count("*").alias("n"), F.min("component").alias("x"), F.max("component").alias("y"))
    several = several.where("x < y").select("value", F.ceil(F.col("n") / LIST_PART).cast("int").alias("parts"))
    rare = rare.join(several, "value")
    # A long list is dealt over several tasks on one side and repeated for each of them on the other.
    one = rare.withColumn("part", F.pmod(F.xxhash64("id", "value"), "parts").cast("int")).alias("x")
    other = rare.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).alias("y")
    enough = (100 + percent) * F.least("x.left", "y.left") >= percent * (F.col("x.n") + F.col("y.n"))
    apart = (F.col("x.component") < F.col("y.component")) & enough
    pairs = one.join(other, (F.col("x.value") == F.col("y.value")) & (F.col("x.part") == F.col("y.part")) & apart)
    pairs = materialize(pairs.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct())

    ends = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = source.join(bounded_broadcast(ends), "id").mapInArrow(_sets(width), "id long, shingles binary")
    return _confirm(pairs, sets.dropDuplicates(["id"]), threshold)


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Documents are linked if the Jaccard similarity of their sets of ``width``
    words is ``threshold`` (in whole hundredths) or more; ``component_id`` is
    the smallest id that links lead to, and that document is kept. A text that
    is null or has no words is linked with nothing; so is a row without id,
    which is kept under a null component. Rows repeated under one id share its
    component.
    """
    source = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    described = materialize(
        source.mapInArrow(
            _describe(width), "id long, n_shingles long, hash_a long, hash_b long, listed array<long>, sketch binary"
        )
    )
    key = ["n_shingles", "hash_a", "hash_b"]
    filled = described.where("id is not null and n_shingles > 0")
    classes = materialize(
        filled.groupBy(*key).agg(F.min(F.struct("id", "listed", "sketch")).alias("first")).select(*key, "first.*")
    )

    entries = classes.select("id", F.explode("listed").alias("value"))
    members = [F.bit_xor(F.xxhash64("id", F.lit(i))).alias(f"members_{i}") for i in range(2)]
    every = materialize(entries.groupBy("value").agg(F.count("*").alias("length"), *members).where("length > 1"))
    own = F.when(F.col("length") > WINDOW, F.col("value")).alias("own")
    smallest = F.min(F.struct(F.col("value") < 0, "value"))["value"]  # hashes are unsigned
    lists = every.groupBy("length", "members_0", "members_1", own).agg(smallest.alias("value")).select("value", "length")
    part = F.pmod(F.xxhash64("value", "id"), F.ceil(F.col("length") / LIST_PART)).alias("part")
    shared = entries.join(lists, "value").select("id", "value", part, (F.col("length") <= WINDOW).alias("short"))
    shared = shared.join(classes.select("id", "n_shingles", "sketch"), "id")
    ordered = shared.repartition("value", "part").sortWithinPartitions("value", "part", F.xxhash64("id", "value"))
    likely = ordered.mapInArrow(_compare(threshold), "a long, b long, share double")
    likely = materialize(likely.groupBy("a", "b").agg(F.max("share").alias("share")))

    ends = likely.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    linked = source.join(bounded_broadcast(materialize(ends)), "id")
    sets = materialize(linked.mapInArrow(_sets(width), "id long, shingles binary").dropDuplicates(["id"]))
    place = [F.row_number().over(Window.partitionBy(end).orderBy(F.desc("share"), "a", "b")) for end in ("a", "b")]
    ranked = likely.select("a", "b", F.least(*place).alias("place"))
    links = _confirm(ranked.where(F.col("place") <= BEST), sets, threshold)
    found = components(links, "a", "b")
    of = {end: found.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}")) for end in ("a", "b")}
    apart = likely.join(of["a"], "a", "left").join(of["b"], "b", "left")
    apart = apart.where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b"))
    more = _links_of_common_values(source, classes, every, found, width, threshold)
    found = components(links.unionByName(_confirm(apart, sets, threshold)).unionByName(more), "a", "b")
    found = found.withColumnRenamed("node", "id")

    component = classes.join(found, "id", "left").select(*key, F.coalesce("component", "id").alias("component"))
    rows = described.select("id", *key).join(component, key, "left")
    of_row = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return rows.select(
        F.col("id").alias(doc_id),
        "n_shingles",
        of_row.alias("component_id"),
        F.coalesce(of_row == F.col("id"), F.lit(True)).alias("kept"),
    )


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Components of near-duplicate documents, by sets of three words and a similarity of 0.85 or more."""
    return near_duplicates(read_table(spark, root, "documents"), width=3, threshold=0.85)


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of every group of near-duplicates, and rows repeated under one id once."""
    gone = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    # Numbered as read, before any shuffle, so a task that runs again gives a row without id the same number.
    own = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    numbered = docs.withColumn("__own", own).join(gone, "doc_id", "left_anti")
    return numbered.dropDuplicates(["doc_id", "__own"]).select(*docs.columns)
