"""Phrases whose words occur together much more often than apart.

Every task indexes the words of its texts in shards. A shard's index is the
Burrows-Wheeler order of its word ids, sorted as deep as phrases are long. In
it all places of a phrase form one interval. Putting a word before every
phrase at once turns the intervals of one length into those of the next, by
one look at where each place's following word lies; the order itself splits
them by the words behind. Interval sizes are counts, and Spark adds them up
over all shards.

A phrase is as rare as its rarest part at most. Words are therefore counted
first, then pairs of frequent words, then all phrases whose pairs are frequent.
What is frequent travels to the tasks as a bit filter of fixed size; it lets too
much through at worst, and final counts are exact.

Until its count is known, a phrase is one hash. Shards send their hashes in
order, as differences, so a phrase takes a few bytes. The words of frequent
phrases are read from the texts afterwards: each shard also sends a mark of one
text that holds the phrase, and only texts of the smallest mark spell it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.llm.private_data import _bits, _hash
from tally.llm.texts import byte_set, flat, mixed, slices, span_hashes, words
from tally.sources.sinks import materialize
from tally.sources.tables import read_table

#: Words of a shard, and distinct words that a task gathers before it passes their counts on.
SHARD_WORDS, GATHERED_WORDS = 1 << 20, 1 << 19
#: Phrases that leave a task at once.
ROWS = 1 << 16
#: Bits of each filter for what is frequent.
FILTER_BITS = 1 << 27
#: Bits of the filter for phrases to spell.
SPELT_BITS = 1 << 28
#: Ranges of hashes; the phrases of one are summed in one group.
RANGES = 1 << 10
#: Bits of a pair's hash while pairs are counted.
PAIR_BITS = 40
#: Bytes between which phrases never reach, and those that only separate words.
ENDS = b".,;:!?\n\v\f\r"
_IS_END, _IS_GAP = byte_set(ENDS), byte_set(b" \t" + ENDS)


class Index:
    """The places of a sequence of ids in order of their next ``depth`` ids. Id 0 ends a run of words."""

    def __init__(self, ids: np.ndarray, depth: int) -> None:
        rank, width = ids.astype(np.int32), 1
        self.order = np.argsort(ids, kind="stable").astype(np.int32) if depth == 1 else None
        while width < depth:
            both = rank * np.int64(int(rank.max(initial=0)) + 1)
            both[: max(len(rank) - width, 0)] += rank[width:]
            self.order = np.argsort(both, kind="stable").astype(np.int32)
            both = both[self.order]
            rank[self.order] = np.cumsum(np.diff(both, prepend=both[:1]) != 0, dtype=np.int32)
            width *= 2
        del rank
        place = np.empty_like(self.order)
        place[self.order] = np.arange(len(ids), dtype=np.int32)
        self.first = ids[self.order]
        self.following = place[(self.order + 1) % max(len(ids), 1)]

    def extended(self, interval: np.ndarray) -> np.ndarray:
        """The interval of every place one word longer, from those of all phrases one word shorter."""
        behind = interval[self.following]
        new = (self.first[1:] != self.first[:-1]) | (behind[1:] != behind[:-1])
        result = np.zeros(len(interval), np.int32)
        np.cumsum(new, out=result[1:])
        return result


def _words(texts: pa.Array, langs: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of every word: a hash of it and its language, whether a phrase can go on after it, start, end, text."""
    data, offsets = flat(texts)
    data = np.where((data >= 65) & (data <= 90), data | 32, data).astype(np.uint8)
    found = words(data, offsets, _IS_GAP)
    names = langs.dictionary_encode()
    salt = np.array([_hash(f"language {name}") for name in names.dictionary.to_pylist()], np.int64).view(np.uint64)
    salt = salt[names.indices.to_numpy()][found.text]
    hashes = mixed(span_hashes(data, found.start, found.end) ^ salt)
    ends = np.concatenate([[0], np.cumsum(_IS_END[data])])[found.start]
    on = np.zeros(len(hashes), bool)
    on[:-1] = (found.text[1:] == found.text[:-1]) & (ends[1:] == ends[:-1])
    return hashes, on, found.start, found.end, found.text


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with their counts, and each language's number of words under a null word; Spark adds up repeated rows."""
    lower = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
    held, size = [], 0

    def counted() -> pa.RecordBatch:
        langs, own, ids, n = (np.concatenate(column) if i > 1 else pa.concat_arrays(column) for i, column in enumerate(zip(*held, strict=True)))
        _, first, again = np.unique(ids, return_index=True, return_inverse=True)
        columns = [langs.take(pa.array(first)), own.take(pa.array(first)), pa.array(np.bincount(again, n).astype(np.int64))]
        return pa.RecordBatch.from_arrays(columns, ["lang", "word", "n"])

    for part in slices(batches, "text"):
        langs = part.column("lang")
        hashes, _, start, end, text = _words(part.column("text"), langs)
        raw = flat(part.column("text"))[0].tobytes()
        ids, first, n = np.unique(hashes, return_index=True, return_counts=True)
        own = [raw[a:b].translate(lower) for a, b in zip(start[first].tolist(), end[first].tolist(), strict=True)]
        held.append((langs.take(pa.array(text[first])), pa.array(own, pa.binary()).cast(pa.string()), ids, n))
        size += len(ids)
        if size >= GATHERED_WORDS:
            yield counted()
            held, size = [], 0
        names = langs.dictionary_encode()
        n = np.bincount(names.indices.to_numpy()[text], minlength=len(names.dictionary))
        yield pa.RecordBatch.from_arrays(
            [names.dictionary, pa.nulls(len(n), pa.string()), pa.array(n.astype(np.int64))], ["lang", "word", "n"]
        )
    if held:
        yield counted()


def _named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of single words with the hash that stands for each in phrases."""
    for batch in batches:
        hashes = _words(batch.column("word"), batch.column("lang"))[0]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hashes.view(np.int64))], ["lang", "word", "n", "id"])


def _inside(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    position = hashes.view(np.int64) % (8 * len(bits))
    return (bits[position >> 3] >> (position & 7).astype(np.uint8) & 1).astype(bool)


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A hash of two words in a row."""
    return mixed(first ^ (second << np.uint64(1) | second >> np.uint64(63)))


def _short(pairs: np.ndarray) -> np.ndarray:
    return pairs >> np.uint64(64 - PAIR_BITS)


def _places(hashes: np.ndarray, on: np.ndarray, lengths: range) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length, the first word of one place of every phrase and how often the phrase occurs, ``ROWS`` at a time."""
    ids = np.unique(hashes, return_inverse=True)[1]
    sequence = np.zeros(len(ids) + int((~on).sum()), np.int32)
    sequence[np.arange(len(ids)) + np.concatenate([[0], np.cumsum(~on)])[: len(ids)]] = ids + 1
    del ids
    index = Index(sequence, lengths[-1])
    interval = np.zeros(len(sequence), np.int32)
    inside = sequence > 0
    del sequence
    word = np.cumsum(inside, dtype=np.int32) - np.int32(1)
    whole = np.ones(len(inside), bool)
    for length in range(1, lengths[-1] + 1):
        interval = index.extended(interval)
        whole[: len(whole) - length + 1] &= inside[length - 1 :]
        whole[len(whole) - length + 1 :] = False
        if length in lengths:
            begin = np.flatnonzero(np.diff(interval, prepend=-1)).astype(np.int32)
            n, begin = np.diff(begin, append=np.int32(len(interval))), index.order[begin]
            n, begin = n[whole[begin]], word[begin[whole[begin]]]
            for first in range(0, len(n), ROWS):
                yield length, begin[first : first + ROWS], n[first : first + ROWS]


def count_phrases(hashes: np.ndarray, on: np.ndarray, lengths: range) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, the hashes of every phrase's words and how often it occurs, ``ROWS`` phrases at a time.

    ``on`` tells where phrases go on.
    """
    for length, begin, n in _places(hashes, on, lengths):
        yield hashes[begin[:, None] + np.arange(length)], n


def _planes(values: np.ndarray) -> bytes:
    """All first bytes of ``values``, then all second ones and so on, so that bytes of zero lie together."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _from_planes(planes: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _packed(keys: np.ndarray, n: np.ndarray, marks: np.ndarray, bits: int, ranges: int = RANGES) -> pa.RecordBatch:
    """A row for each of the ``ranges`` of hashes of ``bits`` bits: the hashes in order, as differences, with their counts and marks."""
    order = np.argsort(keys)
    keys, n, marks = keys[order], n[order].astype(np.uint32), marks[order]
    width = (1 << bits) // ranges
    ends = np.searchsorted(keys, np.array([width * i - 1 for i in range(1, ranges + 1)], np.uint64), "right")
    begins = np.concatenate([[0], ends[:-1]])
    own = np.flatnonzero(ends > begins)
    rows = [slice(a, b) for a, b in zip(begins[own].tolist(), ends[own].tolist(), strict=True)]
    columns = [[_planes(np.diff(keys[at], prepend=np.uint64(0))) for at in rows], [_planes(n[at]) for at in rows], [marks[at].tobytes() for at in rows]]
    return pa.RecordBatch.from_arrays([pa.array(own, pa.int32()), *(pa.array(c, pa.binary()) for c in columns)], ["range", "keys", "n", "marks"])


def _summed(least: int):
    """The hashes of one range that occur ``least`` times or more in all shards, and a hash of each with its smallest mark."""

    def run(rows: pa.Table) -> pa.Table:
        keys = np.concatenate([np.cumsum(_from_planes(row, np.uint64)) for row in rows["keys"].to_pylist()])
        n = np.concatenate([_from_planes(row, np.uint32) for row in rows["n"].to_pylist()]).astype(np.int64)
        marks = np.frombuffer(b"".join(rows["marks"].to_pylist()), np.uint8)
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        n, marks, keys = np.add.reduceat(n[order], first), np.minimum.reduceat(marks[order], first), keys[first]
        often = n >= least
        columns = [keys[often].view(np.int64), n[often], _marked(keys[often], marks[often]).view(np.int64)]
        return pa.table(columns, ["key", "n", "marked"])

    return run


def _marked(keys: np.ndarray, marks: np.ndarray) -> np.ndarray:
    return mixed(keys ^ mixed(marks.astype(np.uint64) + np.uint64(1)))


def _phrase_words(part: pa.RecordBatch, frequent: np.ndarray, pairs: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of phrases that may be frequent: their hashes, whether a phrase goes on after each, and the mark of its text."""
    hashes, on, _, _, text = _words(part.column("text"), part.column("lang"))
    begin = np.searchsorted(text, np.arange(len(part) + 1))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])
    marks = (mixed(total[begin[1:]] - total[begin[:-1]]) >> np.uint64(56)).astype(np.uint8)
    known = _inside(frequent, hashes)
    on[:-1] &= known[:-1] & known[1:]
    if pairs is not None:
        on[:-1] &= _inside(pairs, _short(_pair(hashes[:-1], hashes[1:])))
    used = on.copy()
    used[1:] |= on[:-1]
    return hashes[used], on[used], marks[text[used]]


def _frequent(docs: DataFrame, least: int, longest: int, frequent: np.ndarray, pairs: np.ndarray | None = None) -> DataFrame:
    """``key``, ``n`` and ``marked`` of the phrases of frequent pairs that occur ``least`` times or more.

    Without ``pairs``, of pairs of frequent words under a short hash; a few that share it may be too rare.
    """
    shared = docs.sparkSession.sparkContext.broadcast((frequent, pairs))

    def counted(held: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        hashes, on, marks = map(np.concatenate, zip(*held, strict=True))
        found = []
        for length, begin, n in _places(hashes, on, range(2, longest + 1)):
            key = hashes[begin]
            for i in range(1, length):
                key = _pair(key, hashes[begin + i])
            found.append((_short(key) if pairs is None else key, n, marks[begin]))
        if not found:
            found = [(hashes[:0], np.zeros(0, np.int32), marks[:0])]
        return _packed(*map(np.concatenate, zip(*found, strict=True)), PAIR_BITS if pairs is None else 64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for part in slices(batches, "text"):
            held.append(_phrase_words(part, *shared.value))
            size += len(held[-1][0])
            if size >= SHARD_WORDS:
                yield counted(held)
                held, size = [], 0
        if held:
            yield counted(held)

    rows = docs.mapInArrow(run, "range int, keys binary, n binary, marks binary")
    return rows.groupBy("range").applyInArrow(_summed(least), "key long, n long, marked long")


def _spelt(docs: DataFrame, phrases: DataFrame, longest: int, frequent: np.ndarray, pairs: np.ndarray) -> DataFrame:
    """``w1`` and so on (word hashes) and ``n`` of the ``phrases``."""
    shared = docs.sparkSession.sparkContext.broadcast((frequent, pairs, _bits(phrases, "marked", SPELT_BITS)))
    names = [f"w{i}" for i in range(1, longest + 1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *filters, wanted = shared.value
        for part in slices(batches, "text"):
            hashes, on, marks = _phrase_words(part, *filters)
            key, begin = hashes, np.arange(len(hashes))
            for length in range(2, longest + 1):
                further = on[begin + length - 2]
                begin = begin[further]
                key = _pair(key[further], hashes[begin + length - 1])
                own = np.flatnonzero(_inside(wanted, _marked(key, marks[begin])))
                found, first = np.unique(key[own], return_index=True)
                words = hashes[begin[own[first]][:, None] + np.arange(length)].view(np.int64)
                columns = [pa.array(np.ascontiguousarray(column)) for column in words.T]
                missing = [pa.nulls(len(found), pa.int64())] * (longest - length)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), *columns, *missing], ["key", *names])

    found = docs.mapInArrow(run, ", ".join(f"{name} long" for name in ["key", *names]))
    return found.join(phrases.select("key", "n"), "key").dropDuplicates(["key"]).select(*names, "n")


def collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, longest: int = 4, contained: int = 80, top: int = 2000
) -> DataFrame:
    """The ``top`` phrases of every language by ``score``: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Phrases have two to ``longest`` words and occur ``a`` times, ``least`` or
    more. A phrase is scored where it falls apart most easily: cut into parts
    that occur ``l`` and ``r`` times, it has a score of two million times
    a / (l + r), rounded down. ``n`` is the number of words of the language. A
    phrase that stands in a longer one in ``contained`` percent of its places
    is left out. Letters A-Z count as a-z; a null language is ``und``, a null
    text empty, and repeated rows count as often as they occur.
    """
    source = docs.select(
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"), F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang")
    )
    found = source.mapInArrow(_count_words, "lang string, word string, n long").groupBy("lang", "word")
    found = materialize(found.agg(F.sum("n").alias("n")).where(f"word is null or n >= {least}"))
    single = materialize(found.where("word is not null").mapInArrow(_named, "lang string, word string, n long, id long"))
    frequent = _bits(single, "id", FILTER_BITS)
    pairs = _bits(_frequent(source, least, 2, frequent), "key", FILTER_BITS)
    longer = _spelt(source, materialize(_frequent(source, least, longest, frequent, pairs)), longest, frequent, pairs)
    words = F.array_compact(F.array(*longer.columns[:-1])).alias("words")
    counts = single.select(F.array("id").alias("words"), "n").unionByName(longer.select(words, "n"))
    counts = materialize(counts)

    candidates = counts.where(F.size("words") > 1).withColumnRenamed("n", "a")
    cuts = candidates.select("words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": F.slice("words", 1, F.col("k")), "right": F.slice("words", F.col("k") + 1, F.size("words"))})
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select(F.col("words").alias(side), F.col("n").alias(name)), side)
    score = F.expr("(cast(2000000 as decimal(18,0)) * cast(a as decimal(20,0))) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))")
    scored = cuts.withColumn("score", score).groupBy("words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    longer = candidates.where(F.size("words") > 2)
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("start")
    parts = longer.select("words", "a", starts)
    parts = parts.select("words", "a", "start", F.explode(F.sequence(F.lit(2), F.size("words") - F.col("start") + 1)).alias("size"))
    parts = parts.where(F.col("size") < F.size("words")).select(F.slice("words", F.col("start"), F.col("size")).alias("words"), "a")
    inside = parts.groupBy("words").agg(F.max("a").alias("longer"))
    often = F.lit(100).cast("decimal(3,0)") * F.coalesce("longer", F.lit(0)).cast("decimal(20,0)")
    left = scored.join(inside, "words", "left").where(often < F.lit(contained).cast("decimal(3,0)") * F.col("a").cast("decimal(20,0)"))

    spelt = left.select("words", "a", "cut", F.posexplode("words").alias("place", "id")).join(single.drop("n"), "id")
    spelt = spelt.groupBy("words", "a", "cut").agg(F.min("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("place", "word"))).alias("spelt"))
    spelt = spelt.select("lang", F.array_join("spelt.word", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = spelt.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    total = found.where("word is null").select("lang", "n")
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of every language in all documents."""
    found = collocations(read_table(spark, root, "documents"))
    return found.withColumn("rank", F.col("rank").cast("long"))
