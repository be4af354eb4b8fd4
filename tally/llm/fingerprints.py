"""Document fingerprints by SimHash, and the search for close ones.

Terms are words with the word after them. Every term votes on each of 64 bits
with its hash, as often as it occurs and with its length as weight; the
majority sets the bit. Two texts that share most of their terms differ in few
bits, and texts that share none in about half of them.

``within`` finds all fingerprints that differ from given ones in at most
``radius`` bits. The bits are cut into blocks, and for every choice of blocks
that ``radius`` changes can leave untouched there is a table keyed by them: two
close fingerprints have equal keys in at least one table.

Everything is DataFrame expressions; no text passes through Python.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.operators.joins import bounded_broadcast
from tally.sources.sinks import materialize
from tally.sources.tables import read_table

BITS = 64
#: One bit in each half of a hash, so one sum counts the votes for two bits.
_LANES = 0x1_0000_0001
#: Tasks that put the ids of all documents in order.
RANGES = 256


def fingerprints(texts: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """The other columns of ``texts`` and, in place of ``text``, its fingerprint (a long).

    A null text counts as empty. Repeated rows are kept; the other columns must
    be of types that can be grouped.
    """
    own = [column for column in texts.columns if column != text]
    words = F.split(F.lower(F.coalesce(F.col(text).cast("string"), F.lit(""))), r"[\x20\x09-\x0D]+")
    keyed = texts.select(*own, F.xxhash64(words).alias("__text"), words.alias("__words"))
    pairs = F.arrays_zip(F.col("__words").alias("a"), F.slice("__words", 2, F.size("__words")).alias("b"))
    terms = keyed.select(*own, "__text", F.posexplode(pairs).alias("__place", "__term"))
    first, second = F.col("__term.a"), F.col("__term.b")
    weight = 1 + F.length(first) + F.coalesce(F.length(second), F.lit(0))
    terms = terms.select(
        *own, "__text", (F.col("__place") == 0).alias("__first"), F.xxhash64(first, second).alias("__hash"), weight.alias("__weight")
    )
    votes = [
        F.sum(F.shiftrightunsigned("__hash", i).bitwiseAND(F.lit(_LANES)) * F.col("__weight")).alias(f"__votes_{i}")
        for i in range(BITS // 2)
    ]
    # Rows that are equal vote together, which changes no majority, and are told apart again by their first terms.
    counted = terms.groupBy(*own, "__text").agg(F.count_if("__first").alias("__rows"), F.sum("__weight").alias("__all"), *votes)
    bits = F.lit(0).cast("long")
    for i in range(BITS // 2):
        low, high = F.col(f"__votes_{i}").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(f"__votes_{i}", 32)
        for votes_for, place in ((low, i), (high, i + BITS // 2)):
            bits = bits.bitwiseOR(F.when(2 * votes_for > F.col("__all"), F.shiftleft(F.lit(1).cast("long"), place)).otherwise(0))
    found = counted.select(*own, bits.alias(name), F.explode(F.sequence(F.lit(1), F.col("__rows"))).alias("__copy"))
    return found.drop("__copy")


def likeness(left: Column | str, right: Column | str) -> Column:
    """Share of bits in which two fingerprints agree."""
    left, right = (F.col(side) if isinstance(side, str) else side for side in (left, right))
    return 1 - F.bit_count(left.bitwiseXOR(right)) / F.lit(float(BITS))


def _masks(radius: int, blocks: int) -> list[int]:
    """The bits that each table is keyed by: all but ``radius`` of ``blocks`` blocks of about equal width."""
    cuts = [BITS * i // blocks for i in range(blocks + 1)]
    block = [(1 << cuts[i + 1]) - (1 << cuts[i]) for i in range(blocks)]
    masks = [sum(kept) for kept in combinations(block, blocks - radius)]
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def within(queries: DataFrame, known: DataFrame, radius: int = 3, blocks: int = 6, name: str = "fingerprint") -> DataFrame:
    """``query``, ``fingerprint``, ``distance``, ``n``: all fingerprints at most ``radius`` bits from each of ``queries``.

    ``n`` is how often the fingerprint occurs in ``known``; equal ones are
    compared once. More ``blocks`` make more tables with longer keys, for
    larger corpora. Null fingerprints take no part.
    """
    masks = _masks(radius, blocks)

    def tables(df: DataFrame) -> DataFrame:
        keys = [F.struct(F.lit(i).alias("table"), F.col("own").bitwiseAND(F.lit(mask)).alias("key")) for i, mask in enumerate(masks)]
        return df.select("*", F.explode(F.array(*keys)).alias("at")).select("*", "at.*").drop("at")

    left = tables(queries.select(F.col(name).alias("own")).dropna().distinct()).withColumnRenamed("own", "query")
    right = tables(known.select(F.col(name).alias("own")).dropna().groupBy("own").agg(F.count("*").alias("n")))
    changed = F.col("query").bitwiseXOR(F.col("own"))
    # Of all tables in which two fingerprints meet, the first one tells.
    first = F.coalesce(*(F.when(changed.bitwiseAND(F.lit(mask)) == 0, i) for i, mask in enumerate(masks)))
    met = left.join(right, ["table", "key"]).where((F.bit_count(changed) <= radius) & (first == F.col("table")))
    return met.select("query", F.col("own").alias("fingerprint"), F.bit_count(changed).alias("distance"), "n")


def _following(ids: DataFrame) -> DataFrame:
    """``ids`` with ``after``, the next larger ``id`` or else the smallest; ids are distinct and not null."""
    cuts = F.percentile_approx("id", [i / RANGES for i in range(1, RANGES)], 10_000)
    ranged = ids.withColumn("cuts", ids.agg(cuts).scalar())
    ranged = materialize(ranged.withColumn("range", F.size(F.filter("cuts", lambda cut: cut < F.col("id")))).drop("cuts"))
    every = Window.orderBy("range")  # one row for each range
    firsts = ranged.groupBy("range").agg(F.min("id").alias("first"))
    firsts = firsts.select("range", F.coalesce(F.lead("first").over(every), F.min("first").over(every)).alias("later"))
    after = F.lead("id").over(Window.partitionBy("range").orderBy("id")).alias("after")
    placed = ranged.select("*", after).join(F.broadcast(firsts), "range")
    return placed.withColumn("after", F.coalesce("after", "later")).drop("range", "later")


def edited_copies(docs: DataFrame) -> DataFrame:
    """``docs`` (``id``, ``text``) with ``edited`` and ``after``: the last quarter of a text gives way to the next one's beginning.

    The next document has the next larger id, and the last one is followed by
    the first. Of several rows with one id the text with the smallest hash
    follows. A row without id has no next one; its text is cut.
    """
    ids = docs.where("id is not null").groupBy("id").agg(F.max(F.floor(F.length("text") / 4)).cast("int").alias("most"))
    order = materialize(_following(ids))
    wanted = bounded_broadcast(order.select(F.col("id").alias("before"), F.col("after").alias("id"), "most"))
    head = F.substring("text", F.lit(1), F.col("most"))
    heads = docs.join(wanted, "id").select("before", "id", head.alias("head"), F.xxhash64("text").alias("hash"))
    heads = heads.groupBy("before").agg(F.min_by("head", "hash").alias("head"), F.first("id").alias("after"))
    both = docs.join(heads.withColumnRenamed("before", "id"), "id", "left")
    tail = F.floor(F.length("text") / 4).cast("int")
    begin = F.substring("text", F.lit(1), F.length("text") - tail)
    end = F.substring(F.coalesce("head", F.lit("")), F.lit(1), tail)
    return both.select("id", "text", F.concat(begin, end).alias("edited"), "after")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """How close each document's fingerprint is to that of an edited copy and to the next document's.

    ``n_similar`` counts the documents within three bits of every hundredth
    one, itself included, and is null for the others.
    """
    docs = read_table(spark, root, "documents")
    docs = edited_copies(docs.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text")))
    version = F.explode(F.array(*(F.struct(F.lit(name).alias("which"), F.col(name).alias("text")) for name in ("text", "edited"))))
    own = ["id", "after", "n_chars", "edited_sha256", "hash"]
    docs = docs.select(
        "id",
        "after",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        F.xxhash64("text").alias("hash"),
        version.alias("version"),
    )
    votes = fingerprints(docs.select(*own, "version.*"))
    of = {name: F.max(F.when(F.col("which") == name, F.col("fingerprint"))) for name in ("text", "edited")}
    pairs = votes.groupBy(*own).agg(
        of["text"].alias("fingerprint"), of["edited"].alias("edited_fingerprint"), (F.count("*") / 2).cast("int").alias("rows")
    )
    found = materialize(pairs.withColumn("row", F.explode(F.sequence(F.lit(1), "rows"))).drop("row", "rows"))

    following = found.groupBy(F.col("id").alias("after")).agg(F.min_by("fingerprint", "hash").alias("next"))
    queries = found.where("id % 100 = 0")
    similar = within(queries, found).groupBy("query").agg(F.sum("n").alias("n_similar"))
    similar = queries.select("id", F.col("fingerprint").alias("query")).distinct().join(similar, "query").drop("query")
    similar = similar.groupBy("id").agg(F.max("n_similar").alias("n_similar"))
    return (
        found.join(following, "after", "left")
        .join(similar, "id", "left")
        .select(
            F.col("id").alias("doc_id"),
            "n_chars",
            "edited_sha256",
            "fingerprint",
            "edited_fingerprint",
            likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
            likeness("fingerprint", "next").alias("near_next"),
            "n_similar",
        )
    )
