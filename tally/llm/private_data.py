"""Personal data and the terms that give it away.

Patterns find e-mail and IP addresses, card and phone numbers. A term that
stands near one of them can reveal it after the number itself is gone, so the
corpus is asked how much: for a protected entity e and a term t of its
surroundings, the pointwise mutual information log p(e|t)/p(e), as a share of
the information -log p(e) in e itself, is the part of e that t discloses.
Terms above ``remove`` are taken out wherever they stand, terms above
``generalise`` give way to a wider word.

Probabilities are document frequencies over the whole corpus. A pair counts
only in ``support`` different texts, so exact copies of one text do not make its
words telling. Most addresses and numbers occur once, too rarely to tell what
gives them away, so each also counts for its group: the mail domain, the network
of an IP address, or the numbers that differ only in their last four digits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.texts import apart, byte_set, flat, slices, span_hashes, together, with_text_columns, words
from tally.operators.joins import bounded_broadcast
from tally.sources.sinks import materialize
from tally.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Words on each side of an entity that count as its surroundings.
NEAR = 8
FILTER_BITS = 1 << 23
#: Up to so many texts with telling terms, the terms go to the texts; beyond, texts and terms meet in a shuffled join.
MOST_SENT = 100_000
SCHEMA = (
    "text string, n_email long, n_ip long, n_card long, n_phone long, n_term long, base_spans string, spans string"
)

_WORD_EDGE = byte_set(b".,;:!?\"'()[]{}<>*#$%&|")

Span = tuple[int, int]


def emails(text: str) -> Iterator[Span]:
    """Leftmost e-mail addresses that do not overlap, in time linear in the text."""
    after, at = 0, text.find("@")
    while at >= 0:
        start = after + len(text[after:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        after = domain.end() if domain else at + 1
        if domain:
            yield start, after
        at = text.find("@", after)


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2]) % 10 == -sum(sum(divmod(2 * d, 10)) for d in values[1::2]) % 10


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _octet(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def base_spans(text: str) -> dict[str, list[Span]]:
    """The spans of every kind of personal data, by pattern and check; ends are exclusive."""
    found = {kind: [] for kind in KINDS}
    found["email"] = list(emails(text))
    found["ip"] = [m.span() for m in IP.finditer(text) if all(map(_octet, m[0].split(".")))]
    found["card"] = [m.span() for m in CARD.finditer(text) if 16 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    found["phone"] = [m.span() for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def _candidates(texts: pa.Array) -> np.ndarray:
    """Numbers of the texts that can hold personal data: with an at sign, or with eight digits or a dotted number."""
    data, offsets = flat(texts)
    digit = (data >= 48) & (data <= 57)
    dotted = np.zeros(len(data), bool)
    dotted[1:-1] = digit[:-2] & (data[1:-1] == 46) & digit[2:]
    total = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[offsets])
    return np.flatnonzero((total(data == 64) > 0) | (total(digit) >= 8) | (total(dotted) >= 3))


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, hash and text of every word without the marks around it, A-Z as a-z; only words with a letter."""
    found = words(data, offsets)
    start, end = found.start.copy(), found.end.copy()
    for _ in range(3):
        start += (start < end - 1) & _WORD_EDGE[data[start]]
        end -= (start < end - 1) & _WORD_EDGE[data[end - 1]]
    lower = np.where((data >= 65) & (data <= 90), data | 32, data)
    letters = np.concatenate([[0], np.cumsum((lower >= 97) & (lower <= 122) | (lower >= 128))])
    kept = (letters[end] > letters[start]) & (end - start > 2)
    return start[kept], end[kept], span_hashes(lower, start[kept], end[kept]), found.text[kept]


def _hash(text: str) -> int:
    data = np.frombuffer(text.encode() or b"\0", np.uint8)
    return int(span_hashes(data, np.array([0]), np.array([len(data)])).view(np.int64)[0])


def _entities(kind: str, value: str) -> tuple[int, int]:
    """Hashes of an address or number and of its group."""
    if kind == "email":
        group = value[value.index("@") :]
    else:
        group = value.rpartition(".")[0] if kind == "ip" else _digits(value)[:-4]
    return _hash(f"{kind}:{value}"), _hash(f"{kind} group:{group}")


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entity, term and text of every word near personal data, once for each text, as hashes."""
    for part in slices(batches, "text"):
        texts, rows = part.column("text"), []
        for i in _candidates(texts).tolist():
            text = texts[i].as_py()
            near = set()
            for kind, own in base_spans(text).items():
                for start, end in own:
                    before, after = text[max(0, start - 200) : start].split()[-NEAR:], text[end : end + 200].split()[:NEAR]
                    around = pa.array([" ".join(before), " ".join(after)])
                    hashes = np.unique(_terms(*flat(around))[2].view(np.int64)).tolist()
                    near |= {(e, term) for e in _entities(kind, text[start:end].lower()) for term in (0, *hashes)}
            place = _hash(text) if near else 0
            rows += [(entity, term, place) for entity, term in near]
        columns = zip(*rows, strict=True) if rows else [()] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["entity", "term", "place"])


def _bits(df: DataFrame, column: str, size: int = FILTER_BITS) -> np.ndarray:
    """A filter of ``size`` bits, set at the hashes in ``column``; its size never grows."""
    position = F.pmod(F.col(column), F.lit(size)) + 1
    parts = df.select(F.bitmap_bucket_number(position).alias("part"), F.bitmap_bit_position(position).alias("at"))
    result = np.zeros(size // 8, np.uint8)
    for row in parts.groupBy("part").agg(F.bitmap_construct_agg("at").alias("bits")).collect():
        begin = (row["part"] - 1) * len(row["bits"])
        result[begin : begin + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return result


def _listed(docs: DataFrame, text: str, bits: np.ndarray, by_text: bool) -> DataFrame:
    """``term`` and ``n`` texts that hold it, summed over slices, or ``term`` by ``key`` of text; for terms in the filter."""
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            _, _, term, of = _terms(*flat(part.column("text")))
            position = term.view(np.int64) % FILTER_BITS
            inside = np.flatnonzero(shared.value[position >> 3] >> (position & 7).astype(np.uint8) & 1)
            pairs = np.unique(np.stack([term[inside].view(np.int64), of[inside]]), axis=1)
            if by_text:
                key = part.column("key").to_numpy()[pairs[1]]
                yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(key)], ["term", "n"])
            else:
                terms, n = np.unique(pairs[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(n.astype(np.int64))], ["term", "n"])

    whole = F.col(text).cast("string").alias("text")
    return docs.select(whole, F.xxhash64(whole).alias("key")).mapInArrow(run, "term long, n long")


def telling_terms(docs: DataFrame, text: str = "text", least: float = 0.8, support: int = 5) -> DataFrame:
    """``term`` (a hash) and ``disclosure``, the largest share of an entity's information that the term gives away."""
    near = docs.select(F.col(text).cast("string").alias("text")).mapInArrow(_surroundings, "entity long, term long, place long")
    pairs = near.groupBy("entity", "term", "place").agg(F.count("*").alias("n"))
    pairs = materialize(pairs.groupBy("entity", "term").agg(F.count("*").alias("places"), F.sum("n").alias("together")))
    likely = pairs.where((F.col("places") >= support) & (F.col("term") != 0))
    counts = _listed(docs, text, _bits(likely, "term"), by_text=False).groupBy("term").agg(F.sum("n").alias("alone"))
    entities = pairs.where("term = 0").select("entity", F.col("together").alias("mentions"))
    size = float(max(docs.count(), 2))
    given = F.least(F.lit(1.0), F.col("together") / F.col("alone"))
    own = -F.log(F.least(F.col("mentions") / size, F.lit(0.5)))
    found = likely.join(counts, "term").join(entities, "entity").withColumn("disclosure", 1 + F.log(given) / own)
    return materialize(found.where(F.col("disclosure") >= least).groupBy("term").agg(F.max("disclosure").alias("disclosure")))


def _wider(word: str) -> str:
    """What stands for a word that tells too much, but less than all."""
    return "[CODE]" if any(map(str.isdigit, word)) else "[NAME]" if word[:1].isupper() else "[WORD]"


def _sanitised(texts: pa.Array, terms: pa.Array | None, remove: float) -> dict[str, pa.Array]:
    """The columns of ``SCHEMA``; ``terms`` are the telling terms of every text."""
    counts = np.zeros((len(texts), len(KINDS) + 1), np.int64)
    base, every, cleaned = [""] * len(texts), [""] * len(texts), {}
    with_terms = np.flatnonzero(terms.is_valid().to_numpy(zero_copy_only=False)) if terms is not None else []
    for i in sorted({*_candidates(texts).tolist(), *map(int, with_terms)}):
        text = texts[i].as_py()
        named = [(kind, *span) for kind, spans in base_spans(text).items() for span in spans]
        base[i] = ",".join(f"{kind}:{start}:{end}" for kind, start, end in named)
        change = sorted((start, end, f"[{kind.upper()}]") for kind, start, end in named)
        if terms is not None and terms[i].is_valid:
            telling = {t["term"]: t["disclosure"] for t in terms[i].as_py()}
            data, offsets = flat(texts.slice(i, 1))
            at = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            open_spans = np.zeros(len(text) + 1, np.int64)
            for _, start, end in named:
                open_spans[start] += 1
                open_spans[end] -= 1
            private = np.concatenate([[0], np.cumsum(np.cumsum(open_spans) > 0)])
            for start, end, term, _ in zip(*_terms(data, offsets), strict=True):
                start, end, share = int(at[start]), int(at[end]), telling.get(int(term.view(np.int64)))
                if share is not None and private[start] == private[end]:
                    named.append(("term", start, end))
                    change.append((start, end, "" if share >= remove else _wider(text[start:end])))
        every[i] = ",".join(f"{kind}:{start}:{end}" for kind, start, end in named)
        for kind, _, _ in named:
            counts[i, (*KINDS, "term").index(kind)] += 1
        parts, after = [], 0
        for start, end, word in sorted(change):
            if start >= after:
                parts += [text[after:start], word]
            after = max(after, end)
        if parts:
            cleaned[i] = "".join([*parts, text[after:]])
    if cleaned:
        texts = pa.array([cleaned.get(i, text) for i, text in enumerate(texts.to_pylist())], pa.string())
    numbers = {f"n_{kind}": pa.array(counts[:, i]) for i, kind in enumerate((*KINDS, "term"))}
    return {"text": texts, **numbers, "base_spans": pa.array(base), "spans": pa.array(every)}


def sanitise(docs: DataFrame, text: str = "text", generalise: float = 0.8, remove: float = 0.95, support: int = 5) -> DataFrame:
    """``docs`` without personal data and telling terms, with the spans found, as kind:start:end in code points.

    Spans of one kind follow each other from the start of the text; kinds
    stand in the order of ``KINDS``, then ``term``. A null text stays null and
    has no spans. Spans that overlap are replaced as one, by the first's kind.
    """
    telling = telling_terms(docs, text, generalise, support)
    bits = _bits(telling, "term")
    if not bits.any():
        return with_text_columns(docs, text, lambda texts: _sanitised(texts, None, remove), SCHEMA)
    held = _listed(docs, text, bits, by_text=True).select("term", F.col("n").alias("__key")).distinct().join(telling, "term")
    held = held.groupBy("__key").agg(F.collect_list(F.struct("term", "disclosure")).alias("__terms"))
    keyed = docs.withColumn("__key", F.xxhash64(F.col(text).cast("string")))
    joined = keyed.join(bounded_broadcast(materialize(held), MOST_SENT), "__key", "left").drop("__key")
    return with_text_columns(joined, text, lambda texts, terms: _sanitised(texts, terms, remove), SCHEMA, "__terms")


def document_private_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and spans of personal data and telling terms in every document."""
    found = sanitise(read_table(spark, root, "documents").select("doc_id", "text"))
    digest = F.sha2("base_spans", 256).alias("base_sha256")
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", digest, "spans", "n_term")


def without_private_data(docs: DataFrame) -> DataFrame:
    """``docs`` with sanitised texts."""
    return together(sanitise(apart(docs)), docs)
