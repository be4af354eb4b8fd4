"""Web archives: one gzip stream per file is turned into one gzip member per record, with an offset index.

Some crawlers compress a whole WARC file as one stream, so a record can only
be read by inflating all before it. ``normalise`` inflates each such file once,
writes every record as a member of its own and notes where it lies, so readers
fetch single records by offset.

Equal pages are stored once: the page with the largest id holds the payload,
the others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.files import read_files, write_blocks
from tally.operators.joins import bounded_broadcast
from tally.sources.sinks import materialize, output_root
from tally.sources.tables import read_table

BREAK = "\r\n"
RECORD_END = 2 * BREAK
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE = "urn:page:"
#: Bytes that are read or inflated at a time, and bytes of records that leave a task together.
STEP, BATCH = 1 << 16, 1 << 20

#: Most records of a file.
FILE_RECORDS = 20_000

INDEX = "part long, offset long, length long, record_id string, record_type string, uri string"
PAGES = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _digest(payload: Column) -> Column:
    """The SHA-1 of ``payload`` in base32."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_stream(pages: DataFrame, path: str, min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Writes a WARC record for every row of ``pages`` (page_id, url, html), each file one gzip stream.

    Payloads of ``min_bytes`` or more that occur more than once are stored
    with the largest page id. A null html is an empty payload.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    page = F.col("page_id").cast("string")
    rows = pages.select("page_id", "url", payload.alias("payload"), _digest(payload.cast("binary")).alias("digest"))
    size = F.octet_length("payload")
    first = rows.where(size >= min_bytes).groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n"))
    # Only payloads that occur again need their page; while those are few, no page moves.
    repeated = bounded_broadcast(materialize(first.where("n > 1").drop("n")))
    rows = rows.join(repeated, "digest", "left").withColumn("again", F.coalesce(F.col("page_id") != F.col("first"), F.lit(False)))

    answer = F.concat(
        F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "),
        size.cast("string"),
        F.lit(RECORD_END),
    )
    block = F.concat(answer, F.when(F.col("again"), "").otherwise(F.col("payload")))
    fields = [
        ("WARC-Type", F.when(F.col("again"), "revisit").otherwise("response")),
        ("WARC-Record-ID", F.concat(F.lit(f"<{PAGE}"), F.coalesce(page, F.lit("")), F.lit(">"))),
        ("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "")),
        ("WARC-Date", F.lit(date)),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("WARC-Profile", F.when(F.col("again"), REVISIT)),
        ("WARC-Refers-To", F.when(F.col("again"), F.concat(F.lit(f"<{PAGE}"), F.col("first").cast("string"), F.lit(">")))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length("block").cast("string")),
    ]
    head = F.concat_ws(BREAK, F.lit("WARC/1.1"), *(F.concat(F.lit(f"{name}: "), value) for name, value in fields))
    record = F.concat(head, F.lit(RECORD_END), F.col("block")).alias("value")
    written = rows.withColumn("block", block).select(record)
    written = written.write.option("lineSep", RECORD_END).option("compression", "gzip")
    written.option("maxRecordsPerFile", FILE_RECORDS).text(path)


def _inflated(content: memoryview) -> Iterator[bytes]:
    """A gzip file's bytes in order, whatever its number of members."""
    stream, at = zlib.decompressobj(31), 0
    while at < len(content):
        fed = content[at : at + STEP]
        at += len(fed)
        while fed:
            yield stream.decompress(fed, STEP)
            while stream.unconsumed_tail and not stream.eof:
                yield stream.decompress(stream.unconsumed_tail, STEP)
            fed = stream.unused_data
            if stream.eof:
                stream = zlib.decompressobj(31)
    yield stream.flush()


def _fields(head: bytes) -> dict[str, str]:
    """The named fields of a record's or an answer's head, names in lower case."""
    lines = head.decode("utf-8", "replace").split(BREAK)[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields and bytes of every record of an inflated WARC file."""
    end, held = RECORD_END.encode(), bytearray()

    def more() -> bool:
        piece = next(pieces, None)
        held.extend(piece or b"")
        return piece is not None

    while True:
        while (at := held.find(end)) < 0 and more():
            pass
        if at < 0:
            return
        fields = _fields(bytes(held[:at]))
        size = at + len(end) + int(fields["content-length"]) + len(end)
        while len(held) < size and more():
            pass
        yield fields, bytes(held[:size])
        del held[:size]


def member(record: bytes, level: int = 6) -> bytes:
    """A record as a gzip member that ends with a zero byte; from 16 MB on an empty member follows to that end."""
    squeeze = lambda data: (lambda z: z.compress(data) + z.flush())(zlib.compressobj(level, zlib.DEFLATED, 31))
    packed = squeeze(record)
    return packed if packed[-1] == 0 else packed + squeeze(b"")


def members(content: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and first inflated bytes of every gzip member; an empty one belongs to the member before it."""
    at, last = 0, None
    while at < len(content):
        stream, begin, start = zlib.decompressobj(31), at, b""
        while not stream.eof and at < len(content):
            fed = content[at : at + STEP]
            inflated = stream.decompress(fed)
            start, at = start or inflated, at + len(fed) - len(stream.unused_data)
        if start and last:
            yield last
        last = (begin, at - begin, start) if start or not last else (last[0], at - last[0], last[2])
    if last:
        yield last


def normalise(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Rewrites the WARC files under ``source`` to ``out/archives`` and returns the index, also written to ``out/index``.

    The index has a row per record: number of the archive file, offset and
    length of the record's member, its id, type and address.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                held, size = [], 0
                for _, record in records(_inflated(memoryview(content.as_buffer()))):
                    held.append(member(record))
                    size += len(held[-1])
                    if size >= BATCH:
                        yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["member"])
                        held, size = [], 0
                yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["member"])

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["part", "offset", "length", "record_id", "record_type", "uri"]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
        for batch in batches:
            for part, content in zip(batch.column("part").to_pylist(), batch.column("content"), strict=True):
                found = members(memoryview(content.as_buffer()))
                while own := list(islice(found, 1000)):
                    rows = []
                    for offset, length, start in own:
                        fields = _fields(start.partition(RECORD_END.encode())[0])
                        about = (fields.get(name) for name in ("warc-record-id", "warc-type", "warc-target-uri"))
                        rows.append((part, offset, length, *about))
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    write_blocks(read_files(spark, source).select("content").mapInArrow(rewrite, "member binary"), "member", f"{out}/archives", FILE_RECORDS)
    read_files(spark, f"{out}/archives").mapInArrow(locate, INDEX).write.parquet(f"{out}/index")
    return spark.read.parquet(f"{out}/index")


def _page(name: str | None) -> int | None:
    number = (name or "").strip("<>").removeprefix(PAGE)
    return int(number) if number else None


def _described(found: Iterator[tuple[dict[str, str], bytes]]) -> Iterator[pa.RecordBatch]:
    """A row for every record, in the columns of ``PAGES``."""
    types, end = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()], RECORD_END.encode()
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    while own := list(islice(found, 1000)):
        rows = []
        for fields, record in own:
            _, answer, payload = record.removesuffix(end).split(end, 2)
            kind = fields["warc-type"]
            if kind == "response":
                size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
            else:
                size, digest = int(_fields(answer)["content-length"]), fields["warc-payload-digest"].removeprefix("sha1:")
            rows.append((_page(fields["warc-record-id"]), size, digest, kind, _page(fields.get("warc-refers-to"))))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def read_archives(spark: SparkSession, out: str) -> DataFrame:
    """All records of ``out/archives``: page id, payload size and digest, type and the page that a revisit refers to.

    Size and digest of a response are taken from its payload, those of a
    revisit from its head.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                yield from _described(records(_inflated(memoryview(content.as_buffer()))))

    return read_files(spark, f"{out}/archives").select("content").mapInArrow(run, PAGES)


def read_records(spark: SparkSession, out: str, wanted: DataFrame) -> DataFrame:
    """The records at the index rows ``wanted``, in the columns of ``read_archives``; no other record is inflated."""
    places = wanted.groupBy("part").agg(F.sort_array(F.collect_list(F.struct("offset", "length"))).alias("places"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, own in zip(batch.column("content"), batch.column("places"), strict=True):
                data = memoryview(content.as_buffer())
                members = (data[place["offset"] : place["offset"] + place["length"]] for place in own.as_py())
                yield from _described(record for member_ in members for record in records(_inflated(member_)))

    return read_files(spark, f"{out}/archives").join(places, "part").select("content", "places").mapInArrow(run, PAGES)


def archived_pages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every page as read back from normalised archives of the whole table."""
    folder = f"{output_root(spark, out)}/warc"
    write_stream(read_table(spark, root, "pages"), f"{folder}/streams")
    normalise(spark, f"{folder}/streams", folder)
    return read_archives(spark, folder)
