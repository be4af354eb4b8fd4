"""Ingesting a folder of spreadsheet workbooks (``.xlsx``) whose named sheets hold table rows.

An ``.xlsx`` file is a zip archive of XML parts and cannot be split, so the
parallelism is across files: Spark lists them with the ``binaryFile`` source
(one file per task or a few small files packed together), and a ``mapInArrow``
task reads every wanted sheet in blocks of bounded size. Numbers and shared
strings in the plain form that most tools write are read column by column. From
the first block with anything else on, a sheet's XML is streamed row by row
with ``iterparse``. Rows are typed by the declared schema, and each row is
tagged with its file name, sheet name and 1-based row number.

Only what table sheets need is read: shared and inline strings, numbers,
booleans, and serial date-times for timestamp and date columns. Formulas,
styles and merged cells are not interpreted.
"""

from __future__ import annotations

import datetime as dt
import io
import json
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from xml.etree.ElementTree import iterparse

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Day zero of spreadsheet serial dates (1900 system, as written by current tools).
SERIAL_EPOCH = dt.datetime(1899, 12, 30)
_MICROS_PER_DAY = 86_400_000_000
_BATCH_ROWS = 10_000
_BLOCK_BYTES = 1 << 20
# The attributes after a plain cell's reference: a style, and whether it is a shared string or a number.
_PLAIN = re.compile(rb'(?: s="\d+")?(?: t="([sn])")?')
_EPOCH_MICROS = (SERIAL_EPOCH - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
_LAST_DAY = (dt.datetime.max - SERIAL_EPOCH).days - 1

TAGS = (
    StructField("file", StringType(), False),
    StructField("sheet", StringType(), False),
    StructField("row_number", LongType(), False),
)


def header_key(name: str) -> str:
    """Header matching ignores case, spaces and underscores."""
    return re.sub(r"[\s_]", "", name).lower()


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _sheet_part(book: zipfile.ZipFile, sheet: str) -> str | None:
    """Zip path of the worksheet named ``sheet``, or None if the workbook has no such sheet."""
    with book.open("xl/workbook.xml") as fh:
        rid = None
        for _, el in iterparse(fh):
            if el.tag == f"{_MAIN}sheet" and el.get("name") == sheet:
                rid = el.get(f"{_REL}id")
    if rid is None:
        return None
    with book.open("xl/_rels/workbook.xml.rels") as fh:
        for _, el in iterparse(fh):
            if el.tag == f"{_PKG_REL}Relationship" and el.get("Id") == rid:
                target = el.get("Target")
                return target.lstrip("/") if target.startswith("/") else posixpath.normpath(f"xl/{target}")
    return None


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    out = []
    with book.open("xl/sharedStrings.xml") as fh:
        for _, el in iterparse(fh):
            if el.tag == f"{_MAIN}si":
                out.append("".join(t.text or "" for t in el.iter(f"{_MAIN}t")))
                el.clear()
    return out


def _cell_value(cell, shared: list[str]):
    """(value, is_text) of a cell; value None for an empty or error cell."""
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in cell.iter(f"{_MAIN}t")), True
    v = cell.find(f"{_MAIN}v")
    if v is None or v.text is None:
        return None, False
    if kind == "s":
        return shared[int(v.text)], True
    if kind in ("str",):
        return v.text, True
    if kind == "b":
        return v.text == "1", False
    if kind == "e":
        return None, False
    return v.text, False


def _serial_to_datetime(text: str) -> dt.datetime:
    serial = float(text)
    days = int(serial // 1)
    micros = round((serial - days) * _MICROS_PER_DAY)
    return SERIAL_EPOCH + dt.timedelta(days=days, microseconds=micros)


def _convert(value, is_text: bool, dtype):
    if value is None:
        return None
    if isinstance(dtype, StringType):
        if is_text or isinstance(value, bool):
            return str(value)
        number = float(value)
        return str(int(number)) if number.is_integer() and "E" not in value.upper() else value
    if isinstance(value, bool):
        value = "1" if value else "0"
    if isinstance(dtype, (IntegerType, LongType)):
        number = float(value)
        return int(number) if number.is_integer() else None
    if isinstance(dtype, DoubleType):
        return float(value)
    if isinstance(dtype, TimestampNTZType):
        return _serial_to_datetime(value) if not is_text else pd.to_datetime(value).to_pydatetime()
    if isinstance(dtype, DateType):
        return (_serial_to_datetime(value) if not is_text else pd.to_datetime(value)).date()
    return value


def _positions(header: Iterable[tuple[int, object]], schema: StructType) -> dict[int, int]:
    """The sheet column of each declared column found in the header row, given as sheet columns and values."""
    wanted = {header_key(f.name): i for i, f in enumerate(schema.fields)}
    found = ((wanted.get(header_key(str(value))), col) for col, value in header if value is not None)
    return {target: col for target, col in found if target is not None}


def _streamed_rows(
    book: zipfile.ZipFile, part: str, shared: list[str], schema: StructType, after: int
) -> Iterator[list[tuple]]:
    """Batches of rows (row_number, *declared columns, rejected) of a sheet in any form, leaving out the first ``after`` rows."""
    positions: dict[int, int] | None = None
    seen = 0
    batch: list[tuple] = []
    with book.open(part) as fh:
        rows_parent = None
        for event, el in iterparse(fh, events=("start", "end")):
            if event == "start":
                if el.tag == f"{_MAIN}sheetData":
                    rows_parent = el
                continue
            if el.tag != f"{_MAIN}row":
                continue
            seen += 1
            if positions is not None and seen <= after:
                rows_parent.remove(el)
                continue
            row_no = int(el.get("r"))
            cells = {}
            for k, cell in enumerate(el.iter(f"{_MAIN}c")):
                ref = cell.get("r")
                cells[_column_index(ref) if ref else k] = _cell_value(cell, shared)
            # Drop the parsed row so memory stays bounded by one batch.
            if rows_parent is not None:
                rows_parent.remove(el)
            if positions is None:
                positions = _positions(((col, value) for col, (value, _) in cells.items()), schema)
                continue
            values, rejected = [None] * len(schema.fields), {}
            for target, col in positions.items():
                if col in cells:
                    value, is_text = cells[col]
                    try:
                        values[target] = _convert(value, is_text, schema.fields[target].dataType)
                    except (ValueError, OverflowError):
                        pass  # reported below
                    if values[target] is None and value is not None:
                        rejected[schema.fields[target].name] = str(value)
            if not rejected and all(v is None for v in values):
                continue
            batch.append((row_no, *values, json.dumps(rejected) if rejected else None))
            if len(batch) >= _BATCH_ROWS:
                yield batch
                batch = []
    if batch:
        yield batch


def _blocks(sheet: io.BufferedIOBase) -> Iterator[bytes | None]:
    """The rows of a worksheet's XML in blocks of whole rows; None if its tags are not spelt plainly."""
    held = sheet.read(_BLOCK_BYTES)
    begin = held.find(b"<sheetData")
    if begin < 0:
        yield None
        return
    held = held[begin:]
    while True:
        more = sheet.read(_BLOCK_BYTES)
        end = held.find(b"</sheetData>")
        if end >= 0 or not more:
            yield held[:end] if end >= 0 else held
            return
        end = held.rfind(b"</row>") + len(b"</row>")
        if end >= len(b"</row>"):
            yield held[:end]
            held = held[end:]
        held += more


def _cut(block: bytes, start: np.ndarray, stop: np.ndarray) -> pa.Array:
    """The parts of ``block`` between each start and stop, which lie in order."""
    if not len(start):
        return pa.array([], pa.binary())
    bounds = np.stack([start, stop], 1).astype(np.int32)
    parts = pa.Array.from_buffers(pa.binary(), bounds.size - 1, [None, pa.py_buffer(bounds), pa.py_buffer(block)])
    return parts.take(pa.array(np.arange(0, bounds.size, 2)))


def _after_digits(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers written at the places ``at``, and where each ends."""
    number = np.zeros(len(at), np.int64)
    while (more := (data[at] >= ord("0")) & (data[at] <= ord("9"))).any():
        number = np.where(more, 10 * number + data[at] - ord("0"), number)
        at = at + more
    return number, at


def _plain_cells(block: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, pa.Array] | None:
    """Row numbers, and of every cell its row's place among them, column, whether it is a shared string, and content.

    None if a row or cell is not in plain form.
    """
    if b"<!" in block or b"&" in block:
        return None
    data = np.frombuffer(block + bytes(8), np.uint8)
    begin, end = np.flatnonzero(data == ord("<")), np.flatnonzero(data == ord(">"))
    if len(begin) != len(end) or (end < begin + 2).any() or (begin[1:] < end[:-1]).any():
        return None
    first, second = data[begin + 1], data[begin + 2]
    is_row = (first == ord("r")) & (second == ord("o"))
    cell, row = np.flatnonzero(first == ord("c")), np.flatnonzero(is_row)

    def starts(tags: np.ndarray, text: bytes) -> bool:
        return all((data[begin[tags] + i] == byte).all() for i, byte in enumerate(text))

    if not starts(row, b'<row r="') or not starts(cell, b'<c r="'):
        return None
    numbers, at = _after_digits(data, begin[row] + len(b'<row r="'))
    column, place = np.zeros(len(cell), np.int64), begin[cell] + len(b'<c r="')
    while (letter := (data[place] >= ord("A")) & (data[place] <= ord("Z"))).any():
        column = np.where(letter, 26 * column + data[place] - ord("A") + 1, column)
        place = place + letter
    place = _after_digits(data, place)[1]
    if (column == 0).any() or (data[at] != ord('"')).any() or (data[place] != ord('"')).any():
        return None

    closed = data[end[cell] - 1] == ord("/")
    kinds = _cut(block, place + 1, end[cell] - closed).dictionary_encode()
    known = [_PLAIN.fullmatch(kind) for kind in kinds.dictionary.to_pylist()]
    if None in known:
        return None
    is_text = np.array([kind[1] == b"s" for kind in known], bool)[kinds.indices.to_numpy()]

    # What follows a cell's tag: its end, or a value and then its end, with nothing between the tags.
    opened = cell[~closed]
    begin, end = (np.concatenate([side, np.full(3, len(block))]) for side in (begin, end))
    value = (data[begin[opened + 1] + 1] == ord("v")) & (data[begin[opened + 1] + 2] == ord(">"))
    last = opened + np.where(value, 3, 1)
    whole = (data[begin[last] + 1] == ord("/")) & (data[begin[last] + 2] == ord("c")) & (begin[last] == end[last - 1] + 1)
    whole &= ~value | (data[begin[last - 1] + 1] == ord("/")) & (begin[opened + 1] == end[opened] + 1)
    if not whole.all():
        return None
    start, stop = end[cell].copy(), end[cell].copy()
    filled = np.flatnonzero(~closed)[value]
    start[filled], stop[filled] = end[cell[filled] + 1] + 1, begin[cell[filled] + 2]
    return numbers, np.cumsum(is_row)[cell] - 1, column - 1, is_text, _cut(block, start, stop)


def _converted(content: pa.Array, is_text: bool, dtype, arrow_type: pa.DataType) -> pa.Array:
    """The contents of cells of one kind in their declared type, null where they do not fit."""
    if is_text and isinstance(dtype, StringType):
        return content
    if isinstance(dtype, TimestampNTZType) and not is_text:
        serial = content.cast(pa.float64()).to_numpy(zero_copy_only=False)
        days = np.floor(serial)
        if len(serial) and 0 <= days.min() <= days.max() <= _LAST_DAY:
            micros = days.astype(np.int64) * _MICROS_PER_DAY + np.rint((serial - days) * _MICROS_PER_DAY).astype(np.int64)
            return pa.array(micros + _EPOCH_MICROS).cast(arrow_type)

    def value(text: str):
        try:
            return _convert(text, is_text, dtype)
        except (ValueError, OverflowError):
            return None

    known = content.dictionary_encode()
    return pa.array([value(text) for text in known.dictionary.to_pylist()], arrow_type, from_pandas=True).take(known.indices)


def _sheet_batches(content: bytes, sheet: str, schema: StructType, arrow: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows of one sheet: row_number, the declared columns and rejected, as ``arrow`` names and types them."""
    book = zipfile.ZipFile(io.BytesIO(content))
    part = _sheet_part(book, sheet)
    if part is None:
        return
    shared = _shared_strings(book)
    texts = pa.array(shared, pa.string())
    positions: dict[int, int] | None = None
    done = 0
    with book.open(part) as fh:
        for block in _blocks(fh):
            found = None if block is None else _plain_cells(block)
            if found is None:
                break
            number, row, column, is_text, values = found
            if not len(number):
                continue
            filled = pc.not_equal(values, b"").to_numpy(zero_copy_only=False)
            first = 0
            if positions is None:
                header = np.flatnonzero(filled & (row == 0))
                own = [values[i].as_py().decode() for i in header.tolist()]
                own = [shared[int(value)] if text else value for value, text in zip(own, is_text[header].tolist())]
                positions, first = _positions(zip(column[header].tolist(), own), schema), 1

            columns = [pa.nulls(len(number), kind) for kind in arrow.types]
            columns[0] = pa.array(number)
            rejected: dict[int, dict[str, str]] = {}
            for target, col in positions.items():
                parts, place, size = [], np.full(len(number), -1), 0
                for text in (True, False):
                    at = np.flatnonzero(filled & (column == col) & (is_text == text))
                    raw = values.take(pa.array(at)).cast(pa.string())
                    raw = texts.take(raw.cast(pa.int64())) if text else raw
                    parts.append(_converted(raw, text, schema.fields[target].dataType, arrow.types[target + 1]))
                    place[row[at]] = np.arange(size, size + len(at))
                    size += len(at)
                    for i in np.flatnonzero(parts[-1].is_null().to_numpy(zero_copy_only=False)).tolist():
                        rejected.setdefault(int(row[at[i]]), {})[schema.fields[target].name] = raw[i].as_py()
                columns[target + 1] = pa.concat_arrays(parts).take(pa.array(place, mask=place < 0))
            notes = [None] * len(number)
            for i, cells in rejected.items():
                notes[i] = json.dumps(cells)
            columns[-1] = pa.array(notes, pa.string())
            kept = np.any([c.is_valid().to_numpy(zero_copy_only=False) for c in columns[1:]], axis=0)
            kept[:first] = False
            done += len(number)
            yield pa.RecordBatch.from_arrays(columns, schema=arrow).filter(pa.array(kept))
        else:
            return
    for rows in _streamed_rows(book, part, shared, schema, done):
        columns = [pa.array(c, kind, from_pandas=True) for c, kind in zip(zip(*rows), arrow.types)]
        yield pa.RecordBatch.from_arrays(columns, schema=arrow)


def read_workbooks(
    spark: SparkSession, path: str, sheets: Sequence[str], schema: StructType, rejected: str | None = None
) -> DataFrame:
    """Rows of the named sheets of every ``.xlsx`` file under ``path``, in ``schema``, tagged.

    Output columns: file (the workbook's name), sheet, row_number (1-based,
    header is row 1), then the declared columns. Headers match declared
    names ignoring case, spaces and underscores; sheets with other names are
    ignored; empty cells are null, and fully empty rows are skipped. A value
    that does not fit its declared type is null; ``rejected`` names a further
    column for those of a row, as a JSON object of column and value.
    """
    parsed = StructType([*TAGS, *schema.fields, StructField("__rejected", StringType())])
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", True)
        .load(path)
        .select(
            F.element_at(F.split("path", "/"), -1).alias("file"),
            "content",
        )
    )
    own = to_arrow_schema(StructType(parsed.fields[2:]))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, content in zip(batch.column("file"), batch.column("content")):
                for sheet in sheets:
                    for rows in _sheet_batches(content.as_buffer(), sheet, schema, own):
                        tags = [pa.repeat(tag, len(rows)) for tag in (file_name.as_py(), sheet)]
                        yield pa.RecordBatch.from_arrays([*tags, *rows.columns], parsed.names)

    rows = files.mapInArrow(parse, parsed)
    return rows.withColumnRenamed("__rejected", rejected) if rejected else rows.drop("__rejected")


def rejected_cells(rows: DataFrame, rejected: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per value that :func:`read_workbooks` listed in the column ``rejected``: its place, column and text.

    ``keep`` names further columns of its row.
    """
    cells = F.from_json(rejected, "map<string,string>")
    return rows.where(F.col(rejected).isNotNull()).select(*(tag.name for tag in TAGS), F.explode(cells).alias("column_name", "value"), *keep)
