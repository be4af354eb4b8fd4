"""Delimited-text and workbook ingestion on small files built here."""

from __future__ import annotations

import datetime as dt
import os
import zipfile

from tally.plans import hotel
from tally.sources.schemas import RETAIL_LINES
from tally.sources.workbooks import read_workbooks


def test_unparseable_values_are_reported(spark, scratch_dir):
    # Made-up CSV rows for the test: one bad integer and one bad date.
    header = ",".join(f.name for f in hotel.HOTEL_BOOKINGS.fields)
    good = "City Hotel,0,10,2016,July,27,1,0,2,2,NA,0,BB,PRT,Online TA,TA/TO,0,0,0,A,A,0,No Deposit,9,,0,Transient,99.5,0,1,Check-Out,2016-07-03"
    bad = "Resort Hotel,1,x12,2016,July,27,1,0,2,2,0,0,BB, PRT ,Online TA,TA/TO,0,0,0,A,A,0,No Deposit,NULL,N/A,0,Transient,80.0,0,1,Canceled,2016-13-01"
    path = f"{scratch_dir}/in"
    os.makedirs(path)
    with open(f"{path}/part.csv", "w") as fh:
        fh.write("\n".join([header, good, bad]) + "\n")
    out = hotel.ingest_csv(spark, path, out=f"{scratch_dir}/out")
    rows = out.collect()
    assert len(rows) == 2
    by_hotel = {r["hotel"]: r for r in rows}
    assert by_hotel["City Hotel"]["children"] is None and by_hotel["City Hotel"]["company"] is None
    assert by_hotel["Resort Hotel"]["lead_time"] is None
    assert by_hotel["Resort Hotel"]["country"] == " PRT "
    rejects = spark.read.parquet(f"{scratch_dir}/out/csv_rejects")
    assert sorted((r["column_name"], r["value"]) for r in rejects.collect()) == [
        ("lead_time", "x12"),
        ("reservation_status_date", "2016-13-01"),
    ]


def _tiny_workbook(path: str) -> None:
    """A made-up two-sheet workbook: inline strings, an absolute sheet target, a skipped cell."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

    def text(ref: str, value: str) -> str:
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{value}</t></is></c>'

    lines = (
        f'<worksheet {ns}><sheetData>'
        f'<row r="1">{text("A1", "Invoice")}{text("B1", "Quantity")}{text("C1", "Invoice Date")}'
        f'{text("D1", "Price")}{text("E1", "Customer_ID")}</row>'
        f'<row r="3">{text("A3", "C1 ")}<c r="B3"><v>-2</v></c><c r="C3"><v>40513.5</v></c>'
        f'<c r="E3"><v>12000</v></c></row>'
        f"</sheetData></worksheet>"
    )
    other = f'<worksheet {ns}><sheetData><row r="1">{text("A1", "Invoice")}</row>' \
            f'<row r="2">{text("A2", "ignored")}</row></sheetData></worksheet>'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr(
            "xl/workbook.xml",
            f'<workbook {ns} xmlns:r="{rel_ns}"><sheets><sheet name="Other" sheetId="1" r:id="rA"/>'
            '<sheet name="Lines" sheetId="2" r:id="rB"/></sheets></workbook>',
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f'<Relationship Id="rA" Type="{rel_ns}/worksheet" Target="worksheets/other.xml"/>'
            f'<Relationship Id="rB" Type="{rel_ns}/worksheet" Target="/xl/worksheets/lines.xml"/>'
            "</Relationships>",
        )
        z.writestr("xl/worksheets/lines.xml", lines)
        z.writestr("xl/worksheets/other.xml", other)


def test_workbook_reader_types_cells_by_declared_schema(spark, scratch_dir):
    folder = f"{scratch_dir}/books"
    os.makedirs(folder)
    _tiny_workbook(f"{folder}/tiny.xlsx")
    rows = read_workbooks(spark, folder, ["Lines"], RETAIL_LINES).collect()
    assert len(rows) == 1
    row = rows[0]
    assert (row["file"], row["sheet"], row["row_number"]) == ("tiny.xlsx", "Lines", 3)
    assert (row["invoice"], row["quantity"], row["customer_id"]) == ("C1 ", -2, 12000)
    assert row["invoice_date"] == dt.datetime(2010, 12, 1, 12, 0)
    assert row["price"] is None and row["description"] is None
