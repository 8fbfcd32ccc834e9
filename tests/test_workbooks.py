"""The workbook reader on a tiny workbook built here, and its typing of serial dates."""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from decimal import Decimal

from ledgerlens.plans import jobs
from ledgerlens.sources.workbooks import parse_workbook_records, sheet_records

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELS = "http://schemas.openxmlformats.org/package/2006/relationships"
_OFFICE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _tiny_workbook(settings: str = "", account: str = "") -> bytes:
    """A made-up export: a holdings row, a header with shared strings, one trade with a serial date."""
    shared = ["Account Number", "Trade Date", "Transaction Type", "Symbol", "Shares", "Net Amount", "Buy"]
    sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
    account = account or '<c r="A4" t="inlineStr"><is><t> 10000001 </t></is></c>'
    sheet = (
        f'<worksheet xmlns="{_MAIN}"><sheetData>'
        '<row r="1"><c r="A1" t="inlineStr"><is><t>Account Number</t></is></c>'
        '<c r="B1" t="inlineStr"><is><t>Symbol</t></is></c></row>'
        '<row r="3">' + "".join(f'<c r="{chr(65 + i)}3" t="s"><v>{i}</v></c>' for i in range(6)) + "</row>"
        f'<row r="4">{account}<c r="B4"><v>45295</v></c>'
        '<c r="C4" t="s"><v>6</v></c><c r="D4" t="inlineStr"><is><t>AAA</t></is></c>'
        '<c r="E4"><v>10.5</v></c><c r="F4"><v>-1050</v></c></row>'
        "</sheetData></worksheet>"
    )
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{_MAIN}" xmlns:r="{_OFFICE}">{settings}<sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>',
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="{_RELS}"><Relationship Id="rId1" Type="{_OFFICE}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>',
        )
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{_MAIN}">{sst}</sst>')
    return out.getvalue()


def test_sheet_records_keep_row_numbers():
    records = sheet_records(_tiny_workbook())
    assert records[1] == []
    assert records[2][:2] == ["Account Number", "Trade Date"]
    assert records[3][1] == "45295"


def test_workbook_rows_are_typed(spark):
    sheets = spark.createDataFrame(
        [("book.xlsx", sheet_records(_tiny_workbook()), None)], "source_file string, records array<array<string>>, error string"
    )
    parsed = parse_workbook_records(sheets)
    row = parsed.rows.collect()[0]
    assert (row.row_seq, row.account_number, row.trade_date, row.transaction_type) == (4, "10000001", dt.date(2024, 1, 4), "Buy")
    assert (row.shares, row.net_amount) == (Decimal("10.5"), Decimal("-1050"))
    assert parsed.bad_files.count() == 0


def test_workbook_table_is_read_whole(spark, tmp_path):
    """Made-up workbooks: both date systems, an account number stored as a number, and a file cut off."""
    old = _tiny_workbook(account='<c r="A4"><v>1.0000001E7</v></c>')
    books = [("a.xlsx", old), ("b.xlsx", _tiny_workbook('<workbookPr date1904="1"/>')), ("c.xlsx", old[:300])]
    spark.createDataFrame(books, "file_name string, content binary").write.parquet(f"{tmp_path}/export_workbooks.parquet")
    rows = jobs.ingest_workbook_exports(spark, str(tmp_path))
    assert {(r.source_file, r.account_number, r.trade_date) for r in rows.collect()} == {
        ("a.xlsx", "10000001", dt.date(2024, 1, 4)),
        ("b.xlsx", "10000001", dt.date(2028, 1, 5)),
    }
    written = rows.inputFiles()[0].rsplit("/transactions/", 1)[0]
    bad = spark.read.parquet(f"{written}/quarantined_files").collect()
    assert [(r.source_file, r.reason) for r in bad] == [("c.xlsx", "unreadable_workbook")]


def test_workbook_rows_are_kept_at_any_width(spark):
    header = ["Account Number", "Trade Date", "Symbol"]
    records = [header, ["1", "2024-01-04"], ["2", "01/05/2024", "AAA", "", "beyond the header"]]
    sheets = spark.createDataFrame([("book.xlsx", records, None)], "source_file string, records array<array<string>>, error string")
    rows = parse_workbook_records(sheets).rows.select("row_seq", "account_number", "trade_date", "symbol").collect()
    assert {tuple(r) for r in rows} == {(2, "1", dt.date(2024, 1, 4), None), (3, "2", dt.date(2024, 1, 5), "AAA")}
