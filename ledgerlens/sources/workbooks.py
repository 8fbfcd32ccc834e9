"""Bulk ingest of spreadsheet (.xlsx) exports into the typed transaction rows.

A workbook is a zip of XML parts, given as a table's binary column or as files that
Spark's ``binaryFile`` source reads. Each task unzips its workbooks and reads the first
sheet's cells in an Arrow-batched ``mapInPandas`` step, since Spark has no unzip function.
From there the sheet is an array of records, each an array of cell texts, and the
same rules as the CSV ingest apply inside the JVM: exactly one transaction header,
one row per later non-blank record, names taken from the header, trimmed cells, and
typed values. A sheet leaves blank cells out, so no row is refused for its cell count.
Date cells hold a number of days, counted from 1899-12-30 or, where the workbook says
so, from 1904-01-01.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import sys
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator
from decimal import Decimal, InvalidOperation

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.csv_exports import (
    cell_named,
    DATE_FORMATS,
    TRANSACTION_COLUMNS,
    ParsedExports,
    _header_name,
)

# These functions run in Python workers. Shipping the module by value lets executors
# run them without this package installed where they start.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHEET_SCHEMA = "source_file string, records array<array<string>>, day_zero date, error string"

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_PKG_NS = {"r": "http://schemas.openxmlformats.org/package/2006/relationships"}
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")
SERIAL_EPOCH = dt.date(1899, 12, 30)
SERIAL_EPOCH_1904 = dt.date(1904, 1, 1)


def _column_index(letters: str) -> int:
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def _first_sheet_path(archive: zipfile.ZipFile) -> str:
    workbook = ET.fromstring(archive.read("xl/workbook.xml"))
    first = workbook.find("m:sheets/m:sheet", _NS)
    rels = ET.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    target = {r.get("Id"): r.get("Target") for r in rels.findall("r:Relationship", _PKG_NS)}[first.get(_REL_NS)]
    target = target.lstrip("/")
    return target if target.startswith("xl/") else f"xl/{target}"


def _shared_strings(archive: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in archive.namelist():
        return []
    root = ET.fromstring(archive.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in root.findall("m:si", _NS)]


def day_zero(content: bytes) -> dt.date:
    """The day from which the workbook counts its dates."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        settings = ET.fromstring(archive.read("xl/workbook.xml")).find("m:workbookPr", _NS)
    from_1904 = settings is not None and settings.get("date1904", "0").lower() in ("1", "true")
    return SERIAL_EPOCH_1904 if from_1904 else SERIAL_EPOCH


def _plain_number(text: str) -> str:
    """A stored number without exponent or empty fraction, so that 1.0000001E7 reads 10000001."""
    try:
        number = Decimal(text)
        whole = number.to_integral_value()
        return format(whole if whole == number else number, "f")
    except InvalidOperation:
        return text


def sheet_records(content: bytes) -> list[list[str]]:
    """Cell texts of the first sheet, one list per spreadsheet row, empty rows kept."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        strings = _shared_strings(archive)
        sheet = ET.fromstring(archive.read(_first_sheet_path(archive)))
    records: list[list[str]] = []
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        number = int(row.get("r", len(records) + 1))
        while len(records) < number - 1:
            records.append([])
        cells: dict[int, str] = {}
        for cell in row.findall("m:c", _NS):
            ref = _CELL_REF.match(cell.get("r", ""))
            col = _column_index(ref.group(1)) if ref else len(cells)
            kind = cell.get("t")
            if kind == "inlineStr":
                text = "".join(t.text or "" for t in cell.iter(f"{{{_NS['m']}}}t"))
            else:
                value = cell.find("m:v", _NS)
                text = "" if value is None or value.text is None else value.text
                if kind == "s" and text:
                    text = strings[int(text)]
                elif kind == "d":
                    text = text[:10]
                elif kind in (None, "n") and not text.isdigit():
                    text = _plain_number(text)
            cells[col] = text
        width = max(cells) + 1 if cells else 0
        records.append([cells.get(i, "") for i in range(width)])
    return records


def _unzip_sheets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for name, content in zip(batch["file_name"], batch["content"]):
            # Damage can show anywhere from the zip's directory to a single cell, and must not end the job.
            try:
                row = (name, sheet_records(content), day_zero(content), None)
            except Exception as err:
                row = (name, None, None, f"{type(err).__name__}: {err}")
            yield pd.DataFrame([row], columns=["source_file", "records", "day_zero", "error"])


def unzip_workbooks(workbooks: DataFrame) -> DataFrame:
    """The first sheet of each workbook (columns file_name, content); unreadable ones carry an error."""
    return workbooks.select("file_name", "content").mapInPandas(_unzip_sheets, SHEET_SCHEMA)


def read_workbooks(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """The first sheet of each workbook file in ``folder``; unreadable ones carry an error."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    return unzip_workbooks(files.withColumnRenamed("path", "file_name"))


def _typed_cell(value: Column, dtype, first_day: Column) -> Column:
    text = F.when(F.trim(value) != "", F.trim(value))
    if dtype == "string":
        return text
    if dtype == "date":
        serial = F.date_add(first_day, text.try_cast("double").cast("int"))
        parsed = F.coalesce(*[F.try_to_date(text, fmt) for fmt in DATE_FORMATS])
        return F.when(text.rlike(r"^\d+(\.\d+)?$"), serial).otherwise(parsed)
    return text.try_cast(dtype)


def parse_workbook_records(sheets: DataFrame) -> ParsedExports:
    """Typed rows from sheets of cell records, and the files without exactly one transaction header.

    Sheets without a day_zero count their dates from 1899-12-30.
    """
    first_day = F.col("day_zero") if "day_zero" in sheets.columns else F.lit(SERIAL_EPOCH)
    trimmed = sheets.select(
        "source_file",
        first_day.alias("_day_zero"),
        "error",
        F.transform("records", lambda rec: F.transform(rec, lambda c: F.trim(c))).alias("_records"),
    )
    trimmed = trimmed.select(
        "source_file",
        "_day_zero",
        "error",
        "_records",
        F.filter(
            F.transform(
                "_records",
                lambda rec, i: F.when(
                    (F.get(rec, 0) == "Account Number") & (F.get(rec, 1) == "Trade Date"), i + 1
                ),
            ),
            lambda at: at.isNotNull(),
        ).alias("_headers"),
    )
    unreadable = F.col("error").isNotNull()
    bad_files = trimmed.where(unreadable | (F.size("_headers") != 1)).select(
        "source_file",
        F.when(unreadable, F.lit("unreadable_workbook"))
        .when(F.size("_headers") == 0, F.lit("no_transaction_header"))
        .otherwise(F.lit("several_transaction_headers"))
        .alias("reason"),
        F.coalesce(F.size("_headers"), F.lit(0)).cast("long").alias("header_count"),
    )
    good = trimmed.where(~unreadable & (F.size("_headers") == 1)).select(
        "source_file", "_day_zero", "_records", F.get(F.col("_headers"), 0).alias("_header_at")
    )

    def drop_trailing_blanks(rec: Column) -> Column:
        last = F.array_max(
            F.filter(F.transform(rec, lambda c, i: F.when(c != "", i + 1)), lambda x: x.isNotNull())
        )
        return F.slice(rec, 1, F.coalesce(last, F.lit(0)))

    good = good.select(
        "source_file",
        "_day_zero",
        "_header_at",
        F.transform(drop_trailing_blanks(F.get(F.col("_records"), F.col("_header_at") - 1)), _header_name).alias(
            "_names"
        ),
        F.slice("_records", F.col("_header_at") + 1, F.size("_records")).alias("_body"),
    )
    records = good.select(
        "source_file",
        "_day_zero",
        "_header_at",
        "_names",
        F.posexplode(F.transform("_body", drop_trailing_blanks)).alias("_pos", "_cells"),
    ).where(F.size("_cells") > 0)
    records = records.select(
        "source_file",
        "_day_zero",
        (F.col("_header_at") + F.col("_pos") + 1).cast("long").alias("row_seq"),
        "_names",
        "_cells",
    )
    rows = records.select(
        "source_file",
        "row_seq",
        *[
            _typed_cell(cell_named(F.col("_names"), F.col("_cells"), name), dtype, F.col("_day_zero")).alias(name)
            for name, dtype in TRANSACTION_COLUMNS
        ],
    )
    return ParsedExports(rows=rows, bad_files=bad_files)


def ingest_workbook_exports(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> ParsedExports:
    """Read every workbook in ``folder`` and parse its transaction table."""
    return parse_workbook_records(read_workbooks(spark, folder, pattern))
