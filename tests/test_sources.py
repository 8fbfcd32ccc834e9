"""Raw export parsing against a plain CSV reader, and the stores' rerun safety."""

from __future__ import annotations

import csv
import datetime as dt
import decimal
import io
import re

from pyspark.sql import functions as F

from fixtures import export_frame, quote_frame
from ledgerlens.session import work_folder
from ledgerlens.sources import tables
from ledgerlens.sources.csv_exports import TRANSACTION_COLUMNS, parse_export_files
from ledgerlens.sources.stores import LedgerStore, PriceStore, publish_table, read_published
from rowsets import as_multiset

# A made-up export with a byte-order mark, CRLF line ends, a quoted cell holding a
# comma, doubled quotes and a line break, a US-style date, an empty net amount and a
# line with one cell too many.
MADE_UP_EXPORT = (
    "\ufeffAccount Number,Investment Name,Symbol,Shares,Share Price,Total Value,\r\n"
    "10000001,Fund AAA,AAA,1.000,10.00,10.00,\r\n"
    "\r\n"
    "Account Number,Trade Date,Settlement Date,Transaction Type,Transaction Description,Investment Name,"
    "Symbol,Shares,Share Price,Principal Amount,Commissions and Fees,Net Amount,Accrued Interest,Account Type,\r\n"
    '10000001,2024-01-04,2024-01-08,Buy,"Buy, ""first""\r\nlot",Fund AAA,AAA,10.000,100.00,-1000.00,0.00,-1000.00,0.00,CASH,\r\n'
    "10000001,01/05/2024,01/09/2024,Sell,Sell,Fund AAA,AAA,-2.000,105.00,210.00,0.00,,0.00,CASH,\r\n"
    "10000001,2024-01-06,2024-01-09,Sell,Sell,Fund AAA,AAA,-2.000,105.00,210.00,0.00,210.00,0.00,CASH,extra,\r\n"
)

NO_HEADER_EXPORT = "Account Number,Investment Name,Symbol,Shares,Share Price,Total Value,\n1,Fund A,A,1,1,1,\n"


def _files(spark, bodies):
    rows = [(name, dt.datetime(2024, 2, 1), body) for name, body in bodies]
    return spark.createDataFrame(rows, "file_name string, received_at timestamp_ntz, body string")


def _reference_parse(name: str, body: str):
    """Plain csv-module reading of one export, as the expected rows."""
    records = list(csv.reader(io.StringIO(body.lstrip("\ufeff"), newline="")))
    headers = [i for i, c in enumerate(records) if len(c) > 1 and c[0].strip() == "Account Number" and c[1].strip() == "Trade Date"]
    if len(headers) != 1:
        return []
    names = [re.sub(r"[^a-z0-9]+", "_", h.strip().lower()) for h in records[headers[0]][:-1]]
    out = []
    for i in range(headers[0] + 1, len(records)):
        cells = records[i]
        if not cells or (len(cells) == 1 and not cells[0].strip()):
            continue
        cells = cells[:-1] if cells[-1] == "" else cells
        if len(cells) != len(names):
            continue
        values = dict(zip(names, (c.strip() for c in cells)))
        row = [name, i + 1]
        for col, dtype in TRANSACTION_COLUMNS:
            v = values.get(col) or None
            if v is not None and dtype == "date":
                for fmt in ("%Y-%m-%d", "%m/%d/%Y"):
                    try:
                        v = dt.datetime.strptime(v, fmt).date()
                        break
                    except ValueError:
                        continue
            elif v is not None and dtype != "string":
                v = decimal.Decimal(v)
            row.append(v)
        out.append(tuple(row))
    return out


def test_made_up_export_parses_like_a_csv_reader(spark):
    files = _files(spark, [("inbox/a.csv", MADE_UP_EXPORT), ("inbox/b.csv", NO_HEADER_EXPORT)])
    parsed = parse_export_files(files)
    got = parsed.rows.collect()
    assert as_multiset(got) == as_multiset(_reference_parse("inbox/a.csv", MADE_UP_EXPORT))
    assert {r.transaction_description for r in got} >= {'Buy, "first"\r\nlot'}
    assert [(r.source_file, r.reason) for r in parsed.bad_files.collect()] == [("inbox/b.csv", "no_transaction_header")]
    assert [r.row_seq for r in parsed.bad_records.collect()] == [7]


def test_given_exports_parse_like_a_csv_reader(spark, small_folder):
    files = tables.export_files(spark, small_folder)
    expected = []
    for r in files.collect():
        expected += _reference_parse(r.file_name, r.body)
    assert as_multiset(parse_export_files(files).rows.collect()) == as_multiset(expected)


def test_price_store_rerun_adds_nothing(spark):
    store = PriceStore(spark, work_folder(spark, "test-prices"))
    quotes = quote_frame(spark)
    store.load(quotes)
    first = sorted(store.read().collect())
    store.load(quotes)
    assert sorted(store.read().collect()) == first
    assert len(first) == 10


def test_price_store_keeps_first_fetch(spark):
    store = PriceStore(spark, work_folder(spark, "test-prices-late"))
    quotes = quote_frame(spark, [("AAA", "2024-01-04", "100")])
    store.load(quotes)
    late = quotes.withColumn("close", F.lit(101).cast("decimal(12,4)")).withColumn(
        "fetched_at", F.col("fetched_at") + F.expr("INTERVAL 2 DAYS")
    )
    store.load(late)
    assert [float(r.price_close) for r in store.read().collect()] == [100.0]


def test_ledger_store_restart_does_not_double(spark):
    txn = export_frame(spark)
    store = LedgerStore(spark, work_folder(spark, "test-ledger"))
    store.merge(txn.where(F.col("row_seq") <= 5))
    store.merge(txn.where(F.col("row_seq") > 3))
    store.merge(txn.where(F.col("row_seq") > 3))
    merged = store.read()
    assert merged.count() == txn.count()
    assert merged.select("source_file", "row_seq").distinct().count() == txn.count()
    assert store.loaded_files().select("batch").distinct().count() == 3


def test_published_table_is_replaced_whole(spark):
    root = work_folder(spark, "test-publish")
    publish_table(spark.range(3), root, "t")
    publish_table(spark.range(5), root, "t")
    assert read_published(spark, root, "t").count() == 5


def test_holdings_section_is_read_up_to_the_blank_line(spark):
    from ledgerlens.sources.csv_exports import parse_holdings_sections

    rows = parse_holdings_sections(_files(spark, [("inbox/a.csv", MADE_UP_EXPORT)])).collect()
    assert [(r.row_seq, r.account_number, r.symbol, float(r.shares)) for r in rows] == [(2, "10000001", "AAA", 1.0)]


def test_reconciliation_statuses(spark):
    from ledgerlens.operators.ledger import clean_ledger
    from ledgerlens.operators.reconciliation import export_holdings_reconciliation

    # Made-up holdings lists: AAA matches the ledger on 2024-01-10, BBB does not, CCC is unknown.
    holdings = spark.createDataFrame(
        [
            ("f1", dt.date(2024, 1, 10), 1, "111", "Fund AAA", "AAA", decimal.Decimal("13.5"), None, None),
            ("f1", dt.date(2024, 1, 10), 2, "111", "Fund BBB", "BBB", decimal.Decimal("5"), None, None),
            ("f1", dt.date(2024, 1, 10), 3, "111", "Fund CCC", "CCC", decimal.Decimal("1"), None, None),
        ],
        "source_file string, received_on date, row_seq long, account_number string, investment_name string, "
        "symbol string, shares decimal(18,6), share_price decimal(12,4), total_value decimal(18,2)",
    )
    out = {r.symbol: r.status for r in export_holdings_reconciliation(holdings, clean_ledger(export_frame(spark))).collect()}
    assert out == {"AAA": "match", "BBB": "mismatch", "CCC": "not_in_ledger"}
