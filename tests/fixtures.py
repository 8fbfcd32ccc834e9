"""Small hand-made inputs: a two-table export of three accounts and its daily closes.

All rows are invented for the tests. The first Buy's transaction type, the Sell's
share count and similar details are changed by individual tests to cover edge cases.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

TXN_SCHEMA = (
    "source_file string, row_seq bigint, exported_at timestamp_ntz, account_number string, "
    "trade_date timestamp_ntz, settlement_date timestamp_ntz, transaction_type string, "
    "transaction_description string, investment_name string, symbol string, shares decimal(18,6), "
    "share_price decimal(12,4), principal_amount decimal(18,2), commissions_fees decimal(18,2), "
    "net_amount decimal(18,2), accrued_interest decimal(18,2), account_type string"
)

QUOTE_SCHEMA = (
    "symbol string, quote_date date, open decimal(12,4), high decimal(12,4), low decimal(12,4), "
    "close decimal(12,4), volume bigint, fetched_at timestamp_ntz"
)

# (account, trade day, settlement day, type, symbol, shares, price, net amount)
G1_ROWS = [
    ("111", "2024-01-04", "2024-01-08", "Buy", "AAA", "10", "100", "-1000"),
    ("111", "2024-01-04", "2024-01-04", "Funds Received", None, "0", "1", "2000"),
    ("111", "2024-01-08", "2024-01-10", "Buy", "AAA", "5", "104", "-520"),
    ("111", "2024-01-08", "2024-01-10", "Sell", "AAA", "-2", "105", "210"),
    ("111", "2024-01-05", "2024-01-09", "Buy", "BBB", "4", "50", "-200"),
    ("111", "2024-01-09", "2024-01-09", "Dividend", "AAA", "0", "1", "53"),
    ("111", "2024-01-09", "2024-01-09", "Reinvestment", "AAA", "0.5", "106", "-53"),
    ("222", "2024-01-05", "2024-01-09", "Buy", "BBB", "10", "50", "-500"),
    ("222", "2024-01-10", "2024-01-12", "Sell", "BBB", "-10", "55", "550"),
    ("333", "2024-01-02", "2024-01-02", "Sweep in", "MMF", "100", "1", "-100"),
]

G1_PRICES = [
    ("AAA", "2024-01-04", "100"),
    ("AAA", "2024-01-05", "102"),
    ("AAA", "2024-01-08", "105"),
    ("AAA", "2024-01-09", "106"),
    ("AAA", "2024-01-10", "110"),
    ("BBB", "2024-01-04", "49"),
    ("BBB", "2024-01-05", "50"),
    ("BBB", "2024-01-08", "52"),
    ("BBB", "2024-01-09", "53"),
    ("BBB", "2024-01-10", "55"),
]


def _ts(day: str | None) -> dt.datetime | None:
    return None if day is None else dt.datetime.fromisoformat(day)


def _dec(text: str | None) -> Decimal | None:
    return None if text is None else Decimal(text)


def export_frame(spark: SparkSession, rows=G1_ROWS, source_file: str = "exports/2024/g1.csv") -> DataFrame:
    out = []
    for seq, (acct, trade, settle, kind, sym, shares, price, net) in enumerate(rows, start=1):
        out.append(
            (
                source_file,
                seq,
                dt.datetime(2025, 1, 15, 8, 0),
                acct,
                _ts(trade),
                _ts(settle),
                kind,
                "made-up line",
                None if sym is None else f"Fund {sym}",
                sym,
                _dec(shares),
                _dec(price),
                _dec(net),
                Decimal("0"),
                _dec(net),
                Decimal("0"),
                "CASH",
            )
        )
    return spark.createDataFrame(out, TXN_SCHEMA)


def quote_frame(spark: SparkSession, rows=G1_PRICES) -> DataFrame:
    out = []
    for sym, day, close in rows:
        d = dt.date.fromisoformat(day)
        c = _dec(close)
        out.append((sym, d, c, c, c, c, 1000, dt.datetime.combine(d + dt.timedelta(days=1), dt.time(6))))
    return spark.createDataFrame(out, QUOTE_SCHEMA)


def request_frame(spark: SparkSession, rows) -> DataFrame:
    """rows: (request_id, account_number, start, end)."""
    out = [
        (rid, acct, dt.date.fromisoformat(s), None if e is None else dt.date.fromisoformat(e), dt.datetime(2025, 2, 1))
        for rid, acct, s, e in rows
    ]
    return spark.createDataFrame(
        out, "request_id bigint, account_number string, start_date date, end_date date, requested_at timestamp_ntz"
    )
