"""Transactions exported in several files count once, from raw files to the history."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fixtures import G1_PRICES, quote_frame
from ledgerlens.operators.attribution import index_equivalent_value
from ledgerlens.plans import jobs
from ledgerlens.session import work_folder
from pyspark.sql import functions as F

HEADER = "Account Number,Trade Date,Settlement Date,Transaction Type,Symbol,Shares,Share Price,Net Amount,"


def test_history_from_overlapping_raw_files(spark):
    # Made-up exports: the purchase stands in two files, one line has no account, one file no table.
    bought = "111,2024-01-04,2024-01-08,Buy,AAA,10,100,-1000,\n"
    more = "111,2024-01-05,2024-01-09,Buy,AAA,1,102,-102,\n,2024-01-05,2024-01-09,Buy,AAA,7,102,-714,\n"
    files = [("one.csv", f"{HEADER}\n{bought}"), ("two.csv", f"{HEADER}\n{bought}{more}"), ("bad.csv", "nothing here\n")]
    folder = work_folder(spark, "overlapping-files")
    rows = [(name, dt.datetime(2025, 1, 2), body) for name, body in files]
    spark.createDataFrame(rows, "file_name string, received_at timestamp_ntz, body string").write.parquet(f"{folder}/export_files.parquet")
    quote_frame(spark, G1_PRICES).write.parquet(f"{folder}/daily_quotes.parquet")
    found = {(r.account, r.date.day, r.metric): r.amount for r in jobs.portfolio_from_export_files(spark, folder).collect()}
    values = {4: (1000, 1000), 5: (1122, 1102)}
    expected = {}
    for day, (value, basis) in values.items():
        for metric, amount in (("daily_market_value", value), ("daily_cost_basis", basis), ("profit", value - basis)):
            expected["account1", day, metric] = Decimal(amount)
    assert found == expected


def test_index_value_carries_closes_forward(spark):
    day = lambda d: dt.date(2024, 1, d)
    wide = [("a", day(2), Decimal(90), Decimal(100)), ("a", day(5), Decimal(90), Decimal(60)), ("b", day(1), Decimal(5), Decimal(5)), ("b", day(2), Decimal(5), Decimal(5))]
    history = spark.createDataFrame(wide, "account string, date date, daily_market_value decimal(38,10), daily_cost_basis decimal(38,10)")
    closes = spark.createDataFrame([("F", day(2), Decimal(10)), ("F", day(4), Decimal(20))], "stock string, date date, price_close decimal(12,4)")
    found = index_equivalent_value(history, closes, F.lit(day(5)), "F").orderBy("account", "date").collect()
    # 10 shares at 10, then 40 taken out at the close of the day before, 20.
    assert [r.index_value for r in found] == [100.0, 160.0, None, None]
