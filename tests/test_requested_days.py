"""Reports about requested periods value only what their requests ask for."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from ledgerlens.operators.holdings import requested_intervals
from ledgerlens.operators.returns import period_rows
from ledgerlens.plans import jobs
from rowsets import as_multiset

KINDS = "account string, stock string, valid_from date, valid_to date, count decimal(18,6), cost_basis decimal(18,2)"
day = lambda n: dt.date(2024, 1, n)


def test_only_requested_accounts_and_days_are_kept(spark):
    # Made-up holdings: account b has no request, and a's last interval begins after its last requested day.
    rows = [("a", "s", day(1), day(9)), ("a", "s", day(10), day(20)), ("a", "t", day(21), day(30)), ("b", "s", day(1), day(30))]
    intervals = spark.createDataFrame([(*row, Decimal(1), Decimal(1)) for row in rows], KINDS)
    requests = spark.createDataFrame([("a", day(5), day(6)), ("a", day(8), day(12))], "account string, start_date date, end_date date")
    found = requested_intervals(intervals, requests).select("account", "stock", "valid_from", "valid_to").collect()
    assert sorted(map(tuple, found)) == [("a", "s", day(5), day(9)), ("a", "s", day(10), day(12))]


def test_requested_history_is_the_whole_history_on_requested_days(spark, small_folder):
    wide, requests = jobs._requested_history(spark, small_folder)
    whole = jobs.portfolio_history_wide(spark, small_folder)
    assert as_multiset(period_rows(wide, requests).collect()) == as_multiset(period_rows(whole, requests).collect())
    asked = requests.groupBy("account").agg(F.min("start_date").alias("a"), F.max("end_date").alias("z"))
    assert wide.join(asked, "account", "left").where("a is null or date not between a and z").isEmpty()
