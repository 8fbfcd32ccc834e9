"""Sums per account are made where the account's holdings are, and are exact for any amount."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal, localcontext

import pyarrow as pa
import pytest

from ledgerlens.operators import valuation
from ledgerlens.operators.valuation import account_daily_totals, daily_totals, history_from_intervals, value_intervals
from ledgerlens.plans import jobs

DAY = dt.date(2024, 1, 1)


@pytest.fixture()
def holdings(spark):
    """Made-up intervals and closes, with gaps between the closes and amounts of any size."""
    amounts = [("0.000001", "0.01"), ("-3.5", "-120.07"), ("999999999999.999999", "9999999999999999.99"), ("-1048576.000001", "-1073741824.01")]
    rows = [
        (f"a{i % 3}", f"s{i}", DAY + dt.timedelta(i), DAY + dt.timedelta(i + 9), Decimal(count), Decimal(basis))
        for i, (count, basis) in enumerate(amounts * 2)
    ]
    closes = [
        (f"s{i}", DAY + dt.timedelta(day), Decimal("99999999.9999") if i == 2 else Decimal(i * 7 + day + 1) / 16)
        for i in range(8) for day in range(0, 20, i + 1)
    ]
    kinds = "account string, stock string, valid_from date, valid_to date, count decimal(18,6), cost_basis decimal(18,2)"
    return spark.createDataFrame(rows, kinds), spark.createDataFrame(closes, "stock string, date date, price_close decimal(12,4)"), rows, closes


def test_totals_equal_a_plain_sum(holdings):
    intervals, prices, rows, closes = holdings
    expected: dict = {}
    with localcontext(prec=60):
        for account, stock, start, end, count, basis in rows:
            for _, day, close in (c for c in closes if c[0] == stock and start <= c[1] <= end):
                value, cost, n = expected.get((account, day), (0, 0, 0))
                expected[account, day] = value + count * close, cost + basis, n + 1
    found = {(r.account, r.date): (r.daily_market_value, r.daily_cost_basis, r.holdings) for r in daily_totals(intervals, prices, ["account"], ["account"]).collect()}
    assert found == expected
    assert {(r.account, r.date): tuple(r)[2:] for r in account_daily_totals(value_intervals(intervals, prices)).collect()} == expected


def test_days_are_not_shuffled(spark, holdings):
    intervals, prices, *_ = holdings
    for days in (history_from_intervals(intervals, prices), account_daily_totals(value_intervals(intervals, prices, by=["account"]))):
        plan = days._jdf.queryExecution().executedPlan().toString()
        assert "Generate posexplode" in plan
        assert "Exchange" not in plan[: plan.index("Generate posexplode")]


def test_holdings_are_summed_without_a_row_for_each_day(holdings):
    intervals, prices, *_ = holdings
    plan = daily_totals(intervals, prices, ["account"], ["account"])._jdf.queryExecution().executedPlan().toString()
    assert "_close" in plan and "explode(_close" not in plan and "explode_outer(_close" not in plan


def test_many_intervals_of_one_account_add_up():
    n, day = 2 * valuation.STRIDE + 5, (DAY - dt.date(1970, 1, 1)).days
    first = pa.array([day + i % 3 for i in range(n)], pa.int32()).cast(pa.date32())
    closes = pa.array([[i, None, -(2**39)] for i in range(n)], pa.list_(pa.int64()))
    amounts = [(-1) ** i * (10**17 + i) for i in range(n)]
    found = valuation._sums_by_day.func(first, closes, pa.array(amounts), pa.array(amounts)).reshape(-1, len(valuation.DAY_FIELDS)).tolist()
    expected: dict = {}
    for i, amount in enumerate(amounts):
        for at, close in ((day + i % 3, i), (day + i % 3 + 2, -(2**39))):
            value, basis, held = expected.get(at, (0, 0, 0))
            expected[at] = value + amount * close, basis + amount, held + 1
    whole = lambda low, high: low + (high << valuation.LOW)
    assert {at: (whole(*row[:2]), whole(*row[2:]), held) for at, held, *row in found} == expected


def test_days_of_holdings_are_dealt_to_more_tasks_than_those_of_accounts(spark):
    # Made-up ledger: one account holds 1,000 stocks for 10,000 days.
    rows = spark.range(1000).selectExpr("'a' as account", "concat('s', id) as symbol", "date_add(date'1990-01-01', if(id = 0, 0, 9999)) as trade_date")
    assert valuation.tasks_for_days(rows) is None
    assert valuation.tasks_for_days(rows, ["account", "symbol"]) == pytest.approx(20, abs=4)


def test_accounts_are_valued_once_for_percentiles(spark, small_folder):
    plan = jobs.approx_value_percentiles(spark, small_folder)._jdf.queryExecution().toString()
    assert "FileScan parquet" in plan and "_sums_by_day" not in plan
