"""Reports on a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from fixtures import export_frame, quote_frame
from ledgerlens.operators import  returns
from ledgerlens.operators.holdings import calendar_bounds, holding_intervals
from ledgerlens.operators.ledger import ledger_rows
from ledgerlens.operators.valuation import stored_prices

day = dt.date.fromisoformat


def history(spark, *values, account="a", start="2024-01-01"):
    """An account's daily value and basis from one day on."""
    rows = [(account, day(start) + dt.timedelta(days=i), Decimal(v), Decimal(b)) for i, (v, b) in enumerate(values)]
    return spark.createDataFrame(rows, "account string, date date, daily_market_value decimal(38,10), daily_cost_basis decimal(38,10)")


@pytest.fixture(scope="module")
def held(spark):
    """Intervals, closes, bounds and securities of the worked example of three accounts."""
    ledger = ledger_rows(export_frame(spark))
    bounds = calendar_bounds(ledger)
    securities = spark.createDataFrame([("AAA", "Fund AAA", "Stock", day("2024-01-04"), None), ("BBB", "Fund BBB", "Bond", day("2024-01-04"), None)],
                                       "symbol string, investment_name string, security_type string, listed_on date, delisted_on date")
    return holding_intervals(ledger, bounds), stored_prices(quote_frame(spark)), bounds, securities


def test_drawdown_is_the_deepest_fall_from_a_peak(spark):
    # 100 to 80 is a fifth; 130 to 65 is a half, though 70 and 65 follow a higher low.
    wide = history(spark, *[(v, 50) for v in (100, 80, 130, 70, 65, 129)])
    assert [tuple(r) for r in returns.account_drawdown(wide).collect()] == [("a", 0.5, day("2024-01-03"), day("2024-01-05"))]


def test_time_weighted_return_leaves_deposits_out(spark):
    # 100 grows to 110; 50 are paid in; 160 shrink to 144: 1.1 * 0.9 - 1.
    wide = history(spark, (100, 100), (110, 100), (160, 150), (144, 150))
    request = spark.createDataFrame([(1, "a", day("2024-01-01"), day("2024-12-31"))], "request_id bigint, account string, start_date date, end_date date")
    found = returns.time_weighted_returns(wide, request).first()
    assert found.days_used == 4 and found.twr == pytest.approx(1.1 * 0.9 - 1)
