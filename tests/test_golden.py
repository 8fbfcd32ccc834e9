"""The worked example: seven ledger rows, 21 holding days, eight history days, four returns."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fixtures import export_frame, quote_frame, request_frame
from ledgerlens.operators.holdings import daily_holdings
from ledgerlens.operators.ledger import account_labels, clean_ledger
from ledgerlens.operators.ranking import top_holdings
from ledgerlens.operators.returns import modified_dietz_returns, requests_for_accounts
from ledgerlens.operators.valuation import (
    portfolio_history,
    portfolio_history_wide,
    stored_prices,
    valued_holdings,
)


@pytest.fixture(scope="module")
def g1(spark):
    txn = export_frame(spark)
    ledger = clean_ledger(txn)
    prices = stored_prices(quote_frame(spark))
    valued = valued_holdings(ledger, prices)
    wide = portfolio_history_wide(valued)
    return {"txn": txn, "ledger": ledger, "prices": prices, "valued": valued, "wide": wide}


def test_labels_follow_account_order(g1):
    rows = {r.account_number: r.account for r in account_labels(g1["txn"]).collect()}
    assert rows == {"111": "account1", "222": "account2", "333": "account3"}


def test_clean_ledger_rows(g1):
    got = sorted(
        (r.account, r.symbol, str(r.trade_date), r.net_amount, r.share_sum, r.share_cumulative_cost_basis)
        for r in g1["ledger"].collect()
    )
    d = Decimal
    assert got == sorted(
        [
            ("account1", "AAA", "2024-01-04", d("1000"), d("10"), d("1000")),
            ("account1", "AAA", "2024-01-08", d("520"), d("15"), d("1520")),
            ("account1", "AAA", "2024-01-08", d("-210"), d("13"), d("1310")),
            ("account1", "AAA", "2024-01-09", d("53"), d("13.5"), d("1363")),
            ("account1", "BBB", "2024-01-05", d("200"), d("4"), d("200")),
            ("account2", "BBB", "2024-01-05", d("500"), d("10"), d("500")),
            ("account2", "BBB", "2024-01-10", d("-550"), d("0"), d("-50")),
        ]
    )


def test_daily_holdings_grid(g1):
    rows = daily_holdings(g1["ledger"]).collect()
    assert len(rows) == 21
    by_key = {(r.account, r.stock, str(r.date)): (r["count"], r.cost_basis) for r in rows}
    d = Decimal
    assert by_key[("account1", "AAA", "2024-01-07")] == (d("10"), d("1000"))
    assert by_key[("account1", "AAA", "2024-01-08")] == (d("13"), d("1310"))
    assert by_key[("account1", "BBB", "2024-01-04")] == (d("0"), d("0"))
    assert by_key[("account2", "BBB", "2024-01-10")] == (d("0"), d("-50"))
    assert by_key[("account2", "BBB", "2024-01-06")] == (d("10"), d("500"))


def test_valued_holdings_drop_weekend(g1):
    assert g1["valued"].count() == 15


def test_portfolio_history_values(g1):
    rows = {(r.account, str(r.date)): (r.daily_market_value, r.daily_cost_basis, r.profit) for r in g1["wide"].collect()}
    d = Decimal
    assert rows == {
        ("account1", "2024-01-04"): (d("1000"), d("1000"), d("0")),
        ("account1", "2024-01-05"): (d("1220"), d("1200"), d("20")),
        ("account1", "2024-01-08"): (d("1573"), d("1510"), d("63")),
        ("account1", "2024-01-09"): (d("1643"), d("1563"), d("80")),
        ("account1", "2024-01-10"): (d("1705"), d("1563"), d("142")),
        ("account2", "2024-01-05"): (d("500"), d("500"), d("0")),
        ("account2", "2024-01-08"): (d("520"), d("500"), d("20")),
        ("account2", "2024-01-09"): (d("530"), d("500"), d("30")),
    }
    assert portfolio_history(g1["wide"]).count() == 24


def test_modified_dietz_periods(spark, g1):
    requests = request_frame(
        spark,
        [
            (1, "111", "2024-01-01", "2024-01-31"),
            (2, "222", "2024-01-01", "2024-01-31"),
            (3, "111", "2024-01-06", "2024-01-10"),
            (4, "111", "2024-01-09", "2024-01-09"),
            (5, "111", "2024-01-06", "2024-01-07"),
            (6, None, "2024-01-01", "2024-01-31"),
        ],
    )
    reqs = requests_for_accounts(requests, account_labels(g1["txn"]))
    out = {r.request_id: r for r in modified_dietz_returns(g1["wide"], reqs).collect()}
    assert set(out) == {1, 2, 3, 4}
    assert out[1].dietz_return == pytest.approx(994 / 9236)
    assert [float(x) for x in out[1].contribution_amounts] == [200.0, 310.0, 53.0]
    assert out[1].contribution_day == [1, 4, 5]
    assert out[1].portfolio_age == 7
    assert out[2].dietz_return == pytest.approx(30 / 500)
    assert out[2].contribution_amounts == []
    assert out[3].dietz_return == pytest.approx(237 / 4825)
    assert out[4].dietz_return == pytest.approx(0.0)


def test_top_holdings_single_stock(g1):
    rows = top_holdings(g1["valued"], n=1).where(F.col("account") == "account1").collect()
    assert {r.stock for r in rows} == {"AAA"}
    assert len(rows) == 5
    assert all(r.month_label == "Jan 24" for r in rows)
    assert all(r.after_marker for r in rows)


def test_intermediate_tables(g1):
    from ledgerlens.operators.holdings import day_end_positions, expand_intervals, holding_intervals, ledger_calendar
    from ledgerlens.operators.valuation import account_daily_totals

    cal = ledger_calendar(g1["ledger"]).collect()[0]
    assert (str(cal.first_day), str(cal.last_day), cal.calendar_days) == ("2024-01-04", "2024-01-10", 7)
    ends = {(r.account, r.stock, str(r.date)): r["count"] for r in day_end_positions(g1["ledger"]).collect()}
    assert ends[("account1", "AAA", "2024-01-08")] == Decimal("13")
    assert len(ends) == 6
    intervals = holding_intervals(g1["ledger"])
    assert expand_intervals(intervals).count() == 21
    totals = {(r.account, str(r.date)): r.daily_cost_basis for r in account_daily_totals(g1["valued"]).collect()}
    assert totals[("account2", "2024-01-10")] == Decimal("-50")
    assert totals[("account2", "2024-01-04")] == Decimal("0")
