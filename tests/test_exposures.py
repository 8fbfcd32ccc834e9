"""An account's fit to fund returns equals a plain least-squares solution."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from ledgerlens.operators.exposures import return_sources

FUNDS = ("A", "B")


def day(n: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(n)


@pytest.fixture(scope="module")
def fits(spark):
    draw = random.Random(2)
    moves = {(f, n): draw.gauss(0, 0.01) for f in FUNDS for n in range(1, 100)}
    fund_rows = [(f, day(n), day(n - 1), None if (f, n) == ("B", 50) else r) for (f, n), r in moves.items()]
    accounts = {
        "follows": {n: None if n == 0 else 0.001 + 0.5 * moves["A", n] - 2 * moves["B", n] for n in range(100)},
        "noisy": {n: draw.gauss(0, 0.02) for n in range(100) if n != 30},
        "short": {n: 0.01 for n in range(40)},
        "still": {n: 0.25 for n in range(100)},
    }
    daily = spark.createDataFrame([(a, day(n), r) for a, rows in accounts.items() for n, r in rows.items()], "account string, date date, daily_return double")
    returns = spark.createDataFrame(fund_rows, "stock string, date date, prev_date date, price_return double")
    found = {(r.account, r.fund): tuple(r)[2:] for r in return_sources(daily, returns, FUNDS).collect()}
    return found, accounts, moves, daily, returns


def test_exact_exposures(fits):
    found = fits[0]
    # Day 0 has no return, and fund B has none on day 50.
    assert found["follows", "A"] == (98, pytest.approx(0.5), pytest.approx(0.001), pytest.approx(1))
    assert found["follows", "B"] == (98, pytest.approx(-2), pytest.approx(0.001), pytest.approx(1))
    assert found["short", "A"] == (39, None, None, None)
    assert found["still", "A"] == (98, pytest.approx(0, abs=1e-9), pytest.approx(0.25), None)
    assert len(found) == 8


def test_noisy_account_equals_least_squares(fits):
    found, accounts, moves, _, _ = fits
    # The account has no day 30, so its return of day 31 spans more time than the funds'.
    days = [n for n in range(1, 100) if n not in (30, 31, 50)]
    x = np.array([[1, moves["A", n], moves["B", n]] for n in days])
    y = np.array([accounts["noisy"][n] for n in days])
    best = np.linalg.lstsq(x, y, rcond=None)[0]
    r_squared = 1 - ((y - x @ best) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    for i, fund in enumerate(FUNDS, 1):
        assert found["noisy", fund] == (len(days), pytest.approx(best[i]), pytest.approx(best[0]), pytest.approx(r_squared))


def test_funds_that_move_alike_have_no_single_fit(fits, spark):
    *_, daily, returns = fits
    twice = returns.where("stock = 'A'").unionByName(returns.where("stock = 'A'").selectExpr("'B' AS stock", "date", "prev_date", "price_return * 3 AS price_return"))
    assert {tuple(r)[2:] for r in return_sources(daily.where("account = 'noisy'"), twice, FUNDS).collect()} == {(97, None, None, None)}
