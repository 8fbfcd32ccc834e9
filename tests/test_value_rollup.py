"""The rollup of month-end values equals sums and distinct counts over the plain rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from itertools import product

import pytest

from ledgerlens.operators.households import value_rollup

MONTHS = [dt.date(2024, 1, 1), dt.date(2024, 2, 1)]
# Made-up accounts: c is listed twice, in two households, and d isn't listed at all.
MASTER = [("1", 10, "IRA"), ("2", 10, "Joint"), ("3", 20, "IRA"), (" 3", 10, "IRA")]
LABELS = {"a": "1", "b": "2", "c": "3", "d": "4"}
STOCKS = {"s": "Stock", "t": "ETF", "u": None}


@pytest.fixture()
def rollup(spark):
    rows = [(month, account, stock) for month, account, stock in product(MONTHS, LABELS, STOCKS) if (account, stock) != ("b", "s")]
    statements = [(*row, Decimal(i + 1), Decimal(2 * i)) for i, row in enumerate(rows)]
    frames = (
        spark.createDataFrame(statements, "month date, account string, stock string, market_value decimal(31,10), cost_basis decimal(18,2)"),
        spark.createDataFrame([(number, label) for label, number in LABELS.items()], "account_number string, account string"),
        spark.createDataFrame(MASTER, "account_number string, household_id bigint, account_type string"),
        spark.createDataFrame([(s, kind) for s, kind in STOCKS.items() if kind], "symbol string, security_type string"),
    )
    return value_rollup(*frames), statements


def test_all_subtotals(rollup):
    found, statements = rollup
    groups: dict = {}
    for month, account, stock, value, basis in statements:
        homes = [m[1:] for m in MASTER if m[0].strip() == LABELS[account]] or [(None, "Unknown")]
        for (home, kind), by in product(homes, product((True, False), repeat=3)):
            split = [x if used else None for x, used in zip((home, kind, STOCKS[stock] or "Unknown"), by)]
            groups.setdefault((month, *by, *split), []).append((value, basis, account, stock))
    expected = {key: (sum(r[0] for r in g), sum(r[1] for r in g), len({r[2] for r in g}), len({r[3] for r in g})) for key, g in groups.items()}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(expected)
    assert {r[:7]: r[7:] for r in rows} == expected


def test_rows_are_not_repeated_before_they_are_shuffled(rollup):
    assert "Expand" not in rollup[0]._jdf.queryExecution().executedPlan().toString()
