"""Edge cases of the worked example: nulls, order, missing quotes and ranking ties."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fixtures import G1_PRICES, G1_ROWS, export_frame, quote_frame, request_frame
from ledgerlens.operators.holdings import daily_holdings
from ledgerlens.operators.ledger import account_labels, clean_ledger, salted_account_labels
from ledgerlens.operators.ranking import top_holdings
from ledgerlens.operators.returns import dietz_periods, modified_dietz_returns, requests_for_accounts
from ledgerlens.operators.valuation import portfolio_history_wide, stored_prices, valued_holdings


def _aaa_share_sums(ledger):
    rows = ledger.where(F.col("symbol") == "AAA").orderBy("trade_date", "row_seq").collect()
    return [r.share_sum for r in rows]


def test_null_type_is_kept(spark):
    rows = list(G1_ROWS)
    rows[0] = rows[0][:3] + (None,) + rows[0][4:]
    ledger = clean_ledger(export_frame(spark, rows))
    assert ledger.count() == 7


def test_null_shares_poison_running_sum(spark):
    rows = list(G1_ROWS)
    rows[3] = rows[3][:5] + (None,) + rows[3][6:]
    ledger = clean_ledger(export_frame(spark, rows))
    assert _aaa_share_sums(ledger) == [Decimal("10"), Decimal("15"), None, None]
    counts = {
        str(r.date): r["count"]
        for r in daily_holdings(ledger).where((F.col("account") == "account1") & (F.col("stock") == "AAA")).collect()
    }
    assert set(counts.values()) == {Decimal("10")}
    assert len(counts) == 7


def test_file_order_breaks_same_day_ties(spark):
    rows = list(G1_ROWS)
    rows[2], rows[3] = rows[3], rows[2]
    ledger = clean_ledger(export_frame(spark, rows))
    assert _aaa_share_sums(ledger) == [Decimal("10"), Decimal("8"), Decimal("13"), Decimal("13.5")]


def test_missing_quote_becomes_a_flow(spark):
    prices = [p for p in G1_PRICES if p[:2] != ("BBB", "2024-01-08")]
    txn = export_frame(spark)
    wide = portfolio_history_wide(valued_holdings(clean_ledger(txn), stored_prices(quote_frame(spark, prices))))
    reqs = requests_for_accounts(request_frame(spark, [(1, "111", "2024-01-01", "2024-01-31")]), account_labels(txn))
    row = modified_dietz_returns(wide, reqs).collect()[0]
    assert [float(x) for x in row.contribution_amounts] == [200.0, 110.0, 253.0]
    assert row.dietz_return == pytest.approx(994 / 9036)


def test_twelve_accounts_are_zero_padded(spark):
    rows = [(f"{100 + i}", "2024-01-04", "2024-01-05", "Buy", "AAA", "1", "1", "-1") for i in range(12)]
    labels = sorted(r.account for r in account_labels(export_frame(spark, rows)).collect())
    assert labels == [f"account{i:02d}" for i in range(1, 13)]


def test_salted_labels_are_dense_and_repeatable(spark):
    rows = [(f"{100 + i}", "2024-01-04", "2024-01-05", "Buy", "AAA", "1", "1", "-1") for i in range(12)]
    txn = export_frame(spark, rows)
    first = {r.account_number: r.account for r in salted_account_labels(txn, "pepper").collect()}
    again = {r.account_number: r.account for r in salted_account_labels(txn, "pepper").collect()}
    assert first == again
    assert sorted(first.values()) == [f"account{i:02d}" for i in range(1, 13)]


def _valued(spark, rows):
    schema = (
        "account string, stock string, date date, count decimal(18,6), cost_basis decimal(18,2), "
        "price_close decimal(12,4), market_value decimal(31,10)"
    )
    return spark.createDataFrame(rows, schema)


def _series(account, stock, finals, days):
    out = []
    for i in range(days):
        value = Decimal(finals)
        out.append((account, stock, dt.date(2024, 1, 1) + dt.timedelta(days=i), Decimal(1), Decimal(1), value, value))
    return out


def test_weight_counts_priced_days(spark):
    valued = _valued(spark, _series("a", "X", "100", 2) + _series("a", "Y", "60", 5))
    assert {r.stock for r in top_holdings(valued, n=1).collect()} == {"Y"}


def test_ties_at_the_cut_are_kept(spark):
    rows = []
    for stock, weight in [("A", "9"), ("B", "5"), ("C", "5"), ("D", "2"), ("E", "1")]:
        rows += _series("a", stock, weight, 1)
    assert {r.stock for r in top_holdings(_valued(spark, rows), n=2).collect()} == {"A", "B", "C"}


def test_opening_balance_is_not_a_flow(spark):
    series = spark.createDataFrame(
        [("a", dt.date(2024, 1, d), Decimal(v), Decimal(b)) for d, v, b in [(1, "0", "0"), (2, "100", "100"), (3, "160", "150")]],
        "account string, date date, v decimal(38,10), b decimal(38,10)",
    )
    row = dietz_periods(series, ["account"], "v", "b", with_arrays=True).collect()[0]
    assert [float(x) for x in row.contribution_amounts] == [50.0]
    assert row.contribution_day == [2]


def test_ledger_rows_are_the_ledger_without_running_totals(spark, data_root):
    from ledgerlens.operators.ledger import ROW_COLUMNS, ledger_rows
    from ledgerlens.sources import tables

    txn = tables.transactions(spark, f"{data_root.rstrip('/')}/odd")
    rows = ledger_rows(txn)
    assert tuple(rows.columns) == ROW_COLUMNS
    assert sorted(map(tuple, rows.collect())) == sorted(map(tuple, clean_ledger(txn).select(*ROW_COLUMNS).collect()))


def test_running_totals_of_a_hot_holding_span_partitions(spark):
    """One pair with most of the rows, a hot day, copies and nulls, against a plain loop."""
    from ledgerlens.operators.running import running_totals
    from pyspark.sql.types import DecimalType

    rows = []
    for i in range(1200):
        day = dt.date(2024, 1, 1 + (i % 3)) if i % 50 else None
        shares = None if i == 700 else Decimal(i % 7 - 3)
        rows.append(("hot", "AAA", day, f"f{i % 4}", i // 4, shares))
    rows += [("hot", "AAA", dt.date(2024, 1, 2), "f0", 5, Decimal(1))]
    rows += [("cold", "BBB", dt.date(2024, 1, d), "f0", d, Decimal(d)) for d in range(1, 6)]
    df = spark.createDataFrame(
        rows, "account string, symbol string, trade_date date, source_file string, row_seq int, shares decimal(18,6)"
    )
    out = running_totals(
        df, ["account", "symbol"], "trade_date", ["source_file", "row_seq"],
        {"shares": ("share_sum", DecimalType(18, 6))}, partitions=8,
    )
    hot = df.where(F.col("account") == "hot").repartitionByRange(
        8, "account", "symbol", F.col("trade_date").isNull(), "trade_date", "source_file", "row_seq"
    )
    assert hot.select(F.spark_partition_id()).distinct().count() > 1

    def order(r):
        return (r[0], r[1], r[2] is None, r[2] or dt.date.min, r[3], r[4])

    expected, totals, poisoned = [], {}, set()
    for r in sorted(rows, key=order):
        key = (r[0], r[1])
        if r[5] is None:
            poisoned.add(key)
        totals[key] = totals.get(key, Decimal(0)) + (r[5] or 0)
        expected.append((*r, None if key in poisoned else totals[key]))
    got = [tuple(r) for r in out.select(*df.columns, "share_sum").collect()]
    assert sorted(got, key=lambda t: (order(t), t[6] is None, t[6] or 0)) == sorted(
        expected, key=lambda t: (order(t), t[6] is None, t[6] or 0)
    )
