"""Hand-worked cases where rounding, blanks, repeats or the order of arrival decide."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import numpy as np

from fixtures import G1_PRICES, export_frame, quote_frame
from ledgerlens.operators import approx, market
from ledgerlens.operators.ledger import clean_ledger
from ledgerlens.operators.ranking import top_holdings
from ledgerlens.operators.returns import _solve_rate, dietz_periods
from ledgerlens.operators.valuation import portfolio_history_wide, stored_prices, valued_holdings
from ledgerlens.session import work_folder
from ledgerlens.sources.csv_exports import parse_export_files
from ledgerlens.streaming.history import stream_portfolio_history
from ledgerlens.streaming.upserts import stream_daily_account_flows
from rowsets import as_multiset


def test_zero_denominator_gives_null(spark):
    # 0.1 - 0.3 * 1/3 is zero in decimals but not in doubles.
    days = [(1, "0.1", "1"), (2, "0.1", "1"), (3, "0.1", "0.7")]
    rows = [("a", dt.date(2024, 1, d), Decimal(v), Decimal(b)) for d, v, b in days]
    series = spark.createDataFrame(rows, "account string, date date, value decimal(38,10), basis decimal(38,10)")
    found = dietz_periods(series, ["account"], "value", "basis").first()
    assert found.flow_total == Decimal("-0.3")
    assert found.days == 3
    assert found.dietz_return is None


def test_close_weights_do_not_tie(spark):
    rows = [("a", f"s{i}", dt.date(2024, 1, 2), Decimal(1), Decimal(1), Decimal(1), Decimal(v)) for i, v in enumerate(["1.0000002", "1.0000001"])]
    valued = spark.createDataFrame(
        rows,
        "account string, stock string, date date, count decimal(18,6), cost_basis decimal(18,2), price_close decimal(12,4), market_value decimal(31,10)",
    )
    assert [r.stock for r in top_holdings(valued, n=1).collect()] == ["s0"]


def test_blank_first_cell_and_repeated_header_name(spark):
    head = "Account Number,Trade Date,Symbol,Shares,Symbol,"
    body = f"{head}\n,2024-01-02,AAA,3,BBB,\n7,2024-01-03,,4,,\n"
    parsed = parse_export_files(spark.createDataFrame([("f", body)], "file_name string, body string"))
    rows = parsed.rows.orderBy("row_seq").select("account_number", "symbol", "shares").collect()
    assert [tuple(r) for r in rows] == [(None, "AAA", Decimal(3)), ("7", None, Decimal(4))]
    assert parsed.bad_records.count() == 0


def test_streams_read_table_folders_and_resume(spark):
    folder, work = (work_folder(spark, name) for name in ("folder-table", "folder-state"))
    lines = export_frame(spark)
    lines.repartition(3).write.parquet(f"{folder}/txn_export.parquet")
    first = stream_daily_account_flows(spark, folder, work=work).agg({"rows": "sum"}).first()[0]
    lines.coalesce(1).write.mode("append").parquet(f"{folder}/txn_export.parquet")
    second = stream_daily_account_flows(spark, folder, work=work).agg({"rows": "sum"}).first()[0]
    assert (first, second) == (lines.count(), 2 * lines.count())


def test_late_quotes_and_early_fetches_restate_history(spark):
    folder, work = (work_folder(spark, name) for name in ("late-quotes", "late-state"))
    quotes = quote_frame(spark, G1_PRICES)
    early = quotes.where("symbol = 'AAA' and quote_date = '2024-01-10'")
    wrong = early.selectExpr("symbol", "quote_date", "open", "high", "low", "cast(999 as decimal(12,4)) close", "volume", "fetched_at + interval 9 days fetched_at")
    export_frame(spark).write.parquet(f"{folder}/txn_export.parquet")
    wrong.write.parquet(f"{folder}/daily_quotes.parquet")
    stream_portfolio_history(spark, folder, work=work)
    # The other closes, and an earlier fetch of the first one, arrive after the lines.
    quotes.coalesce(1).write.mode("append").parquet(f"{folder}/daily_quotes.parquet")
    streamed = stream_portfolio_history(spark, folder, work=work)
    batch = portfolio_history_wide(valued_holdings(clean_ledger(export_frame(spark)), stored_prices(quotes.unionByName(wrong))))
    assert as_multiset(streamed.collect()) == as_multiset(batch.select(*streamed.columns).collect())


def test_rates_that_solve_their_equation_once():
    rate = lambda v0, v1, span, flows=(), days=(): _solve_rate(v0, v1, span, np.array(flows, float), np.array(days, float))[0]
    assert math.isclose(rate(1000, 0, 100, [-1100], [10]), 1.1**0.1 - 1, abs_tol=1e-10)
    assert math.isclose(rate(100, 121, 2), 0.1, abs_tol=1e-10)
    assert math.isclose(rate(1, 1e-30, 3), 1e-10 - 1, abs_tol=1e-10)
    assert rate(100, 0, 5) is None
    assert rate(0, 0, 5) is None
    # 1e6 (g - 1.001)(g - 1.003)(g - 1.005) has three roots, 1e6 (g - 1.001)^2 (g - 0.2) two.
    a, b, c = 1.001, 1.003, 1.005
    assert rate(1e6, 1e6 * a * b * c, 3, [-1e6 * (a + b + c), 1e6 * (a * b + b * c + a * c)], [1, 2]) is None
    assert rate(1e6, 1e6 * a * a * 0.2, 3, [-1e6 * (2 * a + 0.2), 1e6 * (a * a + 0.4 * a)], [1, 2]) is None
    # Deposits and withdrawals in turn: many changes of sign, one root.
    flows = [100.0 if d % 2 else -99.0 for d in range(1, 400)]
    found = rate(1000, 1500, 400, flows, range(1, 400))
    assert math.isclose(1000 * (1 + found) ** 400 + sum(f * (1 + found) ** (400 - d) for d, f in enumerate(flows, 1)), 1500, rel_tol=1e-6)


def test_small_distinct_counts_are_exact(spark):
    ledger = spark.range(30_000).selectExpr("concat('s', id % 3000) symbol", "concat('account', id) account", "date '2024-01-01' + int(id % 3000) trade_date")
    assert approx.approx_holders_per_symbol(ledger).where("holders != 10").count() == 0
    assert approx.approx_daily_distinct_symbols(ledger).where("accounts != 10 or symbols != 1").count() == 0


def test_percentiles_keep_all_digits(spark):
    values = spark.sql("select date '2024-01-02' date, cast('12345678901.1234567' as decimal(38,10)) daily_market_value")
    assert approx.approx_value_percentiles(values).first().p50 == Decimal("12345678901.1234567")


def test_funds_without_common_dates_are_listed(spark):
    returns = spark.range(40).selectExpr("if(id < 20, 'A', 'B') stock", "date '2024-01-01' + int(id) date", "id * id / 100 price_return")
    funds = spark.sql("select explode(array('A', 'B')) symbol, 'ETF' security_type")
    found = sorted(map(tuple, market.fund_return_correlation(returns, funds, min_days=10).collect()))
    assert found == [("A", "B", 0, None), ("B", "A", 0, None)]


def test_funds_are_compared_block_by_block(spark, monkeypatch):
    """Also where a fund moves on uncommon days only, and without a row for each pair and day."""
    monkeypatch.setattr(market, "BLOCK", 3)
    moves = np.random.default_rng(7).normal(0, 0.01, (10, 60))
    moves[8], moves[9, :40], moves[7, 40:] = 0.1, 0.1, np.nan
    start = dt.date(2024, 1, 1)
    rows = [(f"f{i}", start + dt.timedelta(day), float(x)) for i, line in enumerate(moves) for day, x in enumerate(line) if x == x]
    funds = spark.range(10).selectExpr("concat('f', id) symbol", "'ETF' security_type")
    found = market.fund_return_correlation(spark.createDataFrame(rows, "stock string, date date, price_return double"), funds, min_days=10)
    assert "FlatMapGroupsInArrow" in found._jdf.queryExecution().optimizedPlan().toString()
    pairs = {(a, b): (days, r) for a, b, days, r in found.collect()}
    assert len(pairs) == found.count() == 90
    for i, j in np.argwhere(~np.eye(10, dtype=bool)):
        common = ~np.isnan(moves[i]) & ~np.isnan(moves[j])
        a, b = moves[i, common], moves[j, common]
        days, r = pairs[f"f{i}", f"f{j}"]
        assert days == common.sum()
        assert r is None if np.ptp(a) == 0 or np.ptp(b) == 0 else math.isclose(r, np.corrcoef(a, b)[0, 1], abs_tol=1e-12)


def test_fall_to_zero_is_an_outlier(spark):
    returns = spark.range(30).selectExpr("'A' stock", "date '2024-01-01' + int(id) date", "case when id = 5 then null when id = 20 then -1D else 0.01D * (id % 3) end price_return")
    assert [(r.date.day, r.z) for r in market.quote_outliers(returns).collect()] == [(21, float("-inf"))]
