"""Queries without one fixed answer: sketches, sampling, solved rates, the build job."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import approx
from ledgerlens.plans import jobs


def test_distinct_estimates_within_bounds(spark, data_root):
    ledger = jobs.clean_ledger(spark, f"{data_root}/sf0.01")
    est = approx.approx_daily_distinct_symbols(ledger)
    exact = ledger.where(F.col("trade_date").isNotNull()).groupBy("trade_date").agg(
        F.count_distinct("symbol").alias("xs"), F.count_distinct("account").alias("xa")
    )
    rows = est.join(exact, "trade_date").collect()
    assert len(rows) == exact.count()
    for col, ref in (("symbols", "xs"), ("accounts", "xa")):
        errors = [abs(r[col] - r[ref]) / r[ref] for r in rows]
        assert max(errors) <= 0.15
        assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_holders_exact_when_small(spark, data_root):
    ledger = jobs.clean_ledger(spark, f"{data_root}/sf0.01")
    est = approx.approx_holders_per_symbol(ledger)
    exact = ledger.groupBy("symbol").agg(F.count_distinct("account").alias("x"))
    for r in est.join(exact, "symbol").collect():
        if r.x <= 10:
            assert r.holders == r.x
        assert abs(r.holders - r.x) <= 0.15 * r.x


def test_percentiles_are_actual_values_near_the_rank(spark, data_root):
    wide = jobs.portfolio_history_wide(spark, f"{data_root}/sf0.001")
    est = {r.date: r for r in approx.approx_value_percentiles(wide).collect()}
    by_day: dict = {}
    for r in wide.select("date", "daily_market_value").collect():
        by_day.setdefault(r.date, []).append(r.daily_market_value)
    for day, values in by_day.items():
        values.sort()
        n = len(values)
        slack = max(1, math.ceil(0.01 * n))
        row = est[day]
        assert row.accounts == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert got in values
            target = max(0, math.ceil(q * n) - 1)
            ranks = [i for i, v in enumerate(values) if v == got]
            assert min(abs(i - target) for i in ranks) <= slack


def test_heavy_symbols_cover_every_one_percent_symbol(spark, data_root):
    ledger = jobs.clean_ledger(spark, f"{data_root}/sf0.01")
    total = ledger.count()
    exact = {r.symbol: r["count"] for r in ledger.groupBy("symbol").count().collect()}
    got = {r.symbol: r.est_rows for r in approx.approx_heavy_symbols(ledger).collect()}
    assert {s for s, c in exact.items() if c >= 0.01 * total} <= set(got)
    assert all(exact[s] >= 0.009 * total and abs(got[s] - exact[s]) <= 0.001 * total for s in got)


def test_audit_sample_size_and_repeatability(spark, data_root):
    folder = f"{data_root}/sf0.01"
    total = jobs._txn(spark, folder).count()
    first = jobs.ledger_audit_sample(spark, folder).collect()
    again = jobs.ledger_audit_sample(spark, folder).collect()
    mean, sd = 0.01 * total, math.sqrt(total * 0.01 * 0.99)
    assert abs(len(first) - mean) <= 4 * sd
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))


def test_money_weighted_rate_solves_its_equation(spark, data_root):
    folder = f"{data_root}/sf0.01"
    dietz = {r.request_id: r for r in jobs.modified_dietz_returns(spark, folder).collect()}
    solved = jobs.money_weighted_returns(spark, folder).collect()
    assert len(solved) == len(dietz)
    checked = 0
    for r in solved:
        if r.irr_daily is None:
            continue
        d = dietz[r.request_id]
        g = 1.0 + r.irr_daily
        span = d.portfolio_age
        lhs = float(d.portfolio_start_value) * g**span + sum(
            float(f) * g ** (span - day) for f, day in zip(d.contribution_amounts, d.contribution_day)
        )
        assert lhs == pytest.approx(float(d.portfolio_last_value), rel=1e-6, abs=1e-6)
        assert r.irr_period == pytest.approx(g**span - 1, rel=1e-9, abs=1e-12)
        checked += 1
    assert checked > 0


def test_build_writes_four_tables(spark, small_folder):
    counts = {r.table_name: r.row_count for r in jobs.build_portfolio_tables(spark, small_folder).collect()}
    assert counts == {
        "cleaned_ledger": jobs.clean_ledger(spark, small_folder).count(),
        "daily_holdings": jobs.daily_holdings(spark, small_folder).count(),
        "valued_holdings": jobs.valued_holdings(spark, small_folder).count(),
        "portfolio_history": jobs.portfolio_history(spark, small_folder).count(),
    }


def test_stream_ingest_equals_batch_ingest(spark, small_folder):
    from ledgerlens.streaming.upserts import INGEST_COLUMNS, stream_export_file_ingest

    streamed = sorted(map(tuple, stream_export_file_ingest(spark, small_folder).collect()))
    batch = sorted(map(tuple, jobs.ingest_export_files(spark, small_folder).select(*INGEST_COLUMNS).collect()))
    assert streamed == batch
