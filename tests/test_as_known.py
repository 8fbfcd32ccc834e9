"""The history as known on a day equals the history of what had arrived by then."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from ledgerlens.operators.ledger import account_labels, ledger_rows
from ledgerlens.operators.returns import modified_dietz_returns, requests_for_accounts
from ledgerlens.operators.valuation import portfolio_history_wide, stored_prices, valued_holdings
from ledgerlens.plans import jobs
from ledgerlens.session import work_folder
from ledgerlens.sources import tables
from rowsets import as_multiset

COLUMNS = ["account", "date", "daily_market_value", "daily_cost_basis", "profit"]


@pytest.fixture(scope="module")
def versions(spark, small_folder):
    folder = work_folder(spark, "versions")
    jobs.history_as_known(spark, small_folder).write.parquet(folder)
    return spark.read.parquet(folder)


def history_on(spark, folder, day):
    """The history of the lines and quotes that had arrived by a day, with the labels of all lines."""
    txn, quotes = tables.transactions(spark, folder), tables.quotes(spark, folder)
    ledger = ledger_rows(txn.where(F.to_date("exported_at") <= day), account_labels(txn))
    return portfolio_history_wide(valued_holdings(ledger, stored_prices(quotes.where(F.to_date("fetched_at") <= day))))


@pytest.mark.parametrize("day", ["2019-06-03", "2021-01-04", "2022-01-20", "2024-01-15", "2024-01-16", "2030-01-01"])
def test_history_as_known_on_a_day(spark, small_folder, versions, day):
    day = dt.date.fromisoformat(day)
    known = versions.where((F.col("known_from") <= day) & (F.col("known_until").isNull() | (F.col("known_until") > day)))
    assert as_multiset(known.select(*COLUMNS).collect()) == as_multiset(history_on(spark, small_folder, day).select(*COLUMNS).collect())


def test_versions_are_the_longest_runs(versions):
    """No two versions of an account-day that follow each other are alike, and none overlap."""
    after = versions.selectExpr("account", "date", "known_from as next_from", "daily_market_value as next_value", "daily_cost_basis as next_basis")
    pairs = versions.join(after, ["account", "date"]).where("next_from > known_from")
    assert pairs.where("known_until is null or next_from < known_until").isEmpty()
    assert pairs.where("next_from = known_until and next_value = daily_market_value and next_basis = daily_cost_basis").isEmpty()
    assert not versions.where("known_until is not null").isEmpty()


def test_restated_returns(spark, small_folder, versions):
    found = {r.request_id: r for r in jobs.return_restatements(spark, small_folder).collect()}
    labels = account_labels(tables.transactions(spark, small_folder))
    requests = requests_for_accounts(tables.period_requests(spark, small_folder), labels)
    current = {r.request_id: r.dietz_return for r in modified_dietz_returns(versions.where("known_until is null").select(*COLUMNS), requests).collect()}
    assert {i for i, r in found.items() if r.current_days} == {*current}
    for i, r in found.items():
        assert r.current_return == pytest.approx(current.get(i), rel=1e-12)
        assert r.changed_days >= abs(r.reported_days - r.current_days)
        assert r.changed_days or r.reported_return == r.current_return
    # One request again, from the history of the day on which it was made.
    asked = {r.request_id: r.requested_at.date() for r in tables.period_requests(spark, small_folder).collect()}
    some = max((r for r in found.values() if r.reported_days and r.changed_days), key=lambda r: r.request_id, default=None)
    if some is not None:
        then = modified_dietz_returns(history_on(spark, small_folder, asked[some.request_id]), requests.where(F.col("request_id") == some.request_id)).first()
        assert some.reported_return == pytest.approx(then.dietz_return, rel=1e-12)
