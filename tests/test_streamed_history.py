"""The streamed history, fed in several micro-batches, ends equal to the batch history."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fixtures import QUOTE_SCHEMA, TXN_SCHEMA
from ledgerlens.operators.ledger import clean_ledger
from ledgerlens.operators.valuation import portfolio_history_wide, stored_prices, valued_holdings
from ledgerlens.plans import jobs
from ledgerlens.session import work_folder
from ledgerlens.sources import tables
from ledgerlens.streaming.history import StreamingHistory, stream_portfolio_history
from rowsets import as_multiset


def test_streamed_history_equals_batch_history(spark, small_folder):
    landing = work_folder(spark, "test-landing")
    txn = tables.transactions(spark, small_folder)
    quotes = tables.quotes(spark, small_folder)
    # Every row arrives once: closes in two files, lines in three files cut by export
    # file, so later files bring late lines for days already shown.
    for part in (F.year("fetched_at") < 2022, F.year("fetched_at") >= 2022):
        quotes.where(part).coalesce(1).write.mode("append").parquet(f"{landing}/quotes")
    bucket = F.abs(F.hash("source_file")) % 3
    for i in range(3):
        txn.where(bucket == i).coalesce(1).write.mode("append").parquet(f"{landing}/lines")
    streamed = stream_portfolio_history(
        spark,
        f"{landing}/lines",
        txn_pattern="*.parquet",
        quote_pattern="*.parquet",
        files_per_batch=1,
        quotes_folder=f"{landing}/quotes",
    )
    batch = jobs.portfolio_history_wide(spark, small_folder)
    assert as_multiset(streamed.collect()) == as_multiset(batch.collect())


class Feed:
    """Invented lines and closes, added batch by batch and compared with the batch history."""

    def __init__(self, spark):
        self.spark = spark
        self.state = StreamingHistory(spark, work_folder(spark, "test-feed"))
        self.all_lines, self.all_quotes = [], []

    def lines(self, batch_id, *rows):
        made = [
            ("f", len(self.all_lines) + i, None, account, day and dt.datetime.fromisoformat(day), None, kind, None, None, symbol,
             shares, None, None, None, amount, None, None)
            for i, (account, day, kind, symbol, shares, amount) in enumerate(rows)
        ]
        self.all_lines += made
        self.state.add_lines(self._frame(made, TXN_SCHEMA), batch_id)

    def quotes(self, batch_id, *rows):
        made = [(s, dt.date.fromisoformat(d), None, None, None, c, None, dt.datetime.fromisoformat(f)) for s, d, c, f in rows]
        self.all_quotes += made
        self.state.add_quotes(self._frame(made, QUOTE_SCHEMA), batch_id)

    def _frame(self, rows, schema):
        text = schema.replace("decimal(18,6)", "string").replace("decimal(12,4)", "string").replace("decimal(18,2)", "string")
        plain = self.spark.createDataFrame(rows, text)
        return self.spark.createDataFrame([], schema).unionByName(
            plain.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.spark.createDataFrame([], schema).schema])
        )

    def agrees(self):
        ledger = clean_ledger(self._frame(self.all_lines, TXN_SCHEMA))
        whole = portfolio_history_wide(valued_holdings(ledger, stored_prices(self._frame(self.all_quotes, QUOTE_SCHEMA))))
        return as_multiset(self.state.read().collect()) == as_multiset(whole.collect())

    def restated_from(self):
        """Account and first changed day of the latest restatement."""
        done = self.spark.read.parquet(self.state.restated_path)
        last = done.agg(F.max("_turn")).first()[0]
        return {(r.account, r.from_day.isoformat()) for r in done.where(F.col("_turn") == last).collect()}


@pytest.fixture
def feed(spark):
    feed = Feed(spark)
    days = [f"2024-01-{d:02}" for d in range(2, 13)]
    feed.quotes(0, *[(s, d, c, "2024-01-12T18:00:00") for s, c in (("AAA", "10"), ("BBB", "20")) for d in days if (s, d) != ("BBB", "2024-01-04")])
    feed.lines(0, ("1", "2024-01-03", "Buy", "AAA", "5", "-50"), ("2", "2024-01-03", "Buy", "BBB", "4", "-80"), ("2", "2024-01-05", "Buy", "AAA", "1", "-10"))
    assert feed.agrees()
    return feed


def test_new_last_day_extends_unchanged_accounts(feed):
    feed.lines(1, ("1", "2024-01-09", "Buy", "BBB", "1", "-20"))
    assert feed.restated_from() == {("1", "2024-01-06"), ("2", "2024-01-06")}
    assert feed.agrees()


def test_late_line_restates_its_account_from_its_day(feed):
    feed.lines(1, ("2", "2024-01-04", "Sell", "BBB", "-4", "90"))
    assert feed.restated_from() == {("2", "2024-01-04")}
    assert feed.agrees()


def test_line_before_the_first_day_and_undated_line(feed):
    feed.lines(1, ("1", "2024-01-02", "Buy", "BBB", "2", "-40"), ("2", None, "Buy", "BBB", "2", "-40"))
    assert feed.restated_from() == {("1", "2024-01-02")}
    assert feed.agrees()


def test_last_day_known_from_an_excluded_line_only(feed):
    feed.lines(1, ("1", "2024-01-10", "Dividend", "AAA", "0", "5"))
    assert feed.agrees()
    feed.lines(2, ("1", "2024-01-10", "Buy", "AAA", "1", "-10"))
    assert feed.agrees()


def test_late_close_restates_holders_and_a_repeated_one_nobody(feed):
    feed.quotes(1, ("BBB", "2024-01-04", "21", "2024-01-13T18:00:00"))
    assert feed.restated_from() == {("2", "2024-01-04")}
    assert feed.agrees()
    before = feed.restated_from()
    feed.quotes(2, ("AAA", "2024-01-03", "99", "2024-01-14T18:00:00"))
    assert feed.restated_from() == before
    assert feed.agrees()


def test_batch_replayed_after_its_rows_were_stored(feed, monkeypatch):
    row = ("2", "2024-01-08", "Sell", "BBB", "-1", "25")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken, pytest.raises(RuntimeError):
        broken.setattr(feed.state, "restate", stop)
        feed.lines(1, row)
    again = feed._frame(feed.all_lines[-1:], TXN_SCHEMA)
    for _ in range(2):
        feed.state.add_lines(again, 1)
        assert feed.agrees()
