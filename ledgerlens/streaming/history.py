"""Portfolio history kept current as export lines and quotes stream in.

Late lines change holdings from their trade day on, and late closes add or change
valued days, so earlier days of the history must be restated. Each micro-batch:

1. appends its rows to an input table (export lines or quotes), marked with the batch id,
   so that a batch replayed after a stop is not stored twice;
2. finds from which day on each account changes: the first trade day among its new lines,
   or the first day on which the close of a symbol that it traded is new or another one.
   If the ledger's last trade day moved, every other account changes from the day after
   the old one, as its holdings now last longer;
3. values the accounts' holdings from those days on, with the calendar bounds of the whole
   ledger, and appends the daily totals as a restatement with a mark of its own, then the
   list of accounts with their first changed day, the mark and a running number.

A restatement of an account counts up to the day before the first one that a later
restatement changes. A read takes those days only, so days whose basis fell to zero or
below disappear. An account's history never changes before its first changed day: the
days added when the ledger's first trade day moves back have no basis and are left out.
Accounts are kept by trimmed number; labels are attached when the table is read.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators.holdings import holding_intervals
from ledgerlens.operators.ledger import account_labels, security_rows
from ledgerlens.operators.valuation import history_from_intervals, stored_prices, tasks_for_days
from ledgerlens.session import work_folder
from ledgerlens.sources.stores import read_or_none
from ledgerlens.streaming.upserts import file_stream

WIDE_COLUMNS = ("account", "date", "daily_market_value", "daily_cost_basis", "profit")
WIDE_SCHEMA = "account string, date date, daily_market_value decimal(38,10), daily_cost_basis decimal(38,10), profit decimal(38,10)"


def _ledger(lines: DataFrame) -> DataFrame:
    """Cleaned lines whose account is its trimmed number."""
    return security_rows(lines).withColumnRenamed("account_number", "account").where("account is not null")


def _trade_days(ledger: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    return tuple(ledger.agg(F.min("trade_date"), F.max("trade_date")).first())


class StreamingHistory:
    """Input tables and restatements of the streamed portfolio history under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.lines_path = f"{root}/lines"
        self.quotes_path = f"{root}/quotes"
        self.history_path = f"{root}/history"
        self.restated_path = f"{root}/restated"

    def _restated(self, batch_id: int, kind: str) -> bool:
        done = read_or_none(self.spark, self.restated_path)
        return done is not None and not done.where((F.col("_batch") == batch_id) & (F.col("_kind") == kind)).isEmpty()

    def _stored(self, path: str, batch: DataFrame, batch_id: int) -> DataFrame:
        """The input table at ``path``, to which the batch is added unless an earlier try did."""
        stored = read_or_none(self.spark, path)
        if stored is None or stored.where(F.col("_batch") == batch_id).isEmpty():
            batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)
        return self.spark.read.parquet(path)

    def restate(self, changes: DataFrame, ledger: DataFrame, quotes: DataFrame, batch_id: int, kind: str) -> None:
        """Value the accounts of ``changes`` (account, from_day) anew, each from its day on."""
        first_day, last_day = _trade_days(ledger)
        changes = changes.where(F.col("from_day") <= F.lit(last_day))
        earliest = changes.agg(F.min("from_day")).first()[0]
        if earliest is None:
            return
        done = read_or_none(self.spark, self.restated_path)
        turn = 0 if done is None else 1 + (done.agg(F.max("_turn")).first()[0] or 0)
        mark = uuid.uuid4().hex
        held = holding_intervals(ledger.join(changes, "account", "left_semi"), (F.lit(first_day), F.lit(last_day)))
        changed = (
            held.where(F.col("valid_to") >= F.lit(earliest))
            .join(changes, "account")
            .where(F.col("valid_to") >= F.col("from_day"))
            .withColumn("valid_from", F.greatest("valid_from", "from_day"))
        )
        prices = stored_prices(quotes.where(F.col("quote_date") >= F.lit(earliest)))
        wide = history_from_intervals(changed, prices, tasks_for_days(ledger)).select(*WIDE_COLUMNS)
        wide.withColumn("_mark", F.lit(mark)).write.mode("append").parquet(self.history_path)
        tag = {"_batch": F.lit(batch_id).cast("long"), "_kind": F.lit(kind), "_turn": F.lit(turn), "_mark": F.lit(mark)}
        changes.select("account", "from_day").withColumns(tag).write.mode("append").parquet(self.restated_path)

    def add_lines(self, batch: DataFrame, batch_id: int) -> None:
        if self._restated(batch_id, "lines"):
            return
        lines = self._stored(self.lines_path, batch, batch_id)
        quotes = read_or_none(self.spark, self.quotes_path)
        if quotes is None:
            return
        ledger, new = _ledger(lines), F.col("_batch") == batch_id
        changes = _ledger(lines.where(new)).select("account", F.col("trade_date").alias("from_day"))
        old_last = _trade_days(_ledger(lines.where(~new)))[1]
        if old_last is not None and old_last < _trade_days(ledger)[1]:
            extended = ledger.select("account", F.lit(old_last + dt.timedelta(days=1)).alias("from_day"))
            changes = changes.unionByName(extended)
        self.restate(changes.groupBy("account").agg(F.min("from_day").alias("from_day")), ledger, quotes, batch_id, "lines")

    def add_quotes(self, batch: DataFrame, batch_id: int) -> None:
        if self._restated(batch_id, "quotes"):
            return
        quotes = self._stored(self.quotes_path, batch.select("symbol", "quote_date", "close", "fetched_at"), batch_id)
        lines = read_or_none(self.spark, self.lines_path)
        if lines is None:
            return
        new, day = F.col("_batch") == batch_id, ["stock", "date"]
        brought = quotes.where(new).select(F.col("symbol").alias("stock"), F.col("quote_date").alias("date"))
        before = stored_prices(quotes.where(~new)).select(*day, F.col("price_close").alias("old_close"))
        other = stored_prices(quotes).join(brought, day, "left_semi").join(before, day, "left")
        since = other.where(~F.col("price_close").eqNullSafe(F.col("old_close"))).groupBy("stock").agg(F.min("date").alias("from_day"))
        ledger = _ledger(lines)
        traded = ledger.select("account", F.col("symbol").alias("stock")).distinct()
        changes = traded.join(since, "stock").groupBy("account").agg(F.min("from_day").alias("from_day"))
        self.restate(changes, ledger, quotes, batch_id, "quotes")

    def read(self) -> DataFrame:
        """Per account and day, the row of the latest restatement of that day, with labels attached."""
        restated = read_or_none(self.spark, self.restated_path)
        if restated is None:
            return self.spark.createDataFrame([], WIDE_SCHEMA)
        later = Window.partitionBy("account").orderBy("_turn").rowsBetween(1, Window.unboundedFollowing)
        spans = restated.select("account", "_mark", F.min("from_day").over(later).alias("_until"))
        history = self.spark.read.parquet(self.history_path).join(spans, ["account", "_mark"])
        current = history.where(F.col("_until").isNull() | (F.col("date") < F.col("_until")))
        labels = account_labels(self.spark.read.parquet(self.lines_path))
        return current.withColumnRenamed("account", "account_number").join(labels, "account_number").select(*WIDE_COLUMNS)


def stream_portfolio_history(
    spark: SparkSession,
    folder: str,
    txn_pattern: str = "txn_export*.parquet",
    quote_pattern: str = "daily_quotes*.parquet",
    files_per_batch: int = 64,
    quotes_folder: str | None = None,
    work: str | None = None,
) -> DataFrame:
    """Stream closes, then export lines, into a restated history; return the final table.

    Lines are read from ``folder`` and closes from ``quotes_folder`` (default ``folder``),
    each as the files or table folders matching its pattern, ``files_per_batch`` files per
    micro-batch. A call with the ``work`` folder of an earlier one goes on from there.
    """
    root = work or work_folder(spark, "streamed-history")
    state = StreamingHistory(spark, root)
    quotes_folder = quotes_folder or folder
    quote_schema = spark.read.parquet(f"{quotes_folder}/{quote_pattern}").schema
    line_schema = spark.read.parquet(f"{folder}/{txn_pattern}").schema
    quotes = file_stream(spark, quotes_folder, quote_pattern, quote_schema, files_per_batch)
    lines = file_stream(spark, folder, txn_pattern, line_schema, files_per_batch)
    for source, handler, name in ((quotes, state.add_quotes, "quotes"), (lines, state.add_lines, "lines")):
        query = (
            source.writeStream.option("checkpointLocation", f"{root}/checkpoint-{name}")
            .foreachBatch(handler)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    return state.read()
