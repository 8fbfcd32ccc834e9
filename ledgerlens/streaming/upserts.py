"""Streaming aggregates upserted into keyed tables, restartable from a checkpoint.

Every job here is a streaming aggregation in update mode: each micro-batch emits the
full current state of the keys it touched. ``foreachBatch`` appends those rows to a
segment of the target table numbered by the micro-batch id, and a read keeps, per key,
the row of the highest batch id. State lives in Spark's checkpointed state store, so a
restart resumes from the last committed batch; a batch replayed after a stop writes
rows equal to the ones it wrote before, so nothing is lost or doubled.

Sources are folders of Parquet files read as file streams. No watermark drops late
rows: every row, however late, updates its key.

``work`` names the folder of a job's state and results. A job started again with the
same one goes on after the last finished batch; without it, each call starts afresh.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.functions import blank_to_null, normalized_type
from ledgerlens.operators.ledger import ACCOUNT_LABELS_SQL, EXCLUDED_TYPES, MONEY, SHARES, account_labels
from ledgerlens.session import work_folder
from ledgerlens.sources import tables
from ledgerlens.sources.csv_exports import parse_export_files
from ledgerlens.sources.stores import read_or_none


def file_stream(spark: SparkSession, folder: str, pattern: str, schema: StructType, max_files: int = 64) -> DataFrame:
    """Parquet files, or tables stored as folders of them, that match ``pattern``, as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files)
        .parquet(f"{folder.rstrip('/')}/{pattern}")
    )


class KeyedTable:
    """Target of the upserts: append-only segments of rows like those given, read as the latest row per key."""

    def __init__(self, path: str, keys: Sequence[str], rows: DataFrame):
        self.spark = rows.sparkSession
        self.path = path
        self.keys = list(keys)
        self.schema = rows.schema

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        rows.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("append").partitionBy(
            "_batch"
        ).parquet(self.path)

    def read(self, columns: Sequence[str]) -> DataFrame:
        stored = read_or_none(self.spark, self.path)
        if stored is None:
            return self.spark.createDataFrame([], self.schema).select(*columns)
        payload = [c for c in columns if c not in self.keys]
        latest = stored.groupBy(*self.keys).agg(F.max_by(F.struct(*payload), "_batch").alias("_row"))
        return latest.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in payload]).select(*columns)


def run_upsert(
    aggregated: DataFrame,
    target: KeyedTable,
    checkpoint: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Run ``aggregated`` in update mode until the source is drained, upserting each batch."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        target.write_batch(transform(batch) if transform else batch, batch_id)

    query = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


POSITION_COLUMNS = ("account", "symbol", "shares_held", "cost_basis", "last_trade_date", "trade_count")


def ledger_positions_stream(lines: DataFrame, excluded=EXCLUDED_TYPES) -> DataFrame:
    """Streaming positions per trimmed account number and symbol over the kept lines."""
    symbol = blank_to_null("symbol")
    kept = ~F.coalesce(F.col("transaction_type").isin(*excluded), F.lit(False))
    rows = lines.where(symbol.isNotNull() & kept).select(
        F.trim("account_number").alias("account_number"),
        symbol.alias("symbol"),
        F.to_date("trade_date").alias("trade_date"),
        F.col("shares").cast(SHARES).alias("shares"),
        (-F.col("net_amount")).cast(MONEY).alias("amount"),
    )
    return rows.groupBy("account_number", "symbol").agg(
        F.sum("shares").alias("_shares"),
        F.count_if(F.col("shares").isNull()).alias("_null_shares"),
        F.sum("amount").alias("_amount"),
        F.count_if(F.col("amount").isNull()).alias("_null_amount"),
        F.max("trade_date").alias("last_trade_date"),
        F.count(F.lit(1)).alias("trade_count"),
    )


def stream_ledger_positions(spark: SparkSession, folder: str, pattern: str = "txn_export*.parquet", work: str | None = None) -> DataFrame:
    """Current shares and basis per account and symbol from the streamed export lines.

    Positions are kept per trimmed account number; labels are attached when the table
    is read, from every account number that has arrived, so they match the batch ledger.
    """
    root = work or work_folder(spark, "positions")
    schema = tables.transactions(spark, folder).schema
    lines = file_stream(spark, folder, pattern, schema)
    positions = ledger_positions_stream(lines)
    target = KeyedTable(f"{root}/positions", ["account_number", "symbol"], positions)
    run_upsert(positions, target, f"{root}/checkpoint")
    state = target.read(
        ["account_number", "symbol", "_shares", "_null_shares", "_amount", "_null_amount", "last_trade_date", "trade_count"]
    )
    labels = account_labels(spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{pattern}"))
    return state.join(labels, "account_number").select(
        "account",
        "symbol",
        F.when(F.col("_null_shares") == 0, F.col("_shares")).cast(SHARES).alias("shares_held"),
        F.when(F.col("_null_amount") == 0, F.col("_amount")).cast(MONEY).alias("cost_basis"),
        "last_trade_date",
        "trade_count",
    )


QUOTE_COLUMNS = ("symbol", "quote_date", "open", "high", "low", "close", "volume", "fetched_at")


def stream_quote_upsert(spark: SparkSession, folder: str, pattern: str = "daily_quotes*.parquet", work: str | None = None) -> DataFrame:
    """Latest quote per symbol and day; a later fetch, such as a correction, replaces earlier ones."""
    root = work or work_folder(spark, "latest-quotes")
    schema = tables.quotes(spark, folder).schema
    quotes = file_stream(spark, folder, pattern, schema).where(F.col("close").isNotNull())
    latest = quotes.groupBy("symbol", "quote_date").agg(
        F.max(F.struct("fetched_at", "close", "volume", "open", "high", "low")).alias("_q")
    )
    flat = latest.select("symbol", "quote_date", *[F.col(f"_q.{c}").alias(c) for c in QUOTE_COLUMNS[2:]])
    target = KeyedTable(f"{root}/quotes", ["symbol", "quote_date"], flat)
    run_upsert(flat, target, f"{root}/checkpoint")
    return target.read(QUOTE_COLUMNS)


FLOW_COLUMNS = ("account_number", "trade_day", "kind", "rows", "net_amount")


def stream_daily_account_flows(
    spark: SparkSession, folder: str, pattern: str = "txn_export*.parquet", work: str | None = None
) -> DataFrame:
    """Rows and net cash per account, trade day and normalized type, late rows included."""
    root = work or work_folder(spark, "daily-flows")
    schema = tables.transactions(spark, folder).schema
    lines = file_stream(spark, folder, pattern, schema).where(F.col("trade_date").isNotNull())
    flows = lines.groupBy(
        F.trim("account_number").alias("account_number"),
        F.to_date("trade_date").alias("trade_day"),
        F.coalesce(normalized_type("transaction_type"), F.lit("unknown")).alias("kind"),
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("net_amount").alias("_sum"),
        F.count_if(F.col("net_amount").isNull()).alias("_nulls"),
    )
    final = flows.select(
        "account_number",
        "trade_day",
        "kind",
        "rows",
        F.when(F.col("_nulls") == 0, F.col("_sum")).cast(MONEY).alias("net_amount"),
    )
    target = KeyedTable(f"{root}/flows", ["account_number", "trade_day", "kind"], final)
    run_upsert(final, target, f"{root}/checkpoint")
    return target.read(FLOW_COLUMNS)


INGEST_COLUMNS = ("source_file", "row_seq", "account_number", "trade_date", "transaction_type", "symbol", "shares", "net_amount")


def stream_export_file_ingest(
    spark: SparkSession, folder: str, pattern: str = "export_files*.parquet", work: str | None = None
) -> DataFrame:
    """Parse export files as they arrive, each file name once, with the batch quarantines.

    Each micro-batch parses its files and appends rows, bad files and bad records to
    tables numbered by the batch id, which `ingested` reads. Returns the rows.
    """
    root = work or work_folder(spark, "export-ingest")
    schema = spark.read.parquet(f"{folder.rstrip('/')}/{pattern}").schema
    files = file_stream(spark, folder, pattern, schema, max_files=1)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        first = batch.groupBy("file_name").agg(F.min_by("body", "received_at").alias("body"))
        parsed = parse_export_files(first)
        tag = F.lit(batch_id).cast("long")
        parsed.rows.withColumn("_batch", tag).write.mode("append").parquet(f"{root}/rows")
        parsed.bad_files.withColumn("_batch", tag).write.mode("append").parquet(f"{root}/quarantined_files")
        parsed.bad_records.withColumn("_batch", tag).write.mode("append").parquet(f"{root}/quarantined_records")
        first.select("file_name").withColumn("_batch", tag).write.mode("append").parquet(f"{root}/seen_files")

    query = (
        files.writeStream.option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(ingest)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    none = parse_export_files(spark.createDataFrame([], schema)).rows
    return (ingested(spark, root, "rows") or none).select(*INGEST_COLUMNS)


def ingested(spark: SparkSession, work: str, table: str) -> DataFrame | None:
    """What the export ingest stored below ``work``: rows, quarantined_files or quarantined_records.

    Per file name, only the first batch that carried it counts, so a file delivered again
    adds nothing, and a batch replayed after a stop is not doubled. None before any file came.
    """
    seen, stored = (read_or_none(spark, f"{work}/{name}") for name in ("seen_files", table))
    if seen is None or stored is None:
        return None
    first = seen.groupBy(F.col("file_name").alias("source_file")).agg(F.min("_batch").alias("_batch"))
    key = [c for c in ("source_file", "row_seq") if c in stored.columns]
    return stored.join(first, ["source_file", "_batch"]).drop("_batch").dropDuplicates(key)


__all__ = [
    "KeyedTable",
    "file_stream",
    "ingested",
    "run_upsert",
    "stream_daily_account_flows",
    "stream_export_file_ingest",
    "stream_ledger_positions",
    "stream_quote_upsert",
]


# DuckDB statements of the final tables the streaming jobs reach.
STREAM_LEDGER_POSITIONS_SQL = f"""
WITH labels AS ({ACCOUNT_LABELS_SQL}),
kept AS (
  SELECT trim(account_number) AS account_number, nullif(trim(symbol), '') AS symbol,
         CAST(trade_date AS DATE) AS trade_date, shares, -net_amount AS amount
  FROM txn_export
  WHERE nullif(trim(symbol), '') IS NOT NULL
    AND NOT coalesce(transaction_type IN ('Sweep in', 'Sweep out', 'Funds Received', 'Dividend',
        'Contribution', 'Capital gain (LT)', 'Capital gain (ST)'), false))
SELECT l.account, k.symbol,
       CAST(CASE WHEN count(k.shares) = count(*) THEN sum(k.shares) END AS DECIMAL(18,6)) AS shares_held,
       CAST(CASE WHEN count(k.amount) = count(*) THEN sum(k.amount) END AS DECIMAL(18,2)) AS cost_basis,
       max(k.trade_date) AS last_trade_date, count(*) AS trade_count
FROM kept k JOIN labels l USING (account_number)
GROUP BY l.account, k.symbol
"""

STREAM_QUOTE_UPSERT_SQL = """
SELECT symbol, quote_date, q.open, q.high, q.low, q.close, q.volume, q.fetched_at FROM (
  SELECT symbol, quote_date,
         max({'fetched_at': fetched_at, 'close': close, 'volume': volume,
              'open': open, 'high': high, 'low': low}) AS q
  FROM daily_quotes WHERE close IS NOT NULL GROUP BY ALL)
"""

STREAM_DAILY_ACCOUNT_FLOWS_SQL = """
SELECT trim(account_number) AS account_number, CAST(trade_date AS DATE) AS trade_day,
       coalesce(lower(trim(transaction_type)), 'unknown') AS kind, count(*) AS rows,
       CAST(CASE WHEN count(net_amount) = count(*) THEN sum(net_amount) END AS DECIMAL(18,2)) AS net_amount
FROM txn_export WHERE trade_date IS NOT NULL GROUP BY ALL
"""
