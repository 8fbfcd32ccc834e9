"""Incremental stores on plain Parquet folders, safe to rerun after a stop.

Nothing here deletes or overwrites files. Each write is one Spark job whose output
becomes visible only when the job commits, so a job that stops midway leaves nothing
a reader would see, and rerunning it is the recovery:

* ``PriceStore``: append-only closes partitioned by year. A load adds only keys that
  are not stored yet, so rerunning any batch adds nothing.
* ``LedgerStore``: export lines keyed by (source_file, row_seq). Every load appends a
  numbered segment, with a record of the files it carried; a read keeps, per key,
  the row of the latest segment. Repeating a batch appends rows equal to the stored
  ones, so the merged table does not change.
* ``publish_table`` / ``read_published``: whole-table replacement by versions. A new
  version is written to its own folder and then registered in an append-only list;
  readers take the latest registered version, so they never see a partial table.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.valuation import stored_prices


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


class PriceStore:
    """Closes per (stock, date), first fetch kept, partitioned by year."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/prices"

    def read(self) -> DataFrame:
        """The stored closes; none if nothing was loaded."""
        stored = read_or_none(self.spark, self.path)
        if stored is None:
            return self.spark.createDataFrame([], "stock string, date date, price_close decimal(12,4), fetched_on date")
        return stored.select("stock", "date", "price_close", "fetched_on")

    def load(self, quotes: DataFrame) -> None:
        """Add the batch's keys that are not stored yet, with their first fetch's close.

        A batch is one or more whole fetch days, each later than those already loaded. As
        the earliest day with a close wins within a batch too, loading many days at once
        stores what loading them one by one would.
        """
        batch = stored_prices(quotes).withColumn("year", F.year("date"))
        current = read_or_none(self.spark, self.path)
        if current is not None:
            batch = batch.join(current.select("year", "stock", "date"), ["year", "stock", "date"], "left_anti")
        batch.write.mode("append").partitionBy("year").parquet(self.path)

    def catch_up(self, quotes: DataFrame) -> None:
        """Load all fetch days before the newest in one batch, then the newest as its own.

        The second batch is what a daily run adds.
        """
        fetched_on = F.to_date("fetched_at")
        is_newest = fetched_on.eqNullSafe(F.lit(quotes.agg(F.max(fetched_on)).first()[0]))
        self.load(quotes.where(~is_newest))
        self.load(quotes.where(is_newest))


LEDGER_KEY = ("source_file", "row_seq")


class LedgerStore:
    """Export lines keyed by (source_file, row_seq), loaded in any number of batches."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.segments = f"{root.rstrip('/')}/segments"
        self.loaded = f"{root.rstrip('/')}/loaded_files"

    def _next_batch(self) -> int:
        record = read_or_none(self.spark, self.loaded)
        if record is None:
            return 1
        last = record.agg(F.max("batch")).first()[0]
        return 1 if last is None else int(last) + 1

    def merge(self, lines: DataFrame) -> int:
        """Append a batch as a new segment; returns its batch number."""
        batch = self._next_batch()
        payload = [c for c in lines.columns if c not in LEDGER_KEY]
        one_per_key = lines.groupBy(*LEDGER_KEY).agg(
            F.max(F.struct(*payload)).alias("_row")
        ).select(*LEDGER_KEY, "_row.*")
        one_per_key.withColumn("batch", F.lit(batch)).write.mode("append").partitionBy("batch").parquet(
            self.segments
        )
        files = lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines")).withColumn(
            "batch", F.lit(batch)
        ).withColumn("loaded_at", F.current_timestamp())
        files.write.mode("append").parquet(self.loaded)
        return batch

    def read(self) -> DataFrame | None:
        """The merged table: per key, the row of the latest segment. None if no line was ever merged."""
        segments = read_or_none(self.spark, self.segments)
        if segments is None:
            return None
        payload = [c for c in segments.columns if c not in (*LEDGER_KEY, "batch")]
        latest = segments.groupBy(*LEDGER_KEY).agg(
            F.max_by(F.struct(*payload), "batch").alias("_row")
        )
        return latest.select(*LEDGER_KEY, "_row.*")

    def loaded_files(self) -> DataFrame | None:
        return read_or_none(self.spark, self.loaded)


def _version() -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def publish_table(df: DataFrame, root: str, name: str) -> tuple[str, int]:
    """Write ``df`` as a new version of table ``name`` and register it; returns (path, rows)."""
    spark = df.sparkSession
    version = _version()
    path = f"{root.rstrip('/')}/{name}/version={version}"
    # Tables of daily rows are large, and zstd makes them a good deal smaller than the default.
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    rows = spark.read.parquet(path).count()
    register = spark.createDataFrame(
        [(name, version, path, rows)], "table_name string, version string, path string, row_count long"
    ).withColumn("published_at", F.current_timestamp())
    register.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/_published")
    return path, rows


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The latest registered version of table ``name``."""
    record = spark.read.parquet(f"{root.rstrip('/')}/_published").where(F.col("table_name") == name)
    latest = record.orderBy(F.desc("version")).select("path").first()
    if latest is None:
        raise ValueError(f"no published version of table {name!r} under {root}")
    return spark.read.parquet(latest[0])


# DuckDB statement of the merged ledger table: one row per (source_file, row_seq).
LEDGER_MERGE_SQL = """
SELECT DISTINCT ON (source_file, row_seq) source_file, row_seq, exported_at, account_number, trade_date,
       settlement_date, transaction_type, symbol, shares, share_price, net_amount
FROM txn_export
"""
