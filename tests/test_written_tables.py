"""The tables that ledger jobs write beside the rows they return."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgerlens.plans import jobs
from ledgerlens.sources import tables
from ledgerlens.sources.stores import publish_table, read_published


def test_ledger_jobs_write_their_tables(spark, small_folder, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "work_folder", lambda spark, name: f"{tmp_path}/{name}")
    folder = f"{tmp_path}/input"
    # Some trade days are taken out for the test.
    dated = F.when(F.col("row_seq") % 20 != 0, F.col("trade_date"))
    tables.transactions(spark, small_folder).withColumn("trade_date", dated).write.parquet(f"{folder}/txn_export.parquet")
    tables.securities(spark, small_folder).write.parquet(f"{folder}/securities.parquet")
    txn = tables.transactions(spark, folder)

    ledger = jobs.clean_ledger(spark, folder)
    written = read_published(spark, f"{tmp_path}/cleaned-ledger", "cleaned_ledger")
    assert written.count() == ledger.count() > 0

    jobs.daily_holdings(spark, folder)
    undated = read_published(spark, f"{tmp_path}/daily-holdings", "undated_ledger_rows")
    key = ["source_file", "row_seq"]
    expected = ledger.where("trade_date is null").select(key)
    assert sorted(undated.select(key).collect()) == sorted(expected.collect()) != []

    broken = jobs.ledger_row_validation(spark, folder)
    lines = read_published(spark, f"{tmp_path}/validation", "quarantined_lines")
    assert lines.columns == txn.columns
    assert {*lines.select(key).collect()} == {*broken.select(key).collect()} != set()
    assert lines.where(F.col("trade_date").isNull()).count() == txn.where(F.col("trade_date").isNull()).count()


def test_published_tables_are_compressed_with_zstd(spark, tmp_path):
    path, rows = publish_table(spark.range(100), str(tmp_path), "numbers")
    files = [pq.ParquetFile(f).metadata for f in Path(path).glob("*.parquet")]
    assert rows == sum(f.num_rows for f in files) == 100
    assert {f.row_group(0).column(0).compression for f in files if f.num_rows} == {"ZSTD"}
