"""Scans of the input tables, one Parquet dataset per table inside a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "txn_export",
    "daily_quotes",
    "securities",
    "accounts",
    "export_files",
    "export_workbooks",
    "period_requests",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def transactions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "txn_export")


def quotes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "daily_quotes")


def securities(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "securities")


def accounts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "accounts")


def export_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "export_files")


def export_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "export_workbooks")


def period_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "period_requests")
