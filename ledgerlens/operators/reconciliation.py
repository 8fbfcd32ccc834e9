"""Reconcile the holdings table of each raw export with positions built from the ledger.

An export lists each account's holdings when it was produced. The ledger gives the
same positions as the running share count on the file's receipt day. Both are keyed
by trimmed account number and symbol; the ledger side is first reduced to one row
per holding and trade day. Receipt days are sorted in among these, so each holding is
read once, however many files list its account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.ledger import SHARES
from ledgerlens.operators.running import day_end_totals

TOLERANCE = 0.0005


def export_holdings_reconciliation(holdings: DataFrame, ledger: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Per file, account and symbol: exported shares, ledger shares on the receipt day, and a status.

    status is 'match' when the two agree within ``tolerance``, 'mismatch' when both
    list the holding otherwise, also with a blank share count, 'not_in_ledger' when the ledger has no row for the holding by
    that day, and 'not_in_export' for a ledger position with non-zero shares in an
    account the file lists but for a symbol it does not.
    """
    exported = holdings.select(
        "source_file",
        "received_on",
        F.trim("account_number").alias("account_number"),
        F.trim("symbol").alias("symbol"),
        F.col("shares").alias("export_shares"),
    ).where(F.col("account_number").isNotNull() & F.col("symbol").isNotNull())
    exported = exported.groupBy("source_file", "received_on", "account_number", "symbol").agg(
        F.sum("export_shares").cast(SHARES).alias("export_shares"), F.lit(True).alias("_held")
    )
    days = day_end_totals(
        ledger.select("account_number", "symbol", "trade_date", "shares"),
        keys=["account_number", "symbol"],
        day="trade_date",
        measures={"shares": ("ledger_shares", SHARES)},
    )
    files = exported.select("source_file", "received_on", "account_number").distinct()
    # Every receipt day joins the days its account's holdings traded, and takes over the last count.
    asked = files.select("account_number", F.col("received_on").alias("trade_date")).distinct()
    asked = days.select("account_number", "symbol").distinct().join(asked, "account_number")
    counts = days.select("account_number", "symbol", "trade_date", F.struct("ledger_shares").alias("_count"))
    line = counts.unionByName(asked.withColumn("_asked", F.lit(True)), allowMissingColumns=True)
    upto = Window.partitionBy("account_number", "symbol").orderBy("trade_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    held = line.withColumn("_count", F.last("_count", ignorenulls=True).over(upto)).where("_asked AND _count IS NOT NULL")
    as_of = files.join(held.withColumnRenamed("trade_date", "received_on"), ["account_number", "received_on"]).select(
        "source_file", "account_number", "symbol", "_count.ledger_shares", F.lit(True).alias("_seen")
    )
    both = exported.join(as_of, ["source_file", "account_number", "symbol"], "full_outer")
    listed = files.select("source_file", "account_number").withColumn("_listed", F.lit(True))
    both = both.join(listed, ["source_file", "account_number"], "left")
    diff = (F.col("export_shares") - F.col("ledger_shares")).cast("double")
    status = (
        F.when(F.col("_held").isNull(), F.lit("not_in_export"))
        .when(F.col("_seen").isNull(), F.lit("not_in_ledger"))
        .when(F.abs(diff) <= tolerance, F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    keep = F.col("_held").isNotNull() | (
        F.col("_listed") & F.coalesce(F.col("ledger_shares") != 0, F.lit(True))
    )
    return both.where(keep).select(
        "source_file",
        "account_number",
        "symbol",
        "export_shares",
        "ledger_shares",
        diff.alias("difference"),
        status.alias("status"),
    )
