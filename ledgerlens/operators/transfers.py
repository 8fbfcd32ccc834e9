"""Money that moves between accounts of one household.

A withdrawal and a deposit that fit are not outside money but a transfer. Fitting pairs are
found by an equi-join: withdrawals are filed under their household, a stretch of days and a
step of amounts, and the neighbouring ones that a fitting deposit may lie in. Each line
belongs to one transfer at most, and better pairs go first. That choice is made for all
households at once, in turns: a pair that is the best for both of its lines is taken, and
the pairs that these lines were also part of go.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import normalized_type
from ledgerlens.operators.activity import INFLOW_KINDS, OUTFLOW_KINDS
from ledgerlens.session import work_folder

OUT, IN = ["out_file", "out_row"], ["in_file", "in_row"]


def fitting_transfers(lines: DataFrame, accounts: DataFrame, max_days: int, max_difference: Decimal) -> DataFrame:
    """All pairs of a withdrawal and a deposit that could be one transfer, with days_between and difference."""
    homes = accounts.select(F.trim("account_number").alias("account"), "household_id").where("household_id is not null")
    kind = normalized_type("transaction_type")
    money = lines.where(F.col("trade_date").isNotNull()).select(
        F.col("source_file").alias("file"),
        F.col("row_seq").alias("row"),
        F.trim("account_number").alias("account"),
        F.to_date("trade_date").alias("on"),
        F.abs("net_amount").alias("amount"),
        F.when(kind.isin(*OUTFLOW_KINDS) & (F.col("net_amount") < 0), F.lit("out")).when(kind.isin(*INFLOW_KINDS) & (F.col("net_amount") > 0), F.lit("in")).alias("_way"),
    )
    money = money.where("_way is not null").join(homes, "account")
    # Amounts that fit are at most one step apart, and days at most one stretch.
    step = max(-math.log(1 - float(max_difference)), 1e-6) * 1.000001
    stretch = F.floor(F.unix_date("on") / (max_days + 1))
    money = money.withColumns({"_days": stretch, "_step": F.floor(F.log("amount") / step)})
    side = lambda way: [F.col(c).alias(f"{way}_{c}") for c in ("file", "row", "account", "on", "amount")]
    near = F.explode(F.expr("flatten(transform(array(0, 1), d -> transform(array(-1, 0, 1), s -> struct(_days + d as _days, _step + s as _step))))"))
    gone = money.where("_way = 'out'").select("household_id", *side("out"), near.alias("_at")).select("*", "_at.*").drop("_at")
    came = money.where("_way = 'in'").select("household_id", *side("in"), "_days", "_step")
    days, difference = F.date_diff("in_on", "out_on"), F.abs(F.col("in_amount") - F.col("out_amount"))
    pairs = gone.join(came, ["household_id", "_days", "_step"]).drop("_days", "_step").withColumns({"days_between": days, "difference": difference})
    return pairs.where(
        (F.col("out_account") != F.col("in_account")) & F.col("days_between").between(0, max_days) & (F.col("difference") <= F.col("out_amount") * F.lit(max_difference))
    )


def household_transfers(lines: DataFrame, accounts: DataFrame, max_days: int = 5, max_difference: Decimal | str = "0.01") -> DataFrame:
    """One row per transfer between accounts of a household; no line is part of two.

    A deposit fits a withdrawal if it came 0 to max_days days later and their amounts differ
    by at most max_difference (below 1) of what was withdrawn. Of fitting pairs, those with
    fewer days between them go first, then those with nearer amounts, then by file and
    line. lines has one row per file and line number; those without a day, or of accounts
    that are not in the master, take no part.
    """
    spark = lines.sparkSession
    folder, turn = work_folder(spark, "transfers"), 0
    pairs = fitting_transfers(lines, accounts, max_days, Decimal(str(max_difference)))
    kept = ["household_id", *[f"{way}_{c}" for way in ("out", "in") for c in ("file", "row", "account", "on", "amount")]]
    rank = F.struct("days_between", "difference", *OUT, *IN)
    while True:
        best = [F.min(rank).over(Window.partitionBy(*line)) == rank for line in (OUT, IN)]
        pairs.withColumn("taken", best[0] & best[1]).write.parquet(f"{folder}/pairs/turn={turn}")
        left = spark.read.parquet(f"{folder}/pairs/turn={turn}")
        taken = left.where("taken")
        pairs = left.where("not taken").drop("taken").join(taken.select(*OUT), OUT, "left_anti").join(taken.select(*IN), IN, "left_anti")
        turn += 1
        if pairs.isEmpty():
            break
    return spark.read.parquet(f"{folder}/pairs").where("taken").select(*kept)
