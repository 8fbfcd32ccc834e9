"""What present holdings would have lost on past trading days.

Each past day is a scenario: every stock moves as it did then. An account's loss is a sum
over its holdings of worth times move, a product of two sparse matrices. Moves are packed
by stock and month, so that a holding is joined and sent on once a month instead of once a
day. The sums then form where the packed rows arrive, without another shuffle. An account
with very many holdings is spread over as many tasks as there are months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.holdings import DAILY_HOLDINGS_SQL
from ledgerlens.operators.market import SECURITY_PRICE_RETURNS_SQL
from ledgerlens.operators.valuation import STORED_PRICES_SQL, TOTAL, VALUE


def present_worth(intervals: DataFrame, prices: DataFrame, last_day: Column) -> DataFrame:
    """Each holding that is not empty on the last day, at its stock's latest close; those without one are left out."""
    held = intervals.where((F.col("valid_to") == last_day) & (F.col("count") != 0)).select("account", "stock", "count")
    closes = prices.where(F.col("date") <= last_day).groupBy("stock").agg(F.max_by("price_close", "date").alias("_close"))
    return held.join(closes, "stock").select("account", "stock", (F.col("count") * F.col("_close")).cast(VALUE).alias("worth"))


def scenario_losses(worth: DataFrame, returns: DataFrame, last_day: Column) -> DataFrame:
    """(account, date, loss): every account's loss on every day up to ``last_day`` on which any stock has a return.

    Holdings without a return on a day don't move. Gains are negative losses.
    """
    moves = returns.where(F.col("price_return").isNotNull() & (F.col("date") <= last_day))
    month = F.trunc("date", "month").alias("_month")
    by_stock = moves.groupBy("stock", month).agg(F.collect_list(F.struct("date", "price_return")).alias("_moves"))
    # All days without any move, at most one entry for each calendar day: gives every account every day.
    still = moves.select("date").distinct().groupBy(month).agg(F.collect_list(F.struct("date", F.lit(0.0).alias("price_return"))).alias("_moves"))
    every_day = still.agg(F.collect_list(F.struct("_month", "_moves"))).scalar()
    moved = worth.join(by_stock, "stock").select("account", "_month", "_moves", F.col("worth").cast("double").alias("worth"))
    unmoved = worth.select("account").distinct().select("account", F.inline(every_day)).withColumn("worth", F.lit(0.0))
    days = moved.unionByName(unmoved).repartition("account", "_month").select("account", "_month", "worth", F.inline("_moves"))
    losses = days.groupBy("account", "_month", "date").agg(F.sum(-F.col("worth") * F.col("price_return")).alias("loss"))
    return losses.select("account", "date", "loss")


def _not_exceeded(percent: int) -> Column:
    """The smallest of the sorted losses that at least ``percent`` of all losses don't exceed."""
    return F.get("_losses", F.expr(f"CAST((size(_losses) * {percent} + 99) DIV 100 - 1 AS INT)"))


def simulated_losses(worth: DataFrame, losses: DataFrame) -> DataFrame:
    """Per account: its value, and the losses that 95% and 99% of the scenarios don't exceed, and the worst.

    An account has one loss a day of the history, so its losses fit one sorted array.
    Without any scenario, the losses are null.
    """
    value = worth.groupBy("account").agg(F.sum("worth").cast(TOTAL).alias("value"))
    ranked = losses.groupBy("account").agg(
        F.sort_array(F.collect_list("loss")).alias("_losses"), F.max(F.struct("loss", "date")).alias("_worst")
    )
    return value.join(ranked, "account", "left").select(
        "account",
        "value",
        F.when(F.col("_losses").isNull(), 0).otherwise(F.size("_losses")).cast("long").alias("scenarios"),
        _not_exceeded(95).alias("loss_95"),
        _not_exceeded(99).alias("loss_99"),
        F.col("_worst.loss").alias("worst_loss"),
        F.col("_worst.date").alias("worst_date"),
    )


_SIMULATED_LOSSES_TEMPLATE = """
WITH holdings AS ({holdings}), prices AS ({prices}), last AS (SELECT max(date) AS day FROM holdings),
closes AS (SELECT stock, arg_max(price_close, date) AS price_close FROM prices, last WHERE date <= day GROUP BY stock),
worth AS (
  SELECT account, stock, h.count * price_close AS worth
  FROM holdings h JOIN last ON h.date = day JOIN closes USING (stock) WHERE h.count <> 0),
moves AS (SELECT r.* FROM ({returns}) r, last WHERE date <= day AND price_return IS NOT NULL),
days AS (SELECT DISTINCT date FROM moves),
losses AS (
  SELECT w.account, d.date, sum(-CAST(w.worth AS DOUBLE) * coalesce(m.price_return, 0)) AS loss
  FROM worth w CROSS JOIN days d LEFT JOIN moves m ON m.stock = w.stock AND m.date = d.date GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY account ORDER BY loss) AS place, count(*) OVER (PARTITION BY account) AS n FROM losses)
SELECT account, (SELECT CAST(sum(worth) AS DECIMAL(38,10)) FROM worth w WHERE w.account = r.account) AS value,
       count(*) AS scenarios, min(loss) FILTER (100 * place >= 95 * n) AS loss_95, min(loss) FILTER (100 * place >= 99 * n) AS loss_99,
       max(loss) AS worst_loss, arg_max(date, loss) AS worst_date
FROM ranked r GROUP BY account
"""
# DuckDB statement over the export and quote tables; it pairs every holding with every day.
SIMULATED_LOSSES_SQL = _SIMULATED_LOSSES_TEMPLATE.format(
    holdings=DAILY_HOLDINGS_SQL, prices=STORED_PRICES_SQL, returns=SECURITY_PRICE_RETURNS_SQL
)
