"""Top-k reports: each account's largest holdings, profit leaders, busiest symbols.

Ranks are computed on small per-key aggregates (one row per holding, account or
symbol), never on the daily rows, and ties share a rank so cuts keep all ties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.ledger import CLEAN_LEDGER_SQL
from ledgerlens.operators.valuation import PORTFOLIO_HISTORY_WIDE_SQL, VALUE, VALUED_HOLDINGS_SQL, value_intervals

MARKER_DAY = "2022-01-01"


def _heaviest(per_holding: DataFrame, n: int) -> DataFrame:
    """Each account's holdings ranked n or better by final_value times _rows; ties share a rank."""
    # Narrow types keep all decimals of the product, so close weights don't tie.
    weight = F.col("final_value").cast("decimal(29,10)") * F.col("_rows").cast("decimal(7,0)")
    ranked = per_holding.withColumn("_rank", F.rank().over(Window.partitionBy("account").orderBy(F.desc(weight))))
    return ranked.where(F.col("_rank") <= n).select("account", "stock", "final_value")


def top_holdings(valued: DataFrame, n: int = 10, marker: str = MARKER_DAY) -> DataFrame:
    """Chart rows of each account's n heaviest holdings, from any valued holdings.

    A holding's weight is its market value on its last date times its number of rows.
    """
    per_holding = valued.groupBy("account", "stock").agg(
        F.max_by("market_value", "date").cast(VALUE).alias("final_value"), F.count(F.lit(1)).alias("_rows")
    )
    return chart_rows(valued.join(_heaviest(per_holding, n), ["account", "stock"]), marker)


def top_holdings_of_intervals(intervals: DataFrame, prices: DataFrame, bounds, n: int = 10, marker: str = MARKER_DAY) -> DataFrame:
    """The same chart rows, valuing only the heaviest holdings day by day.

    Every holding is laid over the whole calendar, whose bounds are given, so it is valued
    on all days with a close of its stock. One row for each stock and the interval around
    its last close are enough to rank all holdings.
    """
    last = prices.where(F.col("date").between(*bounds)).groupBy("stock").agg(
        F.max(F.struct("date", "price_close")).alias("_last"), F.count(F.lit(1)).alias("_rows")
    )
    on_last_day = F.col("_last.date").between(F.col("valid_from"), F.col("valid_to"))
    per_holding = intervals.join(last, "stock").where(on_last_day).withColumn(
        "final_value", (F.col("count") * F.col("_last.price_close")).cast(VALUE)
    )
    kept = intervals.join(_heaviest(per_holding, n), ["account", "stock"])
    return chart_rows(value_intervals(kept, prices, of_holding=["final_value"]), marker)


def chart_rows(valued: DataFrame, marker: str = MARKER_DAY) -> DataFrame:
    """Valued rows with a positive cost basis, with marker, log and label columns."""
    rows = valued.where(F.col("cost_basis") > 0)
    positive = F.col("market_value") > 0
    return rows.select(
        "account",
        "stock",
        "date",
        "count",
        "cost_basis",
        "price_close",
        "market_value",
        "final_value",
        (F.col("date") >= F.lit(marker).cast("date")).alias("after_marker"),
        F.when(positive, F.log10(F.col("market_value").cast("double"))).alias("log_value"),
        F.date_format("date", "MMM yy").alias("month_label"),
    )


def account_profit_leaders(wide: DataFrame, n: int = 100) -> DataFrame:
    """Accounts ranked n or better by profit on the last day of the whole history."""
    last = wide.groupBy("account").agg(
        F.max(F.struct("date", "profit", "daily_market_value", "daily_cost_basis")).alias("_last")
    ).select("account", "_last.*")
    # Accounts that end on the last day rank first, so one pass finds them and the day.
    ranked = last.withColumn("rank", F.rank().over(Window.orderBy(F.desc("date"), F.desc("profit"))).cast("int"))
    kept = ranked.where(F.col("rank") <= n).withColumn("_last_day", F.max("date").over(Window.partitionBy()))
    return kept.where(F.col("date") == F.col("_last_day")).select(
        "account", "rank", "profit", "daily_market_value", "daily_cost_basis"
    )


def most_traded_symbols(ledger: DataFrame, n: int = 20) -> DataFrame:
    """Symbols ranked n or better by ledger rows, with distinct trading accounts."""
    counts = ledger.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("trades"), F.count_distinct("account").alias("accounts")
    )
    ranked = counts.withColumn("rank", F.rank().over(Window.orderBy(F.desc("trades"))).cast("int"))
    return ranked.where(F.col("rank") <= n).select("symbol", "rank", "trades", "accounts")


_TOP_HOLDINGS_TEMPLATE = """
WITH valued AS ({valued}),
h AS (SELECT account, stock, CAST(arg_max(market_value, date) AS DECIMAL(31,10)) AS final_value,
             count(*) AS n FROM valued GROUP BY ALL),
r AS (SELECT *, rank() OVER (PARTITION BY account ORDER BY final_value * n DESC) AS rk FROM h)
SELECT v.account, v.stock, v.date, v.count, v.cost_basis, v.price_close, v.market_value, r.final_value,
       v.date >= DATE '2022-01-01' AS after_marker,
       CASE WHEN v.market_value > 0 THEN log10(CAST(v.market_value AS DOUBLE)) END AS log_value,
       strftime(v.date, '%b %y') AS month_label
FROM valued v JOIN r USING (account, stock)
WHERE r.rk <= 10 AND v.cost_basis > 0
"""

_ACCOUNT_PROFIT_LEADERS_TEMPLATE = """
WITH wide AS ({wide}),
l AS (SELECT * FROM wide WHERE date = (SELECT max(date) FROM wide)),
r AS (SELECT *, CAST(rank() OVER (ORDER BY profit DESC) AS INTEGER) AS rank FROM l)
SELECT account, rank, profit, daily_market_value, daily_cost_basis FROM r WHERE rank <= 100
"""

_MOST_TRADED_SYMBOLS_TEMPLATE = """
WITH ledger AS ({ledger}),
c AS (SELECT symbol, count(*) AS trades, count(DISTINCT account) AS accounts FROM ledger GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (ORDER BY trades DESC) AS INTEGER) AS rank FROM c)
SELECT symbol, rank, trades, accounts FROM r WHERE rank <= 20
"""

# DuckDB statements over the export and quote tables for the same rankings.
TOP_HOLDINGS_SQL = _TOP_HOLDINGS_TEMPLATE.format(valued=VALUED_HOLDINGS_SQL)
ACCOUNT_PROFIT_LEADERS_SQL = _ACCOUNT_PROFIT_LEADERS_TEMPLATE.format(wide=PORTFOLIO_HISTORY_WIDE_SQL)
MOST_TRADED_SYMBOLS_SQL = _MOST_TRADED_SYMBOLS_TEMPLATE.format(ledger=CLEAN_LEDGER_SQL)
