"""Daily holdings: the end-of-day position of every holding on every calendar day.

The daily table has (pairs x calendar days) rows, which is far larger than the
ledger. It is never built by densifying first and filling afterwards. Instead each
holding's end-of-day states are found on the sparse ledger, each state becomes an
interval of days during which it holds, and only the final step expands intervals
into days. That step is a narrow ``explode`` with no shuffle, and each pair
contributes at most one row per calendar day however many trades it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import strict_sum
from ledgerlens.operators.ledger import CLEAN_LEDGER_SQL, MONEY, SHARES
from ledgerlens.operators.running import day_end_totals

HOLDING_COLUMNS = ("account", "stock", "date", "count", "cost_basis")


def calendar_bounds(ledger: DataFrame):
    """First and last trade day of the whole ledger, from one scalar subquery.

    Both bounds are fields of the same subquery, which Spark runs once and reuses;
    it is a global aggregate, so only one partial (min, max) per task is combined.
    """
    dated = ledger.where(F.col("trade_date").isNotNull())
    bounds = dated.agg(F.struct(F.min("trade_date").alias("lo"), F.max("trade_date").alias("hi"))).scalar()
    return bounds.getField("lo"), bounds.getField("hi")


def holding_intervals(ledger: DataFrame, bounds=None) -> DataFrame:
    """Each holding's positions as intervals: (account, stock, valid_from, valid_to, count, cost_basis).

    A state starts on a trade day and lasts until the day before the pair's next
    trade day, or until the last trade day of the whole ledger. Every pair also gets
    an opening interval of zeros from the first trade day of the ledger up to the day
    before its own first trade. count and cost_basis are the last non-null end-of-day
    running totals on or before the day, else 0; each is carried on its own. Rows
    without a trade day are not placed. ``bounds`` (first day, last day) defaults to
    the ledger's own; pass the whole ledger's bounds when ``ledger`` is a subset.
    """
    first_day, last_day = bounds if bounds is not None else calendar_bounds(ledger)
    eod = day_end_totals(
        ledger.select(
            "account",
            F.col("symbol").alias("stock"),
            "trade_date",
            F.col("shares"),
            F.col("net_amount"),
        ),
        keys=["account", "stock"],
        day="trade_date",
        measures={"shares": ("eod_count", SHARES), "net_amount": ("eod_basis", MONEY)},
    )
    pair = Window.partitionBy("account", "stock").orderBy("trade_date")
    upto = pair.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = eod.select(
        "account",
        "stock",
        F.col("trade_date").alias("valid_from"),
        F.coalesce(F.date_sub(F.lead("trade_date").over(pair), 1), last_day).alias("valid_to"),
        F.coalesce(F.last("eod_count", ignorenulls=True).over(upto), F.lit(0))
        .cast(SHARES)
        .alias("count"),
        F.coalesce(F.last("eod_basis", ignorenulls=True).over(upto), F.lit(0))
        .cast(MONEY)
        .alias("cost_basis"),
        (F.row_number().over(pair) == 1).alias("_first"),
    )
    opening = states.where(F.col("_first") & (F.col("valid_from") > first_day)).select(
        "account",
        "stock",
        first_day.alias("valid_from"),
        F.date_sub("valid_from", 1).alias("valid_to"),
        F.lit(0).cast(SHARES).alias("count"),
        F.lit(0).cast(MONEY).alias("cost_basis"),
    )
    return states.drop("_first").unionByName(opening)


def requested_intervals(intervals: DataFrame, requests: DataFrame) -> DataFrame:
    """Intervals of accounts with requests, cut to the days between an account's first and last requested one.

    requests has account, start_date and end_date. What is summed per account and day from
    these intervals is complete on every requested day.
    """
    asked = requests.groupBy("account").agg(F.min("start_date").alias("_asked_from"), F.max("end_date").alias("_asked_to"))
    cut = intervals.join(asked, "account").withColumns(
        {"valid_from": F.greatest("valid_from", "_asked_from"), "valid_to": F.least("valid_to", "_asked_to")}
    )
    return cut.where("valid_from <= valid_to").select(*intervals.columns)


def expand_intervals(intervals: DataFrame) -> DataFrame:
    """One row per interval day; a narrow step, no shuffle."""
    return intervals.select(
        "account",
        "stock",
        F.explode(F.sequence("valid_from", "valid_to")).alias("date"),
        "count",
        "cost_basis",
    )


def daily_holdings(ledger: DataFrame) -> DataFrame:
    """(account, stock, date, count, cost_basis) for every observed pair and calendar day."""
    return expand_intervals(holding_intervals(ledger)).select(*HOLDING_COLUMNS)


def holdings_as_of(ledger: DataFrame, as_of: str = "2024-06-28") -> DataFrame:
    """Each pair's last ledger state on or before ``as_of``, zero positions included.

    The rows on or before the day are a prefix of the pair's ledger order, so the
    running totals of its last such row are the strict sums over all of them. That
    is one aggregate, combined partially before the shuffle.
    """
    rows = ledger.where(F.col("trade_date") <= F.lit(as_of).cast("date"))
    return rows.groupBy("account", "symbol").agg(
        strict_sum("shares").cast(SHARES).alias("shares"),
        strict_sum("net_amount").cast(MONEY).alias("cost_basis"),
        F.max("trade_date").alias("last_trade_date"),
    )


_DAILY_HOLDINGS_TEMPLATE = """
WITH ledger AS ({ledger}),
dated AS (SELECT * FROM ledger WHERE trade_date IS NOT NULL),
bounds AS (SELECT min(trade_date) AS lo, max(trade_date) AS hi FROM dated),
pairs AS (SELECT DISTINCT account, symbol FROM dated),
cal AS (SELECT CAST(d AS DATE) AS date
        FROM bounds, range(bounds.lo, bounds.hi + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)),
eod AS (
  SELECT account, symbol, trade_date,
         CASE WHEN sum(nn_s) OVER w = 0 THEN sum(ss) OVER w END AS eod_count,
         CASE WHEN sum(nn_b) OVER w = 0 THEN sum(sb) OVER w END AS eod_basis
  FROM (SELECT account, symbol, trade_date, sum(shares) AS ss,
               count(*) - count(shares) AS nn_s, sum(net_amount) AS sb,
               count(*) - count(net_amount) AS nn_b
        FROM dated GROUP BY ALL)
  WINDOW w AS (PARTITION BY account, symbol ORDER BY trade_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
grid AS (
  SELECT p.account, p.symbol, c.date, e.eod_count, e.eod_basis
  FROM pairs p CROSS JOIN cal c
  LEFT JOIN eod e ON e.account = p.account AND e.symbol = p.symbol AND e.trade_date = c.date
)
SELECT account, symbol AS stock, date,
       CAST(coalesce(last_value(eod_count IGNORE NULLS) OVER w, 0) AS DECIMAL(18,6)) AS count,
       CAST(coalesce(last_value(eod_basis IGNORE NULLS) OVER w, 0) AS DECIMAL(18,2)) AS cost_basis
FROM grid
WINDOW w AS (PARTITION BY account, symbol ORDER BY date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

# DuckDB statement of the daily holdings over the export table, built on a full grid.
DAILY_HOLDINGS_SQL = _DAILY_HOLDINGS_TEMPLATE.format(ledger=CLEAN_LEDGER_SQL)

# DuckDB statement of the positions as of the default day.
HOLDINGS_AS_OF_SQL = f"""
WITH ledger AS ({CLEAN_LEDGER_SQL})
SELECT account, symbol,
       CAST(CASE WHEN count(shares) = count(*) THEN sum(shares) END AS DECIMAL(18,6)) AS shares,
       CAST(CASE WHEN count(net_amount) = count(*) THEN sum(net_amount) END AS DECIMAL(18,2)) AS cost_basis,
       max(trade_date) AS last_trade_date
FROM ledger WHERE trade_date <= DATE '2024-06-28' GROUP BY ALL
"""


def day_end_positions(ledger: DataFrame) -> DataFrame:
    """Each holding's running shares and basis at the end of every day it traded.

    One row per (account, stock, trade day): the totals after the day's last row in
    ledger order, null from the first null term on. Undated rows are left out.
    """
    eod = day_end_totals(
        ledger.select("account", F.col("symbol").alias("stock"), "trade_date", "shares", "net_amount"),
        keys=["account", "stock"],
        day="trade_date",
        measures={"shares": ("count", SHARES), "net_amount": ("cost_basis", MONEY)},
    )
    return eod.select("account", "stock", F.col("trade_date").alias("date"), "count", "cost_basis")


def ledger_calendar(ledger: DataFrame) -> DataFrame:
    """One row: the first and last trade day of the ledger and the number of calendar days."""
    dated = ledger.where(F.col("trade_date").isNotNull())
    out = dated.agg(F.min("trade_date").alias("first_day"), F.max("trade_date").alias("last_day"))
    return out.withColumn("calendar_days", (F.datediff("last_day", "first_day") + 1).cast("int"))
