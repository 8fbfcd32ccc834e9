"""What lies behind an account's value: its holdings, an index instead, corrected closes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.returns import YEARLY_ACCOUNT_RETURNS_SQL, dietz_periods
from ledgerlens.operators.valuation import (
    PORTFOLIO_HISTORY_WIDE_SQL,
    STORED_PRICES_SQL,
    TOTAL,
    VALUE,
    VALUED_HOLDINGS_SQL,
    value_intervals,
)

INDEX_FUND = "ZTMKX"


def holding_return_contributions(intervals: DataFrame, wide: DataFrame, prices: DataFrame) -> DataFrame:
    """Each account's yearly return, split into what every holding contributed.

    Holdings are valued on the account's first and last day of the year only. A holding's
    gain is its change in value less the money put into it; its contribution is the gain
    over the year's capital, so contributions add up to the account's return.
    """
    years = dietz_periods(
        wide.withColumn("year", F.year("date")), ["account", "year"], "daily_market_value", "daily_cost_basis"
    ).select("account", "year", "first_date", "last_date", "capital")
    days = years.select("account", F.explode(F.array_distinct(F.array("first_date", "last_date"))).alias("_day"))
    held = intervals.join(days, "account").where(F.col("_day").between(F.col("valid_from"), F.col("valid_to")))
    held = held.withColumns({"valid_from": F.col("_day"), "valid_to": F.col("_day")}).drop("_day")
    valued = value_intervals(held, prices).withColumn("year", F.year("date")).join(years, ["account", "year"])

    on = lambda day, amount: F.coalesce(F.sum(F.when(F.col("date") == F.col(day), F.col(amount))), F.lit(0)).cast(TOTAL)
    sums = valued.groupBy("account", "year", "stock", "capital").agg(
        on("first_date", "market_value").alias("start_value"),
        on("last_date", "market_value").alias("end_value"),
        (on("last_date", "cost_basis") - on("first_date", "cost_basis")).cast(TOTAL).alias("net_flow"),
    )
    gain = (F.col("end_value") - F.col("start_value") - F.col("net_flow")).cast(TOTAL)
    return sums.withColumn("gain", gain).select(
        "account", "year", "stock", "start_value", "end_value", "net_flow", "gain",
        (F.col("gain").cast("double") / F.col("capital")).alias("contribution"),
    )


def index_equivalent_value(wide: DataFrame, prices: DataFrame, last_day: Column, fund: str = INDEX_FUND) -> DataFrame:
    """What each account would be worth had its money gone into an index fund on the same days.

    A change in cost basis buys or sells shares of the fund at the day's close, or at the
    latest earlier one. Without any, the value is unknown from that day on. ``last_day``
    is the last day of the history; closes are carried forward up to it.
    """
    closes = prices.where((F.col("stock") == fund) & (F.col("price_close") != 0) & (F.col("date") <= last_day))
    following = F.date_sub(F.lead("date").over(Window.partitionBy("stock").orderBy("date")), 1)
    # One row per day of the calendar.
    daily = closes.withColumn("_until", F.coalesce(following, last_day)).select(
        F.explode(F.sequence("date", "_until")).alias("date"), F.col("price_close").cast("double").alias("_price")
    )
    ordered = Window.partitionBy("account").orderBy("date")
    flow = F.col("daily_cost_basis") - F.coalesce(F.lag("daily_cost_basis").over(ordered), F.lit(0))
    rows = wide.withColumn("_flow", flow.cast("double")).join(F.broadcast(daily), "date", "left")
    known = F.count_if(F.col("_price").isNull()).over(ordered) == 0
    shares = F.sum(F.col("_flow") / F.col("_price")).over(ordered)
    return rows.select(
        "account", "date", "daily_market_value", "daily_cost_basis", F.when(known, shares * F.col("_price")).alias("index_value")
    )


def corrected_prices(quotes: DataFrame) -> DataFrame:
    """One close per (stock, date), the latest fetched; of equal fetch times, the greatest."""
    latest = quotes.where(F.col("close").isNotNull()).groupBy(F.col("symbol").alias("stock"), F.col("quote_date").alias("date"))
    return latest.agg(F.max(F.struct("fetched_at", "close")).alias("_q")).select("stock", "date", F.col("_q.close").alias("corrected_close"))


def price_correction_impact(intervals: DataFrame, prices: DataFrame, corrected: DataFrame, tasks: int | None = None) -> DataFrame:
    """Account-days whose value would change if corrected closes replaced the stored ones.

    Both values are summed in one pass over the account's holdings. Days on which the
    changes cancel out are listed too.
    """
    both = prices.join(corrected, ["stock", "date"])
    valued = value_intervals(intervals.where(F.col("count") != 0), both, also=["corrected_close"], by=["account"], tasks=tasks)
    corrected_value = (F.col("count") * F.col("corrected_close")).cast(VALUE)
    days = valued.groupBy("account", "date").agg(
        F.count_if(F.col("price_close") != F.col("corrected_close")).alias("affected_holdings"),
        F.sum("market_value").cast(TOTAL).alias("stored_value"),
        F.sum(corrected_value).cast(TOTAL).alias("corrected_value"),
    )
    difference = (F.col("corrected_value") - F.col("stored_value")).cast(TOTAL)
    return days.where(F.col("affected_holdings") > 0).withColumn("difference", difference)


# DuckDB statements over the export and quote tables for the same reports.
HOLDING_RETURN_CONTRIBUTIONS_SQL = f"""
WITH valued AS ({VALUED_HOLDINGS_SQL}), wide AS ({PORTFOLIO_HISTORY_WIDE_SQL}), yearly AS ({YEARLY_ACCOUNT_RETURNS_SQL}),
ends AS (SELECT account, CAST(year(date) AS INTEGER) AS year, min(date) AS a, max(date) AS z FROM wide GROUP BY ALL),
sides AS (
  SELECT e.account, e.year, v.stock,
         CAST(coalesce(sum(v.market_value) FILTER (v.date = a), 0) AS DECIMAL(38,10)) AS start_value,
         CAST(coalesce(sum(v.market_value) FILTER (v.date = z), 0) AS DECIMAL(38,10)) AS end_value,
         CAST(coalesce(sum(v.cost_basis) FILTER (v.date = z), 0) - coalesce(sum(v.cost_basis) FILTER (v.date = a), 0)
              AS DECIMAL(38,10)) AS net_flow
  FROM ends e JOIN valued v ON v.account = e.account AND v.date IN (a, z) GROUP BY ALL)
SELECT account, s.year, stock, s.start_value, s.end_value, net_flow, s.end_value - s.start_value - net_flow AS gain,
       CAST(s.end_value - s.start_value - net_flow AS DOUBLE) * dietz_return
         / CAST(y.end_value - y.start_value - y.flow_total AS DOUBLE) AS contribution
FROM sides s JOIN yearly y USING (account, year)
"""

INDEX_EQUIVALENT_VALUE_SQL = f"""
WITH wide AS ({PORTFOLIO_HISTORY_WIDE_SQL}), fund AS (SELECT date AS day, price_close FROM ({STORED_PRICES_SQL}) WHERE stock = 'ZTMKX'),
priced AS (SELECT w.*, CAST(price_close AS DOUBLE) AS p,
                  CAST(daily_cost_basis - coalesce(lag(daily_cost_basis) OVER (PARTITION BY account ORDER BY date), 0) AS DOUBLE) AS flow
           FROM wide w ASOF LEFT JOIN fund f ON w.date >= f.day)
SELECT account, date, daily_market_value, daily_cost_basis,
       CASE WHEN count(*) OVER o = count(p) OVER o THEN p * sum(flow / p) OVER o END AS index_value
FROM priced WINDOW o AS (PARTITION BY account ORDER BY date)
"""

PRICE_CORRECTION_IMPACT_SQL = f"""
WITH valued AS ({VALUED_HOLDINGS_SQL}),
latest AS (SELECT symbol AS stock, quote_date AS date, arg_max(close, (fetched_at, close)) AS c
           FROM daily_quotes WHERE close IS NOT NULL GROUP BY ALL)
SELECT account, date, count(*) FILTER (count <> 0 AND c <> price_close) AS affected_holdings,
       CAST(sum(market_value) AS DECIMAL(38,10)) AS stored_value, CAST(sum(count * c) AS DECIMAL(38,10)) AS corrected_value,
       CAST(sum(count * c) - sum(market_value) AS DECIMAL(38,10)) AS difference
FROM valued JOIN latest USING (stock, date) GROUP BY account, date HAVING affected_holdings > 0
"""
