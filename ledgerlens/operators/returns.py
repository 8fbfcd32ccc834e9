"""Returns: Modified Dietz, daily, time-weighted and money-weighted returns.

Cash flows are not read from the ledger. They are inferred from changes in the daily
total cost basis: any day whose basis differs from the previous present day's is a
flow of that difference, and the first such change of a period is the opening
balance, which is part of the start value rather than a flow.

Every period computation is one window pass and one aggregate keyed by the period
(a request, an account-month, a household-year), so any number of periods are
computed in a single job. A period holds at most one row per calendar day.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ledgerlens.operators.ledger import ACCOUNT_LABELS_SQL
from ledgerlens.operators.valuation import (
    PORTFOLIO_HISTORY_SQL,
    PORTFOLIO_HISTORY_WIDE_SQL,
    STORED_PRICES_SQL,
    TOTAL,
)

# The rate solver runs in Python workers. Shipping the module by value lets executors
# run it without this package installed where they start.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def requests_for_accounts(requests: DataFrame, labels: DataFrame) -> DataFrame:
    """Requests that can produce a return: a known account and an end date.

    The account is the label of the trimmed account number.
    """
    rows = requests.select(
        "request_id",
        F.trim(F.col("account_number")).alias("account_number"),
        "start_date",
        "end_date",
    ).where(F.col("account_number").isNotNull() & F.col("end_date").isNotNull())
    return rows.join(labels, "account_number").select("request_id", "account", "start_date", "end_date")


def period_rows(history: DataFrame, requests: DataFrame) -> DataFrame:
    """History rows of each request's account with start_date <= date <= end_date.

    An equi-join on account with a range condition; an account has at most one
    history row per day and metric, so no key can grow beyond the calendar.
    """
    return history.join(requests, "account").where(
        F.col("date").between(F.col("start_date"), F.col("end_date"))
    ).drop("start_date", "end_date")


def modified_dietz_detail(history: DataFrame, requests: DataFrame) -> DataFrame:
    """Long history rows inside each request's period with the day offset from its first day."""
    rows = period_rows(history, requests)
    first = F.min("date").over(Window.partitionBy("request_id"))
    return rows.select(
        "request_id",
        "account",
        "date",
        "metric",
        "amount",
        F.datediff("date", first).cast("int").alias("days_since_start"),
    )


def _flow_columns(keys: Sequence[str], basis: str) -> list[Column]:
    """Day offset, basis change and whether the change is a flow (not the first)."""
    ordered = Window.partitionBy(*keys).orderBy("date")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    change = F.col(basis) - F.coalesce(F.lag(basis).over(ordered), F.lit(0))
    return [
        F.datediff("date", F.min("date").over(Window.partitionBy(*keys))).cast("int").alias("_day"),
        (F.datediff(F.max("date").over(Window.partitionBy(*keys)), F.min("date").over(Window.partitionBy(*keys))) + 1)
        .cast("int")
        .alias("_span"),
        change.cast(TOTAL).alias("_change"),
        F.sum(F.when(change != 0, 1).otherwise(0)).over(running).alias("_nonzero_rank"),
    ]


def dietz_periods(
    series: DataFrame, keys: Sequence[str], value: str, basis: str, with_arrays: bool = False
) -> DataFrame:
    """Modified Dietz per period of ``series`` (keys..., date, value, basis).

    R = (V1 - V0 - sum F) / (V0 + sum F * (T - d) / T), with V0 and V1 the values on
    the first and last present day, T the days from first to last counting both, and
    flows F on day offsets d. The denominator is returned as capital; a zero one makes it
    and the return null.
    """
    staged = series.select(*keys, "date", value, basis, *_flow_columns(keys, basis))
    is_flow = (F.col("_change") != 0) & (F.col("_nonzero_rank") > 1)
    flow = F.when(is_flow, F.col("_change"))
    aggs = [
        F.min_by(value, "date").cast(TOTAL).alias("start_value"),
        F.max_by(value, "date").cast(TOTAL).alias("end_value"),
        F.coalesce(F.sum(flow), F.lit(0)).cast(TOTAL).alias("flow_total"),
        F.coalesce(F.sum(flow * (F.col("_span") - F.col("_day"))), F.lit(0)).alias("_weighted"),
        F.max("_span").alias("days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    ]
    if with_arrays:
        aggs += [
            F.sort_array(F.collect_list(F.struct("date", F.col(value).cast(TOTAL).alias("v")))).alias("_values"),
            F.sort_array(
                F.collect_list(F.when(is_flow, F.struct("date", F.col("_change").alias("f"), F.col("_day").alias("d"))))
            ).alias("_flows"),
        ]
    out = staged.groupBy(*keys).agg(*aggs)
    gain = (F.col("end_value") - F.col("start_value") - F.col("flow_total")).cast("double")
    capital = F.col("start_value").cast("double") + F.col("_weighted").cast("double") / F.col("days")
    # Exact decimals tell a zero denominator from a small one.
    paid_in = F.col("start_value").cast("decimal(28,10)") * F.col("days").cast("decimal(6,0)")
    is_zero = paid_in == (-F.col("_weighted")).cast("decimal(35,10)")
    out = out.withColumn("capital", F.when(~is_zero, capital)).withColumn("dietz_return", gain / F.col("capital")).drop("_weighted")
    if with_arrays:
        out = (
            out.withColumn("portfolio_value", F.transform("_values", lambda x: x["v"]))
            .withColumn("contribution_amounts", F.transform("_flows", lambda x: x["f"]))
            .withColumn("contribution_day", F.transform("_flows", lambda x: x["d"]))
            .drop("_values", "_flows")
        )
    return out


def modified_dietz_returns(wide: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per request with history days in its period: the return and its parts."""
    rows = period_rows(wide, requests)
    out = dietz_periods(rows, ["request_id", "account"], "daily_market_value", "daily_cost_basis", True)
    return out.select(
        "request_id",
        "account",
        "portfolio_value",
        "contribution_amounts",
        "contribution_day",
        F.col("start_value").alias("portfolio_start_value"),
        F.col("end_value").alias("portfolio_last_value"),
        F.col("days").alias("portfolio_age"),
        "dietz_return",
    )


def monthly_account_returns(wide: DataFrame) -> DataFrame:
    """Modified Dietz of every account for every calendar month with history."""
    series = wide.withColumn("month", F.trunc("date", "month"))
    out = dietz_periods(series, ["account", "month"], "daily_market_value", "daily_cost_basis")
    return out.select("account", "month", "start_value", "end_value", "flow_total", "days", "dietz_return")


def yearly_account_returns(wide: DataFrame) -> DataFrame:
    """Modified Dietz of every account for every calendar year with history."""
    series = wide.withColumn("year", F.year("date"))
    out = dietz_periods(series, ["account", "year"], "daily_market_value", "daily_cost_basis")
    return out.select("account", "year", "start_value", "end_value", "flow_total", "days", "dietz_return")


def household_yearly_returns(household_daily: DataFrame) -> DataFrame:
    """Modified Dietz of each household per calendar year, its accounts as one portfolio."""
    series = household_daily.withColumn("year", F.year("date"))
    out = dietz_periods(series, ["household_id", "year"], "market_value", "cost_basis")
    return out.select("household_id", "year", "start_value", "end_value", "flow_total", "dietz_return")


def _flow_adjusted(keys: Sequence[str]) -> Column:
    """(V - V' - (B - B')) / V' against the previous present row; null if V' is 0 or absent."""
    ordered = Window.partitionBy(*keys).orderBy("date")
    prev_v = F.lag("daily_market_value").over(ordered)
    prev_b = F.lag("daily_cost_basis").over(ordered)
    gain = F.col("daily_market_value") - prev_v - (F.col("daily_cost_basis") - prev_b)
    return F.when(prev_v != 0, gain.cast("double") / prev_v.cast("double"))


def account_daily_returns(wide: DataFrame) -> DataFrame:
    """Flow-adjusted day-over-day return of each account's value."""
    return wide.select("account", "date", _flow_adjusted(["account"]).alias("daily_return"))


def rolling_volatility(daily: DataFrame, days: int = 21) -> DataFrame:
    """Sample standard deviation of the returns of the day and the previous days - 1 present days."""
    frame = Window.partitionBy("account").orderBy("date").rowsBetween(-(days - 1), Window.currentRow)
    n = F.count("daily_return").over(frame)
    return daily.select(
        "account",
        "date",
        n.cast("int").alias("n"),
        F.when(n >= 2, F.stddev_samp("daily_return").over(frame)).alias(f"vol_{days}"),
    )


def time_weighted_returns(wide: DataFrame, requests: DataFrame) -> DataFrame:
    """Chained flow-adjusted daily returns over each request's present days."""
    rows = period_rows(wide, requests).withColumn("_r", _flow_adjusted(["request_id"]))
    ordered = Window.partitionBy("request_id").orderBy("date")
    rows = rows.withColumn("_first", F.row_number().over(ordered) == 1)
    undefined = F.count_if(~F.col("_first") & F.col("_r").isNull())
    chained = F.coalesce(F.product(F.when(~F.col("_first"), F.lit(1.0) + F.col("_r"))), F.lit(1.0)) - 1
    out = rows.groupBy("request_id", "account").agg(
        F.count(F.lit(1)).cast("int").alias("days_used"),
        F.when(undefined == 0, chained).alias("twr"),
    )
    return out.select("request_id", "account", "days_used", "twr")


def account_drawdown(wide: DataFrame) -> DataFrame:
    """Largest fall from a running peak of daily market value, with its peak and trough days."""
    ordered = Window.partitionBy("account").orderBy("date")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    value = F.col("daily_market_value")
    # The day number is negated so that the earliest day of equal peaks is the greatest.
    peak = F.max(F.struct(value, (-F.unix_date("date")).alias("day"))).over(running)
    staged = wide.where(value.isNotNull()).select("account", "date", value.alias("v"), peak.alias("_p"))
    staged = staged.select("account", "date", "v", F.col("_p.daily_market_value").alias("peak"), F.col("_p.day").alias("peak_day"))
    staged = staged.where(F.col("peak") > 0).withColumn(
        "dd", (F.col("peak") - F.col("v")).cast("double") / F.col("peak").cast("double")
    )
    trough = staged.groupBy("account").agg(
        F.min(F.struct((-F.col("dd")).alias("neg"), F.col("date").alias("day"), "peak_day")).alias("_t")
    )
    return trough.select(
        "account",
        (-F.col("_t.neg")).alias("max_drawdown"),
        F.date_from_unix_date(-F.col("_t.peak_day")).alias("peak_date"),
        F.col("_t.day").alias("trough_date"),
    )


_IRR_SCHEMA = StructType(
    [StructField("irr_daily", DoubleType()), StructField("irr_period", DoubleType())]
)


def _value(logs: np.ndarray, signs: np.ndarray, powers: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """sum(signs * exp(logs + powers * x)) for each x, scaled, and its rounding error."""
    exponents = logs + np.multiply.outer(x, powers)
    terms = np.exp(exponents - exponents.max(-1, keepdims=True))
    return terms @ signs, 1e-15 * (terms * (4 + np.abs(exponents))).sum(-1)


def _crossing(logs: np.ndarray, signs: np.ndarray, powers: np.ndarray, low: float, high: float, left: float) -> float:
    """The one x between low and high where the sum stops having the sign ``left``."""
    sign_at = lambda x: np.sign(_value(logs, signs, powers, np.atleast_1d(x))[0])
    if low == -np.inf:
        low, step = min(high, 0.0) - 1, 1.0
        while sign_at(low)[0] != left:
            low, step = low - step, 2 * step
    if high == np.inf:
        high, step = max(low, 0.0) + 1, 1.0
        while sign_at(high)[0] == left:
            high, step = high + step, 2 * step
    for _ in range(12):
        grid = np.linspace(low, high, 33)
        past = max(1, int(np.argmax(np.append(sign_at(grid[:-1]) != left, True))))
        low, high = grid[past - 1], grid[past]
    return float(low + high) / 2


def _roots(coef: np.ndarray, powers: np.ndarray) -> list[float]:
    """Every x with sum(coef * exp(powers * x)) = 0, for ascending powers and no zero coef.

    A sum whose coefficients change sign once has one root. Dividing a sum by a power
    between two terms of different sign and taking the derivative removes one change, and
    between two neighbouring roots of the result the sum crosses zero at most once. So the
    roots of the simplest derivative lead back to those of the sum, none of them missed.
    Magnitudes are kept as logarithms, since they span far more than a double can.
    """
    levels = [(np.log(np.abs(coef)), np.sign(coef))]
    while True:
        logs, signs = levels[-1]
        changes = np.flatnonzero(signs[1:] != signs[:-1])
        if len(changes) < 2:
            break
        off = powers - powers[changes[0] : changes[0] + 2].mean()
        levels.append((logs + np.log(np.abs(off)), signs * np.sign(off)))
    found: list[float] = []
    for logs, signs in reversed(levels):
        sides = [signs[0]]
        if found:
            value, error = _value(logs, signs, powers, np.array(found))
            sides += list(np.where(np.abs(value) <= error, 0, np.sign(value)))
        sides.append(signs[-1])
        ends, roots = [-np.inf, *found, np.inf], []
        for k in range(1, len(ends)):
            if sides[k - 1] * sides[k] < 0:
                roots.append(_crossing(logs, signs, powers, ends[k - 1], ends[k], sides[k - 1]))
            elif sides[k] == 0:
                roots.append(ends[k])
        found = roots
    return found


def _solve_rate(v0: float, v1: float, span: int, flows: np.ndarray, days: np.ndarray) -> tuple:
    """Daily rate r > -1 with V0 (1+r)^T + sum F (1+r)^(T-d) = V1, if it exists and is unique."""
    powers, at = np.unique(np.concatenate(([0.0], span - days, [span])), return_inverse=True)
    coef = np.bincount(at, np.concatenate(([-v1], flows, [v0])))
    roots = _roots(coef[coef != 0], powers[coef != 0]) if coef.any() else []
    if len(roots) != 1:
        return (None, None)
    return (float(np.expm1(roots[0])), float(np.expm1(span * roots[0])))


@F.pandas_udf(_IRR_SCHEMA)
def _irr(v0: pd.Series, v1: pd.Series, span: pd.Series, flows: pd.Series, days: pd.Series) -> pd.DataFrame:
    out = [
        _solve_rate(float(a), float(b), int(t), np.asarray(f, dtype=float), np.asarray(d, dtype=float))
        for a, b, t, f, d in zip(v0, v1, span, flows, days)
    ]
    return pd.DataFrame(out, columns=["irr_daily", "irr_period"])


def money_weighted_returns(dietz: DataFrame) -> DataFrame:
    """Internal daily rate of each request from the values and flows of its Dietz row.

    The root is found per request in an Arrow-batched function; the requests are
    spread over tasks like any other rows.
    """
    solved = dietz.select(
        "request_id",
        _irr(
            F.col("portfolio_start_value").cast("double"),
            F.col("portfolio_last_value").cast("double"),
            F.col("portfolio_age"),
            F.transform("contribution_amounts", lambda x: x.cast("double")),
            F.transform("contribution_day", lambda x: x.cast("double")),
        ).alias("r"),
    )
    return solved.select("request_id", "r.irr_daily", "r.irr_period")


def benchmark_relative_returns(
    wide: DataFrame, requests: DataFrame, prices: DataFrame, benchmark: str = "ZTMKX"
) -> DataFrame:
    """Each request's return against the benchmark fund's price return over the same days."""
    periods = dietz_periods(
        period_rows(wide, requests), ["request_id", "account"], "daily_market_value", "daily_cost_basis"
    )
    bench = prices.where(F.col("stock") == F.lit(benchmark)).select("date", "price_close")
    first = bench.select(F.col("date").alias("_first"), F.col("price_close").alias("_p0"))
    last = bench.select(F.col("date").alias("_last"), F.col("price_close").alias("_p1"))
    rows = (
        periods.select("request_id", "dietz_return", F.col("first_date").alias("_first"), F.col("last_date").alias("_last"))
        .join(first, "_first", "left")
        .join(last, "_last", "left")
    )
    bench_return = F.when(F.col("_p0") != 0, F.col("_p1").cast("double") / F.col("_p0").cast("double") - 1)
    return rows.select(
        "request_id",
        "dietz_return",
        bench_return.alias("benchmark_return"),
        (F.col("dietz_return") - bench_return).alias("excess_return"),
    )


def inferred_cash_flows(wide: DataFrame) -> DataFrame:
    """Days whose total cost basis differs from the account's previous present day.

    The change is the flow; the account's first present day is the opening balance.
    """
    ordered = Window.partitionBy("account").orderBy("date")
    prev = F.lag("daily_cost_basis").over(ordered)
    rows = wide.select(
        "account",
        "date",
        (F.col("daily_cost_basis") - F.coalesce(prev, F.lit(0))).cast(TOTAL).alias("flow"),
        prev.isNull().alias("is_opening"),
    )
    return rows.where(F.col("flow") != 0)


def dietz_sql(series: str, keys: str, arrays: bool = False) -> str:
    """DuckDB statement of the Modified Dietz aggregate over a ``series`` CTE (keys, date, v, b)."""
    is_flow = "ch <> 0 AND nz > 1"
    lists = (
        f""", list(v ORDER BY date) AS portfolio_value,
        coalesce(list(ch ORDER BY date) FILTER (WHERE {is_flow}), []) AS contribution_amounts,
        coalesce(list(d ORDER BY date) FILTER (WHERE {is_flow}), []) AS contribution_day"""
        if arrays
        else ""
    )
    return f"""
WITH series AS ({series}),
s AS (SELECT *, CAST(date - min(date) OVER p AS INTEGER) AS d,
             CAST(max(date) OVER p - min(date) OVER p + 1 AS INTEGER) AS span,
             CAST(b - coalesce(lag(b) OVER o, 0) AS DECIMAL(38,10)) AS ch
      FROM series WINDOW p AS (PARTITION BY {keys}), o AS (PARTITION BY {keys} ORDER BY date)),
f AS (SELECT *, sum(CASE WHEN ch <> 0 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY {keys} ORDER BY date ROWS UNBOUNDED PRECEDING) AS nz FROM s),
g AS (SELECT {keys}, CAST(arg_min(v, date) AS DECIMAL(38,10)) AS start_value,
             CAST(arg_max(v, date) AS DECIMAL(38,10)) AS end_value,
             CAST(coalesce(sum(ch) FILTER (WHERE {is_flow}), 0) AS DECIMAL(38,10)) AS flow_total,
             coalesce(sum(ch * (span - d)) FILTER (WHERE {is_flow}), 0) AS weighted,
             max(span) AS days {lists}
      FROM f GROUP BY {keys})
SELECT *, CASE WHEN CAST(start_value AS DOUBLE) + CAST(weighted AS DOUBLE) / days <> 0
               THEN CAST(end_value - start_value - flow_total AS DOUBLE)
                    / (CAST(start_value AS DOUBLE) + CAST(weighted AS DOUBLE) / days) END AS dietz_return
FROM g
"""


def _requests_sql(labels: str) -> str:
    return f"""
SELECT r.request_id, l.account, r.start_date, r.end_date
FROM period_requests r JOIN ({labels}) l ON l.account_number = trim(r.account_number)
WHERE r.end_date IS NOT NULL
"""


def _period_rows_sql(wide: str, labels: str) -> str:
    return f"""
SELECT q.request_id, q.account, w.date, w.daily_market_value AS v, w.daily_cost_basis AS b
FROM ({_requests_sql(labels)}) q JOIN ({wide}) w ON w.account = q.account
 AND w.date BETWEEN q.start_date AND q.end_date
"""


_DIETZ_RETURNS = dietz_sql(_period_rows_sql(PORTFOLIO_HISTORY_WIDE_SQL, ACCOUNT_LABELS_SQL), "request_id, account", True)

# DuckDB statements over the input tables for the same returns.
MODIFIED_DIETZ_RETURNS_SQL = f"""
SELECT request_id, account, portfolio_value, contribution_amounts, contribution_day,
       start_value AS portfolio_start_value, end_value AS portfolio_last_value,
       days AS portfolio_age, dietz_return
FROM ({_DIETZ_RETURNS})
"""

MODIFIED_DIETZ_DETAIL_SQL = f"""
WITH h AS ({PORTFOLIO_HISTORY_SQL}), q AS ({_requests_sql(ACCOUNT_LABELS_SQL)})
SELECT q.request_id, q.account, h.date, h.metric, h.amount,
       CAST(h.date - min(h.date) OVER (PARTITION BY q.request_id) AS INTEGER) AS days_since_start
FROM q JOIN h ON h.account = q.account AND h.date BETWEEN q.start_date AND q.end_date
"""

MONTHLY_ACCOUNT_RETURNS_SQL = f"""
SELECT account, month, start_value, end_value, flow_total, days, dietz_return FROM ({dietz_sql(
    f"SELECT account, CAST(date_trunc('month', date) AS DATE) AS month, date, daily_market_value AS v, "
    f"daily_cost_basis AS b FROM ({PORTFOLIO_HISTORY_WIDE_SQL})",
    "account, month",
)})
"""

YEARLY_ACCOUNT_RETURNS_SQL = f"""
SELECT account, year, start_value, end_value, flow_total, days, dietz_return FROM ({dietz_sql(
    f"SELECT account, CAST(year(date) AS INTEGER) AS year, date, daily_market_value AS v, "
    f"daily_cost_basis AS b FROM ({PORTFOLIO_HISTORY_WIDE_SQL})",
    "account, year",
)})
"""

ACCOUNT_DAILY_RETURNS_SQL = f"""
SELECT account, date,
       CASE WHEN lag(daily_market_value) OVER o <> 0 THEN
         CAST(daily_market_value - lag(daily_market_value) OVER o
              - (daily_cost_basis - lag(daily_cost_basis) OVER o) AS DOUBLE)
         / CAST(lag(daily_market_value) OVER o AS DOUBLE) END AS daily_return
FROM ({PORTFOLIO_HISTORY_WIDE_SQL}) WINDOW o AS (PARTITION BY account ORDER BY date)
"""

ROLLING_VOLATILITY_SQL = f"""
SELECT account, date, CAST(count(daily_return) OVER w AS INTEGER) AS n,
       CASE WHEN count(daily_return) OVER w >= 2 THEN stddev_samp(daily_return) OVER w END AS vol_21
FROM ({ACCOUNT_DAILY_RETURNS_SQL})
WINDOW w AS (PARTITION BY account ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)
"""

TIME_WEIGHTED_RETURNS_SQL = f"""
WITH r AS (
  SELECT request_id, account, date, row_number() OVER o = 1 AS first_day,
         CASE WHEN lag(v) OVER o <> 0 THEN
           CAST(v - lag(v) OVER o - (b - lag(b) OVER o) AS DOUBLE) / CAST(lag(v) OVER o AS DOUBLE) END AS r
  FROM ({_period_rows_sql(PORTFOLIO_HISTORY_WIDE_SQL, ACCOUNT_LABELS_SQL)})
  WINDOW o AS (PARTITION BY request_id ORDER BY date))
SELECT request_id, account, CAST(count(*) AS INTEGER) AS days_used,
       CASE WHEN count(*) FILTER (WHERE NOT first_day AND r IS NULL) = 0
            THEN coalesce(product(1 + r) FILTER (WHERE NOT first_day), 1.0) - 1 END AS twr
FROM r GROUP BY request_id, account
"""

ACCOUNT_DRAWDOWN_SQL = f"""
WITH wide AS ({PORTFOLIO_HISTORY_WIDE_SQL}),
p AS (SELECT account, date, daily_market_value AS v,
             max(daily_market_value) OVER (PARTITION BY account ORDER BY date ROWS UNBOUNDED PRECEDING) AS peak
      FROM wide),
d AS (SELECT *, CAST(peak - v AS DOUBLE) / CAST(peak AS DOUBLE) AS dd FROM p WHERE peak > 0),
t AS (SELECT account, max(dd) AS max_drawdown, arg_min(date, (-dd, date)) AS trough_date,
             arg_min(peak, (-dd, date)) AS pk FROM d GROUP BY account)
SELECT t.account, t.max_drawdown,
       (SELECT min(w.date) FROM wide w WHERE w.account = t.account AND w.date <= t.trough_date
          AND w.daily_market_value = t.pk) AS peak_date,
       t.trough_date
FROM t
"""

BENCHMARK_RELATIVE_RETURNS_SQL = f"""
WITH m AS ({MODIFIED_DIETZ_RETURNS_SQL}), det AS ({MODIFIED_DIETZ_DETAIL_SQL}),
e AS (SELECT request_id, min(date) AS d0, max(date) AS d1 FROM det GROUP BY 1),
p AS (SELECT * FROM ({STORED_PRICES_SQL}) WHERE stock = 'ZTMKX'),
x AS (SELECT m.request_id, m.dietz_return,
             CASE WHEN p0.price_close <> 0
                  THEN CAST(p1.price_close AS DOUBLE) / CAST(p0.price_close AS DOUBLE) - 1 END AS benchmark_return
      FROM m LEFT JOIN e USING (request_id)
      LEFT JOIN p p0 ON p0.date = e.d0 LEFT JOIN p p1 ON p1.date = e.d1)
SELECT request_id, dietz_return, benchmark_return, dietz_return - benchmark_return AS excess_return FROM x
"""

INFERRED_CASH_FLOWS_SQL = f"""
SELECT * FROM (
  SELECT account, date,
         CAST(daily_cost_basis - coalesce(lag(daily_cost_basis) OVER o, 0) AS DECIMAL(38,10)) AS flow,
         lag(daily_cost_basis) OVER o IS NULL AS is_opening
  FROM ({PORTFOLIO_HISTORY_WIDE_SQL}) WINDOW o AS (PARTITION BY account ORDER BY date))
WHERE flow <> 0
"""
