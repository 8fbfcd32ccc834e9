"""Valuation: closes per stock and day, valued holdings and daily portfolio totals.

Valued holdings are found by joining each holding interval to the closes inside it,
not by expanding the calendar and joining every day. The closes of a stock are one row
with a list of them, of which an interval takes its part. What is summed per account is
dealt by account in this form, one row for each interval, and turned into days only
there. So the (pairs x days) table is never shuffled, and neither are the account's days.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, LongType

from ledgerlens.functions import strict_sum
from ledgerlens.operators.holdings import DAILY_HOLDINGS_SQL, calendar_bounds, holding_intervals
from ledgerlens.operators.ledger import CLEAN_LEDGER_SQL, MONEY, PRICE, SHARES

# The sums per day run in Python workers, which need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VALUE = DecimalType(31, 10)
TOTAL = DecimalType(38, 10)

VALUED_COLUMNS = ("account", "stock", "date", "count", "cost_basis", "price_close", "market_value")
METRICS = ("daily_market_value", "daily_cost_basis", "profit")


def stored_prices(quotes: DataFrame) -> DataFrame:
    """One close per (stock, date): from the earliest fetch day with a non-null close.

    Among rows of that fetch day the greatest close wins. This is the state the
    incremental price store reaches after loading every fetch day in order, computed
    as one aggregate: min over (fetch day, -close) is combined map-side.
    """
    rows = quotes.where(F.col("close").isNotNull()).select(
        F.col("symbol").alias("stock"),
        F.col("quote_date").alias("date"),
        F.struct(
            F.to_date("fetched_at").alias("fetched_on"), (-F.col("close")).alias("neg_close")
        ).alias("_fetch"),
    )
    first = rows.groupBy("stock", "date").agg(F.min("_fetch").alias("_first"))
    return first.select(
        "stock",
        "date",
        (-F.col("_first.neg_close")).cast(PRICE).alias("price_close"),
        F.col("_first.fetched_on").alias("fetched_on"),
    )


def prices_for_ledger(ledger: DataFrame, prices: DataFrame) -> DataFrame:
    """Stored closes of the ledger's symbols between its first and last trade day."""
    first_day, last_day = calendar_bounds(ledger)
    symbols = ledger.select(F.col("symbol").alias("stock")).distinct()
    return (
        prices.where(F.col("date").between(first_day, last_day))
        .join(symbols, "stock", "left_semi")
        .select("stock", "date", "price_close")
    )


def interval_months(intervals: DataFrame) -> DataFrame:
    """Each interval once per month that it touches, named by the month's first day in _month."""
    return intervals.withColumn(
        "_month",
        F.explode(
            F.sequence(
                F.trunc("valid_from", "month"),
                F.trunc("valid_to", "month"),
                F.expr("INTERVAL 1 MONTH"),
            )
        ),
    )


def close_series(prices: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per stock: _start, the day of its first close, and a list per column with a place for each day since.

    prices has one row per stock and day with a close. Days without a close hold nulls.
    """
    by_day = Window.partitionBy("stock").orderBy("date")
    gap = F.coalesce(F.datediff(F.lead("date").over(by_day), "date"), F.lit(1)) - 1
    rows = prices.select("stock", "date", *columns, gap.alias("_gap"))
    days = rows.groupBy("stock").agg(F.min("date").alias("_start"), F.sort_array(F.collect_list(F.struct("date", *columns, "_gap"))).alias("_days"))

    def places(column: str) -> Column:
        kind = prices.schema[column].dataType
        nothing = lambda day: F.array_repeat(F.lit(None).cast(kind), day["_gap"])
        return F.flatten(F.transform("_days", lambda day: F.concat(F.array(day[column]), nothing(day))))

    return days.select("stock", "_start", *[places(c).alias(f"_{c}") for c in columns])


def interval_closes(
    intervals: DataFrame, prices: DataFrame, columns: Sequence[str], by: Sequence[str] = (), tasks: int | None = None
) -> DataFrame:
    """Intervals with the closes inside them: _first, the first such day, and a list per column of ``prices``.

    The lists have a place for each day from _first on; days without a close hold nulls. With
    ``by``, the rows come dealt by these columns of ``intervals``, over ``tasks`` tasks if given,
    so that sums and windows over them and more columns need no further shuffle.
    """
    held = intervals.join(close_series(prices, columns), "stock")
    size = F.size(f"_{columns[0]}")
    first, last = F.greatest("valid_from", "_start"), F.least(F.col("valid_to"), F.date_add("_start", size - 1))
    held = held.withColumns({"_first": first, "_n": F.greatest(F.datediff(last, first) + 1, F.lit(0))}).where("_n > 0")
    at = F.datediff("_first", "_start") + 1
    own = held.select(*intervals.drop("valid_from", "valid_to").columns, "_first", *[F.slice(f"_{c}", at, F.col("_n")).alias(f"_{c}") for c in columns])
    return own.repartition(*([tasks] if tasks else []), *by).sortWithinPartitions(*by) if by else own


def value_intervals(
    intervals: DataFrame, prices: DataFrame, also: Sequence[str] = (), of_holding: Sequence[str] = (), by: Sequence[str] = (), tasks: int | None = None
) -> DataFrame:
    """Holdings on the days of their intervals on which their stock has a close, valued at it.

    ``also`` names further columns of ``prices`` to keep, ``of_holding`` those of ``intervals``.
    ``by`` and ``tasks`` say how the rows are dealt, as for interval_closes.
    """
    kept = intervals.select("account", "stock", "valid_from", "valid_to", "count", "cost_basis", *of_holding)
    own = interval_closes(kept, prices, ["price_close", *also], by, tasks)
    # The outer form only spares a check of each list; days without a close are dropped.
    days = own.select("*", F.posexplode_outer("_price_close").alias("_day", "price_close")).where(F.col("price_close").isNotNull())
    return days.select(
        "account",
        "stock",
        F.date_add("_first", F.col("_day")).alias("date"),
        "count",
        "cost_basis",
        "price_close",
        (F.col("count") * F.col("price_close")).cast(VALUE).alias("market_value"),
        *[F.get(f"_{c}", F.col("_day")).alias(c) for c in also],
        *of_holding,
    )


#: Amounts are summed in pieces of so many bits, as sums of wide decimals take ten times as long.
PIECE = 20
#: A total is handed over as two whole numbers, the lower one of so many bits.
LOW = 54
#: So many intervals are summed at once, which bounds what a sum needs besides its input.
STRIDE = 1000


def _pieces(amount: np.ndarray, n: int) -> list[np.ndarray]:
    """Whole numbers below 2 ** (n * PIECE) in size, in n pieces, the lowest first; the last has the sign."""
    return [*[amount >> i * PIECE & (1 << PIECE) - 1 for i in range(n - 1)], amount >> (n - 1) * PIECE]


def _two_parts(pieces: Sequence[np.ndarray]) -> list[np.ndarray]:
    """The totals that the sums of their pieces stand for, as their lowest LOW bits and the rest."""
    low, high = np.zeros_like(pieces[0]), np.zeros_like(pieces[0])
    for i, piece in enumerate(pieces):
        at = i * PIECE
        room = max(LOW - at, 0)
        low += (piece & (1 << room) - 1) << min(at, LOW)
        high += piece >> room << max(at - LOW, 0)
    return [low & (1 << LOW) - 1, high + (low >> LOW)]


#: What _sums_by_day gives for each day.
DAY_FIELDS = ("day", "holdings", "value_low", "value_high", "basis_low", "basis_high")


@F.arrow_udf(ArrayType(LongType()))
def _sums_by_day(first: pa.Array, closes: pa.Array, count: pa.Array, basis: pa.Array) -> np.ndarray:
    """DAY_FIELDS of each day on which some of the intervals have a close, one day after the other."""
    start, n = first.cast(pa.int32()).to_numpy().astype(np.int64), closes.value_lengths().to_numpy().astype(np.int64)
    low = start.min()
    sums = np.zeros((8, (start + n).max() - low), np.int64)
    for at in range(0, len(n), STRIDE):
        rows, each = slice(at, at + STRIDE), closes.slice(at, STRIDE).flatten()
        held = np.repeat(np.arange(len(n[rows])), n[rows])
        day = np.arange(len(each)) + (start[rows] - low - np.cumsum(n[rows]) + n[rows])[held]
        priced = each.is_valid().to_numpy(zero_copy_only=False)
        held, day = held[priced], day[priced]
        p0, p1 = _pieces(each.drop_null().to_numpy(), 2)
        c0, c1, c2 = (x[held] for x in _pieces(count.to_numpy()[rows], 3))
        costs = [x[held] for x in _pieces(basis.to_numpy()[rows], 3)]
        for total, amounts in zip(sums, (c0 * p0, c0 * p1 + c1 * p0, c1 * p1 + c2 * p0, c2 * p1, *costs, np.ones_like(day))):
            np.add.at(total, day, amounts)
    shown = np.flatnonzero(sums[7])
    sums = sums[:, shown]
    return np.column_stack([shown + low, sums[7], *_two_parts(sums[:4]), *_two_parts(sums[4:7])]).ravel()


def _whole(low: Column, high: Column, scale: int) -> Column:
    """The decimal with ``scale`` digits after the point whose two parts these are."""
    part = lambda x, weight: x.cast("decimal(17,0)") * F.lit(Decimal(weight).scaleb(-scale))
    return (part(low, 1) + part(high, 1 << LOW)).cast(TOTAL)


def daily_totals(intervals: DataFrame, prices: DataFrame, keys: Sequence[str], by: Sequence[str], tasks: int | None = None) -> DataFrame:
    """Market value and cost basis summed per priced day and ``keys``, columns of ``intervals``, and the number of holdings.

    ``by``, which are some of the keys, and ``tasks`` say how the rows are dealt, as for
    interval_closes. Counts and costs of intervals are never null. There is no row for each
    holding and day: the closes of all intervals with the same keys are summed as arrays, which
    have at most one number for each stock held and day of the calendar.
    """
    whole = lambda column, digits: (F.col(column) * 10**digits).cast("long")
    closes = prices.select("stock", "date", whole("price_close", PRICE.scale).alias("close"))
    held = intervals.select(
        *keys, "stock", "valid_from", "valid_to", whole("count", SHARES.scale).alias("_count"), whole("cost_basis", MONEY.scale).alias("_basis")
    )
    own = interval_closes(held, closes, ["close"], by, tasks)
    sums = own.groupBy(*keys).agg(_sums_by_day("_first", "_close", "_count", "_basis").alias("_sums"))
    places = F.sequence(F.lit(0), F.size("_sums") - 1, F.lit(len(DAY_FIELDS)))
    days = sums.where(F.size("_sums") > 0).select("*", F.posexplode(places).alias("_at", "_from"))
    of = {name: F.get("_sums", F.col("_from") + i) for i, name in enumerate(DAY_FIELDS)}
    return days.select(
        *keys,
        F.date_from_unix_date(of["day"].cast("int")).alias("date"),
        _whole(of["value_low"], of["value_high"], SHARES.scale + PRICE.scale).alias("daily_market_value"),
        _whole(of["basis_low"], of["basis_high"], MONEY.scale).alias("daily_cost_basis"),
        of["holdings"].alias("holdings"),
    )


def value_on_days(intervals: DataFrame, days: DataFrame, prices: DataFrame) -> DataFrame:
    """Holdings valued on some days of their account only (days: account, date), where their stock has a close."""
    asked = days.select("account", "date", F.trunc("date", "month").alias("_month"))
    held = interval_months(intervals).join(asked, ["account", "_month"]).where(F.col("date").between(F.col("valid_from"), F.col("valid_to")))
    return held.join(prices.select("stock", "date", "price_close"), ["stock", "date"]).select(
        "account", "stock", "date", "count", "cost_basis", "price_close", (F.col("count") * F.col("price_close")).cast(VALUE).alias("market_value")
    )


def valued_holdings(ledger: DataFrame, prices: DataFrame, by: Sequence[str] = (), tasks: int | None = None) -> DataFrame:
    """Daily holdings on days their stock has a stored close, valued at that close and dealt as by value_intervals."""
    return value_intervals(holding_intervals(ledger), prices, by=by, tasks=tasks)


def _with_profit(totals: DataFrame) -> DataFrame:
    """Totals of days with a positive basis, with the profit."""
    profit = (F.col("daily_market_value") - F.col("daily_cost_basis")).cast(TOTAL)
    return totals.where(F.col("daily_cost_basis") > 0).withColumn("profit", profit)


def portfolio_history_wide(valued: DataFrame) -> DataFrame:
    """Per account and day: summed market value and cost basis, and their difference.

    Sums are null if any term is null. Only days with a positive total basis stay.
    """
    totals = valued.groupBy("account", "date").agg(
        strict_sum("market_value").cast(TOTAL).alias("daily_market_value"),
        strict_sum("cost_basis").cast(TOTAL).alias("daily_cost_basis"),
    )
    return _with_profit(totals)


def portfolio_history(wide: DataFrame) -> DataFrame:
    """The daily totals in long form: one (metric, amount) row per measure."""
    return wide.unpivot(["account", "date"], list(METRICS), "metric", "amount").select(
        "account", "date", "metric", F.col("amount").cast(TOTAL).alias("amount")
    )


STORED_PRICES_SQL = """
SELECT symbol AS stock, quote_date AS date,
       CAST(arg_min(close, (CAST(fetched_at AS DATE), -close)) AS DECIMAL(12,4)) AS price_close,
       min(CAST(fetched_at AS DATE)) AS fetched_on
FROM daily_quotes WHERE close IS NOT NULL
GROUP BY symbol, quote_date
"""

_VALUED_HOLDINGS_TEMPLATE = """
WITH holdings AS ({holdings}), prices AS (""" + STORED_PRICES_SQL + """)
SELECT h.account, h.stock, h.date, h.count, h.cost_basis, p.price_close,
       CAST(h.count * p.price_close AS DECIMAL(31,10)) AS market_value
FROM holdings h JOIN prices p ON p.stock = h.stock AND p.date = h.date
"""

_PORTFOLIO_HISTORY_WIDE_TEMPLATE = """
WITH valued AS ({valued}),
t AS (
  SELECT account, date,
         CAST(CASE WHEN count(market_value) = count(*) THEN sum(market_value) END
              AS DECIMAL(38,10)) AS daily_market_value,
         CAST(CASE WHEN count(cost_basis) = count(*) THEN sum(cost_basis) END
              AS DECIMAL(38,10)) AS daily_cost_basis
  FROM valued GROUP BY account, date
)
SELECT account, date, daily_market_value, daily_cost_basis,
       CAST(daily_market_value - daily_cost_basis AS DECIMAL(38,10)) AS profit
FROM t WHERE daily_cost_basis > 0
"""

_PORTFOLIO_HISTORY_TEMPLATE = """
WITH wide AS ({wide})
SELECT account, date, metric, CAST(amount AS DECIMAL(38,10)) AS amount FROM (
  SELECT account, date, 'daily_market_value' AS metric, daily_market_value AS amount FROM wide
  UNION ALL SELECT account, date, 'daily_cost_basis', daily_cost_basis FROM wide
  UNION ALL SELECT account, date, 'profit', profit FROM wide)
"""

# DuckDB statements over the export and quote tables for the same results.
VALUED_HOLDINGS_SQL = _VALUED_HOLDINGS_TEMPLATE.format(holdings=DAILY_HOLDINGS_SQL)
PORTFOLIO_HISTORY_WIDE_SQL = _PORTFOLIO_HISTORY_WIDE_TEMPLATE.format(valued=VALUED_HOLDINGS_SQL)
PORTFOLIO_HISTORY_SQL = _PORTFOLIO_HISTORY_TEMPLATE.format(wide=PORTFOLIO_HISTORY_WIDE_SQL)

PRICES_FOR_LEDGER_SQL = f"""
WITH ledger AS ({CLEAN_LEDGER_SQL}), prices AS ({STORED_PRICES_SQL})
SELECT stock, date, price_close FROM prices
WHERE stock IN (SELECT symbol FROM ledger)
  AND date BETWEEN (SELECT min(trade_date) FROM ledger) AND (SELECT max(trade_date) FROM ledger)
"""


def account_daily_totals(valued: DataFrame) -> DataFrame:
    """Market value and cost basis summed per account and priced day, before any filter.

    Days whose total basis is zero or negative are included here; the portfolio
    history keeps only days with a positive basis.
    """
    return valued.groupBy("account", "date").agg(
        strict_sum("market_value").cast(TOTAL).alias("daily_market_value"),
        strict_sum("cost_basis").cast(TOTAL).alias("daily_cost_basis"),
        F.count(F.lit(1)).alias("holdings"),
    )


def history_from_intervals(
    intervals: DataFrame, prices: DataFrame, tasks: int | None = None, keys: Sequence[str] = ("account",), by: Sequence[str] = ("account",)
) -> DataFrame:
    """The portfolio history (wide) straight from holding intervals, summed and dealt as daily_totals does.

    Intervals of zero shares and zero basis, mostly the stretch before a holding's
    first trade, add nothing to any account-day sum, and a day made of them alone has
    no positive basis and is dropped anyway. They are left out before the join, which
    removes their share of the (holdings x days) rows without changing the result.
    """
    live = intervals.where((F.col("count") != 0) | (F.col("cost_basis") != 0))
    return _with_profit(daily_totals(live, prices, keys, by, tasks).drop("holdings"))


def tasks_for_days(ledger: DataFrame, of: Sequence[str] = ("account",)) -> int | None:
    """How many tasks to deal the days of all accounts to, so that each has half a million at most.

    ``of`` names what has a row for each day. None if the session's own number of shuffle
    partitions is enough.
    """
    span = F.datediff(F.max("trade_date"), F.min("trade_date")) + 1
    series, days = ledger.agg(F.approx_count_distinct(F.struct(*of)), span).first()
    needed = series * (days or 0) // 500_000 + 1
    return needed if needed > int(ledger.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None
