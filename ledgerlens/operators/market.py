"""Market data reports over the price store: returns, outliers and fund correlations."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.valuation import STORED_PRICES_SQL

# Correlations are computed in Python workers, which need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: About so many funds are compared with as many others at once.
BLOCK = 512
#: A variance below this share of the squares that it is made of is computed anew from the returns.
DOUBTFUL = 1e-6


def security_price_returns(prices: DataFrame) -> DataFrame:
    """Close-to-close return of each stock between consecutive stored days."""
    ordered = Window.partitionBy("stock").orderBy("date")
    prev_close = F.lag("price_close").over(ordered)
    rows = prices.select(
        "stock",
        "date",
        F.lag("date").over(ordered).alias("prev_date"),
        F.when(prev_close != 0, F.col("price_close").cast("double") / prev_close.cast("double") - 1).alias(
            "price_return"
        ),
    )
    return rows.where(F.col("prev_date").isNotNull())


def quote_outliers(returns: DataFrame, lookback: int = 60, minimum: int = 20, threshold: float = 6.0) -> DataFrame:
    """Stored closes whose log move is extreme against the stock's recent volatility.

    sigma is the population standard deviation of log(1 + r) over the previous
    ``lookback`` rows of the stock; rows with fewer than ``minimum`` previous rows are
    not judged. A fall to zero has a log return, and a z, of minus infinity; it is left
    out of the sigma of later rows.
    """
    # Null for a fall to zero.
    log_r = F.log1p(F.col("price_return"))
    previous = Window.partitionBy("stock").orderBy("date").rowsBetween(-lookback, -1)
    rows = returns.select(
        "stock",
        "date",
        "price_return",
        F.when(F.col("price_return") == -1, F.lit(float("-inf"))).otherwise(log_r).alias("_lr"),
        F.count(F.lit(1)).over(previous).alias("_n"),
        F.stddev_pop(log_r).over(previous).alias("_sigma"),
    ).where(F.col("_n") >= minimum)
    z = F.when(F.col("_sigma") != 0, F.col("_lr") / F.col("_sigma"))
    flagged = rows.withColumn("z", z).where(
        (F.abs(F.col("z")) > threshold) | ((F.col("_sigma") == 0) & (F.col("_lr") != 0))
    )
    return flagged.select("stock", "date", "price_return", "z")


def _matrix(dates: pa.ListArray, returns: pa.ListArray, low: int, days: int) -> tuple[np.ndarray, np.ndarray]:
    """Per fund and day the return, 0 if there is none, and whether there is one."""
    at = np.repeat(np.arange(len(dates)), dates.value_lengths().to_numpy()), dates.flatten().cast(pa.int32()).to_numpy() - low
    value, known = np.zeros((len(dates), days)), np.zeros((len(dates), days))
    value[at], known[at] = returns.flatten().to_numpy(), 1
    return value, known


def _centred(value: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Returns less the fund's mean one, which keeps digits in the sums of squares."""
    mean = value.sum(1) / known.sum(1)
    return np.where(known > 0, value - mean[:, None], 0)


def _correlations(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], min_overlap: int) -> tuple[np.ndarray, np.ndarray]:
    """Common days of each fund of a with each of b, and their correlation, NaN where there is none.

    Sums over the common days of all pairs are products of matrices.
    """
    (x, in_a), (y, in_b) = a, b
    u, v = _centred(x, in_a), _centred(y, in_b)
    days = in_a @ in_b.T
    n = np.maximum(days, 1)
    sum_u, sum_v, squares_u, squares_v = u @ in_b.T, in_a @ v.T, u**2 @ in_b.T, in_a @ (v**2).T
    spread_u, spread_v = squares_u - sum_u**2 / n, squares_v - sum_v**2 / n
    enough = days >= min_overlap
    doubtful = enough & ((spread_u <= DOUBTFUL * squares_u) | (spread_v <= DOUBTFUL * squares_v))
    sure = enough & ~doubtful
    found = np.full(days.shape, np.nan)
    found[sure] = (u @ v.T - sum_u * sum_v / n)[sure] / np.sqrt(spread_u[sure] * spread_v[sure])
    for i, j in np.argwhere(doubtful):
        common = (in_a[i] > 0) & (in_b[j] > 0)
        p, q = x[i, common], y[j, common]
        if np.ptp(p) > 0 and np.ptp(q) > 0:
            p, q = p - p.mean(), q - q.mean()
            found[i, j] = p @ q / np.sqrt((p @ p) * (q @ q))
    return days.astype(np.int64), found


def fund_return_correlation(
    returns: DataFrame, securities: DataFrame, min_days: int = 250, min_overlap: int = 30
) -> DataFrame:
    """Pearson correlation of daily returns between every ordered pair of funds.

    Funds are mutual funds and ETFs with returns on at least ``min_days`` days. Pairs
    without a common date are listed with 0 days. Each pair is computed once and listed in
    both directions, so the matrix is exactly symmetric. There is no row for each pair and
    day: funds are dealt to blocks, and each two blocks are compared as matrices of funds
    and days.
    """
    fund_types = securities.where(F.col("security_type").isin("Mutual fund", "ETF")).select(
        F.col("symbol").alias("stock")
    )
    rows = returns.where(F.col("price_return").isNotNull()).join(fund_types, "stock", "left_semi")
    funds = rows.groupBy("stock").agg(F.collect_list(F.struct("date", "price_return")).alias("_r")).where(F.size("_r") >= min_days)
    blocks = fund_types.agg(F.ceil(F.greatest(F.count(F.lit(1)), F.lit(1)) / BLOCK)).scalar()
    funds = funds.select("stock", F.col("_r.date").alias("dates"), F.col("_r.price_return").alias("returns"), F.pmod(F.xxhash64("stock"), blocks).alias("block"))
    # Each fund goes to all pairs of blocks that its own is part of.
    others = funds.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)).alias("_other"))
    cells = others.withColumns({"low": F.least("block", "_other"), "high": F.greatest("block", "_other")}).drop("_other")

    def compare(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        low, high = cell["low"][0].as_py(), cell["high"][0].as_py()
        first, last = (pc.min_max(cell["dates"].combine_chunks().flatten().cast(pa.int32()))[side].as_py() for side in ("min", "max"))
        side = lambda block: cell.filter(pc.equal(cell["block"], block)).combine_chunks()
        matrix = lambda funds: _matrix(*(funds[c].combine_chunks() for c in ("dates", "returns")), first, last - first + 1)
        a, b = side(low), side(high)
        if not len(a) or not len(b):
            return pa.table({"symbol_a": pa.array([], pa.string()), "symbol_b": pa.array([], pa.string()), "days": pa.array([], pa.int64()), "correlation": pa.array([], pa.float64())})
        days, found = _correlations(matrix(a), matrix(b), min_overlap)
        i, j = np.triu_indices(len(a), 1) if low == high else (x.ravel() for x in np.indices(days.shape))
        return pa.table(
            {
                "symbol_a": a["stock"].take(pa.array(i)),
                "symbol_b": b["stock"].take(pa.array(j)),
                "days": days[i, j],
                "correlation": pa.array(found[i, j], from_pandas=True),
            }
        )

    pairs = cells.groupBy("low", "high").applyInArrow(compare, "symbol_a string, symbol_b string, days bigint, correlation double")
    both = F.explode(F.array(F.struct("symbol_a", "symbol_b"), F.struct(F.col("symbol_b").alias("symbol_a"), F.col("symbol_a").alias("symbol_b"))))
    return pairs.select(both.alias("_pair"), "days", "correlation").select("_pair.symbol_a", "_pair.symbol_b", "days", "correlation")


_SECURITY_PRICE_RETURNS_TEMPLATE = """
SELECT * FROM (
  SELECT stock, date, lag(date) OVER o AS prev_date,
         CASE WHEN lag(price_close) OVER o <> 0
              THEN CAST(price_close AS DOUBLE) / CAST(lag(price_close) OVER o AS DOUBLE) - 1 END AS price_return
  FROM ({prices}) WINDOW o AS (PARTITION BY stock ORDER BY date))
WHERE prev_date IS NOT NULL
"""

_QUOTE_OUTLIERS_TEMPLATE = """
WITH r AS (
  SELECT stock, date, price_return, CASE WHEN price_return = -1 THEN '-inf'::DOUBLE ELSE l END AS lr,
         count(*) OVER w AS n, stddev_pop(l) OVER w AS sigma
  FROM (SELECT *, CASE WHEN price_return > -1 THEN ln(1 + price_return) END AS l FROM ({returns}))
  WINDOW w AS (PARTITION BY stock ORDER BY date ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING))
SELECT stock, date, price_return, CASE WHEN sigma <> 0 THEN lr / sigma END AS z
FROM r WHERE n >= 20 AND ((sigma <> 0 AND abs(lr / sigma) > 6) OR (sigma = 0 AND lr <> 0))
"""

_FUND_RETURN_CORRELATION_TEMPLATE = """
WITH r AS (SELECT * FROM ({returns}) WHERE price_return IS NOT NULL
           AND stock IN (SELECT symbol FROM securities WHERE security_type IN ('Mutual fund', 'ETF'))),
s AS (SELECT stock FROM r GROUP BY stock HAVING count(*) >= 250),
p AS (SELECT a.stock AS symbol_a, b.stock AS symbol_b, x.price_return AS ra, y.price_return AS rb
      FROM s a JOIN s b ON a.stock <> b.stock LEFT JOIN r x ON x.stock = a.stock
      LEFT JOIN r y ON y.stock = b.stock AND y.date = x.date)
SELECT symbol_a, symbol_b, count(rb) AS days,
       CASE WHEN count(rb) >= 30 AND var_pop(ra) FILTER (rb IS NOT NULL) > 0 AND var_pop(rb) > 0 THEN corr(ra, rb) END AS correlation
FROM p GROUP BY ALL
"""

# DuckDB statements over the quote and security tables for the same reports.
SECURITY_PRICE_RETURNS_SQL = _SECURITY_PRICE_RETURNS_TEMPLATE.format(prices=STORED_PRICES_SQL)
QUOTE_OUTLIERS_SQL = _QUOTE_OUTLIERS_TEMPLATE.format(returns=SECURITY_PRICE_RETURNS_SQL)
FUND_RETURN_CORRELATION_SQL = _FUND_RETURN_CORRELATION_TEMPLATE.format(returns=SECURITY_PRICE_RETURNS_SQL)
