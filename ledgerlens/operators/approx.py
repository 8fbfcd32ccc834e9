"""Approximate monitoring aggregates: sketches instead of exact distinct counts.

HyperLogLog sketches and the Greenwald-Khanna quantile sketch (percentile_approx) merge
partial states across tasks, so each report is one shuffle of small sketch states
whatever the data size. The distinct counts use sketches that list their values' hashes
while these are few, so small groups are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.valuation import TOTAL

#: Sketches have 2^13 cells: a standard error of about 1%.
SKETCH_BITS = 13


def _distinct(column: str, bits: int) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, bits)).cast("bigint")


def approx_daily_distinct_symbols(ledger: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Estimated distinct symbols and accounts trading on each day."""
    rows = ledger.where(F.col("trade_date").isNotNull())
    return rows.groupBy("trade_date").agg(
        _distinct("symbol", bits).alias("symbols"),
        _distinct("account", bits).alias("accounts"),
    )


def approx_value_percentiles(wide: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of account value per day.

    The sketch works on doubles, which can't hold every stored value. So each estimate is
    looked up among the day's values, and the stored one is returned.
    """
    value = F.col("daily_market_value")
    marks = wide.groupBy("date").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.percentile_approx(value.cast("double"), [0.5, 0.9, 0.99], accuracy).alias("_p"),
    )
    stored = [F.min(F.when(value.cast("double") == F.col("_p")[i], value)).cast(TOTAL).alias(name) for i, name in enumerate(("p50", "p90", "p99"))]
    # One row per day of the calendar.
    return wide.join(F.broadcast(marks), "date").groupBy("date", "accounts").agg(*stored)


def approx_heavy_symbols(ledger: DataFrame, share: float = 0.01) -> DataFrame:
    """Symbols holding at least ``share`` of all ledger rows.

    Per-symbol counts are combined map-side, so the shuffle carries one partial count
    per symbol and task; the counts here are exact, which is within any error bound.
    """
    counts = ledger.groupBy("symbol").agg(F.count(F.lit(1)).alias("est_rows"))
    total = ledger.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("est_rows") >= total * F.lit(share)).select(
        "symbol", "est_rows", (F.col("est_rows") / total).alias("share")
    )


def approx_holders_per_symbol(ledger: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Estimated distinct accounts per symbol, with the exact row count."""
    return ledger.groupBy("symbol").agg(
        _distinct("account", bits).alias("holders"),
        F.count(F.lit(1)).alias("rows"),
    )
