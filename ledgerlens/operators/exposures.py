"""How far the returns of a few funds explain an account's daily returns.

A least-squares fit needs only means, variances and covariances, so each account's days are
reduced to one small row by built-in aggregates. The fits are then solved batch by batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The total market, international and bond index funds.
FUNDS = ("ZTMKX", "ZINTX", "ZBNDX")
MINIMUM_DAYS = 60
SCHEMA = "account string, fund string, days bigint, exposure double, constant double, r_squared double"


def used_days(daily: DataFrame, moves: DataFrame, funds: Sequence[str]) -> DataFrame:
    """(account, date, y, x0, x1, ...): an account's returns beside those of all funds over the same time."""
    fund_days = (
        moves.where(F.col("stock").isin(*funds) & F.col("price_return").isNotNull())
        .groupBy("date", "prev_date")
        .agg(*[F.max(F.when(F.col("stock") == fund, F.col("price_return"))).alias(f"x{i}") for i, fund in enumerate(funds)])
        .dropna()
    )
    previous = F.lag("date").over(Window.partitionBy("account").orderBy("date"))
    accounts = daily.select("account", "date", previous.alias("prev_date"), F.col("daily_return").alias("y")).where("y IS NOT NULL")
    return accounts.join(fund_days, ["date", "prev_date"]).drop("prev_date")


def return_sources(daily: DataFrame, moves: DataFrame, funds: Sequence[str] = FUNDS, minimum_days: int = MINIMUM_DAYS) -> DataFrame:
    """One row per account and fund: daily returns fitted as a constant plus an exposure to each fund.

    A day counts if the account and all funds have a return on it since the same earlier day.
    With fewer than ``minimum_days`` such days, or if funds moved so alike that no single
    fit is best, the fit is null. r_squared is also null for an account whose return never changes.
    """
    names, xs = list(funds), [f"x{i}" for i in range(len(funds))]
    fits = used_days(daily, moves, funds).groupBy("account").agg(
        F.count(F.lit(1)).alias("days"),
        F.array(F.avg("y"), *[F.avg(x) for x in xs]).alias("means"),
        F.array(F.var_pop("y"), *[F.covar_pop(x, "y") for x in xs]).alias("with_y"),
        F.array(*[F.covar_pop(a, b) for a in xs for b in xs]).alias("between"),
    )

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for account, days, means, with_y, between in batch.itertuples(index=False, name=None):
                exposure, constant, r_squared = [None] * len(names), None, None
                cov = np.asarray(between, float).reshape(len(names), len(names))
                spread = np.sqrt(np.diag(cov))
                if days >= minimum_days and (spread > 0).all():
                    # Solved in units of each fund's spread, so that the rank doesn't depend on its size.
                    alike = cov / np.outer(spread, spread)
                    if np.linalg.matrix_rank(alike, tol=1e-10, hermitian=True) == len(names):
                        exposure = np.linalg.solve(alike, with_y[1:] / spread) / spread
                        constant = means[0] - exposure @ means[1:]
                        r_squared = exposure @ with_y[1:] / with_y[0] if with_y[0] > 0 else None
                found += [(account, fund, days, e, constant, r_squared) for fund, e in zip(names, exposure)]
            yield pd.DataFrame(found, columns=["account", "fund", "days", "exposure", "constant", "r_squared"])

    return fits.mapInPandas(solve, SCHEMA)
