"""Account groupings: households and account types from the account master."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ledger import ACCOUNT_LABELS_SQL
from ledgerlens.operators.positions import MONTH_END_STATEMENTS_SQL
from ledgerlens.operators.returns import dietz_sql
from ledgerlens.operators.valuation import PORTFOLIO_HISTORY_WIDE_SQL, TOTAL, history_from_intervals


def _master_by_label(labels: DataFrame, accounts: DataFrame, columns: list[str]) -> DataFrame:
    master = accounts.select(F.trim("account_number").alias("account_number"), *columns)
    return labels.join(master, "account_number", "left")


def household_daily_value(intervals: DataFrame, prices: DataFrame, labels: DataFrame, accounts: DataFrame, tasks: int | None = None) -> DataFrame:
    """Daily value, basis and profit summed over the accounts of each household.

    Holding intervals are dealt by household, so that neither the days of accounts nor
    those of households are shuffled.
    """
    # An account may stand in the master more than once, with blanks around its number.
    homes = _master_by_label(labels, accounts.withColumn("_listed", F.col("account_number")), ["household_id", "_listed"])
    homes = homes.where(F.col("household_id").isNotNull()).drop("account_number")
    wide = history_from_intervals(intervals.join(homes, "account"), prices, tasks, ["household_id", "account", "_listed"], ["household_id"])
    return wide.groupBy("household_id", "date").agg(
        F.sum("daily_market_value").cast(TOTAL).alias("market_value"),
        F.sum("daily_cost_basis").cast(TOTAL).alias("cost_basis"),
        F.sum("profit").cast(TOTAL).alias("profit"),
        F.count(F.lit(1)).alias("account_count"),
    )


def value_by_account_type(wide: DataFrame, labels: DataFrame, accounts: DataFrame) -> DataFrame:
    """Daily value and basis by account type; accounts missing from the master are 'Unknown'."""
    kinds = _master_by_label(labels, accounts, ["account_type"]).select(
        "account", F.coalesce("account_type", F.lit("Unknown")).alias("account_type")
    )
    rows = wide.join(kinds, "account", "left").withColumn(
        "account_type", F.coalesce("account_type", F.lit("Unknown"))
    )
    return rows.groupBy("account_type", "date").agg(
        F.sum("daily_market_value").cast(TOTAL).alias("market_value"),
        F.sum("daily_cost_basis").cast(TOTAL).alias("cost_basis"),
        F.count(F.lit(1)).alias("accounts"),
    )


SPLITS = ("household", "account_type", "security_type")


def _split_by_types(rows: DataFrame) -> DataFrame:
    """Each row four times: with and without its account type, and with and without its security type."""
    for kind in SPLITS[1:]:
        ways = F.array(F.struct(F.lit(True).alias("by"), F.col(kind).alias("kind")), F.struct(F.lit(False).alias("by"), F.lit(None).cast("string").alias("kind")))
        rows = rows.withColumn("_way", F.explode(ways)).withColumns({f"by_{kind}": F.col("_way.by"), kind: F.col("_way.kind")}).drop("_way")
    return rows


def value_rollup(statements: DataFrame, labels: DataFrame, accounts: DataFrame, securities: DataFrame) -> DataFrame:
    """Month-end value and basis in all eight ways of splitting them by household, account type and security type.

    statements has one row per month, account and stock. by_* tell what a row is split by;
    other columns are null. Accounts missing from the master have no household and, like
    stocks missing from the securities, the type 'Unknown'. accounts and stocks are
    distinct counts, so they don't add up over the rows of a month.
    """
    homes = _master_by_label(labels, accounts, ["household_id", "account_type"]).drop("account_number")
    kinds = securities.select(F.col("symbol").alias("stock"), "security_type")
    rows = statements.join(homes, "account", "left").join(kinds, "stock", "left").select(
        "month", "account", "stock", "market_value", "cost_basis", F.col("household_id").alias("household"),
        *[F.coalesce(c, F.lit("Unknown")).alias(c) for c in ("account_type", "security_type")],
    )
    keys = ["month", *[f"by_{c}" for c in SPLITS[1:]], *SPLITS[1:]]
    sums = [F.sum("market_value").cast(TOTAL).alias("market_value"), F.sum("cost_basis").cast("decimal(38,2)").alias("cost_basis")]
    # All rows of a household are in one task, so its accounts and stocks are counted there.
    of_homes = _split_by_types(rows.where("household is not null").repartition("household")).groupBy("household", *keys).agg(
        *sums, *[F.size(F.collect_set(c)).cast("long").alias(f"{c}s") for c in ("account", "stock")]
    )
    # Rows without a household count as one household's, and all rows count in what isn't split by household.
    by_household = F.explode(F.when(F.col("household").isNull(), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False))))
    rest, keys = rows.withColumn("by_household", by_household).drop("household"), ["by_household", *keys]
    accounts = _split_by_types(rest.repartition("account")).groupBy("account", *keys).agg(*sums).groupBy(*keys).agg(*sums, F.count("account").alias("accounts"))
    stocks = _split_by_types(rest).select("stock", *keys).distinct().groupBy(*keys).agg(F.count("stock").alias("stocks"))
    of_rest = accounts.unionByName(stocks, allowMissingColumns=True).groupBy(*keys).agg(*sums, *[F.max(c).alias(c) for c in ("accounts", "stocks")])
    totals = of_homes.withColumn("by_household", F.lit(True)).unionByName(of_rest, allowMissingColumns=True)
    return totals.withColumnRenamed("household", "household_id").select(
        "month", *[f"by_{c}" for c in SPLITS], "household_id", "account_type", "security_type", "market_value", "cost_basis", "accounts", "stocks"
    )


_HOUSEHOLD_DAILY_VALUE_TEMPLATE = """
WITH wide AS ({wide}), labels AS ({labels})
SELECT a.household_id, w.date,
       CAST(sum(w.daily_market_value) AS DECIMAL(38,10)) AS market_value,
       CAST(sum(w.daily_cost_basis) AS DECIMAL(38,10)) AS cost_basis,
       CAST(sum(w.profit) AS DECIMAL(38,10)) AS profit, count(*) AS account_count
FROM wide w JOIN labels l ON l.account = w.account
JOIN accounts a ON trim(a.account_number) = l.account_number
WHERE a.household_id IS NOT NULL
GROUP BY ALL
"""

_VALUE_BY_ACCOUNT_TYPE_TEMPLATE = """
WITH wide AS ({wide}), labels AS ({labels})
SELECT coalesce(a.account_type, 'Unknown') AS account_type, w.date,
       CAST(sum(w.daily_market_value) AS DECIMAL(38,10)) AS market_value,
       CAST(sum(w.daily_cost_basis) AS DECIMAL(38,10)) AS cost_basis, count(*) AS accounts
FROM wide w JOIN labels l ON l.account = w.account
LEFT JOIN accounts a ON trim(a.account_number) = l.account_number
GROUP BY ALL
"""

# DuckDB statements over the input tables for the same household and type totals.
HOUSEHOLD_DAILY_VALUE_SQL = _HOUSEHOLD_DAILY_VALUE_TEMPLATE.format(
    wide=PORTFOLIO_HISTORY_WIDE_SQL, labels=ACCOUNT_LABELS_SQL
)
VALUE_BY_ACCOUNT_TYPE_SQL = _VALUE_BY_ACCOUNT_TYPE_TEMPLATE.format(
    wide=PORTFOLIO_HISTORY_WIDE_SQL, labels=ACCOUNT_LABELS_SQL
)
VALUE_ROLLUP_SQL = f"""
WITH labels AS ({ACCOUNT_LABELS_SQL}), statements AS ({MONTH_END_STATEMENTS_SQL}),
r AS (SELECT m.*, a.household_id AS home, coalesce(a.account_type, 'Unknown') AS kind, coalesce(s.security_type, 'Unknown') AS security
      FROM statements m JOIN labels l ON l.account = m.account
      LEFT JOIN accounts a ON trim(a.account_number) = l.account_number LEFT JOIN securities s ON s.symbol = m.stock)
SELECT month, grouping(home) = 0 AS by_household, grouping(kind) = 0 AS by_account_type, grouping(security) = 0 AS by_security_type,
       home AS household_id, kind AS account_type, security AS security_type,
       CAST(sum(market_value) AS DECIMAL(38,10)) AS market_value, CAST(sum(cost_basis) AS DECIMAL(38,2)) AS cost_basis,
       count(DISTINCT account) AS accounts, count(DISTINCT stock) AS stocks
FROM r GROUP BY month, CUBE (home, kind, security)
"""
HOUSEHOLD_YEARLY_RETURNS_SQL = f"""
SELECT household_id, year, start_value, end_value, flow_total, dietz_return FROM ({dietz_sql(
    "SELECT household_id, CAST(year(date) AS INTEGER) AS year, date, market_value AS v, cost_basis AS b "
    f"FROM ({HOUSEHOLD_DAILY_VALUE_SQL})",
    "household_id, year",
)})
"""
