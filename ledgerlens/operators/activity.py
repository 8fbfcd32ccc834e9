"""Activity reports over export rows: income, fees, cash movements, turnover, types.

All of them are single aggregates keyed by account or symbol and a period, so each
is one shuffle of partially combined rows. Types are compared trimmed and
lower-cased here, unlike the exact match of the ledger cleaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerlens.functions import blank_to_null, month_start, normalized_type, strict_sum
from ledgerlens.operators.ledger import CLEAN_LEDGER_SQL, EXCLUDED_TYPES

SUM_MONEY = DecimalType(28, 2)
SUM_SHARES = DecimalType(28, 6)

# Kinds of investment income, as lower-cased transaction types.
INCOME_KINDS = ("dividend", "capital gain (lt)", "capital gain (st)", "interest")
# Lower-cased types of money that enters an account from outside, and that leaves it.
INFLOW_KINDS = ("funds received", "contribution")
OUTFLOW_KINDS = ("withdrawal",)


def _dated(txn: DataFrame) -> DataFrame:
    return txn.where(F.col("trade_date").isNotNull()).withColumn(
        "account_number", F.trim(F.col("account_number"))
    )


def income_by_year(txn: DataFrame) -> DataFrame:
    """Dividend, capital-gain and interest income per account, year and kind."""
    rows = _dated(txn).withColumn("kind", normalized_type("transaction_type")).where(
        F.col("kind").isin(*INCOME_KINDS)
    )
    return rows.groupBy("account_number", F.year("trade_date").alias("year"), "kind").agg(
        F.sum("net_amount").cast(SUM_MONEY).alias("amount"), F.count(F.lit(1)).alias("rows")
    )


def fee_summary(txn: DataFrame) -> DataFrame:
    """Commissions and service fees per account and year; years without either are left out."""
    is_fee = normalized_type("transaction_type") == F.lit("fee")
    out = _dated(txn).groupBy("account_number", F.year("trade_date").alias("year")).agg(
        F.coalesce(F.sum("commissions_fees"), F.lit(0)).cast(SUM_MONEY).alias("commissions"),
        F.coalesce(-F.sum(F.when(is_fee, F.col("net_amount"))), F.lit(0)).cast(SUM_MONEY).alias("service_fees"),
    )
    out = out.where((F.col("commissions") != 0) | (F.col("service_fees") != 0))
    return out.withColumn("total", (F.col("commissions") + F.col("service_fees")).cast(SUM_MONEY))


def external_cash_flows(txn: DataFrame) -> DataFrame:
    """Deposits, contributions and withdrawals per account and month."""
    kind = normalized_type("transaction_type")
    rows = _dated(txn).withColumn("_kind", kind).where(F.col("_kind").isin(*INFLOW_KINDS, *OUTFLOW_KINDS))
    inflow = F.coalesce(F.sum(F.when(F.col("_kind").isin(*INFLOW_KINDS), F.col("net_amount"))), F.lit(0))
    outflow = F.coalesce(-F.sum(F.when(F.col("_kind").isin(*OUTFLOW_KINDS), F.col("net_amount"))), F.lit(0))
    out = rows.groupBy("account_number", month_start("trade_date").alias("month")).agg(
        inflow.cast(SUM_MONEY).alias("inflow"), outflow.cast(SUM_MONEY).alias("outflow")
    )
    return out.withColumn("net", (F.col("inflow") - F.col("outflow")).cast(SUM_MONEY))


def symbol_monthly_turnover(ledger: DataFrame) -> DataFrame:
    """Shares and money bought and sold per symbol and month across accounts."""
    rows = ledger.where(F.col("trade_date").isNotNull())
    shares, money = F.col("shares"), F.col("net_amount")
    return rows.groupBy("symbol", month_start("trade_date").alias("month")).agg(
        F.coalesce(F.sum(F.when(shares > 0, shares)), F.lit(0)).cast(SUM_SHARES).alias("shares_in"),
        F.coalesce(F.sum(F.when(shares < 0, -shares)), F.lit(0)).cast(SUM_SHARES).alias("shares_out"),
        F.coalesce(F.sum(F.when(money > 0, money)), F.lit(0)).cast(SUM_MONEY).alias("bought"),
        F.coalesce(F.sum(F.when(money < 0, -money)), F.lit(0)).cast(SUM_MONEY).alias("sold"),
        F.count(F.lit(1)).alias("trades"),
        F.count_distinct("account").alias("accounts"),
    )


def excluded_transaction_summary(txn: DataFrame, excluded=EXCLUDED_TYPES) -> DataFrame:
    """Rows the cleaning drops, by reason and stored type, with amounts and accounts."""
    no_symbol = blank_to_null("symbol").isNull()
    excluded_type = F.coalesce(F.col("transaction_type").isin(*excluded), F.lit(False))
    rows = txn.where(no_symbol | excluded_type).select(
        F.when(no_symbol, F.lit("no_symbol")).otherwise(F.lit("excluded_type")).alias("reason"),
        "transaction_type",
        "net_amount",
        F.trim(F.col("account_number")).alias("account_number"),
    )
    return rows.groupBy("reason", "transaction_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("net_amount").cast(SUM_MONEY).alias("net_amount"),
        F.count_distinct("account_number").alias("accounts"),
    )


def transaction_type_variants(txn: DataFrame) -> DataFrame:
    """Normalized types stored under two or more spellings, with minority row counts."""
    per_spelling = (
        txn.where(F.col("transaction_type").isNotNull())
        .groupBy(normalized_type("transaction_type").alias("normalized"), "transaction_type")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    out = per_spelling.groupBy("normalized").agg(
        F.sort_array(F.collect_list("transaction_type")).alias("spellings"),
        F.sum("_n").alias("rows"),
        F.min(F.struct((-F.col("_n")).alias("neg"), F.col("transaction_type"))).alias("_top"),
    )
    return out.where(F.size("spellings") >= 2).select(
        "normalized", "spellings", "rows", (F.col("rows") + F.col("_top.neg")).alias("minority_rows")
    )


def account_activity_monthly(txn: DataFrame) -> DataFrame:
    """Rows per account, month and normalized type, repeats included."""
    return (
        _dated(txn)
        .groupBy(
            "account_number",
            month_start("trade_date").alias("month"),
            normalized_type("transaction_type", "unknown").alias("kind"),
        )
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def cash_balance_history(txn: DataFrame) -> DataFrame:
    """Net cash per account and trade day, and its running balance over the account's days."""
    days = _dated(txn).groupBy("account_number", F.to_date("trade_date").alias("trade_date")).agg(
        strict_sum("net_amount").cast(SUM_MONEY).alias("day_net")
    )
    upto = Window.partitionBy("account_number").orderBy("trade_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    balance = F.when(F.count_if(F.col("day_net").isNull()).over(upto) == 0, F.sum("day_net").over(upto))
    return days.select("account_number", "trade_date", "day_net", balance.cast(SUM_MONEY).alias("balance"))


def settlement_lag_profile(txn: DataFrame) -> DataFrame:
    """Rows per normalized type and number of days from trade to settlement."""
    rows = txn.where(F.col("trade_date").isNotNull() & F.col("settlement_date").isNotNull())
    lag = F.datediff(F.to_date("settlement_date"), F.to_date("trade_date")).cast("int")
    kind = F.coalesce(normalized_type("transaction_type"), F.lit("unknown"))
    return rows.groupBy(kind.alias("type"), lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("rows"))


AUDIT_COLUMNS = (
    "source_file",
    "row_seq",
    "account_number",
    "trade_date",
    "transaction_type",
    "symbol",
    "shares",
    "net_amount",
)


def audit_sample(txn: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """Bernoulli sample of export lines: each line, repeats too, kept with probability ``fraction``.

    A hash of the seed, the line's place and its copy number decides, so the same seed
    gives the same sample however the table is split.
    """
    copy = F.row_number().over(Window.partitionBy("source_file", "row_seq").orderBy(F.xxhash64(*AUDIT_COLUMNS)))
    draw = F.pmod(F.xxhash64(F.lit(seed), "source_file", "row_seq", "_copy"), F.lit(1_000_000))
    return txn.select(*AUDIT_COLUMNS).withColumn("_copy", copy).where(draw < fraction * 1_000_000).drop("_copy")


# DuckDB statements over the export table stating the same reports.
INCOME_BY_YEAR_SQL = """
SELECT trim(account_number) AS account_number, CAST(year(trade_date) AS INTEGER) AS year,
       lower(trim(transaction_type)) AS kind,
       CAST(sum(net_amount) AS DECIMAL(28,2)) AS amount, count(*) AS rows
FROM txn_export
WHERE trade_date IS NOT NULL
  AND lower(trim(transaction_type)) IN ('dividend', 'capital gain (lt)', 'capital gain (st)', 'interest')
GROUP BY ALL
"""

FEE_SUMMARY_SQL = """
SELECT *, CAST(commissions + service_fees AS DECIMAL(28,2)) AS total FROM (
  SELECT trim(account_number) AS account_number, CAST(year(trade_date) AS INTEGER) AS year,
         CAST(coalesce(sum(commissions_fees), 0) AS DECIMAL(28,2)) AS commissions,
         CAST(coalesce(-sum(CASE WHEN lower(trim(transaction_type)) = 'fee' THEN net_amount END), 0)
              AS DECIMAL(28,2)) AS service_fees
  FROM txn_export WHERE trade_date IS NOT NULL GROUP BY ALL)
WHERE commissions <> 0 OR service_fees <> 0
"""

EXTERNAL_CASH_FLOWS_SQL = """
SELECT *, CAST(inflow - outflow AS DECIMAL(28,2)) AS net FROM (
  SELECT trim(account_number) AS account_number,
         CAST(date_trunc('month', trade_date) AS DATE) AS month,
         CAST(coalesce(sum(CASE WHEN k IN ('funds received', 'contribution') THEN net_amount END), 0)
              AS DECIMAL(28,2)) AS inflow,
         CAST(coalesce(-sum(CASE WHEN k = 'withdrawal' THEN net_amount END), 0) AS DECIMAL(28,2)) AS outflow
  FROM (SELECT *, lower(trim(transaction_type)) AS k FROM txn_export) t
  WHERE trade_date IS NOT NULL AND k IN ('funds received', 'contribution', 'withdrawal')
  GROUP BY ALL)
"""

_SYMBOL_MONTHLY_TURNOVER_TEMPLATE = """
WITH ledger AS ({ledger})
SELECT symbol, CAST(date_trunc('month', trade_date) AS DATE) AS month,
       CAST(coalesce(sum(CASE WHEN shares > 0 THEN shares END), 0) AS DECIMAL(28,6)) AS shares_in,
       CAST(coalesce(sum(CASE WHEN shares < 0 THEN -shares END), 0) AS DECIMAL(28,6)) AS shares_out,
       CAST(coalesce(sum(CASE WHEN net_amount > 0 THEN net_amount END), 0) AS DECIMAL(28,2)) AS bought,
       CAST(coalesce(sum(CASE WHEN net_amount < 0 THEN -net_amount END), 0) AS DECIMAL(28,2)) AS sold,
       count(*) AS trades, count(DISTINCT account) AS accounts
FROM ledger WHERE trade_date IS NOT NULL GROUP BY ALL
"""

EXCLUDED_TRANSACTION_SUMMARY_SQL = """
SELECT CASE WHEN nullif(trim(symbol), '') IS NULL THEN 'no_symbol' ELSE 'excluded_type' END AS reason,
       transaction_type, count(*) AS rows, CAST(sum(net_amount) AS DECIMAL(28,2)) AS net_amount,
       count(DISTINCT trim(account_number)) AS accounts
FROM txn_export
WHERE nullif(trim(symbol), '') IS NULL
   OR coalesce(transaction_type IN ('Sweep in', 'Sweep out', 'Funds Received', 'Dividend',
      'Contribution', 'Capital gain (LT)', 'Capital gain (ST)'), false)
GROUP BY ALL
"""

TRANSACTION_TYPE_VARIANTS_SQL = """
WITH s AS (SELECT lower(trim(transaction_type)) AS normalized, transaction_type, count(*) AS n
           FROM txn_export WHERE transaction_type IS NOT NULL GROUP BY ALL)
SELECT normalized, list_sort(list(transaction_type)) AS spellings, sum(n) AS rows,
       sum(n) - max(n) AS minority_rows
FROM s GROUP BY normalized HAVING count(*) >= 2
"""

ACCOUNT_ACTIVITY_MONTHLY_SQL = """
SELECT trim(account_number) AS account_number, CAST(date_trunc('month', trade_date) AS DATE) AS month,
       coalesce(nullif(lower(trim(transaction_type)), ''), 'unknown') AS kind, count(*) AS rows
FROM txn_export WHERE trade_date IS NOT NULL GROUP BY ALL
"""

CASH_BALANCE_HISTORY_SQL = """
WITH d AS (
  SELECT trim(account_number) AS account_number, CAST(trade_date AS DATE) AS trade_date,
         CAST(CASE WHEN count(net_amount) = count(*) THEN sum(net_amount) END AS DECIMAL(28,2)) AS day_net
  FROM txn_export WHERE trade_date IS NOT NULL GROUP BY ALL)
SELECT account_number, trade_date, day_net,
       CAST(CASE WHEN count(day_net) OVER w = count(*) OVER w THEN sum(day_net) OVER w END
            AS DECIMAL(28,2)) AS balance
FROM d
WINDOW w AS (PARTITION BY account_number ORDER BY trade_date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

SETTLEMENT_LAG_PROFILE_SQL = """
SELECT coalesce(lower(trim(transaction_type)), 'unknown') AS type,
       CAST(CAST(settlement_date AS DATE) - CAST(trade_date AS DATE) AS INTEGER) AS lag_days,
       count(*) AS rows
FROM txn_export WHERE trade_date IS NOT NULL AND settlement_date IS NOT NULL GROUP BY ALL
"""

SYMBOL_MONTHLY_TURNOVER_SQL = _SYMBOL_MONTHLY_TURNOVER_TEMPLATE.format(ledger=CLEAN_LEDGER_SQL)
