"""Ledger cleaning: account labels, the security-trade filter and running positions.

The cleaned ledger keeps one row per security transaction of the export, replaces
account numbers by stable labels, negates the cash amount so that money put into a
holding counts as positive basis, and adds each holding's running share count and
running cost basis in ledger order (trade day, then file, then line).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerlens.functions import blank_to_null
from ledgerlens.operators.running import running_totals
from ledgerlens.session import checkpoint_root

SHARES = DecimalType(18, 6)
PRICE = DecimalType(12, 4)
MONEY = DecimalType(18, 2)

# Transaction types the cleaning drops, matched exactly (case and blanks count):
# cash movements, and dividend or gain payouts whose reinvestment is kept instead.
EXCLUDED_TYPES = (
    "Sweep in",
    "Sweep out",
    "Funds Received",
    "Dividend",
    "Contribution",
    "Capital gain (LT)",
    "Capital gain (ST)",
)

LABEL_PREFIX = "account"

LEDGER_COLUMNS = (
    "account",
    "account_number",
    "source_file",
    "row_seq",
    "trade_date",
    "settlement_date",
    "transaction_type",
    "symbol",
    "shares",
    "share_price",
    "net_amount",
    "share_sum",
    "share_cumulative_cost_basis",
)

# The ledger's columns without the two running totals.
ROW_COLUMNS = LEDGER_COLUMNS[:-2]


def distinct_account_numbers(txn: DataFrame) -> DataFrame:
    """Distinct account numbers after trimming, over every export row."""
    number = F.trim(F.col("account_number"))
    return txn.select(number.alias("account_number")).where(number.isNotNull()).distinct()


def dense_position(
    keys: DataFrame, order: Sequence[str], position: str = "position", partitions: int | None = None
) -> DataFrame:
    """Number the rows of ``keys`` 1, 2, ... in ascending ``order``, without one task.

    The keys are range-partitioned on ``order``, numbered inside each partition, and
    shifted by the row counts of all earlier partitions. Only the per-partition counts,
    one row per partition, meet in a single place. The range-partitioned keys are
    checkpointed, so the partition numbers stay fixed if a stage has to be recomputed.
    """
    spark = keys.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        keys.repartitionByRange(n, *order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
        F.sum("_n").over(Window.partitionBy()).alias("_total"),
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(position, (F.col("_local") + F.col("_offset")).cast("long"))
        .drop("_part", "_local", "_offset")
    )


def _label(position: str, total: str, prefix: str):
    width = F.length(F.col(total).cast("string"))
    return F.concat(F.lit(prefix), F.lpad(F.col(position).cast("string"), width, "0"))


def account_labels(txn: DataFrame, prefix: str = LABEL_PREFIX) -> DataFrame:
    """account_number -> label 'account' + rank in ascending string order, zero-padded.

    Every distinct trimmed number of the export gets a label, also accounts whose
    rows are filtered out later, so labels do not depend on the cleaning rules.
    """
    ranked = dense_position(distinct_account_numbers(txn), ["account_number"])
    return ranked.select("account_number", _label("position", "_total", prefix).alias("account"))


def salted_account_labels(txn: DataFrame, salt: str, prefix: str = LABEL_PREFIX) -> DataFrame:
    """Labels numbered in order of sha256(salt || number) as hex text, ties by number.

    The order is repeatable for one salt and does not reveal the order of numbers.
    """
    if not salt:
        raise ValueError("salt must be a non-empty string")
    keyed = distinct_account_numbers(txn).withColumn(
        "_digest", F.sha2(F.concat(F.lit(salt), F.col("account_number")), 256)
    )
    ranked = dense_position(keyed, ["_digest", "account_number"])
    return ranked.select("account_number", _label("position", "_total", prefix).alias("account"))


def security_rows(txn: DataFrame, excluded: Sequence[str] = EXCLUDED_TYPES, also: Sequence[str] = ()) -> DataFrame:
    """Typed export rows that the cleaning keeps: a symbol and a type not excluded.

    A null type is kept, because it is not one of the excluded names. ``also`` names
    further columns of the export to keep as they are.
    """
    symbol = blank_to_null("symbol")
    kept_type = ~F.coalesce(F.col("transaction_type").isin(*excluded), F.lit(False))
    return txn.select(
        F.trim(F.col("account_number")).alias("account_number"),
        "source_file",
        "row_seq",
        F.to_date("trade_date").alias("trade_date"),
        F.to_date("settlement_date").alias("settlement_date"),
        "transaction_type",
        symbol.alias("symbol"),
        F.col("shares").cast(SHARES).alias("shares"),
        F.col("share_price").cast(PRICE).alias("share_price"),
        (-F.col("net_amount")).cast(MONEY).alias("net_amount"),
        *also,
    ).where(F.col("symbol").isNotNull() & kept_type)


def ledger_rows(
    txn: DataFrame,
    labels: DataFrame | None = None,
    excluded: Sequence[str] = EXCLUDED_TYPES,
    also: Sequence[str] = (),
) -> DataFrame:
    """The kept export rows with their account labels, before running positions.

    Reports that only count, sum or filter ledger rows, and the holdings chain, which
    builds its own end-of-day totals, start here: the running totals cost a shuffle
    and a join of the whole ledger, and dropping unused columns cannot remove that join.
    """
    if labels is None:
        labels = account_labels(txn)
    return security_rows(txn, excluded, also).join(labels, "account_number").select(*ROW_COLUMNS, *also)


def clean_ledger(
    txn: DataFrame,
    labels: DataFrame | None = None,
    excluded: Sequence[str] = EXCLUDED_TYPES,
) -> DataFrame:
    """The cleaned ledger: one row per kept export row, with running positions.

    share_sum and share_cumulative_cost_basis are the running totals of shares and of
    the negated net amount per (account, symbol), ordered by trade day (undated rows
    last), source file and line number; each is null from its first null term on.
    """
    ledger = running_totals(
        ledger_rows(txn, labels, excluded),
        keys=["account", "symbol"],
        day="trade_date",
        ties=["source_file", "row_seq"],
        measures={
            "shares": ("share_sum", SHARES),
            "net_amount": ("share_cumulative_cost_basis", MONEY),
        },
    )
    return ledger.select(*LEDGER_COLUMNS)


def undated_ledger_rows(ledger: DataFrame) -> DataFrame:
    """Ledger rows without a trade day; they cannot be placed on the calendar."""
    return ledger.where(F.col("trade_date").isNull())


# DuckDB statement over the export table that states the same labels.
ACCOUNT_LABELS_SQL = """
WITH nums AS (
  SELECT DISTINCT trim(account_number) AS account_number FROM txn_export
  WHERE account_number IS NOT NULL
), ranked AS (
  SELECT account_number, row_number() OVER (ORDER BY account_number) AS pos,
         count(*) OVER () AS n
  FROM nums
)
SELECT account_number,
       'account' || lpad(CAST(pos AS VARCHAR), CAST(length(CAST(n AS VARCHAR)) AS INTEGER), '0') AS account
FROM ranked
"""

# DuckDB statement of the cleaned ledger, with the labels above as a view `labels`.
CLEAN_LEDGER_SQL = """
WITH labels AS (""" + ACCOUNT_LABELS_SQL + """),
kept AS (
  SELECT trim(t.account_number) AS account_number, t.source_file, t.row_seq,
         CAST(t.trade_date AS DATE) AS trade_date,
         CAST(t.settlement_date AS DATE) AS settlement_date,
         t.transaction_type, nullif(trim(t.symbol), '') AS symbol,
         t.shares, t.share_price, CAST(-t.net_amount AS DECIMAL(18,2)) AS net_amount
  FROM txn_export t
  WHERE nullif(trim(t.symbol), '') IS NOT NULL
    AND NOT coalesce(t.transaction_type IN ('Sweep in', 'Sweep out', 'Funds Received',
        'Dividend', 'Contribution', 'Capital gain (LT)', 'Capital gain (ST)'), false)
)
SELECT l.account, k.account_number, k.source_file, k.row_seq, k.trade_date,
       k.settlement_date, k.transaction_type, k.symbol, k.shares, k.share_price,
       k.net_amount,
       CAST(CASE WHEN count(*) OVER w = count(k.shares) OVER w
                 THEN sum(k.shares) OVER w END AS DECIMAL(18,6)) AS share_sum,
       CAST(CASE WHEN count(*) OVER w = count(k.net_amount) OVER w
                 THEN sum(k.net_amount) OVER w END AS DECIMAL(18,2))
         AS share_cumulative_cost_basis
FROM kept k JOIN labels l USING (account_number)
WINDOW w AS (PARTITION BY l.account, k.symbol
             ORDER BY k.trade_date ASC NULLS LAST, k.source_file, k.row_seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def salted_account_labels_sql(salt: str) -> str:
    """DuckDB statement of the salted labels for ``salt``."""
    quoted = salt.replace("'", "''")
    return f"""
WITH nums AS (
  SELECT DISTINCT trim(account_number) AS account_number FROM txn_export WHERE account_number IS NOT NULL
), ranked AS (
  SELECT account_number,
         row_number() OVER (ORDER BY sha256('{quoted}' || account_number), account_number) AS pos,
         count(*) OVER () AS n
  FROM nums
)
SELECT account_number,
       'account' || lpad(CAST(pos AS VARCHAR), CAST(length(CAST(n AS VARCHAR)) AS INTEGER), '0') AS account
FROM ranked
"""
