"""Ready-to-run jobs: each takes a session and the folder holding the input tables.

A job reads the tables it needs from ``folder`` (one Parquet dataset per table, as
``<folder>/<table>.parquet``) and returns its result as a lazy DataFrame. Jobs that
write tables put them in a fresh folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import (
    activity,
    approx,
    as_known,
    attribution,
    exposures,
    households,
    ledger as ledger_ops,
    lots,
    market,
    overlaps,
    positions,
    quality,
    ranking,
    reconciliation,
    replaced,
    returns,
    scenarios,
    suggestions,
    transfers,
)
from ledgerlens.operators import holdings as holdings_ops
from ledgerlens.operators.holdings import daily_holdings as daily_holdings_op
from ledgerlens.operators.holdings import holdings_as_of as holdings_as_of_op
from ledgerlens.operators.valuation import (
    portfolio_history as portfolio_history_op,
)
from ledgerlens.operators.valuation import (
    prices_for_ledger as prices_for_ledger_op,
)
from ledgerlens.operators.valuation import account_daily_totals as account_daily_totals_op
from ledgerlens.operators.valuation import history_from_intervals, tasks_for_days
from ledgerlens.operators.valuation import stored_prices, valued_holdings as valued_holdings_op
from ledgerlens.plans import portfolio
from ledgerlens.session import checkpoint_root, work_folder
from ledgerlens.sources import tables
from ledgerlens.sources.csv_exports import parse_export_files, parse_holdings_sections, write_parsed_exports
from ledgerlens.sources.stores import LedgerStore, PriceStore, publish_table, read_published
from ledgerlens.sources.workbooks import parse_workbook_records, unzip_workbooks

AUDIT_SEED = 20240101
SALT = "ledgerlens-demo-salt"


# -- shared inputs ---------------------------------------------------------------------


def _txn(spark: SparkSession, folder: str) -> DataFrame:
    return tables.transactions(spark, folder)


def _labels(spark: SparkSession, folder: str) -> DataFrame:
    return ledger_ops.account_labels(_txn(spark, folder))


def _ledger(spark: SparkSession, folder: str, labels: DataFrame | None = None) -> DataFrame:
    txn = _txn(spark, folder)
    return ledger_ops.clean_ledger(txn, labels if labels is not None else ledger_ops.account_labels(txn))


def _rows(spark: SparkSession, folder: str, labels: DataFrame | None = None) -> DataFrame:
    """The labelled ledger rows without running totals, for jobs that do not read them."""
    txn = _txn(spark, folder)
    return ledger_ops.ledger_rows(txn, labels if labels is not None else ledger_ops.account_labels(txn))


#: What holdings read of the ledger.
HOLDING_INPUT = ("account", "symbol", "trade_date", "shares", "net_amount")


def _stored_ledger(spark: SparkSession, folder: str, labels: DataFrame | None = None) -> DataFrame:
    """What holdings read of the labelled ledger rows, written once, for jobs that read
    them several times (holdings, calendar bounds, symbol list), so they are not
    recomputed. Holdings build their own end-of-day totals, so no running totals."""
    return _written(_rows(spark, folder, labels).select(*HOLDING_INPUT), "ledger-rows")


def _written(df: DataFrame, name: str) -> DataFrame:
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _prices(spark: SparkSession, folder: str) -> DataFrame:
    return stored_prices(tables.quotes(spark, folder))


def _to_value(spark: SparkSession, folder: str, labels: DataFrame | None = None) -> tuple[DataFrame, DataFrame, int | None]:
    """Holding intervals, stored closes, and how many tasks to value the days of all accounts in."""
    ledger = _stored_ledger(spark, folder, labels)
    return holdings_ops.holding_intervals(ledger), _prices(spark, folder), tasks_for_days(ledger)


def _valued_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Valued holdings, those of an account in one task."""
    ledger = _stored_ledger(spark, folder)
    return valued_holdings_op(ledger, _prices(spark, folder), ["account"], tasks_for_days(ledger, ["account", "symbol"]))


def _wide(spark: SparkSession, folder: str, labels: DataFrame | None = None) -> DataFrame:
    return history_from_intervals(*_to_value(spark, folder, labels))


def _intervals_and_prices(spark: SparkSession, folder: str, labels: DataFrame | None = None) -> tuple[DataFrame, DataFrame, tuple]:
    """Holding intervals, stored closes, and the first and last day of the calendar that holdings span."""
    ledger = _stored_ledger(spark, folder, labels)
    bounds = holdings_ops.calendar_bounds(ledger)
    return holdings_ops.holding_intervals(ledger, bounds), _prices(spark, folder), bounds


def _requests(spark: SparkSession, folder: str, labels: DataFrame) -> DataFrame:
    return returns.requests_for_accounts(tables.period_requests(spark, folder), labels)


def _requested_history(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The portfolio history (wide) on all days that some request asks for, and the requests."""
    labels = _labels(spark, folder)
    requests = _requests(spark, folder, labels)
    intervals, prices, tasks = _to_value(spark, folder, labels)
    return history_from_intervals(holdings_ops.requested_intervals(intervals, requests), prices, tasks), requests


# -- the ledger and the portfolio tables -------------------------------------------------


def clean_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned ledger as a table and return it."""
    root = work_folder(spark, "cleaned-ledger")
    publish_table(_ledger(spark, folder), root, "cleaned_ledger")
    return read_published(spark, root, "cleaned_ledger")


def account_labels(spark: SparkSession, folder: str) -> DataFrame:
    return _labels(spark, folder)


def salted_account_labels(spark: SparkSession, folder: str, salt: str = SALT) -> DataFrame:
    return ledger_ops.salted_account_labels(_txn(spark, folder), salt)


def daily_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """End-of-day holdings; ledger rows without a trade day go to a quarantine table."""
    ledger = _written(_rows(spark, folder), "ledger-rows")
    publish_table(ledger_ops.undated_ledger_rows(ledger), work_folder(spark, "daily-holdings"), "undated_ledger_rows")
    return daily_holdings_op(ledger)


def valued_holdings(spark: SparkSession, folder: str) -> DataFrame:
    return valued_holdings_op(_stored_ledger(spark, folder), _prices(spark, folder))


def portfolio_history(spark: SparkSession, folder: str) -> DataFrame:
    return portfolio_history_op(_wide(spark, folder))


def portfolio_history_wide(spark: SparkSession, folder: str) -> DataFrame:
    return _wide(spark, folder)


def prices_for_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return prices_for_ledger_op(_stored_ledger(spark, folder), _prices(spark, folder))


def build_portfolio_tables(spark: SparkSession, folder: str) -> DataFrame:
    root = work_folder(spark, "portfolio")
    return portfolio.build_portfolio_tables(spark, _txn(spark, folder), _prices(spark, folder), root)


def top_holdings(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.top_holdings_of_intervals(*_intervals_and_prices(spark, folder))


def history_as_known(
    spark: SparkSession, folder: str, labels: DataFrame | None = None, requests: DataFrame | None = None
) -> DataFrame:
    """All versions of the portfolio history, each with the days on which it was the known one."""
    txn = _txn(spark, folder)
    rows = ledger_ops.ledger_rows(txn, labels if labels is not None else ledger_ops.account_labels(txn), also=["exported_at"])
    ledger = _written(rows.select(*HOLDING_INPUT, F.to_date("exported_at").alias("known_on")), "ledger-rows")
    return as_known.history_as_known(ledger, _prices(spark, folder), tasks_for_days(ledger), requests).select(
        "account", "date", "known_from", "known_until", "daily_market_value", "daily_cost_basis", "profit"
    )


def return_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Returns as they stood when they were asked for, beside the same returns on all data received since."""
    labels = _labels(spark, folder)
    asked = tables.period_requests(spark, folder).select("request_id", F.to_date("requested_at").alias("asked_on"))
    requests = _requests(spark, folder, labels).join(asked, "request_id")
    # Read once for the days and once for each of the two returns.
    history = _written(history_as_known(spark, folder, labels, requests), "requested-history")
    return as_known.return_restatements(history, requests)


def holdings_as_of(spark: SparkSession, folder: str, as_of: str = "2024-06-28") -> DataFrame:
    return holdings_as_of_op(_rows(spark, folder), as_of)


# -- returns ------------------------------------------------------------------------------


def modified_dietz_returns(spark: SparkSession, folder: str) -> DataFrame:
    return returns.modified_dietz_returns(*_requested_history(spark, folder))


def modified_dietz_detail(spark: SparkSession, folder: str) -> DataFrame:
    wide, requests = _requested_history(spark, folder)
    return returns.modified_dietz_detail(portfolio_history_op(wide), requests)


def monthly_account_returns(spark: SparkSession, folder: str) -> DataFrame:
    return returns.monthly_account_returns(_wide(spark, folder))


def yearly_account_returns(spark: SparkSession, folder: str) -> DataFrame:
    return returns.yearly_account_returns(_wide(spark, folder))


def account_daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    return returns.account_daily_returns(_wide(spark, folder))


def rolling_volatility(spark: SparkSession, folder: str) -> DataFrame:
    return returns.rolling_volatility(returns.account_daily_returns(_wide(spark, folder)))


def time_weighted_returns(spark: SparkSession, folder: str) -> DataFrame:
    return returns.time_weighted_returns(*_requested_history(spark, folder))


def money_weighted_returns(spark: SparkSession, folder: str) -> DataFrame:
    return returns.money_weighted_returns(modified_dietz_returns(spark, folder))


def account_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    return returns.account_drawdown(_wide(spark, folder))


def benchmark_relative_returns(spark: SparkSession, folder: str) -> DataFrame:
    return returns.benchmark_relative_returns(*_requested_history(spark, folder), _prices(spark, folder))


def inferred_cash_flows(spark: SparkSession, folder: str) -> DataFrame:
    return returns.inferred_cash_flows(_wide(spark, folder))


def household_daily_value(spark: SparkSession, folder: str) -> DataFrame:
    labels = _labels(spark, folder)
    intervals, prices, tasks = _to_value(spark, folder, labels)
    return households.household_daily_value(intervals, prices, labels, tables.accounts(spark, folder), tasks)


def household_yearly_returns(spark: SparkSession, folder: str) -> DataFrame:
    return returns.household_yearly_returns(household_daily_value(spark, folder))


def household_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Withdrawals paired with the deposits that the same money made in another account of the household."""
    return transfers.household_transfers(merge_overlapping_exports(spark, folder), tables.accounts(spark, folder))


def value_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Month-end value by household, account type and security type, with all subtotals."""
    labels = _labels(spark, folder)
    intervals, prices, bounds = _intervals_and_prices(spark, folder, labels)
    statements = positions.month_end_statements(intervals, prices, tables.securities(spark, folder), bounds)
    # Read several times: for households, accounts and stocks.
    statements = _written(statements.select("month", "account", "stock", "market_value", "cost_basis"), "month-end-values")
    return households.value_rollup(statements, labels, tables.accounts(spark, folder), tables.securities(spark, folder))


def value_by_account_type(spark: SparkSession, folder: str) -> DataFrame:
    labels = _labels(spark, folder)
    return households.value_by_account_type(_wide(spark, folder, labels), labels, tables.accounts(spark, folder))


def holding_return_contributions(spark: SparkSession, folder: str) -> DataFrame:
    intervals, prices, tasks = _to_value(spark, folder)
    return attribution.holding_return_contributions(intervals, history_from_intervals(intervals, prices, tasks), prices)


def index_equivalent_value(spark: SparkSession, folder: str) -> DataFrame:
    ledger, prices = _stored_ledger(spark, folder), _prices(spark, folder)
    wide = history_from_intervals(holdings_ops.holding_intervals(ledger), prices, tasks_for_days(ledger))
    return attribution.index_equivalent_value(wide, prices, holdings_ops.calendar_bounds(ledger)[1])


def simulated_losses(spark: SparkSession, folder: str) -> DataFrame:
    """What present holdings would have lost on all past trading days; the loss of every account and day is written as a table."""
    intervals, prices, (_, last_day) = _intervals_and_prices(spark, folder)
    worth = _written(scenarios.present_worth(intervals, prices, last_day), "present-worth")
    root = work_folder(spark, "simulated-losses")
    publish_table(scenarios.scenario_losses(worth, market.security_price_returns(prices), last_day), root, "scenario_losses")
    return scenarios.simulated_losses(worth, read_published(spark, root, "scenario_losses"))


def return_sources(spark: SparkSession, folder: str, funds: Sequence[str] = exposures.FUNDS) -> DataFrame:
    """How strongly each account's daily returns follow a few broad funds."""
    moves = market.security_price_returns(_prices(spark, folder))
    return exposures.return_sources(account_daily_returns(spark, folder), moves, funds)


def symbol_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Likely securities for symbols that the security master lacks."""
    return suggestions.symbol_suggestions(_txn(spark, folder), tables.securities(spark, folder))


def price_correction_impact(spark: SparkSession, folder: str) -> DataFrame:
    corrected = attribution.corrected_prices(tables.quotes(spark, folder))
    intervals, prices, tasks = _to_value(spark, folder)
    return attribution.price_correction_impact(intervals, prices, corrected, tasks)


def account_profit_leaders(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.account_profit_leaders(_wide(spark, folder))


# -- positions ----------------------------------------------------------------------------


def negative_position_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return positions.negative_position_alerts(_ledger(spark, folder))


def closed_positions(spark: SparkSession, folder: str) -> DataFrame:
    return positions.closed_positions(_rows(spark, folder))


def portfolio_weights(spark: SparkSession, folder: str) -> DataFrame:
    return positions.portfolio_weights(_valued_by_account(spark, folder))


def concentration_index(spark: SparkSession, folder: str) -> DataFrame:
    return positions.concentration_index(positions.portfolio_weights(_valued_by_account(spark, folder)))


def allocation_by_security_type(spark: SparkSession, folder: str) -> DataFrame:
    intervals, prices, tasks = _to_value(spark, folder)
    return positions.allocation_by_security_type(intervals, prices, tables.securities(spark, folder), tasks)


def month_end_statements(spark: SparkSession, folder: str) -> DataFrame:
    intervals, prices, bounds = _intervals_and_prices(spark, folder)
    return positions.month_end_statements(intervals, prices, tables.securities(spark, folder), bounds)


def holding_profit_latest(spark: SparkSession, folder: str) -> DataFrame:
    return positions.holding_profit_latest(*_intervals_and_prices(spark, folder))


# -- activity -----------------------------------------------------------------------------


def income_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return activity.income_by_year(_txn(spark, folder))


def fee_summary(spark: SparkSession, folder: str) -> DataFrame:
    return activity.fee_summary(_txn(spark, folder))


def external_cash_flows(spark: SparkSession, folder: str) -> DataFrame:
    return activity.external_cash_flows(_txn(spark, folder))


def symbol_monthly_turnover(spark: SparkSession, folder: str) -> DataFrame:
    return activity.symbol_monthly_turnover(_rows(spark, folder))


def most_traded_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.most_traded_symbols(_rows(spark, folder))


def excluded_transaction_summary(spark: SparkSession, folder: str) -> DataFrame:
    return activity.excluded_transaction_summary(_txn(spark, folder))


def transaction_type_variants(spark: SparkSession, folder: str) -> DataFrame:
    return activity.transaction_type_variants(_txn(spark, folder))


def account_activity_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return activity.account_activity_monthly(_txn(spark, folder))


def cash_balance_history(spark: SparkSession, folder: str) -> DataFrame:
    return activity.cash_balance_history(_txn(spark, folder))


def settlement_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    return activity.settlement_lag_profile(_txn(spark, folder))


def ledger_audit_sample(spark: SparkSession, folder: str, fraction: float = 0.01) -> DataFrame:
    return activity.audit_sample(_txn(spark, folder), fraction, AUDIT_SEED)


# -- approximate monitoring ---------------------------------------------------------------


def approx_daily_distinct_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_daily_distinct_symbols(_rows(spark, folder))


def approx_value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    # Read once for the estimates and once to look them up.
    values = _written(_wide(spark, folder).select("date", "daily_market_value"), "account-values")
    return approx.approx_value_percentiles(values)


def approx_heavy_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_heavy_symbols(_rows(spark, folder))


def approx_holders_per_symbol(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_holders_per_symbol(_rows(spark, folder))


# -- data quality -------------------------------------------------------------------------


def ledger_row_validation(spark: SparkSession, folder: str) -> DataFrame:
    """The rules that export lines break; these lines are also written whole, to a quarantine table."""
    root, txn = work_folder(spark, "validation"), _txn(spark, folder)
    publish_table(quality.ledger_row_validation(txn, tables.securities(spark, folder)), root, "broken_rules")
    broken = read_published(spark, root, "broken_rules")
    same_line = txn["source_file"].eqNullSafe(broken["source_file"]) & txn["row_seq"].eqNullSafe(broken["row_seq"])
    publish_table(txn.join(broken, same_line, "left_semi"), root, "quarantined_lines")
    return broken


def account_master_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return quality.account_master_gaps(_txn(spark, folder), tables.accounts(spark, folder))


def period_request_validation(spark: SparkSession, folder: str) -> DataFrame:
    return quality.period_request_validation(tables.period_requests(spark, folder), _labels(spark, folder))


def duplicate_quote_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_quote_report(tables.quotes(spark, folder))


def quote_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quote_gaps(_prices(spark, folder), tables.securities(spark, folder))


def unpriced_holding_days(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unpriced_holding_days(holding_intervals(spark, folder), _prices(spark, folder))


def trades_outside_listing(spark: SparkSession, folder: str) -> DataFrame:
    return quality.trades_outside_listing(_rows(spark, folder), tables.securities(spark, folder))


def off_day_trades(spark: SparkSession, folder: str) -> DataFrame:
    return quality.off_day_trades(_rows(spark, folder), _prices(spark, folder))


def late_export_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_export_rows(_txn(spark, folder))


def dormant_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dormant_accounts(_txn(spark, folder), tables.accounts(spark, folder))


def export_overlap_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.export_overlap_report(_txn(spark, folder))


# -- market data --------------------------------------------------------------------------


def security_price_returns(spark: SparkSession, folder: str) -> DataFrame:
    return market.security_price_returns(_prices(spark, folder))


def quote_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return market.quote_outliers(market.security_price_returns(_prices(spark, folder)))


def fund_return_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return market.fund_return_correlation(
        market.security_price_returns(_prices(spark, folder)), tables.securities(spark, folder)
    )


# -- sources and stores -------------------------------------------------------------------


def ingest_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw exports, write rows and quarantines, and return the written rows."""
    out = work_folder(spark, "exports")
    write_parsed_exports(parse_export_files(tables.export_files(spark, folder)), out)
    return spark.read.parquet(f"{out}/transactions")


def ingest_workbook_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the workbook exports, write rows and the quarantined files, and return the written rows."""
    out = work_folder(spark, "workbooks")
    # Rows and quarantine both read the sheets, which are unzipped once.
    unzip_workbooks(tables.export_workbooks(spark, folder)).write.parquet(f"{out}/sheets")
    write_parsed_exports(parse_workbook_records(spark.read.parquet(f"{out}/sheets")), out)
    return spark.read.parquet(f"{out}/transactions")


def portfolio_from_exports(spark: SparkSession, folder: str) -> DataFrame:
    """From raw export files and quotes to the four portfolio tables, with their row counts.

    Bad files and records go to quarantine tables. A trade listed in two files counts
    twice, as it does in the transaction table; export_overlap_report finds such lines.
    """
    rows = ingest_export_files(spark, folder)
    return portfolio.build_portfolio_tables(spark, rows, _prices(spark, folder), work_folder(spark, "portfolio"))


def merge_overlapping_exports(spark: SparkSession, folder: str) -> DataFrame:
    """The export without lines that another file has as well, written as a table of its own."""
    root = work_folder(spark, "merged-exports")
    publish_table(overlaps.merge_overlapping_exports(_txn(spark, folder)), root, "txn_export")
    return read_published(spark, root, "txn_export")


def _lots(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, str]:
    """The ledger without transactions that several exports repeat, its realised gains, and the folder they are written to."""
    root = work_folder(spark, "lots")
    checkpoint_root(spark)
    ledger = ledger_ops.ledger_rows(overlaps.merge_overlapping_exports(_txn(spark, folder))).checkpoint(eager=True)
    publish_table(lots.realized_lot_gains(ledger), root, "realized_lot_gains")
    return ledger, read_published(spark, root, "realized_lot_gains"), root


def realized_lot_gains(spark: SparkSession, folder: str) -> DataFrame:
    """Gains of all sales over the purchases they used up, transactions in several exports counted once.

    The gains and the lots still open are written as tables.
    """
    ledger, gains, root = _lots(spark, folder)
    publish_table(lots.open_lots(ledger, gains), root, "open_lots")
    return gains


def replaced_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Losses whose shares the account bought again within 30 days, which a tax report must not count."""
    ledger, gains, _ = _lots(spark, folder)
    return replaced.replaced_losses(ledger, gains)


def portfolio_from_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """From raw export files to the four portfolio tables; returns the portfolio history.

    Bad files, bad records and lines without an account number go to quarantine tables.
    A transaction exported in several files counts once.
    """
    root = work_folder(spark, "portfolio")
    publish_table(overlaps.merge_overlapping_exports(ingest_export_files(spark, folder)), root, "merged_lines")
    lines = read_published(spark, root, "merged_lines")
    publish_table(lines.where(F.col("account_number").isNull()), root, "lines_without_account")
    owned = lines.where(F.col("account_number").isNotNull())
    portfolio.build_portfolio_tables(spark, owned, _prices(spark, folder), root)
    return read_published(spark, root, "portfolio_history")


def refresh_price_store(spark: SparkSession, folder: str) -> DataFrame:
    """Load the quotes into a new store, the newest fetch day as a batch of its own, and return the store."""
    store = PriceStore(spark, work_folder(spark, "prices"))
    store.catch_up(tables.quotes(spark, folder))
    return store.read()


LEDGER_MERGE_COLUMNS = (
    "source_file",
    "row_seq",
    "exported_at",
    "account_number",
    "trade_date",
    "settlement_date",
    "transaction_type",
    "symbol",
    "shares",
    "share_price",
    "net_amount",
)


def ledger_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the export into a new ledger store by file year, repeating one batch as a restart would."""
    lines = _txn(spark, folder).select(*LEDGER_MERGE_COLUMNS)
    root = work_folder(spark, "ledger")
    store = LedgerStore(spark, root)
    # Written by year once, so that each batch reads its own lines only.
    year = F.regexp_extract("source_file", r"exports/(\d{4})/", 1).alias("file_year")
    lines.select("*", year).write.partitionBy("file_year").parquet(f"{root}/incoming")
    incoming = spark.read.schema(lines.select("*", year).schema).parquet(f"{root}/incoming")
    years = [r[0] for r in incoming.select("file_year").distinct().orderBy("file_year").collect()]
    for y in years + years[:1]:
        # Files outside a year's folder have none.
        store.merge(incoming.where(F.col("file_year").eqNullSafe(y)).select(*LEDGER_MERGE_COLUMNS))
    return (store.read() or lines.limit(0)).select(*LEDGER_MERGE_COLUMNS)


# DuckDB statement of the salted labels the job above returns.
SALTED_ACCOUNT_LABELS_SQL = ledger_ops.salted_account_labels_sql(SALT)


def export_holdings_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Holdings listed in each raw export against ledger positions on the file's receipt day."""
    holdings = parse_holdings_sections(tables.export_files(spark, folder))
    return reconciliation.export_holdings_reconciliation(holdings, _rows(spark, folder))


# -- intermediate tables of the portfolio chain -------------------------------------------


def ledger_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """First and last trade day of the cleaned ledger: the span every holding covers."""
    return holdings_ops.ledger_calendar(_rows(spark, folder))


def holding_day_ends(spark: SparkSession, folder: str) -> DataFrame:
    """Each holding's running shares and basis at the end of every day it traded."""
    return holdings_ops.day_end_positions(_rows(spark, folder))


def holding_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Each holding's positions as intervals of days over which they do not change."""
    return holdings_ops.holding_intervals(_stored_ledger(spark, folder))


def account_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per account and priced day: summed value and basis, including days without positive basis."""
    return account_daily_totals_op(_valued_by_account(spark, folder))
