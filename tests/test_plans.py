"""Plan checks: pruning reaches the scan, no Python in the core chain, no global window on the ledger."""

from __future__ import annotations

from ledgerlens.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ledger_scan_reads_only_needed_columns(spark, small_folder):
    plan = _plan(jobs._ledger(spark, small_folder))
    assert "transaction_description" not in plan
    assert "principal_amount" not in plan


def test_core_chain_stays_in_the_jvm(spark, small_folder):
    plan = _plan(jobs.portfolio_history(spark, small_folder))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_only_small_aggregates_meet_in_one_partition(spark, small_folder):
    """A single-partition exchange may carry only partial global aggregates or the
    per-partition counts of the label numbering, never ledger or holding rows."""
    lines = _plan(jobs.portfolio_history(spark, small_folder)).split("\n")
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1]
            assert "HashAggregate(keys=[]" in child or "HashAggregate(keys=[_part" in child, child
