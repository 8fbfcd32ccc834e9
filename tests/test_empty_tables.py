"""Every job on tables without rows: its usual columns, and no rows but totals."""

from __future__ import annotations

import inspect

import pytest

from ledgerlens.plans import jobs
from ledgerlens.session import work_folder
from ledgerlens.sources import tables
from ledgerlens.streaming import history, upserts

JOBS = {
    name: job
    for module in (jobs, upserts, history)
    for name, job in vars(module).items()
    if inspect.isfunction(job) and job.__module__ == module.__name__ and not name.startswith("_") and [*inspect.signature(job).parameters][:2] == ["spark", "folder"]
}
#: These describe the whole input in one row, or list the tables they wrote.
ALWAYS_ROWS = {"ledger_calendar", "build_portfolio_tables", "portfolio_from_exports"}


@pytest.fixture(scope="module")
def empty_folder(spark, small_folder) -> str:
    folder = work_folder(spark, "empty-tables")
    for name in tables.TABLES:
        tables.read_table(spark, small_folder, name).limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", sorted(set(JOBS) - {"file_stream", "ingested"}))
def test_no_rows(spark, empty_folder, name):
    found = JOBS[name](spark, empty_folder)
    assert found.columns
    assert (found.count() > 0) == (name in ALWAYS_ROWS)
