"""Every query with a fixed result equals its DuckDB statement over the same tables."""

from __future__ import annotations

import pytest

from ledgerlens.operators import (
    attribution,
    holdings,
)
from ledgerlens.plans import jobs
from rowsets import duckdb_rows


def test_index_equivalent_value_matches_duckdb(spark, small_folder):
    """Sums of large doubles differ in their last digits, so these rows are compared by key."""
    expected, columns = duckdb_rows(attribution.INDEX_EQUIVALENT_VALUE_SQL, small_folder)
    found = jobs.index_equivalent_value(spark, small_folder)
    assert found.columns == columns
    values = {r[:4]: r[4] for r in map(tuple, found.collect())}
    assert values == {r[:4]: pytest.approx(r[4], rel=1e-9, abs=1e-6) for r in expected}
