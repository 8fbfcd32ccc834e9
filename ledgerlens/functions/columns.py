"""Scalar and aggregate column helpers.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Trim spaces; an empty result becomes null."""
    trimmed = F.trim(_col(c))
    return F.when(trimmed != F.lit(""), trimmed)


def normalized_type(c: Column | str, missing: str | None = None) -> Column:
    """Transaction type trimmed and lower-cased; null or empty becomes `missing`."""
    norm = F.lower(F.trim(_col(c)))
    if missing is None:
        return norm
    return F.when(norm.isNull() | (norm == F.lit("")), F.lit(missing)).otherwise(norm)


def month_start(c: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a DATE."""
    return F.trunc(F.to_date(_col(c)), "month")


def null_count(c: Column | str) -> Column:
    """Aggregate: number of null values."""
    return F.count_if(_col(c).isNull())


def strict_sum(c: Column | str) -> Column:
    """Aggregate sum that is null as soon as any term is null."""
    col = _col(c)
    return F.when(F.count_if(col.isNull()) == F.lit(0), F.sum(col))


def strict_sum_over(c: Column | str, window: WindowSpec) -> Column:
    """Window sum over `window` that is null as soon as any term in the frame is null."""
    col = _col(c)
    return F.when(F.count_if(col.isNull()).over(window) == F.lit(0), F.sum(col).over(window))
