"""Column expressions shared by the jobs."""

from ledgerlens.functions.columns import (
    blank_to_null,
    month_start,
    normalized_type,
    null_count,
    strict_sum,
    strict_sum_over,
)

__all__ = [
    "blank_to_null",
    "month_start",
    "normalized_type",
    "null_count",
    "strict_sum",
    "strict_sum_over",
]
