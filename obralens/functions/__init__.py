"""Column expressions built only from Spark's built-in functions, so every
one of them stays inside whole-stage code generation."""

from obralens.functions.bands import budget_execution_pct, cost_band, gap_band, report_band
from obralens.functions.dates import date_key, null_after_year, whole_days
from obralens.functions.text import (
    WHITESPACE,
    clean_text,
    is_blank,
    parse_number,
    parse_timestamp,
    parse_year_month,
    rule_label,
)

__all__ = [
    "WHITESPACE", "clean_text", "is_blank", "parse_number", "parse_timestamp",
    "parse_year_month", "rule_label", "whole_days", "date_key", "null_after_year",
    "gap_band", "report_band", "cost_band", "budget_execution_pct",
]
