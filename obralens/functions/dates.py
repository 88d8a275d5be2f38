"""Date arithmetic on timestamp_ntz columns (SQL-text builders and Columns)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from obralens.functions.text import quoted


def whole_days_sql(start: str, end: str) -> str:
    return f"timestampdiff(DAY, {start}, {end})"


def null_after_year_sql(e: str, max_year: int) -> str:
    return f"CASE WHEN year({e}) <= {int(max_year)} THEN {e} END"


def date_key_sql(e: str) -> str:
    return f"coalesce(CAST(year({e}) * 10000 + month({e}) * 100 + dayofmonth({e}) AS BIGINT), -1L)"


def whole_days(start: str | Column, end: str | Column) -> Column:
    """Whole days from start to end: elapsed time over 24 hours, truncated
    toward zero, so +2 hours gives 0 and -36 hours gives -1. Null if either
    side is null."""
    if isinstance(start, str) and isinstance(end, str):
        return F.expr(whole_days_sql(quoted(start), quoted(end)))
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("DAY", start, end)


def null_after_year(c: str | Column, max_year: int) -> Column:
    """Null where the calendar year exceeds max_year; no lower bound."""
    if isinstance(c, str):
        return F.expr(null_after_year_sql(quoted(c), max_year))
    return F.when(F.year(c) <= F.lit(max_year), c)


def date_key(c: str | Column) -> Column:
    """yyyymmdd of the date part as a long; -1 when the date is null."""
    if isinstance(c, str):
        return F.expr(date_key_sql(quoted(c)))
    key = F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)
    return F.coalesce(key.cast("long"), F.lit(-1).cast("long"))
