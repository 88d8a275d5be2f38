"""Projection and cleaning operators: one pass over the rows, no shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from obralens import preset
from obralens.functions.dates import null_after_year
from obralens.functions import text as T


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def _present(df: DataFrame, cols: Iterable[str]) -> list[str]:
    have = set(df.columns)
    return [c for c in cols if c in have]


def strip_artefacts(df: DataFrame) -> DataFrame:
    """Clean every text column: delete double quotes, strip outer whitespace.

    Non-text columns pass through. Idempotent.
    """
    cols = _string_columns(df)
    return df.withColumns({c: T.clean_text(c) for c in cols}) if cols else df


def select_present(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Project ``keep`` then the allow-listed columns that exist, in list order.

    A listed name missing from the input is skipped, never an error.
    """
    chosen = list(keep) + [c for c in _present(df, cols) if c not in keep]
    return df.select(*chosen)


def cast_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Turn the listed text columns that exist into doubles; text that is not
    a plain decimal number becomes null. No range check."""
    present = _present(df, cols)
    return df.withColumns({c: T.parse_number(c) for c in present}) if present else df


def impute_categories(df: DataFrame, cols: Sequence[str] = preset.IMPUTED_CATEGORIES,
                      fill: str = preset.IMPUTE_LABEL) -> DataFrame:
    """Replace null or blank values of the listed columns by ``fill``."""
    present = _present(df, cols)
    return df.withColumns({
        c: F.when(F.col(c).isNull() | T.is_blank(c), F.lit(fill)).otherwise(F.col(c)) for c in present
    }) if present else df


def parse_timestamps(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Parse 'yyyy-MM-dd HH:mm:ss' text columns to timestamp_ntz; invalid is null."""
    present = _present(df, cols)
    return df.withColumns({c: T.parse_timestamp(c) for c in present}) if present else df


def parse_year_month(df: DataFrame, cols: Sequence[str] = preset.YEAR_MONTH_COLUMNS,
                     prefix: str = "FEC_") -> DataFrame:
    """Add ``FEC_<col>``: the first day of the month named by 'yyyyMM' text."""
    present = _present(df, cols)
    return df.withColumns({prefix + c: T.parse_year_month(c) for c in present}) if present else df


def null_future_dates(df: DataFrame, cols: Sequence[str], as_of: datetime, years: int = 10) -> DataFrame:
    """Null dates whose year exceeds ``as_of.year + years``; no lower bound."""
    present = _present(df, cols)
    limit = as_of.year + years
    return df.withColumns({c: null_after_year(c, limit) for c in present}) if present else df


def coalesce_preferred(df: DataFrame, col: str, suffix: str = "_F12B") -> DataFrame:
    """Prefer the suffixed (tracking) value, fall back to the plain one, and
    drop the suffixed column. A no-op when there is no suffixed column."""
    preferred = col + suffix
    if preferred not in df.columns:
        return df
    return df.withColumn(col, F.coalesce(F.col(preferred), F.col(col))).drop(preferred)


def impute_declared_zero(df: DataFrame, col: str = "AVANCE_FISICO", flag: str = "TIENE_AVAN_FISICO",
                         declared: str = "NO", fill: str = "0.0") -> DataFrame:
    """Where ``col`` is null and the project declares no progress (``flag``
    equal to ``declared``, case-sensitive), set ``col`` to ``fill``.

    Runs before numeric conversion, so blank or junk text is not filled; the
    fill is text to keep the column's type.
    """
    if col not in df.columns or flag not in df.columns:
        return df
    cond = (F.col(flag) == F.lit(declared)) & F.col(col).isNull()
    return df.withColumn(col, F.when(cond, F.lit(fill)).otherwise(F.col(col)))


def impute_closed_complete(df: DataFrame, col: str = "AVANCE_FISICO", lifecycle: str = preset.LIFECYCLE,
                           closed: str = preset.CLOSED, fill: float = 100.0) -> DataFrame:
    """Closed projects without a progress value are taken as complete."""
    cond = (F.col(lifecycle) == F.lit(closed)) & F.col(col).isNull()
    return df.withColumn(col, F.when(cond, F.lit(fill)).otherwise(F.col(col)))


def cap_upper(df: DataFrame, cols: Sequence[str] = preset.PROGRESS_COLUMNS, upper: float = 100.0) -> DataFrame:
    """Cap values above ``upper``; nulls and negatives pass through."""
    present = _present(df, cols)
    return df.withColumns({
        c: F.when(F.col(c) > F.lit(upper), F.lit(upper)).otherwise(F.col(c)) for c in present
    }) if present else df
