"""Derived metrics, flags and bands added as columns (projection only)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obralens import preset
from obralens.functions import bands
from obralens.functions.dates import date_key as date_key_expr
from obralens.functions.dates import whole_days


def progress_gap(df: DataFrame, financial: str = "AVANCE_EJECUCION", physical: str = "AVANCE_FISICO",
                 out: str = "BRECHA") -> DataFrame:
    """Financial minus physical progress; null if either is null."""
    return df.withColumn(out, F.col(financial) - F.col(physical))


def days_since_report(df: DataFrame, col: str = "ULT_FEC_DECLA_ESTIM", as_of: datetime = preset.DEFAULT_AS_OF,
                      out: str = "DIAS_SIN_REPORTE") -> DataFrame:
    """Whole days from the last declaration to ``as_of``; negative when the
    declaration is dated later."""
    return df.withColumn(out, whole_days(F.col(col), F.expr(f"TIMESTAMP_NTZ'{as_of:%Y-%m-%d %H:%M:%S}'")))


def days_to_start(df: DataFrame, registered: str = "FECHA_REGISTRO", start: str = "FEC_INI_EJECUCION",
                  out: str = "DIAS_ARRANQUE") -> DataFrame:
    """Whole days from registration to planned execution start."""
    return df.withColumn(out, whole_days(registered, start))


def planned_days(df: DataFrame, start: str = "FEC_INI_EJECUCION", end: str = "FEC_FIN_EJECUCION",
                 out: str = "DIAS_PLANIFICADOS") -> DataFrame:
    """Whole days between planned execution start and end."""
    return df.withColumn(out, whole_days(start, end))


def flag_missing_progress(df: DataFrame, col: str = "AVANCE_FISICO", out: str = "FLAG_SIN_AVANCE_FISICO") -> DataFrame:
    """1 when the progress value is null, else 0; never null."""
    return df.withColumn(out, F.col(col).isNull().cast("tinyint"))


def flag_inconsistent_dates(df: DataFrame, start: str = "FEC_INI_EJECUCION", end: str = "FEC_FIN_EJECUCION",
                            out: str = "FLAG_FECHAS_INCONSISTENTES") -> DataFrame:
    """1 when end <= start, 0 when end is later, null when either is null."""
    return df.withColumn(out, (F.col(end) <= F.col(start)).cast("tinyint"))


def gap_band(df: DataFrame, col: str = "BRECHA", out: str = "SEMAFORO_BRECHA",
             edges: Sequence[float] = preset.GAP_EDGES) -> DataFrame:
    return df.withColumn(out, bands.gap_band(col, edges))


def report_band(df: DataFrame, col: str = "DIAS_SIN_REPORTE", out: str = "SEMAFORO_REPORTE",
                edges: Sequence[int] = preset.REPORT_EDGES) -> DataFrame:
    return df.withColumn(out, bands.report_band(col, edges))


def cost_band(df: DataFrame, col: str = "COSTO_ACTUALIZADO", out: str = "RANGO_COSTO",
              edges: Sequence[float] = preset.COST_EDGES, null_label: str | None = None) -> DataFrame:
    return df.withColumn(out, bands.cost_band(col, edges, null_label=null_label))


def budget_execution_pct(df: DataFrame, spent: str = "DEVENGADO_ACUMULADO", cost: str = "COSTO_ACTUALIZADO",
                         out: str = "PCT_EJECUCION_PRESUPUESTAL") -> DataFrame:
    return df.withColumn(out, bands.budget_execution_pct(spent, cost))


def date_key(df: DataFrame, cols: Sequence[str], prefix: str = "SK_Tiempo_") -> DataFrame:
    """Add ``SK_Tiempo_<col>`` = yyyymmdd as a long, -1 for a null date."""
    return df.withColumns({prefix + c: date_key_expr(c) for c in cols})


def add_bands(df: DataFrame) -> DataFrame:
    """The four star-schema bands and ratios, in one projection."""
    return df.withColumns({
        "SEMAFORO_BRECHA": bands.gap_band("BRECHA"),
        "SEMAFORO_REPORTE": bands.report_band("DIAS_SIN_REPORTE"),
        "RANGO_COSTO": bands.cost_band("COSTO_ACTUALIZADO"),
        "PCT_EJECUCION_PRESUPUESTAL": bands.budget_execution_pct("DEVENGADO_ACUMULADO", "COSTO_ACTUALIZADO"),
    })
