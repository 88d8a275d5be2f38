"""Star-schema building blocks: dimensions, the fact table and its checks.

Every dimension and the fact keep, per natural key, the first row of one
total order (see ``relational.star_order``), so a dimension row always
describes the same source row a fact row was built from.

Surrogate keys number a dimension by natural key. Location, institution and
structure dimensions are bounded by fixed code lists (districts, entities,
functions), so numbering them in one ordered window is cheap; the project
dimension, which grows with the data, has no surrogate key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obralens import preset
from obralens.functions.dates import date_key
from obralens.operators.relational import dedup_by_key, first_row_struct, lifecycle_rank

KEY = preset.KEY


def _first_attributes(df: DataFrame, keys: Sequence[str], attrs: Sequence[str]) -> DataFrame:
    """Per natural key, the attributes of its first row in star order.

    The attributes come from the project's master row, which is the same for
    every row sharing (lifecycle, source line), so ordering by those two and
    then the attributes themselves gives the star-order survivor.
    """
    order = [lifecycle_rank(), F.col(preset.RECORD_ID), *[F.col(a) for a in attrs]]
    first = F.min(first_row_struct(order, attrs)).alias("__first")
    return df.groupBy(*keys).agg(first).select(*keys, *[F.col("__first." + a).alias(a) for a in attrs])


def number_rows(df: DataFrame, order: Sequence[Column], out: str) -> DataFrame:
    """Dense surrogate key 1..n in ``order`` (one ordered window; use only on
    dimensions bounded by a fixed code list)."""
    w = Window.orderBy(*order)
    return df.withColumn(out, F.row_number().over(w).cast("long"))


def dim_location(df: DataFrame) -> DataFrame:
    """One row per UBIGEO (null kept) with place names and coordinates of its
    first row; SK_Ubicacion by UBIGEO ascending, null last."""
    attrs = ["DEPARTAMENTO", "PROVINCIA", "DISTRITO", "LATITUD", "LONGITUD"]
    first = _first_attributes(df, ["UBIGEO"], attrs)
    keyed = number_rows(first, [F.asc_nulls_last("UBIGEO")], "SK_Ubicacion")
    return keyed.select("SK_Ubicacion", "UBIGEO", *attrs)


def dim_institution(df: DataFrame) -> DataFrame:
    """One row per (SECTOR, ENTIDAD) with the NIVEL of its first row."""
    first = _first_attributes(df, ["SECTOR", "ENTIDAD"], ["NIVEL"])
    keyed = number_rows(first, [F.asc_nulls_last("SECTOR"), F.asc_nulls_last("ENTIDAD")], "SK_Institucion")
    return keyed.select("SK_Institucion", "SECTOR", "ENTIDAD", "NIVEL")


def dim_structure(df: DataFrame) -> DataFrame:
    """One row per FUNCION with TIPO_INVERSION and MARCO of its first row."""
    attrs = ["TIPO_INVERSION", "MARCO"]
    first = _first_attributes(df, ["FUNCION"], attrs)
    keyed = number_rows(first, [F.asc_nulls_last("FUNCION")], "SK_Estructura")
    return keyed.select("SK_Estructura", "FUNCION", *attrs)


def first_rows(df: DataFrame, order: Sequence[Column], key: str = KEY) -> DataFrame:
    """Per project code (all nulls one key), its first whole row in ``order``."""
    return dedup_by_key(df, [key], order)


def dim_project(first: DataFrame, cols: Sequence[str] = preset.PROJECT_COLUMNS) -> DataFrame:
    """Descriptive columns of each project's first row; no surrogate key."""
    return first.select(*[c for c in cols if c in first.columns])


def dim_calendar(spark: SparkSession, start: str = preset.CALENDAR_START, end: str = preset.CALENDAR_END,
                 month_names: Sequence[str] = preset.MONTH_NAMES) -> DataFrame:
    """One row per day from ``start`` to ``end`` with year, month, quarter,
    month name and the yyyymmdd key. Its size is fixed by the two dates."""
    names = F.array(*[F.lit(m) for m in month_names])
    days = spark.range(1).select(F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)),
                                                      F.expr("INTERVAL 1 DAY"))).alias("FECHA"))
    return days.select(
        "FECHA",
        F.year("FECHA").alias("ANIO"), F.month("FECHA").alias("MES"), F.quarter("FECHA").alias("TRIMESTRE"),
        F.element_at(names, F.month("FECHA")).alias("NOMBRE_MES"),
        date_key("FECHA").alias("SK_Tiempo"))


def build_fact(first: DataFrame, dim_loc: DataFrame, dim_inst: DataFrame, dim_struct: DataFrame,
               date_cols: Sequence[str] = preset.FACT_DATES,
               measures: Sequence[str] = preset.FACT_MEASURES) -> DataFrame:
    """One row per project: surrogate keys by natural-key lookup, yyyymmdd
    date keys, lifecycle, measures, bands and flags (26 columns)."""
    looked = (first
              .join(dim_loc.select("UBIGEO", "SK_Ubicacion"), "UBIGEO", "left")
              .join(dim_inst.select("SECTOR", "ENTIDAD", "SK_Institucion"), ["SECTOR", "ENTIDAD"], "left")
              .join(dim_struct.select("FUNCION", "SK_Estructura"), "FUNCION", "left"))
    return looked.select(
        F.col(KEY).alias("SK_Proyecto"), "SK_Ubicacion", "SK_Institucion", "SK_Estructura",
        *[date_key(c).alias("SK_Tiempo_" + c) for c in date_cols],
        *measures)


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """n_rows, n_distinct (null once) and n_dup_rows: rows whose key occurs
    more than once, every member counted."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("c"))
    return per_key.agg(
        F.sum("c").cast("long").alias("n_rows"),
        F.count(F.lit(1)).cast("long").alias("n_distinct"),
        F.coalesce(F.sum(F.when(F.col("c") > 1, F.col("c"))), F.lit(0)).cast("long").alias("n_dup_rows"))


class DuplicateKeyError(RuntimeError):
    """Raised when a table that must have a unique key repeats one."""


def assert_unique(df: DataFrame, key: str) -> None:
    """Fail when ``key`` repeats in ``df`` (the guard before export)."""
    row = check_primary_key(df, key).first()
    if row["n_dup_rows"]:
        raise DuplicateKeyError(f"{row['n_dup_rows']} rows share a repeated {key}")


def check_key_coverage(fact: DataFrame, keys: Sequence[str] = ("SK_Ubicacion", "SK_Institucion", "SK_Estructura")
                       ) -> DataFrame:
    """Null count and share for each surrogate key; reported, not enforced."""
    row = fact.agg(F.count(F.lit(1)).alias("__n"), *[F.count_if(F.col(k).isNull()).alias(f"k{i}")
                                                     for i, k in enumerate(keys)])
    pairs = ", ".join(f"'{k}', k{i}" for i, k in enumerate(keys))
    long = row.selectExpr(f"stack({len(keys)}, {pairs}) as (key_name, n_null)", "__n")
    return long.select("key_name", F.col("n_null").cast("long").alias("n_null"),
                       (F.try_divide(F.col("n_null"), F.col("__n")) * 100.0).alias("pct_null"))
