"""Analytical reports over gold rows and the star schema.

Each report is an aggregate with a map-side partial step; totals for shares
come from a scalar subquery, and top-k cuts keep k rows per partition before
the single merge. Exact medians use the order-statistic search of
``profiling.value_at_positions`` so a hot sector is never sorted whole in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obralens import preset
from obralens.operators.profiling import histogram, value_at_positions, value_counts


def _share(n: str, total) -> F.Column:
    return F.try_divide(F.col(n), total) * 100.0


def category_distribution(gold: DataFrame, col: str = "CATEGORIA_PROBLEMA") -> DataFrame:
    """Rows per non-null category and their share of categorised rows."""
    rows = gold.where(F.col(col).isNotNull())
    total = rows.select(F.count(F.lit(1))).scalar()
    counts = rows.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(col, F.col("n").cast("long").alias("n"), _share("n", total).alias("pct")).orderBy(
        F.desc("n"), F.asc(col))


def gap_histogram(gold: DataFrame, bins: int = 60, lo: float = -100.0, hi: float = 100.0,
                  by: str = preset.LIFECYCLE, col: str = "BRECHA") -> DataFrame:
    """Gap histogram on [lo, hi] in equal bins per lifecycle."""
    kept = gold.where(F.col(col).between(lo, hi)).select(by, F.col(col).alias("value"))
    return histogram(kept, bins, [by], "value", lo=lo, hi=hi)


def group_median(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Exact median per group: mean of the two middle values when n is even."""
    groups = list(groups)
    df = value_counts(df, groups, value)
    sizes = df.groupBy(*groups).agg(F.sum("times").alias("n"))
    n = F.col("n")
    targets = sizes.select(*groups, F.explode(F.array(
        F.struct(F.lit("lo").alias("tkey"), F.floor((n - 1) / 2).cast("long").alias("pos")),
        F.struct(F.lit("hi").alias("tkey"), F.ceil((n - 1) / 2).cast("long").alias("pos")))).alias("t")
    ).select(*groups, "t.tkey", "t.pos")
    vals = value_at_positions(df, groups, value, targets)
    med = vals.groupBy(*groups).agg(F.avg("value").alias("median"))
    return sizes.join(med, groups)


def median_gap_top_sectors(gold: DataFrame, k: int = 10, lo: float = -100.0, hi: float = 100.0,
                           col: str = "BRECHA", by: str = "SECTOR") -> DataFrame:
    """Median gap of the k sectors with the most rows having a gap in range.
    Stored ``value_counts`` of gold's gaps per sector do as well as gold."""
    kept = value_counts(gold, [by], col).where(F.col(col).between(lo, hi))
    counts = kept.groupBy(by).agg(F.sum("times").alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc(by)).limit(k)
    # Only the k chosen groups are searched: a bounded broadcast filter.
    chosen = kept.join(F.broadcast(top.select(by)), by)
    med = group_median(chosen, [by], col)
    return med.select(by, F.col("median").alias("brecha_mediana"), F.col("n").cast("long").alias("n")).orderBy(
        F.desc("n"), F.asc(by))


def _staleness_base(gold: DataFrame, col: str) -> DataFrame:
    return gold.where((F.col(preset.LIFECYCLE) == F.lit(preset.ACTIVE)) & F.col(col).isNotNull() & (F.col(col) >= 0))


def staleness_thresholds(gold: DataFrame, days: Sequence[int] = (30, 90, 180),
                         col: str = "DIAS_SIN_REPORTE") -> DataFrame:
    """Among active rows with a non-negative staleness, count and share above
    each threshold (null share when there are no such rows)."""
    base = _staleness_base(gold, col)
    row = base.agg(F.count(F.lit(1)).alias("n_base"),
                   *[F.count_if(F.col(col) > F.lit(d)).alias(f"o{i}") for i, d in enumerate(days)])
    pairs = ", ".join(f"{d}, o{i}" for i, d in enumerate(days))
    long = row.selectExpr(f"stack({len(days)}, {pairs}) as (threshold_days, n_over)", "n_base")
    return long.select(F.col("threshold_days").cast("int"), F.col("n_base").cast("long"),
                       F.col("n_over").cast("long"),
                       (F.try_divide(F.col("n_over"), F.col("n_base")) * 100.0).alias("pct"))


def staleness_histogram(gold: DataFrame, bins: int = 80, clip: float = 1000.0, col: str = "DIAS_SIN_REPORTE"
                        ) -> DataFrame:
    """Staleness of the same base rows, clipped to [0, clip], in equal bins."""
    base = _staleness_base(gold, col).select(
        F.lit(1).alias("__g"), F.least(F.col(col).cast("double"), F.lit(clip)).alias("value"))
    return histogram(base, bins, ["__g"], "value", lo=0.0, hi=clip).drop("__g")


def progress_sample(gold: DataFrame, n: int = 15000, seed: int = 42,
                    cols: Sequence[str] = ("src_line", "LIFECYCLE", "AVANCE_FISICO", "AVANCE_EJECUCION"),
                    key: Sequence[str] = ("CODIGO_UNICO",)) -> DataFrame:
    """Repeatable sample without replacement of up to n rows having both
    progress values: the n rows with the smallest seeded hash of their
    identifying columns (exact repeats are separate rows and separate draws).
    Each partition keeps its n first rows before they are merged."""
    use = [c for c in [*key, *cols] if c in gold.columns]
    eligible = gold.where(F.col("AVANCE_FISICO").isNotNull() & F.col("AVANCE_EJECUCION").isNotNull()).select(*use)
    drawn = F.xxhash64(F.lit(seed), *[F.col(c) for c in use])
    return eligible.orderBy(drawn, *[F.asc_nulls_first(c) for c in use]).limit(n).select(*cols)


def segment_counts(fact: DataFrame, cols: Sequence[str] = ("LIFECYCLE", "SEMAFORO_BRECHA", "RANGO_COSTO")
                   ) -> DataFrame:
    """Fact rows per value of each segment column.

    One pass: rows are first counted per combination of the segment columns
    (a handful of band values each), then each segment sums those counts.
    """
    grouped = fact.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    out = None
    for c in cols:
        part = grouped.groupBy(c).agg(F.sum("n").alias("n")).select(
            F.lit(c).alias("segment"), F.col(c).cast("string").alias("value"), F.col("n").cast("long").alias("n"))
        out = part if out is None else out.unionByName(part)
    return out


def top_sectors_by_mean_gap(star: DataFrame, k: int = 10, col: str = "BRECHA", by: str = "SECTOR") -> DataFrame:
    """Mean gap rounded half away from zero to 2 decimals and project count
    per sector over non-null gaps; the k highest rounded means, ties by sector."""
    kept = star.where(F.col(col).isNotNull())
    agg = kept.groupBy(by).agg(F.round(F.avg(col), 2).alias("brecha_media"),
                               F.count(F.lit(1)).cast("long").alias("n_proyectos"))
    return agg.orderBy(F.desc("brecha_media"), F.asc(by)).limit(k)


def top_regions_by_critical(star: DataFrame, k: int = 10, band: str = "CRITICO",
                            by: str = "DEPARTAMENTO") -> DataFrame:
    """Departments with most projects in the critical gap band (null is one
    group, sorted last among ties)."""
    crit = star.where(F.col("SEMAFORO_BRECHA") == F.lit(band))
    agg = crit.groupBy(by).agg(F.count(F.lit(1)).cast("long").alias("n_criticos"))
    return agg.orderBy(F.desc("n_criticos"), F.asc_nulls_last(by)).limit(k)


def gap_by_sector_band(star: DataFrame, lifecycle: str | None = None) -> DataFrame:
    """Mean gap and project count per sector and gap band."""
    rows = star if lifecycle is None else star.where(F.col(preset.LIFECYCLE) == F.lit(lifecycle))
    return rows.groupBy("SECTOR", "SEMAFORO_BRECHA").agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.avg("BRECHA").alias("brecha_media"))


def gap_band_summary(fact: DataFrame, lifecycle: str | None = None) -> DataFrame:
    """Count and share of projects per gap band."""
    rows = fact if lifecycle is None else fact.where(F.col(preset.LIFECYCLE) == F.lit(lifecycle))
    total = rows.select(F.count(F.lit(1))).scalar()
    counts = rows.groupBy("SEMAFORO_BRECHA").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("SEMAFORO_BRECHA", F.col("n").cast("long").alias("n"), _share("n", total).alias("pct"))


def project_map_points(fact: DataFrame, dim_loc: DataFrame, lifecycle: str | None = None,
                       dim_inst: DataFrame | None = None, sector: str | None = None) -> DataFrame:
    """Projects whose location has coordinates and whose gap is known; the
    coordinates are the location row's, shared within a district. A ``sector``
    is looked up in the institution dimension."""
    rows = fact.where(F.col("BRECHA").isNotNull())
    if lifecycle is not None:
        rows = rows.where(F.col(preset.LIFECYCLE) == F.lit(lifecycle))
    if sector is not None:
        rows = rows.join(dim_inst.where(F.col("SECTOR") == F.lit(sector)).select("SK_Institucion"), "SK_Institucion", "left_semi")
    loc = dim_loc.where(F.col("LATITUD").isNotNull() & F.col("LONGITUD").isNotNull()).select(
        "SK_Ubicacion", "LATITUD", "LONGITUD")
    pts = rows.join(loc, "SK_Ubicacion")
    return pts.select("SK_Proyecto", "LATITUD", "LONGITUD", "BRECHA", "SEMAFORO_BRECHA", preset.LIFECYCLE)


def cost_band_by_lifecycle(fact: DataFrame, lifecycle: str | None = None) -> DataFrame:
    """Project count and mean gap per cost band and lifecycle."""
    rows = fact if lifecycle is None else fact.where(F.col(preset.LIFECYCLE) == F.lit(lifecycle))
    return rows.groupBy("RANGO_COSTO", preset.LIFECYCLE).agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.avg("BRECHA").alias("brecha_media"))


def registrations_by_year(fact: DataFrame, calendar: DataFrame, key: str = "SK_Tiempo_FECHA_REGISTRO",
                          lifecycle: str | None = None) -> DataFrame:
    """Projects per registration year and lifecycle through the calendar;
    keys without a calendar day (-1, out of range) are left out."""
    # The calendar's size is fixed by its two end dates.
    cal = F.broadcast(calendar.select("SK_Tiempo", "ANIO"))
    rows = fact if lifecycle is None else fact.where(F.col(preset.LIFECYCLE) == F.lit(lifecycle))
    joined = rows.join(cal, F.col(key) == cal["SK_Tiempo"])
    return joined.groupBy("ANIO", preset.LIFECYCLE).agg(F.count(F.lit(1)).cast("long").alias("n"))
