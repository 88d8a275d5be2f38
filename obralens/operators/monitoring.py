"""Reports for auditors and planners over the star schema and gold rows.

Ranks and medians are found from counts of equal values and bucket totals, so
that a department or year holding a large share of all projects is never
sorted whole in one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obralens import preset
from obralens.functions.dates import whole_days
from obralens.operators.reports import group_median

ALERT, CRITICAL = preset.GAP_LABELS[1:]
STALLED = preset.REPORT_LABELS[2]


def rank_in_group(df: DataFrame, group: str, value: str, out: str, width: float = 0.01) -> DataFrame:
    """``df`` with ``out``: one more than the rows of the same ``group`` (null
    is one group) that have a larger ``value``.

    Equal values are counted first, buckets of ``width`` are then summed, and
    only the distinct values of one bucket are ever sorted together.
    """
    counts = df.groupBy(group, value).agg(F.count("*").alias("__n")).withColumn("__bucket", F.floor(F.col(value) / width))
    in_buckets = counts.groupBy(group, "__bucket").agg(F.sum("__n").alias("__total"))
    larger = F.sum("__total").over(Window.partitionBy(group).orderBy(F.desc("__bucket"))) - F.col("__total")
    starts = in_buckets.select(F.col(group).alias("__group"), F.col("__bucket").alias("__start"), larger.alias("__larger"))
    within = F.sum("__n").over(Window.partitionBy(group, "__bucket").orderBy(F.desc(value))) - F.col("__n")
    places = (counts.withColumn("__within", within)
              .join(starts, F.col(group).eqNullSafe(F.col("__group")) & (F.col("__bucket") == F.col("__start")))
              .select(F.col(group).alias("__in"), F.col(value).alias("__value"), (F.col("__larger") + F.col("__within") + 1).alias(out)))
    return df.join(places, F.col(group).eqNullSafe(F.col("__in")) & (F.col(value) == F.col("__value"))).drop("__in", "__value")


def audit_worklist(fact: DataFrame, locations: DataFrame, institutions: DataFrame, projects: DataFrame) -> DataFrame:
    """Every project whose spending runs well ahead of its works, with its
    place, its entity and the problem it reports. ``puesto`` ranks the gaps
    within a department; equal gaps share a position."""
    risky = fact.where(F.col("SEMAFORO_BRECHA").isin(ALERT, CRITICAL))
    named = (risky.join(locations.select("SK_Ubicacion", "DEPARTAMENTO", "PROVINCIA", "DISTRITO"), "SK_Ubicacion", "left")
             .join(institutions.select("SK_Institucion", "SECTOR", "ENTIDAD"), "SK_Institucion", "left")
             .join(projects.select(preset.KEY, "ULT_PROBLEMA", "CATEGORIA_PROBLEMA"), F.col("SK_Proyecto").eqNullSafe(F.col(preset.KEY)), "left"))
    return rank_in_group(named, "DEPARTAMENTO", "BRECHA", "puesto").select(
        "SK_Proyecto", preset.LIFECYCLE, "DEPARTAMENTO", "PROVINCIA", "DISTRITO", "SECTOR", "ENTIDAD", "COSTO_ACTUALIZADO", "DEVENGADO_ACUMULADO",
        "AVANCE_FISICO", "AVANCE_EJECUCION", "BRECHA", "SEMAFORO_BRECHA", "SEMAFORO_REPORTE", "ULT_PROBLEMA", "CATEGORIA_PROBLEMA", "puesto")


def gap_by_start_cohort(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Projects, mean and median gap and the share at risk per planned start
    year. Projects without a start day in the calendar are left out."""
    # The calendar's size is fixed by its two end dates.
    days = F.broadcast(calendar.select(F.col("SK_Tiempo").alias("SK_Tiempo_FEC_INI_EJECUCION"), "ANIO"))
    rows = fact.join(days, "SK_Tiempo_FEC_INI_EJECUCION").select("ANIO", "BRECHA", "SEMAFORO_BRECHA")
    has_gap = F.col("BRECHA").isNotNull()
    years = rows.groupBy("ANIO").agg(
        F.count("*").alias("n"), F.count("BRECHA").alias("n_con_brecha"), F.avg("BRECHA").alias("brecha_media"),
        F.count_if(has_gap & F.col("SEMAFORO_BRECHA").isin(ALERT, CRITICAL)).alias("risky"))
    medians = group_median(rows.where(has_gap), ["ANIO"], "BRECHA").select("ANIO", F.col("median").alias("brecha_mediana"))
    return years.join(medians, "ANIO", "left").select(
        "ANIO", "n", "n_con_brecha", "brecha_media", "brecha_mediana", (F.try_divide("risky", "n_con_brecha") * 100).alias("pct_en_riesgo"))


def schedule_overruns(projects: DataFrame, as_of: datetime = preset.DEFAULT_AS_OF) -> DataFrame:
    """Planned against real duration of works finished by ``as_of``. Expects
    one gold row per project; rows that lack one of the four dates, or whose
    end isn't later than their start, say nothing about a term."""
    start, end, real_start, real_end = "FEC_INI_EJECUCION", "FEC_FIN_EJECUCION", "FEC_INI_EJEC_FISICA", "FEC_FIN_EJEC_FISICA"
    finished = projects.where((F.col(end) > F.col(start)) & (F.col(real_end) > F.col(real_start)) & (F.col(real_end) <= F.lit(as_of).cast("timestamp_ntz")))
    real = whole_days(real_start, real_end)
    return finished.select(preset.KEY, "SECTOR", "ENTIDAD", "DIAS_PLANIFICADOS", real.alias("dias_reales"),
                           (real - F.col("DIAS_PLANIFICADOS")).alias("dias_exceso"), whole_days(end, real_end).alias("dias_retraso"))


def bottleneck_scorecard(star: DataFrame, projects: DataFrame) -> DataFrame:
    """Where projects get stuck, per sector and per department: days until the
    start, stalled reporting, undeclared works, and the problem reported most
    often (the fallback category names none)."""
    problems = projects.select(preset.KEY, F.when(F.col("CATEGORIA_PROBLEMA") != preset.FALLBACK_CATEGORY, F.col("CATEGORIA_PROBLEMA")).alias("problem"))
    rows = star.join(problems, F.col("SK_Proyecto").eqNullSafe(F.col(preset.KEY)), "left")
    levels = F.array(*[F.struct(F.lit(level).alias("nivel"), F.col(level).alias("valor")) for level in ("SECTOR", "DEPARTAMENTO")])
    placed = rows.select(F.inline(levels), "DIAS_ARRANQUE", "SEMAFORO_REPORTE", "FLAG_SIN_AVANCE_FISICO", "problem")
    # median and mode keep a count per distinct value: some thousand days, a handful of categories
    return placed.groupBy("nivel", "valor").agg(
        F.count("*").alias("n"), F.median("DIAS_ARRANQUE").alias("arranque_mediana"),
        F.count_if(F.col("SEMAFORO_REPORTE") == STALLED).alias("n_paralizados"), F.count_if(F.col("FLAG_SIN_AVANCE_FISICO") == 1).alias("n_sin_avance"),
        F.mode("problem", True).alias("problema_principal"))


def dashboard_views(fact: DataFrame, locations: DataFrame, institutions: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every dashboard view for every setting of its two filters; a null filter
    lets all projects through.

    Projects are counted once per lifecycle, sector and item. The wider
    settings are sums of these counts and don't read the projects again.
    """
    place = locations.select("SK_Ubicacion", "DEPARTAMENTO", "UBIGEO", (F.col("LATITUD").isNotNull() & F.col("LONGITUD").isNotNull()).alias("mapped"))
    # The calendar's size is fixed by its two end dates.
    days = F.broadcast(calendar.select(F.col("SK_Tiempo").alias("SK_Tiempo_FECHA_REGISTRO"), "ANIO"))
    rows = (fact.join(place, "SK_Ubicacion", "left").join(institutions.select("SK_Institucion", "SECTOR"), "SK_Institucion", "left")
            .join(days, "SK_Tiempo_FECHA_REGISTRO", "left"))

    def view(name: str, item: str, shown=F.lit(True)):
        return F.struct(F.lit(name).alias("vista"), F.col(item).cast("string").alias("item"), F.coalesce(shown, F.lit(False)).alias("shown"))

    views = F.array(view("semaforo", "SEMAFORO_BRECHA"), view("sector", "SECTOR"), view("departamento", "DEPARTAMENTO"), view("costo", "RANGO_COSTO"),
                    view("anio", "ANIO", F.col("ANIO").isNotNull()), view("mapa", "UBIGEO", F.col("mapped") & F.col("BRECHA").isNotNull()))
    counted = (rows.select(preset.LIFECYCLE, F.col("SECTOR").alias("sector"), "BRECHA", "SEMAFORO_BRECHA", F.inline(views)).where("shown")
               .groupBy(preset.LIFECYCLE, "sector", "vista", "item")
               .agg(F.count("*").alias("n"), F.count_if(F.col("SEMAFORO_BRECHA") == ALERT).alias("n_alerta"),
                    F.count_if(F.col("SEMAFORO_BRECHA") == CRITICAL).alias("n_critico"), F.sum("BRECHA").alias("total"), F.count("BRECHA").alias("gaps")))
    everything = F.lit(None).cast("string")
    settings = F.array(*[F.struct(lifecycle.alias("filtro_lifecycle"), sector.alias("filtro_sector"))
                         for lifecycle in (F.col(preset.LIFECYCLE), everything) for sector in (F.col("sector"), everything)])
    sums = (counted.select(F.inline(settings), "vista", "item", "n", "n_alerta", "n_critico", "total", "gaps")
            .groupBy("filtro_lifecycle", "filtro_sector", "vista", "item")
            .agg(*[F.sum(c).alias(c) for c in ("n", "n_alerta", "n_critico", "total", "gaps")]))
    return sums.select("filtro_lifecycle", "filtro_sector", "vista", "item", "n", "n_alerta", "n_critico", F.try_divide("total", "gaps").alias("brecha_media"))
