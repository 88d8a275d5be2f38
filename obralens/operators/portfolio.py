"""The portfolio as a whole: open projects over time, places where critical ones
cluster, what is known of the progress gap, and estimates where it isn't.

Every report counts equal values first, so its later steps work on tables whose
size the calendar, the map or the lists of names decide, not the data.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obralens import preset
from obralens.operators.reports import group_median

#: Sides of a map cell in parts of a degree.
CELLS_PER_DEGREE = 8
FOLDS = 10


def open_backlog(projects: DataFrame, first_year: int = 2000, last_year: int = 2026) -> DataFrame:
    """Per ``SECTOR`` and ``ANIO``, from the first year with a registration on:
    projects opened (``altas``) and closed (``cierres``) in it, open at its end
    (``abiertos``), and the median age of these in whole days.

    A project is open from FECHA_REGISTRO to FEC_CIERRE if it is closed, else to
    the end. Projects registered outside the years are left out, and closed ones
    without a valid closing date.
    """
    opened, closed, is_closed = F.col("FECHA_REGISTRO"), F.col("FEC_CIERRE"), F.col(preset.LIFECYCLE) == preset.CLOSED
    valid = F.year(opened).between(first_year, last_year) & (~is_closed | ((closed >= opened) & (F.year(closed) <= last_year)))
    # Ages count from midnight, so a project registered later in the day starts with the next one.
    day = F.to_date(opened)
    from_day = F.when(opened == day.cast("timestamp_ntz"), day).otherwise(F.date_add(day, 1))
    counts = projects.where(valid).groupBy("SECTOR", F.year(opened).alias("opens"), F.when(is_closed, F.year(closed)).alias("closes"), from_day.alias("since")).agg(
        F.count(F.lit(1)).alias("times"))

    last_open = F.coalesce(F.col("closes") - 1, F.lit(last_year))
    years = counts.where(last_open >= F.col("opens")).select("SECTOR", "since", "times", F.explode(F.sequence("opens", last_open)).alias("ANIO"))
    age = F.date_diff(F.make_date(F.col("ANIO") + 1, F.lit(1), F.lit(1)), F.col("since")).cast("double")
    ages = group_median(years.groupBy("SECTOR", "ANIO", age.alias("age")).agg(F.sum("times").alias("times")), ["SECTOR", "ANIO"], "age")

    flows = counts.select("SECTOR", "times", F.explode(F.array(
        F.struct(F.col("opens").alias("ANIO"), F.lit(1).alias("altas"), F.lit(0).alias("cierres")),
        F.struct(F.col("closes").alias("ANIO"), F.lit(0).alias("altas"), F.lit(1).alias("cierres")))).alias("flow")).where("flow.ANIO is not null")
    flows = flows.groupBy("SECTOR", "flow.ANIO").agg(F.sum(F.col("flow.altas") * F.col("times")).alias("altas"), F.sum(F.col("flow.cierres") * F.col("times")).alias("cierres"))
    calendar = counts.groupBy("SECTOR").agg(F.min("opens").alias("first")).select("SECTOR", F.explode(F.sequence("first", F.lit(last_year))).alias("ANIO"))
    number = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return calendar.join(flows, ["SECTOR", "ANIO"], "left").join(ages.withColumnsRenamed({"n": "abiertos", "median": "edad_mediana"}), ["SECTOR", "ANIO"], "left").select(
        "SECTOR", "ANIO", number("altas"), number("cierres"), number("abiertos"), "edad_mediana")


def critical_hotspots(projects: DataFrame, critical_above: float = preset.GAP_EDGES[1]) -> DataFrame:
    """Per map cell with a judged project: its projects and critical ones, those
    of the cell and its eight neighbours, and how far the latter share lies above
    the whole map's, in standard deviations (``z``, null if all or no projects
    are critical). Projects without a gap or with impossible coordinates are left out."""
    judged = projects.where(F.col("BRECHA").isNotNull() & F.col("LATITUD").between(-90, 90) & F.col("LONGITUD").between(-180, 180))
    cell = lambda c: F.floor(F.col(c) * CELLS_PER_DEGREE).cast("long")
    cells = judged.groupBy(cell("LATITUD").alias("fila"), cell("LONGITUD").alias("columna")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("BRECHA") > critical_above).alias("n_critico"))
    # Each cell adds its counts to the nine it touches.
    steps = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a in (-1, 0, 1) for b in (-1, 0, 1)])
    spread = cells.withColumn("step", F.explode(steps)).withColumn("own", (F.col("step.a") == 0) & (F.col("step.b") == 0))
    mine = lambda c: F.coalesce(F.sum(F.when(F.col("own"), F.col(c))), F.lit(0)).cast("long").alias(c)
    around = spread.groupBy((F.col("fila") + F.col("step.a")).alias("fila"), (F.col("columna") + F.col("step.b")).alias("columna")).agg(
        mine("n"), mine("n_critico"), F.sum("n").alias("n_entorno"), F.sum("n_critico").alias("n_critico_entorno")).where("n > 0")
    # One row.
    totals = cells.agg(F.sum("n").cast("double").alias("all"), F.sum("n_critico").cast("double").alias("all_critical"))
    m, c, whole, critical = (F.col(x) for x in ("n_entorno", "n_critico_entorno", "all", "all_critical"))
    z = F.when((critical > 0) & (critical < whole), (c * whole - m * critical) / F.sqrt(m * critical * (whole - critical)))
    return around.crossJoin(F.broadcast(totals)).select("fila", "columna", "n", "n_critico", "n_entorno", "n_critico_entorno", z.alias("z"))


def coverage_bias(star: DataFrame, attributes: Mapping[str, str]) -> DataFrame:
    """Whether rows with a known gap represent all rows, per attribute (a name
    and its column): distinct values, rows whose value has no known gap, Cramér's
    V between value and being known, the plain mean gap, and the mean weighted by
    each value's number of rows."""
    gap = F.col("BRECHA")
    pairs = F.explode(F.array(*[F.struct(F.lit(name).alias("atributo"), F.col(c).cast("string").alias("value")) for name, c in attributes.items()]))
    counts = star.select(gap, pairs.alias("pair")).groupBy("pair.atributo", "pair.value").agg(
        F.count(F.lit(1)).alias("n"), F.count("BRECHA").alias("known"), F.avg("BRECHA").alias("mean"))
    # One row, so that every attribute reports the same mean.
    totals = star.agg(F.count(F.lit(1)).cast("double").alias("all"), F.count("BRECHA").cast("double").alias("all_known"), F.avg("BRECHA").alias("brecha_media"))
    mixed = (F.first("all_known") > 0) & (F.first("all_known") < F.first("all"))
    expected = F.col("n") * F.col("all_known") / F.col("all")
    chi_square = F.sum(F.try_divide(F.pow(F.col("known") - expected, F.lit(2.0)), expected * (1 - F.col("all_known") / F.col("all"))))
    visible = F.when(F.col("known") > 0, F.col("n"))
    return counts.crossJoin(F.broadcast(totals)).groupBy("atributo").agg(
        F.count(F.lit(1)).alias("n_valores"), F.coalesce(F.sum(F.when(F.col("known") == 0, F.col("n"))), F.lit(0)).alias("n_invisible"),
        F.when(mixed, F.when(F.count(F.lit(1)) == 1, 0.0).otherwise(F.sqrt(F.try_divide(chi_square, F.first("all"))))).alias("v_cramer"),
        F.first("brecha_media").alias("brecha_media"), F.try_divide(F.sum(visible * F.col("mean")), F.sum(visible)).alias("brecha_ponderada"))


def estimate_missing_progress(projects: DataFrame) -> DataFrame:
    """Active projects with ``AVANCE_ESTIMADO``, the median physical progress of
    reporting projects with a similar financial progress, and the gap that it
    implies.

    Projects that declare no physical progress don't teach. Reporting projects
    are dealt into folds by their code, and a project's estimate never uses its
    own fold; so no estimate uses the project's own report. Without any other
    project to learn from, physical progress is taken to follow the spending.
    """
    active = projects.where(F.col(preset.LIFECYCLE) == preset.ACTIVE)
    physical, financial = F.col("AVANCE_FISICO"), F.col("AVANCE_EJECUCION")
    within = lambda c: F.greatest(F.lit(0.0), F.least(F.lit(100.0), c))
    reported = physical.isNotNull() & ~F.coalesce(F.col("TIENE_AVAN_FISICO") == "NO", F.lit(False))
    band = F.coalesce(F.floor(within(financial) / 10), F.lit(-1)).cast("int")
    fold = F.when(reported, F.pmod(F.xxhash64(preset.KEY), F.lit(FOLDS))).otherwise(-1).cast("int")
    rows = active.select(F.col(preset.KEY).alias("SK_Proyecto"), "AVANCE_FISICO", "AVANCE_EJECUCION", reported.alias("reported"), band.alias("band"), fold.alias("fold"))

    # Whole per cents of a few bands and folds: the size of these tables is fixed.
    counts = rows.where("reported").groupBy("band", "fold", F.round(within(physical)).alias("value")).agg(F.count(F.lit(1)).alias("times"))
    others = F.filter(F.sequence(F.lit(-1), F.lit(FOLDS - 1)), lambda f: f != F.col("fold"))
    # Band -2 stands for all bands.
    taught = counts.select("value", "times", "band", F.explode(others).alias("to")).select(
        "value", "times", F.col("to").alias("fold"), F.explode(F.array("band", F.lit(-2))).alias("band"))
    medians = group_median(taught.groupBy("band", "fold", "value").agg(F.sum("times").alias("times")), ["band", "fold"], "value").select("band", "fold", "median")
    overall = medians.where("band = -2").select("fold", F.col("median").alias("overall"))
    any_report = counts.agg((F.count(F.lit(1)) > 0).alias("any"))
    joined = rows.join(F.broadcast(medians), ["band", "fold"], "left").join(F.broadcast(overall), "fold", "left").crossJoin(F.broadcast(any_report))
    estimate = F.when(F.col("any"), F.coalesce("median", "overall", within(financial), F.lit(50.0)))
    return joined.select("SK_Proyecto", "AVANCE_FISICO", estimate.alias("AVANCE_ESTIMADO"), (financial - estimate).alias("BRECHA_ESTIMADA"))
