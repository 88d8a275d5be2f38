"""The layered model: raw feeds -> silver -> gold -> star schema.

Each builder returns a lazy DataFrame; Catalyst fuses the per-column
projections into one stage. The only exchanges in silver are the tracking
join (null keys salted) and, with classification on, the bounded top-k of
unlabelled texts. Gold is projection only.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obralens import preset
from obralens.functions import text as T
from obralens.functions.dates import null_after_year_sql, whole_days_sql
from obralens.operators import cleaning, metrics
from obralens.operators.classify import classify_hybrid, with_category
from obralens.operators.dimensional import (
    assert_unique,
    build_fact,
    check_key_coverage,
    dim_calendar,
    dim_institution,
    dim_location,
    dim_project,
    dim_structure,
)
from obralens.operators.relational import enrich_left, first_in_star_order
from obralens.sources.feeds import Feeds
from obralens.sources.layers import materialize


def _clean_master(df: DataFrame, allow: list[str], tag: str) -> DataFrame:
    """One projection: allow-listed columns cleaned, categoricals imputed,
    the lifecycle tag added."""
    exprs = [T.quoted(preset.RECORD_ID)]
    for c in [c for c in allow if c in df.columns]:
        e = T.clean_text_sql(T.quoted(c))
        if c in preset.IMPUTED_CATEGORIES:
            e = f"CASE WHEN {e} IS NULL OR {e} = '' THEN {T.sql_string(preset.IMPUTE_LABEL)} ELSE {e} END"
        exprs.append(f"{e} AS {T.quoted(c)}")
    exprs.append(f"{T.sql_string(tag)} AS {T.quoted(preset.LIFECYCLE)}")
    return df.selectExpr(*exprs)


def project_master(active: DataFrame, closed: DataFrame) -> DataFrame:
    """Cleaned, allow-listed active and closed rows, tagged and imputed:
    active columns in allow-list order, then closed-only columns, then the
    lifecycle."""
    act = _clean_master(active, preset.ACTIVE_COLUMNS, preset.ACTIVE)
    clo = _clean_master(closed, preset.CLOSED_COLUMNS, preset.CLOSED)
    master = act.unionByName(clo, allowMissingColumns=True)
    order = [c for c in master.columns if c != preset.LIFECYCLE] + [preset.LIFECYCLE]
    return master.select(*order)


def tracking_enrichment(tracking: DataFrame, classify: bool = True, encoder=None,
                        k: int = preset.SEMANTIC_TOP_K, labels: DataFrame | None = None) -> DataFrame:
    """Tracking columns joined onto projects, cleaned, with accrual months
    parsed and, with ``classify``, the problem category (else null). ``labels``
    may pass the semantic labels of a larger table of texts."""
    cols = [c for c in preset.TRACKING_COLUMNS if c in tracking.columns]
    months = [c for c in preset.YEAR_MONTH_COLUMNS if c in cols]
    exprs = [f"{T.clean_text_sql(T.quoted(c))} AS {T.quoted(c)}" for c in cols]
    exprs += [f"{T.parse_year_month_sql(T.clean_text_sql(T.quoted(c)))} AS {T.quoted('FEC_' + c)}" for c in months]
    trk = tracking.selectExpr(*exprs)
    if labels is not None:
        return with_category(trk, labels)
    if classify:
        return classify_hybrid(trk, "ULT_PROBLEMA", "CATEGORIA_PROBLEMA", k=k, encoder=encoder)
    return trk.selectExpr("*", "CAST(NULL AS STRING) AS CATEGORIA_PROBLEMA")


def allow_wide_plans(spark) -> None:
    """Prepare the session for projections of some fifty derived columns.

    Catalyst's constraint propagation enumerates alias combinations of such projections
    and, with a filter placed above a per-project pick, grows without bound
    in the optimizer (the driver runs out of heap before any task starts).
    Explicit filters are still pushed down; only inferred ones are skipped.

    Generated code for so many columns exceeds 8,000 bytes a method, which the
    JVM interprets instead of compiling. With the limit, Spark evaluates such
    stages in smaller methods.
    """
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")


def build_silver(feeds: Feeds, as_of: datetime = preset.DEFAULT_AS_OF, classify: bool = True, encoder=None,
                 k: int = preset.SEMANTIC_TOP_K, future_years: int = 10, labels: DataFrame | None = None) -> DataFrame:
    """Silver: every active and closed row, cleaned, imputed, enriched with
    its tracking rows (k matches give k rows), typed.

    Dates are parsed, far-future years nulled and numbers read before the join,
    so that it moves less. Only the physical progress stays text until then: if
    missing, it is set to zero where the project declares none, while blank or
    junk text stays unfilled.

    With ``classify=False`` the category is null; the star fact does not
    depend on it, so fact-only reports skip the encoder. ``labels`` may pass
    stored semantic labels (see ``classify.semantic_labels``).
    """
    allow_wide_plans(feeds.active.sparkSession)
    limit = as_of.year + future_years

    def typed(c: str, e: str) -> str:
        if c in preset.SILVER_TIMESTAMPS:
            e = null_after_year_sql(T.parse_timestamp_sql(e), limit)
        elif c in preset.SILVER_NUMBERS:
            e = T.parse_number_sql(e)
        return f"{e} AS {T.quoted(c)}"

    progress = "AVANCE_FISICO"
    master = project_master(feeds.active, feeds.closed)
    trk = tracking_enrichment(feeds.tracking, classify, encoder, k, labels)
    clashing = {progress, *master.columns}
    trk = trk.selectExpr(*[T.quoted(c) if c in clashing else typed(c, T.quoted(c)) for c in trk.columns])
    master = master.selectExpr(*[T.quoted(c) if c == progress else typed(c, T.quoted(c)) for c in master.columns])
    joined = cleaning.coalesce_preferred(enrich_left(master, trk, preset.KEY), progress)
    known = T.quoted(progress)
    if "TIENE_AVAN_FISICO" in joined.columns:
        known = f"CASE WHEN TIENE_AVAN_FISICO = 'NO' AND {known} IS NULL THEN '0.0' ELSE {known} END"
    return joined.selectExpr(*[typed(c, known) if c == progress else T.quoted(c) for c in joined.columns])


def build_gold(silver: DataFrame, as_of: datetime = preset.DEFAULT_AS_OF) -> DataFrame:
    """Gold, in one projection: closed rows without physical progress taken
    as complete, both progress values capped at 100 (nulls and negatives
    kept), then gap, staleness, durations and quality flags."""
    filled = (f"CASE WHEN {preset.LIFECYCLE} = {T.sql_string(preset.CLOSED)} AND AVANCE_FISICO IS NULL "
              "THEN 100.0D ELSE AVANCE_FISICO END")

    def cap(e: str) -> str:
        return f"CASE WHEN {e} > 100.0D THEN 100.0D ELSE {e} END"

    base = [f"{cap(filled)} AS AVANCE_FISICO" if c == "AVANCE_FISICO" else
            f"{cap('AVANCE_EJECUCION')} AS AVANCE_EJECUCION" if c == "AVANCE_EJECUCION" else T.quoted(c)
            for c in silver.columns]
    as_of_sql = f"TIMESTAMP_NTZ '{as_of.strftime('%Y-%m-%d %H:%M:%S')}'"
    return silver.selectExpr(*base).selectExpr(
        "*",
        "AVANCE_EJECUCION - AVANCE_FISICO AS BRECHA",
        f"{whole_days_sql('ULT_FEC_DECLA_ESTIM', as_of_sql)} AS DIAS_SIN_REPORTE",
        f"{whole_days_sql('FECHA_REGISTRO', 'FEC_INI_EJECUCION')} AS DIAS_ARRANQUE",
        f"{whole_days_sql('FEC_INI_EJECUCION', 'FEC_FIN_EJECUCION')} AS DIAS_PLANIFICADOS",
        "CAST(AVANCE_FISICO IS NULL AS TINYINT) AS FLAG_SIN_AVANCE_FISICO",
        "CAST(FEC_FIN_EJECUCION <= FEC_INI_EJECUCION AS TINYINT) AS FLAG_FECHAS_INCONSISTENTES")


def banded_gold(gold: DataFrame) -> DataFrame:
    """Gold with the four star-schema bands and ratios."""
    return metrics.add_bands(gold)


#: As many repeated keys as every task may hold in memory (16 bytes each).
REPEATED_KEYS = 2_000_000


def stored_first_rows(df: DataFrame, path: str, key: str = preset.KEY, limit: int = REPEATED_KEYS) -> DataFrame:
    """``first_in_star_order`` for a stored table, most of whose keys occur once.

    Only rows whose key repeats are brought together; their first rows are
    written to ``path``. The others are read where they lie, and only the columns
    that are asked for. With more than ``limit`` repeated keys all rows are compared.
    """
    # Keys that share a hash are compared too, which changes no result.
    hashed = F.xxhash64(key).alias("__hash")
    repeated = materialize(df.groupBy(hashed).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("__hash"), path + "_repeated")
    if repeated.count() > limit:
        return materialize(first_in_star_order(df), path)
    marked, few = df.select("*", hashed), F.broadcast(repeated)
    several = materialize(first_in_star_order(marked.join(few, "__hash", "left_semi").drop("__hash")), path)
    return marked.join(few, "__hash", "left_anti").drop("__hash").unionByName(several)


@dataclass
class StarSchema:
    """The published star: one fact and five dimensions."""

    fact: DataFrame
    dim_project: DataFrame
    dim_location: DataFrame
    dim_institution: DataFrame
    dim_structure: DataFrame
    dim_calendar: DataFrame
    first_rows: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Published tables under their export names."""
        return {"fact_inversiones": self.fact, "dim_proyecto": self.dim_project,
                "dim_ubicacion": self.dim_location, "dim_institucion": self.dim_institution,
                "dim_estructura": self.dim_structure, "dim_tiempo": self.dim_calendar}


def build_star(banded: DataFrame, scratch: str | None = None) -> StarSchema:
    """Dimensions from all banded gold rows, the fact from each project's
    first row in star order, surrogate keys by natural-key lookup.

    With ``scratch``, ``banded`` should be read from a stored table. The three
    entity dimensions and what was compared to find the projects' first rows are
    written there and read back: later lookups and reports reuse them, and Spark
    knows their sizes when it chooses how to join.
    """
    loc, inst, struct = dim_location(banded), dim_institution(banded), dim_structure(banded)
    if scratch:
        loc = materialize(loc, scratch.rstrip("/") + "/dim_location")
        inst = materialize(inst, scratch.rstrip("/") + "/dim_institution")
        struct = materialize(struct, scratch.rstrip("/") + "/dim_structure")
    first = stored_first_rows(banded, scratch.rstrip("/") + "/first_rows") if scratch else first_in_star_order(banded)
    fact = build_fact(first, loc, inst, struct)
    return StarSchema(fact=fact, dim_project=dim_project(first), dim_location=loc, dim_institution=inst,
                      dim_structure=struct, dim_calendar=dim_calendar(banded.sparkSession), first_rows=first)


def publish_star(banded: DataFrame, scratch: str) -> tuple[StarSchema, DataFrame]:
    """Build the star under ``scratch``, materialise the fact, refuse a
    repeated fact key, and report surrogate-key coverage. Returns the star
    (fact read back) and the coverage report; export is the caller's step."""
    star = build_star(banded, scratch)
    fact = materialize(star.fact, scratch.rstrip("/") + "/fact")
    assert_unique(fact, "SK_Proyecto")
    star.fact = fact
    return star, check_key_coverage(fact)
