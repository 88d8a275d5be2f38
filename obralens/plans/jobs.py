"""One entry point per published table: ``job(spark, folder) -> DataFrame``.

``folder`` holds the stored tables (``inv_active``, ``inv_closed``,
``inv_tracking``, ``feed_files``, ``embeddings`` as ``<name>.parquet``).
Jobs that write (layers, star tables, exports) take a fresh folder under the
session's checkpoint directory for each run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obralens import preset
from obralens.functions.text import clean_text
from obralens.operators import classify, cleaning, dimensional, learned_categories, metrics, monitoring, portfolio, profiling, relational, reports, word_vectors
from obralens.plans import deliveries, medallion
from obralens.plans.reporting import stacked, cleaned_keys, gold_report as gold_report_frames
from obralens.plans.reporting import preliminary_profile as profile_frames_all
from obralens.plans.reporting import profile_frames, stored_with_numbers
from obralens.plans.runner import run_layers
from obralens.sources import csv_files
from obralens.sources.feeds import read_feeds, read_table
from obralens.sources.layers import materialize, new_run_dir, read_layer, write_layer

AS_OF = preset.DEFAULT_AS_OF
REC = preset.RECORD_ID
KEY = preset.KEY


# --- shared building blocks -------------------------------------------------

def _clean(df: DataFrame) -> DataFrame:
    return cleaning.strip_artefacts(df)


def _active_dates(spark: SparkSession, folder: str, cols) -> DataFrame:
    """Cleaned active rows with ``cols`` parsed and years after as_of + 10 nulled."""
    act = _clean(read_table(spark, folder, preset.TABLE_ACTIVE))
    act = cleaning.parse_timestamps(act, cols)
    return cleaning.null_future_dates(act, cols, AS_OF, 10)


def _tracking_numbers(spark: SparkSession, folder: str, cols) -> DataFrame:
    return cleaning.cast_numeric(_clean(read_table(spark, folder, preset.TABLE_TRACKING)), cols)


def _gold(spark: SparkSession, folder: str, classify_texts: bool) -> DataFrame:
    return medallion.build_gold(medallion.build_silver(read_feeds(spark, folder), AS_OF, classify=classify_texts))


def _materialized_gold(spark: SparkSession, folder: str, classify_texts: bool, run: str) -> DataFrame:
    return materialize(_gold(spark, folder, classify_texts), os.path.join(run, "gold"))


def _star(spark: SparkSession, folder: str, classify_texts: bool = False) -> medallion.StarSchema:
    """The star schema built from the feeds. The fact never depends on the
    problem category, so fact-only reports skip the encoder."""
    run = new_run_dir(spark, "star")
    gold = _materialized_gold(spark, folder, classify_texts, run)
    star, _ = medallion.publish_star(medallion.banded_gold(gold), os.path.join(run, "star"))
    return star


def _star_with_names(star: medallion.StarSchema) -> DataFrame:
    return relational.star_join(star.fact, [(star.dim_institution, "SK_Institucion", ["SECTOR"]),
                                            (star.dim_location, "SK_Ubicacion", ["DEPARTAMENTO"])])


# --- cleaning and scalar conversions ----------------------------------------

def strip_artefacts(spark: SparkSession, folder: str) -> DataFrame:
    """Every text column of the active feed cleaned."""
    return _clean(read_table(spark, folder, preset.TABLE_ACTIVE))


def select_present(spark: SparkSession, folder: str) -> DataFrame:
    """Allow-listed active columns that exist (a closed-only name is skipped)."""
    act = read_table(spark, folder, preset.TABLE_ACTIVE)
    return cleaning.select_present(act, preset.ACTIVE_COLUMNS + ["FEC_CIERRE"], keep=[REC])


def cast_numeric(spark: SparkSession, folder: str) -> DataFrame:
    act = _clean(read_table(spark, folder, preset.TABLE_ACTIVE))
    return cleaning.cast_numeric(act, preset.ACTIVE_NUMBERS).select(REC, *preset.ACTIVE_NUMBERS)


def impute_categories(spark: SparkSession, folder: str) -> DataFrame:
    clo = cleaning.impute_categories(_clean(read_table(spark, folder, preset.TABLE_CLOSED)))
    return clo.select(REC, KEY, "UBIGEO", *preset.IMPUTED_CATEGORIES)


def parse_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    act = cleaning.parse_timestamps(_clean(read_table(spark, folder, preset.TABLE_ACTIVE)), preset.ACTIVE_TIMESTAMPS)
    return act.select(REC, *preset.ACTIVE_TIMESTAMPS)


def parse_year_month(spark: SparkSession, folder: str) -> DataFrame:
    trk = cleaning.parse_year_month(_clean(read_table(spark, folder, preset.TABLE_TRACKING)))
    return trk.select(REC, *preset.YEAR_MONTH_COLUMNS, *["FEC_" + c for c in preset.YEAR_MONTH_COLUMNS])


def null_future_dates(spark: SparkSession, folder: str) -> DataFrame:
    return _active_dates(spark, folder, preset.ACTIVE_TIMESTAMPS).select(REC, *preset.ACTIVE_TIMESTAMPS)


def coalesce_preferred(spark: SparkSession, folder: str) -> DataFrame:
    """Tracking physical progress preferred over the active row's own value."""
    act = cleaning.cast_numeric(_clean(read_table(spark, folder, preset.TABLE_ACTIVE)), ["AVANCE_FISICO"])
    trk = _tracking_numbers(spark, folder, ["AVANCE_FISICO"])
    joined = relational.enrich_left(act.select(REC, KEY, "AVANCE_FISICO"), trk.select(KEY, "AVANCE_FISICO"), KEY)
    return cleaning.coalesce_preferred(joined, "AVANCE_FISICO")


def impute_declared_zero(spark: SparkSession, folder: str) -> DataFrame:
    act = cleaning.impute_declared_zero(_clean(read_table(spark, folder, preset.TABLE_ACTIVE)))
    return act.select(REC, "TIENE_AVAN_FISICO", "AVANCE_FISICO")


def impute_closed_complete(spark: SparkSession, folder: str) -> DataFrame:
    silver = medallion.build_silver(read_feeds(spark, folder), AS_OF, classify=False)
    return cleaning.impute_closed_complete(silver).select(REC, preset.LIFECYCLE, KEY, "AVANCE_FISICO")


def cap_upper(spark: SparkSession, folder: str) -> DataFrame:
    trk = cleaning.cap_upper(_tracking_numbers(spark, folder, preset.PROGRESS_COLUMNS))
    return trk.select(REC, *preset.PROGRESS_COLUMNS)


# --- sources and sinks --------------------------------------------------------

def read_raw_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered CSV file parsed into (file, record, field) values."""
    return csv_files.parse_deliveries(read_table(spark, folder, "feed_files"))


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    heads = csv_files.header_names(read_table(spark, folder, "feed_files"))
    return csv_files.normalize_headers(heads).select("file_id", "position", "raw_name", "name", "collides")


def write_layer_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replace a layer location already holding another table, twice."""
    loc = os.path.join(new_run_dir(spark, "layer"), "tracking")
    write_layer(read_table(spark, folder, preset.TABLE_ACTIVE), loc)
    trk = read_table(spark, folder, preset.TABLE_TRACKING)
    write_layer(trk, loc)
    write_layer(trk, loc)
    return read_layer(spark, loc)


def read_layer_job(spark: SparkSession, folder: str) -> DataFrame:
    loc = os.path.join(new_run_dir(spark, "layer"), "tracking")
    write_layer(read_table(spark, folder, preset.TABLE_TRACKING), loc)
    return read_layer(spark, loc, ["AVANCE_FISICO", "DEVENGADO_ACUMULADO", "AVANCE_EJECUCION", "NO_EXISTE"])


def export_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The six star tables written as headed CSV folders, counted back."""
    run = new_run_dir(spark, "export")
    gold = _materialized_gold(spark, folder, True, run)
    star, _ = medallion.publish_star(medallion.banded_gold(gold), os.path.join(run, "star"))
    return csv_files.export_csv(star.tables(), os.path.join(run, "csv"))


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered CSV files as tidy bronze records: re-sent identical files
    dropped (earliest landing kept), header names normalised, colliding
    names disambiguated by position."""
    from obralens.plans.bronze import tidy_records
    return tidy_records(read_table(spark, folder, "feed_files"))


# --- set operations and joins -----------------------------------------------

def union_tagged(spark: SparkSession, folder: str) -> DataFrame:
    return relational.union_tagged({preset.ACTIVE: read_table(spark, folder, preset.TABLE_ACTIVE),
                                    preset.CLOSED: read_table(spark, folder, preset.TABLE_CLOSED)})


def enrich_left(spark: SparkSession, folder: str) -> DataFrame:
    act = _clean(read_table(spark, folder, preset.TABLE_ACTIVE))
    trk = _clean(read_table(spark, folder, preset.TABLE_TRACKING))
    order = [c for c in trk.columns if c != REC] + [REC]
    return relational.enrich_left(act, trk, KEY, right_cols=order)


def key_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return relational.key_overlap(cleaned_keys(read_feeds(spark, folder)))


def dedup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """One row per cleaned code: ACTIVE before CLOSED, then lower line."""
    tagged = relational.union_tagged({
        preset.ACTIVE: read_table(spark, folder, preset.TABLE_ACTIVE).select(REC, clean_text(KEY).alias(KEY)),
        preset.CLOSED: read_table(spark, folder, preset.TABLE_CLOSED).select(REC, clean_text(KEY).alias(KEY))})
    order = [relational.lifecycle_rank(), F.col(REC)]
    return relational.dedup_by_key(tagged, [KEY], order, [preset.LIFECYCLE, REC])


def lookup_keys(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    dims = [(star.dim_location, ["UBIGEO"], "SK_Ubicacion"),
            (star.dim_institution, ["SECTOR", "ENTIDAD"], "SK_Institucion"),
            (star.dim_structure, ["FUNCION"], "SK_Estructura")]
    keyed = relational.lookup_keys(star.first_rows.select(KEY, "UBIGEO", "SECTOR", "ENTIDAD", "FUNCION"),
                                   dims)
    return keyed.select(KEY, "SK_Ubicacion", "SK_Institucion", "SK_Estructura")


def star_join(spark: SparkSession, folder: str) -> DataFrame:
    return _star_with_names(_star(spark, folder)).select(
        "SK_Proyecto", preset.LIFECYCLE, "SECTOR", "DEPARTAMENTO", "BRECHA", "SEMAFORO_BRECHA")


# --- layered jobs ---------------------------------------------------------------

def preliminary_profile(spark: SparkSession, folder: str) -> DataFrame:
    """All raw-feed profile tables stacked as (report, row)."""
    scratch = new_run_dir(spark, "profile")
    return stacked(profile_frames_all(read_feeds(spark, folder), AS_OF, scratch))


def silver_build(spark: SparkSession, folder: str) -> DataFrame:
    loc = os.path.join(new_run_dir(spark, "silver"), "silver")
    write_layer(medallion.build_silver(read_feeds(spark, folder), AS_OF), loc)
    return read_layer(spark, loc)


def gold_build(spark: SparkSession, folder: str) -> DataFrame:
    loc = os.path.join(new_run_dir(spark, "gold"), "gold")
    write_layer(_gold(spark, folder, True), loc)
    return read_layer(spark, loc)


def gold_report(spark: SparkSession, folder: str) -> DataFrame:
    gold = _materialized_gold(spark, folder, True, new_run_dir(spark, "report"))
    return stacked(gold_report_frames(gold))


def star_schema_build(spark: SparkSession, folder: str) -> DataFrame:
    """The validated fact; the five dimensions and the fact are exported as
    headed CSV under the run folder."""
    run = new_run_dir(spark, "star")
    gold = _materialized_gold(spark, folder, True, run)
    star, _ = medallion.publish_star(medallion.banded_gold(gold), os.path.join(run, "star"))
    csv_files.export_csv(star.tables(), os.path.join(run, "csv"), verify=False)
    return star.fact


def resume_from_step(spark: SparkSession, folder: str) -> DataFrame:
    """A complete layered run, then a restart from silver over its layers."""
    root = new_run_dir(spark, "layers")
    run_layers(spark, root, read_feeds(spark, folder), "bronze", AS_OF)
    return run_layers(spark, root, None, "silver", AS_OF).fact


def sector_overspend_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Sectors whose projects spend furthest ahead of physical progress.

    One plan from the feeds: each project's first gold row, then the ranking.
    SECTOR is part of the institution dimension's natural key, so the sector
    reached through SK_Institucion is always the project's own; the
    dimensions are not needed here.
    """
    gold = _gold(spark, folder, False)
    projects = relational.first_in_star_order(medallion.banded_gold(gold))
    return reports.top_sectors_by_mean_gap(projects.select("SECTOR", "BRECHA"))


# --- derived metrics ---------------------------------------------------------

def progress_gap(spark: SparkSession, folder: str) -> DataFrame:
    trk = metrics.progress_gap(cleaning.cap_upper(_tracking_numbers(spark, folder, preset.PROGRESS_COLUMNS)))
    return trk.select(REC, KEY, "BRECHA")


def _tracking_staleness(spark: SparkSession, folder: str) -> DataFrame:
    trk = _clean(read_table(spark, folder, preset.TABLE_TRACKING))
    trk = cleaning.null_future_dates(cleaning.parse_timestamps(trk, ["ULT_FEC_DECLA_ESTIM"]),
                                     ["ULT_FEC_DECLA_ESTIM"], AS_OF, 10)
    return metrics.days_since_report(trk, as_of=AS_OF)


def days_since_report(spark: SparkSession, folder: str) -> DataFrame:
    return _tracking_staleness(spark, folder).select(REC, "DIAS_SIN_REPORTE")


def days_to_start(spark: SparkSession, folder: str) -> DataFrame:
    act = _active_dates(spark, folder, ["FECHA_REGISTRO", "FEC_INI_EJECUCION"])
    return metrics.days_to_start(act).select(REC, "DIAS_ARRANQUE")


def planned_days(spark: SparkSession, folder: str) -> DataFrame:
    act = _active_dates(spark, folder, ["FEC_INI_EJECUCION", "FEC_FIN_EJECUCION"])
    return metrics.planned_days(act).select(REC, "DIAS_PLANIFICADOS")


def flag_missing_progress(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.flag_missing_progress(_tracking_numbers(spark, folder, ["AVANCE_FISICO"])).select(
        REC, "FLAG_SIN_AVANCE_FISICO")


def flag_inconsistent_dates(spark: SparkSession, folder: str) -> DataFrame:
    act = _active_dates(spark, folder, ["FEC_INI_EJECUCION", "FEC_FIN_EJECUCION"])
    return metrics.flag_inconsistent_dates(act).select(REC, "FLAG_FECHAS_INCONSISTENTES")


def gap_band(spark: SparkSession, folder: str) -> DataFrame:
    trk = metrics.progress_gap(cleaning.cap_upper(_tracking_numbers(spark, folder, preset.PROGRESS_COLUMNS)))
    return metrics.gap_band(trk).select(REC, "BRECHA", "SEMAFORO_BRECHA")


def report_band(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.report_band(_tracking_staleness(spark, folder)).select(REC, "DIAS_SIN_REPORTE", "SEMAFORO_REPORTE")


def cost_band(spark: SparkSession, folder: str) -> DataFrame:
    act = cleaning.cast_numeric(_clean(read_table(spark, folder, preset.TABLE_ACTIVE)), ["COSTO_ACTUALIZADO"])
    return metrics.cost_band(act).select(REC, "COSTO_ACTUALIZADO", "RANGO_COSTO")


def budget_execution_pct(spark: SparkSession, folder: str) -> DataFrame:
    trk = _tracking_numbers(spark, folder, ["DEVENGADO_ACUMULADO", "COSTO_ACTUALIZADO"])
    return metrics.budget_execution_pct(trk).select(REC, "PCT_EJECUCION_PRESUPUESTAL")


def date_key(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["FECHA_REGISTRO", "FECHA_VIABILIDAD", "FEC_INI_EJECUCION", "FEC_FIN_EJECUCION"]
    act = metrics.date_key(_active_dates(spark, folder, cols), cols)
    return act.select(REC, *["SK_Tiempo_" + c for c in cols])


# --- profiling ------------------------------------------------------------------

def _numeric_long(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.numeric_long(profile_frames(read_feeds(spark, folder)))


def _number_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each value occurs in each audited column, stored."""
    counts = profiling.value_counts(_numeric_long(spark, folder))
    return materialize(counts, os.path.join(new_run_dir(spark, "profile"), "value_counts"))


def table_shapes(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.table_shapes(read_feeds(spark, folder).by_report_name())


def missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.missing_profile(stored_with_numbers(read_feeds(spark, folder)))


def iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.iqr_outliers(_number_counts(spark, folder))


def iqr_outliers_approx(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.iqr_outliers_approx(_numeric_long(spark, folder))


def range_violations(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.range_report(profiling.summarize(_number_counts(spark, folder)))


def box_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.box_report(profiling.summarize(_number_counts(spark, folder)))


def histogram(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.histogram(_number_counts(spark, folder), 60)


def yearly_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.yearly_counts(read_table(spark, folder, preset.TABLE_ACTIVE))


def future_date_audit(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.future_date_audit(read_table(spark, folder, preset.TABLE_ACTIVE), as_of=AS_OF, years=5)


def date_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.date_order_audit(read_table(spark, folder, preset.TABLE_ACTIVE))


def crosstab(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.crosstab(read_table(spark, folder, preset.TABLE_ACTIVE), "TIENE_AVAN_FISICO", "TIENE_F12B",
                              ["SI", "NO"])


def top_values(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.top_values(read_table(spark, folder, preset.TABLE_ACTIVE), "SITUACION", 10)


def pair_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.pair_frequencies(read_table(spark, folder, preset.TABLE_ACTIVE), "TIPO_INVERSION",
                                      "TIENE_AVAN_FISICO")


def cleaning_plan(spark: SparkSession, folder: str) -> DataFrame:
    scratch = new_run_dir(spark, "profile")
    return profile_frames_all(read_feeds(spark, folder), AS_OF, scratch)["cleaning_plan"]


# --- star schema --------------------------------------------------------------

def build_fact(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).fact


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    act = read_table(spark, folder, preset.TABLE_ACTIVE).select(clean_text(KEY).alias(KEY))
    return dimensional.check_primary_key(act, KEY)


def check_key_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return dimensional.check_key_coverage(_star(spark, folder).fact)


def dim_location(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).dim_location


def dim_institution(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).dim_institution


def dim_structure(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder).dim_structure


def dim_project(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder, classify_texts=True).dim_project


# --- gold and star reports ----------------------------------------------------

def category_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_distribution(_gold(spark, folder, True))


def gap_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return reports.gap_histogram(_gold(spark, folder, False))


def median_gap_top_sectors(spark: SparkSession, folder: str) -> DataFrame:
    gaps = profiling.value_counts(_gold(spark, folder, False).where("BRECHA is not null"), ["SECTOR"], "BRECHA")
    return reports.median_gap_top_sectors(materialize(gaps, os.path.join(new_run_dir(spark, "gaps"), "gaps")))


def staleness_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    return reports.staleness_thresholds(_gold(spark, folder, False))


def staleness_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return reports.staleness_histogram(_gold(spark, folder, False))


def progress_sample(spark: SparkSession, folder: str) -> DataFrame:
    return reports.progress_sample(_gold(spark, folder, False))


def segment_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.segment_counts(_star(spark, folder).fact)


def top_sectors_by_mean_gap(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_sectors_by_mean_gap(_star_with_names(_star(spark, folder)))


def top_regions_by_critical(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_regions_by_critical(_star_with_names(_star(spark, folder)))


def gap_by_sector_band(spark: SparkSession, folder: str) -> DataFrame:
    return reports.gap_by_sector_band(_star_with_names(_star(spark, folder))).select(
        "SECTOR", "SEMAFORO_BRECHA", "n", "brecha_media")


def gap_band_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.gap_band_summary(_star(spark, folder).fact)


def project_map_points(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return reports.project_map_points(star.fact, star.dim_location)


def cost_band_by_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cost_band_by_lifecycle(_star(spark, folder).fact)


def registrations_by_year(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return reports.registrations_by_year(star.fact, star.dim_calendar)


# --- audits and planning -----------------------------------------------------

def audit_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Projects that spend well ahead of their works, ranked per department."""
    star = _star(spark, folder, classify_texts=True)
    return monitoring.audit_worklist(star.fact, star.dim_location, star.dim_institution, star.dim_project)


def gap_by_start_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """The progress gap per planned start year."""
    star = _star(spark, folder)
    return monitoring.gap_by_start_cohort(star.fact, star.dim_calendar)


def _projects(spark: SparkSession, folder: str) -> DataFrame:
    """Each project's first gold row, stored."""
    projects = relational.first_in_star_order(medallion.banded_gold(_gold(spark, folder, False)))
    return materialize(projects, os.path.join(new_run_dir(spark, "projects"), "projects"))


def schedule_overruns(spark: SparkSession, folder: str) -> DataFrame:
    """Planned against real duration of finished works."""
    return monitoring.schedule_overruns(_projects(spark, folder), AS_OF)


def open_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Open projects per sector and year, and how old they are."""
    return portfolio.open_backlog(_projects(spark, folder), last_year=AS_OF.year - 1)


def critical_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Map cells where critical projects cluster."""
    return portfolio.critical_hotspots(_projects(spark, folder))


def estimate_missing_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated physical progress of all active projects."""
    return portfolio.estimate_missing_progress(_projects(spark, folder))


def coverage_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Whether projects with a known gap represent all projects."""
    star = _star(spark, folder)
    named = relational.star_join(star.fact, [(star.dim_institution, "SK_Institucion", ["SECTOR", "NIVEL"]), (star.dim_location, "SK_Ubicacion", ["DEPARTAMENTO"])])
    return portfolio.coverage_bias(named, {c: c for c in (preset.LIFECYCLE, "SECTOR", "NIVEL", "DEPARTAMENTO", "RANGO_COSTO")})


def bottleneck_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Where projects get stuck, per sector and per department."""
    star = _star(spark, folder, classify_texts=True)
    return monitoring.bottleneck_scorecard(_star_with_names(star), star.dim_project)


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Every dashboard view for every setting of its filters."""
    star = _star(spark, folder)
    return monitoring.dashboard_views(star.fact, star.dim_location, star.dim_institution, star.dim_calendar)


# --- text classification -------------------------------------------------------

def _problems(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(read_table(spark, folder, preset.TABLE_TRACKING)).select(REC, "ULT_PROBLEMA")


def classify_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    return classify.classify_by_rules(_problems(spark, folder))


def top_unclassified_texts(spark: SparkSession, folder: str) -> DataFrame:
    return classify.top_unclassified_texts(_problems(spark, folder))


def _encoder(spark: SparkSession, folder: str) -> word_vectors.WordVectorEncoder:
    """Word vectors learnt from all problem texts."""
    return word_vectors.learn_encoder(_problems(spark, folder), "ULT_PROBLEMA", os.path.join(new_run_dir(spark, "words"), "counts"))


def embed_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors for the frequent unlabelled texts and the category anchors."""
    top = classify.top_unclassified_texts(_problems(spark, folder)).select(
        F.lit("candidate").alias("kind"), F.lit(None).cast("string").alias("label"),
        F.col("ULT_PROBLEMA").alias("text"), F.col("n"))
    anchors = spark.createDataFrame([("anchor", label, sentence, 0) for label, sentence in preset.PROBLEM_ANCHORS],
                                    "kind string, label string, text string, n long")
    return classify.embed_texts(top.unionByName(anchors), "text", _encoder(spark, folder))


def nearest_anchor(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored vector labelled by its most similar anchor (per label,
    the vector with the lowest id)."""
    emb = read_table(spark, folder, "embeddings")
    # A vector of unusual length is no anchor; it would leave all others without one.
    width = emb.where("embedding is not null").groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    firsts = emb.where("label is not null").groupBy("label").agg(F.min(F.struct("vec_id", "embedding")).alias("a"))
    firsts = firsts.where((F.size("a.embedding") == (width["width"] if width else 0)) & ~F.exists("a.embedding", lambda x: x.isNull()))
    rows = firsts.select("label", "a.vec_id", "a.embedding").orderBy("vec_id").collect()
    anchors = [(str(r["label"]), list(r["embedding"])) for r in rows]
    return classify.nearest_anchor(emb, "embedding", anchors).select("vec_id", "anchor_label", "similarity")


def classify_hybrid(spark: SparkSession, folder: str) -> DataFrame:
    return classify.classify_hybrid(_problems(spark, folder), encoder=_encoder(spark, folder)).select(REC, "ULT_PROBLEMA", "CATEGORIA_PROBLEMA")


def learn_problem_categories(spark: SparkSession, folder: str) -> DataFrame:
    """A category for every problem text, learnt from those with a keyword."""
    return learned_categories.learn_categories(_problems(spark, folder))


# --- deliveries --------------------------------------------------------------

def delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """What every CSV delivery brought: repeats, damaged records, new codes."""
    return deliveries.delivery_report(read_table(spark, folder, "feed_files"))


def delivery_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """How many project codes each CSV delivery shares with the one before it."""
    path = os.path.join(new_run_dir(spark, "sketches"), "codes")
    return deliveries.delivery_overlaps(deliveries.update_sketches(read_table(spark, folder, "feed_files"), path))
