"""Reports and small operators on made-up rows, with the results written out."""

from datetime import datetime as at

from obralens.operators import cleaning, dimensional, metrics, relational, reports

GOLD = "LIFECYCLE string, CATEGORIA_PROBLEMA string, BRECHA double, DIAS_SIN_REPORTE long"
FACT = "SK_Proyecto string, SECTOR string, DEPARTAMENTO string, LIFECYCLE string, BRECHA double, SEMAFORO_BRECHA string, RANGO_COSTO string, SK_Tiempo_FECHA_REGISTRO long"


def rows(df):
    return [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()]


def test_columns_and_day_counts(spark):
    one = spark.createDataFrame([(1, "a", 5.0, None), (2, "b", 6.0, 7.0)], "src_line long, B string, V double, V_F12B double")
    assert rows(cleaning.select_present(one, ["V", "missing", "B", "src_line"], keep=["src_line"])) == [(1, 5.0, "a"), (2, 6.0, "b")]
    assert rows(cleaning.coalesce_preferred(one, "V")) == [(1, "a", 5.0), (2, "b", 7.0)]
    progress = spark.createDataFrame([(60.0, 20.0), (10.0, 30.0), (None, 1.0), (1.0, None)], "AVANCE_EJECUCION double, AVANCE_FISICO double")
    assert [r.BRECHA for r in metrics.progress_gap(progress).collect()] == [40.0, -20.0, None, None]
    assert [r.FLAG_SIN_AVANCE_FISICO for r in metrics.flag_missing_progress(progress).collect()] == [0, 0, 0, 1]
    dates = spark.createDataFrame([(at(2020, 1, 1, 12), at(2020, 1, 3, 11), at(2020, 1, 2)), (at(2020, 1, 3), at(2020, 1, 1, 12), None)],
                                  "FECHA_REGISTRO timestamp_ntz, FEC_INI_EJECUCION timestamp_ntz, FEC_FIN_EJECUCION timestamp_ntz")
    assert [r.DIAS_ARRANQUE for r in metrics.days_to_start(dates).collect()] == [1, -1]
    assert [r.DIAS_PLANIFICADOS for r in metrics.planned_days(dates).collect()] == [-1, None]


def test_gold_reports(spark):
    gold = spark.createDataFrame([("ACTIVE", "A", -100.0, 31), ("ACTIVE", "A", 100.0, 2000), ("ACTIVE", "B", 0.0, 0), ("CLOSED", None, 101.0, 500), ("CLOSED", "C", 99.0, None),
                                  ("ACTIVE", None, None, -3)], GOLD)
    assert rows(reports.category_distribution(gold)) == [("A", 2, 50.0), ("B", 1, 25.0), ("C", 1, 25.0)]
    assert {(r.LIFECYCLE, r.bin): (round(r.bin_lo, 6), r.n) for r in reports.gap_histogram(gold, 4).collect()} == {
        ("ACTIVE", 0): (-100.0, 1), ("ACTIVE", 2): (0.0, 1), ("ACTIVE", 3): (50.0, 1), ("CLOSED", 3): (50.0, 1)}
    assert rows(reports.staleness_thresholds(gold)) == [(30, 3, 2, 66.666667), (90, 3, 1, 33.333333), (180, 3, 1, 33.333333)]
    assert sorted((r.bin, r.bin_lo, r.bin_hi, r.n) for r in reports.staleness_histogram(gold, 10).collect()) == [(0, 0.0, 100.0, 2), (9, 900.0, 1000.0, 1)]


def test_star_reports(spark):
    fact = spark.createDataFrame([("1", "S", "LIMA", "ACTIVE", 40.004, "CRITICO", "MEGA", 20200105), ("2", "S", "LIMA", "CLOSED", 20.0, "ALERTA", "MEGA", 20201231),
                                  ("3", "T", None, "ACTIVE", 50.0, "CRITICO", "PEQUENO", 20200105), ("4", "T", "CUSCO", "ACTIVE", None, "SIN DATO", None, -1)], FACT)
    assert {(r.segment, r.value): r.n for r in reports.segment_counts(fact).collect()} == {
        ("LIFECYCLE", "ACTIVE"): 3, ("LIFECYCLE", "CLOSED"): 1, ("SEMAFORO_BRECHA", "CRITICO"): 2, ("SEMAFORO_BRECHA", "ALERTA"): 1, ("SEMAFORO_BRECHA", "SIN DATO"): 1,
        ("RANGO_COSTO", "MEGA"): 2, ("RANGO_COSTO", "PEQUENO"): 1, ("RANGO_COSTO", None): 1}
    assert rows(reports.top_sectors_by_mean_gap(fact)) == [("T", 50.0, 1), ("S", 30.0, 2)]
    assert rows(reports.top_regions_by_critical(fact)) == [("LIMA", 1), (None, 1)]
    assert {(r.SECTOR, r.SEMAFORO_BRECHA): (r.n, r.brecha_media) for r in reports.gap_by_sector_band(fact).collect()} == {
        ("S", "CRITICO"): (1, 40.004), ("S", "ALERTA"): (1, 20.0), ("T", "CRITICO"): (1, 50.0), ("T", "SIN DATO"): (1, None)}
    assert {r.SEMAFORO_BRECHA: (r.n, r.pct) for r in reports.gap_band_summary(fact).collect()} == {"CRITICO": (2, 50.0), "ALERTA": (1, 25.0), "SIN DATO": (1, 25.0)}
    assert {tuple(r) for r in reports.registrations_by_year(fact, dimensional.dim_calendar(spark)).collect()} == {(2020, "ACTIVE", 2), (2020, "CLOSED", 1)}


def test_surrogate_keys_there_and_back(spark):
    projects = spark.createDataFrame([("1", "u1", "S", "E"), ("2", None, "S", None), ("3", "u9", "T", "E")], "CODIGO_UNICO string, UBIGEO string, SECTOR string, ENTIDAD string")
    places = spark.createDataFrame([(1, "u1", "LIMA"), (2, None, "X")], "SK_Ubicacion long, UBIGEO string, DEPARTAMENTO string")
    entities = spark.createDataFrame([(1, "S", "E"), (2, "T", "E")], "SK_Institucion long, SECTOR string, ENTIDAD string")
    keyed = relational.lookup_keys(projects, [(places, ["UBIGEO"], "SK_Ubicacion"), (entities, ["SECTOR", "ENTIDAD"], "SK_Institucion")]).select(
        "CODIGO_UNICO", "SK_Ubicacion", "SK_Institucion")
    assert {tuple(r) for r in keyed.collect()} == {("1", 1, 1), ("2", None, None), ("3", None, 2)}
    named = relational.star_join(keyed, [(entities, "SK_Institucion", ["SECTOR"]), (places, "SK_Ubicacion", ["DEPARTAMENTO"])])
    assert {(r.CODIGO_UNICO, r.SECTOR, r.DEPARTAMENTO) for r in named.collect()} == {("1", "S", "LIMA"), ("2", None, None), ("3", "T", None)}
    assert sorted(rows(dimensional.check_key_coverage(keyed, ["SK_Ubicacion", "SK_Institucion"]))) == [("SK_Institucion", 1, 33.333333), ("SK_Ubicacion", 2, 66.666667)]
