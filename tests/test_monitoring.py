"""Audit, planning and dashboard reports over made-up facts and dimensions."""

import datetime as dt

import pytest

from obralens.operators import monitoring
from obralens.plans.history import apply_refresh
from obralens.sources.layers import new_run_dir

FACT = ("SK_Proyecto string, SK_Ubicacion long, SK_Institucion long, SK_Tiempo_FECHA_REGISTRO long, SK_Tiempo_FEC_INI_EJECUCION long, LIFECYCLE string, "
        "BRECHA double, SEMAFORO_BRECHA string, SEMAFORO_REPORTE string, RANGO_COSTO string, DIAS_ARRANQUE long, FLAG_SIN_AVANCE_FISICO int, "
        "COSTO_ACTUALIZADO double, DEVENGADO_ACUMULADO double, AVANCE_FISICO double, AVANCE_EJECUCION double")


@pytest.fixture(scope="module")
def fact(spark):
    money = (1.0, 2.0, 3.0, 4.0)
    return spark.createDataFrame([
        ("a", 1, 1, 20200105, 20210101, "ACTIVE", 40.0, "CRITICO", "PARALIZADO", "MEDIANO", 10, 0, *money),
        ("b", 1, 1, 20200106, 20210201, "ACTIVE", 40.0, "CRITICO", "AL DIA", "MEDIANO", 20, 0, *money),
        ("c", 1, 2, 20210106, 20210301, "CLOSED", 15.0, "ALERTA", "SIN DATO", "GRANDE", -5, 1, *money),
        ("d", 2, 2, -1, 20210401, "ACTIVE", 1.0, "NORMAL", "SIN DATO", "GRANDE", None, 1, *money),
        ("e", None, 2, 20210107, 20220101, "ACTIVE", None, "SIN DATO", "PARALIZADO", "GRANDE", None, 1, *money),
        (None, None, 1, 20210107, -1, "CLOSED", 12.0, "ALERTA", "SIN DATO", "GRANDE", None, 0, *money)], FACT)


@pytest.fixture(scope="module")
def places(spark):
    return spark.createDataFrame([(1, "0101", "LIMA", "P", "D1", 1.0, 2.0), (2, "0201", "CUSCO", "P", "D2", None, 2.0)],
                                 "SK_Ubicacion long, UBIGEO string, DEPARTAMENTO string, PROVINCIA string, DISTRITO string, LATITUD double, LONGITUD double")


@pytest.fixture(scope="module")
def entities(spark):
    return spark.createDataFrame([(1, "SALUD", "E1"), (2, "RIEGO", "E2")], "SK_Institucion long, SECTOR string, ENTIDAD string")


@pytest.fixture(scope="module")
def projects(spark):
    return spark.createDataFrame([("a", "TECNICO", "t"), ("b", "SOCIAL", "s"), ("c", "OTRO", None), ("d", "OTRO", None), ("e", None, None), (None, "SOCIAL", "x")],
                                 "CODIGO_UNICO string, CATEGORIA_PROBLEMA string, ULT_PROBLEMA string")


@pytest.fixture(scope="module")
def calendar(spark):
    return spark.createDataFrame([(20200105, 2020), (20200106, 2020), (20210106, 2021), (20210107, 2021), (20210101, 2021), (20210201, 2021), (20210301, 2021),
                                  (20210401, 2021), (20220101, 2022)], "SK_Tiempo long, ANIO int")


def test_worklist_ranks_gaps_within_a_department(fact, places, entities, projects):
    rows = monitoring.audit_worklist(fact, places, entities, projects).collect()
    got = {r.SK_Proyecto: (r.DEPARTAMENTO, r.ENTIDAD, r.ULT_PROBLEMA, r.puesto) for r in rows}
    assert len(rows) == 4
    assert got == {"a": ("LIMA", "E1", "t", 1), "b": ("LIMA", "E1", "s", 1), "c": ("LIMA", "E2", None, 3), None: (None, "E1", "x", 1)}


def test_ranks_match_a_plain_count(spark):
    values = [(g, (i * 7919 % 1000) / 300.0 - 1) for i in range(600) for g in ("x", None)]
    rows = monitoring.rank_in_group(spark.createDataFrame(values, "g string, v double"), "g", "v", "place").collect()
    assert len(rows) == 1200
    assert all(r.place == 1 + sum(v > r.v for g, v in values if g == r.g) for r in rows)


def test_cohorts_leave_out_projects_without_a_start(fact, calendar):
    rows = {r.ANIO: tuple(r)[1:] for r in monitoring.gap_by_start_cohort(fact, calendar).collect()}
    assert rows == {2021: (4, 4, 24.0, 27.5, 75.0), 2022: (1, 0, None, None, None)}


def test_scorecard_covers_both_levels(spark, fact, places, entities, projects):
    star = fact.join(places, "SK_Ubicacion", "left").join(entities, "SK_Institucion", "left")
    rows = {(r.nivel, r.valor): tuple(r)[2:] for r in monitoring.bottleneck_scorecard(star, projects).collect()}
    assert rows == {("SECTOR", "SALUD"): (3, 15.0, 1, 0, "SOCIAL"), ("SECTOR", "RIEGO"): (3, -5.0, 1, 3, None),
                    ("DEPARTAMENTO", "LIMA"): (3, 10.0, 1, 1, "SOCIAL"), ("DEPARTAMENTO", "CUSCO"): (1, None, 0, 1, None),
                    ("DEPARTAMENTO", None): (2, None, 1, 1, "SOCIAL")}


def test_dashboard_settings_match_filtered_counts(fact, places, entities, calendar):
    rows = monitoring.dashboard_views(fact, places, entities, calendar).collect()
    got = {(r.filtro_lifecycle, r.filtro_sector, r.vista, r.item): (r.n, r.n_alerta, r.n_critico, r.brecha_media) for r in rows}
    assert len(got) == len(rows)
    assert got[None, None, "semaforo", "CRITICO"] == (2, 0, 2, 40.0)
    assert got[None, None, "departamento", None] == (2, 1, 0, 12.0)
    assert got["ACTIVE", "RIEGO", "costo", "GRANDE"] == (2, 0, 0, 1.0)
    assert {k[3]: v[0] for k, v in got.items() if k[:3] == (None, None, "anio")} == {"2020": 2, "2021": 3}
    assert {k: v[0] for k, v in got.items() if k[2] == "mapa" and k[1] is None} == {
        ("ACTIVE", None, "mapa", "0101"): 2, ("CLOSED", None, "mapa", "0101"): 1, (None, None, "mapa", "0101"): 3}


def test_overruns_need_four_dates_and_a_finished_work(spark):
    day = dt.datetime
    plan = (day(2020, 1, 1), day(2020, 1, 31))
    rows = [("late", "S", "E", *plan, day(2020, 1, 11), day(2020, 3, 1), 30), ("early", "S", "E", *plan, day(2020, 1, 1), day(2020, 1, 21), 30),
            ("running", "S", "E", *plan, day(2020, 1, 1), day(2027, 1, 1, 0, 0, 1), 30), ("unplanned", "S", "E", None, None, day(2020, 1, 1), day(2020, 1, 21), None),
            ("backward", "S", "E", *plan, day(2020, 1, 21), day(2020, 1, 21), 30)]
    frame = spark.createDataFrame(rows, "CODIGO_UNICO string, SECTOR string, ENTIDAD string, FEC_INI_EJECUCION timestamp_ntz, FEC_FIN_EJECUCION timestamp_ntz, "
                                        "FEC_INI_EJEC_FISICA timestamp_ntz, FEC_FIN_EJEC_FISICA timestamp_ntz, DIAS_PLANIFICADOS long")
    got = {r.CODIGO_UNICO: (r.dias_reales, r.dias_exceso, r.dias_retraso) for r in monitoring.schedule_overruns(frame).collect()}
    assert got == {"late": (50, 20, 30), "early": (20, -10, -10)}


def test_history_follows_gaps_and_may_repeat_the_latest_refresh(spark):
    root = new_run_dir(spark, "history")
    first, second, third = dt.date(2025, 1, 1), dt.date(2026, 1, 1), dt.date(2027, 1, 1)

    def refresh(day, *gaps):
        fact = spark.createDataFrame([(k, g, "band") for k, g in gaps], "SK_Proyecto string, BRECHA double, SEMAFORO_BRECHA string")
        return sorted((tuple(r)[:4] for r in apply_refresh(spark, root, fact, day).collect()), key=str)

    refresh(first, ("same", 1.0), ("moves", 2.0), ("gone", 3.0), (None, None))
    refresh(second, ("same", 1.0), ("moves", 5.0), (None, None))
    latest = [("same", 1.0), ("moves", 5.0), ("gone", 3.0), (None, 4.0)]
    expected = sorted([("same", first, None, 1.0), ("moves", first, second, 2.0), ("moves", second, None, 5.0), ("gone", first, second, 3.0),
                       ("gone", third, None, 3.0), (None, first, third, None), (None, third, None, 4.0)], key=str)
    assert refresh(third, *latest) == expected
    assert refresh(third, *latest) == expected
    with pytest.raises(ValueError):
        refresh(second, ("same", 1.0))
