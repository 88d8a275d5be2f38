"""From three made-up feeds to silver, gold and the star, with the rows written out."""

import os
from datetime import datetime as at

import pytest

from obralens import preset
from obralens.operators import dimensional
from obralens.operators.dimensional import DuplicateKeyError
from obralens.plans import medallion
from obralens.sources.feeds import Feeds
from obralens.sources.layers import materialize, new_run_dir

PLACE = {"UBIGEO": "010101", "DEPARTAMENTO": ' "LIMA" ', "PROVINCIA": "P", "DISTRITO": "D", "LATITUD": "-12", "LONGITUD": "-77"}
KIND = {"SECTOR": "SALUD", "ENTIDAD": "E1", "NIVEL": "GN", "FUNCION": "F1", "TIPO_INVERSION": "T1", "MARCO": "M1"}
ACTIVE = [
    {"src_line": 1, "CODIGO_UNICO": "P1", **PLACE, **KIND, "COSTO_ACTUALIZADO": "600000", "FECHA_REGISTRO": "2020-01-01 00:00:00",
     "FEC_INI_EJECUCION": "2020-02-01 00:00:00", "FEC_FIN_EJECUCION": "2020-03-01 00:00:00", "TIENE_AVAN_FISICO": "SI"},
    {"src_line": 2, "CODIGO_UNICO": ' "P1"', **PLACE, **KIND, "UBIGEO": "020202", "SECTOR": "EDUCACION", "COSTO_ACTUALIZADO": "1"},
    {"src_line": 3, "CODIGO_UNICO": "P2", **PLACE, **KIND, "DISTRITO": "later", "NIVEL": "GL", "TIENE_AVAN_FISICO": "NO", "COSTO_ACTUALIZADO": "S/ 5"},
    {"src_line": 4}]
CLOSED = [{"src_line": 1, "CODIGO_UNICO": "P1", **PLACE, **KIND}, {"src_line": 2, "CODIGO_UNICO": "P3", **PLACE, **KIND, "ENTIDAD": "E2", "FEC_CIERRE": "2021-01-01 00:00:00"}]
TRACKING = [{"src_line": 1, "CODIGO_UNICO": "P1", "AVANCE_FISICO": "20", "AVANCE_EJECUCION": "60", "ULT_FEC_DECLA_ESTIM": "2026-12-02 00:00:00",
             "DEVENGADO_ACUMULADO": "300000", "ULT_PROBLEMA": "Falta de presupuesto", "PRIMER_DEVENGADO": "202003"},
            {"src_line": 2, "CODIGO_UNICO": "P3", "AVANCE_EJECUCION": "180"}, {"src_line": 3, "AVANCE_FISICO": "5"}]


@pytest.fixture(scope="module")
def feeds(spark):
    def table(rows, columns):
        names = dict.fromkeys(["src_line", *columns])
        return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], ", ".join(f"{c} {'long' if c == 'src_line' else 'string'}" for c in names))

    return Feeds(table(ACTIVE, preset.ACTIVE_COLUMNS), table(CLOSED, preset.CLOSED_COLUMNS), table(TRACKING, preset.TRACKING_COLUMNS))


@pytest.fixture(scope="module")
def gold(feeds):
    return medallion.build_gold(medallion.build_silver(feeds)).cache()


def test_silver_rows(feeds):
    rows = {(r.LIFECYCLE, r.src_line): r for r in medallion.build_silver(feeds).collect()}
    assert len(rows) == 6
    first = rows["ACTIVE", 1]
    assert (first.CODIGO_UNICO, first.DEPARTAMENTO, first.COSTO_ACTUALIZADO, first.FECHA_REGISTRO) == ("P1", "LIMA", 600000.0, at(2020, 1, 1))
    assert (first.AVANCE_FISICO, first.AVANCE_EJECUCION, first.CATEGORIA_PROBLEMA, str(first.FEC_PRIMER_DEVENGADO)) == (20.0, 60.0, "PRESUPUESTO", "2020-03-01")
    assert (rows["ACTIVE", 3].AVANCE_FISICO, rows["ACTIVE", 3].COSTO_ACTUALIZADO) == (0.0, None)
    assert (rows["ACTIVE", 4].SECTOR, rows["ACTIVE", 4].AVANCE_FISICO, rows["ACTIVE", 4].CODIGO_UNICO) == ("DESCONOCIDO", None, None)
    assert (rows["CLOSED", 2].AVANCE_FISICO, rows["CLOSED", 2].AVANCE_EJECUCION, rows["CLOSED", 2].FEC_CIERRE) == (None, 180.0, at(2021, 1, 1))


def test_gold_rows(gold):
    columns = ["AVANCE_FISICO", "AVANCE_EJECUCION", "BRECHA", "DIAS_SIN_REPORTE", "DIAS_ARRANQUE", "DIAS_PLANIFICADOS", "FLAG_SIN_AVANCE_FISICO", "FLAG_FECHAS_INCONSISTENTES"]
    assert {(r.LIFECYCLE, r.src_line): tuple(r[c] for c in columns) for r in gold.collect()} == {
        ("ACTIVE", 1): (20.0, 60.0, 40.0, 30, 31, 29, 0, 0), ("ACTIVE", 2): (20.0, 60.0, 40.0, 30, None, None, 0, None),
        ("ACTIVE", 3): (0.0, None, None, None, None, None, 0, None), ("ACTIVE", 4): (None, None, None, None, None, None, 1, None),
        ("CLOSED", 1): (20.0, 60.0, 40.0, 30, None, None, 0, None), ("CLOSED", 2): (100.0, 100.0, 0.0, None, None, None, 0, None)}


def test_star_rows(spark, gold):
    star, coverage = medallion.publish_star(medallion.banded_gold(gold), new_run_dir(spark, "star-rows"))
    rows = lambda df: sorted((tuple(r) for r in df.collect()), key=str)
    none, unknown = None, "DESCONOCIDO"
    assert rows(star.dim_location) == [(1, "010101", "LIMA", "P", "D", -12.0, -77.0), (2, "020202", "LIMA", "P", "D", -12.0, -77.0), (3, none, unknown, unknown, unknown, none, none)]
    assert rows(star.dim_institution) == [(1, unknown, unknown, unknown), (2, "EDUCACION", "E1", "GN"), (3, "SALUD", "E1", "GN"), (4, "SALUD", "E2", "GN")]
    assert rows(star.dim_structure) == [(1, unknown, unknown, unknown), (2, "F1", "T1", "M1")]
    assert {(r.CODIGO_UNICO, r.LIFECYCLE, r.TIENE_AVAN_FISICO, r.CATEGORIA_PROBLEMA) for r in star.dim_project.collect()} == {
        ("P1", "ACTIVE", "SI", "PRESUPUESTO"), ("P2", "ACTIVE", "NO", none), ("P3", "CLOSED", none, "OTRO"), (none, "ACTIVE", none, none)}
    no_dates, no_data, mega = (-1,) * 5, "SIN DATO", "MEGAPROYECTO"  # an unknown cost counts as the highest band
    assert {r.SK_Proyecto: tuple(r)[1:] for r in star.fact.collect()} == {
        "P1": (1, 3, 2, 20200101, -1, 20200201, 20200301, 20261202, "ACTIVE", 600000.0, none, 300000.0, 50.0, 20.0, 60.0, 40.0, 30, 31, 29, "CRITICO", "AL DIA", "MEDIANO", none, 0, 0),
        "P2": (1, 3, 2, *no_dates, "ACTIVE", none, none, none, none, 0.0, none, none, none, none, none, no_data, no_data, mega, none, 0, none),
        "P3": (1, 4, 2, *no_dates, "CLOSED", none, none, none, none, 100.0, 100.0, 0.0, none, none, none, "NORMAL", no_data, mega, none, 0, none),
        # a null place is a row of its dimension, but null finds nothing
        none: (none, 1, 1, *no_dates, "ACTIVE", none, none, none, none, none, none, none, none, none, none, no_data, no_data, mega, none, 1, none)}
    assert rows(coverage) == [("SK_Estructura", 0, 0.0), ("SK_Institucion", 0, 0.0), ("SK_Ubicacion", 1, 25.0)]


def test_a_repeated_fact_key_stops_the_export(spark, gold, monkeypatch):
    build = dimensional.build_fact
    monkeypatch.setattr(medallion, "build_fact", lambda *tables: build(*tables).unionAll(build(*tables)))
    with pytest.raises(DuplicateKeyError):
        medallion.publish_star(medallion.banded_gold(gold), os.path.join(new_run_dir(spark, "star-rows"), "again"))


@pytest.mark.parametrize("limit", [0, 10])
def test_only_projects_with_several_rows_are_compared(spark, limit):
    rows = [("a", "ACTIVE", 1, 1.0), ("b", "CLOSED", 2, None), ("c", "CLOSED", 1, 3.0), ("c", "ACTIVE", 9, 4.0), ("c", "ACTIVE", 9, 2.0), (None, "CLOSED", 5, 5.0), (None, "CLOSED", 4, 6.0)]
    path = os.path.join(new_run_dir(spark, "star-rows"), "first")
    table = materialize(spark.createDataFrame(rows, "CODIGO_UNICO string, LIFECYCLE string, src_line long, X double"), path + "_all")
    first = medallion.stored_first_rows(table, path, limit=limit)
    assert first.columns == table.columns
    assert {tuple(r) for r in first.collect()} == {rows[0], rows[1], rows[4], rows[6]}
    assert spark.read.parquet(path).count() == (2 if limit else 4)


def test_silver_reads_dates_and_numbers_before_the_join(feeds, monkeypatch):
    joined, join = {}, medallion.enrich_left
    monkeypatch.setattr(medallion, "enrich_left", lambda left, right, on: joined.update(left.dtypes + right.dtypes) or join(left, right, on))
    medallion.build_silver(feeds, classify=False)
    assert {joined[c] for c in preset.SILVER_TIMESTAMPS} == {"timestamp_ntz"}
    assert {c for c in preset.SILVER_NUMBERS if joined[c] != "double"} == {"AVANCE_FISICO"}
