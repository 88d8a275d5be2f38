"""Stated results on small made-up rows."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from obralens.functions import text
from obralens.operators import classify, metrics, profiling, reports
from obralens.plans.reporting import stacked
from obralens.streaming.deliveries import DELIVERY_SCHEMA, read_deliveries, start_ingest


def test_parsers_read_to_the_very_end(spark):
    rows = [("12.5", 12.5), ("12.5\n", None), ("12.5 ", None), ("1e3", 1000.0)]
    df = spark.createDataFrame([(r[0],) for r in rows], "v string")
    assert [r[0] for r in df.select(text.parse_number("v")).collect()] == [r[1] for r in rows]
    assert [r[0] for r in df.selectExpr(text.parse_number_sql("v")).collect()] == [r[1] for r in rows]
    times = spark.createDataFrame([("2019-12-31 23:59:59",), ("2019-12-31 23:59:60",), ("2019-12-31 23:59:59\n",)], "v string")
    want = [dt.datetime(2019, 12, 31, 23, 59, 59), None, None]
    assert [r[0] for r in times.select(text.parse_timestamp("v")).collect()] == want
    assert [r[0] for r in times.selectExpr(text.parse_timestamp_sql("v")).collect()] == want


@pytest.mark.parametrize("zone", ["America/Lima", "UTC", "Asia/Tokyo"])
def test_days_since_report_ignore_the_drivers_zone(spark, monkeypatch, zone):
    import time
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        df = spark.sql("select timestamp_ntz'2026-12-31 04:00:00' as ULT_FEC_DECLA_ESTIM")
        assert metrics.days_since_report(df, as_of=dt.datetime(2027, 1, 1)).first().DIAS_SIN_REPORTE == 0
    finally:
        monkeypatch.undo()
        time.tzset()


def test_nearest_anchor_takes_any_number_of_labels(spark):
    anchors = [(f"L{i}", [float(i), 1.0]) for i in range(1100)]
    df = spark.createDataFrame([(i, [float(i), 1.0]) for i in (0, 7, 1099)], "id long, v array<double>")
    got = {r.id: r.anchor_label for r in classify.nearest_anchor(df, "v", anchors).collect()}
    assert got == {0: "L0", 7: "L7", 1099: "L1099"}


def test_stacked_reports_keep_their_rows(spark):
    a = spark.createDataFrame([("x", 1, None), ("y", 2, 0.5)], "k string, n long, v double")
    b = spark.createDataFrame([(3,)], "m long")
    got = [(r.report, json.loads(r.row)) for r in stacked({"a": a, "b": b}).collect()]
    assert got == [("a", {"k": "x", "n": 1, "v": None}), ("a", {"k": "y", "n": 2, "v": 0.5}), ("b", {"m": 3})]


def test_cleaning_plan_findings(spark):
    make = spark.createDataFrame
    plan = profiling.cleaning_plan(
        make([("f", "A", 70.0), ("f", "B", 0.0)], "table string, column_name string, pct_missing double"),
        make([("f", "C", 12.0)], "table string, column_name string, pct_out double"),
        make([("f", "AVANCE_FISICO", 0, 4), ("f", "C", 2, 9)], "table string, column_name string, n_negative long, n_above_100 long"),
        make([("detalle_cierre", 3), ("detalle", 50)], "set_name string, n_keys long"),
        make([("D", 0)], "column_name string, n_future long"), make([(5,)], "n_bad long"), active_name="f")
    got = {(r.variable, r.issue): (r.affected_pct, r.affected_rows, r.severity, r.strategy) for r in plan.collect()}
    assert got[("A", "missing")] == (70.0, None, "high", "don't analyse alone; look for another source")
    assert got[("C", "far from the middle half")] == (12.0, None, "medium", "keep; analyse on a logarithmic scale")
    assert got[("AVANCE_FISICO", "above 100 percent")] == (None, 4, "medium", "cap at 100")
    assert got[("C", "negative")][1] == 2 and got[("CODIGO_UNICO", "codes in both lists")][1] == 3
    assert got[("FEC_FIN_EJECUCION", "end not after start")][1] == 5
    assert len(got) == 6


def test_a_late_delivery_is_kept(spark, scratch):
    landing = os.path.join(scratch, "late")
    for i, month in enumerate((6, 7, 1)):  # made-up deliveries, the last one months late
        row = (i, "detalle", f"{i}.csv", dt.datetime(2026, month, 1), "UTF-8", f"a\n{i}\n")
        spark.createDataFrame([row], DELIVERY_SCHEMA).write.parquet(os.path.join(landing, f"part{i}"))
    out = os.path.join(scratch, "late_out")
    stream = read_deliveries(spark, os.path.join(landing, "*"), max_files_per_trigger=1)
    start_ingest(stream, out, os.path.join(scratch, "late_ckpt"), available_now=True).awaitTermination(300)
    assert {r.value for r in spark.read.parquet(out).collect()} == {"0", "1", "2"}


def test_dashboard_filters(spark):
    fact = spark.createDataFrame(
        [(1, 1, 1, 10.0, "VERDE", "ACTIVE", "MEGA"), (2, 1, 2, 20.0, "VERDE", "CLOSED", "MEGA")],
        "SK_Proyecto long, SK_Ubicacion long, SK_Institucion long, BRECHA double, SEMAFORO_BRECHA string, LIFECYCLE string, RANGO_COSTO string")
    places = spark.createDataFrame([(1, -12.0, -77.0)], "SK_Ubicacion long, LATITUD double, LONGITUD double")
    entities = spark.createDataFrame([(1, "SALUD"), (2, "VIVIENDA")], "SK_Institucion long, SECTOR string")
    points = reports.project_map_points(fact, places, dim_inst=entities, sector="SALUD")
    assert [r.SK_Proyecto for r in points.collect()] == [1]
    assert reports.cost_band_by_lifecycle(fact, "CLOSED").agg(F.sum("n")).first()[0] == 1
