"""Reports on the whole portfolio, on made-up projects with stated results."""

import math
import os
from datetime import datetime as at
from statistics import median

from obralens.operators import portfolio
from obralens.plans import jobs


def test_open_backlog(spark):
    rows = [("A", "ACTIVE", at(2023, 12, 31), None), ("A", "ACTIVE", at(2024, 12, 31, 0, 0, 1), None), ("A", "CLOSED", at(2023, 1, 1), at(2025, 5, 1)),
            ("A", "CLOSED", at(2024, 2, 1), at(2024, 3, 1)), ("B", "CLOSED", at(2025, 1, 1), at(2025, 1, 1)),
            ("A", "CLOSED", at(2023, 1, 2), at(2023, 1, 1)), ("A", "CLOSED", at(2023, 1, 2), None), ("A", "CLOSED", at(2023, 1, 2), at(2027, 1, 1)),
            ("C", "ACTIVE", at(1999, 1, 2), None), ("C", "ACTIVE", None, None)]
    frame = spark.createDataFrame(rows, "SECTOR string, LIFECYCLE string, FECHA_REGISTRO timestamp_ntz, FEC_CIERRE timestamp_ntz")
    got = {(r.SECTOR, r.ANIO): tuple(r)[2:] for r in portfolio.open_backlog(frame).collect()}
    assert got == {("A", 2023): (2, 0, 2, 183.0), ("A", 2024): (2, 1, 3, 367.0), ("A", 2025): (0, 1, 2, 548.5), ("A", 2026): (0, 0, 2, 913.5),
                   ("B", 2025): (1, 1, 0, None), ("B", 2026): (0, 0, 0, None)}


def test_critical_hotspots(spark):
    rows = [(-0.01, 0.0, 50.0), (-0.01, 0.1, 30.0), (0.0, 0.0, 31.0), (10.0, 10.0, 0.0), (10.0, 10.1, 5.0), (91.0, 0.0, 99.0), (None, 0.0, 99.0), (1.0, 1.0, None)]
    frame = spark.createDataFrame(rows, "LATITUD double, LONGITUD double, BRECHA double")
    got = {(r.fila, r.columna): tuple(r)[2:] for r in portfolio.critical_hotspots(frame).collect()}
    near = (2 * 5 - 3 * 2) / math.sqrt(3 * 2 * 3)
    assert {k: v[:4] for k, v in got.items()} == {(-1, 0): (2, 1, 3, 2), (0, 0): (1, 1, 3, 2), (80, 80): (2, 0, 2, 0)}
    assert math.isclose(got[(0, 0)][4], near) and math.isclose(got[(80, 80)][4], (0 - 2 * 2) / math.sqrt(2 * 2 * 3))
    assert [r.z for r in portfolio.critical_hotspots(frame.where("BRECHA > 30 and LATITUD < 1")).collect()] == [None, None]


def test_coverage_bias(spark):
    rows = [("x", "k", 10.0), ("x", "k", 20.0), ("x", "k", None), ("y", "k", 60.0), (None, "k", None), (None, "k", None)]
    frame = spark.createDataFrame(rows, "a string, b string, BRECHA double")
    got = {r.atributo: tuple(r)[1:] for r in portfolio.coverage_bias(frame, {"A": "a", "B": "b"}).collect()}
    # expected known rows are half of each value's: 1.5, 0.5 and 1
    chi = 0.25 / 0.75 + 0.25 / 0.25 + 1 / 0.5
    assert got["A"][:2] == (3, 2) and math.isclose(got["A"][2], math.sqrt(chi / 6)) and got["A"][3:] == (30.0, (3 * 15 + 60) / 4)
    assert got["B"] == (1, 0, 0.0, 30.0, 30.0)
    for part in ("BRECHA is null", "BRECHA is not null"):
        assert {r.v_cramer for r in portfolio.coverage_bias(frame.where(part), {"A": "a", "B": "b"}).collect()} == {None}


def test_estimates_beat_the_median_and_ignore_own_reports(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = jobs.estimate_missing_progress(spark, folder).collect()
    declared = {r.CODIGO_UNICO: r.TIENE_AVAN_FISICO for r in jobs._star(spark, folder).dim_project.select("CODIGO_UNICO", "TIENE_AVAN_FISICO").collect()}
    known = [r for r in rows if r.AVANCE_FISICO is not None and declared[r.SK_Proyecto] != "NO"]
    middle = median(r.AVANCE_FISICO for r in known)
    assert len(known) >= 500 and all(0 <= r.AVANCE_ESTIMADO <= 100 for r in rows)
    assert sum(abs(r.AVANCE_FISICO - r.AVANCE_ESTIMADO) for r in known) <= 0.7 * sum(abs(r.AVANCE_FISICO - middle) for r in known)


def test_estimates_without_reports(spark):
    schema = "CODIGO_UNICO string, LIFECYCLE string, TIENE_AVAN_FISICO string, AVANCE_FISICO double, AVANCE_EJECUCION double"
    rows = [("a", "ACTIVE", "NO", 0.0, 40.0), ("b", "CLOSED", None, 100.0, 90.0), (None, "ACTIVE", None, None, None)]
    got = {r.SK_Proyecto: tuple(r)[1:] for r in portfolio.estimate_missing_progress(spark.createDataFrame(rows, schema)).collect()}
    assert got == {"a": (0.0, None, None), None: (None, None, None)}
    for own in (7.0, 93.0):  # one report teaches all others, not itself
        one = spark.createDataFrame([*rows, ("c", "ACTIVE", "SI", own, 30.0)], schema)
        got = {r.SK_Proyecto: tuple(r)[1:] for r in portfolio.estimate_missing_progress(one).collect()}
        assert got == {"a": (0.0, own, 40.0 - own), None: (None, own, None), "c": (own, 30.0, 0.0)}
