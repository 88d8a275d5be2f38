"""Profiles of numeric columns with the results written out."""

import pytest

from obralens.operators import profiling, reports

VALUES = "table string, column_name string, value double"


@pytest.mark.parametrize("counted", [False, True])
def test_every_statistic_from_values_or_their_counts(spark, counted):
    numbers = [10.0] * 4 + [20.0, 30.0, 30.0, 40.0, -5.0, 500.0]
    rows = spark.createDataFrame([("t", "AVANCE_FISICO", v) for v in numbers] + [("t", "COSTO", v) for v in (7.0, 7.0)], VALUES).repartition(3)
    rows = profiling.value_counts(rows) if counted else rows
    summary = profiling.summarize(rows)
    # sorted: -5 10 10 10 10 20 30 30 40 500; quartiles at positions 2 and 7, fences 20 x 1.5 away
    assert {r.column_name: tuple(r)[2:] for r in profiling.outlier_report(summary).collect()} == {
        "AVANCE_FISICO": (10, 10.0, 30.0, -20.0, 60.0, 1, 10.0), "COSTO": (2, 7.0, 7.0, 7.0, 7.0, 0, 0.0)}
    assert {r.column_name: tuple(r)[2:] for r in profiling.box_report(summary).collect()} == {
        "AVANCE_FISICO": (10.0, 15.0, 30.0, -5.0, 40.0, -5.0, 500.0), "COSTO": (7.0, 7.0, 7.0, 7.0, 7.0, 7.0, 7.0)}
    assert {r.column_name: tuple(r)[2:] for r in profiling.range_report(summary).collect()} == {"AVANCE_FISICO": (1, 1), "COSTO": (0, None)}
    bins = {(r.column_name, r.bin): (r.bin_lo, r.bin_hi, r.n) for r in profiling.histogram(rows, 5).collect()}
    assert bins == {("AVANCE_FISICO", 0): (-5.0, 96.0, 9), ("AVANCE_FISICO", 4): (399.0, 500.0, 1), ("COSTO", 0): (7.0, 7.0, 2)}


def test_median_gaps_of_the_largest_sectors(spark):
    gaps = [("A", v) for v in (1.0, 2.0, 9.0, 9.0, 500.0)] + [("B", v) for v in (5.0, 5.0, 7.0)] + [("C", 3.0), (None, 1.0), (None, 4.0), ("C", None)]
    rows = spark.createDataFrame(gaps, "SECTOR string, BRECHA double")
    want = [("A", 5.5, 4), ("B", 5.0, 3)]
    assert [tuple(r) for r in reports.median_gap_top_sectors(rows, 2).collect()] == want
    assert [tuple(r) for r in reports.median_gap_top_sectors(profiling.value_counts(rows, ["SECTOR"], "BRECHA"), 2).collect()] == want


def test_shapes_missing_values_and_audits(spark):
    rows = spark.createDataFrame([("x", 1.0, "2040-01-01 00:00:00", "2020-01-01 00:00:00", "201913"), (" \t", None, "2019-05-01 00:00:00", "2019-05-01 00:00:00", "2019"),
                                  (None, None, "2019-02-30 00:00:00", None, "201905"), ("y", 2.0, None, "2018-01-01 00:00:00", None)],
                                 "A string, B double, FECHA_REGISTRO string, FEC_INI_EJECUCION string, PRIMER_DEVENGADO string")
    assert [tuple(r) for r in profiling.table_shapes({"t": rows}).collect()] == [("t", 4, 5)]
    assert [tuple(r) for r in profiling.missing_profile({"t": rows.select("A", "B")}).orderBy("rank").collect()] == [
        ("t", "A", 50.0, ">=50", 1), ("t", "B", 50.0, ">=50", 2)]
    years = {(r.series, r.year): r.n for r in profiling.yearly_counts(rows).collect()}
    assert years == {("FECHA_REGISTRO", 2040): 1, ("FECHA_REGISTRO", 2019): 1, ("FEC_INI_EJECUCION", 2020): 1, ("FEC_INI_EJECUCION", 2019): 1,
                     ("FEC_INI_EJECUCION", 2018): 1, ("PRIMER_DEVENGADO", 2019): 2}
    assert {r.column_name: r.n_future for r in profiling.future_date_audit(rows, ["FECHA_REGISTRO", "FEC_INI_EJECUCION"]).collect()} == {
        "FECHA_REGISTRO": 1, "FEC_INI_EJECUCION": 0}
    assert profiling.date_order_audit(rows, "FECHA_REGISTRO", "FEC_INI_EJECUCION").first().n_bad == 2
    pairs = {(r.A, r.B): (r.n, r.pct) for r in profiling.pair_frequencies(rows, "A", "B").collect()}
    assert pairs == {("x", 1.0): (1, 25.0), (" \t", None): (1, 25.0), (None, None): (1, 25.0), ("y", 2.0): (1, 25.0)}
