"""Edge cases of the column expressions, on small made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from obralens import preset
from obralens.functions import bands, dates, text


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"c {dtype}")


def test_clean_text_strips_quotes_and_unicode_whitespace(spark):
    rows = one_col(spark, ['\t"a"b"  ', " x y ", "", None, '""', "　z\n"]).select(
        text.clean_text("c").alias("v")).collect()
    assert [r.v for r in rows] == ["ab", "x y", "", None, "", "z"]


def test_clean_text_is_idempotent(spark):
    df = one_col(spark, ['  "q" ', "  w  ", "a  b"])
    once = df.select(text.clean_text("c").alias("c"))
    twice = once.select(text.clean_text("c").alias("c"))
    assert once.collect() == twice.collect()


def test_parse_number(spark):
    values = ["12.5", "1,5", "1d", "", "NaN", "-3", "+.5", "1e3", "S/ 0.00", " 7", "12.", "..", "Infinity"]
    got = [r.v for r in one_col(spark, values).select(text.parse_number("c").alias("v")).collect()]
    assert got == [12.5, None, None, None, None, -3.0, 0.5, 1000.0, None, None, 12.0, None, None]


def test_parse_timestamp_is_strict_and_zone_free(spark):
    values = ["2019-02-28 23:00:00", "2019-02-30 00:00:00", "2017-07-14", "31/12/2018", "0000-00-00 00:00:00",
              "3015-01-01 00:00:00", "1899-12-30 00:00:00", "2019-03-10 02:30:00", "2019-2-28 23:00:00"]
    got = [r.v for r in one_col(spark, values).select(text.parse_timestamp("c").alias("v")).collect()]
    assert got == [dt.datetime(2019, 2, 28, 23), None, None, None, None, dt.datetime(3015, 1, 1),
                   dt.datetime(1899, 12, 30), dt.datetime(2019, 3, 10, 2, 30), None]


def test_parse_timestamp_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = one_col(spark, ["2019-03-10 02:30:00"]).select(text.parse_timestamp("c").alias("v")).first().v
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == dt.datetime(2019, 3, 10, 2, 30)


def test_parse_year_month(spark):
    got = [r.v for r in one_col(spark, ["202002", "202013", "20201", "2020-05", "2O1905", "201900", None])
           .select(text.parse_year_month("c").alias("v")).collect()]
    assert got == [dt.date(2020, 2, 1), None, None, None, None, None, None]


def test_rule_label_priority_accents_and_substrings(spark):
    texts = ["huelga por falta de pago", "suspension de plazo", "informe técnico", "DISEÑO deficiente",
             "covid y contrato", None, "ninguno"]
    got = [r.v for r in one_col(spark, texts).select(text.rule_label("c", preset.PROBLEM_RULES).alias("v")).collect()]
    assert got == ["SOCIAL", "PRESUPUESTO", None, "TECNICO", "CONTRATACION", None, None]


def test_whole_days_truncate_toward_zero(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 1, 1, 23), dt.datetime(2020, 1, 2, 1)),
                                (dt.datetime(2020, 1, 3, 12), dt.datetime(2020, 1, 2)),
                                (None, dt.datetime(2020, 1, 2))], "a timestamp_ntz, b timestamp_ntz")
    assert [r.v for r in df.select(dates.whole_days("a", "b").alias("v")).collect()] == [0, -1, None]


def test_null_after_year_and_date_key(spark):
    df = spark.createDataFrame([(dt.datetime(2037, 12, 31, 17),), (dt.datetime(2038, 1, 1),), (dt.datetime(1899, 1, 1),),
                                (None,)], "c timestamp_ntz")
    kept = [r.v for r in df.select(dates.null_after_year("c", 2037).alias("v")).collect()]
    assert kept == [dt.datetime(2037, 12, 31, 17), None, dt.datetime(1899, 1, 1), None]
    keys = [r.v for r in df.select(dates.date_key("c").alias("v")).collect()]
    assert keys == [20371231, 20380101, 18990101, -1]


def test_gap_band_edges(spark):
    got = [r.v for r in one_col(spark, [-80.0, 10.0, 10.01, 30.0, 30.01, None], "double")
           .select(bands.gap_band("c").alias("v")).collect()]
    assert got == ["NORMAL", "NORMAL", "ALERTA", "ALERTA", "CRITICO", "SIN DATO"]


def test_report_band_edges(spark):
    got = [r.v for r in one_col(spark, [-5, 30, 31, 90, 91, None], "long")
           .select(bands.report_band("c").alias("v")).collect()]
    assert got == ["AL DIA", "AL DIA", "REZAGADO", "REZAGADO", "PARALIZADO", "SIN DATO"]


def test_cost_band_edges_and_null(spark):
    got = [r.v for r in one_col(spark, [499999.0, 500000.0, 5e6, 5e7, None], "double")
           .select(bands.cost_band("c").alias("v")).collect()]
    assert got == ["PEQUENO", "MEDIANO", "GRANDE", "MEGAPROYECTO", "MEGAPROYECTO"]
    labelled = one_col(spark, [None], "double").select(bands.cost_band("c", null_label="SIN DATO").alias("v")).first().v
    assert labelled == "SIN DATO"


def test_budget_execution_pct(spark):
    df = spark.createDataFrame([(50.0, 200.0), (1.0, 0.0), (None, 5.0), (300.0, 100.0), (1.0, 3.0)], "a double, b double")
    got = [r.v for r in df.select(bands.budget_execution_pct("a", "b").alias("v")).collect()]
    assert got == [25.0, None, None, 300.0, 33.33]


def test_expressions_stay_in_codegen(spark):
    df = one_col(spark, ["1"]).select(text.parse_number(text.clean_text("c")).alias("v"),
                                      text.parse_timestamp("c").alias("t"), F.col("c"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
