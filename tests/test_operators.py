"""Operator semantics and invariants on small made-up tables."""

from pyspark.sql import functions as F

from obralens.sources.layers import materialize
from obralens import preset
from obralens.operators import cleaning, dimensional, metrics, profiling, relational


def test_union_tagged_keeps_every_row(spark):
    a = spark.createDataFrame([(1, "x", "p"), (2, "y", "q")], "src_line long, CODIGO_UNICO string, A string")
    b = spark.createDataFrame([(1, "x", "r")], "src_line long, CODIGO_UNICO string, B string")
    out = relational.union_tagged({"ACTIVE": a, "CLOSED": b})
    assert out.columns == ["src_line", "CODIGO_UNICO", "A", "B", "LIFECYCLE"]
    assert out.count() == 3
    assert out.where("LIFECYCLE = 'CLOSED'").first().A is None


def test_enrich_left_suffixes_multiplies_and_never_matches_null(spark):
    left = spark.createDataFrame([(1, "a", 5.0), (2, None, 6.0), (3, "b", 7.0), (4, None, 8.0)],
                                 "src_line long, CODIGO_UNICO string, V double")
    right = spark.createDataFrame([("a", 1.0, "t1"), ("a", 2.0, "t2"), (None, 3.0, "tn")],
                                  "CODIGO_UNICO string, V double, W string")
    out = relational.enrich_left(left, right, "CODIGO_UNICO")
    assert out.columns == ["src_line", "CODIGO_UNICO", "V", "V_F12B", "W"]
    rows = sorted((r.src_line, r.W) for r in out.collect())
    assert rows == [(1, "t1"), (1, "t2"), (2, None), (3, None), (4, None)]


def test_key_overlap_counts_null_and_empty_as_keys(spark):
    d = spark.createDataFrame([("a",), ("b",), (None,), ("",)], "CODIGO_UNICO string")
    f = spark.createDataFrame([("a",), (None,)], "CODIGO_UNICO string")
    c = spark.createDataFrame([("a",), ("b",), ("c",)], "CODIGO_UNICO string")
    out = {r.set_name: (r.n_keys, r.pct_of_detalle) for r in
           relational.key_overlap({"detalle": d, "f12b": f, "cierre": c}).collect()}
    assert out["detalle"] == (4, 100.0)
    assert out["detalle_f12b"][0] == 2 and out["detalle_cierre"][0] == 2 and out["all_three"][0] == 1


def test_first_in_star_order_prefers_active_then_line_and_groups_nulls(spark):
    df = spark.createDataFrame([
        ("k", "CLOSED", 1, 9.0), ("k", "ACTIVE", 7, 3.0), ("k", "ACTIVE", 7, 1.0),
        (None, "ACTIVE", 5, 2.0), (None, "ACTIVE", 4, None), (None, "CLOSED", 1, 1.0)],
        "CODIGO_UNICO string, LIFECYCLE string, src_line long, X double")
    got = {r.CODIGO_UNICO: (r.LIFECYCLE, r.src_line, r.X) for r in relational.first_in_star_order(df).collect()}
    assert got == {"k": ("ACTIVE", 7, 1.0), None: ("ACTIVE", 4, None)}


def test_dedup_result_is_stable_under_repartition(spark):
    rows = [(str(i % 7) if i % 5 else None, "ACTIVE" if i % 3 else "CLOSED", i, float(i % 4)) for i in range(200)]
    df = spark.createDataFrame(rows, "CODIGO_UNICO string, LIFECYCLE string, src_line long, X double")
    a = sorted(map(tuple, relational.first_in_star_order(df).collect()), key=str)
    b = sorted(map(tuple, relational.first_in_star_order(df.repartition(13)).collect()), key=str)
    assert a == b


def test_check_primary_key_counts_every_member(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "k string")
    r = dimensional.check_primary_key(df, "k").first()
    assert (r.n_rows, r.n_distinct, r.n_dup_rows) == (5, 3, 4)


def test_impute_and_cap(spark):
    df = spark.createDataFrame([("CLOSED", None, 150.0), ("ACTIVE", None, -5.0), ("CLOSED", 20.0, None)],
                               "LIFECYCLE string, AVANCE_FISICO double, AVANCE_EJECUCION double")
    out = cleaning.cap_upper(cleaning.impute_closed_complete(df))
    assert [(r.AVANCE_FISICO, r.AVANCE_EJECUCION) for r in out.collect()] == [(100.0, 100.0), (None, -5.0), (20.0, None)]


def test_impute_declared_zero_is_case_sensitive_and_skips_junk(spark):
    df = spark.createDataFrame([("NO", None), ("No", None), ("NO", ""), ("SI", None)],
                               "TIENE_AVAN_FISICO string, AVANCE_FISICO string")
    got = [r.AVANCE_FISICO for r in cleaning.impute_declared_zero(df).collect()]
    assert got == ["0.0", None, "", None]


def test_impute_categories(spark):
    df = spark.createDataFrame([(None,), ("  ",), ("X",)], "SECTOR string")
    assert [r.SECTOR for r in cleaning.impute_categories(df).collect()] == ["DESCONOCIDO", "DESCONOCIDO", "X"]


def test_flag_inconsistent_dates(spark):
    import datetime as dt
    t = dt.datetime(2020, 1, 1)
    df = spark.createDataFrame([(t, t), (t, dt.datetime(2021, 1, 1)), (t, None)],
                               "FEC_INI_EJECUCION timestamp_ntz, FEC_FIN_EJECUCION timestamp_ntz")
    assert [r.FLAG_FECHAS_INCONSISTENTES for r in metrics.flag_inconsistent_dates(df).collect()] == [1, 0, None]


def long_frame(spark, values, column="c"):
    return spark.createDataFrame([("t", column, float(v)) for v in values], "table string, column_name string, value double")


def test_exact_quartiles_follow_rounded_position(spark):
    q = profiling.exact_quartiles(long_frame(spark, [1, 2, 3, 4]), with_median=True).first()
    assert (q.q1, q.q3, q.median) == (2.0, 3.0, 2.5)
    fences = profiling.iqr_outliers(long_frame(spark, [1, 2, 3, 4])).first()
    assert (fences.lo, fences.hi, fences.n_out) == (0.5, 4.5, 0)


def test_exact_quartiles_match_brute_force_with_hot_value(spark):
    import random
    rnd = random.Random(7)
    values = [rnd.lognormvariate(10, 2) for _ in range(3000)] + [0.0] * 1500 + [-rnd.random() * 50 for _ in range(300)]
    q = profiling.exact_quartiles(long_frame(spark, values), with_median=True).first()
    s = sorted(values)
    n = len(s)

    def pos(p):
        return s[int((n - 1) * p + 0.5)]
    assert q.q1 == pos(0.25) and q.q3 == pos(0.75)
    assert abs(q.median - (s[(n - 1) // 2] + s[n // 2]) / 2) < 1e-9


def test_approx_quartiles_within_rank_tolerance(spark):
    values = list(range(1, 10001))
    r = profiling.iqr_outliers_approx(long_frame(spark, values)).first()
    assert abs(r.q1 - 2500.75) <= 100 and abs(r.q3 - 7500.25) <= 100
    assert r.lo == r.q1 - 1.5 * (r.q3 - r.q1)


def test_histogram_bins_sum_and_constant_column(spark):
    vals = [0.0, 1.0, 2.5, 10.0, 10.0]
    h = profiling.histogram(long_frame(spark, vals), 60).collect()
    assert sum(r.n for r in h) == len(vals)
    assert max(r.bin for r in h) == 59
    const = profiling.histogram(long_frame(spark, [3.0, 3.0]), 60).collect()
    assert [(r.bin, r.n) for r in const] == [(0, 2)]


def test_top_values_null_is_a_value_and_ties_break_by_value(spark):
    df = spark.createDataFrame([(None,), (None,), ("b",), ("b",), ("a",), ("c",)], "SITUACION string")
    rows = profiling.top_values(df, "SITUACION", 3).orderBy("rank").collect()
    assert [(r.value, r.n, r.rank) for r in rows] == [(None, 2, 1), ("b", 2, 2), ("a", 1, 3)]


def test_crosstab_empty_cells_are_null(spark):
    df = spark.createDataFrame([("SI", "SI"), ("SI", "SI"), ("NO", "X"), (None, "NO")], "A string, B string")
    got = {r.A: (r.SI, r.NO) for r in profiling.crosstab(df, "A", "B", ["SI", "NO"]).collect()}
    assert got == {"SI": (2, None), "NO": (None, None), None: (None, 1)}


def test_calendar_has_every_day(spark):
    cal = dimensional.dim_calendar(spark)
    assert cal.count() == 13149
    sep = cal.where("MES = 9").select("NOMBRE_MES").distinct().collect()
    assert [r.NOMBRE_MES for r in sep] == ["Setiembre"]


def test_fact_lookups_are_broadcast(spark, scratch):
    banded = spark.createDataFrame(
        [("a", "ACTIVE", 1, "010101", "S", "E", "F")], "CODIGO_UNICO string, LIFECYCLE string, src_line long, "
                                                       "UBIGEO string, SECTOR string, ENTIDAD string, FUNCION string")
    loc = dimensional.dim_location(banded.withColumns({c: F.lit(None).cast("string") for c in
                                                       ["DEPARTAMENTO", "PROVINCIA", "DISTRITO"]})
                                   .withColumns({"LATITUD": F.lit(1.0), "LONGITUD": F.lit(2.0)}))
    # stored, its size is known and small
    loc = materialize(loc, scratch + "/small_dimension")
    joined = relational.lookup_keys(banded, [(loc, ["UBIGEO"], "SK_Ubicacion")])
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert preset.KEY in joined.columns
