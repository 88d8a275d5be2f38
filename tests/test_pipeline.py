"""Layered runs over the smallest stored tables."""

import os

import pytest

from obralens.plans import jobs, medallion
from obralens.sources.feeds import read_feeds


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_silver_and_gold_shapes(spark, folder):
    silver = medallion.build_silver(read_feeds(spark, folder))
    assert len(silver.columns) == 46
    gold = medallion.build_gold(silver)
    assert len(gold.columns) == 52
    fact = jobs.build_fact(spark, folder)
    assert len(fact.columns) == 26
    assert 0 < fact.count() == gold.select("CODIGO_UNICO").distinct().count()


def test_wide_stages_run_as_compiled_code(spark, folder):
    """The JVM interprets methods of more than 8,000 bytes."""
    spark.conf.unset("spark.sql.codegen.hugeMethodLimit")
    medallion.build_silver(read_feeds(spark, folder), classify=False)
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000


def test_fact_does_not_depend_on_the_encoder(spark, folder):
    gold = medallion.build_gold(medallion.build_silver(read_feeds(spark, folder), classify=True))
    with_cat = sorted(map(tuple, medallion.build_star(medallion.banded_gold(gold))
                          .fact.collect()), key=str)
    assert with_cat == sorted(map(tuple, jobs.build_fact(spark, folder).collect()), key=str)


def test_progress_sample_is_repeatable_and_bounded(spark, folder):
    a = jobs.progress_sample(spark, folder).collect()
    b = jobs.progress_sample(spark, folder).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
    gold = medallion.build_gold(medallion.build_silver(read_feeds(spark, folder), classify=False))
    eligible = gold.where("AVANCE_FISICO IS NOT NULL AND AVANCE_EJECUCION IS NOT NULL")
    assert len(a) == min(15000, eligible.count())
    from obralens.operators.reports import progress_sample
    small = progress_sample(gold, n=50).collect()
    assert len(small) == 50
    keys = {(r.src_line, r.LIFECYCLE) for r in eligible.select("src_line", "LIFECYCLE").collect()}
    assert all((r.src_line, r.LIFECYCLE) in keys for r in small)


def test_category_distribution_sums_to_categorised_rows(spark, folder):
    dist = jobs.category_distribution(spark, folder).collect()
    assert abs(sum(r.pct for r in dist) - 100.0) < 1e-6
    assert {r.CATEGORIA_PROBLEMA for r in dist} <= {"SOCIAL", "PRESUPUESTO", "TECNICO", "CONTRATACION",
                                                    "EMERGENCIA", "OTRO"}
