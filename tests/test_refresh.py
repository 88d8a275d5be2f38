"""Refreshing stored tables after a new delivery."""

import os

import pytest
from pyspark.sql import functions as F

from obralens.operators.dimensional import DuplicateKeyError
from obralens.plans import refresh as plan
from obralens.plans.medallion import build_gold, build_silver
from obralens.sources.feeds import Feeds, read_feeds
from obralens.sources.layers import list_folders, new_run_dir
from obralens.sources.versions import Versions

TABLES = ("silver", "gold", *plan.STAR)


def rows(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


def test_a_refresh_equals_a_full_run(spark, data_root, monkeypatch):
    now = read_feeds(spark, os.path.join(data_root, "sf0.001"))
    line = F.col("src_line")
    # Made up: some projects are missing, others have another cost or a report more.
    before = Feeds(now.active.where(line % 23 != 0).withColumn("COSTO_ACTUALIZADO", F.when(line % 31 == 0, "1").otherwise(F.col("COSTO_ACTUALIZADO")))
                   .unionByName(now.active.where(line % 37 == 0).withColumn("CODIGO_UNICO", F.lit("gone"))),
                   now.closed.where(line % 19 != 0), now.tracking.where(line % 17 != 0))
    root = new_run_dir(spark, "refresh-test")
    first = plan.refresh(spark, root, before)
    assert {r.cambio for r in first.select("cambio").distinct().collect()} == {"NUEVO"}
    old_version, old_fact = Versions(spark, root).current(), rows(Versions(spark, root).read(plan.STAR[0]))

    with monkeypatch.context() as stopped:  # a run that stops before it publishes
        def repeated_key(*_):
            raise DuplicateKeyError("made up")
        stopped.setattr(plan.dimensional, "assert_unique", repeated_key)
        with pytest.raises(DuplicateKeyError):
            plan.refresh(spark, root, now)
    assert Versions(spark, root).current() == old_version and rows(Versions(spark, root).read(plan.STAR[0])) == old_fact

    rebuilt = []
    monkeypatch.setattr(plan, "build_silver", lambda feeds, *a, **k: (rebuilt.append(feeds.active.count()), build_silver(feeds, *a, **k))[1])
    changes = plan.refresh(spark, root, now).collect()
    assert 0 < rebuilt[0] < now.active.count() / 2
    full = new_run_dir(spark, "refresh-test")
    plan.refresh(spark, full, now)
    for name in TABLES:
        assert rows(Versions(spark, root).read(name)) == rows(Versions(spark, full).read(name)), name
    assert rows(Versions(spark, root).read("gold")) == rows(build_gold(build_silver(now)))

    kinds = {r.SK_Proyecto: (r.cambio, r.columnas) for r in changes}
    assert len(kinds) == len(changes) and kinds["gone"] == ("RETIRADO", [])
    assert {k for k, _ in kinds.values()} == {"NUEVO", "RETIRADO", "CAMBIADO"}
    assert any("COSTO_ACTUALIZADO" in c for _, c in kinds.values())
    assert plan.refresh(spark, root, now).count() == 0


def test_a_first_refresh_stores_every_table_once(spark, data_root, monkeypatch):
    scratch = new_run_dir(spark, "refresh-test")
    monkeypatch.setattr(plan, "new_run_dir", lambda *_: scratch)
    plan.refresh(spark, new_run_dir(spark, "refresh-test"), read_feeds(spark, os.path.join(data_root, "sf0.001")))
    assert list_folders(spark, scratch) == ["labels"]


def test_changes_between_two_facts(spark):
    schema = "SK_Proyecto string, SK_Ubicacion long, A double, B string"
    old = spark.createDataFrame([("x", 1, 1.0, None), (None, 1, 2.0, "b"), ("same", 1, None, "b"), ("", 1, 1.0, "b")], schema)
    new = spark.createDataFrame([("x", 1, None, "n"), (None, 1, 2.0, "c"), ("same", 9, None, "b"), ("n", 1, 1.0, "b")], schema)
    got = {r.SK_Proyecto: (r.cambio, r.columnas) for r in plan.fact_changes(old, new).collect()}
    assert got == {"x": ("CAMBIADO", ["A", "B"]), None: ("CAMBIADO", ["B"]), "": ("RETIRADO", []), "n": ("NUEVO", [])}


def test_only_complete_versions_are_published(spark):
    versions = Versions(spark, new_run_dir(spark, "versions"))
    folder = versions.begin()
    with pytest.raises(RuntimeError):
        versions.publish(folder)
    spark.range(3).write.parquet(os.path.join(folder, "t"))
    assert versions.current() is None
    versions.publish(folder)
    assert versions.read("t").count() == 3 and versions.begin() > folder
