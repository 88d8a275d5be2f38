"""Bring the stored layers up to date by rebuilding only what a delivery changed.

A project's rows in silver, gold and the fact depend on its own rows in the three
feeds and on the labels of its problem texts. Each refresh stores a fingerprint of
these per project code. The next one compares fingerprints, rebuilds the projects
that differ and takes all other rows over from the version before. Dimensions are
small and their keys may shift, so they are derived anew from gold.
"""

from __future__ import annotations

import os
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obralens import preset
from obralens.functions.text import clean_text
from obralens.operators import classify, dimensional
from obralens.operators.relational import first_in_star_order
from obralens.plans.medallion import allow_wide_plans, banded_gold, build_gold, build_silver
from obralens.sources.feeds import Feeds
from obralens.sources.layers import materialize, new_run_dir, write_layer, write_layers
from obralens.sources.versions import Versions

#: The published star, as in ``StarSchema.tables``.
STAR = ("fact_inversiones", "dim_proyecto", "dim_ubicacion", "dim_institucion", "dim_estructura", "dim_tiempo")
#: Keys that a refresh may renumber without a change in the project.
RENUMBERED = ("SK_Ubicacion", "SK_Institucion", "SK_Estructura")


def _project(code: Column) -> Column:
    """A project code that joins: null is one project, apart from empty text."""
    return F.coalesce(F.concat(F.lit("="), code), F.lit(""))


def fingerprints(feeds: Feeds, labels: DataFrame, as_of: datetime) -> DataFrame:
    """Per ``project``, sums over the hashes of all its rows, which no order of
    rows changes, and the number of rows."""
    problem = "ULT_PROBLEMA"
    tracking = feeds.tracking.join(F.broadcast(labels.withColumnRenamed(problem, "__text")), clean_text(problem) == F.col("__text"), "left").drop("__text")
    parts = []
    for name, feed in {"active": feeds.active, "closed": feeds.closed, "tracking": tracking}.items():
        digest = F.xxhash64(F.lit(f"{name} {as_of.isoformat()}"), *[F.col(f"`{c}`") for c in feed.columns])
        parts.append(feed.select(_project(clean_text(preset.KEY)).alias("project"), digest.alias("digest")))
    low, high = F.col("digest").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned("digest", 32)
    return reduce(DataFrame.unionAll, parts).groupBy("project").agg(F.sum(low).alias("low"), F.sum(high).alias("high"), F.count(F.lit(1)).alias("rows"))


def fact_changes(old: DataFrame, new: DataFrame, key: str = "SK_Proyecto") -> DataFrame:
    """One row per project that differs between two facts: the key, ``cambio``
    (``NUEVO``, ``RETIRADO`` or ``CAMBIADO``) and for the latter ``columnas``,
    the names of the columns that differ. Null equals null; renumbered keys
    aren't compared."""
    compared = [c for c in new.columns if c not in (key, *RENUMBERED)]
    pack = lambda fact, name: fact.select(_project(F.col(key)).alias("project"), F.struct(key, *compared).alias(name))
    both = pack(old, "old").join(pack(new, "new"), "project", "full")
    differing = F.filter(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in compared]), lambda c: c.isNotNull())
    kind = F.when(F.col("old").isNull(), "NUEVO").when(F.col("new").isNull(), "RETIRADO").when(F.size(differing) > 0, "CAMBIADO")
    found = both.select(F.coalesce(f"new.{key}", f"old.{key}").alias(key), kind.alias("cambio"), differing.alias("differing")).where("cambio is not null")
    return found.select(key, "cambio", F.when(F.col("cambio") == "CAMBIADO", F.col("differing")).otherwise(F.array().cast("array<string>")).alias("columnas"))


def refresh(spark: SparkSession, root: str, feeds: Feeds, as_of: datetime = preset.DEFAULT_AS_OF, encoder=None) -> DataFrame:
    """Update the tables under ``root`` to ``feeds`` and return what changed in
    the fact (see ``fact_changes``).

    The tables ``silver``, ``gold`` and the six of ``STAR`` then equal those of a
    full run; read them with ``Versions(spark, root).read(name)``. They appear
    together when all are complete and the fact's key is unique; otherwise the
    version before stays. Without a version before, every project is new. If
    nothing has changed, nothing is written. Another ``as_of`` changes every
    project.
    """
    allow_wide_plans(spark)
    versions, scratch = Versions(spark, root), new_run_dir(spark, "refresh")
    before, folder = versions.current(), versions.begin()
    keep = lambda name, df: materialize(df, os.path.join(scratch, name))

    problems = feeds.tracking.select(clean_text("ULT_PROBLEMA").alias("ULT_PROBLEMA"))
    labels = keep("labels", classify.semantic_labels(problems, encoder=encoder))
    marks = materialize(fingerprints(feeds, labels, as_of), os.path.join(folder, "fingerprints"))
    if before:
        known = spark.read.parquet(os.path.join(before, "fingerprints"))
        stale = keep("stale", marks.exceptAll(known).select("project").union(known.exceptAll(marks).select("project")).distinct())
        if stale.isEmpty():
            return fact_changes(versions.read(STAR[0]).limit(0), versions.read(STAR[0]).limit(0))

    def affected(table: DataFrame, how: str, key: Column) -> DataFrame:
        return table.withColumn("__project", _project(key)).join(stale.withColumnRenamed("project", "__project"), "__project", how).drop("__project")

    at = lambda name: os.path.join(folder, name)
    if before:
        def with_kept(name: str, rebuilt: DataFrame) -> DataFrame:
            """The rebuilt rows and those of all other projects as they were."""
            return affected(spark.read.parquet(os.path.join(before, name)), "left_anti", F.col(preset.KEY)).unionByName(rebuilt)

        changed = Feeds(*(affected(feed, "left_semi", clean_text(preset.KEY)) for feed in (feeds.active, feeds.closed, feeds.tracking)))
        silver = keep("silver", build_silver(changed, as_of, labels=labels))
        gold = keep("gold", build_gold(silver, as_of))
        firsts = first_in_star_order(banded_gold(gold))
        write_layers({at("silver"): with_kept("silver", silver), at("gold"): with_kept("gold", gold), at("first_rows"): with_kept("first_rows", firsts)})
    else:  # every project is new: no rows to select or to keep
        silver = materialize(build_silver(feeds, as_of, labels=labels), at("silver"))
        gold = materialize(build_gold(silver, as_of), at("gold"))
        write_layer(first_in_star_order(banded_gold(gold)), at("first_rows"))

    all_gold, first_rows = spark.read.parquet(at("gold")), spark.read.parquet(at("first_rows"))
    write_layers({at("dim_ubicacion"): dimensional.dim_location(all_gold), at("dim_institucion"): dimensional.dim_institution(all_gold),
                  at("dim_estructura"): dimensional.dim_structure(all_gold), at("dim_proyecto"): dimensional.dim_project(first_rows),
                  at("dim_tiempo"): dimensional.dim_calendar(spark)})
    read = lambda name: spark.read.parquet(at(name))
    fact = materialize(dimensional.build_fact(first_rows, read("dim_ubicacion"), read("dim_institucion"), read("dim_estructura")), at(STAR[0]))
    dimensional.assert_unique(fact, "SK_Proyecto")

    old, new = fact.limit(0), fact
    if before:
        old, new = (affected(f, "left_semi", F.col("SK_Proyecto")) for f in (spark.read.parquet(os.path.join(before, STAR[0])), fact))
    changes = materialize(fact_changes(old, new), at("changes"))
    versions.publish(folder)
    return changes
