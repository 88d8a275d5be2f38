"""The course of each project's progress gap over data refreshes.

A history is one folder with a table per refresh, each complete in itself. A
refresh reads the table before it and writes its own, so applying it again, or
after a failure, gives the same history.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obralens.sources.layers import layer_complete, list_folders, materialize

SCHEMA = "SK_Proyecto string, valid_from date, valid_to date, BRECHA double, SEMAFORO_BRECHA string"


def merge_refresh(history: DataFrame, fact: DataFrame, refreshed: date) -> DataFrame:
    """``history`` after the refresh of that day. A project's open row goes on
    while its gap stays the same (null equals null) and ends when the gap
    changes or the project is missing from ``fact``."""
    day = F.lit(refreshed).cast("date")
    past = history.where("valid_to is not null")
    running = history.where("valid_to is null").select(F.struct(*history.columns).alias("old"))
    latest = fact.select(F.struct("SK_Proyecto", "BRECHA", "SEMAFORO_BRECHA").alias("new"))
    both = running.join(latest, F.col("old.SK_Proyecto").eqNullSafe(F.col("new.SK_Proyecto")), "full")
    goes_on = F.col("old").isNotNull() & F.col("new").isNotNull() & F.col("old.BRECHA").eqNullSafe(F.col("new.BRECHA"))

    def row(side: str, since, until):
        return F.struct(F.col(f"{side}.SK_Proyecto").alias("SK_Proyecto"), since.alias("valid_from"), until.cast("date").alias("valid_to"),
                        F.col(f"{side}.BRECHA").alias("BRECHA"), F.col(f"{side}.SEMAFORO_BRECHA").alias("SEMAFORO_BRECHA"))

    kept = F.when(F.col("old").isNotNull(), row("old", F.col("old.valid_from"), F.when(~goes_on, day)))
    begun = F.when(F.col("new").isNotNull() & ~goes_on, row("new", day, F.lit(None)))
    return past.unionByName(both.select(F.inline(F.array_compact(F.array(kept, begun)))))


def apply_refresh(spark: SparkSession, root: str, fact: DataFrame, refreshed: date) -> DataFrame:
    """Bring the history stored under ``root`` up to the refresh of that day.
    The latest refresh may be applied again; an earlier one is refused, since
    later ones build on it."""
    stored = sorted(name for name in list_folders(spark, root) if layer_complete(spark, f"{root}/{name}"))
    name = refreshed.isoformat()
    if stored and stored[-1] > name:
        raise ValueError(f"the history already holds the refresh of {stored[-1]}")
    before = [s for s in stored if s < name]
    history = spark.read.parquet(f"{root}/{before[-1]}") if before else spark.createDataFrame([], SCHEMA)
    return materialize(merge_refresh(history, fact, refreshed), f"{root}/{name}")
