"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obralens.llm.steps import free_shuffles
from obralens.sources.layers import materialize


def _toward_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Tie each node's neighbours (its larger ones, or else its smaller ones and
    itself) to the least node around it."""
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger_only else edges
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    tied = both.join(least, "a")
    if larger_only:
        return tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return tied.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(least.select("a", F.col("least").alias("b"))).where("a > b")


def components(links: DataFrame, run_dir: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that a row
    of ``links`` (a, b) mentions. Nodes are tied to ever smaller ones, by
    turns the larger and the smaller neighbours, until each hangs directly on
    the smallest; a node with many neighbours never meets them in one task."""
    spark = links.sparkSession
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    seen, turn = None, 0
    while True:
        with free_shuffles(spark):
            edges = materialize(edges, f"{run_dir}/edges-{turn}")
        state = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == seen:
            break
        seen, turn = state, turn + 1
        edges = _toward_least(_toward_least(edges, True).distinct(), False).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
