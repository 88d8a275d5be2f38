"""Jump consistent hashing: stable keys to shards without a ring table.

A key walks through shard counts: from shard ``b`` it jumps to
``floor((b + 1) / u)``, with ``u`` drawn from a hash of the key and ``b``, for
as long as the jump stays below the shard count. Appending a shard therefore
either leaves a key where it was or moves it into the new shard, and every
shard holds about the same number of keys.

Everything is built-in column functions; texts never leave the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Jumps tried before the exact, longer walk; a key needs about ln(shards).
QUICK_JUMPS = 64


def _next_jump(key: Column, shard: Column) -> Column:
    """The next shard a key visits after ``shard``; always a later one."""
    draw = F.shiftrightunsigned(F.xxhash64(key, shard), 11) + F.lit(1)
    return F.floor((shard + F.lit(1)) * F.lit(float(2 ** 53)) / draw)


def _walk(key: Column, start: Column, jumps: int, shards: int) -> Column:
    def step(at: Column, _: Column) -> Column:
        to = _next_jump(key, at)
        return F.when(to < shards, to).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(jumps)), start, step)


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards - 1``) of a key; equal keys, null included,
    share one."""
    if shards < 1:
        raise ValueError("there must be at least one shard")
    if shards == 1:
        return F.lit(0)
    quick = min(shards - 1, QUICK_JUMPS)
    at = _walk(key, F.lit(0).cast("long"), quick, shards)
    if quick < shards - 1:
        at = F.when(_next_jump(key, at) < shards, _walk(key, at, shards - 1, shards)).otherwise(at)
    return at.cast("int")


def assign_shards(rows: DataFrame, key: str, shards: int, values: dict[str, Column] | None = None,
                  parts: int = 1024) -> DataFrame:
    """One row per input row: ``key``, the named ``values``, ``shard``,
    ``slot`` (0, 1, 2 ... within the shard) and ``grown_shard`` (the shard if
    there were one more).

    Slots are numbered inside ``parts`` hash parts of every shard and shifted
    by the sizes of the parts before, so no shard is ever sorted in one task.
    Repeated keys share a shard and get slots of their own; an empty table
    gives an empty result.
    """
    values = values or {}
    k = F.col(key)
    placed = {"shard": jump_shard(k, shards), "part": F.pmod(F.xxhash64(k, F.lit("part")), F.lit(parts)).cast("int")}
    sizes = rows.select(*[c.alias(n) for n, c in placed.items()]).groupBy("shard", "part").count()
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first_slot"))

    within = Window.partitionBy("shard", "part").orderBy("row_key", *values)
    placed_rows = rows.select(k.alias("row_key"), *[c.alias(n) for n, c in values.items()],
                              *[c.alias(n) for n, c in placed.items()],
                              jump_shard(k, shards + 1).alias("grown_shard"))
    numbered = placed_rows.withColumn("place", F.row_number().over(within) - 1)
    return numbered.join(starts, ["shard", "part"]).select(
        F.col("row_key").alias(key), *values, "shard",
        (F.col("first_slot") + F.col("place")).cast("long").alias("slot"), "grown_shard")


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write one folder per shard, each task adding its part of the shard."""
    assigned.write.mode("errorifexists").partitionBy("shard").parquet(path)
