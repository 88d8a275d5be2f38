"""A Bloom filter of hashes, small enough to send to every task: rows that
can't find a partner needn't be shuffled for a join."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obralens.llm.url_filter import MAX_BLOCKS


def _mask(value: Column) -> Column:
    """Four of the 64 bits of a block, by a hash."""
    mask = F.lit(0).cast("long")
    for shift in (40, 46, 52, 58):
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(value, shift).bitwiseAND(F.lit(63)).cast("int")))
    return mask


def bloom_filter(wanted: DataFrame) -> tuple[DataFrame, Callable[[Column], Column]]:
    """One row with the column ``bloom``, made of the column ``hash`` of
    ``wanted``, and a condition on hashes that holds for all of these and for
    about one other in some thousand."""
    # Four blocks a hash; at most 8 MB.
    blocks = min(MAX_BLOCKS, 1 << (4 * wanted.count()).bit_length())
    set_bits = wanted.select(F.pmod("hash", F.lit(blocks)).alias("block"), _mask(F.col("hash")).alias("bits"))
    unset = wanted.sparkSession.range(blocks).select(F.col("id").alias("block"), F.lit(0).cast("long").alias("bits"))
    words = set_bits.unionAll(unset).groupBy("block").agg(F.bit_or("bits").alias("bits"))
    bloom = words.agg(F.transform(F.array_sort(F.collect_list(F.struct("block", "bits"))), lambda w: w["bits"]).alias("bloom"))

    def may_be_wanted(value: Column) -> Column:
        bits = F.element_at("bloom", (F.pmod(value, F.lit(blocks)) + 1).cast("int"))
        return (bits != 0) & (bits.bitwiseAND(_mask(value)) == _mask(value))

    return bloom, may_be_wanted
