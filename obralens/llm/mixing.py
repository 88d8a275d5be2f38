"""Mix the sources of a corpus to target weights by repeating documents.

Each source gets a target size and from it a repetition rate. A document is
taken ``floor(rate)`` times, and once more if a draw hashed from the document
falls below the rest of the rate. Every step is an aggregate or a join with
built-in functions; a source that holds most of the corpus is never in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obralens.llm.ordering import numbered
from obralens.sources.layers import materialize, new_run_dir

SPACE = " \t\n\x0b\f\r"
#: No source is repeated more often than this on average.
MOST = 3
#: Series of draws to choose from for each source.
SERIES = 32


def word_count(text: Column) -> Column:
    """Runs of characters other than space, tab and line breaks; 0 for null."""
    marks = F.translate(F.regexp_replace(text, r"[^\x20\x09-\x0D]++", "x"), SPACE, "")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def _source_key(source: Column) -> Column:
    """Never null, and in order of code points with null last."""
    return F.coalesce(F.concat(F.lit("1"), source.cast("string")), F.lit("2"))


def _draw(document: Column, series: int | Column) -> Column:
    """An even draw from 0 to 1 that only the document and the series decide."""
    return F.shiftrightunsigned(F.xxhash64(document, F.lit(series) if isinstance(series, int) else series), 11) / F.lit(float(2 ** 53))


def _identity() -> Column:
    return F.xxhash64("doc_id", "text")


def _copies(rate: Column, document: Column, series: Column) -> Column:
    whole = F.floor(rate)
    return whole + (_draw(document, series) < rate - whole).cast("long")


def _water_level(sources: DataFrame) -> float:
    """The size per unit of weight at which targets add up to the whole corpus,
    with none above its ``cap``. The sum of targets grows with the level in
    straight pieces, so each step lands on the end of a piece or on the answer."""
    level = -1.0
    full = F.col("cap") <= F.col("weight") * F.lit(level)
    while True:
        total, capped, open_weight = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, F.col("cap")).otherwise(0)), F.sum(F.when(full, 0).otherwise(F.col("weight")))).first()
        if not total or not open_weight:
            return max(level, 0.0)
        raised = (total - capped) / open_weight
        if raised <= level:
            return level
        level = raised
        full = F.col("cap") <= F.col("weight") * F.lit(level)


def _rates(sized: DataFrame, weights: Sequence[int], run_dir: str) -> DataFrame:
    """Per source: size, target, rate and the series of draws that comes nearest
    to the target."""
    sizes = materialize(sized.groupBy("source_key").agg(F.sum("size").alias("source_size")), f"{run_dir}/sizes")
    ordered = numbered(sizes.withColumn("all", F.lit(0)), "all", [F.col("source_key")], f"{run_dir}/ordered")
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (F.col("at") % len(weights) + 1).cast("int"))
    sources = materialize(ordered.select("source_key", "source_size", weight.alias("weight"), (F.col("source_size") * MOST).alias("cap")), f"{run_dir}/sources")
    target = F.least(F.col("cap").cast("double"), F.col("weight") * F.lit(_water_level(sources)))
    rated = sources.select("source_key", "source_size", target.alias("target"),
                           F.when(F.col("source_size") > 0, target / F.col("source_size")).otherwise(0.0).alias("rate"))

    rest = F.col("rate") - F.floor("rate")
    sums = sized.join(rated.select("source_key", "rate"), "source_key").groupBy("source_key").agg(
        *[F.sum(F.when(_draw(F.col("document"), i) < rest, F.col("size")).otherwise(0)).alias(f"s{i}") for i in range(SERIES)])
    misses = F.array(*[F.struct(F.abs(F.col(f"s{i}") - rest * F.col("source_size")).alias("miss"), F.lit(i).alias("series")) for i in range(SERIES)])
    return materialize(rated.join(sums, "source_key").withColumn("series", F.array_min(misses)["series"]).drop(*[f"s{i}" for i in range(SERIES)]), f"{run_dir}/rates")


def _sized(docs: DataFrame, run_dir: str) -> DataFrame:
    return materialize(docs.select("doc_id", _source_key(F.col("source")).alias("source_key"), word_count(F.col("text")).alias("size"),
                                   _identity().alias("document")), f"{run_dir}/documents")


def plan_copies(docs: DataFrame, weights: Sequence[int]) -> DataFrame:
    """How often a mix takes each document of ``docs`` (``doc_id``, ``text``,
    ``source``).

    Sources in order of code points, null last, have the given ``weights``,
    repeating, and share the number of words of the whole corpus. A target stops
    at ``MOST`` times the source's size; what is left goes to the others by
    weight. Returns one row per input row: ``doc_id``, ``size`` in words,
    ``source_size``, ``target`` and ``copies``, at most ``MOST``.

    Draws depend on ``doc_id`` and ``text`` only, so reruns agree and equal rows
    are taken equally often. Of ``SERIES`` series of draws each source uses the
    one that comes nearest its target. Sources without words have a rate of 0;
    an empty table gives an empty result.
    """
    run_dir = new_run_dir(docs.sparkSession, "mix")
    sized = _sized(docs, run_dir)
    return sized.join(_rates(sized, weights, run_dir), "source_key").select(
        "doc_id", "size", "source_size", "target", _copies(F.col("rate"), F.col("document"), F.col("series")).alias("copies"))


def mix(docs: DataFrame, weights: Sequence[int]) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as ``plan_copies`` says,
    with all its columns and ``copy``, numbered from 1 (a column of that name is
    replaced)."""
    run_dir = new_run_dir(docs.sparkSession, "mix")
    rates = _rates(_sized(docs, run_dir), weights, run_dir).select("source_key", "rate", "series")
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "copy"]).alias("row"),
                        _source_key(F.col("source")).alias("source_key"), _identity().alias("document"))
    taken = whole.join(rates, "source_key").withColumn("copies", _copies(F.col("rate"), F.col("document"), F.col("series"))).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).select("row.*", "copy")
