"""Reports on delivered CSV files: repeats, damaged records, new projects, and
how far deliveries overlap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obralens import preset
from obralens.functions.text import clean_text
from obralens.sources.csv_files import delivered_records, normalize_name


def _project_code(key: str) -> Column:
    """The leftmost non-empty value of a delivered record under a header named ``key``."""
    under_key = F.transform("header", lambda name, i: F.when(normalize_name(name) == key, F.nullif(F.get("fields", i), F.lit(""))))
    return F.nullif(clean_text(F.get(F.filter(under_key, lambda v: v.isNotNull()), F.lit(0))), F.lit(""))


def delivery_report(files: DataFrame, key: str = preset.KEY) -> DataFrame:
    """One row per delivery (``file_id``, ``feed``, ``landed_at``, ``body``):

    * ``reenvio_de``: the first delivery with the same feed and body, null for
      that one itself;
    * ``n_registros``, and of these ``n_cortos`` and ``n_largos`` with fewer or
      more fields than the header, and ``n_sin_codigo`` without a project code;
    * ``n_codigos``: distinct codes, and of these ``n_nuevos`` in no earlier
      delivery of the feed.

    A code is the leftmost non-empty value under a header named ``key``. Codes
    are counted per delivery first, so a code that every delivery repeats is one
    row for each of them.
    """
    order = F.struct("landed_at", "file_id")
    originals = files.groupBy("feed", F.sha2(F.col("body").cast("binary"), 256).alias("digest")).agg(F.min(order)["file_id"].alias("first_id"))
    named = files.select("file_id", "feed", "landed_at", F.sha2(F.col("body").cast("binary"), 256).alias("digest"))
    sent = named.join(originals, ["feed", "digest"]).select("file_id", "feed", "landed_at", F.nullif("first_id", "file_id").alias("reenvio_de"))

    records = delivered_records(files)
    short, long = F.size("fields") < F.size("header"), F.size("fields") > F.size("header")
    codes = records.select("file_id", _project_code(key).alias("code"), short.cast("int").alias("short"), long.cast("int").alias("long")).groupBy("file_id", "code").agg(
        F.count(F.lit(1)).alias("n"), F.sum("short").alias("short"), F.sum("long").alias("long"))

    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    per_file = codes.groupBy("file_id").agg(total("n").alias("n_registros"), total("short").alias("n_cortos"), total("long").alias("n_largos"),
                                            total(F.when(F.col("code").isNull(), F.col("n"))).alias("n_sin_codigo"), F.count("code").alias("n_codigos"))
    first_seen = codes.join(named.drop("digest"), "file_id").groupBy("feed", "code").agg(F.min(order)["file_id"].alias("file_id"))
    new = first_seen.groupBy("file_id").agg(F.count("code").alias("n_nuevos"))
    counts = ["n_registros", "n_cortos", "n_largos", "n_sin_codigo", "n_codigos", "n_nuevos"]
    return sent.join(per_file, "file_id", "left").join(new, "file_id", "left").select(
        "file_id", "feed", "landed_at", "reenvio_de", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])


def update_sketches(files: DataFrame, path: str, known: DataFrame | None = None, key: str = preset.KEY) -> DataFrame:
    """Store under ``path`` a set sketch of the project codes of every delivery
    that ``known``, the sketches stored there so far, lacks. Returns all of them:
    ``file_id``, ``feed``, ``landed_at`` and ``codes``.

    A sketch has at most some 32 KB. Sets of up to 4,096 codes are counted
    exactly, larger ones with a standard error of 1.6 %.
    """
    new = files if known is None else files.join(known.select("file_id"), "file_id", "left_anti")
    codes = delivered_records(new).select("file_id", _project_code(key).alias("code"))
    sketches = codes.groupBy("file_id").agg(F.theta_sketch_agg("code").alias("codes"))
    new.select("file_id", "feed", "landed_at").join(sketches, "file_id", "left").write.mode("append").parquet(path)
    return files.sparkSession.read.parquet(path)


def delivery_overlaps(sketches: DataFrame) -> DataFrame:
    """How much each delivery has in common with the one before it of its feed,
    estimated from stored sketches alone: ``n_codigos``, ``n_comunes`` (in both),
    ``n_retirados`` (only in the earlier one) and ``anterior``, its id. The
    first delivery of a feed has nulls there; one without codes counts as empty.
    """
    before = F.lag("file_id").over(Window.partitionBy("feed").orderBy("landed_at", "file_id"))
    # only ids are sorted; the sketches are joined to them
    order = sketches.select("file_id", "feed", "landed_at", before.alias("anterior"))
    earlier = sketches.select(F.col("file_id").alias("anterior"), F.col("codes").alias("earlier"))
    both = order.join(sketches.select("file_id", "codes"), "file_id").join(earlier, "anterior", "left")
    estimate = lambda sketch: F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("long")
    gone = F.coalesce(F.theta_difference("earlier", "codes"), "earlier")
    compared = F.col("anterior").isNotNull()
    return both.select("file_id", "feed", "landed_at", "anterior", estimate("codes").alias("n_codigos"),
                       F.when(compared, estimate(F.theta_intersection("earlier", "codes"))).alias("n_comunes"),
                       F.when(compared, estimate(gone)).alias("n_retirados"))
