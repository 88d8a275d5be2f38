"""Bronze ingest of delivered CSV files.

A delivery is one CSV file held in a table row (file id, feed, name, landing
time, body). Bronze keeps every record of every distinct delivery as text:

* a delivery re-sent with an identical body is kept once, from its earliest
  landing (then lowest file id), so its records are not counted twice;
* header names are normalised; a name that collides with an earlier
  position of the same header gets the suffix ``__<position>``;
* records are tidy: (feed, file_id, record_no, column_name, value).

The wide per-feed bronze tables are a pivot of these records over the
feed's (small, fixed) set of normalised names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obralens.sources.csv_files import header_names, normalize_name, parse_deliveries


def distinct_deliveries(files: DataFrame) -> DataFrame:
    """One row per distinct (feed, body): the earliest landing, then lowest id."""
    first = F.min(F.struct("landed_at", "file_id", "file_name")).alias("first")
    kept = files.groupBy("feed", F.sha2("body", 256).alias("body_hash")).agg(first, F.first("body").alias("body"))
    return kept.select("feed", F.col("first.file_id").alias("file_id"), F.col("first.file_name").alias("file_name"),
                       F.col("first.landed_at").alias("landed_at"), "body")


def tidy_records(files: DataFrame) -> DataFrame:
    """Tidy bronze records of every distinct delivery."""
    kept = distinct_deliveries(files)
    heads = header_names(kept).withColumn("name", normalize_name(F.col("raw_name")))
    # One file's header per window partition: bounded by the header width.
    w = Window.partitionBy("file_id", "name").orderBy("position")
    later = F.row_number().over(w) > 1
    heads = heads.select("file_id", F.col("position").alias("field_no"),
                         F.when(later, F.concat(F.col("name"), F.lit("__"), F.col("position").cast("string")))
                         .otherwise(F.col("name")).alias("column_name"))
    recs = parse_deliveries(kept).join(heads, ["file_id", "field_no"])
    feeds = kept.select("file_id", "feed")
    return recs.join(feeds, "file_id").select("feed", "file_id", "record_no", "field_no", "column_name", "value")


def bronze_table(records: DataFrame, feed: str, names: list[str]) -> DataFrame:
    """Wide text table of one feed: one row per (file, record), one column per
    normalised name in ``names`` (absent fields null)."""
    rows = records.where(F.col("feed") == F.lit(feed))
    return rows.groupBy("file_id", "record_no").pivot("column_name", names).agg(F.first("value"))
