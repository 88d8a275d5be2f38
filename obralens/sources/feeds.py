"""Readers for the landed project feeds, stored as Parquet tables or as CSV files."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obralens import preset
from obralens.sources.csv_files import frame_names, read_raw_csv


@dataclass(frozen=True)
class Feeds:
    """The three project feeds: active list, closed list, tracking form."""

    active: DataFrame
    closed: DataFrame
    tracking: DataFrame

    def by_report_name(self) -> dict[str, DataFrame]:
        """Feeds keyed by their report names, in report order."""
        return {preset.FEED_ACTIVE: self.active, preset.FEED_TRACKING: self.tracking,
                preset.FEED_CLOSED: self.closed}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def read_feeds(spark: SparkSession, folder: str, active: str = preset.TABLE_ACTIVE,
               closed: str = preset.TABLE_CLOSED, tracking: str = preset.TABLE_TRACKING) -> Feeds:
    """The three feeds stored in ``folder``."""
    return Feeds(read_table(spark, folder, active), read_table(spark, folder, closed),
                 read_table(spark, folder, tracking))


def read_csv_feed(spark: SparkSession, path: str) -> DataFrame:
    """One feed from a headed CSV file: names normalised, every value text,
    empty text null. A file without a column of source lines gets one that
    numbers its records."""
    raw = read_raw_csv(spark, path, line_column=preset.RECORD_ID)
    names = frame_names(raw.columns[:-1])
    line = next((c for c in names if c.lower() == preset.RECORD_ID), None)
    if line:
        return raw.toDF(*names, "record number").drop("record number").withColumnRenamed(line, preset.RECORD_ID)
    return raw.toDF(*names, preset.RECORD_ID).withColumn(preset.RECORD_ID, F.col(preset.RECORD_ID).cast("string"))


def read_csv_feeds(spark: SparkSession, active: str, closed: str, tracking: str) -> Feeds:
    """The three feeds from their CSV files."""
    return Feeds(*(read_csv_feed(spark, path) for path in (active, closed, tracking)))


def with_line_numbers(feed: DataFrame) -> DataFrame:
    """``feed`` with its source lines as numbers, so that line 10 follows line 9."""
    return feed.withColumn(preset.RECORD_ID, F.col(preset.RECORD_ID).try_cast("long"))
