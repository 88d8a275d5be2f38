"""Tables that are replaced together.

Every run writes its tables into a folder of its own. When all are complete, one
marker is set, and from then on readers get that folder. A run that stops midway
leaves the tables before it as they were, and readers never see tables of two
runs. Older folders stay until their owner deletes them. One run at a time may
publish.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from obralens.sources.layers import layer_complete, list_folders, make_folder


class Versions:
    """The published versions under one root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.markers, self.folders = spark, os.path.join(root, "published"), os.path.join(root, "tables")

    def current(self) -> str | None:
        """The folder of the version published last; none if there is none."""
        published = list_folders(self.spark, self.markers)
        return os.path.join(self.folders, max(published)) if published else None

    def begin(self) -> str:
        """A folder for the next version, which sorts after all published ones."""
        last = max(list_folders(self.spark, self.markers), default="0")
        return os.path.join(self.folders, f"{int(last.split('-')[0]) + 1:08d}-{uuid.uuid4().hex[:12]}")

    def publish(self, folder: str) -> None:
        """Show ``folder`` to readers if every table in it is complete."""
        tables = list_folders(self.spark, folder)
        partial = [t for t in tables if not layer_complete(self.spark, os.path.join(folder, t))]
        if partial or not tables:
            raise RuntimeError(f"not published: {folder} lacks complete tables {partial}")
        make_folder(self.spark, os.path.join(self.markers, os.path.basename(folder)))

    def read(self, table: str) -> DataFrame:
        """A table of the current version."""
        return self.spark.read.parquet(os.path.join(self.current(), table))
