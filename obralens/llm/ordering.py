"""Number rows in order when a group may hold any share of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obralens.sources.layers import materialize


def numbered(rows: DataFrame, group: str, order: list[Column], path: str) -> DataFrame:
    """``rows`` with ``at`` (0, 1, 2 ... in ``order`` within each ``group``) and
    ``total``, the group's number of rows.

    Rows are dealt to tasks by ranges of group and order, so a large group is
    sorted by many tasks; each run of rows is then shifted by the sizes of those
    before it. Dealing by ranges reads ``rows`` twice: pass a stored table if
    they are costly. ``group`` must not be null. ``path`` takes a scratch table.
    """
    keys = [F.col(group), *order]
    dealt = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_line", F.monotonically_increasing_id())
    # The upper bits of a line number tell its task.
    stored = materialize(dealt, path).withColumn("_run", F.shiftright("_line", 33))
    runs = stored.groupBy(group, "_run").agg(F.min("_line").alias("_first"), F.count("*").alias("_size"))
    whole = Window.partitionBy(group)
    before = whole.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    shifts = runs.select(group, "_run", (F.col("_first") - F.coalesce(F.sum("_size").over(before), F.lit(0))).alias("_shift"),
                         F.sum("_size").over(whole).alias("total"))
    return stored.join(shifts, [group, "_run"]).withColumn("at", F.col("_line") - F.col("_shift")).drop("_line", "_run", "_shift")
