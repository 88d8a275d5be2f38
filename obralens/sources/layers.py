"""Layer storage: each layer table is one Parquet directory.

Writes always replace (``mode("overwrite")``), so a rerun never appends.
Spark writes a ``_SUCCESS`` marker only after every task has committed, and
``read_layer`` refuses a directory without it, so a job that died halfway is
never read as if it were complete.

Scratch tables (intermediate results reused by several actions) go under the
session's checkpoint directory, the shared folder a cluster names in
``spark.checkpoint.dir``; each run takes a fresh sub-folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from obralens.functions.text import parse_number


class IncompleteLayerError(RuntimeError):
    """Raised when a layer directory lacks the commit marker."""


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def layer_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed table (its ``_SUCCESS`` marker)."""
    p, fs = _hadoop_path(spark, path)
    jvm = spark.sparkContext._jvm
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it doesn't exist."""
    p, fs = _hadoop_path(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(p) if f.isDirectory()] if fs.exists(p) else []


def make_folder(spark: SparkSession, path: str) -> None:
    """Create an empty folder."""
    p, fs = _hadoop_path(spark, path)
    fs.mkdirs(p)


def write_layer(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``df``. Layers are kept, so they are
    compressed more than scratch tables."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)


def write_layers(tables: Mapping[str, DataFrame], parallel: int = 4) -> None:
    """Replace several independent tables (path -> frame) at once.

    Each write is its own Spark job; submitting them from a few threads lets
    the scheduler overlap small jobs instead of running them one by one.
    """
    items = list(tables.items())
    if parallel <= 1 or len(items) <= 1:
        for path, df in items:
            write_layer(df, path)
        return
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        for fut in [pool.submit(write_layer, df, path) for path, df in items]:
            fut.result()


def read_layer(spark: SparkSession, path: str, numeric_cols: Sequence[str] = ()) -> DataFrame:
    """Read a committed layer, converting the listed columns that exist from
    raw text to doubles (plain decimal numbers only, otherwise null)."""
    if not layer_complete(spark, path):
        raise IncompleteLayerError(f"no committed table at {path}")
    df = spark.read.parquet(path)
    present = [c for c in numeric_cols if c in df.columns]
    return df.withColumns({c: parse_number(c) for c in present}) if present else df


def scratch_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, the cluster's shared scratch
    folder. When unset on a local master, a fresh local folder is taken and
    set; on a cluster an unset directory is an error."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    current = conf or (jdir.get() if jdir.isDefined() else None)
    if current:
        if not jdir.isDefined():
            spark.sparkContext.setCheckpointDir(current)
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running on a cluster")
    local = tempfile.mkdtemp(prefix="obralens-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def new_run_dir(spark: SparkSession, name: str = "run") -> str:
    """A fresh, unique folder under the scratch root for one run's tables."""
    return os.path.join(scratch_root(spark), f"obralens-{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back: cuts lineage and
    lets several later actions share one computation."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
