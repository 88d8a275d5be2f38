"""Prepare a corpus of documents for training a language model.

Each stage takes the session, the documents that the stage before it kept and
the folder of stored tables, and works on all of these documents. Between
stages they are stored as Parquet, which cuts lineage and lets a lost executor
cost one stage at most. The last stage returns packed token windows.

Documents may lack a ``doc_id`` or share one. From the second stage on each has
a ``doc_key`` of its own, by which it is judged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obralens.llm import decontamination, language_id, minhash, packing, suffix_dedup
from obralens.llm.jobs import table
from obralens.sources.layers import materialize, new_run_dir


def with_keys(docs: DataFrame) -> DataFrame:
    """One row per ``doc_id`` and text, with a ``doc_key`` in order of both.
    Keys depend on how rows are dealt: store them before use."""
    dealt = docs.withColumn("_text", F.md5(F.col("text").cast("binary"))).repartitionByRange(F.col("doc_id").asc_nulls_last(), "_text")
    ordered = dealt.dropDuplicates(["doc_id", "_text"]).sortWithinPartitions(F.col("doc_id").asc_nulls_last(), "_text")
    return ordered.withColumn("doc_key", F.monotonically_increasing_id()).drop("_text")


def by_key(docs: DataFrame, operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``operator`` leaves of ``docs`` if it takes ``doc_key`` for their ``doc_id``."""
    left = operator(docs.withColumnRenamed("doc_id", "_given").withColumnRenamed("doc_key", "doc_id"))
    return left.withColumnRenamed("doc_id", "doc_key").withColumnRenamed("_given", "doc_id")


def with_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents written in some language, and label those without a label
    by what the others teach."""
    return language_id.drop_unknown(docs, language_id.train(docs))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares its wording."""
    keyed = materialize(with_keys(docs), f"{new_run_dir(spark, 'keys')}/documents")
    return by_key(keyed, minhash.drop_near_duplicates)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occur earlier in the corpus."""
    return by_key(docs, suffix_dedup.cut_repeats)


def without_benchmark_questions(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that would give benchmark questions away."""
    return by_key(docs, lambda d: decontamination.drop_questions(d, table(spark, folder, "benchmark")))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token windows, ready for training."""
    return packing.pack_documents(docs, with_ids=True)


STAGES = [
    ("language", with_language),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("benchmark_questions", without_benchmark_questions),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored documents."""
    run_dir = new_run_dir(spark, "corpus")
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"{run_dir}/{name}")
    return docs
