"""The package's operators over a folder of stored tables.

Each job takes a session and the folder and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obralens.llm import (decontamination, language_id, minhash, mixing, packing, sharding, suffix_dedup, topk_search, url_filter, warc)
from obralens.sources.layers import new_run_dir

#: Sites to take or to leave out; a rule's path is a prefix.
URL_RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))
SHARDS = 24
NEIGHBOURS, SCALE = 10, 1024
#: Weights of the sources in a mix, in order of their names, repeating.
WEIGHTS = (5, 2, 1)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page's address by the allow and block rules."""
    rules = spark.createDataFrame(list(URL_RULES), "rule string, verdict string")
    return url_filter.judge_urls(table(spark, folder, "pages"), rules, "page_id", "url")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find the documents that hold a benchmark question, in whatever guise."""
    return decontamination.find_questions(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives and report what the archives hold."""
    path = os.path.join(new_run_dir(spark, "warc"), "archives")
    warc.write_archives(table(spark, folder, "pages"), path, "page_id", "url", "html")
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return warc.read_archives(spark, path).select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                                                  page("refers_to").alias("refers_to"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in a shard that only its id and the number of
    shards decide."""
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = sharding.assign_shards(table(spark, folder, "documents"), "doc_id", SHARDS, {
        "size": F.octet_length(text).cast("long") + 8, "text_crc32": F.crc32(text.cast("binary"))})
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training windows of 4,096 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = table(spark, folder, "embeddings").select("vec_id", topk_search.integer_vector(F.col("embedding"), SCALE).alias("vector"))
    return topk_search.top_k(vectors, vectors.where("vec_id % 100 = 0"), NEIGHBOURS)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify every document's language with a model learnt from the labels
    of three quarters of them."""
    docs = table(spark, folder, "documents")
    model = language_id.train(docs.where(~language_id.held_out(F.col("doc_id"))))
    found = language_id.identify(docs, model)
    return found.select("doc_id", language_id.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "languages")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report what remains of each document without passages seen before."""
    return suffix_dedup.find_repeats(table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents that largely share their wording."""
    return minhash.near_duplicates(table(spark, folder, "documents"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Say how many words of each document a mix of all sources takes."""
    planned = mixing.plan_copies(table(spark, folder, "documents"), WEIGHTS)
    return planned.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
