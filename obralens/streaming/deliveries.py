"""Incremental bronze ingest of CSV deliveries with Structured Streaming.

Deliveries (file id, feed, file name, landing time, body) arrive as rows of
a streaming source, for example new Parquet files in a landing folder. Each
micro-batch is turned into tidy bronze records by the same batch code
(``plans.bronze.tidy_records``). A delivery re-sent with an identical body
is dropped across batches by its (feed, body hash); one that arrives late is
kept like any other.

Each micro-batch writes its records to its own folder ``batch=<id>`` with
overwrite, so a batch replayed after a failure replaces its own output and
the sink stays exactly-once together with the query's checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from obralens.plans.bronze import tidy_records

DELIVERY_SCHEMA = "file_id long, feed string, file_name string, landed_at timestamp_ntz, encoding string, body string"


def read_deliveries(spark: SparkSession, landing: str, max_files_per_trigger: int = 100) -> DataFrame:
    """Stream of delivery rows from Parquet files landing in ``landing``."""
    return (spark.readStream.schema(DELIVERY_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing))


def distinct_stream(deliveries: DataFrame) -> DataFrame:
    """Drop deliveries whose (feed, body) was already seen, however long ago.
    The state is one digest per distinct delivery."""
    return (deliveries.withColumn("body_hash", F.sha2("body", 256))
            .dropDuplicates(["feed", "body_hash"]).drop("body_hash"))


def start_ingest(deliveries: DataFrame, output: str, checkpoint: str,
                 available_now: bool = False) -> StreamingQuery:
    """Start the ingest; records of batch ``b`` land in ``<output>/batch=<b>``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # several branches read it; the stateful step runs once
        try:
            tidy_records(batch).write.mode("overwrite").parquet(os.path.join(output, f"batch={batch_id}"))
        finally:
            batch.unpersist()

    writer = distinct_stream(deliveries).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
