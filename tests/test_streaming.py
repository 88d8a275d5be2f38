"""The streaming ingest gives the same records as the batch bronze job."""

import datetime as dt
import os

from obralens.plans.bronze import tidy_records
from obralens.streaming.deliveries import DELIVERY_SCHEMA, read_deliveries, start_ingest

# Made-up deliveries; the third re-sends the first one's body.
BODY = 'CODIGO UNICO,Costo\n"1",5\n2,"7,5"\n'
OTHER = "codigo_unico\n9\n"


def test_stream_matches_batch_and_drops_resent(spark, scratch):
    landing = os.path.join(scratch, "landing")
    rows = [(1, "detalle", "a.csv", dt.datetime(2026, 1, 1), "UTF-8", BODY),
            (2, "cierre", "b.csv", dt.datetime(2026, 1, 2), "UTF-8", OTHER)]
    spark.createDataFrame(rows, DELIVERY_SCHEMA).write.mode("overwrite").parquet(os.path.join(landing, "part1"))
    resent = [(3, "detalle", "a.csv", dt.datetime(2026, 1, 5), "UTF-8", BODY)]
    spark.createDataFrame(resent, DELIVERY_SCHEMA).write.mode("overwrite").parquet(os.path.join(landing, "part2"))
    out, ckpt = os.path.join(scratch, "bronze_stream"), os.path.join(scratch, "bronze_stream_ckpt")
    query = start_ingest(read_deliveries(spark, os.path.join(landing, "*")), out, ckpt, available_now=True)
    query.awaitTermination(300)
    got = spark.read.parquet(out).drop("batch")
    want = tidy_records(spark.createDataFrame(rows + resent, DELIVERY_SCHEMA))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert got.where("file_id = 3").count() == 0
