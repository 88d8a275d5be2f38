"""Exact top-k search by inner product, pruning block by block.

Vectors are held in blocks of neighbouring rows. A block knows the largest and
smallest value of each component, hence for any query a score that none of its
vectors exceeds. Each query takes the blocks in order of that bound and stops
when the bound falls below its k-th best score so far.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obralens.llm.steps import small_batches
from obralens.shipping import ship_by_value
from obralens.sources.layers import materialize, new_run_dir

PACKED = "width int, ids binary, matrix binary"


def _pack(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """Rows (id, integer vector) to groups of equal width: ids and a matrix."""
    held: dict[int, tuple[list, list]] = {}

    def group(width: int) -> pa.RecordBatch:
        ids, parts = held.pop(width)
        return pa.RecordBatch.from_pylist([{"width": width, "ids": np.array(ids, np.int64).tobytes(), "matrix": np.array(parts, np.int64).tobytes()}],
                                          pa.schema([("width", pa.int32()), ("ids", pa.binary()), ("matrix", pa.binary())]))

    for batch in batches:
        for i, vector in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            ids, parts = held.setdefault(len(vector), ([], []))
            ids.append(i)
            parts.append(vector)
            if len(ids) == rows:
                yield group(len(vector))
    for width in list(held):
        yield group(width)


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact integer product; floating point where it can't round."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64) if most < 2 ** 53 else a @ b.T


def search_blocks(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int, block: int) -> list[tuple]:
    """(query id, vector id, score) of each query's k best vectors, itself left
    out, ties to the smaller id."""
    starts = np.arange(0, len(ids), block)
    most, least = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    positive, negative = np.maximum(queries, 0), np.minimum(queries, 0)
    bounds = _product(positive, most) + _product(negative, least)
    order = np.argsort(-bounds, axis=1)
    best_scores = np.full((len(queries), k), np.iinfo(np.int64).min)
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    found = np.zeros(len(queries), np.int64)
    active = np.arange(len(queries))
    for turn in range(len(starts)):
        chosen = order[active, turn]
        go_on = (found[active] < k) | (bounds[active, chosen] >= best_scores[active, -1])
        active, chosen = active[go_on], chosen[go_on]
        if not len(active):
            break
        for b in np.unique(chosen):
            q = active[chosen == b]
            rows = slice(starts[b], starts[b] + block)
            scores = _product(queries[q], vectors[rows])
            own = query_ids[q][:, None] == ids[rows][None, :]
            scores[own] = np.iinfo(np.int64).min
            found[q] += (~own).sum(axis=1)
            all_scores = np.concatenate([best_scores[q], scores], axis=1)
            all_ids = np.concatenate([best_ids[q], np.where(own, np.iinfo(np.int64).max, ids[rows][None, :])], axis=1)
            top = np.lexsort((all_ids, ~all_scores), axis=1)[:, :k]
            best_scores[q] = np.take_along_axis(all_scores, top, 1)
            best_ids[q] = np.take_along_axis(all_ids, top, 1)
    kept = best_ids < np.iinfo(np.int64).max
    q, _ = np.nonzero(kept)
    return list(zip(query_ids[q].tolist(), best_ids[kept].tolist(), best_scores[kept].tolist(), strict=True))


def _search(batches: Iterable[pa.RecordBatch], k: int, block: int) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
    for batch in batches:
        for row in batch.to_pylist():
            if row["width"] != row["query_width"]:
                continue
            as_matrix = lambda x, width=row["width"]: np.frombuffer(x, np.int64).reshape(-1, width)
            found = search_blocks(as_matrix(row["queries"]), np.frombuffer(row["query_ids"], np.int64), as_matrix(row["matrix"]), np.frombuffer(row["ids"], np.int64), k, block)
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in found], pa.int64()) for i in range(3)], schema=schema)


def integer_vector(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component, as integers; null if the vector
    is null or empty or a component is null or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale)))))


def top_k(vectors: DataFrame, queries: DataFrame, k: int, shard_rows: int = 8192, query_rows: int = 1024, block: int = 512) -> DataFrame:
    """The ``k`` best rows of ``vectors`` for each row of ``queries``.

    Both hold ``vec_id`` and ``vector`` (integers). Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``, the inner product; ties go to
    the smaller id, the query's own id is left out. Null vectors take no part,
    and vectors only meet those of their own length. Fewer than ``k`` others
    give fewer rows. A repeated query is answered once, by its smallest vector; a
    repeated vector is a candidate each time.

    A task scores a group of queries against a shard of blocks; each shard
    returns at most ``k`` rows a query, merged by a ranking that cuts before it
    shuffles.
    """
    spark = vectors.sparkSession
    run_dir = new_run_dir(spark, "topk")

    def packed(rows: DataFrame, size: int, name: str) -> DataFrame:
        valid = rows.select("vec_id", "vector").where("vector is not null and vec_id is not null")
        return materialize(valid.mapInArrow(lambda b: _pack(b, size), PACKED), f"{run_dir}/{name}")

    shards = packed(vectors, shard_rows, "shards")
    once = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    groups = packed(once, query_rows, "queries").select(F.col("width").alias("query_width"), F.col("ids").alias("query_ids"), F.col("matrix").alias("queries"))
    with small_batches(spark, rows=4):
        found = materialize(shards.crossJoin(groups).mapInArrow(lambda b: _search(b, k, block), "query_id long, vec_id long, score long"), f"{run_dir}/found")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


ship_by_value(__name__)
