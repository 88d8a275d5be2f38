"""Hard negatives: rows of another label that score nearly as high as a positive.

Scores are exact inner products of integers. The components of several
candidates are made non-negative and laid side by side in the bits of one wide
integer, so each multiplication with an anchor's component serves all of them;
sums never spill into the neighbouring field.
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

#: Doubles hold integers of this many bits exactly, and multiply fastest.
EXACT_BITS = 53
#: Candidates in one integer when their sums need longer ones.
LONG_FIELDS = 8
#: Marks the lack of a positive.
NONE = np.iinfo(np.int64).min


def packed_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Every anchor's inner product with every candidate (rows of integers)."""
    low_a, low_c = int(anchors.min()), int(candidates.min())
    top_a, top_c = int(anchors.max()) - low_a, int(candidates.max()) - low_c
    width = anchors.shape[1]
    bits = max(top_a, top_c, width * top_a * top_c, 1).bit_length()
    fields, kind, whole = (EXACT_BITS // bits, np.float64, np.int64) if bits <= EXACT_BITS else (LONG_FIELDS, object, object)
    a = anchors.astype(whole) - low_a
    c = candidates.astype(whole) - low_c
    padded = np.concatenate([c, np.zeros((-len(c) % fields, width), whole)])
    wide = sum(padded[i::fields] * (1 << bits * i) for i in range(fields))
    products = (a.astype(kind) @ wide.T.astype(kind)).astype(whole)
    scores = np.empty((len(a), len(padded)), whole)
    for i in range(fields):
        scores[:, i::fields] = (products >> bits * i) & ((1 << bits) - 1)
    # What making both sides non-negative has added:
    scores = scores[:, :len(c)] + (low_c * a.sum(axis=1)[:, None] + low_a * c.sum(axis=1)[None, :] + width * low_a * low_c)
    return scores.astype(np.int64)


def best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``k`` highest allowed scores, ties to earlier columns."""
    n = scores.shape[1]
    least = int(scores.min())
    if (int(scores.max()) - least + 1) * n < 2 ** 63:
        keys = np.where(allowed, (scores - least) * n + np.arange(n - 1, -1, -1), -1)
        top = np.argpartition(keys, max(n - k, 0), axis=1)[:, max(n - k, 0):]
    else:
        top = np.lexsort((np.broadcast_to(~scores, scores.shape), ~allowed), axis=1)[:, :k]
    rows, places = np.nonzero(np.take_along_axis(allowed, top, 1))
    return rows, top[rows, places]


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (id, label, vector, bounds) to one row of matrices per batch and vector length."""
    for batch in batches:
        ids, labels = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        vectors, bounds = batch.column(2), batch.column(3)
        lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
        for width in np.unique(lengths):
            rows = np.nonzero(lengths == width)[0]
            rows = rows[np.argsort(ids[rows], kind="stable")]
            matrix = lambda column, rows=rows: column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.int64).tobytes()
            yield pa.RecordBatch.from_pydict({"width": pa.array([width], pa.int32()), "ids": [ids[rows].astype(np.int64).tobytes()], "labels": [labels[rows].astype(np.int64).tobytes()],
                                              "matrix": [matrix(vectors)], "bounds": [matrix(bounds)]})


PACKED = "width int, ids binary, labels binary, matrix binary, bounds binary"


def _score(batches: Iterable[pa.RecordBatch], k: int, percent: int | None) -> Iterator[pa.RecordBatch]:
    """The best candidates of a block for each anchor: of its own label if
    ``percent`` is None, else of other labels and for each of its bounds."""
    for batch in batches:
        for row in batch.to_pylist():
            read = lambda name, row=row: np.frombuffer(row[name], np.int64)
            ids, anchor_ids = read("ids"), read("anchor_ids")
            scores = packed_products(read("anchor_matrix").reshape(len(anchor_ids), -1), read("matrix").reshape(len(ids), -1))
            alike = read("anchor_labels")[:, None] == read("labels")[None, :]
            if percent is None:
                turns = [(np.full(len(anchor_ids), NONE), alike & (anchor_ids[:, None] != ids[None, :]))]
            else:
                bounds = read("anchor_bounds").reshape(len(anchor_ids), -1)
                least = np.array([[-(-percent * b // 100) for b in r] for r in bounds.tolist()], dtype=object)
                least = np.where(bounds == NONE, 0, least).astype(np.int64)
                turns = [(b, ~alike & (b != NONE)[:, None] & (scores <= b[:, None]) & (scores >= low[:, None])) for b, low in zip(bounds.T, least.T, strict=True)]
            for bound, allowed in turns:
                a, c = best(scores, allowed, k)
                yield pa.RecordBatch.from_pydict({"anchor_id": anchor_ids[a], "bound": bound[a], "vec_id": ids[c], "score": scores[a, c]})


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
                   block_rows: int = 8192, anchor_rows: int = 512) -> DataFrame:
    """Hard negatives among ``vectors`` (``vec_id``, ``label``, and ``vector`` of
    integers) for the rows that ``anchors``, a condition on ``vec_id``, selects.

    An anchor's positives are the ``positives`` other rows of its label with the
    highest inner product. For each, the result holds the ``negatives`` highest
    rows of other labels that score at most as high as the positive and at least
    ``percent`` per cent of it: ``anchor_id``, ``positive_id``, ``rank`` (from
    1), ``negative_id``, ``positive_score``, ``negative_score``. Ties go to the
    smaller id. Fewer candidates give fewer rows.

    Rows with a null id, label or vector or an empty vector take no part; of
    rows that share an id, the one with the least label and vector counts.
    Vectors only meet those of their own length. Scores must fit into 64 bits.

    A task scores a group of anchors against a block of candidates and returns
    at most ``positives`` times ``negatives`` rows an anchor.
    """
    spark = vectors.sparkSession
    run_dir = new_run_dir(spark, "negatives")
    valid = vectors.where("vec_id is not null and label is not null and size(vector) > 0").select("vec_id", F.struct(F.col("label").cast("long").alias("label"), "vector").alias("row"))

    def rows_of(chosen: DataFrame) -> DataFrame:
        return chosen.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.label", "row.vector")

    def packed(rows: DataFrame, size: int, name: str) -> DataFrame:
        with small_batches(spark, size):
            return materialize(rows.mapInArrow(_pack, PACKED), f"{run_dir}/{name}")

    def scored(blocks: DataFrame, groups: DataFrame, k: int, limit: int | None, name: str) -> DataFrame:
        named = groups.select("width", *[F.col(c).alias(f"anchor_{c}") for c in ("ids", "labels", "matrix", "bounds")])
        pairs = blocks.crossJoin(named.withColumnRenamed("width", "anchor_width")).where("width = anchor_width")
        with small_batches(spark, 4):
            found = materialize(pairs.mapInArrow(lambda b: _score(b, k, limit), "anchor_id long, bound long, vec_id long, score long"), f"{run_dir}/{name}")
        order = Window.partitionBy("anchor_id", "bound").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    no_bounds = F.array().cast("array<long>").alias("bounds")
    blocks = packed(rows_of(valid).select("*", no_bounds), block_rows, "blocks")
    chosen = materialize(rows_of(valid.where(anchors)), f"{run_dir}/anchors")
    likes = materialize(scored(blocks, packed(chosen.select("*", no_bounds), anchor_rows, "groups"), positives, None, "alike")
                        .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), f"{run_dir}/positives")

    bounds = likes.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("found"))
    padded = F.concat("found", F.array_repeat(F.lit(int(NONE)), F.lit(positives) - F.size("found"))).alias("bounds")
    groups = packed(chosen.join(bounds, "vec_id").select("vec_id", "label", "vector", padded), anchor_rows, "bounded")
    unlike = scored(blocks, groups, negatives, percent, "unlike").select(
        "anchor_id", F.col("bound").alias("positive_score"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return likes.join(unlike, ["anchor_id", "positive_score"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


ship_by_value(__name__)
