"""Hard negatives against a plain search over all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from obralens.llm import hard_negatives as hn

VECTORS = "vec_id long, label int, vector array<long>"


@pytest.mark.parametrize("scale", [1, 3, 150, 10 ** 6, 2 ** 28])
def test_packed_products_are_exact(scale):
    r = np.random.default_rng(scale)
    a, c = (r.integers(-scale, scale // 2 + 1, (n, 17)) for n in (5, 23))
    assert (hn.packed_products(a, c) == a @ c.T).all()
    assert (hn.packed_products(a * 0 + scale, c) == (a * 0 + scale) @ c.T).all()


def test_ties_go_to_earlier_columns():
    scores = np.array([[5, 7, 7, 7, 1], [0, 0, 0, 0, 0]])
    allowed = np.array([[1, 0, 1, 1, 1], [0, 0, 0, 1, 0]], bool)
    for factor in (1, 2 ** 59):
        rows, columns = hn.best(scores * factor, allowed, 3)
        assert sorted(zip(rows.tolist(), columns.tolist(), strict=True)) == [(0, 0), (0, 2), (0, 3), (1, 3)]


def by_hand(rows, is_anchor):
    found = set()
    dot = lambda x, y: sum(a * b for a, b in zip(x, y, strict=True))
    for q, own, x in rows:
        if not is_anchor(q):
            continue
        scored = sorted((-dot(x, y), i, label) for i, label, y in rows if i != q and len(y) == len(x))
        for p, positive, _ in [s for s in scored if s[2] == own][:5]:
            fitting = [(i, -s) for s, i, label in scored if label != own and 80 * -p <= 100 * -s <= 100 * -p]
            found |= {(q, positive, k + 1, i, -p, s) for k, (i, s) in enumerate(fitting[:5])}
    return found


def test_hard_negatives(spark):
    r = np.random.default_rng(1)
    rows = [(i, int(r.integers(4)), r.integers(-4, 9, 6).tolist()) for i in range(400)]
    rows += [(400, 9, [1] * 6), (500, 1, [7, 7]), (501, 1, [6, 7]), (502, 2, [6, 6]), (600, 1, [10 ** 8] * 6), (601, 2, [10 ** 8 - 1] * 6)]
    odd = [(700, None, [1] * 6), (701, 1, None), (702, 1, []), (None, 1, [1] * 6), rows[100], rows[7], (8, 9, [9] * 6)]
    frame = spark.createDataFrame(rows + odd, VECTORS).repartition(6)
    got = hn.hard_negatives(frame, F.col("vec_id") % 100 == 0, block_rows=64, anchor_rows=2).collect()
    want = by_hand(rows, lambda i: i % 100 == 0)
    assert len(got) == len(want) > 50 and {tuple(x) for x in got} == want
    assert hn.hard_negatives(frame.where("vec_id < 0"), F.col("vec_id") % 100 == 0).count() == 0
