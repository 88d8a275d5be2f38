"""The manifest against a tree built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from obralens.llm import merkle

sha = lambda *parts: hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """The root, and each leaf's siblings in order."""
    beside, places, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for leaf, at in enumerate(places):
            first = at - at % 3
            beside[leaf] += level[first:at] + level[at + 1:first + 3]
            places[leaf] = at // 3
        level = [sha(*level[i:i + 3]) for i in range(0, len(level), 3)]
    return level[0], beside


def by_hand(rows):
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r: sha(*[field(v) for v in r])
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    grouped = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for s in sources]
    subs = [tree([leaf(r) for r in g]) for g in grouped]
    root, upper = tree([s for s, _ in subs])
    return sorted((str(r[0]), leaf(r), sub, root, sha(*own, *above)) for g, (sub, proofs), above in zip(grouped, subs, upper, strict=True)
                  for r, own in zip(g, proofs, strict=True))


@pytest.mark.parametrize("height", [2, 6])
def test_proofs(spark, monkeypatch, height):
    monkeypatch.setattr(merkle, "HEIGHT", height)
    monkeypatch.setattr(merkle, "BLOCK", 3 ** height)
    rows = [(i * 7 % 1000, "hot", f"té\nxt {i}") for i in range(1000)]
    rows += [(i, s, "t" * i) for s, n in [("a", 1), ("b", 2), ("é", 3), ("", 4), (None, 10), ("Z", 9), ("z", 28)] for i in range(n)]
    rows += [(None, "hot", None), (None, "hot", ""), (3, "hot", "again"), (3, "hot", "again"), (4, "long", "x" * 3_000_000)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    digest = merkle.record_digest(F.col("doc_id"), F.col("source"), F.col("text"))
    got = merkle.prove(frame, "source", "doc_id", digest, {"leaf_size": F.length("text")})
    assert got.columns == ["doc_id", "leaf_size", "leaf", "subroot", "root", "proof"]
    checked = got.select("doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")), merkle.fold(F.col("leaf"), F.col("proof")).alias("folded"),
                         merkle.fold(F.sha2(F.col("leaf").cast("binary"), 256), F.col("proof")).alias("wrong")).collect()
    assert sorted((str(r[0]), *r[1:5]) for r in checked) == by_hand(rows)
    assert all(r.folded == r.root != r.wrong for r in checked)


def test_one_record_and_none(spark):
    one = spark.createDataFrame([(1, None)], "doc_id long, source string")
    row = merkle.prove(one, "source", "doc_id", merkle.record_digest(F.col("source"))).first()
    assert row.leaf == row.subroot == row.root == sha("-") and row.proof == []
    assert merkle.prove(one.where("doc_id > 1"), "source", "doc_id", merkle.record_digest(F.col("source"))).count() == 0
