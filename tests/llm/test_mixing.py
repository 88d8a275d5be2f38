"""Mixing sources: targets, repeats and odd rows."""

import random
import re

from pyspark.sql import functions as F

from obralens.llm import mixing

DOCS = "doc_id long, text string, source string, copy string"


def level_by_hand(sizes, weights):
    """Targets by sharing out the excess until no source is above its cap."""
    total, done = sum(sizes.values()), {}
    while True:
        left = total - sum(done.values())
        open_weight = sum(w for s, w in weights.items() if s not in done)
        share = {s: left * w / open_weight for s, w in weights.items() if s not in done}
        above = [s for s, t in share.items() if t > 3 * sizes[s]]
        if not above:
            return done | share
        done |= {s: 3 * sizes[s] for s in above}


def test_targets_and_repeats(spark):
    r = random.Random(7)
    text = lambda n: r.choice([" ", "\n\t", ""]).join(["", " ".join("wörd" for _ in range(n)), ""])
    docs = [(i, text(r.randint(1, 60)), r.choice(["a", ""] + ["b", "B", "é", "z", None, "\U0001f600"] * 3 + ["big"] * 12), "x") for i in range(3000)]
    docs += [(None, text(9), "big", None), (None, text(8), "big", None), (5, None, "big", None), (6, "", "nothing", None), docs[0], docs[0]]
    frame = spark.createDataFrame(docs, DOCS).repartition(7)
    rows = mixing.plan_copies(frame, (5, 2, 1)).collect()
    count = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    assert sorted((str(x.doc_id), x.size) for x in rows) == sorted((str(d), count(t)) for d, t, _, _ in docs)

    sizes, weights = {}, {}
    for _, t, s, _ in docs:
        sizes[s] = sizes.get(s, 0) + count(t)
    for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or ""))):
        weights[s] = (5, 2, 1)[i % 3]
    want = level_by_hand(sizes, weights)
    assert any(want[s] == 3 * sizes[s] > 0 for s in sizes)
    source = {d: s for d, _, s, _ in docs}
    taken = dict.fromkeys(sizes, 0)
    for x in rows:
        s = "big" if x.doc_id is None else source[x.doc_id]
        if x.doc_id not in (5, 6):  # ids that stand on two different rows
            assert x.source_size == sizes[s] and abs(x.target - want[s]) < 1e-6 * (1 + want[s])
        taken[s] += x.size * x.copies
        assert 0 <= x.copies <= 3
    assert all(abs(taken[s] - want[s]) <= 0.02 * want[s] + 60 for s in sizes)
    assert len({x.copies for x in rows if x.doc_id == docs[0][0]}) == 1

    again = mixing.plan_copies(frame.repartition(3), (5, 2, 1)).select("doc_id", "size", "copies").collect()
    assert sorted(map(str, again)) == sorted(str(x) for x in spark.createDataFrame(rows).select("doc_id", "size", "copies").collect())
    mixed = mixing.mix(frame, (5, 2, 1))
    assert mixed.columns == ["doc_id", "text", "source", "copy"]
    assert mixed.count() == sum(x.copies for x in rows) and mixed.agg(F.max("copy")).first()[0] == 3


def test_nothing_to_mix(spark):
    none = spark.createDataFrame([], DOCS)
    assert mixing.plan_copies(none, (5, 2, 1)).count() == mixing.mix(none, (5, 2, 1)).count() == 0
    blank = spark.createDataFrame([(1, None, None, None), (2, " \n", "a", None)], DOCS)
    assert {(r.size, r.target, r.copies) for r in mixing.plan_copies(blank, (5, 2, 1)).collect()} == {(0, 0.0, 0)}


def test_word_count_of_a_very_long_text(spark):
    long = spark.range(1).select(F.repeat(F.lit("word\x0b"), 2_000_000).alias("t"))
    assert long.select(mixing.word_count(F.col("t"))).first()[0] == 2_000_000
