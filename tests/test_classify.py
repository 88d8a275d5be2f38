"""Problem-text classification on made-up problem reports."""

import numpy as np

from obralens import preset
from obralens.operators import classify


def test_encoder_is_deterministic_and_normalised():
    enc = classify.HashedNgramEncoder(dim=64)
    a = enc.encode(["Falta de presupuesto", "Falta de presupuesto", "", None])
    assert np.allclose(a[0], a[1])
    assert abs(np.linalg.norm(a[0]) - 1.0) < 1e-5
    assert not a[3].any()


def test_encoder_folds_accents():
    enc = classify.HashedNgramEncoder(dim=128)
    v = enc.encode(["expediente técnico", "expediente tecnico"])
    assert np.allclose(v[0], v[1])


def test_nearest_anchor_ties_invalid_and_self(spark):
    anchors = [("A", [1.0, 0.0]), ("B", [0.0, 1.0]), ("C", [1.0, 0.0])]
    df = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 2.0]), (3, [1.0, 1.0]), (4, None), (5, [0.0, 0.0]),
                                (6, [1.0, 0.0, 0.0])], "id long, v array<float>")
    got = {r.id: (r.anchor_label, None if r.similarity is None else round(r.similarity, 6))
           for r in classify.nearest_anchor(df, "v", anchors).collect()}
    assert got[1] == ("A", 1.0) and got[2] == ("B", 1.0) and got[3][0] == "A"
    assert got[4] == (None, None) and got[5] == (None, None) and got[6] == (None, None)


def test_hybrid_rules_first_then_semantic_top_k_then_fallback(spark):
    # Made-up problem texts.
    rows = [(1, "huelga de la comunidad"), (2, None), (3, "retraso en obra"), (4, "retraso en obra"),
            (5, "texto unico raro"), (6, "Retraso en obra"), (7, "")]
    df = spark.createDataFrame(rows, "src_line long, ULT_PROBLEMA string")
    out = {r.src_line: r.CATEGORIA_PROBLEMA for r in classify.classify_hybrid(df, k=2).collect()}
    assert out[1] == "SOCIAL"
    assert out[2] == "OTRO"
    labels = {lab for lab, _ in preset.PROBLEM_ANCHORS}
    assert out[3] in labels and out[3] == out[4]
    # Only the two most frequent unlabelled texts reach the encoder.
    top = {r.ULT_PROBLEMA for r in classify.top_unclassified_texts(df, k=2).collect()}
    assert top == {"retraso en obra", ""}
    assert out[5] == "OTRO" and out[6] == "OTRO" and out[7] in labels


def test_top_unclassified_ranks_by_count_then_text(spark):
    rows = [("b",), ("a",), ("b",), ("a",), ("c",), ("pago",), (None,)]
    df = spark.createDataFrame(rows, "ULT_PROBLEMA string")
    got = [(r.ULT_PROBLEMA, r.n, r.rank) for r in classify.top_unclassified_texts(df, k=10).orderBy("rank").collect()]
    assert got == [("a", 2, 1), ("b", 2, 2), ("c", 1, 3)]


def test_only_the_encoder_runs_in_python(spark):
    df = spark.createDataFrame([(1, "x")], "src_line long, ULT_PROBLEMA string")
    plan = classify.classify_by_rules(df)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
