"""Categories and word vectors learnt from texts, and the report on deliveries."""

import datetime as dt
import os
import random

import numpy as np

from obralens import preset
from obralens.operators import classify, learned_categories, word_vectors
from obralens.plans import jobs
from obralens.plans.deliveries import delivery_report
from obralens.sources.layers import new_run_dir


def test_categories_follow_the_wording_of_labelled_texts(spark):
    rules = [("AGUA", ["agua"]), ("VIA", ["carretera", "puente"])]
    texts = ["Tubo roto, agua turbia", "tubo viejo sin AGUA", "Asfalto roto en carretera", "asfalto viejo, puentes", "TUBO ROTO", "tubo roto",
             "asfalto nuevo", "zzz", "", None, "Pozo con agua", "Pozo con agua", "roto"]
    got = {r.t: (r.n, r.CATEGORIA_REGLA, r.CATEGORIA_APRENDIDA) for r in
           learned_categories.learn_categories(spark.createDataFrame([(t,) for t in texts], "t string").repartition(3), "t", rules).collect()}
    assert got["TUBO ROTO"] == got["tubo roto"] == (1, None, "AGUA") and got["asfalto nuevo"] == (1, None, "VIA")
    assert got["zzz"] == got[""] == (1, None, "OTRO") and None not in got
    # nothing else speaks of wells, so the text's own label would be the only teacher
    assert got["Pozo con agua"] == (2, "AGUA", "OTRO")
    assert got["roto"][2] == "VIA"  # once in either category, and VIA has fewer texts


def test_learnt_categories_agree_with_the_rules(spark, data_root):
    rows = jobs.learn_problem_categories(spark, os.path.join(data_root, "sf0.01")).where("CATEGORIA_REGLA is not null").collect()
    assert len(rows) >= 500 and sum(r.CATEGORIA_REGLA == r.CATEGORIA_APRENDIDA for r in rows) >= 0.85 * len(rows)


def test_texts_meet_by_meaning_without_shared_spelling(spark):
    # Made up: two words for each thing, which stand beside the same words but never meet.
    r = random.Random(3)
    things = {("lluvia", "aguacero"): "cielo gris moja techo barro".split(), ("dinero", "fondos"): "banco cuenta cobra deuda cheque".split()}
    texts = [" ".join(r.sample(company, 3) + [r.choice(names)] + r.sample(company, 2)) for _ in range(300) for names, company in things.items()]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    encoder = word_vectors.learn_encoder(frame, "t", new_run_dir(spark, "words"), dim=8)
    anchors = classify.anchor_vectors([("CLIMA", "lluvia"), ("PAGO", "dinero")], encoder)
    asked = spark.createDataFrame([("aguacero",), ("Fondos!",), ("¿aguacero?",), ("lluvi",)], "t string")
    found = classify.nearest_anchor(classify.embed_texts(asked, "t", encoder, "v"), "v", anchors)
    assert [x.anchor_label for x in found.collect()] == ["CLIMA", "PAGO", "CLIMA", "CLIMA"]
    hybrid = classify.classify_hybrid(asked, "t", rules=[("X", ["zzz"])], anchors=[("CLIMA", "lluvia"), ("PAGO", "dinero")], encoder=encoder)
    assert {x.t: x.CATEGORIA_PROBLEMA for x in hybrid.collect()}["Fondos!"] == "PAGO"
    none = word_vectors.learn_encoder(frame.where("false"), "t", new_run_dir(spark, "words"))
    assert np.isfinite(none.encode(["a", None])).all()


def test_delivery_report(spark):
    # Made-up deliveries.
    first = 'codigo unico,x," ""Codigo Unico"""\n1,a,\n,b,2\n  ,c\n3,d,4,5\n1,e,\n'
    files = [(1, "a", 5, first), (2, "a", 3, "Codigo Unico\n1\n9\n"), (3, "a", 6, first), (4, "b", 1, first), (5, "b", 2, "x\n1\n"), (6, "b", 3, "codigo_unico\n"), (7, "b", 3, "")]
    rows = [(i, feed, f"{i}.csv", dt.datetime(2026, 1, day), body) for i, feed, day, body in files]
    got = delivery_report(spark.createDataFrame(rows, "file_id long, feed string, file_name string, landed_at timestamp_ntz, body string"))
    assert {r.file_id: tuple(r)[3:] for r in got.collect()} == {
        1: (None, 5, 1, 1, 1, 3, 2), 2: (None, 2, 0, 0, 0, 2, 2), 3: (1, 5, 1, 1, 1, 3, 0), 4: (None, 5, 1, 1, 1, 3, 3),
        5: (None, 1, 0, 0, 1, 0, 0), 6: (None, 0, 0, 0, 0, 0, 0), 7: (None, 0, 0, 0, 0, 0, 0)}
    assert preset.KEY == "CODIGO_UNICO"
