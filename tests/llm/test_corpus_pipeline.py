"""The corpus stages on documents without a doc_id of their own."""

import corpus_pipeline
from obralens.sources.layers import new_run_dir


def test_documents_without_their_own_id_are_judged(spark):
    # Made-up texts of invented words.
    text = lambda letter, n=60: " ".join(f"{letter}{chr(97 + i % 26)}{chr(97 + i * 7 % 26)}{chr(97 + i // 26)}o" for i in range(n))
    question = text("q", 20)
    rows = [(7, text("a")), (7, text("a")), (None, text("a")), (9, text("a")), (7, text("b")), (None, text("c")), (None, text("c")),
            (None, f"{text('d')} {question}"), (3, text("e")), (None, None)]
    folder = new_run_dir(spark, "test")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    for _, stage in corpus_pipeline.STAGES[1:4]:
        docs = stage(spark, docs, folder)
    left = [(r.doc_id, r.text and r.text[0]) for r in docs.collect()]
    assert sorted(left, key=str) == sorted([(7, "a"), (7, "b"), (None, "c"), (3, "e"), (None, None)], key=str)
