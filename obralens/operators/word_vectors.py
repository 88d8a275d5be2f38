"""Word vectors learnt from a corpus of short texts.

Words that stand beside the same words get similar vectors, so texts can be
compared by meaning where their spelling has nothing in common. The vectors are
a randomised factorisation of the co-occurrence matrix: random directions are
multiplied by the matrix a few times and made orthogonal in between. Spark counts
the matrix and multiplies its rows; only tables of the vocabulary's size, which is
a parameter, are held at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obralens.operators.classify import HashedNgramEncoder
from obralens.operators.learned_categories import words_of
from obralens.shipping import ship_by_value
from obralens.sources.layers import materialize

ship_by_value(__name__)

#: Neighbours on each side that count as company.
REACH = 4


def cooccurrences(texts: DataFrame, text: str, vocabulary: int) -> DataFrame:
    """``word``, ``other`` and how often they stand within ``REACH`` words, for
    the ``vocabulary`` most frequent words of the distinct texts."""
    spoken = texts.where(F.col(text).isNotNull()).select(words_of(F.col(text)).alias("words")).distinct()
    common = spoken.select(F.explode("words").alias("word")).groupBy("word").count().orderBy(F.desc("count"), "word").limit(vocabulary).select("word")
    pairs = None
    for step in range(1, REACH + 1):
        ahead = F.arrays_zip(F.col("words").alias("word"), F.slice("words", step + 1, 2 ** 30).alias("other"))
        found = spoken.select(F.explode(ahead).alias("pair")).where("pair.other is not null").select("pair.word", "pair.other")
        pairs = found if pairs is None else pairs.unionAll(found)
    counts = pairs.groupBy("word", "other").agg(F.count(F.lit(1)).alias("times"))
    both = counts.unionAll(counts.select(F.col("other").alias("word"), F.col("word").alias("other"), "times"))
    # Bounded by the vocabulary.
    known = both.join(F.broadcast(common), "word").join(F.broadcast(common.withColumnRenamed("word", "other")), "other")
    return known.groupBy("word", "other").agg(F.sum("times").alias("times"))


class WordVectorEncoder:
    """Texts as the weighted mean of their words' vectors; frequent words weigh
    little. Spelling decides only where the words say nothing."""

    def __init__(self, words: Sequence[str], vectors: np.ndarray, weights: np.ndarray, spelling: float = 0.05) -> None:
        self.places = {word: i for i, word in enumerate(words)}
        self.vectors, self.weights = vectors, weights
        self.spelling, self.share = HashedNgramEncoder(), spelling
        self.dim = vectors.shape[1] + self.spelling.dim

    def encode(self, texts: Sequence[str | None]) -> np.ndarray:
        out = np.zeros((len(texts), self.dim), np.float32)
        width = self.vectors.shape[1]
        for row, text in enumerate(texts):
            letters = "".join(c if c.isalpha() else " " for c in (text or "").lower())
            at = [self.places[w] for w in letters.split() if w in self.places]
            if at:
                mean = self.weights[at] @ self.vectors[at]
                out[row, :width] = mean / max(float(np.linalg.norm(mean)), 1e-12)
        out[:, width:] = self.share * self.spelling.encode(texts)
        norms = np.linalg.norm(out, axis=1, keepdims=True)
        return np.divide(out, norms, out=out, where=norms > 0)


def learn_encoder(texts: DataFrame, text: str, scratch: str, dim: int = 64, vocabulary: int = 20_000, rounds: int = 2) -> WordVectorEncoder:
    """An encoder for ``classify_hybrid`` and ``embed_texts``, learnt from the
    distinct non-null texts of a column. ``scratch`` takes the matrix. Without
    texts, only spelling counts."""
    counts = materialize(cooccurrences(texts, text, vocabulary), scratch)
    totals = counts.groupBy("word").agg(F.sum("times").alias("total")).orderBy("word").collect()
    words, sizes = [r.word for r in totals], np.array([r.total for r in totals], float)
    if not words:
        return WordVectorEncoder([], np.zeros((0, dim), np.float32), np.zeros(0))
    places = counts.sparkSession.createDataFrame(list(zip(words, range(len(words)), sizes.tolist(), strict=True)), "word string, place int, total double")
    other = places.select(F.col("word").alias("other"), F.col("place").alias("beside"), F.col("total").alias("other_total"))
    # How much more often two words meet than by chance; one row per word.
    surprise = F.log(F.col("times") * float(sizes.sum()) / (F.col("total") * F.col("other_total")))
    weighted = counts.join(F.broadcast(places), "word").join(F.broadcast(other), "other").withColumn("surprise", surprise).where("surprise > 0")
    matrix = weighted.groupBy("place").agg(F.array_sort(F.collect_list(F.struct("beside", "surprise"))).alias("row"))
    matrix = materialize(matrix.select("place", "row.beside", "row.surprise"), scratch + "-matrix")

    def times(directions: np.ndarray) -> np.ndarray:
        def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                yield pd.DataFrame({"place": rows["place"], "vector": [np.asarray(s) @ directions[b] for b, s in zip(rows["beside"], rows["surprise"], strict=True)]})

        out = np.zeros_like(directions)
        for r in matrix.mapInPandas(multiply, "place int, vector array<double>").collect():
            out[r.place] = r.vector
        return out

    directions = np.random.default_rng(0).standard_normal((len(words), min(dim, len(words))))
    for _ in range(rounds):
        directions = np.linalg.qr(times(directions))[0]
    # Weighted by how much of the matrix each direction carries.
    vectors = times(directions)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    return WordVectorEncoder(words, vectors.astype(np.float32), 1 / (1 + 1000 * sizes / sizes.sum()))
