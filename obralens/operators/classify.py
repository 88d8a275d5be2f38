"""Problem-text classification: keyword rules first, then semantic similarity
to one anchor sentence per category for the most frequent leftovers.

Plan shape: the rules are plain JVM string functions over every row. Only
the k most frequent distinct unlabelled texts (a bounded set) reach the
encoder, which runs on executors in an Arrow-batched pandas UDF. Their labels
come back through a broadcast join whose size is bounded by k.
"""

from __future__ import annotations

import hashlib
import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from obralens import preset
from obralens.functions.text import rule_label
from obralens.shipping import ship_by_value

ship_by_value(__name__)



class HashedNgramEncoder:
    """Deterministic lexical sentence encoder.

    Lower-cases, removes accents and maps character n-grams and words into a
    fixed number of signed hash buckets, then L2-normalises. It needs no
    model files, so it runs anywhere; it captures spelling overlap, not
    meaning. Any object with ``encode(list[str]) -> ndarray`` and ``dim`` can
    replace it (for example a sentence-embedding model loaded per task).
    """

    def __init__(self, dim: int = 256, ngram: int = 4):
        self.dim = dim
        self.ngram = ngram

    @staticmethod
    def _normalise(text: str) -> str:
        folded = unicodedata.normalize("NFKD", text.lower())
        return "".join(ch for ch in folded if not unicodedata.combining(ch))

    def _features(self, text: str) -> list[str]:
        t = " ".join(self._normalise(text).split())
        padded = f" {t} "
        grams = [padded[i:i + self.ngram] for i in range(max(1, len(padded) - self.ngram + 1))]
        words = ["w:" + w.strip(".,;:()\"'") for w in t.split()]
        return grams + words

    def encode(self, texts: Sequence[str]) -> np.ndarray:
        out = np.zeros((len(texts), self.dim), dtype=np.float32)
        for row, text in enumerate(texts):
            if text is None:
                continue
            for feat in self._features(text):
                h = int.from_bytes(hashlib.md5(feat.encode("utf-8")).digest()[:8], "little")
                sign = 1.0 if (h >> 63) & 1 == 0 else -1.0
                out[row, h % self.dim] += sign
        norms = np.linalg.norm(out, axis=1, keepdims=True)
        np.divide(out, norms, out=out, where=norms > 0)
        return out


def classify_by_rules(df: DataFrame, text: str = "ULT_PROBLEMA",
                      rules: Sequence[tuple[str, Sequence[str]]] = preset.PROBLEM_RULES,
                      out: str = "CATEGORIA_REGLA") -> DataFrame:
    """Label each text with the first rule it matches; null otherwise."""
    return df.withColumn(out, rule_label(text, rules))


def top_unclassified_texts(df: DataFrame, text: str = "ULT_PROBLEMA",
                           rules: Sequence[tuple[str, Sequence[str]]] = preset.PROBLEM_RULES,
                           k: int = preset.SEMANTIC_TOP_K) -> DataFrame:
    """The k most frequent distinct non-null texts no rule labels, ties by
    text (code point order). Output: text, n, rank.

    The count is a hash aggregate with map-side combine, and the top-k keeps
    only k rows per partition before its single merge.
    """
    cand = df.where(F.col(text).isNotNull() & rule_label(text, rules).isNull())
    counts = cand.groupBy(text).agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc(text)).limit(k)
    w = _rank_window("n", text)
    return top.withColumn("rank", F.row_number().over(w).cast("long"))


def _rank_window(n: str, text: str):
    from pyspark.sql import Window
    # The input is already cut to k rows, so one partition is bounded by k.
    return Window.orderBy(F.desc(n), F.asc(text))


def embedding_udf(encoder):
    """Arrow-batched pandas UDF mapping a text column to array<float>."""

    @F.pandas_udf(ArrayType(FloatType()))
    def embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            vecs = encoder.encode([None if t is None else str(t) for t in texts])
            yield pd.Series(list(vecs))

    return embed


def embed_texts(df: DataFrame, text: str, encoder=None, out: str = "embedding") -> DataFrame:
    """Add one vector per row, computed on executors by ``encoder``."""
    encoder = encoder or HashedNgramEncoder()
    return df.withColumn(out, embedding_udf(encoder)(F.col(text)))


def nearest_anchor_udf(anchors: Sequence[tuple[str, Sequence[float]]]):
    """Arrow-batched UDF from a vector column to (label, similarity)."""
    labels = np.array([str(label) for label, _ in anchors], dtype=object)
    matrix = np.array([a for _, a in anchors], dtype=np.float64)
    with np.errstate(invalid="ignore", divide="ignore"):
        matrix = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

    @F.pandas_udf("label string, similarity double")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for vectors in batches:
            out = pd.DataFrame({"label": pd.Series(None, vectors.index, object), "similarity": pd.Series(np.nan, vectors.index, float)})
            rows = [i for i, v in enumerate(vectors) if v is not None and len(v) == matrix.shape[1]]
            if rows:
                values = np.array([np.asarray(vectors.iloc[i], dtype=np.float64) for i in rows])
                norms = np.linalg.norm(values, axis=1)
                valid = np.isfinite(norms) & (norms > 0)
                rows, values = np.array(rows)[valid], values[valid] / norms[valid, None]
                similar = np.nan_to_num(values @ matrix.T, nan=-np.inf)
                best = similar.max(axis=1, initial=-np.inf)
                # equal up to rounding: the earlier anchor
                first = (similar >= best[:, None] - 1e-14).argmax(axis=1)
                found = np.isfinite(best)
                out.iloc[rows[found], 0] = labels[first[found]]
                out.iloc[rows[found], 1] = best[found]
            yield out

    return nearest


def nearest_anchor(df: DataFrame, vec: str, anchors: Sequence[tuple[str, Sequence[float]]],
                   label_out: str = "anchor_label", sim_out: str = "similarity",
                   min_similarity: float | None = None) -> DataFrame:
    """Label of the most cosine-similar anchor; ties go to the earlier anchor.

    ``anchors`` holds one (label, vector) per category, all of one length, and
    travels with the tasks as a matrix. A null vector, an all-zero vector, a
    vector with a null element or of another length gets null label and
    similarity. With ``min_similarity``, weaker matches get a null label.
    """
    if not anchors:
        return df.withColumn(label_out, F.lit(None).cast("string")).withColumn(sim_out, F.lit(None).cast("double"))
    found = df.withColumn("__best", nearest_anchor_udf(anchors)(F.col(vec)))
    similarity = F.when(F.col("__best.label").isNotNull(), F.col("__best.similarity"))
    label = F.col("__best.label")
    if min_similarity is not None:
        label = F.when(similarity >= F.lit(min_similarity), label)
    return found.withColumn(label_out, label).withColumn(sim_out, similarity).drop("__best")


def anchor_vectors(anchors: Sequence[tuple[str, str]], encoder) -> list[tuple[str, list[float]]]:
    """Encode the (label, sentence) anchors once; they are a short fixed list
    of parameters, not data."""
    vecs = encoder.encode([s for _, s in anchors])
    return [(label, [float(x) for x in vecs[i]]) for i, (label, _) in enumerate(anchors)]


def semantic_labels(df: DataFrame, text: str = "ULT_PROBLEMA", rules: Sequence[tuple[str, Sequence[str]]] = preset.PROBLEM_RULES,
                    anchors: Sequence[tuple[str, str]] = preset.PROBLEM_ANCHORS, k: int = preset.SEMANTIC_TOP_K, encoder=None,
                    min_similarity: float | None = None) -> DataFrame:
    """The nearest anchor's ``label`` for the k most frequent texts that no rule labels."""
    encoder = encoder or HashedNgramEncoder()
    top = top_unclassified_texts(df, text, rules, k).select(text)
    vectors = embed_texts(top, text, encoder, "__vec")
    return nearest_anchor(vectors, "__vec", anchor_vectors(anchors, encoder), "label", "__sim", min_similarity=min_similarity).select(text, "label")


def with_category(df: DataFrame, labels: DataFrame, text: str = "ULT_PROBLEMA", out: str = "CATEGORIA_PROBLEMA",
                  rules: Sequence[tuple[str, Sequence[str]]] = preset.PROBLEM_RULES, fallback: str = preset.FALLBACK_CATEGORY) -> DataFrame:
    """Rule label, else the text's label in ``labels`` (``semantic_labels``), else ``fallback``."""
    # Bounded by k rows, so the broadcast size is proven.
    lookup = F.broadcast(labels.select(F.col(text).alias("__text"), F.col("label").alias("__sem")))
    joined = df.join(lookup, F.col(text) == F.col("__text"), "left")
    return joined.withColumn(out, F.coalesce(rule_label(text, rules), F.col("__sem"), F.lit(fallback))).drop("__text", "__sem")


def classify_hybrid(df: DataFrame, text: str = "ULT_PROBLEMA", out: str = "CATEGORIA_PROBLEMA",
                    rules: Sequence[tuple[str, Sequence[str]]] = preset.PROBLEM_RULES,
                    anchors: Sequence[tuple[str, str]] = preset.PROBLEM_ANCHORS,
                    k: int = preset.SEMANTIC_TOP_K, encoder=None,
                    fallback: str = preset.FALLBACK_CATEGORY,
                    min_similarity: float | None = None) -> DataFrame:
    """Rule label, else the nearest anchor's label for the k most frequent
    unlabelled texts, else ``fallback`` (null text included).

    Equal texts always get equal labels.
    """
    return with_category(df, semantic_labels(df, text, rules, anchors, k, encoder, min_similarity), text, out, rules, fallback)
