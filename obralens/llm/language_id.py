"""Language identification that allows for several languages in a document.

Each language is a distribution over letter trigrams, counted from labelled
documents. A document is a mixture: expectation-maximisation estimates the
share of each language from how likely its words are under each one. A
language stays in the mixture only if it explains the words better by more
than a penalty for one more language (Bayesian information criterion), so that
stray words don't add languages.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obralens.llm.steps import pieces
from obralens.shipping import ship_by_value

#: Trigrams are counted in this many hash bins.
BINS = 1 << 15

#: At most about so many labelled documents are learnt from, chosen by a hash.
TRAINING_DOCS = 20_000

UNKNOWN = "und"
ROUNDS = 12
#: Words weighed at once, which bounds a task's memory.
WORDS_AT_ONCE = 400_000


@dataclass
class LanguageModel:
    """Log-likelihood of every trigram bin (rows) in every language."""
    languages: list[str]
    log_p: np.ndarray


def _letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of all texts, anything else as 0, and each text's
    first position; texts are parted by zeros."""
    joined = "\0\0" + "\0".join(texts) + "\0\0"
    low = joined.lower()
    if len(low) != len(joined):  # a few capitals have longer lower-case forms
        low = "".join(c if len(c.lower()) != 1 else c.lower() for c in joined)
    codes = np.frombuffer(low.encode("utf-32-le", "surrogatepass"), "<u4")
    starts = 2 + np.cumsum([0, *(len(t) + 1 for t in texts)])[:-1]
    letter = (codes >= 97) & (codes <= 122)
    other = np.nonzero(codes > 127)[0]
    distinct, back = np.unique(codes[other], return_inverse=True)
    letter[other] = np.array([chr(c).isalpha() for c in distinct.tolist()], bool)[back]
    return np.where(letter, codes, 0), starts


def _trigrams(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bins of the trigrams around each letter (a word's edges count), and the
    letters' positions."""
    at = np.nonzero(letters)[0]
    mixed = (letters[at - 1] * np.uint32(0x9E3779B1) + letters[at]) * np.uint32(0x85EBCA6B) + letters[at + 1]
    mixed ^= mixed >> np.uint32(15)
    return (mixed * np.uint32(0xC2B2AE35)) >> np.uint32(32 - BINS.bit_length() + 1), at


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        by_lang: dict[str, list[str]] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            by_lang.setdefault(lang, []).append(text)
        for lang, texts in by_lang.items():
            bins, _ = _trigrams(_letters(texts)[0])
            counts[lang] = counts.get(lang, 0) + np.bincount(bins, minlength=BINS)
    for lang, n in counts.items():
        used = np.nonzero(n)[0]
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(n[used], pa.int64())], names=["lang", "bin", "n"])


def train(labelled: DataFrame, most_docs: int = TRAINING_DOCS) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows with a null in either are left
    out. Of more than ``most_docs`` rows a hash of the text picks about that
    many, whole. The counts collected are at most ``BINS`` a language."""
    known = labelled.select("lang", "text").where("lang is not null and text is not null")
    share = min(1.0, most_docs / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.lit(int(share * 1_000_000)))
    rows = sample.mapInArrow(_count, "lang string, bin int, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    counts = np.full((BINS, len(languages)), 0.1)
    counts[rows["bin"], rows["lang"].map({c: i for i, c in enumerate(languages)}).to_numpy(int)] += rows["n"]
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def _mixture(log_p: np.ndarray, docs: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the ``allowed`` languages and log-likelihood of each document,
    whose words are neighbouring rows of ``log_p``; ``docs`` has first rows."""
    words = np.diff([*docs, len(log_p)])
    best = log_p.max(axis=1, keepdims=True)
    p = np.exp(log_p - best)
    share = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS):
        joint = p * np.repeat(share, words, axis=0)
        total = joint.sum(axis=1, keepdims=True) + 1e-30
        share = np.add.reduceat(joint / total, docs, axis=0) / words[:, None]
        share /= share.sum(axis=1, keepdims=True) + 1e-30
    total = (p * np.repeat(share, words, axis=0)).sum(axis=1) + 1e-30
    return share, np.add.reduceat(np.log(total) + best[:, 0], docs)


def mixtures(texts: list[str], model: LanguageModel) -> np.ndarray:
    """The share of every language in each text; all 0 without letters."""
    shares = np.zeros((len(texts), len(model.languages)), np.float32)
    letters, starts = _letters(texts)
    bins, at = _trigrams(letters)
    if not len(at) or not model.languages:
        return shares
    first = np.nonzero(np.diff(at, prepend=-2) > 1)[0]  # of each word
    doc_of = np.searchsorted(starts, at[first], side="right") - 1
    log_p = np.add.reduceat(model.log_p[bins], first, axis=0)
    docs, rows = np.unique(doc_of, return_index=True)
    words = np.diff([*rows, len(first)])

    # languages join one after another, the best first, while they pay for themselves
    alone = np.add.reduceat(log_p, rows, axis=0)
    full, _ = _mixture(log_p, rows, np.ones((len(docs), len(model.languages)), np.float32))
    rank = np.argsort(-full, axis=1)
    top = alone.argmax(axis=1)
    chosen = np.zeros_like(full)
    chosen[np.arange(len(docs)), top] = 1
    result, fit = chosen.copy(), alone[np.arange(len(docs)), top]
    penalty = np.log(words + 1.0)
    open_docs = np.arange(len(docs))
    for turn in range(len(model.languages)):
        new = rank[open_docs, turn]
        trying = open_docs[(full[open_docs, new] > 0.02)]
        trying = trying[chosen[trying, rank[trying, turn]] == 0]
        if not len(trying):
            continue
        rows_of = np.repeat(np.isin(np.arange(len(docs)), trying), words)
        wider = chosen[trying].copy()
        wider[np.arange(len(trying)), rank[trying, turn]] = 1
        share, better = _mixture(log_p[rows_of], np.cumsum([0, *words[trying]])[:-1], wider)
        gained = better - fit[trying] > penalty[trying]
        kept = trying[gained]
        chosen[kept], result[kept], fit[kept] = wider[gained], share[gained], better[gained]
    shares[docs] = result
    return shares


def _shares(texts: list[str | None], model: LanguageModel) -> Iterator[np.ndarray]:
    """The shares of every language in each text, in groups that fit memory."""
    begin = size = 0
    for i, text in enumerate(texts):
        if size > 6 * WORDS_AT_ONCE:
            yield mixtures([t or "" for t in texts[begin:i]], model)
            begin, size = i, 0
        size += len(text or "")
    yield mixtures([t or "" for t in texts[begin:]], model)


def _predict(batches: Iterable[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shares = np.concatenate(list(_shares(batch.column(1).to_pylist(), model)))
        score = shares.max(axis=1, initial=0)
        best = shares.argmax(axis=1) if model.languages else np.zeros(len(shares), int)
        names = [model.languages[b] if s else UNKNOWN for b, s in zip(best, score, strict=True)]
        present = [[m for m, s in zip(model.languages, row, strict=True) if s] for row in shares]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(names, pa.string()), pa.array(np.minimum(score, 1), pa.float64()), pa.array(present, pa.list_(pa.string()))],
            names=["doc_id", "lang_pred", "score", "languages"])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` (the language with the largest share),
    ``score`` (that share) and ``languages`` (all that the mixture keeps) for
    each of ``docs`` (doc_id, text).

    Null texts and those without letters are ``und`` with score 0, and so is
    every text if nothing was learnt. Repeated rows are answered each.
    """
    return docs.select("doc_id", "text").mapInArrow(lambda b: _predict(b, model), "doc_id long, lang_pred string, score double, languages array<string>")


def _known(batches: Iterable[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        texts = batch.column("text").to_pylist()
        if not model.languages:
            yield batch.filter(pa.array([any(map(str.isalpha, t or "")) for t in texts], pa.bool_()))
            continue
        shares = np.concatenate(list(_shares(texts, model)))
        at = batch.schema.get_field_index("lang")
        if at >= 0:
            found = pa.array([model.languages[b] for b in shares.argmax(axis=1)], batch.schema.field(at).type)
            batch = batch.set_column(at, batch.schema.field(at), pc.coalesce(batch.column(at), found))
        yield batch.filter(pa.array(shares.max(axis=1) > 0))


def drop_unknown(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without texts that have no letters, hence no language. Where
    there is a column ``lang``, its nulls become the language with the largest
    share, unless nothing was learnt. All other columns stay."""
    return docs.mapInArrow(lambda b: _known(b, model), docs.schema)


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, kept from training by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


ship_by_value(__name__)
