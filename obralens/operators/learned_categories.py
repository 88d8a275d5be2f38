"""Problem categories learnt from the texts that keyword rules label.

Every word counts in how many labelled texts of each category it occurs. A text
gets the category whose wording explains its words best (naive Bayes), so texts
without any keyword are categorised too, however rare they are. Spark counts and
joins words; no text leaves its task but as words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obralens import preset
from obralens.functions.text import rule_label

#: Sums of logarithms are exact in this unit, in whatever order they are added.
UNIT = 2 ** 20


def words_of(text: Column) -> Column:
    """Runs of letters in lower case, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}++"), F.lit(0))


def learn_categories(df: DataFrame, text: str = "ULT_PROBLEMA", rules: Sequence[tuple[str, Sequence[str]]] = preset.PROBLEM_RULES,
                     fallback: str = preset.FALLBACK_CATEGORY) -> DataFrame:
    """One row per distinct non-null text: the text, its number of rows ``n``,
    ``CATEGORIA_REGLA`` (its first matching rule, or null) and
    ``CATEGORIA_APRENDIDA``, the learnt category.

    Words that contain a keyword of the rules neither teach nor answer. Texts
    that differ only in case are one text here, and a text's own label takes no
    part in its answer. ``fallback`` stands where nothing was learnt about any
    word of a text. Ties go to the earlier rule.
    """
    labels = [label for label, _ in rules]
    own = lambda i: F.when(F.col("label") == labels[i], 1).otherwise(0)

    counted = df.where(F.col(text).isNotNull()).groupBy(text).agg(F.count(F.lit(1)).alias("n")).withColumn("id", F.md5(F.lower(text).cast("binary")))
    spoken = counted.select("id", F.lower(text).alias("spoken")).distinct().withColumn("label", rule_label("spoken", rules))
    words = spoken.select("id", "label", F.explode(F.array_distinct(words_of(F.col("spoken")))).alias("word")).where(rule_label("word", rules).isNull())

    per_word = words.where("label is not null").groupBy("word").agg(*[F.sum(own(i)).alias(f"with{i}") for i in range(len(labels))])
    # One row.
    sizes = spoken.agg(*[F.coalesce(F.sum(own(i)), F.lit(0)).alias(f"size{i}") for i in range(len(labels))])
    others = [F.col(f"with{i}") - own(i) for i in range(len(labels))]
    odds = [F.round(F.log((others[i] + 1) / (F.col(f"size{i}") - own(i) + 2)) * UNIT).cast("long").alias(f"odds{i}") for i in range(len(labels))]
    known = words.join(per_word, "word").crossJoin(F.broadcast(sizes)).where(sum(others) > 0)
    scored = known.select("id", *odds).groupBy("id").agg(*[F.sum(f"odds{i}").alias(f"odds{i}") for i in range(len(labels))])
    best = F.array_max(F.array(*[F.struct(F.col(f"odds{i}").alias("odds"), F.lit(-i).alias("order"), F.lit(label).alias("label")) for i, label in enumerate(labels)]))["label"]
    return counted.join(scored.select("id", best.alias("learnt")), "id", "left").select(
        text, F.col("n").cast("long").alias("n"), rule_label(text, rules).alias("CATEGORIA_REGLA"),
        F.coalesce("learnt", F.lit(fallback)).alias("CATEGORIA_APRENDIDA"))
