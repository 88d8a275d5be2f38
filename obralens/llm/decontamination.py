"""Find benchmark questions in a corpus, also with other numbers or names.

Texts are turned into templates: numbers, measuring units and names give way
to typed placeholders, all else is lower-cased without punctuation. Windows of
template words are hashed and joined with those of the benchmark; a Bloom filter
passes on the few documents that may have one, so other texts never leave the
scan. Where windows
match, the placeholders' values are compared: windows count if they are literal
copies or replace each value as most matching windows around them do.

Items that are too short for a window, or have too many placeholders in each,
are looked for as a whole, word for word.

Everything is built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obralens.llm.bloom import bloom_filter
from obralens.llm.steps import free_name, free_shuffles
from obralens.sources.layers import materialize, new_run_dir

#: Template words in a window.
WINDOW = 8
#: A question is found where this share of its windows match in line,
LEAST_SHARE = 0.25
#: or this many in a row, however long it is.
LEAST_RUN = 8
#: Words in a window that must not be placeholders.
LEAST_WORDS = 4

UNITS = ("mm", "cm", "m", "km", "mg", "g", "kg", "t", "ml", "l", "s", "min", "h", "hours", "days", "weeks", "months", "years",
         "miles", "feet", "inches", "pounds", "dollars", "euros", "cents", "percent", "usd", "eur")

_NAME = "\u0001"

#: Letters of scripts that don't part words: Thai, Lao, Burmese, Khmer, Japanese
#: and Chinese. Two count as a word.
_UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
_SENTENCE_END = r"[.!?:;]+[\"'»”’)]*(?=\s|$)|[\n\r。！？：；]+"


def plain_words(text: Column) -> Column:
    """One string of lower-case words, each after a space. Punctuation is
    gone; capitalised words within a sentence (names) are marked."""
    marked = F.regexp_replace(F.coalesce(text, F.lit("")), r"(\p{Ll}[,;:]? )(?=\p{Lu})", "$1" + _NAME)
    bare = F.regexp_replace(F.lower(marked), rf"[^\p{{L}}\p{{M}}\p{{N}}\s{_NAME}]+", "")
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(bare, r"\s+", " ")))


def template(words: Column) -> Column:
    """``plain_words`` with typed placeholders, word for word."""
    named = F.regexp_replace(words, f" {_NAME}[^ ]*", " <name>")
    numbered = F.regexp_replace(named, r" [^ \p{N}]*\p{N}[^ ]*", " <number>")
    return F.regexp_replace(numbered, rf" (?:{'|'.join(UNITS)})(?= |$)", " <unit>")


def _array(words: Column) -> Column:
    return F.split(F.substr(words, F.lit(2)), " ")


def literal_words(text: Column) -> Column:
    """One string of lower-case words between spaces, names unmarked; each
    letter of a script without spaces is a word."""
    parted = F.regexp_replace(F.translate(plain_words(text), _NAME, ""), f"[{_UNSPACED}]", " $0 ")
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(parted, " +", " ")), F.lit(" "))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, not at each mention."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _hashes(words: Column, size: int) -> Column:
    """Hashes of all windows of ``size`` words, in order; null for too few words."""
    windows = F.transform(F.sequence(F.lit(1), F.size(words) - size + 1), lambda i: F.xxhash64(F.slice(words, i, size)))
    return F.when(F.size(words) >= size, windows)


def _windows(words: Column) -> Column:
    return _bound(words, lambda w: _hashes(w, WINDOW))


def _possible(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the documents that may have a window whose
    ``hash`` is wanted: all that have one, and about one other in a thousand."""
    bloom, may_be_wanted = bloom_filter(wanted)
    windows = _windows(_array(template(plain_words(F.col("text")))))
    return docs.where("doc_id is not null").select("doc_id", "text").crossJoin(F.broadcast(bloom)).where(F.exists(windows, may_be_wanted)).select("doc_id", "text")


def find_questions(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which of ``docs`` (doc_id, text) hold a question of ``benchmark``
    (item_id, text).

    Returns one row per pair: ``doc_id``, ``item_id``, ``windows`` (of the
    question, matching in line), ``share`` of the question's windows and ``changed`` (whether
    values were replaced). Null and empty texts match nothing. Questions without
    a window count as one window and are found as whole literal copies; those of
    fewer than LEAST_WORDS words only as a sentence or line of their own, since
    any text may have such words. Repeated questions are found each; a repeated
    doc_id is answered once.
    """
    run_dir = new_run_dir(docs.sparkSession, "questions")
    items = (benchmark.where("item_id is not null").select("item_id", plain_words(F.col("text")).alias("plain")).distinct()
             .select("item_id", _array(F.col("plain")).alias("item_words"), _array(template(F.col("plain"))).alias("template")))
    items = materialize(items, f"{run_dir}/items")
    literal = F.size(F.filter(F.slice("template", F.col("item_at") + 1, WINDOW), lambda w: ~w.startswith("<")))
    questions = (items.select("*", F.posexplode(_windows(F.col("template"))).alias("item_at", "hash"))
                 .where(literal >= LEAST_WORDS).select("item_id", "item_at", "hash"))
    questions = materialize(questions, f"{run_dir}/questions")
    totals = questions.groupBy("item_id").agg(F.count("*").alias("total"))
    wanted = materialize(questions.select("hash").distinct().coalesce(1), f"{run_dir}/wanted")

    with free_shuffles(docs.sparkSession):
        possible = materialize(_possible(docs, wanted), f"{run_dir}/possible")
        words = _array(template(plain_words(F.col("text"))))
        hits = possible.select("doc_id", F.posexplode(_windows(words)).alias("doc_at", "hash")).join(wanted, "hash", "left_semi")
        hits = materialize(hits, f"{run_dir}/hits")
        found = materialize(possible.join(hits.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]), f"{run_dir}/found")

    # windows in line: the same distance between their places in both texts
    lines = (hits.distinct().join(questions, "hash").groupBy("doc_id", "item_id", (F.col("doc_at") - F.col("item_at")).alias("shift"))
             .agg(F.collect_set("item_at").alias("places")))
    doc_words = found.select("doc_id", _array(plain_words(F.col("text"))).alias("doc_words"))
    agreeing = lines.join(items, "item_id").join(doc_words, "doc_id").select("doc_id", "item_id", _agreeing().alias("windows"))
    places = F.array_sort("windows.item_at")
    in_a_row = F.exists(F.zip_with(F.slice(places, LEAST_RUN, F.size(places)), places, lambda last, first: last - first), lambda d: d == LEAST_RUN - 1)
    agreeing = agreeing.select("doc_id", "item_id", F.coalesce(in_a_row, F.lit(False)).alias("run"), F.explode("windows").alias("window"))
    similar = (agreeing.groupBy("doc_id", "item_id").agg(F.size(F.collect_set("window.item_at")).cast("long").alias("windows"), F.max("window.changed").alias("changed"), F.max("run").alias("run")).join(totals, "item_id")
               .select("doc_id", "item_id", "windows", (F.col("windows") / F.col("total")).alias("share"), "changed", "run")
               .where((F.col("share") >= LEAST_SHARE) | F.col("run")).drop("run"))
    whole = benchmark.join(totals, "item_id", "left_anti").where("item_id is not null").select("item_id", literal_words(F.col("text")).alias("item"))
    whole = materialize(whole.where("trim(item) != ''").distinct(), f"{run_dir}/whole")
    return similar if whole.isEmpty() else similar.unionByName(_copies(docs, whole, run_dir))


def _copies(docs: DataFrame, items: DataFrame, run_dir: str) -> DataFrame:
    """``find_questions`` for whole literal copies of ``items`` (item_id, item).
    Documents with an item's first words, 1, 2, 4 or 8, are candidates."""
    words = lambda literal: F.split(F.trim(literal), " ")
    count = F.size(words(F.col("item")))
    size = F.when(count >= 8, 8).when(count >= 4, 4).when(count >= 2, 2).otherwise(1)
    sizes = [r[0] for r in items.select(size).distinct().collect()]
    starts = items.select("item_id", "item", F.xxhash64(F.slice(words(F.col("item")), F.lit(1), size)).alias("hash"))
    nothing = F.array().cast("array<long>")
    hashes = _bound(words(literal_words(F.col("text"))), lambda w: F.array_distinct(F.concat(*[F.coalesce(_hashes(w, n), nothing) for n in sizes])))
    with free_shuffles(docs.sparkSession):
        pairs = docs.where("doc_id is not null").select("doc_id", F.explode(hashes).alias("hash")).join(starts, "hash").select("doc_id", "item_id", "item").distinct()
        pairs = materialize(pairs, f"{run_dir}/candidates")
    unspaced = F.length(F.regexp_replace("item", f"[^{_UNSPACED}]", ""))
    telling = count - unspaced / 2 >= LEAST_WORDS
    text = F.col("text")
    alone = (literal_words(text) == F.col("item")) | F.exists(F.split(text, _SENTENCE_END), lambda part: literal_words(part) == F.col("item"))
    return (docs.select("doc_id", "text").join(pairs, "doc_id").where(F.contains(literal_words(text), F.col("item")) & (telling | alone))
            .select("doc_id", "item_id", F.lit(1).cast("long").alias("windows"), F.lit(1.0).alias("share"), F.lit(False).alias("changed")).distinct())


def _agreeing() -> Column:
    """Place (``item_at``) and ``changed`` of the matching windows in line that
    are literal or give each value the replacement that most of them give it."""
    def values(at: Column) -> Column:
        slots = F.filter(F.sequence(at + 1, at + WINDOW), lambda i: F.element_at("template", i).startswith("<"))
        return F.transform(slots, lambda i: F.struct(
            F.element_at("item_words", i).alias("ours"), F.element_at("doc_words", (i + F.col("shift")).cast("int")).alias("theirs")))

    def usual(seen: Column) -> Column:
        counted = F.transform(F.array_distinct(seen), lambda v: F.struct(
            F.size(F.filter(seen, lambda w: w == v)).alias("times"), v["theirs"].alias("theirs"), v["ours"].alias("ours")))
        most = _bound(counted, lambda c: F.filter(c, lambda v: ~F.exists(c, lambda w: (w["ours"] == v["ours"]) & (w > v))))
        return F.transform(most, lambda v: F.struct(v["ours"].alias("ours"), v["theirs"].alias("theirs")))

    def agreeing(windows: Column, replaced: Column) -> Column:
        kept = F.filter(windows, lambda w: ~w["changed"] | F.forall(w["values"], lambda v: F.array_contains(replaced, v)))
        return F.transform(kept, lambda w: F.struct(w["item_at"].alias("item_at"), w["changed"].alias("changed")))

    windows = F.transform("places", lambda at: _bound(values(at), lambda found: F.struct(
        at.alias("item_at"), found.alias("values"), F.exists(found, lambda v: v["ours"] != v["theirs"]).alias("changed"))))
    return _bound(windows, lambda w: _bound(_bound(F.flatten(w["values"]), usual), lambda replaced: agreeing(w, replaced)))


def drop_questions(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a question; all columns stay."""
    name = free_name(docs, "found")
    found = find_questions(docs, benchmark).select(F.col("doc_id").alias(name)).distinct()
    return docs.join(found, F.col("doc_id") == F.col(name), "left_anti")
