"""A Merkle manifest: one root that proves every record of a data set.

Records of a source form a tree in which three neighbours at a time become
their hash; the sources' roots form another tree above. A block of up to 729
neighbours keeps each level of its tree as one string of hex digits, so parents
are hashes of substrings, and a record's siblings are the substrings beside its
own. The roots of blocks are the leaves of the next round. No task sees more
than a block, however large a source is.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obralens.llm.ordering import numbered
from obralens.sources.layers import materialize, new_run_dir

ARITY = 3
#: Levels in a block.
HEIGHT = 6
BLOCK = ARITY ** HEIGHT
#: Hex digits of a hash.
DIGITS = 64


def record_digest(*values: Column) -> Column:
    """SHA-256 over the values, each as ``-`` if null, else its length in UTF-8
    bytes, a colon and its text."""
    as_text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in as_text]).cast("binary"), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with the siblings of ``proof``."""
    return F.aggregate(proof, leaf, lambda digest, beside: F.sha2(F.concat(beside["before"], digest, beside["after"]).cast("binary"), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 over all siblings of a proof in order."""
    return F.sha2(F.array_join(F.transform(proof, lambda beside: F.concat(beside["before"], beside["after"])), "").cast("binary"), 256)


def _digests(level: Column, first: Column, count: Column | int) -> Column:
    """Some neighbours' digests. Levels are binary, where substrings are found at once."""
    return F.substring(level, (first * DIGITS + 1).cast("int"), (F.lit(count) * DIGITS).cast("int") if isinstance(count, int) else (count * DIGITS).cast("int"))


def _parents(level: Column) -> Column:
    last = (F.ceil(F.octet_length(level) / (ARITY * DIGITS)) - 1).cast("int")
    return F.array_join(F.transform(F.sequence(F.lit(0), last), lambda i: F.sha2(_digests(level, i * ARITY, ARITY), 256)), "").cast("binary")


def _siblings(levels: Column, at: Column) -> Column:
    """The digests before and after the one at ``at``, level by level up to the block's root."""
    def beside(level: Column, height: Column) -> Column:
        own = F.floor(at / F.pow(F.lit(ARITY), height))
        first = own - own % ARITY
        return F.struct(_digests(level, first, own - first).cast("string").alias("before"),
                        _digests(level, own + 1, first + ARITY - 1 - own).cast("string").alias("after"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), beside)


def _prove(nodes: DataFrame, above: Callable[[DataFrame], DataFrame], run_dir: str) -> DataFrame:
    """``tree``, ``at``, ``leaf``, ``value``, ``roots`` and ``proof`` for nodes
    (``tree``, ``at``, ``total``, ``leaf``, ``value``). ``above`` takes the trees'
    roots as nodes and says what they lead to."""
    members = F.array_sort(F.collect_list(F.struct("at", "leaf", "value")))
    blocks = nodes.groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block")).agg(F.first("total").alias("total"), members.alias("members"))
    lowest = F.array_join(F.transform("members", lambda m: m["leaf"]), "").cast("binary")
    # A tree of one block ends at its root; blocks of larger trees are all equally high.
    steps = F.filter(F.array(*[F.lit(ARITY ** h) for h in range(HEIGHT)]), lambda size: size < F.col("total"))
    levels = F.aggregate(steps, F.array(lowest), lambda done, _: F.concat(done, F.array(_parents(F.element_at(done, -1)))))
    blocks = materialize(blocks.withColumn("levels", levels), f"{run_dir}/blocks")

    tops = blocks.select("tree", F.col("block").alias("at"), F.ceil(F.col("total") / BLOCK).alias("total"),
                         F.element_at("levels", -1).cast("string").alias("leaf"), F.lit(None).cast("string").alias("value"))
    largest = blocks.agg(F.max("total")).first()[0] or 0
    known = _prove(tops, above, f"{run_dir}/above") if largest > BLOCK else above(tops)
    joined = blocks.join(known.select("tree", F.col("at").alias("block"), "roots", F.col("proof").alias("upper")), ["tree", "block"])
    each = joined.select("tree", "levels", "roots", "upper", F.posexplode("members").alias("place", "member"))
    return each.select("tree", "member.at", "member.leaf", "member.value", "roots", F.concat(_siblings(F.col("levels"), F.col("place")), "upper").alias("proof"))


def prove(records: DataFrame, source: str, order: str, leaf: Column, values: Mapping[str, Column] | None = None) -> DataFrame:
    """Build the manifest of ``records`` and prove every record in it.

    Leaves of a ``source`` stand in order of ``order`` (nulls first), then of
    their digests; sources in order of their UTF-8 bytes, null first. Returns
    one row per record: ``order``, the named ``values``, ``leaf``, ``subroot``
    (its source's root), ``root`` and ``proof``, an array of the siblings
    ``before`` and ``after`` on every level.

    Repeated rows are leaves of their own. An empty table gives an empty result.
    """
    run_dir = new_run_dir(records.sparkSession, "merkle")
    kept = F.struct(F.col(order).alias("key"), *[c.alias(n) for n, c in (values or {}).items()])
    # Nulls sort before every text, and an empty text isn't null.
    tree = F.coalesce(F.concat(F.lit("1"), F.col(source).cast("string")), F.lit("0"))
    leaves = materialize(records.select(tree.alias("tree"), leaf.alias("leaf"), kept.alias("value")), f"{run_dir}/leaves")

    def over_sources(tops: DataFrame) -> DataFrame:
        subroots = materialize(tops.select(F.lit("all").alias("tree"), "leaf", F.col("tree").alias("value")), f"{run_dir}/subroots")
        top = lambda roots: roots.select("tree", "at", F.array("leaf").alias("roots"), F.array().cast("array<struct<before:string,after:string>>").alias("proof"))
        proven = _prove(numbered(subroots, "tree", [F.col("value")], f"{run_dir}/sources"), top, f"{run_dir}/upper")
        return proven.select(F.col("value").alias("tree"), F.lit(0).cast("long").alias("at"), F.concat(F.array("leaf"), "roots").alias("roots"), "proof")

    proven = _prove(numbered(leaves, "tree", [F.col("value.key"), F.col("leaf")], f"{run_dir}/ordered"), over_sources, f"{run_dir}/lower")
    return proven.select(F.col("value.key").alias(order), *[f"value.{n}" for n in values or {}], "leaf",
                         F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"), "proof")
