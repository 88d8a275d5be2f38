"""Near duplicates by circulant MinHash, confirmed on whole shingle sets.

Two permutations make a signature of any length: the first scatters the
shingles, the second, shifted by one more place each time, gives one coordinate
after another as the least value that it maps a shingle to. Texts that agree in
a band of coordinates are candidates.

Documents with equal sets are one node. In every band bucket the candidates are
compared with one pivot instead of with each other. Since one minus the
similarity is a metric, this also decides most of the other pairs: texts close
to the pivot can't be linked with one that is far from it. After the first
pivot, shingles that no other open text has are counted: they bound what a text
can share with any other, which settles edited copies that are linked with
nothing. What is still open after a second pivot are families of texts that
consist of each other's wording. Tasks compare them block by block through an
index of their shingles and return groups, not pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obralens.llm.bloom import bloom_filter
from obralens.llm.components import components
from obralens.llm.shingles import Shingler, mix
from obralens.llm.steps import TEXTS_AT_ONCE, free_name, free_shuffles, small_batches
from obralens.shipping import ship_by_value
from obralens.sources.layers import materialize, new_run_dir

#: 100 bands of 7 coordinates miss a pair of similarity 0.75 about once in 1.7
#: million. Texts of similarity 0.4 that only share a common passage rarely meet
#: (0.2 % a band).
BANDS, ROWS = 100, 7

#: Shingles permuted at once: few enough for a processor's cache.
AT_ONCE = 256

#: Documents compared with one pivot in one task.
PER_TASK = 20_000

#: Rounds with one pivot a bucket.
PIVOTS = 2

#: Shingles of a family's texts on one side of a comparison.
BLOCK = 2_000_000


def signature(shingles: np.ndarray, size: int) -> np.ndarray:
    """``size`` MinHash coordinates of a set of 64-bit hashes."""
    scattered = (mix(shingles) >> np.uint64(32)).astype(np.uint32)
    shifts = np.arange(size, dtype=np.uint32)[:, None]
    least = np.full(size, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(scattered), AT_ONCE):
        x = scattered[None, i:i + AT_ONCE] + shifts
        x ^= x >> np.uint32(16)
        x *= np.uint32(0x85EBCA6B)
        x ^= x >> np.uint32(13)
        x *= np.uint32(0xC2B2AE35)
        x ^= x >> np.uint32(16)
        np.minimum(least, x.min(axis=1), out=least)
    return least


def _signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shingler = Shingler()
    weights = mix(np.arange(1, ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    salt = mix(np.arange(1, BANDS + 1, dtype=np.uint64) << np.uint64(20))
    for batch in batches:
        sizes, prints, bands = [], [], []
        for found in shingler.sets(batch.column(1).to_pylist()):
            sizes.append(len(found))
            prints.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
            rows = signature(found, BANDS * ROWS).reshape(BANDS, ROWS).astype(np.uint64)
            bands.append(mix((rows * weights).sum(axis=1, dtype=np.uint64) + salt).astype(np.int64))
        flat = pa.array(np.concatenate(bands) if bands else [], pa.int64())
        ends = pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * BANDS)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.ListArray.from_arrays(ends, flat)],
                                         names=["doc_id", "n_shingles", "fingerprint", "bands"])


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in order of pivot, the pivot's own text first: the shingles that
    each other text shares with it."""
    shingler, pivot, known = Shingler(), None, np.empty(0, np.uint64)
    for batch in batches:
        keys, docs, texts = (c.to_pylist() for c in batch.columns)
        out = []
        for key, doc, found in zip(keys, docs, shingler.sets(texts), strict=True):
            if key == doc:
                pivot, known = key, found
                continue
            assert key == pivot, "a pivot's text comes before the others"
            at = np.searchsorted(known, found)
            at[at == len(known)] = 0
            both = int((known[at] == found).sum())
            out.append((key, doc, both, len(known) + len(found) - both))
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], pa.int64()) for i in range(4)], names=["pivot", "doc", "both", "either"])


def _occurrences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of a batch of texts, how many of them have each, and one that has it."""
    shingler = Shingler()
    for batch in batches:
        docs, texts = (c.to_pylist() for c in batch.columns)
        sets = list(shingler.sets(texts))
        owners = np.repeat(np.array(docs, np.int64), [len(found) for found in sets])
        shingles, first, times = np.unique(np.concatenate([np.empty(0, np.uint64), *sets]), return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(shingles.view(np.int64)), pa.array(times, pa.int64()), pa.array(owners[first])], names=["shingle", "times", "doc"])


def _in_open_buckets(members: DataFrame, group: str) -> DataFrame:
    """The rows of ``members`` (bucket, doc, more about doc) whose bucket holds
    several groups. Near copies meet in most of their bands: of a document's
    buckets that hold the same documents only the first stays."""
    bucket = Window.partitionBy("bucket")
    # most buckets hold one document, and go before more is worked out
    shared = members.withColumn("size", F.count("*").over(bucket)).where("size > 1")
    same = [F.bit_xor(F.xxhash64("doc", F.lit(salt))).over(bucket).alias(f"held_{salt}") for salt in (1, 2)]
    held = shared.select("*", F.min(group).over(bucket).alias("least"), F.max(group).over(bucket).alias("most"), *same).where("least < most")
    own = [F.first(c).alias(c) for c in members.columns if c not in ("bucket", "doc")]
    return held.groupBy("doc", "size", "held_1", "held_2").agg(F.min("bucket").alias("bucket"), *own).select(members.columns)


def _with_facts(members: DataFrame, facts: DataFrame, *keys: str) -> DataFrame:
    """``members`` with what ``facts`` says of their ``keys``, if anything. Equal
    rows of several buckets are joined once, not once for each."""
    once = members.groupBy([c for c in members.columns if c != "bucket"]).agg(F.collect_list("bucket").alias("buckets"))
    return once.join(facts, list(keys), "left").withColumn("bucket", F.explode("buckets")).drop("buckets")


def _linkable(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """``members`` with ``common``, the number of their shingles that another
    member has too, without those that this keeps from being linked with any
    text of their bucket."""
    found = texts.join(members.select("doc").distinct(), "doc", "left_semi").select("doc", "text").mapInArrow(_occurrences, "shingle long, times long, doc long")
    lone = found.groupBy("shingle").agg(F.sum("times").alias("times"), F.min("doc").alias("doc")).where("times = 1").groupBy("doc").agg(F.count("*").alias("lone"))
    counted = _with_facts(members, lone, "doc").withColumn("common", F.col("n") - F.coalesce("lone", F.lit(0))).drop("lone")
    counted = counted.withColumn("smallest", F.min("n").over(Window.partitionBy("bucket")))
    # a partner has at least as many shingles as both share, and as the smallest text of the bucket
    either = F.col("n") + F.greatest("smallest", "common") - F.col("common")
    return counted.where(F.lit(100) * F.col("common") >= F.lit(percent) * either).drop("smallest")


def _similarities(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Exact ``both`` and ``either`` counts for ``pairs`` (pivot, doc). A pivot
    with many partners is sent to several tasks."""
    tasks = pairs.groupBy("pivot").agg(F.ceil(F.count("*") / PER_TASK).cast("int").alias("tasks"))
    own = tasks.select("pivot", F.col("pivot").alias("doc"), F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("task"))
    others = pairs.join(tasks, "pivot").select("pivot", "doc", F.pmod(F.xxhash64("doc"), "tasks").cast("int").alias("task"))
    rows = own.unionByName(others).join(texts, "doc")
    ordered = rows.repartition("pivot", "task").sortWithinPartitions("pivot", "task", F.col("doc") != F.col("pivot"))
    return ordered.select("pivot", "doc", "text").mapInArrow(_compare, "pivot long, doc long, both long, either long")


def group_similar(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int) -> np.ndarray:
    """The groups that links between ``left`` and ``right`` (or within ``left``)
    make: for each set, left ones first, the place of the first set of its group."""
    others = left if right is None else right
    offset = 0 if right is None else len(left)
    sizes = np.array([len(found) for found in others])
    shingles, owners = np.concatenate(others), np.repeat(np.arange(len(others)), sizes)
    order = np.argsort(shingles, kind="stable")
    shingles, owners = shingles[order], owners[order]
    groups = np.arange(len(left) + (0 if right is None else len(right)))
    for i, found in enumerate(left):
        first, end = np.searchsorted(shingles, found, "left"), np.searchsorted(shingles, found, "right")
        times = end - first
        places = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
        both = np.bincount(owners[places], minlength=len(others))
        linked = np.nonzero(100 * both >= percent * (len(found) + sizes - both))[0] + offset
        joined = np.unique(np.append(groups[linked], groups[i]))
        if len(joined) > 1:
            groups[np.isin(groups, joined)] = joined[0]
    return groups


def _link_blocks(percent: int):
    def link(table: pa.Table) -> pa.Table:
        first, docs = table.column("first").to_numpy(), table.column("doc").to_numpy()
        sets = list(Shingler().sets(table.column("text").to_pylist()))
        left, right = np.nonzero(first)[0], np.nonzero(~first)[0]
        groups = group_similar([sets[i] for i in left], [sets[i] for i in right] if len(right) else None, percent)
        ordered = docs[np.concatenate([left, right])]
        return pa.table({"a": ordered, "b": ordered[groups]})

    return link


def _family_links(members: DataFrame, texts: DataFrame, percent: int, run_dir: str) -> DataFrame:
    """Links (a, b) that join all ``members`` (bucket, doc, n) which are linked.
    Texts that share buckets, directly or through others, are a family. Large
    families are dealt into blocks, and each pair of blocks is one task."""
    first = F.min("doc").over(Window.partitionBy("bucket"))
    families = components(members.select(F.col("doc").alias("a"), first.alias("b")).distinct(), f"{run_dir}/families")
    sized = families.select(F.col("node").alias("doc"), F.col("component").alias("family")).join(members.select("doc", "n").distinct(), "doc")
    blocks = sized.groupBy("family").agg(F.ceil(F.sum("n") / BLOCK).cast("int").alias("blocks"))
    placed = sized.join(blocks, "family").withColumn("block", F.pmod(F.xxhash64("doc"), "blocks").cast("int"))
    tasks = placed.select("doc", "family", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    tasks = tasks.select("doc", "family", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), (F.col("block") <= F.col("other")).alias("first"))
    return tasks.join(texts, "doc").select("family", "i", "j", "first", "doc", "text").groupBy("family", "i", "j").applyInArrow(_link_blocks(percent), "a long, b long").where("a != b")


def link_members(members: DataFrame, texts: DataFrame, percent: int, run_dir: str) -> DataFrame:
    """``node`` and ``component`` of all ``members`` (bucket, doc, n) that are
    linked: similar by ``percent`` or more, directly or through others.

    Two rounds compare the members of each bucket with a pivot of the group that
    has the fewest there, and join the groups that turn out linked. A bucket is
    settled once its members are one group or no pair is open. What stays open
    is compared family by family.
    """
    spark = members.sparkSession
    limit = 1 - percent / 100
    similar = F.coalesce(F.lit(100) * F.col("both") >= F.lit(percent) * F.col("either"), F.lit(False))
    groups = spark.createDataFrame([], "node long, component long")
    members = members.withColumn("common", F.col("n")).withColumn("group", F.col("doc"))

    def joined(links: DataFrame, name: str) -> DataFrame:
        """The groups so far, joined by further links."""
        return components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(links), f"{run_dir}/{name}")

    for turn in range(PIVOTS + 1):
        if turn:
            grouped = _with_facts(members, groups.withColumnRenamed("node", "doc"), "doc").select("bucket", "doc", "n", "common", F.coalesce("component", "doc").alias("group"))
            with free_shuffles(spark):
                members = materialize(_in_open_buckets(grouped, "group"), f"{run_dir}/members-{turn}")
                members = materialize(_linkable(members, texts, percent), f"{run_dir}/linkable-{turn}")
        if members.isEmpty():
            return groups
        if turn == PIVOTS:
            with free_shuffles(spark):
                return joined(materialize(_family_links(members, texts, percent, run_dir), f"{run_dir}/family-links"), "groups")

        bucket = Window.partitionBy("bucket")
        sized = members.repartition("bucket").withColumn("size", F.count("*").over(Window.partitionBy("bucket", "group")))
        chosen = F.min(F.struct("size", "doc", "n", "common", "group")).over(bucket)
        tried = sized.withColumn("chosen", chosen).select(
            "bucket", "doc", "n", "common", F.col("chosen.doc").alias("pivot"), F.col("chosen.n").alias("pivot_n"), F.col("chosen.common").alias("pivot_common"),
            (F.col("group") == F.col("chosen.group")).alias("own"), (F.col("chosen.size") == 1).alias("alone"))
        with free_shuffles(spark):
            tried = materialize(tried, f"{run_dir}/tried-{turn}")
        # at best, all that the poorer one has in common with others is in both
        most = F.least("common", "pivot_common")
        may_link = F.lit(100) * most >= F.lit(percent) * (F.col("n") + F.col("pivot_n") - most)
        pairs = materialize(tried.where(~F.col("own") & may_link).select("pivot", "doc").distinct(), f"{run_dir}/pairs-{turn}")
        with free_shuffles(spark):
            known = materialize(_similarities(pairs, texts), f"{run_dir}/similarities-{turn}")
        groups = joined(known.where(similar).select(F.col("pivot").alias("a"), F.col("doc").alias("b")), f"groups-{turn}")

        # members of the pivot's own group weren't compared with it, so nothing is settled against them
        least_apart = 1 - F.least("n", "pivot_n") / F.greatest("n", "pivot_n")
        apart = (_with_facts(tried.where("doc != pivot"), known, "pivot", "doc").withColumn("linked", similar & ~F.col("own"))
                 .withColumn("apart", F.when(~F.col("own"), F.coalesce(1 - F.col("both") / F.col("either"), least_apart))))
        nearest = F.min(F.when(~F.col("linked"), F.col("apart"))).over(bucket)
        settled = F.col("linked") & F.col("alone") & (F.col("nearest").isNull() | (F.col("nearest") > F.col("apart") + limit + 1e-9))
        members = apart.withColumn("nearest", nearest).where(~settled).select("bucket", "doc", "n", "common")


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group ``docs`` (doc_id, text) that are linked, directly or through
    others: two are if the shingles that both have make up ``percent`` of those
    that either has.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id
    that links reach, itself included) and ``kept`` (its own smallest). Texts
    that are null or without words are linked with nothing; rows without a
    doc_id are kept with a null component; rows that repeat a doc_id should
    repeat its text and get the same answer.
    """
    spark: SparkSession = docs.sparkSession
    run_dir = new_run_dir(spark, "near-duplicates")
    rows = docs.select("doc_id", "text")
    with free_shuffles(spark), small_batches(spark, TEXTS_AT_ONCE):
        signed = materialize(rows.mapInArrow(_signatures, "doc_id long, n_shingles long, fingerprint binary, bands array<long>"), f"{run_dir}/signatures")
        by_set = signed.where("fingerprint is not null and doc_id is not null").groupBy("fingerprint")
        first = [F.min("doc_id").alias("doc"), F.first("n_shingles").alias("n")]
        members = by_set.agg(*first, F.first("bands").alias("bands")).select(F.explode("bands").alias("bucket"), "doc", "n")
        members = materialize(_in_open_buckets(members, "doc"), f"{run_dir}/members")
        sets = materialize(by_set.agg(*first), f"{run_dir}/sets")
        involved = materialize(members.select("doc").distinct(), f"{run_dir}/involved")
        bloom, may_be_involved = bloom_filter(involved.select(F.xxhash64("doc").alias("hash")))
        texts = rows.withColumnRenamed("doc_id", "doc").crossJoin(F.broadcast(bloom)).where(may_be_involved(F.xxhash64("doc"))).select("doc", "text")
        texts = materialize(texts.join(involved, "doc").dropDuplicates(["doc"]), f"{run_dir}/texts")
        linked = link_members(members, texts, percent, run_dir)
    groups = sets.select("fingerprint", "doc").join(linked.withColumnRenamed("node", "doc"), "doc", "left").select(
        "fingerprint", F.coalesce("component", "doc").alias("component"))
    component = F.coalesce("component", "doc_id")
    return signed.select("doc_id", "n_shingles", "fingerprint").join(groups, "fingerprint", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``docs`` with one document of each group; all columns stay."""
    groups, name = near_duplicates(docs, percent), free_name(docs, "dropped")
    dropped = materialize(groups.where("not kept").select(F.col("doc_id").alias(name)).distinct(), new_run_dir(docs.sparkSession, "dropped"))
    return docs.join(dropped, F.col("doc_id") == F.col(name), "left_anti")


ship_by_value(__name__)
