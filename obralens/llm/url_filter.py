"""Allow and block lists of web addresses, judged at any corpus size.

A rule such as ``example.org/en/`` names a host, which stands for all of its
subdomains, and the beginning of a path. Every address therefore has a few
possible rules: a trailing part of its host joined with a leading part of its
path, in the *shapes* (host labels, path length) that occur in the list. A
blocked Bloom filter over the listed rules discards nearly all of them before
an exact hash join settles the rest.

Everything is built-in column functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most 64-bit blocks of the filter (8 MB). Longer lists let more false hits
#: through to the exact join, and never miss a rule.
MAX_BLOCKS = 1 << 20


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def _labels(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1


def _mask(rule: Column) -> Column:
    """The four bits that a rule sets in its 64-bit block."""
    bits, mask = F.xxhash64(rule, F.lit("mask")), F.lit(0).cast("long")
    for shift in (0, 6, 12, 18):
        at = F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), at))
    return mask


def _block(rule: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(rule), F.lit(blocks))


def bloom_blocks(listed: DataFrame, blocks: int) -> DataFrame:
    """One row holding the filter of the ``rule`` column: its blocks in order."""
    bits = listed.select(_block(F.col("rule"), blocks).alias("block"), _mask(F.col("rule")).alias("word"))
    empty = listed.sparkSession.range(blocks).select(F.col("id").alias("block"), F.lit(0).cast("long").alias("word"))
    words = bits.unionAll(empty).groupBy("block").agg(F.bit_or("word").alias("word"))
    ordered = F.array_sort(F.collect_list(F.struct("block", "word")))
    return words.agg(F.transform(ordered, lambda x: x["word"]).alias("words"))


def judge_urls(pages: DataFrame, rules: DataFrame, page_id: str, url: str, otherwise: str = "allow") -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``.

    ``rules`` holds ``rule`` (host and leading path, ``example.org/en/``) and
    ``verdict``. The longest fitting rule wins, of equally long ones that with
    the longer host; a rule listed twice counts with its smallest verdict.
    Pages that no rule fits have a null rule and the verdict ``otherwise``;
    so do null addresses and those without ``://``, whose host and path are
    empty. Repeated pages are judged each; empty tables give empty results,
    an empty list gives every page ``otherwise``.
    """
    listed = (rules.where("rule is not null")
              .select(F.regexp_extract("rule", "^[^/]*", 0).alias("host"), F.regexp_extract("rule", "/.*$", 0).alias("path"), "verdict")
              .select(F.concat(F.translate("host", string.ascii_uppercase, string.ascii_lowercase), "path").alias("rule"), "verdict")
              .groupBy("rule").agg(F.min("verdict").alias("verdict")))
    rule_host = F.substring_index("rule", "/", 1)
    shapes = listed.select(_labels(rule_host).alias("labels"), (F.length("rule") - F.length(rule_host)).alias("chars"))
    # about 12 bits a rule
    blocks = min(MAX_BLOCKS, 1 << max(4, (listed.count() // 5).bit_length()))

    host, path = split_url(F.col(url))
    judged = pages.select(F.col(page_id).alias("page"), host.alias("host"), path.alias("path"))
    urls = judged.select("host", "path").distinct().withColumn("labels", _labels(F.col("host")))
    possible = (urls.withColumn("shape", F.explode(shapes.agg(F.collect_set(F.struct("labels", "chars"))).scalar()))
                .where("shape.labels <= labels and shape.chars <= length(path)")
                .select("host", "path", F.expr("concat(substring_index(host, '.', -shape.labels), left(path, shape.chars))").alias("rule")))
    word = F.element_at(bloom_blocks(listed, blocks).scalar(), (_block(F.col("rule"), blocks) + 1).cast("int"))
    hits = possible.where(word.bitwiseAND(_mask(F.col("rule"))) == _mask(F.col("rule")))
    best = (hits.join(listed, "rule").groupBy("host", "path")
            .agg(F.max(F.struct(F.length("rule").alias("n"), F.length(F.substring_index("rule", "/", 1)).alias("h"), "rule", "verdict")).alias("best")))
    return judged.join(best, ["host", "path"], "left").select(
        F.col("page").alias(page_id), "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
