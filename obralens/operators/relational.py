"""Set operations, joins and deduplication.

Scale notes:

* Null join keys never match, but a hash join would still send every
  null-key row to one reducer. ``enrich_left`` salts them across partitions.
* ``dedup_by_key`` keeps the first row per key with ``min(struct(...))``, an
  aggregate with a map-side partial step, so a hot key (all null codes, a
  district holding a tenth of the rows) is combined before the shuffle
  instead of being sorted whole inside one task.
* Small sides are broadcast only after their row count has been checked.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obralens import preset
from obralens.functions.text import quoted, sql_string

# Null-key rows are spread over this many hash buckets before a join.
NULL_KEY_SALT_BUCKETS = 64


def union_tagged(frames: Mapping[str, DataFrame], tag_col: str = preset.LIFECYCLE) -> DataFrame:
    """Bag union by column name, absent columns null, each row tagged with the
    name of its input (in mapping order)."""
    out = None
    for tag, df in frames.items():
        tagged = df.withColumn(tag_col, F.lit(tag))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    cols = [c for c in out.columns if c != tag_col] + [tag_col]
    return out.select(*cols)


def enrich_left(left: DataFrame, right: DataFrame, on: str, suffix: str = "_F12B",
                right_cols: Sequence[str] | None = None) -> DataFrame:
    """Left equi-join on ``on``; right columns whose names clash with a left
    column get ``suffix``. Null keys never match; a repeated right key
    multiplies its left rows.

    Output: left columns in order, then the right non-key columns in
    ``right_cols`` order (default: right's order).
    """
    right_cols = [c for c in (right_cols or right.columns) if c != on]
    left_names = set(left.columns)
    renamed = {c: (c + suffix if c in left_names else c) for c in right_cols}
    salt = "__null_salt"
    r = right.where(F.col(on).isNotNull()).select(
        F.col(on), F.lit(0).alias(salt), *[F.col(c).alias(renamed[c]) for c in right_cols]
    )
    # Null-key left rows get a salt so they spread over partitions; they still
    # never match, because a null key compares unequal to everything.
    spread = F.when(F.col(on).isNull(), F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]),
                                               F.lit(NULL_KEY_SALT_BUCKETS))).otherwise(F.lit(0))
    lft = left.withColumn(salt, spread.cast("int"))
    joined = lft.join(r, [on, salt], "left")
    return joined.select(*left.columns, *[renamed[c] for c in right_cols])


def key_overlap(keys: Mapping[str, DataFrame], key: str = preset.KEY, base: str | None = None,
                pairs: Sequence[tuple[str, ...]] | None = None) -> DataFrame:
    """Distinct keys per input and the intersections of their key sets.

    ``keys`` maps a set name to a frame holding ``key`` (already cleaned if
    wanted). Null counts as one key. One shuffle: the tagged key union is
    grouped once into membership flags, then counted.

    Output: set_name, n_keys, pct_of_base (n_keys over the base set's size).
    """
    names = list(keys)
    base = base or names[0]
    tagged = None
    for i, (name, df) in enumerate(keys.items()):
        t = df.select(F.col(key).alias("k"), F.lit(1 << i).alias("bit"))
        tagged = t if tagged is None else tagged.unionByName(t)
    members = tagged.groupBy("k").agg(F.bit_or("bit").alias("mask"))
    if pairs is None:
        pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
        if len(names) > 2:
            pairs.append(tuple(names))
    sets: list[tuple[str, int]] = [(n, 1 << names.index(n)) for n in names]
    for combo in pairs:
        label = "all_three" if len(combo) == 3 else "_".join(combo)
        if len(combo) > 3:
            label = "all_" + str(len(combo))
        sets.append((label, sum(1 << names.index(n) for n in combo)))
    counts = members.agg(*[
        F.count_if(F.col("mask").bitwiseAND(F.lit(m)) == F.lit(m)).alias(f"s{i}") for i, (_, m) in enumerate(sets)
    ])
    base_idx = [n for n, _ in sets].index(base)
    stack = ", ".join(f"'{label}', s{i}" for i, (label, _) in enumerate(sets))
    long = counts.selectExpr(f"stack({len(sets)}, {stack}) as (set_name, n_keys)", f"s{base_idx} as base_n")
    return long.select(
        "set_name",
        F.col("n_keys").cast("long").alias("n_keys"),
        (F.try_divide(F.col("n_keys"), F.col("base_n")) * 100.0).alias("pct_of_" + base),
    )


def first_row_struct(order: Sequence[Column], cols: Sequence[str]) -> Column:
    """Struct whose minimum is the first row in ``order`` (ascending, nulls
    first), carrying ``cols``."""
    fields = [o.alias(f"__o{i}") for i, o in enumerate(order)]
    return F.struct(*fields, *[F.col(c) for c in cols])


def dedup_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                 cols: Sequence[str] | None = None) -> DataFrame:
    """One whole row per key: the first in ``order`` (ascending, nulls first).

    All null keys form one group. ``order`` must end in columns that break
    every tie between rows that differ, or the survivor among equal-ordered
    rows is any of them. Aggregates with a partial, map-side step, so hot
    keys never pile into one task.
    """
    cols = [c for c in (cols or df.columns) if c not in keys]
    first = F.min(first_row_struct(order, cols)).alias("__first")
    out = df.groupBy(*keys).agg(first)
    return out.select(*keys, *[F.col("__first." + c).alias(c) for c in cols])


def lifecycle_rank(col: str = preset.LIFECYCLE) -> Column:
    """0 for ACTIVE rows, 1 for CLOSED, 2 otherwise: ACTIVE comes first."""
    c = F.col(col)
    return F.when(c == F.lit(preset.ACTIVE), 0).when(c == F.lit(preset.CLOSED), 1).otherwise(2)


def star_order(df: DataFrame, lifecycle: str = preset.LIFECYCLE, record: str = preset.RECORD_ID) -> list[Column]:
    """The total row order of the star schema: ACTIVE before CLOSED, then the
    source line, then every remaining column ascending (nulls first)."""
    rest = [F.col(c) for c in df.columns if c not in (lifecycle, record)]
    return [lifecycle_rank(lifecycle), F.col(record), *rest]


def first_in_star_order(df: DataFrame, key: str = preset.KEY, lifecycle: str = preset.LIFECYCLE,
                        record: str = preset.RECORD_ID) -> DataFrame:
    """Per key (all nulls one key), the first whole row in star order.

    The struct compared is (lifecycle rank, source line, every other column
    in frame order), so it carries the row itself; no second copy is needed.
    """
    q = quoted
    rest = [c for c in df.columns if c not in (key, lifecycle, record)]
    rank = (f"CASE {q(lifecycle)} WHEN {sql_string(preset.ACTIVE)} THEN 0 "
            f"WHEN {sql_string(preset.CLOSED)} THEN 1 ELSE 2 END")
    fields = ", ".join([f"{rank} AS __rank", q(record), *[q(c) for c in rest], q(lifecycle)])
    out = df.groupBy(key).agg(F.expr(f"min(struct({fields}))").alias("__first"))
    picked = [q(c) if c == key else f"__first.{q(c)} AS {q(c)}" for c in df.columns]
    return out.selectExpr(*picked)


def lookup_keys(df: DataFrame, dims: Sequence[tuple[DataFrame, Sequence[str], str]]) -> DataFrame:
    """Attach surrogate keys by left lookups on natural keys.

    ``dims`` holds (dimension, natural key columns, surrogate key column).
    Natural keys are unique in each dimension, so no row is lost or repeated;
    null natural keys find nothing.
    """
    out = df
    for dim, natural, sk in dims:
        out = out.join(dim.select(*natural, sk), list(natural), "left")
    return out


def star_join(fact: DataFrame, lookups: Sequence[tuple[DataFrame, str, Sequence[str]]]) -> DataFrame:
    """Bring dimension attributes back onto fact rows by surrogate key.

    ``lookups`` holds (dimension, surrogate key, attribute columns); a null
    key gives null attributes.
    """
    out = fact
    for dim, sk, attrs in lookups:
        out = out.join(dim.select(sk, *attrs), sk, "left")
    return out
