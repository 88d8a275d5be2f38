"""Data-quality profiling of the raw feeds.

Every profile is a small result DataFrame computed with aggregates that have
a map-side partial step. Column-wise statistics are computed on a long
(table, column_name, value) frame, so the number of jobs does not grow with
the number of columns.

Exact quartiles use the feed's own rule: the value at 0-based position
round((n - 1) q), halves rounded up. They are found without sorting a whole
column inside one task: values are first counted per distinct value, the
distinct values are spread over a fixed number of ordered buckets, bucket
totals give each bucket's starting position, and only the bucket holding a
wanted position is sorted.

Quartiles, fences, boxes, ranges and histograms all derive from such value
counts. Store ``value_counts`` once and pass it instead of the values: the feeds
are then read a single time, and hot values cost one row each.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from obralens import preset
from obralens.functions.text import is_blank, parse_number, parse_timestamp, quoted

# Ordered buckets used to locate exact quantile positions, and the half-width
# of the log scale they cover (ln of the largest double is about 709.8).
QUANTILE_BUCKETS = 1 << 16
LOG_SPAN = 710.0

GROUP = ["table", "column_name"]


def numeric_long(frames: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """(table, column_name, value) for the listed numeric columns of each
    table, values parsed from raw text; nulls dropped."""
    out = None
    for table, (df, cols) in frames.items():
        present = [c for c in cols if c in df.columns]
        if not present:
            continue
        wide = df.select(*[parse_number(c).alias(c) for c in present])
        long = (wide.unpivot([], present, "column_name", "value")
                .where(F.col("value").isNotNull())
                .select(F.lit(table).alias("table"), "column_name", "value"))
        out = long if out is None else out.unionByName(long)
    return out


def value_counts(rows: DataFrame, groups: Sequence[str] = GROUP, value: str = "value") -> DataFrame:
    """Per group, each distinct value and its number of rows in ``times``.
    Rows counted before are returned as they are, so every statistic below takes
    either."""
    if "times" in rows.columns:
        return rows
    return rows.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("times"))


def table_shapes(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Row and column count per table."""
    out = None
    for name, df in frames.items():
        row = df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table"), "n_rows", F.lit(len(df.columns)).cast("long").alias("n_cols"))
        out = row if out is None else out.unionByName(row)
    return out


def missing_counts(frames: Mapping[str, DataFrame]) -> DataFrame:
    """(table, column_name, position, n_missing, n_rows) for every column;
    missing is null or, for text, empty after stripping outer whitespace.
    One aggregate pass per table."""
    out = None
    for name, df in frames.items():
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for i, f in enumerate(df.schema.fields):
            cond = F.col(f.name).isNull()
            if isinstance(f.dataType, StringType):
                cond = cond | is_blank(f.name)
            aggs.append(F.count_if(cond).alias(f"m{i}"))
        row = df.agg(*aggs)
        n = len(df.schema.fields)
        pairs = ", ".join(f"'{f.name}', {i + 1}, m{i}" for i, f in enumerate(df.schema.fields))
        long = row.selectExpr(f"stack({n}, {pairs}) as (column_name, position, n_missing)", "__rows")
        long = long.select(F.lit(name).alias("table"), "column_name",
                           F.col("position").cast("long").alias("position"),
                           F.col("n_missing").cast("long").alias("n_missing"),
                           F.col("__rows").cast("long").alias("n_rows"))
        out = long if out is None else out.unionByName(long)
    return out


def missing_tier(pct: Column) -> Column:
    return (F.when(pct == 0, F.lit("0")).when(pct < 20, F.lit("<20"))
            .when(pct < 50, F.lit("<50")).otherwise(F.lit(">=50")))


def missing_profile(frames: Mapping[str, DataFrame], top: int | None = 25) -> DataFrame:
    """Share of missing values per column, the ``top`` worst per table (or all; ties
    by column position), ranked, with a tier: '0', '<20', '<50', '>=50'."""
    counts = missing_counts(frames)
    pct = (F.try_divide(F.col("n_missing"), F.col("n_rows")) * 100.0)
    scored = counts.withColumn("pct_missing", F.coalesce(pct, F.lit(0.0)))
    # One row per column: the window partition is bounded by the column count.
    w = Window.partitionBy("table").orderBy(F.desc("pct_missing"), F.asc("position"))
    ranked = scored.withColumn("rank", F.row_number().over(w).cast("long"))
    ranked = ranked if top is None else ranked.where(F.col("rank") <= top)
    return ranked.select("table", "column_name", "pct_missing",
                         missing_tier(F.col("pct_missing")).alias("tier"), "rank")


def value_at_positions(long: DataFrame, groups: Sequence[str], value: str, targets: DataFrame,
                       buckets: int = QUANTILE_BUCKETS) -> DataFrame:
    """Exact order statistics: for each target row (groups, tkey, pos) the
    value at 0-based position ``pos`` of the group's sorted values.

    Values are counted per distinct value first (map-side combine, so a hot
    value costs one row). Distinct values fall into ordered buckets of equal
    width on the monotone scale sign(v) * ln(1 + |v|), which spans every
    double in [-710, 710]; bucket totals give each bucket's first position,
    and only the bucket holding a wanted position is ever sorted.
    """
    groups = list(groups)
    q = quoted(value)
    counts = value_counts(long, groups, value)
    scale = buckets / (2 * LOG_SPAN)
    bucket = (f"CAST(least(greatest(floor((signum({q}) * ln(1D + abs({q})) + {LOG_SPAN}D) * {scale!r}D), 0), "
              f"{buckets - 1}) AS INT)")
    cb = counts.selectExpr("*", f"{bucket} AS __b")
    btot = cb.groupBy(*groups, "__b").agg(F.sum("times").alias("__bc"))
    # At most `buckets` rows per group in this window.
    w = Window.partitionBy(*groups).orderBy("__b")
    bstart = btot.withColumn("__start", F.sum("__bc").over(w) - F.col("__bc"))
    pos = F.col("pos")
    tb = (targets.join(bstart, groups)
          .where((pos >= F.col("__start")) & (pos < F.col("__start") + F.col("__bc")))
          .select(*groups, "tkey", "pos", "__b", "__start"))
    # One row per wanted position: bounded by groups x targets per group.
    sel = cb.join(F.broadcast(tb), [*groups, "__b"])
    w2 = Window.partitionBy(*groups, "tkey").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = sel.withColumn("__cum", F.col("__start") + F.sum("times").over(w2))
    hit = cum.where((F.col("__cum") > pos) & (F.col("__cum") - F.col("times") <= pos))
    return hit.select(*groups, "tkey", F.col(value).alias("value"))


def _position(n: Column, q: float) -> Column:
    """round((n - 1) q) with halves rounded up."""
    return F.floor((n - 1) * F.lit(q) + F.lit(0.5)).cast("long")


def exact_quartiles(long: DataFrame, groups: Sequence[str] = GROUP, value: str = "value",
                    with_median: bool = False) -> DataFrame:
    """groups, n, q1, q3 (and median: mean of the two middle values)."""
    groups = list(groups)
    long = value_counts(long, groups, value)
    sizes = long.groupBy(*groups).agg(F.sum("times").alias("n"))
    n = F.col("n")
    specs = [("q1", _position(n, 0.25)), ("q3", _position(n, 0.75))]
    if with_median:
        specs += [("m_lo", F.floor((n - 1) / 2).cast("long")), ("m_hi", F.ceil((n - 1) / 2).cast("long"))]
    targets = sizes.select(*groups, F.explode(F.array(*[
        F.struct(F.lit(k).alias("tkey"), p.alias("pos")) for k, p in specs])).alias("t")
    ).select(*groups, "t.tkey", "t.pos")
    vals = value_at_positions(long, groups, value, targets)
    wide = vals.groupBy(*groups).pivot("tkey", [k for k, _ in specs]).agg(F.first("value"))
    out = sizes.join(wide, groups)
    if with_median:
        out = out.withColumn("median", (F.col("m_lo") + F.col("m_hi")) / 2.0).drop("m_lo", "m_hi")
    return out


def summarize(long: DataFrame, quartiles: DataFrame | None = None, k: float = 1.5) -> DataFrame:
    """One row per column: number of values, quartiles and median, Tukey fences
    ``lo`` and ``hi``, values outside them, whisker ends (the extreme values
    inside), minimum, maximum, and values below 0 and above 100. ``quartiles``
    may pass others than the exact ones."""
    counts = value_counts(long)
    quart = exact_quartiles(counts, with_median=True) if quartiles is None else quartiles
    iqr = F.col("q3") - F.col("q1")
    fences = quart.withColumns({"lo": F.col("q1") - F.lit(k) * iqr, "hi": F.col("q3") + F.lit(k) * iqr})
    v, times = F.col("value"), F.col("times")

    def rows(condition: Column) -> Column:
        return F.sum(F.when(condition, times).otherwise(0)).cast("long")

    # One row per profiled column.
    measured = counts.join(F.broadcast(fences.select(*GROUP, "lo", "hi")), GROUP).groupBy(*GROUP).agg(
        rows((v < F.col("lo")) | (v > F.col("hi"))).alias("n_out"),
        F.min(F.when(v >= F.col("lo"), v)).alias("whisker_lo"), F.max(F.when(v <= F.col("hi"), v)).alias("whisker_hi"),
        F.min(v).alias("min"), F.max(v).alias("max"), rows(v < 0).alias("n_below_0"), rows(v > 100).alias("n_above_100"))
    return fences.join(measured, GROUP)


def outlier_report(summary: DataFrame) -> DataFrame:
    """Fences per column and the count and share of values strictly outside."""
    return summary.select(*GROUP, F.col("n").cast("long").alias("n"), "q1", "q3", "lo", "hi", "n_out",
                          (F.col("n_out") / F.col("n") * 100.0).alias("pct_out"))


def iqr_outliers(long: DataFrame, k: float = 1.5) -> DataFrame:
    """Exact Tukey fences per column and the count of values strictly outside."""
    return outlier_report(summarize(long, k=k))


def iqr_outliers_approx(long: DataFrame, k: float = 1.5, accuracy: int = 10000) -> DataFrame:
    """As ``iqr_outliers`` with quartiles from a quantile sketch (rank error
    at most n / accuracy); fences and counts are exact for those quartiles."""
    q = long.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", F.array(F.lit(0.25), F.lit(0.75)), accuracy).alias("qs"))
    quart = q.select(*GROUP, "n", F.col("qs")[0].alias("q1"), F.col("qs")[1].alias("q3"))
    return outlier_report(summarize(long, quart, k))


def range_report(summary: DataFrame, bounded: Sequence[str] = preset.PROGRESS_COLUMNS) -> DataFrame:
    """Values below 0 per column, and above 100 for ``bounded`` columns."""
    return summary.select(*GROUP, F.col("n_below_0").alias("n_negative"),
                          F.when(F.col("column_name").isin(*bounded), F.col("n_above_100")).alias("n_above_100"))


def box_report(summary: DataFrame) -> DataFrame:
    """Quartiles, median, whisker ends, minimum and maximum per column."""
    return summary.select(*GROUP, "q1", "median", "q3", "whisker_lo", "whisker_hi", "min", "max")


def histogram(long: DataFrame, bins: int = 60, groups: Sequence[str] = GROUP, value: str = "value",
              lo: float | None = None, hi: float | None = None) -> DataFrame:
    """Equal-width bin counts per group; non-empty bins only.

    Without ``lo``/``hi`` the range is each group's own minimum to maximum; a
    constant group has one bin 0. The maximum falls in the last bin.
    """
    groups = list(groups)
    long = value_counts(long, groups, value)
    v = F.col(value)
    if lo is None or hi is None:
        # One row per group, bounded by the number of groups profiled.
        stats = long.groupBy(*groups).agg(F.min(v).alias("__lo"), F.max(v).alias("__hi"))
        if not groups:
            raise ValueError("a histogram over its own range needs at least one group column")
        data = long.join(F.broadcast(stats), groups)
    else:
        data = long.withColumns({"__lo": F.lit(float(lo)), "__hi": F.lit(float(hi))})
    width = (F.col("__hi") - F.col("__lo")) / F.lit(float(bins))
    b = F.when(width > 0, F.least(F.floor((v - F.col("__lo")) / width), F.lit(bins - 1))).otherwise(F.lit(0))
    counted = (data.withColumn("bin", b.cast("int"))
               .groupBy(*groups, "bin").agg(F.sum("times").alias("n"),
                                             F.first("__lo").alias("__lo"), F.first("__hi").alias("__hi")))
    width = (F.col("__hi") - F.col("__lo")) / F.lit(float(bins))
    bin_lo = F.col("__lo") + F.col("bin") * width
    return counted.select(*groups, "bin", bin_lo.alias("bin_lo"), (bin_lo + width).alias("bin_hi"),
                          F.col("n").cast("long").alias("n"))


def yearly_counts(df: DataFrame, timestamp_cols: Sequence[str] = ("FECHA_REGISTRO", "FEC_INI_EJECUCION"),
                  year_month_cols: Sequence[str] = ("PRIMER_DEVENGADO",)) -> DataFrame:
    """Rows per year for each date series, read from raw text.

    Timestamps must be exactly 'yyyy-MM-dd HH:mm:ss'; 'yyyyMM' series count
    by their first four digits with no month check. One scan.
    """
    years = [F.year(parse_timestamp(c)).alias(c) for c in timestamp_cols]
    for c in year_month_cols:
        col = F.col(c)
        ok = (F.length(col) == 6) & F.substring(col, 1, 4).rlike("^[0-9]{4}$")
        years.append(F.when(ok, F.substring(col, 1, 4).cast("int")).alias(c))
    names = list(timestamp_cols) + list(year_month_cols)
    long = df.select(*years).unpivot([], names, "series", "year").where(F.col("year").isNotNull())
    return long.groupBy("series", "year").agg(F.count(F.lit(1)).alias("n")).select(
        "series", F.col("year").cast("int").alias("year"), F.col("n").cast("long").alias("n"))


def future_date_audit(df: DataFrame, cols: Sequence[str] = preset.AUDITED_DATES,
                      as_of: datetime = preset.DEFAULT_AS_OF, years: int = 5) -> DataFrame:
    """Rows per date column whose year exceeds ``as_of.year + years``."""
    limit = as_of.year + years
    row = df.agg(*[F.count_if(F.year(parse_timestamp(c)) > F.lit(limit)).alias(f"f{i}") for i, c in enumerate(cols)])
    pairs = ", ".join(f"'{c}', f{i}" for i, c in enumerate(cols))
    return row.selectExpr(f"stack({len(cols)}, {pairs}) as (column_name, n_future)").select(
        "column_name", F.col("n_future").cast("long").alias("n_future"))


def date_order_audit(df: DataFrame, start: str = "FEC_INI_EJECUCION", end: str = "FEC_FIN_EJECUCION") -> DataFrame:
    """Rows with both dates present and start >= end."""
    s, e = parse_timestamp(start), parse_timestamp(end)
    return df.agg(F.count_if(s.isNotNull() & e.isNotNull() & (s >= e)).cast("long").alias("n_bad"))


def crosstab(df: DataFrame, row: str, col: str, values: Sequence[str]) -> DataFrame:
    """Count matrix: one row per distinct ``row`` value, one column per listed
    ``col`` value; a cell with no rows is null."""
    return df.groupBy(row).agg(*[
        F.nullif(F.count_if(F.col(col) == F.lit(v)), F.lit(0)).cast("long").alias(v) for v in values])


def top_values(df: DataFrame, col: str, k: int = 10) -> DataFrame:
    """The k most frequent values (null is a value), ties by value with null
    first; n, share of all rows and rank."""
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc_nulls_first(col)).limit(k)
    # Cut to k rows already.
    w = Window.orderBy(F.desc("n"), F.asc_nulls_first(col))
    return top.select(F.col(col).alias("value"), F.col("n").cast("long").alias("n"),
                      (F.col("n") / total * 100.0).alias("pct"),
                      F.row_number().over(w).cast("long").alias("rank"))


def pair_frequencies(df: DataFrame, a: str, b: str) -> DataFrame:
    """Rows per (a, b) pair, nulls included, with share of all rows."""
    total = df.select(F.count(F.lit(1))).scalar()
    return df.groupBy(a, b).agg(F.count(F.lit(1)).alias("n")).select(
        a, b, F.col("n").cast("long").alias("n"), (F.col("n") / total * 100.0).alias("pct"))


# What to do about a finding, by what was measured: (measure, affected percent
# from which the advice holds, advice). The last one that holds is taken.
ADVICE = (
    ("missing", 0, "leave null"),
    ("missing", 5, "leave null and report the gap beside every average"),
    ("missing", 60, "don't analyse alone; look for another source"),
    ("far from the middle half", 0, "keep; prefer medians to means"),
    ("far from the middle half", 10, "keep; analyse on a logarithmic scale"),
    ("negative", 0, "check the sign with the source; leave out of totals"),
    ("above 100 percent", 0, "cap at 100"),
    ("years ahead", 0, "set to null"),
    ("end not after start", 0, "flag the project; leave out of durations"),
    ("codes in both lists", 0, "keep the active entry"),
)


def cleaning_plan(missing: DataFrame, outliers: DataFrame, ranges: DataFrame, overlap: DataFrame,
                  future: DataFrame, order: DataFrame, active_name: str = preset.FEED_ACTIVE) -> DataFrame:
    """What the audits found, worst first: ``dataset``, ``variable``, ``issue``
    (the measure), ``affected_pct`` (null where only a count is known),
    ``affected_rows`` (null where only a share is known), ``severity`` and
    ``strategy``. Measures that affect nothing aren't findings."""
    none = F.lit(None).cast("double")

    def found(df: DataFrame, dataset: Column, variable: Column, issue: str, share: Column, rows: Column) -> DataFrame:
        return df.select(dataset.alias("dataset"), variable.alias("variable"), F.lit(issue).alias("issue"),
                         share.cast("double").alias("affected_pct"), rows.cast("long").alias("affected_rows"))

    table, column, active = F.col("table"), F.col("column_name"), F.lit(active_name)
    progress = ranges.where(column.isin(*preset.PROGRESS_COLUMNS))
    findings = [
        found(missing, table, column, "missing", F.col("pct_missing"), none),
        found(outliers, table, column, "far from the middle half", F.col("pct_out"), none),
        found(ranges, table, column, "negative", none, F.col("n_negative")),
        found(progress, table, column, "above 100 percent", none, F.col("n_above_100")),
        found(future, active, column, "years ahead", none, F.col("n_future")),
        found(order, active, F.lit("FEC_FIN_EJECUCION"), "end not after start", none, F.col("n_bad")),
        found(overlap.where("set_name = 'detalle_cierre'"), active, F.lit(preset.KEY), "codes in both lists", none, F.col("n_keys")),
    ]
    rows = reduce(DataFrame.unionAll, findings).where("affected_pct > 0 or affected_rows > 0")
    share, advice = F.coalesce("affected_pct", F.lit(0.0)), F.lit(None).cast("string")
    for issue, least, text in ADVICE:
        advice = F.when((F.col("issue") == issue) & (share >= least), F.lit(text)).otherwise(advice)
    severity = F.when(share >= 50, "high").when((share >= 5) | F.col("affected_pct").isNull(), "medium").otherwise("low")
    return (rows.withColumn("severity", severity).withColumn("strategy", advice)
            .orderBy(F.desc_nulls_last("affected_pct"), F.desc_nulls_last("affected_rows"), "dataset", "variable"))
