"""Report compositions: the raw-feed profile and the gold report.

Each returns named small result frames; ``stacked`` puts them into one
table, row for row.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obralens import preset
from obralens.functions.text import clean_text
from obralens.operators import profiling, reports
from obralens.operators.relational import key_overlap
from obralens.sources.feeds import Feeds
from obralens.sources.layers import write_layers


def profile_frames(feeds: Feeds) -> dict[str, tuple[DataFrame, list[str]]]:
    """Numeric columns audited per feed, read as stored."""
    return {preset.FEED_ACTIVE: (feeds.active, preset.PROFILE_ACTIVE_NUMBERS),
            preset.FEED_TRACKING: (feeds.tracking, preset.PROFILE_TRACKING_NUMBERS)}


def stored_with_numbers(feeds: Feeds) -> dict[str, DataFrame]:
    """Feeds as stored, the audited numeric columns converted from raw text."""
    from obralens.operators.cleaning import cast_numeric
    return {preset.FEED_ACTIVE: cast_numeric(feeds.active, preset.PROFILE_ACTIVE_NUMBERS),
            preset.FEED_TRACKING: cast_numeric(feeds.tracking, preset.PROFILE_TRACKING_NUMBERS),
            preset.FEED_CLOSED: feeds.closed}


def cleaned_keys(feeds: Feeds) -> dict[str, DataFrame]:
    """Each feed's project codes, cleaned, in report order."""
    return {name: df.select(clean_text(preset.KEY).alias(preset.KEY))
            for name, df in feeds.by_report_name().items()}


def preliminary_profile(feeds: Feeds, as_of: datetime = preset.DEFAULT_AS_OF,
                        scratch: str | None = None) -> dict[str, DataFrame]:
    """Shapes, missingness, key overlap, outliers, range and date audits,
    distributions and the findings list of the three raw feeds.

    The feeds' numbers are read once into value counts, from which quartiles,
    fences, ranges, boxes and histograms are derived; the findings table is
    derived from the other result frames. With ``scratch``, shared results are
    written there first, independent ones at once, so that no report recomputes
    them."""
    def keep(frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
        if not scratch:
            return frames
        paths = {name: os.path.join(scratch, name) for name in frames}
        write_layers({paths[name]: df for name, df in frames.items()})
        return {name: feeds.active.sparkSession.read.parquet(path) for name, path in paths.items()}

    shared = keep({
        "value_counts": profiling.value_counts(profiling.numeric_long(profile_frames(feeds))),
        # every column, for the findings; the report shows each feed's worst 25
        "missing_profile": profiling.missing_profile(stored_with_numbers(feeds), top=None),
        "key_overlap": key_overlap(cleaned_keys(feeds)),
        "future_date_audit": profiling.future_date_audit(feeds.active, as_of=as_of),
        "date_order_audit": profiling.date_order_audit(feeds.active),
    })
    counts, missing, overlap = shared["value_counts"], shared["missing_profile"], shared["key_overlap"]
    future, order = shared["future_date_audit"], shared["date_order_audit"]
    summary = keep({"summary": profiling.summarize(counts)})["summary"]
    outliers, ranges = profiling.outlier_report(summary), profiling.range_report(summary)
    return {
        "table_shapes": profiling.table_shapes(feeds.by_report_name()),
        "missing_profile": missing.where("rank <= 25"),
        "key_overlap": overlap,
        "iqr_outliers": outliers,
        "range_violations": ranges,
        "box_summary": profiling.box_report(summary),
        "histogram": profiling.histogram(counts),
        "yearly_counts": profiling.yearly_counts(feeds.active),
        "future_date_audit": future,
        "date_order_audit": order,
        "crosstab": profiling.crosstab(feeds.active, "TIENE_AVAN_FISICO", "TIENE_F12B", ["SI", "NO"]),
        "top_values": profiling.top_values(feeds.active, "SITUACION", 10),
        "pair_frequencies": profiling.pair_frequencies(feeds.active, "TIPO_INVERSION", "TIENE_AVAN_FISICO"),
        "cleaning_plan": profiling.cleaning_plan(missing, outliers, ranges, overlap, future, order),
    }


def gold_report(gold: DataFrame, sample_size: int = 15000, seed: int = 42) -> dict[str, DataFrame]:
    """Problem-category shares, gap histogram and sector medians, staleness
    shares and histogram, and the progress scatter sample."""
    return {
        "category_distribution": reports.category_distribution(gold),
        "gap_histogram": reports.gap_histogram(gold),
        "median_gap_top_sectors": reports.median_gap_top_sectors(gold),
        "staleness_thresholds": reports.staleness_thresholds(gold),
        "staleness_histogram": reports.staleness_histogram(gold),
        "progress_sample": reports.progress_sample(gold, sample_size, seed),
    }


def stacked(frames: Mapping[str, DataFrame]) -> DataFrame:
    """One row per row of every frame: ``report`` and its columns as a JSON
    object in ``row``, nulls included."""
    parts = [df.select(F.lit(name).alias("report"), F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row"))
             for name, df in frames.items()]
    return reduce(DataFrame.unionAll, parts)
