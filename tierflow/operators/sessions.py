"""Gap-based sessionization of activity intervals."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierflow.functions.times import period_start, add_duration


def merge_sessions(
    intervals: DataFrame,
    key: Sequence[str],
    start_col: str,
    end_col: str,
    gap: timedelta,
) -> DataFrame:
    """Merge each key's intervals that are at most ``gap`` apart into sessions, summing all other columns.

    An interval is a single event or an existing session, so late events can be merged into stored sessions. Intervals
    that start in the same ``gap``-sized time bucket always share a session and are pre-aggregated before the shuffle,
    which reduces even a hot key to one row per bucket.
    """
    sum_exprs = [
        F.sum(f.name).cast(f.dataType).alias(f.name)
        for f in intervals.schema
        if f.name not in (*key, start_col, end_col)
    ]
    agg_exprs = [
        F.min(start_col).alias(start_col),
        F.max(end_col).alias(end_col),
        *sum_exprs,
    ]
    buckets = intervals.groupBy(*key, period_start(start_col, gap).alias("_slot")).agg(
        *agg_exprs
    )

    key_window = Window.partitionBy(*key).orderBy("_slot")
    max_previous_end = F.max(end_col).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn(
            "_after_pause", F.col(start_col) > add_duration(max_previous_end, gap)
        )
        .withColumn("_session", F.count_if("_after_pause").over(key_window))
        .groupBy(*key, "_session")
        .agg(*agg_exprs)
        .drop("_session")
    )
