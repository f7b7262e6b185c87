"""Ranks, running totals and exact quantiles without sorting a whole table or skewed group in one task.

Rows are first aggregated by distinct value, which handles any number of ties. The values are then assigned to narrow
logarithmic buckets. Each bucket is sorted independently, and only the bucket totals (a few thousand rows regardless
of data size) are accumulated sequentially. This suits fixed-precision values such as cents or seconds: a bucket has
a relative width of 0.4%, so it can hold many distinct values only if they are all very large.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierflow.operators.joins import lookup_join

_BUCKETS_PER_LOG_UNIT = 256


def compute_distribution(
    df: DataFrame, value_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Compute the cumulative distribution of ``value_col``, with one row per group and distinct non-null value.

    ``rows_equal``, ``rows_above``, ``rows_below`` and ``rows_total`` are row counts within the group. ``sum_at_least``
    is the sum of values greater than or equal to the current one, and ``sum_total`` is the group total.
    """
    value = F.col(value_col)
    bucket = F.signum(value) * F.floor(F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    value_counts = (
        df.filter(value.isNotNull())
        .groupBy(*within, value_col)
        .agg(F.count("*").alias("rows_equal"))
        .withColumns(
            {"_band": bucket, "_sum": value * F.col("rows_equal").cast("decimal(15,0)")}
        )
    )

    group_window = Window.partitionBy(*within).orderBy(F.desc("_band"))
    offset_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_totals = value_counts.groupBy(*within, "_band").agg(
        F.sum("rows_equal").alias("rows"), F.sum("_sum").alias("_sum")
    )
    offsets = bucket_totals.select(
        *within,
        "_band",
        F.zeroifnull(F.sum("rows").over(offset_window)).alias("_rows_higher"),
        F.zeroifnull(F.sum("_sum").over(offset_window)).alias("_sum_higher"),
        F.sum("rows").over(total_window).alias("rows_total"),
        F.sum("_sum").over(total_window).alias("sum_total"),
    )

    bucket_window = (
        Window.partitionBy(*within, "_band")
        .orderBy(value.desc())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = value_counts.withColumns(
        {
            "_rows": F.sum("rows_equal").over(bucket_window),
            "_sum": F.sum("_sum").over(bucket_window),
        }
    )
    rows_at_least = F.col("_rows_higher") + F.col("_rows")
    return lookup_join(
        running_totals, offsets, [*within, "_band"], match_nulls=True
    ).select(
        *within,
        value_col,
        "rows_equal",
        (rows_at_least - F.col("rows_equal")).alias("rows_above"),
        (F.col("rows_total") - rows_at_least).alias("rows_below"),
        "rows_total",
        (F.col("_sum_higher") + F.col("_sum")).alias("sum_at_least"),
        "sum_total",
    )


def with_rank_stats(
    df: DataFrame, value_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add the :func:`compute_distribution` columns and ``rank``, which is 1 for the highest value and shared by ties.

    ``df`` is read more than once, so it should be materialized or cheap to recompute.
    """
    rank_stats = compute_distribution(df, value_col, within).withColumn(
        "rank", F.col("rows_above") + 1
    )
    return lookup_join(df, rank_stats, [*within, value_col], match_nulls=True)


def quantile(value_col: str, probability: Fraction) -> Column:
    """Aggregate :func:`compute_distribution` output to a nearest-rank quantile.

    Returns the value at the 1-based position ``ceil(probability * n)``.
    """
    cumulative_count = F.col("rows_below") + F.col("rows_equal")
    return F.min(
        F.when(
            cumulative_count * probability.denominator
            >= F.col("rows_total") * probability.numerator,
            F.col(value_col),
        )
    )


def top_bottom_band(size: int) -> Column:
    """Label :func:`with_rank_stats` rows as Top, Bottom or Middle. Top takes precedence, and ties widen a band."""
    return (
        F.when(F.col("rows_above") < size, f"Top {size}")
        .when(F.col("rows_below") < size, f"Bottom {size}")
        .otherwise("Middle")
    )
