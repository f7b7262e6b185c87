"""Skew-tolerant window operations for keys that may have too many rows for one task.

Rows are range-partitioned by key and sort order into roughly equal partitions, so a hot key spans many of them. Windows
run within each partition, and a small per-partition summary propagates state across partition boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierflow.session import materialize


def _range_partition(
    df: DataFrame, key: str, order_by: Sequence[Column | str]
) -> DataFrame:
    # Range boundaries are sampled, so materialize to keep partition ids stable across reads.
    return materialize(
        df.repartitionByRange(key, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )


def with_previous_value(
    df: DataFrame, key: str, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the last non-null ``value_col`` among the preceding rows with the same ``key``.

    ``key`` must not be null, and ``order_by`` must be unique within each key.
    """
    df = _range_partition(df, key, order_by)
    boundaries = df.groupBy("_slice").agg(
        F.min(key).alias("first_key"),
        F.max(
            F.when(F.isnotnull(value_col), F.struct(key, *order_by, value_col))
        ).alias("last"),
    )
    start_marker = F.struct(
        F.col("first_key").alias(key),
        F.lit(False).alias("leaves"),
        F.lit(None).alias(value_col),
    )
    end_marker = F.struct(
        f"last.{key}", F.lit(True).alias("leaves"), f"last.{value_col}"
    )
    boundary_window = Window.partitionBy(key).orderBy("_slice", "leaves")
    carried_values = (
        boundaries.select("_slice", F.inline(F.array(start_marker, end_marker)))
        .withColumn(
            "_carried", F.last(value_col, ignorenulls=True).over(boundary_window)
        )
        .filter(~F.col("leaves") & F.isnotnull("_carried"))
        .select(key, "_slice", "_carried")
    )
    preceding_window = (
        Window.partitionBy(key, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    locally_filled = df.withColumn(
        output_col, F.last(value_col, ignorenulls=True).over(preceding_window)
    )
    joined = locally_filled.join(carried_values, [key, "_slice"], "left")
    return joined.withColumn(output_col, F.coalesce(output_col, "_carried")).drop(
        "_slice", "_carried"
    )


def with_row_number(
    df: DataFrame, key: str, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per ``key``. ``order_by`` must be unique within each key."""
    df = _range_partition(df, key, order_by)
    offset_window = (
        Window.partitionBy(key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.zeroifnull(F.sum("count").over(offset_window)).alias("_before")
    offsets = df.groupBy(key, "_slice").count().select(key, "_slice", offset)
    row_number = F.col("_before") + F.row_number().over(
        Window.partitionBy(key, "_slice").orderBy(*order_by)
    )
    return (
        df.join(offsets, [key, "_slice"])
        .withColumn(output_col, row_number)
        .drop("_slice", "_before")
    )


def build_validity_periods(
    versions: DataFrame, key: str, time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build numbered SCD Type 2 validity periods, starting a new one whenever ``tracked_cols`` change.

    ``versions`` must have one row per ``key`` and ``time_col``. ``valid_to`` is exclusive: it equals the next period's
    ``valid_from`` and is null for the last period.
    """
    partitioned = _range_partition(
        versions.select(key, time_col, F.struct(*tracked_cols).alias("state")),
        key,
        [time_col],
    )
    local_window = Window.partitionBy(key, "_slice").orderBy(time_col)
    boundary_window = Window.partitionBy(key).orderBy("_slice")

    closing_states = partitioned.groupBy(key, "_slice").agg(
        F.max_by("state", time_col).alias("state")
    )
    opening_states = closing_states.select(
        key, "_slice", F.lag("state").over(boundary_window).alias("opening")
    )
    previous_state = F.coalesce(F.lag("state").over(local_window), "opening")
    changes = materialize(
        partitioned.join(opening_states, [key, "_slice"])
        .withColumn("changed", ~F.col("state").eqNullSafe(previous_state))
        .filter("changed")
        .select(key, "_slice", time_col, "state")
    )

    offset_window = boundary_window.rowsBetween(Window.unboundedPreceding, -1)
    partition_stats = (
        changes.groupBy(key, "_slice")
        .agg(F.count("*").alias("periods"), F.min(time_col).alias("first_change"))
        .select(
            key,
            "_slice",
            F.zeroifnull(F.sum("periods").over(offset_window)).alias("periods_before"),
            F.lead("first_change").over(boundary_window).alias("next_change"),
        )
    )
    return changes.join(partition_stats, [key, "_slice"]).select(
        key,
        (F.col("periods_before") + F.row_number().over(local_window))
        .cast("int")
        .alias("version_no"),
        "state.*",
        F.col(time_col).alias("valid_from"),
        F.coalesce(F.lead(time_col).over(local_window), "next_change").alias(
            "valid_to"
        ),
    )


def join_as_of(
    events: DataFrame,
    periods: DataFrame,
    key: str,
    time_col: str,
    attribute_cols: Sequence[str],
) -> DataFrame:
    """As-of join each event to the ``attribute_cols`` of the :func:`build_validity_periods` row valid at ``time_col``.

    Events before the first period match the first period. Events and periods are unioned and forward-filled, so the
    cost scales with their sum, whereas a range join would pair every event of a key with all of its periods.
    """
    period_starts = periods.select(
        key,
        F.when(F.col("version_no") > 1, F.col("valid_from")).alias(time_col),
        F.struct(*attribute_cols).alias("_period"),
    )
    timeline = events.unionByName(period_starts, allowMissingColumns=True).withColumn(
        "_is_event", F.isnull("_period")
    )
    filled = with_previous_value(
        timeline, key, [time_col, "_is_event"], "_period", "_in_force"
    )
    return filled.filter("_is_event").select(*events.columns, "_in_force.*")
