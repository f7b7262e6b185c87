"""Size shuffle partitions by row count, keeping the rows sorted per task roughly constant as tables grow."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 500_000
# Smaller tasks are not worth the overhead, even when cores are idle.
_MIN_ROWS_PER_TASK = 20_000
_SAMPLES_PER_TASK = 500
_HOT_KEY_TASK_THRESHOLD = 4


class ShuffleEstimate(NamedTuple):
    """The number of shuffle partitions to use (``tasks``) and whether a single key would overload its task."""

    tasks: int
    has_hot_key: bool


def estimate_shuffle(rows: DataFrame, key: Sequence[str]) -> ShuffleEstimate:
    """Estimate the partition count and key skew from a sample. The estimate affects only query plans, never results."""
    sample_fraction = min(1.0, _SAMPLES_PER_TASK / ROWS_PER_TASK)
    estimated_counts = (
        rows.sample(sample_fraction, seed=0)
        .groupBy(*key)
        .agg((F.count("*") / sample_fraction).alias("_rows"))
    )
    total_rows, max_key_rows = (
        int(count or 0)
        for count in estimated_counts.agg(F.sum("_rows"), F.max("_rows")).first()
    )
    usable_cores = min(
        rows.sparkSession.sparkContext.defaultParallelism,
        total_rows // _MIN_ROWS_PER_TASK,
    )
    return ShuffleEstimate(
        max(total_rows // ROWS_PER_TASK + 1, usable_cores),
        max_key_rows > _HOT_KEY_TASK_THRESHOLD * ROWS_PER_TASK,
    )
