"""Helpers for profiling all columns of a table in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.functions.records import named
from tierflow.functions.text import to_string


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], *id_cols: Column | str
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``column_name`` and string ``value``, keeping ``id_cols``."""
    pairs = [
        F.struct(
            F.lit(name).alias("column_name"), to_string(named(name)).alias("value")
        )
        for name in columns
    ]
    return df.select(*id_cols, F.inline(F.array(*pairs)))


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], one_in: int
) -> DataFrame:
    """Return the non-null values of ``columns`` that occur in at least ``1 / one_in`` of rows, with their ``count``.

    The first pass finds candidates using a fixed number of counters per column, with no false negatives. The second
    computes exact counts for those candidates only, so the long tail of rare values is never shuffled.
    """
    selected = df.select(*columns)
    candidates = selected.stat.freqItems(
        list(columns), support=1 / (2 * one_in)
    ).first()
    candidate_exprs = [
        F.when(
            F.col(name).isin([value for value in values if value is not None]),
            F.col(name),
        ).alias(name)
        for name, values in zip(columns, candidates, strict=True)
    ]
    counts = (
        unpivot_columns(selected.select(*candidate_exprs), columns)
        .dropna()
        .groupBy("column_name", "value")
        .count()
    )
    return counts.filter(
        F.col("count") * one_in >= selected.select(F.count("*")).scalar()
    )
