"""Trailing periods relative to the latest date in a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.functions.amounts import total


def with_age_days(
    df: DataFrame, date_col: str, as_of: DataFrame | None = None
) -> DataFrame:
    """Add ``as_of``, the table's latest ``date_col``, and ``age_days``, each row's age in days on that date.

    The latest date is a scalar subquery over ``df``. If ``df`` is expensive to compute, pass a cheaper single-value
    query as ``as_of``.
    """
    latest_date = df.select(F.max(date_col)) if as_of is None else as_of
    return df.withColumn("as_of", latest_date.scalar()).withColumn(
        "age_days", F.datediff("as_of", date_col)
    )


def period_total(amount_col: str, days: int, periods_back: int = 0) -> Column:
    """Sum ``amount_col`` over the last ``days`` days, offset by ``periods_back`` periods. Requires ``age_days``."""
    min_age_days = periods_back * days
    return total(
        amount_col, F.col("age_days").between(min_age_days, min_age_days + days - 1)
    )
