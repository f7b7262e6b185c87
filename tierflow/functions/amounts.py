"""Exact sums and ratios for monetary amounts and counts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(22,2)"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def to_money(amount: Column | str) -> Column:
    """Cast an amount to the decimal type used in reports, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TYPE)


def total(amount: Column | str, condition: Column | None = None) -> Column:
    """Sum ``amount``, optionally only over rows matching ``condition``. Return 0 if there are no values."""
    return to_money(
        F.sum(amount if condition is None else F.when(condition, _to_column(amount)))
    )


def _divide_half_up(
    numerator: Column | str, denominator: Column | str, factor: int
) -> Column:
    """Round ``factor * numerator / denominator`` to the nearest integer, with ties away from zero.

    Integer division avoids double rounding: decimal division would round to its own scale before the target scale.
    """
    numerator = _to_column(numerator).cast(MONEY_TYPE)
    denominator = _to_column(denominator).cast(MONEY_TYPE)
    doubled_quotient = F.call_function(
        "div", numerator * (2 * factor), F.nullifzero(denominator)
    )
    return doubled_quotient - F.call_function("div", doubled_quotient, F.lit(2))


def average(amount: Column | str, count: Column | str) -> Column:
    """Return ``amount / count`` rounded to cents, or null if ``count`` is 0."""
    return (_divide_half_up(amount, count, 100) * F.lit(Decimal("0.01"))).cast(
        MONEY_TYPE
    )


def percent(part: Column | str, whole: Column | str, places: int = 2) -> Column:
    """Return ``part`` as a rounded percentage of ``whole``, or null if ``whole`` is 0."""
    return _divide_half_up(part, whole, 10 ** (places + 2)) / 10**places


def growth_percent(latest: Column | str, previous: Column | str) -> Column:
    """Return the percent change from ``previous`` to ``latest`` to one decimal place, or null if ``previous`` is 0."""
    return percent(_to_column(latest) - _to_column(previous), previous, places=1)


def fraction(part: Column | str, whole: Column | str) -> Column:
    """Return ``part / whole`` as an unrounded double, or null if ``whole`` is 0."""
    return F.try_divide(
        _to_column(part).cast("double"), _to_column(whole).cast("double")
    )
