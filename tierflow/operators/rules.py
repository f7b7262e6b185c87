"""Data quality rules: named row-level conditions, where a null result counts as a failure."""

from __future__ import annotations

import operator
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cached_property, reduce
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.functions.text import string_map
from tierflow.functions.times import add_duration
from tierflow.operators.joins import match_flag_name

if TYPE_CHECKING:
    from tierflow.operators.conform import Entity


@dataclass(frozen=True)
class ForeignKey:
    """A column that references the key of the ``parent`` entity's clean table."""

    column: str
    parent: Entity

    @property
    def marker(self) -> str:
        """The name of the flag column that is true where a matching parent row exists."""
        return match_flag_name(self.column)


@dataclass(frozen=True, eq=False)
class Rule:
    """A row-level condition, as a Column or SQL expression. ``link`` is the foreign key lookup it needs, if any."""

    name: str
    condition: Column | str
    link: ForeignKey | None = None

    @cached_property
    def outcome(self) -> Column:
        """The condition as a nullable boolean column."""
        return (
            F.expr(self.condition)
            if isinstance(self.condition, str)
            else self.condition
        )

    @cached_property
    def passes(self) -> Column:
        """Whether the row passes the rule, with null treated as false."""
        return self.outcome.eqNullSafe(True)


def not_null(*columns: str, name: str | None = None) -> Rule:
    """Require all ``columns`` to be non-null."""
    return Rule(
        name or f"{'_'.join(columns)}_not_null",
        reduce(operator.and_, map(F.isnotnull, columns)),
    )


def one_of(
    name: str,
    column: str,
    allowed_values: Collection[object],
    *,
    optional: bool = False,
) -> Rule:
    """Require the value to be in ``allowed_values``. Nulls pass if ``optional``."""
    is_allowed = F.col(column).isin(*allowed_values)
    return Rule(name, F.isnull(column) | is_allowed if optional else is_allowed)


def between(name: str, column: str, min_value: object, max_value: object) -> Rule:
    """Require the value to be between ``min_value`` and ``max_value``, inclusive."""
    return Rule(name, F.col(column).between(min_value, max_value))


def positive(name: str, column: str) -> Rule:
    """Require the value to be greater than zero."""
    return Rule(name, F.col(column) > 0)


def matches(name: str, column: str, pattern: str) -> Rule:
    """Require the entire string, including any trailing newline, to match a regular expression."""
    return Rule(name, F.col(column).rlike(rf"\A(?:{pattern})\z"))


def valid_coordinates(name: str, latitude: str, longitude: str) -> Rule:
    """Require latitude and longitude to be non-null and within their valid ranges."""
    return Rule(name, (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180))


def equals_product(name: str, result_col: str, left_col: str, right_col: str) -> Rule:
    """Require ``result_col`` to equal ``left_col * right_col`` exactly."""
    return Rule(name, F.col(result_col) == F.try_multiply(left_col, right_col))


def within_time_range(
    name: str,
    column: str,
    earliest: datetime,
    allowance: timedelta,
    reference_col: str = "_ingested_at",
) -> Rule:
    """Require the timestamp to be between ``earliest`` and ``reference_col + allowance``, inclusive."""
    return Rule(
        name,
        F.col(column).between(F.lit(earliest), add_duration(reference_col, allowance)),
    )


def known(name: str, column: str, parent: Entity, *, optional: bool = False) -> Rule:
    """Require referential integrity with the clean table of ``parent``. Nulls pass if ``optional``."""
    foreign_key = ForeignKey(column, parent)
    has_parent = F.col(foreign_key.marker)
    return Rule(
        name, F.isnull(column) | has_parent if optional else has_parent, foreign_key
    )


def all_pass(rules: Sequence[Rule]) -> Column:
    """Return whether a row passes every rule.

    The ``coalesce`` stops the optimizer from splitting the predicate. Otherwise each conjunct would be pushed down
    below the type casts and parse the same strings again.
    """
    return F.coalesce(
        reduce(operator.and_, (rule.outcome for rule in rules), F.lit(True)),
        F.lit(False),
    )


def failed_rule_names(rules: Sequence[Rule]) -> Column:
    """Return the names of a row's failed rules in declaration order, or an empty array (never null) if all pass."""
    outcomes = [F.when(rule.outcome, "").otherwise(rule.name) for rule in rules]
    return F.array_remove(F.array(F.lit(""), *outcomes), "")


def count_outcomes(
    df: DataFrame,
    failed_rules: Column,
    severities: Mapping[str, str],
    by: Sequence[str],
) -> DataFrame:
    """Count passed and failed records per group and rule, using each row's ``failed_rules`` array.

    ``severities`` must list every rule, so that rules with no failures are also reported.
    """
    pattern_counts = df.groupBy(*by, failed_rules.alias("_failed")).count()
    per_rule = pattern_counts.select(
        "*", F.explode(string_map(severities)).alias("rule", "severity")
    )
    failed_count = F.sum(
        F.when(F.array_contains("_failed", F.col("rule")), F.col("count")).otherwise(0)
    )
    return per_rule.groupBy(*by, "rule", "severity").agg(
        (F.sum("count") - failed_count).alias("passed_records"),
        failed_count.alias("failed_records"),
    )
