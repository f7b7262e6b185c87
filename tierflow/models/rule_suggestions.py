"""Infer candidate data quality rules from each source's history.

Each rule type groups a column's values into classes: by presence, upper-cased value, regex pattern, or leading digit
and magnitude. A rule accepts the classes that were frequent before a cutoff and is suggested if they cover nearly all
of that history. It is then backtested on the rows ingested since the cutoff.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.functions.amounts import percent
from tierflow.functions.text import blank_to_null
from tierflow.jobs import job
from tierflow.operators.joins import lookup_join, union_all
from tierflow.plans.layers import Layers
from tierflow.plans.warehouse import open_layers
from tierflow.quality.profiles import PROFILE_KEY, unpivot_sources
from tierflow.session import materialize

# Minimum share of a column's history for a value or pattern to be accepted. This caps each list at 100 entries.
_MIN_CLASS_SHARE = 0.01
# Maximum share of the history that a range rule may exclude from each tail.
_TAIL_SHARE = 0.002
_PERIODS = ("history", "recent")


def _infer_pattern(value: Column) -> Column:
    """Build a regex from ``value`` by replacing runs of letters and digits with character classes."""
    escaped = F.regexp_replace(value, r"[\\.^$|?*+()\[\]{}]", r"\\$0")
    template = F.regexp_replace(
        F.regexp_replace(escaped, r"\p{L}+", "a"), "[0-9]+", "9"
    )
    return F.replace(
        F.replace(template, F.lit("a"), F.lit(r"\p{L}+")), F.lit("9"), F.lit("[0-9]+")
    )


def _to_finite_number(value: Column) -> Column:
    """Cast ``value`` to double as a range rule would, returning null unless the result is finite.

    The regex is only a prefilter that avoids slow failing casts on non-numeric text.
    """
    number = value.try_cast("double")
    may_be_number = value.rlike(
        r"\A[\x00-\x20]*+[+-]?[0-9.]++(?:[a-zA-Z]\S*+)?[\x00-\x20]*+\z"
    )
    return F.when(may_be_number, F.when(F.abs(number) < math.inf, number))


def _magnitude(number: Column) -> Column:
    """Return the place value of the leading digit, with a minimum of 1."""
    return F.pow(F.lit(10.0), F.floor(F.log10(F.greatest(F.abs(number), F.lit(1.0)))))


def _count_classes(layers: Layers, cutoff: datetime) -> DataFrame:
    """Count ``history`` and ``recent`` rows per column, ``rule_kind`` and ``class``."""

    def is_declared_in(attr: str) -> Column:
        columns = [
            f"{entity.source}.{name.lower()}"
            for entity in layers.entities
            for name in getattr(entity, attr)
        ]
        return F.concat_ws(".", "source_table", F.lower("column_name")).isin(columns)

    # IDs are only checked for presence, so collapse them to one value. Sensitive values must not leak into a rule.
    value = F.col("value")
    is_id = is_declared_in("ids")
    normalized_value = F.when(is_id & (F.trim(value) != ""), "id").otherwise(
        blank_to_null(value)
    )
    can_profile_values = ~is_id & ~is_declared_in("sensitive")
    number = F.when(can_profile_values, _to_finite_number(value))
    classes = {
        "not_null": F.when(value.isNull(), "blank").otherwise("filled"),
        "allowed_values": F.when(can_profile_values, F.upper(value)),
        "pattern": F.when(~is_id, _infer_pattern(value)),
        "range": (F.floor(number / _magnitude(number)) * _magnitude(number)).cast(
            "string"
        ),
    }
    class_by_rule_kind = F.map_from_arrays(
        F.lit(list(classes)), F.array(*classes.values())
    )
    is_history = F.col("_ingested_at") < F.lit(cutoff)
    return (
        unpivot_sources(layers, "_ingested_at")
        .groupBy(*PROFILE_KEY, normalized_value.alias("value"))
        .agg(
            F.count_if(is_history).alias("history"),
            F.count_if(~is_history).alias("recent"),
        )
        .select(
            *PROFILE_KEY,
            "history",
            "recent",
            F.explode(class_by_rule_kind).alias("rule_kind", "class"),
        )
        .dropna(subset="class")
        .groupBy(*PROFILE_KEY, "rule_kind", "class")
        .agg(F.sum("history").alias("history"), F.sum("recent").alias("recent"))
    )


def _accepted_classes(counts: DataFrame) -> DataFrame:
    """Return the classes that each rule type would accept."""
    kind = F.col("rule_kind")
    categorical = counts.filter(
        (
            kind.isin("allowed_values", "pattern")
            & (F.col("history") >= F.col("history_filled") * _MIN_CLASS_SHARE)
        )
        | ((kind == "not_null") & (F.col("class") == "filled"))
    )
    # Window partitions stay small: there are only a few thousand combinations of leading digit and magnitude.
    window = Window.partitionBy(*PROFILE_KEY).orderBy(F.col("class").try_cast("double"))
    lower_tail_count = F.sum("history").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    upper_tail_count = F.sum("history").over(
        window.rowsBetween(0, Window.unboundedFollowing)
    )
    bins = counts.filter(kind == "range").withColumn(
        "depth", F.least(lower_tail_count, upper_tail_count)
    )
    return union_all(
        [
            categorical,
            bins.filter(F.col("depth") > F.col("history_filled") * _TAIL_SHARE).drop(
                "depth"
            ),
        ]
    )


def _rule_condition_sql() -> Column:
    """Render the rule as a SQL predicate over the source columns. Only not-null rules reject blank values."""

    def to_string_literal(text: Column) -> Column:
        return F.format_string("'%s'", F.regexp_replace(text, r"['\\]", r"\\$0"))

    def to_numeric_literal(number: Column) -> Column:
        integer_literal = F.when(
            F.abs(number) < 2**53, number.try_cast("bigint").cast("string")
        )
        return F.coalesce(integer_literal, F.format_string("double('%s')", number))

    value_sql = F.format_string(
        "nullif(trim(string(`%s`)), '')", F.regexp_replace("column_name", "`", "``")
    )
    bounds = F.transform("classes", lambda bound: bound.try_cast("double"))
    upper_bound = F.array_max(bounds) + _magnitude(F.array_max(bounds) + 0.5)
    range_sql = "%1$s IS NULL OR try_cast(%1$s AS double) >= %2$s AND try_cast(%1$s AS double) < %3$s"
    values = F.array_join(F.transform("classes", to_string_literal), ", ")
    pattern = to_string_literal(
        F.format_string(r"\A(?:%s)\z", F.array_join("classes", "|"))
    )
    kind = F.col("rule_kind")
    return (
        F.when(kind == "not_null", F.format_string("%s IS NOT NULL", value_sql))
        .when(
            kind == "allowed_values",
            F.format_string("%1$s IS NULL OR upper(%1$s) IN (%2$s)", value_sql, values),
        )
        .when(
            kind == "pattern",
            F.format_string("%1$s IS NULL OR %1$s RLIKE %2$s", value_sql, pattern),
        )
        .otherwise(
            F.format_string(
                range_sql,
                value_sql,
                to_numeric_literal(F.array_min(bounds)),
                to_numeric_literal(upper_bound),
            )
        )
    )


def _column_row_counts(counts: DataFrame) -> DataFrame:
    """Count total and non-blank rows per period for each column with at least one non-blank historical value."""
    is_filled = F.col("class") == "filled"
    return (
        counts.filter("rule_kind = 'not_null'")
        .groupBy(*PROFILE_KEY)
        .agg(
            *[F.sum(period).alias(f"{period}_rows") for period in _PERIODS],
            *[
                F.sum(F.when(is_filled, F.col(period)).otherwise(0)).alias(
                    f"{period}_filled"
                )
                for period in _PERIODS
            ],
        )
        .filter(F.col("history_filled") > 0)
    )


def _judged(period: str) -> Column:
    """Return the number of rows in ``period`` that a rule applies to."""
    return F.when(F.col("rule_kind") == "not_null", F.col(f"{period}_rows")).otherwise(
        F.col(f"{period}_filled")
    )


def _period_metrics(period: str) -> list[Column]:
    total = F.col(f"{period}_rows")
    failures = _judged(period) - F.col(period)
    return [
        total,
        failures.alias(f"{period}_failures"),
        percent(total - failures, total).alias(f"{period}_pass_pct"),
    ]


@job
def suggest_quality_rules(
    spark: SparkSession, source: str, cutoff: datetime, least_support: float = 0.95
) -> DataFrame:
    """Suggest not-null, allowed-value, pattern and range rules, with their pass rates before and after ``cutoff``.

    Each ``condition`` is a SQL predicate over the source columns. A much lower pass rate on recent rows indicates data
    drift or an overly strict rule. ``supporting_rows`` is the number of values a rule was inferred from, which helps
    identify rules based on a small sample.
    """
    counts = materialize(_count_classes(open_layers(spark, source), cutoff))
    row_counts = _column_row_counts(counts)
    rules = (
        _accepted_classes(lookup_join(counts, row_counts, PROFILE_KEY, "inner"))
        .groupBy(*row_counts.columns, "rule_kind")
        .agg(
            F.sort_array(F.collect_list("class")).alias("classes"),
            *[F.sum(name).alias(name) for name in _PERIODS],
        )
        .filter(F.col("history") >= _judged("history") * least_support)
    )
    return rules.select(
        *PROFILE_KEY,
        "rule_kind",
        F.concat_ws("_", "column_name", "rule_kind").alias("rule"),
        _rule_condition_sql().alias("condition"),
        F.col("history").alias("supporting_rows"),
        *_period_metrics("history"),
        *_period_metrics("recent"),
    )
