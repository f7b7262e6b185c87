"""May 2024 month-end close: job wrappers that supply the month's cutoff dates and business rules.

The underlying jobs do not hard-code any dates. Their SQL definitions use this month's values.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tierflow.models import price_limits, rule_suggestions
from tierflow.plans import entities, erasure, refresh, upkeep
from tierflow.quality import reconciliation

MONTH_START = datetime(2024, 5, 1, tzinfo=timezone.utc)
MONTH_END = datetime(2024, 6, 1, tzinfo=timezone.utc)


def refresh_full(spark: SparkSession, source: str) -> DataFrame:
    """Rebuild the warehouse as of the end of the month."""
    return refresh.refresh_full(spark, source, clock=MONTH_END)


def late_sales_restatement(spark: SparkSession, source: str) -> DataFrame:
    """Report earlier daily shop totals restated by late-arriving data received during the month."""
    return reconciliation.late_sales_restatement(spark, source, MONTH_START)


def customer_snapshot_diff(spark: SparkSession, source: str) -> DataFrame:
    """List the customers added or changed since the start of the month."""
    return reconciliation.customer_snapshot_diff(spark, source, MONTH_START)


def learned_price_limits(spark: SparkSession, source: str) -> DataFrame:
    """Validate the month's prices against limits learned from data received before the month."""
    return price_limits.learned_price_limits(spark, source, MONTH_START)


def suggest_quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Suggest data quality rules from data received before the month, and evaluate them on the month's data."""
    return rule_suggestions.suggest_quality_rules(spark, source, MONTH_START)


def erase_customers(spark: SparkSession, source: str) -> DataFrame:
    """Erase customers with no purchases since the start of the month."""
    return erasure.erase_customers(spark, source, lapsed_since=MONTH_START)


def reprocess_after_rule_change(spark: SparkSession, source: str) -> DataFrame:
    """Accept cash as a valid payment method and apply the change to all historical sales."""
    payment_rule = f"payment_method IN {(*entities.CARD_BRANDS, 'CASH')}"
    return upkeep.reprocess_after_rule_change(
        spark, source, "transactions", "payment_method_valid", payment_rule
    )
