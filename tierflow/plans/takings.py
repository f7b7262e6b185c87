"""Provisional revenue: point-of-sale totals before validation and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.functions.amounts import total
from tierflow.plans import entities
from tierflow.plans.publishing import CheckFailed, ExpectationLog, Report, publish
from tierflow.plans.reports import FRANCHISE_DAILY


def takings(typed_sales_df: DataFrame) -> DataFrame:
    """Sum reported revenue by franchise and day. Revenue is null for a day with no parseable amount."""
    grouped_sales = typed_sales_df.groupBy(
        "franchise_id", F.col("txn_date").alias("sales_date")
    )
    return grouped_sales.agg(F.sum("total_price").alias("revenue"))


PROVISIONAL_TAKINGS = Report(
    "provisional_takings",
    "What each shop's tills have reported for each day, unvalidated",
    lambda layers: takings(layers.typed(entities.transactions())),
    abort=FRANCHISE_DAILY.abort,
    monitor=FRANCHISE_DAILY.monitor,
)


def try_publishing_takings(typed_sales_df: DataFrame, target: str) -> DataFrame:
    """Publish provisional revenue unless a franchise ID or date is null, and return a one-row summary.

    The summary has the counts of both checks, a ``published`` flag, and the table's resulting row count and revenue.
    """
    spark = typed_sales_df.sparkSession
    revenue_df = takings(typed_sales_df)
    table = PROVISIONAL_TAKINGS.table(spark, target)
    try:
        pk_result, revenue_result = publish(
            PROVISIONAL_TAKINGS, revenue_df, table, ExpectationLog(spark, target)
        )
    except CheckFailed as exc:
        pk_result, revenue_result = exc.outcomes
    stored_df = table.read() if table.exists() else revenue_df.limit(0)
    return stored_df.agg(
        F.lit(pk_result.passed_records + pk_result.failed_records)
        .cast("bigint")
        .alias("candidate_rows"),
        F.lit(pk_result.failed_records).cast("bigint").alias("pk_violations"),
        F.lit(revenue_result.failed_records).cast("bigint").alias("revenue_violations"),
        F.lit(not pk_result.failed_records).alias("published"),
        F.count("*").alias("stored_rows"),
        total("revenue").alias("stored_revenue"),
    )
