"""Jobs that publish individual reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.jobs import job
from tierflow.plans import reports
from tierflow.plans.publishing import ExpectationLog, Report, publish
from tierflow.plans.warehouse import open_layers
from tierflow.session import run_concurrently, new_checkpoint_dir
from tierflow.sources.landing import ARRIVAL_COLUMN, Clock


def _publish_and_read(
    report: Report, spark: SparkSession, source: str, target: str | None, clock: Clock
) -> DataFrame:
    target = target or new_checkpoint_dir(spark, report.name)
    table = report.table(spark, target)
    publish(
        report,
        report.build(open_layers(spark, source, clock)),
        table,
        ExpectationLog(spark, target),
    )
    return table.read()


@job
def franchise_daily(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    clock: Clock = ARRIVAL_COLUMN,
) -> DataFrame:
    """Publish revenue, transactions, items sold, distinct customers and average basket per franchise and UTC day."""
    return _publish_and_read(reports.FRANCHISE_DAILY, spark, source, target, clock)


@job
def franchise_performance(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    clock: Clock = ARRIVAL_COLUMN,
) -> DataFrame:
    """Publish franchises ranked by revenue, with growth of the last seven days over the previous seven."""
    return _publish_and_read(
        reports.FRANCHISE_PERFORMANCE, spark, source, target, clock
    )


@job
def product_daily(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    clock: Clock = ARRIVAL_COLUMN,
) -> DataFrame:
    """Publish sales per product, day and region. Franchises without a region form a separate group."""
    return _publish_and_read(reports.PRODUCT_DAILY, spark, source, target, clock).drop(
        "_top_price"
    )


@job
def product_performance(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    clock: Clock = ARRIVAL_COLUMN,
) -> DataFrame:
    """Publish products ranked by revenue, using the all-time maximum unit price as the list price."""
    return _publish_and_read(reports.PRODUCT_PERFORMANCE, spark, source, target, clock)


@job
def payment_daily(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    clock: Clock = ARRIVAL_COLUMN,
) -> DataFrame:
    """Publish payment totals per card brand, day and franchise country."""
    return _publish_and_read(reports.PAYMENT_DAILY, spark, source, target, clock)


@job
def supplier_performance(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    clock: Clock = ARRIVAL_COLUMN,
) -> DataFrame:
    """Publish franchise revenue per supplier, including those without sales. Unknown suppliers share the ID -1."""
    return _publish_and_read(reports.SUPPLIER_PERFORMANCE, spark, source, target, clock)


@job
def dq_rules(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    clock: Clock = ARRIVAL_COLUMN,
) -> DataFrame:
    """Publish counts of quarantined rows per failed rule and of clean rows per warning."""
    return _publish_and_read(reports.DQ_RULES, spark, source, target, clock)


@job
def dq_entities(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    clock: Clock = ARRIVAL_COLUMN,
) -> DataFrame:
    """Publish each entity's raw row count, broken down into clean, quarantined and duplicate rows."""
    return _publish_and_read(reports.DQ_ENTITIES, spark, source, target, clock)


@job
def report_expectations(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    clock: Clock = ARRIVAL_COLUMN,
) -> DataFrame:
    """Publish the reports that have expectations, and return the pass and fail counts logged by this run."""
    target = target or new_checkpoint_dir(spark, "report_expectations")
    sales_columns = [
        "franchise_id",
        "customer_id",
        "txn_date",
        "quantity",
        "total_price",
        "payment_method",
    ]
    layers = open_layers(spark, source, clock).reusing_sales(*sales_columns)
    log = ExpectationLog(spark, target)

    def build_and_publish(report: Report) -> None:
        publish(report, report.build(layers), report.table(spark, target), log)

    reports_with_checks = [
        report for report in reports.ALL_REPORTS if report.abort or report.monitor
    ]
    run_concurrently(
        spark, [partial(build_and_publish, report) for report in reports_with_checks]
    )
    return log.of_this_run().select(
        F.col("dataset").alias("report"),
        F.col("rule").alias("expectation"),
        F.col("severity").alias("action"),
        "passed_records",
        "failed_records",
    )
