"""Data quality monitoring of the feeds over time and by franchise."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.functions.amounts import fraction, percent
from tierflow.functions.times import DAY, seconds_between
from tierflow.jobs import job
from tierflow.operators import conform
from tierflow.operators.joins import lookup_join
from tierflow.operators.profiling import find_frequent_values
from tierflow.operators.ranking import compute_distribution, quantile
from tierflow.plans import entities
from tierflow.plans.layers import Layers
from tierflow.plans.publishing import ExpectationLog
from tierflow.plans.warehouse import open_layers
from tierflow.session import new_checkpoint_dir


def _daily_outcomes(layers: Layers) -> DataFrame:
    return layers.per_entity(
        lambda entity: conform.count_daily_rule_results(layers.checked(entity), entity)
    )


@job
def expectation_log(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append daily pass and fail counts for every rule and warning to the log, and return this run's entries."""
    log = ExpectationLog(spark, target or new_checkpoint_dir(spark, "log"))
    log.record(
        _daily_outcomes(open_layers(spark, source)).withColumnRenamed(
            "entity", "dataset"
        )
    )
    return log.of_this_run().select(
        "arrival_date",
        F.col("dataset").alias("entity"),
        "rule",
        "severity",
        "passed_records",
        "failed_records",
    )


@job
def rule_failure_spikes(
    spark: SparkSession,
    source: str,
    baseline_days: int = 7,
    factor: int = 3,
    least_failures: int = 10,
) -> DataFrame:
    """Flag the days on which a rule's failure rate exceeds ``factor`` times its trailing baseline rate."""
    window = (
        Window.partitionBy("entity", "rule")
        .orderBy(F.unix_date("arrival_date"))
        .rangeBetween(-baseline_days, -1)
    )
    failed = F.col("failed_records")
    evaluated = failed + F.col("passed_records")
    daily_results = _daily_outcomes(open_layers(spark, source)).withColumns(
        {
            "failed_before": F.sum(failed).over(window),
            "judged_before": F.sum(evaluated).over(window),
        }
    )
    # Cross-multiply to avoid rounding errors, so a rate of exactly `factor` times the baseline is not flagged.
    dtype = "decimal(18,0)"
    is_elevated = failed.cast(dtype) * F.col("judged_before") > evaluated.cast(
        dtype
    ) * (F.col("failed_before") * factor)
    return daily_results.filter(failed > 0).select(
        "arrival_date",
        "entity",
        "rule",
        "failed_records",
        fraction(failed, evaluated).alias("failure_rate"),
        fraction("failed_before", "judged_before").alias("baseline_rate"),
        ((failed >= least_failures) & is_elevated).eqNullSafe(True).alias("is_spike"),
    )


@job
def franchise_quality_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Report the rejection rate and most frequently failed rule for each franchise's sales feed."""
    layers = open_layers(spark, source)
    sales = entities.transactions()
    # Counts are negated so that the smallest struct is the rule with the most failures, with ties broken by name.
    failures = {
        rule.name: F.count_if(F.array_contains("_dq_failed_rules", rule.name))
        for rule in sales.rules
    }
    sort_keys = [
        F.struct((-count).alias("minus_rows"), F.lit(name).alias("name"))
        for name, count in failures.items()
    ]
    franchise_stats = (
        layers.checked(sales)
        .groupBy("franchise_id")
        .agg(
            F.count("*").alias("raw_rows"),
            F.count_if(~F.col("_is_valid")).alias("rejected_rows"),
            F.least(*sort_keys).alias("worst"),
        )
    )
    return franchise_stats.join(layers.franchises, "franchise_id", "left").select(
        "franchise_id",
        "franchise_name",
        "raw_rows",
        "rejected_rows",
        percent("rejected_rows", "raw_rows").alias("quarantine_pct"),
        F.when(F.col("rejected_rows") > 0, F.col("worst.name")).alias("top_rule"),
        (-F.col("worst.minus_rows")).alias("top_rule_rows"),
    )


@job
def supplier_warning_drift(spark: SparkSession, source: str) -> DataFrame:
    """List franchises whose supplier was unknown at ingestion, with the current status of that reference."""
    layers = open_layers(spark, source)
    suppliers = (
        layers.checked(entities.suppliers())
        .groupBy("supplier_id")
        .agg(
            F.min(F.when(F.col("_is_valid"), F.col("_ingested_at"))).alias(
                "supplier_known_at"
            )
        )
        .withColumn("delivered", F.lit(True))
    )
    known_at = F.col("supplier_known_at")
    status = (
        F.when(F.isnull("supplier_id"), "no_supplier")
        .when(known_at.isNotNull(), "resolved")
        .when(F.col("delivered"), "rejected")
        .otherwise("missing")
    )
    return (
        lookup_join(layers.franchises, suppliers, "supplier_id")
        .filter(known_at.isNull() | (known_at > F.col("_ingested_at")))
        .select(
            "franchise_id",
            "supplier_id",
            "_ingested_at",
            "supplier_known_at",
            status.alias("status"),
        )
    )


@job
def arrival_lag_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile the ingestion lag of each franchise's sales, to estimate when a day's data is complete."""
    lag = seconds_between("txn_ts", "_ingested_at").alias("lag")
    lags = compute_distribution(
        open_layers(spark, source).sales.select("franchise_id", lag),
        "lag",
        within=["franchise_id"],
    )
    is_late = F.col("lag") > DAY.total_seconds()
    return lags.groupBy("franchise_id").agg(
        F.sum("rows_equal").alias("transactions"),
        quantile("lag", Fraction(50, 100)).alias("p50_seconds"),
        quantile("lag", Fraction(95, 100)).alias("p95_seconds"),
        F.max("lag").alias("max_seconds"),
        F.sum(F.when(is_late, F.col("rows_equal")).otherwise(0)).alias(
            "late_transactions"
        ),
    )


@job
def approx_hot_keys(spark: SparkSession, source: str, one_in: int = 100) -> DataFrame:
    """Find franchises, customers and products in at least 1/``one_in`` of raw sales, e.g. from a stuck POS terminal."""
    raw = open_layers(spark, source).raw(entities.transactions())
    hot_keys = find_frequent_values(
        raw, ["franchiseid", "customerid", "product"], one_in
    )
    return hot_keys.toDF("column_name", "key_value", "estimated_rows")
