"""Reconciliation between ingested and published data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.functions.amounts import to_money, total
from tierflow.jobs import job
from tierflow.operators.conform import Entity
from tierflow.operators.joins import lookup_join
from tierflow.operators.latest import changed_columns, latest_before_and_after
from tierflow.operators.sizing import estimate_shuffle
from tierflow.plans import entities
from tierflow.plans.layers import Layers
from tierflow.plans.refresh import get_or_build_warehouse
from tierflow.plans.silver import RUN_COLUMN
from tierflow.plans.warehouse import open_layers


def _latest_around_cutoff(
    layers: Layers, entity: Entity, columns: list[str], cutoff: datetime
) -> DataFrame:
    versions = layers.valid(entity).select(*entity.key, *entity.sequence, *columns)
    return latest_before_and_after(
        versions, entity.key, entity.sequence, F.col("_ingested_at") < F.lit(cutoff)
    )


@job
def duplicate_breakdown(spark: SparkSession, source: str) -> DataFrame:
    """Break down valid rows dropped by deduplication into exact duplicates, updates and same-batch conflicts."""
    layers = open_layers(spark, source)

    def count_duplicates(entity: Entity) -> DataFrame:
        versions = (
            layers.valid(entity.without_warnings)
            .groupBy(*entity.key, "_row_hash")
            .agg(F.count("*").alias("rows"), F.min("_ingested_at").alias("first_seen"))
        )
        batch_counts = versions.groupBy(*entity.key, "first_seen").agg(
            F.sum("rows").alias("rows"), F.count("*").alias("versions")
        )
        row_count = F.zeroifnull(F.sum("rows"))
        version_count = F.zeroifnull(F.sum("versions"))
        key_count = F.count_distinct(*entity.key)
        return batch_counts.agg(
            row_count.alias("valid_rows"),
            key_count.alias("kept"),
            (row_count - version_count).alias("repeats"),
            (F.count("*") - key_count).alias("updates"),
            (version_count - F.count("*")).alias("conflicts"),
        )

    return layers.per_entity(count_duplicates)


@job
def revenue_bridge(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile each day's raw amount to its published revenue, itemizing quarantined and superseded amounts."""
    sales = entities.transactions()
    # Aggregate valid rows by sale and date, so the same pass also finds the date of each sale's latest version.
    sale_id = F.when(F.col("_is_valid"), F.col("transaction_id")).alias("sale")
    subtotals = (
        open_layers(spark, source)
        .checked(sales)
        .groupBy(sale_id, F.col("txn_date").alias("sales_date"))
        .agg(
            F.sum("total_price").alias("amount"),
            F.count_if(F.isnull("total_price")).alias("unpriced_rows"),
            F.max(F.struct("_ingested_at", F.unhex("_row_hash"), "total_price")).alias(
                "latest"
            ),
        )
        .withColumn("winner", F.max("latest").over(Window.partitionBy("sale")))
    )
    is_valid = F.isnotnull("sale")
    clean_amount = total(
        "winner.total_price", is_valid & (F.col("latest") == F.col("winner"))
    )
    return subtotals.groupBy("sales_date").agg(
        total("amount").alias("raw_amount"),
        total("amount", ~is_valid).alias("quarantined_amount"),
        to_money(total("amount", is_valid) - clean_amount).alias("superseded_amount"),
        clean_amount.alias("clean_amount"),
        F.sum("unpriced_rows").alias("unpriced_rows"),
    )


@job
def raw_row_fates(spark: SparkSession, source: str) -> DataFrame:
    """Report the stored outcome of each distinct raw row in a warehouse: current, resent, replaced or quarantined."""
    warehouse = get_or_build_warehouse(spark, source)

    def classify_rows(entity: Entity) -> DataFrame:
        # Hashes make up most of the shuffled data, and converting them to binary halves their size.
        version_columns = [F.unhex("_row_hash").alias("_row_hash"), "_ingested_at"]
        failed_rules = F.array_join("_dq_failed_rules", ",").alias("failed")
        checked = warehouse.checked(entity).select(
            *entity.key, *version_columns, RUN_COLUMN, failed_rules
        )
        current_versions = warehouse.clean(entity).select(
            *entity.key, F.struct(*version_columns).alias("winner")
        )
        num_partitions, has_hot_key = estimate_shuffle(checked, entity.key)
        # Spark's skew join handling only applies to shuffles it plans itself, not to an explicit repartition.
        partitioned = (
            checked if has_hot_key else checked.repartition(num_partitions, *entity.key)
        )
        # The join co-locates duplicate rows in one partition, so counting them needs no extra shuffle.
        distinct_rows = (
            lookup_join(partitioned, current_versions, entity.key)
            .groupBy(*entity.key, "_row_hash", "_ingested_at", "winner")
            .agg(
                F.count("*").alias("copies"),
                F.min(F.struct(RUN_COLUMN, "failed")).alias("verdict"),
            )
        )
        outcome = (
            F.when(F.col("verdict.failed") != "", "quarantined")
            .when(F.struct("_row_hash", "_ingested_at") == F.col("winner"), "current")
            .when(F.col("_row_hash") == F.col("winner._row_hash"), "resent")
            .otherwise("replaced")
        )
        return distinct_rows.select(
            F.col(entity.key[0]).alias("record_id"),
            F.lower(F.hex("_row_hash")).alias("_row_hash"),
            "_ingested_at",
            "copies",
            F.col("verdict")[RUN_COLUMN].alias("run_no"),
            F.col("verdict.failed").alias("dq_failed_rules"),
            outcome.alias("fate"),
            F.lower(F.hex("winner._row_hash")).alias("current_hash"),
        )

    return warehouse.per_entity(classify_rows)


@job
def late_sales_restatement(
    spark: SparkSession, source: str, cutoff: datetime
) -> DataFrame:
    """Return the daily franchise totals before ``cutoff`` that late-arriving or corrected sales have since changed."""
    columns = ["franchise_id", "txn_date", "total_price"]
    sales = _latest_around_cutoff(
        open_layers(spark, source), entities.transactions(), columns, cutoff
    )
    is_before = F.col("side") == 0
    is_after = F.col("side") == 1
    daily_totals = (
        sales.select(F.posexplode(F.array("before", "after")).alias("side", "sale"))
        .filter(F.unix_date("sale.txn_date") < cutoff.timestamp() / 86400)
        .groupBy("sale.franchise_id", F.col("sale.txn_date").alias("sales_date"))
        .agg(
            total("sale.total_price", is_before).alias("revenue_before"),
            total("sale.total_price", is_after).alias("revenue_after"),
            total(F.col("sale.total_price") * F.when(is_before, -1).otherwise(1)).alias(
                "revenue_change"
            ),
            F.count_if(is_before).alias("transactions_before"),
            F.count_if(is_after).alias("transactions_after"),
        )
    )
    return daily_totals.filter(
        "revenue_change <> 0 OR transactions_before <> transactions_after"
    )


@job
def customer_snapshot_diff(
    spark: SparkSession, source: str, cutoff: datetime
) -> DataFrame:
    """List the customers added or changed since ``cutoff`` and their changed columns, for downstream replication."""
    entity = entities.customers()
    compare_columns = [name for name in entity.columns if name not in entity.key]
    customers = _latest_around_cutoff(
        open_layers(spark, source), entity, compare_columns, cutoff
    )
    is_new = F.isnull("before")
    return customers.select(
        "customer_id",
        F.when(is_new, "added").otherwise("changed").alias("change_kind"),
        F.when(is_new, "")
        .otherwise(changed_columns("before", "after", compare_columns))
        .alias("changed_columns"),
        "after._ingested_at",
    ).filter("change_kind = 'added' OR changed_columns <> ''")
