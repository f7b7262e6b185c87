"""Row-level sales streams: validation routing, deduplication and upserts."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.functions.amounts import total
from tierflow.functions.records import mask_raw_records
from tierflow.functions.times import utc_day
from tierflow.jobs import job
from tierflow.operators import conform
from tierflow.operators.joins import tagged_union
from tierflow.plans import entities
from tierflow.plans.cleaning import with_list_as_text
from tierflow.plans.layers import Layers
from tierflow.plans.publishing import ExpectationLog
from tierflow.plans.warehouse import open_layers
from tierflow.session import run_concurrently, materialize, new_checkpoint_dir
from tierflow.sources.batches import BatchHandler, process_available_batches
from tierflow.sources.merge import append_new_keys, merge, filter_new_keys
from tierflow.sources.tables import Batch, Table, partition_by_id_block


def process_checked_sales(
    layers: Layers, target: str, stream_name: str, handler: BatchHandler
) -> None:
    """Cast each pending sales batch, validate it against the clean franchises and customers, and call ``handler``."""
    entity = entities.transactions()
    parent_keys = layers.parent_keys(entity)

    def validate_and_process(raw_df: DataFrame, batch: Batch) -> None:
        handler(conform.checked(raw_df, entity, parent_keys), batch)

    process_available_batches(
        layers.raw_stream(entity), target, stream_name, validate_and_process
    )


@contextmanager
def first_sightings(seen: Table, sales: DataFrame, batch: Batch) -> Iterator[DataFrame]:
    """Yield the distinct rows of ``sales`` not in earlier batches, then record them in ``seen`` if the block succeeds.

    The hash already covers the transaction ID; the ID is also stored so that lookups can prune ID-block partitions.
    """
    dedup_keys = ["transaction_id", "_row_hash"]
    new_df = materialize(sales.withColumn("_row_hash", F.unhex("_row_hash")).distinct())
    if seen.exists():
        new_df = materialize(filter_new_keys(seen, new_df, dedup_keys))
    yield new_df
    seen.append(new_df.select(*dedup_keys), batch)


def sales_lookup_table(spark: SparkSession, path: str, description: str) -> Table:
    """Return a silver table partitioned for lookups by transaction ID."""
    return Table(
        spark, path, description, "silver", [partition_by_id_block("transaction_id")]
    )


@job
def stream_validate_and_route(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Route sales to the valid or rejected table and return totals by arrival date, failed rules and route."""
    target = target or new_checkpoint_dir(spark, "routing")
    entity = entities.transactions()
    expectation_log = ExpectationLog(spark, target)
    valid_table = Table(
        spark,
        f"{target}/valid_transactions",
        "Every valid version of every sale",
        "silver",
    )
    rejected_table = Table(
        spark,
        f"{target}/rejected_transactions",
        "Rejected sales and why they failed",
        "quarantine",
    )

    def process_batch(checked_df: DataFrame, batch: Batch) -> None:
        results_df = materialize(
            checked_df.select(*entity.stored_columns, *conform.VALIDATION_COLUMNS)
        )
        rule_counts_df = conform.count_daily_rule_results(
            results_df, entity
        ).withColumn("dataset", F.lit(entity.name))
        writes = {
            valid_table.append: conform.valid(results_df, entity),
            rejected_table.append: conform.rejected(
                results_df, entity, carry=["total_price"]
            ).hint("rebalance"),
            expectation_log.record: rule_counts_df,
        }
        run_concurrently(
            spark, [partial(write, df, batch) for write, df in writes.items()]
        )

    process_checked_sales(open_layers(spark, source), target, "routing", process_batch)
    routes = {
        "valid": valid_table.read().withColumn("dq_failed_rules", F.lit("")),
        "rejected": with_list_as_text(rejected_table.read(), "dq_failed_rules"),
    }
    columns = ["_ingested_at", "dq_failed_rules", "total_price"]
    return (
        tagged_union(
            "route", {route: df.select(*columns) for route, df in routes.items()}
        )
        .groupBy(
            utc_day("_ingested_at").alias("arrival_date"), "dq_failed_rules", "route"
        )
        .agg(F.count("*").alias("row_count"), total("total_price").alias("amount"))
    )


@job
def stream_drop_resends(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Mask card numbers in raw sales and drop exact duplicates, however late they arrive."""
    target = target or new_checkpoint_dir(spark, "distinct")
    entity = entities.transactions()
    comment = "The raw sales without exact resends"
    table = Table(
        spark,
        f"{target}/distinct_transactions",
        comment,
        "bronze",
        [partition_by_id_block("transactionid")],
    )
    dedup_keys = ["transactionid", "_row_hash"]

    def process_batch(raw_df: DataFrame, batch: Batch) -> None:
        masked_df = mask_raw_records(raw_df, entity.sensitive)
        append_new_keys(
            table, masked_df, dedup_keys, ["_ingested_at"], batch, digests=["_row_hash"]
        )

    process_available_batches(
        open_layers(spark, source).raw_stream(entity), target, "distinct", process_batch
    )
    return table.read().select(
        "_row_hash",
        "transactionid",
        "franchiseid",
        "datetime",
        "totalprice",
        "_ingested_at",
    )


@job
def stream_upsert_transactions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert the latest valid version of each sale, tracking its row count and first ingestion time."""
    target = target or new_checkpoint_dir(spark, "upsert")
    table = sales_lookup_table(
        spark,
        f"{target}/current_sales",
        "The current version of each sale and its sightings",
    )
    entity = entities.transactions()
    value_columns = ["franchise_id", "txn_ts", "product", "quantity", "total_price"]

    def merge_versions(df: DataFrame) -> DataFrame:
        per_sale_df = df.groupBy(*entity.key).agg(
            F.max(F.struct(*entity.sequence, *value_columns)).alias("winner"),
            F.sum("rows_seen").alias("rows_seen"),
            F.min("first_ingested_at").alias("first_ingested_at"),
        )
        latest_columns = [
            f"winner.{name}" for name in (*value_columns, "_row_hash", "_ingested_at")
        ]
        return per_sale_df.select(
            *entity.key, *latest_columns, "rows_seen", "first_ingested_at"
        )

    def process_batch(checked_df: DataFrame, batch: Batch) -> None:
        audit_columns = [
            F.lit(1).alias("rows_seen"),
            F.col("_ingested_at").alias("first_ingested_at"),
        ]
        valid_df = checked_df.filter("_is_valid").select(
            *entity.key, *entity.sequence, *value_columns, *audit_columns
        )
        merge(table, valid_df, entity.key, merge_versions, batch)

    process_checked_sales(open_layers(spark, source), target, "upsert", process_batch)
    return table.read()
