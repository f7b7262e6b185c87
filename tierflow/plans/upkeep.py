"""Warehouse maintenance that ingests no new data: reprocessing after a rule change, and table compaction."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.functions.amounts import total
from tierflow.jobs import job
from tierflow.operators.joins import tagged_union
from tierflow.plans.refresh import validate_new_rows, get_or_build_warehouse
from tierflow.plans.reports import PAYMENT_DAILY
from tierflow.plans.restating import publish_reports
from tierflow.plans.warehouse import Warehouse, is_warehouse
from tierflow.session import run_concurrently, create_literal_df
from tierflow.sources.files import list_names
from tierflow.sources.tables import Table


def settle(warehouse: Warehouse) -> Warehouse:
    """Sync all tables with the stored raw rows and validation results, and return the updated warehouse."""
    warehouse = Warehouse(warehouse.spark, warehouse.location, warehouse.entities)
    for entity in warehouse.entities:
        validate_new_rows(warehouse, entity)
    run_concurrently(
        warehouse.spark,
        [partial(warehouse.silver.catch_up, entity) for entity in warehouse.entities],
    )
    publish_reports(warehouse)
    warehouse.offer_in_catalog()
    return warehouse


def reprocess_entity(warehouse: Warehouse, entity_name: str) -> Warehouse:
    """Revalidate all stored raw rows of an entity and its dependents against current rules, then restate the reports.

    Rows keep their ingestion timestamp and hash. Raw tables, checkpoints and unrelated entities are unchanged.
    """
    affected_entities = {warehouse.entity(entity_name).name}
    for entity in warehouse.entities:
        validate_new_rows(warehouse, entity)
        if affected_entities & {
            entity.name,
            *(link.parent.name for link in entity.links),
        }:
            affected_entities.add(entity.name)
            warehouse.silver.judge_anew(
                warehouse.raw(entity), entity, warehouse.parent_keys(entity)
            )
    return settle(warehouse)


@job
def reprocess_after_rule_change(
    spark: SparkSession, source: str, entity: str, rule: str, condition: str
) -> DataFrame:
    """Override a rule's SQL ``condition`` for all history and future runs, and compare payments before and after."""
    warehouse = get_or_build_warehouse(spark, source)
    before_df = warehouse.report(PAYMENT_DAILY)
    warehouse.adopt_rule(entity, rule, condition)
    after_df = reprocess_entity(warehouse, entity).report(PAYMENT_DAILY)

    side_filters = {side: F.col("side") == side for side in ("before", "after")}
    (check,) = PAYMENT_DAILY.monitor
    grouped_payments = tagged_union(
        "side", {"before": before_df, "after": after_df}
    ).groupBy("sales_date", "payment_method")
    return grouped_payments.agg(
        *[
            F.sum(F.col("transactions") * predicate.cast("int")).alias(
                f"transactions_{side}"
            )
            for side, predicate in side_filters.items()
        ],
        *[
            total("revenue", predicate).alias(f"revenue_{side}")
            for side, predicate in side_filters.items()
        ],
        F.count_if(side_filters["after"] & ~check.passes).alias(
            f"{check.name}_failures"
        ),
    )


@job
def fold_tables(spark: SparkSession, source: str) -> DataFrame:
    """Compact each table in a warehouse or another job's target into one load, and return the previous load counts.

    Reads get slower with every load, so run this periodically, between complete runs of the job. Append-only raw
    tables are skipped because streaming queries may be reading their files.
    """
    warehouse = Warehouse(spark, source) if is_warehouse(spark, source) else None
    folders = [source, warehouse.folder] if warehouse else [source]
    tables = [
        Table(spark, f"{folder}/{name}")
        for folder in folders
        for name in list_names(spark, folder, "[a-z]*")
    ]
    load_counts = {
        table: len(table.manifest()["loads"])
        for table in tables
        if not _is_streaming_source(table)
    }
    tables_to_compact = [table for table, count in load_counts.items() if count > 1]
    if warehouse:
        # Clean tables and reports derive from the validation results and are rebuilt once those are compacted.
        run_concurrently(
            spark,
            [warehouse.silver.verdicts(entity).fold for entity in warehouse.entities],
        )
        run_concurrently(
            spark,
            [
                partial(warehouse.silver.catch_up, entity)
                for entity in warehouse.entities
            ],
        )
        run_concurrently(
            spark, [warehouse.silver.quarantine.fold, warehouse.log.table.fold]
        )
        settle(warehouse)
    else:
        run_concurrently(spark, [table.fold for table in tables_to_compact])
    summary_rows = [
        {"table_name": table.name, "loads": load_counts[table]}
        for table in tables_to_compact
    ]
    return create_literal_df(spark, summary_rows, "table_name string, loads int")


def _is_streaming_source(table: Table) -> bool:
    manifest = table.manifest()
    is_append_only = not any(load["outdates"] for load in manifest["loads"].values())
    return (
        manifest.get("layer") == "bronze"
        and is_append_only
        and not manifest["partitions"]
    )
