"""Jobs that cast, validate and clean individual entities."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.jobs import job
from tierflow.operators import conform
from tierflow.operators.conform import Entity
from tierflow.operators.joins import tagged_union
from tierflow.plans import entities
from tierflow.plans.silver import Silver
from tierflow.plans.warehouse import open_layers
from tierflow.session import run_concurrently, new_checkpoint_dir
from tierflow.sources.batches import process_available_batches
from tierflow.sources.landing import ARRIVAL_COLUMN, Clock
from tierflow.sources.tables import Batch


def with_list_as_text(df: DataFrame, column: str) -> DataFrame:
    """Convert an array column of rule names to a comma-separated string."""
    return df.withColumn(column, F.array_join(column, ","))


def _build_clean_table(
    entity: Entity, spark: SparkSession, source: str, target: str | None, clock: Clock
) -> DataFrame:
    layers = open_layers(spark, source, clock)
    silver = Silver(spark, target or new_checkpoint_dir(spark, "silver"))
    table = silver.load(layers.raw_stream(entity), entity, layers.parent_keys(entity))
    return with_list_as_text(table.read(), "_dq_warnings")


@job
def clean_suppliers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    clock: Clock = ARRIVAL_COLUMN,
) -> DataFrame:
    """Keep the latest valid version of each supplier, quarantining invalid rows and logging per-rule counts."""
    return _build_clean_table(entities.suppliers(), spark, source, target, clock)


@job
def clean_franchises(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    clock: Clock = ARRIVAL_COLUMN,
) -> DataFrame:
    """Keep the latest valid version of each franchise, with its region and a warning if its supplier is unknown."""
    return _build_clean_table(entities.franchises(), spark, source, target, clock)


@job
def clean_customers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    clock: Clock = ARRIVAL_COLUMN,
) -> DataFrame:
    """Keep the latest valid version of each customer, with names, email and country normalised."""
    return _build_clean_table(entities.customers(), spark, source, target, clock)


@job
def clean_transactions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    clock: Clock = ARRIVAL_COLUMN,
) -> DataFrame:
    """Keep the latest valid version of each transaction with a valid franchise and customer, masking card numbers."""
    return _build_clean_table(entities.transactions(), spark, source, target, clock)


@job
def quarantine_records(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    clock: Clock = ARRIVAL_COLUMN,
) -> DataFrame:
    """Append newly rejected rows from all entities to one quarantine table, with their failed rules and raw record."""
    layers = open_layers(spark, source, clock)
    silver = Silver(spark, target or new_checkpoint_dir(spark, "quarantine"))

    def quarantine_entity(entity: Entity) -> None:
        parent_keys = layers.parent_keys(entity)

        def process_batch(batch_df: DataFrame, batch: Batch) -> None:
            rejected = conform.rejected(
                conform.checked(batch_df, entity, parent_keys), entity
            )
            silver.quarantine.append(rejected.hint("rebalance"), batch)

        process_available_batches(
            layers.raw_stream(entity),
            silver.folder,
            f"rejected_{entity.name}",
            process_batch,
        )

    run_concurrently(
        spark,
        [
            partial(quarantine_entity, entity.without_warnings)
            for entity in entities.all_entities()
        ],
    )
    return with_list_as_text(silver.quarantine.read(), "dq_failed_rules")


@job
def typed_transactions(
    spark: SparkSession, source: str, clock: Clock = ARRIVAL_COLUMN
) -> DataFrame:
    """Parse every raw transaction into typed columns; unparseable values become null."""
    return (
        open_layers(spark, source, clock)
        .typed(entities.transactions())
        .select(
            *[
                name
                for name in entities.transactions().stored_columns
                if name != "_dq_warnings"
            ]
        )
    )


@job
def checked_transactions(
    spark: SparkSession, source: str, clock: Clock = ARRIVAL_COLUMN
) -> DataFrame:
    """Validate every raw transaction, returning its validity flag and failed rules."""
    validated = open_layers(spark, source, clock).checked(entities.transactions())
    return validated.select(
        "transaction_id",
        "_row_hash",
        "_ingested_at",
        F.array_join("_dq_failed_rules", ",").alias("dq_failed_rules"),
        F.col("_is_valid").alias("is_valid"),
    )


@job
def canonical_countries(
    spark: SparkSession, source: str, clock: Clock = ARRIVAL_COLUMN
) -> DataFrame:
    """Map each raw country value to its canonical country and region, to help identify missing aliases."""
    layers = open_layers(spark, source, clock)
    raw_countries = {
        entity.name: layers.raw(entity).select(F.col("country").alias("raw_country"))
        for entity in (entities.franchises(), entities.customers())
    }
    country_counts = (
        tagged_union("entity", raw_countries)
        .groupBy("entity", "raw_country")
        .agg(F.count("*").alias("row_count"))
    )
    return country_counts.withColumn(
        "country", entities.normalize_country("raw_country")
    ).select(
        "entity",
        "raw_country",
        "country",
        entities.country_to_region("country").alias("region"),
        "row_count",
    )
