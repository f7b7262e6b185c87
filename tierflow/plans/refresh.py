"""Warehouse refresh: process all pending source rows through every layer, then stop."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import Future
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.functions.amounts import MONEY_TYPE, total
from tierflow.jobs import job
from tierflow.operators.conform import Entity
from tierflow.operators.joins import union_all
from tierflow.plans.entities import all_entities, optional_entities
from tierflow.plans.layers import Layers
from tierflow.plans.restating import publish_reports
from tierflow.plans.silver import RUN_COLUMN
from tierflow.plans.warehouse import Warehouse, is_warehouse
from tierflow.session import apply_defaults, run_concurrently, new_checkpoint_dir
from tierflow.sources.batches import ingest_stream
from tierflow.sources.landing import ARRIVAL_COLUMN, Clock
from tierflow.sources.tables import Batch, Table


def refresh(
    spark: SparkSession,
    source: str,
    target: str,
    clock: Clock = None,
    *,
    full: bool = False,
    release: bool = False,
    entities: Sequence[Entity] | None = None,
    schema: str | None = None,
) -> Warehouse:
    """Bring the warehouse at ``target`` up to date with ``source``.

    Only rows not read by a previous run are processed. Each is validated once, against this run's parent keys.
    An interrupted run is completed by the next one; an interrupted full refresh has no effect.

    Args:
        clock: The ingestion timestamp: a source column, a fixed timestamp or, by default, the wall clock.
        full: Rebuild all tables and reset the read offsets. Readers see the old tables until the new ones are complete.
        release: Also release quarantined rows that failed only on missing parent keys that have since arrived.
        entities: The entities to refresh, parents first. Defaults to the four core entities. New ones are backfilled.
        schema: The catalog schema in which to register the tables, after this and every later run.
    """
    apply_defaults(spark)
    warehouse = Warehouse(spark, target, entities, new_generation=full)
    if not full:
        warehouse.make_current()
    load_sources(warehouse, Layers(spark, source, clock))
    if release:
        release_quarantined_rows(warehouse)
    publish_reports(warehouse)
    warehouse.complete_run(schema)
    return warehouse


def load_sources(warehouse: Warehouse, landing: Layers) -> None:
    """Ingest, validate and clean pending rows. Entities run concurrently, waiting only for parent validation."""
    validation_futures: dict[str, Future] = {}
    for entity in warehouse.entities:
        if missing := [
            link.parent.name
            for link in entity.links
            if link.parent.name not in validation_futures
        ]:
            raise ValueError(f"{entity.name} must come after {', '.join(missing)}")
        validation_futures[entity.name] = Future()

    def load_entity(entity: Entity) -> None:
        try:
            stream = landing.raw_stream(entity).withColumn(
                RUN_COLUMN, F.lit(warehouse.runs + 1)
            )
            ingest_stream(warehouse.raw_table(entity), stream)
            for link in entity.links:
                validation_futures[link.parent.name].result()
            validate_new_rows(warehouse, entity)
        except BaseException as exc:
            validation_futures[entity.name].set_exception(exc)
            raise
        validation_futures[entity.name].set_result(None)
        warehouse.silver.catch_up(entity)

    run_concurrently(
        warehouse.spark, [partial(load_entity, entity) for entity in warehouse.entities]
    )


def validate_new_rows(warehouse: Warehouse, entity: Entity) -> None:
    """Validate the raw rows that have no validation result yet, one load at a time."""
    raw = warehouse.raw_table(entity)
    for version in range(
        warehouse.silver.verdicts(entity).last_batch(raw.name) or 0, raw.version()
    ):
        # An erasure overwrites the raw table without adding new rows.
        if changes := raw.changes(version, version + 1):
            warehouse.silver.judge(
                changes.rows,
                entity,
                warehouse.parent_keys(entity),
                Batch(raw.name, version + 1),
            )


def release_quarantined_rows(warehouse: Warehouse) -> None:
    """Move quarantined rows whose parent keys now exist to the clean tables, and update the released row count."""
    for entity in warehouse.entities:
        if any(rule.link for rule in entity.rules):
            releasable = warehouse.silver.releasable(
                entity, warehouse.parent_keys(entity)
            )
            warehouse.released_rows += warehouse.silver.release(entity, releasable)


def get_or_build_warehouse(spark: SparkSession, source: str) -> Warehouse:
    """Open the warehouse at ``source``, or build one in a single run so a job can be tried on plain source tables."""
    if not is_warehouse(spark, source):
        source = refresh(
            spark, source, new_checkpoint_dir(spark, "warehouse"), ARRIVAL_COLUMN
        ).location
    return Warehouse(spark, source)


def summarize_tables(warehouse: Warehouse) -> DataFrame:
    """Return the layer, row count and, where applicable, total revenue of each stored table."""

    def summarize(table: Table) -> DataFrame:
        df = table.read()
        amount_columns = [
            name
            for name in ("total_price", "revenue")
            if name in df.columns and table.layer != "bronze"
        ]
        return df.agg(
            F.lit(table.name).alias("table_name"),
            F.lit(table.layer).alias("layer"),
            F.count("*").alias("row_count"),
            (
                total(amount_columns[0])
                if amount_columns
                else F.lit(None).cast(MONEY_TYPE)
            ).alias("revenue"),
        )

    return union_all(
        run_concurrently(
            warehouse.spark, [partial(summarize, table) for table in warehouse.tables()]
        )
    )


def _resolve_entities(names: str | None) -> list[Entity] | None:
    return (
        all_entities() + [optional_entities()[name] for name in names.split(",")]
        if names
        else None
    )


@job
def refresh_full(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    clock: Clock = None,
    schema: str | None = None,
    also: str | None = None,
) -> DataFrame:
    """Rebuild all 17 tables from the sources as of ``clock``, and return a summary of each table."""
    target = target or new_checkpoint_dir(spark, "warehouse")
    return summarize_tables(
        refresh(
            spark,
            source,
            target,
            clock,
            full=True,
            entities=_resolve_entities(also),
            schema=schema,
        )
    )


@job
def refresh_incremental(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    clock: Clock = ARRIVAL_COLUMN,
    schema: str | None = None,
    release: bool = False,
    also: str | None = None,
) -> DataFrame:
    """Incrementally process new source rows through all layers, and return a summary of each table."""
    target = target or new_checkpoint_dir(spark, "warehouse")
    entities = _resolve_entities(also)
    return summarize_tables(
        refresh(
            spark,
            source,
            target,
            clock,
            release=release,
            entities=entities,
            schema=schema,
        )
    )
