"""Jobs that ingest source tables into the raw layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.functions.records import (
    to_json_record,
    fingerprint,
    mask_raw_records,
    named,
    record,
    source_columns,
)
from tierflow.functions.times import utc_day
from tierflow.jobs import job
from tierflow.operators.conform import Entity
from tierflow.operators.joins import union_all
from tierflow.plans import entities
from tierflow.plans.warehouse import open_layers, raw_table
from tierflow.session import run_concurrently, new_checkpoint_dir
from tierflow.sources import change_feed
from tierflow.sources.batches import process_available_batches, ingest_stream
from tierflow.sources.landing import (
    ARRIVAL_COLUMN,
    Clock,
    resolve_table_name,
    read_source,
    stream_source,
    with_lineage,
)
from tierflow.sources.tables import Table, partition_by_id_block

SALES_FEED = "transaction_changes"
_SALE_KEY = "transactionid"
_SALE_DISPLAY_COLUMNS = (
    "customerid",
    "franchiseid",
    "datetime",
    "product",
    "quantity",
    "unitprice",
    "totalprice",
    "paymentmethod",
)


def ingest(
    spark: SparkSession,
    source: str,
    name: str,
    target: str,
    clock: Clock = ARRIVAL_COLUMN,
) -> DataFrame:
    """Append new rows from the source table ``name`` to its raw table, and return the full raw table."""
    table = raw_table(spark, target, name)
    ingest_stream(
        table,
        with_lineage(
            stream_source(spark, source, name),
            resolve_table_name(spark, source, name),
            clock,
        ),
    )
    return table.read()


def delivery_counts(raw: DataFrame) -> DataFrame:
    """Count the total, null-key and distinct rows in each ingested batch. The first column is the key."""
    columns = [named(name) for name in source_columns(raw)]
    row_counts = raw.groupBy("_source_table", "_ingested_at", *columns).agg(
        F.count("*").alias("_copies")
    )
    return row_counts.groupBy("_source_table", "_ingested_at").agg(
        F.sum("_copies").alias("row_count"),
        F.sum(F.when(columns[0].isNull(), F.col("_copies")).otherwise(0)).alias(
            "null_keys"
        ),
        F.count("*").alias("distinct_rows"),
    )


@job
def ingest_sources(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    clock: Clock = ARRIVAL_COLUMN,
) -> DataFrame:
    """Append new rows from the four sources to their raw tables unchanged, and return counts per ingested batch."""
    target = target or new_checkpoint_dir(spark, "raw")
    table_names = [entity.source for entity in entities.all_entities()]
    tasks = [
        lambda name=name: delivery_counts(ingest(spark, source, name, target, clock))
        for name in table_names
    ]
    return union_all(run_concurrently(spark, tasks))


@job
def row_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Return every source row as masked JSON, with the hash that identifies it in all downstream layers."""
    layers = open_layers(spark, source)

    def compute_fingerprints(entity: Entity) -> DataFrame:
        raw = layers.raw(entity)
        columns = source_columns(raw)
        return raw.select(
            named(columns[0]).try_cast("bigint").alias("record_id"),
            to_json_record(record(columns, entity.sensitive)).alias("raw_record"),
            fingerprint(raw),
            "_ingested_at",
        )

    return layers.per_entity(compute_fingerprints)


@job
def raw_card_masking(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain a copy of the raw sales with masked card numbers, and audit it by arrival date.

    The copy stores the hash of each unmasked row. Deduplication uses that hash, so it selects the same versions as it
    would from the source.
    """
    sales = entities.transactions()
    stream = stream_source(spark, source, sales.source)
    target = target or new_checkpoint_dir(spark, "masked")
    masked_table = Table(
        spark,
        f"{target}/masked_transactions",
        "The raw sales with card numbers cut short",
        "bronze",
    )
    ingest_stream(masked_table, mask_raw_records(stream, sales.sensitive))
    # Rows with the same hash have the same card number, so distinct hash counts can be summed across cards.
    card_counts = (
        masked_table.read()
        .groupBy(utc_day(ARRIVAL_COLUMN).alias("arrival_date"), "cardnumber")
        .agg(F.count("*").alias("rows"), F.count_distinct("_row_hash").alias("hashes"))
    )
    return card_counts.groupBy("arrival_date").agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.when(F.isnotnull("cardnumber"), F.col("rows")).otherwise(0)).alias(
            "card_rows"
        ),
        F.count("cardnumber").alias("distinct_cards"),
        F.max(F.length("cardnumber")).alias("max_card_length"),
        F.sum("hashes").alias("distinct_hashes"),
    )


@job
def ingest_appends_only(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Ingest the insert-only commits of the sales change feed, skipping any commit that updates or deletes rows."""
    target = target or new_checkpoint_dir(spark, "appends")
    replica = Table(
        spark,
        f"{target}/{SALES_FEED}",
        "The purely appending commits of the sales feed",
        "bronze",
    )
    skipped = Table(
        spark,
        f"{target}/skipped_commits",
        "Commits of the sales feed that rewrite rows",
        "bronze",
    )
    feed = with_lineage(
        stream_source(spark, source, SALES_FEED),
        resolve_table_name(spark, source, SALES_FEED),
    )
    process_available_batches(
        feed,
        target,
        "appends",
        lambda df, batch: change_feed.apply_append_only_commits(
            replica, skipped, df, batch
        ),
    )
    return replica.read().select(
        change_feed.COMMIT_COLUMN,
        _SALE_KEY,
        *_SALE_DISPLAY_COLUMNS,
        "_source_table",
        "_ingested_at",
    )


@job
def apply_change_feed(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply the inserts, updates and deletes from the sales change feed to a current-state table."""
    target = target or new_checkpoint_dir(spark, "changes")
    description = "The last change to each sale of the feed"
    table = Table(
        spark,
        f"{target}/current_transactions",
        description,
        "bronze",
        [partition_by_id_block(_SALE_KEY)],
    )
    feed = stream_source(spark, source, SALES_FEED)
    process_available_batches(
        feed,
        target,
        "changes",
        lambda df, batch: change_feed.apply_changes(table, df, _SALE_KEY, batch),
    )
    return change_feed.read_current_rows(table).select(
        _SALE_KEY, change_feed.COMMIT_COLUMN, *_SALE_DISPLAY_COLUMNS, "_row_hash"
    )


@job
def skipped_commit_drift(spark: SparkSession, source: str) -> DataFrame:
    """List the sales that are missing, stale or retained after deletion in an append-only replica of the feed."""
    return change_feed.find_append_only_drift(
        read_source(spark, source, SALES_FEED), _SALE_KEY
    )
