"""Change data capture (CDC) feeds: source records prefixed with ``commit_id`` and ``change_type`` columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.functions.records import row_hash, source_columns
from tierflow.operators.joins import lookup_join
from tierflow.session import materialize
from tierflow.sources.merge import stored_matches, filter_new_keys, upsert
from tierflow.sources.tables import Batch, Table

COMMIT_COLUMN = "commit_id"
CHANGE_TYPE_COLUMN = "change_type"
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"

# Within a key's latest commit, an insert or update takes precedence over a delete.
_SEQUENCE_COLUMNS = (COMMIT_COLUMN, "_is_live", "_row_hash")


def find_non_append_commits(feed: DataFrame) -> DataFrame:
    """Return the IDs of commits that contain changes other than inserts."""
    return (
        feed.filter(F.col(CHANGE_TYPE_COLUMN) != INSERT)
        .select(COMMIT_COLUMN)
        .distinct()
    )


def apply_append_only_commits(
    target: Table, skip_log: Table, feed: DataFrame, batch: Batch | None = None
) -> None:
    """Append rows from insert-only commits to ``target`` and record all other commit IDs in ``skip_log``.

    A commit is treated as a unit even if it spans batches: its later rows are checked against ``skip_log``, and rows
    ingested before its first non-insert change arrived are deleted in the same version that appends this batch.
    """
    if target.has(batch):
        return
    non_append_commits = materialize(find_non_append_commits(feed))
    skip_log.append(
        filter_new_keys(skip_log, non_append_commits, [COMMIT_COLUMN]), batch
    )
    inserts = lookup_join(
        feed,
        stored_matches(skip_log, feed, [COMMIT_COLUMN]),
        COMMIT_COLUMN,
        "left_anti",
    )
    target.append(
        inserts, batch, outdating=[non_append_commits] if target.exists() else []
    )


def apply_changes(
    table: Table, feed: DataFrame, key: str, batch: Batch | None = None
) -> None:
    """Merge inserts, updates and deletes into ``table`` idempotently, regardless of arrival order.

    Deletes are kept as tombstones so that a late-arriving older commit cannot restore the row.
    """
    upsert(
        table,
        _with_sequence_columns(feed).filter(_is_valid_change(key)),
        [key],
        _SEQUENCE_COLUMNS,
        batch,
    )


def read_current_rows(table: Table) -> DataFrame:
    """Read a table maintained by :func:`apply_changes`, excluding tombstones."""
    return table.read().filter("_is_live").drop("_is_live")


def find_append_only_drift(feed: DataFrame, key: str) -> DataFrame:
    """Return the keys where the append-only copy of ``feed`` differs from its current state, with the drift type."""
    skipped_commits = find_non_append_commits(feed).withColumn("_skipped", F.lit(True))
    row_versions = (
        lookup_join(
            _with_sequence_columns(feed).filter(F.isnotnull(key)),
            skipped_commits,
            COMMIT_COLUMN,
        )
        .groupBy(key, "_row_hash")
        .agg(
            F.count_if(F.isnull("_skipped")).alias("ingested_rows"),
            F.max(COMMIT_COLUMN).alias("last_commit_id"),
            F.max(
                F.when(
                    F.col(CHANGE_TYPE_COLUMN).isin(INSERT, UPDATE), F.col(COMMIT_COLUMN)
                )
            ).alias("written"),
            F.max(
                F.when(F.col(CHANGE_TYPE_COLUMN) == DELETE, F.col(COMMIT_COLUMN))
            ).alias("deleted"),
        )
    )
    key_summary = row_versions.groupBy(key).agg(
        F.sum("ingested_rows").alias("ingested_rows"),
        F.max("last_commit_id").alias("last_commit_id"),
        F.max(F.struct("written", "_row_hash", "ingested_rows")).alias("newest"),
        F.max("deleted").alias("deleted"),
    )
    last_write_commit = F.col("newest.written")
    is_current = last_write_commit.isNotNull() & (
        last_write_commit >= F.coalesce("deleted", last_write_commit)
    )
    was_ingested = F.col("ingested_rows") > 0
    drift = (
        F.when(is_current & ~was_ingested, "missing")
        .when(~is_current & was_ingested, "deleted")
        .when(is_current & (F.col("newest.ingested_rows") == 0), "stale")
    )
    return key_summary.select(
        key, drift.alias("drift"), "ingested_rows", "last_commit_id"
    ).dropna(subset="drift")


def _with_sequence_columns(feed: DataFrame) -> DataFrame:
    data_columns = [
        name
        for name in source_columns(feed)
        if name not in (COMMIT_COLUMN, CHANGE_TYPE_COLUMN)
    ]
    return feed.withColumns(
        {
            "_is_live": F.col(CHANGE_TYPE_COLUMN) != DELETE,
            "_row_hash": row_hash(data_columns),
        }
    )


def _is_valid_change(key: str) -> Column:
    return F.isnotnull(key) & F.col(CHANGE_TYPE_COLUMN).isin(INSERT, UPDATE, DELETE)
