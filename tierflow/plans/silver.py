"""Validate each raw row once and propagate the results to the clean tables, the quarantine and the expectation log.

The stored validation results are the source of truth. The three downstream sinks each track the last version they
processed, so :meth:`Silver.catch_up` can resume after an interrupted run.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.functions.records import named
from tierflow.operators import conform
from tierflow.operators.conform import Entity, ParentKeys
from tierflow.operators.joins import mark_references
from tierflow.operators.rules import all_pass
from tierflow.plans.publishing import ExpectationLog
from tierflow.session import run_concurrently, create_literal_df, materialize
from tierflow.sources.batches import process_available_batches
from tierflow.sources.merge import upsert
from tierflow.sources.tables import (
    Batch,
    Changes,
    Table,
    partition_by_id_block,
    partition_by_value,
)

# The number of the refresh run that ingested a raw row. Carried into the validation results when present.
RUN_COLUMN = "_run_no"

# Columns that identify a rejected row and its exact duplicates in both the validation results and the quarantine.
_REJECT_COLUMNS = ("_ingested_at", "_judged_in", "_record_hash")


class Silver:
    """The silver layer: validation results, clean tables and a shared quarantine table under one folder."""

    def __init__(
        self, spark: SparkSession, folder: str, log: ExpectationLog | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.log = log or ExpectationLog(spark, folder)
        self.quarantine = Table(
            spark,
            f"{folder}/quarantine_records",
            "Rejected rows, why they failed and what was delivered",
            "quarantine",
        )

    def table(self, entity: Entity) -> Table:
        """Return the clean table of ``entity``. Events are partitioned by day for reports and by ID for upserts."""
        partitions = (
            [partition_by_value(entity.day), partition_by_id_block(entity.key[0])]
            if entity.day
            else []
        )
        return Table(
            self.spark,
            f"{self.folder}/clean_{entity.name}",
            entity.description,
            "silver",
            partitions,
        )

    def verdicts(self, entity: Entity) -> Table:
        """Return the validation results table of ``entity``.

        It holds every raw row, typed, with its validation result and the table version in which it was validated.
        """
        description = f"Every row of {entity.source}, typed and judged"
        return Table(
            self.spark,
            f"{self.folder}/checked_{entity.name}",
            description,
            "silver",
            [partition_by_value("_is_valid")],
        )

    def load(self, raw_stream: DataFrame, entity: Entity, parents: ParentKeys) -> Table:
        """Validate the pending rows of a raw stream, propagate the results and return the clean table."""
        process_available_batches(
            raw_stream,
            self.folder,
            entity.name,
            lambda df, batch: self.judge(df, entity, parents, batch),
        )
        self.catch_up(entity)
        return self.table(entity)

    def judge(
        self, raw_df: DataFrame, entity: Entity, parents: ParentKeys, batch: Batch
    ) -> None:
        """Validate new raw rows and append the results."""
        self.verdicts(entity).append(self._judged(raw_df, entity, parents), batch)

    def judge_anew(
        self, raw_df: DataFrame, entity: Entity, parents: ParentKeys
    ) -> None:
        """Revalidate ``raw_df`` and overwrite all previous validation results."""
        self.verdicts(entity).replace(self._judged(raw_df, entity, parents))

    def releasable(self, entity: Entity, parents: ParentKeys) -> DataFrame:
        """Return the validation results of rows that failed only foreign key rules and whose parents now exist."""
        fk_rules = [rule for rule in entity.rules if rule.link]
        fails_only_fk_rules = (
            F.size(
                F.array_except(
                    "_dq_failed_rules", F.lit([rule.name for rule in fk_rules])
                )
            )
            == 0
        )
        orphans_df = (
            self.verdicts(entity).read(~F.col("_is_valid")).filter(fails_only_fk_rules)
        )
        marked_df = mark_references(
            orphans_df,
            {rule.link.column: parents[rule.link.parent] for rule in fk_rules},
        )
        return marked_df.filter(all_pass(fk_rules)).select(
            *map(named, orphans_df.columns)
        )

    def release(self, entity: Entity, releasable_df: DataFrame) -> int:
        """Mark :meth:`releasable` rows as valid and return their count. They never overwrite newer record versions."""
        self.catch_up(entity)
        materialized_df = materialize(releasable_df)
        if count := materialized_df.count():
            valid_df = materialized_df.withColumns(
                {
                    "_is_valid": F.lit(True),
                    "_dq_failed_rules": F.slice("_dq_failed_rules", 1, 0),
                }
            )
            self.verdicts(entity).append(
                valid_df,
                outdating=[
                    materialized_df.select(*entity.key, *_REJECT_COLUMNS).distinct()
                ],
            )
            self.catch_up(entity)
        return count

    def catch_up(self, entity: Entity) -> None:
        """Apply unprocessed validation results to the expectation log, the quarantine and the clean table."""
        validation_table = self.verdicts(entity)
        batch = Batch(validation_table.name, validation_table.version())
        sink_versions = {
            self._update_log: self.log.last_batch(batch.writer) or 0,
            self._update_quarantine: self.quarantine.last_batch(batch.writer) or 0,
            self._update_clean: self.table(entity).last_batch(batch.writer) or 0,
        }
        changes_since = {
            version: validation_table.changes(version)
            for version in set(sink_versions.values())
            if version < batch.number
        }
        tasks = [
            partial(update, entity, changes_since[version], batch)
            for update, version in sink_versions.items()
            if version in changes_since
        ]
        run_concurrently(self.spark, tasks)

    def _judged(
        self, raw_df: DataFrame, entity: Entity, parents: ParentKeys
    ) -> DataFrame:
        run_columns = [RUN_COLUMN] if RUN_COLUMN in raw_df.columns else []
        validated_df = conform.validate_rows(
            conform.typed(raw_df, entity, carry=run_columns), entity, parents
        )
        validation_version = F.lit(self.verdicts(entity).version() + 1).alias(
            "_judged_in"
        )
        return validated_df.select(
            *map(
                named,
                [*entity.stored_columns, *conform.VALIDATION_COLUMNS, *run_columns],
            ),
            validation_version,
            record_hash(),
        )

    def _update_log(
        self, entity: Entity, changes: Changes | None, batch: Batch
    ) -> None:
        validated_df = changes.rows if changes else self.verdicts(entity).read()
        unlogged_df = validated_df.filter(
            F.col("_judged_in") > (self.log.last_batch(batch.writer) or 0)
        )
        self.log.record(
            conform.count_daily_rule_results(unlogged_df, entity).withColumn(
                "dataset", F.lit(entity.name)
            ),
            batch,
        )

    def _update_quarantine(
        self, entity: Entity, changes: Changes | None, batch: Batch
    ) -> None:
        validated_df = changes.rows if changes else self.verdicts(entity).read()
        delete_keys = []
        if changes is None:
            delete_keys = [
                create_literal_df(
                    self.spark, [{"entity": entity.name}], "entity string"
                )
            ]
        elif changes.outdated:
            key_columns = (
                F.lit(entity.name).alias("entity"),
                conform.record_key(entity).alias("record_key"),
                *_REJECT_COLUMNS,
            )
            delete_keys = [
                released_df.select(*key_columns) for released_df in changes.outdated
            ]
        # Rejected rows have their own partition, and the scan packs its files into full tasks without a shuffle.
        self.quarantine.append(
            conform.rejected(validated_df, entity, carry=_REJECT_COLUMNS[1:]),
            batch,
            outdating=delete_keys,
        )

    def _update_clean(
        self, entity: Entity, changes: Changes | None, batch: Batch
    ) -> None:
        valid_df = conform.valid(
            changes.rows if changes else self.verdicts(entity).read(), entity
        )
        hash_columns = [name for name in entity.sequence if name == "_row_hash"]
        upsert(
            self.table(entity),
            valid_df,
            entity.key,
            entity.sequence,
            batch,
            anew=changes is None,
            digests=hash_columns,
        )


def record_hash() -> Column:
    """Return a 64-bit hash of a rejected row's raw record, or null if there is no raw record."""
    return F.when(F.isnotnull("_raw_record"), F.xxhash64("_raw_record")).alias(
        "_record_hash"
    )
