"""Persisted tables for all layers under one target folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.operators.conform import Entity
from tierflow.operators.rules import Rule
from tierflow.operators.sizing import estimate_shuffle
from tierflow.plans.entities import all_entities, optional_entities
from tierflow.plans.layers import Layers
from tierflow.plans.publishing import ExpectationLog, Report
from tierflow.plans.reports import ALL_REPORTS, DAILY_REPORTS
from tierflow.plans.silver import Silver
from tierflow.session import fits_broadcast, materialize
from tierflow.sources.catalog import create_views
from tierflow.sources.files import add_manifest, list_names, read_manifest
from tierflow.sources.landing import ARRIVAL_COLUMN, CATALOG_PREFIX, Clock
from tierflow.sources.tables import Table, partition_by_value


class Warehouse(Layers):
    """Layers backed by the tables that a refresh has persisted.

    Tables and checkpoints belong to a generation. A rebuild writes a new generation alongside the current one and
    switches over on completion, so nothing is deleted and a failed rebuild does not affect readers. The warehouse
    state also tracks completed runs, the catalog schema that exposes its tables, rule overrides and enabled optional
    entities. Entities declared elsewhere must be passed each time.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        entities: Sequence[Entity] | None = None,
        *,
        new_generation: bool = False,
    ) -> None:
        self._state = {"entities": [], "rules": {}, "runs": {}} | _read_state(
            spark, location
        )
        enabled_entities = [
            entity
            for name, entity in optional_entities().items()
            if name in self._state["entities"]
        ]
        declared_entities = entities or all_entities() + enabled_entities
        super().__init__(
            spark,
            location,
            entities=list(map(self._with_adopted_rules, declared_entities)),
        )
        existing_generation = None if new_generation else self._state.get("generation")
        self.generation = existing_generation or f"generation-{uuid.uuid4().hex}"
        self.folder = f"{location}/{self.generation}"
        self.log = ExpectationLog(spark, location, scope=self.generation)
        self.silver = Silver(spark, self.folder, self.log)
        self.released_rows = 0

    @property
    def runs(self) -> int:
        """The number of completed refresh runs in this generation."""
        return self._state["runs"].get(self.generation, 0)

    def entity(self, name: str) -> Entity:
        """Return the entity with the given name, with the warehouse's rule overrides applied."""
        for entity in self.entities:
            if entity.name == name:
                return entity
        raise ValueError(f"There is no entity {name}")

    def make_current(self) -> None:
        """Make this the active generation for readers and future refreshes."""
        self._remember(generation=self.generation)

    def complete_run(self, schema: str | None = None) -> None:
        """Record a completed refresh and update the catalog views. If given, ``schema`` is saved for future runs."""
        self._remember(
            generation=self.generation,
            runs={self.generation: self.runs + 1},
            entities=[entity.name for entity in self.entities],
            schema=schema or self._state.get("schema"),
        )
        self.offer_in_catalog()

    def offer_in_catalog(self) -> None:
        """Register a view of each table's current version in the saved catalog schema, if one is set."""
        if schema := self._state.get("schema"):
            create_views([*self.tables(), self.log.table], schema)

    def adopt_rule(self, entity_name: str, rule_name: str, condition: str) -> None:
        """Persist an override that replaces an entity's declared rule with the SQL ``condition``."""
        updated_entity = self.entity(entity_name).with_rule(Rule(rule_name, condition))
        # Analyse the condition first so that invalid SQL is never persisted.
        self.checked_now(updated_entity)
        overrides = self._state["rules"]
        self._remember(
            rules=overrides
            | {entity_name: overrides.get(entity_name, {}) | {rule_name: condition}}
        )
        self.entities = list(map(self._with_adopted_rules, self.entities))

    def raw_table(self, entity: Entity) -> Table:
        """Return the raw table of ``entity``."""
        return raw_table(self.spark, self.folder, entity.source)

    def report_table(self, report: Report) -> Table:
        """Return the output table of ``report``. Daily reports are partitioned by sales date."""
        return report.table(
            self.spark,
            self.folder,
            [partition_by_value("sales_date")] if report in DAILY_REPORTS else [],
        )

    def tables(self) -> list[Table]:
        """Return the raw, clean, quarantine and report tables."""
        return [
            *map(self.raw_table, self.entities),
            *map(self.silver.table, self.entities),
            self.silver.quarantine,
            *map(self.report_table, ALL_REPORTS),
        ]

    def unused_folders(self) -> list[str]:
        """List the folders of other generations and of this generation's superseded table versions.

        Folders being written by an in-progress refresh are also included.
        """
        generations = list_names(self.spark, self.location, "generation-*")
        unused_paths = [
            f"{self.location}/{name}" for name in generations if name != self.generation
        ]
        for table in (
            *self.tables(),
            *map(self.silver.verdicts, self.entities),
            self.log.table,
        ):
            unused_paths += table.unused_folders()
        return unused_paths

    def raw(self, entity: Entity) -> DataFrame:
        return self.raw_table(entity).read()

    def raw_stream(self, entity: Entity) -> DataFrame:
        return self.raw_table(entity).stream()

    def checked(self, entity: Entity) -> DataFrame:
        """Return every raw row with its stored validation result, set at ingestion or by a later quarantine release."""
        return self.silver.verdicts(entity).read()

    def clean(self, entity: Entity) -> DataFrame:
        return self.silver.table(entity).read()

    def quarantine(self) -> DataFrame:
        return self.silver.quarantine.read()

    def row_counts(self, entity: Entity) -> DataFrame:
        row_count = F.count("*")
        raw_df = self.raw(entity).agg(row_count.alias("raw"))
        has_warnings = F.size("_dq_warnings") > 0 if entity.warnings else F.lit(False)
        clean_df = self.clean(entity).agg(
            row_count.alias("clean"), F.count_if(has_warnings).alias("warned")
        )
        quarantined_df = (
            self.quarantine()
            .filter(F.col("entity") == entity.name)
            .agg(row_count.alias("quarantined"))
        )
        return raw_df.unionByName(clean_df, allowMissingColumns=True).unionByName(
            quarantined_df, allowMissingColumns=True
        )

    def report(self, report: Report) -> DataFrame:
        return self.report_table(report).read()

    def part_of(
        self,
        report: Report,
        columns: Sequence[str],
        compute: Callable[[Layers], DataFrame],
    ) -> DataFrame:
        return self.report(report).select(*columns)

    def reusable(self, df: DataFrame) -> DataFrame:
        return df

    def distinct_in_sales(self, column: str, group_by: Sequence[str]) -> Column:
        """Count distinct values with ``collect_set``, unless a hot key would make a set too large.

        This shuffles one set per group instead of one row of partial aggregates per distinct value.
        """
        if estimate_shuffle(self.sales, group_by).has_hot_key:
            return super().distinct_in_sales(column, group_by)
        return F.size(F.collect_set(column)).cast("bigint")

    def _shop_lookup(self, columns: Sequence[str]) -> DataFrame:
        # The planner estimates a projection's size from the whole table, including hashes and superseded rows.
        # Materializing it exposes its actual size, which avoids shuffling the sales as long as it can be broadcast.
        lookup_df = super()._shop_lookup(columns)
        return lookup_df if fits_broadcast(lookup_df) else materialize(lookup_df)

    def _open_sources(self) -> None:
        """Do nothing: persisted tables store their schema, so no sources need to be opened in advance."""

    def _with_adopted_rules(self, entity: Entity) -> Entity:
        overrides = self._state["rules"].get(entity.name, {})
        return reduce(
            Entity.with_rule,
            (Rule(name, condition) for name, condition in overrides.items()),
            entity,
        )

    def _remember(self, **updates: object) -> None:
        if any(self._state.get(key) != value for key, value in updates.items()):
            self._state |= {"version": self._state["version"] + 1, **updates}
            add_manifest(self.spark, f"{self.location}/_state", self._state)


def raw_table(spark: SparkSession, folder: str, source_name: str) -> Table:
    """Return the raw (bronze) table of a source under ``folder``."""
    return Table(
        spark,
        f"{folder}/{source_name}",
        f"Every row delivered by {source_name}, with lineage",
        "bronze",
    )


def is_warehouse(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` contains warehouse state written by a refresh."""
    return (
        not location.startswith(CATALOG_PREFIX)
        and _read_state(spark, location)["version"] > 0
    )


def open_layers(
    spark: SparkSession, location: str, clock: Clock = ARRIVAL_COLUMN
) -> Layers:
    """Open the warehouse at ``location`` if there is one, or derive layers from the sources there as of ``clock``."""
    return (
        Warehouse(spark, location)
        if is_warehouse(spark, location)
        else Layers(spark, location, clock)
    )


def _read_state(spark: SparkSession, location: str) -> dict:
    return read_manifest(spark, f"{location}/_state")
