"""The layers of the pipeline as lazy views over a landing folder."""

from __future__ import annotations

import copy
from collections.abc import Callable, Sequence
from functools import cached_property, partial
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.operators import conform
from tierflow.operators.conform import Entity, ParentKeys
from tierflow.operators.joins import lookup_join, tagged_union
from tierflow.plans import entities
from tierflow.plans.entities import all_entities
from tierflow.session import run_concurrently, materialize
from tierflow.sources.landing import (
    ARRIVAL_COLUMN,
    Clock,
    resolve_table_name,
    read_source,
    stream_source,
    with_lineage,
)

if TYPE_CHECKING:
    from tierflow.plans.publishing import Report


class Layers:
    """Lazy views of the raw, validated and clean rows and the reports. Only what a query uses is read or computed.

    :class:`~tierflow.plans.warehouse.Warehouse` exposes the same interface over stored tables, so jobs run on either.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        clock: Clock = ARRIVAL_COLUMN,
        entities: Sequence[Entity] | None = None,
    ) -> None:
        self.spark = spark
        self.location = location
        self.entities = list(entities or all_entities())
        self._clock = clock
        self._sources: dict[str, DataFrame] = {}
        self._checked: dict[Entity, DataFrame] = {}

    def raw(self, entity: Entity) -> DataFrame:
        """Return all source rows unchanged, with lineage columns added."""
        if entity.source not in self._sources:
            df = read_source(self.spark, self.location, entity.source)
            self._sources[entity.source] = self._with_lineage(df, entity)
        return self._sources[entity.source]

    def raw_stream(self, entity: Entity) -> DataFrame:
        """Return the raw rows as a streaming DataFrame."""
        return self._with_lineage(
            stream_source(self.spark, self.location, entity.source), entity
        )

    def typed(self, entity: Entity) -> DataFrame:
        """Return all raw rows cast to the entity's types, without validation."""
        return conform.typed(self.raw(entity), entity)

    def checked(self, entity: Entity) -> DataFrame:
        """Return all raw rows with their validation results."""
        return self.checked_now(entity)

    def checked_now(self, entity: Entity) -> DataFrame:
        """Validate all raw rows against the entity's rules and current parent keys, ignoring any stored results."""
        if entity not in self._checked:
            # Opening a source lists its files and reads their schemas, so open the sources concurrently.
            parents = [link.parent for link in entity.links]
            tasks = [
                partial(self.typed, entity),
                *[partial(self.keys, parent) for parent in parents],
            ]
            typed, *keys = run_concurrently(self.spark, tasks)
            self._checked[entity] = conform.validate_rows(
                typed, entity, dict(zip(parents, keys, strict=True))
            )
        return self._checked[entity]

    def valid(self, entity: Entity) -> DataFrame:
        """Return all valid rows, before deduplication."""
        return conform.valid(self.checked(entity), entity)

    def clean(self, entity: Entity) -> DataFrame:
        """Return the latest valid row for each key."""
        return conform.current(self.valid(entity), entity)

    def keys(self, entity: Entity) -> DataFrame:
        """Return the keys of the clean rows. They do not depend on which version is latest, so no row is hashed."""
        return self.valid(entity.without_warnings).select(*entity.key).distinct()

    def parent_keys(self, entity: Entity) -> ParentKeys:
        """Snapshot the parent keys of ``entity`` so that all batches in a run see the same keys."""
        parents = [link.parent for link in entity.links]
        snapshots = run_concurrently(
            self.spark,
            [
                lambda parent=parent: self.reusable(self.keys(parent))
                for parent in parents
            ],
        )
        return dict(zip(parents, snapshots, strict=True))

    def per_entity(self, query: Callable[[Entity], DataFrame]) -> DataFrame:
        """Run ``query`` for each entity and union the results, with the entity name in a leading ``entity`` column."""
        entities_by_name = {entity.name: entity for entity in self.entities}
        self._open_sources()
        results = run_concurrently(
            self.spark, [partial(query, entity) for entity in entities_by_name.values()]
        )
        return tagged_union("entity", dict(zip(entities_by_name, results, strict=True)))

    def quarantine(self) -> DataFrame:
        """Return the rejected rows of all entities."""
        return self.per_entity(
            lambda e: conform.rejected(self.checked(e.without_warnings), e).drop(
                "entity"
            )
        )

    def row_counts(self, entity: Entity) -> DataFrame:
        """Return partial counts that sum to the entity's ``raw``, ``clean``, ``quarantined`` and ``warned`` totals.

        ``warned`` counts the clean rows that have warnings.
        """
        is_valid = F.col("_is_valid")
        has_warnings = (
            F.max_by(F.size("_dq_warnings") > 0, F.struct(*entity.sequence))
            if entity.warnings
            else False
        )
        per_key = self.checked(entity).groupBy(*entity.key, is_valid)
        return per_key.agg(
            F.count("*").alias("raw"), (is_valid & has_warnings).alias("warned")
        ).select(
            "raw",
            is_valid.cast("bigint").alias("clean"),
            F.when(~is_valid, F.col("raw")).alias("quarantined"),
            F.col("warned").cast("bigint"),
        )

    def report(self, report: Report) -> DataFrame:
        """Return the rows of a report."""
        return report.build(self)

    def part_of(
        self,
        report: Report,
        columns: Sequence[str],
        compute: Callable[[Layers], DataFrame],
    ) -> DataFrame:
        """Return the given ``columns`` of a report, using ``compute`` to avoid the cost of building the full report."""
        return compute(self)

    def reusable(self, df: DataFrame) -> DataFrame:
        """Materialize a projection of a clean table or report so that repeated reads are cheap."""
        return materialize(df)

    def reusing_sales(self, *columns: str) -> Layers:
        """Return a copy of these layers with the sales projected to ``columns`` and cleaned once for all reads."""
        return self.with_sales(self.reusable(self.sales.select(*columns)))

    def with_sales(self, sales: DataFrame) -> Layers:
        """Return a copy of these layers with the clean sales replaced, for example by a date-filtered subset."""
        layers = copy.copy(self)
        layers.sales = sales
        return layers

    def sales_with(self, *franchise_columns: str) -> DataFrame:
        """Enrich the clean sales with the current values of the given franchise columns."""
        return lookup_join(
            self.sales, self._shop_lookup(franchise_columns), "franchise_id", "inner"
        )

    def distinct_in_sales(self, column: str, group_by: Sequence[str]) -> Column:
        """Return an exact distinct count expression for ``column``, for sales grouped by ``group_by``."""
        return F.count_distinct(column)

    @cached_property
    def sales(self) -> DataFrame:
        """The clean sales."""
        return self.clean(entities.transactions())

    @cached_property
    def franchises(self) -> DataFrame:
        """The clean franchises, without data quality warnings."""
        return self.clean(entities.franchises().without_warnings).drop("_dq_warnings")

    @cached_property
    def customers(self) -> DataFrame:
        """The clean customers."""
        return self.clean(entities.customers())

    @cached_property
    def suppliers(self) -> DataFrame:
        """The clean suppliers."""
        return self.clean(entities.suppliers())

    def _shop_lookup(self, columns: Sequence[str]) -> DataFrame:
        return self.franchises.select("franchise_id", *columns)

    def _with_lineage(self, df: DataFrame, entity: Entity) -> DataFrame:
        return with_lineage(
            df,
            resolve_table_name(self.spark, self.location, entity.source),
            self._clock,
        )

    def _open_sources(self) -> None:
        """Open each source once, before the queries that share it are built concurrently."""
        run_concurrently(
            self.spark, [partial(self.raw, entity) for entity in self.entities]
        )
