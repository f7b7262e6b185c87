"""Replay of sales quarantined for a late-arriving franchise or customer, without a rebuild."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.jobs import job
from tierflow.operators.conform import Entity
from tierflow.operators.joins import lookup_join
from tierflow.operators.rules import ForeignKey, Rule
from tierflow.plans import entities
from tierflow.plans.layers import Layers
from tierflow.plans.silver import Silver
from tierflow.plans.warehouse import open_layers
from tierflow.session import run_concurrently, materialize, new_checkpoint_dir
from tierflow.sources.merge import filter_new_keys
from tierflow.sources.tables import Table


def _get_parent_arrivals(layers: Layers, link: ForeignKey) -> DataFrame:
    """Return each parent key, renamed to the foreign key column, with the ingestion time of its first valid version."""
    parent = link.parent.without_warnings
    first_arrivals = (
        layers.valid(parent).groupBy(*parent.key).agg(F.min("_ingested_at"))
    )
    return materialize(first_arrivals.toDF(link.column, f"{link.column}_known_at"))


def _with_known_at(rows: DataFrame, known: Mapping[ForeignKey, DataFrame]) -> DataFrame:
    for link, arrivals in known.items():
        rows = lookup_join(rows, arrivals, link.column)
    return rows


def _with_parent_arrivals(
    rows: DataFrame, known: Mapping[ForeignKey, DataFrame]
) -> DataFrame:
    """Add a ``_known_by`` timestamp per foreign key, which exceeds ``_ingested_at`` only if the parent arrived later.

    Joining the full parent tables would shuffle entire rows once per foreign key. Instead, only the keys are shuffled
    to find the few parents that are missing or arrived after one of their child rows, and only those are joined.
    """

    def find_late_parents(link: ForeignKey) -> DataFrame:
        first_refs = (
            rows.dropna(subset=link.column)
            .groupBy(link.column)
            .agg(F.min("_ingested_at").alias("_needed_at"))
        )
        is_on_time = F.col(f"{link.column}_known_at") <= F.col("_needed_at")
        late = first_refs.join(known[link], link.column, "left").filter(
            ~is_on_time.eqNullSafe(True)
        )
        return materialize(late.drop("_needed_at")).withColumn("_overdue", F.lit(True))

    result = rows
    for link, late in zip(
        known,
        run_concurrently(
            rows.sparkSession, [partial(find_late_parents, fk) for fk in known]
        ),
        strict=True,
    ):
        known_by = F.when(
            F.col("_overdue"), F.col(f"{link.column}_known_at")
        ).otherwise(F.col("_ingested_at"))
        result = (
            lookup_join(result, late, link.column)
            .withColumn(f"{link.column}_known_by", known_by)
            .drop("_overdue")
        )
    return result


def _with_point_in_time_rules(
    entity: Entity, known: Mapping[ForeignKey, DataFrame]
) -> Entity:
    """Return a copy of ``entity`` whose foreign keys must be null or match a parent known when the row arrived."""
    strict_entity = replace(entity, enrich=partial(_with_parent_arrivals, known=known))
    for rule in entity.rules:
        if rule.link:
            column = rule.link.column
            strict_entity = strict_entity.with_rule(
                Rule(
                    rule.name, f"{column} IS NULL OR {column}_known_by <= _ingested_at"
                )
            )
    return strict_entity


def _with_parent_wait(
    released: DataFrame, known: Mapping[ForeignKey, DataFrame]
) -> DataFrame:
    """Annotate released sales with their late parents (``waited_for``) and the time the last parent arrived."""
    waited_for = (
        F.when(F.size("_dq_failed_rules") > 1, "both")
        .when(F.array_contains("_dq_failed_rules", "franchise_known"), "franchise")
        .otherwise("customer")
    )
    return _with_known_at(released, known).select(
        "transaction_id",
        "total_price",
        "_row_hash",
        "_ingested_at",
        waited_for.alias("waited_for"),
        F.greatest("franchise_id_known_at", "customer_id_known_at").alias(
            "released_at"
        ),
    )


@job
def quarantine_replay(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Quarantine sales that arrive before their franchise or customer, and release them once the parents arrive.

    Returns every row released so far, and whether it is now the current version of its sale. To release quarantined
    sales in a warehouse, run ``refresh_incremental`` with ``release``.
    """
    layers = open_layers(spark, source)
    sales = entities.transactions()
    version_key = [*sales.key, *sales.sequence]
    silver = Silver(spark, target or new_checkpoint_dir(spark, "replay"))
    release_log = Table(
        spark,
        f"{silver.folder}/released_transactions",
        "Sales let out of the quarantine",
        "log",
    )
    arrivals = run_concurrently(
        spark, [partial(_get_parent_arrivals, layers, link) for link in sales.links]
    )
    arrivals_by_fk = dict(zip(sales.links, arrivals, strict=True))
    parent_keys = {
        link.parent: df.select(link.column) for link, df in arrivals_by_fk.items()
    }

    clean_table = silver.load(
        layers.raw_stream(sales),
        _with_point_in_time_rules(sales, arrivals_by_fk),
        parent_keys,
    )
    released = materialize(silver.releasable(sales, parent_keys))
    unlogged = filter_new_keys(release_log, released, version_key)
    if not release_log.exists() or not unlogged.isEmpty():
        release_log.append(_with_parent_wait(unlogged, arrivals_by_fk))
    silver.release(sales, released)

    current = clean_table.read().select(*version_key, F.lit(True).alias("is_current"))
    logged = release_log.read()
    return lookup_join(logged, current, version_key).select(
        *logged.columns, F.isnotnull("is_current").alias("is_current")
    )
