"""Upserts for late, duplicate or out-of-order loads, with merge metrics for each load."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.operators import conform
from tierflow.operators.conform import Entity
from tierflow.session import create_literal_df, materialize
from tierflow.sources.merge import apply_upsert, preview_upsert
from tierflow.sources.tables import Table

_UPSERT_ACTIONS = ("inserted", "replaced", "ignored")


def merge_load(table: Table, load_df: DataFrame, entity: Entity) -> dict[str, int]:
    """Upsert a load of valid rows, and return the number of keys ``inserted``, ``replaced`` and ``ignored``.

    Only rows newer than the stored versions are merged, so replaying a load writes nothing.
    """
    staged = materialize(
        preview_upsert(
            table, conform.current(load_df, entity), entity.key, entity.sequence
        )
    )
    counts = staged.select(
        *[F.count_if(F.col("_effect") == name).alias(name) for name in _UPSERT_ACTIONS]
    ).first()
    if counts.inserted or counts.replaced or not table.exists():
        apply_upsert(table, staged, entity.key)
    return counts.asDict()


def merge_loads(table: Table, loads: Iterable[DataFrame], entity: Entity) -> DataFrame:
    """Merge the loads in order, and return the merge metrics and resulting table row count for each."""
    row_count = table.read().count() if table.exists() else 0
    metrics = []
    for load_no, load_df in enumerate(loads, start=1):
        counts = merge_load(table, load_df, entity)
        row_count += counts["inserted"]
        metrics.append(
            {
                "load_no": load_no,
                "offered_keys": sum(counts.values()),
                **counts,
                "table_rows": row_count,
            }
        )
    count_fields = ", ".join(
        f"{name} bigint" for name in ("offered_keys", *_UPSERT_ACTIONS, "table_rows")
    )
    return create_literal_df(table.spark, metrics, f"load_no int, {count_fields}")
