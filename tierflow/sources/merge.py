"""Merge and upsert operations for keyed tables. Each load writes only the changed rows and the keys they replace."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.operators.joins import lookup_join
from tierflow.operators.latest import classify_upserts, top_n_per_key
from tierflow.operators.repeats import split_by_duplicate_keys
from tierflow.operators.sizing import estimate_shuffle
from tierflow.session import estimated_bytes, fits_broadcast, materialize
from tierflow.sources.tables import Batch, Partition, Table

Combine = Callable[[DataFrame], DataFrame]

# Below this size, a full shuffle is faster than running the extra jobs needed to reduce it.
LARGE_LOAD_BYTES = 4 * 2**20
# To avoid small files, shuffle before writing if files would average fewer rows than this.
FEWEST_ROWS_PER_FILE = 1000

_IS_STORED = "_is_stored"


def upsert(
    table: Table,
    rows: DataFrame,
    key: Sequence[str],
    sequence: Sequence[str],
    batch: Batch | None = None,
    *,
    anew: bool = False,
    digests: Sequence[str] = (),
) -> None:
    """Upsert the full row with the highest ``sequence`` per key, so late or replayed loads never overwrite newer data.

    If ``anew`` is set, the table is overwritten. ``digests`` lists lowercase hex columns, which are shuffled as
    binary. ``rows`` is evaluated more than once, so it should be materialized or cheap to recompute.
    """
    if table.has(batch):
        return
    order = [F.desc(name) for name in sequence]
    is_clustered = bool(_key_partitions(table, key))
    deduplicate = (
        _deduplicate_in_place
        if _is_large(rows) and _can_write_without_shuffle(table, rows)
        else _winners
    )
    if anew or not table.exists():
        table.replace(
            deduplicate(table, rows, key, order, digests), batch, arranged=is_clustered
        )
        return

    stored = _read_merge_candidates(table, rows, key)
    sort_key = F.struct(sequence[0])
    # Stored rows older than every incoming row cannot take precedence. Wrapping in a struct makes nulls compare lowest.
    conflicting = stored.filter(sort_key >= rows.select(F.min(sort_key)).scalar())
    candidates = _union_with_stored(rows, conflicting, [*key, *sequence])
    latest = deduplicate(table, candidates, key, [*order, F.desc(_IS_STORED)], digests)

    def get_delete_keys(written: DataFrame) -> list[DataFrame]:
        return [
            lookup_join(
                stored.select(*_key_and_partition_columns(table, key)),
                written.select(*key),
                key,
                "left_semi",
                match_nulls=True,
            )
        ]

    table.append(
        latest.filter(~F.col(_IS_STORED)).drop(_IS_STORED),
        batch,
        outdating=get_delete_keys,
        arranged=is_clustered,
    )


def append_new_keys(
    table: Table,
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    batch: Batch | None = None,
    *,
    digests: Sequence[str] = (),
) -> None:
    """Append the first row by ``order`` for each key not yet in ``table``. See :func:`upsert` for other arguments."""
    if table.has(batch):
        return
    candidates = _union_with_stored(
        rows,
        _read_merge_candidates(table, rows, key) if table.exists() else rows.limit(0),
        key,
    )
    deduped = _winners(table, candidates, key, [F.desc(_IS_STORED), *order], digests)
    table.append(
        deduped.filter(~F.col(_IS_STORED)).drop(_IS_STORED),
        batch,
        arranged=bool(_key_partitions(table, key)),
    )


def preview_upsert(
    table: Table, updates: DataFrame, key: Sequence[str], sequence: Sequence[str]
) -> DataFrame:
    """Annotate ``updates`` (one row per key) with the upsert ``_effect`` and the matching ``_stored`` row."""
    stored = stored_matches(table, updates, key) if table.exists() else updates.limit(0)
    return classify_upserts(updates, stored, key, sequence)


def apply_upsert(
    table: Table, preview: DataFrame, key: Sequence[str], batch: Batch | None = None
) -> None:
    """Write the result of :func:`preview_upsert`. Replaced rows are identified by their key and partition columns."""
    identity = _key_and_partition_columns(table, key)
    delete_keys = preview.filter("_effect = 'replaced'").select(
        *[F.col("_stored")[name].alias(name) for name in identity]
    )
    updates = preview.filter("_effect <> 'ignored'").drop("_effect", "_stored")
    table.append(updates, batch, outdating=[delete_keys] if table.exists() else [])


def merge(
    table: Table,
    rows: DataFrame,
    key: Sequence[str],
    combine: Combine,
    batch: Batch | None = None,
    *,
    among: Column | None = None,
    identity: Sequence[str] | None = None,
) -> None:
    """Merge ``rows`` with the stored rows that share their keys. ``among`` limits which stored rows can change.

    ``combine`` reduces the stored and incoming rows of each key and must be idempotent.
    If it returns multiple rows per key, ``identity`` lists the columns that uniquely identify them.
    """
    if table.has(batch):
        return
    if not table.exists():
        table.append(combine(rows), batch)
        return
    incoming = materialize(combine(rows))
    stored = materialize(stored_matches(table, incoming, key, among))
    merged = combine(stored.unionByName(incoming, allowMissingColumns=True))
    table.append(merged, batch, outdating=[stored.select(*identity or key)])


def merge_running_totals(
    table: Table, deltas: DataFrame, key: Sequence[str], batch: Batch | None = None
) -> None:
    """Add signed ``deltas`` to the running totals per key, and drop keys whose totals are all zero."""
    measures = [field for field in deltas.schema if field.name not in key]

    def sum_measures(rows: DataFrame) -> DataFrame:
        totals = rows.groupBy(*key).agg(
            *[F.sum(m.name).cast(m.dataType).alias(m.name) for m in measures]
        )
        return totals.filter(
            F.array_contains(F.array(*[F.col(m.name) != 0 for m in measures]), True)
        )

    merge(table, deltas, key, sum_measures, batch)


def filter_new_keys(table: Table, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the ``rows`` whose key is not in ``table``."""
    if not table.exists():
        return rows
    return lookup_join(
        rows,
        stored_matches(table, rows, key).select(*key),
        key,
        "left_anti",
        match_nulls=True,
    )


def stored_matches(
    table: Table, rows: DataFrame, key: Sequence[str], among: Column | None = None
) -> DataFrame:
    """Return the stored rows that share a key with ``rows``, using null-safe equality and partition pruning."""
    predicate = _build_partition_filter(table, rows, key) & (
        F.lit(True) if among is None else among
    )
    return lookup_join(
        table.read(predicate),
        rows.select(*key).distinct(),
        key,
        "left_semi",
        match_nulls=True,
    )


def in_partitions(name: str, values: DataFrame) -> Column:
    """Build a null-safe IN filter on partition column ``name``. Collects ``values``, bounded by the partition count."""
    partition_values = [value for (value,) in values.distinct().collect()]
    predicate = F.col(name).isin(
        [value for value in partition_values if value is not None]
    )
    return predicate | F.isnull(name) if None in partition_values else predicate


def _key_and_partition_columns(table: Table, key: Sequence[str]) -> list[str]:
    return list(
        dict.fromkeys(
            [*key, *(column for _, column, _ in table.manifest()["partitions"])]
        )
    )


def _key_partitions(table: Table, key: Sequence[str]) -> list[Partition]:
    return [
        spec
        for spec in map(Partition._make, table.manifest()["partitions"])
        if spec.column in key
    ]


def _build_partition_filter(
    table: Table, rows: DataFrame, key: Sequence[str]
) -> Column:
    predicate = F.lit(True)
    for name, _, expression in _key_partitions(table, key):
        predicate &= in_partitions(name, rows.selectExpr(expression))
    return predicate


def _read_merge_candidates(
    table: Table, rows: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return :func:`stored_matches`, or the matching partitions in full if ``rows`` is too large to broadcast."""
    if fits_broadcast(rows):
        return stored_matches(table, rows, key)
    return table.read(_build_partition_filter(table, rows, key))


def _union_with_stored(
    rows: DataFrame, stored: DataFrame, comparison_columns: Sequence[str]
) -> DataFrame:
    """Union ``rows`` with only the ``comparison_columns`` of ``stored``, flagging the stored rows."""
    columns = [
        F.col(name).try_cast(rows.schema[name].dataType)
        for name in dict.fromkeys(comparison_columns)
    ]
    flagged_stored = stored.select(*columns, F.lit(True).alias(_IS_STORED))
    return rows.withColumn(_IS_STORED, F.lit(False)).unionByName(
        flagged_stored, allowMissingColumns=True
    )


def _is_large(rows: DataFrame) -> bool:
    return estimated_bytes(rows) >= LARGE_LOAD_BYTES


def _can_write_without_shuffle(table: Table, rows: DataFrame) -> bool:
    """Return whether ``rows`` can be written without a shuffle and still avoid small files across many partitions."""
    partition_exprs = [
        F.expr(expression) for *_, expression in table.manifest()["partitions"]
    ]
    rows_per_file = (
        rows.withColumn("_task", F.spark_partition_id())
        .groupBy("_task", *partition_exprs)
        .agg(F.count("*").alias("_rows"))
    )
    return (rows_per_file.agg(F.avg("_rows")).first()[0] or 0) >= FEWEST_ROWS_PER_FILE


def _deduplicate_in_place(
    table: Table,
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    digests: Sequence[str],
) -> DataFrame:
    """Deduplicate like :func:`_winners`, but skip the shuffle for rows whose key is unique."""
    unique_rows, duplicate_rows = split_by_duplicate_keys(rows, key)
    return unique_rows.unionByName(_winners(table, duplicate_rows, key, order, digests))


def _winners(
    table: Table,
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    digests: Sequence[str],
) -> DataFrame:
    """Deduplicate ``rows``, keeping the first row per key by ``order``.

    If the input is large or the table is partitioned by key, rows are range-partitioned into bounded key ranges. A
    single shuffle then both co-locates the versions of each key and clusters the rows for writing.
    """

    def keep_first(candidates: DataFrame, group_columns: Sequence[str]) -> DataFrame:
        return top_n_per_key(
            candidates, group_columns, order, position="_position"
        ).drop("_position")

    rows = rows.withColumns({name: F.unhex(name) for name in digests})
    if (partitions := _key_partitions(table, key)) or _is_large(rows):
        num_tasks, has_hot_key = estimate_shuffle(rows, key)
        if has_hot_key:
            # Range partitioning cannot split a hot key, so deduplicate map-side first, at the cost of an extra shuffle.
            rows = keep_first(rows, key)
        derived = {
            name: F.expr(expression)
            for name, column, expression in partitions
            if name != column
        }
        range_key = list(dict.fromkeys([*(spec.name for spec in partitions), *key]))
        rows = keep_first(
            rows.withColumns(derived).repartitionByRange(num_tasks, *range_key),
            range_key,
        ).drop(*derived)
    else:
        rows = keep_first(rows, key)
    return rows.withColumns({name: F.lower(F.hex(name)) for name in digests})
