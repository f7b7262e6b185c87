"""Per-key deduplication, top-N selection and change detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierflow.operators.joins import lookup_join


def top_n_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    n: int = 1,
    position: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows per key, sorted by ``order_by``, with a 1-based row number in ``position``.

    Spark applies the limit in every task before the shuffle, so a hot key shuffles only ``n`` rows per task.
    """
    ranked = df.withColumn(
        position, F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    )
    return ranked.filter(F.col(position) <= n)


def latest_per_key(
    df: DataFrame, key: Sequence[str], sequence_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``sequence_cols``. Nulls sort lowest."""
    return top_n_per_key(
        df, key, [F.desc(name) for name in sequence_cols], position="_position"
    ).drop("_position")


def classify_upserts(
    incoming: DataFrame,
    existing: DataFrame,
    key: Sequence[str],
    sequence_cols: Sequence[str],
) -> DataFrame:
    """Classify each incoming row by its upsert outcome. Both inputs must have one row per key.

    Adds ``_stored`` (the existing row as a struct, or null) and ``_effect`` (inserted, replaced or ignored).
    """
    joined = lookup_join(
        incoming,
        existing.select(*key, F.struct("*").alias("_stored")),
        key,
        match_nulls=True,
    )
    is_newer = F.struct(*sequence_cols) > F.struct(
        *[f"_stored.{name}" for name in sequence_cols]
    )
    effect = (
        F.when(F.isnull("_stored"), "inserted")
        .when(is_newer, "replaced")
        .otherwise("ignored")
    )
    return joined.withColumn("_effect", effect)


def latest_before_and_after(
    df: DataFrame, key: Sequence[str], sequence_cols: Sequence[str], is_prior: Column
) -> DataFrame:
    """Return each key's latest ``is_prior`` row as ``before`` (null if none) and latest row overall as ``after``."""
    version = F.struct(
        *sequence_cols,
        *[name for name in df.columns if name not in (*key, *sequence_cols)],
    )
    return df.groupBy(*key).agg(
        F.max(F.when(is_prior, version)).alias("before"), F.max(version).alias("after")
    )


def changed_columns(before: str, after: str, compare_cols: Sequence[str]) -> Column:
    """Return the comma-separated ``compare_cols`` that differ between two row structs, using null-safe equality."""
    return F.concat_ws(
        ",",
        *[
            F.when(~F.equal_null(f"{before}.{name}", f"{after}.{name}"), name)
            for name in compare_cols
        ],
    )
