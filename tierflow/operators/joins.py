"""Skew-tolerant joins and unions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.session import fits_broadcast, materialize

_UNREACHABLE_PARTITION_COUNT = 2**30


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df``, which may have many rows per join key, to ``lookup_df``, which has one or a few.

    No broadcast hint is used. Spark broadcasts ``lookup_df`` if its size is under
    ``spark.sql.autoBroadcastJoinThreshold``; otherwise both sides are shuffled and adaptive query execution (AQE)
    splits skewed partitions. AQE only does so when both sides come directly from a shuffle, which a table just grouped
    by the join key would skip. The ``coalesce`` merges no partitions but hides that partitioning from the planner.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    lookup_df = lookup_df.coalesce(_UNREACHABLE_PARTITION_COUNT)
    if not match_nulls:
        return df.join(lookup_df, join_keys, how)
    key_aliases = {key: f"_their_{key}" for key in join_keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def match_flag_name(column: str) -> str:
    """Return the name of the match flag that :func:`mark_references` adds for ``column``."""
    return f"_{column}_found"


def mark_references(df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Add a flag per foreign key column in ``parents``: true if it is among the parent's distinct keys, else null.

    Joining a parent that is too large to broadcast would shuffle all of ``df``, once per parent. For batch input, only
    the distinct foreign keys are shuffled instead, and the few unmatched ones are materialized and joined back. These
    are also broadcast only if their materialized size allows it.
    """
    flagged_df = df
    for column, keys in parents.items():
        flag_col = match_flag_name(column)
        if df.isStreaming or fits_broadcast(keys):
            flagged_df = lookup_join(
                flagged_df, keys.selectExpr("*", "true").toDF(column, flag_col), column
            )
        else:
            unmatched = materialize(
                df.select(column)
                .dropna()
                .distinct()
                .join(keys.toDF(column), column, "left_anti")
            )
            flagged_df = lookup_join(
                flagged_df, unmatched.withColumn(flag_col, F.lit(False)), column
            )
            flagged_df = flagged_df.withColumn(
                flag_col, F.when(F.isnotnull(column) & F.isnull(flag_col), True)
            )
    return flagged_df


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union ``parts`` by column name, keeping duplicates."""
    parts = list(parts)
    # Each union re-analyses its entire input plan, so build a balanced tree rather than a chain.
    mid = len(parts) // 2
    return (
        union_all(parts[:mid]).unionByName(union_all(parts[mid:])) if mid else parts[0]
    )


def tagged_union(tag_col: str, parts: Mapping[str, DataFrame]) -> DataFrame:
    """Union ``parts``, prepending a ``tag_col`` column with the name of each row's source DataFrame."""
    return union_all(
        df.select(F.lit(name).alias(tag_col), "*") for name, df in parts.items()
    )
