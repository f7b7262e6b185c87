"""Separate rows with unique keys from potential duplicates, shuffling only the key columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.operators.sizing import estimate_shuffle
from tierflow.session import materialize

# About two Bloom filter bits per row of a full task.
_WORDS_PER_TASK = 2**14
MOST_WORDS = 2**20


class DuplicateSplit(NamedTuple):
    """Rows whose key is known to be unique (``only``) and rows whose key may be duplicated (``other``)."""

    only: DataFrame
    other: DataFrame


def split_by_duplicate_keys(rows: DataFrame, key: Sequence[str]) -> DuplicateSplit:
    """Split ``rows`` into unique rows and potential duplicates, using null-safe key equality.

    ``rows`` is read several times, so it should be materialized.

    Duplicate keys go into a broadcast Bloom filter, a table of at most ``MOST_WORDS`` longs. It has no false negatives,
    but the fuller it is, the more unique rows end up in ``other`` as false positives.
    """
    keys_df = rows.select(*key)
    if "collate" in keys_df.schema.simpleString():
        # Strings that are equal under a collation may hash differently.
        return DuplicateSplit(rows.limit(0), rows)
    num_partitions, has_hot_key = estimate_shuffle(keys_df, key)
    # Spark's default plan does the map-side aggregation that a hot key needs, but does not size the partitions.
    key_counts = (
        (keys_df if has_hot_key else keys_df.repartition(num_partitions, *key))
        .groupBy(*key)
        .agg(F.count("*").alias("_rows"))
    )

    key_hash = F.xxhash64(*key)
    word_index = F.pmod(
        F.shiftright(key_hash, 18),
        F.lit(min(num_partitions * _WORDS_PER_TASK, MOST_WORDS)),
    )
    mask = reduce(
        Column.bitwiseOR,
        [_bit_mask(F.shiftright(key_hash, shift)) for shift in (0, 6, 12)],
    )
    bloom_filter = (
        key_counts.filter("_rows > 1")
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(mask).alias("_bits"))
    )

    joined = rows.join(
        F.broadcast(materialize(bloom_filter)), word_index == F.col("_word"), "left"
    )
    maybe_duplicate = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return DuplicateSplit(
        *(
            joined.filter(condition).drop("_word", "_bits")
            for condition in (~maybe_duplicate, maybe_duplicate)
        )
    )


def _bit_mask(number: Column) -> Column:
    """Return a long with a single bit set, at the index given by the lowest six bits of ``number``."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), number.bitwiseAND(63).cast("int")
    )
