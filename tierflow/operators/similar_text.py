"""Edit-distance similarity self-join that avoids comparing all pairs within a block.

Strings are deduplicated before comparison. Two distinct strings are compared only if one contains a segment of the
other near the expected offset, which must hold within the edit threshold (Li, Deng, Wang and Feng, "Pass-Join", 2011).
High-frequency segments, such as a common first name in a large block, are skipped; the affected strings are matched on
their deletion neighbourhoods instead (Bocek, Hunt and Stiller, "Fast Similarity Search", 2007). Neither filter produces
false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.operators.joins import lookup_join
from tierflow.session import materialize

_ROWS_PER_SHARD = 1000


def find_similar_pairs(
    df: DataFrame,
    key: str,
    text_col: str,
    block: Sequence[str],
    max_edits: int = 2,
    crowd: int = 64,
) -> DataFrame:
    """Find all row pairs that share the blocking key ``block`` and are within ``max_edits`` edits on ``text_col``.

    Returns both rows as the structs ``a`` and ``b``, smaller ``key`` first, with their Levenshtein ``distance``.
    ``crowd`` is the skew threshold: a segment is skipped when its frequency exceeds the estimated number of deletion
    variants per string by more than ``crowd``.
    """
    df = materialize(
        df.select(F.struct(*block, F.col(text_col).alias("text")), F.struct("*")).toDF(
            "item", "row"
        )
    )
    distinct_items = materialize(
        df.groupBy("item").agg(F.ceil(F.count("*") / _ROWS_PER_SHARD).alias("shards"))
    )
    entries = distinct_items.select(F.struct("item", "shards").alias("entry"))

    same_block = [F.col(f"a.item.{name}") == F.col(f"b.item.{name}") for name in block]
    fuzzy_matches = (
        _generate_candidate_pairs(entries, block, max_edits, crowd)
        .withColumn("distance", F.levenshtein("a.item.text", "b.item.text", max_edits))
        .filter(F.least(F.col("distance") > 0, F.lit(True), *same_block))
        .select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "distance"
        )
        .distinct()
    )
    matches = fuzzy_matches.union(entries.select("entry", "entry", F.lit(0)))

    # Salt frequent strings across shards so that their pairs are generated by many tasks.
    shard = F.pmod(F.xxhash64(f"row.{key}"), "shards")
    salted_rows = lookup_join(df, distinct_items, "item").select(
        "item", shard.alias("shard"), "row"
    )
    for side in ("a", "b"):
        all_shards = F.explode(F.sequence(F.lit(0), F.col(f"{side}.shards") - 1))
        replicated_matches = matches.select(
            "*", f"{side}.item", all_shards.alias("shard")
        )
        joined = replicated_matches.join(salted_rows.hint("merge"), ["item", "shard"])
        matches = joined.withColumn(side, F.col("row")).select("a", "b", "distance")

    is_ordered = F.col(f"a.{key}") < F.col(f"b.{key}")
    return matches.filter(is_ordered | (F.col("distance") > 0)).select(
        F.when(is_ordered, F.col("a")).otherwise(F.col("b")).alias("a"),
        F.when(is_ordered, F.col("b")).otherwise(F.col("a")).alias("b"),
        "distance",
    )


def _generate_candidate_pairs(
    entries: DataFrame, block: Sequence[str], max_edits: int, crowd: int
) -> DataFrame:
    """Generate candidate entry pairs ``(a, b)``, a superset of the true matches."""
    entries = entries.select(
        "entry",
        "entry.item.text",
        F.xxhash64(F.lit(0), *[f"entry.item.{name}" for name in block]).alias("block"),
    )
    segments = range(max_edits + 1)
    index_signatures = _with_segment_signatures(
        entries, [(0, segment, 0) for segment in segments], max_edits
    )
    probe_signatures = _with_segment_signatures(
        entries,
        [
            (length_diff, segment, shift)
            for length_diff in segments
            for segment in segments
            for shift in range(-segment, segment + 1)
            if abs(length_diff - shift) <= max_edits - segment
        ],
        max_edits,
    )
    estimated_variants = F.pow(F.max(F.length("text")), max_edits) / math.factorial(
        max_edits
    )
    signature_stats = index_signatures.groupBy("mark").agg(
        (F.count("*") - estimated_variants).alias("excess")
    )
    hot_signatures = materialize(signature_stats.filter(F.col("excess") > crowd))
    if hot_signatures.isEmpty():
        return _join_on_signature(index_signatures, probe_signatures)

    fallback_entries = (
        lookup_join(probe_signatures, hot_signatures, "mark", "left_semi")
        .drop("mark")
        .distinct()
    )
    deletion_signatures = _with_deletion_signatures(fallback_entries, max_edits)
    return _join_on_signature(
        lookup_join(index_signatures, hot_signatures, "mark", "left_anti"),
        probe_signatures,
    ).union(_join_on_signature(deletion_signatures, deletion_signatures))


def _with_segment_signatures(
    entries: DataFrame, probes: Sequence[tuple[int, int, int]], max_edits: int
) -> DataFrame:
    """Emit one signature (``mark``) per string and ``(length_diff, segment, shift)`` probe.

    Each probe hashes the substring where ``segment`` would be in a string ``length_diff`` shorter, offset by ``shift``.
    """
    exploded = entries.select(
        "*", F.explode(F.lit([list(probe) for probe in probes])).alias("probe")
    )
    length_diff, segment, shift = (F.col("probe")[i] for i in range(3))
    length = F.length("text") - length_diff
    start, end = (
        (boundary * length / (max_edits + 1)).cast("int")
        for boundary in (segment, segment + 1)
    )
    signature = F.xxhash64(
        "block", length, segment, F.substring("text", start + shift + 1, end - start)
    )
    return exploded.withColumn("mark", signature).drop("probe")


def _with_deletion_signatures(entries: DataFrame, max_edits: int) -> DataFrame:
    """Emit one signature (``mark``) for each variant of a string with up to ``max_edits`` characters deleted."""
    # Deleting from right to left visits each set of positions once; position 0 is a no-op.
    variants = entries.withColumn("place", F.length("text") + 1)
    position = F.col("place")
    for _ in range(max_edits):
        variants = variants.withColumn(
            "place", F.explode(F.sequence(F.lit(0), F.greatest(position - 1, F.lit(0))))
        )
        variants = variants.withColumn(
            "text",
            F.concat(F.left("text", position - 1), F.substr("text", position + 1)),
        )
    return variants.withColumn("mark", F.xxhash64("block", "text"))


def _join_on_signature(left: DataFrame, right: DataFrame) -> DataFrame:
    # Force a sort-merge join: Spark estimates exploded rows at their pre-explode size and might broadcast them.
    right_signatures = right.select("mark", F.col("entry").alias("b")).hint("merge")
    return (
        left.select("mark", F.col("entry").alias("a"))
        .join(right_signatures, "mark")
        .drop("mark")
    )
