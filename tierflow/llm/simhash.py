"""Near-duplicate detection with SimHash fingerprints (Charikar 2002; Manku, Jain and Das Sarma 2007)."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierflow.functions.records import named
from tierflow.llm.frames import (
    document_key,
    sanitize_text,
    text_udf,
    unique_column_name,
    with_component_id,
)
from tierflow.llm.hamming import find_hamming_edges
from tierflow.operators.joins import lookup_join
from tierflow.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def fingerprint(text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text as a long.

    ASCII letters are lowercased and words are split on ASCII whitespace. Each shingle of ``shingle_words`` words,
    including duplicates, is joined with spaces and hashed with XXH64; a shorter text forms a single shingle. A bit is
    set if it is set in more than half of the hashes, so null or blank text returns 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        hashes = [
            _hash_shingles(content, shingle_words)
            for content in texts.cast(pa.large_binary()).to_pylist()
        ]
        n_hashes = np.fromiter(map(len, hashes), np.int64)
        bin_offsets = np.repeat(256 * np.arange(len(texts)), n_hashes)
        hash_bytes = (
            np.concatenate([np.zeros(0, "<u8"), *hashes]).view(np.uint8).reshape(-1, 8)
        )
        histograms = (
            np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
            for byte in hash_bytes.T
        )
        bit_counts = np.hstack([counts @ _BITS_OF_BYTE for counts in histograms])
        return pa.array(
            np.packbits(2 * bit_counts > n_hashes[:, None], bitorder="little").view(
                "<i8"
            )
        )

    return text_udf(fingerprint_batch, "long")(sanitize_text(text_col))


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` (16 hex digits), ``component_id`` and ``kept`` for each input row.

    Rows are connected if the Hamming distance between their fingerprints is at most ``max_distance``; the search is
    exact. ``component_id`` is the smallest id in the row's connected component, and ``kept`` flags rows with that id.
    Null and empty texts are duplicates of each other. Rows that share an id are each clustered by their own text.
    ``component_id`` is null only if every id in the cluster is null. Other columns are ignored.
    """
    clusters = _cluster_by_fingerprint(
        documents, shingle_words, max_distance, id_col, text_col
    )
    return clusters.select(
        F.col("key.id").alias(id_col),
        F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        "component_id",
        F.col("key.id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per cluster from :func:`cluster_near_duplicates`, with all columns unchanged.

    The row with the smallest id is kept, with ties broken by content hash.
    """
    clusters = _cluster_by_fingerprint(
        documents, shingle_words, max_distance, id_col, text_col
    )
    key_col = unique_column_name(documents, "_key")
    rank_col = unique_column_name(documents, "_place")
    canonical_keys = clusters.filter("is_first").select(F.col("key").alias(key_col))
    # Match the materialized key's exact type so the join needs no cast and the window can reuse its shuffle.
    join_key = document_key(id_col, text_col).cast(
        canonical_keys.schema[key_col].dataType
    )
    canonical_df = documents.withColumn(key_col, join_key).join(
        canonical_keys, key_col, "left_semi"
    )
    non_text_cols = F.struct(
        F.lit(0), *[named(name) for name in documents.columns if name != text_col]
    )
    dedup_window = Window.partitionBy(key_col).orderBy(
        F.xxhash64(non_text_cols.cast("string"))
    )
    return (
        canonical_df.withColumn(rank_col, F.row_number().over(dedup_window))
        .filter(F.col(rank_col) == 1)
        .drop(key_col, rank_col)
    )


def _cluster_by_fingerprint(
    documents: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Assign rows to clusters, collapsing identical fingerprints into one node before searching for edges."""
    fingerprints = documents.select(
        document_key(id_col, text_col).alias("key"),
        fingerprint(text_col, shingle_words).alias("node"),
    )
    fingerprints = materialize(fingerprints)
    nulls_last = F.struct(F.isnull("key.id").alias("unnamed"), "key")
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min(nulls_last).alias("first_id"))
    )
    components = with_component_id(
        nodes, find_hamming_edges(nodes.select("node"), max_distance)
    )
    joined_df = lookup_join(
        fingerprints,
        components.select("node", F.col("component_id.key").alias("first")),
        "node",
    )
    is_first = (F.col("key") == F.col("first")).alias("is_first")
    return joined_df.select(
        "key", "node", F.col("first.id").alias("component_id"), is_first
    )


def _hash_shingles(content: bytes, shingle_words: int) -> np.ndarray:
    words = content.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    return np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
