"""Passage-level deduplication across documents, using a sparse suffix array.

A word is removed if it lies in a window of ``min_words`` words that occurs earlier. Only suffixes that start at a
minimiser are indexed: the seed (a short word n-gram) with the smallest hash in some window (Grabowski and Raniszewski,
"Sampled suffix array with minimizers", 2017). Equal windows select the same seed at the same offset, so none is missed.

1. Count seed hashes across the corpus. Extract suffixes, with their surrounding words, for repeated seeds only.
2. Sort each seed's suffixes, compare adjacent ones word by word and extend their matches in both directions.
3. Salt frequent seeds into slices of bounded size to limit skew. Each slice finds its own duplicates and emits a
   128-bit digest for the first occurrence of every window; the digests are then used to deduplicate across slices.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierflow.llm import arrays
from tierflow.llm.frames import (
    limit_arrow_batch_size,
    document_key,
    sanitize_text,
    text_udf,
    unique_column_name,
    with_struct_fields,
)
from tierflow.operators.joins import lookup_join
from tierflow.session import configured, materialize

MIN_WORDS = 50

_SPANS_SCHEMA = "array<struct<start: long, stop: long>>"
_SUFFIXES_PER_BATCH = 4096
# Each step is materialized, so its shuffle files can be deleted immediately instead of accumulating across steps.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Minimisers(NamedTuple):
    """The minimisers of a batch of texts. Positions are word offsets into the concatenated texts."""

    text: np.ndarray
    seed: np.ndarray
    place: np.ndarray
    first_window: np.ndarray
    last_window: np.ndarray


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    *,
    within_documents: bool = False,
    slice_size: int = 256,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that also occur in a document with a smaller id.

    With ``within_documents``, earlier occurrences in the same text also count. Words are split on ASCII whitespace and
    compared exactly; trailing whitespace is removed with each passage. Adds ``removed_spans``, the disjoint word ranges
    ``[start, stop)`` removed from the original text, and ``n_removed_words``. ``slice_size`` is the approximate maximum
    number of suffixes sorted together and does not affect the result.

    All rows are kept, even if their text becomes empty. Null, empty and short texts are unchanged. Null ids sort first.
    Rows with the same id and text are treated as one document and get the same result; rows with the same id but
    different texts are ordered by hash. Existing ``removed_spans`` and ``n_removed_words`` columns are overwritten.
    ``documents`` is scanned three times, so it should be persisted or cheap to recompute.
    """
    if min_words < 1:
        raise ValueError("A passage must have at least one word")
    limit_arrow_batch_size(documents.sparkSession)
    key = document_key(id_column, text)
    keyed_df = documents.select(key.alias("key"), sanitize_text(text).alias("text"))
    with configured(documents.sparkSession, _SHUFFLE_CLEANUP_CONF):
        ranges_df = _find_repeated_ranges(
            keyed_df, min_words, within_documents, slice_size
        )
    key_column = unique_column_name(documents, "_key")
    ranges_column = unique_column_name(documents, "_ranges")
    doc_ranges_df = (
        ranges_df.groupBy("key")
        .agg(F.collect_set(F.struct("start", "stop")))
        .toDF(key_column, ranges_column)
    )
    joined_df = lookup_join(
        documents.withColumn(key_column, key), doc_ranges_df, key_column
    )

    result_schema = f"struct<text: string, spans: {_SPANS_SCHEMA}>"
    remove_udf = text_udf(_remove_ranges, result_schema)
    affected_text = F.when(F.isnotnull(ranges_column), sanitize_text(text)).otherwise(
        ""
    )
    result_df = with_struct_fields(
        joined_df,
        F.struct(
            remove_udf(
                affected_text, F.coalesce(ranges_column, F.array().cast(_SPANS_SCHEMA))
            ).alias(ranges_column)
        ),
    )
    spans = F.col(ranges_column)["spans"]
    output_columns = {
        text: F.when(F.size(spans) > 0, F.col(ranges_column)["text"]).otherwise(
            F.col(text)
        ),
        "removed_spans": spans,
        "n_removed_words": F.aggregate(
            spans,
            F.lit(0).cast("long"),
            lambda acc, span: acc + span["stop"] - span["start"],
        ),
    }
    return result_df.withColumns(output_columns).drop(key_column, ranges_column)


def _find_repeated_ranges(
    keyed_df: DataFrame, min_words: int, within_documents: bool, slice_size: int
) -> DataFrame:
    """Return possibly overlapping word ranges ``(key, start, stop)`` covering exactly the windows seen earlier."""
    key_type = keyed_df.schema["key"].dataType.simpleString()
    repeated_seeds_df = _find_repeated_seeds(
        keyed_df, min_words, within_documents, slice_size
    )
    extract = partial(_extract_suffixes, min_words=min_words)
    schema = f"key {key_type}, seed long, n_slices long, place long, n_left long, context binary"
    suffixes_df = lookup_join(keyed_df, repeated_seeds_df, "key", "inner").mapInArrow(
        extract, schema
    )
    suffixes_df = suffixes_df.withColumn(
        "slice", F.pmod(F.xxhash64("key", "place"), "n_slices")
    )

    order_columns = ["key", "place"] if within_documents else ["key"]
    ranked_df = suffixes_df.withColumn(
        "age",
        F.dense_rank().over(
            Window.partitionBy("seed", "slice").orderBy(*order_columns)
        ),
    )
    compare = partial(_compare_suffixes, min_words=min_words)
    schema = f"key {key_type}, start long, stop long, digest binary"
    ranges_df = materialize(
        ranked_df.sortWithinPartitions("seed", "slice", *order_columns).mapInArrow(
            compare, schema
        )
    )

    occurrence = F.struct("key", "start") if within_documents else F.col("key")
    candidates_df = ranges_df.where(F.isnotnull("digest"))
    first_seen_df = (
        candidates_df.groupBy("digest")
        .agg(F.min(occurrence).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
    )
    duplicates_df = lookup_join(candidates_df, first_seen_df, "digest", "inner").where(
        occurrence != F.col("first")
    )
    return (
        ranges_df.where(F.isnull("digest"))
        .drop("digest")
        .unionByName(duplicates_df.select("key", "start", "stop"))
    )


def _find_repeated_seeds(
    keyed_df: DataFrame, min_words: int, within_documents: bool, slice_size: int
) -> DataFrame:
    """Return the repeated ``seeds`` for each document ``key``, along with each seed's slice count."""
    schema = f"key {keyed_df.schema['key'].dataType.simpleString()}, seeds array<struct<seed: long, uses: long>>"
    doc_seeds_df = materialize(
        keyed_df.mapInArrow(partial(_list_seeds, min_words=min_words), schema)
    )
    seeds_df = doc_seeds_df.select("key", F.inline("seeds"))
    counts_df = seeds_df.groupBy("seed").agg(
        F.count("*").alias("documents"), F.sum("uses").alias("uses")
    )
    repeated_df = counts_df.where(
        F.col("uses" if within_documents else "documents") > 1
    )
    slice_counts_df = repeated_df.select(
        "seed", F.ceil(F.col("uses") / slice_size).alias("n_slices")
    )
    by_document = lookup_join(
        seeds_df.drop("uses"), slice_counts_df, "seed", "inner"
    ).groupBy("key")
    return materialize(
        by_document.agg(F.collect_set(F.struct("seed", "n_slices")).alias("seeds"))
    )


def _select_minimisers(
    hashes: np.ndarray, word_offsets: np.ndarray, min_words: int
) -> Minimisers:
    """Select the leftmost seed with the smallest hash in each window. Windows sharing a minimiser are consecutive."""
    seed_words = max(min_words // 3, 1)
    windows = arrays.concat_ranges(
        word_offsets[:-1], np.maximum(np.diff(word_offsets) - min_words + 1, 0)
    )
    seeds = _sliding_reduce(
        hashes, seed_words, lambda left, right: arrays.splitmix64(left) + right
    )
    sort_keys = arrays.splitmix64(seeds) >> np.uint64(32) << np.uint64(32) | np.arange(
        len(seeds), dtype=np.uint64
    )
    selected = (
        _sliding_reduce(sort_keys, min_words - seed_words + 1, np.minimum)[windows]
        .astype(np.uint32)
        .astype(np.int64)
    )
    runs = arrays.run_offsets(selected)
    positions = selected[runs[:-1]]
    text_ids = np.searchsorted(word_offsets, positions, "right") - 1
    return Minimisers(
        text_ids,
        seeds[positions].view(np.int64),
        positions,
        windows[runs[:-1]],
        windows[runs[1:] - 1],
    )


def _sliding_reduce(values: np.ndarray, width: int, combine: np.ufunc) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly doubling the span each element covers."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def _list_seeds(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    for block in (
        batch[rows]
        for batch in batches
        for rows in arrays.iter_text_blocks(batch["text"])
    ):
        data, offsets = arrays.flatten_bytes(block["text"])
        starts, ends, word_offsets = arrays.word_bounds(data, offsets)
        minimisers = _select_minimisers(
            arrays.hash_words(data, starts, ends), word_offsets, min_words
        )
        seeds = minimisers.seed[np.lexsort([minimisers.seed, minimisers.text])]
        runs = arrays.run_offsets(minimisers.text, seeds)
        seed_offsets = np.searchsorted(
            minimisers.text[runs[:-1]], np.arange(len(block) + 1)
        )
        seed_lists = pa.ListArray.from_arrays(
            seed_offsets,
            arrays.to_struct_array(seed=seeds[runs[:-1]], uses=np.diff(runs)),
        )
        yield pa.record_batch({"key": block["key"], "seeds": seed_lists})


def _extract_suffixes(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the suffixes that start at repeated seeds.

    ``context`` spans all windows that selected the seed and starts ``n_left`` words before it.
    """
    for block in (
        batch[rows]
        for batch in batches
        for rows in arrays.iter_text_blocks(batch["text"])
    ):
        data, offsets = arrays.flatten_bytes(block["text"])
        starts, ends, word_offsets = arrays.word_bounds(data, offsets)
        minimisers = _select_minimisers(
            arrays.hash_words(data, starts, ends), word_offsets, min_words
        )
        seed_entries = block["seeds"].flatten()
        repeated_seeds, first_idx = np.unique(
            seed_entries.field("seed").to_numpy(), return_index=True
        )
        match_idx = pd.Index(repeated_seeds).get_indexer(minimisers.seed)
        minimisers = Minimisers(*(column[match_idx >= 0] for column in minimisers))
        suffixes = pa.record_batch(
            {
                "key": block["key"].take(minimisers.text),
                "seed": minimisers.seed,
                "n_slices": seed_entries.field("n_slices").take(
                    first_idx[match_idx[match_idx >= 0]]
                ),
                "place": minimisers.place - word_offsets[minimisers.text],
                "n_left": minimisers.place - minimisers.first_window,
            }
        )
        byte_starts = starts[minimisers.first_window]
        byte_ends = ends[minimisers.last_window + min_words - 1]
        for chunk in arrays.split_by_weight(
            byte_ends - byte_starts, arrays.BLOCK_SIZE_BYTES
        ):
            contexts = pa.array(
                _slice_bytes(data, byte_starts[chunk], byte_ends[chunk]), pa.binary()
            )
            yield suffixes[chunk].append_column("context", contexts)


def _slice_bytes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[bytes]:
    content = data.tobytes()
    return (content[start:stop] for start, stop in zip(starts.tolist(), ends.tolist()))


def _compare_suffixes(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield each slice's duplicate ranges, plus the windows that may occur in other slices, each with a ``digest``."""
    for batch in arrays.rebatch_by_group(
        batches, "seed", "slice", rows=_SUFFIXES_PER_BATCH
    ):
        seeds, slice_ids, n_slices, positions, n_left, ranks = (
            batch[name].to_numpy()
            for name in ("seed", "slice", "n_slices", "place", "n_left", "age")
        )
        data, offsets = arrays.flatten_bytes(batch["context"])
        starts, ends, word_offsets = arrays.word_bounds(data, offsets)
        words = arrays.to_binary_array(
            data[~arrays.is_space(data)], arrays.lengths_to_offsets(ends - starts)
        )
        codes = words.dictionary_encode().indices.to_numpy() + 1
        group_ids = arrays.segment_ids(arrays.run_offsets(seeds, slice_ids))
        anchors = word_offsets[:-1] + n_left
        right_classes = _match_classes(
            group_ids, codes, anchors, word_offsets[1:] - anchors, +1, min_words
        )
        left_classes = _match_classes(
            group_ids, codes, anchors - 1, n_left, -1, int(n_left.max())
        )

        # Two windows are equal if their anchors are at the same offset and the words on both sides match.
        n_windows = np.diff(word_offsets) - min_words + 1
        suffix_ids = np.repeat(np.arange(len(batch)), n_windows)
        shifts = arrays.concat_ranges(0, n_windows)
        left_len = n_left[suffix_ids] - shifts
        window_keys = (
            left_len * len(batch) + left_classes[suffix_ids, left_len]
        ) * len(batch) + right_classes[suffix_ids, min_words - left_len]
        _, earliest_idx, inverse_idx = np.unique(
            window_keys, return_index=True, return_inverse=True
        )
        is_duplicate = ranks[suffix_ids] > ranks[suffix_ids[earliest_idx]][inverse_idx]
        start = positions[suffix_ids] - left_len

        runs = arrays.run_offsets(suffix_ids, is_duplicate)
        first = runs[:-1][is_duplicate[runs[:-1]]]
        last = runs[1:][is_duplicate[runs[:-1]]] - 1
        duplicates = {
            "key": batch["key"].take(suffix_ids[first]),
            "start": start[first],
            "stop": start[last] + min_words,
        }
        yield pa.record_batch(
            duplicates | {"digest": pa.nulls(len(first), pa.binary())}
        )

        is_candidate = ~is_duplicate & (n_slices[suffix_ids] > 1)
        first_word = (word_offsets[suffix_ids] + shifts)[is_candidate]
        windows = _slice_bytes(
            data, starts[first_word], ends[first_word + min_words - 1]
        )
        digests = pa.array(
            [xxhash.xxh3_128_digest(b" ".join(window.split())) for window in windows],
            pa.binary(),
        )
        candidates = {
            "key": batch["key"].take(suffix_ids[is_candidate]),
            "start": start[is_candidate],
            "stop": start[is_candidate] + min_words,
        }
        yield pa.record_batch(candidates | {"digest": digests})


def _match_classes(
    group_ids: np.ndarray,
    codes: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    direction: int,
    depth: int,
) -> np.ndarray:
    """Return class ids indexed by ``[suffix, n]``, equal within a group when ``n`` words from ``starts`` match.

    Sorting makes matching suffixes adjacent, so a class ends where the common prefix of two neighbours is under ``n``.
    """
    steps = np.arange(depth)
    prefixes = codes.take(starts[:, None] + direction * steps, mode="clip") * (
        steps < lengths[:, None]
    )
    rows = np.column_stack([group_ids, prefixes]).astype(">u4")
    order = pc.sort_indices(
        arrays.to_binary_array(rows.ravel(), np.arange(len(rows) + 1) * (depth + 1))
    ).to_numpy()
    sorted_rows = rows[order]
    is_boundary = np.logical_or.accumulate(sorted_rows[1:] != sorted_rows[:-1], axis=1)
    classes = np.zeros(rows.shape, np.int32)
    classes[order[1:]] = is_boundary.cumsum(axis=0, dtype=np.int32)
    return classes


def _remove_ranges(texts: pa.Array, found: pa.Array) -> pa.StructArray:
    """Remove the word ranges in ``found`` from each text and return the remaining text with the merged ranges."""
    data, offsets = arrays.flatten_bytes(texts)
    starts, _, word_offsets = arrays.word_bounds(data, offsets)
    first_word = np.repeat(word_offsets[:-1], pc.list_value_length(found).to_numpy())
    range_starts, range_stops = (
        first_word + found.flatten().field(name).to_numpy()
        for name in ("start", "stop")
    )
    coverage_delta = np.bincount(range_starts, minlength=len(starts) + 1) - np.bincount(
        range_stops, minlength=len(starts) + 1
    )
    is_removed = coverage_delta.cumsum()[:-1] > 0
    word_text_ids = arrays.segment_ids(word_offsets)

    runs = arrays.run_offsets(word_text_ids, is_removed)
    start = runs[:-1][is_removed[runs[:-1]]]
    stop = runs[1:][is_removed[runs[:-1]]]
    text_ids = word_text_ids[start]
    span_offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
    spans = arrays.to_struct_array(
        start=start - word_offsets[text_ids], stop=stop - word_offsets[text_ids]
    )

    byte_starts = starts[start]
    byte_ends = np.minimum(np.append(starts, len(data))[stop], offsets[text_ids + 1])
    segment_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(), prepend=0, append=len(data)
    )
    retained_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    deduped_texts = arrays.to_binary_array(
        retained_bytes,
        offsets - arrays.lengths_to_offsets(byte_ends - byte_starts)[span_offsets],
    )
    return arrays.to_struct_array(
        text=deduped_texts.cast(pa.string()),
        spans=pa.ListArray.from_arrays(span_offsets, spans),
    )
