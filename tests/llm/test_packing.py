"""Test best-fit packing against a reference implementation that places one piece at a time."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import values
from tests.llm.corpus import make_df
from tierflow.llm.packing import (
    best_fit_decreasing,
    split_into_pieces,
    pack_pieces,
    assemble_sequences,
)


def reference_best_fit(lengths: list[int], capacity: int) -> list[int]:
    """Pack ``lengths`` with best-fit decreasing and return the sorted sequence sizes."""
    sequence_sizes: list[int] = []
    for length in sorted(lengths, reverse=True):
        candidates = [
            i for i, size in enumerate(sequence_sizes) if size + length <= capacity
        ]
        if candidates:
            sequence_sizes[max(candidates, key=sequence_sizes.__getitem__)] += length
        else:
            sequence_sizes.append(length)
    return sorted(sequence_sizes)


def make_tokenized_df(spark, doc_lengths):
    """Create documents from ``(doc_id, length)`` pairs, with token IDs from 0 to ``length - 1``."""
    rows = [
        (doc_id, None if n is None else np.arange(n, dtype="<u4").tobytes())
        for doc_id, n in doc_lengths
    ]
    return make_df(spark, rows, {"doc_id": pa.int64(), "ids": pa.binary()})


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(st.integers(1, 16), max_size=80), st.integers(16, 33))
def test_batched_placement_matches_sequential_best_fit(lengths, capacity):
    sequence_sizes: dict[int, int] = defaultdict(int)
    for step in best_fit_decreasing(Counter(lengths), capacity):
        for sequence_id in range(
            step.first_sequence, step.first_sequence + step.count // step.per_sequence
        ):
            assert sequence_sizes[sequence_id] == step.offset
            sequence_sizes[sequence_id] += step.per_sequence * step.length
    assert sorted(sequence_sizes.values()) == reference_best_fit(lengths, capacity)


def test_plan_size_does_not_grow_with_corpus_size():
    counts = {length: 10**12 // length for length in range(1, 2049)}
    plan = list(best_fit_decreasing(counts, 2048))
    assert (
        sum(step.count for step in plan) == sum(counts.values()) and len(plan) < 50_000
    )


def test_splits_only_oversized_documents_with_remainder_in_first_piece(spark):
    df = make_tokenized_df(
        spark, [(1, 1), (2, 8), (3, 9), (4, 16), (None, 2), (5, 0), (6, None)]
    )
    pieces = values(
        split_into_pieces(df.withColumn("length", F.lit("clash")), capacity=8)
    )
    expected = [
        (None, 0, 0, 2),
        (1, 0, 0, 1),
        (2, 0, 0, 8),
        (3, 0, 0, 1),
        (3, 1, 1, 8),
        (4, 0, 0, 8),
        (4, 1, 8, 8),
    ]
    assert [piece[:4] for piece in pieces] == expected
    assert all(
        ids == np.arange(start, start + n, dtype="<u4").tobytes()
        for _, _, start, n, ids in pieces
    )


@pytest.mark.usefixtures("many_partitions")
def test_sequences_are_contiguous_and_match_global_best_fit(spark):
    rng = random.Random(0)
    rows = (
        [(n, rng.randint(1, 150)) for n in range(600)]
        + [(9, 13)] * 300
        + [(None, 20_000)]
    )
    pieces_df = split_into_pieces(make_tokenized_df(spark, rows), 64).withColumns(
        {"offset": F.lit("clash"), "row": F.lit("kept")}
    )
    packed_df = pack_pieces(pieces_df, 64)

    layout = defaultdict(list)
    for sequence_id, *piece in values(
        packed_df, "sequence_id", "offset", "length", "ids", "row"
    ):
        layout[sequence_id].append(piece)
    assembled = {
        sequence_id: (ids, lengths)
        for sequence_id, ids, lengths in values(assemble_sequences(packed_df))
    }
    for sequence_id, sequence_pieces in layout.items():
        offsets, lengths, ids, extras = zip(*sequence_pieces)
        assert list(offsets) == list(accumulate(lengths[:-1], initial=0)) and set(
            extras
        ) == {"kept"}
        assert assembled[sequence_id] == (b"".join(ids), list(lengths))
    assert list(layout) == list(range(len(layout)))
    assert sorted(
        sum(lengths) for _, lengths in assembled.values()
    ) == reference_best_fit(values(pieces_df, "length"), 64)
    assert values(pack_pieces(pieces_df.coalesce(1), 64)) == values(packed_df)


def test_empty_input_returns_no_sequences_and_invalid_lengths_raise(spark):
    assert (
        assemble_sequences(
            pack_pieces(split_into_pieces(make_tokenized_df(spark, [])))
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            make_df(spark, [(9,), (None,), (8,)], {"length": pa.int64()}), capacity=8
        )
