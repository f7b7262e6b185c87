"""Test the executor-side array helpers against pure Python reference implementations."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import words_of
from tierflow.llm import arrays

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


def reference_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


@hypothesis_settings
@given(st.lists(st.text("ab \n\x00é", max_size=30), max_size=6))
def test_words_respect_text_boundaries_and_hash_by_content(texts):
    data, offsets = arrays.flatten_bytes(pa.array(["skipped", *texts], pa.string())[1:])
    starts, ends, word_offsets = arrays.word_bounds(data, offsets)
    words = [data[start:end].tobytes().decode() for start, end in zip(starts, ends)]
    assert [words[start:stop] for start, stop in pairwise(word_offsets)] == list(
        map(words_of, texts)
    )
    hashes = arrays.hash_words(data, starts, ends).tolist()
    assert len(set(hashes)) == len(set(words)) == len(set(zip(hashes, words)))


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(-9, 9), st.integers(-9, 9)), max_size=25))
def test_star_edges_map_each_node_to_component_minimum(edges):
    expected = reference_components(range(-9, 10), edges)
    actual = dict(
        zip(*arrays.to_star_edges(*np.array(edges, np.int64).reshape(-1, 2).T))
    )
    assert actual == {node: root for node, root in expected.items() if node != root}


@hypothesis_settings
@given(
    st.lists(st.integers(0, 6), max_size=30).map(sorted),
    st.integers(1, 8),
    st.integers(1, 8),
)
def test_rebatching_preserves_rows_without_splitting_groups(
    keys, batch_rows, target_rows
):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_rows)
    rebatched = [
        batch["key"].to_pylist()
        for batch in arrays.rebatch_by_group(batches, "key", rows=target_rows)
    ]
    assert sum(rebatched, []) == keys
    assert all(previous[-1] != current[0] for previous, current in pairwise(rebatched))


def test_row_over_weight_limit_gets_its_own_slice():
    assert list(arrays.split_by_weight(np.array([2, 3, 9, 0, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
