"""Test how fast connected components converges on graphs typical of near-duplicates and linked accounts."""

from __future__ import annotations

import pytest

from tests.comparing import values
from tierflow.operators import graphs


@pytest.mark.parametrize(
    ("neighbour", "most_passes"),
    [
        pytest.param("0L", 1, id="star"),
        pytest.param("id div 70", 3, id="stars"),
        pytest.param("id - 1", 8, id="chain"),
    ],
)
def test_large_components_converge_in_few_iterations(
    spark, monkeypatch, neighbour, most_passes
):
    original_merge = graphs._merge_into_neighbours
    seeds = []

    def merge_spy(edges, seed):
        seeds.append(seed)
        return original_merge(edges, seed)

    monkeypatch.setattr(graphs, "_merge_into_neighbours", merge_spy)
    components_df = graphs.connected_components(
        spark.range(1, 4900).selectExpr("id AS a", f"{neighbour} AS b")
    )
    assert values(components_df, "node", "component", "size") == [
        (node, 0, 4900) for node in range(4900)
    ]
    assert len(seeds) <= most_passes
