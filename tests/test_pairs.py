"""Test operators that avoid all-pairs comparison against brute-force reference implementations."""

from __future__ import annotations

import math
import random
from collections import Counter
from collections.abc import Iterable
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import run_sql, values
from tierflow.analytics.shops import franchise_draw_rank
from tierflow.definitions import get_definition
from tierflow.functions.geo import EARTH_RADIUS_KM, position
from tierflow.operators.cooccurrence import find_frequent_pairs
from tierflow.operators.graphs import with_component
from tierflow.operators.similar_text import find_similar_pairs
from tierflow.operators.spatial import find_nearest_sites, build_proximity_edges


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    labels = {node: node for node in nodes}
    for edge in edges:
        min_label, max_label = sorted(labels[endpoint] for endpoint in edge)
        labels = {
            node: min_label if label == max_label else label
            for node, label in labels.items()
        }
    return labels


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def haversine_km(point_a: tuple[float, float], point_b: tuple[float, float]) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*point_a, *point_b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * EARTH_RADIUS_KM
        * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


def random_coordinates(seed: int, each: int) -> list[tuple[float, float]]:
    """Generate `each` (lat, lon) points per case: dense cluster, antimeridian, pole, duplicate point and global."""
    uniform = random.Random(seed).uniform
    return [
        point
        for _ in range(each)
        for point in (
            (uniform(48, 48.06), uniform(10, 10.09)),
            (uniform(-0.04, 0.04), (uniform(179.96, 180.04) + 180) % 360 - 180),
            (uniform(89.96, 90), uniform(-180, 180)),
            (0.0, 0.0),
            (uniform(-90, 90), uniform(-180, 180)),
        )
    ]


def make_positions_df(spark, points: list[tuple[float, float]]):
    df = spark.createDataFrame(
        [(key, *point) for key, point in enumerate(points)],
        "id long, lat double, lon double",
    )
    return df.select("id", position("lat", "lon").alias("position"))


def test_connected_components_handle_chain_star_and_isolated_nodes(spark):
    nodes = random.Random(0).sample(range(-500, 500), 700)
    edges = [
        *pairwise(nodes[:400]),
        *[(nodes[400], node) for node in nodes[400:650]],
        *[(nodes[651], nodes[650])] * 2,
    ]
    labels = reference_components(nodes, edges)
    sizes = Counter(labels.values())
    nodes_df = spark.createDataFrame([(node,) for node in nodes], "id long")
    components_df = with_component(
        nodes_df, "id", spark.createDataFrame(edges, "a long, b long")
    )
    assert values(components_df) == sorted(
        (node, label, sizes[label]) for node, label in labels.items()
    )


def test_draw_scores_match_dense_pagerank_after_twenty_iterations(spark, awkward):
    shop_ids = sorted(
        run_sql(get_definition("clean_franchises"), awkward)["franchise_id"].to_pylist()
    )
    sales = [
        row
        for row in run_sql(get_definition("clean_transactions"), awkward).to_pylist()
        if row["customer_id"]
    ]
    sales.sort(
        key=lambda row: (row["customer_id"], row["txn_ts"], row["transaction_id"])
    )
    adjacency = np.zeros((len(shop_ids), len(shop_ids)))
    for earlier, later in pairwise(sales):
        if (
            earlier["customer_id"] == later["customer_id"]
            and earlier["franchise_id"] != later["franchise_id"]
        ):
            adjacency[
                shop_ids.index(earlier["franchise_id"]),
                shop_ids.index(later["franchise_id"]),
            ] += 1
    weights = np.where(adjacency.sum(axis=1, keepdims=True) > 0, adjacency, 1)
    scores = np.full(len(shop_ids), 1 / len(shop_ids))
    for _ in range(20):
        scores = 0.15 / len(shop_ids) + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )

    ids, moves_in, moves_out, draw_scores = map(
        list, zip(*values(franchise_draw_rank(spark, awkward)), strict=True)
    )
    assert (ids, moves_in, moves_out) == (
        shop_ids,
        list(adjacency.sum(axis=0)),
        list(adjacency.sum(axis=1)),
    )
    assert draw_scores == pytest.approx(scores, rel=1e-10)


@pytest.mark.parametrize(
    "crowd", [10**6, -8, -(10**6)], ids=["pieces", "mixed", "deletions"]
)
def test_each_candidate_filter_finds_all_pairs_within_edit_distance_two(spark, crowd):
    rng = random.Random(0)
    texts = [
        (key, key % 2, "".join(rng.choices("ab🥐", k=rng.randrange(9))))
        for key in range(240)
    ]
    expected = [
        (a, b, distance)
        for (a, block_a, text_a), (b, block_b, text_b) in combinations(texts, 2)
        if block_a == block_b and (distance := edit_distance(text_a, text_b)) <= 2
    ]
    df = spark.createDataFrame(texts, "id long, zip int, name string")
    assert (
        values(
            find_similar_pairs(df, "id", "name", ["zip"], crowd=crowd),
            "a.id",
            "b.id",
            "distance",
        )
        == expected
    )


def test_heavily_duplicated_text_yields_each_pair_once(spark):
    df = spark.range(1200).withColumn(
        "name", F.when(F.col("id") < 1100, "ana roe").otherwise("ana rowe")
    )
    pairs_df = find_similar_pairs(df, "id", "name", block=[])
    counts_df = pairs_df.agg(
        F.count("*"),
        F.count_if(F.col("a.id") < F.col("b.id")),
        F.count_distinct("a.id", "b.id"),
    )
    assert set(counts_df.first()) == {math.comb(1200, 2)}


@pytest.mark.parametrize("width", [128, 4, 1])
def test_pair_counts_are_independent_of_wide_basket_threshold(spark, width):
    rng = random.Random(0)
    baskets = [rng.sample(range(30), size) for size in [1, 2, 3, 4] * 15 + [9, 12, 14]]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    item_counts = Counter(item for basket in baskets for item in basket)
    rows = [
        (basket_id, item)
        for basket_id, basket in enumerate(baskets)
        for item in basket * 2
    ]

    actual = values(
        find_frequent_pairs(
            spark.createDataFrame(rows, "till int, product int"),
            ["till"],
            "product",
            width,
        )
    )
    expected = sorted(
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n > 1
    )
    assert [row[:-1] for row in actual] == expected
    assert [row[-1] for row in actual] == pytest.approx(
        [n * len(baskets) / (a * b) for *_, n, a, b in expected]
    )


@pytest.mark.parametrize("direct_limit", [1024, 1])
def test_proximity_edges_yield_same_components_as_brute_force(spark, direct_limit):
    points = random_coordinates(seed=0, each=60)
    ids = range(len(points))
    nearby_pairs = [
        (a, b)
        for a, b in combinations(ids, 2)
        if haversine_km(points[a], points[b]) <= 1
    ]
    edges = values(
        build_proximity_edges(make_positions_df(spark, points), 1.0, direct_limit)
    )
    assert reference_components(ids, edges) == reference_components(ids, nearby_pairs)


@pytest.mark.parametrize("direct_limit", [256, 8])
def test_finds_nearest_site_at_any_distance_and_breaks_ties_by_lowest_id(
    spark, direct_limit
):
    points = random_coordinates(seed=1, each=20)
    sites = random_coordinates(seed=2, each=14)
    expected = {
        key: min(
            (haversine_km(point, site), site_id)
            for site_id, site in enumerate(sites)
            if site_id % 2 == key % 3
        )
        for key, point in enumerate(points)
        if key % 3 < 2
    }
    dfs = [
        make_positions_df(spark, coords).withColumn("group", F.col("id") % n)
        for coords, n in ((points, 3), (sites, 2))
    ]
    actual = values(find_nearest_sites(*dfs, direct_limit))
    assert [row[:2] for row in actual] == [
        (key, site_id) for key, (_, site_id) in expected.items()
    ]
    assert [km for *_, km in actual] == pytest.approx(
        [km for km, _ in expected.values()], abs=1e-8
    )
