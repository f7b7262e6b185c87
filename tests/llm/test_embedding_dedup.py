"""Test the grid order similarity join against a brute-force cosine similarity matrix."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import values
from tests.llm.corpus import make_df
from tests.llm.test_arrays import reference_components
from tierflow.llm import embedding_dedup
from tierflow.llm.embedding_dedup import cluster_embeddings


def embeddings(spark, rows):
    return make_df(
        spark,
        rows,
        {
            "vec_id": pa.int64(),
            "embedding": pa.list_(pa.float64()),
            "label": pa.int32(),
        },
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    ("width", "min_cosine", "block_size"), [(3, 0.998, 12), (64, 0.93, 1024)]
)
def test_edge_counts_and_components_match_brute_force(
    spark, configure, width, min_cosine, block_size
):
    configure("spark.sql.shuffle.partitions", 3)
    rng = np.random.default_rng(width)
    centroid_ids = np.maximum(rng.integers(-100, 200, size=2400), 0)
    vectors = rng.normal(size=(200, width))[centroid_ids] + 0.27 * rng.normal(
        size=(2400, width)
    )
    vectors[1::40], labels = vectors[::40], rng.choice([0, 0, 0, 1, 2], size=2400)

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= min_cosine)
        & (labels[:, None] == labels)
        & ~np.eye(2400, dtype=bool)
    )
    component_ids = reference_components(
        range(2400), np.argwhere(np.triu(adjacency)).tolist()
    )
    assert 100 < len(set(component_ids.values())) < 2000

    df = embeddings(spark, zip(range(2400), vectors.tolist(), labels.tolist()))
    actual = values(
        cluster_embeddings(df, min_cosine, block_size=block_size, sample_size=500)
    )
    assert actual == [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(2400)
    ]


def test_distant_block_pairs_are_pruned(spark, monkeypatch):
    original_close_blocks = embedding_dedup._close_blocks
    pair_counts = []

    def close_blocks_spy(*args):
        pairs_df = original_close_blocks(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(embedding_dedup, "_close_blocks", close_blocks_spy)
    circle = [
        (n, [math.cos(n * math.tau / 2000), math.sin(n * math.tau / 2000), 0, 0], None)
        for n in range(2000)
    ]
    clusters_df = cluster_embeddings(
        embeddings(spark, circle),
        math.cos(5.5 * math.tau / 2000),
        block_size=10,
        label=None,
    )
    assert set(values(clusters_df, "n_links", "component_id")) == {(10, 0)}
    assert pair_counts[0] < 0.1 * math.comb(200, 2)


def test_dense_cluster_is_fetched_once_per_tile_and_keeps_all_edges(
    spark, configure, monkeypatch
):
    configure("spark.sql.shuffle.partitions", 2)
    original_in_tiles = embedding_dedup._in_tiles
    counts = {}

    def in_tiles_spy(pairs_df, *args):
        tiles_df = original_in_tiles(pairs_df, *args)
        counts.update(pairs=pairs_df.count(), fetched=tiles_df.count())
        return tiles_df

    monkeypatch.setattr(embedding_dedup, "_in_tiles", in_tiles_spy)
    vectors = 1 + 0.02 * np.random.default_rng(0).normal(size=(1000, 16))
    near_duplicates_df = embeddings(
        spark, [(n, vector, 1) for n, vector in enumerate(vectors.tolist())]
    )
    assert (
        values(
            cluster_embeddings(near_duplicates_df, block_size=10),
            "n_links",
            "component_id",
        )
        == [(999, 0)] * 1000
    )
    assert (
        counts["pairs"] >= math.comb(101, 2) and counts["fetched"] < counts["pairs"] / 8
    )


def test_similarities_near_threshold_use_double_precision(spark):
    bases = np.linalg.qr(np.random.default_rng(0).normal(size=(80, 80))).Q.reshape(
        40, 2, 80
    )
    rows = []
    for pair_id, (vector, orthogonal) in enumerate(bases):
        angle = math.acos(0.93 + (1e-11 if pair_id % 2 else -1e-11))
        rotated = math.cos(angle) * vector + math.sin(angle) * orthogonal
        rows += [
            (2 * pair_id, vector.tolist(), 1),
            (2 * pair_id + 1, rotated.tolist(), 1),
        ]
    actual = values(cluster_embeddings(embeddings(spark, rows)), "vec_id", "n_links")
    assert actual == [(n, n // 2 % 2) for n in range(80)]


def test_invalid_vectors_are_singletons_and_duplicate_rows_are_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0, 0.0, 0.0], 1),
    ]
    rows += [
        (30, [1.0, 0.0], 1),
        (30, [1.0, 0.0], 1),
        (31, [1e300, -0.0], 1),
        (None, [1e-300, 1e-302], 1),
    ]
    actual = values(
        cluster_embeddings(
            embeddings(spark, rows).withColumn("n_links", F.lit("clash"))
        )
    )
    singletons = [(n, 0, n, True) for n in (*range(12), 20, 21, 22, 23)]
    assert actual == [
        (None, 3, 30, False),
        *singletons,
        (30, 3, 30, True),
        (30, 3, 30, True),
        (31, 3, 30, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(embeddings(spark, [])).collect() == []
