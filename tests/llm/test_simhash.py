"""Test SimHash clustering against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.comparing import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_df,
    get_physical_plan,
    prose,
    words_of,
)
from tests.llm.test_arrays import reference_components
from tierflow.llm.hamming import (
    allocate_thresholds,
    fit_bit_partitions,
    find_hamming_edges,
)
from tierflow.llm.simhash import drop_near_duplicates, cluster_near_duplicates


def plain_fingerprint(text: str | None) -> int:
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def test_fingerprints_and_clusters_match_brute_force(spark):
    variants = [
        prose(seed, 400).replace("ba", "Xy", n_edits)
        for seed in range(6)
        for n_edits in range(8)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *variants,
        variants[0].upper(),
        "TWO\nwords",
        "a b c " * 50,
        prose(9, 20_000),
    ]
    actual = collect_by_id(
        cluster_near_duplicates(
            documents(spark, enumerate(texts)).withColumn("node", F.lit("clash"))
        )
    )

    fingerprints = list(map(plain_fingerprint, texts))
    edges = [
        (i, j)
        for i, j in combinations(range(len(texts)), 2)
        if distance(fingerprints[i], fingerprints[j]) <= 3
    ]
    assert {distance(fingerprints[i], fingerprints[j]) for i, j in edges} == {
        0,
        1,
        2,
        3,
    }
    assert actual == {
        n: {
            "doc_id": n,
            "fingerprint": f"{fingerprints[n]:016x}",
            "component_id": component_id,
            "kept": n == component_id,
        }
        for n, component_id in reference_components(range(len(texts)), edges).items()
    }


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    ("max_distance", "n_parts"), [(3, None), (3, 2), (3, 3), (5, 7), (1, 1)]
)
def test_hamming_components_match_brute_force_on_skewed_codes(
    spark, max_distance, n_parts
):
    rng = random.Random(max_distance)
    codes = [rng.getrandbits(64) >> 40 * (n % 2) for n in range(400)]
    while len(codes) < 900:
        flipped_bits = rng.sample(range(64), max_distance + rng.randint(0, 1))
        codes.append(rng.choice(codes) ^ sum(1 << bit for bit in flipped_bits))
    signed_codes = sorted({code - 2**64 * (code >> 63) for code in codes})

    codes_df = make_df(spark, [(code,) for code in signed_codes], {"code": pa.int64()})
    actual_edges = values(
        find_hamming_edges(
            codes_df, max_distance, n_parts, sample_size=300, tile_size=16
        )
    )
    expected_edges = [
        pair
        for pair in combinations(signed_codes, 2)
        if distance(*pair) <= max_distance
    ]
    assert reference_components(signed_codes, actual_edges) == reference_components(
        signed_codes, expected_edges
    )


def test_thresholds_minimise_cost_under_sum_constraint():
    costs = np.random.default_rng(0).random((3, 5, 40)).cumsum(axis=1)
    feasible = [
        candidate
        for candidate in product(range(-1, 4), repeat=3)
        if sum(candidate) == 3 - 3 + 1
    ]
    for i, thresholds in enumerate(allocate_thresholds(costs).T):
        assert tuple(thresholds) == min(
            feasible,
            key=lambda candidate: costs[range(3), np.add(candidate, 1), i].sum(),
        )


def test_bit_partitions_group_correlated_bits_and_estimate_value_frequency():
    correlated_mask = sum(1 << bit for bit in range(1, 64, 4))
    sample = np.random.default_rng(0).integers(2**64, size=3000, dtype=np.uint64)
    sample[::3] |= np.uint64(correlated_mask)
    first_partition, *_ = fit_bit_partitions(sample, n_parts=4, max_distance=3)
    assert sorted(first_partition.bits) == list(range(1, 64, 4))
    assert first_partition.share_within(sample[:2])[0] == pytest.approx(
        [1 / 3, 2**-16], rel=0.01
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text_a, text_b, text_c = (prose(seed, 100) for seed in range(3))
    rows = [(5, text_a), (5, text_a), (7, text_a), (None, text_a), (5, text_b)]
    rows += [(None, text_c), (None, text_c), (8, None), (9, "")]
    extra_cols = {
        "_key": F.lit("a"),
        "_place": F.lit("b"),
        "kept": F.create_map(F.lit(1), F.lit(2)),
    }
    deduped_df = drop_near_duplicates(
        documents(spark, rows + [(n, text_b) for n in range(10, 2000)]).withColumns(
            extra_cols
        )
    )
    assert deduped_df.columns == ["doc_id", "text", *extra_cols]
    assert set(values(deduped_df, "doc_id", "text")) == {
        (5, text_a),
        (5, text_b),
        (None, text_c),
        (8, None),
    }
    assert values(deduped_df, "_key", "_place") == [("a", "b")] * 4


@pytest.mark.usefixtures("as_if_large")
def test_deduplication_shuffles_texts_once(spark, labelled):
    deduped_df = drop_near_duplicates(
        spark.read.parquet(f"{labelled}/documents.parquet")
    )
    assert get_physical_plan(deduped_df).partition("FileScan")[0].count("Exchange") == 1


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
