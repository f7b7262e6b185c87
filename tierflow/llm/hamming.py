"""An exact Hamming distance self-join of 64-bit codes, using the generalised pigeonhole principle.

Split the bits into ``m`` parts and give each a threshold of -1 or more, so that the thresholds sum to
``max_distance - m + 1``. Two codes within ``max_distance`` are then within the threshold of at least one part (Qin et
al., "GPH: Similarity search in Hamming space", 2018). Every code is indexed by its value in each part, and probes all
values within per-code thresholds chosen to minimize candidates: it skips a part in which its value is frequent and
uses a larger radius in another. Correlated bits are grouped into the same part to concentrate the skew there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.llm import arrays
from tierflow.operators.joins import lookup_join

BITS = 64

# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 40
# Distances within a part are precomputed for sections of this many bits, which are assumed to be independent.
_SECTION_BITS = 16
_ROWS_PER_BATCH = 2**19


@dataclass(frozen=True)
class BitPartition:
    """A subset of bit positions, with per-section tables of the fraction of codes at each distance from each value."""

    bits: np.ndarray
    sections: tuple[tuple[np.ndarray, np.ndarray], ...]

    def share_within(self, codes: np.ndarray) -> np.ndarray:
        """Estimate the fraction of all codes within distance 0, 1, ... of each code in this part."""
        pmf, *other_pmfs = (
            table[:, _extract_bits(codes, bits)] for bits, table in self.sections
        )
        for other_pmf in other_pmfs:
            pmf = np.stack(
                [
                    (pmf[: dist + 1] * other_pmf[dist::-1]).sum(axis=0)
                    for dist in range(len(pmf))
                ]
            )
        return pmf.cumsum(axis=0)

    def flips(self, threshold: int) -> np.ndarray:
        """Return every XOR mask that flips at most ``threshold`` of this part's bits."""
        subsets = (
            bits
            for size in range(threshold + 1)
            for bits in combinations(self.bits.tolist(), size)
        )
        return np.array([sum(1 << bit for bit in bits) for bits in subsets], np.uint64)

    def bucket(self, codes: np.ndarray) -> np.ndarray:
        """Hash this part and each code's value in it to a bucket id. Collisions only add candidates."""
        mask = np.uint64(sum(1 << bit for bit in self.bits.tolist()))
        return (arrays.splitmix64(codes & mask) ^ mask).view(np.int64)


def find_hamming_edges(
    codes: DataFrame,
    max_distance: int,
    n_parts: int | None = None,
    sample_size: int = 20_000,
    tile_size: int = 512,
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs of codes within ``max_distance`` bits.

    ``codes`` holds distinct longs and should be materialized or cheap to recompute. Parts and estimates are fitted on
    at most ``sample_size`` codes, and ``n_parts`` defaults to the cheapest choice for the number of codes; these only
    affect performance, never the result. Skewed buckets are split into tiles of about ``tile_size`` probes by
    ``tile_size`` codes. Tasks emit fewer edges than codes.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(
            f"The distance must be from 0 to {BITS - 1}, not {max_distance}"
        )
    codes = codes.toDF("code")
    n_codes = codes.count()
    sample = (
        codes.orderBy(F.xxhash64("code"))
        .limit(sample_size)
        .toArrow()["code"]
        .to_numpy()
        .view(np.uint64)
    )
    parts = fit_bit_partitions(
        sample, n_parts or _choose_part_count(n_codes, max_distance), max_distance
    )

    generate_entries = partial(
        _generate_bucket_entries,
        parts=parts,
        n_codes=n_codes,
        max_distance=max_distance,
    )
    tiles = _in_tiles(
        codes.mapInArrow(generate_entries, "bucket long, code long, is_probe boolean"),
        tile_size,
    )
    sorted_tiles = tiles.repartition("bucket", "tile").sortWithinPartitions(
        "bucket", "tile", "is_probe"
    )
    return sorted_tiles.mapInArrow(
        partial(_verify_candidates, max_distance=max_distance), "a long, b long"
    )


def fit_bit_partitions(
    sample: np.ndarray, n_parts: int, max_distance: int
) -> list[BitPartition]:
    """Greedily group correlated bits into equal-width parts, seeding each with the most correlated unassigned bit."""
    bits = (
        np.unpackbits(sample.astype("<u8").view(np.uint8), bitorder="little")
        .reshape(-1, BITS)
        .astype(float)
    )
    centred = bits - bits.sum(axis=0) / max(len(sample), 1)
    scaled = centred / np.maximum(np.linalg.norm(centred, axis=0), 1e-9)
    correlation = np.abs(scaled.T @ scaled)

    unassigned, parts = list(range(BITS)), []
    for width in map(len, np.array_split(unassigned, n_parts)):
        selected: list[int] = []
        while len(selected) < width:
            selected.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, selected or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        sections = np.array_split(selected, math.ceil(width / _SECTION_BITS))
        tables = tuple(
            (section, _distance_distribution(sample, section, max_distance))
            for section in sections
        )
        parts.append(BitPartition(np.array(selected), tables))
    return parts


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost valid thresholds ``[part, code]``, given ``costs[part, threshold + 1, code]``.

    A threshold ``t`` uses ``t + 1`` units of a total budget of ``max_distance + 1``. Dynamic programming over the
    parts finds the minimum cost for each budget, and backtracking recovers the allocation.
    """
    n_parts, n_options, n_codes = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        totals = [
            cost[: budget + 1] + min_costs[budget::-1] for budget in range(n_options)
        ]
        choices.append(np.stack([total.argmin(axis=0) for total in totals]))
        min_costs = np.stack([total.min(axis=0) for total in totals])

    allocation = np.empty((n_parts, n_codes), np.int64)
    allocation[0] = n_options - 1
    for part in range(n_parts - 1, 0, -1):
        allocation[part] = choices[part - 1][allocation[0], np.arange(n_codes)]
        allocation[0] -= allocation[part]
    return allocation - 1


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, distance) for distance in range(radius + 1))


def _choose_part_count(n_codes: int, max_distance: int) -> int:
    """Return the number of parts with the lowest estimated cost.

    Fewer, wider parts need more probes but produce fewer false positives, which pays off on larger inputs.
    """

    def estimate_cost(n_parts: int) -> float:
        width = BITS // n_parts
        n_probes = sum(
            _hamming_ball_size(width, len(units) - 1)
            for units in np.array_split(range(max_distance + 1), n_parts)
        )
        return _PROBE_COST * (n_parts + n_probes) + n_probes * n_codes / 2**width

    return min(range(1, max_distance + 2), key=estimate_cost)


def _extract_bits(codes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return sum(
        (codes.view(np.int64) >> bit & 1) << position
        for position, bit in enumerate(bits.tolist())
    )


def _distance_distribution(
    sample: np.ndarray, bits: np.ndarray, max_distance: int
) -> np.ndarray:
    """Estimate the fraction of codes at each exact distance from each value of ``bits``, as ``[distance, value]``."""
    values = np.arange(2 ** len(bits))
    counts = np.bincount(_extract_bits(sample, bits), minlength=len(values))
    # Treat counts not significantly above the mean as uniform, so sampling noise does not drive a large corpus's plan.
    expected = max(len(sample), 1) / len(values)
    pmf = np.zeros((max_distance + 1, len(values)), np.float32)
    pmf[0] = np.where(
        counts > expected + 4 * math.sqrt(expected) + 2, counts, expected
    ) / max(len(sample), 1)
    for position in range(len(bits)):
        pmf[1:] += pmf[:-1, values ^ 1 << position]
    return pmf


def _generate_bucket_entries(
    batches: Iterator[pa.RecordBatch],
    parts: list[BitPartition],
    n_codes: int,
    max_distance: int,
) -> Iterator[pa.RecordBatch]:
    """For each code, yield an index entry for every part and a probe entry for every bucket it searches."""

    def emit_entries(
        part: BitPartition, codes: np.ndarray, threshold: int, is_probe: bool
    ) -> Iterator[pa.RecordBatch]:
        masks = part.flips(threshold)
        for chunk in arrays.split_by_weight(
            np.full(len(codes), len(masks)), _ROWS_PER_BATCH
        ):
            buckets = part.bucket((codes[chunk, None] ^ masks).ravel())
            repeated = np.repeat(codes[chunk].view(np.int64), len(masks))
            yield pa.record_batch(
                {
                    "bucket": buckets,
                    "code": repeated,
                    "is_probe": np.full(len(buckets), is_probe),
                }
            )

    for batch in batches:
        codes = batch["code"].to_numpy().view(np.uint64)
        costs = np.zeros((len(parts), max_distance + 2, len(codes)))
        for part, cost in zip(parts, costs):
            n_probes = np.array(
                [
                    [_hamming_ball_size(len(part.bits), radius)]
                    for radius in range(max_distance + 1)
                ],
                float,
            )
            cost[1:] = n_codes * part.share_within(codes) + _PROBE_COST * n_probes
        for part, thresholds in zip(parts, allocate_thresholds(costs)):
            yield from emit_entries(part, codes, 0, is_probe=False)
            for threshold in np.unique(thresholds[thresholds >= 0]).tolist():
                yield from emit_entries(
                    part, codes[thresholds == threshold], threshold, is_probe=True
                )


def _in_tiles(entries: DataFrame, tile_size: int) -> DataFrame:
    """Split each bucket into a grid of tiles.

    Probes are replicated across one row and indexed codes across one column, so each pair shares exactly one tile.
    """
    sides = {"rows": F.col("is_probe"), "columns": ~F.col("is_probe")}
    grids = entries.groupBy("bucket").agg(
        *[
            F.ceil(F.count_if(cond) / tile_size).alias(side)
            for side, cond in sides.items()
        ]
    )
    with_grid = lookup_join(
        entries, grids.filter("rows > 1 OR columns > 1"), "bucket"
    ).fillna(1, list(sides))

    def explode_tile_indices(side: str) -> Column:
        hashed_index = F.array(F.pmod(F.xxhash64("code"), side))
        all_indices = F.sequence(F.lit(0), F.col(side) - 1)
        return F.explode(F.when(sides[side], hashed_index).otherwise(all_indices))

    with_row = with_grid.filter("rows * columns > 0").withColumn(
        "row", explode_tile_indices("rows")
    )
    tiled = with_row.withColumn("column", explode_tile_indices("columns"))
    return tiled.select(
        "bucket",
        (F.col("row") * F.col("columns") + F.col("column")).alias("tile"),
        "code",
        "is_probe",
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each tile's probes with its indexed codes, which must be sorted before the probes."""
    for batch in arrays.rebatch_by_group(
        batches, "bucket", "tile", rows=_ROWS_PER_BATCH
    ):
        codes = batch["code"].to_numpy()
        is_probe = batch["is_probe"].to_numpy(zero_copy_only=False)
        tile_offsets = arrays.run_offsets(
            batch["bucket"].to_numpy(), batch["tile"].to_numpy()
        )
        tile_ids = arrays.segment_ids(tile_offsets)
        probes = codes[is_probe]
        probe_tile_ids = tile_ids[is_probe]
        n_candidates = np.bincount(tile_ids[~is_probe], minlength=len(tile_offsets))[
            probe_tile_ids
        ]
        for chunk in arrays.split_by_weight(n_candidates, _ROWS_PER_BATCH):
            left = np.repeat(probes[chunk], n_candidates[chunk])
            right = codes[
                arrays.concat_ranges(
                    tile_offsets[probe_tile_ids[chunk]], n_candidates[chunk]
                )
            ]
            is_match = (
                np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            ) & (left < right)
            yield pa.record_batch(
                list(arrays.to_star_edges(left[is_match], right[is_match])),
                names=["a", "b"],
            )
