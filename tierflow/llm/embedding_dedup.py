"""Near-duplicate detection for embeddings using an exact epsilon grid order join (Böhm et al., 2001).

Unit vectors with cosine similarity of at least ``c`` lie within ``epsilon = sqrt(2 - 2c)`` of each other, as do their
projections onto the top principal axes. Vectors are sorted by their cell in an epsilon-wide grid on those axes. The
sorted sequence is self-joined by splitting intervals recursively, pruning any pair of intervals whose bounding boxes
are more than epsilon apart. Spark prunes from label groups down to blocks with one join per level, and tasks continue
within blocks. Adjacent block pairs are grouped into a tile for one task, which fetches each block only once.

Pruning effectiveness depends on the data. If vectors are spread uniformly over many dimensions, nearly all block pairs
within a label must be compared; that work is balanced across tasks, but it is quadratic.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.llm import arrays
from tierflow.llm.frames import with_component_id
from tierflow.operators.joins import lookup_join
from tierflow.session import materialize

MIN_COSINE = 0.93

_FAN_OUT = 32
_LEAF_SIZE = 256
# Bounds task memory: a task loads the blocks along two sides of one tile.
_MAX_TILE_SIDE = 32
_TILE_KEYS = ("left_tile", "right_tile")
# Each block is stored as one Spark row, so higher-dimensional vectors get fewer vectors per block.
_MAX_BLOCK_VALUES = 2**18
# Margin added to epsilon so that floating-point rounding never prunes a true edge.
_TOLERANCE = 1e-6


class Interval(NamedTuple):
    """A tree node: consecutive tile ``rows``, their float64 and float32 unit vectors, bounding box and children."""

    rows: np.ndarray
    units: np.ndarray
    rough: np.ndarray
    low: np.ndarray
    high: np.ndarray
    halves: tuple[Interval, ...]


def cluster_embeddings(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    *,
    n_axes: int = 8,
    block_size: int = 4096,
    sample_size: int = 10_000,
    id_column: str = "vec_id",
    vector: str = "embedding",
    label: str | None = "label",
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning the id, ``n_links``, ``component_id`` and ``kept`` per input row.

    Two rows match if they have the same non-null ``label`` (pass None to compare all rows), the same vector dimension,
    and a double-precision cosine similarity of at least ``min_cosine``. The result is exact: the principal axes are
    fitted on at most ``sample_size`` vectors, but only affect performance. ``n_links`` counts the other rows that match
    directly, ``component_id`` is the minimum id in the row's connected component, and ``kept`` flags that id.

    A vector that is null, empty or zero, or has a null or non-finite element, matches nothing. Duplicate rows match
    like any other identical vectors, which are deduplicated before comparison. ``component_id`` is null only if the
    component has no non-null id. Other columns are ignored.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError(f"A cosine lies between -1 and 1, unlike {min_cosine}")
    vector_col = F.col(vector)
    label_col = F.col(label) if label else F.lit(0)
    is_finite = F.forall(
        vector_col,
        lambda value: F.coalesce(F.abs(value.cast("double")) < math.inf, F.lit(False)),
    )
    is_valid = (
        label_col.isNotNull()
        & is_finite
        & F.exists(vector_col, lambda value: value != 0)
    )
    group_key = F.struct(label_col.alias("label"), F.size(vector_col).alias("width"))
    point = F.struct(group_key.alias("group"), vector_col.alias("vector"))
    points = embeddings.select(
        F.col(id_column).alias("id"), F.when(is_valid, point).alias("point")
    )

    grouped = points.dropna(subset="point").groupBy("point")
    distinct_points = grouped.agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies")
    )
    nodes = materialize(
        distinct_points.withColumn("node", F.monotonically_increasing_id())
    )
    epsilon = math.sqrt(2 - 2 * min_cosine) + _TOLERANCE
    axes = _fit_principal_axes(nodes, n_axes, sample_size)
    blocks, n_intervals, max_pairs = _index_blocks(
        materialize(_build_blocks(nodes, axes, epsilon, block_size))
    )

    tiles = _in_tiles(
        _close_blocks(blocks, n_intervals, n_axes, epsilon), blocks, max_pairs
    )
    compare_tiles = partial(
        _compare_tiles, axes=axes, min_cosine=min_cosine, epsilon=epsilon
    )
    matches = materialize(
        tiles.mapInArrow(compare_tiles, "node long, n_links long, linked long")
    )
    degrees = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    edges = matches.select(F.col("node").alias("a"), F.col("linked").alias("b"))
    # Join rows back to their nodes on a 128-bit hash to avoid shuffling the vectors again.
    digest = F.array(*[F.xxhash64(F.lit(seed), "point") for seed in (1, 2)]).alias(
        "digest"
    )
    hashed_nodes = nodes.select(digest, "node", "first_id", "copies")
    components = with_component_id(hashed_nodes, edges).join(degrees, "node", "left")

    component_id = F.coalesce("component_id", "id")
    return lookup_join(points.select("id", digest), components, "digest").select(
        F.col("id").alias(id_column),
        (F.zeroifnull("n_links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        F.col("id").eqNullSafe(component_id).alias("kept"),
    )


def _normalize_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    """L2-normalize the vectors, then truncate or zero-pad them to ``dim``. Resizing never increases a distance."""
    lengths = pc.list_value_length(vectors).to_numpy()
    offsets = arrays.lengths_to_offsets(lengths)
    values = vectors.flatten().to_numpy().astype(float)
    row = arrays.segment_ids(offsets)
    column = arrays.concat_ranges(0, lengths)
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    values = np.ldexp(
        values, -np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))[1][row]
    )
    values /= np.sqrt(np.bincount(row, values * values))[row]
    matrix = np.zeros((len(vectors), dim))
    matrix[row[column < dim], column[column < dim]] = values[column < dim]
    return matrix


def _fit_principal_axes(nodes: DataFrame, n_axes: int, sample_size: int) -> np.ndarray:
    """Fit a ``[dimension, axis]`` PCA matrix for the most common vector dimension; any excess axes are zero."""
    sample = (
        nodes.select("point.vector")
        .orderBy(F.xxhash64("vector"))
        .limit(sample_size)
        .toArrow()["vector"]
    )
    if not len(sample):
        return np.zeros((1, n_axes))
    dim = int(np.bincount(pc.list_value_length(sample).to_numpy()).argmax())
    points = _normalize_vectors(sample.combine_chunks(), dim)
    points -= points.mean(axis=0)
    top_axes = np.linalg.eigh(points.T @ points).eigenvectors[:, ::-1][:, :n_axes]
    return np.pad(top_axes, [(0, 0), (0, n_axes - top_axes.shape[1])])


def _serialize_batch(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write(rows)
    return sink.getvalue().to_pybytes()


def _build_blocks(
    nodes: DataFrame, axes: np.ndarray, epsilon: float, block_size: int
) -> DataFrame:
    """Sort vectors in grid order and split them into single-group blocks, each with a bounding box and position."""

    @F.arrow_udf("array<long>")
    def to_grid_cell(vectors: pa.Array) -> pa.Array:
        cells = np.floor(
            _normalize_vectors(vectors, len(axes)) @ axes / epsilon
        ).astype(np.int64)
        return pa.ListArray.from_arrays(
            np.arange(len(cells) + 1) * axes.shape[1], cells.ravel()
        )

    def generate_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index, block in enumerate(_split_batches_by_group(batches, block_size)):
            projections = _normalize_vectors(block["vector"], len(axes)) @ axes
            position = {
                "group": block["group"][:1],
                "part": [TaskContext.get().partitionId()],
                "number": [index],
            }
            bounds = {
                "low": [projections.min(axis=0)],
                "high": [projections.max(axis=0)],
            }
            yield pa.record_batch(
                position
                | bounds
                | {"rows": [_serialize_batch(block.drop_columns("group"))]}
            )

    points = nodes.select("point.*", "node", "copies").withColumn(
        "cell", to_grid_cell("vector")
    )
    sorted_points = points.repartitionByRange(
        "group", "cell", "node"
    ).sortWithinPartitions("group", "cell", "node")
    group_type = points.schema["group"].dataType.simpleString()
    schema = f"group {group_type}, part long, number long, low array<double>, high array<double>, rows binary"
    return sorted_points.drop("cell").mapInArrow(generate_blocks, schema)


def _split_batches_by_group(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        group_keys = (
            field.dictionary_encode().indices.to_numpy()
            for field in batch["group"].flatten()
        )
        for start, stop in pairwise(arrays.run_offsets(*group_keys)):
            n_rows = min(
                max_rows, max(_MAX_BLOCK_VALUES // len(batch["vector"][start]), 1)
            )
            for begin, end in pairwise(
                np.linspace(
                    start, stop, math.ceil((stop - start) / n_rows) + 1, dtype=int
                )
            ):
                yield batch[begin:end]


def _index_blocks(blocks: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the blocks with a global ``interval`` index, its upper bound, and the number of within-group pairs."""
    group_aggs = (
        F.max("part").alias("part"),
        F.max("number").alias("number"),
        F.count("*").alias("n"),
    )
    totals = F.max("part"), F.max("number"), F.expr("sum(n * (n + 1) div 2)")
    max_part, max_number, n_pairs = (
        blocks.groupBy("group")
        .agg(*group_aggs)
        .select(*map(F.zeroifnull, totals))
        .first()
    )
    interval = F.col("part") * (max_number + 1) + F.col("number")
    return (
        blocks.withColumn("interval", interval),
        (max_part + 1) * (max_number + 1),
        n_pairs,
    )


def _close_blocks(
    blocks: DataFrame, n_intervals: int, n_axes: int, epsilon: float
) -> DataFrame:
    """Return the candidate block pairs that may contain a match, as interval indices ``left <= right``.

    Each interval covers ``_FAN_OUT`` intervals of the level below, and only pairs within epsilon are expanded.
    """

    def aggregate_bound(name: str, agg_func: str) -> Column:
        return F.array(
            *[F.expr(f"{agg_func}({name}[{axis}])") for axis in range(n_axes)]
        ).alias(name)

    levels = []
    parent = F.expr(f"interval div {_FAN_OUT}")
    intervals = blocks.select("group", "interval", "low", "high")
    while _FAN_OUT ** len(levels) < n_intervals:
        levels.append(intervals.withColumn("parent", parent))
        siblings = intervals.groupBy("group", parent.alias("interval"))
        intervals = siblings.agg(
            aggregate_bound("low", "min"), aggregate_bound("high", "max")
        )

    gaps = (
        f"greatest(left_low[{a}] - right_high[{a}], right_low[{a}] - left_high[{a}], 0)"
        for a in range(n_axes)
    )
    is_close = sum(F.pow(F.expr(gap), 2) for gap in gaps) <= epsilon**2
    pairs = intervals.select(
        "group", F.col("interval").alias("left"), F.col("interval").alias("right")
    )
    for level in reversed(levels):
        for side in ("left", "right"):
            children = level.toDF("group", "child", f"{side}_low", f"{side}_high", side)
            pairs = (
                lookup_join(pairs, children, ["group", side], "inner")
                .drop(side)
                .withColumnRenamed("child", side)
            )
        pairs = pairs.filter((F.col("left") <= F.col("right")) & is_close).select(
            "group", "left", "right"
        )
    return pairs.drop("group")


def _in_tiles(pairs: DataFrame, blocks: DataFrame, most_pairs: int) -> DataFrame:
    """Group ``pairs`` into square tiles and return each tile's blocks in order, with their right-side ``partners``.

    The tile size bounds the number of partners per block. Tiles are as large as possible while leaving several per
    task. Each block is shuffled once per tile rather than once per pair.
    """
    # Pairs are only a few bytes but expensive to compare, so set the task count explicitly, not by shuffle size.
    n_tasks = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_size = min(math.isqrt(most_pairs // (4 * n_tasks)) + 1, _MAX_TILE_SIDE)
    tiled = pairs.withColumns(
        {
            f"{side}_tile": F.expr(f"`{side}` div {tile_size}")
            for side in ("left", "right")
        }
    )
    exploded = tiled.withColumn(
        "interval", F.explode(F.array("left", "right"))
    ).repartition(n_tasks, "interval")
    partner = F.when(F.col("interval") == F.col("left"), F.col("right"))
    block_refs = exploded.groupBy("interval", *_TILE_KEYS).agg(
        F.collect_set(partner).alias("partners")
    )
    tile_blocks = block_refs.join(blocks.select("interval", "rows"), "interval")
    return tile_blocks.repartition(n_tasks, *_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "interval"
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch],
    axes: np.ndarray,
    min_cosine: float,
    epsilon: float,
) -> Iterator[pa.RecordBatch]:
    """Yield one row per matched vector in each tile, with its count of matching rows and its union-find root.

    Matches are counted on the adjacency matrix. Only edges that merge two components are materialized.
    """
    for tile in arrays.rebatch_by_group(batches, *_TILE_KEYS, rows=1):
        blocks = [
            pa.ipc.open_stream(payload.as_buffer()).read_next_batch()
            for payload in tile["rows"]
        ]
        partner_indices = np.searchsorted(
            tile["interval"].to_numpy(), tile["partners"].flatten().to_numpy()
        )
        pairs = zip(
            pc.list_parent_indices(tile["partners"]).to_numpy(), partner_indices
        )
        nodes, counts = (
            np.concatenate([block[name].to_numpy() for block in blocks])
            for name in ("node", "copies")
        )
        degrees = np.zeros(len(nodes), np.int64)
        parent = np.arange(len(nodes))
        for left, right, adjacency in _find_block_edges(
            blocks, pairs, axes, min_cosine, epsilon
        ):
            degrees[left] += adjacency @ counts[right]
            degrees[right] += counts[left] @ adjacency
            left_roots = _find_roots(parent, left)
            right_roots = _find_roots(parent, right)
            left_indices, right_indices = np.nonzero(
                adjacency & (left_roots[:, None] != right_roots)
            )
            old_roots, new_roots = arrays.to_star_edges(
                left_roots[left_indices], right_roots[right_indices]
            )
            parent[old_roots] = new_roots
        matched = np.flatnonzero(degrees)
        yield pa.record_batch(
            {
                "node": nodes[matched],
                "n_links": degrees[matched],
                "linked": nodes[_find_roots(parent, matched)],
            }
        )


def _find_block_edges(
    blocks: list[pa.RecordBatch],
    pairs: Iterable[tuple[int, int]],
    axes: np.ndarray,
    min_cosine: float,
    epsilon: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield left and right row indices, numbered across all ``blocks``, and their adjacency matrix for left < right.

    A float32 prefilter that allows for worst-case rounding error drops nearly all rows. Float64 verifies the rest.
    """
    intervals, n_rows = [], 0
    for block in blocks:
        vectors = _normalize_vectors(block["vector"], len(block["vector"][0]))
        projections = vectors[:, : len(axes)] @ axes[: vectors.shape[1]]
        intervals.append(
            _build_interval_tree(
                n_rows + np.arange(len(block)),
                vectors,
                vectors.astype(np.float32),
                projections,
            )
        )
        n_rows += len(block)

    for left_block, right_block in pairs:
        for left, right in _find_candidate_intervals(
            intervals[left_block], intervals[right_block], epsilon
        ):
            is_candidate = (
                left.rough @ right.rough.T
                >= min_cosine - (left.rough.shape[1] + 3) * 2**-23
            )
            if is_candidate.any():
                left_mask = is_candidate.any(axis=1)
                right_mask = is_candidate.any(axis=0)
                is_match = (
                    left.units[left_mask] @ right.units[right_mask].T >= min_cosine
                )
                yield left.rows[left_mask], right.rows[right_mask], is_match & (
                    left.rows[left_mask, None] < right.rows[right_mask]
                )


def _find_roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the union-find roots of ``nodes``, applying path compression to ``parent`` in place."""
    roots = parent[nodes]
    while not np.array_equal(ancestors := parent[roots], roots):
        roots = ancestors
    parent[nodes] = roots
    return roots


def _build_interval_tree(
    rows: np.ndarray, units: np.ndarray, rough: np.ndarray, places: np.ndarray
) -> Interval:
    """Recursively bisect the rows down to leaf size, so each bounding box is computed once for all comparisons."""
    splits = (np.array_split(column, 2) for column in (rows, units, rough, places))
    children = (
        tuple(map(_build_interval_tree, *splits)) if len(rows) > _LEAF_SIZE else ()
    )
    return Interval(
        rows, units, rough, places.min(axis=0), places.max(axis=0), children
    )


def _find_candidate_intervals(
    left: Interval, right: Interval, epsilon: float
) -> Iterator[tuple[Interval, Interval]]:
    """Traverse two interval trees and yield the leaf pairs that may contain an edge from an earlier to a later row."""
    gaps = np.maximum(np.maximum(left.low - right.high, right.low - left.high), 0)
    if left.rows[0] >= right.rows[-1] or gaps @ gaps > epsilon**2:
        return
    if left.halves or right.halves:
        for left_child, right_child in product(
            left.halves or [left], right.halves or [right]
        ):
            yield from _find_candidate_intervals(left_child, right_child, epsilon)
    else:
        yield left, right
