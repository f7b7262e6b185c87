"""Exact geospatial proximity joins without comparing all pairs.

Points, given by a ``position`` struct, are bucketed into the cubic cells of a 3D grid. Most cell pairs are resolved
from their bounding boxes. Points are compared pairwise only between sparse cells; dense cells are subdivided and
re-evaluated, so a dense city costs a few more passes over progressively fewer cells instead of quadratic work.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierflow.functions.geo import AXES, chord_km, great_circle_km
from tierflow.operators.joins import lookup_join, union_all
from tierflow.session import run_concurrently, materialize

_GRID_EXTENT_KM = 16384.0
# At this depth the cell size is far below coordinate precision, so any remaining candidates are true ties.
_MAX_SUBDIVISIONS = 40
_TOLERANCE_KM = 1e-6


def build_proximity_edges(
    points: DataFrame, radius_km: float, brute_force_limit: int = 1024
) -> DataFrame:
    """Build edges ``(a, b)`` with the same connected components as linking all points within ``radius_km``.

    ``points`` has ``id`` and ``position``. Cells are small enough that all points in one are neighbours, so each is
    linked to the cell's smallest id. A single pair within the radius connects two cells. Two bounding boxes are
    compared point by point once that takes at most ``brute_force_limit`` comparisons.
    """
    max_chord_km = chord_km(radius_km)
    cell_size = max_chord_km / math.sqrt(3) * (1 - 1e-6)
    indexed_points = points.withColumn("cube", _grid_cell(cell_size))
    cell_members = materialize(
        lookup_join(
            indexed_points,
            indexed_points.groupBy("cube").agg(F.min("id").alias("group")),
            "cube",
        )
    )
    unique_points = cell_members.select("group", "position").distinct()

    edges = [cell_members.select(F.col("id").alias("a"), F.col("group").alias("b"))]
    pairs = _find_neighbour_pairs(_build_bounding_boxes(unique_points, cell_size))
    for depth in range(_MAX_SUBDIVISIONS + 1):
        is_sparse = (
            F.col("a.points") * F.col("b.points").cast("double") <= brute_force_limit
        )
        action = (
            F.when(
                great_circle_km(F.col("a.sample"), F.col("b.sample")) <= radius_km,
                "linked",
            )
            .when(is_sparse | (depth == _MAX_SUBDIVISIONS), "compare")
            .otherwise("halve")
        )
        pairs = materialize(
            pairs.filter(
                _distance_lower_bound() <= max_chord_km + _TOLERANCE_KM * radius_km
            ).withColumn("verdict", action)
        )
        point_pairs = _join_box_points(
            _join_box_points(
                pairs.filter("verdict = 'compare'"), "a", unique_points, cell_size
            ),
            "b",
            unique_points,
            cell_size,
        )
        pairs_in_radius = point_pairs.filter(
            great_circle_km(F.col("a_point.position"), F.col("b_point.position"))
            <= radius_km
        )
        new_edges = union_all(
            df.select(F.col("a.group").alias("a"), F.col("b.group").alias("b"))
            for df in (pairs.filter("verdict = 'linked'"), pairs_in_radius)
        ).distinct()
        edges.append(new_edges)

        dense_pairs = pairs.filter("verdict = 'halve'")
        if dense_pairs.isEmpty():
            break
        keyed_pairs = dense_pairs.withColumns(
            {"group_a": F.col("a.group"), "group_b": F.col("b.group")}
        )
        unresolved_pairs = lookup_join(
            keyed_pairs,
            new_edges.toDF("group_a", "group_b"),
            ["group_a", "group_b"],
            "left_anti",
        )
        cell_size /= 2
        child_boxes = _build_bounding_boxes(unique_points, cell_size)
        pairs = _subdivide_boxes(
            _subdivide_boxes(unresolved_pairs, "a", child_boxes), "b", child_boxes
        )
    return union_all(edges)


def find_nearest_sites(
    points: DataFrame, sites: DataFrame, brute_force_limit: int = 256
) -> DataFrame:
    """Find each point's nearest site in the same ``group``, at any distance. Returns ``id``, ``site_id`` and ``km``.

    Both inputs have ``id``, ``group`` and ``position``. Ties at micrometre precision go to the smallest site id, and
    points whose group has no site are omitted. The search starts with one cell covering the globe and prunes sites that
    cannot be nearest to any point in a cell, until at most ``brute_force_limit`` candidates remain.
    """
    unique_sites = sites.groupBy("group", "position").agg(F.min("id").alias("id"))
    points, unique_sites = run_concurrently(
        points.sparkSession,
        [lambda: materialize(points), lambda: materialize(unique_sites)],
    )

    cell_size = _GRID_EXTENT_KM
    pairs = (
        _build_bounding_boxes(points, cell_size)
        .toDF("a")
        .join(
            _build_bounding_boxes(unique_sites, cell_size).toDF("b"),
            F.col("a.group") == F.col("b.group"),
        )
    )
    cell_window = Window.partitionBy("a.group", "a.cube")
    candidates = []
    for depth in range(_MAX_SUBDIVISIONS + 1):
        pairs = materialize(
            pairs.withColumn(
                "assured", F.min(_distance_upper_bound()).over(cell_window)
            )
            .filter(_distance_lower_bound() <= F.col("assured") + _TOLERANCE_KM)
            .withColumn(
                "sparse",
                (F.sum("b.points").over(cell_window) <= brute_force_limit)
                | (depth == _MAX_SUBDIVISIONS),
            )
        )
        candidates.append(
            _join_box_points(
                _join_box_points(pairs.filter("sparse"), "b", unique_sites, cell_size),
                "a",
                points,
                cell_size,
            )
        )
        dense_pairs = pairs.filter(~F.col("sparse"))
        if dense_pairs.isEmpty():
            break
        cell_size /= 2
        pairs = _subdivide_boxes(
            _subdivide_boxes(
                dense_pairs, "a", _build_bounding_boxes(points, cell_size)
            ),
            "b",
            _build_bounding_boxes(unique_sites, cell_size),
        )

    distances = union_all(candidates).select(
        F.col("a_point.id").alias("id"),
        F.col("b_point.id").alias("site_id"),
        great_circle_km(F.col("a_point.position"), F.col("b_point.position")).alias(
            "km"
        ),
    )
    nearest = distances.groupBy("id").agg(
        F.min(F.struct(F.floor(F.col("km") * 1e9 + 0.5), "site_id", "km")).alias("best")
    )
    return nearest.select("id", "best.site_id", "best.km")


def _grid_cell(cell_size: float) -> Column:
    return F.struct(
        *[
            F.floor(
                (F.col(f"position.{axis}") + _GRID_EXTENT_KM / 2) / cell_size
            ).alias(axis)
            for axis in AXES
        ]
    )


def _build_bounding_boxes(points: DataFrame, cell_size: float) -> DataFrame:
    """Build one ``box`` struct per group and grid cell, with its point count, bounds and a sample point."""
    corners = [
        F.struct(*[agg_func(f"position.{axis}").alias(axis) for axis in AXES]).alias(
            name
        )
        for name, agg_func in (("low", F.min), ("high", F.max))
    ]
    boxes = points.groupBy("group", _grid_cell(cell_size).alias("cube")).agg(
        F.count("*").alias("points"), F.min("position").alias("sample"), *corners
    )
    return boxes.select(F.struct("*").alias("box"))


def _find_neighbour_pairs(boxes: DataFrame) -> DataFrame:
    """Return candidate pairs ``(a, b)`` covering all boxes up to two cells apart, joined on 4x4x4 cell blocks."""
    join_keys = [f"block_{axis}" for axis in AXES]
    indexed_boxes = boxes.select(
        F.col("box").alias("a"),
        *[F.shiftright(f"box.cube.{axis}", 2).alias(f"block_{axis}") for axis in AXES],
    )
    replicated_boxes = boxes.toDF("b")
    for axis in AXES:
        nearby_blocks = F.array(
            *[F.shiftright(F.col(f"b.cube.{axis}") + offset, 2) for offset in (-2, 2)]
        )
        replicated_boxes = replicated_boxes.withColumn(
            f"block_{axis}", F.explode(nearby_blocks)
        )
    return (
        indexed_boxes.join(replicated_boxes, join_keys)
        .filter("a.group < b.group")
        .select("a", "b")
    )


def _subdivide_boxes(pairs: DataFrame, side: str, child_boxes: DataFrame) -> DataFrame:
    """Replace the box on the given ``side`` of each pair with its child boxes."""
    parent_cell = F.struct(
        *[F.shiftright(f"box.cube.{axis}", 1).alias(axis) for axis in AXES]
    )
    is_child = (F.col("box.group") == F.col(f"{side}.group")) & (
        parent_cell == F.col(f"{side}.cube")
    )
    return (
        pairs.join(child_boxes, is_child)
        .withColumn(side, F.col("box"))
        .select("a", "b")
    )


def _join_box_points(
    pairs: DataFrame, side: str, points: DataFrame, cell_size: float
) -> DataFrame:
    """Expand each pair to one row per point in the box on the given ``side``."""
    indexed_points = points.select(
        "group",
        _grid_cell(cell_size).alias("cube"),
        F.struct("*").alias(f"{side}_point"),
    )
    keyed_pairs = pairs.select("*", f"{side}.group", f"{side}.cube")
    return lookup_join(indexed_points, keyed_pairs, ["group", "cube"], "inner").drop(
        "group", "cube"
    )


def _euclidean_norm(parts: list[Column]) -> Column:
    return F.hypot(F.hypot(*parts[:2]), parts[2])


def _distance_lower_bound() -> Column:
    """Return a lower bound on the distance between any point in box ``a`` and any point in box ``b``."""
    return _euclidean_norm(
        [
            F.expr(f"greatest(a.low.{x} - b.high.{x}, b.low.{x} - a.high.{x}, 0d)")
            for x in AXES
        ]
    )


def _distance_upper_bound() -> Column:
    """Return an upper bound on the distance from any point in box ``a`` to its nearest point in box ``b``."""
    return _euclidean_norm(
        [
            F.expr(f"greatest(a.high.{x} - b.sample.{x}, b.sample.{x} - a.low.{x})")
            for x in AXES
        ]
    )
