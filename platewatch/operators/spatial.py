"""Exact nearest-neighbour and radius searches on the sphere, implemented as joins on grid cells."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewatch.functions.places import (
    EARTH_RADIUS_M,
    cartesian_m,
    great_circle_m,
    grid_cell,
    point,
)
from platewatch.operators.lookups import join_lookup
from platewatch.session import get_shuffle_partitions
from platewatch.sources.workspace import checkpoint, materialize

_SHORTLIST_CELLS_PER_DEGREE = 128
_MAP_CELL = ["_row", "_column"]
# Upper bound on the distance from a cell's centre to any point in it: half the diagonal of a cell at the equator.
_MAP_CELL_RADIUS_M = (
    0.71 * math.radians(1 / _SHORTLIST_CELLS_PER_DEGREE) * EARTH_RADIUS_M
)
_RADIUS_GROWTH = 8
_AXES = ("x", "y", "z")
_CELL = [f"cell_{axis}" for axis in _AXES]
_CURVE_BITS = 12


def with_nearest(
    points: DataFrame,
    places: DataFrame,
    label_col: str,
    initial_radius_m: float = 5_000,
) -> DataFrame:
    """Add a ``nearest`` struct with the distance in ``metres`` and the ``label`` of the closest place.

    Both inputs need ``latitude`` and ``longitude``. There is no distance limit, and ties go to the lowest label.
    The search radius expands until each occupied grid cell has a shortlist of all places that could be nearest to
    a point in it, so cells only join to nearby places. Each point is then compared only with its cell's shortlist.
    """
    cells_per_degree = _SHORTLIST_CELLS_PER_DEGREE
    indexed_points = points.withColumns(
        {
            "_row": grid_cell("latitude", cells_per_degree),
            "_column": grid_cell("longitude", cells_per_degree),
        }
    )
    place_struct = F.struct(F.col(label_col).alias("label"), "latitude", "longitude")
    places_xyz = places.withColumns({"_place": place_struct, **cartesian_m()}).select(
        "_place", *_AXES
    )
    pending = materialize(indexed_points.select(*_MAP_CELL).distinct())
    radius_m = initial_radius_m
    shortlists = []
    while True:
        shortlists.append(materialize(_build_shortlists(pending, places_xyz, radius_m)))
        pending = pending.join(shortlists[-1], _MAP_CELL, "left_anti")
        if (
            radius_m >= math.pi * EARTH_RADIUS_M + 2 * _MAP_CELL_RADIUS_M
            or pending.isEmpty()
        ):
            break
        radius_m *= _RADIUS_GROWTH

    def to_distance_struct(place: Column) -> Column:
        return F.struct(
            great_circle_m(point(), place).alias("metres"),
            place["label"].alias("label"),
        )

    joined = join_lookup(indexed_points, reduce(DataFrame.union, shortlists), _MAP_CELL)
    return joined.select(
        *points.columns,
        F.array_min(F.transform("_places", to_distance_struct)).alias("nearest"),
    )


def _build_shortlists(
    cells: DataFrame, places: DataFrame, radius_m: float
) -> DataFrame:
    """Return the candidate ``_places`` for each map cell whose entire shortlist lies within the radius."""
    centre = point(
        *((F.col(index) + 0.5) / _SHORTLIST_CELLS_PER_DEGREE for index in _MAP_CELL)
    )
    # Cell rows are small but expensive to process, so Spark would otherwise put too many in one partition.
    queries = cells.repartition(get_shuffle_partitions(cells.sparkSession), *_MAP_CELL)
    queries = _explode_to_nearby_cells(
        queries.withColumns(cartesian_m(centre["latitude"], centre["longitude"])),
        radius_m,
    )
    candidates = join_lookup(
        queries, _assign_grid_cell(places, radius_m).drop(*_AXES), _CELL, "inner"
    )
    distances = candidates.select(
        *_MAP_CELL, "_place", great_circle_m(centre, F.col("_place")).alias("_metres")
    )
    bounds = distances.groupBy(*_MAP_CELL).agg(
        (F.min("_metres") + 2 * _MAP_CELL_RADIUS_M).alias("_bound")
    )
    shortlisted = distances.join(
        bounds.where(F.col("_bound") <= radius_m), _MAP_CELL
    ).where("_metres <= _bound")
    return shortlisted.groupBy(*_MAP_CELL).agg(
        F.collect_list("_place").alias("_places")
    )


def _assign_grid_cell(points: DataFrame, radius_m: float) -> DataFrame:
    """Assign each point to a cubic grid cell whose side is twice the radius."""
    return points.withColumns(
        {f"cell_{axis}": F.floor(F.col(axis) / (2 * radius_m)) for axis in _AXES}
    )


def _explode_to_nearby_cells(points: DataFrame, radius_m: float) -> DataFrame:
    """Explode each point into one row per grid cell within the radius along each axis."""
    for axis in _AXES:
        cell_bounds = (
            F.floor((F.col(axis) + offset) / (2 * radius_m))
            for offset in (-radius_m, radius_m)
        )
        points = points.withColumn(f"cell_{axis}", F.explode(F.sequence(*cell_bounds)))
    return points


def sum_within_radius(
    points: DataFrame, weights: Sequence[str], radius_m: float
) -> DataFrame:
    """Sum the ``weights`` columns over all points within the radius of each point, including the point itself.

    ``points`` must have one row per distinct ``latitude`` and ``longitude``. Nearby points are grouped into leaf
    nodes with a bounding box and pre-aggregated totals. Leaves fully inside the radius contribute their totals,
    those fully outside are pruned, and only those crossing the boundary are exploded. In dense areas this is far
    cheaper than comparing all pairs.
    """
    if radius_m <= 0:
        raise ValueError(f"The radius must be positive, not {radius_m}")
    chord_m = 2 * EARTH_RADIUS_M * math.sin(min(radius_m / EARTH_RADIUS_M, math.pi) / 2)
    cell_size_m = 2 * chord_m
    indexed_points = checkpoint(
        _assign_grid_cell(points.withColumns(cartesian_m()), chord_m)
    )
    cell_counts = checkpoint(
        indexed_points.groupBy(*_CELL).agg(F.count("*").alias("crowd"))
    )
    # Salt dense cells: replicate their leaves across buckets so that each task handles a share of the query points.
    num_salts = F.ceil(F.sqrt("crowd") / 16)
    leaves = _build_leaf_nodes(
        join_lookup(indexed_points, cell_counts, _CELL, "inner"), weights, cell_size_m
    )
    salted_leaves = leaves.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).drop("crowd")

    queries = _explode_to_nearby_cells(
        indexed_points.select("latitude", "longitude", *_AXES), chord_m
    )
    queries = join_lookup(queries, cell_counts, _CELL, "inner").withColumn(
        "piece", F.pmod(F.xxhash64(*_AXES), num_salts)
    )

    def is_within_radius(offsets: list[Column]) -> Column:
        return reduce(add, (offset * offset for offset in offsets)) <= chord_m * chord_m

    low_offsets = [F.col(f"low_{axis}") - F.col(axis) for axis in _AXES]
    high_offsets = [F.col(axis) - F.col(f"high_{axis}") for axis in _AXES]
    intersects_box = is_within_radius(
        [
            F.greatest(low, high, F.lit(0.0))
            for low, high in zip(low_offsets, high_offsets)
        ]
    )
    contains_box = is_within_radius(
        [F.least(low, high) for low, high in zip(low_offsets, high_offsets)]
    )

    join_keys = [*_CELL, "piece"]
    num_partitions = get_shuffle_partitions(points.sparkSession)
    joined = queries.repartition(num_partitions, *join_keys).join(
        salted_leaves.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    )
    leaf_entries = F.when(contains_box, F.col("whole")).otherwise(F.col("members"))
    candidates = joined.where(intersects_box).withColumn(
        "other", F.explode(leaf_entries)
    )
    matches = candidates.where(
        is_within_radius([F.col("other")[axis] - F.col(axis) for axis in _AXES])
    )
    return matches.groupBy("latitude", "longitude").agg(
        *(F.sum(F.col("other")[name]).alias(name) for name in weights)
    )


def _build_leaf_nodes(
    points: DataFrame, weights: Sequence[str], cell_size_m: float
) -> DataFrame:
    """Group consecutive points along each cell's Z-order curve into leaf nodes with bounding boxes.

    ``members`` lists a leaf's points, and ``whole`` holds one representative point with the leaf's total weights.
    Leaf size scales with the cube root of the cell's point count (``crowd``), which balances the number of bounding
    box checks against the number of distance checks in leaves that cross the search boundary.
    """
    quantized = [
        F.floor((F.col(axis) / cell_size_m - F.col(f"cell_{axis}")) * 2**_CURVE_BITS)
        for axis in _AXES
    ]
    # Parsing binary digits as octal spaces them three bits apart for interleaving.
    z_order = reduce(
        add,
        (
            F.conv(F.bin(coord), 8, 10).cast("bigint") * 2**shift
            for shift, coord in enumerate(quantized)
        ),
    )
    ordered = points.withColumn("curve", z_order).orderBy(*_CELL, "curve", *_AXES)
    leaf_id = F.call_function(
        "div", F.monotonically_increasing_id(), F.ceil(2 * F.cbrt("crowd"))
    )
    leaves = (
        checkpoint(ordered.withColumn("leaf", leaf_id))
        .groupBy(*_CELL, "crowd", "leaf")
        .agg(
            F.collect_list(F.struct(*_AXES, *weights)).alias("members"),
            *(F.sum(name).alias(name) for name in weights),
            *(F.min(axis).alias(f"low_{axis}") for axis in _AXES),
            *(F.max(axis).alias(f"high_{axis}") for axis in _AXES),
        )
    )
    leaf_summary = F.array(
        F.struct(*(F.col("members")[0][axis].alias(axis) for axis in _AXES), *weights)
    )
    return leaves.withColumn("whole", leaf_summary).drop("leaf", *weights)
