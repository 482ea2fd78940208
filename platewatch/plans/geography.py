"""Geospatial analysis of inspections: map grids, hotspots, nearest ZIP centroids and neighbouring businesses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.functions.outcomes import is_failure
from platewatch.functions.places import (
    great_circle_m,
    grid_cell,
    has_valid_coordinates,
    pad_zip,
    point,
)
from platewatch.operators.components import connected_components
from platewatch.operators.dedupe import keep_first
from platewatch.operators.enrichment import usable_centroids
from platewatch.operators.lookups import join_lookup, join_aggregate
from platewatch.operators.spatial import sum_within_radius, with_nearest
from platewatch.plans.licenses import visits
from platewatch.plans.reports import compute_fail_counts
from platewatch.plans.scope import Scope, read_scoped
from platewatch.schemas import PRIMARY_KEY
from platewatch.sources.tables import read_published, read_table
from platewatch.sources.workspace import checkpoint

ZOOM_LEVELS = (16, 128, 1024)


def _grid_cell_columns(cells_per_degree: int) -> list[Column]:
    return [
        grid_cell("latitude", cells_per_degree).alias("cell_y"),
        grid_cell("longitude", cells_per_degree).alias("cell_x"),
    ]


def compute_grid_fail_rates(
    inspections: DataFrame, zoom_levels: Sequence[int] = ZOOM_LEVELS
) -> DataFrame:
    """Compute counts and the fail rate per non-empty grid cell at each zoom level, given in cells per degree."""
    cells = F.array(
        *(
            F.struct(F.lit(level).alias("cells_per_degree"), *_grid_cell_columns(level))
            for level in zoom_levels
        )
    )
    # Licenses are inspected repeatedly at the same location, so pre-aggregate before exploding by zoom level.
    location_counts = compute_fail_counts(
        inspections.where(has_valid_coordinates()), "latitude", "longitude", "license_"
    )
    return (
        location_counts.select("license_", "total", "fail", F.inline(cells))
        .groupBy("cells_per_degree", "cell_y", "cell_x")
        .agg(
            F.sum("total").alias("inspections"),
            F.sum("fail").alias("failures"),
            F.count_distinct("license_").alias("licenses"),
        )
        .withColumn("fail_rate", F.col("failures") / F.col("inspections"))
    )


def find_hotspots(
    inspections: DataFrame, cells_per_degree: int = 256, min_failures: int = 3
) -> DataFrame:
    """Return grid cells with an above-average fail rate, each labelled with its hotspot (connected component).

    Cells are adjacent if they share an edge or corner. A hotspot's ID is its southernmost, then westernmost cell.
    """
    cell_counts = checkpoint(
        compute_fail_counts(
            inspections.where(has_valid_coordinates()),
            *_grid_cell_columns(cells_per_degree),
        )
    )
    total_inspections, total_failures = cell_counts.agg(
        F.sum("total"), F.sum("fail")
    ).first()
    # Compare rates by cross-multiplying as decimals to avoid precision loss and overflow.
    is_above_average = (
        F.col("fail").cast("decimal(19)") * total_inspections
        > F.col("total").cast("decimal(19)") * total_failures
    )
    row_width = 2 * (180 * cells_per_degree + 2)
    node_id = F.col("cell_y").cast("bigint") * row_width + F.col("cell_x")
    hotspot_cells = cell_counts.where(
        (F.col("fail") >= min_failures) & is_above_average
    ).withColumn("node", node_id)

    forward_neighbours = F.array(
        *(
            F.col("node") + offset
            for offset in (1, row_width - 1, row_width, row_width + 1)
        )
    )
    candidate_edges = hotspot_cells.select(
        F.col("node").alias("a"), F.explode(forward_neighbours).alias("b")
    )
    components = connected_components(
        candidate_edges.join(
            hotspot_cells.select(F.col("node").alias("b")), "b", "left_semi"
        )
    )
    labelled_cells = hotspot_cells.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    hotspot_totals = labelled_cells.groupBy("component").agg(
        F.min_by("cell_y", "node").alias("hotspot_y"),
        F.min_by("cell_x", "node").alias("hotspot_x"),
        F.count("*").alias("hotspot_cells"),
        F.sum("fail").alias("hotspot_failures"),
    )
    renamed_cells = labelled_cells.withColumnsRenamed(
        {"total": "inspections", "fail": "failures"}
    )
    return join_aggregate(renamed_cells, hotspot_totals, ["component"]).drop(
        "component", "node"
    )


def compute_centroid_distances(
    inspections: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Compute each geolocated inspection's distance in metres to its own ZIP centroid and to the nearest centroid."""
    centroids = usable_centroids(centroids)
    geolocated = inspections.where(has_valid_coordinates()).select(
        PRIMARY_KEY, pad_zip().alias("own_zip"), "latitude", "longitude"
    )
    centroid_lookup = centroids.select(
        F.col("zip").alias("own_zip"), point().alias("own")
    )
    return join_lookup(
        with_nearest(geolocated, centroids, "zip"),
        centroid_lookup,
        ["own_zip"],
        spread=[PRIMARY_KEY],
    ).select(
        PRIMARY_KEY,
        "own_zip",
        great_circle_m(point(), F.col("own")).alias("own_m"),
        F.col("nearest.label").alias("nearest_zip"),
        F.col("nearest.metres").alias("nearest_m"),
    )


def count_failing_neighbours(
    inspections: DataFrame, radius_m: float = 250
) -> DataFrame:
    """Count the other licenses within ``radius_m`` of each license, and how many of them failed.

    A license's location and result come from its latest inspection with valid coordinates.
    """
    location_key = ["latitude", "longitude"]
    geolocated = visits(
        inspections.where(has_valid_coordinates()),
        *location_key,
        is_failure().cast("bigint").alias("failed"),
    )
    latest_visits = checkpoint(
        keep_first(
            geolocated, ["license_"], [F.desc("inspection_date"), F.desc(PRIMARY_KEY)]
        )
    )
    location_counts = latest_visits.groupBy(*location_key).agg(
        F.count("*").alias("licenses"), F.sum("failed").alias("failures")
    )
    return join_aggregate(
        latest_visits,
        sum_within_radius(location_counts, ["licenses", "failures"], radius_m),
        location_key,
    ).select(
        "license_",
        PRIMARY_KEY,
        (F.col("licenses") - 1).alias("neighbors"),
        (F.col("failures") - F.col("failed")).alias("failed_neighbors"),
    )


def map_grid_fail_rates(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Count inspections, failures and licenses per grid cell at three zoom levels.

    Returns one row per zoom level and non-empty cell. Inspections with missing, out-of-range or placeholder
    coordinates are excluded.
    """
    return compute_grid_fail_rates(read_scoped(spark, data_dir, scope))


def failure_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent grid cells with above-average fail rates into hotspots.

    Returns one row per cell with at least three failures and a fail rate above the overall rate, along with the ID
    and totals of its hotspot.
    """
    return find_hotspots(read_published(spark, data_dir))


def nearest_zip_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each inspection's own and nearest ZIP centroids, to validate ZIPs against coordinates.

    Returns one row per geolocated inspection, with both distances in metres. If its own centroid is much further
    away than the nearest one, the ZIP or coordinates are likely wrong.
    """
    return compute_centroid_distances(
        read_published(spark, data_dir), read_table(spark, data_dir, "zip_centroids")
    )


def nearby_failed_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the licenses within 250 metres of each license, and how many of them failed their latest inspection.

    Returns one row per license, using its latest inspection location. Other licenses at identical coordinates also
    count as neighbours.
    """
    return count_failing_neighbours(read_published(spark, data_dir))
