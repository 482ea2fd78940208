"""Cluster inspected locations into compact districts for visit planning."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.sources.tables import read_published
from platewatch.sources.workspace import checkpoint

STATE_LATITUDES = (36, 43)
STATE_LONGITUDES = (-92, -87)

_COORDINATE_COLUMNS = ["latitude", "longitude"]
_CONVERGENCE_TOLERANCE_DEGREES = 0.001

Centroid = tuple[float, float]


def cluster_districts(
    locations: DataFrame, count: int = 12, seed: int = 0
) -> DataFrame:
    """Assign each distinct location, weighted by ``inspections``, to a ``district`` and add the district centroid.

    Runs k-means on coordinates in degrees. MLlib may stop early or leave a cluster empty, so its centroids are
    refined until every district is non-empty and centered on its weighted mean.
    """
    locations = checkpoint(locations)
    centroids = [
        tuple(row) for row in locations.select(*_COORDINATE_COLUMNS).take(count + 1)
    ]
    if len(centroids) > count > 1:
        vectors = locations.withColumn(
            "features", array_to_vector(F.array(*_COORDINATE_COLUMNS))
        )
        model = KMeans(
            k=count,
            weightCol="inspections",
            tol=_CONVERGENCE_TOLERANCE_DEGREES,
            maxIter=100,
            seed=seed,
        ).fit(vectors)
        centroids = [tuple(centroid.tolist()) for centroid in model.clusterCenters()]
        centroids = _refine_centroids(locations, centroids, count)
    elif len(centroids) > count:
        centroids = _refine_centroids(locations, centroids[:count], count)
    return _assign_nearest_centroid(locations, sorted(centroids) or [(0.0, 0.0)]).drop(
        "squared_distance"
    )


def _assign_nearest_centroid(
    locations: DataFrame, centroids: Sequence[Centroid]
) -> DataFrame:
    candidates = [
        F.struct(
            (
                F.pow(F.col("latitude") - lat, 2) + F.pow(F.col("longitude") - lon, 2)
            ).alias("squared_distance"),
            F.lit(district).alias("district"),
            F.lit(lat).alias("center_latitude"),
            F.lit(lon).alias("center_longitude"),
        )
        for district, (lat, lon) in enumerate(centroids, start=1)
    ]
    return locations.withColumn("nearest", F.array_min(F.array(*candidates))).select(
        *locations.columns, "nearest.*"
    )


def _refine_centroids(
    locations: DataFrame, centroids: list[Centroid], count: int
) -> list[Centroid]:
    """Run Lloyd's algorithm, reseeding empty clusters at the locations farthest from their centroids.

    Each iteration lowers the sum of squared distances, so the loop terminates.
    """
    weight = F.col("inspections")
    while True:
        assigned = _assign_nearest_centroid(locations, centroids)
        means_df = assigned.groupBy("district").agg(
            *(
                F.sum(weight * F.col(axis)) / F.sum(weight)
                for axis in _COORDINATE_COLUMNS
            )
        )
        means = {district: (lat, lon) for district, lat, lon in means_df.collect()}
        num_empty = count - len(means)
        max_shift = max(
            math.dist(mean, centroids[district_id - 1])
            for district_id, mean in means.items()
        )
        if not num_empty and max_shift <= _CONVERGENCE_TOLERANCE_DEGREES:
            return centroids
        new_seeds = (
            assigned.orderBy(F.desc("squared_distance"), *_COORDINATE_COLUMNS)
            .select(*_COORDINATE_COLUMNS)
            .take(num_empty)
        )
        centroids = sorted([*means.values(), *map(tuple, new_seeds)])


def cluster_inspection_districts(
    spark: SparkSession, data_dir: str, count: int = 12
) -> DataFrame:
    """Cluster in-state inspection locations into districts.

    Returns one row per distinct location, with its district and the district centroid. Locations are weighted by
    inspection count.
    """
    in_state = F.col("latitude").between(*STATE_LATITUDES) & F.col("longitude").between(
        *STATE_LONGITUDES
    )
    inspections = read_published(spark, data_dir).where(in_state)
    return cluster_districts(
        inspections.groupBy(*_COORDINATE_COLUMNS).agg(
            F.count("*").alias("inspections")
        ),
        count,
    )
