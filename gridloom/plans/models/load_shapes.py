"""K-means clustering of daily load shapes across all zones and days."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.energy import ACTUAL_LOAD
from gridloom.functions.values import sum_of
from gridloom.plans.series import get_latest_feed_readings
from gridloom.sources.inputs import Inputs
from gridloom.sources.literals import literal_table
from gridloom.sources.scratch import cached
from gridloom.sources.warehouse import Output, Table, Warehouse

SHAPE_CENTROIDS = Table("model_load_shape_centres", "cluster int, centre array<double>")
SHAPE_CLUSTERS = Table(
    "load_shape_clusters",
    "zone_code string, load_date date, cluster int, distance double, centre array<double>",
)

# K-means only finds a local optimum, so multiple initialisations are run on a sample of this many
# zone-days, and the best result is refined on the full dataset.
SHAPE_SAMPLE_SIZE = 5000
NUM_INITIALISATIONS = 24
MAX_ITERATIONS = 100
CONVERGENCE_TOLERANCE = 1e-4


def compute_daily_shapes(readings: DataFrame) -> DataFrame:
    """Normalise hourly mean loads by their daily mean, for zone-days with positive load in all 24 hours."""
    hourly_means = [
        F.avg(F.when(F.col("hour") == hour, F.col("quantity"))) for hour in range(24)
    ]
    return (
        get_latest_feed_readings(readings, ACTUAL_LOAD)
        .withColumn("hour", F.hour("ts"))
        .groupBy("zone_code", F.to_date("ts").alias("load_date"))
        .agg(
            F.array(*hourly_means).alias("means"),
            (sum_of(hourly_means) / 24).alias("level"),
        )
        .filter(F.col("level").isNotNull() & (F.array_min("means") > 0))
        .withColumn("shape", F.transform("means", lambda mean: mean / F.col("level")))
        .select("zone_code", "load_date", "shape")
    )


def fit_centroids(shapes: DataFrame, clusters: int) -> DataFrame:
    """Fit ``clusters`` centroids, numbered in sorted order, or fewer if there are too few distinct shapes.

    Shapes are sampled by a hash of their key, so the result does not depend on partitioning.
    """
    key = ["zone_code", "load_date"]
    sample = shapes.orderBy(F.xxhash64(*key), *key).limit(SHAPE_SAMPLE_SIZE).collect()
    if not sample:
        return _build_centroid_table(shapes.sparkSession, [])
    # Round to remove floating-point noise that depends on summation order.
    points = np.round([row["shape"] for row in sample], 9)
    _, centroids = min(
        _run_kmeans(points, clusters, seed) for seed in range(NUM_INITIALISATIONS)
    )

    previous_cost = math.inf
    mean_shape = F.array(
        *(F.avg(F.col("shape")[hour]) for hour in range(points.shape[1]))
    )
    for _ in range(MAX_ITERATIONS):
        assigned = assign_clusters(
            shapes, _build_centroid_table(shapes.sparkSession, centroids)
        )
        cluster_stats = (
            assigned.groupBy("cluster")
            .agg(mean_shape, F.sum(F.col("distance") ** 2))
            .collect()
        )
        _, centroids, costs = zip(*cluster_stats)
        if sum(costs) >= (1 - CONVERGENCE_TOLERANCE) * previous_cost:
            break
        previous_cost = sum(costs)
    return fill_empty_clusters(shapes, list(centroids), clusters)


def _run_kmeans(
    points: np.ndarray, clusters: int, seed: int
) -> tuple[float, list[list[float]]]:
    """Run k-means on the sample with seeded k-means++ initialisation and return the cost and centroids."""
    rng = np.random.default_rng(seed)

    def squared_distances(centroids: list[np.ndarray]) -> np.ndarray:
        return np.column_stack(
            [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
        )

    centroids = [rng.choice(points)]
    while (
        len(centroids) < clusters
        and (min_sq_distances := squared_distances(centroids).min(axis=1)).any()
    ):
        centroids.append(
            rng.choice(points, p=min_sq_distances / min_sq_distances.sum())
        )
    labels = squared_distances(centroids).argmin(axis=1)
    for _ in range(MAX_ITERATIONS):
        centroids = [
            points[labels == cluster].mean(axis=0) for cluster in np.unique(labels)
        ]
        labels, previous_labels = squared_distances(centroids).argmin(axis=1), labels
        if (labels == previous_labels).all():
            break
    return squared_distances(centroids).min(axis=1).sum(), [
        centroid.tolist() for centroid in centroids
    ]


def fill_empty_clusters(
    shapes: DataFrame, centroids: list[list[float]], clusters: int
) -> DataFrame:
    """Reseed each missing or empty cluster with the shape farthest from its assigned centroid.

    Centroids are initialised from a sample, which can miss a rare shape among many identical ones.
    """
    while True:
        non_empty_clusters = (
            assign_clusters(
                shapes, _build_centroid_table(shapes.sparkSession, centroids)
            )
            .groupBy("centre")
            .agg(F.max(F.struct("distance", "shape")).alias("farthest"))
            .collect()
        )
        centroids = [cluster["centre"] for cluster in non_empty_clusters]
        distance, shape = max(cluster["farthest"] for cluster in non_empty_clusters)
        if len(centroids) == clusters or distance == 0:
            return _build_centroid_table(shapes.sparkSession, centroids)
        centroids.append(shape)


def assign_clusters(shapes: DataFrame, centroids: DataFrame) -> DataFrame:
    """Assign each shape to its nearest centroid, adding ``cluster``, ``distance`` and ``centre``."""

    def with_distance(candidate: Column) -> Column:
        cluster = candidate["cluster"]
        centroid = candidate["centre"]
        squared_diffs = F.zip_with("shape", centroid, lambda x, y: (x - y) * (x - y))
        distance = F.sqrt(
            F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
        )
        return F.struct(
            distance.alias("distance"),
            cluster.alias("cluster"),
            centroid.alias("centre"),
        )

    candidates = centroids.agg(F.collect_list(F.struct("cluster", "centre"))).scalar()
    nearest = F.array_min(F.transform("candidates", with_distance))
    return shapes.withColumn("candidates", candidates).select(
        *shapes.columns, F.inline(F.array(nearest))
    )


def load_shape_clusters(
    spark: SparkSession, folder: str, output: Output = None, clusters: int = 4
) -> DataFrame:
    """Cluster the daily load curves of all zones by shape, independent of zone size.

    A day's shape is its 24 hourly loads divided by their mean; incomplete days are excluded. Each
    zone-day is assigned its nearest centroid and the distance to it, which is large on anomalous days.
    The centroids are stored.
    """
    warehouse = Warehouse.at(spark, output)
    readings = Inputs(spark, folder).read("energy_readings")
    with cached(compute_daily_shapes(readings)) as shapes, warehouse.atomic():
        warehouse.replace(SHAPE_CENTROIDS, fit_centroids(shapes, clusters))
        warehouse.replace(
            SHAPE_CLUSTERS, assign_clusters(shapes, warehouse.read(SHAPE_CENTROIDS))
        )
    return warehouse.read(SHAPE_CLUSTERS)


def _build_centroid_table(
    spark: SparkSession, centroids: list[list[float]]
) -> DataFrame:
    return literal_table(spark, SHAPE_CENTROIDS.schema, enumerate(sorted(centroids)))
