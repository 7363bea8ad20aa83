"""K-means clustering of vehicles by driving style."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwatch.catalog import job
from haulwatch.operators.alerts import is_speeding
from haulwatch.operators.speed import cruising_moves
from haulwatch.run import Run
from haulwatch.settings import Settings
from haulwatch.sinks.scratch import stage

NUM_STYLES = 3
MIN_SPEEDS = 20
FEATURES = ("mean_kmh", "speeding_share")
# Bins per feature; bounds the size of the histogram collected to the driver.
HISTOGRAM_STEPS = 128
NUM_RESTARTS = 30
MAX_ITERATIONS = 50
# Convergence threshold for centroid movement, in standard deviations.
TOLERANCE = 1e-3


@job
def driving_style_clusters(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Cluster vehicles into three styles by cruising speed and speeding frequency.

    K-means needs many restarts to be reliable. These run on a fixed-size histogram, and only the
    best result is refined over all vehicles. Styles are numbered from slowest to fastest, and
    their centroids are written to a table.

    Returns:
        One row per vehicle with at least 20 cruising speed samples: their mean, the fraction above
        the speed limit, and the vehicle's ``style``.
    """
    run = Run(spark, settings, "driving_style_clusters")
    vehicles = stage(
        cruising_moves(run.inputs.fixes())
        .groupBy("vehicle_id")
        .agg(
            F.count("*").alias("speeds"),
            F.avg("speed_kmh").alias("mean_kmh"),
            F.avg(is_speeding(run.settings.limits).cast("int")).alias("speeding_share"),
        )
        .where(F.col("speeds") >= MIN_SPEEDS)
        .drop("speeds")
    )
    clustered_df = assign_styles(vehicles)
    centroids_df = clustered_df.groupBy("style").agg(
        F.count("*").alias("vehicles"), *(F.avg(name).alias(name) for name in FEATURES)
    )
    run.snapshot("centres").replace(centroids_df)
    return clustered_df


def assign_styles(vehicles: DataFrame) -> DataFrame:
    """Add each vehicle's ``style`` by clustering on its two features, scaled to unit variance."""
    stat_cols = (
        F.struct(F.min(name), F.max(name), F.stddev_pop(name)) for name in FEATURES
    )
    num_vehicles, *feature_stats = vehicles.agg(F.count("*"), *stat_cols).first()
    if num_vehicles == 0:
        return vehicles.withColumn("style", F.lit(0))
    feature_cols, bin_cols = [], []
    for name, (low, high, stddev) in zip(FEATURES, feature_stats):
        feature_cols.append((F.col(name) - low) / (stddev or 1))
        bin_cols.append(
            F.floor((F.col(name) - low) / (high - low or 1) * HISTOGRAM_STEPS)
        )

    histogram_df = vehicles.groupBy(*bin_cols).agg(
        F.count("*"), *map(F.avg, feature_cols)
    )
    bins = np.array(sorted(histogram_df.collect()))[:, len(bin_cols) :]
    centroids = _refine_centroids(
        vehicles,
        feature_cols,
        _initialise_centroids(points=bins[:, 1:], weights=bins[:, 0]),
    )

    clustered_df = vehicles.withColumn(
        "style", _nearest_centroid(feature_cols, centroids).number
    )
    speeds = (
        clustered_df.groupBy("style").agg(F.avg("mean_kmh").alias("speed")).collect()
    )
    styles_by_speed = [
        row.style for row in sorted(speeds, key=lambda row: (row.speed, row.style))
    ]
    style_index = F.array_position(F.lit(styles_by_speed), F.col("style")) - 1
    return clustered_df.withColumn("style", style_index.cast("int"))


def _nearest_centroid(feature_cols: list[Column], centroids: np.ndarray) -> Column:
    """Return a struct of the nearest centroid's squared ``distance`` and index (``number``)."""
    candidates = (
        F.struct(
            sum(
                (value - mean) ** 2 for value, mean in zip(feature_cols, centroid)
            ).alias("distance"),
            F.lit(index).alias("number"),
        )
        for index, centroid in enumerate(centroids.tolist())
    )
    return F.array_min(F.array(*candidates))


def _refine_centroids(
    vehicles: DataFrame, feature_cols: list[Column], centroids: np.ndarray
) -> np.ndarray:
    """Run Lloyd's algorithm on all vehicles, reseeding a missing centroid at the farthest point."""
    for _ in range(MAX_ITERATIONS):
        nearest = _nearest_centroid(feature_cols, centroids)
        clusters = sorted(
            vehicles.groupBy(nearest.number)
            .agg(
                F.array(*map(F.avg, feature_cols)).alias("mean"),
                F.max(F.struct(nearest.distance, F.array(*feature_cols))).alias(
                    "farthest"
                ),
            )
            .collect()
        )
        means = [cluster.mean for cluster in clusters]
        max_distance, farthest_point = max(cluster.farthest for cluster in clusters)
        if len(means) < NUM_STYLES and max_distance > np.finfo(float).eps:
            means.append(farthest_point)
        previous, centroids = centroids, np.array(means)
        if (
            centroids.shape == previous.shape
            and np.abs(centroids - previous).max() < TOLERANCE
        ):
            break
    return centroids


def _initialise_centroids(points: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the best centroids from several weighted k-means++ runs on the histogram bins."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def run_kmeans(rng: np.random.Generator) -> np.ndarray:
        centroids, sampling_weights = points[:0], weights
        while len(centroids) < min(NUM_STYLES, len(points)):
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(MAX_ITERATIONS):
            labels = squared_distances(centroids).argmin(axis=1)
            previous = centroids
            member_weights = (labels == np.unique(labels)[:, None]) * weights
            centroids = (
                member_weights @ points / member_weights.sum(axis=1, keepdims=True)
            )
            if np.array_equal(centroids, previous):
                break
        return centroids

    candidates = (
        run_kmeans(np.random.default_rng(seed)) for seed in range(NUM_RESTARTS)
    )
    return min(
        candidates,
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
    )
