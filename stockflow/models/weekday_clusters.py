"""K-means clustering of series by weekday sales profile.

MLlib's k-means seeds by partition, so its clusters depend on how the input is partitioned. Here centroids
are initialized from a weighted, hash-based sample of all profiles that favors outliers
(a lightweight coreset; Bachem, Lucic and Krause, 2018). Lloyd iterations run as aggregations over all series.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.errors import ConvergenceError
from stockflow.functions.arrays import array_sum, evaluate_once
from stockflow.functions.numeric import round_half_even
from stockflow.schemas import SERIES_KEYS
from stockflow.sources.scratch import checkpoint

WEEKDAYS = range(7)
# Round away only floating-point noise in the shares, so that proportional series get identical profiles.
SHARE_PLACES = 12
CORESET_SIZE = 2000
SEED_TRIALS = 16
MAX_PASSES = 100
# Stop iterating once at most this fraction of the series would be reassigned to another cluster.
CONVERGENCE_THRESHOLD = 0.005


def compute_weekday_profiles(fact_sales: DataFrame) -> DataFrame:
    """Compute ``weekly_units`` and weekday shares (``shape``) for series with all seven weekdays and positive sales."""
    means = F.array(
        *(
            F.avg(F.when(F.weekday("date") == weekday, F.col("units_sold")))
            for weekday in WEEKDAYS
        )
    )
    profile = F.transform(
        "means",
        lambda mean: round_half_even(mean / F.col("weekly_units"), SHARE_PLACES),
    )
    return (
        fact_sales.groupBy(*SERIES_KEYS)
        .agg(means.alias("means"))
        .withColumn("weekly_units", array_sum("means"))
        .filter(F.forall("means", F.isnotnull) & (F.col("weekly_units") > 0))
        .select(*SERIES_KEYS, "weekly_units", profile.alias("shape"))
    )


def cluster_weekday_profiles(profiles: DataFrame, k: int = 4) -> DataFrame:
    """Assign each series a 1-based ``cluster_no`` and its ``distance`` from that cluster's mean profile."""
    profiles = checkpoint(profiles)
    if profiles.isEmpty():
        return profiles.drop("shape").withColumns(
            {"cluster_no": F.lit(1), "distance": F.lit(0.0)}
        )
    coreset, weights = _build_coreset(profiles)
    centroids = _init_centroids(coreset, weights, min(k, len(coreset)))
    means, _ = _run_lloyd_iteration(profiles, centroids, centroids)
    for _ in range(MAX_PASSES):
        next_centroids = _reseed_empty_clusters(profiles, means)
        next_means, reassigned_fraction = _run_lloyd_iteration(
            profiles, next_centroids, centroids
        )
        if reassigned_fraction <= CONVERGENCE_THRESHOLD and np.array_equal(
            next_centroids, means
        ):
            break
        centroids, means = next_centroids, next_means
    else:
        raise ConvergenceError(f"the clusters did not settle in {MAX_PASSES} passes")
    distance = F.sqrt(F.element_at(_squared_distances(means), F.col("cluster_no")))
    return (
        profiles.withColumn("cluster_no", _nearest_centroid(centroids))
        .withColumn("distance", distance)
        .drop("shape")
    )


def _squared_distances(centroids: np.ndarray) -> Column:
    """Return an array of squared distances from the row's ``shape`` to each centroid."""
    return F.transform(
        F.lit(centroids.tolist()),
        lambda centroid: array_sum(
            F.zip_with("shape", centroid, lambda a, b: F.pow(a - b, 2))
        ),
    )


def _nearest_centroid(centroids: np.ndarray) -> Column:
    return evaluate_once(
        _squared_distances(centroids),
        lambda distances: F.array_position(distances, F.array_min(distances)),
    ).cast("int")


def _run_lloyd_iteration(
    profiles: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return each cluster's mean profile (NaN if empty) and the fraction of series that were reassigned."""
    clusters = (
        profiles.withColumns(
            {
                "cluster_no": _nearest_centroid(centroids),
                "previous_no": _nearest_centroid(prev_centroids),
            }
        )
        .groupBy("cluster_no")
        .agg(
            F.count("*").alias("members"),
            F.count_if(F.col("cluster_no") != F.col("previous_no")).alias("moved"),
            F.array(*(F.avg(F.get("shape", weekday)) for weekday in WEEKDAYS)).alias(
                "mean"
            ),
        )
        .collect()
    )
    means = np.full(centroids.shape, np.nan)
    for cluster in clusters:
        means[cluster.cluster_no - 1] = np.round(cluster.mean, SHARE_PLACES)
    return means, sum(cluster.moved for cluster in clusters) / sum(
        cluster.members for cluster in clusters
    )


def _reseed_empty_clusters(profiles: DataFrame, means: np.ndarray) -> np.ndarray:
    """Return the means, reseeding each empty cluster with the profile furthest from its nearest centroid."""
    centroids = means.copy()
    for empty_index in np.flatnonzero(np.isnan(centroids[:, 0])):
        centroids[empty_index] = (
            profiles.orderBy(F.array_min(_squared_distances(centroids)).desc(), "shape")
            .first()
            .shape
        )
    return centroids


def _build_coreset(profiles: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Priority-sample distinct profiles by series count and distance from the mean; weights estimate series represented."""
    shares = [F.get("shape", weekday) for weekday in WEEKDAYS]
    mean, variance = profiles.agg(
        F.array(*map(F.avg, shares)), sum(map(F.var_pop, shares))
    ).first()
    scaled_sq_distance = _squared_distances(np.round([mean], SHARE_PLACES))[0] / (
        round(variance, SHARE_PLACES) or 1.0
    )
    uniform_hash = (F.pmod(F.xxhash64("shape"), F.lit(2**52)) + 1) / 2**52
    weighted = profiles.groupBy("shape").agg(
        F.count("*").alias("series"),
        (F.count("*") * (1 + scaled_sq_distance)).alias("claim"),
    )
    ranked = weighted.withColumn("priority", F.col("claim") / uniform_hash).orderBy(
        F.desc("priority"), "shape"
    )
    rows = ranked.limit(CORESET_SIZE + 1).collect()
    cutoff = rows.pop().priority if len(rows) > CORESET_SIZE else 0.0
    return np.array([row.shape for row in rows]), np.array(
        [row.series * max(1, cutoff / row.claim) for row in rows]
    )


def _init_centroids(coreset: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Return the lowest-cost centroids from several k-means++ runs on weighted, distinct profiles."""
    rng = np.random.default_rng(0)

    def sq_distances(centroids: np.ndarray) -> np.ndarray:
        return ((coreset[:, None] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids = rng.choice(coreset, 1, p=weights / weights.sum())
        while len(centroids) < k:
            costs = weights * sq_distances(centroids).min(axis=1)
            centroids = np.vstack(
                [centroids, rng.choice(coreset, p=costs / costs.sum())]
            )
        for _ in range(15):
            assignments = sq_distances(centroids).argmin(axis=1)
            for cluster in np.unique(assignments):
                centroids[cluster] = np.average(
                    coreset, axis=0, weights=weights * (assignments == cluster)
                )
        return centroids

    return min(
        (run_kmeans() for _ in range(SEED_TRIALS)),
        key=lambda centroids: weights @ sq_distances(centroids).min(axis=1),
    )
