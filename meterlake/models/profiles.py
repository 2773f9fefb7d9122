"""Cluster series by normalized yearly consumption profile, ignoring level, category and location."""

import json
import math
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.operators.skew import repartition_unless_skewed
from meterlake.plans.baselines.individual import SERIES, standing_averages
from meterlake.session import checkpointed
from meterlake.threads import run_concurrently

PERIODS = 12
CLUSTERS = 5

# K-means can converge to a local minimum, so run it once per seed and keep the lowest-cost fit.
SEEDS = (1, 2, 3)

# A period this many times above or below the mean is an outlier (data entry error or stopped meter).
SPIKE = 4.0

ROWS_PER_PARTITION = 50_000

# Convergence threshold: the maximum fraction of profiles closer to another centroid than their own.
SETTLED_SHARE = 0.01

Centroids = Mapping[int, Sequence[float]]


def build_yearly_profiles(history: DataFrame) -> DataFrame:
    """Build each series' `profile`: its last twelve positive averages divided by their `mean_level`."""
    latest_first = Window.partitionBy(SERIES).orderBy(F.desc("hcpppeco"))
    ordered_amounts = F.sort_array(F.collect_list(F.struct("hcpppeco", "hcppcopr")))[
        "hcppcopr"
    ]
    yearly_amounts = (
        standing_averages(repartition_unless_skewed(history, SERIES))
        .where(F.col("hcppcopr") > 0)
        .withColumn("age", F.row_number().over(latest_first))
        .where(F.col("age") <= PERIODS)
        .groupBy(SERIES)
        .agg(
            (F.sum("hcppcopr").cast("double") / PERIODS).alias("mean_level"),
            ordered_amounts.cast("array<double>").alias("amounts"),
        )
        .where(F.size("amounts") == PERIODS)
    )
    profile = F.transform("amounts", lambda amount: amount / F.col("mean_level"))
    return yearly_amounts.select(*SERIES, "mean_level", profile.alias("profile"))


def cluster_profiles(history: DataFrame, num_clusters: int = CLUSTERS) -> DataFrame:
    """Return the `cluster_id` and `distance` to the centroid for each series with a full year of data.

    Plain k-means would use most clusters for the few profiles with a spike, so the initial centroids
    are fitted without those outliers. All profiles are then included, and the centroids are refined
    until convergence, with no iteration limit. Raises RuntimeError if an iteration neither converges
    nor reduces the sum of squared distances.
    """
    profiles = checkpointed(build_yearly_profiles(history))
    is_inlier = (F.array_max("profile") < SPIKE) & (F.array_min("profile") > 1 / SPIKE)
    centroids = _fit_centroids(profiles.where(is_inlier), num_clusters)
    previous_cost = math.inf
    while True:
        centroids = _fill_empty_clusters(profiles, centroids, num_clusters)
        assigned = profiles.withColumn(
            "cluster_id", _nearest_centroid(centroids)["cluster_id"]
        )
        centroids, sizes = _compute_centroids(assigned)
        is_misassigned = _nearest_centroid(centroids)["cluster_id"] != F.col(
            "cluster_id"
        )
        squared_distance = _squared_distances(centroids)[F.col("cluster_id")]
        num_misassigned, cost = assigned.agg(
            F.count_if(is_misassigned), F.sum(squared_distance)
        ).first()
        no_empty_clusters = (
            _fill_empty_clusters(profiles, centroids, num_clusters) == centroids
        )
        if no_empty_clusters and num_misassigned <= SETTLED_SHARE * sum(sizes):
            break
        if not cost < previous_cost:
            raise RuntimeError(
                f"the clusters do not settle; {num_misassigned} profiles are misplaced"
            )
        previous_cost = cost
    return assigned.select(
        *SERIES, "mean_level", "cluster_id", F.sqrt(squared_distance).alias("distance")
    )


def _fit_centroids(profiles: DataFrame, num_clusters: int) -> Centroids:
    """Fit k-means centroids. Rows are partitioned and sorted by key so seeded runs are reproducible."""
    num_rows, has_variance = profiles.agg(
        F.count("*"), F.min("profile") < F.max("profile")
    ).first()
    if not has_variance:
        return {0: [1.0] * PERIODS}
    partitioned = profiles.repartition(
        math.ceil(num_rows / ROWS_PER_PARTITION), *SERIES
    )
    features = array_to_vector("profile").alias("features")
    vectors = checkpointed(partitioned.sortWithinPartitions(SERIES).select(features))
    fit_tasks = [
        partial(KMeans(k=num_clusters, seed=seed, tol=1e-2).fit, vectors)
        for seed in SEEDS
    ]
    models = run_concurrently(profiles.sparkSession, fit_tasks, len(fit_tasks))
    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost / num_rows, 9)
    )
    return {
        cluster_id: centroid.tolist()
        for cluster_id, centroid in enumerate(best_model.clusterCenters())
    }


def _fill_empty_clusters(
    profiles: DataFrame, centroids: Centroids, num_clusters: int
) -> Centroids:
    """Reseed each empty cluster with the profile farthest from its nearest centroid."""
    for cluster_id in sorted(set(range(num_clusters)) - set(centroids)):
        farthest = profiles.agg(
            F.max(F.struct(_nearest_centroid(centroids)["gap"], "profile"))
        ).first()[0]
        if farthest is None or math.isclose(farthest[0], 0, abs_tol=1e-24):
            break
        centroids = {**centroids, cluster_id: farthest[1]}
    return centroids


def _compute_centroids(assigned: DataFrame) -> tuple[Centroids, list[int]]:
    mean = F.array(*(F.avg(F.col("profile")[i]) for i in range(PERIODS)))
    clusters = assigned.groupBy("cluster_id").agg(mean, F.count("*")).collect()
    return {cluster_id: centroid for cluster_id, centroid, _ in clusters}, [
        size for _, _, size in clusters
    ]


def _squared_distances(centroids: Centroids) -> Column:
    """Return a map from cluster id to the squared distance between `profile` and that centroid."""

    def squared_distance(_: Column, centroid: Column) -> Column:
        squared_diffs = F.zip_with(
            "profile", centroid, lambda x, mean: (x - mean) * (x - mean)
        )
        return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

    vectors = F.from_json(
        F.lit(json.dumps(list(centroids.values()))), "array<array<double>>"
    )
    cluster_ids = F.lit(list(centroids)).cast("array<int>")
    return F.transform_values(F.map_from_arrays(cluster_ids, vectors), squared_distance)


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return a struct of the nearest centroid's squared distance (`gap`) and `cluster_id`."""

    def to_candidate(entry: Column) -> Column:
        return F.struct(entry["value"].alias("gap"), entry["key"].alias("cluster_id"))

    return F.array_min(
        F.transform(F.map_entries(_squared_distances(centroids)), to_candidate)
    )
