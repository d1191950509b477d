"""Cluster species by daily activity pattern, such as dawn, day, dusk or night activity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from songpost.operators.activity import sum_tallies

HOURS_PER_DAY = 24

# Minimum sample size for a meaningful hourly profile.
MIN_DETECTIONS = 20

# K-means seeds each partition separately, so reproducible results require fixed partitioning.
_NUM_PARTITIONS = 4
_SEEDS = range(10)


def build_hourly_profiles(local_tallies: DataFrame) -> DataFrame:
    """Compute the share of detections per hour of day (`profile`) for each species with enough detections."""
    hourly_counts = sum_tallies(
        local_tallies.filter("species_id IS NOT NULL"), "species_id", "hour_of_day"
    )
    species_counts = (
        hourly_counts.repartition(_NUM_PARTITIONS, "species_id")
        .groupBy("species_id")
        .agg(
            F.sum("detection_count").alias("detection_count"),
            map_from_entries(
                collect_list(struct("hour_of_day", "detection_count"))
            ).alias("per_hour"),
        )
    )
    profile = transform(
        sequence(lit(0), lit(HOURS_PER_DAY - 1)),
        lambda hour: coalesce(try_element_at("per_hour", hour), lit(0))
        / col("detection_count"),
    )
    eligible = species_counts.filter(col("detection_count") >= MIN_DETECTIONS)
    return eligible.select(
        "species_id", "detection_count", profile.alias("profile")
    ).sortWithinPartitions("species_id")


def cluster_profiles(profiles: DataFrame, k: int = 4) -> DataFrame:
    """Assign `cluster_no` by running k-means to convergence. All clusters are non-empty."""
    k = profiles.select("profile").distinct().limit(k).count()
    if k < 2:
        return profiles.withColumn("cluster_no", lit(0))
    features = profiles.withColumn("features", array_to_vector("profile"))
    for seed in _SEEDS:
        # Each retry adds an initialization step, which helps separate nearly identical profiles.
        kmeans = KMeans(
            predictionCol="cluster_no",
            k=k,
            seed=seed,
            initSteps=2 + seed,
            maxIter=300,
            tol=1e-12,
        )
        model = kmeans.fit(features)
        cluster_sizes = model.summary.clusterSizes
        if len(cluster_sizes) == k and all(cluster_sizes):
            return model.transform(features).drop("features")
    raise RuntimeError(f"k-means left one of {k} clusters empty from every seed")


def mean_profiles(clustered: DataFrame) -> DataFrame:
    """Compute each cluster's species count and centroid (`mean_profile`), weighting all species equally."""
    centroid = array(*(expr(f"avg(profile[{hour}])") for hour in range(HOURS_PER_DAY)))
    return clustered.groupBy("cluster_no").agg(
        count("*").alias("species"), centroid.alias("mean_profile")
    )


def compute_centroid_distances(clustered: DataFrame, centroids: DataFrame) -> DataFrame:
    """Compute the Euclidean distance from each species' profile to its cluster centroid."""
    squared_diffs = zip_with(
        "profile", "mean_profile", lambda x, mean: (x - mean) * (x - mean)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: one row per cluster.
    joined = clustered.join(broadcast(centroids), "cluster_no")
    return joined.select(
        "species_id", "detection_count", "cluster_no", distance.alias("distance")
    )
