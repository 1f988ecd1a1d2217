"""Clustering of symbols by intraday trading activity."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.functions.arithmetic import floor_div
from barwright.functions.market_time import (
    HALF_HOUR,
    REGULAR_CLOSE,
    REGULAR_OPEN,
    second_of_day,
)
from barwright.session import checkpoint_frame, create_local_frame

# One bucket per half hour of the regular session, plus pre-market and after-hours.
NUM_INTRADAY_BUCKETS = (REGULAR_CLOSE - REGULAR_OPEN) // HALF_HOUR + 2

PROFILES_PER_TASK = 100_000

# K-means can converge to a poor local optimum, so the best of several runs is kept.
NUM_KMEANS_RUNS = 4


def build_activity_profiles(trades: DataFrame, min_trades: int = 50) -> DataFrame:
    """Compute each symbol's `profile`: the share of its trades in each intraday bucket."""
    half_hour = floor_div(second_of_day(F.col("ts")) - REGULAR_OPEN, HALF_HOUR) + 1
    bucket = F.greatest(F.lit(0), F.least(half_hour, F.lit(NUM_INTRADAY_BUCKETS - 1)))
    share_exprs = [
        f"count_if(part = {i}) / count(*)" for i in range(NUM_INTRADAY_BUCKETS)
    ]
    return (
        trades.select("ticker", bucket.alias("part"))
        .groupBy("ticker")
        .agg(
            F.count("*").alias("trades"),
            F.array(*map(F.expr, share_exprs)).alias("profile"),
        )
        .filter(F.col("trades") >= min_trades)
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each symbol's k-means `cluster` and its Euclidean `distance` from the centroid.

    Clusters are numbered from 0 in order of their smallest ticker.
    """
    assigned = _assign_clusters(checkpoint_frame(profiles), num_clusters)
    centroid = F.array(
        *(F.avg(F.col("profile")[i]) for i in range(NUM_INTRADAY_BUCKETS))
    )
    centroids = assigned.groupBy("prediction").agg(
        F.min("ticker").alias("first"), centroid.alias("centre")
    )
    cluster_lookup = create_local_frame(
        profiles.sparkSession,
        [
            (row.prediction, cluster_id, row.centre)
            for cluster_id, row in enumerate(
                sorted(centroids.collect(), key=lambda row: row.first)
            )
        ],
        "prediction int, cluster int, centre array<double>",
    )
    squared_diffs = F.zip_with(
        "profile", "centre", lambda x, mean: (x - mean) * (x - mean)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return assigned.join(F.broadcast(cluster_lookup), "prediction").select(
        "ticker", "trades", "cluster", distance.alias("distance")
    )


def _assign_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Add `prediction`, an arbitrary cluster ID."""
    num_profiles, num_distinct = profiles.agg(
        F.count("*"), F.count_distinct("profile")
    ).first()
    # Spark's k-means fails when k is 1 or exceeds the number of distinct points.
    num_clusters = min(num_clusters, num_distinct)
    if num_clusters < 2:
        return profiles.withColumn("prediction", F.lit(0))
    points = profiles.withColumn("features", array_to_vector(F.col("profile")))
    # K-means samples initial centroids per partition, so partitioning must depend only on the data.
    num_partitions = math.ceil(num_profiles / PROFILES_PER_TASK)
    partitioned = checkpoint_frame(
        points.repartition(num_partitions, "ticker").sortWithinPartitions("ticker")
    )
    models = [
        KMeans(k=num_clusters, seed=seed, maxIter=100).fit(partitioned)
        for seed in range(NUM_KMEANS_RUNS)
    ]
    return min(models, key=lambda model: model.summary.trainingCost).transform(points)
