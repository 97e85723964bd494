"""Similarity search and clustering of players by playing style."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.columns import sum_columns
from touchline.jobs import job
from touchline.models.features import FULL_MATCH, aggregate_playing_stats
from touchline.operators.neighbours import nearest_neighbours
from touchline.sources.dataset import read_table
from touchline.sources.workspace import materialize

MIN_MINUTES = 900
STYLE_FEATURES = ("goals_per90", "assists_per90", "yellows_per90", "minutes_share")
NUM_STYLES = 6
NUM_SIMILAR_PLAYERS = 5

_PROFILES_PER_TASK = 500_000


def style_profiles(appearances: DataFrame, min_minutes: int = MIN_MINUTES) -> DataFrame:
    """Compute regular players' goals, assists and yellow cards per 90 minutes and mean fraction of a match played."""
    minutes = F.col("minutes_played")
    rates = [
        F.col(name) * float(FULL_MATCH) / minutes
        for name in ("goals", "assists", "yellow_cards")
    ]
    return (
        aggregate_playing_stats(appearances)
        .filter(minutes >= min_minutes)
        .select("player_id", *rates, minutes / F.col("games") / FULL_MATCH)
        .toDF("player_id", *STYLE_FEATURES)
    )


def cluster_styles(
    profiles: DataFrame, num_clusters: int = NUM_STYLES, seed: int = 7
) -> DataFrame:
    """Add each profile's k-means ``cluster``, using features scaled to unit variance; cluster 0 has the lowest goal rate.

    K-means initialisation depends on partitioning, so profiles are partitioned and sorted using only their row count
    and ids. This makes the result independent of the input file layout and the size of the Spark cluster.
    """
    profiles = materialize(profiles)
    count, *stddevs = profiles.agg(
        F.count("*"), *(F.stddev_pop(name) for name in STYLE_FEATURES)
    ).first()
    if not count:
        return profiles.withColumn("cluster", F.lit(0))
    scaled = [
        F.col(name) * (1 / stddev if stddev > 1e-12 else 0.0)
        for name, stddev in zip(STYLE_FEATURES, stddevs)
    ]
    features_df = (
        profiles.repartition(max(4, math.ceil(count / _PROFILES_PER_TASK)), "player_id")
        .sortWithinPartitions("player_id")
        .select(array_to_vector(F.array(*scaled)).alias("features"))
    )
    model = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=0.005).fit(features_df)
    centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    distances = F.array(
        *(
            sum_columns(
                (feature - coord) ** 2 for feature, coord in zip(scaled, centroid)
            )
            for centroid in centroids
        )
    )
    return profiles.withColumn(
        "cluster", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )


@job
def player_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster regular players into six styles by goals, assists, yellow cards and playing time."""
    return cluster_styles(style_profiles(read_table(spark, data_dir, "appearances")))


@job
def similar_players(
    spark: SparkSession, data_dir: str, count: int = NUM_SIMILAR_PLAYERS
) -> DataFrame:
    """Find each regular player's exact nearest neighbours by style profile (five by default), for scouting."""
    profiles = style_profiles(read_table(spark, data_dir, "appearances"))
    neighbours = nearest_neighbours(profiles, "player_id", STYLE_FEATURES, count)
    return neighbours.withColumnsRenamed(
        {"rank": "similar_rank", "neighbour": "similar_id"}
    )
