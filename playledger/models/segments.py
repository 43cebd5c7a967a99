"""Segment listeners by the hours of the day at which they listen."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    col,
    count,
    count_if,
    lit,
    transform,
    zip_with,
)
from pyspark.sql.types import ArrayType

from playledger.functions.times import utc_hour
from playledger.operators.facts import filter_valid_timestamps
from playledger.operators.joins import join_balanced
from playledger.schemas import DOUBLE, INT, LONG, build_schema
from playledger.sources.scratch import materialize
from playledger.sources.table import Table

HOURS = range(24)

# Keep the best of STARTS k-means runs, extending up to MAX_STARTS while it has an empty cluster.
STARTS = 2
MAX_STARTS = 20

MEAN_PROFILE_SCHEMA = build_schema(
    cluster=INT, listeners=LONG, mean_profile=ArrayType(DOUBLE)
)


def mean_profiles_table(spark: SparkSession, path: str) -> Table:
    """Return the model table, which stores each cluster's size and mean profile."""
    return Table(spark, path, MEAN_PROFILE_SCHEMA, key=["cluster"])


def hour_profiles(facts: DataFrame) -> DataFrame:
    """Compute each listener's ``plays``, ``peak_hour`` and ``profile`` (share per UTC hour)."""
    per_hour = array(*(count_if(col("hour") == hour) for hour in HOURS))
    counts = (
        filter_valid_timestamps(facts)
        .select("listener_id", utc_hour("played_ts").alias("hour"))
        .groupBy("listener_id")
        .agg(count("*").alias("plays"), per_hour.alias("per_hour"))
    )
    return counts.select(
        "listener_id",
        "plays",
        (array_position("per_hour", array_max("per_hour")) - 1)
        .cast("int")
        .alias("peak_hour"),
        transform("per_hour", lambda plays: plays / col("plays")).alias("profile"),
    )


def habit_clusters(
    facts: DataFrame, model_path: str, k: int = 4, seed: int = 1
) -> DataFrame:
    """Assign each listener to one of ``k`` clusters and write the centroids to ``model_path``.

    ``distance`` is the squared Euclidean distance from a listener's profile to its centroid.
    """
    assigned = _assign_clusters(materialize(hour_profiles(facts)), k, seed)
    mean_profile = array(*(avg(col("profile")[hour]) for hour in HOURS))
    centroids = mean_profiles_table(facts.sparkSession, model_path).replace(
        assigned.groupBy("cluster").agg(
            count("*").alias("listeners"), mean_profile.alias("mean_profile")
        )
    )
    diffs = zip_with("profile", "mean_profile", lambda share, mean: share - mean)
    distance = aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff)
    return join_balanced(assigned, centroids, "cluster").select(
        "listener_id", "plays", "peak_hour", "cluster", distance.alias("distance")
    )


def _assign_clusters(profiles: DataFrame, k: int, seed: int) -> DataFrame:
    """Add a ``cluster`` column. With at most ``k`` distinct profiles, each gets its own cluster."""
    distinct_profiles = sorted(
        row.profile for row in profiles.select("profile").distinct().take(k + 1)
    )
    if len(distinct_profiles) <= k:
        centroids = lit(distinct_profiles).cast("array<array<double>>")
        cluster_id = array_position(centroids, col("profile")) - 1
        return profiles.withColumn("cluster", cluster_id.cast("int"))

    def get_empty_count_and_cost(model: KMeansModel) -> tuple[int, float]:
        return (
            k - sum(size > 0 for size in model.summary.clusterSizes),
            model.summary.trainingCost,
        )

    points = profiles.withColumn("features", array_to_vector("profile"))
    kmeans = KMeans(k=k, predictionCol="cluster", maxIter=100, tol=1e-5)
    models = []
    for attempt in range(MAX_STARTS):
        models.append(kmeans.setSeed(seed + attempt).fit(points))
        best_model = min(models, key=get_empty_count_and_cost)
        if len(models) >= STARTS and not get_empty_count_and_cost(best_model)[0]:
            break
    return best_model.transform(points).drop("features")
