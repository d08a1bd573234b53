"""K-means clustering of clients into health segments."""

from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muster.functions.update_codes import is_required
from muster.scaling.concurrency import map_concurrently
from muster.storage.scratch import staged

FEATURES = ["n_required", "n_results", "hardware_age", "scan_age"]

# Upper bound on scan age. Clients that were never scanned also get this value.
MAX_AGE_DAYS = 365

# A single k-means run often wastes a cluster on a few outliers, so keep the best of several runs.
N_STARTS = 6


def build_health_features(
    devices: DataFrame, update_status: DataFrame, today: date
) -> DataFrame:
    """Return each client's required update count, health check result count and scan ages."""

    def age_in_days(timestamp_column: str) -> Column:
        days = F.date_diff(F.lit(today), F.col(timestamp_column).cast("date"))
        return F.greatest(F.least(days, F.lit(MAX_AGE_DAYS)), F.lit(0))

    required_counts = (
        update_status.where(is_required())
        .groupBy("device_id")
        .agg(F.count_distinct("update_id").alias("n_required"))
    )
    clients = devices.where("is_client").select(
        "device_id",
        F.array_size("health_results").cast("long").alias("n_results"),
        age_in_days("hardware_scan_at").alias("hardware_age"),
        age_in_days("update_scan_at").alias("scan_age"),
    )
    return (
        clients.join(required_counts, "device_id", "left")
        .select("device_id", *FEATURES)
        .fillna(0)
    )


def assign_segments(
    features: DataFrame, n_segments: int = 6, seed: int = 0
) -> DataFrame:
    """Add each client's standardized features (``point``) and cluster (``segment``).

    ``features`` is scanned several times, so it should be cheap to read. Clients with identical
    features are aggregated into one weighted point to reduce the cost of each training iteration.
    """
    points = _with_scaled_features(features)
    distinct_points = points.groupBy("point").agg(F.count("*").alias("weight"))
    with staged(features.sparkSession, distinct_points, "points") as weighted:
        k = min(n_segments, weighted.count())
        if k < 2:
            return points.withColumn("segment", F.lit(0))
        model = _best_fit(_with_feature_vector(weighted), k, seed)
    return model.transform(_with_feature_vector(points)).drop("features")


def _with_scaled_features(features: DataFrame) -> DataFrame:
    """Add ``point``: the log1p features scaled to mean 0 and variance 1, or 0 if constant."""
    log_features = [F.log1p(name) for name in FEATURES]
    means, stddevs = features.agg(
        F.array(*map(F.avg, log_features)), F.array(*map(F.stddev_pop, log_features))
    ).first()
    scaled_features = (
        (log_feature - mean) / stddev if stddev else F.lit(0.0)
        for log_feature, mean, stddev in zip(log_features, means, stddevs)
    )
    return features.withColumn("point", F.array(*scaled_features))


def _with_feature_vector(points: DataFrame) -> DataFrame:
    return points.withColumn("features", array_to_vector(F.col("point")))


def _best_fit(weighted: DataFrame, k: int, first_seed: int) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        return KMeans(k=k, seed=seed, weightCol="weight", predictionCol="segment").fit(
            weighted
        )

    models = map_concurrently(
        weighted.sparkSession, range(first_seed, first_seed + N_STARTS), fit
    )
    return min(models.values(), key=lambda model: model.summary.trainingCost)


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Return each segment's size and centroid, in standardized (``centre``) and original units."""
    return segmented.groupBy("segment").agg(
        F.count("*").alias("n_clients"),
        F.array(*(F.avg(F.col("point")[i]) for i in range(len(FEATURES)))).alias(
            "centre"
        ),
        *(F.expm1(F.avg(F.log1p(name))).alias(f"typical_{name}") for name in FEATURES),
    )
