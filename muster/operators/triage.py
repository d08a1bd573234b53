"""Triage views that join per-device data from multiple tables."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.functions.logic import null_as_false
from muster.functions.text import name_key
from muster.functions.times import time_bucket
from muster.functions.update_codes import is_required
from muster.operators.deployments import STATUS_ERROR
from muster.operators.health import EVALUATION_FAILED
from muster.operators.status_log import FATAL_MESSAGE_CODE
from muster.scaling.joins import skew_join, two_way_skew_join
from muster.scaling.sequences import as_of_join
from muster.storage.scratch import materialize


def device_health_profile(
    devices: DataFrame,
    memberships: DataFrame,
    update_status: DataFrame,
    status_messages: DataFrame,
    app_assets: DataFrame,
    downloads: DataFrame,
) -> DataFrame:
    """Build one triage row per device, aggregating each large table by device before joining."""
    fatal_record_id = F.when(
        F.col("message_code") == FATAL_MESSAGE_CODE, F.col("record_id")
    )
    log_stats = status_messages.groupBy(name_key("machine").alias("machine")).agg(
        F.count_distinct(fatal_record_id).alias("n_fatal"),
        F.max("logged_at").alias("last_message_at"),
    )
    app_errors = app_assets.where(
        (F.col("feed") == "error") & (F.col("status_type") == STATUS_ERROR)
    )
    metrics = {
        "n_collections": (memberships, F.count("*")),
        "n_required": (
            update_status.where(is_required()),
            F.count_distinct("update_id"),
        ),
        "n_app_errors": (app_errors, F.count_distinct("assignment_id")),
        "downloaded_bytes": (downloads, F.sum("byte_count")),
    }
    keyed_devices = devices.select(
        "device_id",
        "device_name",
        "last_evaluation",
        name_key("netbios_name").alias("machine"),
    )
    profile = skew_join(keyed_devices, log_stats, ["machine"], "left")
    for name, (df, agg_expr) in metrics.items():
        metric_by_device = df.groupBy("device_id").agg(agg_expr.alias(name))
        profile = profile.join(metric_by_device, "device_id", "left")
    return profile.fillna(0, ["n_fatal", *metrics]).select(
        "device_id",
        "device_name",
        "n_collections",
        "n_required",
        "n_fatal",
        "last_message_at",
        "n_app_errors",
        "downloaded_bytes",
        null_as_false(F.col("last_evaluation") == EVALUATION_FAILED).alias(
            "evaluation_failed"
        ),
    )


def fatal_error_last_download(
    status_messages: DataFrame,
    devices: DataFrame,
    downloads: DataFrame,
    lookback: timedelta = timedelta(hours=24),
) -> DataFrame:
    """As-of join each fatal error to the latest download its device started within ``lookback``.

    Ties are broken by highest download ID, then lowest package ID.
    """
    messages = status_messages.where(F.col("message_code") == FATAL_MESSAGE_CODE)
    messages = messages.select(
        "record_id", "logged_at", name_key("machine").alias("machine")
    )
    keyed_devices = devices.select(
        "device_id", name_key("netbios_name").alias("machine")
    )
    errors = two_way_skew_join(messages.dropna(), keyed_devices.dropna(), ["machine"])
    errors = materialize(
        errors.select("record_id", "device_id", "logged_at").distinct(), "errors"
    )

    # Few downloads occur near an error, so prefilter with a semi join and sort only those.
    error_bucket = time_bucket("logged_at", lookback)
    lookback_buckets = errors.select(
        "device_id", F.explode(F.array(error_bucket - 1, error_bucket)).alias("period")
    )
    bucketed_downloads = downloads.dropna(
        subset=["device_id", "started_at"]
    ).withColumn("period", time_bucket("started_at", lookback))
    candidate_downloads = (
        skew_join(
            bucketed_downloads,
            lookback_buckets.distinct(),
            ["device_id", "period"],
            "left_semi",
        )
        .groupBy("device_id", "started_at", "download_id")
        .agg(F.min("package_id").alias("package_id"))
    )
    is_recent = F.col("latest.started_at") >= F.col("logged_at") - F.lit(lookback)
    return (
        as_of_join(errors, candidate_downloads, "device_id", "logged_at", "started_at")
        .withColumn("latest", F.when(is_recent, F.col("latest")))
        .select(
            *errors.columns,
            "latest.download_id",
            "latest.package_id",
            "latest.started_at"
        )
    )


def score_suspect_packages(
    last_downloads: DataFrame, downloads: DataFrame
) -> DataFrame:
    """Compute the device failure rate for each package whose download preceded a fatal error.

    Popular packages precede many errors by chance, so the rate is more informative than the count.
    """
    keys = ["package_id", "device_id"]
    suspect_downloads = last_downloads.select(*keys, F.lit(True).alias("is_suspect"))
    return (
        suspect_downloads.unionByName(downloads.select(*keys), allowMissingColumns=True)
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.count("is_suspect").alias("n_errors"))
        .groupBy("package_id")
        .agg(
            F.count("*").alias("n_devices"),
            F.count_if(F.col("n_errors") > 0).alias("n_failed_devices"),
            F.sum("n_errors").alias("n_errors"),
        )
        .where(F.col("n_errors") > 0)
        .withColumn("failed_share", F.col("n_failed_devices") / F.col("n_devices"))
    )
