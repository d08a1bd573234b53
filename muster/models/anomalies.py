"""Anomaly detection on the hourly error counts of server components.

Hourly counts are modelled as Poisson with per-component overdispersion. The baseline rate is fitted
on the whole log in two passes. The first uses quantiles, which are robust to error bursts and long
outages. The second uses the mean and variance after excluding the outliers found by the first.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muster.functions.times import (
    HOUR,
    timestamp_ntz_lit,
    time_bucket_start,
    time_bucket,
)
from muster.operators.status_log import (
    COMPONENT_KEY,
    EARLIEST_PLAUSIBLE_TIME,
    errors,
    get_registered_components,
)
from muster.storage.scratch import materialize

# Pseudocount added to every component, so that one with no errors still has a positive rate.
PRIOR_ERRORS = 0.5

# The z-score of the upper quartile of a normal distribution.
_QUARTILE_DEVIATIONS = 0.6745


def detect_error_anomalies(
    status_messages: DataFrame,
    site_systems: DataFrame,
    run_time: datetime,
    min_score: float = 4.5,
    min_excess: int = 4,
) -> DataFrame:
    """Return the hours in which a component's error count deviates from its baseline rate.

    The deviation must be at least ``min_score`` standard deviations and ``min_excess`` errors.
    ``kind`` is ``spike``, or ``drop`` when a component with a high baseline logs few or no errors.
    All hours from the log's first message to its last are considered, regardless of severity. Only
    messages with implausible timestamps (before 2000 or after ``run_time``) are excluded. The log's
    first hour and the current hour are incomplete, so they are never flagged as drops.
    """
    is_plausible = F.col("logged_at").between(
        timestamp_ntz_lit(EARLIEST_PLAUSIBLE_TIME), timestamp_ntz_lit(run_time)
    )
    valid_messages = status_messages.where(is_plausible)
    bucket = time_bucket("logged_at", HOUR)
    first, last = (
        valid_messages.agg(F.min(bucket), F.max(bucket))
        .toDF("first", "last")
        .fillna(0)
        .first()
    )
    hourly = materialize(
        errors(valid_messages)
        .groupBy(*COMPONENT_KEY, bucket.alias("hour"))
        .agg(F.count_distinct("record_id").alias("n_errors"))
        .join(get_registered_components(site_systems), COMPONENT_KEY, "left_semi"),
        "hourly-errors",
    )
    rates = materialize(
        _estimate_baseline_rates(hourly, last - first + 1, min_score), "error-rates"
    )

    n, rate = F.col("n_errors"), F.col("usual_rate")
    # Fill in zero-error hours only where they would count as a drop.
    zero_error_hours = (
        rates.where(_score(F.lit(0)) <= -min_score)
        .select(
            *COMPONENT_KEY,
            F.explode(F.sequence(F.lit(first), F.lit(last))).alias("hour"),
        )
        .join(hourly, [*COMPONENT_KEY, "hour"], "left_anti")
        .withColumn("n_errors", F.lit(0))
    )
    hour_start = time_bucket_start("hour", HOUR)
    is_complete = (F.col("hour") > first) & (
        hour_start <= timestamp_ntz_lit(run_time - HOUR)
    )
    return (
        hourly.unionByName(zero_error_hours)
        .join(rates, COMPONENT_KEY)
        .withColumn("score", _score(n))
        .where((F.abs("score") >= min_score) & (F.abs(n - rate) >= min_excess))
        .where((n > rate) | is_complete)
        .select(
            *COMPONENT_KEY,
            hour_start.alias("hour_start"),
            "n_errors",
            "usual_rate",
            "score",
            F.when(n > rate, "spike").otherwise("drop").alias("kind"),
        )
    )


def _estimate_baseline_rates(
    hourly: DataFrame, total_hours: int, min_score: float
) -> DataFrame:
    """Estimate each component's ``usual_rate`` and ``variance`` from its hourly count histogram."""
    n = F.col("n_errors").cast("double")
    n_hours = F.col("n_hours")
    nonzero_bins = hourly.groupBy(*COMPONENT_KEY, "n_errors").agg(
        F.count("*").alias("n_hours")
    )
    zero_bins = hourly.groupBy(*COMPONENT_KEY).agg(F.lit(0), total_hours - F.count("*"))
    histogram = nonzero_bins.union(zero_bins)

    median, upper_quartile = (
        F.percentile(n, quantile, n_hours) for quantile in (0.5, 0.75)
    )
    # The median is uninformative when most hours have no errors, so use the mean capped at one.
    capped_mean = F.least(F.sum(n * n_hours) / total_hours, F.lit(1.0))
    initial_estimates = histogram.groupBy(*COMPONENT_KEY).agg(
        F.greatest(median, capped_mean).alias("usual_rate"),
        (((upper_quartile - median) / _QUARTILE_DEVIATIONS) ** 2).alias("variance"),
    )
    rate = (F.sum(n * n_hours) + PRIOR_ERRORS) / F.sum(n_hours)
    variance = F.sum(n**2 * n_hours) / F.sum(n_hours) - rate**2
    return (
        histogram.join(initial_estimates, COMPONENT_KEY)
        .where((n_hours > 0) & (F.abs(_score(n)) < min_score))
        .groupBy(*COMPONENT_KEY)
        .agg(rate.alias("usual_rate"), variance.alias("variance"))
    )


def _score(count: Column) -> Column:
    """Return the dispersion-scaled Poisson deviance residual, which approximates a z-score."""
    rate = F.col("usual_rate")
    log_ratio_term = F.when(count > 0, count * F.log(count / rate)).otherwise(0)
    deviance = F.greatest(2 * (log_ratio_term - count + rate), F.lit(0.0))
    dispersion = F.greatest(F.col("variance") / rate, F.lit(1.0))
    return F.signum(count - rate) * F.sqrt(deviance / dispersion)
