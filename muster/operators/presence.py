"""Compute device uptime from presence changes.

Changes are pre-aggregated by device and hour, then merged per device. This spreads the skew from a
high-volume cloned device across many tasks, and a late-arriving change recomputes only one hour.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from muster.functions.logic import null_as_false, total
from muster.functions.times import HOUR, elapsed, timestamp_ntz_lit, time_bucket

SUMMARY_KEY = ["device_id", "hour"]

_MICROSECONDS_PER_SECOND = 1_000_000


def extract_presence_changes(device_changes: DataFrame) -> DataFrame:
    """Derive the ``is_online`` and ``is_on_internet`` flags for each device change."""
    is_online = null_as_false(F.col("device.is_online") & ~F.col("is_deleted"))
    return device_changes.select(
        "device_id",
        time_bucket("changed_at", HOUR).alias("hour"),
        "changed_at",
        "seq",
        is_online.alias("is_online"),
        null_as_false(is_online & F.col("device.is_on_internet")).alias(
            "is_on_internet"
        ),
    )


def summarize_by_hour(changes: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` change per device and hour, and the totals between them."""
    change = F.struct("changed_at", "seq", "is_online", "is_on_internet")
    initial_summaries = changes.distinct().select(
        *SUMMARY_KEY,
        change.alias("first"),
        change.alias("last"),
        *(
            F.lit(0).alias(name)
            for name in ("online_micros", "internet_micros", "n_disconnects")
        ),
    )
    return _merge_summaries(initial_summaries, SUMMARY_KEY)


def summarize_by_device(hourly_summaries: DataFrame) -> DataFrame:
    """Merge hourly summaries into one summary per device with the same aggregate columns."""
    return _merge_summaries(hourly_summaries, ["device_id"])


def uptime(summaries: DataFrame, end_time: datetime) -> DataFrame:
    """Compute each device's uptime in whole seconds, extending its last state to ``end_time``."""
    micros_since_last_change = elapsed(
        F.col("last.changed_at"), timestamp_ntz_lit(end_time)
    )

    def seconds_in_state(micros_col: str, state_field: str) -> Column:
        total_micros = F.col(micros_col) + F.when(
            F.col("last")[state_field], micros_since_last_change
        ).otherwise(0)
        return F.call_function("div", total_micros, F.lit(_MICROSECONDS_PER_SECOND))

    return summaries.select(
        "device_id",
        seconds_in_state("online_micros", "is_online").alias("online_seconds"),
        seconds_in_state("internet_micros", "is_on_internet").alias("internet_seconds"),
        "n_disconnects",
    )


def _merge_summaries(summaries: DataFrame, keys: list[str]) -> DataFrame:
    """Merge consecutive summaries per key, including the time gaps between them in the totals."""
    window_spec = Window.partitionBy(*keys).orderBy("first.changed_at", "first.seq")
    gap = elapsed(F.col("last.changed_at"), F.col("following.changed_at"))
    is_online = F.col("last.is_online")
    is_on_internet = F.col("last.is_on_internet")
    is_disconnect = is_online & ~F.col("following.is_online")
    return (
        summaries.withColumn("following", F.lead("first").over(window_spec))
        .groupBy(*keys)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            (F.sum("online_micros") + total(gap, is_online)).alias("online_micros"),
            (F.sum("internet_micros") + total(gap, is_on_internet)).alias(
                "internet_micros"
            ),
            (F.sum("n_disconnects") + F.count_if(is_disconnect)).alias("n_disconnects"),
        )
    )
