"""Time series operators that avoid sorting all rows for a key in a single task.

A window partitioned by device sends a high-volume device's entire history to one task. These
operators first process short time buckets in parallel, then combine each key's buckets using
at most two rows per bucket.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from muster.functions.logic import null_as_false
from muster.functions.times import time_bucket

TIME_BUCKET_SIZE = timedelta(minutes=1)


def collapse_into_runs(
    changes: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive changes into runs of equal ``values`` (null-safe).

    Changes are deduplicated and ordered by ``changed_at``, then ``seq``. Each run has the keys,
    the values, ``first_seq``, ``valid_from``, ``n_changes`` and ``valid_to``, which is the time of
    the change that ended the run, or null if it is still open.
    """
    segments = changes.select(
        *keys,
        F.struct(*values).alias("state"),
        F.col("seq").alias("first_seq"),
        F.col("changed_at").alias("valid_from"),
    ).distinct()
    segments = segments.withColumns(
        {
            "valid_to": F.lit(None).cast("timestamp_ntz"),
            "n_changes": F.lit(1),
            "slot": time_bucket("valid_from", TIME_BUCKET_SIZE),
        }
    )
    bucket_runs = _merge_adjacent_segments(segments, keys)
    # Only a bucket's first and last runs can cross its boundaries, so merge only those across buckets.
    is_final = (F.col("run") > 1) & F.col("valid_to").isNotNull()
    runs = _merge_adjacent_segments(
        bucket_runs.withColumn("slot", F.when(is_final, F.col("slot"))), keys
    )
    return runs.select(
        *keys, "state.*", "first_seq", "valid_from", "valid_to", "n_changes"
    )


def _merge_adjacent_segments(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each open-ended segment with the next if their states match, per key and bucket."""
    window = Window.partitionBy(*keys, "slot").orderBy("valid_from", "first_seq")
    same_state = null_as_false(F.lag("state").over(window) == F.col("state"))
    with_boundaries = segments.withColumns(
        {
            "starts_run": ~(same_state & F.lag("valid_to").over(window).isNull()),
            "ends_at": F.coalesce("valid_to", F.lead("valid_from").over(window)),
        }
    )
    return (
        with_boundaries.withColumn("run", F.count_if("starts_run").over(window))
        .groupBy(*keys, "slot", "run", "state")
        .agg(
            F.max(F.when(F.col("starts_run"), F.col("first_seq"))).alias("first_seq"),
            F.min("valid_from").alias("valid_from"),
            F.when(F.every(F.col("ends_at").isNotNull()), F.max("ends_at")).alias(
                "valid_to"
            ),
            F.sum("n_changes").alias("n_changes"),
        )
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    weight: str,
    max_gap: timedelta = timedelta(0),
) -> DataFrame:
    """Merge each key's intervals that are at most ``max_gap`` apart, summing their weights.

    All intervals for a key are sorted in one task, so pre-aggregate them to a bounded number first.
    """
    window = Window.partitionBy(*keys).orderBy(start)
    max_prev_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        intervals.withColumn("after_gap", F.col(start) > max_prev_end + F.lit(max_gap))
        .withColumn("period", F.count_if("after_gap").over(window))
        .groupBy(*keys, "period")
        .agg(
            F.min(start).alias(start),
            F.max(end).alias(end),
            F.sum(weight).alias(weight),
        )
        .drop("period")
    )


def as_of_join(
    probes: DataFrame, events: DataFrame, key: str, probe_time: str, event_time: str
) -> DataFrame:
    """Add a ``latest`` struct to each probe row: its key's last event at or before ``probe_time``.

    Ties on ``event_time`` go to the greatest event, comparing the remaining columns in order.
    """
    payload_cols = [name for name in events.columns if name not in (key, event_time)]
    events = events.select(
        key,
        time_bucket(event_time, TIME_BUCKET_SIZE).alias("slot"),
        F.col(event_time).alias("at"),
        F.struct(event_time, *payload_cols).alias("event"),
    )
    probes = probes.select(
        key,
        time_bucket(probe_time, TIME_BUCKET_SIZE).alias("slot"),
        F.col(probe_time).alias("at"),
        F.struct("*").alias("probe"),
    )
    timeline = events.unionByName(probes, allowMissingColumns=True)

    # Forward-fill the latest event from earlier buckets into each bucket that has a probe row.
    preceding = (
        Window.partitionBy(key)
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    forward_filled = (
        timeline.groupBy(key, "slot")
        .agg(F.max("event").alias("event"), F.count("probe").alias("n_probes"))
        .withColumn("event", F.max("event").over(preceding))
        .where(F.col("n_probes") > 0)
        .select(key, "slot", F.col("event")[event_time].alias("at"), "event")
    )
    bucket_window = Window.partitionBy(key, "slot").orderBy("at")
    return (
        timeline.unionByName(forward_filled, allowMissingColumns=True)
        .withColumn("latest", F.max("event").over(bucket_window))
        .where(F.col("probe").isNotNull())
        .select("probe.*", "latest")
    )
