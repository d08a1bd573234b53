"""Maintenance window reports for collections and the devices that inherit their windows.

The number of windows per device is bounded by the total across all collections, regardless of
fleet size, so it is always safe to sort them or collect them into an array.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.functions.logic import first_match
from muster.functions.times import timestamp_ntz_lit, add_minutes
from muster.functions.update_codes import CRITICAL, IMPORTANT, is_installed, is_required
from muster.operators.catalog import filter_by_severity
from muster.operators.scoping import filter_memberships
from muster.scaling.joins import broadcast_if_small, lookup_join
from muster.scaling.sequences import merge_intervals
from muster.storage.scratch import materialize

WINDOW_COLUMNS = [
    "window_name",
    "description",
    "start_at",
    "duration_min",
    "is_enabled",
    "updates_only",
]


def service_windows(collections: DataFrame) -> DataFrame:
    """Explode ``service_windows`` into one row per collection and window."""
    return (
        collections.withColumn("entry", F.explode("service_windows"))
        .where(F.col("entry").isNotNull())
        .select("collection_id", "collection_name", "entry.*")
    )


def _get_enabled_windows(collections: DataFrame) -> DataFrame:
    enabled_windows = service_windows(collections).where("is_enabled")
    return enabled_windows.withColumn("end_at", add_minutes("start_at", "duration_min"))


def _get_usable_windows(collections: DataFrame) -> DataFrame:
    usable_windows = _get_enabled_windows(collections).where(
        F.col("end_at") > F.col("start_at")
    )
    return usable_windows.select("collection_id", "start_at", "end_at")


def upcoming_windows(
    collections: DataFrame, run_time: datetime, days: int = 14
) -> DataFrame:
    """Return enabled windows that start within ``days`` days, excluding those already open."""
    start_at = F.col("start_at")
    return (
        _get_enabled_windows(collections)
        .where(
            (start_at > timestamp_ntz_lit(run_time))
            & (start_at < timestamp_ntz_lit(run_time + timedelta(days)))
        )
        .select("collection_name", "window_name", "description", "start_at", "end_at")
    )


def _build_schedules(
    collections: DataFrame, memberships: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the device-to-schedule and schedule-to-window mappings.

    A ``schedule`` is the set of a device's collections that have windows. Many devices share a
    schedule, so windows are processed once per schedule rather than once per device.
    """
    windows = _get_usable_windows(collections)
    schedule = F.array_sort(F.collect_list("collection_id")).alias("schedule")
    device_schedules = (
        filter_memberships(memberships, windows).groupBy("device_id").agg(schedule)
    )
    device_schedules = materialize(device_schedules, "schedules")
    schedule_collections = (
        device_schedules.select("schedule")
        .distinct()
        .withColumn("collection_id", F.explode("schedule"))
    )
    return device_schedules, schedule_collections.join(
        broadcast_if_small(windows), "collection_id"
    )


def compute_effective_device_windows(
    collections: DataFrame, memberships: DataFrame, run_time: datetime, days: int = 14
) -> DataFrame:
    """Return each device's maintenance periods that are open or start within ``days`` days.

    Each period merges ``n_windows`` overlapping or adjacent windows. Periods are not clipped to
    the reporting range.
    """
    device_schedules, windows = _build_schedules(collections, memberships)
    windows = windows.withColumn("n_windows", F.lit(1))
    periods = merge_intervals(
        windows, ["schedule"], "start_at", "end_at", "n_windows"
    ).where(
        (F.col("end_at") > timestamp_ntz_lit(run_time))
        & (F.col("start_at") < timestamp_ntz_lit(run_time + timedelta(days)))
    )
    return lookup_join(
        device_schedules, materialize(periods, "periods"), ["schedule"]
    ).drop("schedule")


def compute_patch_window_readiness(
    update_status: DataFrame,
    catalog: DataFrame,
    memberships: DataFrame,
    collections: DataFrame,
    run_time: datetime,
    days: int = 14,
) -> DataFrame:
    """Classify devices missing critical or important updates by when they can next be patched."""
    now = timestamp_ntz_lit(run_time)
    urgent_counts = (
        filter_by_severity(
            update_status.where(is_required()), catalog, CRITICAL, IMPORTANT
        )
        .groupBy("device_id")
        .agg(F.count_distinct("update_id").alias("n_urgent"))
    )
    next_start_by_collection = (
        _get_usable_windows(collections)
        .groupBy("collection_id")
        .agg(
            F.min(F.when(F.col("end_at") > now, F.col("start_at"))).alias(
                "next_start_at"
            )
        )
    )
    next_start_by_device = (
        memberships.join(broadcast_if_small(next_start_by_collection), "collection_id")
        .groupBy("device_id")
        .agg(
            F.min("next_start_at").alias("next_start_at"),
            F.lit(True).alias("has_windows"),
        )
    )
    next_start_at = F.col("next_start_at")
    readiness = first_match(
        [
            (next_start_at <= now, "open_now"),
            (
                next_start_at < timestamp_ntz_lit(run_time + timedelta(days)),
                f"within_{days}_days",
            ),
            (next_start_at.isNotNull(), "later"),
            (F.col("has_windows"), "only_past_windows"),
        ],
        default="no_windows",
    )
    return urgent_counts.join(next_start_by_device, "device_id", "left").select(
        "device_id", "n_urgent", "next_start_at", readiness.alias("readiness")
    )


def installs_outside_windows(
    update_status: DataFrame, memberships: DataFrame, collections: DataFrame
) -> DataFrame:
    """List the devices that installed updates outside their maintenance windows.

    Installs before a device's first window are ignored.
    """
    device_schedules, windows = _build_schedules(collections, memberships)
    windows_by_schedule = windows.groupBy("schedule").agg(
        F.collect_set(F.struct("start_at", "end_at")).alias("windows"),
        F.min("start_at").alias("first_start_at"),
    )
    installed_at = F.col("changed_at")
    installs = update_status.where(is_installed()).select(
        "device_id", "update_id", "changed_at"
    )
    installs_with_schedule = installs.join(device_schedules, "device_id")
    is_outside = ~F.exists(
        "windows",
        lambda window: (window["start_at"] <= installed_at)
        & (installed_at < window["end_at"]),
    )
    return (
        lookup_join(
            installs_with_schedule,
            materialize(windows_by_schedule, "windows"),
            ["schedule"],
        )
        .where(installed_at >= F.col("first_start_at"))
        .select(*installs.columns, F.when(is_outside, installed_at).alias("outside_at"))
        .distinct()
        .groupBy("device_id")
        .agg(
            F.count("*").alias("n_installs"),
            F.count("outside_at").alias("n_outside"),
            F.max("outside_at").alias("last_outside_at"),
        )
        .where(F.col("n_outside") > 0)
    )
