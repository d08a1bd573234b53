"""Maintenance window scheduling, readiness checks and audits."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from muster.operators import maintenance, window_plans
from muster.plans import site
from muster.sources.export import Export
from muster.storage.scratch import new_scratch_path
from muster.storage.tables import StoredTable, replace_tables


def patch_calendar(spark: SparkSession, source: str) -> DataFrame:
    """Preview each collection's planned maintenance windows with affected device counts."""
    export = Export(spark, source)
    return window_plans.build_patch_calendar(export.collections, export.memberships)


def maintenance_window_reset(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Replace the windows of every collection that has a valid plan, and return all windows.

    Args:
        output: Output directory for ``invalid_plans``, ``removed_windows`` and ``windows``.
    """
    collections = Export(spark, source).collections
    output = output or new_scratch_path(spark, "window-reset")
    table_builders = {
        "invalid_plans": lambda: window_plans.invalid_plans(collections),
        "removed_windows": lambda: window_plans.get_replaced_windows(collections),
        "windows": lambda: window_plans.reset_windows(collections),
    }
    return replace_tables(spark, output, table_builders)["windows"]


def upcoming_windows_refresh(
    spark: SparkSession,
    source: str | Export,
    *,
    output: str | None = None,
    run_time: datetime = site.EXPORT_TIME,
) -> DataFrame:
    """Rebuild the table of maintenance windows that start in the next 14 days.

    Args:
        output: Path of the output table, which is created if it does not exist.
    """
    windows = maintenance.upcoming_windows(
        Export.of(spark, source).collections, run_time
    )
    return StoredTable(
        spark, output or new_scratch_path(spark, "upcoming-windows")
    ).replace(windows)


def effective_device_windows(
    spark: SparkSession, source: str, *, run_time: datetime = site.EXPORT_TIME
) -> DataFrame:
    """Return each device's maintenance windows for the next 14 days, merged across collections."""
    export = Export(spark, source)
    return maintenance.compute_effective_device_windows(
        export.collections, export.memberships, run_time
    )


def patch_window_readiness(
    spark: SparkSession, source: str, *, run_time: datetime = site.EXPORT_TIME
) -> DataFrame:
    """Return the next maintenance window, if any, for each device that requires urgent updates."""
    export = Export(spark, source)
    return maintenance.compute_patch_window_readiness(
        export.update_status,
        export.update_catalog,
        export.memberships,
        export.collections,
        run_time,
    )


def installs_outside_windows(spark: SparkSession, source: str) -> DataFrame:
    """List devices that installed updates outside their maintenance windows."""
    export = Export(spark, source)
    return maintenance.installs_outside_windows(
        export.update_status, export.memberships, export.collections
    )
