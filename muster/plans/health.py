"""Agent health reports and data quality checks on device records."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from muster.models import segments
from muster.operators import health, identity, triage
from muster.operators.scoping import filter_by_collections, join_member_devices
from muster.plans import site
from muster.plans.viewer import ScopedView
from muster.sources.export import Export
from muster.storage.scratch import materialize, new_scratch_path
from muster.storage.tables import StoredTable


def top_push_errors(
    spark: SparkSession,
    source: str,
    *,
    collections: Sequence[str] | None = None,
    principals: Sequence[str] | None = None,
) -> DataFrame:
    """Return the five most frequent agent push installation error codes per collection."""
    return health.top_push_errors(
        ScopedView(spark, source, collections, principals).members()
    )


def failed_health_checks(
    spark: SparkSession,
    source: str,
    *,
    collections: Sequence[str] | None = None,
    principals: Sequence[str] | None = None,
) -> DataFrame:
    """List health check results for collection members that failed their last evaluation."""
    return health.get_failed_health_checks(
        ScopedView(spark, source, collections, principals).members()
    )


def failed_check_counts(
    spark: SparkSession,
    source: str,
    *,
    collections: Sequence[str] | None = None,
    principals: Sequence[str] | None = None,
    locale: str = site.LOCALE,
) -> DataFrame:
    """Count the results of failed evaluations per collection and check.

    Args:
        locale: Locale of the check names.
    """
    view = ScopedView(spark, source, collections, principals)
    failed_checks = health.get_failed_health_checks(view.members())
    return health.failed_check_counts(failed_checks, view.export.code_names, locale)


def recent_installs(
    spark: SparkSession,
    source: str,
    *,
    collections: Sequence[str] | None = None,
    principals: Sequence[str] | None = None,
    run_time: datetime = site.EXPORT_TIME,
    hours: int = 24,
) -> DataFrame:
    """Count recently installed agents per collection.

    Args:
        hours: Lookback period, measured in hour boundaries crossed rather than elapsed time.
    """
    view = ScopedView(spark, source, collections, principals)
    selected_collections = filter_by_collections(view.export.collections, collections)
    return health.recent_installs(
        selected_collections, view.memberships, view.export.devices, run_time, hours
    )


def stale_clients(
    spark: SparkSession,
    source: str,
    *,
    collections: Sequence[str] | None = None,
    principals: Sequence[str] | None = None,
    run_time: datetime = site.EXPORT_TIME,
    days: int = 14,
) -> DataFrame:
    """List the clients that have stopped sending discovery, hardware or software data.

    Args:
        days: Number of days without data after which a client is considered stale.
    """
    view = ScopedView(spark, source, collections, principals)
    return health.stale_clients(view.export.devices, view.memberships, run_time, days)


def fatal_errors(
    spark: SparkSession,
    source: str,
    *,
    collections: Sequence[str] | None = None,
    principals: Sequence[str] | None = None,
) -> DataFrame:
    """Count fatal client errors per collection over the full log history."""
    view = ScopedView(spark, source, collections, principals)
    export = view.export
    selected_collections = filter_by_collections(export.collections, collections)
    return health.fatal_errors(
        selected_collections, view.memberships, export.devices, export.status_messages
    )


def duplicate_macs(
    spark: SparkSession,
    source: str,
    *,
    collections: Sequence[str] | None = None,
    principals: Sequence[str] | None = None,
) -> DataFrame:
    """List members whose MAC address occurs more than once across all visible devices."""
    view = ScopedView(spark, source, collections, principals)
    return identity.duplicate_macs(view.devices, view.memberships)


def identity_drift(
    spark: SparkSession,
    source: str,
    *,
    collections: Sequence[str] | None = None,
    principals: Sequence[str] | None = None,
) -> DataFrame:
    """List clients with multiple names recorded for the same ID, a sign of cloned machines."""
    view = ScopedView(spark, source, collections, principals)
    return identity.identity_drift(view.export.devices, view.memberships)


def duplicate_device_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster duplicate device records by shared MAC or GUID and flag each cluster's latest."""
    return identity.find_duplicate_clusters(Export(spark, source).devices)


def health_scorecard(
    spark: SparkSession,
    source: str,
    *,
    run_time: datetime = site.EXPORT_TIME,
    servers: str = site.SERVERS,
    workstations: str = site.WORKSTATIONS,
    principals: Sequence[str] | None = None,
) -> DataFrame:
    """Compare servers and workstations on five agent health metrics."""
    view = ScopedView(spark, source, [servers, workstations], principals)
    device_health = health.with_health_indicators(view.export.devices, run_time)
    return health.health_scorecard(
        join_member_devices(device_health, view.memberships),
        view.devices,
        view.export.status_messages,
        site.device_classes(servers, workstations),
    )


def device_health_profile(spark: SparkSession, source: str) -> DataFrame:
    """Summarize update backlog, errors and downloads in one row per device for the help desk."""
    export = Export(spark, source)
    return triage.device_health_profile(
        export.devices,
        export.memberships,
        export.update_status,
        export.status_messages,
        export.app_assets,
        export.downloads,
    )


def fatal_error_last_download(spark: SparkSession, source: str) -> DataFrame:
    """Join each fatal error to the device's latest preceding download to find faulty packages."""
    export = Export(spark, source)
    return triage.fatal_error_last_download(
        export.status_messages, export.devices, export.downloads
    )


def suspect_packages(spark: SparkSession, source: str) -> DataFrame:
    """Score packages by the share of devices that logged a fatal error shortly after download."""
    last_downloads = fatal_error_last_download(spark, source)
    return triage.score_suspect_packages(
        last_downloads, Export(spark, source).downloads
    )


def client_health_segments(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    run_time: datetime = site.EXPORT_TIME,
    n_segments: int = 6,
) -> DataFrame:
    """Cluster clients into segments by health features to support bulk remediation.

    Args:
        output: Path of the output table for segment centroids and sizes.
        n_segments: Number of segments.
    """
    export = Export(spark, source)
    features = segments.build_health_features(
        export.devices, export.update_status, run_time.date()
    )
    segmented = segments.assign_segments(materialize(features, "features"), n_segments)
    centroids_table = StoredTable(spark, output or new_scratch_path(spark, "segments"))
    centroids_table.replace(segments.describe_segments(segmented))
    return segmented.drop("point")
