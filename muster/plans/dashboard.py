"""Datasets and metrics for the operations dashboard."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from muster.operators import clients, distribution, health, patching, status_log
from muster.operators.dashboard import class_members, build_dashboard_metrics
from muster.plans import site
from muster.plans.compliance import COMPLIANCE_TABLES
from muster.plans.viewer import ScopedView
from muster.scaling.concurrency import run_once
from muster.sources.export import Export
from muster.storage.scratch import new_scratch_path, workspace
from muster.storage.tables import replace_tables


def operations_dashboard(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    run_time: datetime = site.EXPORT_TIME,
    servers: str = site.SERVERS,
    workstations: str = site.WORKSTATIONS,
    principals: Sequence[str] | None = None,
    locale: str = site.LOCALE,
) -> DataFrame:
    """Write the dashboard's health, error, content and patching datasets and return its metrics.

    Args:
        output: Directory for one table per panel, published only after all panels are computed.
        principals: Count only devices visible to at least one of these principals.
        locale: Locale for health check names.
    """
    export = Export(spark, source)
    export.load("status_messages", "site_systems", *COMPLIANCE_TABLES)
    output = output or new_scratch_path(spark, "dashboard")
    device_classes = site.device_classes(servers, workstations)
    view = ScopedView(spark, export, None, principals)
    get_members = run_once(
        lambda: class_members(
            export.devices, view.memberships, device_classes, run_time
        )
    )

    panel_builders = {
        "top_push_errors": lambda: health.top_push_errors(get_members()),
        "failed_check_counts": lambda: health.failed_check_counts(
            health.get_failed_health_checks(get_members()), export.code_names, locale
        ),
        "client_versions": lambda: clients.client_versions(get_members()),
        "health_scorecard": lambda: health.health_scorecard(
            get_members(), view.devices, export.status_messages, device_classes
        ),
        "component_errors": lambda: status_log.component_errors(
            export.status_messages, export.site_systems, run_time
        ),
        "distribution_breakdown": lambda: distribution.distribution_breakdown(
            distribution.count_packages_by_state(export.site_systems)
        ),
        "update_group_summary": lambda: patching.update_group_summary(
            export.collections,
            view.memberships,
            export.devices,
            export.update_status,
            export.update_catalog,
            run_time,
        ),
    }
    with workspace(spark):
        return build_dashboard_metrics(
            replace_tables(spark, output, panel_builders), device_classes
        )
