"""Jobs that publish metrics in line protocol format for a time-series database.

Each job publishes its lines atomically: if any query fails, the run fails and no lines are written.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from muster.operators import metric_lines
from muster.operators.scoping import with_member_count
from muster.plans import site
from muster.plans.compliance import compliance_snapshot_refresh
from muster.plans.maintenance import upcoming_windows_refresh
from muster.scaling.concurrency import run_concurrently
from muster.sources.export import Export
from muster.sources.settings import get_exported_settings, read_settings
from muster.storage.lines import open_line_table
from muster.storage.scratch import new_scratch_path
from muster.storage.tables import LabelPartitionedTable, StoredTable
from muster.streaming.clients import ClientMetricsStream

# Tag and field names for per-device metric lines, mapped to their source columns.
DEVICE_TAGS = {
    "Name": "device_name",
    "OS": "os_name",
    "ClientVersion": "client_version",
}
DEVICE_FIELDS = {
    "Client": "is_client",
    "Online": "is_online",
    "Evaluation": "last_evaluation",
}


def _publish(lines: DataFrame, output: str, run_time: datetime) -> DataFrame:
    """Write lines to a per-run path so a failed run is never mistaken for the previous one."""
    table = open_line_table(
        lines.sparkSession, f"{output}/lines/{run_time:%Y-%m-%dT%H-%M-%S}"
    )
    return table.replace(lines)


def _load_settings(export: Export, path: str | None) -> DataFrame:
    if path is None:
        return get_exported_settings(export.collections)
    return read_settings(export.spark, path)


def metric_settings(
    spark: SparkSession, source: str, *, settings: str | None = None
) -> DataFrame:
    """Return the enabled metrics and member count for each configured collection.

    Args:
        settings: Path to a settings CSV file to use instead of the exported settings.
    """
    export = Export(spark, source)
    return with_member_count(_load_settings(export, settings), export.memberships)


def client_metrics_poll(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    run_time: datetime = site.EXPORT_TIME,
    servers: str = site.SERVERS,
    workstations: str = site.WORKSTATIONS,
) -> DataFrame:
    """Publish connectivity, agent version, OS, content distribution and download metrics.

    Args:
        output: Output directory. Text files go to ``lines/<run time>``; a rerun overwrites them.
    """
    export = Export(spark, source)
    export.load("devices", "memberships", "site_systems", "downloads")
    classes = site.device_classes(servers, workstations)
    device_lines = metric_lines.device_lines(
        export.devices, export.memberships, classes, run_time
    )
    content_lines = metric_lines.content_lines(
        export.site_systems, export.downloads, run_time
    )
    output = output or new_scratch_path(spark, "client-metrics")
    return _publish(device_lines.unionByName(content_lines), output, run_time)


def update_metrics_poll(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    run_time: datetime = site.EXPORT_TIME,
    settings: str | None = None,
    snapshot: str | None = None,
) -> DataFrame:
    """Publish compliance and antimalware metrics, and refresh the upcoming windows table.

    Args:
        output: Output directory for ``lines/<run time>`` and the ``upcoming_windows`` table.
        settings: Path to a settings CSV file to use instead of the exported settings.
        snapshot: Path of an existing compliance snapshot to aggregate. If omitted, the job first
            builds one in ``<output>/snapshot``.
    """
    export = Export(spark, source)
    output = output or new_scratch_path(spark, "update-metrics")
    settings_df = _load_settings(export, settings)

    def load_or_build_snapshot() -> DataFrame:
        if snapshot is not None:
            return LabelPartitionedTable(spark, snapshot).read()
        table_path = f"{output}/snapshot"
        return compliance_snapshot_refresh(
            spark, export, output=table_path, run_time=run_time
        )

    def refresh_windows() -> DataFrame:
        table_path = f"{output}/upcoming_windows"
        return upcoming_windows_refresh(
            spark, export, output=table_path, run_time=run_time
        )

    snapshot_df, _ = run_concurrently(spark, load_or_build_snapshot, refresh_windows)
    lines = metric_lines.build_update_metric_lines(
        snapshot_df, export.devices, export.memberships, settings_df
    )
    return _publish(lines, output, run_time)


def metric_lines_export(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    measurement: str = "Device",
    tags: Mapping[str, str] = DEVICE_TAGS,
    fields: Mapping[str, str] = DEVICE_FIELDS,
) -> DataFrame:
    """Write one metric line per device and return the lines with their device IDs.

    Args:
        output: Output directory for the text files.
        measurement: Measurement name at the start of each line.
        tags: Mapping of tag names to device columns.
        fields: Mapping of field names to device columns, which must be integer or boolean.
    """
    lines = metric_lines.with_metric_line(
        Export(spark, source).devices, measurement, fields, tags
    )
    table = StoredTable(
        spark, output or new_scratch_path(spark, "device-lines"), file_format="text"
    )
    table.replace(lines.select("line"))
    return lines.select("device_id", "line")


def stream_client_metrics(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    run_time: datetime = site.FEED_END_TIME,
    servers: str = site.SERVERS,
    workstations: str = site.WORKSTATIONS,
    follow: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the device change feed to keep the client metric lines up to date.

    Args:
        run_time: As-of time for the metrics. With ``follow``, each poll uses the current time.
    """
    export = Export(spark, source)
    job = ClientMetricsStream(
        export,
        output or new_scratch_path(spark, "live-client-metrics"),
        site.device_classes(servers, workstations),
        clock=datetime.now if follow else lambda: run_time,
    )
    return job.run(export.stream("change_feed", files_per_batch), follow)
