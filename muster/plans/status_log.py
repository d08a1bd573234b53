"""Batch and streaming plans for the server and agent status log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from muster.models import anomalies
from muster.operators import status_log
from muster.plans import site
from muster.sources.export import Export
from muster.storage.scratch import new_scratch_path
from muster.streaming.status_log import (
    ComponentErrorStream,
    ErrorBurstStream,
    LogIngestStream,
)


def component_errors(
    spark: SparkSession, source: str, *, run_time: datetime = site.EXPORT_TIME
) -> DataFrame:
    """Count the errors that registered server components logged in the last 24 hours."""
    export = Export(spark, source)
    return status_log.component_errors(
        export.status_messages, export.site_systems, run_time
    )


def component_error_anomalies(
    spark: SparkSession, source: str, *, run_time: datetime = site.EXPORT_TIME
) -> DataFrame:
    """Flag unusually high or low hourly error counts for each server component."""
    export = Export(spark, source)
    return anomalies.detect_error_anomalies(
        export.status_messages, export.site_systems, run_time
    )


def approx_noisy_machines(
    spark: SparkSession, source: str, *, min_share: float = 0.003
) -> DataFrame:
    """Find the machines that flood the status log, with approximate message counts.

    Args:
        min_share: Minimum fraction of all messages a machine must log to count as noisy.
    """
    return status_log.find_noisy_machines(
        Export(spark, source).status_messages, min_share
    )


def stream_status_log_ingest(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    follow: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate and store incoming messages by date, quarantining invalid ones with a reason."""
    job = LogIngestStream(spark, output or new_scratch_path(spark, "log-ingest"))
    result = job.run(
        Export(spark, source).stream("status_messages", files_per_batch), follow
    )
    return result.select(
        "record_id", "outcome", "log_date", "machine", "message_code", "severity"
    )


def stream_component_errors(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    follow: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain error counts per server component over sliding 24-hour windows."""
    export = Export(spark, source)
    output_dir = output or new_scratch_path(spark, "component-errors")
    job = ComponentErrorStream(spark, output_dir, export.site_systems)
    return job.run(export.stream("status_messages", files_per_batch), follow)


def stream_error_bursts(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    follow: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sessionize incoming errors into incidents: three or more with gaps of at most 15 minutes."""
    job = ErrorBurstStream(spark, output or new_scratch_path(spark, "error-bursts"))
    return job.run(
        Export(spark, source).stream("status_messages", files_per_batch), follow
    )
