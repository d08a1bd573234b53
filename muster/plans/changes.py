"""Change data capture (CDC): batch merges and streaming jobs over the change feed."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from muster.operators import changes, compliance
from muster.operators.profiles import Baseline, load_profiles, get_profile_members
from muster.plans import site
from muster.sources.export import Export
from muster.storage.scratch import materialize, new_scratch_path
from muster.storage.tables import StoredTable
from muster.streaming.clients import UptimeStream
from muster.streaming.compliance import ComplianceStream, FailureAlertStream


def _union_with_existing(df: DataFrame, table: StoredTable) -> DataFrame:
    return df.unionByName(table.read()) if table.exists() else df


def _upsert_latest_changes(
    new_changes: DataFrame, keys: Sequence[str], output_dir: str
) -> DataFrame:
    """Upsert and return the latest change per key across all runs that write to ``output_dir``.

    Persisting these changes, including tombstones, prevents a late-arriving change from
    overwriting a newer one merged by an earlier run.
    """
    table = StoredTable(new_changes.sparkSession, f"{output_dir}/latest_changes")
    return table.replace(
        changes.latest_changes(_union_with_existing(new_changes, table), keys)
    )


def update_status_merge(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Merge the change feed into the exported update status and write the result.

    The stored table has the full status schema, so any report can read it. The returned DataFrame
    has only the columns present in the feed, plus the sequence number of the applied change.

    Args:
        output: Directory for the ``update_status``, ``latest_changes`` and ``quarantine`` tables.
            Use the same directory for all feeds applied to the same export.
    """
    export = Export(spark, source)
    output = output or new_scratch_path(spark, "update-merge")
    feed = export.change_feed
    update_status = export.update_status
    quarantine = StoredTable(spark, f"{output}/quarantine")
    quarantine.replace(
        changes.invalid_update_changes(_union_with_existing(feed, quarantine))
    )
    latest = _upsert_latest_changes(
        changes.update_changes(feed), changes.UPDATE_KEY, output
    )
    merged = changes.merge_update_status(update_status, latest)
    return (
        StoredTable(spark, f"{output}/update_status").replace(merged).drop("checked_at")
    )


def device_changes_merge(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Merge the change feed into the exported devices and write the result.

    The stored table has the full device schema. The returned DataFrame has only the columns
    present in the feed, plus the GUID and whether the device was kept, updated or inserted.

    Args:
        output: Directory for the ``devices`` and ``latest_changes`` tables. Use the same
            directory for all feeds applied to the same export.
    """
    export = Export(spark, source)
    output = output or new_scratch_path(spark, "device-merge")
    latest = _upsert_latest_changes(
        changes.device_changes(export.change_feed), ["device_id"], output
    )
    merged = changes.merge_devices(export.devices, latest)
    stored_devices = StoredTable(spark, f"{output}/devices").replace(merged)
    return stored_devices.select(
        "device_id", "guid", *latest.select("device.*").columns, "origin"
    )


def update_state_history(spark: SparkSession, source: str) -> DataFrame:
    """Build an SCD Type 2 history of update states for point-in-time lookups."""
    return changes.build_state_history(
        changes.update_changes(Export(spark, source).change_feed)
    )


def compliance_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Count profile members by their verdicts before and after applying the change feed."""
    export = Export(spark, source)
    profiles = load_profiles(export.collections)
    baseline = Baseline(profiles, export.update_catalog, export.code_names)
    relevant_changes = baseline.relevant(changes.update_changes(export.change_feed))
    return compliance.count_compliance_transitions(
        get_profile_members(profiles, export.memberships, export.devices),
        baseline,
        export.update_status,
        materialize(
            changes.latest_changes(relevant_changes, changes.UPDATE_KEY),
            "latest-changes",
        ),
    )


def stream_compliance(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    follow: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally refresh a stored compliance snapshot from streamed update status changes."""
    export = Export(spark, source)
    job = ComplianceStream(export, output or new_scratch_path(spark, "live-compliance"))
    return job.run(export.stream("change_feed", files_per_batch), follow)


def stream_repeated_failures(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    follow: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain alerts for updates with three or more consecutive failures on a device."""
    export = Export(spark, source)
    output_dir = output or new_scratch_path(spark, "failure-alerts")
    job = FailureAlertStream(spark, output_dir, export.code_names)
    return job.run(export.stream("change_feed", files_per_batch), follow)


def stream_presence_uptime(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    run_time: datetime = site.FEED_END_TIME,
    follow: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track uptime and disconnect counts per device from streamed presence changes.

    Args:
        run_time: Cutoff time for measuring uptime.
    """
    output_dir = output or new_scratch_path(spark, "uptime")
    job = UptimeStream(
        spark, output_dir, clock=datetime.now if follow else lambda: run_time
    )
    return job.run(Export(spark, source).stream("change_feed", files_per_batch), follow)
