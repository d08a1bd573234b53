"""Patch compliance: verdicts, the stored snapshot and derived metrics."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.functions.logic import null_as_false
from muster.operators import compliance
from muster.operators.profiles import (
    Baseline,
    describe_selected_groups,
    load_profiles,
    get_profile_members,
)
from muster.plans import site
from muster.scaling.concurrency import run_concurrently
from muster.sources.export import Export
from muster.sources.settings import get_exported_settings
from muster.storage.scratch import materialize, new_scratch_path
from muster.storage.tables import LabelPartitionedTable

COMPLIANCE_TABLES = (
    "collections",
    "memberships",
    "devices",
    "update_catalog",
    "update_status",
    "code_names",
)


class _ComplianceAssessment:
    """Evaluates compliance for the members of the given profiles using an export's tables."""

    def __init__(self, export: Export, profiles: DataFrame | None = None) -> None:
        export.load(*COMPLIANCE_TABLES)
        profiles = load_profiles(export.collections) if profiles is None else profiles
        self.members, self.baseline = run_concurrently(
            export.spark,
            lambda: get_profile_members(profiles, export.memberships, export.devices),
            lambda: Baseline(profiles, export.update_catalog, export.code_names),
        )
        self.open_states = self.baseline.open_states(export.update_status)

    def judged(self) -> DataFrame:
        return compliance.evaluate_compliance(self.members, self.open_states)

    def snapshot(self) -> DataFrame:
        return compliance.build_snapshot(self.judged())


def select_update_groups(spark: SparkSession, source: str) -> DataFrame:
    """List the update groups selected by each compliance profile, to verify its title patterns."""
    export = Export(spark, source)
    return describe_selected_groups(
        load_profiles(export.collections), export.update_catalog
    )


def required_update_states(spark: SparkSession, source: str) -> DataFrame:
    """List each member's required updates and the states that determine its verdict."""
    assessment = _ComplianceAssessment(Export(spark, source))
    return compliance.required_update_states(assessment.members, assessment.open_states)


def device_update_states(spark: SparkSession, source: str) -> DataFrame:
    """List each inventoried member with its name, host and outstanding updates."""
    assessment = _ComplianceAssessment(Export(spark, source))
    return compliance.device_update_states(assessment.members, assessment.open_states)


def device_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Classify each inventoried profile member by the worst state of its required updates."""
    return compliance.device_verdicts(
        _ComplianceAssessment(Export(spark, source)).judged()
    )


def backfill_unknown(spark: SparkSession, source: str) -> DataFrame:
    """List profile members that cannot be evaluated and the record each one is missing."""
    export = Export(spark, source)
    members = get_profile_members(
        load_profiles(export.collections), export.memberships, export.devices
    )
    return compliance.unknown_members(members)


def compliance_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count compliance snapshot rows and devices by label and verdict."""
    return compliance.count_by_label(
        _ComplianceAssessment(Export(spark, source)).snapshot()
    )


def _count_verdicts_by_collection(export: Export, metric_flag: str) -> DataFrame:
    snapshot = _ComplianceAssessment(export).snapshot()
    settings = get_exported_settings(export.collections)
    return compliance.count_by_collection(
        snapshot, export.memberships, settings, metric_flag
    )


def compliance_by_collection(spark: SparkSession, source: str) -> DataFrame:
    """Count verdicts for the latest required updates per enabled collection."""
    return _count_verdicts_by_collection(Export(spark, source), "updates_last")


def overall_compliance_by_collection(spark: SparkSession, source: str) -> DataFrame:
    """Count verdicts for all required updates, including older ones, per enabled collection."""
    return _count_verdicts_by_collection(Export(spark, source), "updates_overall")


def compliance_evidence_gaps(spark: SparkSession, source: str) -> DataFrame:
    """List members marked compliant despite missing, stale or conflicting evidence."""
    assessment = _ComplianceAssessment(Export(spark, source))
    return compliance.find_evidence_gaps(
        assessment.judged(), assessment.baseline.groups
    )


def compliance_snapshot_legacy(spark: SparkSession, source: str) -> DataFrame:
    """Build the snapshot with the legacy per-profile run's quirks, to validate a migration."""
    return compliance.build_legacy_snapshot(
        _ComplianceAssessment(Export(spark, source)).judged()
    )


def legacy_count_differences(spark: SparkSession, source: str) -> DataFrame:
    """Report the counts that will change when dashboards migrate off the legacy snapshot."""
    verdicts = materialize(
        _ComplianceAssessment(Export(spark, source)).judged(), "verdicts"
    )
    return compliance.compare_counts(
        compliance.build_legacy_snapshot(verdicts), compliance.build_snapshot(verdicts)
    )


def compliance_snapshot_refresh(
    spark: SparkSession,
    source: str | Export,
    *,
    output: str | None = None,
    run_time: datetime = site.EXPORT_TIME,
    labels: Sequence[str] | None = None,
    clear: Sequence[str] = (),
) -> DataFrame:
    """Rebuild label partitions of the stored compliance snapshot and return the full table.

    All labels in a run are replaced atomically; other labels keep their rows and timestamps.

    Args:
        output: Path to the snapshot table, which is created if it does not exist.
        run_time: Snapshot timestamp for the new rows.
        labels: Labels to rebuild. Defaults to the labels of all profiles.
        clear: Labels to empty instead of rebuilding, such as those of retired profiles.
    """
    export = Export.of(spark, source)
    profiles = load_profiles(export.collections, labels)
    profiles_to_rebuild = profiles.where(
        ~null_as_false(F.col("label").isin(list(clear)))
    )
    snapshot = compliance.with_run_time(
        _ComplianceAssessment(export, profiles_to_rebuild).snapshot(), run_time
    )
    labels_to_replace = {
        *(labels or (row.label for row in profiles.select("label").collect())),
        *clear,
    }
    table = LabelPartitionedTable(spark, output or new_scratch_path(spark, "snapshot"))
    return table.replace_labels(snapshot, labels_to_replace)


def snapshot_labels(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report the row count, device count and latest timestamp per label of a stored snapshot.

    Args:
        snapshot: Path to the snapshot table.
    """
    return (
        LabelPartitionedTable(spark, snapshot)
        .read()
        .groupBy("label")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("device_id").alias("n_devices"),
            F.max("snapshot_at").alias("snapshot_at"),
            F.max("snapshot_minute").alias("snapshot_minute"),
        )
    )
