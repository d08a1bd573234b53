"""Streaming jobs that process update status changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.operators import changes, compliance
from muster.operators.changes import UPDATE_KEY
from muster.operators.profiles import Baseline, load_profiles, get_profile_members
from muster.scaling.concurrency import run_concurrently
from muster.scaling.joins import get_distinct_keys, semi_join
from muster.sources.export import Export
from muster.storage.scratch import materialize
from muster.storage.tables import ClusteredTable, KeyedTable
from muster.streaming.base import StreamJob


class ComplianceStream(StreamJob):
    """Maintains the compliance snapshot, re-evaluating only the devices affected by each batch.

    Profiles, groups and memberships come from the export. After a new export, restart the job in a
    new folder.
    """

    def __init__(self, export: Export, folder: str) -> None:
        super().__init__(export.spark, folder)
        self.export = export
        self.profiles = load_profiles(export.collections)
        self.baseline = Baseline(
            self.profiles, export.update_catalog, export.code_names
        )
        self.baseline.precompute()
        self.members = ClusteredTable(self.spark, f"{folder}/members", ["device_id"])
        self.reports = KeyedTable(
            self.spark, f"{folder}/open_reports", UPDATE_KEY, ["device_id"]
        )
        self.result = KeyedTable(self.spark, f"{folder}/snapshot", ["device_id"])

    def prepare(self) -> None:
        export = self.export
        members = get_profile_members(self.profiles, export.memberships, export.devices)
        initial_state = run_concurrently(
            self.spark,
            lambda: self.members.replace(members),
            lambda: self.reports.replace(
                self.baseline.open_reports(export.update_status)
            ),
        )
        self.result.replace(self._snapshot(*initial_state))

    def transform(self, source: DataFrame) -> DataFrame:
        relevant_changes = self.baseline.relevant(changes.update_changes(source))
        return changes.latest_changes(relevant_changes, UPDATE_KEY)

    def apply(self, batch_df: DataFrame, step: int) -> None:
        open_reports = self.baseline.open_reports(batch_df.where(~F.col("is_deleted")))
        self.reports.upsert(open_reports, step, cleared=batch_df)
        affected_keys = get_distinct_keys(batch_df, "device_id")
        snapshot = self._snapshot(
            self.members.read(only=affected_keys), self.reports.read(only=affected_keys)
        )
        self.result.upsert(snapshot, step)

    def _snapshot(self, members: DataFrame, reports: DataFrame) -> DataFrame:
        compliance_df = compliance.evaluate_compliance(
            members, self.baseline.open_states(reports)
        )
        return compliance.build_snapshot(compliance_df)


class FailureAlertStream(StreamJob):
    """Maintains alerts for updates that fail repeatedly on a device.

    A late-arriving change can split, merge or end a failure streak, so the alerts for each affected
    (device, update) key are recomputed from its stored history and replace the previous ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        code_names: DataFrame,
        min_failures: int = 3,
    ) -> None:
        super().__init__(spark, folder)
        self.code_names = code_names
        self.min_failures = min_failures
        self.history = ClusteredTable(spark, f"{folder}/history", UPDATE_KEY)
        self.result = KeyedTable(spark, f"{folder}/alerts", UPDATE_KEY)

    def transform(self, source: DataFrame) -> DataFrame:
        return changes.install_outcomes(changes.update_changes(source), self.code_names)

    def apply(self, batch_df: DataFrame, step: int) -> None:
        self.history.append(batch_df, step)
        history = materialize(
            self.history.read(only=get_distinct_keys(batch_df, *UPDATE_KEY)), "history"
        )
        # Most keys in a batch have never failed, so they have no existing or new alerts.
        failed_keys = get_distinct_keys(history.where("is_failure"), *UPDATE_KEY)
        alerts = changes.detect_failure_streaks(
            semi_join(history, failed_keys), self.min_failures
        )
        self.result.upsert(alerts, step, cleared=failed_keys)
