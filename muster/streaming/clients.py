"""Streaming jobs that process device changes."""

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.functions.times import timestamp_ntz_lit
from muster.operators import changes, clients, live_counts, metric_lines, presence
from muster.operators.scoping import with_device_class
from muster.scaling.concurrency import run_concurrently
from muster.scaling.joins import estimate_size_bytes, get_distinct_keys
from muster.sources.export import Export
from muster.storage.lines import open_line_table
from muster.storage.scratch import materialize
from muster.storage.tables import ClusteredTable, KeyedTable, StoredTable
from muster.streaming.base import StreamJob


class ClientMetricsStream(StreamJob):
    """Publishes all client metric lines after each batch, and periodically while idle.

    Counts are computed once over all devices and then maintained incrementally: each batch
    retracts its devices' previous contributions and adds their new ones.

    Args:
        export: The source tables that the changes apply to.
        folder: Storage location for the job's tables.
        class_collections: Mapping from device class to collection.
        clock: Returns the run time for each set of metric lines.
    """

    def __init__(
        self,
        export: Export,
        folder: str,
        class_collections: Mapping[str, str],
        clock: Callable[[], datetime] = datetime.now,
    ) -> None:
        super().__init__(export.spark, folder)
        self.export = export
        self.classes = class_collections
        self.clock = clock
        self.devices = KeyedTable(self.spark, f"{folder}/devices", ["device_id"])
        self.names = KeyedTable(
            self.spark, f"{folder}/names", live_counts.METRIC_NAME_KEY
        )
        self.totals = KeyedTable(self.spark, f"{folder}/totals", live_counts.METRIC_KEY)
        self.scans = StoredTable(self.spark, f"{folder}/gateway_scans")
        self.content = StoredTable(self.spark, f"{folder}/content_lines")
        self.result = open_line_table(self.spark, f"{folder}/lines")
        self._content_inputs = None

    def prepare(self) -> None:
        export = self.export
        tracked_columns = export.change_feed.select("device.*").columns
        members = with_device_class(export.memberships, self.classes).groupBy(
            "device_id"
        )
        # Store members missing from the device export as soft-deleted, so that their classes are
        # available if they arrive later.
        devices = self.devices.replace(
            export.devices.select(
                "device_id", F.struct(*tracked_columns).alias("device")
            )
            .join(
                members.agg(F.collect_list("device_class").alias("classes")),
                "device_id",
                "full",
            )
            .withColumn("is_deleted", F.col("device").isNull())
        )
        device_deltas = _with_sign(devices, 1)
        facts = materialize(live_counts.facts(device_deltas), "facts")
        run_concurrently(
            self.spark,
            lambda: self.totals.replace(
                live_counts.compute_updated_totals(facts, live_counts.named(facts))
            ),
            lambda: self.names.replace(live_counts.named(facts).drop("change")),
            lambda: self.scans.replace(live_counts.gateway_scans(device_deltas)),
        )
        self.refresh()

    def transform(self, source: DataFrame) -> DataFrame:
        return changes.latest_changes(changes.device_changes(source), ["device_id"])

    def apply(self, batch_df: DataFrame, step: int) -> None:
        previous_df = materialize(
            self.devices.read(only=get_distinct_keys(batch_df, "device_id")), "devices"
        )
        device_classes = previous_df.select("device_id", "classes")
        updated_df = batch_df.join(device_classes, "device_id", "left").select(
            *previous_df.columns
        )
        device_deltas = _with_sign(previous_df, -1).unionByName(
            _with_sign(updated_df, 1)
        )
        facts = materialize(live_counts.facts(device_deltas), "facts")
        existing_names = self.names.read(
            only=get_distinct_keys(facts.dropna(), *live_counts.METRIC_NAME_KEY)
        )
        updated_names = materialize(live_counts.named(facts, existing_names), "names")

        self.totals.upsert(
            live_counts.compute_updated_totals(
                facts, updated_names, self.totals.read()
            ),
            step,
        )
        run_concurrently(
            self.spark,
            lambda: self.names.upsert(updated_names.drop("change"), step),
            lambda: self.scans.append(live_counts.gateway_scans(device_deltas), step),
        )
        run_concurrently(
            self.spark, lambda: self.devices.upsert(updated_df, step), self.refresh
        )

    def refresh(self) -> None:
        run_time = self.clock()
        recent_scans = self.scans.read().where(clients.is_recent_scan(run_time))
        device_lines = metric_lines.build_live_device_lines(
            self.totals.read(), recent_scans
        )
        self.result.replace(device_lines.unionByName(self._content_lines(run_time)))

    def _content_lines(self, run_time: datetime) -> DataFrame:
        """Return the content metric lines, which do not depend on the change feed.

        They are cached until the run date or their source tables change.
        """
        export = Export(self.spark, self.export.location)
        tables = export.site_systems, export.downloads
        cache_key = run_time.date(), [
            (set(df.inputFiles()), estimate_size_bytes(df)) for df in tables
        ]
        if cache_key != self._content_inputs:
            self.content.replace(metric_lines.content_lines(*tables, run_time))
            self._content_inputs = cache_key
        return self.content.read()


def _with_sign(devices: DataFrame, sign: int) -> DataFrame:
    active_devices = devices.where(~F.col("is_deleted"))
    return active_devices.select("device.*", "classes", F.lit(sign).alias("sign"))


class UptimeStream(StreamJob):
    """Maintains per-device uptime. Each batch recomputes only the affected hours and devices.

    ``clock`` returns the end time of the measurement. Totals for unaffected devices are refreshed
    to that time at the end of a run, and hourly in follow mode.
    """

    polls_per_refresh = 180

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        clock: Callable[[], datetime] = datetime.now,
    ) -> None:
        super().__init__(spark, folder)
        self.clock = clock
        self.history = ClusteredTable(spark, f"{folder}/history", presence.SUMMARY_KEY)
        self.hours = KeyedTable(
            spark, f"{folder}/hours", presence.SUMMARY_KEY, ["device_id"]
        )
        self.summaries = KeyedTable(spark, f"{folder}/summaries", ["device_id"])
        self.result = KeyedTable(spark, f"{folder}/totals", ["device_id"])

    def transform(self, source: DataFrame) -> DataFrame:
        return presence.extract_presence_changes(changes.device_changes(source))

    def apply(self, batch_df: DataFrame, step: int) -> None:
        self.history.append(batch_df, step)
        affected_history = self.history.read(
            only=get_distinct_keys(batch_df, *presence.SUMMARY_KEY)
        )
        self.hours.upsert(presence.summarize_by_hour(affected_history), step)
        hourly_summaries = self.hours.read(
            only=get_distinct_keys(batch_df, "device_id")
        )
        summaries = materialize(
            presence.summarize_by_device(hourly_summaries), "summaries"
        )
        self.summaries.upsert(summaries, step)
        self.result.upsert(self._measured(summaries), step)

    def refresh(self) -> None:
        self.result.replace(self._measured(self.summaries.read()))

    def _measured(self, summaries: DataFrame) -> DataFrame:
        """Compute uptime as of now, re-aggregating devices to exclude any future-dated changes."""
        end_time = self.clock()
        has_future_changes = F.col("last.changed_at") > timestamp_ntz_lit(end_time)
        if summaries.where(has_future_changes).isEmpty():
            return presence.uptime(summaries, end_time)
        hours = self.hours.read(
            only=get_distinct_keys(summaries.where(has_future_changes), "device_id")
        )
        history = self.history.read(
            only=get_distinct_keys(
                hours.where(has_future_changes), *presence.SUMMARY_KEY
            )
        )
        truncated_hours = presence.summarize_by_hour(
            history.where(F.col("changed_at") <= timestamp_ntz_lit(end_time))
        )
        recomputed_df = presence.summarize_by_device(
            hours.where(~has_future_changes).unionByName(truncated_hours)
        )
        return presence.uptime(
            summaries.where(~has_future_changes).unionByName(recomputed_df), end_time
        )
