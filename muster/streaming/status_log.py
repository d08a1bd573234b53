"""Streaming jobs that process the status log."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from muster.operators import status_log
from muster.operators.status_log import BURST_KEY, COMPONENT_KEY, STORED
from muster.scaling.joins import get_distinct_keys, semi_join
from muster.storage.scratch import materialize
from muster.storage.tables import KeyedTable, StoredTable
from muster.streaming.base import StreamJob


def _deduplicate_messages(messages: DataFrame, target: StoredTable) -> DataFrame:
    """Return the distinct messages whose ``record_id`` is not yet in the target table.

    Without a watermark, streaming ``dropDuplicates`` would keep every id in state indefinitely and
    send all duplicates of a message to one task. Here duplicates are collapsed before the shuffle,
    and because ids increase over time, the range filter skips the table's older files.
    """
    if not target.exists():
        return messages.distinct()
    min_id, max_id = messages.agg(F.min("record_id"), F.max("record_id")).first()
    candidates = (
        target.read()
        .select("record_id")
        .where(F.col("record_id").between(min_id, max_id))
    )
    existing_ids = semi_join(candidates, get_distinct_keys(messages, "record_id"))
    return (
        messages.distinct()
        .join(existing_ids, "record_id", "left_anti")
        .select(*messages.columns)
    )


class LogIngestStream(StreamJob):
    """Appends deduplicated rows to ``messages``, partitioned by day, or ``quarantine`` if invalid."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.quarantine = StoredTable(spark, f"{folder}/quarantine")
        self.result = self.messages = StoredTable(
            spark, f"{folder}/messages", ["log_date"]
        )

    def transform(self, source: DataFrame) -> DataFrame:
        return status_log.with_validation_outcome(source)

    def apply(self, batch: DataFrame, step: int) -> None:
        is_valid = F.col("outcome") == STORED
        self.quarantine.append(
            _deduplicate_messages(batch.where(~is_valid), self.quarantine), step
        )
        valid_df = _deduplicate_messages(
            batch.where(is_valid).drop("outcome"), self.messages
        )
        self.messages.append(
            valid_df.withColumn("log_date", F.col("logged_at").cast("date")), step
        )

    def read(self) -> DataFrame:
        stored = self.messages.read().withColumn("outcome", F.lit(STORED))
        return stored.unionByName(self.quarantine.read(), allowMissingColumns=True)


class ComponentErrorStream(StreamJob):
    """Maintains error counts per registered component in 24-hour windows sliding every six hours.

    Counts are stored for all components, so a component registered later is backfilled.
    """

    def __init__(
        self, spark: SparkSession, folder: str, site_systems: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.registered = status_log.get_registered_components(site_systems)
        window_key = ["window_start", *COMPONENT_KEY]
        self.all_counts = KeyedTable(spark, f"{folder}/all_counts", window_key)
        self.registrations = StoredTable(spark, f"{folder}/registrations")
        self.result = KeyedTable(spark, f"{folder}/counts", window_key)

    def start(self, source: DataFrame, follow: bool = False) -> StreamingQuery:
        """Recompute historical results if the registrations have changed, then start the stream."""
        if not self.result.exists():
            self.registrations.replace(self.registered)
        elif self._registrations_differ():
            staged = self.registrations.prepare(self.registered)
            counts = status_log.weight_by_registrations(
                self.all_counts.read(), staged.rows
            )
            self.result.replace(counts)
            staged.publish()
        return super().start(source, follow)

    def transform(self, source: DataFrame) -> DataFrame:
        return (
            status_log.errors(source)
            .dropna(subset=COMPONENT_KEY)
            .groupBy(F.window("logged_at", "24 hours", "6 hours"), *COMPONENT_KEY)
            .agg(F.count("*").alias("n"))
            .select(F.col("window.start").alias("window_start"), *COMPONENT_KEY, "n")
        )

    def apply(self, batch: DataFrame, step: int) -> None:
        self.all_counts.upsert(batch, step)
        self.result.upsert(
            status_log.weight_by_registrations(batch, self.registrations.read()), step
        )

    def _registrations_differ(self) -> bool:
        combined = self.registered.union(self.registrations.read())
        return (
            not combined.groupBy(*combined.columns).count().where("count = 1").isEmpty()
        )


class ErrorBurstStream(StreamJob):
    """Sessionizes errors into bursts per machine and component.

    Sessions below ``min_messages`` are kept as intermediate state, since a late message can extend
    or merge them. Each batch rewrites only the sessions within ``max_gap`` of its messages.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_gap: timedelta = timedelta(minutes=15),
        min_messages: int = 3,
    ) -> None:
        super().__init__(spark, folder)
        self.max_gap = max_gap
        self.min_messages = min_messages
        self.counted = StoredTable(spark, f"{folder}/counted_records")
        self.runs = KeyedTable(
            spark, f"{folder}/runs", [*BURST_KEY, "first_at"], BURST_KEY
        )
        self.result = KeyedTable(spark, f"{folder}/bursts", self.runs.keys, BURST_KEY)

    def transform(self, source: DataFrame) -> DataFrame:
        return status_log.errors(source).select("record_id", "logged_at", *BURST_KEY)

    def apply(self, batch: DataFrame, step: int) -> None:
        errors = materialize(_deduplicate_messages(batch, self.counted), "errors")
        fragments = status_log.build_burst_fragments(errors, self.max_gap)
        mergeable = fragments.limit(0)
        if self.runs.exists():
            existing = self.runs.read(only=get_distinct_keys(errors, *BURST_KEY))
            mergeable = materialize(
                status_log.find_mergeable_bursts(existing, fragments, self.max_gap),
                "runs",
            )
        sessions = materialize(
            status_log.merge_bursts(mergeable.union(fragments), self.max_gap), "runs"
        )

        is_burst = F.col("n_messages") >= self.min_messages
        self.result.upsert(
            sessions.where(is_burst), step, cleared=mergeable.where(is_burst)
        )
        self.runs.upsert(sessions, step, cleared=mergeable)
        self.counted.append(errors.select("record_id"), step)
