"""Base class for streaming jobs."""

import time
from abc import ABC, abstractmethod
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from muster.storage.scratch import staged, workspace
from muster.storage.tables import StoredTable, create_empty_df

POLL_SECONDS = 20


class StreamJob(ABC):
    """A resumable streaming job that stores its tables and checkpoint in one folder.

    Each micro-batch is committed as a numbered step. Tables skip steps they have already committed,
    so a batch replayed after a failure updates the remaining tables without creating duplicates.
    A job that derives one table from another's previous state must therefore write the upstream
    table last.

    ``result`` is the output table for consumers; all other tables are internal state.
    """

    result: StoredTable
    # Number of poll intervals between :meth:`refresh` calls in follow mode.
    polls_per_refresh = 1

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._writing = Lock()

    @abstractmethod
    def transform(self, source: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the source."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, step: int) -> None:
        """Update the tables with one micro-batch of :meth:`transform` output."""

    def prepare(self) -> None:
        """Write the initial state. Write ``result`` last, as it marks initialization complete."""

    def refresh(self) -> None:
        """Update the result for inputs other than the source, such as the current time."""

    def read(self) -> DataFrame:
        """Read the current result."""
        return self.result.read()

    def compact(self) -> None:
        """Compact the tables' small appends without blocking micro-batches."""
        for table in list(vars(self).values()):
            if isinstance(table, StoredTable):
                table.compact()

    def start(self, source: DataFrame, follow: bool = False) -> StreamingQuery:
        """Start the query. Poll indefinitely if ``follow``, else process available data and stop."""
        if not self.result.exists():
            with workspace(self.spark):
                self.prepare()
        interval = f"{POLL_SECONDS} seconds"
        trigger = {"processingTime": interval} if follow else {"availableNow": True}
        return (
            self.transform(source)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._process)
            .start()
        )

    def run(self, source: DataFrame, follow: bool = False) -> DataFrame:
        """Run the query until it terminates and return the result, even for an empty source."""
        is_resumed = self.result.exists()
        query = self.start(source, follow)
        try:
            self._accompany(query, follow)
        finally:
            query.stop()
        with workspace(self.spark):
            if not self.result.exists():
                self.apply(
                    create_empty_df(self.spark, self.transform(source).schema), step=0
                )
            elif is_resumed:
                self.refresh()
        self.compact()
        return self.read()

    def _accompany(self, query: StreamingQuery, follow: bool) -> None:
        next_refresh_at = time.monotonic()
        while not query.awaitTermination(POLL_SECONDS):
            if follow and time.monotonic() >= next_refresh_at and self.result.exists():
                next_refresh_at = (
                    time.monotonic() + self.polls_per_refresh * POLL_SECONDS
                )
                with self._writing, workspace(self.spark):
                    self.refresh()
            self.compact()

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Staging computes the batch exactly once and commits its state, even if the tables skip
        # it. It also moves downstream work out of the streaming session, where adaptive query
        # execution (AQE) is disabled.
        with staged(
            self.spark, batch_df, "batch"
        ) as staged_df, self._writing, workspace(self.spark):
            self.apply(staged_df, batch_id + 1)
