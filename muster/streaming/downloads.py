"""Streaming aggregation of content downloads."""

from pyspark.sql import DataFrame, SparkSession

from muster.operators import downloads
from muster.storage.tables import KeyedTable
from muster.streaming.base import StreamJob


class DownloadVolumeStream(StreamJob):
    """Maintains row counts and byte totals per day, location and source type."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.result = KeyedTable(spark, f"{folder}/volume", downloads.VOLUME_KEY)

    def transform(self, source: DataFrame) -> DataFrame:
        return downloads.aggregate_daily_volume(source)

    def apply(self, batch: DataFrame, step: int) -> None:
        self.result.upsert(batch, step)
