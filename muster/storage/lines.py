"""Text file storage for metric lines."""

from pyspark.sql import SparkSession

from muster.storage.tables import StoredTable


def open_line_table(spark: SparkSession, path: str) -> StoredTable:
    """Open a table of ``(family, line)`` rows, stored as text files partitioned by family."""
    return StoredTable(spark, path, partition_by=["family"], file_format="text")
