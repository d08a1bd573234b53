"""Reader for a directory of backup option files collected from the fleet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.functions.text import name_key
from muster.scaling.joins import skew_join
from muster.storage.files import SharedPath


def read_option_files(
    spark: SparkSession, input_dir: str, devices: DataFrame
) -> DataFrame:
    """Read ``<input_dir>/<host name>/.../*.opt`` into the export's schema for option files.

    ``file_path`` is relative to the host directory and uses backslashes. Each file yields one row
    per device matching the host name, or one row with a null ``device_id`` if none matches.
    Invalid UTF-8 bytes are replaced so that a corrupt file does not fail the read.
    """
    files = spark.read.load(
        input_dir,
        format="binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.[oO][pP][tT]",
    )
    root = SharedPath(spark, input_dir).qualified()
    path_parts = F.split(F.substr("path", F.lit(len(root) + 2)), "/", limit=2)
    option_files = files.select(
        F.get(path_parts, 0).alias("host"),
        F.translate(F.get(path_parts, 1), "/", "\\").alias("file_path"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("body"),
        F.col("modificationTime").cast("timestamp_ntz").alias("collected_at"),
    )
    device_lookup = devices.select(
        "device_id", "device_name", name_key("device_name").alias("name")
    )
    keyed_files = option_files.withColumn("name", name_key("host"))
    return skew_join(keyed_files, device_lookup, ["name"], "left").select(
        "device_id",
        F.coalesce("device_name", "host").alias("device_name"),
        "file_path",
        "body",
        "collected_at",
    )
