"""Per-collection settings that enable metrics, from the export or a manually maintained file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muster.functions.logic import null_as_false
from muster.sources.schemas import SchemaMismatchError

# Maps each header in the settings file to its column name.
HEADER_TO_COLUMN = {
    "CollID": "collection_id",
    "CollType": "device_class",
    "FilterName": "metric_name",
    "UpdatesLast": "updates_last",
    "UpdatesOverall": "updates_overall",
    "SCEP": "signatures",
}
FLAG_COLUMNS = ("updates_last", "updates_overall", "signatures")

# Escape quotes by doubling them (RFC 4180), and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _select_raw_settings(collections: DataFrame) -> DataFrame:
    configured_df = collections.where(F.col("metric_config").isNotNull())
    return configured_df.select("collection_id", "metric_config.*").select(
        *HEADER_TO_COLUMN.values()
    )


def _parse_flags(raw_df: DataFrame) -> DataFrame:
    """Parse the flag columns as booleans. Only ``true`` (case-insensitive) enables a flag."""
    return raw_df.withColumns(
        {name: null_as_false(F.lower(name) == "true") for name in FLAG_COLUMNS}
    )


def get_exported_settings(collections: DataFrame) -> DataFrame:
    """Return the settings from the export, one row per configured collection."""
    return _parse_flags(_select_raw_settings(collections))


def write_settings(collections: DataFrame, folder: str) -> None:
    """Write the exported settings to a new folder as a single CSV file for manual editing."""
    settings_df = (
        _select_raw_settings(collections)
        .toDF(*HEADER_TO_COLUMN)
        .coalesce(1)
        .sortWithinPartitions("CollID")
    )
    settings_df.write.csv(folder, quoteAll=True, **_CSV_OPTIONS)


def read_settings(spark: SparkSession, path: str) -> DataFrame:
    """Read a settings file. Fails on an unexpected header or a record with the wrong field count."""
    header = spark.read.csv(path, multiLine=True, **_CSV_OPTIONS).columns
    if header != list(HEADER_TO_COLUMN):
        raise SchemaMismatchError(
            f"{path} has the header {header}, expected {list(HEADER_TO_COLUMN)}"
        )
    schema = ", ".join(f"{name} string" for name in HEADER_TO_COLUMN)
    raw_df = spark.read.csv(
        path,
        schema,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        **_CSV_OPTIONS,
    )
    return _parse_flags(raw_df.withColumnsRenamed(HEADER_TO_COLUMN))
