"""Backup agent inventory reports and jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from muster.functions.times import timestamp_ntz_lit
from muster.operators import backup
from muster.plans import site
from muster.sources.export import Export
from muster.sources.option_files import read_option_files
from muster.storage.scratch import new_scratch_path
from muster.storage.tables import StoredTable


def backup_inventory_publish(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    run_time: datetime = site.EXPORT_TIME,
    option_folder: str | None = None,
) -> DataFrame:
    """Publish the backup server and port configured in each of the fleet's option files.

    Args:
        output: Path of the inventory table, which is fully overwritten.
        option_folder: Directory to read option files from instead of the export, with one
            subdirectory per host.
    """
    devices = Export(spark, source).devices
    if option_folder is None:
        option_files = backup.collected_files(devices)
    else:
        option_files = read_option_files(spark, option_folder, devices)
    inventory = backup.backup_inventory(option_files).withColumn(
        "published_at", timestamp_ntz_lit(run_time)
    )
    table = StoredTable(spark, output or new_scratch_path(spark, "backup-inventory"))
    return table.replace(inventory)


def inventory_freshness(
    spark: SparkSession, source: str, *, run_time: datetime = site.EXPORT_TIME
) -> DataFrame:
    """Report whether each device's option files were collected in the last two days."""
    return backup.inventory_freshness(Export(spark, source).devices, run_time)


def backup_server_load(spark: SparkSession, source: str) -> DataFrame:
    """Count the hosts per backup server and port, and how many of them use multiple servers."""
    option_files = backup.collected_files(Export(spark, source).devices)
    return backup.backup_server_load(backup.backup_inventory(option_files))
