"""Backup agent inventory, parsed from the agents' option files."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from muster.functions.logic import null_as_false
from muster.functions.text import contains
from muster.functions.times import timestamp_ntz_lit

# The backup agent's option files, and the options that identify its server.
OPTION_FILE_NAMES = ("dsm.opt", "dsm_m.opt", "dsm_y.opt")
PORT_OPTION = "TCPPORT"
ADDRESS_OPTION = "TCPSERVERADDR"


def is_option_file(file_path: Column) -> Column:
    """Check whether a Windows path ends in a known option file name, ignoring case."""
    return F.lower(F.substring_index(file_path, "\\", -1)).isin(*OPTION_FILE_NAMES)


def _option_value(option: str) -> Column:
    """Return the last token of the first ``body`` line containing the option, even in a comment."""
    matching_lines = F.filter(
        F.split("body", "[\r\n]"), lambda line: contains(line, option)
    )
    first_line = F.trim(F.translate(F.get(matching_lines, 0), "\t", " "))
    return F.substring_index(first_line, " ", -1)


def collected_files(devices: DataFrame) -> DataFrame:
    """Explode ``option_files`` into one row per device and collected file."""
    return devices.select("device_id", "device_name", F.inline("option_files"))


def backup_inventory(files: DataFrame) -> DataFrame:
    """Parse the port and server address from each option file. Missing options are null."""
    return files.where(is_option_file(F.col("file_path"))).select(
        "device_id",
        "device_name",
        "file_path",
        _option_value(PORT_OPTION).alias("tcp_port"),
        _option_value(ADDRESS_OPTION).alias("server_address"),
    )


def backup_server_load(inventory: DataFrame) -> DataFrame:
    """Count the files and hosts per server and port, and the hosts that also use another server."""
    address = F.col("server_address")
    host_window = Window.partitionBy("device_id")
    has_multiple_servers = F.min(address).over(host_window) != F.max(address).over(
        host_window
    )
    return (
        inventory.select(
            "device_id", F.lower(address).alias("server_address"), "tcp_port"
        )
        .withColumn("is_split", has_multiple_servers)
        .where(address.isNotNull())
        .groupBy("server_address", "tcp_port")
        .agg(
            F.count("*").alias("n_files"),
            F.count_distinct("device_id").alias("n_hosts"),
            F.count_distinct(F.when(F.col("is_split"), F.col("device_id"))).alias(
                "n_split_hosts"
            ),
        )
    )


def inventory_freshness(
    devices: DataFrame, run_time: datetime, max_age: timedelta = timedelta(hours=48)
) -> DataFrame:
    """Flag each device as fresh if its oldest option file was collected within ``max_age``."""
    option_files = F.filter(
        "option_files", lambda file: is_option_file(file["file_path"])
    )
    return devices.select(
        "device_id",
        "device_name",
        F.array_min(option_files["collected_at"]).alias("oldest_at"),
    ).withColumn(
        "is_fresh",
        null_as_false(F.col("oldest_at") > timestamp_ntz_lit(run_time - max_age)),
    )
