"""Connectivity and version metrics for installed client agents."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muster.functions.text import contains, name_key
from muster.functions.times import timestamp_ntz_lit
from muster.operators.scoping import filter_memberships
from muster.scaling.ranking import top_k_per_group

# Substring that identifies an internet gateway by name.
GATEWAY_MARKER = "cmg"

SCAN_WINDOW = timedelta(hours=12)


def is_gateway_scan() -> Column:
    """Check whether a device's last update scan went through the gateway."""
    return contains("scan_location", GATEWAY_MARKER)


def is_recent_scan(run_time: datetime) -> Column:
    """Check whether a device's last update scan falls within ``SCAN_WINDOW``."""
    return F.col("update_scan_at") > timestamp_ntz_lit(run_time - SCAN_WINDOW)


def is_on_gateway() -> Column:
    """Check whether a device is online through the internet gateway."""
    return (
        F.col("is_online")
        & F.col("is_on_internet")
        & contains("access_point", GATEWAY_MARKER)
    )


def is_on_intranet() -> Column:
    """Check whether a device is online and not on the internet."""
    return F.col("is_online") & ~F.col("is_on_internet")


def connectivity(devices: DataFrame, run_time: datetime) -> DataFrame:
    """Return one row counting recent gateway scans and online gateway and intranet clients.

    Clients are deduplicated by device name.
    """
    indicators = devices.select(
        name_key("device_name").alias("name"),
        (is_recent_scan(run_time) & is_gateway_scan()).alias("scanned"),
        is_on_gateway().alias("on_gateway"),
        is_on_intranet().alias("on_intranet"),
    )
    has_name = F.col("name").isNotNull()
    return (
        indicators.where("scanned or on_gateway or on_intranet")
        .groupBy("name")
        .agg(
            F.count_if("scanned").alias("n_scans"),
            F.bool_or("on_gateway").alias("on_gateway"),
            F.bool_or("on_intranet").alias("on_intranet"),
        )
        .agg(
            F.coalesce(F.sum("n_scans"), F.lit(0)).alias("gateway_scans"),
            F.count_if(has_name & F.col("on_gateway")).alias("gateway_clients"),
            F.count_if(has_name & F.col("on_intranet")).alias("intranet_clients"),
        )
    )


def client_versions(members: DataFrame) -> DataFrame:
    """Count installed agents by collection, version and type in ``join_member_devices`` output."""
    return (
        members.where("is_client")
        .groupBy("collection_id", "client_version", "client_type")
        .agg(F.count("*").alias("n"))
    )


def signature_versions(
    devices: DataFrame, memberships: DataFrame, settings: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` antimalware signature versions by count for each enabled collection.

    A final ``Other`` row is always included with the remaining count. A null version counts as 0.
    """
    enabled_collections = settings.where("signatures").select(
        "collection_id", "metric_name"
    )
    counts = (
        devices.where(F.col("antimalware").isNotNull())
        .select("device_id", "antimalware.signature_version")
        .join(filter_memberships(memberships, enabled_collections), "device_id")
        .groupBy("collection_id", "signature_version")
        .agg(F.count("signature_version").alias("n"))
    )
    order = [F.desc("n"), F.asc_nulls_last("signature_version")]
    top_k = top_k_per_group(counts, ["collection_id"], order, k)
    # "Other" is the total minus the top k. The zero ensures empty collections still get a row.
    other_counts = (
        enabled_collections.select("collection_id", F.lit(0).alias("n"))
        .unionByName(counts.select("collection_id", "n"))
        .unionByName(top_k.select("collection_id", (-F.col("n")).alias("n")))
        .groupBy("collection_id")
        .agg(F.sum("n").alias("n"))
        .withColumns({"signature_version": F.lit("Other"), "place": F.lit(k + 1)})
    )
    return enabled_collections.join(
        top_k.unionByName(other_counts), "collection_id"
    ).select("collection_id", "metric_name", "place", "signature_version", "n")
