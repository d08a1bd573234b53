"""Content download metrics by boundary group and source type."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from muster.functions.logic import decode, total
from muster.functions.text import contains, name_key
from muster.functions.times import truncate_to_day, timestamp_ntz_lit

# download_type code for standard content.
STANDARD_DOWNLOAD_TYPE = 0

# source_type codes.
SOURCE_KINDS = {1: "cloud_dp", 3: "peer_cache", 4: "dp", 5: "branch_cache"}
OFFLOADING_SOURCES = (3, 5)

# role_type code for distribution points, and the resource type of cloud-hosted ones.
DISTRIBUTION_POINT_ROLE = 3
CLOUD_RESOURCE_TYPE = "Windows Azure"

GIGABYTE = 2**30

# HLL sketches with 2^14 registers take at most 16 KB and have a standard error of 0.8%.
SKETCH_PRECISION = 14

VOLUME_KEY = ["download_date", "boundary_group", "source_kind"]


def download_date() -> Column:
    """Return the date on which a download started."""
    return F.col("started_at").cast("date").alias("download_date")


def filter_standard_downloads(downloads: DataFrame) -> DataFrame:
    """Filter to standard content downloads with a non-null boundary group."""
    return downloads.where(
        (F.col("download_type") == STANDARD_DOWNLOAD_TYPE)
        & F.col("boundary_group").isNotNull()
    )


def _in_last_days(run_time: datetime, days: int) -> Column:
    """Check whether a download started in the last ``days`` full days, including both midnights."""
    today = truncate_to_day(run_time)
    return F.col("started_at").between(
        timestamp_ntz_lit(today - timedelta(days=days)), timestamp_ntz_lit(today)
    )


def _sum_bytes_by_source() -> dict[str, Column]:
    bytes_by_source = {
        f"{kind}_bytes": total("byte_count", F.col("source_type") == source_type)
        for source_type, kind in SOURCE_KINDS.items()
    }
    return {"total_bytes": total("byte_count"), **bytes_by_source}


def download_volume(
    downloads: DataFrame, run_time: datetime, days: int = 7
) -> DataFrame:
    """Return one row with recent download volume by source type, in whole gigabytes.

    Excludes server boundary groups and groups whose total byte count is not positive.
    """
    return (
        filter_standard_downloads(downloads)
        .where(_in_last_days(run_time, days) & ~contains("boundary_group", "servers"))
        .groupBy("boundary_group")
        .agg(*(expr.alias(name) for name, expr in _sum_bytes_by_source().items()))
        .where(F.col("total_bytes") > 0)
        .agg(
            *(
                F.call_function("div", total(f"{kind}_bytes"), F.lit(GIGABYTE)).alias(
                    f"{kind}_gb"
                )
                for kind in sorted(SOURCE_KINDS.values())
            )
        )
    )


def build_boundary_group_profile(
    downloads: DataFrame,
    devices: DataFrame,
    site_systems: DataFrame,
    run_time: datetime,
    days: int = 7,
) -> DataFrame:
    """Summarize recent bytes by source, downloading super-peers and distribution points.

    Returns one row per boundary group found in ``downloads`` or ``site_systems``, even if it has
    no recent traffic.
    """
    byte_aggs = _sum_bytes_by_source()
    super_peers = devices.where("is_super_peer").select(
        "device_id", F.lit(1).alias("peer_clients")
    )
    traffic = (
        filter_standard_downloads(downloads)
        .where(_in_last_days(run_time, days))
        .groupBy("boundary_group", "device_id")
        .agg(*(expr.alias(name) for name, expr in byte_aggs.items()))
        .join(super_peers, "device_id", "left")
    )
    is_distribution_point = F.col("role.role_type") == DISTRIBUTION_POINT_ROLE
    is_cloud = name_key("role.resource_type") == CLOUD_RESOURCE_TYPE.lower()
    servers = (
        site_systems.withColumn("boundary_group", F.explode("boundary_groups"))
        .withColumn("role", F.explode_outer("site_roles"))
        .select(
            "boundary_group",
            (is_distribution_point & is_cloud).cast("int").alias("cloud_dps"),
            (is_distribution_point & ~is_cloud).cast("int").alias("dps"),
        )
    )
    return (
        traffic.unionByName(servers, allowMissingColumns=True)
        .unionByName(downloads.select("boundary_group"), allowMissingColumns=True)
        .where(F.col("boundary_group").isNotNull())
        .groupBy("boundary_group")
        .agg(
            *(
                total(name).alias(name)
                for name in [*byte_aggs, "peer_clients", "cloud_dps", "dps"]
            )
        )
    )


def aggregate_daily_volume(downloads: DataFrame) -> DataFrame:
    """Aggregate row counts and bytes by date, boundary group and source type.

    Supports both batch and streaming DataFrames.
    """
    source_kind = decode(F.col("source_type"), SOURCE_KINDS, "other").alias(
        "source_kind"
    )
    return (
        filter_standard_downloads(downloads)
        .where(F.col("started_at").isNotNull())
        .groupBy(download_date(), "boundary_group", source_kind)
        .agg(F.count("*").alias("n_rows"), total("byte_count").alias("total_bytes"))
    )


def daily_demand(downloads: DataFrame) -> DataFrame:
    """Sum total and cache-offloaded bytes per boundary group and day.

    Only downloads with a positive byte count are included.
    """
    is_offloaded = F.col("source_type").isin(*OFFLOADING_SOURCES)
    return (
        filter_standard_downloads(downloads)
        .where((F.col("byte_count") > 0) & F.col("started_at").isNotNull())
        .groupBy("boundary_group", download_date())
        .agg(
            F.sum("byte_count").alias("total_bytes"),
            total("byte_count", is_offloaded).alias("offloaded_bytes"),
        )
    )


def compute_content_offload_trend(downloads: DataFrame) -> DataFrame:
    """Return daily demand with the rolling seven-day byte total and offload share."""
    rolling_window = Window.partitionBy("boundary_group").orderBy(
        F.unix_date("download_date")
    )
    rolling_window = rolling_window.rangeBetween(-6, Window.currentRow)
    week_bytes = F.sum("total_bytes").over(rolling_window)
    return daily_demand(downloads).withColumns(
        {
            "week_bytes": week_bytes,
            "week_offload_share": F.sum("offloaded_bytes").over(rolling_window)
            / week_bytes,
        }
    )


def build_daily_device_sketches(downloads: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of downloading devices per boundary group and day."""
    return (
        downloads.dropna(subset=["device_id", "started_at", "boundary_group"])
        .groupBy("boundary_group", download_date())
        .agg(F.hll_sketch_agg("device_id", SKETCH_PRECISION).alias("devices"))
    )


def estimate_active_clients(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct devices per boundary group and week, per group, per week and overall."""
    day = F.col("download_date")
    grain = decode(
        F.grouping_id(), {0: "group_week", 1: "group", 2: "week", 3: "total"}
    )
    return (
        daily_sketches.withColumn("week_start", F.date_sub(day, F.weekday(day)))
        .cube("boundary_group", "week_start")
        .agg(
            grain.alias("grain"),
            F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("approx_devices"),
        )
        .select("grain", "boundary_group", "week_start", "approx_devices")
    )
