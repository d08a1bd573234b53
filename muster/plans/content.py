"""Content distribution: distribution point status and download traffic."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from muster.models.demand import forecast_demand
from muster.operators import distribution, downloads
from muster.plans import site
from muster.sources.export import Export
from muster.storage.scratch import materialize, new_scratch_path
from muster.storage.tables import StoredTable
from muster.streaming.downloads import DownloadVolumeStream


def distribution_status(spark: SparkSession, source: str) -> DataFrame:
    """Count packages by distribution point and state."""
    return distribution.count_packages_by_state(Export(spark, source).site_systems)


def distribution_breakdown(
    spark: SparkSession, source: str, *, failing_only: bool = False
) -> DataFrame:
    """Count distribution points and their pending and failed packages by status.

    Args:
        failing_only: Exclude the OK status.
    """
    return distribution.distribution_breakdown(
        distribution_status(spark, source), failing_only
    )


def distribution_totals(spark: SparkSession, source: str) -> DataFrame:
    """Summarize content distribution status in a single row."""
    return distribution.distribution_totals(Export(spark, source).site_systems)


def failing_content_demand(spark: SparkSession, source: str) -> DataFrame:
    """Report demand for each failed package in its server's boundary groups to prioritize fixes."""
    export = Export(spark, source)
    return distribution.failing_content_demand(export.site_systems, export.downloads)


def download_volume(
    spark: SparkSession, source: str, *, run_time: datetime = site.EXPORT_TIME
) -> DataFrame:
    """Sum last week's downloads in gigabytes by source type, excluding server boundary groups."""
    return downloads.download_volume(Export(spark, source).downloads, run_time)


def boundary_group_profile(
    spark: SparkSession, source: str, *, run_time: datetime = site.EXPORT_TIME
) -> DataFrame:
    """Report last week's traffic and the peer and distribution point counts per boundary group."""
    export = Export(spark, source)
    return downloads.build_boundary_group_profile(
        export.downloads, export.devices, export.site_systems, run_time
    )


def content_offload_trend(spark: SparkSession, source: str) -> DataFrame:
    """Report traffic offloaded to peers and branch caches per boundary group and day."""
    return downloads.compute_content_offload_trend(Export(spark, source).downloads)


def approx_active_clients(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Estimate distinct downloading devices per boundary group and week, including totals.

    Args:
        output: Path to the daily sketch table, which can be reused to estimate other periods.
    """
    sketches = downloads.build_daily_device_sketches(Export(spark, source).downloads)
    table = StoredTable(spark, output or new_scratch_path(spark, "device-sketches"))
    return downloads.estimate_active_clients(table.replace(sketches))


def download_demand_forecast(
    spark: SparkSession,
    source: str,
    *,
    run_time: datetime = site.EXPORT_TIME,
    days_back: int = 7,
) -> DataFrame:
    """Forecast one week of daily download bytes per boundary group for capacity planning.

    Args:
        days_back: Days before the run date to start the forecast. Use 7 to backtest against
            actuals, or 0 to forecast the week ahead.
    """
    daily_demand = materialize(
        downloads.daily_demand(Export(spark, source).downloads), "daily-demand"
    )
    return forecast_demand(
        daily_demand, first_day=run_time.date() - timedelta(days=days_back)
    )


def stream_download_volume(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    follow: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Aggregate streamed downloads into daily byte totals per boundary group and source type."""
    job = DownloadVolumeStream(
        spark, output or new_scratch_path(spark, "download-volume")
    )
    return job.run(Export(spark, source).stream("downloads", files_per_batch), follow)
