"""Format aggregates as metric lines for the monitoring dashboards.

Each metric family is a DataFrame of ``(family, line)``.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muster.functions.line_format import (
    field,
    line,
    series,
    replace_spaces_with_underscores,
)
from muster.functions.logic import total
from muster.operators import census, clients, compliance, distribution, downloads
from muster.operators.scoping import join_member_devices, with_device_class

# Measurement name and field-to-column mapping for each single-row metric family.
CONNECTIVITY_LINE = (
    "Clients",
    {
        "CMG_Updates_Scan": "gateway_scans",
        "CMG_Clients": "gateway_clients",
        "MP_Clients": "intranet_clients",
    },
)
DISTRIBUTION_LINE = (
    "DistributionPoints",
    {
        "DP_OK": "dp_ok",
        "PKG_Not_Installed": "pkg_not_installed",
        "PKG_Error": "pkg_error",
        "DP_In_Progress": "dp_in_progress",
        "DP_Error": "dp_error",
    },
)
DOWNLOAD_LINE = (
    "Content_WKS",
    {
        "BranchCache": "branch_cache_gb",
        "CloudDP": "cloud_dp_gb",
        "DP": "dp_gb",
        "PeerCache": "peer_cache_gb",
    },
)


def with_metric_line(
    df: DataFrame,
    measurement: str,
    fields: Mapping[str, str],
    tags: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a ``line`` column, dropping rows whose field values are all null.

    ``fields`` and ``tags`` map field and tag names to their source columns.
    """
    field_exprs = (field(F.lit(name), column) for name, column in fields.items())
    return df.dropna(how="all", subset=list(fields.values())).withColumn(
        "line", line(series(F.lit(measurement), tags), *field_exprs)
    )


def _label_metric_family(name: str, lines: DataFrame) -> DataFrame:
    return lines.select(F.lit(name).alias("family"), "line")


def _build_count_lines(
    df: DataFrame, series_key: Column, field_name: Column, count_col: str
) -> DataFrame:
    """Sum counts into one line per series and field, since the metric store keeps one value each."""
    return (
        df.groupBy(series_key.alias("series"), field_name.alias("field"))
        .agg(F.sum(count_col).alias("n"))
        .where(F.col("series").isNotNull())
        .select(line(F.col("series"), field(F.col("field"), "n")).alias("line"))
    )


def _prefix_tag_value(value: Column | str) -> Column:
    """Prefix a tag value with an underscore so it is never empty or parsed as a number."""
    return F.concat_ws("", F.lit("_"), value)


def version_series_key() -> Column:
    """Build the series key for counts by ``device_class`` and ``client_version``."""
    return series(F.col("device_class"), {"ClientVersion": "client_version"})


def os_series_key() -> Column:
    """Build the series key for counts by ``os_type``, ``os`` and ``os_version``."""
    tags = {
        "OS": _prefix_tag_value(replace_spaces_with_underscores("os")),
        "OSVersion": _prefix_tag_value("os_version"),
    }
    return series(F.concat("os_type", F.lit("Versions")), tags)


def device_lines(
    devices: DataFrame,
    memberships: DataFrame,
    device_classes: Mapping[str, str],
    run_time: datetime,
) -> DataFrame:
    """Build metric lines for connectivity, agent versions and operating systems.

    ``device_classes`` maps each device class, such as ``Servers``, to its collection ID.
    """
    version_counts = with_device_class(
        clients.client_versions(join_member_devices(devices, memberships)),
        device_classes,
    )
    return _union_device_metric_families(
        clients.connectivity(devices, run_time),
        _build_count_lines(version_counts, version_series_key(), F.lit("Count"), "n"),
        _build_count_lines(
            census.os_census(devices), os_series_key(), F.lit("Count"), "n"
        ),
    )


def build_live_device_lines(totals: DataFrame, recent_scans: DataFrame) -> DataFrame:
    """Build the same lines as :func:`device_lines` from the running counts of ``live_counts``."""

    def build_family_lines(family: str, count_col: str) -> DataFrame:
        metrics = totals.where((F.col("family") == family) & (F.col("n_devices") > 0))
        return metrics.select(
            line(F.col("figure"), field(F.lit("Count"), count_col)).alias("line")
        )

    metrics = totals.where(F.col("family") == "connectivity").select(
        "figure", "n_names"
    )
    metrics = metrics.union(recent_scans.select(F.lit("gateway_scans"), "change"))
    _, fields = CONNECTIVITY_LINE
    sum_exprs = (
        total("n_names", F.col("figure") == name).alias(name)
        for name in fields.values()
    )
    return _union_device_metric_families(
        metrics.agg(*sum_exprs),
        build_family_lines("client_versions", "n_devices"),
        build_family_lines("os_census", "n_names"),
    )


def _union_device_metric_families(
    connectivity: DataFrame, version_lines: DataFrame, os_lines: DataFrame
) -> DataFrame:
    return (
        _label_metric_family(
            "connectivity", with_metric_line(connectivity, *CONNECTIVITY_LINE)
        )
        .unionByName(_label_metric_family("client_versions", version_lines))
        .unionByName(_label_metric_family("os_census", os_lines))
    )


def content_lines(
    site_systems: DataFrame, download_log: DataFrame, run_time: datetime
) -> DataFrame:
    """Build metric lines for distribution points and download volume."""
    distribution_lines = with_metric_line(
        distribution.distribution_totals(site_systems), *DISTRIBUTION_LINE
    )
    volume_lines = with_metric_line(
        downloads.download_volume(download_log, run_time), *DOWNLOAD_LINE
    )
    return _label_metric_family("distribution_totals", distribution_lines).unionByName(
        _label_metric_family("download_volume", volume_lines)
    )


def build_update_metric_lines(
    snapshot: DataFrame, devices: DataFrame, memberships: DataFrame, settings: DataFrame
) -> DataFrame:
    """Build metric lines for compliance by label and for each collection's configured metrics."""
    compliance_status = replace_spaces_with_underscores("compliance")
    label_lines = _build_count_lines(
        compliance.count_by_label(snapshot),
        series(F.col("label")),
        compliance_status,
        "n_rows",
    )
    collection_lines = _build_count_lines(
        compliance.count_by_collection(snapshot, memberships, settings),
        series(F.concat("metric_name", F.lit(".Last"))),
        compliance_status,
        "n_rows",
    )
    signature_tags = {
        "AntivirusSignatureVersion": _prefix_tag_value("signature_version")
    }
    signature_lines = _build_count_lines(
        clients.signature_versions(devices, memberships, settings),
        series(F.concat("metric_name", F.lit(".SCEP")), signature_tags),
        F.lit("Count"),
        "n",
    )
    return (
        _label_metric_family("compliance_counts", label_lines)
        .unionByName(_label_metric_family("compliance_by_collection", collection_lines))
        .unionByName(_label_metric_family("signature_versions", signature_lines))
    )
