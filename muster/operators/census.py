"""Operating system classification and device counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muster.functions.logic import decode, first_match
from muster.functions.text import like, name_key

WORKSTATION_10 = "%Workstation 10%"
SERVER_10 = "%Server 10%"

# Maps LIKE patterns for the reported OS name to products. The first match takes precedence.
PRODUCTS = {
    "%Workstation 5.%": "WindowsXP",
    "%Workstation 6.0%": "WindowsVista",
    "%Workstation 6.1%": "Windows7",
    "Windows_7 Entreprise 6.1": "Windows7",
    "Windows Embedded Standard 6.1": "Windows7",
    "%Workstation 6.2%": "Windows8",
    "%Workstation 6.3%": "Windows8_1",
    WORKSTATION_10: "Windows10",
    "%Server 5.%": "WindowsServer2003",
    "%Server 6.0%": "WindowsServer2008",
    "%Server 6.1%": "WindowsServer2008R2",
    "%Server 6.2%": "WindowsServer2012",
    "%Server 6.3%": "WindowsServer2012R2",
    SERVER_10: "WindowsServer2016",
}

# Version 10 servers with a higher build number (dots removed) are classified as Server 2019.
LAST_SERVER_2016_BUILD = 10017763

# Build-to-release mappings for version 10.
WORKSTATION_RELEASES = {
    "10.0.10240": "1507",
    "10.0.10586": "1511",
    "10.0.14393": "1607",
    "10.0.15063": "1703",
    "10.0.16299": "1709",
    "10.0.17134": "1803",
    "10.0.17763": "1809",
    "10.0.18362": "1903",
    "10.0.18363": "1909",
    "10.0.19041": "20H1",
    "10.0.19042": "20H2",
    "10.0.19043": "21H1",
}
SERVER_RELEASES = {
    "10.0.14393": "1607",
    "10.0.16299": "1709",
    "10.0.17134": "1803",
    "10.0.17763": "1809",
}


def os_census(
    devices: DataFrame,
    last_server_2016_build: int = LAST_SERVER_2016_BUILD,
    collapse_equal_counts: bool = False,
) -> DataFrame:
    """Count the devices registered in the directory by operating system and release.

    Distinct device names are counted per reported OS name and build first, so classification
    runs only on the small aggregated result.

    Args:
        devices: The device table.
        last_server_2016_build: See :data:`LAST_SERVER_2016_BUILD`.
        collapse_equal_counts: Deduplicate groups with the same product, build and count.
            This undercounts; use it only to reconcile with reports computed the same way.
    """
    build_counts = (
        devices.where(F.col("directory_os").isNotNull())
        .groupBy("os_name", "os_build")
        .agg(F.count_distinct(name_key("device_name")).alias("n"))
    )
    groups = classify_os(build_counts, last_server_2016_build).drop("os_name")
    if collapse_equal_counts:
        groups = groups.distinct()
    return groups.groupBy("os", "os_version", "os_type").agg(F.sum("n").alias("n"))


def classify_os(
    df: DataFrame, last_server_2016_build: int = LAST_SERVER_2016_BUILD
) -> DataFrame:
    """Derive ``os``, ``os_version`` and ``os_type`` from ``os_name`` and ``os_build``."""
    os_type = first_match(
        [
            (like("os", "WindowsServer%"), "Servers"),
            (like("os", "Windows%"), "Workstations"),
        ],
        default="Unknowns",
    )
    classified = df.withColumns(
        {"os": _os_product(last_server_2016_build), "os_version": _os_release()}
    )
    return classified.withColumn("os_type", os_type)


def _dotless_build() -> Column:
    return F.replace("os_build", F.lit("."))


def _os_product(last_server_2016_build: int) -> Column:
    matched_product = first_match(
        ((like("os_name", pattern), product) for pattern, product in PRODUCTS.items())
    )
    is_newer_build = _dotless_build().try_cast("int") > last_server_2016_build
    return F.when(
        (matched_product == PRODUCTS[SERVER_10]) & is_newer_build, "WindowsServer2019"
    ).otherwise(F.coalesce(matched_product, "os_name"))


def _os_release() -> Column:
    def lookup_release(releases: dict[str, str]) -> Column:
        release_by_build = {
            build.replace(".", ""): release for build, release in releases.items()
        }
        return decode(_dotless_build(), release_by_build)

    matched_release = first_match(
        [
            (like("os_name", WORKSTATION_10), lookup_release(WORKSTATION_RELEASES)),
            (like("os_name", SERVER_10), lookup_release(SERVER_RELEASES)),
        ]
    )
    return F.coalesce(matched_release, F.lit("N/A"))
