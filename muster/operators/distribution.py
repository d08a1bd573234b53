"""Package status on distribution points and the impact of distribution failures."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from muster.functions.logic import first_match, total
from muster.functions.text import contains
from muster.operators.downloads import filter_standard_downloads
from muster.scaling.joins import skew_join

OK = "OK"
IN_PROGRESS = "In Progress"
ERROR = "Error"

# package_state codes; any other state is treated as in progress.
INSTALLED_STATE = 0
FAILED_STATES = (3, 6)

# Packages of this type are excluded from all metrics.
EXCLUDED_PACKAGE_TYPE = 4

# Reports exclude servers whose path contains any of these substrings.
EXCLUDED_SERVER_SUBSTRINGS = ("role00", "bdp00")

# Start position (1-based) of the host name in a server path.
HOST_NAME_START = 13


def _explode_packages(site_systems: DataFrame) -> DataFrame:
    exploded = site_systems.withColumn("package", F.explode("packages"))
    return exploded.select("server_path", "boundary_groups", "package.*").where(
        F.col("package_type") != EXCLUDED_PACKAGE_TYPE
    )


def _extract_dp_name() -> Column:
    length = F.instr("server_path", ".") - HOST_NAME_START
    return F.when(
        length >= 0, F.upper(F.substring("server_path", HOST_NAME_START, length))
    )


def count_packages_by_state(
    site_systems: DataFrame, hidden_marks: Sequence[str] = EXCLUDED_SERVER_SUBSTRINGS
) -> DataFrame:
    """Count packages, returning one row per server and package state."""
    for substring in hidden_marks:
        site_systems = site_systems.where(~contains("server_path", substring))
    state = F.col("package_state")
    status = first_match(
        [
            (state == INSTALLED_STATE, OK),
            (state.isin(*FAILED_STATES), ERROR),
            (state.isNotNull(), IN_PROGRESS),
        ]
    )
    status_by_column = {
        "installed": OK,
        "not_installed": IN_PROGRESS,
        "n_errors": ERROR,
    }
    return (
        _explode_packages(site_systems)
        .groupBy("server_path", "package_state")
        .agg(F.count("*").alias("targeted"))
        .select(
            "server_path",
            _extract_dp_name().alias("dp_name"),
            "package_state",
            status.alias("status"),
            "targeted",
            *(
                F.when(status == target_status, F.col("targeted"))
                .otherwise(0)
                .alias(name)
                for name, target_status in status_by_column.items()
            ),
        )
    )


def distribution_breakdown(
    package_counts: DataFrame, failing_only: bool = False
) -> DataFrame:
    """Aggregate distribution point rows and pending and failed packages by status.

    ``n_points`` counts only rows with a ``dp_name``; the package totals include all servers.
    """
    if failing_only:
        package_counts = package_counts.where(~F.col("status").eqNullSafe(OK))
    return package_counts.groupBy("status").agg(
        F.count("dp_name").alias("n_points"),
        F.sum("not_installed").alias("not_installed"),
        F.sum("n_errors").alias("n_errors"),
    )


def distribution_totals(site_systems: DataFrame) -> DataFrame:
    """Return one row of totals across all servers, including those normally excluded.

    Package totals are null if there are no packages.
    """
    status_by_column = {"dp_ok": OK, "dp_in_progress": IN_PROGRESS, "dp_error": ERROR}
    return count_packages_by_state(site_systems, hidden_marks=()).agg(
        F.sum("not_installed").alias("pkg_not_installed"),
        F.sum("n_errors").alias("pkg_error"),
        *(
            F.count(F.when(F.col("status") == status, F.col("dp_name"))).alias(name)
            for name, status in status_by_column.items()
        ),
    )


def failing_content_demand(site_systems: DataFrame, downloads: DataFrame) -> DataFrame:
    """Aggregate downloads of each server's failed packages across its boundary groups."""
    failure_key = ["server_path", "package_id"]
    join_keys = ["boundary_group", "package_id"]
    failures = (
        _explode_packages(site_systems)
        .where(
            F.col("package_state").isin(*FAILED_STATES)
            & F.col("package_id").isNotNull()
        )
        .select(
            *failure_key, F.explode_outer("boundary_groups").alias("boundary_group")
        )
        .distinct()
    )
    failed_packages = failures.select(*join_keys).distinct()
    device_demand = (
        skew_join(
            filter_standard_downloads(downloads),
            failed_packages,
            join_keys,
            "left_semi",
        )
        .groupBy(*join_keys, "device_id")
        .agg(
            total("byte_count", F.col("byte_count") > 0).alias("demand_bytes"),
            F.max("started_at").alias("last_started_at"),
        )
    )
    # Pre-aggregate devices that downloaded the package in only one boundary group; otherwise the
    # join would fan out a large group's devices once per server. Roaming devices keep their ID
    # for the distinct count after the join.
    device_id = F.col("device_id")
    is_roaming = F.count("*").over(Window.partitionBy("package_id", "device_id")) > 1
    agg_exprs = [
        total("demand_bytes").alias("demand_bytes"),
        F.max("last_started_at").alias("last_started_at"),
    ]
    demand = (
        device_demand.withColumn("roamer", F.when(is_roaming, device_id))
        .groupBy(*join_keys, "roamer")
        .agg(
            F.count(F.when(F.col("roamer").isNull(), device_id)).alias("n_settled"),
            *agg_exprs,
        )
    )
    return (
        failures.join(demand, join_keys, "left")
        .groupBy(*failure_key)
        .agg(
            (total("n_settled") + F.count_distinct("roamer")).alias("n_devices"),
            *agg_exprs,
        )
    )
