"""Required-update backlog metrics by update, VM host, user group and day."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from muster.functions.logic import null_as_false, total
from muster.functions.text import name_key
from muster.functions.times import HOUR, MICROSECOND, elapsed, timestamp_ntz_lit
from muster.functions.update_codes import (
    CRITICAL,
    is_installed,
    is_required,
    severity_label,
)
from muster.operators.catalog import filter_by_severity, with_state_flags
from muster.operators.changes import UPDATE_KEY
from muster.operators.users import active_device_names, normalized_group_names
from muster.scaling.joins import broadcast_if_small, skew_join

LATENCY_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def _select_updates_with_severity(catalog: DataFrame, *columns: str) -> DataFrame:
    return catalog.select(
        F.col("item_id").alias("update_id"), *columns, severity_label()
    )


def compute_update_exposure(
    update_status: DataFrame, catalog: DataFrame, code_names: DataFrame
) -> DataFrame:
    """Count devices where each update is required, failed or installed, ranked within severity.

    If a device reports an update as both required and installed, required takes precedence.
    """
    device_updates = (
        with_state_flags(
            update_status.where(is_required() | is_installed()), code_names
        )
        .groupBy(*UPDATE_KEY)
        .agg(
            F.bool_or(is_required()).alias("requires"),
            F.bool_or(is_required() & F.col("is_failure")).alias("failed"),
        )
    )
    counts = device_updates.groupBy("update_id").agg(
        F.count_if("requires").alias("n_required"),
        F.count_if("failed").alias("n_failed"),
        F.count_if(~F.col("requires")).alias("n_installed"),
    )
    n_reporting = F.col("n_installed") + F.col("n_required")
    rank_window = Window.partitionBy("severity_label").orderBy(
        F.desc("n_required"), "update_id"
    )
    return (
        _select_updates_with_severity(
            catalog.where(F.col("item_kind") == "update"), "title"
        )
        .join(counts, "update_id", "left")
        .fillna(0, ["n_required", "n_failed", "n_installed"])
        .withColumn("installed_share", F.try_divide("n_installed", n_reporting))
        .withColumn("place", F.row_number().over(rank_window))
    )


def compute_vm_host_exposure(
    devices: DataFrame,
    update_status: DataFrame,
    catalog: DataFrame,
    code_names: DataFrame,
) -> DataFrame:
    """Count guests and their required updates per VM host.

    Also counts guests missing a critical update and guests with a pending restart.
    """
    severities = catalog.select(F.col("item_id").alias("update_id"), "severity")
    backlog = (
        with_state_flags(update_status.where(is_required()), code_names)
        .join(broadcast_if_small(severities), "update_id", "left")
        .groupBy("device_id")
        .agg(
            F.count_distinct("update_id").alias("n_required"),
            F.bool_or(F.col("severity") == CRITICAL).alias("lacks_critical"),
            F.bool_or("awaits_restart").alias("awaits_restart"),
        )
    )
    return (
        devices.select("device_id", name_key("vm_host").alias("vm_host"))
        .where(F.col("vm_host") != "")
        .join(backlog, "device_id", "left")
        .groupBy("vm_host")
        .agg(
            F.count("*").alias("n_guests"),
            total("n_required").alias("n_required"),
            F.count_if("lacks_critical").alias("n_critical_guests"),
            F.count_if("awaits_restart").alias("n_restart_guests"),
        )
    )


def compute_user_group_exposure(
    users: DataFrame, devices: DataFrame, update_status: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Count accounts and devices per user group, both in total and missing a critical update.

    Accounts are joined to devices on device name. Devices are pre-aggregated by name to avoid a
    many-to-many join when multiple accounts and devices share a name.
    """
    exposed = filter_by_severity(update_status.where(is_required()), catalog, CRITICAL)
    exposed = (
        exposed.select("device_id").distinct().withColumn("is_exposed", F.lit(True))
    )
    name_counts = (
        devices.join(exposed, "device_id", "left")
        .groupBy(name_key("device_name").alias("name"))
        .agg(F.count("*").alias("n_devices"), F.count("is_exposed").alias("n_exposed"))
    )
    user_devices = users.select(
        "account_id",
        normalized_group_names().alias("groups"),
        F.explode(active_device_names()).alias("name"),
    )
    joined = skew_join(user_devices, name_counts, ["name"]).withColumn(
        "user_group", F.explode("groups")
    )

    # Explode each joined row into a device-name row and an account row. Both are deduplicated in
    # a single shuffle, whose key distributes even the largest group across all tasks.
    is_device_row = F.col("is_about_name")
    exposed_account = F.when(
        ~is_device_row & (F.col("n_exposed") > 0), F.col("account_id")
    )
    exposure_rows = (
        joined.withColumn("is_about_name", F.explode(F.lit([True, False])))
        .select(
            "user_group",
            *(
                F.when(is_device_row, F.col(name)).alias(name)
                for name in name_counts.columns
            ),
            exposed_account.alias("exposed_account"),
        )
        .distinct()
    )
    accounts = users.select(
        F.explode(normalized_group_names()).alias("user_group"), "account_id"
    )
    return (
        exposure_rows.unionByName(accounts, allowMissingColumns=True)
        .groupBy("user_group")
        .agg(
            F.count("account_id").alias("n_accounts"),
            total("n_devices").alias("n_devices"),
            total("n_exposed").alias("n_exposed_devices"),
            F.count("exposed_account").alias("n_exposed_accounts"),
        )
    )


def compute_required_updates_trend(
    update_status: DataFrame,
    update_changes: DataFrame,
    catalog: DataFrame,
    as_of_times: Sequence[datetime],
) -> DataFrame:
    """Count required device-update pairs and affected devices by severity as of each timestamp.

    Each timestamp is a column until the final unpivot, so rows are not shuffled once per timestamp.
    """
    severity_labels = broadcast_if_small(_select_updates_with_severity(catalog))
    as_of_by_column = {f"at_{index}": as_of for index, as_of in enumerate(as_of_times)}
    change_state = F.struct(
        "changed_at",
        "seq",
        null_as_false(is_required() & ~F.col("is_deleted")).alias("requires"),
    )
    latest_changes = update_changes.groupBy(*UPDATE_KEY).agg(
        *(
            F.max(
                F.when(F.col("changed_at") <= timestamp_ntz_lit(as_of), change_state)
            )["requires"].alias(name)
            for name, as_of in as_of_by_column.items()
        )
    )
    snapshot = update_status.where(is_required()).select(*UPDATE_KEY).distinct()
    counts_per_device = (
        snapshot.withColumn("at_export", F.lit(True))
        .join(latest_changes, UPDATE_KEY, "full")
        .join(severity_labels, "update_id")
        .groupBy("device_id", "severity_label")
        .agg(
            *(
                F.count_if(F.coalesce(name, "at_export")).alias(name)
                for name in as_of_by_column
            )
        )
    )
    backlog = F.array(
        *(
            F.struct(
                timestamp_ntz_lit(as_of).alias("as_of"), F.col(name).alias("n_pairs")
            )
            for name, as_of in as_of_by_column.items()
        )
    )
    return (
        counts_per_device.select("severity_label", F.inline(backlog))
        .where(F.col("n_pairs") > 0)
        .groupBy("as_of", "severity_label")
        .agg(F.sum("n_pairs").alias("n_pairs"), F.count("*").alias("n_devices"))
    )


def estimate_patch_latency(
    update_status: DataFrame, catalog: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Estimate quantiles of the hours from release to first installation.

    Returns one row per collection and severity, merged from per-task quantile sketches.
    """
    latency_hours = elapsed(F.col("created_at"), F.col("installed_at")) / (
        HOUR / MICROSECOND
    )
    installs = (
        update_status.where(is_installed())
        .groupBy(*UPDATE_KEY)
        .agg(F.min("changed_at").alias("installed_at"))
        .join(
            broadcast_if_small(_select_updates_with_severity(catalog, "created_at")),
            "update_id",
        )
        .where(F.col("installed_at") >= F.col("created_at"))
        .select("device_id", "severity_label", latency_hours.alias("hours"))
    )
    quantiles = F.percentile_approx(
        "hours", list(LATENCY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        installs.join(memberships, "device_id")
        .groupBy("collection_id", "severity_label")
        .agg(
            F.count("*").alias("n_installs"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(LATENCY_QUANTILES)
            ),
        )
    )
