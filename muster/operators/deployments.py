"""Application deployment status reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from muster.functions.logic import decode
from muster.functions.text import name_key
from muster.operators.localization import localize, get_translations
from muster.scaling.joins import broadcast_if_small
from muster.scaling.ranking import top_k_per_group
from muster.scaling.sorting import deduplicate_and_sort

# status_type codes and their labels.
STATUS_UNKNOWN = 4
STATUS_ERROR = 5
STATUS_NAMES = {
    1: "Compliant",
    2: "In_Progress",
    3: "Requirements_Not_Met",
    STATUS_UNKNOWN: "Unknown",
    STATUS_ERROR: "Error",
}

# Codes assigned to rows from the "unknown" feed (non-reporting machines), which has no codes.
UNKNOWN_FEED_CODES = {
    "info_code": 0,
    "status_type": STATUS_UNKNOWN,
    "enforcement_state": 4000,
}

# Topic ID for enforcement states in the code lookup table.
ENFORCEMENT_TOPIC = 1702

REPORT_ORDER = [
    "assignment_id",
    "status_type",
    "enforcement_state",
    "error_code",
    "machine_name",
]


def deployment_catalog(
    collections: DataFrame,
    application: str | None = None,
    collection_id: str | None = None,
    assignment_id: str | None = None,
) -> DataFrame:
    """Return application-to-collection assignments, each with its highest policy ID.

    The optional filters are applied last, so they do not affect which policy is selected.
    """
    catalog = (
        collections.select("collection_id", "collection_name", F.inline("deployments"))
        .where(F.col("assignment_id").isNotNull())
        .withColumn(
            "policy_id", F.max("policy_id").over(Window.partitionBy("assignment_id"))
        )
        .select(
            "application",
            "collection_id",
            "collection_name",
            "assignment_id",
            "policy_id",
        )
        .distinct()
    )
    if application is not None:
        catalog = catalog.where(F.col("application") == application)
    if collection_id is not None:
        catalog = catalog.where(F.col("collection_id") == collection_id)
    if assignment_id is not None:
        catalog = catalog.where(F.col("assignment_id") == assignment_id)
    return catalog


def current_reports(app_assets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return consistent status reports for the catalog's current policies from all four feeds.

    Errors are included only if they come from the error feed and have an error code.
    """
    feed = F.col("feed")
    status_type = F.col("status_type")
    is_consistent = status_type == F.col("app_status_type")
    is_progress = feed.isin("general", "unmet") & (status_type != STATUS_ERROR)
    is_error = (
        (feed == "error")
        & (status_type == STATUS_ERROR)
        & F.col("error_code").isNotNull()
    )
    is_unknown_feed = feed == "unknown"
    code_columns = {
        name: F.when(is_unknown_feed, code).otherwise(F.col(name))
        for name, code in UNKNOWN_FEED_CODES.items()
    }
    policies = broadcast_if_small(catalog.select("assignment_id", "policy_id"))
    return (
        app_assets.where(is_unknown_feed | (is_consistent & (is_progress | is_error)))
        .join(policies, ["assignment_id", "policy_id"], "left_semi")
        .withColumns(code_columns)
        .select(
            "device_id",
            "assignment_id",
            name_key("machine_name").alias("machine_name"),
            "info_code",
            "status_type",
            decode(status_type, STATUS_NAMES).alias("status"),
            "enforcement_state",
            F.when(feed == "error", F.col("error_code")).alias("error_code"),
            "changes_persisted",
        )
    )


def _with_device_column(
    reports: DataFrame, devices: DataFrame, column: str
) -> DataFrame:
    # Both sides come directly from a shuffle, so AQE can split partitions skewed by cloned devices.
    return reports.join(devices.select("device_id", column), "device_id", "left")


def deployment_details(reports: DataFrame, devices: DataFrame) -> DataFrame:
    """Return deduplicated reports with the device's client state, sorted by ``REPORT_ORDER``."""
    # Drop the status label and derive it again at the end so that only its code is shuffled.
    enriched = _with_device_column(
        reports.drop("status"), devices, "client_state_description"
    )
    return (
        deduplicate_and_sort(enriched.drop("device_id"), REPORT_ORDER)
        .withColumn("status", decode(F.col("status_type"), STATUS_NAMES))
        .select(*reports.drop("device_id").columns, "client_state_description")
    )


def localized_details(
    reports: DataFrame, devices: DataFrame, code_names: DataFrame, locale: str
) -> DataFrame:
    """Return deduplicated reports with localized enforcement state, error and client state."""

    def build_code_key(prefix: str, code_column: str) -> Column:
        return F.concat(F.lit(prefix), F.col(code_column).cast("string"))

    code_keys = {
        "enforcement_text": build_code_key(
            f"State{ENFORCEMENT_TOPIC}.", "enforcement_state"
        ),
        "error_text": build_code_key("Error", "error_code"),
        "client_state_text": build_code_key("CH_ClientState", "client_state"),
    }
    enriched = _with_device_column(reports, devices, "client_state")
    return (
        localize(enriched, get_translations(code_names, locale), **code_keys)
        .select(
            "assignment_id",
            "machine_name",
            "status_type",
            "enforcement_state",
            *code_keys,
        )
        .distinct()
    )


def status_share(reports: DataFrame) -> DataFrame:
    """Compute the count and share of machines in each status per assignment.

    A machine with multiple statuses is counted once in each.
    """
    n_machines = F.count_distinct("machine_name").alias("n_machines")
    return _with_share(reports.groupBy("assignment_id", "status").agg(n_machines))


def status_share_from_rollup(rollup: DataFrame) -> DataFrame:
    """Compute :func:`status_share` from a precomputed :func:`machine_rollup`."""
    return _with_share(rollup.where(F.col("grain") == "status"))


def _with_share(status_counts: DataFrame) -> DataFrame:
    assignment_total = F.sum("n_machines").over(Window.partitionBy("assignment_id"))
    share = F.try_divide("n_machines", assignment_total).alias("machine_share")
    return status_counts.select("assignment_id", "status", "n_machines", share)


def machine_rollup(reports: DataFrame, are_distinct: bool = False) -> DataFrame:
    """Count each assignment's distinct machines by enforcement state, by status and overall.

    Distinct counts are computed independently at each grain, so subtotals are not additive.

    Args:
        reports: Deployment reports or details.
        are_distinct: Whether the input is already deduplicated. If not, duplicates are dropped
            first to avoid task skew. Affects performance only, never the result.
    """
    levels = ["assignment_id", "status", "enforcement_state"]
    grains = {0b000: "state", 0b001: "status", 0b011: "total"}
    has_name = F.col("machine_name").isNotNull()
    counts = {
        key: F.count_if(has_name & F.col(f"first_in_{name}"))
        for key, name in grains.items()
    }
    states = reports.select(*levels, "machine_name")
    return (
        _with_first_row_flags(states if are_distinct else states.distinct())
        .groupingSets([levels, levels[:2], levels[:1]], *levels)
        .agg(
            decode(F.grouping_id(), grains).alias("grain"),
            decode(F.grouping_id(), counts).alias("n_machines"),
        )
        .select("assignment_id", "grain", "status", "enforcement_state", "n_machines")
    )


def _with_first_row_flags(states: DataFrame) -> DataFrame:
    """Flag each machine's first row at each grain.

    Counting these flags avoids a distinct count, which would shuffle each machine once per grain.
    """
    machine_window = Window.partitionBy("machine_name", "assignment_id")
    ordered_window = machine_window.orderBy("status", "enforcement_state")

    def has_changed(column: str) -> Column:
        return ~F.lag(column).over(ordered_window).eqNullSafe(F.col(column))

    is_first = F.row_number().over(ordered_window) == 1
    return states.withColumns(
        {
            "first_in_total": is_first,
            "first_in_status": is_first | has_changed("status"),
            "first_in_state": is_first
            | has_changed("status")
            | has_changed("enforcement_state"),
        }
    )


def get_error_hotspots(
    reports: DataFrame, catalog: DataFrame, devices: DataFrame, k: int = 3
) -> DataFrame:
    """Return each application's top ``k`` errors by device count, each with its most common OS."""
    applications = catalog.select("assignment_id", "application").dropna()
    os_counts = (
        reports.where(F.col("error_code").isNotNull())
        .join(broadcast_if_small(applications), "assignment_id")
        .select("application", "error_code", "device_id")
        .distinct()
        .join(devices.select("device_id", "os_name"), "device_id", "left")
        .groupBy("application", "error_code", "os_name")
        .agg(F.count("*").alias("n_devices"))
    )
    os_sort_key = F.when(
        F.col("os_name").isNotNull(), F.struct(-F.col("n_devices"), "os_name")
    )
    error_counts = os_counts.groupBy("application", "error_code").agg(
        F.sum("n_devices").alias("n_devices"),
        F.min_by("os_name", os_sort_key).alias("top_os"),
    )
    order_by = [F.desc("n_devices"), F.asc("error_code")]
    return top_k_per_group(error_counts, ["application"], order_by, k).select(
        "application", "place", "error_code", "n_devices", "top_os"
    )
