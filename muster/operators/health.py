"""Client health metrics: failed installations and checks, stale clients, and fatal errors.

Parameters named ``members`` expect the output of ``scoping.join_member_devices``.
"""

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muster.functions.logic import null_as_false, total
from muster.functions.text import name_key
from muster.functions.times import truncate_to_hour, timestamp_ntz_lit
from muster.operators.identity import count_renames, count_duplicate_macs
from muster.operators.localization import localize, get_translations
from muster.operators.scoping import get_client_members, filter_by_collections
from muster.operators.status_log import FATAL_MESSAGE_CODE
from muster.scaling.joins import skew_join
from muster.scaling.ranking import top_k_per_group

# The value of devices.last_evaluation after a failed health evaluation.
EVALUATION_FAILED = 2

SCORECARD_METRICS = (
    "recent_installs",
    "duplicate_macs",
    "identity_drift",
    "stale_clients",
    "fatal_errors",
)


def top_push_errors(members: DataFrame, k: int = 5) -> DataFrame:
    """Return each collection's ``k`` most common client push error codes, including 0 and null."""
    counts = (
        members.where(F.col("push").isNotNull())
        .select("collection_id", "push.error_code")
        .groupBy("collection_id", "error_code")
        .agg(F.count("*").alias("n"))
    )
    order_by = [F.desc("n"), F.asc_nulls_last("error_code")]
    return top_k_per_group(counts, ["collection_id"], order_by, k).select(
        "collection_id", "place", "error_code", "n"
    )


def get_failed_health_checks(members: DataFrame) -> DataFrame:
    """Return all health check results for members whose last evaluation failed.

    A member with no results gets one row with null result columns.
    """
    return (
        members.where(F.col("last_evaluation") == EVALUATION_FAILED)
        .withColumn("result", F.explode_outer("health_results"))
        .select("collection_id", "device_id", "member_name", "result.*")
    )


def failed_check_counts(
    failed_checks: DataFrame, code_names: DataFrame, locale: str
) -> DataFrame:
    """Count results with a member name per collection and check, and add localized check text."""
    counts = failed_checks.groupBy(
        "collection_id", name_key("check_guid").alias("check_guid")
    ).agg(F.count("member_name").alias("n"))
    translations = get_translations(code_names, locale, name_key)
    return localize(counts, translations, check_text=F.col("check_guid")).select(
        "collection_id", "check_guid", "check_text", "n"
    )


def _is_newly_installed(run_time: datetime, hours: int = 24) -> Column:
    """Check whether a client was assigned no earlier than ``hours`` before ``run_time``.

    ``run_time`` is truncated to the hour first. There is no upper bound.
    """
    return F.col("assigned_at") >= timestamp_ntz_lit(
        truncate_to_hour(run_time) - timedelta(hours=hours)
    )


def recent_installs(
    collections: DataFrame,
    memberships: DataFrame,
    devices: DataFrame,
    run_time: datetime,
    hours: int = 24,
) -> DataFrame:
    """Count newly installed clients in every collection."""
    counts = (
        get_client_members(memberships)
        .join(devices.where(_is_newly_installed(run_time, hours)), "device_id")
        .groupBy("collection_id")
        .agg(F.count("*").alias("n"))
    )
    return _fill_missing_collections(counts, collections)


def _last_report_timestamps() -> list[Column]:
    last_discovery_at = F.array_max("discovered_at").alias("last_discovery_at")
    return [last_discovery_at, F.col("hardware_scan_at"), F.col("software_scan_at")]


def _is_stale(run_time: datetime, days: int = 14) -> Column:
    """Check whether a client's discovery, hardware scan or software scan is missing or too old."""
    cutoff = timestamp_ntz_lit(run_time - timedelta(days=days))
    is_fresh = reduce(
        and_, (reported_at >= cutoff for reported_at in _last_report_timestamps())
    )
    return F.col("is_client") & ~null_as_false(is_fresh)


def stale_clients(
    devices: DataFrame, memberships: DataFrame, run_time: datetime, days: int = 14
) -> DataFrame:
    """Return the stale clients in each collection with their last report timestamps."""
    stale = devices.where(_is_stale(run_time, days)).select(
        "device_id", *_last_report_timestamps()
    )
    stale_members = get_client_members(memberships).join(stale, "device_id")
    return stale_members.select("collection_id", *stale.columns)


def _count_fatal_errors_per_machine(
    status_messages: DataFrame, message_code: int = FATAL_MESSAGE_CODE
) -> DataFrame:
    return (
        status_messages.where(F.col("message_code") == message_code)
        .groupBy(name_key("machine").alias("machine"))
        .agg(F.count("*").alias("n"))
    )


def count_fatal_errors_per_device(
    devices: DataFrame,
    status_messages: DataFrame,
    message_code: int = FATAL_MESSAGE_CODE,
) -> DataFrame:
    """Count fatal errors logged under each device's NetBIOS name, returning ``(device_id, n)``."""
    error_counts = _count_fatal_errors_per_machine(status_messages, message_code)
    device_names = devices.select(
        "device_id", name_key("netbios_name").alias("machine")
    )
    return skew_join(device_names.dropna(), error_counts, ["machine"]).select(
        "device_id", "n"
    )


def fatal_errors(
    collections: DataFrame,
    memberships: DataFrame,
    devices: DataFrame,
    status_messages: DataFrame,
    message_code: int = FATAL_MESSAGE_CODE,
) -> DataFrame:
    """Count fatal errors and affected clients in every collection."""
    counts = (
        get_client_members(memberships)
        .join(
            count_fatal_errors_per_device(devices, status_messages, message_code),
            "device_id",
        )
        .groupBy("collection_id")
        .agg(F.sum("n").alias("n"), F.count("*").alias("n_devices"))
    )
    return _fill_missing_collections(counts, collections)


def _fill_missing_collections(counts: DataFrame, collections: DataFrame) -> DataFrame:
    return (
        collections.select("collection_id")
        .join(counts, "collection_id", "left")
        .fillna(0)
    )


def with_health_indicators(devices: DataFrame, run_time: datetime) -> DataFrame:
    """Add ``signs``, an array of ``(metric, subject, n)`` health indicators for the scorecard.

    A MAC counts only if it is duplicated, and a machine name counts once per fatal error, so these
    are stored in ``subject`` as join keys. The other indicators depend only on the device's row.
    """

    def build_indicator(
        metric: str, count: Column, subject: Column | str = ""
    ) -> Column:
        fields = {
            "metric": F.lit(metric),
            "subject": F.lit(subject),
            "n": count.cast("long"),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    device_indicators = F.array(
        build_indicator("recent_installs", _is_newly_installed(run_time)),
        build_indicator("identity_drift", count_renames()),
        build_indicator("stale_clients", _is_stale(run_time)),
        build_indicator("fatal_errors", F.lit(1), name_key("netbios_name")),
    )
    macs = F.coalesce("macs", F.array())
    indicators = F.concat(
        device_indicators,
        F.transform(
            macs, lambda mac: build_indicator("duplicate_macs", F.lit(1), name_key(mac))
        ),
    )
    return devices.withColumn(
        "signs", F.filter(indicators, lambda indicator: indicator.n > 0)
    )


def health_scorecard(
    members: DataFrame,
    fleet: DataFrame,
    status_messages: DataFrame,
    classes: Mapping[str, str],
) -> DataFrame:
    """Build a scorecard of five health metrics, with one column per device class.

    ``total`` sums the class columns, so a device in two of the collections is counted twice. Both
    sides of the join are pre-aggregated by subject to avoid skew from very common MACs or names.

    Args:
        members: Member devices enriched by :func:`with_health_indicators`.
        fleet: All devices to check for duplicate MACs.
        status_messages: Status log containing the fatal errors.
        classes: Mapping of device class to collection ID.
    """
    is_eligible = F.when(
        F.col("metric") == "duplicate_macs", F.col("member_name").isNotNull()
    ).otherwise(F.col("is_client_member"))
    indicator_counts = (
        filter_by_collections(members, classes.values())
        .select(
            "collection_id", "member_name", "is_client_member", F.inline_outer("signs")
        )
        .where(is_eligible)
        .groupBy("metric", "subject", "collection_id")
        .agg(F.sum("n").alias("n"))
    )
    mac_weights = count_duplicate_macs(fleet).select(
        F.lit("duplicate_macs"), "mac", F.lit(1)
    )
    error_weights = _count_fatal_errors_per_machine(status_messages).select(
        F.lit("fatal_errors"), "machine", "n"
    )
    weights = mac_weights.union(error_weights).toDF("metric", "subject", "weight")
    weight = F.when(
        F.col("metric").isin("duplicate_macs", "fatal_errors"), F.col("weight")
    )
    weighted = indicator_counts.join(weights, ["metric", "subject"], "left")
    weighted = weighted.withColumn("n", F.col("n") * weight.otherwise(1))

    def build_scorecard_row(metric: str) -> Column:
        is_metric = F.col("metric") == metric
        class_totals = (
            total("n", is_metric & (F.col("collection_id") == collection_id)).alias(
                name.lower()
            )
            for name, collection_id in classes.items()
        )
        return F.struct(F.lit(metric).alias("metric"), *class_totals)

    # Use a single global aggregation so every metric gets a row, even with no matching input.
    return (
        weighted.agg(
            F.array(*map(build_scorecard_row, SCORECARD_METRICS)).alias("scorecard")
        )
        .select(F.inline("scorecard"))
        .withColumn("total", sum(F.col(name.lower()) for name in classes))
    )
