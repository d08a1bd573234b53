"""Analyze the server and agent status log for errors, error bursts and noisy machines."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.functions.logic import first_match, null_as_false
from muster.functions.text import name_key
from muster.functions.times import timestamp_ntz_lit, time_bucket
from muster.scaling.joins import lookup_join
from muster.scaling.ranking import estimate_frequent_values
from muster.scaling.sequences import merge_intervals
from muster.storage.scratch import materialize

# The severity of errors is 0xC0000000, stored as a signed 32-bit integer.
ERROR_SEVERITY = -1073741824
FATAL_MESSAGE_CODE = 669

# Earlier timestamps indicate a clock that has been reset.
EARLIEST_PLAUSIBLE_TIME = datetime(2000, 1, 1)

STORED = "stored"

COMPONENT_KEY = ["site_code", "machine", "component"]
BURST_KEY = ["machine", "component"]


def errors(status_messages: DataFrame) -> DataFrame:
    """Return error messages that have a timestamp, with the component key columns normalized."""
    return status_messages.where(
        (F.col("severity") == ERROR_SEVERITY) & F.col("logged_at").isNotNull()
    ).select(
        "record_id",
        "logged_at",
        "message_code",
        *(name_key(name).alias(name) for name in COMPONENT_KEY),
    )


def get_registered_components(site_systems: DataFrame) -> DataFrame:
    """Count registrations (``n_registrations``) per site, machine and component."""
    return (
        site_systems.withColumn("component", F.explode("components"))
        .groupBy(*(name_key(name).alias(name) for name in COMPONENT_KEY))
        .agg(F.count("*").alias("n_registrations"))
    )


def weight_by_registrations(
    counts: DataFrame, registered_components: DataFrame
) -> DataFrame:
    """Filter to registered components and multiply each count ``n`` by ``n_registrations``."""
    return (
        counts.join(registered_components, COMPONENT_KEY)
        .withColumn("n", F.col("n") * F.col("n_registrations"))
        .select(*counts.columns)
    )


def component_errors(
    status_messages: DataFrame,
    site_systems: DataFrame,
    run_time: datetime,
    lookback: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Count the recent errors of registered components by site, machine and message code.

    ``component_total`` is the component's total across all sites, machines and message codes.
    """
    counts = (
        errors(status_messages)
        .where(F.col("logged_at") > timestamp_ntz_lit(run_time - lookback))
        .groupBy(*COMPONENT_KEY, "message_code")
        .agg(F.count("*").alias("n"))
    )
    counts = materialize(
        weight_by_registrations(counts, get_registered_components(site_systems)),
        "errors",
    )
    totals = counts.groupBy("component").agg(F.sum("n").alias("component_total"))
    return lookup_join(counts, totals, ["component"]).select(
        *counts.columns, "component_total"
    )


def build_burst_fragments(distinct_errors: DataFrame, max_gap: timedelta) -> DataFrame:
    """Pre-aggregate errors by machine, component and time bucket of width ``max_gap``.

    Messages in the same bucket always belong to the same burst, so volume spikes can be reduced
    before the shuffle.
    """
    return (
        distinct_errors.dropna(subset=BURST_KEY)
        .groupBy(*BURST_KEY, time_bucket("logged_at", max_gap).alias("slot"))
        .agg(
            F.min("logged_at").alias("first_at"),
            F.max("logged_at").alias("last_at"),
            F.count("*").alias("n_messages"),
        )
        .drop("slot")
    )


def find_mergeable_bursts(
    bursts: DataFrame, fragments: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Find merge candidates: bursts within ``max_gap`` of the new fragments' daily time ranges."""
    daily_ranges = fragments.groupBy(*BURST_KEY, F.col("first_at").cast("date")).agg(
        (F.min("first_at") - F.lit(max_gap)).alias("reach_from"),
        (F.max("last_at") + F.lit(max_gap)).alias("reach_to"),
    )
    return (
        bursts.join(
            daily_ranges.select(*BURST_KEY, "reach_from", "reach_to"), BURST_KEY
        )
        .where(
            (F.col("last_at") >= F.col("reach_from"))
            & (F.col("first_at") <= F.col("reach_to"))
        )
        .select(*bursts.columns)
        .distinct()
    )


def merge_bursts(fragments: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge fragments, or existing bursts and new fragments, that are at most ``max_gap`` apart."""
    return merge_intervals(
        fragments, BURST_KEY, "first_at", "last_at", "n_messages", max_gap
    )


def with_validation_outcome(status_messages: DataFrame) -> DataFrame:
    """Add ``outcome`` (the rejection reason, or ``stored`` if valid) and normalize ``machine``."""
    outcome = first_match(
        [
            (
                ~null_as_false(
                    F.col("logged_at") >= timestamp_ntz_lit(EARLIEST_PLAUSIBLE_TIME)
                ),
                "bad_time",
            ),
            (~null_as_false(F.rtrim("machine") != ""), "no_machine"),
            (F.col("message_code").isNull(), "no_code"),
        ],
        default=STORED,
    )
    return status_messages.withColumns(
        {"outcome": outcome, "machine": name_key("machine")}
    )


def find_noisy_machines(
    status_messages: DataFrame, min_share: float = 0.003
) -> DataFrame:
    """Estimate which machines send at least ``min_share`` of messages, with approximate counts."""
    messages_with_machine = status_messages.where(F.col("machine").isNotNull())
    heavy_hitters = estimate_frequent_values(
        messages_with_machine, name_key("machine"), min_share, max_error=min_share / 10
    )
    return heavy_hitters.toDF("machine", "approx_messages")
