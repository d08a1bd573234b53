"""Patch compliance evaluation and snapshots.

All profiles are evaluated in one query plan. Memberships, devices and the relevant status rows are
each shuffled once, by device, and never by the heavily skewed collection or update keys.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from muster.functions.logic import first_match, null_as_false, total
from muster.functions.times import timestamp_ntz_lit, round_to_minute
from muster.functions.update_codes import COMPLIANT, compliance_status
from muster.operators.changes import UPDATE_KEY
from muster.operators.profiles import UP_TO_DATE, Baseline
from muster.scaling.joins import broadcast_if_small

UNKNOWN = "Unknown"

# Maps each settings flag to the suffix appended to the device class to form its label.
LABEL_SUFFIXES = {
    "updates_last": ".Patching.Required.Last",
    "updates_overall": ".Patching.Required.Overall",
}

# Labels for which the legacy tables store a null device id for up-to-date members.
LEGACY_ANONYMOUS_LABELS = ("Servers.Patching.Required.Overall",)

SNAPSHOT_COLUMNS = [
    "collection_id",
    "label",
    "device_class",
    "device_id",
    "full_name",
    "state_name",
    "compliance",
    "vm_host",
]


def evaluate_compliance(members: DataFrame, open_states: DataFrame) -> DataFrame:
    """Add each profile member's compliance status and supporting evidence.

    The new columns are ``state_names``, ``state_mask`` (the bitwise OR of the state flags),
    ``n_updates`` (required updates with a known state), ``needs_updates`` and ``compliance``.
    Members without evidence default to ``Compliant``; members without inventory are ``Unknown``.
    """
    # Set sizes are bounded by profiles times states (or updates), regardless of how often a device
    # reports. Grouping by device alone lets the join reuse the partitioning of members.
    known_update = F.when(
        F.col("state_name").isNotNull(), F.struct("collection_id", "update_id")
    )
    device_states = open_states.groupBy("device_id").agg(
        F.collect_set(F.struct("collection_id", "state_name", "flag")).alias("states"),
        F.collect_set(known_update).alias("updates"),
    )
    states = F.col("states")
    state_mask = F.aggregate(
        states["flag"],
        F.lit(None).cast("long"),
        lambda mask, flag: F.coalesce(mask.bitwiseOR(flag), mask, flag),
    )
    return (
        members.join(device_states, "device_id", "left")
        .withColumns(
            {name: _entries_for_profile(name) for name in ("states", "updates")}
        )
        .withColumns(
            {
                "state_names": F.array_distinct(F.array_compact(states["state_name"])),
                "state_mask": state_mask,
                "n_updates": F.size("updates").cast("long"),
                "needs_updates": F.size(states) > 0,
            }
        )
        .withColumn("compliance", _compliance("state_mask"))
        .drop("states", "updates")
    )


def _entries_for_profile(array_column: str) -> Column:
    entries = F.filter(
        array_column, lambda entry: entry["collection_id"] == F.col("collection_id")
    )
    return F.coalesce(entries, F.array())


def _is_evaluable() -> Column:
    return F.col("missing").isNull()


def _compliance(mask_column: str) -> Column:
    return F.when(_is_evaluable(), compliance_status(F.col(mask_column))).otherwise(
        UNKNOWN
    )


def device_verdicts(evaluated: DataFrame) -> DataFrame:
    """Return the state mask and compliance status for each profile member with inventory."""
    return evaluated.where(_is_evaluable()).select(
        "collection_id", "label", "device_id", "n_updates", "state_mask", "compliance"
    )


def unknown_members(members: DataFrame) -> DataFrame:
    """Return the members that cannot be evaluated, with the missing record type as ``reason``."""
    return members.where(~_is_evaluable()).select(
        "collection_id",
        "label",
        "device_id",
        F.col("discovered_name").alias("full_name"),
        "vm_host",
        F.col("missing").alias("reason"),
    )


def _with_update_states(members: DataFrame, open_states: DataFrame) -> DataFrame:
    """Return one row per member, required update and distinct known state.

    Members with no known state get one row with a null ``update_id`` and ``state_name``.
    """
    device_states = (
        open_states.where(F.col("state_name").isNotNull())
        .groupBy("device_id")
        .agg(
            F.collect_set(F.struct("collection_id", "update_id", "state_name")).alias(
                "states"
            )
        )
    )
    return (
        members.join(device_states, "device_id", "left")
        .withColumn("state", F.explode_outer(_entries_for_profile("states")))
        .select(*members.columns, "state.update_id", "state.state_name")
    )


def required_update_states(members: DataFrame, open_states: DataFrame) -> DataFrame:
    """Return the distinct known states of required updates for members with computer inventory."""
    return (
        _with_update_states(members.where("has_computer"), open_states)
        .where(F.col("update_id").isNotNull())
        .select("collection_id", "label", "device_id", "update_id", "state_name")
    )


def device_update_states(members: DataFrame, open_states: DataFrame) -> DataFrame:
    """Return each evaluable member's name and required update states, or ``UP_TO_DATE`` if none."""
    return _with_update_states(members.where(_is_evaluable()), open_states).select(
        "collection_id",
        "label",
        "device_id",
        F.col("inventory_name").alias("full_name"),
        "vm_host",
        "update_id",
        F.coalesce("state_name", F.lit(UP_TO_DATE)).alias("state_name"),
    )


def build_snapshot(evaluated: DataFrame) -> DataFrame:
    """Return one row per profile, member and state. Members with no state still get one row."""
    is_unknown = F.col("compliance") == UNKNOWN
    state_names = first_match(
        [
            (is_unknown, F.array(F.lit(UNKNOWN))),
            (F.size("state_names") == 0, F.array(F.lit(UP_TO_DATE))),
        ],
        default=F.col("state_names"),
    )
    full_name = F.when(is_unknown, F.col("discovered_name")).otherwise(
        F.col("inventory_name")
    )
    return (
        evaluated.withColumn("full_name", full_name)
        .withColumn("state_name", F.explode(state_names))
        .select(*SNAPSHOT_COLUMNS)
    )


def with_run_time(snapshot: DataFrame, run_time: datetime) -> DataFrame:
    """Add the run timestamp, both exact and rounded to the nearest minute."""
    return snapshot.withColumns(
        {
            "snapshot_at": timestamp_ntz_lit(run_time),
            "snapshot_minute": timestamp_ntz_lit(round_to_minute(run_time)),
        }
    )


def build_legacy_snapshot(
    evaluated: DataFrame, anonymous_labels: Sequence[str] = LEGACY_ANONYMOUS_LABELS
) -> DataFrame:
    """Reproduce the legacy snapshot, which loads profiles in order into a table per device class.

    Up-to-date members of ``anonymous_labels`` are stored with a null id. A member gets an
    ``Unknown`` placeholder row only if no earlier row of its class has its id. The first profile
    to process a device always writes a row with that id, so only that profile can add the
    placeholder and no loop is needed.
    """
    device_class_window = Window.partitionBy("device_id", "device_class")
    is_anonymous = null_as_false(F.col("label").isin(list(anonymous_labels))) & (
        F.size("state_names") == 0
    )
    is_first_profile = F.col("collection_id") == F.min("collection_id").over(
        device_class_window
    )
    evaluated = evaluated.withColumn(
        "is_filled_in", is_first_profile & (~_is_evaluable() | is_anonymous)
    )
    stored_id = F.when(~is_anonymous, F.col("device_id")).alias("device_id")
    entries = F.array(
        F.when(_is_evaluable(), F.struct(stored_id, "compliance")),
        F.when(
            F.col("is_filled_in"),
            F.struct("device_id", F.lit(UNKNOWN).alias("compliance")),
        ),
    )
    legacy_rows = evaluated.withColumn(
        "entry", F.explode(F.array_compact(entries))
    ).withColumns(
        {"device_id": F.col("entry.device_id"), "compliance": F.col("entry.compliance")}
    )
    return build_snapshot(legacy_rows).distinct()


def _row_and_device_counts() -> list[Column]:
    return [
        F.count("full_name").alias("n_rows"),
        F.count_distinct("device_id").alias("n_devices"),
    ]


def count_by_label(snapshot: DataFrame) -> DataFrame:
    """Count rows and devices per label and compliance status.

    ``n_rows`` counts rows with a non-null ``full_name``, so a device is counted once per state;
    ``n_devices`` counts distinct devices.
    """
    return snapshot.groupBy("label", "compliance").agg(*_row_and_device_counts())


def compare_counts(legacy: DataFrame, current: DataFrame) -> DataFrame:
    """Compare two snapshots' counts per label and compliance status, and return the mismatches."""
    is_legacy = F.col("is_legacy")
    counts = count_by_label(legacy).withColumn("is_legacy", F.lit(True))
    counts = counts.unionByName(
        count_by_label(current).withColumn("is_legacy", F.lit(False))
    )
    return (
        counts.groupBy("label", "compliance")
        .agg(
            total("n_rows", is_legacy).alias("legacy_rows"),
            total("n_rows", ~is_legacy).alias("current_rows"),
            total("n_devices", is_legacy).alias("legacy_devices"),
            total("n_devices", ~is_legacy).alias("current_devices"),
        )
        .where("legacy_rows != current_rows or legacy_devices != current_devices")
    )


def count_by_collection(
    snapshot: DataFrame,
    memberships: DataFrame,
    settings: DataFrame,
    flag_column: str = "updates_last",
) -> DataFrame:
    """Count compliance statuses under a settings flag's label for each collection enabling it."""
    suffix = LABEL_SUFFIXES[flag_column]
    label = F.lower(F.concat("device_class", F.lit(suffix))).alias("label")
    enabled_collections = settings.where(flag_column).select(
        "collection_id", "metric_name", label
    )
    members = memberships.join(broadcast_if_small(enabled_collections), "collection_id")
    statuses = snapshot.select(
        "device_id", F.lower("label").alias("label"), "full_name", "compliance"
    )
    return (
        statuses.where(F.col("label").endswith(suffix.lower()))
        .join(members, ["device_id", "label"])
        .groupBy("collection_id", "metric_name", "compliance")
        .agg(*_row_and_device_counts())
    )


def find_evidence_gaps(evaluated: DataFrame, groups: DataFrame) -> DataFrame:
    """Find compliant members whose evidence is missing, conflicting or older than their groups."""
    group_stats = groups.groupBy("collection_id").agg(
        F.max("created_at").alias("newest_group_at"), F.count("*").alias("n_groups")
    )
    reason = first_match(
        [
            (F.col("n_groups").isNull(), "no_group"),
            (F.col("update_scan_at").isNull(), "never_scanned"),
            (F.col("needs_updates"), "still_required"),
            (F.col("update_scan_at") < F.col("newest_group_at"), "scan_too_old"),
        ]
    )
    return (
        evaluated.where(F.col("compliance") == COMPLIANT)
        .join(broadcast_if_small(group_stats), "collection_id", "left")
        .select(
            "collection_id",
            "label",
            "device_id",
            reason.alias("reason"),
            "update_scan_at",
        )
        .where(F.col("reason").isNotNull())
    )


def count_compliance_transitions(
    members: DataFrame,
    baseline: Baseline,
    update_status: DataFrame,
    latest_changes: DataFrame,
) -> DataFrame:
    """Count each profile's members by compliance status before and after the changes.

    Each update status row is flagged as valid before the changes, after them or both, so both
    compliance statuses are computed in a single pass.
    """
    changed_keys = latest_changes.select(*UPDATE_KEY, F.lit(False).alias("after"))
    exported = (
        baseline.open_reports(update_status)
        .join(changed_keys, UPDATE_KEY, "left")
        .fillna(True, ["after"])
        .withColumn("before", F.lit(True))
    )
    upserts = latest_changes.where(~F.col("is_deleted")).withColumn(
        "after", F.lit(True)
    )
    phases = ("before", "after")
    masks = (
        baseline.open_states(exported.unionByName(upserts, allowMissingColumns=True))
        .groupBy("collection_id", "device_id")
        .agg(
            *(
                F.bit_or(F.when(F.col(phase), F.col("flag"))).alias(phase)
                for phase in phases
            )
        )
    )
    compliance_columns = (
        _compliance(phase).alias(f"compliance_{phase}") for phase in phases
    )
    return (
        members.join(masks, ["collection_id", "device_id"], "left")
        .groupBy("collection_id", "label", *compliance_columns)
        .agg(F.count("*").alias("n_devices"))
    )
