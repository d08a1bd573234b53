"""Change data capture (CDC): merge the change feed into exported tables and build state history.

Changes are ordered per key by ``changed_at``, then ``seq``, never by arrival time. Results are
therefore unaffected by out-of-order or duplicate delivery.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.functions.logic import first_match, null_as_false
from muster.operators.catalog import with_state_flags
from muster.scaling.sequences import collapse_into_runs

UPDATE_KEY = ["device_id", "update_id"]
UPDATE_STATE = ["status", "topic", "state_code"]


def update_changes(feed: DataFrame) -> DataFrame:
    """Return the update status changes that have an ``update_id``."""
    return feed.where(
        (F.col("entity") == "update") & F.col("update_id").isNotNull()
    ).select(*UPDATE_KEY, "changed_at", "seq", "is_deleted", *UPDATE_STATE)


def invalid_update_changes(feed: DataFrame) -> DataFrame:
    """Return the distinct update status changes with a null ``update_id``."""
    return feed.where(
        (F.col("entity") == "update") & F.col("update_id").isNull()
    ).distinct()


def device_changes(feed: DataFrame) -> DataFrame:
    """Return the device changes in the feed."""
    return feed.where(F.col("entity") == "device").select(
        "device_id", "changed_at", "seq", "is_deleted", "device"
    )


def latest_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest change per key, including deletes. Supports batch and streaming input."""
    payload = F.struct(*(name for name in changes.columns if name not in keys))
    latest = F.max_by(payload, F.struct("changed_at", "seq")).alias("latest")
    return changes.groupBy(*keys).agg(latest).select(*keys, "latest.*")


def merge_update_status(update_status: DataFrame, latest: DataFrame) -> DataFrame:
    """Apply the latest upsert or delete per device and update, replacing all rows for that key.

    Unchanged rows have a null ``seq``. A change confirms the state it reports, so its
    ``changed_at`` is also used as ``checked_at``.
    """
    unchanged = update_status.join(latest, UPDATE_KEY, "left_anti")
    upserts = latest.where(~F.col("is_deleted")).withColumn(
        "checked_at", F.col("changed_at")
    )
    return unchanged.unionByName(
        upserts.select(*unchanged.columns, "seq"), allowMissingColumns=True
    )


def merge_devices(devices: DataFrame, latest: DataFrame) -> DataFrame:
    """Apply the latest upsert or delete per device, recording the merge action in ``origin``.

    A change overwrites every column present in the feed, even with null, and preserves the rest.
    """
    is_changed = F.col("seq").isNotNull()
    merged_columns = {
        name: F.when(is_changed, F.col("device")[name]).otherwise(F.col(name))
        for name in latest.schema["device"].dataType.names
    }
    origin = first_match(
        [(~is_changed, "kept"), (F.col("was_exported"), "updated")], "inserted"
    )
    return (
        devices.withColumn("was_exported", F.lit(True))
        .join(latest, "device_id", "full")
        .where(~null_as_false(F.col("is_deleted")))
        .withColumns(merged_columns)
        .select(*devices.columns, origin.alias("origin"))
    )


def build_state_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 state history. A delete closes an interval without opening a new one."""
    return (
        collapse_into_runs(changes, UPDATE_KEY, ["is_deleted", *UPDATE_STATE])
        .where(~F.col("is_deleted"))
        .select(
            "first_seq",
            *UPDATE_KEY,
            *UPDATE_STATE,
            "valid_from",
            "valid_to",
            "n_changes",
        )
    )


def install_outcomes(changes: DataFrame, code_names: DataFrame) -> DataFrame:
    """Map each update change to an ``is_failure`` outcome. Deletes never count as failures."""
    is_failure = F.col("is_failure") & ~F.col("is_deleted")
    return with_state_flags(changes, code_names).select(
        *UPDATE_KEY, "changed_at", "seq", is_failure.alias("is_failure")
    )


def detect_failure_streaks(outcomes: DataFrame, min_failures: int = 3) -> DataFrame:
    """Return one alert per streak of at least ``min_failures`` failures for a device and update.

    The next non-failure change for that key closes the alert.
    """
    return (
        collapse_into_runs(outcomes, UPDATE_KEY, ["is_failure"])
        .where(F.col("is_failure") & (F.col("n_changes") >= min_failures))
        .select(
            "first_seq",
            *UPDATE_KEY,
            F.col("valid_from").alias("first_at"),
            F.col("n_changes").alias("n_failures"),
            F.col("valid_to").alias("closed_at"),
        )
    )
