"""Compliance profiles, which define the update groups that each device is evaluated against."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from muster.functions.logic import first_match, null_as_false
from muster.functions.text import like, qualified_name
from muster.functions.update_codes import is_required
from muster.operators.catalog import CONTAINS, STATE_KEY, related_updates, update_groups
from muster.operators.scoping import filter_by_collections
from muster.scaling.joins import broadcast_if_small
from muster.storage.scratch import materialize

UP_TO_DATE = "Up To Date"

# Maximum number of collection IDs to push down as a filter on the memberships scan. This only
# reduces I/O: the join to the profiles returns the same rows without it.
_MAX_FILTER_IDS = 1_000


def load_profiles(
    collections: DataFrame, labels: Iterable[str] | None = None
) -> DataFrame:
    """Load profiles from the collection settings, optionally filtered by label.

    A profile selects the update groups whose title matches ``title_like`` and none of
    ``excludes``, or matches ``also_like``. With ``newest_only``, it selects only the most recently
    created group, breaking ties by highest ID.
    """
    profiles = collections.where(F.col("profile").isNotNull()).select(
        "collection_id", "profile.*"
    )
    return (
        profiles
        if labels is None
        else profiles.where(F.col("label").isin(list(labels)))
    )


def picked_groups(profiles: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per profile (``collection_id``, ``label``) and selected update group.

    Pattern matching requires a non-equi join, but both sides are configuration data and do not
    grow with the fleet.
    """

    def title_matches(pattern: Column) -> Column:
        return null_as_false(like("title", pattern))

    is_primary_match = title_matches(F.col("title_like")) & ~F.exists(
        F.coalesce("excludes", F.array()), title_matches
    )
    newest_first = Window.partitionBy("collection_id").orderBy(
        F.desc_nulls_last("created_at"), F.desc("group_id")
    )
    groups = update_groups(catalog)
    selected_groups = (
        groups.join(
            broadcast_if_small(profiles),
            is_primary_match | title_matches(F.col("also_like")),
        )
        .withColumn("place", F.row_number().over(newest_first))
        .where(~null_as_false(F.col("newest_only")) | (F.col("place") == 1))
    )
    return materialize(
        selected_groups.select("collection_id", "label", *groups.columns),
        "picked-groups",
    )


def describe_selected_groups(profiles: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the selected groups with their profile label and update count."""
    update_counts = (
        related_updates(update_groups(catalog), catalog, CONTAINS)
        .groupBy("group_id")
        .agg(F.count_distinct("update_id").alias("n_updates"))
    )
    n_updates = F.coalesce("n_updates", F.lit(0)).alias("n_updates")
    groups_with_counts = picked_groups(profiles, catalog).join(
        update_counts, "group_id", "left"
    )
    return groups_with_counts.select(
        "collection_id", "label", "group_id", "title", "created_at", n_updates
    )


def get_profile_members(
    profiles: DataFrame, memberships: DataFrame, devices: DataFrame
) -> DataFrame:
    """Return one row per profile and member, enriched with device inventory data.

    ``missing`` identifies the member's first missing record (``no_device``, ``no_computer`` or
    ``no_os``) and is null if the member can be evaluated. ``inventory_name`` and
    ``discovered_name`` are its qualified names from hardware inventory and discovery.
    """
    id_rows = profiles.select("collection_id").take(_MAX_FILTER_IDS + 1)
    if len(id_rows) <= _MAX_FILTER_IDS:
        memberships = filter_by_collections(
            memberships, (row.collection_id for row in id_rows)
        )
    profile_lookup = broadcast_if_small(
        profiles.select("collection_id", "label", "device_class")
    )
    members = memberships.select("collection_id", "device_id").join(
        profile_lookup, "collection_id"
    )
    inventory = devices.select(
        "device_id",
        "vm_host",
        "update_scan_at",
        qualified_name("netbios_name", "computer.domain_name").alias("inventory_name"),
        qualified_name("device_name", "dns_domain").alias("discovered_name"),
        F.col("computer").isNotNull().alias("has_computer"),
        F.col("os").isNotNull().alias("has_os"),
    )
    missing_record = first_match(
        [
            (F.col("has_computer").isNull(), "no_device"),
            (~F.col("has_computer"), "no_computer"),
            (~F.col("has_os"), "no_os"),
        ]
    )
    return members.join(inventory, "device_id", "left").withColumn(
        "missing", missing_record
    )


class Baseline:
    """The updates mandated by the profiles, reusable across update status DataFrames."""

    def __init__(
        self, profiles: DataFrame, catalog: DataFrame, code_names: DataFrame
    ) -> None:
        self.groups = picked_groups(profiles, catalog)
        baseline_updates = related_updates(self.groups, catalog, CONTAINS)
        self._demands = broadcast_if_small(
            baseline_updates.select("collection_id", "update_id").distinct()
        )
        state_name = F.coalesce("state_name", F.lit(UP_TO_DATE)).alias("state_name")
        self._states = broadcast_if_small(
            code_names.select(*STATE_KEY, state_name, "flag")
        )

    def precompute(self) -> None:
        """Materialize the baseline updates to avoid recomputing them on every use."""
        self._demands = broadcast_if_small(
            materialize(self._demands, "demanded-updates")
        )

    def relevant(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``update_id`` is in the baseline of at least one profile."""
        return df.join(self._demands, "update_id", "left_semi")

    def open_reports(self, update_status: DataFrame) -> DataFrame:
        """Return the small subset of distinct status rows that can affect compliance."""
        required_updates = self.relevant(update_status.where(is_required()))
        return required_updates.select(
            "device_id", "update_id", "status", *STATE_KEY
        ).distinct()

    def open_states(self, update_status: DataFrame) -> DataFrame:
        """Return status rows for required baseline updates, once per profile (``collection_id``).

        Adds ``flag`` and ``state_name``, which are null if the state is not in the lookup table.
        Devices are not yet restricted to the profile's members, so the large status table is
        filtered without a shuffle.
        """
        return (
            update_status.where(is_required())
            .join(self._demands, "update_id")
            .join(self._states, STATE_KEY, "left")
        )
