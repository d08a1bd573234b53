"""Enrichment of status reports from two small lookup tables: the update catalog and state codes."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muster.functions.logic import null_as_false
from muster.functions.text import like
from muster.functions.update_codes import (
    FAILURE_FLAGS,
    RESTART_PENDING_FLAG,
    has_any_flag,
)
from muster.scaling.joins import broadcast_if_small, semi_join

# Values of relation_type.
CONTAINS = 1
REPLACES = 6

STATE_KEY = ["topic", "state_code"]


@dataclass(frozen=True)
class GroupRule:
    """Selects update groups whose title matches ``title_like`` and no pattern in ``excludes``."""

    title_like: str
    excludes: tuple[str, ...] = ()

    def matches(self) -> Column:
        """Build the title predicate from the include and exclude LIKE patterns."""
        condition = like("title", self.title_like)
        for pattern in self.excludes:
            condition &= ~like("title", pattern)
        return condition


def update_groups(catalog: DataFrame, group_uid: str | None = None) -> DataFrame:
    """Return the catalog's update groups, optionally filtered by ``group_uid``."""
    groups = catalog.where(F.col("item_kind") == "group").select(
        F.col("item_id").alias("group_id"),
        F.col("item_uid").alias("group_uid"),
        "title",
        "created_at",
        "relations",
    )
    return (
        groups if group_uid is None else groups.where(F.col("group_uid") == group_uid)
    )


def select_groups(
    groups: DataFrame, rules: Mapping[str, GroupRule], rule_column: str
) -> DataFrame:
    """Return one row per rule and matching group, with the rule's key in ``rule_column``."""
    matching_keys = F.array(
        *(F.when(rule.matches(), key) for key, rule in rules.items())
    )
    exploded = groups.withColumn(
        rule_column, F.explode(matching_keys.cast("array<string>"))
    )
    return exploded.where(F.col(rule_column).isNotNull())


def related_updates(
    items: DataFrame, catalog: DataFrame, relation_type: int
) -> DataFrame:
    """Explode ``relations`` of the given type and resolve each to a catalog ``update_id``."""
    targets = (
        items.withColumn("relation", F.explode("relations"))
        .where(F.col("relation.relation_type") == relation_type)
        .withColumn("to_uid", F.col("relation.to_uid"))
    )
    # A unique join key lets the optimizer infer that the join output stays as small as the catalog.
    ids_by_uid = catalog.groupBy(F.col("item_uid").alias("to_uid")).agg(
        F.collect_list("item_id").alias("update_id")
    )
    return (
        targets.join(broadcast_if_small(ids_by_uid), "to_uid")
        .withColumn("update_id", F.explode("update_id"))
        .drop("relations", "relation", "to_uid")
    )


def filter_by_severity(
    reports: DataFrame, catalog: DataFrame, *severities: int
) -> DataFrame:
    """Keep the rows whose ``update_id`` has one of the given severities."""
    updates = catalog.where(F.col("severity").isin(*severities))
    update_ids = updates.select(F.col("item_id").alias("update_id"))
    return semi_join(reports, broadcast_if_small(update_ids))


def with_state_flags(reports: DataFrame, code_names: DataFrame) -> DataFrame:
    """Add ``is_failure`` and ``awaits_restart``, which are false for an unknown state."""
    state_flags = code_names.groupBy(*STATE_KEY).agg(
        F.bool_or(has_any_flag(F.col("flag"), FAILURE_FLAGS)).alias("is_failure"),
        F.bool_or(F.col("flag") == RESTART_PENDING_FLAG).alias("awaits_restart"),
    )
    return reports.join(broadcast_if_small(state_flags), STATE_KEY, "left").withColumns(
        {name: null_as_false(F.col(name)) for name in ("is_failure", "awaits_restart")}
    )
