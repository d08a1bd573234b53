"""Directory accounts, their groups and their linked devices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muster.functions.text import name_key
from muster.scaling.joins import two_way_skew_join

_DEVICE_COLUMNS = [
    "device_id",
    "resource_type",
    "device_name",
    "guid",
    "domain_name",
    "is_client",
]


def normalized_group_names() -> Column:
    """Return an account's group names, normalized and deduplicated."""
    return F.array_distinct(F.array_compact(F.transform("user_groups", name_key)))


def active_device_names() -> Column:
    """Return the normalized device names from an account's active links."""
    return F.array_compact(
        F.transform(
            "device_links",
            lambda link: F.when(link["is_active"], name_key(link["device_name"])),
        )
    )


def get_user_group_devices(
    users: DataFrame, devices: DataFrame, user_group: str | None = None
) -> DataFrame:
    """List the devices actively linked to each group's accounts, optionally for a single group.

    Within a group, a device appears once per matching account and link.
    """
    groups = normalized_group_names()
    if user_group is not None:
        groups = F.array_intersect(groups, F.array(name_key(F.lit(user_group))))
    links = (
        users.withColumn("groups", groups)
        .where(F.size("groups") > 0)
        .select("account_id", "groups", F.explode(active_device_names()).alias("name"))
    )
    keyed_devices = devices.select(
        name_key("device_name").alias("name"), *_DEVICE_COLUMNS
    )
    return two_way_skew_join(
        links, keyed_devices.dropna(subset="name"), ["name"]
    ).select(F.explode("groups").alias("user_group"), "account_id", *_DEVICE_COLUMNS)
