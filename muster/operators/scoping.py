"""Filter tables by collection and by the grants of a principal.

Scoping is a filter for reports, not a security boundary: whoever runs the job can read all rows.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.functions.text import name_key
from muster.scaling.joins import broadcast_if_small, semi_join


def get_client_members(memberships: DataFrame) -> DataFrame:
    """Return the ``(collection_id, device_id)`` pairs for client members only."""
    return memberships.where("is_client_member").select("collection_id", "device_id")


def join_member_devices(devices: DataFrame, memberships: DataFrame) -> DataFrame:
    """Inner join devices to memberships, returning one row per collection and member device."""
    return devices.join(memberships, "device_id")


def filter_by_collections(
    df: DataFrame, collection_ids: Iterable[str] | None
) -> DataFrame:
    """Filter to the given collections, or return all rows if ``collection_ids`` is ``None``."""
    if collection_ids is None:
        return df
    return df.where(F.col("collection_id").isin(list(collection_ids)))


def filter_memberships(memberships: DataFrame, collections: DataFrame) -> DataFrame:
    """Return the memberships of the given collections."""
    return semi_join(
        memberships, broadcast_if_small(collections.select("collection_id"))
    )


def with_device_class(df: DataFrame, device_classes: Mapping[str, str]) -> DataFrame:
    """Filter to the collections in ``device_classes`` (class to ID) and add ``device_class``."""
    collection_id = F.col("collection_id")
    class_names = F.array(
        *(
            F.when(collection_id == class_collection_id, name)
            for name, class_collection_id in device_classes.items()
        )
    )
    return filter_by_collections(df, device_classes.values()).withColumn(
        "device_class", F.explode(F.array_compact(class_names))
    )


def with_member_count(df: DataFrame, memberships: DataFrame) -> DataFrame:
    """Add ``n_members``, the size of each row's collection."""
    member_counts = memberships.groupBy("collection_id").agg(
        F.count("*").alias("n_members")
    )
    return df.join(member_counts, "collection_id", "left").fillna(0, ["n_members"])


def get_grants(collections: DataFrame) -> DataFrame:
    """Return distinct ``(collection_id, principal)`` grants with normalized principal names."""
    principals = F.array_distinct(F.transform("granted_to", name_key))
    grants = collections.select(
        "collection_id", F.explode(principals).alias("principal")
    )
    return grants.where(F.col("principal") != "")


def filter_by_principals(
    df: DataFrame,
    collections: DataFrame,
    memberships: DataFrame,
    principals: Sequence[str] | None,
) -> DataFrame:
    """Filter to rows whose ``device_id`` is visible to at least one of the principals.

    ``None`` disables scoping, whereas an empty list returns no rows.
    """
    if principals is None:
        return df
    matches_principal = F.col("principal").isin(
        [name_key(F.lit(name)) for name in principals]
    )
    visible_members = filter_memberships(
        memberships, get_grants(collections).where(matches_principal)
    )
    return semi_join(df, visible_members.select("device_id"))


def expand_by_principal(
    df: DataFrame, collections: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Explode each row into one row per principal with access to its ``device_id``.

    ``n_grants`` counts the principal's granted collections that contain the device.
    """
    # Each device's array is bounded by the number of grants and is exploded only after the join.
    principals_by_device = (
        memberships.join(broadcast_if_small(get_grants(collections)), "collection_id")
        .groupBy("device_id")
        .agg(F.collect_list("principal").alias("viewers"))
    )
    n_grants = F.size("viewers") - F.size(F.array_remove("viewers", F.col("principal")))
    return (
        df.join(principals_by_device, "device_id")
        .withColumn("principal", F.explode(F.array_distinct("viewers")))
        .select("principal", *df.columns, n_grants.cast("long").alias("n_grants"))
    )
