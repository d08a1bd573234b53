"""Device identity checks: duplicate MAC addresses, renamed devices and duplicate records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from muster.functions.text import name_key
from muster.operators.scoping import get_client_members
from muster.scaling.graphs import connected_components
from muster.scaling.joins import skew_join
from muster.scaling.ranking import top_k_per_group
from muster.storage.scratch import materialize


def _explode_macs(devices: DataFrame) -> DataFrame:
    device_macs = devices.select("device_id", F.explode("macs").alias("mac"))
    return device_macs.withColumn("mac", name_key("mac")).dropna(subset="mac")


def count_duplicate_macs(devices: DataFrame) -> DataFrame:
    """Return MACs that occur more than once in the fleet, with their count in ``n_fleet``."""
    counts = _explode_macs(devices).groupBy("mac").agg(F.count("*").alias("n_fleet"))
    return counts.where(F.col("n_fleet") > 1)


def find_duplicate_macs(devices: DataFrame) -> DataFrame:
    """Return the device-MAC rows whose address appears in :func:`count_duplicate_macs`."""
    return skew_join(_explode_macs(devices), count_duplicate_macs(devices), ["mac"])


def duplicate_macs(devices: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return each collection's members with a MAC that is duplicated anywhere in the fleet."""
    group_keys = ["collection_id", "device_id", "member_name", "mac"]
    return (
        memberships.join(find_duplicate_macs(devices), "device_id")
        .groupBy(*group_keys)
        .agg(F.count("*").alias("n_listed"), F.max("n_fleet").alias("n_fleet"))
    )


def find_renamed_devices(devices: DataFrame) -> DataFrame:
    """Return one row per device, site and distinct pair of records with mismatched names."""
    return (
        devices.select("device_id", "sites", F.inline(_name_mismatches()))
        .withColumn("site_code", F.explode(_distinct_sites()))
        .drop("sites")
    )


def count_renames() -> Column:
    """Count a device's rows in :func:`find_renamed_devices`; may be null if there are none."""
    return F.array_size(_name_mismatches()) * F.array_size(_distinct_sites())


def _distinct_sites() -> Column:
    return F.array_distinct(F.transform("sites", name_key))


def _name_mismatches() -> Column:
    """Return the distinct pairs of a device's identity records whose names differ.

    Compares the discovery record with the current inventory, and both with the inventory history.
    All of these are stored in the device's row, so no shuffle is needed.
    """

    def build_pair(current_prefix: str, previous: Column) -> Column:
        return F.struct(
            name_key(f"{current_prefix}device_name").alias("device_name"),
            name_key(f"{current_prefix}domain_name").alias("domain_name"),
            name_key(f"{current_prefix}guid").alias("guid"),
            name_key(previous["device_name"]).alias("previous_name"),
            name_key(previous["domain_name"]).alias("previous_domain"),
        )

    history = F.coalesce("identity_history", F.array())
    pairs = F.concat(
        F.array(build_pair("", F.col("identity_current"))),
        F.transform(history, lambda record: build_pair("", record)),
        F.transform(history, lambda record: build_pair("identity_current.", record)),
    )
    mismatches = F.filter(
        pairs, lambda pair: pair["device_name"] != pair["previous_name"]
    )
    return F.array_distinct(mismatches)


def identity_drift(devices: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return the clients in each collection that are recorded under more than one name."""
    renamed = get_client_members(memberships).join(
        find_renamed_devices(devices), "device_id"
    )
    return renamed.select(
        "collection_id",
        "device_id",
        "device_name",
        "domain_name",
        "guid",
        "site_code",
        "previous_name",
        "previous_domain",
    )


def find_duplicate_clusters(
    devices: DataFrame, max_devices_per_id: int = 20
) -> DataFrame:
    """Cluster device records that are transitively linked by shared MACs or GUIDs.

    Identifiers shared by more than ``max_devices_per_id`` devices are assumed to come from a
    virtual adapter or disk image and are ignored. ``is_newest`` flags the record with the latest
    hardware scan in each cluster.
    """
    cluster_members = materialize(
        connected_components(
            _build_shared_identifier_edges(devices, max_devices_per_id)
        )
        .withColumnRenamed("node", "device_id")
        .join(devices.select("device_id", "hardware_scan_at"), "device_id"),
        "clusters",
    )
    clusters = cluster_members.groupBy("component").agg(
        F.min("device_id").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        F.max(F.struct("hardware_scan_at", "device_id"))["device_id"].alias(
            "newest_id"
        ),
    )
    return skew_join(cluster_members, clusters, ["component"]).select(
        "device_id",
        "cluster_id",
        "cluster_size",
        (F.col("device_id") == F.col("newest_id")).alias("is_newest"),
    )


def _build_shared_identifier_edges(
    devices: DataFrame, max_devices_per_id: int
) -> DataFrame:
    """Build edges from the devices sharing an identifier to the one with the lowest device ID."""
    id_key = ["kind", "value"]
    macs = devices.select(
        "device_id",
        F.lit("mac").alias("kind"),
        F.explode(F.array_distinct(F.transform("macs", name_key))).alias("value"),
    )
    guids = devices.select(
        "device_id", F.lit("guid").alias("kind"), name_key("guid").alias("value")
    )
    identifiers = macs.unionByName(guids).where(F.col("value") != "")
    # One device over the limit is enough to exclude an identifier, so avoid shuffling the rest.
    candidates = top_k_per_group(
        identifiers, id_key, [F.col("device_id")], max_devices_per_id + 1
    )
    id_window = Window.partitionBy(*id_key)
    return (
        candidates.select(
            F.col("device_id").alias("node"),
            F.min("device_id").over(id_window).alias("neighbour"),
            F.count("*").over(id_window).alias("n_holders"),
        )
        .where(F.col("n_holders").between(2, max_devices_per_id))
        .drop("n_holders")
    )
