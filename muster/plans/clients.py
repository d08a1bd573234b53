"""Reports on the fleet's client agents, operating systems, collections and users."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from muster.operators import census, clients, overlap, scoping, users
from muster.plans import site
from muster.plans.viewer import ScopedView
from muster.sources.export import Export
from muster.sources.settings import get_exported_settings


def connectivity(
    spark: SparkSession, source: str, *, run_time: datetime = site.EXPORT_TIME
) -> DataFrame:
    """Count clients using the internet gateway and clients online on the intranet."""
    return clients.connectivity(Export(spark, source).devices, run_time)


def client_versions(
    spark: SparkSession,
    source: str,
    *,
    collections: Sequence[str] | None = None,
    principals: Sequence[str] | None = None,
) -> DataFrame:
    """Count clients by collection, version and type to track an agent upgrade."""
    return clients.client_versions(
        ScopedView(spark, source, collections, principals).members()
    )


def signature_versions(spark: SparkSession, source: str) -> DataFrame:
    """Report the top five antimalware signature versions, plus "Other", per enabled collection."""
    export = Export(spark, source)
    settings = get_exported_settings(export.collections)
    return clients.signature_versions(export.devices, export.memberships, settings)


def os_census(
    spark: SparkSession, source: str, *, collapse_equal_counts: bool = False
) -> DataFrame:
    """Count devices registered in the directory by operating system and release.

    Args:
        collapse_equal_counts: Reproduce the undercount in legacy reports, for reconciliation.
    """
    devices = Export(spark, source).devices
    return census.os_census(devices, collapse_equal_counts=collapse_equal_counts)


def scoped_devices(spark: SparkSession, source: str) -> DataFrame:
    """List the devices visible to each principal through its collection grants."""
    export = Export(spark, source)
    devices = export.devices.select("device_id", "device_name", "client_version")
    return scoping.expand_by_principal(devices, export.collections, export.memberships)


def devices_of_user_group(
    spark: SparkSession, source: str, *, user_group: str | None = None
) -> DataFrame:
    """List the devices linked to each user group's members, for targeting software deployments.

    Args:
        user_group: User group to filter by. Defaults to all groups.
    """
    export = Export(spark, source)
    return users.get_user_group_devices(
        export.directory_users, export.devices, user_group
    )


def approx_collection_overlap(
    spark: SparkSession, source: str, *, min_overlap: float = 0.15
) -> DataFrame:
    """Find overlapping collections, whose shared devices are counted or targeted twice.

    Args:
        min_overlap: Minimum estimated Jaccard similarity (intersection over union) of the members.
    """
    return overlap.estimate_collection_overlap(
        Export(spark, source).memberships, min_overlap
    )
