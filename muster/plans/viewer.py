"""A view of an export, filtered by a report viewer's permissions and requested collections."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from muster.operators.scoping import (
    filter_by_collections,
    join_member_devices,
    filter_by_principals,
)
from muster.sources.export import Export


class ScopedView:
    """The ``devices`` the principals can access and their ``memberships`` in the given collections.

    Pass ``None`` for ``collections`` or ``principals`` to skip that filter.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str | Export,
        collections: Sequence[str] | None,
        principals: Sequence[str] | None,
    ) -> None:
        self.export = export = Export.of(spark, source)
        self.devices = export.devices
        self.memberships = filter_by_collections(export.memberships, collections)
        if principals is not None:
            self.devices, self.memberships = (
                filter_by_principals(
                    df, export.collections, export.memberships, principals
                )
                for df in (self.devices, self.memberships)
            )

    def members(self) -> DataFrame:
        """Return the scoped memberships joined to their devices."""
        return join_member_devices(self.export.devices, self.memberships)
