"""Application deployment reports.

The reports can be filtered by ``application``, ``collection`` or ``assignment``, and restricted to
the devices visible to the given ``principals``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from muster.operators import deployments
from muster.operators.scoping import filter_by_principals
from muster.plans import site
from muster.sources.export import Export
from muster.storage.scratch import new_scratch_path, workspace
from muster.storage.tables import StagedWrite, StoredTable


def _get_current_reports(
    export: Export,
    application: str | None = None,
    collection: str | None = None,
    assignment: str | None = None,
    principals: Sequence[str] | None = None,
) -> DataFrame:
    catalog = deployments.deployment_catalog(
        export.collections, application, collection, assignment
    )
    reports = deployments.current_reports(export.app_assets, catalog)
    if principals is None:
        return reports
    return filter_by_principals(
        reports, export.collections, export.memberships, principals
    )


def deployment_catalog(
    spark: SparkSession,
    source: str,
    *,
    application: str | None = None,
    collection: str | None = None,
) -> DataFrame:
    """List application assignments with their target collection and policy.

    Args:
        application: Application to filter by. Defaults to all applications.
        collection: Collection to filter by. Defaults to all collections.
    """
    collections = Export(spark, source).collections
    return deployments.deployment_catalog(collections, application, collection)


def deployment_report(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    application: str | None = None,
    collection: str | None = None,
    assignment: str | None = None,
    principals: Sequence[str] | None = None,
) -> DataFrame:
    """Write the deployment report tables and return each machine's state per assignment.

    Args:
        output: Output directory for the ``details``, ``status_shares`` and ``subtotals`` tables,
            which are published only after all three have been staged.
    """
    export = Export(spark, source)
    export.load("app_assets", "collections", "devices")
    output = output or new_scratch_path(spark, "deployment-report")

    def stage_table(table_name: str, df: DataFrame) -> StagedWrite:
        return StoredTable(spark, f"{output}/{table_name}").prepare(df)

    reports = _get_current_reports(
        export, application, collection, assignment, principals
    )
    with workspace(spark):
        details = stage_table(
            "details", deployments.deployment_details(reports, export.devices)
        )
    subtotals = stage_table(
        "subtotals", deployments.machine_rollup(details.rows, are_distinct=True)
    )
    shares = stage_table(
        "status_shares", deployments.status_share_from_rollup(subtotals.rows)
    )
    for staged_write in (details, subtotals, shares):
        staged_write.publish()
    return details.rows


def deployment_report_localized(
    spark: SparkSession,
    source: str,
    *,
    application: str | None = None,
    collection: str | None = None,
    assignment: str | None = None,
    principals: Sequence[str] | None = None,
    locale: str = site.LOCALE,
) -> DataFrame:
    """List each machine's state per assignment, with localized code descriptions.

    Args:
        locale: Locale of the descriptions. Codes without a translation fall back to their key.
    """
    export = Export(spark, source)
    reports = _get_current_reports(
        export, application, collection, assignment, principals
    )
    return deployments.localized_details(
        reports, export.devices, export.code_names, locale
    )


def deployment_status_share(
    spark: SparkSession,
    source: str,
    *,
    application: str | None = None,
    collection: str | None = None,
    assignment: str | None = None,
    principals: Sequence[str] | None = None,
) -> DataFrame:
    """Compute the share of machines in each status per assignment."""
    export = Export(spark, source)
    reports = _get_current_reports(
        export, application, collection, assignment, principals
    )
    return deployments.status_share(reports)


def deployment_rollup(
    spark: SparkSession,
    source: str,
    *,
    application: str | None = None,
    collection: str | None = None,
    assignment: str | None = None,
    principals: Sequence[str] | None = None,
) -> DataFrame:
    """Count each assignment's machines per enforcement state, with subtotals and a total."""
    export = Export(spark, source)
    reports = _get_current_reports(
        export, application, collection, assignment, principals
    )
    return deployments.machine_rollup(reports)


def deployment_error_hotspots(spark: SparkSession, source: str) -> DataFrame:
    """Return each application's top three error codes by device count, with the top OS for each."""
    export = Export(spark, source)
    catalog = deployments.deployment_catalog(export.collections)
    return deployments.get_error_hotspots(
        _get_current_reports(export), catalog, export.devices
    )
