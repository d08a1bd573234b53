"""Declared schemas for the source tables, and schema validation.

Views keyed by a device, collection, server or account are nested in that entity's row. A null
struct means that the view has no matching row.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StructType

SCHEMAS = {
    # One row per discovered computer; device_id is unique.
    "devices": """
        device_id bigint, device_name string, netbios_name string, guid string,
        resource_type int, domain_name string, dns_domain string, distinguished_name string,
        is_client boolean, client_version string, client_type int,
        os_name string, directory_os string, os_build string, vm_host string,
        macs array<string>, sites array<string>, discovered_at array<timestamp_ntz>,
        computer struct<domain_name: string, role_list: string>,
        os struct<caption: string, service_pack: string>,
        identity_current struct<device_name: string, domain_name: string, guid: string>,
        identity_history array<struct<device_name: string, domain_name: string>>,
        assigned_at timestamp_ntz, hardware_scan_at timestamp_ntz, software_scan_at timestamp_ntz,
        is_online boolean, is_on_internet boolean, access_point string,
        update_scan_at timestamp_ntz, scan_location string,
        push struct<error_code: int>, antimalware struct<signature_version: string>,
        last_evaluation int, client_state int, client_state_description string,
        health_results array<struct<
            check_guid: string, evaluated_at: timestamp_ntz,
            result_code: int, result_type: int, result_detail: string>>,
        is_super_peer boolean,
        option_files array<struct<file_path: string, body: string, collected_at: timestamp_ntz>>
    """,
    # One row per collection and member; the pair is unique.
    "memberships": """
        collection_id string, device_id bigint, member_name string, is_client_member boolean
    """,
    # One row per named set of devices, with its settings; collection_id is unique.
    "collections": """
        collection_id string, collection_name string,
        service_windows array<struct<
            window_name: string, description: string, start_at: timestamp_ntz,
            duration_min: int, is_enabled: boolean, updates_only: boolean>>,
        window_plan struct<
            plan_year: int, first_month: int, last_month: int,
            offset_days: int, offset_weeks: int>,
        profile struct<
            label: string, device_class: string, title_like: string,
            excludes: array<string>, also_like: string, newest_only: boolean>,
        metric_config struct<
            device_class: string, metric_name: string,
            updates_last: string, updates_overall: string, signatures: string>,
        granted_to array<string>,
        deployments array<struct<assignment_id: string, application: string, policy_id: string>>
    """,
    # One row per update or update group; item_id is unique.
    "update_catalog": """
        item_id bigint, item_uid string, item_kind string, title string, created_at timestamp_ntz,
        bulletin_id string, article_id string, description string, revised_at timestamp_ntz,
        severity int, relations array<struct<to_uid: string, relation_type: int>>
    """,
    # Latest update status reported by devices; (device_id, update_id) is not unique.
    "update_status": """
        device_id bigint, update_id bigint, status int, topic int, state_code int,
        changed_at timestamp_ntz, checked_at timestamp_ntz
    """,
    # Changes to update_status and devices since the export; rows with the same seq are duplicates.
    "change_feed": """
        seq bigint, changed_at timestamp_ntz, entity string, device_id bigint, update_id bigint,
        is_deleted boolean, status int, topic int, state_code int,
        device struct<
            device_name: string, is_client: boolean, client_version: string,
            os_name: string, directory_os: string, os_build: string,
            is_online: boolean, is_on_internet: boolean, access_point: string,
            update_scan_at: timestamp_ntz, scan_location: string>
    """,
    # One row per code that has a name or translations; code_key is unique.
    "code_names": """
        code_key string, topic int, state_code int, state_name string, flag bigint,
        translations array<struct<locale: string, wording: string>>
    """,
    # Server and agent log messages; rows with the same record_id are duplicates.
    "status_messages": """
        record_id bigint, logged_at timestamp_ntz, site_code string, machine string,
        component string, message_code int, severity int, detail string
    """,
    # One row per chunk of a content download.
    "downloads": """
        download_id bigint, device_id bigint, started_at timestamp_ntz, byte_count bigint,
        package_id string, source_type int, download_type int, source_host string,
        boundary_group string
    """,
    # One row per infrastructure server; server_path is unique.
    "site_systems": """
        server_path string, site_code string, machine string, components array<string>,
        site_roles array<struct<role_type: int, resource_type: string>>,
        boundary_groups array<string>,
        packages array<struct<package_id: string, package_type: int, package_state: int>>
    """,
    # Application assignment status reported by machines; the union of four feeds.
    "app_assets": """
        assignment_id string, policy_id string, feed string, device_id bigint,
        machine_name string, info_code int, status_type int, app_status_type int,
        enforcement_state int, changes_persisted boolean, error_code bigint
    """,
    # One row per user account; account_id is unique.
    "directory_users": """
        account_id bigint, user_name string, user_groups array<string>,
        device_links array<struct<device_name: string, is_active: boolean>>
    """,
}

# Source types that can be cast to each declared type. Timestamp casts use the session time zone.
_COMPATIBLE_SOURCE_TYPES = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "timestamp_ntz": {"timestamp"},
}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a source or has an incompatible type."""


def get_declared_schema(table_name: str) -> StructType:
    """Return the declared schema of a source table. Requires an active SparkSession."""
    return StructType.fromDDL(SCHEMAS[table_name])


def enforce_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Cast ``df`` to the table's declared schema, or raise an error listing every mismatch.

    Validation ignores extra columns and column order.
    """
    expected_schema = get_declared_schema(table_name)
    if df.schema == expected_schema:
        return df
    mismatches = list(_find_schema_mismatches(table_name, df.schema, expected_schema))
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
    return df.to(expected_schema)


def _find_schema_mismatches(
    path: str, actual: DataType | None, expected: DataType
) -> Iterator[str]:
    if actual is None:
        yield f"{path} is missing"
    elif isinstance(actual, StructType) and isinstance(expected, StructType):
        field_types = {field.name.lower(): field.dataType for field in actual}
        for field in expected:
            yield from _find_schema_mismatches(
                f"{path}.{field.name}", field_types.get(field.name), field.dataType
            )
    elif isinstance(actual, ArrayType) and isinstance(expected, ArrayType):
        yield from _find_schema_mismatches(
            f"{path}[]", actual.elementType, expected.elementType
        )
    else:
        actual_type = actual.simpleString()
        expected_type = expected.simpleString()
        if (
            actual_type != expected_type
            and actual_type not in _COMPATIBLE_SOURCE_TYPES.get(expected_type, ())
        ):
            yield f"{path} is {actual_type}, expected {expected_type}"
