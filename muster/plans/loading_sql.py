"""DuckDB SQL equivalent of the source load audit in :mod:`muster.plans.loading`."""


def _audit_sql(table: str, foreign_key: str, valid_keys_sql: str) -> str:
    return f"""
    SELECT '{table}' AS source_table, count(*) AS n_rows,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS n_repeats,
           count(*) FILTER (has_device IS NOT TRUE) AS n_no_device,
           count(*) FILTER (has_key IS NOT TRUE) AS n_bad_reference,
           count(*) FILTER (has_device AND has_key) AS n_sound
    FROM (
        SELECT device_id IN (SELECT device_id FROM devices) AS has_device,
               {foreign_key} IN ({valid_keys_sql}) AS has_key
        FROM {table})
    """


SOURCE_LOAD_AUDIT = " UNION ALL ".join(
    [
        _audit_sql(
            "memberships", "collection_id", "SELECT collection_id FROM collections"
        ),
        _audit_sql("update_status", "update_id", "SELECT item_id FROM update_catalog"),
        _audit_sql(
            "downloads",
            "boundary_group",
            "SELECT unnest(boundary_groups) FROM site_systems",
        ),
        _audit_sql(
            "app_assets",
            "assignment_id",
            "SELECT unnest(deployments).assignment_id FROM collections",
        ),
    ]
)
