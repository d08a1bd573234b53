"""DuckDB reference queries for :mod:`muster.plans.compliance`."""

from muster.plans.shared_sql import CATALOG_RELATIONS, RUN_TIME

_SELECTED_GROUPS = """
    SELECT c.collection_id, c.profile.label AS label, g.item_id AS group_id, g.title, g.created_at
    FROM collections c, update_catalog g
    WHERE g.item_kind = 'group' AND (
        lower(g.title) LIKE lower(c.profile.also_like)
        OR lower(g.title) LIKE lower(c.profile.title_like) AND NOT EXISTS (
            SELECT 1 FROM unnest(c.profile.excludes) AS excluded (pattern)
            WHERE lower(g.title) LIKE lower(pattern)))
    QUALIFY c.profile.newest_only IS NOT TRUE OR 1 = row_number() OVER (
        PARTITION BY c.collection_id ORDER BY g.created_at DESC NULLS LAST, g.item_id DESC)
"""


def _verdict_ctes(status_relation: str = "update_status") -> str:
    """Build the ``picked``, ``required``, ``states``, ``members`` and ``verdicts`` CTEs."""
    return f"""
    WITH picked AS ({_SELECTED_GROUPS}),
    required AS (
        SELECT DISTINCT picked.collection_id, s.device_id, s.update_id, s.topic, s.state_code
        FROM picked
        JOIN ({CATALOG_RELATIONS}) r ON r.item_id = picked.group_id AND r.relation_type = 1
        JOIN {status_relation} s ON s.update_id = r.update_id AND s.status = 2),
    states AS (
        SELECT collection_id, device_id, update_id, flag,
               coalesce(state_name, 'Up To Date') AS state_name
        FROM required JOIN code_names USING (topic, state_code)),
    members AS (
        SELECT c.collection_id, c.profile.label AS label, c.profile.device_class AS device_class,
               m.device_id, d.vm_host, d.update_scan_at,
               d.netbios_name || '.' || d.computer.domain_name AS inventory_name,
               d.device_name || '.' || d.dns_domain AS discovered_name,
               CASE WHEN d.device_id IS NULL THEN 'no_device'
                    WHEN d.computer IS NULL THEN 'no_computer'
                    WHEN d.os IS NULL THEN 'no_os' END AS lacks
        FROM collections c
        JOIN memberships m USING (collection_id)
        LEFT JOIN devices d ON d.device_id = m.device_id
        WHERE c.profile IS NOT NULL),
    verdicts AS (
        SELECT members.*, state_mask, coalesce(n_updates, 0) AS n_updates,
               CASE WHEN lacks IS NOT NULL THEN 'Unknown'
                    WHEN state_mask & 3584 <> 0 THEN 'Failed'
                    WHEN state_mask & 2 <> 0 THEN 'State Unknown'
                    WHEN coalesce(state_mask, 1) = 1 THEN 'Compliant'
                    ELSE 'In Progress' END AS compliance
        FROM members LEFT JOIN (
            SELECT collection_id, device_id, bit_or(flag) AS state_mask,
                   count(DISTINCT update_id) AS n_updates
            FROM states GROUP BY ALL) USING (collection_id, device_id))
    """


def snapshot_rows_sql(status_relation: str = "update_status") -> str:
    """Build the snapshot query, without timestamp columns, for a status table or subquery."""
    return f"""{_verdict_ctes(status_relation)}
    SELECT collection_id, label, device_class, device_id, inventory_name AS full_name,
           coalesce(state_name, 'Up To Date') AS state_name, compliance, vm_host
    FROM verdicts LEFT JOIN states USING (collection_id, device_id)
    WHERE lacks IS NULL
    UNION
    SELECT collection_id, label, device_class, device_id, discovered_name, 'Unknown', 'Unknown',
           vm_host
    FROM verdicts WHERE lacks IS NOT NULL
    """


SELECT_UPDATE_GROUPS = f"""
    SELECT picked.*, (
        SELECT count(*) FROM ({CATALOG_RELATIONS})
        WHERE item_id = picked.group_id AND relation_type = 1) AS n_updates
    FROM ({_SELECTED_GROUPS}) picked
"""

REQUIRED_UPDATE_STATES = f"""{_verdict_ctes()}
    SELECT DISTINCT collection_id, label, device_id, update_id, state_name
    FROM members JOIN states USING (collection_id, device_id)
    WHERE lacks IS NULL OR lacks = 'no_os'
"""

DEVICE_UPDATE_STATES = f"""{_verdict_ctes()}
    SELECT DISTINCT collection_id, label, device_id, inventory_name AS full_name, vm_host,
           update_id, coalesce(state_name, 'Up To Date') AS state_name
    FROM members LEFT JOIN states USING (collection_id, device_id) WHERE lacks IS NULL
"""

DEVICE_VERDICTS = f"""{_verdict_ctes()}
    SELECT collection_id, label, device_id, n_updates, state_mask, compliance
    FROM verdicts WHERE lacks IS NULL
"""

BACKFILL_UNKNOWN = f"""{_verdict_ctes()}
    SELECT collection_id, label, device_id, discovered_name AS full_name, vm_host, lacks AS reason
    FROM members WHERE lacks IS NOT NULL
"""

COMPLIANCE_SNAPSHOT_REFRESH = f"""
    SELECT *, {RUN_TIME} AS snapshot_at, {RUN_TIME} AS snapshot_minute FROM ({snapshot_rows_sql()})
"""

COMPLIANCE_COUNTS = f"""
    SELECT label, compliance, count(full_name) AS n_rows, count(DISTINCT device_id) AS n_devices
    FROM ({snapshot_rows_sql()}) GROUP BY ALL
"""


def _collection_counts_sql(metric_flag: str, label_suffix: str) -> str:
    return f"""
    SELECT c.collection_id, c.metric_config.metric_name AS metric_name, compliance,
           count(full_name) AS n_rows, count(DISTINCT s.device_id) AS n_devices
    FROM collections c
    JOIN memberships m USING (collection_id)
    JOIN ({snapshot_rows_sql()}) s ON s.device_id = m.device_id
        AND lower(s.label) = lower(c.metric_config.device_class || '{label_suffix}')
    WHERE lower(c.metric_config.{metric_flag}) = 'true'
    GROUP BY ALL
    """


COMPLIANCE_BY_COLLECTION = _collection_counts_sql(
    "updates_last", ".Patching.Required.Last"
)

OVERALL_COMPLIANCE_BY_COLLECTION = _collection_counts_sql(
    "updates_overall", ".Patching.Required.Overall"
)

COMPLIANCE_EVIDENCE_GAPS = f"""{_verdict_ctes()}
    SELECT * FROM (
        SELECT collection_id, label, device_id,
               CASE WHEN collection_id NOT IN (SELECT collection_id FROM picked) THEN 'no_group'
                    WHEN update_scan_at IS NULL THEN 'never_scanned'
                    WHEN EXISTS (
                        SELECT 1 FROM required r
                        WHERE r.collection_id = v.collection_id AND r.device_id = v.device_id)
                    THEN 'still_required'
                    WHEN update_scan_at < (
                        SELECT max(created_at) FROM picked WHERE collection_id = v.collection_id)
                    THEN 'scan_too_old' END AS reason,
               update_scan_at
        FROM verdicts v WHERE compliance = 'Compliant')
    WHERE reason IS NOT NULL
"""

COMPLIANCE_SNAPSHOT_LEGACY = f"""{_verdict_ctes()},
    judged_rows AS (
        SELECT DISTINCT collection_id, label, device_class,
               CASE WHEN label = 'Servers.Patching.Required.Overall' AND n_updates = 0 THEN NULL
                    ELSE device_id END AS device_id,
               inventory_name AS full_name, coalesce(state_name, 'Up To Date') AS state_name,
               compliance, vm_host
        FROM verdicts LEFT JOIN states USING (collection_id, device_id)
        WHERE lacks IS NULL)
    SELECT * FROM judged_rows
    UNION ALL
    SELECT collection_id, label, device_class, device_id, discovered_name, 'Unknown', 'Unknown',
           vm_host
    FROM members m
    WHERE NOT EXISTS (
        SELECT 1 FROM judged_rows earlier
        WHERE earlier.device_id = m.device_id AND earlier.collection_id <= m.collection_id
            AND earlier.device_class IS NOT DISTINCT FROM m.device_class)
    QUALIFY row_number() OVER (PARTITION BY device_class, device_id ORDER BY collection_id) = 1
"""

LEGACY_COUNT_DIFFERENCES = f"""
    SELECT label, compliance, count(full_name) FILTER (is_legacy) AS legacy_rows,
           count(full_name) FILTER (NOT is_legacy) AS current_rows,
           count(DISTINCT device_id) FILTER (is_legacy) AS legacy_devices,
           count(DISTINCT device_id) FILTER (NOT is_legacy) AS current_devices
    FROM (
        SELECT *, true AS is_legacy FROM ({COMPLIANCE_SNAPSHOT_LEGACY})
        UNION ALL SELECT *, false FROM ({snapshot_rows_sql()}))
    GROUP BY label, compliance
    HAVING legacy_rows <> current_rows OR legacy_devices <> current_devices
"""


def verdict_transitions_sql(updated_status_relation: str) -> str:
    """Build SQL that counts members by their verdicts under the exported and updated statuses."""
    return f"""
    SELECT collection_id, earlier.label, earlier.compliance AS compliance_before,
           later.compliance AS compliance_after, count(*) AS n_devices
    FROM ({_verdict_ctes()} SELECT * FROM verdicts) earlier
    JOIN ({_verdict_ctes(updated_status_relation)} SELECT * FROM verdicts) later
        USING (collection_id, device_id)
    GROUP BY ALL
    """
