"""DuckDB SQL equivalents of :mod:`muster.plans.deployments`."""

from muster.plans.shared_sql import name_key

_DEPLOYMENT_ENTRIES = """
    SELECT collection_id, collection_name, entry.*
    FROM (SELECT *, unnest(deployments) AS entry FROM collections)
"""

_POLICIES = f"SELECT assignment_id, max(policy_id) AS policy_id FROM ({_DEPLOYMENT_ENTRIES}) GROUP BY ALL"

_COUNTED_REPORTS = f"""
    SELECT *,
           CASE status_type WHEN 1 THEN 'Compliant' WHEN 2 THEN 'In_Progress'
                WHEN 3 THEN 'Requirements_Not_Met' WHEN 4 THEN 'Unknown' WHEN 5 THEN 'Error'
           END AS status,
           {name_key("machine_name")} AS machine
    FROM (
        SELECT * FROM app_assets
        WHERE feed = 'error' AND status_type = 5 AND app_status_type = 5 AND error_code IS NOT NULL
        UNION ALL
        SELECT * REPLACE (NULL AS error_code) FROM app_assets
        WHERE feed IN ('general', 'unmet') AND status_type = app_status_type AND status_type <> 5
        UNION ALL
        SELECT * REPLACE (
            NULL AS error_code, 4 AS status_type, 4000 AS enforcement_state, 0 AS info_code)
        FROM app_assets WHERE feed = 'unknown')
    JOIN ({_POLICIES}) USING (assignment_id, policy_id)
"""

DEPLOYMENT_CATALOG = f"""
    SELECT DISTINCT application, collection_id, collection_name, assignment_id, newest.policy_id
    FROM ({_DEPLOYMENT_ENTRIES}) JOIN ({_POLICIES}) newest USING (assignment_id)
"""

DEPLOYMENT_REPORT = f"""
    SELECT DISTINCT assignment_id, machine AS machine_name, info_code, status_type, status,
           enforcement_state, error_code, changes_persisted, client_state_description
    FROM ({_COUNTED_REPORTS}) LEFT JOIN devices USING (device_id)
"""


def _localize_sql(key: str) -> str:
    return f"coalesce((SELECT min(wording) FROM german WHERE code_key = {key}), {key})"


DEPLOYMENT_REPORT_LOCALIZED = f"""
    WITH german AS (
        SELECT code_key, entry.wording AS wording
        FROM (SELECT code_key, unnest(translations) AS entry FROM code_names)
        WHERE entry.locale = 'de-DE')
    SELECT DISTINCT assignment_id, machine AS machine_name, status_type, enforcement_state,
           {_localize_sql("'State1702.' || enforcement_state")} AS enforcement_text,
           {_localize_sql("'Error' || error_code")} AS error_text,
           {_localize_sql("'CH_ClientState' || client_state")} AS client_state_text
    FROM ({_COUNTED_REPORTS}) LEFT JOIN devices USING (device_id)
"""

DEPLOYMENT_STATUS_SHARE = f"""
    SELECT *, n_machines / nullif(sum(n_machines) OVER (PARTITION BY assignment_id), 0)
              AS machine_share
    FROM (
        SELECT assignment_id, status, count(DISTINCT machine) AS n_machines
        FROM ({_COUNTED_REPORTS}) GROUP BY ALL)
"""

DEPLOYMENT_ROLLUP = f"""
    WITH reports AS ({_COUNTED_REPORTS})
    SELECT assignment_id, 'state' AS grain, status, enforcement_state,
           count(DISTINCT machine) AS n_machines
    FROM reports GROUP BY assignment_id, status, enforcement_state
    UNION ALL
    SELECT assignment_id, 'status', status, NULL, count(DISTINCT machine)
    FROM reports GROUP BY assignment_id, status
    UNION ALL
    SELECT assignment_id, 'total', NULL, NULL, count(DISTINCT machine)
    FROM reports GROUP BY assignment_id
"""

DEPLOYMENT_ERROR_HOTSPOTS = f"""
    WITH hit AS (
        SELECT DISTINCT application, error_code, device_id, os_name
        FROM ({_COUNTED_REPORTS})
        JOIN ({_DEPLOYMENT_ENTRIES}) USING (assignment_id)
        LEFT JOIN devices USING (device_id)
        WHERE feed = 'error' AND application IS NOT NULL),
    top_systems AS (
        SELECT application, error_code, os_name AS top_os FROM hit WHERE os_name IS NOT NULL
        GROUP BY application, error_code, os_name
        QUALIFY 1 = row_number() OVER (
            PARTITION BY application, error_code ORDER BY count(*) DESC, os_name))
    SELECT application,
           row_number() OVER (
               PARTITION BY application ORDER BY n_devices DESC, error_code)::INTEGER AS place,
           error_code, n_devices, top_os
    FROM (SELECT application, error_code, count(*) AS n_devices FROM hit GROUP BY ALL)
    LEFT JOIN top_systems USING (application, error_code)
    QUALIFY place <= 3
"""
