"""DuckDB reference queries for the results of :mod:`muster.plans.patching`."""

from muster.plans.shared_sql import (
    CATALOG_RELATIONS,
    FAILURE_STATES,
    SEVERITY_LABEL,
    name_key,
)

_GROUP_UPDATES = f"""
    SELECT g.item_id AS group_id, g.item_uid AS group_uid, u.*
    FROM update_catalog g
    JOIN ({CATALOG_RELATIONS}) r ON r.item_id = g.item_id AND r.relation_type = 1
    JOIN (
        SELECT item_id AS update_id, bulletin_id, article_id, title, description, revised_at,
               {SEVERITY_LABEL} AS severity_label
        FROM update_catalog) u ON u.update_id = r.update_id
    WHERE g.item_kind = 'group'
"""

_REQUIRED_ROWS = f"""
    SELECT s.*, f.topic IS NOT NULL AS failed, u.severity
    FROM update_status s
    LEFT JOIN ({FAILURE_STATES}) f ON f.topic = s.topic AND f.state_code = s.state_code
    LEFT JOIN update_catalog u ON u.item_id = s.update_id
    WHERE status = 2
"""

MISSING_UPDATES = f"""
    SELECT DISTINCT group_uid, collection_id, device_id, netbios_name,
           CASE WHEN os.caption ILIKE '%2003%' THEN '2003'
                WHEN os.caption ILIKE '%2008 R2%' THEN '2008 R2'
                WHEN os.caption ILIKE '%2008%' THEN '2008'
                WHEN os.caption ILIKE '%2012 R2%' THEN '2012 R2'
                WHEN os.caption ILIKE '%2012%' THEN '2012' ELSE 'Other' END AS os_family,
           CASE WHEN computer.role_list ILIKE '%Domain_Controller%' THEN 'DC'
                WHEN distinguished_name ILIKE '%DC=corp,DC=example%' THEN 'corp'
                WHEN domain_name ILIKE '%plant%' THEN 'plant' ELSE 'Other' END AS device_role,
           list_min(regexp_extract_all(os.service_pack, '[1-5]')) AS service_pack,
           bulletin_id, article_id, title, description, revised_at, severity_label
    FROM ({_GROUP_UPDATES})
    JOIN update_status USING (update_id)
    JOIN devices USING (device_id)
    JOIN memberships USING (device_id)
    JOIN collections USING (collection_id)
    WHERE status = 2 AND os IS NOT NULL AND profile IS NOT NULL
"""

UPDATES_TO_APPLY = f"""
    SELECT group_uid,
           row_number() OVER (
               PARTITION BY group_uid
               ORDER BY severity_label, bulletin_id NULLS FIRST, article_id NULLS FIRST,
                        title NULLS FIRST, description NULLS FIRST, revised_at NULLS FIRST
           )::INTEGER AS row_no,
           * EXCLUDE (group_uid)
    FROM (
        SELECT DISTINCT * EXCLUDE (group_id, update_id) FROM ({_GROUP_UPDATES})
        WHERE update_id IN (SELECT update_id FROM update_status WHERE status = 2))
"""

UPDATE_GROUP_SUMMARY = f"""
    WITH targets AS (
        SELECT item_id AS group_id, collection_id, collection_name,
               profile.device_class AS device_class
        FROM update_catalog, collections
        WHERE item_kind = 'group' AND strftime(created_at, '%Y-%m') = '2024-01'
            AND NOT regexp_matches(lower(title), 'office|pilot')
            AND CASE profile.device_class
                WHEN 'Servers' THEN title ILIKE '%serv%req%month%' AND title NOT ILIKE '%critical%'
                WHEN 'Workstations' THEN title ILIKE '%works%req%month%' END),
    reported AS (
        SELECT group_id, device_id, max(status) AS worst
        FROM ({_GROUP_UPDATES}) JOIN update_status USING (update_id)
        WHERE status IN (0, 2) GROUP BY ALL),
    judged AS (
        SELECT targets.*,
               CASE WHEN device_id IS NULL THEN NULL WHEN worst = 2 THEN 'lacking'
                    WHEN worst = 0 OR update_scan_at IS NULL THEN 'unknown'
                    ELSE 'compliant' END AS verdict
        FROM targets
        LEFT JOIN memberships USING (collection_id)
        LEFT JOIN devices USING (device_id)
        LEFT JOIN reported USING (group_id, device_id))
    SELECT group_id, collection_id, collection_name, device_class, count(verdict) AS total,
           count(*) FILTER (verdict = 'unknown') AS n_unknown,
           count(*) FILTER (verdict = 'compliant') AS n_compliant,
           count(*) FILTER (verdict = 'lacking') AS n_not_compliant,
           n_compliant / nullif(total, 0) AS compliant_share
    FROM judged GROUP BY group_id, collection_id, collection_name, device_class
"""

SUPERSEDED_UPDATE_PLAN = f"""
    WITH RECURSIVE steps AS (
        SELECT * FROM ({CATALOG_RELATIONS}) WHERE relation_type = 6 AND item_id <> update_id),
    walks AS (
        SELECT item_id AS replacement_id, created_at, item_id AS update_id, 0 AS hops
        FROM update_catalog WHERE item_id NOT IN (SELECT update_id FROM steps)
        UNION
        SELECT replacement_id, created_at, steps.update_id, hops + 1
        FROM walks JOIN steps ON steps.item_id = walks.update_id
        WHERE hops < (SELECT count(*) FROM steps)),
    chosen AS (
        SELECT * FROM walks WHERE hops > 0
        QUALIFY 1 = row_number() OVER (
            PARTITION BY update_id ORDER BY created_at DESC NULLS LAST, replacement_id DESC, hops))
    SELECT DISTINCT device_id, update_id, replacement_id, hops,
           EXISTS (
               SELECT 1 FROM update_status other
               WHERE other.device_id = s.device_id AND other.update_id = replacement_id
                   AND other.status = 3) AS already_installed
    FROM update_status s JOIN chosen USING (update_id) WHERE status = 2
"""

UPDATE_EXPOSURE = f"""
    WITH required AS ({_REQUIRED_ROWS}),
    installed AS (
        SELECT device_id, update_id FROM update_status WHERE status = 3
        EXCEPT SELECT device_id, update_id FROM required),
    counts AS (
        SELECT item_id AS update_id, title, {SEVERITY_LABEL} AS severity_label,
               (SELECT count(DISTINCT device_id) FROM required r WHERE r.update_id = item_id)
                   AS n_required,
               (SELECT count(DISTINCT device_id) FROM required r
                WHERE r.update_id = item_id AND failed) AS n_failed,
               (SELECT count(*) FROM installed i WHERE i.update_id = item_id) AS n_installed
        FROM update_catalog WHERE item_kind = 'update')
    SELECT *, n_installed / nullif(n_installed + n_required, 0) AS installed_share,
           row_number() OVER (
               PARTITION BY severity_label ORDER BY n_required DESC, update_id)::INTEGER AS place
    FROM counts
"""

VM_HOST_EXPOSURE = f"""
    SELECT {name_key("vm_host")} AS vm_host, count(DISTINCT device_id) AS n_guests,
           count(DISTINCT (device_id, update_id)) FILTER (update_id IS NOT NULL) AS n_required,
           count(DISTINCT device_id) FILTER (severity = 10) AS n_critical_guests,
           count(DISTINCT device_id) FILTER (flag = 16) AS n_restart_guests
    FROM devices
    LEFT JOIN ({_REQUIRED_ROWS}) USING (device_id)
    LEFT JOIN code_names USING (topic, state_code)
    WHERE {name_key("vm_host")} <> ''
    GROUP BY 1
"""

USER_GROUP_EXPOSURE = f"""
    WITH accounts AS (
        SELECT DISTINCT account_id, {name_key("unnest(user_groups)")} AS user_group
        FROM directory_users),
    uses AS (
        SELECT account_id, device_id,
               device_id IN (SELECT device_id FROM ({_REQUIRED_ROWS}) WHERE severity = 10)
                   AS exposed
        FROM (SELECT account_id, unnest(device_links) AS link FROM directory_users)
        JOIN devices d ON {name_key("d.device_name")} = {name_key("link.device_name")}
        WHERE link.is_active)
    SELECT user_group, count(DISTINCT account_id) AS n_accounts,
           count(DISTINCT device_id) AS n_devices,
           count(DISTINCT device_id) FILTER (exposed) AS n_exposed_devices,
           count(DISTINCT account_id) FILTER (exposed) AS n_exposed_accounts
    FROM accounts LEFT JOIN uses USING (account_id)
    WHERE user_group IS NOT NULL GROUP BY user_group
"""

REQUIRED_UPDATES_TREND = f"""
    WITH midnights AS (
        SELECT unnest(generate_series(
            TIMESTAMP '2024-01-31', TIMESTAMP '2024-02-07', INTERVAL 1 DAY)) AS as_of),
    changed AS (
        SELECT * FROM midnights JOIN change_feed ON changed_at <= as_of WHERE entity = 'update'
        QUALIFY 1 = row_number() OVER (
            PARTITION BY as_of, device_id, update_id ORDER BY changed_at DESC, seq DESC)),
    required AS (
        (SELECT as_of, device_id, update_id FROM midnights, update_status WHERE status = 2
         EXCEPT SELECT as_of, device_id, update_id FROM changed)
        UNION SELECT as_of, device_id, update_id FROM changed WHERE status = 2 AND NOT is_deleted)
    SELECT as_of, {SEVERITY_LABEL} AS severity_label, count(*) AS n_pairs,
           count(DISTINCT device_id) AS n_devices
    FROM required JOIN update_catalog ON item_id = update_id GROUP BY ALL
"""

# Exact latencies per group, sorted ascending, used to validate the approximate quantiles.
PATCH_LATENCIES = f"""
    SELECT collection_id, {SEVERITY_LABEL} AS severity_label,
           list_sort(list((epoch_us(installed_at) - epoch_us(created_at)) / 3.6e9)) AS hours
    FROM (
        SELECT device_id, update_id, min(changed_at) AS installed_at
        FROM update_status WHERE status = 3 GROUP BY ALL)
    JOIN update_catalog ON item_id = update_id
    JOIN memberships USING (device_id)
    WHERE installed_at >= created_at GROUP BY ALL
"""

# The examples scored by the failure model, with their ground-truth labels.
RECENT_REQUIRED_UPDATES = f"""
    SELECT device_id, update_id, bool_or(failed) AS failed FROM ({_REQUIRED_ROWS})
    GROUP BY ALL HAVING max(changed_at) >= TIMESTAMP '2024-01-16'
"""
