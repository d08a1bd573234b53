"""DuckDB SQL equivalents of :mod:`muster.plans.health`."""

from muster.plans.shared_sql import RUN_TIME, name_key

_MACHINE_JOIN_CONDITION = f"{name_key('machine')} = {name_key('netbios_name')}"

_NEW_CLIENT_MEMBERS = """
    SELECT collection_id, device_id FROM memberships JOIN devices USING (device_id)
    WHERE is_client_member AND assigned_at >= TIMESTAMP '2024-01-29 12:00:00'
"""

_FATAL_ERROR_PAIRS = f"""
    SELECT collection_id, device_id
    FROM memberships JOIN devices USING (device_id) JOIN status_messages ON {_MACHINE_JOIN_CONDITION}
    WHERE is_client_member AND message_code = 669
"""

TOP_PUSH_ERRORS = """
    SELECT collection_id,
           row_number() OVER (
               PARTITION BY collection_id ORDER BY n DESC, error_code NULLS LAST)::INTEGER AS place,
           error_code, n
    FROM (
        SELECT collection_id, push.error_code AS error_code, count(*) AS n
        FROM memberships JOIN devices USING (device_id) WHERE push IS NOT NULL GROUP BY ALL)
    QUALIFY place <= 5
"""

FAILED_HEALTH_CHECKS = """
    SELECT collection_id, device_id, member_name, result.*
    FROM memberships JOIN (
        SELECT device_id,
               unnest(CASE WHEN len(health_results) > 0 THEN health_results ELSE [NULL] END)
                   AS result
        FROM devices WHERE last_evaluation = 2) USING (device_id)
"""

FAILED_CHECK_COUNTS = f"""
    SELECT collection_id, check_guid, coalesce(wording, check_guid) AS check_text, n
    FROM (
        SELECT collection_id, {name_key("check_guid")} AS check_guid, count(member_name) AS n
        FROM ({FAILED_HEALTH_CHECKS}) GROUP BY 1, 2)
    LEFT JOIN (
        SELECT {name_key("code_key")} AS check_guid, min(entry.wording) AS wording
        FROM (SELECT code_key, unnest(translations) AS entry FROM code_names)
        WHERE entry.locale = 'de-DE' GROUP BY 1) USING (check_guid)
"""

RECENT_INSTALLS = f"""
    SELECT collection_id, count(device_id) AS n
    FROM collections LEFT JOIN ({_NEW_CLIENT_MEMBERS}) USING (collection_id) GROUP BY ALL
"""

STALE_CLIENTS = f"""
    SELECT collection_id, device_id, list_max(discovered_at) AS last_discovery_at,
           hardware_scan_at, software_scan_at
    FROM memberships JOIN devices USING (device_id)
    WHERE is_client_member AND is_client AND 3 > len(list_filter(
        [list_max(discovered_at), hardware_scan_at, software_scan_at],
        lambda seen: seen >= {RUN_TIME} - INTERVAL 14 DAY))
"""

FATAL_ERRORS = f"""
    SELECT collection_id, count(device_id) AS n, count(DISTINCT device_id) AS n_devices
    FROM collections LEFT JOIN ({_FATAL_ERROR_PAIRS}) USING (collection_id) GROUP BY ALL
"""

DUPLICATE_MACS = f"""
    WITH entries AS (
        SELECT *, count(mac) OVER (PARTITION BY mac) AS n_fleet
        FROM (SELECT device_id, {name_key("unnest(macs)")} AS mac FROM devices))
    SELECT collection_id, device_id, member_name, mac, count(*) AS n_listed, n_fleet
    FROM memberships JOIN entries USING (device_id) WHERE n_fleet > 1 GROUP BY ALL
"""

IDENTITY_DRIFT = f"""
    WITH history AS (SELECT *, unnest(identity_history) AS former FROM devices),
    pairs (device_id, sites, name, domain, guid, former_name, former_domain) AS (
        SELECT device_id, sites, identity_current.device_name, identity_current.domain_name,
               identity_current.guid, former.device_name, former.domain_name FROM history
        UNION ALL
        SELECT device_id, sites, device_name, domain_name, guid,
               former.device_name, former.domain_name FROM history
        UNION ALL
        SELECT device_id, sites, device_name, domain_name, guid,
               identity_current.device_name, identity_current.domain_name FROM devices)
    SELECT DISTINCT collection_id, device_id, {name_key("name")} AS device_name,
           {name_key("domain")} AS domain_name, {name_key("guid")} AS guid,
           {name_key("unnest(sites)")} AS site_code, {name_key("former_name")} AS previous_name,
           {name_key("former_domain")} AS previous_domain
    FROM pairs JOIN memberships USING (device_id)
    WHERE is_client_member AND {name_key("name")} <> {name_key("former_name")}
"""

DUPLICATE_DEVICE_CLUSTERS = f"""
    WITH RECURSIVE held AS (
        SELECT device_id, 'mac' AS kind, {name_key("unnest(macs)")} AS value FROM devices
        UNION SELECT device_id, 'guid', {name_key("guid")} FROM devices),
    identifying AS (
        SELECT * FROM held WHERE value <> ''
        QUALIFY count(*) OVER (PARTITION BY kind, value) <= 20),
    links AS (
        SELECT DISTINCT a.device_id, b.device_id AS other
        FROM identifying a JOIN identifying b USING (kind, value) WHERE a.device_id <> b.device_id),
    reached AS (
        SELECT * FROM links
        UNION
        SELECT reached.device_id, links.other
        FROM reached JOIN links ON links.device_id = reached.other)
    SELECT device_id, cluster_id, cluster_size,
           1 = row_number() OVER (
               PARTITION BY cluster_id ORDER BY hardware_scan_at DESC NULLS LAST, device_id DESC
           ) AS is_newest
    FROM (
        SELECT device_id, min(other) AS cluster_id, count(*) AS cluster_size
        FROM reached GROUP BY ALL)
    JOIN devices USING (device_id)
"""

HEALTH_SCORECARD = f"""
    WITH findings (metric, collection_id, n) AS (
        SELECT 'recent_installs', collection_id, 1 FROM ({_NEW_CLIENT_MEMBERS})
        UNION ALL
        SELECT 'duplicate_macs', collection_id, n_listed FROM ({DUPLICATE_MACS})
        WHERE member_name IS NOT NULL
        UNION ALL SELECT 'identity_drift', collection_id, 1 FROM ({IDENTITY_DRIFT})
        UNION ALL SELECT 'stale_clients', collection_id, 1 FROM ({STALE_CLIENTS})
        UNION ALL SELECT 'fatal_errors', collection_id, 1 FROM ({_FATAL_ERROR_PAIRS}))
    SELECT metric, coalesce(sum(n) FILTER (collection_id = 'FLT00002'), 0)::BIGINT AS servers,
           coalesce(sum(n) FILTER (collection_id = 'FLT00003'), 0)::BIGINT AS workstations,
           servers + workstations AS total
    FROM unnest(
        ['recent_installs', 'duplicate_macs', 'identity_drift', 'stale_clients', 'fatal_errors']
    ) AS metrics (metric)
    LEFT JOIN findings USING (metric) GROUP BY metric
"""

DEVICE_HEALTH_PROFILE = f"""
    SELECT device_id, device_name,
           (SELECT count(*) FROM memberships WHERE device_id = d.device_id) AS n_collections,
           (SELECT count(DISTINCT update_id) FROM update_status
            WHERE device_id = d.device_id AND status = 2) AS n_required,
           (SELECT count(DISTINCT record_id) FROM status_messages
            WHERE {_MACHINE_JOIN_CONDITION} AND message_code = 669) AS n_fatal,
           (SELECT max(logged_at) FROM status_messages WHERE {_MACHINE_JOIN_CONDITION}) AS last_message_at,
           (SELECT count(DISTINCT assignment_id) FROM app_assets
            WHERE device_id = d.device_id AND feed = 'error' AND status_type = 5) AS n_app_errors,
           (SELECT coalesce(sum(byte_count), 0)::BIGINT FROM downloads
            WHERE device_id = d.device_id) AS downloaded_bytes,
           last_evaluation IS NOT DISTINCT FROM 2 AS evaluation_failed
    FROM devices d
"""

FATAL_ERROR_LAST_DOWNLOAD = f"""
    SELECT record_id, d.device_id, logged_at, download_id, package_id, started_at
    FROM status_messages
    JOIN devices d ON {_MACHINE_JOIN_CONDITION}
    LEFT JOIN downloads ON downloads.device_id = d.device_id
        AND started_at BETWEEN logged_at - INTERVAL 24 HOUR AND logged_at
    WHERE message_code = 669 AND logged_at IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY record_id, d.device_id
        ORDER BY started_at DESC, download_id DESC, package_id NULLS LAST)
"""

SUSPECT_PACKAGES = f"""
    SELECT package_id, n_devices, count(DISTINCT device_id) AS n_failed_devices,
           count(*) AS n_errors, n_failed_devices / n_devices AS failed_share
    FROM ({FATAL_ERROR_LAST_DOWNLOAD})
    JOIN (SELECT package_id, count(DISTINCT device_id) AS n_devices FROM downloads GROUP BY ALL)
        USING (package_id)
    GROUP BY package_id, n_devices
"""

# Input features for client health clustering.
CLIENT_HEALTH_FEATURES = f"""
    SELECT device_id,
           (SELECT count(DISTINCT update_id) FROM update_status
            WHERE device_id = d.device_id AND status = 2) AS n_required,
           coalesce(len(health_results), 0) AS n_results,
           greatest(0, least(365, date_diff('day', hardware_scan_at::DATE, {RUN_TIME}::DATE)))
               ::INTEGER AS hardware_age,
           greatest(0, least(365, date_diff('day', update_scan_at::DATE, {RUN_TIME}::DATE)))
               ::INTEGER AS scan_age
    FROM devices d WHERE is_client
"""
