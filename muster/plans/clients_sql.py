"""DuckDB reference queries for :mod:`muster.plans.clients`."""

from muster.plans.shared_sql import RUN_TIME, name_key


def connectivity(devices: str = "devices", run_time: str = RUN_TIME) -> str:
    """Build the connectivity count query for a devices table or subquery."""
    return f"""
    SELECT count(*) FILTER (
               update_scan_at > {run_time} - INTERVAL 12 HOUR AND scan_location ILIKE '%cmg%'
           ) AS gateway_scans,
           count(DISTINCT {name_key("device_name")}) FILTER (
               is_online AND is_on_internet AND access_point ILIKE '%cmg%') AS gateway_clients,
           count(DISTINCT {name_key("device_name")}) FILTER (
               is_online AND NOT is_on_internet) AS intranet_clients
    FROM {devices}
    """


def client_versions(devices: str = "devices") -> str:
    """Build the client version count query for a devices table or subquery."""
    return f"""
    SELECT collection_id, client_version, client_type, count(*) AS n
    FROM memberships JOIN {devices} USING (device_id) WHERE is_client GROUP BY ALL
    """


def os_census(devices: str = "devices") -> str:
    """Build the OS and release count query for a devices table or subquery."""
    return f"""
    WITH products (place, pattern, product) AS (VALUES
        (1, '%workstation 5.%', 'XP'), (2, '%workstation 6.0%', 'Vista'),
        (3, '%workstation 6.1%', '7'), (4, '%workstation 6.2%', '8'),
        (5, '%workstation 6.3%', '8_1'), (6, '%workstation 10%', '10'),
        (7, 'windows_7 entreprise 6.1', '7'), (8, 'windows embedded standard 6.1', '7'),
        (9, '%server 5.%', 'Server2003'), (10, '%server 6.0%', 'Server2008'),
        (11, '%server 6.1%', 'Server2008R2'), (12, '%server 6.2%', 'Server2012'),
        (13, '%server 6.3%', 'Server2012R2'), (14, '%server 10%', 'Server2016')),
    releases (build, version, on_servers) AS (VALUES
        (10240, '1507', false), (10586, '1511', false), (14393, '1607', true),
        (15063, '1703', false), (16299, '1709', true), (17134, '1803', true),
        (17763, '1809', true), (18362, '1903', false), (18363, '1909', false),
        (19041, '20H1', false), (19042, '20H2', false), (19043, '21H1', false)),
    reported AS (
        SELECT os_name, replace(os_build, '.', '') AS digits,
               count(DISTINCT {name_key("device_name")}) AS n
        FROM {devices} WHERE directory_os IS NOT NULL GROUP BY os_name, os_build),
    matched AS (
        SELECT *, (SELECT arg_min(product, place) FROM products WHERE os_name ILIKE pattern)
                  AS product
        FROM reported),
    classified AS (
        SELECT n, coalesce(version, 'N/A') AS os_version,
               CASE WHEN product = 'Server2016' AND try_cast(digits AS INTEGER) > 10017763
                    THEN 'WindowsServer2019' ELSE coalesce('Windows' || product, os_name) END AS os
        FROM matched LEFT JOIN releases ON digits = '100' || build
            AND (os_name ILIKE '%workstation 10%' OR os_name ILIKE '%server 10%' AND on_servers))
    SELECT os, os_version,
           CASE WHEN os ILIKE 'windowsserver%' THEN 'Servers'
                WHEN os ILIKE 'windows%' THEN 'Workstations' ELSE 'Unknowns' END AS os_type,
           sum(n)::BIGINT AS n
    FROM classified GROUP BY os, os_version
    """


CONNECTIVITY = connectivity()

CLIENT_VERSIONS = client_versions()

OS_CENSUS = os_census()

SIGNATURE_VERSIONS = """
    WITH wanted AS (
        SELECT collection_id, metric_config.metric_name AS metric_name
        FROM collections WHERE lower(metric_config.signatures) = 'true'),
    counts AS (
        SELECT collection_id, antimalware.signature_version AS signature_version,
               count(antimalware.signature_version) AS n
        FROM memberships JOIN devices USING (device_id) WHERE antimalware IS NOT NULL GROUP BY ALL),
    ranked AS (
        SELECT *, row_number() OVER (
            PARTITION BY collection_id ORDER BY n DESC, signature_version NULLS LAST) AS place
        FROM counts)
    SELECT wanted.*, place::INTEGER AS place, signature_version, n
    FROM wanted JOIN ranked USING (collection_id) WHERE place <= 5
    UNION ALL
    SELECT *, 6, 'Other', (
        SELECT coalesce(sum(n), 0)::BIGINT FROM ranked
        WHERE place > 5 AND collection_id = wanted.collection_id)
    FROM wanted
"""

SCOPED_DEVICES = f"""
    SELECT principal, device_id, device_name, client_version,
           count(DISTINCT collection_id) AS n_grants
    FROM (SELECT collection_id, {name_key("unnest(granted_to)")} AS principal FROM collections)
    JOIN memberships USING (collection_id)
    JOIN devices USING (device_id)
    WHERE principal <> '' GROUP BY ALL
"""

DEVICES_OF_USER_GROUP = f"""
    SELECT user_group, account_id, device_id, resource_type, device_name, guid, domain_name,
           is_client
    FROM (
        SELECT DISTINCT account_id, {name_key("unnest(user_groups)")} AS user_group
        FROM directory_users)
    JOIN (SELECT account_id, unnest(device_links) AS link FROM directory_users) USING (account_id)
    JOIN devices d ON {name_key("d.device_name")} = {name_key("link.device_name")}
    WHERE link.is_active AND user_group IS NOT NULL
"""

# Ground truth for the overlap estimates: all collection pairs with at least one shared member.
EXACT_COLLECTION_OVERLAP = """
    WITH sized AS (SELECT *, count(*) OVER (PARTITION BY collection_id) AS size FROM memberships)
    SELECT a.collection_id AS collection_a, b.collection_id AS collection_b,
           a.size AS n_members_a, b.size AS n_members_b,
           count(*) / (a.size + b.size - count(*)) AS overlap
    FROM sized a JOIN sized b ON a.device_id = b.device_id AND a.collection_id < b.collection_id
    GROUP BY 1, 2, 3, 4
"""
