"""DuckDB reference queries for :mod:`muster.plans.content`."""

from muster.plans.shared_sql import RUN_TIME, name_key

_PACKAGES = """
    SELECT server_path, boundary_groups, package.package_id AS package_id,
           package.package_state AS package_state,
           CASE WHEN regexp_matches(server_path, '^[^.]{12,}[.]')
                THEN upper(split_part(server_path, '.', 1)[13:]) END AS dp_name,
           CASE WHEN package.package_state = 0 THEN 'OK'
                WHEN package.package_state IN (3, 6) THEN 'Error'
                WHEN package.package_state IS NOT NULL THEN 'In Progress' END AS status,
           regexp_matches(lower(server_path), 'role00|bdp00') AS is_hidden
    FROM (SELECT *, unnest(packages) AS package FROM site_systems)
    WHERE package.package_type <> 4
"""

_NAMED_DP_COUNT = """
    count(DISTINCT CASE WHEN dp_name IS NOT NULL THEN (server_path, package_state) END)
"""

DISTRIBUTION_STATUS = f"""
    SELECT server_path, dp_name, package_state, status, count(*) AS targeted,
           count(*) FILTER (status = 'OK') AS installed,
           count(*) FILTER (status = 'In Progress') AS not_installed,
           count(*) FILTER (status = 'Error') AS n_errors
    FROM ({_PACKAGES}) WHERE NOT is_hidden GROUP BY ALL
"""

DISTRIBUTION_BREAKDOWN = f"""
    SELECT status, {_NAMED_DP_COUNT} AS n_points,
           count(*) FILTER (status = 'In Progress') AS not_installed,
           count(*) FILTER (status = 'Error') AS n_errors
    FROM ({_PACKAGES}) WHERE NOT is_hidden GROUP BY status
"""

DISTRIBUTION_TOTALS = f"""
    SELECT sum((status IS NOT DISTINCT FROM 'In Progress')::INTEGER)::BIGINT AS pkg_not_installed,
           sum((status IS NOT DISTINCT FROM 'Error')::INTEGER)::BIGINT AS pkg_error,
           {_NAMED_DP_COUNT} FILTER (status = 'OK') AS dp_ok,
           {_NAMED_DP_COUNT} FILTER (status = 'In Progress') AS dp_in_progress,
           {_NAMED_DP_COUNT} FILTER (status = 'Error') AS dp_error
    FROM ({_PACKAGES})
"""

FAILING_CONTENT_DEMAND = f"""
    SELECT server_path, failed.package_id, count(DISTINCT device_id) AS n_devices,
           coalesce(sum(byte_count) FILTER (byte_count > 0), 0)::BIGINT AS demand_bytes,
           max(started_at) AS last_started_at
    FROM (
        SELECT DISTINCT server_path, boundary_groups, package_id FROM ({_PACKAGES})
        WHERE status = 'Error' AND package_id IS NOT NULL) failed
    LEFT JOIN downloads ON downloads.package_id = failed.package_id AND download_type = 0
        AND list_contains(boundary_groups, boundary_group)
    GROUP BY ALL
"""


def _last_week_downloads_sql(run_time: str) -> str:
    return f"""
    SELECT * FROM downloads
    WHERE download_type = 0 AND started_at BETWEEN {run_time}::DATE - 7 AND {run_time}::DATE
    """


def _bytes(condition: str = "true") -> str:
    return f"coalesce(sum(byte_count) FILTER ({condition}), 0)::BIGINT"


def download_volume(run_time: str = RUN_TIME) -> str:
    """Build SQL that sums the gigabytes downloaded in the week before ``run_time``."""
    return f"""
    SELECT {_bytes("source_type = 5")} // 1073741824 AS branch_cache_gb,
           {_bytes("source_type = 1")} // 1073741824 AS cloud_dp_gb,
           {_bytes("source_type = 4")} // 1073741824 AS dp_gb,
           {_bytes("source_type = 3")} // 1073741824 AS peer_cache_gb
    FROM (
        SELECT * FROM ({_last_week_downloads_sql(run_time)}) WHERE boundary_group NOT ILIKE '%servers%'
        QUALIFY sum(byte_count) OVER (PARTITION BY boundary_group) > 0)
    """


DOWNLOAD_VOLUME = download_volume()

BOUNDARY_GROUP_PROFILE = f"""
    WITH listings AS (
        SELECT unnest(boundary_groups) AS boundary_group, site_roles FROM site_systems),
    points AS (
        SELECT boundary_group, {name_key("entry.resource_type")} = 'windows azure' AS in_cloud
        FROM (SELECT boundary_group, unnest(site_roles) AS entry FROM listings)
        WHERE entry.role_type = 3)
    SELECT g.boundary_group, {_bytes()} AS total_bytes,
           {_bytes("source_type = 1")} AS cloud_dp_bytes,
           {_bytes("source_type = 3")} AS peer_cache_bytes,
           {_bytes("source_type = 4")} AS dp_bytes,
           {_bytes("source_type = 5")} AS branch_cache_bytes,
           count(DISTINCT device_id) FILTER (is_super_peer) AS peer_clients,
           (SELECT count(*) FROM points WHERE boundary_group = g.boundary_group AND in_cloud)
               AS cloud_dps,
           (SELECT count(*) FROM points WHERE boundary_group = g.boundary_group AND NOT in_cloud)
               AS dps
    FROM (SELECT boundary_group FROM downloads UNION SELECT boundary_group FROM listings) g
    LEFT JOIN ({_last_week_downloads_sql(RUN_TIME)}) USING (boundary_group)
    LEFT JOIN devices USING (device_id)
    WHERE g.boundary_group IS NOT NULL GROUP BY g.boundary_group
"""

DAILY_DEMAND = f"""
    SELECT boundary_group, started_at::DATE AS download_date, {_bytes()} AS total_bytes,
           {_bytes("source_type IN (3, 5)")} AS offloaded_bytes
    FROM downloads
    WHERE download_type = 0 AND byte_count > 0 AND started_at IS NOT NULL
        AND boundary_group IS NOT NULL
    GROUP BY ALL
"""

CONTENT_OFFLOAD_TREND = f"""
    WITH daily AS ({DAILY_DEMAND})
    SELECT today.*, sum(other.total_bytes)::BIGINT AS week_bytes,
           sum(other.offloaded_bytes) / sum(other.total_bytes) AS week_offload_share
    FROM daily today JOIN daily other USING (boundary_group)
    WHERE today.download_date - other.download_date BETWEEN 0 AND 6
    GROUP BY ALL
"""

STREAM_DOWNLOAD_VOLUME = f"""
    SELECT started_at::DATE AS download_date, boundary_group,
           CASE source_type WHEN 1 THEN 'cloud_dp' WHEN 3 THEN 'peer_cache' WHEN 4 THEN 'dp'
                            WHEN 5 THEN 'branch_cache' ELSE 'other' END AS source_kind,
           count(*) AS n_rows, {_bytes()} AS total_bytes
    FROM downloads
    WHERE download_type = 0 AND started_at IS NOT NULL AND boundary_group IS NOT NULL
    GROUP BY ALL
"""

# Ground truth for the approximate distinct counts of downloading devices.
EXACT_ACTIVE_CLIENTS = """
    SELECT ['group_week', 'group', 'week', 'total'][1 + grouping(boundary_group, week_start)]
               AS grain,
           boundary_group, week_start, count(DISTINCT device_id) AS n_devices
    FROM (SELECT *, date_trunc('week', started_at)::DATE AS week_start FROM downloads)
    WHERE device_id IS NOT NULL AND started_at IS NOT NULL AND boundary_group IS NOT NULL
    GROUP BY CUBE (boundary_group, week_start) HAVING count(*) > 0
"""
