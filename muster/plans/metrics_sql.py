"""DuckDB SQL equivalents of :mod:`muster.plans.metrics`."""

from muster.plans import changes_sql, clients_sql, compliance_sql, content_sql
from muster.plans.shared_sql import DEVICE_CLASSES, FEED_END_TIME, RUN_TIME


def _escape_sql(value: str, separators: str = ", =") -> str:
    single_line = rf"regexp_replace({value}, '[\r\n]', ' ', 'g')"
    return rf"regexp_replace({single_line}, '([{separators}])', '\\\1', 'g')"


def _tag_sql(name: str, value: str) -> str:
    return f"',{name}=' || nullif({_escape_sql(value)}, '')"


_UNDERSCORED_OS = r"regexp_replace(coalesce(os, ''), '[ \r\n]', '_', 'g')"


def _client_lines_sql(devices: str, run_time: str) -> str:
    return f"""
    WITH counts (family, prefix, n) AS (
        SELECT 'client_versions', concat(device_class, {_tag_sql("ClientVersion", "client_version")}), n
        FROM ({clients_sql.client_versions(devices)}) JOIN ({DEVICE_CLASSES}) USING (collection_id)
        UNION ALL
        SELECT 'os_census',
               os_type || 'Versions,OS=_' || {_escape_sql(_UNDERSCORED_OS)}
                   || ',OSVersion=_' || os_version, n
        FROM ({clients_sql.os_census(devices)}))
    SELECT family, prefix || ' Count=' || sum(n) AS line FROM counts GROUP BY family, prefix
    UNION ALL
    SELECT 'connectivity',
           printf('Clients CMG_Updates_Scan=%d,CMG_Clients=%d,MP_Clients=%d',
                  gateway_scans, gateway_clients, intranet_clients)
    FROM ({clients_sql.connectivity(devices, run_time)})
    UNION ALL
    SELECT 'distribution_totals',
           concat('DistributionPoints DP_OK=', dp_ok, ',PKG_Not_Installed=' || pkg_not_installed,
                  ',PKG_Error=' || pkg_error, ',DP_In_Progress=', dp_in_progress,
                  ',DP_Error=', dp_error)
    FROM ({content_sql.DISTRIBUTION_TOTALS})
    UNION ALL
    SELECT 'download_volume',
           printf('Content_WKS BranchCache=%d,CloudDP=%d,DP=%d,PeerCache=%d',
                  branch_cache_gb, cloud_dp_gb, dp_gb, peer_cache_gb)
    FROM ({content_sql.download_volume(run_time)})
    """


CLIENT_METRICS_POLL = _client_lines_sql("devices", RUN_TIME)

STREAM_CLIENT_METRICS = _client_lines_sql(
    f"(SELECT *, 0 AS client_type FROM ({changes_sql.DEVICE_CHANGES_MERGE}))",
    FEED_END_TIME,
)

UPDATE_METRICS_POLL = f"""
    WITH counts (family, prefix, n) AS (
        SELECT 'compliance_counts',
               {_escape_sql("label", ", ")} || ' ' || replace(compliance, ' ', '_'), n_rows
        FROM ({compliance_sql.COMPLIANCE_COUNTS})
        UNION ALL
        SELECT 'compliance_by_collection',
               {_escape_sql("metric_name", ", ")} || '.Last ' || replace(compliance, ' ', '_'), n_rows
        FROM ({compliance_sql.COMPLIANCE_BY_COLLECTION})
        UNION ALL
        SELECT 'signature_versions',
               {_escape_sql("metric_name", ", ")} || '.SCEP,AntivirusSignatureVersion=_'
                   || coalesce({_escape_sql("signature_version")}, '') || ' Count', n
        FROM ({clients_sql.SIGNATURE_VERSIONS}))
    SELECT family, prefix || '=' || sum(n) AS line
    FROM counts WHERE prefix IS NOT NULL GROUP BY family, prefix
"""

METRIC_LINES_EXPORT = f"""
    SELECT device_id,
           concat('Device', {_tag_sql("Name", "device_name")}, {_tag_sql("OS", "os_name")},
                  {_tag_sql("ClientVersion", "client_version")}, ' ', fields) AS line
    FROM (
        SELECT *, concat_ws(',', 'Client=' || is_client::INTEGER, 'Online=' || is_online::INTEGER,
                            'Evaluation=' || last_evaluation) AS fields
        FROM devices)
    WHERE fields <> ''
"""

METRIC_SETTINGS = """
    SELECT collection_id, device_class, metric_name,
           lower(updates_last) IS NOT DISTINCT FROM 'true' AS updates_last,
           lower(updates_overall) IS NOT DISTINCT FROM 'true' AS updates_overall,
           lower(signatures) IS NOT DISTINCT FROM 'true' AS signatures,
           (SELECT count(*) FROM memberships WHERE collection_id = c.collection_id) AS n_members
    FROM (SELECT collection_id, metric_config.* FROM collections WHERE metric_config IS NOT NULL) c
"""
