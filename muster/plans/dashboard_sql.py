"""DuckDB SQL equivalent of :mod:`muster.plans.dashboard`."""

from muster.plans import (
    clients_sql,
    content_sql,
    health_sql,
    patching_sql,
    status_log_sql,
)
from muster.plans.shared_sql import DEVICE_CLASSES

OPERATIONS_DASHBOARD = f"""
    WITH classes AS ({DEVICE_CLASSES}),
    breakdown AS ({content_sql.DISTRIBUTION_BREAKDOWN}),
    figures (panel, series, category, n) AS (
        SELECT 'top_push_errors', device_class, error_code::VARCHAR, n
        FROM ({health_sql.TOP_PUSH_ERRORS}) JOIN classes USING (collection_id)
        UNION ALL
        SELECT 'failed_check_counts', device_class, check_guid, n
        FROM ({health_sql.FAILED_CHECK_COUNTS}) JOIN classes USING (collection_id)
        UNION ALL
        SELECT 'client_versions', device_class, client_version, n
        FROM ({clients_sql.CLIENT_VERSIONS}) JOIN classes USING (collection_id)
        UNION ALL
        SELECT 'health_scorecard', unnest(['Servers', 'Workstations', 'Total']), metric,
               unnest([servers, workstations, total])
        FROM ({health_sql.HEALTH_SCORECARD})
        UNION ALL
        SELECT 'component_errors', 'Site', component, n FROM ({status_log_sql.COMPONENT_ERRORS})
        UNION ALL
        SELECT 'distribution_breakdown', 'Points', status, n_points FROM breakdown
        UNION ALL
        SELECT 'distribution_breakdown', unnest(['Not Installed', 'Error']), status,
               unnest([not_installed, n_errors])
        FROM breakdown WHERE status IS DISTINCT FROM 'OK'
        UNION ALL
        SELECT 'update_group_summary',
               device_class || unnest([' Unknown', ' Compliant', ' Not Compliant']),
               collection_name, unnest([n_unknown, n_compliant, n_not_compliant])
        FROM ({patching_sql.UPDATE_GROUP_SUMMARY}))
    SELECT panel, series, category, sum(n)::BIGINT AS n FROM figures GROUP BY ALL
"""
