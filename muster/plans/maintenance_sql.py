"""DuckDB SQL equivalents of :mod:`muster.plans.maintenance`."""

from muster.plans.shared_sql import RUN_TIME

_HORIZON = f"{RUN_TIME} + INTERVAL 14 DAY"

_WINDOWS = """
    SELECT collection_id, collection_name, entry.*,
           entry.start_at + to_minutes(entry.duration_min) AS end_at
    FROM (SELECT *, unnest(service_windows) AS entry FROM collections) WHERE entry IS NOT NULL
"""

_DEVICE_WINDOWS = f"""
    SELECT device_id, start_at, end_at FROM memberships JOIN ({_WINDOWS}) USING (collection_id)
    WHERE is_enabled AND start_at IS NOT NULL AND duration_min > 0
"""

_PLANNED_WINDOWS = """
    SELECT collection_id, month(tuesday)::INTEGER AS plan_month,
           'MW.' || monthname(tuesday) || '.Week' || offset_weeks AS window_name,
           tuesday + to_days(offset_days + 7 * offset_weeks) + INTERVAL 30 MINUTE AS start_at
    FROM (SELECT collection_id, window_plan.* FROM collections)
    JOIN range(TIMESTAMP '2000-01-01', TIMESTAMP '2100-01-01', INTERVAL 1 DAY) AS days (tuesday)
        ON year(tuesday) = plan_year AND month(tuesday) BETWEEN first_month AND last_month
    WHERE isodow(tuesday) = 2 AND day(tuesday) BETWEEN 8 AND 14
        AND first_month >= 1 AND last_month <= 12 AND offset_days + offset_weeks IS NOT NULL
"""

PATCH_CALENDAR = f"""
    SELECT *, start_at + INTERVAL 330 MINUTE AS end_at,
           (SELECT count(*) FROM memberships WHERE collection_id = planned.collection_id)
               AS n_members
    FROM ({_PLANNED_WINDOWS}) planned
"""

MAINTENANCE_WINDOW_RESET = f"""
    WITH planned AS ({_PLANNED_WINDOWS})
    SELECT * EXCLUDE (collection_name, end_at)
    FROM ({_WINDOWS}) ANTI JOIN planned USING (collection_id)
    UNION ALL
    SELECT collection_id, window_name, NULL, start_at, 330, true, true FROM planned
"""

UPCOMING_WINDOWS_REFRESH = f"""
    SELECT collection_name, window_name, description, start_at, end_at FROM ({_WINDOWS})
    WHERE is_enabled AND start_at > {RUN_TIME} AND start_at < {_HORIZON}
"""

EFFECTIVE_DEVICE_WINDOWS = f"""
    WITH windows AS ({_DEVICE_WINDOWS}),
    openings AS (
        SELECT DISTINCT device_id, start_at FROM windows w
        WHERE NOT EXISTS (
            SELECT 1 FROM windows
            WHERE device_id = w.device_id AND start_at < w.start_at AND end_at >= w.start_at))
    SELECT w.device_id, o.start_at, max(w.end_at) AS end_at, count(*) AS n_windows
    FROM windows w ASOF JOIN openings o ON o.device_id = w.device_id AND w.start_at >= o.start_at
    GROUP BY w.device_id, o.start_at
    HAVING max(w.end_at) > {RUN_TIME} AND min(w.start_at) < {_HORIZON}
"""

PATCH_WINDOW_READINESS = f"""
    SELECT device_id, n_urgent, next_start_at,
           CASE WHEN n_windows IS NULL THEN 'no_windows'
                WHEN next_start_at IS NULL THEN 'only_past_windows'
                WHEN next_start_at <= {RUN_TIME} THEN 'open_now'
                WHEN next_start_at < {_HORIZON} THEN 'within_14_days' ELSE 'later' END AS readiness
    FROM (
        SELECT device_id, count(DISTINCT update_id) AS n_urgent
        FROM update_status JOIN update_catalog ON item_id = update_id
        WHERE status = 2 AND severity IN (10, 8) GROUP BY ALL)
    LEFT JOIN (
        SELECT device_id, count(*) AS n_windows,
               min(start_at) FILTER (end_at > {RUN_TIME}) AS next_start_at
        FROM ({_DEVICE_WINDOWS}) GROUP BY ALL) USING (device_id)
"""

INSTALLS_OUTSIDE_WINDOWS = f"""
    SELECT device_id, count(*) AS n_installs, count(*) FILTER (NOT allowed) AS n_outside,
           max(changed_at) FILTER (NOT allowed) AS last_outside_at
    FROM (
        SELECT device_id, update_id, changed_at, bool_or(changed_at < end_at) AS allowed
        FROM update_status JOIN ({_DEVICE_WINDOWS}) USING (device_id)
        WHERE status = 3 AND changed_at >= start_at GROUP BY ALL)
    GROUP BY device_id HAVING n_outside > 0
"""
