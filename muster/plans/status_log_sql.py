"""DuckDB reference queries for the results of :mod:`muster.plans.status_log`."""

from muster.plans.shared_sql import RUN_TIME, name_key

_NAMES = f"""
    {name_key("site_code")} AS site_code, {name_key("machine")} AS machine,
    {name_key("component")} AS component
"""

_ERRORS = f"""
    SELECT record_id, logged_at, message_code, {_NAMES} FROM status_messages
    WHERE severity = -1073741824 AND logged_at IS NOT NULL
"""

_REGISTERED_ERRORS = f"""
    SELECT * FROM ({_ERRORS})
    JOIN (SELECT {_NAMES} FROM (SELECT *, unnest(components) AS component FROM site_systems))
        USING (site_code, machine, component)
"""

COMPONENT_ERRORS = f"""
    SELECT *, sum(n) OVER (PARTITION BY component)::BIGINT AS component_total
    FROM (
        SELECT site_code, machine, component, message_code, count(*) AS n
        FROM ({_REGISTERED_ERRORS}) WHERE logged_at > {RUN_TIME} - INTERVAL 24 HOUR GROUP BY ALL)
"""

STREAM_COMPONENT_ERRORS = f"""
    SELECT time_bucket(INTERVAL 6 HOUR, logged_at) - to_hours(hours_back) AS window_start,
           site_code, machine, component, count(*) AS n
    FROM ({_REGISTERED_ERRORS}), unnest([0, 6, 12, 18]) AS offsets (hours_back) GROUP BY ALL
"""

STREAM_ERROR_BURSTS = f"""
    WITH gaps AS (
        SELECT *, logged_at - lag(logged_at) OVER (
            PARTITION BY machine, component ORDER BY logged_at) AS gap
        FROM (SELECT DISTINCT * FROM ({_ERRORS}))
        WHERE machine IS NOT NULL AND component IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (gap > INTERVAL 15 MINUTE) OVER (
            PARTITION BY machine, component ORDER BY logged_at) AS burst
        FROM gaps)
    SELECT machine, component, min(logged_at) AS first_at, max(logged_at) AS last_at,
           count(*) AS n_messages
    FROM numbered GROUP BY machine, component, burst HAVING n_messages >= 3
"""

STREAM_STATUS_LOG_INGEST = f"""
    SELECT DISTINCT record_id,
           CASE WHEN logged_at IS NULL OR year(logged_at) < 2000 THEN 'bad_time'
                WHEN coalesce(replace(machine, ' ', ''), '') = '' THEN 'no_machine'
                WHEN message_code IS NULL THEN 'no_code' ELSE 'stored' END AS outcome,
           CASE WHEN outcome = 'stored' THEN logged_at::DATE END AS log_date,
           {name_key("machine")} AS machine, message_code, severity
    FROM status_messages
"""

# Exact message counts, used to validate the approximate counts for noisy machines.
MESSAGES_PER_MACHINE = f"""
    SELECT {name_key("machine")} AS machine, count(*) AS n_messages
    FROM status_messages WHERE machine IS NOT NULL GROUP BY 1
"""
