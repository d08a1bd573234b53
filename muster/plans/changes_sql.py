"""DuckDB reference queries for :mod:`muster.plans.changes`."""

from muster.plans.compliance_sql import snapshot_rows_sql, verdict_transitions_sql
from muster.plans.shared_sql import FAILURE_STATES, FEED_END_TIME

_UPDATE_CHANGES = """
    SELECT DISTINCT seq, changed_at, device_id, update_id, is_deleted, status, topic, state_code
    FROM change_feed WHERE entity = 'update' AND update_id IS NOT NULL
"""

_CHANGED_DEVICE_COLUMNS = """
    device_name, is_client, client_version, os_name, directory_os, os_build, is_online,
    is_on_internet, access_point, update_scan_at, scan_location
"""

UPDATE_STATUS_MERGE = f"""
    WITH winners AS (
        SELECT * FROM ({_UPDATE_CHANGES})
        QUALIFY row_number() OVER (
            PARTITION BY device_id, update_id ORDER BY changed_at DESC, seq DESC) = 1)
    SELECT device_id, update_id, status, topic, state_code, changed_at, NULL::BIGINT AS seq
    FROM update_status ANTI JOIN winners USING (device_id, update_id)
    UNION ALL
    SELECT device_id, update_id, status, topic, state_code, changed_at, seq
    FROM winners WHERE NOT is_deleted
"""

DEVICE_CHANGES_MERGE = f"""
    WITH winners AS (
        SELECT device_id, is_deleted, device.* FROM change_feed WHERE entity = 'device'
        QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY changed_at DESC, seq DESC) = 1)
    SELECT device_id, guid, {_CHANGED_DEVICE_COLUMNS}, 'kept' AS origin
    FROM devices ANTI JOIN winners USING (device_id)
    UNION ALL
    SELECT device_id, guid, {_CHANGED_DEVICE_COLUMNS}, coalesce(origin, 'inserted')
    FROM winners
    LEFT JOIN (SELECT device_id, guid, 'updated' AS origin FROM devices) USING (device_id)
    WHERE NOT is_deleted
"""

COMPLIANCE_TRANSITIONS = verdict_transitions_sql(f"({UPDATE_STATUS_MERGE})")

STREAM_COMPLIANCE = snapshot_rows_sql(f"({UPDATE_STATUS_MERGE})")


def _gaps_and_islands_sql(changes_query: str, value_cols: str) -> str:
    """Build SQL that groups consecutive equal values by the difference of two row numbers."""
    return f"""
    SELECT first(seq ORDER BY place) AS first_seq, device_id, update_id, {value_cols},
           min(changed_at) AS valid_from, last(next_at ORDER BY place) AS valid_to,
           count(*) AS n_changes
    FROM (
        SELECT *, row_number() OVER pair AS place, lead(changed_at) OVER pair AS next_at,
               row_number() OVER (
                   PARTITION BY device_id, update_id, {value_cols} ORDER BY changed_at, seq) AS among
        FROM ({changes_query})
        WINDOW pair AS (PARTITION BY device_id, update_id ORDER BY changed_at, seq))
    GROUP BY device_id, update_id, {value_cols}, place - among
    """


UPDATE_STATE_HISTORY = f"""
    SELECT * EXCLUDE (is_deleted)
    FROM ({_gaps_and_islands_sql(_UPDATE_CHANGES, "is_deleted, status, topic, state_code")})
    WHERE NOT is_deleted
"""

_OUTCOMES = f"""
    SELECT c.*, f.topic IS NOT NULL AND NOT is_deleted AS failed
    FROM ({_UPDATE_CHANGES}) c
    LEFT JOIN ({FAILURE_STATES}) f ON f.topic = c.topic AND f.state_code = c.state_code
"""

STREAM_REPEATED_FAILURES = f"""
    SELECT first_seq, device_id, update_id, valid_from AS first_at, n_changes AS n_failures,
           valid_to AS closed_at
    FROM ({_gaps_and_islands_sql(_OUTCOMES, "failed")}) WHERE failed AND n_changes >= 3
"""

STREAM_PRESENCE_UPTIME = f"""
    WITH changes AS (
        SELECT DISTINCT seq, changed_at, device_id, device.is_on_internet AS outside,
               NOT is_deleted AND device.is_online IS TRUE AS online
        FROM change_feed WHERE entity = 'device' AND changed_at <= {FEED_END_TIME}),
    spans AS (
        SELECT *, lead(online) OVER history AS online_next,
               epoch_us(lead(changed_at, 1, {FEED_END_TIME}) OVER history) - epoch_us(changed_at)
                   AS micros
        FROM changes WINDOW history AS (PARTITION BY device_id ORDER BY changed_at, seq))
    SELECT device_id,
           (coalesce(sum(micros) FILTER (online), 0) // 1000000)::BIGINT AS online_seconds,
           (coalesce(sum(micros) FILTER (online AND outside), 0) // 1000000)::BIGINT
               AS internet_seconds,
           count(*) FILTER (online AND NOT online_next) AS n_disconnects
    FROM spans GROUP BY device_id
"""
