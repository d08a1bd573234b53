"""DuckDB reference queries for :mod:`muster.plans.backup`."""

from muster.plans.shared_sql import RUN_TIME


def _option_value(option: str) -> str:
    line_expr = rf"regexp_extract(file.body, '(?i)[^\r\n]*{option}[^\r\n]*')"
    return rf"regexp_extract_all({line_expr}, '[^ \t]+')[-1]"


_OPTION_FILES = rf"""
    SELECT device_id, device_name, file.file_path AS file_path,
           {_option_value("tcpport")} AS tcp_port,
           {_option_value("tcpserveraddr")} AS server_address,
           file.collected_at AS collected_at
    FROM (SELECT *, unnest(option_files) AS file FROM devices)
    WHERE regexp_matches(lower(file.file_path), '(^|\\)dsm(_[my])?\.opt$')
"""

BACKUP_INVENTORY_PUBLISH = f"""
    SELECT * EXCLUDE (collected_at), {RUN_TIME} AS published_at FROM ({_OPTION_FILES})
"""

INVENTORY_FRESHNESS = f"""
    SELECT device_id, d.device_name, min(collected_at) AS oldest_at,
           coalesce(oldest_at > {RUN_TIME} - INTERVAL 48 HOUR, false) AS is_fresh
    FROM devices d LEFT JOIN ({_OPTION_FILES}) USING (device_id) GROUP BY device_id, d.device_name
"""

BACKUP_SERVER_LOAD = f"""
    WITH files AS (
        SELECT device_id, lower(server_address) AS server_address, tcp_port
        FROM ({_OPTION_FILES}) WHERE server_address IS NOT NULL),
    hosts AS (SELECT device_id, count(DISTINCT server_address) AS n_servers FROM files GROUP BY ALL)
    SELECT server_address, tcp_port, count(*) AS n_files, count(DISTINCT device_id) AS n_hosts,
           count(DISTINCT device_id) FILTER (n_servers > 1) AS n_split_hosts
    FROM files JOIN hosts USING (device_id) GROUP BY ALL
"""
