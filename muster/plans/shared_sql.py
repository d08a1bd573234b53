"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

RUN_TIME = "TIMESTAMP '2024-01-30 12:30:00'"
FEED_END_TIME = "TIMESTAMP '2024-02-06 12:30:00'"

SEVERITY_LABEL = """
    CASE severity WHEN 10 THEN 'Critical' WHEN 8 THEN 'Important' WHEN 6 THEN 'Moderate'
                  WHEN 2 THEN 'Low' ELSE '(Unknown)' END
"""

CATALOG_RELATIONS = """
    SELECT DISTINCT item.item_id, related.item_id AS update_id, relation.relation_type
    FROM (SELECT item_id, unnest(relations) AS relation FROM update_catalog) item
    JOIN update_catalog related ON related.item_uid = relation.to_uid
"""

FAILURE_STATES = (
    "SELECT DISTINCT topic, state_code FROM code_names WHERE flag & 3584 <> 0"
)

DEVICE_CLASSES = """
    SELECT * FROM (VALUES ('FLT00002', 'Servers'), ('FLT00003', 'Workstations'))
        classes (collection_id, device_class)
"""


def name_key(expression: str) -> str:
    """Return SQL that normalizes a name for comparison: lowercase, without trailing spaces."""
    return f"lower(rtrim({expression}, ' '))"
