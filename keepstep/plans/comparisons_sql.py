"""DuckDB reference queries for the plans in `comparisons` that return exact results."""

from keepstep.plans.hub import EMAIL_CONTENT_COLUMNS

_DIFFERING_COLUMN_EXPRS = ", ".join(
    f"if(s.{name} IS DISTINCT FROM t.{name}, ['{name}'], [])"
    for name in EMAIL_CONTENT_COLUMNS
)

JOINED_EMAILS_SQL = f"""
    SELECT coalesce(s.id, t.id) AS id, s.id IS NOT NULL AS in_source, t.id IS NOT NULL AS in_target, s.row_version,
           flatten([{_DIFFERING_COLUMN_EXPRS}]) AS unequal, in_source AND in_target AND len(unequal) = 0 AS is_equal
    FROM src_email_log s FULL JOIN tgt_email_log t ON s.id = t.id"""

SYNC_PREVIEW_SQL = f"""
    SELECT id, CASE WHEN NOT in_source THEN 'delete' WHEN NOT in_target THEN 'insert'
                    WHEN is_equal THEN 'same' ELSE 'update' END AS action, row_version
    FROM ({JOINED_EMAILS_SQL}) WHERE NOT in_source OR row_version > 5000000000
"""

ROW_DIFF_SQL = f"""
    SELECT id, CASE WHEN NOT in_target THEN 'source_only' WHEN NOT in_source THEN 'target_only'
                    ELSE 'different' END AS status,
           if(in_source AND in_target, unequal, []) AS differing_columns,
           coalesce(row_version > 5000000000, false) AS pending
    FROM ({JOINED_EMAILS_SQL}) WHERE NOT is_equal
"""

RANGE_RECONCILE_SQL = f"""
    SELECT id - (id % 10000 + 10000) % 10000 AS range_start, count(*) FILTER (in_source) AS source_rows,
           count(*) FILTER (in_target) AS target_rows, bool_and(is_equal) AS is_equal
    FROM ({JOINED_EMAILS_SQL}) GROUP BY 1
"""

COLUMN_RECONCILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) AS shared_rows,
           count(*) FILTER (s.{name} IS DISTINCT FROM t.{name}) AS differing_rows,
           count(t.{name}) FILTER (s.{name} IS NULL) AS null_in_source,
           count(s.{name}) FILTER (t.{name} IS NULL) AS null_in_target
    FROM src_email_log s JOIN tgt_email_log t USING (id)"""
    for name in EMAIL_CONTENT_COLUMNS
)

FEED_GAPS_SQL = """
    SELECT id, row_version, (SELECT max(row_version) FROM email_log_feed f WHERE f.id = s.id) AS delivered_version,
           coalesce(row_version < (SELECT max(row_version) FROM email_log_feed), false) AS overtaken
    FROM src_email_log s
    WHERE row_version > 5000000000
      AND NOT EXISTS (SELECT 1 FROM email_log_feed f WHERE f.id = s.id AND f.row_version >= s.row_version)
"""
