"""DuckDB SQL queries for the expected final results of the plans in `streams`."""

from keepstep.plans.history_sql import LOG_CTE
from keepstep.plans.hub_sql import (
    LATEST_FEED_ROWS_SQL,
    EXISTS_IN_SOURCE_PREDICATE,
    build_email_merge_sql,
)


def build_email_stream_merge_sql(latest_rows_sql: str) -> str:
    """Build a query for the EmailLog target after upserting the new or newer rows from `latest_rows_sql`."""
    return build_email_merge_sql(
        f"""SELECT f.* FROM ({latest_rows_sql}) f LEFT JOIN tgt_email_log held ON f.id = held.id
            WHERE held.row_version IS NULL OR held.row_version < f.row_version"""
    )


# If a new email's versions differ in mail_seq, the stream keeps the first value to arrive; this query keeps the last.
SYNC_STREAM_SQL = build_email_stream_merge_sql(LATEST_FEED_ROWS_SQL)

SYNC_STREAM_WITH_DELETES_SQL = f"""
    SELECT id, admin_user_id, recipient_address, sent_at, attempts, row_version, note
    FROM ({SYNC_STREAM_SQL}) WHERE {EXISTS_IN_SOURCE_PREDICATE}
"""

STREAM_LAND_CHANGES_SQL = "SELECT DISTINCT *, pulled_at::DATE AS pulled_on FROM email_log_feed WHERE id IS NOT NULL"

STREAM_ORPHAN_WATCH_SQL = f"""
    SELECT id, admin_user_id, row_version, pulled_at FROM ({LATEST_FEED_ROWS_SQL})
    WHERE admin_user_id IS NOT NULL AND admin_user_id NOT IN (SELECT id FROM src_admin_user)
"""

STREAM_SYNC_STATUS_SQL = f"""
    WITH {LOG_CTE}
    SELECT target_table, max(log_id) AS last_log_id, arg_max(logged_at, log_id) AS last_logged_at,
           arg_max(CASE WHEN is_error THEN 'failed'
                        WHEN opens OR (operation_code IN ('Insert', 'Merge') AND NOT completes) THEN 'in_progress'
                        ELSE 'ok' END, log_id) AS status,
           count(*) FILTER (is_error) AS errors, sum(copied)::BIGINT AS rows_copied
    FROM log GROUP BY 1
"""

STREAM_COPY_ACTIVITY_SQL = f"""
    WITH {LOG_CTE}
    SELECT source_server, date_trunc('hour', logged_at) AS hour_start, count(*) AS statements,
           count(*) FILTER (is_error) AS errors, sum(copied)::BIGINT AS rows_copied,
           coalesce(sum(rows_affected) FILTER (operation_code = 'Del Incr'), 0)::BIGINT AS rows_deleted
    FROM log GROUP BY 1, 2
"""
