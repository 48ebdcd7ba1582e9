"""DuckDB reference queries for the plans in `extracts` that return exact results."""

from keepstep.plans.hub_sql import PENDING_EMAILS_SQL

CHANGES_SINCE_SQL = f"SELECT if(row_version <= 6000000000, 'bounded', 'open') AS extract_name, * FROM ({PENDING_EMAILS_SQL})"

HIGH_WATER_MARK_SQL = """
    SELECT max(row_version) AS full_load_mark,
           (SELECT greatest(max(row_version), 5000000000) FROM email_log_feed) AS incremental_mark,
           max(modified_at) AS time_mark, (SELECT max(id) FROM tgt_email_log) AS last_key
    FROM src_email_log
"""

LOOKBACK_COVERAGE_SQL = """
    WITH tried AS (SELECT *, unnest([0, 1, 6, 24, 72, 168]) AS lookback_hours FROM src_email_log),
    judged AS (
        SELECT lookback_hours, row_version > 5000000000 AS is_changed,
               coalesce(modified_at > TIMESTAMP '2024-01-25' - to_hours(lookback_hours), false) AS is_read
        FROM tried)
    SELECT lookback_hours, count(*) FILTER (is_read) AS rows_read,
           count(*) FILTER (is_read AND NOT is_changed) AS needless_rows,
           count(*) FILTER (is_changed AND NOT is_read) AS missed_changes
    FROM unnest([0, 1, 6, 24, 72, 168]) choices(lookback_hours) LEFT JOIN judged USING (lookback_hours)
    GROUP BY 1
"""

BATCH_RANGES_SQL = f"""
    WITH ranked AS (SELECT row_version, row_number() OVER (ORDER BY row_version) - 1 AS earlier FROM ({PENDING_EMAILS_SQL}))
    SELECT batch_size, earlier // batch_size + 1 AS batch_no, min(row_version) AS first_version,
           max(row_version) AS last_version, count(*) AS row_total
    FROM (SELECT *, unnest([10000, 500]) AS batch_size FROM ranked)
    GROUP BY 1, 2
"""

BATCH_RANGES_WITH_TIES_SQL = """
    WITH ranked AS (
        SELECT modified_at, rank() OVER (ORDER BY modified_at) - 1 AS earlier
        FROM src_email_log WHERE modified_at IS NOT NULL)
    SELECT batch_size, row_number() OVER (PARTITION BY batch_size ORDER BY min(modified_at)) AS batch_no,
           min(modified_at) AS first_at, max(modified_at) AS last_at, count(*) AS row_total
    FROM (SELECT *, unnest([10000, 500]) AS batch_size FROM ranked)
    GROUP BY batch_size, earlier // batch_size
"""

KEYSET_PAGE_SQL = " UNION ALL ".join(f"""(
    SELECT {page_size} AS page_size, * FROM src_email_log
    WHERE coalesce(id > (SELECT max(id) FROM tgt_email_log), true)
    ORDER BY id LIMIT {page_size})""" for page_size in (200000, 500))
