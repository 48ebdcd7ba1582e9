"""DuckDB reference queries for the plans in `copies`."""

from keepstep.plans.hub_sql import (
    LATEST_FEED_ROWS_SQL,
    PENDING_EMAILS_SQL,
    EXISTS_IN_SOURCE_PREDICATE,
    build_email_merge_sql,
    row_total,
)

DELETED_EMAILS_SQL = f"FROM tgt_email_log WHERE NOT {EXISTS_IN_SOURCE_PREDICATE}"

COPY_TABLE_SQL = """
    WITH saved AS (
        SELECT max(last_row_version) AS mark FROM copy_control
        WHERE target_table = '[CrmCopy].[dbo].[EmailLog]' AND use_incremental
          AND lower(source_table) = '[crm01].[crm].[dbo].[emaillog]'),
    copied AS (SELECT id, row_version FROM src_email_log, saved WHERE mark IS NULL OR row_version > mark),
    held AS (SELECT id FROM copied UNION SELECT id FROM tgt_email_log, saved WHERE mark IS NOT NULL)
    SELECT 'EmailLog' AS table_name, if(mark IS NULL, 'BATCH', 'INCREMENTAL') AS mode,
           (SELECT count(*) FROM copied) AS rows_copied, (SELECT count(*) FROM held) AS target_rows,
           coalesce((SELECT max(row_version) FROM copied), mark) AS mark
    FROM saved
    UNION ALL SELECT 'AdminUser', 'BATCH', count(*), count(*), NULL FROM src_admin_user
    UNION ALL SELECT 'AccessLog', 'SIMPLE', count(*), count(*), NULL FROM src_access_log
"""

COPY_FULL_SQL = "SELECT * FROM src_access_log"

COPY_BATCHED_SQL = "SELECT *, (row_number() OVER (ORDER BY id) - 1) // 200000 + 1 AS batch_no FROM src_admin_user"

COPY_INCREMENTAL_SQL = build_email_merge_sql(PENDING_EMAILS_SQL)

COPY_INCREMENTAL_WITH_DELETES_SQL = (
    f"SELECT * FROM ({COPY_INCREMENTAL_SQL}) WHERE {EXISTS_IN_SOURCE_PREDICATE}"
)

COPY_EXCLUDING_COLUMNS_SQL = f"""
    SELECT m.* REPLACE (t.registration_id AS registration_id, t.recipient_address AS recipient_address)
    FROM ({COPY_INCREMENTAL_SQL}) m LEFT JOIN tgt_email_log t ON m.id = t.id
"""

COPY_BY_TIMESTAMP_SQL = build_email_merge_sql(
    "SELECT * FROM src_email_log WHERE modified_at > TIMESTAMP '2024-01-24'"
)

COPY_FORCED_RELOAD_SQL = f"""
    SELECT 'unchanged' AS scenario, 'INCREMENTAL' AS mode, count(*) AS rows_copied,
           {row_total(COPY_INCREMENTAL_SQL)} AS target_rows, coalesce(max(row_version), 5000000000) AS mark
    FROM ({PENDING_EMAILS_SQL})
    UNION ALL
    SELECT unnest(['new_source', 'no_mark', 'switched_off']), 'BATCH', count(*), count(*), max(row_version)
    FROM src_email_log
"""

REPAIR_REPLICA_SQL = f"""
    WITH repaired AS ({build_email_merge_sql("SELECT * FROM src_email_log")}),
    intact AS (SELECT * FROM repaired INTERSECT SELECT * FROM tgt_email_log)
    SELECT *, CASE WHEN id IN (SELECT id FROM intact) THEN 'none'
                   WHEN id IN (SELECT id FROM tgt_email_log) THEN 'updated' ELSE 'inserted' END AS repair
    FROM repaired WHERE {EXISTS_IN_SOURCE_PREDICATE}
"""

BACKFILL_ADDED_COLUMN_SQL = f"""
    SELECT m.*, s.relay_reply FROM ({build_email_merge_sql("SELECT * FROM src_email_log")}) m JOIN src_email_log s USING (id)
"""

PROPAGATE_DELETES_SQL = (
    f"SELECT * FROM tgt_email_log WHERE {EXISTS_IN_SOURCE_PREDICATE}"
)

UPSERT_SQL = build_email_merge_sql(LATEST_FEED_ROWS_SQL)

UPSERT_INSERT_ONLY_SQL = f"SELECT id, mail_seq, note FROM ({COPY_INCREMENTAL_SQL})"

UPSERT_PARTITIONED_SQL = f"""
    SELECT *, coalesce(strftime(sent_at, '%Y-%m'), 'none') AS sent_month FROM ({COPY_INCREMENTAL_WITH_DELETES_SQL})
"""

SYNC_LOG_SQL = f"""
    WITH steps(step, target_table, operation_code, total, size, message) AS (VALUES
        (1, 'AccessLog', 'Truncate', NULL, NULL, NULL),
        (2, 'AccessLog', 'Insert', {row_total("FROM src_access_log")}, NULL, NULL),
        (3, 'AdminUser', 'Truncate', NULL, NULL, NULL),
        (4, 'AdminUser', 'Insert', {row_total("FROM src_admin_user")}, 200000, NULL),
        (5, 'EmailLog', 'Del Incr', {row_total(DELETED_EMAILS_SQL)}, NULL, NULL),
        (6, 'EmailLog', 'Merge', {row_total(PENDING_EMAILS_SQL)}, 10000, NULL),
        (7, 'Archive', 'Error', NULL, NULL, 'Table Crm.Archive does not exist')),
    batches AS (SELECT *, unnest(coalesce(range(0, greatest(total, 1), size), [0])) AS done FROM steps)
    SELECT row_number() OVER (ORDER BY step, done) AS seq, target_table, operation_code,
           least(total - done, size) AS rows_affected, message
    FROM batches
"""

SYNC_RECONCILE_ALERT_SQL = f"""
    WITH counted AS (
        SELECT deletes, {row_total(PENDING_EMAILS_SQL)} AS rows_merged,
               if(deletes, {row_total(DELETED_EMAILS_SQL)}, 0) AS rows_deleted,
               {row_total("FROM src_email_log")} AS count_src,
               if(deletes, {row_total(COPY_INCREMENTAL_WITH_DELETES_SQL)},
                  {row_total(COPY_INCREMENTAL_SQL)}) AS count_trg
        FROM (VALUES (false), (true)) choices(deletes))
    SELECT *, count_src - count_trg AS difference,
           abs(count_src - count_trg) / (count_src + 0.1::DOUBLE) > 0.002 AS alert
    FROM counted
"""
