"""DuckDB reference queries for the plans in `monitoring`."""

from keepstep.plans.hub_sql import LINKS_CTE, CATALOG_TABLE_ID_EXPR, LIVE_COLUMNS_CTE
from keepstep.plans.schemas_sql import DRIFT_CTE, DRIFT_AFTER_REFRESH_CTE

SYNC_STATUS_SQL = f"""
    WITH {LINKS_CTE}
    SELECT target_table AS target_name, t_pieces[-4] AS target_server, coalesce(t_pieces[-3], 'Ops') AS target_database,
           t_pieces[-2] AS target_schema, t_pieces[-1] AS target_table,
           source_table AS source_name, s_pieces[-4] AS source_server, coalesce(s_pieces[-3], 'Ops') AS source_database,
           s_pieces[-2] AS source_schema, s_pieces[-1] AS source_table,
           use_incremental, last_copy_at, last_row_version, is_ok, message, count_src, count_trg, last_count_at
    FROM split
"""

TABLES_TO_SYNC_SQL = f"""
    WITH {LINKS_CTE}, {LIVE_COLUMNS_CTE}
    SELECT DISTINCT t_srv AS target_server, t_db AS target_database, s_srv AS source_server, s_db AS source_database,
           id.sch AS schema_name, id.tab AS table_name,
           EXISTS (SELECT 1 FROM links WHERE t_id = id AND is_ok IS NOT TRUE) AS retry
    FROM pairs JOIN live ON id.srv = t_srv AND id.db = t_db
    WHERE is_base AND id.tab <> 'sysdiagrams'
"""

COPY_MODE_PLAN_SQL = f"""
    WITH {LINKS_CTE}, {LIVE_COLUMNS_CTE},
    described AS (
        SELECT id, if(count(*) FILTER (pk) = 1, min(col) FILTER (pk AND NOT as_text), NULL) AS key_column,
               first(col ORDER BY ordinal, col) FILTER (typ = 'timestamp') AS version_column
        FROM live GROUP BY id)
    SELECT target_table, s.key_column, s.version_column,
           CASE WHEN s.id IS NULL OR t.id IS NULL THEN 'MISSING'
                WHEN s.key_column IS NULL THEN 'SIMPLE'
                WHEN s.version_column IS NULL OR NOT use_incremental OR last_row_version IS NULL THEN 'BATCH'
                ELSE 'INCREMENTAL' END AS mode
    FROM links LEFT JOIN described s ON s.id = s_id LEFT JOIN described t ON t.id = t_id
"""

COLUMN_COPY_PLAN_SQL = f"""
    WITH {LINKS_CTE}, {LIVE_COLUMNS_CTE},
    writable AS MATERIALIZED (SELECT target_table, s_id, live.* FROM links JOIN live ON id = t_id WHERE NOT com)
    SELECT target_table, t.column_name, NOT s.pk AND NOT t.idn AS updated, s.as_text
    FROM writable t JOIN live s ON s.id = t.s_id AND s.col = t.col
"""

REPLICATION_LINEAGE_SQL = f"""
    WITH RECURSIVE {LINKS_CTE},
    copies AS (SELECT * FROM links WHERE t_id IS NOT NULL AND s_id IS NOT NULL),
    walks AS (
        SELECT target_table, s_id AS up, [s_id] AS path FROM copies
        UNION ALL
        SELECT w.target_table, s_id, list_append(path, s_id)
        FROM walks w JOIN copies ON t_id = up WHERE NOT list_contains(path, s_id))
    SELECT target_table, up.srv AS server_name, up.db AS database_name, up.sch AS schema_name, up.tab AS table_name,
           hops, NOT EXISTS (SELECT 1 FROM copies WHERE t_id = up) AS is_origin,
           EXISTS (SELECT 1 FROM links WHERE t_id = up AND NOT is_ok) AS is_failing
    FROM (SELECT target_table, up, min(len(path))::INTEGER AS hops FROM walks GROUP BY 1, 2)
"""


def _build_recount_cte(condition: str) -> str:
    return f"""
        totals AS (
            SELECT {CATALOG_TABLE_ID_EXPR} AS id, sum(row_total)::BIGINT AS total
            FROM index_stats WHERE index_no IN (0, 1) GROUP BY 1),
        matched AS (
            SELECT links.*, s.total AS s_total, t.total AS t_total,
                   s.total IS NOT NULL AND t.total IS NOT NULL AND {condition} AS recounted
            FROM links LEFT JOIN totals s ON s.id = s_id LEFT JOIN totals t ON t.id = t_id),
        control AS (
            SELECT target_table, if(recounted, s_total, count_src) AS count_src,
                   if(recounted, t_total, count_trg) AS count_trg,
                   if(recounted, TIMESTAMP '2024-02-01', last_count_at) AS last_count_at, recounted, last_copy_at
            FROM matched)"""


RECONCILE_COUNTS_SQL = f"WITH {LINKS_CTE}, {_build_recount_cte('true')} SELECT * EXCLUDE (last_copy_at) FROM control"

RECONCILE_COUNTS_FILTERED_SQL = f"""
    WITH {LINKS_CTE}, {_build_recount_cte("s_id.srv = 'crm01'")} SELECT * EXCLUDE (last_copy_at) FROM control
"""


def _build_count_alerts_sql(control_table: str) -> str:
    return f"""
        SELECT *, count_src - count_trg AS difference
        FROM (SELECT target_table, coalesce(count_src, 0) AS count_src, coalesce(count_trg, 0) AS count_trg
              FROM {control_table})
        WHERE abs(difference) / (count_src + 0.1::DOUBLE) > 0.002"""


def _build_stale_alerts_sql(control_table: str) -> str:
    return f"""
        SELECT unnest(['Oldest Copy Date', 'Oldest Count Date']) AS date_name, unnest(times) AS oldest_at
        FROM (SELECT [min(last_copy_at) FILTER (count_src IS NOT NULL), min(last_count_at)] AS times FROM {control_table})
        WHERE list_min(times) < TIMESTAMP '2024-01-30'"""


COUNT_ALERTS_SQL = _build_count_alerts_sql("copy_control")

STALE_ALERTS_SQL = _build_stale_alerts_sql("copy_control")

ALERT_REPORT_SQL = f"""
    WITH {DRIFT_CTE}, {_build_recount_cte("true")}
    SELECT 'counts' AS section, target_table AS subject, count_src || ',' || count_trg || ',' || difference AS message
    FROM ({_build_count_alerts_sql("control")})
    UNION ALL
    SELECT 'stale', date_name, strftime(oldest_at, '%b %d, %Y') FROM ({_build_stale_alerts_sql("control")})
    UNION ALL
    SELECT 'schema',
           database_pair || ': ' || coalesce(source_table, target_table)
                         || coalesce('.' || coalesce(source_col, target_col), ''),
           if(source_table IS NULL, 'exists on target but not on source database',
                                    'exists on source but not on target database')
    FROM drift
"""

CHECK_ALL_PAIRS_SQL = f"""
    WITH {DRIFT_AFTER_REFRESH_CTE}, {_build_recount_cte("true")},
    tallies AS (
        SELECT t_id.srv AS t_srv, t_id.db AS t_db, s_id.srv AS s_srv, s_id.db AS s_db, count(*) AS controlled_tables,
               count(alert.target_table) AS count_alerts,
               coalesce(least(min(c.last_count_at), min(c.last_copy_at) FILTER (c.count_src IS NOT NULL))
                        < TIMESTAMP '2024-01-30', false) AS stale
        FROM links JOIN control c USING (target_table) LEFT JOIN ({_build_count_alerts_sql("control")}) alert USING (target_table)
        WHERE t_id IS NOT NULL AND s_id IS NOT NULL GROUP BY 1, 2, 3, 4),
    drifted AS (
        SELECT t_srv, t_db, s_srv, s_db, count(drift.database_pair) AS drift_alerts
        FROM known LEFT JOIN drift ON known.database_pair = drift.database_pair GROUP BY ALL)
    SELECT t_srv AS target_server, t_db AS target_database, s_srv AS source_server, s_db AS source_database,
           controlled_tables, count_alerts, stale, drift_alerts
    FROM tallies LEFT JOIN drifted USING (t_srv, t_db, s_srv, s_db)
"""
