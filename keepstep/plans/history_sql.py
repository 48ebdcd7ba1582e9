"""DuckDB reference queries for the plans in `history` that can be expressed in SQL."""

from keepstep.plans.hub_sql import name_parts_expr
from keepstep.plans.monitoring_sql import COPY_MODE_PLAN_SQL

LOG_CTE = f"""
    named AS (SELECT *, {name_parts_expr("source_table")} AS pieces FROM copy_log),
    log AS (
        SELECT * REPLACE (lower(target_table) AS target_table),
               operation_code = 'Error' AS is_error,
               operation_code IN ('Truncate', 'Delete', 'Del Incr') AS opens,
               (operation_code = 'Insert' AND rows_affected IS DISTINCT FROM 200000)
                   OR (operation_code = 'Merge' AND rows_affected IS DISTINCT FROM 10000) AS completes,
               if(operation_code IN ('Insert', 'Merge'), coalesce(rows_affected, 0), 0) AS copied,
               if(pieces IS NULL, NULL, lower(coalesce(pieces[-4], ''))) AS source_server
        FROM named)"""

COPY_RUNS_SQL = f"""
    WITH {LOG_CTE},
    marked AS (
        SELECT *,
               opens OR lag(is_error OR completes, 1, true) OVER (PARTITION BY target_table ORDER BY log_id) AS starts
        FROM log),
    runs AS (
        SELECT *, max(if(starts, log_id, NULL)) OVER (PARTITION BY target_table ORDER BY log_id) AS first_log_id
        FROM marked)
    SELECT first_log_id, target_table, min(logged_at) AS started_at, max(logged_at) AS ended_at,
           count(*) AS statements, sum(copied)::BIGINT AS rows_copied,
           arg_max(CASE WHEN is_error THEN 'failed' WHEN completes THEN 'complete' ELSE 'unfinished' END,
                   log_id) AS outcome
    FROM runs GROUP BY 1, 2
"""

FAILURE_STREAKS_SQL = f"""
    WITH {LOG_CTE},
    marked AS (
        SELECT *, max(log_id) FILTER (completes) OVER target AS last_success,
               arg_max(logged_at, log_id) FILTER (completes) OVER target AS last_success_at
        FROM log WINDOW target AS (PARTITION BY target_table))
    SELECT target_table, count(*) AS errors, first(logged_at ORDER BY log_id) AS failing_since,
           last(message ORDER BY log_id) AS last_message, last_success_at
    FROM marked WHERE is_error AND coalesce(log_id > last_success, true)
    GROUP BY target_table, last_success_at
"""

COPY_DURATION_MODEL_SQL = f"""
    WITH {LOG_CTE},
    timed AS (
        SELECT source_server, rows_affected,
               date_diff('microsecond', lag(logged_at) OVER steps, logged_at) / 1e6 AS seconds
        FROM log WINDOW steps AS (PARTITION BY target_table ORDER BY log_id)
        QUALIFY operation_code = 'Insert' AND lag(operation_code) OVER steps IN ('Truncate', 'Delete', 'Insert'))
    SELECT source_server, count(*) AS examples,
           if(count(DISTINCT rows_affected) > 1, regr_intercept(seconds, rows_affected), NULL) AS base_seconds,
           if(count(DISTINCT rows_affected) > 1, regr_slope(seconds, rows_affected), NULL) AS seconds_per_row,
           base_seconds + 200000 * seconds_per_row AS batch_seconds
    FROM timed WHERE source_server IS NOT NULL AND rows_affected IS NOT NULL AND seconds >= 0
    GROUP BY 1
"""

RELOAD_FORECAST_SQL = f"""
    WITH reloaded AS (
        SELECT *, {name_parts_expr("source_table")} AS pieces, coalesce(count_src, 0) AS size
        FROM copy_control JOIN ({COPY_MODE_PLAN_SQL}) USING (target_table) WHERE mode IN ('BATCH', 'SIMPLE')),
    due AS (
        SELECT lower(coalesce(pieces[-4], '')) AS source_server, count(*) AS reloads,
               count(*) - count(count_src) AS uncounted, sum(size)::BIGINT AS row_total,
               sum(if(mode = 'BATCH', greatest((size + 199999) // 200000, 1), 1))::BIGINT AS batches
        FROM reloaded GROUP BY 1)
    SELECT due.*, batches * base_seconds + row_total * seconds_per_row AS expected_seconds
    FROM due LEFT JOIN ({COPY_DURATION_MODEL_SQL}) USING (source_server)
"""
