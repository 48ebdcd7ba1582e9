"""DuckDB reference queries for the plans in `schemas`."""

from keepstep.plans.hub_sql import (
    LINKS_CTE,
    CATALOG_TABLE_ID_EXPR,
    LIVE_COLUMNS_CTE,
    SNAPSHOT_COLUMNS_CTE,
)

COLUMN_CATALOG_SQL = f"""
    WITH {LIVE_COLUMNS_CTE}
    SELECT server_name, database_name, schema_name, table_name, column_name, data_type, ordinal,
           com AS is_computed, pk AS is_key, idn AS is_identity
    FROM live WHERE is_base
"""

SNAPSHOT_COLUMNS_SQL = (
    f"WITH {SNAPSHOT_COLUMNS_CTE} SELECT * EXCLUDE (ttl_hours) FROM stored"
)

_SNAPSHOTS_CTE = """
    snapshots AS (
        SELECT lower(server_name) AS srv, lower(database_name) AS db, max(ttl_hours) AS ttl_hours,
               max(updated_at + to_hours(ttl_hours)) > TIMESTAMP '2024-02-01' AS is_fresh
        FROM schema_snapshots GROUP BY 1, 2)"""

REFRESH_CATALOG_SQL = f"""
    WITH {LIVE_COLUMNS_CTE}, {SNAPSHOT_COLUMNS_CTE}, {_SNAPSHOTS_CTE},
    due AS (
        SELECT srv, db, coalesce(ttl_hours, 4)::SMALLINT AS ttl_hours
        FROM (SELECT DISTINCT id.srv, id.db FROM live) LEFT JOIN snapshots USING (srv, db)
        WHERE is_fresh IS NOT TRUE)
    SELECT id.srv AS server_name, id.db AS database_name, id.sch AS schema_name, id.tab AS table_name,
           col AS column_name, typ AS data_type, ordinal, com AS is_computed, pk AS is_key, idn AS is_identity,
           TIMESTAMP '2024-02-01' AS updated_at, ttl_hours, true AS refreshed
    FROM live JOIN due ON id.srv = due.srv AND id.db = due.db WHERE is_base
    UNION ALL
    SELECT lower(server_name), lower(database_name), lower(schema_name), lower(table_name), lower(column_name),
           lower(data_type), ordinal, is_computed, is_key, is_identity, updated_at, ttl_hours, false
    FROM stored ANTI JOIN due ON lower(server_name) = due.srv AND lower(database_name) = due.db
"""

SCHEMA_CHANGES_SINCE_SNAPSHOT_SQL = f"""
    WITH {LIVE_COLUMNS_CTE}, {SNAPSHOT_COLUMNS_CTE}, {_SNAPSHOTS_CTE},
    known AS (SELECT srv, db FROM snapshots INTERSECT SELECT id.srv, id.db FROM live),
    earlier AS (
        SELECT {CATALOG_TABLE_ID_EXPR} AS id, lower(column_name) AS col, min(lower(data_type)) AS old_type
        FROM stored GROUP BY 1, 2),
    later AS (SELECT id, col, min(typ) AS new_type FROM live WHERE is_base GROUP BY 1, 2),
    changed AS (SELECT * FROM earlier FULL JOIN later USING (id, col) WHERE old_type IS DISTINCT FROM new_type)
    SELECT id.srv AS server_name, id.db AS database_name, id.sch AS schema_name, id.tab AS table_name,
           col AS column_name,
           CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'dropped'
                ELSE 'retyped' END AS change_kind,
           old_type, new_type
    FROM changed JOIN known ON id.srv = known.srv AND id.db = known.db
"""

_DRIFT_CTE_TEMPLATE = """
    known AS (
        SELECT * FROM pairs
        WHERE (t_srv, t_db) IN (SELECT (srv, db) FROM {databases})
          AND (s_srv, s_db) IN (SELECT (srv, db) FROM {databases})),
    listed AS (
        SELECT lower(server_name) AS srv, lower(database_name) AS db,
               lower(schema_name) || '.' || lower(table_name) AS tab, lower(column_name) AS col
        FROM {columns}),
    on_source AS (SELECT known AS pair, tab, col FROM known JOIN listed ON srv = s_srv AND db = s_db),
    on_target AS (SELECT known AS pair, tab, col FROM known JOIN listed ON srv = t_srv AND db = t_db),
    shared AS (SELECT pair, tab FROM on_source INTERSECT SELECT pair, tab FROM on_target),
    table_drift AS (
        SELECT pair.database_pair, tab AS source_table, NULL::VARCHAR AS source_col,
               NULL::VARCHAR AS target_table, NULL::VARCHAR AS target_col
        FROM on_source ANTI JOIN shared USING (pair, tab)
        UNION
        SELECT pair.database_pair, NULL, NULL, tab, NULL FROM on_target ANTI JOIN shared USING (pair, tab)),
    column_drift AS (
        SELECT pair.database_pair, tab AS source_table, col AS source_col,
               NULL::VARCHAR AS target_table, NULL::VARCHAR AS target_col
        FROM (FROM on_source EXCEPT FROM on_target) JOIN shared USING (pair, tab)
        UNION
        SELECT pair.database_pair, NULL, NULL, tab, col
        FROM (FROM on_target EXCEPT FROM on_source) JOIN shared USING (pair, tab)),
    drift AS ((FROM table_drift UNION FROM column_drift) EXCEPT SELECT lower(COLUMNS(*)) FROM drift_ignore)"""

DRIFT_CTE = f"{LINKS_CTE}, {SNAPSHOT_COLUMNS_CTE}, {_SNAPSHOTS_CTE}, {_DRIFT_CTE_TEMPLATE.format(databases='snapshots', columns='stored')}"

DRIFT_AFTER_REFRESH_CTE = f"""
    {LINKS_CTE},
    renewed AS ({REFRESH_CATALOG_SQL}),
    covered AS (
        SELECT lower(server_name) AS srv, lower(database_name) AS db FROM schema_snapshots
        UNION SELECT lower(server_name), lower(database_name) FROM live_columns),
    {_DRIFT_CTE_TEMPLATE.format(databases="covered", columns="renewed")}"""

TABLE_DRIFT_SQL = f"WITH {DRIFT_CTE} SELECT database_pair, source_table, target_table FROM table_drift"

COLUMN_DRIFT_SQL = f"WITH {DRIFT_CTE} SELECT * FROM column_drift"

SCHEMA_DRIFT_SQL = f"WITH {DRIFT_CTE} SELECT * FROM drift"

ACCEPT_DRIFT_SQL = f"WITH {DRIFT_CTE} SELECT *, false AS added FROM drift_ignore UNION ALL SELECT *, true FROM drift"

OUTDATED_IGNORES_SQL = f"""
    WITH {DRIFT_CTE}
    SELECT lower(COLUMNS(*)) FROM drift_ignore WHERE lower(database_pair) IN (SELECT database_pair FROM known)
    EXCEPT (FROM table_drift UNION FROM column_drift)
"""

TYPE_DRIFT_SQL = f"""
    WITH {LINKS_CTE}, {LIVE_COLUMNS_CTE}
    SELECT DISTINCT database_pair, s.id.sch || '.' || s.id.tab AS table_name, s.col AS column_name,
           s.typ AS source_type, t.typ AS target_type
    FROM pairs
    JOIN live s ON s.id.srv = s_srv AND s.id.db = s_db
    JOIN live t ON t.id.srv = t_srv AND t.id.db = t_db AND t.id.sch = s.id.sch AND t.id.tab = s.id.tab AND t.col = s.col
    WHERE s.is_base AND t.is_base AND s.typ <> t.typ AND NOT (s.typ = 'timestamp' AND t.typ = 'binary')
"""
