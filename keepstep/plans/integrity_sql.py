"""DuckDB reference queries for the plans in `integrity`."""

from keepstep.plans.hub_sql import LIVE_COLUMNS_CTE


def _build_key_check_sql(table: str, *key_columns: str) -> str:
    key_columns_sql = ", ".join(key_columns)
    not_null_predicate = " AND ".join(f"{column} IS NOT NULL" for column in key_columns)
    return f"""(
        WITH variants AS (SELECT *, count(*) AS copies FROM {table} GROUP BY ALL),
        keys AS (SELECT {not_null_predicate} AS filled, sum(copies) AS copies, count(*) AS variants FROM variants GROUP BY {key_columns_sql})
        SELECT '{table}' AS table_name, coalesce(sum(copies), 0)::BIGINT AS row_total,
               coalesce(sum(copies) FILTER (NOT filled), 0)::BIGINT AS null_key_rows,
               count(*) FILTER (filled) AS distinct_keys, count(*) FILTER (filled AND copies > 1) AS repeated_keys,
               count(*) FILTER (filled AND variants > 1) AS conflicting_keys,
               null_key_rows = 0 AND repeated_keys = 0 AS usable
        FROM keys)"""


VALIDATE_KEYS_SQL = " UNION ALL ".join(
    [
        _build_key_check_sql("src_email_log", "id"),
        _build_key_check_sql("email_log_feed", "id"),
        _build_key_check_sql("src_admin_user", "domain_name", "network_id"),
        _build_key_check_sql("lineitem", "l_orderkey", "l_linenumber"),
    ]
)


def _build_user_fk_check_sql(fk_name: str, child_table: str, fk_column: str) -> str:
    return f"""
        SELECT '{fk_name}' AS fk_name, true AS trusted, count(*) AS checked_rows,
               count(*) FILTER (u.id IS NULL) AS orphan_rows,
               count(DISTINCT c.{fk_column}) FILTER (u.id IS NULL) AS missing_keys
        FROM {child_table} c LEFT JOIN src_admin_user u ON c.{fk_column} = u.id WHERE c.{fk_column} IS NOT NULL"""


VALIDATE_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    [
        _build_user_fk_check_sql("mail_user", "tgt_email_log", "admin_user_id"),
        _build_user_fk_check_sql("access_user", "src_access_log", "admin_user_id"),
        _build_user_fk_check_sql("user_manager", "src_admin_user", "manager_id"),
        "SELECT 'access_login', false, NULL, NULL, NULL",
    ]
)

FOREIGN_KEY_ORPHANS_SQL = """
    SELECT * FROM src_access_log a
    WHERE a.domain_name IS NOT NULL AND a.network_id IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM src_admin_user u
        WHERE lower(rtrim(u.domain_name, ' ')) = lower(rtrim(a.domain_name, ' '))
          AND lower(rtrim(u.network_id, ' ')) = lower(rtrim(a.network_id, ' ')))
"""

ORPHAN_CASCADE_SQL = """
    WITH RECURSIVE named AS (SELECT manager_id AS id FROM src_admin_user UNION SELECT admin_user_id FROM src_email_log),
    unusable AS (
        SELECT id, 0 AS depth, id AS missing_id FROM named
        WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM src_admin_user)
        UNION ALL
        SELECT u.id, depth + 1, missing_id FROM src_admin_user u JOIN unusable ON u.manager_id = unusable.id)
    SELECT 'AdminUser' AS table_name, * FROM unusable WHERE depth > 0
    UNION ALL
    SELECT 'EmailLog', m.id, depth + 1, missing_id FROM src_email_log m JOIN unusable ON m.admin_user_id = unusable.id
"""

SAVE_FOREIGN_KEYS_SQL = """
    WITH pairs AS (
        SELECT fk_id, unnest(column_pairs) AS pair, generate_subscripts(column_pairs, 1) AS place FROM foreign_keys),
    ordered AS (
        SELECT fk_id, list(pair.child_column ORDER BY pair.ordinal NULLS LAST, place) AS children,
               list(pair.parent_column ORDER BY pair.ordinal NULLS LAST, place) AS parents
        FROM pairs GROUP BY fk_id)
    SELECT fk_id, database_name, fk_name, child_schema || '.' || child_table AS child,
           coalesce(children, []) AS child_columns, parent_schema || '.' || parent_table AS parent,
           coalesce(parents, []) AS parent_columns, NOT is_not_trusted AS trusted, is_not_for_replication
    FROM foreign_keys LEFT JOIN ordered USING (fk_id)
"""

_REACHABILITY_CTE = """
    edges AS (
        SELECT DISTINCT lower(database_name) AS db, [lower(child_schema), lower(child_table)] AS child,
               [lower(parent_schema), lower(parent_table)] AS parent
        FROM foreign_keys),
    links AS (SELECT * FROM edges WHERE child <> parent),
    reach AS (
        SELECT * FROM links
        UNION
        SELECT r.db, r.child, l.parent FROM reach r JOIN links l ON r.db = l.db AND r.parent = l.child)"""

FOREIGN_KEY_LOAD_ORDER_SQL = f"""
    WITH RECURSIVE {_REACHABILITY_CTE},
    nodes AS (SELECT db, child AS node FROM edges UNION SELECT db, parent FROM edges),
    blocked AS (
        SELECT r.db, r.child AS node
        FROM reach r JOIN reach ring ON r.db = ring.db AND r.parent = ring.child AND ring.child = ring.parent),
    walks AS (
        SELECT db, node, node AS tip, 0 AS steps FROM (SELECT * FROM nodes EXCEPT SELECT * FROM blocked)
        UNION
        SELECT w.db, w.node, l.parent, steps + 1 FROM walks w JOIN links l ON w.db = l.db AND w.tip = l.child)
    SELECT db AS database_name, node[1] AS schema_name, node[2] AS table_name,
           (SELECT count(*) FROM links l WHERE l.db = n.db AND l.child = n.node) AS parents,
           (SELECT max(steps) FROM walks w WHERE w.db = n.db AND w.node = n.node) AS wave
    FROM nodes n
"""

FOREIGN_KEY_CYCLES_SQL = f"""
    WITH RECURSIVE {_REACHABILITY_CTE},
    mutual AS (
        (SELECT * FROM reach INTERSECT SELECT db, parent, child FROM reach)
        UNION SELECT * FROM edges WHERE child = parent)
    SELECT db AS database_name, child[1] AS schema_name, child[2] AS table_name,
           min(parent[1] || '.' || parent[2]) AS group_name, count(*) AS group_size
    FROM mutual GROUP BY db, child
"""

FOREIGN_KEY_MISSING_COLUMNS_SQL = f"""
    WITH {LIVE_COLUMNS_CTE},
    pairs AS (SELECT *, lower(database_name) AS db, unnest(column_pairs) AS pair FROM foreign_keys),
    named(fk_id, role, database_name, schema_name, table_name, column_name) AS (
        SELECT fk_id, 'child', db, lower(child_schema), lower(child_table), lower(pair.child_column) FROM pairs
        UNION
        SELECT fk_id, 'parent', db, lower(parent_schema), lower(parent_table), lower(pair.parent_column) FROM pairs)
    SELECT * FROM named n
    WHERE column_name IS NOT NULL AND database_name IN (SELECT id.db FROM live WHERE id.srv = '') AND NOT EXISTS (
        SELECT 1 FROM live
        WHERE is_base AND id = ('', n.database_name, n.schema_name, n.table_name) AND col = n.column_name)
"""
