"""DuckDB reference queries for the plans in `databases`."""

from keepstep.plans.copies_sql import (
    COPY_INCREMENTAL_SQL,
    COPY_INCREMENTAL_WITH_DELETES_SQL,
    DELETED_EMAILS_SQL,
)
from keepstep.plans.hub_sql import PENDING_EMAILS_SQL, row_total


def _orphan_predicate(child_column: str, parent_table: str, parent_column: str) -> str:
    return f"({child_column} IS NOT NULL AND {child_column} NOT IN (SELECT {parent_column} FROM {parent_table}))"


SYNC_DATABASE_SQL = f"""
    SELECT 'EmailLog' AS table_name, 'INCREMENTAL' AS mode, true AS is_ok, {row_total(PENDING_EMAILS_SQL)} AS rows_copied,
           {row_total(DELETED_EMAILS_SQL)} AS rows_deleted, count(*) AS target_rows,
           count(*) FILTER ({_orphan_predicate("admin_user_id", "src_admin_user", "id")}) AS orphan_rows
    FROM ({COPY_INCREMENTAL_WITH_DELETES_SQL})
    UNION ALL
    SELECT 'AdminUser', 'BATCH', true, count(*), 0, count(*),
           count(*) FILTER ({_orphan_predicate("manager_id", "src_admin_user", "id")})
    FROM src_admin_user
    UNION ALL
    SELECT 'AccessLog', 'SIMPLE', true, count(*), 0, count(*),
           count(*) FILTER ({_orphan_predicate("admin_user_id", "src_admin_user", "id")})
    FROM src_access_log
    UNION ALL SELECT 'Archive', NULL, false, 0, 0, 0, 0
"""

SYNC_DATABASE_RETRY_SQL = f"""
    WITH tables(table_name, copied_in, held_before, copied, held_after) AS (VALUES
        ('EmailLog', 2, {row_total("FROM tgt_email_log")}, {row_total(PENDING_EMAILS_SQL)},
         {row_total(COPY_INCREMENTAL_SQL)}),
        ('AdminUser', 2, 0, {row_total("FROM src_admin_user")}, {row_total("FROM src_admin_user")}),
        ('AccessLog', 1, 0, {row_total("FROM src_access_log")}, {row_total("FROM src_access_log")}))
    SELECT run_no, table_name, run_no <= copied_in AS tried, run_no >= copied_in AS is_ok,
           if(run_no = copied_in, copied, 0) AS rows_copied,
           if(run_no >= copied_in, held_after, held_before) AS target_rows
    FROM (SELECT *, unnest([1, 2, 3]) AS run_no FROM tables)
"""

SYNC_DATABASE_SCHEMAS_SQL = f"""
    SELECT 'dbo' AS schema_name, 'emaillog' AS table_name, 'INCREMENTAL' AS mode, true AS is_ok,
           {row_total(PENDING_EMAILS_SQL)} AS rows_copied, count(*) AS target_rows,
           count(*) FILTER ({_orphan_predicate("admin_user_id", "src_admin_user", "id")}) AS orphan_rows,
           ['note', 'relay_reply'] AS drifted_columns
    FROM ({COPY_INCREMENTAL_SQL})
    UNION ALL
    SELECT 'archive', 'emaillog', 'BATCH', true, count(*), count(*),
           count(*) FILTER ({_orphan_predicate("admin_user_id", "src_admin_user", "id")}), []
    FROM tgt_email_log
    UNION ALL SELECT 'staff', 'adminuser', 'BATCH', true, count(*), count(*), 0, [] FROM src_admin_user
    UNION ALL SELECT 'dbo', 'adminuser', NULL, false, 0, 0, 0, NULL
"""

_TRADE_ORPHAN_PREDICATES = {
    "region": "false",
    "nation": _orphan_predicate("n_regionkey", "region", "r_regionkey"),
    "customer": _orphan_predicate("c_nationkey", "nation", "n_nationkey"),
    "supplier": _orphan_predicate("s_nationkey", "nation", "n_nationkey"),
    "part": "false",
    "orders": _orphan_predicate("o_custkey", "customer", "c_custkey"),
    "lineitem": f"""{_orphan_predicate("l_orderkey", "orders", "o_orderkey")} OR {_orphan_predicate("l_partkey", "part", "p_partkey")}
                    OR {_orphan_predicate("l_suppkey", "supplier", "s_suppkey")}""",
}

SYNC_DATABASE_INITIAL_LOAD_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{"SIMPLE" if table == "lineitem" else "BATCH"}' AS mode,
           count(*) AS source_rows, count(*) AS target_rows, count(*) FILTER ({is_orphan}) AS orphan_rows
    FROM {table}""" for table, is_orphan in _TRADE_ORPHAN_PREDICATES.items())

TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{database}' AS database_name, '{table}' AS table_name, count(*) AS row_total FROM {table}"
    for database, tables in (
        ("Trade", _TRADE_ORPHAN_PREDICATES),
        ("Crm", ("src_email_log", "src_admin_user", "src_access_log")),
    )
    for table in tables
)

CATALOG_STORED_TABLES_SQL = """
    SELECT table_name, column_name, ordinal_position::INTEGER AS ordinal,
           CASE WHEN data_type LIKE '%[]' THEN 'array'
                WHEN data_type = 'VARCHAR' THEN 'string'
                WHEN data_type = 'INTEGER' THEN 'int'
                WHEN data_type = 'BLOB' THEN 'binary'
                WHEN data_type = 'TIMESTAMP' THEN 'timestamp_ntz'
                ELSE lower(split_part(data_type, '(', 1)) END AS data_type,
           table_name = 'src_email_log' AND column_name = 'row_version' AS is_computed,
           column_name = 'id' AS is_key, column_name = 'mail_seq' AS is_identity
    FROM information_schema.columns
    WHERE table_name IN ('src_email_log', 'tgt_email_log', 'src_admin_user', 'src_access_log')
"""

QUERY_DATABASE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{database}' AS database_name, date_trunc('month', sent_at)::DATE AS sent_month, count(*) AS row_total,
           count(DISTINCT admin_user_id) AS users, sum(attempts)::BIGINT AS attempts_total,
           max(row_version) AS last_version
    FROM {table} GROUP BY 2"""
    for database, table in (("Crm", "src_email_log"), ("CrmCopy", "tgt_email_log"))
)

READ_TABLE_SQL = """
    SELECT unnest(['path', 'table', 'view']) AS reached_by, id, recipient_address, sent_at
    FROM src_email_log WHERE modified_at >= TIMESTAMP '2024-01-01'
"""
