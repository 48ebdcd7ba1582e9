"""Common table expressions shared by the plans' DuckDB reference queries."""

_NAME_PART_PATTERN = r"\[(?:[^\]]|\]\])+\]"


def name_parts_expr(name: str) -> str:
    """Build an expression that splits a qualified name into a list of parts, or yields null if it is malformed."""
    return rf"""
        CASE WHEN regexp_full_match({name}, '{_NAME_PART_PATTERN}(\.{_NAME_PART_PATTERN}){{0,3}}')
             THEN [replace(piece[2:-2], ']]', ']') FOR piece IN regexp_extract_all({name}, '{_NAME_PART_PATTERN}')] END"""


def _table_id_expr(parts: str) -> str:
    return f"""
        CASE WHEN {parts} IS NOT NULL THEN {{
            'srv': lower(coalesce({parts}[-4], '')), 'db': lower(coalesce({parts}[-3], 'Ops')),
            'sch': lower(coalesce({parts}[-2], 'dbo')), 'tab': lower({parts}[-1])}} END"""


CATALOG_TABLE_ID_EXPR = """
    {'srv': lower(server_name), 'db': lower(database_name), 'sch': lower(schema_name), 'tab': lower(table_name)}"""

LINKS_CTE = f"""
    split AS (
        SELECT *, {name_parts_expr("target_table")} AS t_pieces, {name_parts_expr("source_table")} AS s_pieces
        FROM copy_control),
    links AS (SELECT *, {_table_id_expr("t_pieces")} AS t_id, {_table_id_expr("s_pieces")} AS s_id FROM split),
    pairs AS (
        SELECT DISTINCT t_id.srv AS t_srv, t_id.db AS t_db, s_id.srv AS s_srv, s_id.db AS s_db,
               t_id.srv || '.' || t_id.db || ' <= ' || s_id.srv || '.' || s_id.db AS database_pair
        FROM links WHERE t_id IS NOT NULL AND s_id IS NOT NULL)"""

LIVE_COLUMNS_CTE = f"""
    live AS (
        SELECT *, {CATALOG_TABLE_ID_EXPR} AS id, lower(column_name) AS col, lower(data_type) AS typ,
               table_type = 'BASE TABLE' AS is_base,
               coalesce(is_computed, false) OR coalesce(is_column_set, false) OR lower(data_type) = 'timestamp' AS com,
               coalesce(list_contains(constraint_types, 'PRIMARY KEY'), false) AS pk,
               coalesce(is_identity, false) AS idn,
               lower(data_type) IN ('xml', 'geography', 'geometry', 'hierarchyid') AS as_text
        FROM live_columns)"""

_COLUMN_ELEMENT_PATTERN = (
    "<C><SCH>([^<]*)</SCH><TAB>([^<]*)</TAB><COL>([^<]*)</COL><TYP>([^<]*)</TYP><ORD>(-?[0-9]+)</ORD>"
    "(?:<COM>([01])</COM>)?(?:<PK>([01])</PK>)?(?:<IDN>([01])</IDN>)?</C>"
)

SNAPSHOT_COLUMNS_CTE = f"""
    elements AS (
        SELECT * EXCLUDE (columns_xml), unnest(regexp_extract_all(columns_xml, '{_COLUMN_ELEMENT_PATTERN}')) AS element
        FROM schema_snapshots),
    parts AS (
        SELECT *, regexp_extract(element, '{_COLUMN_ELEMENT_PATTERN}', ['sch', 'tab', 'col', 'typ', 'ord', 'com', 'pk', 'idn']) AS p
        FROM elements),
    texts AS (
        SELECT *, [replace(replace(replace(raw, '&lt;', '<'), '&gt;', '>'), '&amp;', '&')
                   FOR raw IN [p.sch, p.tab, p.col, p.typ]] AS names
        FROM parts),
    stored AS (
        SELECT server_name, database_name, names[1] AS schema_name, names[2] AS table_name,
               names[3] AS column_name, names[4] AS data_type, try_cast(p.ord AS INTEGER) AS ordinal,
               coalesce(p.com = '1', false) AS is_computed, coalesce(p.pk = '1', false) AS is_key,
               coalesce(p.idn = '1', false) AS is_identity, updated_at, ttl_hours
        FROM texts)"""

PENDING_EMAILS_SQL = "SELECT * FROM src_email_log WHERE row_version > 5000000000"

LATEST_FEED_ROWS_SQL = """
    SELECT * FROM email_log_feed WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_version DESC) = 1"""

EXISTS_IN_SOURCE_PREDICATE = "id IN (SELECT id FROM src_email_log)"


def build_email_merge_sql(changes_sql: str) -> str:
    """Build a query that returns the EmailLog replica after upserting the rows selected by `changes_sql`."""
    return f"""
        SELECT * FROM tgt_email_log WHERE id NOT IN (SELECT id FROM ({changes_sql}))
        UNION ALL
        SELECT c.id, c.template_id, c.registration_id, c.admin_user_id, c.sender_address, c.recipient_address,
               c.sent_at, c.attempts::INTEGER, if(t.id IS NULL, c.mail_seq, t.mail_seq), c.modified_at,
               c.row_version, if(t.id IS NULL, 'new', t.note)
        FROM ({changes_sql}) c LEFT JOIN tgt_email_log t ON c.id = t.id"""


def row_total(query: str) -> str:
    """Build a scalar subquery that counts the rows of a query or a bare FROM clause."""
    return f"(SELECT count(*) FROM ({query}))"
