"""DuckDB reference queries for the plans in `columns`."""

CONVERSION_REJECTS_SQL = """
    SELECT * FROM (
        SELECT id, 'last_name' AS column_name,
               CASE WHEN last_name IS NULL THEN 'null' WHEN length(last_name) > 40 THEN 'too_long' END AS reason
        FROM src_admin_user
        UNION ALL
        SELECT id, 'employee_no',
               CASE WHEN NOT regexp_full_match(trim(employee_no, ' '), '[+-]?[0-9]+') THEN 'not_a_number'
                    WHEN try_cast(employee_no AS DOUBLE) NOT BETWEEN -2147483648 AND 2147483647 THEN 'overflow' END
        FROM src_admin_user
        UNION ALL
        SELECT id, 'approval_limit', CASE WHEN abs(approval_limit) >= 9999999999.995 THEN 'overflow' END
        FROM src_admin_user)
    WHERE reason IS NOT NULL
"""

CONFORM_TO_TARGET_SQL = f"""
    SELECT id, first_name, last_name, first_name || ' ' || last_name AS full_name,
           try_cast(trim(employee_no, ' ') AS INTEGER) AS employee_no,
           try_cast(round(approval_limit, 2) AS DECIMAL(12, 2)) AS approval_limit, is_active::INTEGER AS is_active,
           created_at::DATE AS created_at, 'crm' AS origin, NULL::VARCHAR AS department
    FROM src_admin_user
    WHERE id NOT IN (SELECT id FROM ({CONVERSION_REJECTS_SQL}))
"""

STRINGIFY_COLUMNS_SQL = """
    SELECT * REPLACE (hex(client_address) AS client_address, to_json(geo_point)::VARCHAR AS geo_point,
                      to_json(scopes)::VARCHAR AS scopes)
    FROM src_access_log
"""
