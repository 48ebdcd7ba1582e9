"""Parse and build multipart table names of the form `[server].[database].[schema].[table]`.

A name has one to four parts, resolved from right to left. Inside brackets, `]` is escaped as `]]`.
Any other string is an invalid table name.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    get,
    lit,
    lower,
    regexp_extract_all,
    replace,
    struct,
    try_element_at,
    when,
)

from keepstep.functions.columns import quoted

NAME_PARTS = ("server", "database", "schema", "table")
LOCAL_SERVER = ""
DEFAULT_SCHEMA = "dbo"

_NAME_PART_PATTERN = r"\[((?:[^\]]++|\]\])++)\]"
_FULL_NAME_PATTERN = rf"\A{_NAME_PART_PATTERN}(?:\.{_NAME_PART_PATTERN}){{0,3}}+\z"
# Matches the same names, but the first group captures only for four-part names.
_FULL_NAME_BY_SERVER_PATTERN = rf"\A(?:{_NAME_PART_PATTERN}(?:\.{_NAME_PART_PATTERN}){{3}}|{_NAME_PART_PATTERN}(?:\.{_NAME_PART_PATTERN}){{0,2}}+)\z"


def full_name(*parts: str) -> str:
    """Bracket-quote the parts and join them into a multipart name."""
    return ".".join("[" + part.replace("]", "]]") + "]" for part in parts)


def split_name(name: Column) -> Column:
    """Split a name into an array of parts for `get_name_part`. Return null if the name is invalid."""
    return when(
        name.rlike(_FULL_NAME_PATTERN),
        regexp_extract_all(name, lit(_NAME_PART_PATTERN), 1),
    )


def _unescape_name_part(part: Column) -> Column:
    return replace(part, lit("]]"), lit("]"))


def get_name_part(parts: Column, part_name: str) -> Column:
    """Return one of `NAME_PARTS` in its original case, or null if the name omits it."""
    return _unescape_name_part(
        try_element_at(parts, lit(NAME_PARTS.index(part_name) - len(NAME_PARTS)))
    )


def extract_table_name(name: Column) -> Column:
    """Return the table part in its original case, or null if the name is invalid."""
    return get_name_part(split_name(name), "table")


def extract_server_name(name: Column) -> Column:
    """Return the lowercase server name: empty for the local server, null if the table name is invalid."""
    return lower(
        _unescape_name_part(
            get(regexp_extract_all(name, lit(_FULL_NAME_BY_SERVER_PATTERN), 1), 0)
        )
    )


def canonical_table_id(parts: Column, default_database: str) -> Column:
    """Build a struct of all four `NAME_PARTS` from a lowercase name's parts, so equivalent names compare equal."""
    defaults = (
        lit(LOCAL_SERVER),
        lower(lit(default_database)),
        lit(DEFAULT_SCHEMA),
        lit(None),
    )
    resolved_parts = [
        coalesce(get_name_part(parts, part_name), default).alias(part_name)
        for part_name, default in zip(NAME_PARTS, defaults)
    ]
    return when(parts.isNotNull(), struct(*resolved_parts))


def name_join_key(column_name: str) -> Column:
    """Lowercase a column of non-null names. The key is non-nullable, so a join's null filter won't recompute it."""
    return expr(f"coalesce(lower({quoted(column_name)}), '')")


def catalog_table_id() -> Column:
    """Build the `canonical_table_id` struct for a column catalog or storage statistics row."""
    return struct(
        *[lower(f"{part_name}_name").alias(part_name) for part_name in NAME_PARTS]
    )


def qualified_table(schema: Column | str, table: Column | str) -> Column:
    """Return 'schema.table' without brackets."""
    return concat(schema, lit("."), table)
