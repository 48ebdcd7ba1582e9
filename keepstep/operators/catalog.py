"""Column catalogs: column-level metadata across multiple databases, one row per column.

*Live columns* are the metadata that databases currently report. *Snapshots* capture that metadata at `updated_at`
and expire after `ttl_hours`. Snapshots have two formats: one `columns_xml` row per database, or a flattened
*stored catalog*, which represents a database with no tables as a placeholder row with null column fields.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    explode_outer,
    inline,
    lit,
    lower,
    make_dt_interval,
    regexp_extract_all,
    replace,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from keepstep.functions.names import LOCAL_SERVER, name_join_key, qualified_table
from keepstep.functions.times import time_literal
from keepstep.operators.joins import join_groups, look_up, get_shuffle_partitions

DATABASE_KEY = ["server_name", "database_name"]
TABLE_KEY = [*DATABASE_KEY, "schema_name", "table_name"]
COLUMN_KEY = [*TABLE_KEY, "column_name"]
DATABASE_SALT_COLUMNS = ["table_name", "column_name"]
DEFAULT_TTL_HOURS = 4
BASE_TABLE = "BASE TABLE"
PRIMARY_KEY = "PRIMARY KEY"

LIVE_COLUMNS_SCHEMA = """
    server_name string, database_name string, schema_name string, table_name string, table_type string,
    column_name string, data_type string, ordinal int, is_computed boolean, is_column_set boolean,
    is_identity boolean, constraint_types array<string>
"""
INDEX_STATS_SCHEMA = """
    server_name string, database_name string, schema_name string, table_name string,
    index_no smallint, row_total bigint
"""
FOREIGN_KEYS_SCHEMA = """
    fk_id bigint, database_name string, fk_name string, child_schema string, child_table string,
    parent_schema string, parent_table string,
    column_pairs array<struct<ordinal:int,child_column:string,parent_column:string>>,
    is_not_trusted boolean, is_not_for_replication boolean
"""
STORED_CATALOG_SCHEMA = """
    server_name string, database_name string, schema_name string, table_name string, column_name string,
    data_type string, ordinal int, is_computed boolean, is_key boolean, is_identity boolean,
    updated_at timestamp_ntz, ttl_hours smallint
"""

# Catalogs report row version columns as "timestamp", although the value is a counter rather than a time.
ROW_VERSION_TYPE = "timestamp"

# Matches one column element in an XML snapshot. The three flags are optional.
_COLUMN_ELEMENT_PATTERN = (
    "<C><SCH>[^<]*</SCH><TAB>[^<]*</TAB><COL>[^<]*</COL><TYP>[^<]*</TYP><ORD>-?[0-9]+</ORD>"
    "(?:<COM>[01]</COM>)?(?:<PK>[01]</PK>)?(?:<IDN>[01]</IDN>)?</C>"
)
_XML_ESCAPES = {"&lt;": "<", "&gt;": ">", "&amp;": "&"}


def is_true(flag: Column | str) -> Column:
    """Return the boolean flag, treating null as false."""
    return coalesce(flag, lit(False))


def is_row_version() -> Column:
    return lower("data_type") == ROW_VERSION_TYPE


def is_generated() -> Column:
    """Return whether a live column is database-generated and must be excluded from copies."""
    return is_true(col("is_computed") | col("is_column_set") | is_row_version())


def is_primary_key_column() -> Column:
    """Return whether a live column is part of the primary key."""
    return is_true(array_contains("constraint_types", PRIMARY_KEY))


def filter_base_tables(live_df: DataFrame) -> DataFrame:
    """Filter live columns to base tables, excluding views."""
    return live_df.filter(col("table_type") == BASE_TABLE)


def normalize_column_metadata(columns_df: DataFrame) -> DataFrame:
    """Normalize identifiers and data types for case-insensitive matching."""
    return columns_df.withColumns(
        {name: name_join_key(name) for name in [*COLUMN_KEY, "data_type"]}
    )


def normalize_catalog(catalog_df: DataFrame) -> DataFrame:
    """Lowercase a stored catalog like `normalize_column_metadata`, but preserve nulls in placeholder rows."""
    return catalog_df.withColumns(
        {name: lower(name) for name in [*COLUMN_KEY, "data_type"]}
    )


def get_distinct_databases(df: DataFrame) -> DataFrame:
    """Return the distinct, lowercased server and database names."""
    return df.select(
        [name_join_key(name).alias(name) for name in DATABASE_KEY]
    ).distinct()


def column_catalog(live_df: DataFrame) -> DataFrame:
    """Return each live base table column with its data type, ordinal, and computed, key and identity flags."""
    return filter_base_tables(live_df).select(
        *COLUMN_KEY,
        "data_type",
        "ordinal",
        is_generated().alias("is_computed"),
        is_primary_key_column().alias("is_key"),
        is_true("is_identity").alias("is_identity"),
    )


def parse_snapshots(snapshots_df: DataFrame, keep_empty: bool = True) -> DataFrame:
    """Flatten XML snapshots into a stored catalog, ignoring text outside complete column elements."""
    element = col("element")

    def extract_raw_text(tag: str) -> Column:
        return substring_index(substring_index(element, f"</{tag}>", 1), f"<{tag}>", -1)

    def parse_text(tag: str) -> Column:
        unescaped = extract_raw_text(tag)
        for escape, character in _XML_ESCAPES.items():
            unescaped = replace(unescaped, lit(escape), lit(character))
        return unescaped

    def parse_flag(tag: str) -> Column:
        return element.contains(f"<{tag}>1</{tag}>")

    explode = explode_outer if keep_empty else F.explode
    elements = explode(
        regexp_extract_all("columns_xml", lit(_COLUMN_ELEMENT_PATTERN), 0)
    )
    # Repartition first: the XML compresses so well that a single input split can take minutes to parse.
    repartitioned_df = snapshots_df.repartition(
        get_shuffle_partitions(snapshots_df.sparkSession), *DATABASE_KEY
    )
    return repartitioned_df.withColumn("element", elements).select(
        *DATABASE_KEY,
        parse_text("SCH").alias("schema_name"),
        parse_text("TAB").alias("table_name"),
        parse_text("COL").alias("column_name"),
        parse_text("TYP").alias("data_type"),
        extract_raw_text("ORD").try_cast("int").alias("ordinal"),
        parse_flag("COM").alias("is_computed"),
        parse_flag("PK").alias("is_key"),
        parse_flag("IDN").alias("is_identity"),
        "updated_at",
        "ttl_hours",
    )


def get_snapshot_columns(snapshots_df: DataFrame) -> DataFrame:
    """Return one row per column from XML snapshots or a stored catalog."""
    if "columns_xml" in snapshots_df.columns:
        return parse_snapshots(snapshots_df, keep_empty=False)
    return snapshots_df.filter(col("column_name").isNotNull())


def find_databases_to_refresh(
    catalog_df: DataFrame, live_df: DataFrame, as_of: datetime, force: bool = False
) -> DataFrame:
    """Return reachable databases whose snapshot is missing or expired, with the `ttl_hours` for the next one."""
    expiry = col("updated_at") + make_dt_interval(hours=col("ttl_hours"))
    expiry_df = (
        normalize_column_metadata(catalog_df)
        .groupBy(DATABASE_KEY)
        .agg(F.max(expiry).alias("expiry"), F.max("ttl_hours").alias("ttl_hours"))
    )
    reachable_df = get_distinct_databases(live_df).join(expiry_df, DATABASE_KEY, "left")
    to_refresh_df = (
        reachable_df
        if force
        else reachable_df.filter(~is_true(col("expiry") > time_literal(as_of)))
    )
    return to_refresh_df.select(
        *DATABASE_KEY,
        coalesce("ttl_hours", lit(DEFAULT_TTL_HOURS).cast("smallint")).alias(
            "ttl_hours"
        ),
    )


def build_refreshed_catalog(
    catalog_df: DataFrame, live_df: DataFrame, to_refresh_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the lowercased catalog, replacing entries for databases in `to_refresh_df` with live metadata."""
    retained_df = join_groups(
        normalize_catalog(catalog_df),
        to_refresh_df,
        DATABASE_KEY,
        DATABASE_SALT_COLUMNS,
        "left_anti",
    )
    current_df = normalize_column_metadata(column_catalog(live_df))
    empty_databases_df = to_refresh_df.join(
        get_distinct_databases(filter_base_tables(live_df)), DATABASE_KEY, "left_anti"
    )
    refreshed_df = join_groups(
        current_df, to_refresh_df, DATABASE_KEY, DATABASE_SALT_COLUMNS
    ).unionByName(empty_databases_df, allowMissingColumns=True)
    return retained_df.unionByName(
        refreshed_df.withColumn("updated_at", time_literal(as_of))
    ).select(catalog_df.columns)


def detect_schema_changes(snapshots_df: DataFrame, live_df: DataFrame) -> DataFrame:
    """Return columns added, dropped or retyped since the snapshot, for databases present in both inputs."""
    null_type = lit(None).cast("string")
    previous_df = normalize_column_metadata(get_snapshot_columns(snapshots_df)).select(
        *COLUMN_KEY, "data_type", null_type
    )
    current_df = normalize_column_metadata(filter_base_tables(live_df)).select(
        *COLUMN_KEY, null_type, "data_type"
    )
    old_type = col("old_type")
    new_type = col("new_type")
    changed_df = (
        previous_df.union(current_df)
        .toDF(*COLUMN_KEY, "old_type", "new_type")
        # Repartition first: each column occurs once per side, so map-side aggregation would not reduce the shuffle.
        .repartition(*COLUMN_KEY)
        .groupBy(COLUMN_KEY)
        .agg(F.min(old_type).alias("old_type"), F.min(new_type).alias("new_type"))
        .filter(~old_type.eqNullSafe(new_type))
    )
    common_databases_df = get_distinct_databases(snapshots_df).join(
        get_distinct_databases(live_df), DATABASE_KEY
    )
    change_kind = (
        when(old_type.isNull(), "added")
        .when(new_type.isNull(), "dropped")
        .otherwise("retyped")
    )
    return join_groups(
        changed_df,
        common_databases_df,
        DATABASE_KEY,
        DATABASE_SALT_COLUMNS,
        "left_semi",
    ).select(*COLUMN_KEY, change_kind.alias("change_kind"), old_type, new_type)


def get_foreign_key_definitions(foreign_keys_df: DataFrame) -> DataFrame:
    """Return each foreign key with its child and parent columns sorted by ordinal, nulls last."""

    def sort_key(pair: Column, position: Column) -> Column:
        return struct(
            pair["ordinal"].isNull().alias("last"),
            pair["ordinal"].alias("ordinal"),
            position.alias("position"),
            pair.alias("pair"),
        )

    sorted_pairs = sort_array(transform("column_pairs", sort_key))["pair"]
    return foreign_keys_df.select(
        "fk_id",
        "database_name",
        "fk_name",
        qualified_table("child_schema", "child_table").alias("child"),
        sorted_pairs["child_column"].alias("child_columns"),
        qualified_table("parent_schema", "parent_table").alias("parent"),
        sorted_pairs["parent_column"].alias("parent_columns"),
        (~col("is_not_trusted")).alias("trusted"),
        "is_not_for_replication",
    )


def find_missing_foreign_key_columns(
    foreign_keys_df: DataFrame, live_df: DataFrame
) -> DataFrame:
    """Return foreign key columns that no longer exist in the base tables of local databases.

    The affected keys cannot be validated or restored after a load. `role` is 'child' or 'parent'. Databases that
    report no columns are considered unreachable and are skipped.
    """
    column_refs = [
        struct(
            lit(role).alias("role"),
            lower(f"{role}_schema").alias("schema_name"),
            lower(f"{role}_table").alias("table_name"),
            lower(f"pair.{role}_column").alias("column_name"),
        )
        for role in ("child", "parent")
    ]
    fk_columns_df = (
        foreign_keys_df.withColumn("pair", F.explode("column_pairs"))
        .select(
            "fk_id",
            lit(LOCAL_SERVER).alias("server_name"),
            lower("database_name").alias("database_name"),
            inline(array(*column_refs)),
        )
        .filter(col("column_name").isNotNull())
    )
    local_df = live_df.filter(col("server_name") == LOCAL_SERVER)
    # Hint a sort-merge join: catalogs compress so well that Spark would underestimate a large one and broadcast it.
    existing_df = (
        normalize_column_metadata(filter_base_tables(local_df))
        .select(COLUMN_KEY)
        .hint("merge")
    )
    missing_df = look_up(fk_columns_df, existing_df, COLUMN_KEY, ["fk_id"], "left_anti")
    confirmed_missing_df = join_groups(
        missing_df,
        get_distinct_databases(local_df),
        DATABASE_KEY,
        ["fk_id"],
        "left_semi",
    )
    return confirmed_missing_df.select("fk_id", "role", *COLUMN_KEY[1:]).distinct()
