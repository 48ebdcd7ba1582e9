"""Copy status and the plan for the next sync, derived from the control table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    lit,
    lower,
    struct,
    when,
)

from keepstep.functions.names import (
    NAME_PARTS,
    canonical_table_id,
    catalog_table_id,
    name_join_key,
    get_name_part,
    split_name,
)
from keepstep.operators.catalog import (
    TABLE_KEY,
    filter_base_tables,
    is_generated,
    is_primary_key_column,
    is_row_version,
    is_true,
)
from keepstep.operators.joins import join_groups, look_up

# System tables used by the database's own tools. They are never copied.
SYSTEM_TABLES = ("sysdiagrams",)

# Source types that are serialized as text, and so cannot be used as a key.
TYPES_SENT_AS_TEXT = ("geography", "geometry", "hierarchyid", "xml")

PAIR_KEY = ["target_server", "target_database", "source_server", "source_database"]


def _is_sent_as_text() -> Column:
    return lower("data_type").isin(*TYPES_SENT_AS_TEXT)


def get_sync_status(control: DataFrame, default_database: str) -> DataFrame:
    """Split the control table's target and source names into server, database, schema and table, preserving case."""

    def build_name_columns(prefix: str) -> list[Column]:
        name = col(f"{prefix}_table")
        parts = {part: get_name_part(split_name(name), part) for part in NAME_PARTS}
        parts["database"] = coalesce(parts["database"], lit(default_database))
        return [
            name.alias(f"{prefix}_name"),
            *[value.alias(f"{prefix}_{part}") for part, value in parts.items()],
        ]

    other_cols = [
        name for name in control.columns if name not in ("target_table", "source_table")
    ]
    return control.select(
        *build_name_columns("target"), *build_name_columns("source"), *other_cols
    )


def parse_control_links(control: DataFrame, default_database: str) -> DataFrame:
    """Add canonical `target` and `source` table IDs to the control table, or null where no table is named."""
    sides = ("target", "source")
    name_parts = struct(
        *[split_name(lower(f"{side}_table")).alias(side) for side in sides]
    )
    # A generator parses each name once. A plain projection would parse it again for every pushed-down filter.
    parsed = control.select("*", inline(array(name_parts)))
    return parsed.withColumns(
        {side: canonical_table_id(col(side), default_database) for side in sides}
    )


def get_paired_links(links: DataFrame) -> DataFrame:
    """Return the links that have both a target and a source, with the `PAIR_KEY` columns added."""
    complete_links = links.filter("target IS NOT NULL AND source IS NOT NULL")
    return complete_links.withColumns(
        {name: col(name.replace("_", ".")) for name in PAIR_KEY}
    )


def get_database_pairs(links: DataFrame) -> DataFrame:
    """Return the distinct target and source database pairs as `PAIR_KEY` columns."""
    return get_paired_links(links).select(PAIR_KEY).distinct()


def get_tables_to_sync(
    links: DataFrame,
    live_catalog: DataFrame,
    excluded_tables: Sequence[str] = SYSTEM_TABLES,
) -> DataFrame:
    """Return the target's base tables for each database pair, with `retry` set where the status is not OK."""
    tables = (
        filter_base_tables(live_catalog)
        .filter(~lower("table_name").isin([name.lower() for name in excluded_tables]))
        .select(
            catalog_table_id().alias("target"),
            lit(True).alias("exists"),
            lit(False).alias("retry"),
        )
    )
    failed = links.filter(~is_true("is_ok")).select("target", lit(False), lit(True))
    flagged = (
        tables.union(failed)
        .groupBy(
            col("target.server").alias("target_server"),
            col("target.database").alias("target_database"),
            col("target.schema").alias("schema_name"),
            col("target.table").alias("table_name"),
        )
        .agg(F.max("exists").alias("exists"), F.max("retry").alias("retry"))
        .filter(col("exists"))
    )
    joined = join_groups(
        flagged, get_database_pairs(links), PAIR_KEY[:2], ["schema_name", "table_name"]
    )
    return joined.select(*PAIR_KEY, "schema_name", "table_name", "retry")


def _get_key_and_version_columns(live_catalog: DataFrame) -> DataFrame:
    """Return each `table` with its `key_column` (a usable single-column key, if any) and first `version_column`."""
    # Most columns are neither. Deduplicating those leaves a few rows per table for the costlier aggregation below.
    role = when(
        is_primary_key_column() | is_row_version(),
        struct("column_name", "data_type", "ordinal", "constraint_types"),
    )
    roles = (
        live_catalog.select(*TABLE_KEY, role.alias("role"))
        .distinct()
        .select(*TABLE_KEY, "role.*")
    )
    name = lower("column_name")
    usable_key = when(
        count_if(is_primary_key_column()) == 1,
        F.max(when(is_primary_key_column() & ~_is_sent_as_text(), name)),
    )
    first_version = F.min(
        when(is_row_version(), struct("ordinal", name.alias("name")))
    )["name"]
    return roles.groupBy(catalog_table_id().alias("table")).agg(
        usable_key.alias("key_column"), first_version.alias("version_column")
    )


def resolve_copy_modes(links: DataFrame, live_catalog: DataFrame) -> DataFrame:
    """Return the `mode` of each target's next copy, with its source's `key_column` and `version_column`.

    The mode is MISSING if either table is not in the catalog. Use this to find expensive full loads before they run.
    """
    tables = _get_key_and_version_columns(live_catalog)
    sources = tables.withColumnRenamed("table", "source").withColumn(
        "has_source", lit(True)
    )
    targets = tables.select(col("table").alias("target"), lit(True).alias("has_target"))
    # The join key may be skewed: one source can feed a large share of all targets.
    joined = look_up(links, sources, ["source"], ["target_table"], "left").join(
        targets, "target", "left"
    )
    has_key = col("key_column").isNotNull()
    can_load_incrementally = expr(
        "version_column IS NOT NULL AND use_incremental AND last_row_version IS NOT NULL"
    )
    mode = (
        when(col("has_source").isNull() | col("has_target").isNull(), "MISSING")
        .when(has_key & can_load_incrementally, "INCREMENTAL")
        .when(has_key, "BATCH")
        .otherwise("SIMPLE")
    )
    return joined.select(
        "target_table", "key_column", "version_column", mode.alias("mode")
    )


def get_columns_to_copy(links: DataFrame, live_catalog: DataFrame) -> DataFrame:
    """Return the columns each copy inserts, flagging those that are also `updated` and those serialized `as_text`."""
    name_key = name_join_key("column_name").alias("name")
    target_columns = live_catalog.filter(~is_generated()).select(
        catalog_table_id().alias("target"),
        name_key,
        "column_name",
        is_true("is_identity").alias("is_identity"),
    )
    source_columns = live_catalog.select(
        catalog_table_id().alias("source"),
        name_key,
        is_primary_key_column().alias("is_key"),
        _is_sent_as_text().alias("as_text"),
    )
    # Force sort-merge joins: catalogs compress so well that Spark would underestimate a large one and broadcast it.
    target_columns = target_columns.hint("merge")
    source_columns = source_columns.hint("merge")
    linked_columns = target_columns.join(
        links.select("target_table", "target", "source"), "target"
    )
    # The join key may be skewed: one source can feed a large share of all targets.
    matched = look_up(
        linked_columns,
        source_columns,
        ["source"],
        ["target_table"],
        keys_from=links,
        also_on=["name"],
    )
    is_updatable = ~col("is_key") & ~col("is_identity")
    return matched.select(
        "target_table", "column_name", is_updatable.alias("updated"), "as_text"
    )
