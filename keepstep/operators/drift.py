"""Schema drift detection between the source and target databases of a replication pair.

`pairs_df` comes from `outlook.get_database_pairs`, and `snapshots_df` can use either format described in `catalog`.
All names are compared and returned in lowercase.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    collect_set,
    format_string,
    inline,
    lit,
    lower,
    size,
    sort_array,
    struct,
    when,
)

from keepstep.functions.keys import null_safe_equals
from keepstep.functions.names import qualified_table
from keepstep.operators.catalog import (
    DATABASE_KEY,
    ROW_VERSION_TYPE,
    DATABASE_SALT_COLUMNS,
    filter_base_tables,
    get_distinct_databases,
    normalize_column_metadata,
    get_snapshot_columns,
)
from keepstep.operators.joins import join_groups
from keepstep.operators.outlook import PAIR_KEY

DRIFT_COLUMNS = [
    "database_pair",
    "source_table",
    "source_col",
    "target_table",
    "target_col",
]

# Bit flags indicating which sides of a pair contain an object.
_SOURCE, _TARGET = 1, 2
_BOTH_SIDES = _SOURCE | _TARGET


def pair_label() -> Column:
    """Return the label that identifies a database pair in reports and the ignore list."""
    return format_string("%s.%s <= %s.%s", *PAIR_KEY).alias("database_pair")


def _explode_pairs(pairs_df: DataFrame) -> DataFrame:
    """Explode each pair into a source row and a target row, flagged by `side`."""
    side_structs = [
        struct(
            lit(side_flag).alias("side"),
            col(f"{prefix}_server").alias("server_name"),
            col(f"{prefix}_database").alias("database_name"),
        )
        for prefix, side_flag in (("source", _SOURCE), ("target", _TARGET))
    ]
    return pairs_df.select(*PAIR_KEY, inline(array(*side_structs)))


def get_paired_databases(pairs_df: DataFrame) -> DataFrame:
    """Return the distinct servers and databases used as a source or target."""
    return get_distinct_databases(_explode_pairs(pairs_df))


def _aggregate_side_flags(df: DataFrame, *group_cols: Column | str) -> DataFrame:
    return df.groupBy(*PAIR_KEY, *group_cols).agg(bit_or("side").alias("side"))


def get_comparable_pairs(snapshots_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """Return pairs where both databases have a snapshot, even an empty one."""
    return _aggregate_side_flags(
        _explode_pairs(pairs_df).join(
            get_distinct_databases(snapshots_df), DATABASE_KEY
        )
    ).filter(col("side") == _BOTH_SIDES)


def _get_comparable_columns(snapshots_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    pair_sides_df = _explode_pairs(get_comparable_pairs(snapshots_df, pairs_df))
    columns_df = join_groups(
        normalize_column_metadata(get_snapshot_columns(snapshots_df)),
        pair_sides_df,
        DATABASE_KEY,
        DATABASE_SALT_COLUMNS,
    )
    return columns_df.withColumn("table", qualified_table("schema_name", "table_name"))


def _format_drift(
    unmatched_df: DataFrame, column_name: Column, keep: Sequence[str] = ()
) -> DataFrame:
    is_source_only = col("side") == _SOURCE
    return unmatched_df.select(
        *keep,
        pair_label(),
        when(is_source_only, col("table")).alias("source_table"),
        when(is_source_only, column_name).alias("source_col"),
        when(~is_source_only, col("table")).alias("target_table"),
        when(~is_source_only, column_name).alias("target_col"),
    ).distinct()


def _detect_all_drift(
    snapshots_df: DataFrame, pairs_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Report each column missing from one side, or just its table if that is missing too. Shuffles columns once."""
    columns_df = _aggregate_side_flags(
        _get_comparable_columns(snapshots_df, pairs_df), "table", "column_name"
    )
    tables_df = _aggregate_side_flags(columns_df, "table").withColumnRenamed(
        "side", "table_side"
    )
    unmatched_df = columns_df.filter(col("side") != _BOTH_SIDES).join(
        tables_df, [*PAIR_KEY, "table"]
    )
    return _format_drift(
        unmatched_df, when(col("table_side") == _BOTH_SIDES, col("column_name")), keep
    )


def table_drift(snapshots_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """Return tables that exist on only one side of a pair."""
    unmatched_df = _aggregate_side_flags(
        _get_comparable_columns(snapshots_df, pairs_df), "table"
    ).filter(col("side") != _BOTH_SIDES)
    return _format_drift(unmatched_df, lit(None).cast("string")).drop(
        "source_col", "target_col"
    )


def column_drift(snapshots_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """Return columns missing from one side of a table present on both. Data types and column order are ignored."""
    return _detect_all_drift(snapshots_df, pairs_df).filter(
        coalesce("source_col", "target_col").isNotNull()
    )


def _normalize_ignore_list(ignore_df: DataFrame) -> DataFrame:
    return ignore_df.select(
        [lower(name).alias(name) for name in DRIFT_COLUMNS]
    ).distinct()


def schema_drift(
    snapshots_df: DataFrame, pairs_df: DataFrame, ignore_df: DataFrame | None = None
) -> DataFrame:
    """Return table and column drift not on the ignore list. Matching is null-safe; null is not a wildcard."""
    drift_df = _detect_all_drift(snapshots_df, pairs_df)
    return (
        drift_df
        if ignore_df is None
        else drift_df.subtract(_normalize_ignore_list(ignore_df))
    )


def detect_drift_by_pair(
    snapshots_df: DataFrame, pairs_df: DataFrame, ignore_df: DataFrame | None = None
) -> DataFrame:
    """Return `schema_drift` results with the `PAIR_KEY` columns, since labels can collide when names contain dots."""
    drift_df = _detect_all_drift(snapshots_df, pairs_df, keep=PAIR_KEY)
    if ignore_df is None:
        return drift_df
    ignore_entries_df = _normalize_ignore_list(ignore_df)
    join_condition = null_safe_equals(
        [drift_df[name] for name in DRIFT_COLUMNS],
        [ignore_entries_df[name] for name in DRIFT_COLUMNS],
    )
    return drift_df.join(ignore_entries_df, join_condition, "left_anti")


def drifted_columns(drift_df: DataFrame) -> DataFrame:
    """Collect sorted `drifted_columns` per `database_pair` and `table`, or null if one side lacks the table."""
    column_names = sort_array(collect_set(coalesce("source_col", "target_col")))
    grouped_by_table = drift_df.groupBy(
        "database_pair", coalesce("source_table", "target_table").alias("table")
    )
    return grouped_by_table.agg(
        when(size(column_names) > 0, column_names).alias("drifted_columns")
    )


def find_outdated_ignores(
    snapshots_df: DataFrame, pairs_df: DataFrame, ignore_df: DataFrame
) -> DataFrame:
    """Return distinct ignore list entries that match no current drift and would mask a recurrence.

    Only comparable pairs are checked, since the ignored drift may still exist in the others.
    """
    pair_labels_df = get_comparable_pairs(snapshots_df, pairs_df).select(pair_label())
    ignore_entries_df = join_groups(
        _normalize_ignore_list(ignore_df),
        pair_labels_df,
        DRIFT_COLUMNS[:1],
        DRIFT_COLUMNS[1:],
        "left_semi",
    )
    return ignore_entries_df.subtract(_detect_all_drift(snapshots_df, pairs_df))


def detect_type_drift(live_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """Return same-named columns with mismatched types. Row versions stored as binary in the target are allowed."""
    pair_sides_df = _explode_pairs(pairs_df)
    columns_df = normalize_column_metadata(filter_base_tables(live_df))
    join_key = [*PAIR_KEY, "schema_name", "table_name", "column_name"]

    def get_column_types(side: int, alias: str) -> DataFrame:
        side_columns_df = join_groups(
            columns_df,
            pair_sides_df.filter(col("side") == side),
            DATABASE_KEY,
            DATABASE_SALT_COLUMNS,
        )
        return side_columns_df.select(*join_key, col("data_type").alias(alias))

    source_type = col("source_type")
    target_type = col("target_type")
    return (
        get_column_types(_SOURCE, "source_type")
        .join(get_column_types(_TARGET, "target_type"), join_key)
        .filter(
            (source_type != target_type)
            & ~((source_type == ROW_VERSION_TYPE) & (target_type == "binary"))
        )
        .select(
            pair_label(),
            qualified_table("schema_name", "table_name").alias("table_name"),
            "column_name",
            source_type,
            target_type,
        )
        .distinct()
    )
