"""Maintain stored metadata: schema snapshots, accepted schema drift and foreign keys."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, lower, size

from keepstep.checkpoints import Checkpoint
from keepstep.functions.times import time_literal
from keepstep.operators.catalog import (
    find_databases_to_refresh,
    get_foreign_key_definitions,
    build_refreshed_catalog,
)
from keepstep.operators.drift import schema_drift
from keepstep.operators.joins import look_up
from keepstep.sources.base import Source, Target
from keepstep.sources.folder import FolderTable
from keepstep.spec import ForeignKey

IGNORE_LIST_SCHEMA = """
    database_pair string, source_table string, source_col string, target_table string, target_col string,
    accepted_at timestamp_ntz
"""

SAVED_KEYS_SCHEMA = """
    fk_id bigint, database_name string, fk_name string, child string, child_columns array<string>,
    parent string, parent_columns array<string>, trusted boolean, is_not_for_replication boolean
"""


def refresh_catalog(
    catalog_table: Target, live_df: DataFrame, as_of: datetime, force: bool = False
) -> DataFrame:
    """Refresh missing or expired schema snapshots (all of them with `force`) and return the refreshed databases.

    Each database's columns are replaced in full. A database that reports no live columns is treated as
    unreachable and keeps its existing snapshot.
    """
    existing_df = catalog_table.read()
    to_refresh = Checkpoint(
        find_databases_to_refresh(existing_df, live_df, as_of, force)
    )
    if to_refresh.count:
        catalog_table.replace(
            build_refreshed_catalog(existing_df, live_df, to_refresh.rows, as_of)
        )
    return to_refresh.rows.drop("ttl_hours")


def accept_drift(
    ignore_list: FolderTable,
    snapshots_df: DataFrame,
    pairs_df: DataFrame,
    as_of: datetime,
) -> int:
    """Add all current drift to the ignore list so only new drift is reported. Return the number of rows added."""
    return add_to_ignore_list(
        ignore_list, schema_drift(snapshots_df, pairs_df, ignore_list.read()), as_of
    )


def add_to_ignore_list(
    ignore_list: FolderTable, drift_df: DataFrame, as_of: datetime
) -> int:
    """Append the given drift report rows to the ignore list and return the number of rows added."""
    return ignore_list.append(drift_df.withColumn("accepted_at", time_literal(as_of)))


def save_foreign_keys(fk_table: Target, reported_df: DataFrame) -> int:
    """Replace the saved foreign keys of each database that reports any, and return the total now saved.

    A database that reports none keeps its saved keys: an interrupted load may have left them disabled,
    in which case this table is the only record of them.
    """
    database_key = lower("database_name")
    databases_df = reported_df.select(database_key.alias("__database")).distinct()
    retained_df = look_up(
        fk_table.read().withColumn("__database", database_key),
        databases_df,
        ["__database"],
        ["fk_id"],
        "left_anti",
    )
    return fk_table.replace(
        get_foreign_key_definitions(reported_df).unionByName(
            retained_df.drop("__database")
        )
    )


def load_foreign_keys(fk_table: Source, database_name: str) -> list[ForeignKey]:
    """Load one database's saved foreign keys, for validating a `Database` whose tables are named 'schema.table'."""
    in_database = lower("database_name") == lower(lit(database_name))
    keys_df = fk_table.read().filter(in_database & (size("child_columns") > 0))
    definitions_df = keys_df.select(
        "fk_name", "child", "child_columns", "parent", "parent_columns", "trusted"
    )
    return [ForeignKey(*definition) for definition in definitions_df.toLocalIterator()]
