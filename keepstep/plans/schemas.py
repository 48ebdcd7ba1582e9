"""Column catalogs, schema snapshots and schema drift for the databases that the hub monitors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from keepstep.jobs import catalogs as jobs
from keepstep.operators import catalog, drift
from keepstep.operators.joins import join_groups
from keepstep.plans.hub import AS_OF, Hub


def column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every base table column in the live schemas, with its computed, key and identity flags."""
    return catalog.column_catalog(Hub(spark, data_dir).read("live_columns"))


def snapshot_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored XML snapshots into one row per column."""
    return catalog.get_snapshot_columns(
        Hub(spark, data_dir).read("schema_snapshots")
    ).drop("ttl_hours")


def refresh_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh missing and expired snapshots, and return the stored catalog with `refreshed` flagging their rows."""
    hub = Hub(spark, data_dir)
    catalog_table = hub.stored_catalog()
    refreshed_df = jobs.refresh_catalog(
        catalog_table, hub.read("live_columns"), AS_OF
    ).withColumn("refreshed", lit(True))
    columns_df = catalog.get_snapshot_columns(catalog_table.read())
    return join_groups(
        columns_df,
        refreshed_df,
        catalog.DATABASE_KEY,
        catalog.DATABASE_SALT_COLUMNS,
        "left",
    ).fillna(False, "refreshed")


def schema_changes_since_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column additions, drops and type changes in each database since its snapshot was stored."""
    hub = Hub(spark, data_dir)
    return catalog.detect_schema_changes(
        hub.read("schema_snapshots"), hub.read("live_columns")
    )


def table_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source-only and target-only tables of each replicated database pair."""
    hub = Hub(spark, data_dir)
    return drift.table_drift(hub.read("schema_snapshots"), hub.pairs())


def column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source-only and target-only columns of tables that exist in both databases of a pair."""
    hub = Hub(spark, data_dir)
    return drift.column_drift(hub.read("schema_snapshots"), hub.pairs())


def type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return columns whose types differ between source and target, where a cast could fail or lose data."""
    hub = Hub(spark, data_dir)
    return drift.detect_type_drift(hub.read("live_columns"), hub.pairs())


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table and column drift that is not on the ignore list."""
    hub = Hub(spark, data_dir)
    return drift.schema_drift(
        hub.read("schema_snapshots"), hub.pairs(), hub.read("drift_ignore")
    )


def accept_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept all current drift, and return the stored ignore list with `added` flagging the new entries."""
    hub = Hub(spark, data_dir)
    ignore_list = hub.table("DriftIgnore").adopt(
        hub.path("drift_ignore"), jobs.IGNORE_LIST_SCHEMA
    )
    jobs.accept_drift(ignore_list, hub.read("schema_snapshots"), hub.pairs(), AS_OF)
    return ignore_list.read().select(
        *drift.DRIFT_COLUMNS, col("accepted_at").isNotNull().alias("added")
    )


def outdated_ignores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ignore list entries that no longer match any drift and can be removed."""
    hub = Hub(spark, data_dir)
    return drift.find_outdated_ignores(
        hub.read("schema_snapshots"), hub.pairs(), hub.read("drift_ignore")
    )
