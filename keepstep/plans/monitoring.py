"""Monitoring for the hub's replicas: sync status, row counts, alerts and the plan for the next sync."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from keepstep.jobs import monitoring as jobs
from keepstep.operators import alerts, dependencies, outlook
from keepstep.operators.drift import schema_drift
from keepstep.plans.hub import AS_OF, DEFAULT_DATABASE, Hub
from keepstep.spec import TableSpec


def sync_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each replica's sync status, with the source and target table names split into parts."""
    return outlook.get_sync_status(
        Hub(spark, data_dir).read("copy_control"), DEFAULT_DATABASE
    )


def tables_to_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tables to sync for each database pair, flagging those that a retry would include."""
    hub = Hub(spark, data_dir)
    return outlook.get_tables_to_sync(hub.links(), hub.read("live_columns"))


def copy_mode_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the copy mode for the next sync of each table registered in the control table."""
    hub = Hub(spark, data_dir)
    return outlook.resolve_copy_modes(hub.links(), hub.read("live_columns"))


def column_copy_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns to insert and update for each table registered in the control table."""
    hub = Hub(spark, data_dir)
    return outlook.get_columns_to_copy(hub.links(), hub.read("live_columns"))


def replication_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each replica's lineage to its root source, showing which are downstream of a failed copy."""
    return dependencies.trace_replication_lineage(Hub(spark, data_dir).links())


def _refresh_control_counts(
    spark: SparkSession, data_dir: str, **filters: str
) -> DataFrame:
    hub = Hub(spark, data_dir)
    control = hub.control.adopt(hub.path("copy_control"))
    result = jobs.reconcile_counts(
        control, hub.read("index_stats"), DEFAULT_DATABASE, keep_edits=True, **filters
    )
    recounted_df = result.edits.select("target_table", lit(True).alias("recounted"))
    counts_df = control.table().select(
        "target_table", "count_src", "count_trg", "last_count_at"
    )
    return counts_df.join(recounted_df, "target_table", "left").fillna(
        False, "recounted"
    )


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save source and target row counts, and return the control table's counts with `recounted` flagging updates."""
    return _refresh_control_counts(spark, data_dir)


def reconcile_counts_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `reconcile_counts`, but recount only the tables replicated from the CRM server."""
    return _refresh_control_counts(spark, data_dir, source_server="crm01")


def count_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return replicas whose saved source and target row counts differ by more than the tolerance."""
    return alerts.count_alerts(Hub(spark, data_dir).read("copy_control"))


def stale_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the oldest copy and count timestamps if either is more than two days old."""
    return alerts.stale_alerts(Hub(spark, data_dir).read("copy_control"), AS_OF)


def alert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recount all tables, then store and return the row count, staleness and schema drift alerts."""
    hub = Hub(spark, data_dir)
    control = hub.control.adopt(hub.path("copy_control"))
    alerts_table = hub.table("Alerts").create(TableSpec(jobs.FINDINGS_SCHEMA))
    jobs.reconcile_counts(control, hub.read("index_stats"), DEFAULT_DATABASE)
    drift_df = schema_drift(
        hub.read("schema_snapshots"), hub.pairs(), hub.read("drift_ignore")
    )
    jobs.write_alert_report(control, alerts_table, drift_df)
    return alerts_table.read()


def check_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh snapshots and row counts, store all alerts, and return the alert counts for each database pair."""
    hub = Hub(spark, data_dir)
    return jobs.check_controlled_pairs(
        hub.control.adopt(hub.path("copy_control")),
        hub.stored_catalog(),
        hub.table("Alerts").create(TableSpec(jobs.FINDINGS_SCHEMA)),
        hub.read("live_columns"),
        hub.read("index_stats"),
        DEFAULT_DATABASE,
        hub.read("drift_ignore"),
    )
