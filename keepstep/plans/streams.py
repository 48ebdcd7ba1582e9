"""Streaming jobs that replay the stored change feed or copy log until all available data is processed."""

from pyspark.sql import DataFrame, SparkSession

from keepstep.plans.hub import CRM_FOREIGN_KEYS, SCHEMAS, Hub, source_name
from keepstep.spec import TableSpec
from keepstep.streaming import activity, changes
from keepstep.streaming.batches import replay_as_stream

BACKFILL_BATCHES = 3
EMAIL_SUMMARY_COLUMNS = (
    "id",
    "admin_user_id",
    "recipient_address",
    "sent_at",
    "attempts",
    "row_version",
    "note",
)


def _replay_table(hub: Hub, table_name: str) -> DataFrame:
    return replay_as_stream(
        hub.read(table_name), f"{hub.work_dir}/inbox", BACKFILL_BATCHES
    )


def _get_checkpoint_path(hub: Hub) -> str:
    return f"{hub.work_dir}/progress"


def sync_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed into the EmailLog target table and return its rows."""
    hub = Hub(spark, data_dir)
    feed_df = _replay_table(hub, "email_log_feed")
    target = hub.mail_copy()
    changes.sync_stream(
        feed_df,
        source_name("EmailLog"),
        target,
        hub.control,
        _get_checkpoint_path(hub),
        quarantine=hub.quarantine(),
    ).awaitTermination()
    return target.read()


def sync_stream_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed into the EmailLog target table and delete emails that no longer exist in the source."""
    hub = Hub(spark, data_dir)
    feed_df = _replay_table(hub, "email_log_feed")
    target = hub.mail_copy()
    changes.catch_up_with_deletes(
        feed_df,
        hub.source("EmailLog"),
        target,
        hub.control,
        _get_checkpoint_path(hub),
        quarantine=hub.quarantine(),
    )
    return target.read().select(*EMAIL_SUMMARY_COLUMNS)


def stream_land_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the change feed in a date-partitioned history table that stores each version of an email exactly once."""
    hub = Hub(spark, data_dir)
    history_spec = TableSpec(
        f"{SCHEMAS['email_log_feed']}, pulled_on date",
        key="id",
        version="row_version",
        computed={"pulled_on": "date(pulled_at)"},
        partition_by="pulled_on",
    )
    history_table = hub.table("EmailLogHistory").create(history_spec)
    feed_df = _replay_table(hub, "email_log_feed")
    changes.land_changes(
        feed_df, history_table, _get_checkpoint_path(hub), quarantine=hub.quarantine()
    ).awaitTermination()
    return history_table.read()


def stream_orphan_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the emails whose latest change references a user that does not exist."""
    hub = Hub(spark, data_dir)
    spec = TableSpec(
        f"id bigint, admin_user_id bigint, row_version bigint, pulled_at timestamp_ntz, {changes.IS_ORPHAN_COL} boolean",
        key="id",
        version="row_version",
        partition_by=changes.IS_ORPHAN_COL,
    )
    orphan_table = hub.table("OrphanWatch").create(spec)
    feed_df = _replay_table(hub, "email_log_feed")
    users = hub.source("AdminUser", schema=SCHEMAS["src_admin_user"])
    changes.monitor_orphans(
        feed_df,
        users,
        CRM_FOREIGN_KEYS["mail_user"],
        orphan_table,
        _get_checkpoint_path(hub),
    ).awaitTermination()
    return changes.get_unresolved_orphans(orphan_table)


def stream_sync_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track and return the current status of each target from the copy log stream."""
    hub = Hub(spark, data_dir)
    status_table = hub.table("SyncStatus").create(activity.status_spec())
    activity.track_status(
        _replay_table(hub, "copy_log"), status_table, _get_checkpoint_path(hub)
    ).awaitTermination()
    return status_table.read().drop(activity.LAST_BATCH_COL)


def stream_copy_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the copy log stream into row and error counts per source server and hour."""
    hub = Hub(spark, data_dir)
    activity_table = hub.table("CopyActivity").create(activity.activity_spec())
    activity.track_activity(
        _replay_table(hub, "copy_log"), activity_table, _get_checkpoint_path(hub)
    ).awaitTermination()
    return activity_table.read().drop(activity.LAST_BATCH_COL)
