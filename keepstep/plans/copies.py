"""Plans that copy the CRM tables. Unless noted otherwise, each plan returns the target table after the copy."""

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from keepstep.frames import metadata_frame, run_concurrently, union_all
from keepstep.functions.names import extract_table_name
from keepstep.jobs import copy as jobs
from keepstep.jobs.database import sync_database
from keepstep.jobs.merge import delete_missing_rows, upsert_batch
from keepstep.jobs.monitoring import reconcile_tables
from keepstep.operators.alerts import count_alerts
from keepstep.operators.batches import assign_batch_numbers
from keepstep.operators.merge import ACTION_COL
from keepstep.operators.ordering import POSITION_COL, with_position
from keepstep.plans.hub import (
    EMAIL_TARGET_SPEC_OPTIONS,
    SAVED_MARK,
    SAVED_TIME_MARK,
    SCHEMAS,
    Hub,
    source_name,
)
from keepstep.plans.summaries import build_summary_row
from keepstep.sources import CatalogTable, Database
from keepstep.spec import TableSpec

SENT_MONTH_EXPR = "coalesce(date_format(date(sent_at), 'yyyy-MM'), 'none')"


def copy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the three CRM tables, each in the mode the control table allows. Return one summary row per table."""
    hub = Hub(spark, data_dir)
    control = hub.control.adopt(hub.path("copy_control"))
    targets = {
        "EmailLog": hub.unregistered_mail_copy(),
        "AdminUser": hub.empty_copy("AdminUser"),
        "AccessLog": hub.empty_copy("AccessLog"),
    }
    schema = "table_name string, mode string, rows_copied bigint, target_rows bigint, mark bigint"

    def run_copy(name: str) -> DataFrame:
        target = targets[name]
        result = jobs.copy_table(hub.source(name), target, control)
        return build_summary_row(
            target,
            schema,
            table_name=name,
            mode=result.mode,
            rows_copied=result.copied,
            mark=result.mark,
        )

    return union_all(run_concurrently(spark, run_copy, targets))


def copy_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of AccessLog, which has no key, then reload it to overwrite the populated target."""
    hub = Hub(spark, data_dir)
    source = hub.source("AccessLog")
    target = hub.empty_copy("AccessLog")
    jobs.copy_full(source, target, hub.control)
    jobs.copy_full(source, target, hub.control)
    return target.read()


def copy_batched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load AdminUser in batches of ascending keys and return each row with its `batch_no`."""
    hub = Hub(spark, data_dir)
    target = hub.empty_copy("AdminUser")
    jobs.copy_batched(hub.source("AdminUser"), target, hub.control)
    return assign_batch_numbers(target.read(), "id")


def _sync_email_target(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    hub = Hub(spark, data_dir)
    target = hub.mail_copy()
    jobs.copy_table(hub.source("EmailLog"), target, hub.control, **options)
    return target.read()


def copy_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the EmailLog replica, copying only the rows written since its high-water mark."""
    return _sync_email_target(spark, data_dir)


def copy_incremental_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the EmailLog replica incrementally and propagate deletes from the source."""
    return _sync_email_target(spark, data_dir, delete=True)


def copy_excluding_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the EmailLog replica, excluding columns that identify the recipient. Exclusions match full names only."""
    return _sync_email_target(
        spark, data_dir, exclude=["Recipient_Address", "REGISTRATION_ID", "sender"]
    )


def copy_by_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy EmailLog by last-modified timestamp, with a 24-hour lookback for late-arriving rows."""
    hub = Hub(spark, data_dir)
    source = hub.source("EmailLog", version="modified_at")
    target = hub.mail_copy(mark=SAVED_TIME_MARK)
    jobs.copy_table(
        source,
        target,
        hub.control,
        lookback=timedelta(hours=24),
        quarantine=hub.quarantine(),
    )
    return target.read()


def copy_forced_reload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copy EmailLog into four targets to show which state changes force a full load. Return one row per scenario.

    The high-water mark no longer applies if it belongs to another source, is cleared, or incremental mode is disabled.
    """
    hub = Hub(spark, sf_dir)
    control = hub.control
    scenarios = {
        "unchanged": {},
        "new_source": {"source_table": source_name("EmailLogBefore")},
        "no_mark": {"mark": None},
        "switched_off": {"use_incremental": False},
    }
    schema = "scenario string, mode string, rows_copied bigint, target_rows bigint, mark bigint"

    def run_scenario(scenario: str) -> DataFrame:
        target = hub.mail_copy(scenario)
        control.update(target.name, **scenarios[scenario])
        result = jobs.copy_table(hub.source("EmailLog"), target, control)
        return build_summary_row(
            target,
            schema,
            scenario=scenario,
            mode=result.mode,
            rows_copied=result.copied,
            mark=result.mark,
        )

    return union_all(run_concurrently(spark, run_scenario, scenarios))


def repair_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair missed changes and manual edits in the EmailLog replica. `repair` holds the action applied to each row."""
    hub = Hub(spark, data_dir)
    target = hub.mail_copy(mark=None)
    result = jobs.repair_table(
        hub.source("EmailLog"), target, hub.control, keep_edits=True
    )
    repairs_df = result.edits.select("id", col(ACTION_COL).alias("repair"))
    return target.read().join(repairs_df, "id", "left").fillna("none", "repair")


def backfill_added_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve schema drift by adding the missing column to the EmailLog replica and backfilling it with a repair."""
    hub = Hub(spark, data_dir)
    target = hub.mail_copy()
    target.add_columns("relay_reply string")
    jobs.repair_table(hub.source("EmailLog"), target, hub.control)
    return target.read()


def propagate_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate source deletes to the EmailLog replica without applying inserts or updates."""
    hub = Hub(spark, data_dir)
    target = hub.mail_copy()
    delete_missing_rows(hub.source("EmailLog"), target, hub.control)
    return target.read()


def upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw change feed, which has duplicates and multiple versions per email, into the EmailLog replica."""
    hub = Hub(spark, data_dir)
    target = hub.mail_copy()
    upsert_batch(target, hub.read("email_log_feed"), quarantine=hub.quarantine())
    return target.read()


def upsert_insert_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new emails into a replica with nothing to update: it shares only the source's key and identity columns."""
    hub = Hub(spark, data_dir)
    target = hub.mail_copy(
        schema="id bigint, mail_seq bigint, note string", version=None
    )
    jobs.copy_table(hub.source("EmailLog"), target, hub.control)
    return target.read()


def upsert_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the EmailLog replica by month, then apply upserts and deletes to the affected partitions only."""
    hub = Hub(spark, data_dir)
    partitioned_spec = TableSpec(
        f"{SCHEMAS['tgt_email_log']}, sent_month string",
        computed={"sent_month": SENT_MONTH_EXPR},
        partition_by="sent_month",
        **EMAIL_TARGET_SPEC_OPTIONS,
    )
    target = hub.table("EmailLog").create(partitioned_spec)
    target.replace(hub.read("tgt_email_log"), order_by=partitioned_spec.key)
    hub.save_mark(target, SAVED_MARK)
    jobs.copy_table(hub.source("EmailLog"), target, hub.control, delete=True)
    target.clear_own_superseded()
    return target.read()


def copy_into_named_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply upserts and deletes to an EmailLog replica stored as a Spark catalog table partitioned by month."""
    hub = Hub(spark, data_dir)
    table_name = f"email_log_copy_{uuid.uuid4().hex}"
    initial_df = hub.read("tgt_email_log").withColumn(
        "sent_month", expr(SENT_MONTH_EXPR)
    )
    writer = initial_df.repartitionByRange("sent_month", "id").write.partitionBy(
        "sent_month"
    )
    writer.saveAsTable(
        table_name, format="parquet", path=f"{hub.work_dir}/{table_name}"
    )
    target = CatalogTable(
        spark,
        table_name,
        computed={"sent_month": SENT_MONTH_EXPR},
        **EMAIL_TARGET_SPEC_OPTIONS,
    )
    hub.save_mark(target, SAVED_MARK)
    jobs.copy_table(hub.source("EmailLog"), target, hub.control, delete=True)
    return target.read()


def sync_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit log of four sequential copies. The last, Archive, fails because it has no source table."""
    hub = Hub(spark, data_dir)
    tables = {
        "AccessLog": hub.empty_copy("AccessLog"),
        "AdminUser": hub.empty_copy("AdminUser"),
        "EmailLog": hub.mail_copy(),
        "Archive": hub.table("Archive").create(TableSpec("id bigint")),
    }
    sync_database(
        hub.crm(),
        Database(spark, "CrmCopy", tables),
        hub.control,
        delete=True,
        concurrency=1,
    )
    return with_position(hub.control.log(), "log_id").select(
        (col(POSITION_COL) + 1).alias("seq"),
        extract_table_name(col("target_table")).alias("target_table"),
        "operation_code",
        "rows_affected",
        "message",
    )


def sync_reconcile_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly EmailLog sync, row count reconciliation and alerting, once without and once with deletes."""
    hub = Hub(spark, data_dir)
    source = hub.source("EmailLog")
    control = hub.control
    targets = {
        False: hub.mail_copy("EmailLogKept"),
        True: hub.mail_copy("EmailLogPruned"),
    }

    def run_copy(apply_deletes: bool) -> tuple:
        result = jobs.copy_table(
            source, targets[apply_deletes], control, delete=apply_deletes
        )
        return targets[apply_deletes].name, apply_deletes, result.copied, result.deleted

    schema = (
        "target_table string, deletes boolean, rows_merged bigint, rows_deleted bigint"
    )
    results_df = metadata_frame(
        spark, run_concurrently(spark, run_copy, targets), schema
    )
    reconcile_tables(control, [(source, target) for target in targets.values()])
    counts_df = control.table().select("target_table", "count_src", "count_trg")
    alerts_df = count_alerts(counts_df).select("target_table", lit(True).alias("alert"))
    return (
        results_df.join(counts_df, "target_table")
        .withColumn("difference", col("count_src") - col("count_trg"))
        .join(alerts_df, "target_table", "left")
        .fillna(False, "alert")
        .drop("target_table")
    )
