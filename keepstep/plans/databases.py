"""Database-level plans for syncing, counting rows, listing column metadata and running queries."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lower, split, when

from keepstep import sources
from keepstep.folders import Folder
from keepstep.frames import with_label_columns, union_all
from keepstep.functions.names import extract_table_name
from keepstep.jobs import database as jobs
from keepstep.jobs.monitoring import database_drift, reconcile_database
from keepstep.operators.drift import drifted_columns
from keepstep.plans.hub import EMAIL_TARGET_SPEC_OPTIONS, SAVED_MARK, SCHEMAS, Hub
from keepstep.plans.summaries import build_summary_row
from keepstep.sources import (
    CatalogTable,
    Database,
    FileSource,
    FolderTable,
    folder_database,
)
from keepstep.spec import ForeignKey, TableSpec

# Primary and foreign keys for the tables in the Trade star schema.
TRADE_KEYS = {
    "lineitem": (),
    "orders": "o_orderkey",
    "part": "p_partkey",
    "customer": "c_custkey",
    "supplier": "s_suppkey",
    "nation": "n_nationkey",
    "region": "r_regionkey",
}
TRADE_FOREIGN_KEYS = (
    ForeignKey("nation_region", "nation", "n_regionkey", "region", "r_regionkey"),
    ForeignKey("customer_nation", "customer", "c_nationkey", "nation", "n_nationkey"),
    ForeignKey("supplier_nation", "supplier", "s_nationkey", "nation", "n_nationkey"),
    ForeignKey("order_customer", "orders", "o_custkey", "customer", "c_custkey"),
    ForeignKey("line_order", "lineitem", "l_orderkey", "orders", "o_orderkey"),
    ForeignKey("line_part", "lineitem", "l_partkey", "part", "p_partkey"),
    ForeignKey("line_supplier", "lineitem", "l_suppkey", "supplier", "s_suppkey"),
)

MONTHLY_CONTROL_TOTALS_SQL = """
    SELECT trunc(date(sent_at), 'MONTH') AS sent_month,
           count(*) AS row_total,
           count(DISTINCT admin_user_id) AS users,
           sum(attempts) AS attempts_total,
           max(row_version) AS last_version
    FROM EmailLog
    GROUP BY 1
"""


def _build_trade_database(hub: Hub) -> Database:
    tables = {
        name: FileSource(hub.spark, hub.path(name), key=key)
        for name, key in TRADE_KEYS.items()
    }
    return Database(hub.spark, "Trade", tables)


def sync_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the CRM replica with deletes enabled, then validate foreign keys. Return one row per attempted table.

    The replica also contains Archive, which fails because it has no source, and a system table, which is skipped.
    """
    hub = Hub(spark, data_dir)
    target_only_tables = {
        name: hub.table(name).create(TableSpec("id bigint"))
        for name in ("Archive", "sysdiagrams")
    }
    target = hub.crm_copy(**target_only_tables)
    report_df = jobs.sync_database(hub.crm(), target, hub.control, delete=True).report()
    return report_df.join(
        target.table_counts().withColumnRenamed("row_total", "target_rows"),
        "table_name",
    ).select(
        "table_name",
        "mode",
        "is_ok",
        "rows_copied",
        "rows_deleted",
        "target_rows",
        "orphan_rows",
    )


def sync_database_retry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a sync with two source tables unavailable, then retry twice. Return one row per run and table."""
    hub = Hub(spark, sf_dir)
    target = hub.crm_copy()
    partial_source = Database(spark, "Crm", {"AccessLog": hub.source("AccessLog")})
    schema = "run_no int, table_name string, tried boolean, is_ok boolean, rows_copied bigint, target_rows bigint"
    summary_dfs = []
    for run_no, source in enumerate([partial_source, hub.crm(), hub.crm()], start=1):
        result = jobs.sync_database(
            source, target, hub.control, only_failed=run_no > 1, check_keys=False
        )
        copied_counts = {
            outcome.table_name: outcome.rows_copied for outcome in result.outcomes
        }
        for name in target.table_names:
            table = target.table(name)
            is_ok = hub.control.state(table.name).is_ok
            metrics = {
                "tried": name in copied_counts,
                "is_ok": is_ok,
                "rows_copied": copied_counts.get(name, 0),
            }
            summary_dfs.append(
                build_summary_row(
                    table, schema, run_no=run_no, table_name=name, **metrics
                )
            )
    return union_all(summary_dfs)


def sync_database_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a new replica of the Trade star schema, reconcile row counts and validate foreign keys."""
    hub = Hub(spark, data_dir)
    source = _build_trade_database(hub)
    target = Database(
        spark,
        "TradeCopy",
        jobs.create_targets(source, hub.table, hub.control),
        TRADE_FOREIGN_KEYS,
    )
    report_df = jobs.sync_database(source, target, hub.control).report()
    reconcile_database(source, target, hub.control)
    counts_df = hub.control.table().select(
        extract_table_name(col("target_table")).alias("table_name"),
        col("count_src").alias("source_rows"),
        col("count_trg").alias("target_rows"),
    )
    return report_df.join(counts_df, "table_name").select(
        "table_name", "mode", "source_rows", "target_rows", "orphan_rows"
    )


def _build_multi_schema_crm_target(hub: Hub) -> Database:
    """Build a CRM replica across three schemas: dbo.EmailLog at its saved high-water mark, plus three empty tables."""
    spark, path = hub.spark, f"{hub.work_dir}/CrmCopy"
    email_schema = SCHEMAS["tgt_email_log"]
    user_schema = SCHEMAS["src_admin_user"]
    FolderTable(spark, f"{path}/dbo/EmailLog").adopt(
        hub.path("tgt_email_log"), email_schema, **EMAIL_TARGET_SPEC_OPTIONS
    )
    for relative_path, schema in {
        "ARCHIVE/EmailLog": email_schema,
        "staff/AdminUser": user_schema,
        "dbo/AdminUser": user_schema,
    }.items():
        FolderTable(spark, f"{path}/{relative_path}").create(
            TableSpec(schema, key="id")
        )
    foreign_keys = [
        ForeignKey(
            f"{schema}_mail_user",
            f"{schema}.EmailLog",
            "admin_user_id",
            "staff.AdminUser",
            "id",
        )
        for schema in ("dbo", "archive")
    ]
    target = folder_database(spark, path, foreign_keys=foreign_keys, by_schema=True)
    hub.save_mark(target.table("dbo.EmailLog"), SAVED_MARK)
    return target


def sync_database_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync three schemas with overlapping table names in one call, then check foreign keys and schema drift.

    Return one row per table. The target's dbo.AdminUser fails because the source only has AdminUser in another schema.
    """
    hub = Hub(spark, data_dir)
    tables = {
        "dbo.EmailLog": hub.source("EmailLog"),
        "archive.EmailLog": FileSource(
            spark, hub.path("tgt_email_log"), name="Crm.archive.EmailLog", key="id"
        ),
        "staff.AdminUser": FileSource(
            spark, hub.path("src_admin_user"), name="Crm.staff.AdminUser", key="id"
        ),
    }
    source = Database(spark, "Crm", tables)
    target = _build_multi_schema_crm_target(hub)
    report_df = (
        jobs.sync_database(source, target, hub.control)
        .report()
        .join(target.table_counts(), "table_name")
    )
    drift_df = drifted_columns(database_drift(source, target))
    name_parts = split(lower("table_name"), r"\.", 2)
    return report_df.join(drift_df, lower("table_name") == col("table"), "left").select(
        name_parts[0].alias("schema_name"),
        name_parts[1].alias("table_name"),
        "mode",
        "is_ok",
        "rows_copied",
        col("row_total").alias("target_rows"),
        "orphan_rows",
        when(col("table").isNull(), array())
        .otherwise(col("drifted_columns"))
        .alias("drifted_columns"),
    )


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact row count of every table in the Trade and Crm databases."""
    hub = Hub(spark, data_dir)
    crm_tables = {
        name: FileSource(spark, hub.path(name))
        for name in ("src_email_log", "src_admin_user", "src_access_log")
    }
    return (
        _build_trade_database(hub)
        .table_counts()
        .union(Database(spark, "Crm", crm_tables).table_counts())
    )


def catalog_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return column metadata for the stored CRM tables and existing replica, from their schemas and declared roles."""
    hub = Hub(spark, data_dir)
    tables = {
        "src_email_log": hub.source("EmailLog"),
        "tgt_email_log": FileSource(
            spark, hub.path("tgt_email_log"), **EMAIL_TARGET_SPEC_OPTIONS
        ),
        "src_admin_user": hub.source("AdminUser"),
        "src_access_log": hub.source("AccessLog"),
    }
    return Database(spark, "Stored", tables).column_catalog()


def query_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same monthly control totals query against the CRM and its replica."""
    hub = Hub(spark, data_dir)
    databases = [
        hub.crm(),
        Database(
            spark, "CrmCopy", {"EmailLog": FileSource(spark, hub.path("tgt_email_log"))}
        ),
    ]
    return union_all(
        with_label_columns(db.query(MONTHLY_CONTROL_TOTALS_SQL), database_name=db.name)
        for db in databases
    )


def read_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the same three columns of emails modified since 2024-01-01 from a path, a catalog table and a view."""
    path = Hub(spark, data_dir).path("src_email_log")
    table_name, view_name = (
        f"email_log_{kind}_{uuid.uuid4().hex}" for kind in ("table", "view")
    )
    # Specifying a path makes the table external, so dropping it below removes the catalog entry but not the files.
    spark.catalog.createTable(
        table_name, path=Folder(spark, path).path, source="parquet"
    ).createTempView(view_name)
    try:
        sources_by_type = {
            "path": FileSource(spark, path),
            "table": CatalogTable(spark, table_name),
            "view": CatalogTable(spark, view_name),
        }
        selected_cols = ["ID", "Recipient_Address", "sent_at"]
        predicate = "modified_at >= TIMESTAMP_NTZ '2024-01-01 00:00:00'"
        return union_all(
            with_label_columns(
                sources.read_table(source, selected_cols, predicate),
                reached_by=source_type,
            )
            for source_type, source in sources_by_type.items()
        )
    finally:
        spark.catalog.dropTempView(view_name)
        spark.sql(f"DROP TABLE {table_name}")
