"""Key and referential integrity checks on the CRM data, and table load order derived from foreign keys."""

from pyspark.sql import DataFrame, SparkSession

from keepstep.frames import with_label_columns, union_all
from keepstep.jobs import catalogs
from keepstep.operators import integrity
from keepstep.operators.catalog import find_missing_foreign_key_columns
from keepstep.operators.dependencies import find_foreign_key_cycles, compute_load_order
from keepstep.plans.hub import CRM_FOREIGN_KEYS, Hub
from keepstep.sources import FileSource
from keepstep.spec import TableSpec

DECLARED_KEYS = {
    "src_email_log": ["id"],
    "email_log_feed": ["id"],
    "src_admin_user": ["domain_name", "network_id"],
    "lineitem": ["l_orderkey", "l_linenumber"],
}


def validate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the four declared keys are non-null and unique before they are used for pagination or merges."""
    hub = Hub(spark, data_dir)
    return union_all(
        with_label_columns(
            integrity.validate_key(
                FileSource(spark, hub.path(table)).read(), key_columns
            ),
            table_name=table,
        )
        for table, key_columns in DECLARED_KEYS.items()
    )


def validate_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orphan rows in the loaded data for each CRM foreign key."""
    hub = Hub(spark, data_dir)
    table_files = {
        "EmailLog": "tgt_email_log",
        "AdminUser": "src_admin_user",
        "AccessLog": "src_access_log",
    }
    return integrity.validate_foreign_keys(
        lambda table: hub.read(table_files[table]), list(CRM_FOREIGN_KEYS.values())
    )


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return access log rows whose login matches no user. They must be fixed before the foreign key can be trusted."""
    hub = Hub(spark, data_dir)
    login_fk = CRM_FOREIGN_KEYS["access_login"]
    return integrity.orphan_rows(
        hub.read("src_access_log"), [(login_fk, hub.read("src_admin_user"))]
    )


def orphan_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return directly or transitively orphaned users and emails, which must be excluded to satisfy foreign keys."""
    hub = Hub(spark, data_dir)
    users_df = hub.read("src_admin_user")
    emails_df = hub.read("src_email_log")
    orphan_users_df = integrity.orphan_chains(users_df, "id", "manager_id")
    orphan_emails_df = integrity.held_back_children(
        emails_df, "id", "admin_user_id", users_df.select("id"), orphan_users_df
    )
    return with_label_columns(orphan_users_df, table_name="AdminUser").union(
        with_label_columns(orphan_emails_df, table_name="EmailLog")
    )


def save_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save every database's foreign keys with ordered column lists, and return them as stored."""
    hub = Hub(spark, data_dir)
    foreign_keys_table = hub.table("ForeignKeys").create(
        TableSpec(catalogs.SAVED_KEYS_SCHEMA)
    )
    catalogs.save_foreign_keys(foreign_keys_table, hub.read("foreign_keys"))
    return foreign_keys_table.read()


def foreign_key_load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each database's tables into topological levels, parents first, for loading with foreign keys enabled."""
    return compute_load_order(Hub(spark, data_dir).read("foreign_keys"))


def foreign_key_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of tables with circular foreign key references."""
    return find_foreign_key_cycles(Hub(spark, data_dir).read("foreign_keys"))


def foreign_key_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign key columns that no longer exist and would prevent the constraints from being restored."""
    hub = Hub(spark, data_dir)
    return find_missing_foreign_key_columns(
        hub.read("foreign_keys"), hub.read("live_columns")
    )
