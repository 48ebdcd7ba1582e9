"""The hub that the plans run on: a server that replicates a CRM database and monitors many other replicas."""

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from keepstep.checkpoints import new_checkpoint_path
from keepstep.folders import escape_glob
from keepstep.functions.names import full_name
from keepstep.jobs.control import CONTROL_SCHEMA, LOG_SCHEMA, Control
from keepstep.operators.catalog import (
    FOREIGN_KEYS_SCHEMA,
    INDEX_STATS_SCHEMA,
    LIVE_COLUMNS_SCHEMA,
    STORED_CATALOG_SCHEMA,
    normalize_catalog,
    parse_snapshots,
)
from keepstep.operators.changes import Mark
from keepstep.operators.outlook import parse_control_links, get_database_pairs
from keepstep.sources import Database, FileSource, FolderTable, Quarantine, Source
from keepstep.spec import ForeignKey, TableSpec

# The snapshot time of the hub's tables, and the default database for table names that omit one.
AS_OF = datetime(2024, 2, 1)
DEFAULT_DATABASE = "Ops"

# Row version and timestamp watermarks from the last sync of the EmailLog replica.
SAVED_VERSION = 5_000_000_000
SAVED_MARK = Mark(str(SAVED_VERSION))
SAVED_TIME_MARK = Mark("2024-01-25 00:00:00", "timestamp_ntz")

# EmailLog columns that must match between source and target.
EMAIL_CONTENT_COLUMNS = (
    "template_id",
    "registration_id",
    "admin_user_id",
    "sender_address",
    "recipient_address",
    "sent_at",
    "attempts",
    "modified_at",
)

_EMAIL_BASE_SCHEMA = """
    id bigint, template_id bigint, registration_id bigint, admin_user_id bigint,
    sender_address string, recipient_address string, sent_at timestamp_ntz
"""
_SOURCE_EMAIL_SCHEMA = f"""
    {_EMAIL_BASE_SCHEMA}, attempts smallint, mail_seq bigint, modified_at timestamp_ntz, relay_reply string, row_version bigint
"""

SCHEMAS = {
    "src_email_log": _SOURCE_EMAIL_SCHEMA,
    "email_log_feed": f"{_SOURCE_EMAIL_SCHEMA}, pulled_at timestamp_ntz",
    "tgt_email_log": f"""
        {_EMAIL_BASE_SCHEMA}, attempts int, mail_seq bigint, modified_at timestamp_ntz, row_version bigint, note string
    """,
    "src_admin_user": """
        id bigint, first_name string, last_name string, full_name string, telephone string, email string,
        domain_name string, network_id string, employee_no string, manager_id bigint, is_active boolean,
        created_at timestamp_ntz, approval_limit decimal(19,4)
    """,
    "src_access_log": """
        admin_user_id bigint, domain_name string, network_id string, accessed_at timestamp_ntz, page_path string,
        status_code smallint, client_address binary, geo_point struct<lat_e6:int,lon_e6:int>,
        scopes array<string>, detail_xml string
    """,
    "copy_control": CONTROL_SCHEMA,
    "copy_log": LOG_SCHEMA,
    "schema_snapshots": """
        server_name string, database_name string, updated_at timestamp_ntz, ttl_hours smallint, columns_xml string
    """,
    "live_columns": LIVE_COLUMNS_SCHEMA,
    "index_stats": INDEX_STATS_SCHEMA,
    "drift_ignore": """
        database_pair string, source_table string, source_col string, target_table string, target_col string
    """,
    "foreign_keys": FOREIGN_KEYS_SCHEMA,
}

_EMAIL_SPEC_OPTIONS = {"key": "id", "version": "row_version", "identity": "mail_seq"}
EMAIL_TARGET_SPEC_OPTIONS = {**_EMAIL_SPEC_OPTIONS, "defaults": {"note": "'new'"}}

# Maps each CRM table to its file name and table spec options.
_CRM_TABLES = {
    "EmailLog": ("src_email_log", {**_EMAIL_SPEC_OPTIONS, "generated": "row_version"}),
    "AdminUser": ("src_admin_user", {"key": "id"}),
    "AccessLog": ("src_access_log", {}),
}

CRM_FOREIGN_KEYS = {
    foreign_key.name: foreign_key
    for foreign_key in (
        ForeignKey("mail_user", "EmailLog", "admin_user_id", "AdminUser", "id"),
        ForeignKey("access_user", "AccessLog", "admin_user_id", "AdminUser", "id"),
        ForeignKey("user_manager", "AdminUser", "manager_id", "AdminUser", "id"),
        ForeignKey(
            "access_login",
            "AccessLog",
            ["domain_name", "network_id"],
            "AdminUser",
            ["domain_name", "network_id"],
            trusted=False,
            loose=True,
        ),
    )
}


def source_name(table: str) -> str:
    """Return the fully qualified name of a CRM source table."""
    return full_name("CRM01", "Crm", "dbo", table)


def target_name(table: str) -> str:
    """Return the fully qualified name of a table in the CRM replica."""
    return full_name("CrmCopy", "dbo", table)


class Hub:
    """Provides the hub's input tables in `data_dir` and a new working directory for one run's targets and state."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self._data_dir = str(data_dir).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self._data_dir}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(
            escape_glob(self.path(table))
        )

    def links(self) -> DataFrame:
        return parse_control_links(self.read("copy_control"), DEFAULT_DATABASE)

    def pairs(self) -> DataFrame:
        return get_database_pairs(self.links())

    @cached_property
    def work_dir(self) -> str:
        return new_checkpoint_path(self.spark, "run")

    @cached_property
    def control(self) -> Control:
        """This run's control table, initially empty and with its clock fixed at `AS_OF`."""
        return Control(self.spark, f"{self.work_dir}/control", clock=lambda: AS_OF)

    def quarantine(self, label: str = "rejected") -> Quarantine:
        return Quarantine(self.spark, f"{self.work_dir}/quarantine/{label}")

    def source(self, table: str, **spec_overrides) -> FileSource:
        """Return a CRM table as a file source."""
        file_name, spec_options = _CRM_TABLES[table]
        return FileSource(
            self.spark,
            self.path(file_name),
            name=source_name(table),
            **{**spec_options, **spec_overrides},
        )

    def crm(self) -> Database:
        return Database(
            self.spark, "Crm", {table: self.source(table) for table in _CRM_TABLES}
        )

    def table(self, name: str) -> FolderTable:
        """Return a handle to a table in the working directory without creating the table."""
        return FolderTable(
            self.spark, f"{self.work_dir}/tables/{name}", target_name(name)
        )

    def stored_catalog(self) -> FolderTable:
        """Load the input schema snapshots into a catalog table that can be refreshed."""
        catalog_table = self.table("Catalog").create(TableSpec(STORED_CATALOG_SCHEMA))
        catalog_table.replace(
            normalize_catalog(parse_snapshots(self.read("schema_snapshots")))
        )
        return catalog_table

    def empty_copy(self, table: str) -> FolderTable:
        """Create an empty target for a CRM table."""
        file_name, spec_options = (
            ("tgt_email_log", EMAIL_TARGET_SPEC_OPTIONS)
            if table == "EmailLog"
            else _CRM_TABLES[table]
        )
        return self.table(table).create(TableSpec(SCHEMAS[file_name], **spec_options))

    def unregistered_mail_copy(
        self, name: str = "EmailLog", **spec_overrides
    ) -> FolderTable:
        """Return the EmailLog replica as a target. Input files are read-only; writes go to the working directory."""
        spec_options = {
            "schema": SCHEMAS["tgt_email_log"],
            **EMAIL_TARGET_SPEC_OPTIONS,
            **spec_overrides,
        }
        return self.table(name).adopt(self.path("tgt_email_log"), **spec_options)

    def mail_copy(
        self, name: str = "EmailLog", mark: Mark | None = SAVED_MARK, **spec_overrides
    ) -> FolderTable:
        """Return the EmailLog replica as a target and save its watermark in the control table."""
        target = self.unregistered_mail_copy(name, **spec_overrides)
        self.save_mark(target, mark)
        return target

    def save_mark(self, target: Source, mark: Mark | None) -> None:
        self.control.update(
            target.name, source_table=source_name("EmailLog"), mark=mark, is_ok=True
        )

    def crm_copy(self, **extra_tables: Source) -> Database:
        """Return the CRM replica in its initial state: EmailLog at its saved watermark, the other two tables empty."""
        tables = {
            "EmailLog": self.mail_copy(),
            "AdminUser": self.empty_copy("AdminUser"),
            "AccessLog": self.empty_copy("AccessLog"),
            **extra_tables,
        }
        return Database(self.spark, "CrmCopy", tables, list(CRM_FOREIGN_KEYS.values()))
