"""Plans that conform CRM rows to target schemas that are stricter or flatter than the source schema."""

from pyspark.sql import DataFrame, SparkSession

from keepstep.jobs.copy import copy_table
from keepstep.operators import mapping
from keepstep.plans.hub import Hub
from keepstep.spec import TableSpec


def _build_staff_spec() -> TableSpec:
    """Build the Staff table spec, with narrower types than AdminUser, a non-nullable last name and extra columns."""
    schema = """
        id bigint, first_name string, last_name varchar(40) NOT NULL, full_name string, employee_no int,
        approval_limit decimal(12,2), is_active int, created_at date, origin string, department string
    """
    return TableSpec(
        schema,
        key="id",
        defaults={"origin": "'crm'"},
        computed={"full_name": "concat(first_name, ' ', last_name)"},
    )


def conform_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy AdminUser into Staff and return the target. Rows that violate the target schema are quarantined."""
    hub = Hub(spark, data_dir)
    target = hub.table("Staff").create(_build_staff_spec())
    copy_table(
        hub.source("AdminUser"), target, hub.control, quarantine=hub.quarantine()
    )
    return target.read()


def conversion_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every AdminUser value that cannot be converted to the Staff schema, with the rejection reason."""
    users_df = Hub(spark, data_dir).read("src_admin_user")
    return mapping.ColumnMapping(users_df.schema, _build_staff_spec()).rejects(
        users_df, keep=["id"]
    )


def stringify_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize AccessLog's binary and nested columns to strings for a target that only supports flat values."""
    return mapping.stringify_columns(Hub(spark, data_dir).read("src_access_log"))
