"""Tables and views registered in the Spark catalog."""

import json
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit, rpad, struct, to_json, when
from pyspark.sql.types import CharType, DataType, StructField, StructType

from keepstep.checkpoints import Checkpoint
from keepstep.errors import TableNotFound
from keepstep.folders import escape_glob
from keepstep.frames import run_concurrently
from keepstep.functions.columns import column, columns, quoted
from keepstep.functions.keys import null_safe_equals
from keepstep.operators.mapping import fill_default_and_computed_columns
from keepstep.operators.merge import (
    ACTION_COL,
    DELETED,
    LOCATION_COL,
    get_upserted_rows,
)
from keepstep.sources.base import (
    NULL_PARTITION_VALUES,
    Edits,
    Target,
    repartition_for_write,
    no_action,
)
from keepstep.spec import TableSpec

# Column metadata keys under which Spark reports declared lengths and defaults.
_DECLARED_TYPE_KEY = "__CHAR_VARCHAR_TYPE_STRING"
_DECLARED_DEFAULT_KEY = "CURRENT_DEFAULT"

# Table property that describes a write while it is in progress.
_PENDING_WRITE_KEY = "keepstep.pending_write"


def _restore_declared_type(field: StructField) -> StructField:
    declared_type = field.metadata.get(_DECLARED_TYPE_KEY)
    return StructField(
        field.name,
        DataType.fromDDL(declared_type) if declared_type else field.dataType,
        field.nullable,
    )


def _partition_path_value(field: StructField) -> Column:
    """Format a partition column as in its directory name. Rows in the same directory must get the same value."""
    path_value = column(field.name).cast("string")
    if isinstance(field.dataType, CharType):
        path_value = rpad(path_value, field.dataType.length, " ")
    return when(~path_value.isin(*NULL_PARTITION_VALUES), path_value)


class CatalogTable(Target):
    """A catalog table, or a view when used as a source. `roles` declares its key, version and other column roles.

    A file-based table cannot be updated atomically, so new rows are first staged in the shared folder, and a table
    property records their path until the write completes. If a write is interrupted, the next job completes it from
    the staged rows before doing anything else. A merge rewrites every partition with a changed row, so partition
    large tables.
    """

    def __init__(
        self, spark: SparkSession, table: str, name: str | None = None, **roles
    ) -> None:
        super().__init__(spark, name or table)
        self._table = table
        self._roles = roles

    def spec(self) -> TableSpec:
        schema = self.read().schema
        defaults = {
            field.name: default
            for field in schema
            if (default := field.metadata.get(_DECLARED_DEFAULT_KEY))
        }
        return TableSpec(
            StructType([_restore_declared_type(field) for field in schema]),
            **{"defaults": defaults, **self._roles},
        )

    def read(self) -> DataFrame:
        if not self.spark.catalog.tableExists(self._table):
            raise TableNotFound(f"Table or view {self._table} does not exist")
        # Refresh Spark's cached file listing so that rows added by other applications are visible.
        self.spark.catalog.refreshTable(self._table)
        return self.spark.table(self._table)

    def read_located(self) -> DataFrame:
        return self.read().withColumn(LOCATION_COL, self._partition())

    def replace(
        self,
        df: DataFrame,
        order_by: Sequence[str] = (),
        before_publish: Callable[[], None] = no_action,
        batch_size: int | None = None,
    ) -> int:
        checkpoint = Checkpoint(
            repartition_for_write(
                fill_default_and_computed_columns(df, self.spec()),
                self._partition_columns,
                order_by,
            )
        )
        before_publish()
        self._publish(checkpoint, mode="static", emptied=[], batch_size=batch_size)
        return checkpoint.count

    def apply(self, edits: Edits) -> None:
        partition = self._partition()
        # Appends are not idempotent, so partitions that only receive inserts are rewritten too.
        upsert_partitions = (
            get_upserted_rows(edits.rows, edits.spec)
            .select(partition)
            .distinct()
            .collect()
        )
        affected_df = self.read().filter(
            partition.isin([*edits.locations, *(row[0] for row in upsert_partitions)])
        )
        checkpoint = Checkpoint(
            edits.applied_to(affected_df, self._partition_columns),
            filled=collect_set(partition),
        )
        emptied_partitions = sorted(
            set(edits.locations) - set(checkpoint.measures["filled"])
        )
        self._publish(
            checkpoint, mode="dynamic", emptied=emptied_partitions, batch_size=None
        )

    def finish_write(self) -> None:
        pending_write = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self._table}").collect()
        ).get(_PENDING_WRITE_KEY)
        if pending_write:
            self._overwrite(**json.loads(bytes.fromhex(pending_write)))

    def _publish(self, checkpoint: Checkpoint, **write_options) -> None:
        """Write the staged rows to the table. The checkpoint is discarded only after the write succeeds."""
        # Hex-encode the value because Spark redacts properties that contain words such as 'token'.
        pending_write = (
            json.dumps({"staged": checkpoint.path, **write_options}).encode().hex()
        )
        self.spark.sql(
            f"ALTER TABLE {self._table} SET TBLPROPERTIES ('{_PENDING_WRITE_KEY}' = '{pending_write}')"
        )
        self._overwrite(checkpoint.path, **write_options)
        checkpoint.discard()

    def _overwrite(
        self, staged: str, mode: str, emptied: Sequence[str], batch_size: int | None
    ) -> None:
        """Overwrite the table, or in dynamic mode the partitions that receive rows. This is idempotent."""
        # The overwrite mode can only be set session-wide, and other copy jobs may share the current session.
        session = self.spark.newSession()
        session.catalog.setCurrentCatalog(self.spark.catalog.currentCatalog())
        session.catalog.setCurrentDatabase(self.spark.catalog.currentDatabase())
        session.conf.set(
            "spark.sql.session.timeZone",
            self.spark.conf.get("spark.sql.session.timeZone"),
        )
        session.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
        if batch_size:
            session.conf.set("spark.sql.files.maxRecordsPerFile", batch_size)
        session.read.parquet(escape_glob(staged)).write.insertInto(
            self._table, overwrite=True
        )
        run_concurrently(self.spark, self._empty, emptied)
        self.spark.sql(
            f"ALTER TABLE {self._table} UNSET TBLPROPERTIES ('{_PENDING_WRITE_KEY}')"
        )
        self.spark.catalog.refreshTable(self._table)

    @cached_property
    def _partition_columns(self) -> list[str]:
        return [
            col_info.name
            for col_info in self.spark.catalog.listColumns(self._table)
            if col_info.isPartition
        ]

    def _partition(self) -> Column:
        """Encode a row's partition as a JSON object of strings. An unpartitioned table has one partition, `{}`."""
        schema = self.spec().schema
        partition_values = [
            _partition_path_value(schema[name]).alias(name)
            for name in self._partition_columns
        ]
        return to_json(struct(*partition_values), {"ignoreNullFields": "false"})

    def _empty(self, partition_json: str) -> None:
        partition_values = json.loads(partition_json)
        empty_query = (
            "SELECT "
            + ", ".join(["NULL"] * (len(self.read().columns) - len(partition_values)))
            + " WHERE false"
        )
        clause = (
            f"PARTITION ({', '.join(f'{quoted(name)} = ?' for name in partition_values)})"
            if partition_values
            else ""
        )
        self.spark.sql(
            f"INSERT OVERWRITE {self._table} {clause} {empty_query}",
            args=list(partition_values.values()),
        )


class MergeableTable(CatalogTable):
    """A catalog table in a transactional format that supports MERGE INTO, such as Delta Lake or Iceberg."""

    def read_located(self) -> DataFrame:
        return Target.read_located(self)

    def replace(
        self,
        df: DataFrame,
        order_by: Sequence[str] = (),
        before_publish: Callable[[], None] = no_action,
        batch_size: int | None = None,
    ) -> int:
        before_publish()
        repartition_for_write(
            fill_default_and_computed_columns(df, self.spec()), (), order_by
        ).writeTo(self._table).overwrite(lit(True))
        return self.read().count()

    def apply(self, edits: Edits) -> None:
        merge_condition = null_safe_equals(
            columns(edits.spec.key, self._table), columns(edits.spec.key, "edits")
        )
        is_delete = column(ACTION_COL, "edits") == DELETED
        assignments = {
            quoted(name): column(name, "edits") for name in edits.spec.columns
        }
        (
            edits.rows.alias("edits")
            .mergeInto(self._table, merge_condition)
            .whenMatched(is_delete)
            .delete()
            .whenMatched()
            .update(assignments)
            .whenNotMatched(~is_delete)
            .insert(assignments)
            .merge()
        )
