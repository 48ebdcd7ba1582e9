"""Databases as collections of named tables of any type and the foreign keys between them."""

from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, TimestampType

from keepstep.errors import SyncError, TableNotFound, Unreachable
from keepstep.folders import Folder
from keepstep.frames import (
    with_label_columns,
    metadata_frame,
    run_concurrently,
    union_all,
)
from keepstep.functions.columns import quoted
from keepstep.sources.base import Source
from keepstep.sources.catalog import CatalogTable
from keepstep.sources.files import FileSource
from keepstep.sources.folder import FolderTable
from keepstep.spec import ForeignKey, TableSpec

_COLUMN_CATALOG_SCHEMA = """
    table_name string, column_name string, ordinal int, data_type string,
    is_computed boolean, is_key boolean, is_identity boolean
"""


class _UnavailableTable(Source):
    """Placeholder for a missing or unreachable table, so copying it fails and is logged like any other failure."""

    def __init__(self, spark: SparkSession, name: str, reason: SyncError) -> None:
        super().__init__(spark, name)
        self._reason = reason

    def spec(self) -> TableSpec:
        raise self._reason

    def read(self) -> DataFrame:
        raise self._reason


def _get_base_type_name(data_type: DataType) -> str:
    if isinstance(data_type, TimestampType):
        # In a column catalog, plain 'timestamp' denotes a row version.
        return "timestamp_ltz"
    return data_type.simpleString().split("<")[0].split("(")[0]


class Database:
    """A collection of tables with case-insensitive lookup by name."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        tables: Mapping[str, Source],
        foreign_keys: Sequence[ForeignKey] = (),
    ) -> None:
        self.spark = spark
        self.name = name
        self.table_names = list(tables)
        self.foreign_keys = list(foreign_keys)
        self._tables = {
            table_name.lower(): table for table_name, table in tables.items()
        }

    def table(self, name: str) -> Source:
        """Return the named table or, if it is missing, a placeholder that raises `TableNotFound` when used."""
        if name.lower() in self._tables:
            return self._tables[name.lower()]
        qualified_name = f"{self.name}.{name}"
        return _UnavailableTable(
            self.spark,
            qualified_name,
            TableNotFound(f"Table {qualified_name} does not exist"),
        )

    def enforced_keys(self) -> list[ForeignKey]:
        """Return the foreign keys currently enforced on writes. Files and the Spark catalog enforce none."""
        return []

    def drop_keys(self, keys: Sequence[ForeignKey]) -> None:
        """Drop the given foreign key constraints, a subset of `enforced_keys`."""

    def add_key(self, foreign_key: ForeignKey) -> None:
        """Restore a dropped foreign key constraint. The database raises an error if existing rows violate it."""

    def query(self, sql: str) -> DataFrame:
        """Run a SQL query against this database's tables.

        Table names are bound for this statement only, so the same SQL can run against several databases
        in one session.
        """
        referenced_tables = [
            name for name in self.table_names if name.lower() in sql.lower()
        ]
        if not referenced_tables:
            raise TableNotFound(
                f"The query names none of the tables of {self.name}: {self.table_names}"
            )
        table_dfs = {
            f"table_{index}": self.table(name).read()
            for index, name in enumerate(referenced_tables)
        }
        ctes = ", ".join(
            f"{quoted(name)} AS (SELECT * FROM {{{param}}})"
            for name, param in zip(referenced_tables, table_dfs)
        )
        escaped_sql = (
            sql.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
        )
        return self.spark.sql(f"WITH {ctes} (\n{escaped_sql}\n)", **table_dfs)

    def table_counts(self) -> DataFrame:
        """Return the exact row count of each table as `database_name`, `table_name` and `row_total`."""

        def count_rows(name: str) -> DataFrame:
            return with_label_columns(
                self.table(name).row_count(), database_name=self.name, table_name=name
            )

        if not self.table_names:
            return metadata_frame(
                self.spark,
                [],
                "database_name string, table_name string, row_total bigint",
            )
        return union_all(run_concurrently(self.spark, count_rows, self.table_names))

    def reported_counts(self) -> dict[str, int]:
        """Return each table's row count from database statistics, counting rows only for tables without any."""
        catalog_counts = self._catalog_counts()

        def get_reported_count(name: str) -> DataFrame:
            return with_label_columns(
                self.table(name).reported_row_count(), table_name=name
            )

        count_dfs = run_concurrently(
            self.spark,
            get_reported_count,
            [name for name in self.table_names if name not in catalog_counts],
        )
        return catalog_counts | dict(
            union_all(count_dfs).collect() if count_dfs else ()
        )

    def _catalog_counts(self) -> dict[str, int]:
        """Return row counts for the tables that have statistics in the database catalog."""
        return {}

    def column_catalog(self) -> DataFrame:
        """Return one row per top-level column of each table, using only the schemas and declared roles."""
        return metadata_frame(self.spark, self.column_facts(), _COLUMN_CATALOG_SCHEMA)

    def column_facts(self) -> list[tuple]:
        """Return the column metadata for `column_catalog` as tuples."""
        specs = run_concurrently(
            self.spark, lambda name: self.table(name).spec(), self.table_names
        )
        return [
            (
                table_name,
                field.name,
                ordinal,
                _get_base_type_name(field.dataType),
                field.name not in spec.writable,
                field.name in spec.key,
                field.name in spec.identity,
            )
            for table_name, spec in zip(self.table_names, specs)
            for ordinal, field in enumerate(spec.stored_schema, start=1)
        ]


class UnreachableDatabase(Database):
    """Placeholder for an unreachable source, so a sync logs a failure for each table and a retry picks them up."""

    def __init__(self, spark: SparkSession, name: str, reason: Unreachable) -> None:
        super().__init__(spark, name, {})
        self._reason = reason

    def table(self, name: str) -> Source:
        return _UnavailableTable(self.spark, f"{self.name}.{name}", self._reason)


def folder_database(
    spark: SparkSession,
    path: str,
    roles: Mapping[str, Mapping] | None = None,
    foreign_keys: Sequence[ForeignKey] = (),
    by_schema: bool = False,
) -> Database:
    """Build a `Database` from every `FolderTable`, Parquet file and Parquet folder directly under `path`.

    With `by_schema`, tables are one level deeper, in one folder per schema, and are named `schema.table`.
    `roles` maps table names to key and version columns for plain Parquet tables, which lack that metadata.
    """
    roles_by_table = {
        name.lower(): table_roles for name, table_roles in (roles or {}).items()
    }
    tables, depth = {}, 2 if by_schema else 1
    for table_path in map(
        unquote, Folder(spark, path).glob("/".join(["[!_.]*"] * depth))
    ):
        name = ".".join(table_path.split("/")[-depth:]).removesuffix(".parquet")
        table = FolderTable(spark, table_path)
        tables[name] = (
            table
            if table.exists()
            else FileSource(spark, table_path, **roles_by_table.get(name.lower(), {}))
        )
    return Database(spark, path, tables, foreign_keys)


def catalog_database(
    spark: SparkSession,
    name: str,
    roles: Mapping[str, Mapping] | None = None,
    foreign_keys: Sequence[ForeignKey] = (),
) -> Database:
    """Build a `Database` from a Spark catalog database's base tables. `roles` declares keys and versions per table."""
    roles_by_table = {
        table_name.lower(): table_roles
        for table_name, table_roles in (roles or {}).items()
    }
    tables = {
        table.name: CatalogTable(
            spark,
            f"{name}.{quoted(table.name)}",
            **roles_by_table.get(table.name.lower(), {}),
        )
        for table in spark.catalog.listTables(name)
        if not table.isTemporary and table.tableType != "VIEW"
    }
    return Database(spark, name, tables, foreign_keys)
