"""A target table stored as Parquet files in a folder.

Overwriting a Parquet folder deletes its data before the new rows are written, and Parquet has no MERGE
support. Spark therefore only adds files here, and a small manifest lists the current ones:

    <folder>/data/[<partition>=<value>/]__write=<id>/part-*.parquet
    <folder>/versions/000000000042.json

Readers see the previous snapshot until the manifest is committed, and a merge rewrites only the files with
changed rows. Superseded files are left for a retention job; see `superseded_files`.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import concat, count, lit, substr, when
from pyspark.sql.types import StringType, StructType

from keepstep.errors import ColumnMismatch, ConcurrentWrite, SyncError, TableNotFound
from keepstep.folders import Folder, Journal, escape_glob, normal_uri
from keepstep.frames import empty_frame
from keepstep.functions.columns import column, quoted
from keepstep.operators.mapping import fill_default_and_computed_columns, require_types
from keepstep.operators.merge import LOCATION_COL
from keepstep.sources.base import (
    NULL_PARTITION_VALUES,
    Edits,
    Target,
    repartition_for_write,
    no_action,
)
from keepstep.sources.files import FileSource
from keepstep.spec import TableSpec

_WRITE_COL = "__write"

# Prefix for partition values that would otherwise be read back as null.
_ESCAPE_PREFIX = "~"


def _escape_partition_value(text: Column) -> Column:
    needs_escape = text.isin(*NULL_PARTITION_VALUES) | text.startswith(_ESCAPE_PREFIX)
    return when(needs_escape, concat(lit(_ESCAPE_PREFIX), text)).otherwise(text)


def _unescape_partition_value(text: Column) -> Column:
    return when(text.startswith(_ESCAPE_PREFIX), substr(text, lit(2))).otherwise(text)


def _transform_string_partitions(
    df: DataFrame, spec: TableSpec, transform: Callable[[Column], Column]
) -> DataFrame:
    string_cols = [
        name
        for name in spec.partition_by
        if isinstance(spec.stored_schema[name].dataType, StringType)
    ]
    return (
        df.withColumns({name: transform(column(name)) for name in string_cols})
        if string_cols
        else df
    )


def _hash_file_uri(file: str) -> int:
    """Return a file's `LOCATION_COL` value. It accompanies every key, so a compact checksum replaces the full URI.

    Hash collisions are harmless: an edit to either file just rewrites both.
    """
    return zlib.crc32(file.encode())


@dataclass(frozen=True)
class _TableVersion:
    number: int
    spec: TableSpec
    files: list[str]


class FolderTable(Target):
    """A versioned Parquet table at `path`. Initialize a new one with `create` or `adopt`."""

    def __init__(self, spark: SparkSession, path: str, name: str | None = None) -> None:
        super().__init__(spark, name or path)
        self.path = path
        self._data = Folder(spark, f"{path}/data")
        self._versions = Journal(spark, f"{path}/versions")
        self._resolved: tuple[dict, _TableVersion] | None = None
        self._scanned: tuple[_TableVersion, DataFrame] | None = None
        # Files written by this instance. They are only tracked if it also created the table.
        self._own_files: set[str] | None = None

    def exists(self) -> bool:
        return self._versions.latest()[1] is not None

    def create(self, spec: TableSpec) -> FolderTable:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self._publish(_TableVersion(0, spec, []), [])
            self._own_files = None if self._data.exists() else set()
        return self

    def adopt(
        self, parquet_path: str, schema: StructType | str | None = None, **roles
    ) -> FolderTable:
        """Create the table from existing Parquet files without copying them. The files are never modified.

        The schema is inferred from the files unless provided; `roles` are the remaining `TableSpec` arguments.
        """
        df = FileSource(self.spark, parquet_path, schema=schema).read()
        spec = TableSpec(schema or df.schema, **roles)
        root_uri = Folder(self.spark, parquet_path).uri
        files = sorted(map(normal_uri, df.inputFiles()))
        if spec.partition_by or any(
            file.removeprefix(root_uri).count("/") > 1 for file in files
        ):
            raise SyncError(
                "Partitioned files cannot be adopted; create the table and copy them into it"
            )
        self._publish(_TableVersion(0, spec, []), files)
        return self

    def spec(self) -> TableSpec:
        return self._current().spec

    def files(self) -> list[str]:
        return self._current().files

    def superseded_files(self) -> list[str]:
        """List file URIs from old versions and interrupted writes, safe to delete when no reader or writer is active."""
        version = self._current()
        return sorted(set(self._written_files(version.spec, "*")) - set(version.files))

    def clear_own_superseded(self) -> None:
        """Delete the superseded files written by this instance, provided it also created the table.

        Partitions left empty are removed too. DataFrames read from earlier versions will then fail.
        """
        for file in (self._own_files or set()) - set(self.files()):
            self._data.remove_own_file(unquote(file.removeprefix(f"{self._data.uri}/")))
            self._own_files.remove(file)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self.read_located().drop(LOCATION_COL)

    def read_located(self) -> DataFrame:
        version = self._current()
        cached_scan = self._scanned
        if cached_scan is None or cached_scan[0] is not version:
            cached_scan = self._scanned = version, self._read(
                version.spec, version.files
            )
        return cached_scan[1]

    def replace(
        self,
        df: DataFrame,
        order_by: Sequence[str] = (),
        before_publish: Callable[[], None] = no_action,
        batch_size: int | None = None,
    ) -> int:
        version = self._current()
        new_files, row_count = self._write_new(df, version.spec, order_by, batch_size)
        before_publish()
        self._publish(version, new_files)
        return row_count

    def append(self, df: DataFrame) -> int:
        """Append rows without reading existing data and return the number of rows written."""
        version = self._current()
        new_files, row_count = self._write_new(df, version.spec)
        if new_files:
            self._publish(version, version.files + new_files)
        return row_count

    def apply(self, edits: Edits) -> None:
        version = self._current()
        locations = set(edits.locations)
        affected_files = {
            file for file in version.files if _hash_file_uri(file) in locations
        }
        if locations != set(map(_hash_file_uri, affected_files)):
            raise ConcurrentWrite(
                f"{self.name} was written to while a merge was being prepared"
            )
        merged_df = edits.applied_to(
            self._read(version.spec, sorted(affected_files)), version.spec.partition_by
        )
        new_files, _ = self._write(merged_df, version.spec)
        self._publish(
            version,
            [file for file in version.files if file not in affected_files] + new_files,
        )

    def add_columns(self, schema: str) -> None:
        """Add the columns in a DDL string without rewriting any files.

        They are null in existing rows until a repair or full load backfills them from the source.
        """
        version = self._current()
        new_fields = StructType.fromDDL(schema)
        existing_names = {name.lower() for name in version.spec.columns}
        if any(
            field.name.lower() in existing_names or not field.nullable
            for field in new_fields
        ):
            raise ColumnMismatch(
                f"Columns that are added to {self.name} need new names and must allow null"
            )
        new_spec = replace(
            version.spec, schema=StructType([*version.spec.schema, *new_fields])
        )
        self._publish(replace(version, spec=new_spec), version.files)

    def compact(self) -> int:
        """Rewrite the table in key order to compact the small files left by repeated merges."""
        version = self._current()
        new_files, row_count = self._write_new(
            self._read(version.spec, version.files), version.spec, version.spec.key
        )
        self._publish(version, new_files)
        return row_count

    def _current(self) -> _TableVersion:
        version_number, manifest = self._versions.latest()
        if manifest is None:
            raise TableNotFound(f"Table {self.name} does not exist")
        cached = self._resolved
        if cached is None or cached[0] is not manifest:
            files = [
                f"{self._data.uri}/{name}" for name in manifest["files"]
            ] + manifest["adopted_files"]
            cached = self._resolved = manifest, _TableVersion(
                version_number, TableSpec.from_dict(manifest["spec"]), files
            )
        return cached[1]

    def _publish(self, base_version: _TableVersion, files: list[str]) -> None:
        prefix = f"{self._data.uri}/"
        manifest = {
            "spec": base_version.spec.to_dict(),
            "files": [
                file.removeprefix(prefix) for file in files if file.startswith(prefix)
            ],
            "adopted_files": [file for file in files if not file.startswith(prefix)],
        }
        self._versions.add(manifest, after=base_version.number)

    def _read(self, spec: TableSpec, files: Sequence[str]) -> DataFrame:
        if not files:
            return empty_frame(self.spark, spec.stored_schema.add(LOCATION_COL, "long"))
        reader = self.spark.read.schema(spec.stored_schema)
        if spec.partition_by:
            reader = reader.option("basePath", self._data.path)
        df = reader.parquet(*[escape_glob(unquote(file)) for file in files])
        with_location_df = df.selectExpr(
            *map(quoted, spec.columns), f"crc32(_metadata.file_path) AS {LOCATION_COL}"
        )
        return _transform_string_partitions(
            with_location_df, spec, _unescape_partition_value
        )

    def _write_new(
        self,
        df: DataFrame,
        spec: TableSpec,
        order_by: Sequence[str] = (),
        batch_size: int | None = None,
    ) -> tuple[list[str], int]:
        return self._write(
            repartition_for_write(
                fill_default_and_computed_columns(df, spec), spec.partition_by, order_by
            ),
            spec,
            batch_size,
        )

    def _write(
        self, df: DataFrame, spec: TableSpec, batch_size: int | None = None
    ) -> tuple[list[str], int]:
        require_types(df, spec)
        # Count rows in the write stage, where a retried task is only counted once.
        observation = Observation()
        df = _transform_string_partitions(df, spec, _escape_partition_value).observe(
            observation, count("*").alias("count")
        )
        write_id = str(uuid.uuid4())
        write_options = {"maxRecordsPerFile": batch_size} if batch_size else {}
        if spec.partition_by:
            writer = df.withColumn(_WRITE_COL, lit(write_id)).write.partitionBy(
                *spec.partition_by, _WRITE_COL
            )
            writer.options(**write_options).mode("append").parquet(self._data.path)
        else:
            df.write.options(**write_options).parquet(
                f"{self._data.path}/{_WRITE_COL}={write_id}"
            )
        row_count = observation.get["count"]
        new_files = self._written_files(spec, write_id) if row_count else []
        if self._own_files is not None:
            self._own_files.update(new_files)
        return new_files, row_count

    def _written_files(self, spec: TableSpec, write_id: str) -> list[str]:
        return self._data.glob(
            "*=*/" * len(spec.partition_by) + f"{_WRITE_COL}={write_id}/*.parquet"
        )
