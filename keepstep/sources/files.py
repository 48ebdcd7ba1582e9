"""Read-only sources: columnar files, text exports and existing DataFrames."""

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from keepstep.errors import TableNotFound
from keepstep.folders import escape_glob, snapshot_reader
from keepstep.functions.text import TIME_FORMATS, is_flat
from keepstep.operators.mapping import restore_columns, stringify_columns
from keepstep.sources.base import RAW_RECORD_COL, Source
from keepstep.spec import TableSpec

# Quotes are escaped by doubling, whitespace and line endings are preserved, null is an empty field and '' is "".
_EXPORT_OPTIONS = {
    "csv": {
        "header": "true",
        "escape": '"',
        "lineSep": "\n",
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        **TIME_FORMATS,
    },
    "json": {"ignoreNullFields": "false", **TIME_FORMATS},
}


def _load(reader: DataFrameReader, path: str) -> DataFrame:
    try:
        return reader.load(escape_glob(path))
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise TableNotFound(f"There is no table at {path}") from None
        raise


class FileSource(Source):
    """A file or folder in a self-describing format, such as Parquet or ORC.

    The schema is inferred from the files unless provided. `roles` are the remaining `TableSpec` arguments, such as
    `key` and `version`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        name: str | None = None,
        schema: StructType | str | None = None,
        **roles,
    ) -> None:
        super().__init__(spark, name or path)
        self.path = path
        self._file_format = file_format
        self._roles = roles
        self._is_declared = schema is not None
        self._spec = TableSpec(schema, **roles) if self._is_declared else None

    def spec(self) -> TableSpec:
        if not self._is_declared:
            self._spec = TableSpec(
                _load(self.spark.read.format(self._file_format), self.path).schema,
                **self._roles,
            )
        return self._spec

    def read(self) -> DataFrame:
        """Read a snapshot of the current files, using the schema last returned by `spec`."""
        reader = snapshot_reader(self.spark).format(self._file_format)
        return _load(
            reader.schema(self._spec.stored_schema) if self._spec else reader, self.path
        )


class FrameSource(Source):
    """A source backed by a DataFrame, which must return the same rows on every evaluation."""

    def __init__(self, df: DataFrame, name: str, **roles) -> None:
        super().__init__(df.sparkSession, name)
        self._rows = df
        self._roles = roles

    def spec(self) -> TableSpec:
        return TableSpec(self._rows.schema, **self._roles)

    def read(self) -> DataFrame:
        return self._rows


class TextExport(Source):
    """A table exported as CSV with a header or as JSON Lines, read with an explicit schema.

    Malformed records keep their raw text in `RAW_RECORD_COL`; a copy job either quarantines them or fails.
    CSV values may span lines, so each CSV file is read by a single task. Export large tables as many files.
    """

    read_once = True

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str,
        spec: TableSpec,
        name: str | None = None,
        **options: str,
    ) -> None:
        super().__init__(spark, name or path)
        self.path = path
        self._file_format = file_format
        self._spec = spec
        self._options = {
            **_EXPORT_OPTIONS[file_format],
            "columnNameOfCorruptRecord": RAW_RECORD_COL,
        }
        if file_format == "csv":
            # Spark reads "" as null unless nullValue is a sentinel that never occurs in the data.
            self._options.update(nullValue=uuid.uuid4().hex, enforceSchema="false")
        self._options.update(options)

    def spec(self) -> TableSpec:
        return self._spec

    def read(self) -> DataFrame:
        schema = self._spec.stored_schema
        is_csv = self._file_format == "csv"
        fields = [
            (
                StructField(field.name, StringType())
                if is_csv and not is_flat(field.dataType)
                else field
            )
            for field in schema
        ]
        reader = (
            snapshot_reader(self.spark)
            .format(self._file_format)
            .options(**self._options)
        )
        df = _load(
            reader.schema(StructType(fields).add(RAW_RECORD_COL, StringType())),
            self.path,
        )
        return restore_columns(df, schema) if is_csv else df


def write_export(df: DataFrame, path: str, file_format: str) -> None:
    """Append rows to a folder as CSV or JSON that `TextExport` can read back losslessly."""
    export_df = stringify_columns(df) if file_format == "csv" else df
    export_df.write.format(file_format).options(**_EXPORT_OPTIONS[file_format]).mode(
        "append"
    ).save(path)
