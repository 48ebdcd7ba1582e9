"""Column mapping and type conversion from a source schema to a target schema."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, expr, inline, lit, struct
from pyspark.sql.types import StructType

from keepstep.errors import ColumnMismatch
from keepstep.functions.columns import column, columns, to_name_tuple
from keepstep.functions.conversion import convert, strip_type_constraints
from keepstep.functions.text import from_text, is_flat, to_text
from keepstep.spec import TableSpec


def map_shared_columns(
    source_names: Sequence[str], target: TableSpec, exclude: Iterable[str] = ()
) -> dict[str, str]:
    """Map each copyable target column to its source column, in target column order.

    Columns are matched by full name, case-insensitively. Computed and excluded columns are skipped.
    """
    source_by_lower = {name.lower(): name for name in source_names}
    included = source_by_lower.keys() - {
        name.lower() for name in to_name_tuple(exclude)
    }
    column_map = {
        name: source_by_lower[name.lower()]
        for name in target.writable
        if name.lower() in included
    }
    if not column_map:
        raise ColumnMismatch(
            f"No column of the source {list(source_names)} can be copied to {target.columns}"
        )
    return column_map


def select_shared_columns(
    df: DataFrame, target: TableSpec, exclude: Iterable[str] = ()
) -> DataFrame:
    """Select the shared columns using the target's column order and casing, without changing their types."""
    column_map = map_shared_columns(df.columns, target, exclude)
    return df.select(
        *[column(source).alias(name) for name, source in column_map.items()]
    )


class ColumnMapping:
    """Column conversions from a source schema to a target. Raises `ColumnMismatch` if the two are incompatible."""

    def __init__(
        self, source: StructType, target: TableSpec, exclude: Iterable[str] = ()
    ) -> None:
        self.target = target
        self.sources = map_shared_columns(source.names, target, exclude)
        conversions = {
            name: convert(
                column(source_name), source[source_name].dataType, target.schema[name]
            )
            for name, source_name in self.sources.items()
        }
        self._values = [
            result.value if result.value is column(name) else result.value.alias(name)
            for name, result in conversions.items()
        ]
        self._problems = {
            name: result.problem
            for name, result in conversions.items()
            if result.problem is not None
        }

    def target_names(self, source_names: Sequence[str]) -> list[str] | None:
        """Return the target column names for the given source columns, or None if any is unmapped."""
        source_to_target = {
            source_name.lower(): name for name, source_name in self.sources.items()
        }
        names = [source_to_target.get(name.lower()) for name in source_names]
        return None if None in names else names

    def unfilled(self) -> list[str]:
        """Return the target's `NOT NULL` columns that have neither a source column nor a default."""
        unmapped = [name for name in self.target.writable if name not in self.sources]
        return [
            name
            for name in unmapped
            if name not in self.target.defaults
            and not self.target.schema[name].nullable
        ]

    def values(self) -> list[Column]:
        """Return the shared columns converted to the target's types and names."""
        return self._values

    def problems(self) -> list[Column]:
        """Return an error message, such as 'last_name: too_long', per column that can fail. It is null if valid."""
        return [
            concat(lit(f"{name}: "), error) for name, error in self._problems.items()
        ]

    def rejects(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return one row per invalid source value, with the `keep` columns, `column_name` and `reason`."""
        checks = [
            struct(lit(name).alias("column_name"), error.alias("reason"))
            for name, error in self._problems.items()
        ]
        check_results = array(*checks).cast(
            "array<struct<column_name:string,reason:string>>"
        )
        return df.select(*columns(keep), inline(check_results)).filter(
            col("reason").isNotNull()
        )


def default_value(spec: TableSpec, name: str) -> Column:
    """Return the value to insert for a column missing from the source: its default, or null."""
    return expr(spec.defaults.get(name, "NULL")).cast(spec.stored_schema[name].dataType)


def require_types(df: DataFrame, spec: TableSpec) -> None:
    """Raise `ColumnMismatch` if any target column present in `df` does not have the target's type."""
    expected_types = {field.name: field.dataType for field in spec.stored_schema}
    for field in df.schema:
        if (
            field.name in expected_types
            and strip_type_constraints(field.dataType) != expected_types[field.name]
        ):
            actual = field.dataType.simpleString()
            expected = expected_types[field.name].simpleString()
            raise ColumnMismatch(
                f"Column {field.name} is {actual} and must first be converted to {expected}"
            )


def fill_default_and_computed_columns(
    df: DataFrame, spec: TableSpec, carry: Sequence[str] = ()
) -> DataFrame:
    """Add default and computed columns so that converted rows match the full target schema."""
    missing_cols = [
        name
        for name in spec.columns
        if name not in df.columns and name not in spec.computed
    ]
    if missing_cols:
        df = df.select(
            "*", *[default_value(spec, name).alias(name) for name in missing_cols]
        )
    for name, expression in spec.computed.items():
        df = df.withColumn(
            name, expr(expression).cast(spec.stored_schema[name].dataType)
        )
    return df.select(*columns([*spec.columns, *carry]))


def stringify_columns(df: DataFrame) -> DataFrame:
    """Serialize binary and nested columns to strings, for targets that only support flat types."""
    fields = [field for field in df.schema if not is_flat(field.dataType)]
    return df.withColumns(
        {field.name: to_text(column(field.name), field.dataType) for field in fields}
    )


def restore_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Deserialize the output of `stringify_columns` back to the original `schema`."""
    fields = [field for field in schema if not is_flat(field.dataType)]
    return df.withColumns(
        {field.name: from_text(column(field.name), field.dataType) for field in fields}
    )
