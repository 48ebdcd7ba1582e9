"""Column expressions for comparing keys and rows."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    lit,
    lower,
    map_entries,
    rtrim,
    sort_array,
    struct,
    transform,
    transform_values,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from keepstep.functions.columns import all_of, any_of, column, quoted
from keepstep.functions.text import is_nested, to_text


def normalize_text_key(text: Column) -> Column:
    """Lowercase a string and trim trailing spaces to match a case-insensitive database collation."""
    return lower(rtrim(text))


def join_key_columns(
    schema: StructType,
    key_cols: Sequence[str],
    normalize: bool = False,
    alias: str | None = None,
) -> list[Column]:
    """Return the join key expressions. With `normalize`, string keys ignore case and trailing spaces."""
    cols_to_normalize = [
        name
        for name in key_cols
        if normalize and isinstance(schema[name].dataType, StringType)
    ]
    return [
        (
            normalize_text_key(column(name, alias))
            if name in cols_to_normalize
            else column(name, alias)
        )
        for name in key_cols
    ]


def has_null_key(key_cols: Sequence[str]) -> Column:
    """Return a predicate that is true when any key column is null."""
    return any_of(column(name).isNull() for name in key_cols)


def null_safe_equals(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """Return a predicate that is true when all column pairs match under null-safe equality."""
    return all_of(
        left_col.eqNullSafe(right_col)
        for left_col, right_col in zip(left, right, strict=True)
    )


def _contains_map(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return any(_contains_map(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _contains_map(data_type.elementType)
    return isinstance(data_type, MapType)


def to_comparable(value: Column, data_type: DataType) -> Column:
    """Recursively convert maps to sorted entry arrays so that Spark can compare the value for equality."""
    if not _contains_map(data_type):
        return value
    if isinstance(data_type, MapType):
        normalized_map = transform_values(
            value, lambda _, map_value: to_comparable(map_value, data_type.valueType)
        )
        return sort_array(map_entries(normalized_map))
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: to_comparable(element, data_type.elementType)
        )
    fields = [
        to_comparable(value[field.name], field.dataType).alias(field.name)
        for field in data_type
    ]
    return when(value.isNotNull(), struct(*fields))


def hash_columns(schema: StructType, names: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of the named columns. Each seed gives an independent hash.

    Spark's hash functions skip nulls, so `(null, 'a')` and `('a', null)` would collide. To prevent this, the hash
    includes a null flag for each column, and nested values are hashed as JSON.
    """

    def to_hash_input(name: str) -> Column:
        value = column(name)
        data_type = schema[name].dataType
        return (
            to_text(to_comparable(value, data_type), data_type)
            if is_nested(data_type)
            else value
        )

    null_flags = expr(
        f"struct({', '.join(f'{quoted(name)} IS NULL' for name in names)})"
    )
    return xxhash64(lit(seed), *map(to_hash_input, names), null_flags)
