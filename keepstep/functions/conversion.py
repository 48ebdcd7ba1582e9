"""Cast source values to target column types and report conversion errors."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, length, trim, when
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    CharType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from keepstep.errors import ColumnMismatch
from keepstep.functions.text import to_text

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

# Maximum number of decimal digits for each integer type.
_INTEGER_DIGITS = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}

_NUMERIC_TYPES = (NumericType, BooleanType)
_DATETIME_TYPES = (DateType, TimestampType, TimestampNTZType)
_BOUNDED_STRING_TYPES = (VarcharType, CharType)


@dataclass(frozen=True)
class Conversion:
    """A converted value and its error code, if invalid. `problem` is None when the conversion cannot fail."""

    value: Column
    problem: Column | None


def strip_type_constraints(data_type: DataType) -> DataType:
    """Recursively remove length and nullability constraints from a data type."""
    if isinstance(data_type, _BOUNDED_STRING_TYPES):
        return StringType()
    if isinstance(data_type, ArrayType):
        return ArrayType(strip_type_constraints(data_type.elementType))
    if isinstance(data_type, MapType):
        return MapType(
            strip_type_constraints(data_type.keyType),
            strip_type_constraints(data_type.valueType),
        )
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, strip_type_constraints(field.dataType))
                for field in data_type
            ]
        )
    return data_type


def _is_safe_cast(source: DataType, target: DataType) -> bool:
    if source == target:
        return True
    if isinstance(source, IntegralType) and isinstance(target, IntegralType):
        return _INTEGER_DIGITS[source] <= _INTEGER_DIGITS[target]
    if isinstance(source, IntegralType) and isinstance(target, DecimalType):
        return _INTEGER_DIGITS[source] <= target.precision - target.scale
    if isinstance(source, DecimalType) and isinstance(target, DecimalType):
        return (
            source.scale <= target.scale
            and source.precision - source.scale <= target.precision - target.scale
        )
    if isinstance(source, ArrayType) and isinstance(target, ArrayType):
        return _is_safe_cast(source.elementType, target.elementType)
    if isinstance(source, MapType) and isinstance(target, MapType):
        return source.keyType == target.keyType and _is_safe_cast(
            source.valueType, target.valueType
        )
    if isinstance(source, StructType) and isinstance(target, StructType):
        names_match = [name.lower() for name in source.names] == [
            name.lower() for name in target.names
        ]
        return names_match and all(
            _is_safe_cast(src.dataType, tgt.dataType)
            for src, tgt in zip(source, target)
        )
    return (
        (isinstance(source, _NUMERIC_TYPES) and isinstance(target, DoubleType))
        or (isinstance(source, BooleanType) and isinstance(target, IntegralType))
        or (isinstance(source, _DATETIME_TYPES) and isinstance(target, _DATETIME_TYPES))
    )


def _parse(text: Column, target: DataType) -> tuple[Column, list[Column]]:
    text = trim(text)
    parsed = text.try_cast(target)
    cast_failed = text.isNotNull() & parsed.isNull()
    if not isinstance(target, NumericType):
        return parsed, [when(cast_failed, "unreadable")]
    if isinstance(target, IntegralType):
        is_non_numeric = ~text.rlike(_INTEGER_PATTERN)
    else:
        is_non_numeric = cast_failed & text.try_cast("double").isNull()
    return parsed, [when(is_non_numeric, "not_a_number"), when(cast_failed, "overflow")]


def convert(value: Column, source_type: DataType, field: StructField) -> Conversion:
    """Cast a value to the type of the target column `field` and check its constraints.

    Supports casts among numeric and boolean types, among date and timestamp types, from strings to any of
    these, and from any type to string. Unsupported casts raise `ColumnMismatch`. The error codes are
    'null', 'too_long', 'not_a_number', 'overflow' and 'unreadable'.
    """
    source = strip_type_constraints(source_type)
    target = strip_type_constraints(field.dataType)
    errors = []
    if source == target:
        result = value
    elif isinstance(target, StringType):
        result = to_text(value, source)
    elif _is_safe_cast(source, target):
        result = value.cast(target)
    elif isinstance(source, StringType) and isinstance(
        target, _NUMERIC_TYPES + _DATETIME_TYPES
    ):
        result, errors = _parse(value, target)
    elif isinstance(source, _NUMERIC_TYPES) and isinstance(target, _NUMERIC_TYPES):
        result = value.try_cast(target)
        errors = [when(value.isNotNull() & result.isNull(), "overflow")]
    else:
        raise ColumnMismatch(
            f"Column {field.name} cannot be converted from {source.simpleString()} to {target.simpleString()}"
        )
    if not field.nullable:
        errors.append(when(value.isNull(), "null"))
    if isinstance(field.dataType, _BOUNDED_STRING_TYPES):
        errors.append(when(length(result) > field.dataType.length, "too_long"))
    return Conversion(result, coalesce(*errors) if errors else None)
