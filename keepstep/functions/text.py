"""Lossless serialization of values of any type to and from strings."""

import json
from base64 import b64encode
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_format, from_json, lit, to_json, unhex
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StructType,
    TimestampType,
)

# Spark's text formats truncate timestamps to milliseconds by default.
TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def is_nested(data_type: DataType) -> bool:
    return isinstance(data_type, (ArrayType, MapType, StructType))


def is_flat(data_type: DataType) -> bool:
    """Return whether delimited files and plain database connections support the type without serialization."""
    return not is_nested(data_type) and not isinstance(data_type, BinaryType)


def to_text(value: Column, data_type: DataType) -> Column:
    """Serialize a column to strings: binary as uppercase hex, nested types as compact JSON. Nulls are preserved."""
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    if is_nested(data_type):
        return to_json(value, {"ignoreNullFields": "false", **TIME_FORMATS})
    if isinstance(data_type, TimestampType):
        return date_format(value, TIME_FORMATS["timestampFormat"])
    return value.cast("string")


def from_text(text: Column, data_type: DataType) -> Column:
    """Deserialize the output of `to_text` back to `data_type`."""
    if isinstance(data_type, BinaryType):
        return unhex(text)
    if is_nested(data_type):
        return from_json(text, data_type, {"mode": "FAILFAST", **TIME_FORMATS})
    return text.cast(data_type)


def array_literal(serialized_values: Iterable[str], element_type: DataType) -> Column:
    """Build an array literal from scalars serialized by `to_text`. Planning cost does not grow with its length."""
    if isinstance(element_type, BinaryType):
        base64_values = [
            b64encode(bytes.fromhex(value)).decode() for value in serialized_values
        ]
        return from_json(lit(json.dumps(base64_values)), "array<binary>")
    return from_json(lit(json.dumps(list(serialized_values))), "array<string>").cast(
        ArrayType(element_type)
    )
