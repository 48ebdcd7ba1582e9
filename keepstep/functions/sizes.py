"""In-memory row size estimates, used to decide whether a DataFrame can be broadcast."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from keepstep.functions.columns import quoted
from keepstep.functions.text import is_nested

_SLOT_BYTES = 8
_PADDED_SLOT_BYTES = 16


def _is_numeric(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_numeric(field.dataType) for field in data_type)
    return isinstance(data_type, NumericType)


def _value_bytes(value_expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return _row_bytes(data_type, prefix=f"{value_expr}.")
    if isinstance(data_type, ArrayType) and _is_numeric(data_type.elementType):
        element_size_expr = (
            f"{_SLOT_BYTES}L + {_value_bytes(value_expr, data_type.elementType)}"
        )
        return f"{_PADDED_SLOT_BYTES} + ({element_size_expr}) * coalesce(array_size({value_expr}), 0)"
    if is_nested(data_type):
        # Each element takes at least two JSON characters, so four bytes per character allows one slot per element.
        return f"{_PADDED_SLOT_BYTES} + 4L * coalesce(octet_length(to_json({value_expr})), 0)"
    if isinstance(data_type, (StringType, BinaryType)):
        return f"{_PADDED_SLOT_BYTES} + coalesce(octet_length({value_expr}), 0)"
    return str(_SLOT_BYTES)


def _row_bytes(fields: Iterable[StructField], prefix: str = "") -> str:
    size_exprs = [
        _value_bytes(prefix + quoted(field.name), field.dataType) for field in fields
    ]
    return " + ".join([f"{_SLOT_BYTES}L", *size_exprs])


def estimate_row_bytes(fields: Iterable[StructField]) -> Column:
    """Estimate the uncompressed in-memory size of the given fields, in bytes per row."""
    return expr(_row_bytes(fields))
