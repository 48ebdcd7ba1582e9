"""Bitmap encoding of integer keys using 64-bit words.

Generated keys are dense, so grouping by word index packs up to 64 of them into one row before a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    getbit,
    lit,
    sequence,
    shiftleft,
    shiftright,
    transform,
)
from pyspark.sql.types import IntegralType, StructType


def is_integer_key(schema: StructType, key_cols: Sequence[str]) -> bool:
    """Return whether the key is a single integer column."""
    return len(key_cols) == 1 and isinstance(schema[key_cols[0]].dataType, IntegralType)


def bitmap_word_index(key: Column) -> Column:
    """Return the index of the word that contains the key's bit."""
    return shiftright(key.cast("bigint"), 6)


def bitmap_bit_mask(key: Column) -> Column:
    """Return the key's bit mask within its word. A null key maps to bit 0 of the word with a null index."""
    position = coalesce(key.bitwiseAND(63).cast("int"), lit(0))
    return call_function("shiftleft", lit(1).cast("bigint"), position)


def bitmap_to_keys(word_index: Column, bitmap: Column) -> Column:
    """Decode a bitmap word into an array of the keys whose bits are set."""
    positions = F.filter(
        sequence(lit(0), lit(63)), lambda position: getbit(bitmap, position) == 1
    )
    return transform(positions, lambda position: shiftleft(word_index, 6) + position)
