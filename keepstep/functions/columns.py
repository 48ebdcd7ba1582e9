"""Helpers for referencing columns from external systems, whose names may contain dots or spaces or differ in case."""

import operator
from collections.abc import Iterable, Sequence
from functools import lru_cache, reduce

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from keepstep.errors import ColumnMismatch


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def column(name: str, alias: str | None = None) -> Column:
    """Reference a column by its literal name, optionally qualified by a DataFrame alias."""
    return _cached_column(
        f"{alias}.{quoted(name)}" if alias else quoted(name),
        SparkContext._active_spark_context,
    )


@lru_cache(maxsize=4096)
def _cached_column(path: str, _context: SparkContext) -> Column:
    """Return a Column cached per SparkContext. Columns are immutable, and creating one takes several JVM calls."""
    return col(path)


def columns(names: Iterable[str], alias: str | None = None) -> list[Column]:
    return [column(name, alias) for name in names]


def to_name_tuple(names: str | Iterable[str]) -> tuple[str, ...]:
    """Convert a single name or an iterable of names to a tuple."""
    return (names,) if isinstance(names, str) else tuple(names)


def resolve_names(requested: Iterable[str], available: Sequence[str]) -> list[str]:
    """Resolve each requested name to its match in `available`. Matching is case-insensitive but accent-sensitive."""
    canonical_names = {name.lower(): name for name in available}
    requested = list(requested)
    unknown_names = [name for name in requested if name.lower() not in canonical_names]
    if unknown_names:
        raise ColumnMismatch(
            f"Unknown columns {unknown_names}; the table has {list(available)}"
        )
    return [canonical_names[name.lower()] for name in requested]


def all_of(conditions: Iterable[Column]) -> Column:
    conditions = list(conditions)
    return reduce(operator.and_, conditions) if conditions else lit(True)


def any_of(conditions: Iterable[Column]) -> Column:
    conditions = list(conditions)
    return reduce(operator.or_, conditions) if conditions else lit(False)
