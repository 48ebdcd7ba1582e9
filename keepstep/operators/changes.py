"""Watermark-based change detection for incremental loads."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_if, inline, lit, row_number, struct
from pyspark.sql.types import DataType

from keepstep.functions.columns import column
from keepstep.functions.keys import join_key_columns
from keepstep.functions.text import from_text, to_text


@dataclass(frozen=True)
class Mark:
    """A watermark on a version or key column, serialized as text with its data type for lossless storage."""

    text: str
    data_type: str = "bigint"

    def literal(self) -> Column:
        return from_text(lit(self.text), DataType.fromDDL(self.data_type))


Bound = Mark | Column | int | str


def as_literal(bound: Bound) -> Column:
    return bound.literal() if isinstance(bound, Mark) else lit(bound)


def in_range(
    version: str, lower_bound: Bound | None = None, upper_bound: Bound | None = None
) -> Column:
    """Return whether the version is in `(lower_bound, upper_bound]`. A bound of None means unbounded."""
    value = column(version)
    condition = value.isNotNull()
    if lower_bound is not None:
        condition &= value > as_literal(lower_bound)
    if upper_bound is not None:
        condition &= value <= as_literal(upper_bound)
    return condition


def get_changes_since(
    df: DataFrame,
    version: str,
    lower_bound: Bound | None,
    upper_bound: Bound | None = None,
) -> DataFrame:
    """Return rows written in `(lower_bound, upper_bound]`. The filter is pushed down to the scan or source database."""
    return df.filter(in_range(version, lower_bound, upper_bound))


def high_water_mark(
    df: DataFrame, column_name: str, floor: Mark | None = None
) -> Mark | None:
    """Return the greater of the column's maximum and `floor`, or None if neither exists.

    When `floor` is set, only larger values are read, so the scan skips files with no new data.
    """
    data_type = df.schema[column_name].dataType
    max_value = (
        get_changes_since(df, column_name, floor)
        .agg(to_text(F.max(column(column_name)), data_type))
        .first()[0]
    )
    return floor if max_value is None else Mark(max_value, data_type.simpleString())


def compute_lookback_coverage(
    df: DataFrame,
    timestamp_col: str,
    mark: Mark,
    is_changed: Column,
    lookback_hours: Sequence[int],
) -> DataFrame:
    """Measure read cost and missed changes for each lookback window on `timestamp_col`, in a single pass.

    `is_changed` flags rows actually written since the watermark, using a more reliable signal such as a row version.
    Returns `lookback_hours`, `rows_read`, `needless_rows` (read but unchanged) and `missed_changes`.
    """

    def build_metrics(hours: int) -> Column:
        is_read = in_range(timestamp_col, mark.literal() - lit(timedelta(hours=hours)))
        return struct(
            lit(hours).alias("lookback_hours"),
            count_if(is_read).alias("rows_read"),
            count_if(is_read & ~is_changed).alias("needless_rows"),
            count_if(~is_read & is_changed).alias("missed_changes"),
        )

    return df.agg(array(*map(build_metrics, lookback_hours)).alias("tallies")).select(
        inline("tallies")
    )


def get_latest_per_key(
    changes_df: DataFrame, key: Sequence[str], version: str, loose_key: bool = False
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest version.

    Spark applies the rank limit both before and after the shuffle, so even a heavily skewed key
    shuffles only one row per input partition.
    """
    window_spec = Window.partitionBy(
        *join_key_columns(changes_df.schema, key, loose_key)
    ).orderBy(column(version).desc())
    return (
        changes_df.withColumn("__rank", row_number().over(window_spec))
        .filter("__rank = 1")
        .drop("__rank")
    )
