"""Order-dependent operations that avoid a single-partition sort.

The sort column is range-partitioned into buckets of similar size. Window functions run within each bucket,
and a second, much smaller step propagates the values they need across bucket boundaries.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    expr,
    lag,
    lead,
    lit,
    percentile_approx,
    row_number,
    spark_partition_id,
    struct,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType

from keepstep.functions.columns import column, columns
from keepstep.functions.text import array_literal, to_text
from keepstep.operators.joins import (
    approx_frequent_values,
    get_splits_per_hot_key,
    get_shuffle_partitions,
)

BUCKET_COL = "__bucket"
POSITION_COL = "__position"


@dataclass(frozen=True)
class ValueRange:
    """A contiguous range of values: its inclusive upper bound as a string, and its row count."""

    last: str
    rows: int


def compute_weighted_ranges(
    df: DataFrame, col_name: str, weight: Column
) -> list[ValueRange]:
    """Split a non-null column into one ascending range per shuffle partition, each with its exact total weight."""
    ranges = (
        df.select(column(col_name).alias("value"), weight.alias("weight"))
        .repartitionByRange(get_shuffle_partitions(df.sparkSession), "value")
        .groupBy(spark_partition_id().alias("range_no"))
        .agg(to_text(F.max("value"), df.schema[col_name].dataType), F.sum("weight"))
    )
    return [
        ValueRange(upper_bound, total_weight)
        for _, upper_bound, total_weight in sorted(ranges.collect())
    ]


def quantile_boundaries(col_name: str, num_buckets: int) -> Column:
    """Build an aggregate returning the distinct boundaries that split a numeric column into roughly equal buckets."""
    quantiles = ", ".join(f"{i / num_buckets}D" for i in range(1, num_buckets))
    boundaries = percentile_approx(
        column(col_name),
        expr(f"array({quantiles or '1D'})"),
        max(1000, 20 * num_buckets),
    )
    return coalesce(array_distinct(boundaries), array())


def with_bucket(
    df: DataFrame, col_name: str, boundaries: Iterable[str | int]
) -> DataFrame:
    """Add `BUCKET_COL`: the number of ascending `boundaries` below the column's value, found by binary search."""
    boundary_strings = [str(boundary) for boundary in boundaries]
    boundary_array = array_literal(boundary_strings, df.schema[col_name].dataType)
    bucket = column(BUCKET_COL)
    df = df.withColumn(BUCKET_COL, lit(0))
    for power in reversed(range(len(boundary_strings).bit_length())):
        exceeds_boundary = try_element_at(boundary_array, bucket + 2**power) < column(
            col_name
        )
        df = df.withColumn(
            BUCKET_COL, bucket + when(exceeds_boundary, 2**power).otherwise(0)
        )
    return df


def with_position(
    df: DataFrame, order_col: str, weight: Column | None = None
) -> DataFrame:
    """Add `POSITION_COL`, the count (or total weight) of preceding rows, along with `BUCKET_COL`.

    `order_col` must be non-null and unique.
    """
    weight = lit(1) if weight is None else weight
    ranges = compute_weighted_ranges(df, order_col, weight)[:-1]
    offsets = array_literal(
        map(str, accumulate((value_range.rows for value_range in ranges), initial=0)),
        LongType(),
    )
    cumulative_window = (
        Window.partitionBy(BUCKET_COL)
        .orderBy(column(order_col))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    position = offsets[col(BUCKET_COL)] + F.sum(weight).over(cumulative_window) - weight
    # With so few buckets, hash partitioning would put several in some partitions and leave others empty.
    bucketed = with_bucket(
        df, order_col, [value_range.last for value_range in ranges]
    ).repartitionById(len(ranges) + 1, BUCKET_COL)
    return bucketed.withColumn(POSITION_COL, position)


def with_row_number(
    df: DataFrame, group_col: str, order_col: str, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group. `df` must have a `BUCKET_COL` that increases with `order_col`."""
    cumulative_window = Window.partitionBy(group_col).orderBy(BUCKET_COL)
    offsets = (
        df.groupBy(group_col, BUCKET_COL)
        .count()
        .select(
            group_col,
            BUCKET_COL,
            (F.sum("count").over(cumulative_window) - col("count")).alias("__offset"),
        )
    )
    bucket_row_number = row_number().over(
        Window.partitionBy(group_col, BUCKET_COL).orderBy(order_col)
    )
    return (
        df.join(offsets, [group_col, BUCKET_COL])
        .withColumn(output_col, col("__offset") + bucket_row_number)
        .drop("__offset")
    )


def split_skewed_groups(df: DataFrame, group_col: str, order_col: str) -> DataFrame:
    """Add a `BUCKET_COL` that splits each skewed group into ranges of the numeric `order_col`.

    All other groups stay in a single bucket, so they need no cross-bucket processing.
    """
    group_hash = xxhash64(column(group_col))
    num_buckets = get_splits_per_hot_key(df.sparkSession)
    hot_groups, boundaries = df.agg(
        approx_frequent_values(group_hash), quantile_boundaries(order_col, num_buckets)
    ).first()
    return with_bucket(df, order_col, boundaries).withColumn(
        BUCKET_COL, when(group_hash.isin(hot_groups), col(BUCKET_COL)).otherwise(0)
    )


def with_previous_row(
    df: DataFrame, group_col: str, order_col: str, lag_cols: Sequence[str]
) -> DataFrame:
    """Add `previous`: a struct of `lag_cols` from the preceding row in the group, or null for the first row.

    `order_col` must be numeric, non-null and unique. A skewed group is still distributed across all tasks:
    only the first and last row of each of its buckets are shuffled to a single partition.
    """
    payload = col("__carried")
    input_cols = columns(df.columns)
    bucket_window = Window.partitionBy(group_col, BUCKET_COL).orderBy(order_col)
    lagged = split_skewed_groups(
        df.withColumn("__carried", struct(*lag_cols)), group_col, order_col
    ).withColumns(
        {
            "previous": lag(payload).over(bucket_window),
            "__is_last": lead(order_col).over(bucket_window).isNull(),
        }
    )
    is_first = col("previous").isNull()
    first_rows = (
        lagged.filter(is_first | col("__is_last"))
        .withColumn(
            "__across",
            lag(payload).over(Window.partitionBy(group_col).orderBy(order_col)),
        )
        .filter(is_first)
        .select(*input_cols, col("__across").alias("previous"))
    )
    return (
        lagged.filter(~is_first).select(*input_cols, "previous").unionByName(first_rows)
    )
