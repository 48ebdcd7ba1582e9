"""Split a table into batches, pages and ranges by key or version."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, explode, lit
from pyspark.sql.types import IntegralType

from keepstep.checkpoints import Checkpoint
from keepstep.functions.columns import column
from keepstep.functions.log_codes import LOAD_BATCH_ROWS, MERGE_BATCH_ROWS
from keepstep.functions.text import to_text
from keepstep.operators.changes import Bound, Mark, get_changes_since
from keepstep.operators.ordering import (
    BUCKET_COL,
    POSITION_COL,
    with_bucket,
    compute_weighted_ranges,
    quantile_boundaries,
    with_position,
    with_row_number,
)

# Quantile sketches store doubles, which represent integers exactly only up to this value.
_MAX_SKETCH_KEY = 2**53


def _require_positive(*sizes: int) -> None:
    if not sizes or min(sizes) < 1:
        raise ValueError(f"Sizes must be at least 1, not {list(sizes)}")


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def _group_versions_by_batch(
    df: DataFrame, version_col: str, batch_sizes: Sequence[int], after: Bound | None
) -> DataFrame:
    """Group versions by `slot`: the number of rows with a lower version, divided by the batch size."""
    _require_positive(*batch_sizes)
    version_counts = (
        get_changes_since(df, version_col, after)
        .groupBy(column(version_col).alias("version"))
        .count()
    )
    return (
        with_position(version_counts, "version", col("count"))
        .withColumn("batch_size", explode(lit(sorted(set(batch_sizes)))))
        .groupBy(
            "batch_size",
            _integer_divide(col(POSITION_COL), col("batch_size")).alias("slot"),
        )
        .agg(
            F.min("version").alias("first"),
            F.max("version").alias("last"),
            F.sum("count").alias("row_total"),
            F.min(BUCKET_COL).alias(BUCKET_COL),
        )
    )


def compute_batch_ranges(
    df: DataFrame,
    version_col: str,
    batch_sizes: Sequence[int] = (MERGE_BATCH_ROWS,),
    after: Bound | None = None,
) -> DataFrame:
    """Split the rows with a version above `after` into ascending version ranges, once per batch size.

    Rows with the same version stay together, so ties can make a batch larger or smaller than the requested
    size. Returns `batch_size`, `batch_no` (consecutive, starting at 1), `first`, `last` and `row_total`.
    """
    batches = Checkpoint(
        _group_versions_by_batch(df, version_col, batch_sizes, after)
    ).rows
    numbered_batches = with_row_number(batches, "batch_size", "slot", "batch_no")
    return numbered_batches.select(
        "batch_size", "batch_no", "first", "last", "row_total"
    )


def compute_batch_boundaries(
    df: DataFrame, version_col: str, batch_size: int
) -> list[Mark]:
    """Return the end version of each `compute_batch_ranges` batch except the last, for a job to iterate over."""
    data_type = df.schema[version_col].dataType
    upper_bounds = (
        _group_versions_by_batch(df, version_col, [batch_size], None)
        .select("slot", to_text(col("last"), data_type))
        .collect()
    )
    return [
        Mark(last_version, data_type.simpleString())
        for _, last_version in sorted(upper_bounds)[:-1]
    ]


def assign_batch_numbers(
    df: DataFrame, key_col: str, batch_size: int = LOAD_BATCH_ROWS
) -> DataFrame:
    """Add `batch_no`: 1 for the `batch_size` smallest keys, 2 for the next, and so on."""
    _require_positive(batch_size)
    batch_no = _integer_divide(col(POSITION_COL), lit(batch_size)) + 1
    return (
        with_position(df, key_col)
        .withColumn("batch_no", batch_no)
        .drop(BUCKET_COL, POSITION_COL)
    )


def get_keyset_page(
    df: DataFrame,
    key_col: str,
    after: Bound | None = None,
    page_size: int = LOAD_BATCH_ROWS,
) -> DataFrame:
    """Return the `page_size` rows with the smallest values of a unique key, starting above `after` if given.

    A plain top-k would shuffle full rows from every file to one task. Instead, only the keys are counted by range,
    then ranked within the range where the page ends. The page becomes a filter that is pushed down to the scan.
    """
    _require_positive(page_size)
    pending_df = get_changes_since(df, key_col, after)
    key_type = df.schema[key_col].dataType
    start, rows_needed = None, page_size
    for key_range in compute_weighted_ranges(pending_df, key_col, lit(1)):
        end = Mark(key_range.last, key_type.simpleString())
        if key_range.rows >= rows_needed:
            ranked_keys = with_position(
                get_changes_since(pending_df, key_col, start, end).select(
                    column(key_col)
                ),
                key_col,
            )
            [last_key] = (
                ranked_keys.filter(col(POSITION_COL) == rows_needed - 1)
                .select(to_text(column(key_col), key_type))
                .collect()[0]
            )
            return get_changes_since(
                pending_df, key_col, None, Mark(last_key, end.data_type)
            )
        start = end
        rows_needed = rows_needed - key_range.rows
    return pending_df


def compute_balanced_key_ranges(
    df: DataFrame, key_col: str, num_ranges: int
) -> DataFrame:
    """Split a unique key into `num_ranges` ranges with roughly equal row counts, regardless of gaps in the key.

    Integer keys are split using a quantile sketch, which avoids a shuffle. Keys that a sketch cannot represent are
    ranked instead. Returns `range_no` (starting at 1), `first`, `last` and the exact `row_total`.
    """
    _require_positive(num_ranges)
    keys = get_changes_since(df, key_col, None).select(column(key_col).alias("key"))
    is_integer = isinstance(keys.schema["key"].dataType, IntegralType)
    boundaries = (
        keys.agg(quantile_boundaries("key", num_ranges)).first()[0]
        if is_integer
        else None
    )
    if boundaries is not None and all(
        abs(boundary) < _MAX_SKETCH_KEY for boundary in boundaries
    ):
        bucketed_keys = with_bucket(keys, "key", boundaries)
    else:
        total_rows = max(keys.count(), 1)
        bucket = _integer_divide(
            col(POSITION_COL) * min(num_ranges, total_rows), lit(total_rows)
        )
        bucketed_keys = with_position(keys, "key").withColumn(BUCKET_COL, bucket)
    return bucketed_keys.groupBy(
        (col(BUCKET_COL) + 1).cast("int").alias("range_no")
    ).agg(
        F.min("key").alias("first"),
        F.max("key").alias("last"),
        count("*").alias("row_total"),
    )
