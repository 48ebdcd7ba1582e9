"""Source-to-target data reconciliation, from row-level diffs to sampled estimates.

Full-table comparisons shuffle only keys and 128-bit hashes. Values are then fetched for the mismatched rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    pmod,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from keepstep.checkpoints import Checkpoint
from keepstep.frames import with_label_columns
from keepstep.functions.columns import any_of, column, columns
from keepstep.functions.keys import to_comparable, hash_columns
from keepstep.operators.changes import Bound, as_literal, high_water_mark, in_range
from keepstep.operators.joins import broadcast_if_small, look_up

_IN_SOURCE_COL = "__in_source"


def _align_by_key(
    source: DataFrame,
    target: DataFrame,
    key: Sequence[str],
    compare_cols: Sequence[str],
    **source_exprs: Column,
) -> DataFrame:
    """Full outer join on the key, with each side's values in a struct that is null if that side lacks the key."""

    def build_value_struct(df: DataFrame) -> Column:
        return struct(
            *[
                to_comparable(column(name), df.schema[name].dataType).alias(name)
                for name in compare_cols
            ]
        )

    extra_cols = [expr.alias(name) for name, expr in source_exprs.items()]
    return source.select(
        *columns(key), build_value_struct(source).alias("__source"), *extra_cols
    ).join(
        target.select(*columns(key), build_value_struct(target).alias("__target")),
        list(key),
        "full",
    )


def _column_differs(name: str) -> Column:
    return ~column(name, "__source").eqNullSafe(column(name, "__target"))


def _is_missing_from(side: str) -> Column:
    return col(f"__{side}").isNull()


def _row_differs(compare_cols: Sequence[str]) -> Column:
    return any_of(
        [
            _is_missing_from("source"),
            _is_missing_from("target"),
            *map(_column_differs, compare_cols),
        ]
    )


def _union_sides(
    source: DataFrame, target: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Union source and target rows, flagged by side. The union also widens each column to a common type."""
    return with_label_columns(
        source.select(*columns(names)), **{_IN_SOURCE_COL: True}
    ).union(
        with_label_columns(target.select(*columns(names)), **{_IN_SOURCE_COL: False})
    )


def _content_hash(schema: StructType, names: Sequence[str]) -> Column:
    return struct(
        hash_columns(schema, names, 1).alias("high"),
        hash_columns(schema, names, 2).alias("low"),
    )


def _align_hashes_by_key(
    source: DataFrame,
    target: DataFrame,
    key: Sequence[str],
    compare_cols: Sequence[str],
    **source_exprs: Column,
) -> DataFrame:
    """Join like `_align_by_key`, with a content hash in place of each side's values."""
    common_schema = _union_sides(source, target, compare_cols).schema

    def hash_rows(df: DataFrame, hash_col: str, **extra_exprs: Column) -> DataFrame:
        widened_cols = [
            column(name).cast(common_schema[name].dataType).alias(name)
            for name in compare_cols
            if name not in key
        ]
        projected_df = df.select(
            *columns(key),
            *widened_cols,
            *[expr.alias(name) for name, expr in extra_exprs.items()],
        )
        return projected_df.select(
            *columns(key),
            _content_hash(common_schema, compare_cols).alias(hash_col),
            *extra_exprs,
        )

    return hash_rows(source, "__source", **source_exprs).join(
        hash_rows(target, "__target"), list(key), "full"
    )


def _hashes_differ() -> Column:
    """Return whether the hashes differ, or null if either side lacks the key."""
    return col("__source") != col("__target")


def _align_for_keys(
    keys: DataFrame,
    key_bytes: int,
    source: DataFrame,
    target: DataFrame,
    compare_cols: Sequence[str],
    **source_exprs: Column,
) -> DataFrame:
    """Filter both sides to the given keys, then apply `_align_by_key`."""
    key_filter_df = broadcast_if_small(keys, key_bytes)
    filtered_dfs = (
        df.join(key_filter_df, keys.columns, "left_semi") for df in (source, target)
    )
    return _align_by_key(*filtered_dfs, keys.columns, compare_cols, **source_exprs)


def diff_rows(
    source: DataFrame,
    target: DataFrame,
    key: Sequence[str],
    compare_cols: Sequence[str],
    pending: Column | None = None,
) -> DataFrame:
    """Return one row per key whose data differs between source and target.

    `status` is 'source_only', 'target_only' or 'different' (detailed in `differing_columns`). `pending` is a
    predicate for source rows that the next sync will read; other differences will not resolve on their own.
    """
    is_pending = lit(False) if pending is None else pending
    aligned_df = _align_hashes_by_key(
        source, target, key, compare_cols, __pending=is_pending
    )
    status = when(_is_missing_from("target"), "source_only").when(
        _is_missing_from("source"), "target_only"
    )
    status_df = aligned_df.select(
        *columns(key),
        status.when(_hashes_differ(), "different").alias("__status"),
        "__pending",
    )
    mismatches = Checkpoint(status_df.filter(isnotnull("__status")))
    is_hash_mismatch = col("__status") == "different"
    keys_df = mismatches.rows.filter(is_hash_mismatch).select(*columns(key))
    differing_cols = array(
        *[when(_column_differs(name), name) for name in compare_cols]
    ).cast("array<string>")
    return (
        _align_for_keys(
            keys_df, mismatches.size, source, target, compare_cols, __pending=is_pending
        )
        .filter(_row_differs(compare_cols))
        .select(
            *columns(key), lit("different"), array_compact(differing_cols), "__pending"
        )
        .union(
            mismatches.rows.filter(~is_hash_mismatch).select(
                *columns(key), "__status", array(), "__pending"
            )
        )
        .toDF(*key, "status", "differing_columns", "pending")
        .fillna({"pending": False})
    )


def preview_sync(
    source: DataFrame,
    target: DataFrame,
    key: Sequence[str],
    compare_cols: Sequence[str],
    version: str,
    mark: Bound | None,
) -> DataFrame:
    """Dry-run an incremental sync with deletes, labeling each affected key as insert, update, same or delete."""
    pending_version = when(in_range(version, mark), column(version))
    aligned_df = _align_hashes_by_key(
        source, target, key, compare_cols, __version=pending_version
    )
    action = (
        when(_is_missing_from("source"), "delete")
        .when(_is_missing_from("target"), "insert")
        .when(_hashes_differ(), "update")
    )
    return aligned_df.filter(
        _is_missing_from("source") | col("__version").isNotNull()
    ).select(
        *columns(key),
        action.otherwise("same").alias("action"),
        col("__version").alias(version),
    )


def reconcile_ranges(
    source: DataFrame,
    target: DataFrame,
    key: str,
    compare_cols: Sequence[str],
    width: int,
) -> DataFrame:
    """Compare source and target row counts and contents for each range of `width` integer keys.

    Contents are compared by a 128-bit checksum, so only per-range aggregates are shuffled.
    The key must be unique on each side.
    """
    combined_df = _union_sides(source, target, [key, *compare_cols])
    key_value = column(key).cast("bigint")
    # Rows that are identical on both sides cancel out under XOR.
    checksums = [
        bit_xor(hash_columns(combined_df.schema, [key, *compare_cols], seed))
        for seed in (1, 2)
    ]
    return combined_df.groupBy(
        (key_value - pmod(key_value, lit(width))).alias("range_start")
    ).agg(
        count_if(_IN_SOURCE_COL).alias("source_rows"),
        count_if(~col(_IN_SOURCE_COL)).alias("target_rows"),
        ((checksums[0] == 0) & (checksums[1] == 0)).alias("is_equal"),
    )


def reconcile_columns(
    source: DataFrame,
    target: DataFrame,
    key: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Count mismatches per column among the `shared_rows`, and how many involve a null on each side.

    Mismatches concentrated in one column suggest a faulty conversion or exclusion rather than missed changes.
    """
    aligned_df = _align_hashes_by_key(source, target, key, compare_cols).filter(
        ~_is_missing_from("source") & ~_is_missing_from("target")
    )
    # Count all matching rows under a single null key.
    counts_df = aligned_df.groupBy(
        when(_hashes_differ(), struct(*columns(key))).alias("key")
    ).count()
    key_counts = Checkpoint(counts_df, shared=F.sum("count"))
    keys_df = key_counts.rows.filter(isnotnull("key")).select("key.*")
    mismatched_df = _align_for_keys(
        keys_df, key_counts.size, source, target, compare_cols
    )

    def build_metrics(name: str) -> Column:
        return struct(
            lit(name).alias("column_name"),
            lit(key_counts.measures["shared"] or 0).cast("bigint").alias("shared_rows"),
            count_if(_column_differs(name)).alias("differing_rows"),
            count_if(_column_differs(name) & column(name, "__source").isNull()).alias(
                "null_in_source"
            ),
            count_if(_column_differs(name) & column(name, "__target").isNull()).alias(
                "null_in_target"
            ),
        )

    return mismatched_df.agg(
        array(*map(build_metrics, compare_cols)).alias("tallies")
    ).select(inline("tallies"))


def find_feed_gaps(
    source: DataFrame,
    feed: DataFrame,
    key: Sequence[str],
    version: str,
    mark: Bound | None,
) -> DataFrame:
    """Return source rows above the watermark whose current version has not been delivered by the change feed.

    `delivered_version` is the key's latest version in the feed. `overtaken` is true if the feed already contains a
    later version for any key, meaning the change is more likely lost than delayed.
    """
    delivered_df = feed.groupBy(*columns(key)).agg(
        F.max(column(version)).alias("delivered_version")
    )
    feed_watermark = as_literal(high_water_mark(feed, version))
    return (
        source.filter(in_range(version, mark))
        .select(*columns([*key, version]))
        .join(delivered_df, list(key), "left")
        .filter(
            col("delivered_version").isNull()
            | (col("delivered_version") < column(version))
        )
        .withColumn("overtaken", coalesce(column(version) < feed_watermark, lit(False)))
    )


def diff_rows_without_key(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return distinct rows whose occurrence counts, `source_copies` and `target_copies`, differ."""
    combined_df = _union_sides(source, target, source.columns)
    hashed_df = combined_df.withColumn(
        "__hash", _content_hash(combined_df.schema, source.columns)
    )
    mismatches = Checkpoint(
        hashed_df.groupBy("__hash")
        .agg(
            count_if(_IN_SOURCE_COL).alias("source_copies"),
            count_if(~col(_IN_SOURCE_COL)).alias("target_copies"),
        )
        .filter(col("source_copies") != col("target_copies"))
    )
    # Salt by partition ID, since nothing else distinguishes duplicate rows.
    salted_df = hashed_df.withColumn("__task", spark_partition_id())
    mismatched_df = look_up(
        salted_df, mismatches.rows, ["__hash"], ["__task"], table_bytes=mismatches.size
    )
    return mismatched_df.select(
        *columns(source.columns), "source_copies", "target_copies"
    ).distinct()


def estimate_mismatch_rate(
    source: DataFrame,
    target: DataFrame,
    key: Sequence[str],
    compare_cols: Sequence[str],
    share: float,
    seed: int = 0,
) -> DataFrame:
    """Estimate the mismatch rate from a key sample, returning `sampled_ids`, `differing_ids` and `differing_share`.

    Keys are sampled by hash before any shuffle, so the sample is the same on both sides and across runs.
    """
    if not 0 < share <= 1:
        raise ValueError(f"The share to sample must lie in (0, 1], not {share}")
    key_hash = xxhash64(lit(seed), *[column(name).cast("string") for name in key])
    is_sampled = key_hash <= int(share * 2**64) - 2**63 - 1
    aligned_df = _align_by_key(
        source.filter(is_sampled), target.filter(is_sampled), key, compare_cols
    )
    counts_df = aligned_df.agg(
        count("*").alias("sampled_ids"),
        count_if(_row_differs(compare_cols)).alias("differing_ids"),
    )
    return counts_df.withColumn(
        "differing_share", try_divide("differing_ids", "sampled_ids")
    )
