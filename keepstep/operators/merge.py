"""Merge changes into a table in two steps.

The first step computes the *edits*: the complete, final rows to insert or update, and the keys to delete.
It reads only the target's key and the columns that a change does not overwrite. The second step applies the
edits, and needs only their keys to identify the unchanged rows. Change detection therefore does not shuffle
the target's payload, and a target can rewrite only the locations affected by the edits.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, bitwise_not, coalesce, col, explode, lit, when
from pyspark.sql.types import ArrayType

from keepstep.functions.bitmaps import (
    bitmap_bit_mask,
    is_integer_key,
    bitmap_to_keys,
    bitmap_word_index,
)
from keepstep.functions.columns import all_of, column, columns
from keepstep.functions.keys import (
    to_comparable,
    hash_columns,
    join_key_columns,
    has_null_key,
    null_safe_equals,
)
from keepstep.operators.joins import broadcast_if_small
from keepstep.operators.mapping import fill_default_and_computed_columns, default_value
from keepstep.spec import TableSpec

ACTION_COL = "__action"
INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"

# Storage location of the target row, for targets that expose one. Passed through to the edits; null for inserts.
LOCATION_COL = "__location"

_OLD, _NEW, _STORED = "__old", "__new", "__stored"


def old(name: str) -> Column:
    """Reference a column of the existing target row in an `OnMatch` rule."""
    return column(name, _OLD)


def new(name: str) -> Column:
    """Reference a column of the incoming change in an `OnMatch` rule."""
    return column(name, _NEW)


@dataclass(frozen=True)
class OnMatch:
    """Update rule for a change whose key matches a target row, like the `WHEN MATCHED` clause of a SQL `MERGE`.

    By default, every supplied column except key and identity columns is overwritten, even with null.

    Attributes:
        condition: The row is updated only if this is true.
        assign: Per-column expressions that override the default assignment.
    """

    condition: Column | None = None
    assign: Mapping[str, Column] = field(default_factory=dict)


def insert_only() -> OnMatch:
    """Never update an existing row."""
    return OnMatch(lit(False))


def if_newer(version_col: str) -> OnMatch:
    """Update only rows whose version is null or lower, so late and duplicate changes are ignored."""
    return OnMatch(old(version_col).isNull() | (old(version_col) < new(version_col)))


def get_updatable_columns(spec: TableSpec, source_cols: Sequence[str]) -> list[str]:
    """Return the columns in `source_cols` that an update overwrites."""
    return [
        name
        for name in spec.writable
        if name in source_cols and name not in spec.key and name not in spec.identity
    ]


def if_different(spec: TableSpec, source_cols: Sequence[str]) -> OnMatch:
    """Update only rows where at least one of `source_cols` would change."""
    schema = spec.stored_schema
    update_cols = get_updatable_columns(spec, source_cols)
    old_values, new_values = (
        [to_comparable(side(name), schema[name].dataType) for name in update_cols]
        for side in (old, new)
    )
    return OnMatch(~null_safe_equals(old_values, new_values))


def _key_join_condition(spec: TableSpec) -> Column:
    if not spec.key:
        raise ValueError("Rows can only be matched in a table that has a key")
    old_keys, new_keys = (
        join_key_columns(spec.stored_schema, spec.key, spec.loose_key, side)
        for side in (_OLD, _NEW)
    )
    if spec.nullable_key:
        return null_safe_equals(old_keys, new_keys)
    return all_of(old_key == new_key for old_key, new_key in zip(old_keys, new_keys))


def _get_location_columns(target_df: DataFrame) -> list[str]:
    return [LOCATION_COL] if LOCATION_COL in target_df.columns else []


def compute_upsert_edits(
    target_df: DataFrame,
    changes: DataFrame,
    spec: TableSpec,
    on_match: OnMatch = OnMatch(),
) -> DataFrame:
    """Return the rows to insert or update for `changes`, with the target's columns and `ACTION_COL`.

    `changes` must have one row per key and a subset of the target's columns, with matching names and types.
    """
    is_matched = old(_STORED).isNotNull()
    assignments = {
        **{name: new(name) for name in get_updatable_columns(spec, changes.columns)},
        **on_match.assign,
    }

    def build_merged_column(name: str) -> Column:
        if name in assignments and name not in on_match.assign:
            return new(name)
        insert_value = (
            new(name) if name in changes.columns else default_value(spec, name)
        )
        return (
            when(is_matched, assignments.get(name, old(name)))
            .otherwise(insert_value)
            .alias(name)
        )

    joined = changes.alias(_NEW).join(
        target_df.withColumn(_STORED, lit(True)).alias(_OLD),
        _key_join_condition(spec),
        "left",
    )
    if not assignments:
        joined = joined.filter(~is_matched)
    elif on_match.condition is not None:
        joined = joined.filter(~is_matched | on_match.condition)
    edits = joined.select(
        *[
            build_merged_column(name)
            for name in spec.columns
            if name not in spec.computed
        ],
        when(is_matched, UPDATED).otherwise(INSERTED).alias(ACTION_COL),
        *map(old, _get_location_columns(target_df)),
    )
    return fill_default_and_computed_columns(
        edits, spec, carry=[ACTION_COL, *_get_location_columns(target_df)]
    )


def anti_join_keys(df: DataFrame, keys: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the rows whose key is not in `keys`. Only the key columns of `keys` are read."""
    return df.alias(_OLD).join(
        keys.select(*columns(spec.key)).alias(_NEW),
        _key_join_condition(spec),
        "left_anti",
    )


def bitmap_anti_join(left_df: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of `left_df` whose integer `key` is not in `right_df`, by comparing key bitmaps.

    Other columns of `left_df` are passed through and should have low cardinality.
    """
    passthrough_cols = columns(name for name in left_df.columns if name != key)
    word_index = bitmap_word_index(column(key))
    bits = bit_or(bitmap_bit_mask(column(key)))
    left_bitmaps = left_df.groupBy(word_index.alias("__word"), *passthrough_cols).agg(
        bits.alias("__bits")
    )
    right_bitmaps = right_df.groupBy(word_index.alias("__live_word")).agg(
        bits.alias("__live_bits")
    )
    unmatched_bits = col("__bits").bitwiseAND(
        bitwise_not(coalesce("__live_bits", lit(0)))
    )
    unmatched_keys = bitmap_to_keys(col("__word"), unmatched_bits).cast(
        ArrayType(left_df.schema[key].dataType)
    )
    return (
        left_bitmaps.join(
            right_bitmaps, col("__word").eqNullSafe(col("__live_word")), "left"
        )
        .filter(unmatched_bits != 0)
        .select(explode(unmatched_keys).alias(key), *passthrough_cols)
    )


def compute_delete_edits(
    target_df: DataFrame, source_keys: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the target keys missing from `source_keys`, marked as deleted in `ACTION_COL`."""
    target_keys = target_df.select(
        *columns(spec.key), *_get_location_columns(target_df)
    )
    if not spec.nullable_key:
        target_keys = target_keys.filter(~has_null_key(spec.key))
    if is_integer_key(spec.schema, spec.key):
        deleted_keys = bitmap_anti_join(target_keys, source_keys, spec.key[0])
    else:
        deleted_keys = anti_join_keys(target_keys, source_keys, spec)
    return deleted_keys.withColumn(ACTION_COL, lit(DELETED))


def compute_explicit_delete_edits(
    target_df: DataFrame, deleted_keys: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the target keys found in `deleted_keys`, marked as deleted in `ACTION_COL`."""
    target_keys = target_df.select(
        *columns(spec.key), *_get_location_columns(target_df)
    )
    return semi_join_keys(target_keys, deleted_keys, spec).withColumn(
        ACTION_COL, lit(DELETED)
    )


def find_changed_keys(
    target_df: DataFrame, source_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the keys of new or changed rows in `source_df`. Only keys and row hashes are shuffled."""
    row_hash = hash_columns(
        spec.stored_schema, get_updatable_columns(spec, source_df.columns)
    ).alias("__content")
    target_hashes, source_hashes = (
        df.select(*columns(spec.key), row_hash) for df in (target_df, source_df)
    )
    is_unchanged = _key_join_condition(spec) & (old("__content") == new("__content"))
    # Force a sort-merge join: Spark estimates size from compressed files and would broadcast a whole table's hashes.
    return (
        source_hashes.alias(_NEW)
        .join(target_hashes.hint("merge").alias(_OLD), is_unchanged, "left_anti")
        .drop("__content")
    )


def get_unchanged_rows(
    target_df: DataFrame,
    edits: DataFrame,
    spec: TableSpec,
    key_bytes: int | None = None,
) -> DataFrame:
    """Return the target rows that the edits neither update nor delete.

    If `key_bytes` is small, the updated and deleted keys are broadcast, which avoids a shuffle and preserves row order.
    """
    affected_keys = edits.filter(column(ACTION_COL) != INSERTED).select(
        *columns(spec.key)
    )
    return anti_join_keys(
        target_df, broadcast_if_small(affected_keys, key_bytes), spec
    ).select(*columns(spec.columns))


def get_upserted_rows(edits: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the inserted and updated rows from `edits`, in the target schema."""
    return edits.filter(column(ACTION_COL) != DELETED).select(*columns(spec.columns))


def apply_edits(
    target_df: DataFrame,
    edits: DataFrame,
    spec: TableSpec,
    key_bytes: int | None = None,
) -> DataFrame:
    """Return the target rows with the edits applied."""
    return get_unchanged_rows(target_df, edits, spec, key_bytes).union(
        get_upserted_rows(edits, spec)
    )


def upsert(
    target_df: DataFrame,
    changes: DataFrame,
    spec: TableSpec,
    on_match: OnMatch = OnMatch(),
) -> DataFrame:
    """Return the target rows with `changes` upserted. The caller is responsible for writing the result."""
    return apply_edits(
        target_df, compute_upsert_edits(target_df, changes, spec, on_match), spec
    )


def semi_join_keys(df: DataFrame, keys: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the rows whose key is in `keys`. Given a replica and its source, this propagates source deletes."""
    return df.alias(_OLD).join(
        keys.select(*columns(spec.key)).alias(_NEW),
        _key_join_condition(spec),
        "left_semi",
    )
