"""Validation of source rows before any are written."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, coalesce, col, expr, lit, when

from keepstep.errors import BadRows
from keepstep.functions.bitmaps import (
    bitmap_bit_mask,
    is_integer_key,
    bitmap_word_index,
)
from keepstep.functions.columns import column
from keepstep.functions.keys import hash_columns, join_key_columns
from keepstep.operators.mapping import ColumnMapping
from keepstep.sources.base import RAW_RECORD_COL
from keepstep.sources.quarantine import REJECT_REASON_COL, Quarantine


@dataclass(frozen=True)
class ValidatedRows:
    """The rows that passed validation, still in the source schema.

    Attributes:
        count: The number of valid rows, or None if no checks applied.
        set_aside: The number of quarantined rows.
        key_span: The minimum and maximum key of the valid rows, if the first key column is an integer.
    """

    rows: DataFrame
    count: int | None
    set_aside: int = 0
    key_span: tuple[int, int] | None = None


def _reason(
    df: DataFrame, mapping: ColumnMapping, required: Sequence[str]
) -> Column | None:
    checks = [
        when(column(name).isNull(), f"{name}: null") for name in required
    ] + mapping.problems()
    if RAW_RECORD_COL in df.columns:
        checks.insert(0, when(col(RAW_RECORD_COL).isNotNull(), "unreadable record"))
    return coalesce(*checks) if checks else None


def _build_duplicate_check(
    mapping: ColumnMapping, key_cols: Sequence[str], allow_repeats: bool
) -> tuple[list[Column], Column]:
    """Return the grouping columns for converted rows and an aggregate that flags groups with a key conflict."""
    schema = mapping.target.stored_schema
    key = join_key_columns(schema, key_cols, mapping.target.loose_key)
    if not key:
        return [], lit(False)
    if allow_repeats:
        row_hash = hash_columns(schema, list(mapping.sources))
        return key, F.min(row_hash) != F.max(row_hash)
    if is_integer_key(schema, key_cols):
        return [bitmap_word_index(key[0])], F.count("*") > bit_count(
            bit_or(bitmap_bit_mask(key[0]))
        )
    return key, F.count("*") > 1


def validate_rows(
    df: DataFrame,
    mapping: ColumnMapping,
    key_cols: Sequence[str] = (),
    *,
    required: Sequence[str] = (),
    allow_repeats: bool = False,
    quarantine: Quarantine | None = None,
    delivery: str | None = None,
) -> ValidatedRows:
    """Validate rows against the target in a single pass over the relevant columns.

    A row is invalid if it is malformed, has a value that fails conversion, or has a null in a key or
    `required` column. Invalid rows are quarantined; without a quarantine, they raise `BadRows`.

    Args:
        key_cols: Target columns that form a unique key. Violations raise `BadRows`, even with a quarantine.
        required: Additional source columns that must not be null.
        allow_repeats: Allow duplicate keys if the rows are identical in every copied column.
        delivery: The batch ID, which prevents a replay from quarantining the same rows twice.
    """
    reject_reason = _reason(
        df, mapping, [*(mapping.sources[name] for name in key_cols), *required]
    )
    if reject_reason is None:
        return ValidatedRows(df, None)
    converted_df = df.select(*mapping.values(), reject_reason.alias(REJECT_REASON_COL))
    group_cols, has_conflict = _build_duplicate_check(mapping, key_cols, allow_repeats)
    key = (
        column(key_cols[0])
        if is_integer_key(mapping.target.schema, key_cols[:1])
        else lit(None).cast("bigint")
    )
    group_stats_df = converted_df.groupBy(REJECT_REASON_COL, *group_cols).agg(
        F.count("*").alias("__rows"),
        has_conflict.alias("__clash"),
        F.min(key).alias("__low"),
        F.max(key).alias("__high"),
    )
    agg_exprs = [
        "sum(__rows) AS total",
        "max(__clash) AS clashes",
        "min(__low) AS low",
        "max(__high) AS high",
    ]
    # Safe to collect: there is one row per reject reason, and only a few reasons per column.
    summary = (
        group_stats_df.groupBy(REJECT_REASON_COL).agg(*map(expr, agg_exprs)).collect()
    )
    valid_stats = next((row for row in summary if row[REJECT_REASON_COL] is None), None)
    reject_counts = {
        row[REJECT_REASON_COL]: row.total
        for row in summary
        if row[REJECT_REASON_COL] is not None
    }
    if valid_stats and valid_stats.clashes:
        raise BadRows(
            f"{'Different' if allow_repeats else 'Several'} rows have the same {' and '.join(key_cols)}"
        )
    if reject_counts and quarantine is None:
        raise BadRows(
            "Rows do not fit the target: "
            + ", ".join(
                f"{reason} ({reject_counts[reason]})"
                for reason in sorted(reject_counts)
            )
        )
    if reject_counts:
        quarantine.add(
            df.filter(reject_reason.isNotNull()).withColumn(
                REJECT_REASON_COL, reject_reason
            ),
            delivery,
        )
        df = df.filter(reject_reason.isNull())
    key_span = (
        (valid_stats.low, valid_stats.high)
        if valid_stats and valid_stats.low is not None
        else None
    )
    return ValidatedRows(
        df,
        valid_stats.total if valid_stats else 0,
        sum(reject_counts.values()),
        key_span,
    )
