"""CDC events: upserts and deletes that have a key and a version, and may arrive out of order.

For a given key, the highest version takes precedence. Ties are resolved in favor of deletes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct

from keepstep.functions.columns import all_of, column, columns
from keepstep.functions.keys import join_key_columns
from keepstep.operators.changes import get_latest_per_key
from keepstep.spec import TableSpec

IS_DELETE_COL = "__is_delete"

_PRECEDENCE = "__precedence"
_EVENT = "__event"
_STORED = "__stored"
_APPLIED = "__applied"


def _precedence(spec: TableSpec, alias: str | None = None) -> Column:
    return struct(
        column(spec.version, alias).alias("version"),
        column(IS_DELETE_COL, alias).alias("is_delete"),
    )


def get_latest_events(events_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the highest-precedence event per key. `IS_DELETE_COL` distinguishes deletes from upserts."""
    with_precedence_df = events_df.withColumn(_PRECEDENCE, _precedence(spec))
    return get_latest_per_key(
        with_precedence_df, spec.key, _PRECEDENCE, spec.loose_key
    ).drop(_PRECEDENCE)


def filter_applicable_events(
    latest_events_df: DataFrame,
    target_df: DataFrame,
    applied_df: DataFrame,
    spec: TableSpec,
) -> DataFrame:
    """Return events that are newer than their target row and not superseded by an already applied event.

    `applied_df` holds the key, version and `IS_DELETE_COL` of the last event applied per key. This stops late events
    from reinserting deleted rows, and lets a delete remove a row of the same version only if an event wrote it,
    not if it was part of the target's initial data. Keys must be unique in all three DataFrames.
    """

    def build_join_condition(other_alias: str) -> Column:
        key_cols_by_side = (
            join_key_columns(spec.stored_schema, spec.key, spec.loose_key, alias)
            for alias in (_EVENT, other_alias)
        )
        return all_of(left == right for left, right in zip(*key_cols_by_side))

    event_version, stored_version, applied_version = (
        column(spec.version, alias) for alias in (_EVENT, _STORED, _APPLIED)
    )
    is_not_superseded = applied_version.isNull() | (
        _precedence(spec, _EVENT) >= _precedence(spec, _APPLIED)
    )
    is_same_version_delete = (
        column(IS_DELETE_COL, _EVENT)
        & (stored_version == event_version)
        & (applied_version == event_version)
    )
    return (
        latest_events_df.alias(_EVENT)
        .join(
            target_df.select(*columns([*spec.key, spec.version])).alias(_STORED),
            build_join_condition(_STORED),
            "left",
        )
        .join(applied_df.alias(_APPLIED), build_join_condition(_APPLIED), "left")
        .filter(
            is_not_superseded
            & (
                stored_version.isNull()
                | (stored_version < event_version)
                | is_same_version_delete
            )
        )
        .select(f"{_EVENT}.*")
    )
