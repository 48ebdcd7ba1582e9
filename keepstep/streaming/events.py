"""Sync a target from a change data capture (CDC) feed of upserts and deletes, without reading the source table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from keepstep.checkpoints import Checkpoint
from keepstep.folders import safe_folder_name
from keepstep.functions.columns import column, columns
from keepstep.functions.log_codes import DELETE_DROPPED, MERGE
from keepstep.jobs.control import Control, LogEntry
from keepstep.jobs.merge import (
    MergeResult,
    get_merge_candidates,
    merge_into,
    get_key_and_version_columns,
)
from keepstep.jobs.screening import ValidatedRows, validate_rows
from keepstep.operators.events import (
    IS_DELETE_COL,
    filter_applicable_events,
    get_latest_events,
)
from keepstep.operators.mapping import ColumnMapping
from keepstep.sources.base import Target
from keepstep.sources.folder import FolderTable
from keepstep.sources.quarantine import Quarantine
from keepstep.spec import TableSpec
from keepstep.streaming.batches import for_each_batch


def applied_events(control: Control, source_name: str, target: Target) -> FolderTable:
    """Return the table of each key's last applied event (key, version, delete flag), stored by the control table."""
    spec = target.spec()
    schema = StructType(
        [spec.stored_schema[name] for name in (*spec.key, spec.version)]
    ).add(IS_DELETE_COL, "boolean")
    path = f"{control.path}/applied_events/{safe_folder_name(target.name)}/{safe_folder_name(source_name)}"
    return FolderTable(target.spark, path).create(
        TableSpec(schema, spec.key, spec.version, loose_key=spec.loose_key)
    )


def apply_change_events(
    events: DataFrame,
    is_delete: Column,
    source_name: str,
    target: Target,
    control: Control,
    checkpoint: str,
    *,
    quarantine: Quarantine | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start applying upserts and deletes to a target with a key and a version column.

    Events matching `is_delete` are deletes and require only a key and version. The highest version per key wins,
    and deletes take precedence on ties. A stale upsert therefore never restores a deleted row, while a newer one
    does, regardless of arrival order or restarts. Each batch is logged once, as a Del Incr and a Merge. Events
    missing a key or version are quarantined, or fail the stream if no quarantine is configured.
    """
    get_key_and_version_columns(ColumnMapping(events.schema, target.spec()))
    applied_table = applied_events(control, source_name, target)

    def apply_batch(batch_df: DataFrame, batch_name: str) -> None:
        with control.run(source_name, target.name) as run:
            if run.state.stream_batch != batch_name:
                result = _apply_event_batch(
                    _screened(batch_df, target.spec(), quarantine, batch_name),
                    target,
                    applied_table,
                )
                run.succeed(
                    LogEntry(DELETE_DROPPED, result.deleted),
                    LogEntry(MERGE, result.merged),
                    stream_batch=batch_name,
                )
            elif not run.state.is_ok:
                run.succeed()

    flagged_df = events.withColumn(IS_DELETE_COL, coalesce(is_delete, lit(False)))
    return for_each_batch(flagged_df, checkpoint, apply_batch, every)


def _split_upserts_and_deletes(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split events into (upserts, deletes), dropping the delete flag."""
    return events.filter(~column(IS_DELETE_COL)).drop(IS_DELETE_COL), events.filter(
        column(IS_DELETE_COL)
    ).drop(IS_DELETE_COL)


def _screened(
    batch_df: DataFrame, spec: TableSpec, quarantine: Quarantine | None, batch_name: str
) -> ValidatedRows:
    """Return the valid events cast to the target's types. For deletes, only the key and version are validated."""
    upsert_mapping = ColumnMapping(batch_df.schema, spec)
    key_and_version_cols = get_key_and_version_columns(upsert_mapping)
    delete_mapping = ColumnMapping(
        StructType(
            [
                batch_df.schema[upsert_mapping.sources[name]]
                for name in key_and_version_cols
            ]
        ),
        spec,
    )
    validation_options = {"allow_repeats": True, "quarantine": quarantine}
    raw_upserts, raw_deletes = _split_upserts_and_deletes(batch_df)
    upserts = validate_rows(
        raw_upserts,
        upsert_mapping,
        key_and_version_cols,
        delivery=f"{batch_name}-writes",
        **validation_options,
    )
    deletes = validate_rows(
        raw_deletes,
        delete_mapping,
        key_and_version_cols,
        delivery=f"{batch_name}-deletes",
        **validation_options,
    )
    converted_df = upserts.rows.select(
        *upsert_mapping.values(), lit(False).alias(IS_DELETE_COL)
    ).unionByName(
        deletes.rows.select(*delete_mapping.values(), lit(True).alias(IS_DELETE_COL)),
        allowMissingColumns=True,
    )
    key_bounds = [*(upserts.key_span or ()), *(deletes.key_span or ())]
    key_span = (min(key_bounds), max(key_bounds)) if key_bounds else None
    return ValidatedRows(
        converted_df,
        upserts.count + deletes.count,
        upserts.set_aside + deletes.set_aside,
        key_span,
    )


def _apply_event_batch(
    events: ValidatedRows, target: Target, applied_table: FolderTable
) -> MergeResult:
    if not events.count:
        return MergeResult()
    target.finish_write()
    spec = target.spec()
    candidate_dfs = (
        get_merge_candidates(
            table.read(), events.rows, spec, events.count, events.key_span
        )
        for table in (target, applied_table)
    )
    with Checkpoint(
        filter_applicable_events(
            get_latest_events(events.rows, spec), *candidate_dfs, spec
        )
    ) as pending:
        merge_hints = {"change_count": pending.count, "key_span": events.key_span}
        # Record events first so no row is deleted without a tombstone. Recorded but unapplied events are retried.
        merge_into(
            applied_table,
            pending.rows.select(*columns(applied_table.spec().columns)),
            **merge_hints,
        )
        upserts, deletes = _split_upserts_and_deletes(pending.rows)
        return merge_into(target, upserts, dropped_keys=deletes, **merge_hints)
