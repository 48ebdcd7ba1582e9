"""Streaming jobs for change feeds that may contain duplicate, late or out-of-order rows."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.streaming import StreamingQuery

from keepstep.functions.columns import column, columns
from keepstep.functions.keys import has_null_key
from keepstep.functions.log_codes import MERGE
from keepstep.jobs.control import Control, LogEntry
from keepstep.jobs.merge import (
    get_merge_candidates,
    delete_missing_rows,
    merge_into,
    upsert_batch,
    get_key_and_version_columns,
)
from keepstep.jobs.screening import validate_rows
from keepstep.operators.changes import get_latest_per_key
from keepstep.operators.integrity import flag_orphans, missing_parents
from keepstep.operators.mapping import ColumnMapping, fill_default_and_computed_columns
from keepstep.operators.merge import if_newer, anti_join_keys
from keepstep.sources.base import Source, Target
from keepstep.sources.folder import FolderTable
from keepstep.sources.quarantine import Quarantine
from keepstep.spec import ForeignKey
from keepstep.streaming.batches import parse_batch_number, for_each_batch

IS_ORPHAN_COL = "is_orphan"


def sync_stream(
    changes: DataFrame,
    source_name: str,
    target: Target,
    control: Control,
    checkpoint: str,
    *,
    quarantine: Quarantine | None = None,
    sweep_against: Source | None = None,
    batches_per_sweep: int = 100,
    every: str | None = None,
) -> StreamingQuery:
    """Start upserting changes into a target with a key and a version column, keeping the highest version per key.

    Each batch is logged once as a Merge. The high-water mark is not advanced, as lower versions may still arrive.
    The stream contains no deletes; if `sweep_against` is set, keys missing from that source are deleted after
    every `batches_per_sweep` batches, counted across restarts.
    """

    def merge_batch(batch_df: DataFrame, batch_name: str) -> None:
        with control.run(source_name, target.name) as run:
            if run.state.stream_batch != batch_name:
                result = upsert_batch(
                    target,
                    batch_df,
                    only_newer=True,
                    quarantine=quarantine,
                    delivery=batch_name,
                )
                run.succeed(LogEntry(MERGE, result.merged), stream_batch=batch_name)
            elif not run.state.is_ok:
                # The batch was written and logged before the stream failed, so just clear the failure status.
                run.succeed()
        if (
            sweep_against is not None
            and parse_batch_number(batch_name) % batches_per_sweep == 0
        ):
            delete_missing_rows(sweep_against, target, control)

    return for_each_batch(changes, checkpoint, merge_batch, every)


def catch_up_with_deletes(
    changes: DataFrame,
    source: Source,
    target: Target,
    control: Control,
    checkpoint: str,
    **options,
) -> None:
    """Apply all available changes, then reconcile deletes again in case a late change reinserted a deleted key."""
    sync_stream(
        changes,
        source.name,
        target,
        control,
        checkpoint,
        sweep_against=source,
        **options,
    ).awaitTermination()
    delete_missing_rows(source, target, control)


def land_changes(
    changes: DataFrame,
    history: FolderTable,
    checkpoint: str,
    *,
    quarantine: Quarantine | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start appending changes to a history table, deduplicated by key and version.

    A duplicate is identical to the original row, so it belongs to the same partition. Deduplication therefore
    scans only the partitions a batch touches, regardless of how much history accumulates.
    """
    spec = history.spec()
    mapping = ColumnMapping(changes.schema, spec)
    dedup_spec = replace(spec, key=get_key_and_version_columns(mapping))

    def append_batch(batch_df: DataFrame, batch_name: str) -> None:
        validated = validate_rows(
            batch_df,
            mapping,
            dedup_spec.key,
            allow_repeats=True,
            quarantine=quarantine,
            delivery=batch_name,
        )
        incoming_df = fill_default_and_computed_columns(
            validated.rows.select(*mapping.values()), spec
        )
        existing_df = history.read()
        if spec.partition_by and history.files():
            partition_hash = xxhash64(*columns(spec.partition_by))
            # Collects only one hash per partition that the batch writes to.
            affected_hashes = [
                row[0]
                for row in incoming_df.select(partition_hash).distinct().collect()
            ]
            existing_df = existing_df.filter(partition_hash.isin(affected_hashes))
        deduped_df = get_latest_per_key(
            incoming_df, dedup_spec.key, spec.version, spec.loose_key
        )
        history.append(
            anti_join_keys(
                deduped_df,
                get_merge_candidates(
                    existing_df, incoming_df, dedup_spec, validated.count
                ),
                dedup_spec,
            )
        )

    return for_each_batch(changes, checkpoint, append_batch, every)


def monitor_orphans(
    changes: DataFrame,
    parent: Source,
    foreign_key: ForeignKey,
    tracking_table: Target,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start tracking keys whose latest change references a missing parent row.

    `tracking_table` must declare a key and a version, and contain the foreign key columns and `IS_ORPHAN_COL`.
    Resolved keys are retained so that a late, older change cannot flag them again. Partition the table by
    `IS_ORPHAN_COL` to store unresolved orphans separately.
    """
    spec = tracking_table.spec()
    mapping = ColumnMapping(changes.schema, spec)
    key_and_version_cols = get_key_and_version_columns(mapping)

    def check_batch(batch_df: DataFrame, _: str) -> None:
        valid_df = batch_df.select(*mapping.values()).filter(
            ~has_null_key(key_and_version_cols)
        )
        latest_df = get_latest_per_key(valid_df, spec.key, spec.version, spec.loose_key)
        with missing_parents(valid_df, parent.read(), foreign_key) as missing_keys:
            flagged_df = flag_orphans(
                latest_df, foreign_key, missing_keys, IS_ORPHAN_COL, keys_from=valid_df
            )
            merge_into(
                tracking_table,
                flagged_df,
                on_match=if_newer(spec.version),
                change_count=batch_df.count(),
                keys_from=valid_df,
            )

    return for_each_batch(changes, checkpoint, check_batch, every)


def get_unresolved_orphans(tracking_table: Target) -> DataFrame:
    """Return the tracked keys whose latest change is still flagged as an orphan."""
    return tracking_table.read().filter(column(IS_ORPHAN_COL)).drop(IS_ORPHAN_COL)
