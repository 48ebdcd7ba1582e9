"""Merge upserts and deletes into a target table."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    broadcast,
    col,
    collect_set,
    count_if,
    lit,
    when,
    xxhash64,
)

from keepstep.checkpoints import Checkpoint
from keepstep.errors import ColumnMismatch
from keepstep.functions.columns import column, columns
from keepstep.functions.keys import join_key_columns
from keepstep.functions.log_codes import DELETE_DROPPED
from keepstep.functions.sizes import estimate_row_bytes
from keepstep.jobs.control import Control, LogEntry
from keepstep.jobs.screening import validate_rows
from keepstep.operators.changes import get_latest_per_key
from keepstep.operators.joins import BROADCAST_LIMIT_BYTES
from keepstep.operators.mapping import ColumnMapping, require_types
from keepstep.operators.merge import (
    ACTION_COL,
    DELETED,
    INSERTED,
    LOCATION_COL,
    UPDATED,
    OnMatch,
    compute_delete_edits,
    if_newer,
    compute_explicit_delete_edits,
    compute_upsert_edits,
)
from keepstep.sources.base import RAW_RECORD_COL, Edits, Source, Target
from keepstep.sources.quarantine import Quarantine
from keepstep.spec import TableSpec

# Maximum number of changed keys whose hashes are broadcast, at 16 bytes per row.
BROADCAST_KEY_LIMIT = BROADCAST_LIMIT_BYTES // 16


@dataclass(frozen=True)
class MergeResult:
    """Row counts by merge action. `edits` holds the affected rows if `keep_edits` was set."""

    inserted: int = 0
    updated: int = 0
    deleted: int = 0
    edits: DataFrame | None = None

    @property
    def merged(self) -> int:
        return self.inserted + self.updated


def get_merge_candidates(
    target_df: DataFrame,
    changes_df: DataFrame,
    spec: TableSpec,
    change_count: int | None = None,
    key_span: tuple[int, int] | None = None,
) -> DataFrame:
    """Return the target rows that could match a change.

    Files outside the changed key range are skipped. For a small change set, a broadcast semi join also
    filters out unmatched rows before any shuffle.
    """
    if key_span:
        target_df = target_df.filter(column(spec.key[0]).between(*key_span))
    if change_count is None or change_count > BROADCAST_KEY_LIMIT:
        return target_df
    key_hash = xxhash64(*join_key_columns(spec.stored_schema, spec.key, spec.loose_key))
    changed_hashes_df = broadcast(changes_df.select(key_hash.alias("__changed")))
    return target_df.join(changed_hashes_df, key_hash == col("__changed"), "left_semi")


def merge_into(
    target: Target,
    changes_df: DataFrame | None = None,
    *,
    key: Sequence[str] | None = None,
    live_keys: DataFrame | None = None,
    dropped_keys: DataFrame | None = None,
    on_match: OnMatch = OnMatch(),
    change_count: int | None = None,
    key_span: tuple[int, int] | None = None,
    keys_from: DataFrame | None = None,
    keep_edits: bool = False,
) -> MergeResult:
    """Update, insert and delete target rows in a single write. The write is skipped if nothing changes.

    Args:
        changes_df: One row per key, with a subset of the target's columns using the same names and types.
        key: The merge key columns. Defaults to the target's key.
        live_keys: All keys present in the source. Target rows with any other key are deleted.
        dropped_keys: Keys to delete, in place of `live_keys`. They count as changes for the three hints below.
        on_match: How a change is applied to the matching target row.
        change_count: A known upper bound on the number of changes. A small value enables a cheaper plan.
        key_span: Known lower and upper bounds of the first key column in the changes.
        keys_from: A cheaper DataFrame of at most `change_count` rows that contains every changed key.
        keep_edits: Retain the edits in the shared folder and return them, for auditing or downstream jobs.
    """
    spec = target.spec() if key is None else replace(target.spec(), key=key)
    target.finish_write()
    target_df = target.read_located()
    has_changes = changes_df is not None and change_count != 0
    if has_changes:
        require_types(changes_df, spec)
        update_candidates_df = get_merge_candidates(
            target_df,
            changes_df if keys_from is None else keys_from,
            spec,
            change_count,
            key_span,
        )
        edits_df = compute_upsert_edits(
            update_candidates_df, changes_df, spec, on_match
        )
    else:
        edits_df = target_df.limit(0).withColumn(ACTION_COL, lit(UPDATED))
    if live_keys is not None:
        edits_df = edits_df.unionByName(
            compute_delete_edits(target_df, live_keys, spec), allowMissingColumns=True
        )
    elif dropped_keys is not None and change_count != 0:
        delete_candidates_df = get_merge_candidates(
            target_df, dropped_keys, spec, change_count, key_span
        )
        edits_df = edits_df.unionByName(
            compute_explicit_delete_edits(delete_candidates_df, dropped_keys, spec),
            allowMissingColumns=True,
        )
    elif not has_changes:
        return MergeResult(edits=edits_df.drop(LOCATION_COL) if keep_edits else None)
    return _write_edits(
        target,
        edits_df,
        spec,
        [] if changes_df is None else changes_df.columns,
        keep_edits,
    )


def _write_edits(
    target: Target,
    edits_df: DataFrame,
    spec: TableSpec,
    supplied_cols: Sequence[str],
    keep_edits: bool,
) -> MergeResult:
    action = column(ACTION_COL)
    checkpoint = Checkpoint(
        edits_df,
        # Safe to collect: bounded by the number of target files, which Spark already lists for every scan.
        locations=collect_set(LOCATION_COL),
        key_bytes=F.sum(
            when(
                action != INSERTED,
                estimate_row_bytes(edits_df.schema[name] for name in spec.key),
            ).otherwise(0)
        ),
        **{name: count_if(action == name) for name in (INSERTED, UPDATED, DELETED)},
    )
    metrics = checkpoint.measures
    try:
        if checkpoint.count:
            edits = Edits(
                checkpoint.rows,
                spec,
                supplied_cols,
                metrics["locations"],
                checkpoint.count,
                metrics["key_bytes"],
            )
            target.apply(edits)
    finally:
        if not keep_edits:
            checkpoint.discard()
    retained_edits_df = checkpoint.rows.drop(LOCATION_COL) if keep_edits else None
    return MergeResult(
        metrics[INSERTED], metrics[UPDATED], metrics[DELETED], retained_edits_df
    )


def read_source_keys(source: Source, spec: TableSpec) -> DataFrame:
    """Read all source keys, cast to the target types in `spec`. No other columns are read."""
    source_df = source.read()
    keys_df = source_df.select(*columns(spec.key))
    key_exprs = ColumnMapping(keys_df.schema, spec).values()
    if RAW_RECORD_COL in source_df.columns:
        # Fail on malformed records: they may contain a key whose target row must not be deleted.
        source_df = source_df.filter(
            assert_true(
                col(RAW_RECORD_COL).isNull(), f"{source.name} has unreadable keys"
            ).isNull()
        )
    return source_df.select(*key_exprs)


def upsert_batch(
    target: Target,
    batch_df: DataFrame,
    *,
    only_newer: bool = False,
    quarantine: Quarantine | None = None,
    delivery: str | None = None,
) -> MergeResult:
    """Upsert raw change records, which may include duplicates and multiple versions per key.

    The target must declare a key and a version column. The latest version of each key is applied; with
    `only_newer`, only if the target row is older. Conflicting rows with the same key and version raise `BadRows`.
    Rows with a missing key or version also raise it, unless a quarantine is provided.
    """
    spec = target.spec()
    mapping = ColumnMapping(batch_df.schema, spec)
    validated = validate_rows(
        batch_df,
        mapping,
        get_key_and_version_columns(mapping),
        allow_repeats=True,
        quarantine=quarantine,
        delivery=delivery,
    )
    changes_df = validated.rows.select(*mapping.values())
    return merge_into(
        target,
        get_latest_per_key(changes_df, spec.key, spec.version, spec.loose_key),
        on_match=if_newer(spec.version) if only_newer else OnMatch(),
        change_count=validated.count,
        key_span=validated.key_span,
        keys_from=changes_df,
    )


def get_key_and_version_columns(mapping: ColumnMapping) -> list[str]:
    """Return the target's key and version columns, all of which the change feed must supply."""
    spec = mapping.target
    required_cols = [*spec.key, spec.version]
    if not spec.key or not mapping.sources.keys() >= set(required_cols):
        raise ColumnMismatch(
            "The target must declare a key and a version column, and the changes must supply them"
        )
    return required_cols


def delete_missing_rows(source: Source, target: Target, control: Control) -> int:
    """Delete target rows whose keys no longer exist in the source, and return the number deleted."""
    with control.run(source.name, target.name) as run:
        merge_result = merge_into(
            target, live_keys=read_source_keys(source, target.spec())
        )
        run.save(LogEntry(DELETE_DROPPED, merge_result.deleted))
        return merge_result.deleted
