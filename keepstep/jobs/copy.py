"""Copy a table using the cheapest mode that its key, version column and saved state allow."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import timedelta
from enum import StrEnum
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, when

from keepstep.checkpoints import Checkpoint
from keepstep.errors import ColumnMismatch, TableNotFound
from keepstep.frames import union_all
from keepstep.functions import log_codes
from keepstep.functions.columns import column, columns, to_name_tuple
from keepstep.functions.text import is_nested
from keepstep.jobs.control import IN_PROGRESS, Control, CopyState, LogEntry, Run
from keepstep.jobs.merge import MergeResult, merge_into, read_source_keys
from keepstep.jobs.screening import ValidatedRows, validate_rows
from keepstep.operators.batches import compute_batch_boundaries
from keepstep.operators.changes import Bound, Mark, get_changes_since, high_water_mark
from keepstep.operators.joins import broadcast_if_small
from keepstep.operators.mapping import ColumnMapping
from keepstep.operators.merge import (
    OnMatch,
    find_changed_keys,
    if_different,
    semi_join_keys,
)
from keepstep.sources.base import RAW_RECORD_COL, Source, Target
from keepstep.sources.quarantine import Quarantine
from keepstep.spec import TableSpec

logger = logging.getLogger(__name__)

_REDACTED_RECORD = "withheld, because it may hold excluded columns"


class Mode(StrEnum):
    """The strategy used to copy a table."""

    SIMPLE = "SIMPLE"
    """Overwrite all rows without sorting. Requires no key and no shuffle."""

    BATCH = "BATCH"
    """Overwrite all rows in ascending key order, so later merges touch fewer files."""

    INCREMENTAL = "INCREMENTAL"
    """Upsert the rows written since the saved high-water mark."""

    REPAIR = "REPAIR"
    """Compare all rows and reconcile differences, preserving target-only columns. Never selected automatically."""


@dataclass(frozen=True)
class CopyOptions:
    """Options for a table copy.

    Attributes:
        exclude: Columns that are neither read nor written, matched case-insensitively by full name.
        delete: Propagate source deletes to the target during an incremental copy.
        mode: Override automatic mode selection. An explicitly requested merge can use a composite key.
        quarantine: Destination for rows that are invalid for the target. Without one, such rows fail the copy.
        lookback: How far before the high-water mark to re-read, to catch late-arriving versions.
        savepoints: Ascending versions at which an incremental copy saves its progress.
        rows_per_savepoint: Number of changed rows between savepoints. Each savepoint requires a separate merge.
        batch_size: Rows per audit log row, by default 200,000 for a load and 10,000 for a merge. In BATCH mode
            it also limits the rows per file, or per transaction for a relational target.
        skip_unchanged: Skip updates that would leave the target row unchanged.
        keep_edits: Return the rows that a merge inserted, updated and deleted.
    """

    exclude: Sequence[str] = ()
    delete: bool = False
    mode: Mode | None = None
    quarantine: Quarantine | None = None
    lookback: timedelta | int | None = None
    savepoints: Sequence[Bound] = ()
    rows_per_savepoint: int | None = None
    batch_size: int | None = None
    skip_unchanged: bool = False
    keep_edits: bool = False


@dataclass(frozen=True)
class CopyResult:
    """The outcome of a copy. All rows of a full load count as inserted."""

    mode: Mode
    mark: Mark | None
    inserted: int = 0
    updated: int = 0
    deleted: int = 0
    set_aside: int = 0
    edits: DataFrame | None = None

    @property
    def copied(self) -> int:
        return self.inserted + self.updated

    def __str__(self) -> str:
        counts = f"{self.inserted} inserted, {self.updated} updated, {self.deleted} deleted, {self.set_aside} set aside"
        return f"{self.mode}: {counts}"


def copy_table(
    source: Source, target: Target, control: Control, **options
) -> CopyResult:
    """Sync `target` with `source` and record the outcome in `control`.

    The mode is INCREMENTAL if the source has a single-column key and a version column, and the target has a
    high-water mark for this source and incremental copying enabled. Otherwise it is BATCH if there is a
    single-column key, and SIMPLE if not. Columns are matched by name using the current schemas. `options` are
    the fields of `CopyOptions`.

    A copy that would corrupt the target is rejected before any row is written. Every failure is saved, logged
    and re-raised, and a rerun resumes from the saved state.
    """
    copy_options = CopyOptions(**options)
    with control.run(source.name, target.name) as run:
        result = _TableCopy(source, target, run, copy_options).execute()
    logger.info("Copied %s to %s in mode %s", source.name, target.name, result)
    return result


def get_next_copy_mode(
    source: Source, target: Target, control: Control, **options
) -> Mode:
    """Return the mode that `copy_table` would use now. Reads only schemas and state, and writes nothing."""
    run = Run(
        control, source.name, control.state(target.name) or CopyState(target.name)
    )
    return _TableCopy(source, target, run, CopyOptions(**options)).mode()


def copy_full(
    source: Source, target: Target, control: Control, **options
) -> CopyResult:
    """Overwrite the target with all source rows, including duplicates."""
    return copy_table(source, target, control, mode=Mode.SIMPLE, **options)


def copy_batched(
    source: Source, target: Target, control: Control, **options
) -> CopyResult:
    """Overwrite the target with all rows of a keyed source, batched in ascending key order."""
    return copy_table(source, target, control, mode=Mode.BATCH, **options)


def copy_incremental(
    source: Source, target: Target, control: Control, **options
) -> CopyResult:
    """Upsert the rows written since the saved high-water mark, or all rows if there is none."""
    return copy_table(source, target, control, mode=Mode.INCREMENTAL, **options)


def repair_table(
    source: Source, target: Target, control: Control, **options
) -> CopyResult:
    """Reconcile the target with the source regardless of the high-water mark, writing only rows that differ."""
    return copy_table(source, target, control, mode=Mode.REPAIR, **options)


class _TableCopy:
    """A single copy attempt. The constructor validates that both tables exist and have compatible schemas."""

    def __init__(
        self, source: Source, target: Target, run: Run, options: CopyOptions
    ) -> None:
        self._source = source
        self._target = target
        self._run = run
        self._options = options
        target_spec = target.spec()
        source_spec = source.spec()
        if not isinstance(target, Target):
            raise TableNotFound(f"{target.name} is not a table that can be written to")
        self._excluded = {name.lower() for name in to_name_tuple(options.exclude)}
        self._mapping = self._match_columns(source_spec, target_spec)
        is_key_comparable = not any(
            is_nested(source_spec.schema[name].dataType) for name in source_spec.key
        )
        merge_key = (
            self._mapping.target_names(source_spec.key) if is_key_comparable else None
        )
        # Rows are matched on the source key. Without one, they must still be unique on the target key.
        self._spec = replace(target_spec, key=merge_key or ())
        self._unique = merge_key or self._mapping.target_names(target_spec.key) or []
        self._version = source_spec.version

    def _match_columns(
        self, source_spec: TableSpec, target_spec: TableSpec
    ) -> ColumnMapping:
        excluded_keys = sorted(
            {name.lower() for name in (*source_spec.key, *target_spec.key)}
            & self._excluded
        )
        if excluded_keys:
            raise ColumnMismatch(
                f"Key columns cannot be excluded: {', '.join(excluded_keys)}"
            )
        mapping = ColumnMapping(source_spec.stored_schema, target_spec, self._excluded)
        if mapping.unfilled() and not self._target.has_own_defaults:
            raise ColumnMismatch(
                f"Required columns would stay empty: {', '.join(mapping.unfilled())}"
            )
        return mapping

    def mode(self) -> Mode:
        mode = Mode(self._options.mode or self._cheapest_mode())
        if mode != Mode.SIMPLE and not self._spec.key:
            raise ColumnMismatch(
                f"A copy in {mode} mode needs a source key that the target has too"
            )
        if mode == Mode.INCREMENTAL and not self._version:
            raise ColumnMismatch(
                f"A copy in {mode} mode needs a version column in the source"
            )
        return mode

    def execute(self) -> CopyResult:
        mode = self.mode()
        if mode == Mode.INCREMENTAL:
            return self._merge_changes()
        return self._repair() if mode == Mode.REPAIR else self._reload(mode)

    def _cheapest_mode(self) -> Mode:
        if len(self._spec.key) != 1:
            return Mode.SIMPLE
        can_resume = (
            self._version and self._run.state.use_incremental and self._run.mark
        )
        return Mode.INCREMENTAL if can_resume else Mode.BATCH

    def _take_mark(self, floor: Mark | None = None) -> Mark | None:
        """Capture the new high-water mark before any rows are read, so concurrent writes fall above it."""
        return (
            self._source.high_water_mark(self._version, floor)
            if self._version
            else None
        )

    def _reload(self, mode: Mode) -> CopyResult:
        new_mark = self._take_mark()
        is_batched = mode == Mode.BATCH
        batch_size = (
            (self._options.batch_size or log_codes.LOAD_BATCH_ROWS)
            if is_batched
            else None
        )
        logged_counts: list[int] = []

        def log_batch(row_count: int) -> None:
            self._run.save(LogEntry(log_codes.INSERT, row_count))
            logged_counts.append(row_count)

        with self._screened(self._source.read()) as validated:
            self._run.save(
                LogEntry(log_codes.TRUNCATE), is_ok=False, message=IN_PROGRESS
            )
            rows_written = self._target.load(
                validated.rows.select(*self._mapping.values()),
                order_by=self._spec.key if is_batched else (),
                before_publish=self._run.withdraw_mark,
                batch_size=batch_size,
                after_batch=log_batch,
            )
        self._run.succeed(
            *(
                []
                if logged_counts
                else [LogEntry(log_codes.INSERT, rows_written, batch_size)]
            ),
            mark=new_mark,
        )
        return CopyResult(
            mode, new_mark, inserted=rows_written, set_aside=validated.set_aside
        )

    def _merge_changes(self) -> CopyResult:
        options = self._options
        version_col = self._version
        saved_mark = self._run.mark
        new_mark = self._take_mark(floor=saved_mark)
        start_version = (
            saved_mark.literal() - lit(options.lookback)
            if saved_mark and options.lookback
            else saved_mark
        )
        pending_df = self._source.read_changes(version_col, start_version, new_mark)
        merge_results: list[MergeResult] = []
        with self._screened(pending_df, required=[version_col]) as validated:
            for lower_bound, upper_bound in pairwise(
                [None, *self._savepoints(validated), None]
            ):
                range_df = get_changes_since(
                    validated.rows, version_col, lower_bound, upper_bound
                )
                range_mark = (
                    new_mark
                    if upper_bound is None
                    else high_water_mark(range_df, version_col, floor=self._run.mark)
                )
                changes_df = range_df.select(*self._mapping.values())
                should_delete = options.delete and not merge_results
                merge_results.append(
                    self._merge(
                        changes_df,
                        should_delete,
                        range_mark,
                        change_count=validated.count,
                        key_span=validated.key_span,
                    )
                )
        return self._finish(Mode.INCREMENTAL, merge_results, validated)

    def _repair(self) -> CopyResult:
        self._target.finish_write()
        new_mark = self._take_mark()
        with self._screened(self._source.read()) as validated:
            source_df = validated.rows.select(*self._mapping.values())
            with Checkpoint(
                find_changed_keys(self._target.read(), source_df, self._spec)
            ) as changed_keys:
                changes_df = semi_join_keys(
                    source_df,
                    broadcast_if_small(changed_keys.rows, changed_keys.size),
                    self._spec,
                )
                merge_result = self._merge(
                    changes_df,
                    delete=True,
                    reached=new_mark,
                    change_count=changed_keys.count,
                    keys_from=changed_keys.rows,
                )
        return self._finish(Mode.REPAIR, [merge_result], validated)

    @contextmanager
    def _screened(
        self, df: DataFrame, required: Sequence[str] = ()
    ) -> Iterator[ValidatedRows]:
        """Yield the rows that pass validation. A source that must be read only once is checkpointed first."""
        selected_cols = {*self._mapping.sources.values(), *required, RAW_RECORD_COL}
        if self._options.quarantine is not None:
            # The quarantine stores all non-excluded columns; without one, only the copied columns are read.
            selected_cols |= {
                name for name in df.columns if name.lower() not in self._excluded
            }
        df = df.select(*columns(name for name in df.columns if name in selected_cols))
        if self._excluded and RAW_RECORD_COL in df.columns:
            df = df.withColumn(
                RAW_RECORD_COL,
                when(column(RAW_RECORD_COL).isNotNull(), _REDACTED_RECORD),
            )
        validation_options = {
            "required": required,
            "quarantine": self._options.quarantine,
        }
        if self._source.read_once:
            with Checkpoint(df) as checkpoint:
                yield validate_rows(
                    checkpoint.rows, self._mapping, self._unique, **validation_options
                )
        else:
            yield validate_rows(df, self._mapping, self._unique, **validation_options)

    def _savepoints(self, validated: ValidatedRows) -> Sequence[Bound]:
        rows_per_savepoint = self._options.rows_per_savepoint
        if rows_per_savepoint and validated.count > rows_per_savepoint:
            return compute_batch_boundaries(
                validated.rows, self._version, rows_per_savepoint
            )
        return self._options.savepoints

    def _live_keys(self, changes_df: DataFrame) -> DataFrame:
        keys_df = read_source_keys(self._source, self._spec)
        # If a row is deleted after its change was read, defer the delete to the next copy so no key gets two edits.
        return (
            keys_df.unionByName(changes_df.select(*columns(keys_df.columns)))
            if self._source.read_once
            else keys_df
        )

    def _merge(
        self, changes_df: DataFrame, delete: bool, reached: Mark | None, **merge_hints
    ) -> MergeResult:
        """Merge one version range, then save its high-water mark. After a crash in between, the range is replayed.

        `merge_hints` are the `merge_into` arguments that describe the number of changes and their keys.
        """
        merge_result = merge_into(
            self._target,
            changes_df,
            key=self._spec.key,
            live_keys=self._live_keys(changes_df) if delete else None,
            on_match=(
                if_different(self._spec, changes_df.columns)
                if self._options.skip_unchanged
                else OnMatch()
            ),
            keep_edits=self._options.keep_edits,
            **merge_hints,
        )
        entries = (
            [LogEntry(log_codes.DELETE_DROPPED, merge_result.deleted)] if delete else []
        )
        if merge_result.merged:
            batch_size = self._options.batch_size or log_codes.MERGE_BATCH_ROWS
            entries.append(LogEntry(log_codes.MERGE, merge_result.merged, batch_size))
        self._run.save(*entries, mark=reached)
        return merge_result

    def _finish(
        self, mode: Mode, merge_results: Sequence[MergeResult], validated: ValidatedRows
    ) -> CopyResult:
        result = CopyResult(
            mode,
            self._run.mark,
            inserted=sum(merge_result.inserted for merge_result in merge_results),
            updated=sum(merge_result.updated for merge_result in merge_results),
            deleted=sum(merge_result.deleted for merge_result in merge_results),
            set_aside=validated.set_aside,
            edits=(
                union_all(merge_result.edits for merge_result in merge_results)
                if self._options.keep_edits
                else None
            ),
        )
        self._run.succeed(*([] if result.copied else [LogEntry(log_codes.MERGE, 0)]))
        return result
