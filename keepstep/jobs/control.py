"""The control table, which tracks the state of every copy, and the audit log.

    <folder>/journal/<target>/000000000007.json    a target's state and the log entries committed with it
    <folder>/table/                                imported rows and row counts, written in bulk by Spark

A copy only appends to its own target's journal. As a result, copies run concurrently without locking, a state
change and its log entries are committed atomically, and a row count refresh cannot overwrite a copy's progress.
"""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    from_json,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import StructType

from keepstep.folders import (
    Folder,
    Journal,
    escape_glob,
    safe_folder_name,
    snapshot_reader,
)
from keepstep.frames import empty_frame
from keepstep.functions.log_codes import ERROR
from keepstep.operators.changes import Mark
from keepstep.sources.folder import FolderTable
from keepstep.spec import TableSpec

logger = logging.getLogger(__name__)

IN_PROGRESS = "In Progress"

CONTROL_SCHEMA = """
    target_table string, use_incremental boolean, source_table string, last_copy_at timestamp_ntz,
    last_row_version bigint, is_ok boolean, message string,
    count_src bigint, count_trg bigint, last_count_at timestamp_ntz
"""
LOG_SCHEMA = """
    log_id bigint, logged_at timestamp_ntz, source_table string, target_table string,
    operation_code string, rows_affected bigint, message string
"""

_CONTROL_ROLES = {"key": "target_table", "defaults": {"use_incremental": "true"}}
_STATUS_COLUMNS = (
    "use_incremental",
    "source_table",
    "last_copy_at",
    "last_row_version",
    "is_ok",
    "message",
)
_COUNT_COLUMNS = ("count_src", "count_trg", "last_count_at")

_RECORD_SCHEMA = """
    number bigint,
    state struct<
        target_table: string, use_incremental: boolean, source_table: string, last_copy_at: timestamp_ntz,
        mark: struct<text: string, data_type: string>, is_ok: boolean, message: string>,
    log array<struct<
        log_id: bigint, logged_at: timestamp_ntz, source_table: string, operation_code: string,
        rows: bigint, batch_size: bigint, batches: bigint, message: string>>
"""


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class CopyState:
    """The copy state of one target table.

    Attributes:
        use_incremental: Set to False to force a full reload on every copy.
        source_table: The source the high-water mark belongs to, or the last source attempted if there is no mark.
        mark: The high-water mark: the highest version known to be in the target. The next copy resumes after it.
        stream_batch: The last micro-batch applied by a stream.
    """

    target_table: str
    use_incremental: bool = True
    source_table: str | None = None
    last_copy_at: datetime | None = None
    mark: Mark | None = None
    is_ok: bool | None = None
    message: str | None = None
    stream_batch: str | None = None

    def mark_for(self, source: str) -> Mark | None:
        """Return the high-water mark if it was saved for `source`. Versions are not comparable across sources."""
        return (
            self.mark if (self.source_table or "").lower() == source.lower() else None
        )

    def to_dict(self) -> dict:
        return {
            **asdict(self),
            "last_copy_at": self.last_copy_at and self.last_copy_at.isoformat(),
        }

    @classmethod
    def from_dict(cls, record: dict) -> CopyState:
        copied_at = record["last_copy_at"]
        mark = record["mark"]
        parsed_fields = {
            "last_copy_at": copied_at and datetime.fromisoformat(copied_at),
            "mark": mark and Mark(**mark),
        }
        return cls(**{**record, **parsed_fields})


@dataclass(frozen=True)
class LogEntry:
    """One step of a copy. With a `batch_size`, it expands to one log row per batch, with any partial batch last."""

    operation_code: str
    rows: int | None = None
    batch_size: int | None = None
    message: str | None = None

    @property
    def batches(self) -> int:
        return -(-self.rows // self.batch_size) if self.rows and self.batch_size else 1


class Control:
    """The control table and audit log stored under `path`. `clock` supplies their timestamps, in UTC."""

    def __init__(
        self, spark: SparkSession, path: str, clock: Callable[[], datetime] = utc_now
    ) -> None:
        self.spark = spark
        self.path = path
        self.clock = clock
        self._journals = Folder(spark, f"{path}/journal")
        self._opened_journals: dict[str, Journal] = {}
        self._bulk = FolderTable(spark, f"{path}/table")
        self._log_id_lock = threading.Lock()
        self._next_log_id = 0

    def adopt(self, parquet_path: str) -> Control:
        """Import an existing control table from Parquet with the columns of `CONTROL_SCHEMA`."""
        self._bulk.adopt(parquet_path, schema=CONTROL_SCHEMA, **_CONTROL_ROLES)
        return self

    def bulk_table(self) -> FolderTable:
        """Return the part of the control table that stores the row counts."""
        return self._bulk.create(TableSpec(CONTROL_SCHEMA, **_CONTROL_ROLES))

    def state(self, target: str) -> CopyState | None:
        """Return the target's latest persisted state, or None if it has none."""
        _, record = self._journal(target).latest()
        return (
            CopyState.from_dict(record["state"])
            if record
            else self._imported_state(target)
        )

    def register(self, target: str) -> CopyState:
        """Return the target's state, creating it if it does not exist."""
        return self.state(target) or self.save(CopyState(target))

    def update(self, target: str, **updates) -> CopyState:
        """Manually update a target's state, for example with `use_incremental=False` or `mark=None`."""
        return self.save(replace(self.state(target) or CopyState(target), **updates))

    def save(
        self,
        state: CopyState,
        entries: Sequence[LogEntry] = (),
        source: str | None = None,
    ) -> CopyState:
        """Persist a state together with the log entries of a copy from `source`."""
        journal = self._journal(state.target_table)
        sequence_number, _ = journal.latest()
        common_fields = {"logged_at": self.clock().isoformat(), "source_table": source}
        log_records = [
            {
                "log_id": self._take_log_ids(entry.batches),
                **common_fields,
                **asdict(entry),
                "batches": entry.batches,
            }
            for entry in entries
        ]
        journal.add(
            {
                "number": sequence_number + 1,
                "state": state.to_dict(),
                "log": log_records,
            },
            after=sequence_number,
        )
        return state

    @contextmanager
    def run(self, source: str, target: str) -> Iterator[Run]:
        """Track a job run on a target. On an exception, save and log the failure, then re-raise."""
        run = Run(self, source, self.register(target))
        try:
            yield run
        except Exception as error:
            reason = str(error).strip() or type(error).__name__
            logger.warning("The copy from %s to %s failed: %s", source, target, reason)
            # A save can be persisted and still raise, so reload the state in case the in-memory copy is stale.
            run.state = self.state(target)
            run.save(LogEntry(ERROR, message=reason), is_ok=False, message=reason)
            raise

    def marks(self) -> DataFrame:
        """Return the `target_table`, `text` and `data_type` of every high-water mark saved by a job."""
        return (
            self._latest_states()
            .filter("mark IS NOT NULL")
            .select("target_table", "mark.*")
        )

    def table(self) -> DataFrame:
        """Return the current control table. `last_row_version` is populated only for integer high-water marks."""
        bulk_df = self.bulk_table().read()
        if not self._journals.exists():
            return bulk_df
        is_integer = col("mark.data_type").isin("tinyint", "smallint", "int", "bigint")
        latest_states_df = (
            self._latest_states()
            .withColumn(
                "last_row_version", when(is_integer, col("mark.text").cast("bigint"))
            )
            .select("target_table", struct(*_STATUS_COLUMNS).alias("recent"))
        )
        return (
            bulk_df.join(latest_states_df, "target_table", "full")
            .withColumn("status", coalesce("recent", struct(*_STATUS_COLUMNS)))
            .select("target_table", "status.*", *_COUNT_COLUMNS)
        )

    def log(self) -> DataFrame:
        """Return the current audit log. `log_id` increases in write order but is not contiguous."""
        entries_df = self._records().select("state.target_table", inline("log"))
        batches_df = entries_df.withColumn(
            "batch", explode(sequence(lit(0), col("batches") - 1))
        )
        remaining_rows = col("rows") - col("batch") * coalesce("batch_size", lit(0))
        return batches_df.select(
            (col("log_id") + col("batch")).alias("log_id"),
            "logged_at",
            "source_table",
            "target_table",
            "operation_code",
            least(remaining_rows, col("batch_size")).alias("rows_affected"),
            "message",
        )

    def _journal(self, target: str) -> Journal:
        if target not in self._opened_journals:
            self._opened_journals[target] = Journal(
                self.spark, f"{self._journals.path}/{safe_folder_name(target)}"
            )
        return self._opened_journals[target]

    def _take_log_ids(self, count: int) -> int:
        with self._log_id_lock:
            first_id = max(self._next_log_id, time.time_ns())
            self._next_log_id = first_id + count
            return first_id

    def _imported_state(self, target: str) -> CopyState | None:
        if not self._bulk.exists() or not self._bulk.files():
            return None
        row = self._bulk.read().filter(col("target_table") == target).first()
        if row is None:
            return None
        mark = None if row.last_row_version is None else Mark(str(row.last_row_version))
        return CopyState(
            target,
            row.use_incremental,
            row.source_table,
            row.last_copy_at,
            mark,
            row.is_ok,
            row.message,
        )

    def _records(self, only_latest: bool = False) -> DataFrame:
        schema = StructType.fromDDL(_RECORD_SCHEMA)
        if not self._journals.exists():
            return empty_frame(self.spark, schema)
        # Read as text, because Spark's JSON reader fails on an empty array when filters on it are pushed down.
        lines_df = snapshot_reader(self.spark).text(
            escape_glob(self._journals.path), recursiveFileLookup=True
        )
        if only_latest and (
            latest_files := {
                file.rpartition("/")[0]: file for file in sorted(lines_df.inputFiles())
            }
        ):
            lines_df = self.spark.read.text(
                [escape_glob(unquote(file)) for file in latest_files.values()]
            )
        return lines_df.select(
            inline(array(from_json("value", schema, {"mode": "FAILFAST"})))
        )

    def _latest_states(self) -> DataFrame:
        return self._records(only_latest=True).select("state.*")


class Run:
    """A handle for reading and updating a target's state during one job run."""

    def __init__(self, control: Control, source: str, state: CopyState) -> None:
        self._control = control
        self._source = source
        self.state = state

    @property
    def mark(self) -> Mark | None:
        return self.state.mark_for(self._source)

    def save(self, *entries: LogEntry, **updates) -> None:
        """Atomically update the state and append the log entries."""
        if "mark" in updates or self.state.mark is None:
            updates["source_table"] = self._source
        new_state = replace(self.state, last_copy_at=self._control.clock(), **updates)
        self.state = self._control.save(new_state, entries, self._source)

    def succeed(self, *entries: LogEntry, **updates) -> None:
        self.save(*entries, is_ok=True, message=None, **updates)

    def withdraw_mark(self) -> None:
        """Clear the high-water mark before a write that could invalidate it."""
        if self.state.mark is not None:
            self.save(mark=None, is_ok=False, message=IN_PROGRESS)
