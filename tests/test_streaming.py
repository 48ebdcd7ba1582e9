"""Tests for streaming jobs with out-of-order input and mid-batch failures."""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from keepstep import ForeignKey
from keepstep.folders import Folder, Journal
from keepstep.jobs.control import LOG_SCHEMA
from keepstep.sources import FolderTable
from keepstep.streaming import activity, changes
from keepstep.streaming.batches import read_file_stream
from tests.support import (
    assert_rows_equal,
    fail_on_call,
    create_df,
    get_log_entries,
    source,
)

FEED_SCHEMA = "id int, user int, rv int"
VERSIONED_OPTIONS = {"key": "id", "version": "rv"}


class MicroBatchSource:
    """A file stream source where each `deliver` call produces one micro-batch."""

    def __init__(self, spark, base_dir, schema: str = FEED_SCHEMA) -> None:
        self._spark = spark
        self._path = str(base_dir / "inbox")
        self._schema = schema
        self.progress = str(base_dir / "progress")

    def deliver(self, *rows: tuple) -> None:
        create_df(self._spark, self._schema, *rows).coalesce(1).write.mode(
            "append"
        ).parquet(self._path)

    def stream(self):
        return read_file_stream(
            self._spark, self._path, self._schema, files_per_batch=1
        )


def fail_and_restart_stream(start_query) -> None:
    with pytest.raises(StreamingQueryException, match="link lost"):
        start_query().awaitTermination()
    start_query().awaitTermination()


@pytest.mark.parametrize("after_logging", [False, True])
def test_replayed_batch_is_idempotent_and_logged_once(
    spark, table, control, quarantine, tmp_path, monkeypatch, after_logging
):
    batch_source = MicroBatchSource(spark, tmp_path)
    target = table(FEED_SCHEMA, (1, 0, 5), (2, 0, None), **VERSIONED_OPTIONS)
    batch_source.deliver((1, 7, 7), (2, 1, 1), (None, 2, 2))
    batch_source.deliver((1, 6, 6), (2, 1, 1), (3, None, 3))
    control.register(target.name)
    fail_on_call(monkeypatch, control, "save", 1, after_logging)
    fail_and_restart_stream(
        lambda: changes.sync_stream(
            batch_source.stream(),
            "feed",
            target,
            control,
            batch_source.progress,
            quarantine=quarantine,
        )
    )
    assert_rows_equal(target.read(), [(1, 7, 7), (2, 1, 1), (3, None, 3)])
    assert_rows_equal(quarantine.read(), [(None, 2, 2, "id: null")])
    assert [code for code, _ in get_log_entries(control)].count("Merge") == 2
    assert control.state(target.name).is_ok


def test_stream_recovers_when_last_batch_is_replayed(
    spark, table, control, tmp_path, monkeypatch
):
    batch_source = MicroBatchSource(spark, tmp_path)
    target = table(FEED_SCHEMA, **VERSIONED_OPTIONS)
    batch_source.deliver((1, 1, 1))
    control.register(target.name)
    fail_on_call(monkeypatch, control, "save", 1, after=True)
    fail_and_restart_stream(
        lambda: changes.sync_stream(
            batch_source.stream(), "feed", target, control, batch_source.progress
        )
    )
    assert control.state(target.name).is_ok
    assert get_log_entries(control) == [("Merge", 1), ("Error", None)]


def test_new_stream_is_not_treated_as_replay(spark, table, control, tmp_path):
    target = table(FEED_SCHEMA, **VERSIONED_OPTIONS)
    for stream_number in (1, 2):
        batch_source = MicroBatchSource(spark, tmp_path / str(stream_number))
        batch_source.deliver((stream_number, 0, stream_number))
        changes.sync_stream(
            batch_source.stream(), "feed", target, control, batch_source.progress
        ).awaitTermination()
    assert_rows_equal(target.read(), [(1, 0, 1), (2, 0, 2)])


def test_catch_up_removes_deleted_key_reinserted_by_late_change(
    spark, table, control, tmp_path
):
    batch_source = MicroBatchSource(spark, tmp_path)
    target = table(FEED_SCHEMA, (1, 0, 1), (2, 0, 2), **VERSIONED_OPTIONS)
    for row in ((1, 3, 3), (1, 5, 5), (2, 4, 4)):
        batch_source.deliver(row)
    source_keys = source(spark, "id int", (1,), (9,))
    changes.catch_up_with_deletes(
        batch_source.stream(),
        source_keys,
        target,
        control,
        batch_source.progress,
        batches_per_sweep=2,
    )
    assert_rows_equal(target.read(), [(1, 5, 5)])
    assert get_log_entries(control) == [
        ("Merge", 1),
        ("Merge", 1),
        ("Del Incr", 1),
        ("Merge", 1),
        ("Del Incr", 1),
    ]


def test_stream_propagates_deletes_when_restarted_after_every_batch(
    spark, table, control, tmp_path
):
    batch_source = MicroBatchSource(spark, tmp_path)
    target = table(FEED_SCHEMA, (1, 0, 1), (2, 0, 2), **VERSIONED_OPTIONS)
    delete_options = {
        "sweep_against": source(spark, "id int", (1,)),
        "batches_per_sweep": 2,
    }
    for version in (3, 4):
        batch_source.deliver((1, 0, version))
        changes.sync_stream(
            batch_source.stream(),
            "feed",
            target,
            control,
            batch_source.progress,
            **delete_options,
        ).awaitTermination()
    assert_rows_equal(target.read(), [(1, 0, 4)])


def test_long_running_stream_does_not_list_journal_files_per_batch(
    spark, table, control, tmp_path, monkeypatch
):
    batch_source = MicroBatchSource(spark, tmp_path)
    target = table(FEED_SCHEMA, **VERSIONED_OPTIONS)
    for batch_id in range(50):
        control.update(target.name, stream_batch=f"earlier-{batch_id}")
    for version in (1, 2):
        batch_source.deliver((1, 0, version))
    fail_on_call(monkeypatch, Folder, "last_name", 1)
    changes.sync_stream(
        batch_source.stream(), "feed", target, control, batch_source.progress
    ).awaitTermination()
    assert_rows_equal(target.read(), [(1, 0, 2)])
    assert len(control.marks().inputFiles()) == 1


def test_journal_detects_other_writers_after_old_records_expire(spark, tmp_path):
    reader = Journal(spark, str(tmp_path))
    writer = Journal(spark, str(tmp_path))
    for sequence_number in range(5):
        writer.add({"n": sequence_number}, after=sequence_number)
        if sequence_number < 2:
            assert reader.latest() == (sequence_number + 1, {"n": sequence_number})
    for expired_file in sorted(tmp_path.glob("0*.json"))[:-1]:
        expired_file.unlink()
    assert reader.latest() == (5, {"n": 4})


def test_each_version_is_appended_once_despite_late_duplicates(
    spark, table, tmp_path, monkeypatch
):
    schema = "id int, rv int, day date"
    batch_source = MicroBatchSource(spark, tmp_path, schema)
    history = table(schema, partition_by="day", **VERSIONED_OPTIONS)
    first_row = (1, 1, date(2020, 1, 1))
    second_row = (1, 2, date(2024, 1, 1))
    late_row = (2, 0, date(2019, 1, 1))
    batch_source.deliver(first_row, first_row, second_row)
    batch_source.deliver(first_row, late_row)
    fail_on_call(monkeypatch, history, "append", 1, after=True)
    fail_and_restart_stream(
        lambda: changes.land_changes(
            batch_source.stream(), history, batch_source.progress
        )
    )
    assert_rows_equal(history.read(), [first_row, second_row, late_row])
    assert history.superseded_files() == []


def test_only_latest_version_per_key_sets_or_clears_orphan_flag(spark, table, tmp_path):
    batch_source = MicroBatchSource(spark, tmp_path)
    orphan_status = table(f"{FEED_SCHEMA}, is_orphan boolean", **VERSIONED_OPTIONS)
    batch_source.deliver((1, 99, 5), (2, 7, 5), (3, 99, 5), (4, 7, 5), (None, 99, 5))
    batch_source.deliver((1, 7, 4), (2, 99, 4), (3, None, 6), (4, 98, 6))
    users = source(spark, "id int", (7,))
    foreign_key = ForeignKey("sender", "mails", "user", "users", "id")
    changes.monitor_orphans(
        batch_source.stream(), users, foreign_key, orphan_status, batch_source.progress
    ).awaitTermination()
    assert_rows_equal(
        changes.get_unresolved_orphans(orphan_status), [(1, 99, 5), (4, 98, 6)]
    )


@pytest.mark.parametrize(
    ("track", "spec", "expected"),
    [
        (
            activity.track_status,
            activity.status_spec,
            [("[t]", 3, datetime(2024, 1, 1, 5, 3), "ok", 1, 10_007)],
        ),
        (
            activity.track_activity,
            activity.activity_spec,
            [(None, datetime(2024, 1, 1, 5), 3, 1, 10_007, 0)],
        ),
    ],
)
def test_totals_include_late_rows_without_double_counting(
    spark, tmp_path, monkeypatch, track, spec, expected
):
    def make_log_entry(log_id: int, code: str, row_count: int | None) -> tuple:
        return (
            log_id,
            datetime(2024, 1, 1, 5, log_id),
            "no name",
            "[T]",
            code,
            row_count,
            None,
        )

    batch_source = MicroBatchSource(spark, tmp_path, LOG_SCHEMA)
    totals = FolderTable(spark, str(tmp_path / "totals")).create(spec())
    batch_source.deliver(
        make_log_entry(2, "Merge", 10_000), make_log_entry(3, "Merge", 7)
    )
    batch_source.deliver(make_log_entry(1, "Error", None))
    fail_on_call(monkeypatch, totals, "apply", 2, after=True)
    fail_and_restart_stream(
        lambda: track(batch_source.stream(), totals, batch_source.progress)
    )
    assert_rows_equal(totals.read().drop(activity.LAST_BATCH_COL), expected)
