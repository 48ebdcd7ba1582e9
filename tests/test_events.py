"""Tests for CDC feeds with delete events: version ties, late-arriving upserts, restarts and failure recovery."""

import pytest
from pyspark.sql.functions import col

from keepstep.streaming.events import apply_change_events
from tests.support import assert_rows_equal, fail_on_call, get_log_entries
from tests.test_streaming import (
    VERSIONED_OPTIONS,
    MicroBatchSource,
    fail_and_restart_stream,
)

ROW_SCHEMA = "id int, name string NOT NULL, rv int"
EVENT_SCHEMA = "id int, name string, rv int, gone boolean"


def write(key, version: int) -> tuple:
    return key, "written", version, None


def delete(key, version: int) -> tuple:
    return key, None, version, True


@pytest.fixture
def inbox(spark, tmp_path) -> MicroBatchSource:
    return MicroBatchSource(spark, tmp_path, EVENT_SCHEMA)


def start(event_source, target, control, **options):
    return apply_change_events(
        event_source.stream(),
        col("gone"),
        "feed",
        target,
        control,
        event_source.progress,
        **options
    )


DELETE_EVENTS = [
    delete(1, 7),
    delete(2, 7),
    delete(3, 7),
    delete(4, 5),
    delete(5, 1),
    delete(6, 7),
    delete(None, 9),
]
WRITE_EVENTS = [
    write(1, 6),
    write(2, 7),
    write(3, 8),
    write(4, 5),
    write(6, 6),
    write(7, 1),
    write(7, 1),
    write(None, 9),
]


@pytest.mark.parametrize(
    "batches",
    [
        [DELETE_EVENTS, WRITE_EVENTS],
        [WRITE_EVENTS, DELETE_EVENTS],
        [WRITE_EVENTS + DELETE_EVENTS],
    ],
)
def test_applies_latest_version_regardless_of_event_order_and_restarts(
    inbox, table, control, quarantine, batches
):
    target = table(
        ROW_SCHEMA,
        *[(key, "first", 5) for key in (1, 2, 3, 4)],
        (5, "first", None),
        **VERSIONED_OPTIONS
    )
    for batch in batches:
        inbox.deliver(*batch)
        start(inbox, target, control, quarantine=quarantine).awaitTermination()
    assert_rows_equal(
        target.read(), [(3, "written", 8), (4, "first", 5), (7, "written", 1)]
    )
    assert_rows_equal(
        quarantine.read(),
        [(*delete(None, 9), "id: null"), (*write(None, 9), "id: null")],
    )
    assert [code for code, _ in get_log_entries(control)] == [
        "Del Incr",
        "Merge",
    ] * len(batches)


def test_events_recorded_before_failure_are_applied_after_restart(
    inbox, table, control, monkeypatch, any_join_strategy
):
    target = table(ROW_SCHEMA, (1, "first", 1), (2, "first", 1), **VERSIONED_OPTIONS)
    inbox.deliver(delete(1, 2), write(2, 2))
    fail_on_call(monkeypatch, target, "apply", 1)
    fail_and_restart_stream(lambda: start(inbox, target, control))
    assert_rows_equal(target.read(), [(2, "written", 2)])
    assert get_log_entries(control) == [("Error", None), ("Del Incr", 1), ("Merge", 1)]
