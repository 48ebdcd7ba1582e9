"""Tests for single-table copies: mode selection, merge behavior, validation and failure recovery."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import input_file_name

from keepstep import (
    BadRows,
    ColumnMismatch,
    Mark,
    Mode,
    TableNotFound,
    copy_incremental,
    copy_table,
    repair_table,
)
from keepstep.sources import FileSource, FolderTable, TextExport
from keepstep.spec import TableSpec
from tests.conftest import NOW
from tests.support import (
    InjectedFailure,
    assert_rows_equal,
    fail_on_call,
    create_df,
    get_log_entries,
    source,
)

SOURCE_SCHEMA = "id int, seq int, name string, rv bigint"
TARGET_SCHEMA = "id int, seq int, name string, note string"
VERSIONED_OPTIONS = {"key": "id", "version": "rv"}
INITIAL_ROWS = [(1, 101, "a", "x"), (2, 102, "b", "y"), (3, 103, "c", "z")]
CHANGED_ROWS = [
    (1, 101, "z", 10),
    (2, 999, None, 11),
    (4, 104, "d", 12),
    (5, 105, "e", 9),
]
MERGED_ROWS = [
    (1, 101, "a", "x"),
    (2, 102, None, "y"),
    (3, 103, "c", "z"),
    (4, 104, "d", "new"),
]
RELOADED_ROWS = [(key, seq, name, "new") for key, seq, name, _ in CHANGED_ROWS]


@pytest.fixture
def target(table, control):
    """Return a target table whose watermark is at version 10."""
    control.update("copy", source_table="ORIGIN", mark=Mark("10"), is_ok=True)
    return table(
        TARGET_SCHEMA,
        *INITIAL_ROWS,
        key="id",
        identity="seq",
        defaults={"note": "'new'"}
    )


@pytest.fixture
def origin(spark):
    return source(spark, SOURCE_SCHEMA, *CHANGED_ROWS, **VERSIONED_OPTIONS)


@pytest.mark.parametrize(
    ("roles", "state", "mode"),
    [
        (VERSIONED_OPTIONS, {}, Mode.INCREMENTAL),
        (VERSIONED_OPTIONS, {"mark": None}, Mode.BATCH),
        (VERSIONED_OPTIONS, {"use_incremental": False}, Mode.BATCH),
        (VERSIONED_OPTIONS, {"source_table": "another"}, Mode.BATCH),
        ({"key": "id"}, {}, Mode.BATCH),
        ({"key": ["id", "seq"], "version": "rv"}, {}, Mode.SIMPLE),
        ({}, {}, Mode.SIMPLE),
    ],
)
def test_selects_mode_from_key_version_and_state(
    spark, target, control, roles, state, mode
):
    state_before = control.update("copy", **state)
    assert (
        copy_table(
            source(spark, SOURCE_SCHEMA, *CHANGED_ROWS, **roles), target, control
        ).mode
        == mode
    )
    assert_rows_equal(
        target.read(), MERGED_ROWS if mode == Mode.INCREMENTAL else RELOADED_ROWS
    )
    state_after = control.state("copy")
    assert (
        state_after.is_ok,
        state_after.message,
        state_after.source_table,
        state_after.last_copy_at,
    ) == (True, None, "origin", NOW)
    assert state_after.mark == (Mark("12") if "version" in roles else None)
    assert state_after.use_incremental == state_before.use_incremental


def test_deletes_are_logged_before_merge_and_rerun_is_idempotent(
    origin, target, control
):
    result = copy_table(origin, target, control, delete=True)
    assert (result.inserted, result.updated, result.deleted) == (1, 1, 1)
    assert_rows_equal(target.read(), [row for row in MERGED_ROWS if row[0] != 3])
    files = target.files()
    copy_table(origin, target, control, delete=True)
    assert target.files() == files
    assert get_log_entries(control) == [
        ("Del Incr", 1),
        ("Merge", 2),
        ("Del Incr", 0),
        ("Merge", 0),
    ]


def test_merge_never_decreases_watermark(spark, target, control):
    assert copy_table(
        source(spark, SOURCE_SCHEMA, (1, 1, "old", 3), **VERSIONED_OPTIONS),
        target,
        control,
    ).mark == Mark("10")


@pytest.mark.parametrize(("size", "counts"), [(3, [3, 1]), (2, [2, 2]), (9, [4])])
def test_batch_load_logs_each_batch_and_writes_same_rows_for_any_batch_size(
    origin, target, control, size, counts
):
    copy_table(origin, target, control, mode=Mode.BATCH, batch_size=size)
    assert get_log_entries(control) == [
        ("Truncate", None),
        *[("Insert", count) for count in counts],
    ]
    assert_rows_equal(target.read(), RELOADED_ROWS)


def test_batch_load_writes_ascending_key_ranges(spark, table, control, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    target = table("id int")
    copy_table(
        source(spark, "id int", *[(n * 37 % 101 - 50,) for n in range(101)], key="id"),
        target,
        control,
    )
    assert len(target.files()) > 1
    written_keys = [
        key
        for file in target.files()
        for key in pq.read_table(file.removeprefix("file:"))["id"].to_pylist()
    ]
    assert written_keys == list(range(-50, 51))


def test_empty_source_truncates_target_and_clears_watermark(spark, target, control):
    assert (
        copy_table(
            source(spark, SOURCE_SCHEMA, **VERSIONED_OPTIONS),
            target,
            control,
            mode=Mode.BATCH,
        ).mark
        is None
    )
    assert_rows_equal(target.read(), [])
    assert get_log_entries(control) == [("Truncate", None), ("Insert", 0)]


@pytest.mark.parametrize("mode", [None, Mode.BATCH])
@pytest.mark.parametrize(
    ("schema", "rows", "roles", "exclude", "error"),
    [
        ("other string", [("a",)], {}, [], ColumnMismatch),
        (SOURCE_SCHEMA, CHANGED_ROWS, VERSIONED_OPTIONS, ["ID"], ColumnMismatch),
        (
            "id int, seq array<int>, rv bigint",
            [(1, [1], 11)],
            VERSIONED_OPTIONS,
            [],
            ColumnMismatch,
        ),
        (
            "id int, seq string, rv bigint",
            [(1, "many", 11)],
            VERSIONED_OPTIONS,
            [],
            BadRows,
        ),
        (
            SOURCE_SCHEMA,
            [*CHANGED_ROWS, (None, 1, "n", 13)],
            VERSIONED_OPTIONS,
            [],
            BadRows,
        ),
        (
            SOURCE_SCHEMA,
            [*CHANGED_ROWS, (4, 1, "twice", 13)],
            VERSIONED_OPTIONS,
            [],
            BadRows,
        ),
        (
            "id string, rv bigint",
            [("7", 11), ("07", 12)],
            VERSIONED_OPTIONS,
            [],
            BadRows,
        ),
    ],
)
def test_invalid_copy_is_rejected_and_logged(
    spark, target, control, mode, schema, rows, roles, exclude, error
):
    files = target.files()
    with pytest.raises(error) as exc_info:
        copy_table(
            source(spark, schema, *rows, **roles),
            target,
            control,
            exclude=exclude,
            mode=mode,
        )
    state = control.state("copy")
    assert (state.is_ok, state.mark, state.message) == (
        False,
        Mark("10"),
        str(exc_info.value),
    )
    assert target.files() == files
    assert get_log_entries(control) == [("Error", None)]


def test_missing_source_or_target_raises_table_not_found(
    spark, origin, target, control, tmp_path
):
    with pytest.raises(TableNotFound):
        copy_table(FileSource(spark, str(tmp_path / "nowhere")), target, control)
    with pytest.raises(TableNotFound):
        copy_table(
            origin, FolderTable(spark, str(tmp_path / "absent"), "absent"), control
        )
    assert_rows_equal(target.read(), INITIAL_ROWS)
    assert control.state("absent").is_ok is False


def test_failed_copy_from_new_source_does_not_inherit_watermark(spark, target, control):
    with pytest.raises(ColumnMismatch):
        copy_table(source(spark, "other string", name="newcomer"), target, control)
    assert (
        copy_table(
            source(
                spark,
                SOURCE_SCHEMA,
                *CHANGED_ROWS,
                name="newcomer",
                **VERSIONED_OPTIONS
            ),
            target,
            control,
        ).mode
        == Mode.BATCH
    )


def test_excluded_column_values_are_never_written(
    spark, target, control, quarantine, tmp_path
):
    # The secret is a dummy test value.
    source_table = source(
        spark,
        SOURCE_SCHEMA,
        (2, 1, "secret", 11),
        (7, 1, "secret", 12),
        (None, 1, "secret", 13),
        **VERSIONED_OPTIONS
    )
    copy_table(
        source_table, target, control, exclude=["NAME", "se"], quarantine=quarantine
    )
    assert_rows_equal(target.read(), [*INITIAL_ROWS, (7, 1, None, "new")])
    assert_rows_equal(quarantine.read(), [(None, 1, 13, "id: null")])
    assert not any(
        "secret" in str(pq.read_table(file).to_pylist())
        for file in Path(tmp_path).rglob("*.parquet")
    )


def test_corrupt_record_does_not_leak_excluded_column(
    spark, table, control, quarantine, tmp_path
):
    # The corrupt record and its secret are synthetic test data.
    (tmp_path / "export.json").write_text(
        '{"id": 1, "name": "secret"}\n{"id": "broken", "name": "secret"}\n'
    )
    export = TextExport(
        spark, str(tmp_path / "export.json"), "json", TableSpec("id int, name string")
    )
    result = copy_table(
        export,
        table("id int, name string"),
        control,
        exclude="name",
        quarantine=quarantine,
    )
    assert (result.inserted, result.set_aside) == (1, 1)
    assert not any(
        "secret" in str(pq.read_table(file).to_pylist())
        for file in Path(tmp_path).rglob("*.parquet")
    )


def test_lookback_includes_late_rows_and_null_timestamps_are_quarantined(
    spark, table, control, quarantine
):
    watermark = Mark("2024-01-25 00:00:00", "timestamp_ntz")
    control.update("copy", source_table="origin", mark=watermark)
    rows = [
        (1, datetime(2024, 1, 24)),
        (2, datetime(2024, 1, 24, microsecond=1)),
        (3, None),
    ]
    source_table = source(
        spark, "id int, at timestamp_ntz", *rows, key="id", version="at"
    )
    target = table("id int")
    result = copy_table(
        source_table, target, control, lookback=timedelta(days=1), quarantine=quarantine
    )
    assert (result.mark, result.set_aside) == (watermark, 1)
    assert_rows_equal(target.read(), [(2,)])
    with pytest.raises(BadRows, match="at: null"):
        copy_table(source_table, target, control)


def test_binary_versions_compare_unsigned(spark, table, control):
    target = table("id int")
    rows = [(1, b"\x00\x7f"), (2, b"\x00\x80"), (3, b"\xff\x00")]
    copy_table(
        source(spark, "id int, rv binary", rows[0], **VERSIONED_OPTIONS),
        target,
        control,
    )
    result = copy_table(
        source(spark, "id int, rv binary", *rows, **VERSIONED_OPTIONS), target, control
    )
    assert (result.mode, result.copied, result.mark) == (
        Mode.INCREMENTAL,
        2,
        Mark("FF00", "binary"),
    )


def test_handles_special_characters_in_column_names_and_nested_types(
    spark, table, control
):
    schema = "`Key.Id` string, `a b` map<string,array<int>>, `row`` v` int"
    target = table("`key.id` string, `A B` map<string,array<bigint>>")
    column_roles = {"key": "key.id", "version": "ROW` V"}
    copy_table(
        source(spark, schema, ("k", {"a": [1]}, 1), ("gone", None, 2), **column_roles),
        target,
        control,
    )
    updated_source = source(
        spark, schema, ("k", {"a": [1]}, 3), ("n", {"b": None}, 4), **column_roles
    )
    result = copy_table(
        updated_source, target, control, delete=True, skip_unchanged=True
    )
    assert (result.inserted, result.updated, result.deleted) == (1, 0, 1)
    assert sorted(map(tuple, target.read().collect())) == [
        ("k", {"a": [1]}),
        ("n", {"b": None}),
    ]


def test_concurrent_insert_is_deferred_to_next_run(
    spark, table, control, tmp_path, monkeypatch
):
    path = str(tmp_path / "origin")
    target = table("id int")
    create_df(spark, "id int, rv bigint", (1, 1)).write.parquet(path)
    source_table = FileSource(spark, path, **VERSIONED_OPTIONS)
    get_watermark = source_table.high_water_mark

    def get_watermark_then_append(*args):
        watermark = get_watermark(*args)
        monkeypatch.undo()
        create_df(spark, "id int, rv bigint", (2, 2)).write.mode("append").parquet(path)
        return watermark

    monkeypatch.setattr(source_table, "high_water_mark", get_watermark_then_append)
    runs = [copy_incremental(source_table, target, control) for _ in range(2)]
    assert [(run.inserted, run.updated, run.mark.text) for run in runs] == [
        (1, 0, "1"),
        (1, 0, "2"),
    ]


@pytest.mark.parametrize("progress", [{"savepoints": [11]}, {"rows_per_savepoint": 1}])
@pytest.mark.parametrize(("call", "after"), [(2, False), (1, True)])
def test_failed_merge_resumes_from_last_savepoint(
    origin, target, control, monkeypatch, progress, call, after
):
    fail_on_call(monkeypatch, control, "save", call, after)
    with pytest.raises(InjectedFailure):
        copy_table(origin, target, control, **progress)
    state = control.state("copy")
    assert (state.is_ok, state.message, state.mark) == (False, "link lost", Mark("11"))
    assert copy_table(origin, target, control).copied == 1
    assert_rows_equal(target.read(), MERGED_ROWS)
    assert get_log_entries(control) == [("Merge", 1), ("Error", None), ("Merge", 1)]


def test_failed_reload_preserves_existing_rows_and_completes_on_next_run(
    origin, target, control, monkeypatch
):
    fail_on_call(monkeypatch, control, "save", 2, after=True)
    with pytest.raises(InjectedFailure):
        copy_table(origin, target, control, mode=Mode.BATCH)
    assert_rows_equal(target.read(), INITIAL_ROWS)
    assert target.superseded_files()
    assert copy_table(origin, target, control).mode == Mode.BATCH
    assert_rows_equal(target.read(), RELOADED_ROWS)


def test_state_is_in_progress_during_load(origin, target, control, monkeypatch):
    captured_states = []
    monkeypatch.setattr(
        target,
        "replace",
        lambda *_, **__: captured_states.append(control.state("copy")) or 0,
    )
    copy_table(origin, target, control, mode=Mode.SIMPLE)
    assert (captured_states[0].is_ok, captured_states[0].message) == (
        False,
        "In Progress",
    )


def test_repair_reconciles_rows_below_watermark_and_preserves_target_only_columns(
    origin, target, control
):
    result = repair_table(origin, target, control)
    assert (result.inserted, result.updated, result.deleted, result.mark) == (
        2,
        2,
        1,
        Mark("12"),
    )
    assert_rows_equal(
        target.read(),
        [
            (1, 101, "z", "x"),
            (2, 102, None, "y"),
            (4, 104, "d", "new"),
            (5, 105, "e", "new"),
        ],
    )
    rerun_result = repair_table(origin, target, control)
    assert (rerun_result.copied, rerun_result.deleted) == (0, 0)


def test_non_nullable_column_requires_source_column_or_default(origin, table, control):
    schema = "id int, owner string NOT NULL"
    with pytest.raises(ColumnMismatch, match="would stay empty: owner"):
        copy_table(origin, table(schema), control)
    assert copy_table(
        origin, table(schema, defaults={"owner": "'nobody'"}), control
    ).copied == len(CHANGED_ROWS)


def test_row_with_null_version_is_quarantined_once(spark, table, control, quarantine):
    source_table = source(
        spark, SOURCE_SCHEMA, (1, 1, "a", None), (2, 2, "b", 5), **VERSIONED_OPTIONS
    )
    target = table(TARGET_SCHEMA)
    assert [
        copy_incremental(source_table, target, control, quarantine=quarantine).set_aside
        for _ in range(2)
    ] == [1, 1]
    assert_rows_equal(quarantine.read(), [(1, 1, "a", None, "rv: null")])


def test_writes_one_file_per_batch(spark, table, control):
    target = table(TARGET_SCHEMA)
    copy_table(
        source(spark, SOURCE_SCHEMA, *CHANGED_ROWS, key="id"),
        target,
        control,
        batch_size=3,
    )
    assert_rows_equal(
        target.read().groupBy(input_file_name()).count().select("count"), [(3,), (1,)]
    )
