"""Tests for merging into stored tables, checking results against a dict model and which files are rewritten."""

import random

import pytest

from keepstep import BadRows, ColumnMismatch, TableSpec, copy_table
from keepstep.jobs.merge import delete_missing_rows, merge_into, upsert_batch
from keepstep.operators.merge import bitmap_anti_join, upsert, semi_join_keys
from tests.support import assert_rows_equal, create_df, get_log_entries, source

CHANGES_SCHEMA = "id int, name string, rv int"


def test_target_matches_source_after_random_upserts_and_deletes(
    spark, table, control, any_join_strategy
):
    rng = random.Random(7)
    source_rows = {}
    version = 0
    target = table(
        f"{CHANGES_SCHEMA}, initial string",
        computed={"initial": "left(name, 1)"},
        partition_by="initial",
    )
    for _ in range(4):
        for key in rng.choices(range(-70, 70), k=80):
            version += 1
            source_rows[key] = (
                key,
                rng.choice([None, "a/1", "a 2", "%b", "*", "é"]),
                version,
            )
        for key in rng.sample(sorted(source_rows), 15):
            del source_rows[key]
        copy_table(
            source(
                spark, CHANGES_SCHEMA, *source_rows.values(), key="id", version="rv"
            ),
            target,
            control,
            delete=True,
        )
        assert_rows_equal(
            target.read(),
            [(*row, row[1] and row[1][0]) for row in source_rows.values()],
        )


def test_merge_rewrites_only_affected_partitions(spark, table):
    target = table(
        "id int, month string",
        (1, "jan"),
        (2, "feb"),
        (3, "mar"),
        key="id",
        partition_by="month",
    )
    files_before = set(target.files())
    merge_into(
        target,
        create_df(spark, "id int, month string", (2, "apr")),
        live_keys=create_df(spark, "id int", (1,), (2,)),
    )
    assert_rows_equal(target.read(), [(1, "jan"), (2, "apr")])
    assert files_before & set(target.files()) == {
        file for file in files_before if "/month=jan/" in file
    }
    assert not any(
        "/month=feb/" in file or "/month=mar/" in file for file in target.files()
    )


def test_inserts_do_not_rewrite_existing_files(spark, table):
    target = table("id int, seq int", (1, 1), key="id", identity="seq")
    files_before = set(target.files())
    result = merge_into(target, create_df(spark, "id int, seq int", (1, 9), (2, 9)))
    assert (result.inserted, result.updated) == (1, 0)
    assert_rows_equal(target.read(), [(1, 1), (2, 9)])
    assert files_before < set(target.files())


def test_composite_key_matches_on_all_columns(spark):
    spec = TableSpec("a int, b int, v string", key=["a", "b"])
    target_df = create_df(spark, "a int, b int, v string", (1, 1, "x"), (1, 2, "y"))
    changes_df = create_df(spark, "a int, b int, v string", (1, 2, None), (2, 1, "z"))
    assert_rows_equal(
        upsert(target_df, changes_df, spec), [(1, 1, "x"), (1, 2, None), (2, 1, "z")]
    )
    assert_rows_equal(semi_join_keys(target_df, changes_df, spec), [(1, 2, "y")])


def test_loose_key_ignores_only_case_and_trailing_spaces(spark, table):
    target = table("k string, v int", ("Ann", 0), key="k", loose_key=True)
    unmatched_rows = [(" ann", 2), ("ann\t", 3), ("änn", 4)]
    merge_into(
        target,
        create_df(spark, "k string, v int", ("aNN  ", 1), *unmatched_rows),
        change_count=4,
    )
    assert_rows_equal(target.read(), [("Ann", 1), *unmatched_rows])


def test_bitmap_anti_join_returns_unmatched_keys(spark):
    keys = [None, -(2**63), -65, -64, -1, 0, 1, 63, 64, 2**63 - 1]
    for live_keys in (keys[::2], keys[1::2], []):
        left_df, right_df = (
            create_df(spark, "k bigint", *[(key,) for key in side])
            for side in (keys, live_keys)
        )
        assert_rows_equal(
            bitmap_anti_join(left_df, right_df, "k"),
            [(key,) for key in keys if key not in live_keys],
        )


def test_upsert_batch_applies_latest_version_per_key(
    spark, table, quarantine, any_join_strategy
):
    target = table(CHANGES_SCHEMA, (1, "stored", 9), key="id", version="rv")
    batch_df = create_df(
        spark,
        CHANGES_SCHEMA,
        (1, "b", 2),
        (1, "a", 1),
        (1, "b", 2),
        (2, None, 3),
        (None, "lost", 4),
    )
    upsert_batch(
        target, batch_df, only_newer=True, quarantine=quarantine, delivery="first"
    )
    assert_rows_equal(target.read(), [(1, "stored", 9), (2, None, 3)])
    upsert_batch(target, batch_df, quarantine=quarantine, delivery="first")
    assert_rows_equal(target.read(), [(1, "b", 2), (2, None, 3)])
    assert_rows_equal(quarantine.read(), [(None, "lost", 4, "id: null")])


def test_upsert_batch_rejects_conflicting_duplicates_and_missing_version_column(
    spark, table
):
    target = table("id int, a string, b string, rv int", key="id", version="rv")
    batch_df = create_df(
        spark,
        "id int, a string, b string, rv int",
        (1, "x", None, 1),
        (1, None, "x", 1),
        (1, "y", "y", 2),
    )
    with pytest.raises(BadRows, match="Different rows have the same id and rv"):
        upsert_batch(target, batch_df)
    with pytest.raises(ColumnMismatch):
        upsert_batch(target, batch_df.drop("rv"))


def test_empty_source_deletes_all_target_rows(spark, table, control):
    target = table("id int", (1,), (2,), key="id")
    assert delete_missing_rows(source(spark, "ID bigint"), target, control) == 2
    assert_rows_equal(target.read(), [])
    assert get_log_entries(control) == [("Del Incr", 2)]


@pytest.mark.parametrize("key_type", ["int", "string"])
@pytest.mark.parametrize(
    ("nullable_key", "merged"), [(True, [(None, 2)]), (False, [(None, 1), (None, 2)])]
)
def test_null_keys_match_only_when_key_is_nullable(
    spark, table, key_type, nullable_key, merged
):
    schema = f"k {key_type}, v int"
    target = table(schema, (None, 1), key="k", nullable_key=nullable_key)
    merge_into(target, create_df(spark, schema, (None, 2)), change_count=1)
    assert_rows_equal(target.read(), merged)
    deleted_count = merge_into(target, live_keys=create_df(spark, schema)).deleted
    assert (deleted_count, target.read().count()) == (
        (1, 0) if nullable_key else (0, 2)
    )


def test_writes_reject_mismatched_column_types(spark, table):
    target = table("id int", (1,), key="id")
    mismatched_df = create_df(spark, "id bigint", (1,))
    for write in (
        target.replace,
        target.append,
        lambda df: merge_into(target, df, change_count=1),
    ):
        with pytest.raises(ColumnMismatch, match="converted to int"):
            write(mismatched_df)
    assert_rows_equal(target.read(), [(1,)])
