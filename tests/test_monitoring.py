"""Tests for row counts, alerts, schema drift and metadata maintenance."""

from datetime import timedelta

import pytest

from keepstep import ForeignKey, copy_table
from keepstep.jobs import catalogs
from keepstep.operators.catalog import STORED_CATALOG_SCHEMA, get_snapshot_columns
from keepstep.operators.compare import reconcile_ranges
from keepstep.operators.drift import schema_drift
from keepstep.operators.history import reconstruct_copy_runs
from keepstep.operators.outlook import parse_control_links, get_database_pairs
from keepstep.plans.hub import SCHEMAS
from tests.conftest import NOW
from tests.support import assert_rows_equal, create_df, source


def live_columns(spark, *columns: tuple[str, str, str]):
    rows = [
        (
            "",
            database,
            "dbo",
            table,
            "BASE TABLE",
            name,
            "int",
            1,
            None,
            None,
            None,
            None,
        )
        for database, table, name in columns
    ]
    return create_df(spark, SCHEMAS["live_columns"], *rows)


def test_log_snapshots_remain_independent_in_one_query(spark, table, control):
    source_table = source(spark, "id int")
    target = table("id int")
    count_dfs = []
    for _ in range(2):
        copy_table(source_table, target, control)
        count_dfs.append(control.log().groupBy().count())
    assert_rows_equal(count_dfs[0].union(count_dfs[1]), [(2,), (4,)])


def test_schema_drift_is_reported_until_accepted(spark, table):
    catalog = table(STORED_CATALOG_SCHEMA)
    ignore_list = table(catalogs.IGNORE_LIST_SCHEMA)
    source_columns = [("src", "a", "id"), ("src", "a", "extra"), ("src", "b", "id")]
    target_columns = [("tgt", "A", "ID"), ("tgt", "a", "note"), ("tgt", "c", "id")]
    catalogs.refresh_catalog(
        catalog, live_columns(spark, *source_columns, *target_columns), NOW
    )
    control_df = create_df(
        spark,
        "target_table string, source_table string",
        ("[dbo].[a]", "[SRC].[dbo].[a]"),
    )
    pairs_df = get_database_pairs(parse_control_links(control_df, "Tgt"))
    expected = [
        ("dbo.a", "extra", None, None),
        (None, None, "dbo.a", "note"),
        ("dbo.b", None, None, None),
        (None, None, "dbo.c", None),
    ]

    assert_rows_equal(
        schema_drift(catalog.read(), pairs_df, ignore_list.read()),
        [(".tgt <= .src", *row) for row in expected],
    )
    assert catalogs.accept_drift(ignore_list, catalog.read(), pairs_df, NOW) == 4
    assert_rows_equal(schema_drift(catalog.read(), pairs_df, ignore_list.read()), [])
    assert catalogs.accept_drift(ignore_list, catalog.read(), pairs_df, NOW) == 0


def test_snapshot_is_refreshed_when_expired_or_forced_and_retained_when_unreachable(
    spark, table
):
    catalog = table(STORED_CATALOG_SCHEMA)

    def refresh_and_list_columns(
        column: str, age: timedelta, force: bool = False
    ) -> list[str]:
        catalogs.refresh_catalog(
            catalog, live_columns(spark, ("db", "t", column)), NOW + age, force
        )
        return sorted(
            row.column_name for row in get_snapshot_columns(catalog.read()).collect()
        )

    catalogs.refresh_catalog(
        catalog, live_columns(spark, ("db", "t", "a"), ("unreachable", "t", "z")), NOW
    )
    assert refresh_and_list_columns("b", timedelta(hours=4, microseconds=-1)) == [
        "a",
        "z",
    ]
    assert refresh_and_list_columns("b", timedelta(hours=4)) == ["b", "z"]
    assert refresh_and_list_columns("c", timedelta(hours=4), force=True) == ["c", "z"]


def test_save_foreign_keys_preserves_databases_missing_from_input(spark, table):
    def create_foreign_keys_df(*keys: tuple[str, str]):
        column_pairs = [
            {"ordinal": n, "child_column": f"c{n}", "parent_column": f"p{n}"}
            for n in (2, 1)
        ]
        rows = [
            (1, *key, "s", "c", "s", "p", column_pairs, False, False) for key in keys
        ]
        return create_df(spark, SCHEMAS["foreign_keys"], *rows)

    saved_keys = table(catalogs.SAVED_KEYS_SCHEMA)
    catalogs.save_foreign_keys(
        saved_keys, create_foreign_keys_df(("a", "old"), ("b", "kept"))
    )
    catalogs.save_foreign_keys(saved_keys, create_foreign_keys_df(("A", "new")))
    assert_rows_equal(
        saved_keys.read().select("database_name", "fk_name"),
        [("A", "new"), ("b", "kept")],
    )
    assert catalogs.load_foreign_keys(saved_keys, "B") == [
        ForeignKey("kept", "s.c", ["c1", "c2"], "s.p", ["p1", "p2"])
    ]


def test_range_checksums_detect_swaps_and_nulls_but_ignore_type_width(spark):
    source_rows = [
        (-1, 1, "a", "b"),
        (10, 1, "a", None),
        (20, 1, "a", "a"),
        (21, 1, "b", "b"),
        (30, 1, "", ""),
    ]
    target_rows = [
        (-1, 1, "a", "b"),
        (10, 1, None, "a"),
        (20, 1, "b", "b"),
        (21, 1, "a", "a"),
        (30, 1, "", None),
    ]
    input_dfs = (
        create_df(spark, "id int, n smallint, x string, y string", *source_rows),
        create_df(spark, "id bigint, n bigint, x string, y string", *target_rows),
    )
    expected = [
        (-10, 1, 1, True),
        (10, 1, 1, False),
        (20, 2, 2, False),
        (30, 1, 1, False),
    ]
    assert_rows_equal(reconcile_ranges(*input_dfs, "id", ["n", "x", "y"], 10), expected)
