"""Tests for column matching by name, type conversion and string serialization."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as example_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from keepstep import ColumnMismatch, TableSpec
from keepstep.functions.names import (
    NAME_PARTS,
    full_name,
    get_name_part,
    extract_server_name,
    split_name,
)
from keepstep.operators.changes import get_changes_since, high_water_mark
from keepstep.operators.mapping import (
    ColumnMapping,
    fill_default_and_computed_columns,
    select_shared_columns,
    restore_columns,
    stringify_columns,
)
from tests.awkward_tables import MALFORMED_NAMES, TEXTS
from tests.support import assert_rows_equal, create_df


def test_columns_match_on_full_name_ignoring_case_but_not_accents(spark):
    df = create_df(
        spark,
        "TEL string, B_X int, A int, FULL string, MAIL string",
        ("t", 1, 2, "f", "m"),
    )
    target = TableSpec(
        "a bigint, `tél` string, b_x int, full string, mail string",
        computed={"full": "'x'"},
    )
    matched_df = select_shared_columns(df, target, exclude=["Mail", "b", "b%", "bax"])
    assert matched_df.schema.simpleString() == "struct<a:int,b_x:int>"
    assert_rows_equal(matched_df, [(2, 1)])


def test_table_spec_rejects_unknown_columns(spark):
    with pytest.raises(ColumnMismatch, match="Unknown columns"):
        TableSpec("id int", key="identifier")


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("source_type", "target_type", "fitting", "unfit"),
    [
        (
            "string",
            "int",
            {None: None, " +007 ": 7, "-2147483648": -(2**31)},
            {
                "": "not_a_number",
                "1.0": "not_a_number",
                "1\n": "not_a_number",
                "2147483648": "overflow",
            },
        ),
        (
            "string",
            "decimal(3,1)",
            {" 1.25": Decimal("1.3")},
            {"x": "not_a_number", "100": "overflow"},
        ),
        (
            "string",
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            {"2023-02-29": "unreadable"},
        ),
        (
            "string",
            "varchar(2) NOT NULL",
            {"😀😀": "😀😀"},
            {None: "null", "ab ": "too_long"},
        ),
        (
            "decimal(9,4)",
            "decimal(3,2)",
            {Decimal("-0.005"): Decimal("-0.01")},
            {Decimal("9.995"): "overflow"},
        ),
        ("bigint", "smallint", {-32768: -32768}, {32768: "overflow"}),
        ("int", "varchar(2)", {12: "12"}, {123: "too_long"}),
        ("boolean", "int", {True: 1, False: 0, None: None}, {}),
        (
            "timestamp_ntz",
            "date",
            {datetime(1969, 12, 31, 23, 59): date(1969, 12, 31)},
            {},
        ),
        ("binary", "string", {b"\x0a\xff": "0AFF"}, {}),
    ],
)
def test_casts_valid_values_and_reports_rejection_reasons(
    spark, settings, ansi, source_type, target_type, fitting, unfit
):
    settings("spark.sql.ansi.enabled", ansi)
    valid_df, invalid_df = (
        create_df(spark, f"v {source_type}", *[(value,) for value in values])
        for values in (fitting, unfit)
    )
    mapping = ColumnMapping(valid_df.schema, TableSpec(f"v {target_type}"))
    assert_rows_equal(
        valid_df.select(*mapping.values()), [(value,) for value in fitting.values()]
    )
    assert_rows_equal(
        mapping.rejects(valid_df.union(invalid_df), ["v"]),
        [(value, "v", reason) for value, reason in unfit.items()],
    )


@pytest.mark.parametrize(
    ("source_type", "target_type"),
    [
        ("array<int>", "int"),
        ("date", "int"),
        ("array<bigint>", "array<int>"),
        ("struct<a:int,b:int>", "struct<b:int,a:int>"),
    ],
)
def test_rejects_incompatible_types_before_reading_data(
    spark, source_type, target_type
):
    with pytest.raises(ColumnMismatch, match="cannot be converted"):
        ColumnMapping(
            TableSpec(f"v {source_type}").schema, TableSpec(f"v {target_type}")
        )


def test_fills_default_and_computed_columns(spark):
    spec = TableSpec(
        "total bigint, a int, b int, c int",
        defaults={"B": "5"},
        computed={"total": "a + b"},
    )
    assert_rows_equal(
        fill_default_and_computed_columns(
            create_df(spark, "a int", (1,), (None,)), spec
        ),
        [(6, 1, 5, None), (None, None, 5, None)],
    )


def test_stringified_columns_can_be_restored(spark):
    df = create_df(
        spark,
        "n int, b binary, s struct<x:int,at:timestamp_ntz>, a array<string>, m map<string,binary>",
        (
            1,
            b"",
            {"x": None, "at": datetime(2024, 1, 1, microsecond=1)},
            TEXTS,
            {"k": b"\x00"},
        ),
        (2, b"\xab", {"x": None, "at": None}, [], {}),
        (None, None, None, None, None),
    )
    stringified_df = stringify_columns(df)
    assert_rows_equal(
        stringified_df.filter("n IS NULL OR n = 2"),
        [(2, "AB", '{"x":null,"at":null}', "[]", "{}"), (None,) * 5],
    )
    assert_rows_equal(restore_columns(stringified_df, df.schema), df)


@pytest.mark.parametrize(
    "values",
    [
        "9223372036854775806L, 9223372036854775807L",
        "0.0000000001BD, 0.0000000002BD",
        "0.3D, 0.30000000000000004D",
        "X'7F', X'80'",
        "'a', 'a '",
        "DATE '2024-01-01', DATE '2024-01-02'",
        "TIMESTAMP_NTZ '2023-03-26 02:30:00.000001', TIMESTAMP_NTZ '2023-03-26 02:30:00.000002'",
        "TIMESTAMP '2023-10-29 00:30:00Z', TIMESTAMP '2023-10-29 01:30:00Z'",
    ],
)
def test_watermark_round_trips_losslessly_even_across_dst_transitions(
    spark, control, settings, values
):
    settings("spark.sql.session.timeZone", "Europe/Berlin")
    df = spark.sql(f"SELECT posexplode(array({values})) AS (n, v)")
    control.update("copy", mark=high_water_mark(df, "v"))
    watermark = control.state("copy").mark
    assert_rows_equal(df.filter(col("v") == watermark.literal()).select("n"), [(1,)])
    assert get_changes_since(df, "v", watermark).isEmpty()


FRAGMENT_TEXTS = st.text(alphabet="[]. aÉ\n", min_size=1, max_size=5)


@example_settings(
    max_examples=10,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(st.lists(FRAGMENT_TEXTS, min_size=1, max_size=4), min_size=30, max_size=30)
)
def test_qualified_name_parts_round_trip(spark, names):
    name_parts = split_name(col("name"))
    df = create_df(spark, "name string", *[(full_name(*name),) for name in names])
    expected = [[None] * (4 - len(name)) + name for name in names]
    assert_rows_equal(
        df.select(
            *[get_name_part(name_parts, part).alias(part) for part in NAME_PARTS]
        ),
        expected,
    )


def test_server_name_is_null_for_malformed_table_names(spark):
    expected_servers = {name: None for name in [None, *MALFORMED_NAMES]} | {
        "[a]].[b]": "",
        "[S]]].[d].[s].[t]": "s]",
    }
    df = create_df(spark, "name string", *[(name,) for name in expected_servers])
    assert_rows_equal(
        df.select("name", extract_server_name(col("name"))), expected_servers.items()
    )
