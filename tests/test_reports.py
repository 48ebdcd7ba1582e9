"""Tests for reports on small inputs against hand-computed expected rows."""

from datetime import datetime

from pyspark.sql.functions import col

from keepstep import Mark
from keepstep.operators.changes import compute_lookback_coverage
from keepstep.operators.compare import reconcile_columns, find_feed_gaps
from keepstep.operators.drift import DRIFT_COLUMNS, find_outdated_ignores
from keepstep.operators.forecasts import forecast_reloads
from tests.support import assert_rows_equal, create_df, source


def texts(spark, column_names, *rows):
    return create_df(spark, ", ".join(f"{name} string" for name in column_names), *rows)


def test_feed_gap_is_flagged_when_later_version_has_arrived(spark):
    source_df = create_df(
        spark, "id int, rv int", (1, 10), (2, 12), (3, 13), (4, 14), (5, 16)
    )
    feed_df = create_df(spark, "id int, rv int", (2, 11), (4, 14), (4, 14), (None, 15))
    gaps_df = find_feed_gaps(source_df, feed_df, ["id"], "rv", 10)
    assert_rows_equal(
        gaps_df, [(2, 12, 11, True), (3, 13, None, True), (5, 16, None, False)]
    )


def test_longer_lookback_reads_more_rows_and_misses_fewer_changes(spark):
    events = [(13, True), (12, True), (12, False), (9, True), (None, True)]
    df = create_df(
        spark,
        "at timestamp_ntz, changed boolean",
        *[(h and datetime(2024, 1, 1, h), c) for h, c in events],
    )
    coverage_df = compute_lookback_coverage(
        df,
        "at",
        Mark("2024-01-01 12:00:00", "timestamp_ntz"),
        col("changed"),
        [0, 1, 4],
    )
    assert_rows_equal(coverage_df, [(0, 1, 0, 3), (1, 3, 1, 2), (4, 4, 1, 1)])


def test_column_reconciliation_compares_only_matched_rows(spark):
    source_df = create_df(
        spark,
        "id int, a smallint, b string",
        (1, 1, "x"),
        (2, None, "y"),
        (3, 3, "z"),
        (4, 4, "w"),
    )
    target_df = create_df(
        spark,
        "id int, a bigint, b string",
        (1, 1, "x"),
        (2, 2, "Y"),
        (3, 3, None),
        (5, 5, "v"),
    )
    assert_rows_equal(
        reconcile_columns(source_df, target_df, ["id"], ["a", "b"]),
        [("a", 3, 1, 1, 0), ("b", 3, 2, 0, 1)],
    )


def test_reload_forecast_counts_batches_for_full_loads_only(spark):
    tables = [
        ("batched", "one", 400_001, "BATCH"),
        ("whole", "one", 599_999, "SIMPLE"),
        ("merged", "one", 7, "INCREMENTAL"),
        ("new", "two", None, "BATCH"),
    ]
    control_rows = [
        (name, f"[{server}].[db].[dbo].[{name}]", row_count)
        for name, server, row_count, _ in tables
    ]
    control_df = create_df(
        spark,
        "target_table string, source_table string, count_src bigint",
        *control_rows,
    )
    modes_df = texts(
        spark, ["target_table", "mode"], *[(name, mode) for name, _, _, mode in tables]
    )
    model_df = create_df(
        spark,
        "source_server string, base_seconds double, seconds_per_row double",
        ("one", 2.0, 0.001),
    )
    forecast_df = forecast_reloads(control_df, modes_df, model_df)
    assert_rows_equal(
        forecast_df, [("one", 2, 0, 1_000_000, 4, 1008.0), ("two", 1, 1, 0, 1, None)]
    )
