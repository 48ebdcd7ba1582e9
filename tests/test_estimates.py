"""Tests that check the error bounds of sketches, samples and models against exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, datetime
from statistics import fmean

import pytest
from pyspark.sql.functions import col, lit

from keepstep.jobs.control import LOG_SCHEMA
from keepstep.operators.batches import compute_balanced_key_ranges
from keepstep.operators.compare import estimate_mismatch_rate
from keepstep.operators.forecasts import fit_duration_model, predict_failure_risk
from keepstep.operators.sketches import find_deleted_keys_approx
from keepstep.plans import comparisons, extracts, history
from keepstep.plans.comparisons_sql import JOINED_EMAILS_SQL
from keepstep.plans.copies_sql import DELETED_EMAILS_SQL
from tests.support import (
    assert_rows_equal,
    to_multiset,
    get_data_root,
    create_df,
    run_sql,
)


def assert_balanced_ranges(ranges: list, keys: list, num_ranges: int) -> None:
    keys = sorted(keys)
    assert [row[0] for row in sorted(ranges)] == list(
        range(1, min(num_ranges, len(keys)) + 1)
    )
    start = 0
    for _, min_key, max_key, row_count in sorted(ranges):
        assert (min_key, max_key) == (keys[start], keys[start + row_count - 1])
        assert abs(row_count - len(keys) / num_ranges) <= 0.01 * len(keys) + 1
        start += row_count
    assert start == len(keys)


def test_email_key_ranges_are_balanced(spark, data_dir):
    keys = run_sql(data_dir, "SELECT id FROM src_email_log")["id"].to_pylist()
    assert_balanced_ranges(
        extracts.approx_key_ranges(spark, data_dir).collect(), keys, 16
    )


@pytest.mark.parametrize(
    ("key_type", "keys"),
    [
        *[
            ("bigint", [n**3 - 50 for n in range(size)])
            for size in (0, 1, 5, 15, 16, 17, 31, 33, 5000)
        ],
        ("bigint", [2**62 + n for n in range(100)]),
        ("string", [f"key{n}" for n in range(100)]),
    ],
)
def test_key_ranges_are_balanced_for_small_inputs_large_integers_and_strings(
    spark, key_type, keys
):
    df = create_df(spark, f"k {key_type}", *[(key,) for key in keys])
    assert_balanced_ranges(compute_balanced_key_ranges(df, "k", 16).collect(), keys, 16)


def assert_finds_deletes(detected_deletes: list, true_deletes: set) -> None:
    assert len(detected_deletes) == len(set(detected_deletes))
    assert set(detected_deletes) <= true_deletes
    assert len(true_deletes) - len(detected_deletes) <= 0.02 * len(true_deletes) + 5


def test_detects_deleted_emails(spark, data_dir):
    detected_deletes = list(
        to_multiset(comparisons.approx_delete_detection(spark, data_dir)).elements()
    )
    assert_finds_deletes(
        detected_deletes,
        set(to_multiset(run_sql(data_dir, f"SELECT id {DELETED_EMAILS_SQL}"))),
    )


@pytest.mark.parametrize(
    "key",
    [["id - 9000"], ["id * 1000003"], ["concat('k', id)"], ["id % 7", "id div 7"]],
)
def test_delete_detection_has_no_false_positives_across_key_types(spark, key):
    def select_keys(df):
        return df.selectExpr(*[f"{expr} AS k{index}" for index, expr in enumerate(key)])

    ids = spark.range(40_000)
    target = select_keys(ids)
    source = select_keys(ids.filter("id % 5 <> 0"))
    detected_deletes = list(
        to_multiset(find_deleted_keys_approx(source, target, target.columns)).elements()
    )
    assert_finds_deletes(
        detected_deletes, set(to_multiset(target) - to_multiset(source))
    )


def test_change_volume_is_within_error_bounds(spark, data_dir):
    exact_rows = run_sql(
        data_dir,
        """SELECT pulled_at::DATE AS day, count(*) AS deliveries, count(DISTINCT id) AS ids,
                  list(lag ORDER BY lag) FILTER (lag IS NOT NULL) AS lags
           FROM (SELECT *, date_diff('microsecond', modified_at, pulled_at) // 1000000 AS lag FROM email_log_feed)
           GROUP BY 1 ORDER BY 1""",
    ).to_pylist()
    for actual, expected in zip(
        sorted(extracts.approx_change_volume(spark, data_dir).collect()),
        exact_rows,
        strict=True,
    ):
        assert (actual.pulled_on, actual.deliveries) == (
            expected["day"],
            expected["deliveries"],
        )
        assert abs(actual.changed_ids - expected["ids"]) <= 0.05 * expected["ids"] + 2
        lags = expected["lags"]
        for quantile, lag in ((0.5, actual.lag_p50), (0.95, actual.lag_p95)):
            ranks = range(bisect_left(lags, lag) + 1, bisect_right(lags, lag) + 1)
            assert any(
                abs(rank - quantile * len(lags)) <= 0.01 * len(lags) + 1
                for rank in ranks
            )


def test_email_sample_estimates_true_mismatch_rate(spark, data_dir):
    ((total, true_rate),) = to_multiset(
        run_sql(
            data_dir,
            f"SELECT count(*), avg((NOT is_equal)::INT) FROM ({JOINED_EMAILS_SQL})",
        )
    )
    sample_size, mismatch_count, estimated_rate = comparisons.sampled_content_check(
        spark, data_dir
    ).first()
    assert abs(sample_size - total / 10) <= 2 * math.sqrt(total)
    assert estimated_rate == mismatch_count / sample_size
    assert abs(estimated_rate - true_rate) <= 2.5 / math.sqrt(sample_size)


def test_source_and_target_sample_same_keys_when_key_types_differ(spark):
    source = spark.range(5000).withColumn("v", lit(1))
    target = source.withColumn("id", col("id").cast("int"))
    assert (
        estimate_mismatch_rate(source, target, ["id"], ["v"], 0.2).first().differing_ids
        == 0
    )
    assert (
        estimate_mismatch_rate(source, target, ["id"], ["v"], 1).first().sampled_ids
        == 5000
    )
    assert_rows_equal(
        estimate_mismatch_rate(source.limit(0), target.limit(0), ["id"], ["v"], 0.2),
        [(0, 0, None)],
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_failure_risk_holdout_brier_score_is_within_tolerance_of_baseline(spark, scale):
    data_dir = str(get_data_root() / scale)
    examples = run_sql(
        data_dir,
        """SELECT *, lag(failed) OVER (PARTITION BY target ORDER BY day) AS before
           FROM (SELECT lower(target_table) AS target, logged_at::DATE AS day,
                        bool_or(operation_code = 'Error') AS failed
                 FROM copy_log GROUP BY 1, 2)""",
    ).to_pylist()
    held_out = [row for row in examples if row["day"] >= history.PREDICTION_START_DATE]
    outcomes = defaultdict(list)
    for row in examples:
        if row["day"] < history.PREDICTION_START_DATE:
            outcomes[row["before"]].append(row["failed"])
    baseline_error = fmean(
        (fmean(outcomes[row["before"]] or [0]) - row["failed"]) ** 2 for row in held_out
    )

    predictions = history.copy_failure_risk(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in predictions) == to_multiset(
        (row["target"], row["day"], row["failed"]) for row in held_out
    )
    assert all(0 <= row.risk <= 1 for row in predictions)
    assert (
        fmean((row.risk - row.failed) ** 2 for row in predictions)
        <= 1.1 * baseline_error + 0.005
    )


def test_failure_risk_has_no_same_day_label_leakage(spark):
    def predict_risks(last_code: str) -> dict:
        codes = ["Error", "Merge", "Error", "Error", "Merge", "Error", last_code]
        rows = [
            (day, datetime(2024, 1, day), "[s]", "[t]", code, None, None)
            for day, code in enumerate(codes, 1)
        ]
        return to_multiset(
            predict_failure_risk(
                create_df(spark, LOG_SCHEMA, *rows), date(2024, 1, 6)
            ).select("log_date", "risk")
        )

    assert predict_risks("Error") == predict_risks("Merge")


def test_duration_model_recovers_known_slope_and_intercept(spark):
    def make_load_entries(log_id: int, server: str, row_count: int) -> list[tuple]:
        table_names = f"[{server}].[d].[s].[t]", f"[t{log_id}]"
        return [
            (log_id, datetime(2024, 1, 1), *table_names, "Truncate", None, None),
            (
                log_id + 1000,
                datetime(2024, 1, 1, second=3 + row_count // 100),
                *table_names,
                "Insert",
                row_count,
                None,
            ),
        ]

    log_df = create_df(
        spark,
        LOG_SCHEMA,
        *make_load_entries(1, "A", 100),
        *make_load_entries(2, "a", 900),
        *make_load_entries(3, "B", 500),
        *make_load_entries(4, "B", 500),
    )
    assert_rows_equal(
        fit_duration_model(log_df),
        [("a", 2, 3.0, 0.01, 2003.0), ("b", 2, None, None, None)],
    )
