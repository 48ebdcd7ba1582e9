"""Run history derived from the copy log. Targets are identified by their lowercase name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    hour,
    lag,
    lead,
    lit,
    lower,
    make_dt_interval,
    max_by,
    min_by,
    to_date,
    when,
)

from keepstep.functions.log_codes import (
    DELETE_DROPPED,
    ERROR,
    INSERT,
    MERGE,
    is_copy_end,
    has_code,
    is_full_batch,
    is_copy_start,
    rows_affected_by,
)
from keepstep.functions.names import extract_server_name
from keepstep.operators.joins import look_up
from keepstep.operators.ordering import BUCKET_COL, split_skewed_groups


def normalize_target_names(log: DataFrame) -> DataFrame:
    """Lowercase `target_table` so that each target has a single name."""
    return log.withColumn("target_table", lower("target_table"))


def _merge_run_fragments(
    fragments: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Merge consecutive fragments of the same run.

    `opens` flags a fragment known to start its run. `at_edge` flags one that may extend beyond its window partition.
    """
    window = Window.partitionBy(*partition_cols).orderBy("first_log_id")
    prev_closes = lag("closes").over(window)
    next_closes = lead("closes").over(window)
    boundary_flags = {
        "opens": col("opens") | coalesce(prev_closes, lit(False)),
        "at_edge": prev_closes.isNull() | next_closes.isNull(),
    }
    return (
        fragments.withColumns(boundary_flags)
        .withColumn(
            "run",
            count_if("opens").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(*partition_cols, "run")
        .agg(
            *[F.min(name).alias(name) for name in ("first_log_id", "started_at")],
            *[
                F.max(name).alias(name)
                for name in ("ended_at", "opens", "closes", "failed", "at_edge")
            ],
            *[F.sum(name).alias(name) for name in ("statements", "rows_copied")],
        )
    )


def reconstruct_copy_runs(log: DataFrame) -> DataFrame:
    """Sessionize the log into runs, each with its timestamps, counts and outcome.

    `outcome` is 'complete', 'failed', or 'unfinished' for a run that stopped without an error. Runs are first
    aggregated within buckets, and only those at a bucket boundary are then merged across buckets. This
    keeps a target that dominates the log from being processed by a single task.
    """
    statements = split_skewed_groups(
        normalize_target_names(log), "target_table", "log_id"
    ).select(
        "target_table",
        BUCKET_COL,
        col("log_id").alias("first_log_id"),
        col("logged_at").alias("started_at"),
        col("logged_at").alias("ended_at"),
        lit(1).alias("statements"),
        rows_affected_by(INSERT, MERGE).alias("rows_copied"),
        is_copy_start().alias("opens"),
        (has_code(ERROR) | is_copy_end()).alias("closes"),
        has_code(ERROR).alias("failed"),
    )
    fragments = _merge_run_fragments(statements, ["target_table", BUCKET_COL]).drop(
        BUCKET_COL
    )
    boundary_runs = _merge_run_fragments(fragments.filter("at_edge"), ["target_table"])
    outcome = (
        when(col("failed"), "failed")
        .when(col("closes"), "complete")
        .otherwise("unfinished")
    )
    runs = (
        fragments.filter("NOT at_edge")
        .unionByName(boundary_runs)
        .withColumn("outcome", outcome)
    )
    return runs.select(
        "first_log_id",
        "target_table",
        "started_at",
        "ended_at",
        "statements",
        "rows_copied",
        "outcome",
    )


def find_failure_streaks(log: DataFrame) -> DataFrame:
    """Find the targets that have been failing since their last success.

    The staleness alert misses these because a failed copy also updates the copy timestamp.
    """
    log = normalize_target_names(log)
    last_successes = (
        log.filter(is_copy_end())
        .groupBy("target_table")
        .agg(
            F.max("log_id").alias("last_success"),
            max_by("logged_at", "log_id").alias("last_success_at"),
        )
    )
    errors = look_up(
        log.filter(has_code(ERROR)),
        last_successes,
        ["target_table"],
        ["log_id"],
        "left",
    )
    return (
        errors.filter(
            col("last_success").isNull() | (col("log_id") > col("last_success"))
        )
        .groupBy("target_table")
        .agg(
            count("*").alias("errors"),
            min_by("logged_at", "log_id").alias("failing_since"),
            max_by("message", "log_id").alias("last_message"),
            F.max("last_success_at").alias("last_success_at"),
        )
    )


def target_status(log: DataFrame) -> DataFrame:
    """Return each target's totals and the `status` from its latest log row: 'ok', 'in_progress' or 'failed'."""
    is_failed = max_by(has_code(ERROR), "log_id")
    is_in_progress = max_by(is_copy_start() | is_full_batch(), "log_id")
    return (
        normalize_target_names(log)
        .groupBy("target_table")
        .agg(
            F.max("log_id").alias("last_log_id"),
            max_by("logged_at", "log_id").alias("last_logged_at"),
            when(is_failed, "failed")
            .when(is_in_progress, "in_progress")
            .otherwise("ok")
            .alias("status"),
            count_if(has_code(ERROR)).alias("errors"),
            F.sum(rows_affected_by(INSERT, MERGE)).alias("rows_copied"),
        )
    )


def hourly_activity(log: DataFrame) -> DataFrame:
    """Count statements, errors and copied and deleted rows per source server and clock hour."""
    logged_at = col("logged_at")
    hour_start = to_date(logged_at).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(logged_at)
    )
    return log.groupBy(
        extract_server_name(col("source_table")).alias("source_server"),
        hour_start.alias("hour_start"),
    ).agg(
        count("*").alias("statements"),
        count_if(has_code(ERROR)).alias("errors"),
        F.sum(rows_affected_by(INSERT, MERGE)).alias("rows_copied"),
        F.sum(rows_affected_by(DELETE_DROPPED)).alias("rows_deleted"),
    )
