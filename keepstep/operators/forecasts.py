"""Load duration and failure risk models, trained on the copy log to plan reloads and prioritize monitoring."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    lit,
    max_by,
    regr_intercept,
    regr_slope,
    to_date,
    try_divide,
    when,
)

from keepstep.functions.log_codes import (
    DELETE_ALL,
    ERROR,
    INSERT,
    LOAD_BATCH_ROWS,
    TRUNCATE,
    has_code,
)
from keepstep.functions.names import extract_server_name
from keepstep.functions.times import seconds_between
from keepstep.operators.history import normalize_target_names
from keepstep.operators.ordering import with_previous_row

# Smoothing weight: a group needs about this many examples before its observed rate outweighs the prior.
_PRIOR_EXAMPLES = 30
_FAILURE_RATE_STEPS = 4


def fit_duration_model(log_df: DataFrame) -> DataFrame:
    """Fit load duration per source server by least squares: `seconds = base_seconds + seconds_per_row * rows`.

    Each training example is an Insert that follows another step of the same load, timed from that step.
    `batch_seconds` is the predicted duration of a full batch. Fitting requires at least two distinct row counts.
    """
    steps_df = normalize_target_names(log_df).select(
        "target_table",
        "log_id",
        "logged_at",
        has_code(TRUNCATE, DELETE_ALL, INSERT).alias("is_loading"),
        when(has_code(INSERT), col("rows_affected")).alias("rows"),
        when(has_code(INSERT), extract_server_name(col("source_table"))).alias(
            "source_server"
        ),
    )
    training_df = (
        with_previous_row(
            steps_df, "target_table", "log_id", ["logged_at", "is_loading"]
        )
        .filter("rows IS NOT NULL AND source_server IS NOT NULL")
        .filter("previous.is_loading AND previous.logged_at <= logged_at")
        .withColumn(
            "seconds",
            seconds_between(col("previous.logged_at"), col("logged_at")).cast("double"),
        )
    )
    can_fit = F.min("rows") != F.max("rows")
    model_df = training_df.groupBy("source_server").agg(
        count("*").alias("examples"),
        when(can_fit, regr_intercept("seconds", "rows")).alias("base_seconds"),
        when(can_fit, regr_slope("seconds", "rows")).alias("seconds_per_row"),
    )
    return model_df.withColumn(
        "batch_seconds", col("base_seconds") + col("seconds_per_row") * LOAD_BATCH_ROWS
    )


def forecast_reloads(
    control_df: DataFrame, modes_df: DataFrame, model_df: DataFrame
) -> DataFrame:
    """Count the full loads in each source server's next sync and estimate their total duration.

    `modes_df` comes from `outlook.resolve_copy_modes` and `model_df` from `fit_duration_model`. Estimates use each
    table's last source row count; tables without one are reported as `uncounted` and treated as one empty batch.
    """
    reloads_df = control_df.join(
        modes_df.filter(col("mode").isin("BATCH", "SIMPLE")), "target_table"
    )
    row_count = coalesce("count_src", lit(0))
    batch_count = when(
        col("mode") == "BATCH", greatest(ceil(row_count / LOAD_BATCH_ROWS), lit(1))
    ).otherwise(1)
    workload_df = reloads_df.groupBy(
        extract_server_name(col("source_table")).alias("source_server")
    ).agg(
        count("*").alias("reloads"),
        count_if(col("count_src").isNull()).alias("uncounted"),
        F.sum(row_count).alias("row_total"),
        F.sum(batch_count).alias("batches"),
    )
    expected_seconds = col("batches") * col("base_seconds") + col("row_total") * col(
        "seconds_per_row"
    )
    return workload_df.join(model_df, "source_server", "left").select(
        *workload_df.columns, expected_seconds.alias("expected_seconds")
    )


def _build_daily_features(log_df: DataFrame) -> DataFrame:
    """Return one row per target and day, with the `failed` label and features computed from earlier days only."""
    daily_df = (
        normalize_target_names(log_df)
        .groupBy("target_table", to_date("logged_at").alias("log_date"))
        .agg(
            F.max(has_code(ERROR)).alias("failed"),
            max_by(has_code(ERROR), "log_id").alias("ended_failing"),
        )
    )
    # Each window partition has only one row per day, regardless of the target's log volume.
    history_window = Window.partitionBy("target_table").orderBy("log_date")
    failure_rate = avg(col("failed").cast("int")).over(
        history_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return daily_df.select(
        "target_table",
        "log_date",
        "failed",
        lag(col("failed").cast("int"), default=-1)
        .over(history_window)
        .alias("failed_before"),
        lag("ended_failing", default=False)
        .over(history_window)
        .alias("was_left_failing"),
        ceil(coalesce(failure_rate, lit(0)) * _FAILURE_RATE_STEPS).alias(
            "track_record"
        ),
    )


def predict_failure_risk(log_df: DataFrame, training_cutoff: date) -> DataFrame:
    """Predict the failure probability (`risk`) for each target and day on or after `training_cutoff`.

    The risk is the failure rate of training examples with the same features: whether the previous day had a
    failure, whether it ended in one, and the target's bucketed historical failure rate. To avoid overfitting small
    groups, rates are smoothed toward the rate of all training examples with the same previous-day outcome.
    """
    feature_cols = ["failed_before", "was_left_failing", "track_record"]
    features_df = _build_daily_features(log_df)
    is_training = col("log_date") < lit(training_cutoff)
    group_counts_df = features_df.groupBy(feature_cols).agg(
        count_if(is_training).alias("seen"),
        count_if(is_training & col("failed")).alias("failures"),
    )
    prior_window = Window.partitionBy("failed_before")
    prior = coalesce(
        try_divide(
            F.sum("failures").over(prior_window), F.sum("seen").over(prior_window)
        ),
        lit(0.0),
    )
    risk = (col("failures") + _PRIOR_EXAMPLES * prior) / (col("seen") + _PRIOR_EXAMPLES)
    # Safe to broadcast: there are at most 3 x 2 x 5 feature combinations.
    model_df = broadcast(group_counts_df.select(*feature_cols, risk.alias("risk")))
    return (
        features_df.filter(~is_training)
        .join(model_df, feature_cols)
        .select("target_table", "log_date", "failed", "risk")
    )
