"""Run history and forecasts derived from the hub's copy log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from keepstep.operators import forecasts, history
from keepstep.operators.outlook import resolve_copy_modes
from keepstep.plans.hub import Hub

PREDICTION_START_DATE = date(2024, 1, 28)


def copy_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per copy run with its row count, start and end times, and outcome."""
    return history.reconstruct_copy_runs(Hub(spark, data_dir).read("copy_log"))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each table's consecutive failures since its last successful copy."""
    return history.find_failure_streaks(Hub(spark, data_dir).read("copy_log"))


def copy_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a load duration model for each source server."""
    return forecasts.fit_duration_model(Hub(spark, data_dir).read("copy_log"))


def copy_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each table's daily failure risk from `PREDICTION_START_DATE` onward, training on earlier days."""
    return forecasts.predict_failure_risk(
        Hub(spark, data_dir).read("copy_log"), PREDICTION_START_DATE
    )


def reload_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the number and duration of full loads in the next sync for each source server."""
    hub = Hub(spark, data_dir)
    copy_modes_df = resolve_copy_modes(hub.links(), hub.read("live_columns"))
    return forecasts.forecast_reloads(
        hub.read("copy_control"),
        copy_modes_df,
        forecasts.fit_duration_model(hub.read("copy_log")),
    )
