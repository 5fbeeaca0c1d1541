"""Queries that generate forecasts from the saved models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wayclock.jobs import forecasting, from_csv
from wayclock.operators import forecast
from wayclock.operators.features import build_features
from wayclock.operators.ordered import OrderedGroups
from wayclock.runtime import new_scratch_path, ensure_parallelism
from wayclock.sources.formats import CLEANED_CSV
from wayclock.sources.model_store import ModelStore
from wayclock.sources.snapshot import Snapshot
from wayclock.sources.unnumbered import write_unnumbered


def _load_features_and_forecasters(
    snapshot: Snapshot,
) -> tuple[OrderedGroups, DataFrame]:
    return build_features(snapshot.history), snapshot.artifacts.forecasters()


def answer_forecast_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the forecast for each request's route and hour, or the reason it is unavailable."""
    snapshot = Snapshot(spark, folder)
    output_path = new_scratch_path(spark, "answers")
    df = forecasting.answer(
        snapshot.requests, snapshot.history, snapshot.artifacts, output_path
    )
    return df.drop("shown_mins")


def forecast_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the forecast for each route and hour of day."""
    snapshot = Snapshot(spark, folder)
    output_path = new_scratch_path(spark, "hourly-forecasts")
    return forecasting.publish_hourly_forecasts(
        snapshot.history, snapshot.artifacts, output_path
    )


def forecast_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each route's travel time 30 minutes after its latest reading."""
    return forecast.latest_forecasts(
        *_load_features_and_forecasters(Snapshot(spark, folder))
    )


def forecast_with_error_band(spark: SparkSession, folder: str) -> DataFrame:
    """Return each route's latest forecast with a prediction interval from its backtest errors."""
    return forecast.forecasts_with_intervals(
        *_load_features_and_forecasters(Snapshot(spark, folder))
    )


def forecast_two_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively forecast the next two hours for each route in ten-minute steps."""
    return forecast.recursive_forecasts(
        *_load_features_and_forecasters(Snapshot(spark, folder))
    )


def replay_past_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Replay past requests with point-in-time readings and compare the forecasts with actuals."""
    snapshot = Snapshot(spark, folder)
    return forecast.replay_requests(
        snapshot.requests, *_load_features_and_forecasters(snapshot)
    )


def compare_forecast_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the accuracy of same-hour and most recent inputs on each route's requests."""
    snapshot = Snapshot(spark, folder)
    return forecast.compare_hourly_and_latest(
        snapshot.requests, *_load_features_and_forecasters(snapshot)
    )


def responses_to_forecasts(
    spark: SparkSession, folder: str, hour: int = forecasting.DEFAULT_HOUR
) -> DataFrame:
    """Ingest all pending polls into the history, then forecast each route for `hour`."""
    snapshot = Snapshot(spark, folder)
    output_path = new_scratch_path(spark, "all-stages")
    inputs = (
        ensure_parallelism(snapshot.responses),
        ensure_parallelism(snapshot.raw),
        snapshot.history,
        snapshot.artifacts,
    )
    return forecasting.run_all_stages(*inputs, output_path, hour).drop(
        "hour", "real_rows"
    )


def serve_route_pages(
    spark: SparkSession, folder: str, now: datetime = datetime(2024, 3, 4, 18)
) -> DataFrame:
    """Publish each route's page for the hour of `now` from a six-column CSV and a model store."""
    snapshot = Snapshot(spark, folder)
    work_dir = new_scratch_path(spark, "pages")
    cleaned_path = f"{work_dir}/cleaned"
    models_path = f"{work_dir}/models"
    write_unnumbered(snapshot.history, cleaned_path, CLEANED_CSV)
    ModelStore(spark, models_path).add(
        snapshot.artifacts.scalers, snapshot.artifacts.models
    )
    return from_csv.publish_pages(
        spark, cleaned_path, models_path, f"{work_dir}/pages", now
    ).drop("shown_mins")
