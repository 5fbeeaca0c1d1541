"""Backtests of the saved models, and baselines for comparison."""

from pyspark.sql import DataFrame, SparkSession

from wayclock.jobs.forecasting import evaluate
from wayclock.operators import backtest, baselines
from wayclock.operators.features import build_features, materialize_features
from wayclock.runtime import new_scratch_path
from wayclock.sources.snapshot import Snapshot


def _backtest_all_routes(spark: SparkSession, folder: str) -> DataFrame:
    snapshot = Snapshot(spark, folder)
    return backtest.backtest(
        build_features(snapshot.history), snapshot.artifacts.forecasters()
    )


def evaluate_route_models(spark: SparkSession, folder: str) -> DataFrame:
    """Return backtest RMSE, MAE, R-squared and the last prediction for each catalog route."""
    snapshot = Snapshot(spark, folder)
    output_path = new_scratch_path(spark, "evaluation")
    return evaluate(snapshot.catalog, snapshot.history, snapshot.artifacts, output_path)


def backtest_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return actual and predicted minutes for every sample of each catalog route."""
    snapshot = Snapshot(spark, folder)
    features = build_features(snapshot.history)
    return backtest.catalog_backtest(snapshot.catalog, features, snapshot.artifacts)


def accuracy_since_training(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each model's error before and after it was saved with the persistence baseline."""
    snapshot = Snapshot(spark, folder)
    features = build_features(snapshot.history)
    return backtest.errors_since_training(features, snapshot.artifacts.forecasters())


def compare_model_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute backtest errors for every saved version of each route's model."""
    snapshot = Snapshot(spark, folder)
    return backtest.compare_versions(
        build_features(snapshot.history), snapshot.artifacts
    )


def backtest_error_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate backtest errors by day of week and hour across all routes."""
    return backtest.errors_by_hour(_backtest_all_routes(spark, folder))


def worst_forecast_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five largest backtest errors for each route."""
    return backtest.worst_misses(_backtest_all_routes(spark, folder))


def approx_error_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the daily median and tail percentiles of the backtest errors."""
    return backtest.error_percentiles(_backtest_all_routes(spark, folder))


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Measure feature importance per route model by masking each of its eight features."""
    snapshot = Snapshot(spark, folder)
    features = materialize_features(build_features(snapshot.history))
    return backtest.masking_effects(features, snapshot.artifacts.forecasters())


def persistence_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-route errors for the persistence (last-value) baseline."""
    return baselines.persistence_errors(build_features(Snapshot(spark, folder).history))


def linear_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a ridge regression per route and return its error and latest forecast."""
    return baselines.fit_linear_baselines(
        build_features(Snapshot(spark, folder).history)
    )
