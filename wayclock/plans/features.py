"""Queries for features, scalers, training samples and per-route training readiness."""

from pyspark.sql import DataFrame, SparkSession

from wayclock.functions.times import calendar_fields
from wayclock.jobs.training import refit_scalers
from wayclock.operators import readiness, samples, scalers
from wayclock.operators.cleaning import clean
from wayclock.operators.features import build_features, lagged_observations, trends
from wayclock.operators.forecast import scaled_hourly_inputs
from wayclock.runtime import new_scratch_path, ensure_parallelism
from wayclock.schemas import FEATURES, LAGS, ROUTE
from wayclock.sources.feature_store import FeatureStore
from wayclock.sources.model_store import ModelStore
from wayclock.sources.snapshot import Snapshot
from wayclock.sources.store import publish


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Derive hour, weekday, weekend and peak-hour features for observations with a travel time."""
    observations = Snapshot(spark, folder).history.filter(
        "traffic_duration_mins IS NOT NULL"
    )
    return observations.select("seq", "observed_at").withColumns(
        calendar_fields("observed_at")
    )


def lags_and_smoothing(spark: SparkSession, folder: str) -> DataFrame:
    """Return each travel time with its three lags and trailing three-row moving average."""
    return lagged_observations(Snapshot(spark, folder).history).select(
        "seq", *ROUTE, "observed_at", "traffic_duration_mins", *LAGS, "smoothed"
    )


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the eight model features of each usable observation and return the stored table."""
    features = samples.add_row_index(build_features(Snapshot(spark, folder).history))
    feature_rows = features.rows.select(
        "seq", *ROUTE, "observed_at", "row_idx", *FEATURES
    )
    return publish(feature_rows, new_scratch_path(spark, "features"))


def feature_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the raw backlog into the feature store and return the inserted and updated rows."""
    snapshot = Snapshot(spark, folder)
    store = FeatureStore(spark, new_scratch_path(spark, "features"))
    store.merge(snapshot.history, "history")
    changes = store.merge(clean(ensure_parallelism(snapshot.raw)), "raw")
    return changes.select(
        "source", "seq", *ROUTE, "observed_at", "change", "smoothed", *LAGS
    )


def recent_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last 30 smoothed travel times for each route."""
    return trends(build_features(Snapshot(spark, folder).history))


def trainable_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Report which routes have enough history to train on, with rows dropped at each stage."""
    return readiness.row_budget(Snapshot(spark, folder).history)


def routes_without_input(spark: SparkSession, folder: str) -> DataFrame:
    """Find catalog routes that lack the input for a backtest or for some hourly forecasts."""
    snapshot = Snapshot(spark, folder)
    return readiness.missing_inputs(snapshot.catalog, build_features(snapshot.history))


def retrain_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Rank routes with missing, mismatched or stale artifacts by descending new row count."""
    snapshot = Snapshot(spark, folder)
    return readiness.retraining_queue(
        build_features(snapshot.history), snapshot.artifacts
    )


def fit_scalers(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and publish a min-max scaler per trainable route and return the stored table."""
    fitted_scalers = scalers.fit_scalers(
        build_features(Snapshot(spark, folder).history)
    )
    return publish(fitted_scalers, new_scratch_path(spark, "scalers"))


def scaler_store_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert refitted scalers and label each route's scaler `replaced`, `inserted` or `kept`."""
    snapshot = Snapshot(spark, folder)
    store = ModelStore(spark, new_scratch_path(spark, "models"))
    previous = store.add(snapshot.artifacts.newest_scalers()).scalers
    refit_scalers(snapshot.history, store.folder)
    action_expr = """CASE WHEN previous_scaler_id IS NULL THEN 'inserted'
        WHEN previous_scaler_id = scaler_id THEN 'kept' ELSE 'replaced' END AS action"""
    return (
        store.load()
        .newest_scalers()
        .join(
            previous.selectExpr(*ROUTE, "scaler_id AS previous_scaler_id"),
            ROUTE,
            "left",
        )
        .selectExpr(*ROUTE, action_expr, "previous_scaler_id", "mins", "maxs")
    )


def scaled_features(spark: SparkSession, folder: str) -> DataFrame:
    """Scale features with each route's latest scaler and convert the target back to minutes."""
    snapshot = Snapshot(spark, folder)
    features = build_features(snapshot.history)
    latest_scalers = snapshot.artifacts.newest_scalers()
    scaled = scalers.scale_features(features, latest_scalers)
    return scaled.select("seq", *ROUTE, "scaler_id", "scaled", "restored_mins")


def scaler_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each route's feature drift against the bounds of its latest scaler."""
    snapshot = Snapshot(spark, folder)
    return scalers.drift(
        build_features(snapshot.history), snapshot.artifacts.newest_scalers()
    )


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Build 30-row sliding windows of scaled features per route, labelled three rows ahead."""
    features = build_features(Snapshot(spark, folder).history)
    return samples.build_sequences(features, scalers.fit_scalers(features))


def sample_horizon_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report per route how often a label three rows ahead matches the 30-minute horizon."""
    return readiness.horizon_audit(build_features(Snapshot(spark, folder).history))


def forecast_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Build the scaled and padded model input for each route and hour of day."""
    snapshot = Snapshot(spark, folder)
    features = build_features(snapshot.history)
    return scaled_hourly_inputs(features, snapshot.artifacts.newest_scalers())
