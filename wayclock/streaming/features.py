"""Streaming jobs that incrementally update features, trends and forecasts from cleaned rows.

A late reading changes the lag features of later rows, so these jobs need each route's history.
They store it in tables and reuse the batch operators on it. Spark's per-key state is avoided
because it would send all new rows of a high-volume route to a single task.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wayclock.operators.artifacts import Artifacts
from wayclock.operators.features import TREND_POINTS, readings, trends
from wayclock.operators.forecast import latest_forecasts
from wayclock.operators.ordered import OrderedGroups
from wayclock.operators.samples import INPUT_ROWS
from wayclock.runtime import cached, scratch_scope
from wayclock.schemas import CATALOG, HISTORY, ROUTE, TRENDS, get_column_names
from wayclock.sources.feature_store import FeatureStore
from wayclock.sources.store import KeyedStore
from wayclock.streaming.runner import StreamRunner
from wayclock.streaming.tails import RecentReadingsStore


def trend_table(spark: SparkSession, folder: str) -> KeyedStore:
    return KeyedStore(spark, folder, TRENDS, ROUTE)


def live_forecast_table(spark: SparkSession, folder: str) -> KeyedStore:
    schema = (
        f"{CATALOG}, real_rows int, latest_at timestamp_ntz, forecast_for timestamp_ntz, "
        "predicted_mins double"
    )
    return KeyedStore(spark, folder, schema, ROUTE)


def start_feature_stream(
    cleaned_df: DataFrame,
    table_folder: str,
    runner: StreamRunner,
    source: str = "history",
) -> StreamingQuery:
    """Merge each micro-batch into the feature store, recomputing lags affected by late rows."""
    store = FeatureStore(cleaned_df.sparkSession, table_folder)

    def merge_batch(batch_df: DataFrame, _: str) -> None:
        store.merge(batch_df, source)
        store.compact_if_due()

    return runner.start(cleaned_df, merge_batch)


def start_trend_stream(
    cleaned_df: DataFrame, table_folder: str, runner: StreamRunner
) -> StreamingQuery:
    """Upsert the trend for every route with new readings in each micro-batch."""
    table = trend_table(cleaned_df.sparkSession, table_folder)
    return _start_route_refresh_stream(cleaned_df, TREND_POINTS, trends, table, runner)


def start_live_forecast_stream(
    cleaned_df: DataFrame, artifacts: Artifacts, table_folder: str, runner: StreamRunner
) -> StreamingQuery:
    """Upsert the forecast for every route with new readings in each micro-batch."""
    table = live_forecast_table(cleaned_df.sparkSession, table_folder)
    forecasters = artifacts.forecasters()
    return _start_route_refresh_stream(
        cleaned_df,
        INPUT_ROWS,
        lambda features: latest_forecasts(features, forecasters),
        table,
        runner,
    )


def _start_route_refresh_stream(
    cleaned_df: DataFrame,
    feature_rows: int,
    transform: Callable[[OrderedGroups], DataFrame],
    table: KeyedStore,
    runner: StreamRunner,
) -> StreamingQuery:
    """Transform each updated route's last `feature_rows` feature rows and upsert into `table`."""
    store = RecentReadingsStore(
        cleaned_df.sparkSession, f"{runner.checkpoint_folder}/route_tails", feature_rows
    )

    def refresh_routes(batch_df: DataFrame, batch_label: str) -> None:
        with scratch_scope(), cached(
            readings(batch_df).select(get_column_names(HISTORY))
        ) as new_df:
            table.upsert(transform(store.advance(new_df, batch_label)), batch_label)

    return runner.start(cleaned_df, refresh_routes)
