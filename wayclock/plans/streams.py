"""Run the streaming jobs over snapshot tables in micro-batches and return their final output."""

from pyspark.sql import DataFrame, SparkSession

from wayclock.runtime import new_scratch_path
from wayclock.schemas import FEATURES, HISTORY, ROUTE
from wayclock.sources.feature_store import FeatureStore
from wayclock.sources.formats import (
    CLEANED_CSV,
    RAW_CSV,
    REQUESTS_JSON,
    RESPONSES_JSON,
    Format,
    Parquet,
)
from wayclock.sources.snapshot import Snapshot
from wayclock.sources.store import Store
from wayclock.streaming import features, ingest, serving
from wayclock.streaming.replay import replay_as_stream
from wayclock.streaming.runner import StreamRunner


def _prepare_replay(
    df: DataFrame, file_format: Format, key: str = "seq"
) -> tuple[DataFrame, str, StreamRunner]:
    """Return `df` as a stream, a new output path, and a runner that stops at the end of input."""
    work_dir = new_scratch_path(df.sparkSession, "stream")
    stream_df = replay_as_stream(df, key, file_format, f"{work_dir}/landing")
    return stream_df, f"{work_dir}/output", StreamRunner(f"{work_dir}/checkpoint")


def stream_collect(spark: SparkSession, folder: str) -> DataFrame:
    """Stream landed responses into the raw store and return its contents."""
    responses, output_dir, runner = _prepare_replay(
        Snapshot(spark, folder).responses, RESPONSES_JSON
    )
    ingest.start_collect_stream(
        responses, f"{output_dir}/raw", f"{output_dir}/rejects", runner
    ).awaitTermination()
    return Store(spark, f"{output_dir}/raw", RAW_CSV).read()


def stream_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean a stream of raw CSV files and return the contents of the cleaned store."""
    raw, output_dir, runner = _prepare_replay(Snapshot(spark, folder).raw, RAW_CSV)
    ingest.start_clean_stream(raw, output_dir, runner).awaitTermination()
    return Store(spark, output_dir, CLEANED_CSV).read()


def stream_latest_travel_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest travel time per route, updated directly from the response stream."""
    responses, output_dir, runner = _prepare_replay(
        Snapshot(spark, folder).responses, RESPONSES_JSON
    )
    ingest.start_latest_travel_time_stream(
        responses, output_dir, runner
    ).awaitTermination()
    return ingest.latest_table(spark, output_dir).read()


def stream_poll_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count accepted and failed polls per ten-minute window as responses arrive."""
    responses, output_dir, runner = _prepare_replay(
        Snapshot(spark, folder).responses, RESPONSES_JSON
    )
    ingest.start_poll_health_stream(responses, output_dir, runner).awaitTermination()
    return ingest.health_table(spark, output_dir).read()


def stream_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the feature table incrementally from cleaned rows, including late-arriving data."""
    cleaned, output_dir, runner = _prepare_replay(
        Snapshot(spark, folder).history, Parquet(HISTORY)
    )
    features.start_feature_stream(cleaned, output_dir, runner).awaitTermination()
    return (
        FeatureStore(spark, output_dir)
        .read()
        .select("seq", *ROUTE, "observed_at", *FEATURES)
    )


def stream_recent_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last 30 smoothed travel times per route, updated as cleaned rows arrive."""
    cleaned, output_dir, runner = _prepare_replay(
        Snapshot(spark, folder).history, Parquet(HISTORY)
    )
    features.start_trend_stream(cleaned, output_dir, runner).awaitTermination()
    return features.trend_table(spark, output_dir).read()


def stream_live_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return each route's 30-minute forecast, refreshed whenever the route has new readings."""
    snapshot = Snapshot(spark, folder)
    cleaned, output_dir, runner = _prepare_replay(snapshot.history, Parquet(HISTORY))
    features.start_live_forecast_stream(
        cleaned, snapshot.artifacts, output_dir, runner
    ).awaitTermination()
    return features.live_forecast_table(spark, output_dir).read()


def stream_answer_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Answer each incoming request exactly once and return the answer log."""
    snapshot = Snapshot(spark, folder)
    requests, output_dir, runner = _prepare_replay(
        snapshot.requests, REQUESTS_JSON, "request_id"
    )
    query = serving.start_answer_stream(
        requests, snapshot.history, snapshot.artifacts, output_dir, runner
    )
    query.awaitTermination()
    return serving.answer_log(spark, output_dir).read().drop("shown_mins")


def stream_out_of_range_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return an alert for each incoming reading outside its route's training range."""
    snapshot = Snapshot(spark, folder)
    raw, output_dir, runner = _prepare_replay(snapshot.raw, RAW_CSV)
    serving.start_alert_stream(
        raw, snapshot.artifacts, output_dir, runner
    ).awaitTermination()
    return serving.alert_log(spark, output_dir).read()
