"""Streaming jobs that use saved model artifacts to answer forecast requests and log alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wayclock.operators.artifacts import Artifacts
from wayclock.operators.cleaning import clean
from wayclock.operators.features import build_features
from wayclock.operators.forecast import (
    hourly_forecasts,
    look_up_answers,
    parse_requests,
)
from wayclock.operators.scalers import out_of_range, trained_ranges
from wayclock.runtime import cached, materialize, estimate_task_count
from wayclock.schemas import ANSWERS, CATALOG
from wayclock.sources.formats import Parquet
from wayclock.sources.store import Store, filter_new_keys
from wayclock.streaming.runner import StreamRunner


def answer_log(spark: SparkSession, folder: str) -> Store:
    return Store(spark, folder, Parquet(ANSWERS))


def alert_log(spark: SparkSession, folder: str) -> Store:
    schema = (
        f"seq bigint, {CATALOG}, observed_at timestamp_ntz, traffic_duration_mins double, "
        "saved_min double, saved_max double, side string"
    )
    return Store(spark, folder, Parquet(schema))


def start_answer_stream(
    requests: DataFrame,
    history: DataFrame,
    artifacts: Artifacts,
    log_folder: str,
    runner: StreamRunner,
) -> StreamingQuery:
    """Answer each request once, regardless of how late its duplicates arrive.

    Forecasts for all routes and hours are precomputed at startup, so each micro-batch only needs a
    lookup. Restart the stream to pick up new history or models. Requests are deduplicated against
    the answer log, which avoids unbounded streaming state.
    """
    forecasts = hourly_forecasts(build_features(history), artifacts.forecasters())
    forecasts = materialize(forecasts, "hourly-forecasts")
    num_tasks = estimate_task_count(requests.sparkSession, forecasts.count())
    log = answer_log(requests.sparkSession, log_folder)

    def answer_requests(batch_df: DataFrame, _batch_label: str) -> None:
        with cached(
            filter_new_keys(parse_requests(batch_df), log.read(), "request_id")
        ) as new_requests:
            log.append(look_up_answers(new_requests, forecasts, num_tasks))

    return runner.start(requests, answer_requests)


def start_alert_stream(
    raw: DataFrame, artifacts: Artifacts, log_folder: str, runner: StreamRunner
) -> StreamingQuery:
    """Log every raw reading outside the range that its route's latest scaler was fitted on."""
    ranges = materialize(trained_ranges(artifacts.newest_scalers()), "trained-ranges")
    log = alert_log(raw.sparkSession, log_folder)

    def write_alerts(batch_df: DataFrame, batch_label: str) -> None:
        with cached(batch_df):
            log.append(out_of_range(batch_df, ranges), batch_label)

    return runner.start(clean(raw).drop("duration_mins", "distance_kms"), write_alerts)
