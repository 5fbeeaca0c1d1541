"""Streaming jobs that ingest responses, clean raw rows and maintain live status tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wayclock.jobs.ingest import store_responses
from wayclock.operators.cleaning import clean
from wayclock.operators.profiles import get_latest_readings
from wayclock.operators.responses import (
    extract_accepted_observations,
    validate_responses,
    aggregate_poll_health,
)
from wayclock.schemas import CATALOG
from wayclock.sources.formats import CLEANED_CSV
from wayclock.sources.store import KeyedStore, Store
from wayclock.streaming.runner import StreamRunner


def latest_table(spark: SparkSession, folder: str) -> KeyedStore:
    schema = (
        f"{CATALOG}, readings bigint, seq bigint, observed_at timestamp_ntz, "
        "duration_mins double, traffic_duration_mins double, distance_kms double"
    )
    return KeyedStore(spark, folder, schema, ["origin", "destination"])


def health_table(spark: SparkSession, folder: str) -> KeyedStore:
    count_fields = "polls bigint, accepted bigint, refused bigint, malformed bigint"
    return KeyedStore(
        spark, folder, f"window_start timestamp_ntz, {count_fields}", ["window_start"]
    )


def start_collect_stream(
    responses: DataFrame, raw_folder: str, rejects_folder: str, runner: StreamRunner
) -> StreamingQuery:
    """Append accepted responses to the raw CSV store and rejected ones to the quarantine table."""
    return runner.start(
        responses,
        lambda batch_df, batch_label: store_responses(
            batch_df, raw_folder, rejects_folder, batch_label
        ),
    )


def start_clean_stream(
    raw: DataFrame, cleaned_folder: str, runner: StreamRunner
) -> StreamingQuery:
    """Clean every raw row and append it to the cleaned CSV store."""
    return runner.start(
        clean(raw), Store(raw.sparkSession, cleaned_folder, CLEANED_CSV).append
    )


def _start_upsert_stream(
    aggregated_df: DataFrame, table: KeyedStore, runner: StreamRunner
) -> StreamingQuery:
    # Do not skip replayed batches: Spark only commits its state when the batch is evaluated.
    # Upserting the same aggregates again is idempotent.
    return runner.start(
        aggregated_df, lambda batch_df, _: table.upsert(batch_df), "update"
    )


def start_latest_travel_time_stream(
    responses: DataFrame, table_folder: str, runner: StreamRunner
) -> StreamingQuery:
    """Upsert each route's latest reading. Older, late-arriving readings only update the count."""
    cleaned_df = clean(extract_accepted_observations(validate_responses(responses)))
    table = latest_table(responses.sparkSession, table_folder)
    return _start_upsert_stream(get_latest_readings(cleaned_df), table, runner)


def start_poll_health_stream(
    responses: DataFrame, table_folder: str, runner: StreamRunner
) -> StreamingQuery:
    """Upsert accepted and failed poll counts for each ten-minute window."""
    table = health_table(responses.sparkSession, table_folder)
    return _start_upsert_stream(
        aggregate_poll_health(validate_responses(responses)), table, runner
    )
