"""Travel history reports that do not require a model."""

from pyspark.sql import DataFrame, SparkSession

from wayclock.operators import profiles, timeline
from wayclock.operators.incidents import detect_incidents
from wayclock.sources.snapshot import Snapshot


def collection_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each route's polls and report the gaps between sessions."""
    return timeline.sessionize(Snapshot(spark, folder).history)


def late_and_repeated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count late-arriving, duplicate and conflicting observations per route."""
    return timeline.summarize_arrival_quality(Snapshot(spark, folder).history)


def reading_30_minutes_later(spark: SparkSession, folder: str) -> DataFrame:
    """Join each reading to the one about 30 minutes later in event time, if any."""
    return timeline.join_later_readings(Snapshot(spark, folder).history)


def resample_ten_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each route's travel times to ten-minute intervals, interpolating short gaps."""
    return timeline.resample(Snapshot(spark, folder).history)


def weekly_travel_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each route's travel times by day of week and hour."""
    return profiles.build_weekly_profile(Snapshot(spark, folder).history)


def peak_congestion_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank routes by the ratio of in-traffic to typical travel time during peak hours."""
    return profiles.rank_routes_by_congestion(Snapshot(spark, folder).history)


def best_departure_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Find each route's fastest and slowest departure hours for weekdays and weekends."""
    return profiles.find_best_and_worst_hours(Snapshot(spark, folder).history)


def approx_travel_time_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each route's median and tail travel times for peak and off-peak hours."""
    return profiles.estimate_travel_time_percentiles(Snapshot(spark, folder).history)


def approx_active_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct routes polled per day and over the trailing week."""
    return profiles.estimate_active_routes(Snapshot(spark, folder).history)


def congestion_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Detect three or more consecutive readings at least 25% above the typical travel time."""
    return detect_incidents(Snapshot(spark, folder).history)
