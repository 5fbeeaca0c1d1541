"""Route travel time profiles by time of day and day of week."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    percentile_approx,
    struct,
    xxhash64,
)

from wayclock.functions.times import calendar_fields
from wayclock.operators.features import HAS_ROUTE, readings
from wayclock.operators.ranking import add_global_rank_desc
from wayclock.schemas import MEASURES, ROUTE

# 2^14 HyperLogLog registers give a standard error of under 1%.
SKETCH_BITS = 14
# Approximate quantiles have a relative rank error of at most 0.1%.
QUANTILE_ACCURACY = 1000


def _readings_with_calendar(history: DataFrame) -> DataFrame:
    df = readings(history).withColumns(calendar_fields("observed_at"))
    return df.withColumnRenamed("traffic_duration_mins", "minutes")


def build_weekly_profile(history: DataFrame) -> DataFrame:
    """Aggregate travel times by route, day of week and hour, including an exact median.

    Minutes are integers, so each group reduces to a small histogram regardless of its row count.
    """
    group_keys = [*ROUTE, "day_of_week", "hour"]
    return (
        _readings_with_calendar(history)
        .groupBy(*group_keys, expr("date(observed_at) AS day"), "minutes")
        .agg(expr("count(*) AS n"))
        .repartition(*group_keys)
        .groupBy(*group_keys)
        .agg(
            expr("sum(n) AS readings"),
            expr("bigint(size(collect_set(day))) AS days"),
            expr("sum(minutes * n) / sum(n) AS mean_mins"),
            expr("min(minutes) AS min_mins"),
            expr("percentile(minutes, 0.5, n) AS median_mins"),
            expr("max(minutes) AS max_mins"),
        )
    )


def rank_routes_by_congestion(history: DataFrame) -> DataFrame:
    """Rank routes by the ratio of in-traffic to baseline travel time during peak hours."""

    def congestion_ratio(is_peak: int) -> str:
        filter_clause = f"FILTER (WHERE is_peak_hour = {is_peak})"
        return f"sum(minutes) {filter_clause} / sum(duration_mins) {filter_clause}"

    ratios = (
        _readings_with_calendar(history)
        .filter("minutes > 0 AND duration_mins > 0")
        .groupBy(*ROUTE)
        .agg(
            expr("count_if(is_peak_hour = 1) AS peak_readings"),
            expr("count_if(is_peak_hour = 0) AS offpeak_readings"),
            expr(f"{congestion_ratio(1)} AS peak_ratio"),
            expr(f"{congestion_ratio(0)} AS offpeak_ratio"),
        )
        .filter("peak_readings > 0")
    )
    return add_global_rank_desc(ratios, "peak_ratio", ROUTE, "congestion_rank")


def find_best_and_worst_hours(history: DataFrame) -> DataFrame:
    """Find each route's fastest and slowest hour, separately for weekdays and weekends.

    Ties are broken by the earliest hour.
    """
    return (
        _readings_with_calendar(history)
        .filter("minutes > 0")
        .groupBy(*ROUTE, "is_weekend", "hour")
        .agg(expr("avg(minutes) AS mean"))
        .groupBy(*ROUTE, "is_weekend")
        .agg(
            expr("int(count(*)) AS hours_observed"),
            expr("min_by(hour, struct(mean, hour)) AS best_hour"),
            expr("min(mean) AS best_mins"),
            expr("min_by(hour, struct(-mean, hour)) AS worst_hour"),
            expr("max(mean) AS worst_mins"),
        )
    )


def estimate_travel_time_percentiles(history: DataFrame) -> DataFrame:
    """Estimate each route's p50, p90 and p95 travel time for peak and off-peak hours."""
    quantiles = percentile_approx("minutes", [0.5, 0.9, 0.95], QUANTILE_ACCURACY)
    return (
        _readings_with_calendar(history)
        .groupBy(*ROUTE, "is_peak_hour")
        .agg(count("*").alias("readings"), quantiles.alias("q"))
        .selectExpr(
            "* EXCEPT (q)", "q[0] AS p50_mins", "q[1] AS p90_mins", "q[2] AS p95_mins"
        )
    )


def estimate_active_routes(history: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct route counts with HyperLogLog sketches."""
    daily_sketches = (
        history.filter(f"{HAS_ROUTE} AND observed_at IS NOT NULL")
        .groupBy(expr("date(observed_at) AS day"))
        .agg(
            count("*").alias("observations"),
            hll_sketch_agg(xxhash64(*ROUTE), SKETCH_BITS).alias("routes"),
        )
    )
    return (
        daily_sketches.selectExpr("*", "explode(sequence(0, 6)) AS age")
        .groupBy(expr("day + age AS observed_date"))
        .agg(
            expr("max(observations) FILTER (WHERE age = 0) AS observations"),
            expr(
                "max(hll_sketch_estimate(routes)) FILTER (WHERE age = 0) AS routes_day"
            ),
            expr("hll_sketch_estimate(hll_union_agg(routes)) AS routes_week"),
        )
        .filter("observations IS NOT NULL")
    )


def get_latest_readings(cleaned: DataFrame) -> DataFrame:
    """Return each route's reading count and latest reading. Also supports streaming DataFrames."""
    latest = F.max(struct("observed_at", "seq", *MEASURES)).alias("latest")
    return (
        readings(cleaned)
        .groupBy(*ROUTE)
        .agg(count("*").alias("readings"), latest)
        .select(
            *ROUTE,
            "readings",
            *(f"latest.{n}" for n in ("seq", "observed_at", *MEASURES)),
        )
    )
