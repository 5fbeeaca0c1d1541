"""Event-time analysis of the history: gaps, late data and resampling, which row-based lags ignore.

Sessionization and resampling first aggregate each route into fixed time slots. Subsequent windows
see one row per slot, so their size depends on the time range and not on the polling frequency.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, lag, lead, when

from wayclock.functions.times import (
    FORECAST_LEAD,
    LEAD_TOLERANCE,
    MAX_POLL_GAP,
    POLL_INTERVAL,
    floor_time,
    seconds_between,
)
from wayclock.operators.features import HAS_ROUTE, readings
from wayclock.operators.matching import join_nearest
from wayclock.operators.ordered import OrderedGroups, running_max
from wayclock.schemas import MEASURES, ROUTE

MAX_INTERPOLATED_SLOTS = 2


def _filter_with_route_and_time(history: DataFrame) -> DataFrame:
    return history.filter(f"{HAS_ROUTE} AND observed_at IS NOT NULL")


def sessionize(history: DataFrame) -> DataFrame:
    """Group each route's observations into polling sessions. One missed poll ends a session."""
    # No gap inside a slot can exceed the slot's length, so sessions only start between slots.
    slots = (
        _filter_with_route_and_time(history)
        .groupBy(*ROUTE, floor_time(col("observed_at"), MAX_POLL_GAP).alias("slot"))
        .agg(
            F.min("observed_at").alias("first_at"),
            F.max("observed_at").alias("last_at"),
            count("*").alias("observations"),
        )
    )
    window = Window.partitionBy(*ROUTE).orderBy("slot")
    gap = seconds_between(lag("last_at").over(window), col("first_at"))
    is_session_start = expr(f"gap IS NULL OR gap > {MAX_POLL_GAP.seconds}")
    return (
        slots.withColumn("gap", gap)
        .withColumn("session_no", count_if(is_session_start).over(window))
        .groupBy(*ROUTE, "session_no")
        .agg(
            F.min("first_at").alias("started_at"),
            F.max("last_at").alias("ended_at"),
            F.sum("observations").alias("observations"),
            F.max(when(is_session_start, col("gap"))).alias("gap_before_secs"),
        )
    )


def resample(history: DataFrame) -> DataFrame:
    """Average travel times per route and ten-minute slot, linearly interpolating short gaps."""
    slots = (
        readings(history)
        .groupBy(*ROUTE, floor_time(col("observed_at"), POLL_INTERVAL).alias("slot"))
        .agg(count("*").alias("readings"), avg("traffic_duration_mins").alias("mean"))
    )
    window = Window.partitionBy(*ROUTE).orderBy("slot")
    slots_to_next = (
        seconds_between(col("slot"), lead("slot").over(window)) / POLL_INTERVAL.seconds
    )
    slots_to_fill = f"if(to_next <= {MAX_INTERPOLATED_SLOTS + 1}, int(to_next) - 1, 0)"
    return (
        slots.withColumns(
            {"to_next": slots_to_next, "next_mean": lead("mean").over(window)}
        )
        .selectExpr("*", f"explode(sequence(0, {slots_to_fill})) AS step")
        .select(
            *ROUTE,
            (col("slot") + col("step") * POLL_INTERVAL).alias("slot_start"),
            expr("if(step = 0, readings, 0) AS readings"),
            expr(
                "if(step = 0, mean, mean + (next_mean - mean) * step / to_next) traffic_mins"
            ),
        )
    )


def summarize_arrival_quality(history: DataFrame) -> DataFrame:
    """Count late-arriving, duplicate and conflicting rows per route."""
    arrivals = OrderedGroups.of(_filter_with_route_and_time(history), ROUTE, ["seq"])
    lateness = seconds_between(col("observed_at"), col("newest_at"))
    # Identical rows after the first count as duplicates. Among distinct rows with the same
    # timestamp, all but one count as conflicts.
    return (
        arrivals.running(newest_at=running_max(col("observed_at")))
        .rows.groupBy(*ROUTE, "observed_at", *MEASURES)
        .agg(
            expr("count(*) AS copies"),
            expr("count_if(newest_at > observed_at) AS late"),
            F.max(lateness).alias("lateness"),
        )
        .groupBy(*ROUTE)
        .agg(
            expr("sum(copies) AS observations"),
            expr("sum(late) AS late_rows"),
            expr("max(lateness) AS max_lateness_secs"),
            expr("sum(copies - 1) AS repeated_rows"),
            expr("count(*) - count(DISTINCT observed_at) AS conflicting_rows"),
        )
    )


def join_later_readings(history: DataFrame) -> DataFrame:
    """Join each reading to the one nearest to 30 minutes later, within a five-minute tolerance."""
    df = readings(history).select("seq", *ROUTE, "observed_at", "traffic_duration_mins")
    target_time = col("observed_at") + FORECAST_LEAD
    fields = ["seq", "traffic_duration_mins"]
    return join_nearest(
        df, target_time, "seq", df, fields, "later", LEAD_TOLERANCE
    ).selectExpr(
        *df.columns,
        "later.seq AS later_seq",
        "later.observed_at AS later_at",
        "later.traffic_duration_mins AS later_mins",
    )
